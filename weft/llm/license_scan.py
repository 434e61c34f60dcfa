"""License notices in documents, by an exact set-similarity join with templates.

A block of text matches a template when it contains enough of the template's
distinct words, and all that name the license. Words are ordered from rare to frequent over the whole corpus:
of a template with n words that needs m in common, a matching block must hold
one of the n - m + 1 rarest, so only blocks around those words are compared.
A block that starts a few words after another can only hold a few more of the
template's words, so many of them are passed over too.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .texts import plain_words, text_bytes

# Phrases whose words must stand one after the other, with their labels.
PHRASES = (("cc by", "cc-by"), ("general public license", "gpl"), ("all rights reserved", "reserved"))
# Words of common public license notices, with their labels: short statements, then whole notices.
TEMPLATES = (
    ("licensed under the apache license version 2 0", "apache"),
    ("released under the apache license", "apache"),
    ("released under the mit license", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software", "mit"),
    ("redistribution and use in source and binary forms with or without modification are permitted", "bsd"),
    ("you can redistribute it and or modify it under the terms of the gnu general public license", "gpl"),
    ("subject to the terms of the mozilla public license v 2 0", "mpl"),
    ("licensed under a creative commons attribution 4 0 international license", "cc-by"),
    ("this is free and unencumbered software released into the public domain", "public-domain"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
     "documentation files the software to deal in the software without restriction including without limitation the "
     "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
     "persons to whom the software is furnished to do so subject to the following conditions the above copyright notice "
     "and this permission notice shall be included in all copies or substantial portions of the software", "mit"),
    ("redistributions of source code must retain the above copyright notice this list of conditions and the following "
     "disclaimer redistributions in binary form must reproduce the above copyright notice this list of conditions and "
     "the following disclaimer in the documentation and or other materials provided with the distribution", "bsd"),
    ("unless required by applicable law or agreed to in writing software distributed under the license is distributed on "
     "an as is basis without warranties or conditions of any kind either express or implied see the license for the "
     "specific language governing permissions and limitations under the license", "apache"),
    ("this program is distributed in the hope that it will be useful but without any warranty without even the implied "
     "warranty of merchantability or fitness for a particular purpose see the gnu general public license for more "
     "details", "gpl"),
    ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
     "provided that the above copyright notice and this permission notice appear in all copies", "isc"),
)
# Words that tell one license from another; a match holds all those of its template.
NAMES = frozenset(b"apache mit gnu mozilla creative commons attribution domain".split())
CONTAINMENT_PERCENT = 80
# A block reaches as many words to either side of a rare word as the template has, and at least this many.
LEAST_REACH = 24


@dataclass(frozen=True)
class Template:
    words: tuple[bytes, ...]
    label: str
    phrase: bool

    def rare(self, order: dict[bytes, tuple[int, bytes]]) -> list[bytes]:
        """The rarest words, one of which every match must hold."""
        distinct = sorted(set(self.words), key=order.__getitem__)
        return distinct[:1] if self.phrase else distinct[:len(distinct) - self.needed() + 1]

    def needed(self) -> int:
        return -(-CONTAINMENT_PERCENT * len(set(self.words)) // 100)

    def reach(self) -> int:
        return max(LEAST_REACH, len(self.words))


def templates(phrases=PHRASES, notices=TEMPLATES) -> list[Template]:
    return [Template(tuple(text.encode().split()), label, texts is phrases)
            for texts in (phrases, notices) for text, label in texts]


def word_order(docs: DataFrame, known: list[Template]) -> dict[bytes, tuple[int, bytes]]:
    """Place of each template word when sorted by the number of documents that hold it, over all documents."""
    words = {w for t in known for w in t.words}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                found.update(words.intersection(plain_words(text)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], names=["word", "n"])

    counts = docs.select(text_bytes().alias("text")).mapInArrow(run, "word binary, n long").groupBy("word").agg(
        F.sum("n").alias("n")).collect()  # at most one row for each template word
    number = {bytes(r.word): r.n for r in counts}
    return {w: (number.get(w, 0), w) for w in words}


def match(words: list[bytes], index: dict[bytes, list[Template]]) -> tuple[list[int], set[str], set[str], float]:
    """Starts of phrases, labels of phrases, labels of notices, and the largest containment of a template."""
    starts, exact, near, best = set(), set(), set(), 0.0
    next_match: dict[Template, int] = {}  # where a template's next block that can hold enough words is centred
    rare = index.keys() & set(words)
    for at, word in enumerate(words) if rare else ():
        if word not in rare:
            continue
        for template in index[word]:
            size = len(template.words)
            if template.phrase:
                start = at - template.words.index(word)
                if start >= 0 and tuple(words[start:start + size]) == template.words:
                    starts.add((start, template.label))
                    exact.add(template.label)
                    best = 1.0
                continue
            if at < next_match.get(template, 0):
                continue
            distinct, reach, needed = set(template.words), template.reach(), template.needed()
            block = words[max(0, at - reach):at + reach + 1]
            common = len(distinct.intersection(block)) if len(block) >= needed else 0
            if common >= needed and (distinct & NAMES).issubset(block):
                near.add(template.label)
                best = max(best, common / len(distinct))
            elif common < needed:  # each word further on brings at most one new word
                next_match[template] = at + needed - common
    return sorted(s for s, _ in starts), exact, near, best


def scan(docs: DataFrame, known: list[Template] | None = None) -> DataFrame:
    """License marks of every row of ``docs`` (doc_id, text).

    ``places`` lists where phrases start, in words from 0; ``base_labels`` and
    ``labels`` are sorted arrays, the latter with the notices' labels too;
    ``score`` is the largest share of a template found. A null or empty text
    has no words, no labels and score 0. Repeated rows are scanned each.
    """
    known = templates() if known is None else known
    order = word_order(docs, known)
    index: dict[bytes, list[Template]] = {}
    for template in known:
        for word in template.rare(order):
            index.setdefault(word, []).append(template)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, places, base, labels, scores = [], [], [], [], []
            for text in batch.column(1).to_pylist():
                words = plain_words(text)
                starts, exact, near, best = match(words, index)
                counts.append(len(words))
                places.append(starts)
                base.append(sorted(exact))
                labels.append(sorted(exact | near))
                scores.append(best)
            strings = pa.list_(pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(places, pa.list_(pa.int64())),
                 pa.array(base, strings), pa.array(labels, strings), pa.array(scores, pa.float64())],
                names=["doc_id", "n_words", "places", "base_labels", "labels", "score"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_bytes().alias("text")).mapInArrow(
        run, "doc_id long, n_words long, places array<long>, base_labels array<string>, labels array<string>, "
             "score double")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices found in every document."""
    return scan(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", F.size("places").cast("bigint").alias("n_base"),
        F.try_element_at("places", F.lit(1)).alias("first_word"),
        F.try_element_at("places", F.lit(-1)).alias("last_word"),
        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")
