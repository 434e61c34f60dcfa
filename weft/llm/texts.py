"""Words of raw texts inside Arrow tasks, and folds of ids.

Texts travel to Python as UTF-8 bytes. Lower-casing and splitting bytes is
fast and touches ASCII only, so letters outside A-Z keep their case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-cases A-Z and blanks every ASCII character but letters and digits.
_PLAIN = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)


def text_bytes(column: str | Column = "text") -> Column:
    """The text as UTF-8 bytes; null counts as empty."""
    text = F.col(column) if isinstance(column, str) else column
    return F.coalesce(text.cast("string"), F.lit("")).cast("binary")


def spaced_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of anything but ASCII white space."""
    return text.lower().split()


def plain_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(_PLAIN).split()


class WordIds(dict):
    """64-bit ids of words, remembered while they recur."""

    limit = 300_000

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > self.limit:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """The same ids as ``WordIds`` gives, not remembered: faster where many words are rare."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(ids: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` ids; a shorter sequence is one run."""
    size = min(size, len(ids))
    if not size:
        return ids
    count = len(ids) - size + 1
    out = np.zeros(count, np.uint64)
    for k in range(size):
        out = (out ^ ids[k:k + count]) * _MIX
        out ^= out >> np.uint64(32)
    return out


def chunks(texts: list[bytes], size: int = 4 << 20) -> Iterator[tuple[int, int]]:
    """Bounds of runs of texts of about ``size`` bytes, so that a task's arrays stay small."""
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text)
        if held >= size:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def in_fold(column: str, folds: int, fold: int) -> Column:
    """True for rows whose crc32 of the column's text leaves ``fold``; null is never in a fold."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % folds == fold, F.lit(False))
