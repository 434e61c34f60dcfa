"""Main text of web pages by tag-path ratios.

Text length and punctuation are summed for every path of tags from the root to
a text. Paths of running prose have long, punctuated texts; paths of menus and
notices have many short ones. The ratios are smoothed along the page, fused,
and compared with a threshold that follows the page itself. The elements around
the chosen texts are the article. Lists of links and of comments at its end are
told by their paths' share of links and by items made of several blocks.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .texts import text_bytes

# Elements without text of the page's own.
_SILENT = frozenset("script style noscript template head title svg math iframe object canvas audio video".split())
# Elements around the article or beside it.
_FURNITURE = frozenset("nav footer aside form button select textarea dialog menu".split())
# Words of class and id attributes that mark furniture.
_HINTS = frozenset((
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer masthead menu modal nav navbar navigation newsletter notice popup promo related replies share "
    "sharing sidebar social sponsor sponsored subscribe toolbar widget").split())
# Longer words also mark furniture as the beginning of a name, as in "commentlist".
_HINT_STARTS = tuple(h for h in sorted(_HINTS) if len(h) >= 7)
_LISTS = frozenset(("ul", "ol", "dl"))
_ITEMS = frozenset(("li", "dt"))
_HEADINGS = frozenset(("h2", "h3", "h4", "h5", "h6"))
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements inside a line of text; all others begin and end a block.
_INLINE = frozenset((
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr").split())
# An opening tag of the first kind closes an open element of the second kinds.
_CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"),
           "th": ("td", "th"), "option": ("option",)}
_ENDS_P = frozenset((
    "address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main "
    "menu nav ol p pre section table ul").split())
_ROOTS = frozenset(("article", "main"))
# Elements too small to be a part of the page by themselves.
_PIECES = _INLINE | frozenset(
    "p li ul ol dl dt dd table thead tbody tfoot tr td th blockquote pre figure figcaption header h1 h2 h3 h4 h5 h6".split())

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|textarea|title|noscript|iframe)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<[!?][^>]*>|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)>", re.S | re.I)
_MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_PUNCTUATION = re.compile(r"[.,;:!?、。，]")


@dataclass
class Element:
    tag: str
    parent: int
    path: int  # number of the path of tags from the root
    furniture: bool
    hinted: bool  # a class, id or role of its own speaks of furniture
    root: int  # the innermost <article> or <main> around it, itself included; 0 for none
    part: int  # the innermost element around it that holds whole blocks
    listed: int  # the outermost list around it within its root; 0 for none


@dataclass
class Block:
    text: str
    element: int
    linked: int


def parse(page: str) -> tuple[list[Element], list[Block]]:
    """Elements of a page, each with its path of tags, and the blocks of text that lie in them."""
    elements, blocks = [Element("", -1, 0, False, False, 0, 0, 0)], []
    paths: dict[tuple[int, str], int] = {}
    open_, open_tags, parts, linked, at = [0], Counter(), [], 0, 0

    def end_block(element: int) -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append(Block(text, element, linked))
        parts.clear()
        linked = 0

    def block_element() -> int:
        return next((i for i in reversed(open_) if elements[i].tag not in _INLINE), 0)

    def close(to: int) -> None:
        if any(elements[i].tag not in _INLINE for i in open_[to:]):
            end_block(block_element())
        open_tags.subtract(elements[i].tag for i in open_[to:])
        del open_[to:]

    def last(tags: tuple[str, ...], within: tuple[str, ...]) -> int | None:
        for place in range(len(open_) - 1, 0, -1):
            if elements[open_[place]].tag in tags:
                return place
            if elements[open_[place]].tag in within:
                return None
        return None

    for token in _TOKEN.finditer(page):
        if token.start() > at:
            parts.append(page[at:token.start()])
            if any(elements[i].tag == "a" for i in open_[-3:]):
                linked += token.start() - at
        at = token.end()
        if not token["tag"]:
            continue
        tag = token["tag"].lower()
        if token["end"]:
            place = last((tag,), ()) if open_tags[tag] else None
            if place is not None:
                close(place)
            elif tag not in _INLINE:
                end_block(block_element())
            continue
        if tag in _ENDS_P and (place := last(("p",), ("td", "th", "li", "div", "section", "article", "button"))):
            close(place)
        elif tag in _CLOSES and (place := last(_CLOSES[tag], ("ul", "ol", "dl", "table", "select"))):
            close(place)
        if tag not in _INLINE:
            end_block(block_element())
        if tag == "br":
            parts.append(" ")
        if tag in _VOID or token["rest"].endswith("/") and tag not in _ENDS_P:
            continue
        parent = elements[open_[-1]]
        names = {w for value in _MARKS.findall(token["rest"]) for w in re.split(r"[^a-z0-9]+", value.lower())}
        furniture = parent.furniture or tag in _SILENT or tag in _FURNITURE or (tag == "header" and not parent.root)
        hinted = tag not in ("html", "body") and any(w in _HINTS or w.startswith(_HINT_STARTS) for w in names)
        new = len(elements)
        elements.append(Element(
            tag, open_[-1], paths.setdefault((parent.path, tag), len(paths) + 1), furniture, hinted,
            new if tag in _ROOTS else parent.root, parent.part if tag in _PIECES else new,
            0 if tag in _ROOTS else parent.listed or (new if tag in _LISTS else 0)))
        open_.append(new)
        open_tags[tag] += 1
    parts.append(page[at:])
    end_block(block_element())
    return elements, blocks


def path_scores(elements: list[Element], blocks: list[Block]) -> list[float]:
    """Fused ratio of text and punctuation of every block's tag path, lowered where its neighbours have less."""
    length, marks, count = defaultdict(int), defaultdict(int), defaultdict(int)
    for b in blocks:
        path = elements[b.element].path
        length[path] += max(0, len(b.text) - b.linked)
        marks[path] += len(_PUNCTUATION.findall(b.text))
        count[path] += 1
    raw = [length[p] / count[p] * (1 + marks[p] / count[p]) for p in (elements[b.element].path for b in blocks)]
    padded = [raw[0], *raw, raw[-1]]
    return [min(padded[i + 1], (padded[i] + 2 * padded[i + 1] + padded[i + 2]) / 4) for i in range(len(raw))]


def part_of(elements: list[Element], block: Block) -> int:
    """The innermost <article> or <main> around a block; without one, the innermost element that holds whole blocks."""
    return elements[block.element].root or elements[block.element].part


def without_tail(elements: list[Element], blocks: list[Block]) -> list[Block]:
    """The blocks of one part without the links and comments at its end.

    Texts at the end go if more than half of what their tag path holds is
    links, and lists if their items have several blocks each, as comments with
    their authors do. A heading goes with what it stood over. A part that
    would lose everything stays whole.
    """
    linked, length = defaultdict(int), defaultdict(int)
    for b in blocks:
        path = elements[b.element].path
        linked[path] += min(b.linked, len(b.text))
        length[path] += len(b.text)
    items: dict[int, set[int]] = defaultdict(set)
    held: dict[int, int] = defaultdict(int)
    for b in blocks:
        listed = elements[b.element].listed
        if listed:
            at = b.element
            while at != listed and elements[at].tag not in _ITEMS:
                at = elements[at].parent
            items[listed].add(at)
            held[listed] += 1
    end = len(blocks)
    while end:
        e = elements[blocks[end - 1].element]
        links = 2 * linked[e.path] > length[e.path]
        comments = e.listed and held[e.listed] >= 2 * len(items[e.listed])
        if not links and not comments and not (e.tag in _HEADINGS and end < len(blocks)):
            break
        end -= 1
    return blocks[:end] or blocks


def without_hinted(elements: list[Element], blocks: list[Block]) -> list[Block]:
    """Blocks outside elements whose names speak of furniture.

    An element that holds most of the high-scoring text stays, unless it is a
    single block beside others, as a notice is on a page with a short article.
    """
    if not any(e.hinted for e in elements):
        return blocks
    scores = path_scores(elements, blocks)
    mean = sum(scores) / len(scores)
    held, count = [0] * len(elements), [0] * len(elements)
    for b, score in zip(blocks, scores):
        held[b.element] += max(0, len(b.text) - b.linked) if score >= mean / 2 else 0
        count[b.element] += 1
    for at in range(len(elements) - 1, 0, -1):  # children come last
        held[elements[at].parent] += held[at]
        count[elements[at].parent] += count[at]
    dropped: list[bool] = []
    for at, e in enumerate(elements):  # parents come first
        stays = 2 * held[at] > held[0] and (count[at] > 1 or count[at] == count[0])
        dropped.append(e.hinted and not stays or at > 0 and dropped[e.parent])
    return [b for b in blocks if not dropped[b.element]]


def main_blocks(page: str) -> list[str]:
    """Texts of the article's blocks in page order."""
    elements, blocks = parse(page)
    blocks = [b for b in blocks if not elements[b.element].furniture]
    blocks = without_hinted(elements, blocks) if blocks else []
    if not blocks:
        return []
    scores = path_scores(elements, blocks)
    mean = sum(scores) / len(scores)
    parts = [part_of(elements, b) for b in blocks]
    chosen = {part for part, score in zip(parts, scores) if score >= mean / 2}
    inside: dict[int, list[Block]] = defaultdict(list)
    for b, part in zip(blocks, parts):
        inside[part].append(b)
    kept = {id(b) for part in chosen for b in without_tail(elements, inside[part])}
    return [b.text for b in blocks if id(b) in kept]


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, blocks) of every row of ``pages`` (page_id, url, html).

    A null or empty page, and one of furniture only, has no blocks. Repeated
    rows are read each.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [main_blocks(h.decode()) for h in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found, pa.list_(pa.string()))],
                names=["page_id", "url", "blocks"])

    return pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"),
                        text_bytes("html").alias("html")).mapInArrow(
        run, "page_id long, url string, blocks array<string>")


def page_main_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page, one line for each block."""
    text = F.array_join("blocks", "\n")
    return extract(read_table(spark, root, "pages")).select(
        "page_id", "url", text.alias("text"), F.length(text).cast("bigint").alias("n_chars"))
