"""Main text of web pages, found by tag-path ratios.

A page is read as blocks of text, each with the path of block tags from the root to it.
Paths whose blocks hold long, punctuated text are content; menus and captions have short
blocks without sentences.  Each path's text length and punctuation per block are smoothed
over neighbouring blocks and fused to one score.  Ids are no part of a path, so sections
that differ by id alone are scored together.

The container of the main text is the article or main element on the best path.  On pages
without one it is the lowest element that holds nearly all punctuated text.  Blocks inside the
container or on a path with a high score are kept, as are headings right above these.

Parts that are marked as navigation, advertising, forms, comments and the like never count.  A
class marks a part by what it names last, so ``acme-sidebar`` is a side part and ``related-work`` is
none.  Ids, and classes inside an article, must name nothing else, since many are made from
headings; ids of headings and paragraphs are not looked at.
A null or empty page has an empty text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
SKIPPED = frozenset("aside button canvas dialog footer form head iframe menu nav noscript object option script select style svg template textarea title".split())
#: Elements that an opening tag of the same group closes.
CLOSES_ITSELF = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
LISTS = frozenset("dl ol table ul".split())
#: Words in class, id or role that mark a part as no main text.
SIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertisements advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disqus footer masthead menu menus modal nav navbar navigation newsletter notice popup promo promos promotion related replies reply "
    "share sharing sidebar social sponsor sponsored sponsors subscribe toolbar widget widgets".split()
)
#: Words that say where or how a part is shown, not what it is.
LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box buttons container content footer form global group header icons inner item items left links list main mobile "
    "outer page panel post posts primary right row secondary section signup site slot stories top unit wrap wrapper".split()
) - SIDE_WORDS
NAME_PART = re.compile(r"[A-Z]?[^\W\dA-Z_]+|[A-Z]+")
PUNCTUATION = re.compile(r"[.,;:!?。，！？…]")
#: A path whose score reaches this part of the best one is content as well.
CONTENT_SHARE = 0.5
#: Share of a page's punctuated text that its container holds at least, if no element is marked as such.
CONTAINER_SHARE = 0.9
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())


def names_side_part(name: str, alone: bool) -> bool:
    """Whether a class, id or role names a side part: by its last telling word, or ``alone`` by all of these."""
    told = [part for part in map(str.lower, NAME_PART.findall(name)) if part not in LAYOUT_WORDS]
    return bool(told) and all(part in SIDE_WORDS for part in (told if alone else told[-1:]))


class _Blocks(HTMLParser):
    """Blocks of text with their tag paths and the numbers of the elements on these, in page order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int]] = []
        self.blocks: list[tuple[tuple[str, ...], tuple[int, ...], str]] = []
        self.elements = 0
        self.held: list[str] = []

    def end_block(self) -> None:
        text = " ".join("".join(self.held).split())
        self.held = []
        if text:
            above = [(tag, number) for tag, _, number in self.open if tag.partition(".")[0] not in INLINE]
            self.blocks.append((tuple(tag for tag, _ in above), tuple(number for _, number in above), text))

    def skipping(self) -> bool:
        return bool(self.open) and self.open[-1][1]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.held.append(" " if tag in {"br", "img"} else "")
            if tag == "hr":
                self.end_block()
            return
        if tag not in INLINE:
            self.end_block()
            self._close({"p"}, LISTS)
            self._close(CLOSES_ITSELF.get(tag, set()), LISTS)
        kind = " ".join(value for name, value in attrs if name in {"class", "role"} and value)
        inside = {name.partition(".")[0] for name, _, _ in self.open}
        within = bool(inside & {"article", "main"})
        header = tag == "header" and not within
        own_id = [] if tag in HEADINGS or tag == "p" else [value for name, value in attrs if name == "id" and value]
        marked = any(names_side_part(name, within) for name in kind.split()) or any(names_side_part(name, True) for name in own_id)
        side = tag not in {"html", "body", "article", "main"} and marked
        self.elements += 1
        self.open.append((f"{tag}.{kind}" if kind else tag, self.skipping() or tag in SKIPPED or header or side, self.elements))

    def _close(self, tags: set[str], until: frozenset[str]) -> None:
        for place in range(len(self.open) - 1, -1, -1):
            name = self.open[place][0].partition(".")[0]
            if name in tags:
                del self.open[place:]
                return
            if name in until:
                return

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        self._close({tag}, frozenset() if tag not in INLINE else frozenset({"p", "div", "article", "td", "li"}))

    def handle_data(self, data: str) -> None:
        if not self.skipping():
            self.held.append(data)


def blocks_of(page: str) -> list[tuple[tuple[str, ...], tuple[int, ...], str]]:
    """Blocks of text that may be main text, with their tag paths and elements."""
    reader = _Blocks()
    reader.feed(page)
    reader.close()
    reader.end_block()
    return reader.blocks


def _container(elements: list[tuple[int, ...]], weights: list[int]) -> set[int]:
    """Blocks in the lowest element that holds nearly all of the weight."""
    inside, depth, least = list(range(len(elements))), 0, CONTAINER_SHARE * sum(weights)
    while True:
        held: dict[int, int] = defaultdict(int)
        for at in inside:
            if len(elements[at]) > depth + 1:
                held[elements[at][depth]] += weights[at]
        child = max(held, key=held.__getitem__, default=None)
        if child is None or held[child] < least:
            return set(inside)
        inside = [at for at in inside if len(elements[at]) > depth and elements[at][depth] == child]
        depth += 1


def main_text(page: str) -> str:
    """The main text of a page, one line per block."""
    blocks = blocks_of(page)
    lengths: dict[tuple[str, ...], list[float]] = defaultdict(list)
    marks: dict[tuple[str, ...], list[float]] = defaultdict(list)
    size = [len(text) for _, _, text in blocks]
    dots = [len(PUNCTUATION.findall(text)) for _, _, text in blocks]
    for at, (path, _, _) in enumerate(blocks):
        near = range(max(at - 1, 0), min(at + 2, len(blocks)))
        lengths[path].append((size[at] + sum(size[i] for i in near) / len(near)) / 2)
        marks[path].append((dots[at] + sum(dots[i] for i in near) / len(near)) / 2)
    score = {path: sum(v) / len(v) * (1 + sum(marks[path]) / len(v)) for path, v in lengths.items()}
    if not score:
        return ""
    total = {path: score[path] * len(lengths[path]) for path in score}
    best = max(total, key=total.__getitem__)
    floor = CONTENT_SHARE * score[best]
    for at, name in enumerate(best):
        if name.partition(".")[0] in {"article", "main"}:
            container = best[: at + 1]
            return "\n".join(text for path, _, text in blocks if path[: len(container)] == container or score[path] >= floor)
    punctuated = [n if marked else 0 for n, marked in zip(size, dots, strict=True)]
    kept = _container([elements for _, elements, _ in blocks], punctuated if any(punctuated) else size)
    kept |= {at for at, (path, _, _) in enumerate(blocks) if score[path] >= floor}
    for at in range(len(blocks) - 2, -1, -1):
        path, elements, _ = blocks[at]
        if at + 1 in kept and path and path[-1].partition(".")[0] in HEADINGS and blocks[at + 1][1][: len(elements) - 1] == elements[:-1]:
            kept.add(at)
    return "\n".join(blocks[at][2] for at in sorted(kept))


def extract(pages: DataFrame) -> DataFrame:
    """Per page: its id, address, main text and the text's length."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                own = batch.slice(start, 200)
                texts = [main_text(page.as_py()) if page.is_valid else "" for page in own.column("html")]
                yield pa.RecordBatch.from_arrays([own.column("page_id"), own.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    return pages.mapInArrow(rows, "page_id long, url string, text string").withColumn("n_chars", F.char_length("text").cast("long"))
