"""Filter interaction audit: what each filter removes, in every order in which the filters can run.

Spark reduces each part of the corpus to the counts of its failure masks, that is, of the sets of
filters that a document fails.  From these counts each part gets a decision diagram.  A level
of the diagram asks whether one filter fails, and a node carries the counts of the documents
below it.  An order of filters is an order of levels.  All orders are visited by exchanging two
neighbouring levels at a time, and the path on which every filter passes then gives the steps:
what stands beside the path at a level is what that step removes.

Parts are independent, and a part's diagram depends on the number of filters alone, so a part with
a third of all documents costs a task no more than any other.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from insightspark.llm.fragments import store

#: White space that parts words.
SPACE = " \t\n\x0b\f\r"
#: Letters of the filters that ``failure_counts`` applies.
FILTERS = "ABCDE"
COUNTS = ("docs", "good", "toxic")

STEPS = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


class Diagram:
    """Decision diagram of failure counts; equal nodes of a level are one.

    ``levels[i]`` lists the nodes of level i as pairs of nodes of the next level: where the filter
    passes, and where it fails.  ``weights[i]`` holds the counts below each node; those of the last
    level are the counts of the masks themselves.
    """

    def __init__(self, order: Sequence[str], counts: dict[int, tuple[int, ...]]) -> None:
        self.order = list(order)
        self.levels: list[list[tuple[int, int]]] = [[] for _ in order]
        none = (0,) * len(next(iter(counts.values())))
        leaves = [counts.get(mask, none) for mask in range(1 << len(order))]
        self.weights: list[list[tuple[int, ...]]] = [[] for _ in order] + [list(dict.fromkeys(leaves))]
        places = {leaf: i for i, leaf in enumerate(self.weights[-1])}
        below = [places[leaf] for leaf in leaves]
        # Bit i of a mask stands for filter i, so the last filter parts the masks into two halves.
        for level in reversed(range(len(order))):
            half = len(below) // 2
            below = self._share(level, list(zip(below[:half], below[half:], strict=True)))

    def _share(self, level: int, nodes: list[tuple[int, int]]) -> list[int]:
        """Set the nodes of a level, equal ones once, and return the place of each."""
        places = {node: i for i, node in enumerate(dict.fromkeys(nodes))}
        self.levels[level] = list(places)
        below = self.weights[level + 1]
        self.weights[level] = [tuple(map(sum, zip(below[passes], below[fails], strict=True))) for passes, fails in places]
        return [places[node] for node in nodes]

    def swap(self, level: int) -> None:
        """Exchange a level with the next one.  The levels above and below stay as they are."""
        lower = self.levels[level + 1]
        split = [(*lower[passes], *lower[fails]) for passes, fails in self.levels[level]]
        nodes = self._share(level + 1, [node for pp, pf, fp, ff in split for node in ((pp, fp), (pf, ff))])
        self.levels[level] = list(zip(nodes[::2], nodes[1::2], strict=True))
        self.order[level], self.order[level + 1] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[str, tuple[int, ...], tuple[int, ...]]]:
        """Along the path that passes every filter: the filter, what is left after it, what it removes."""
        node = 0
        for level, name in enumerate(self.order):
            node, fails = self.levels[level][node]
            yield name, self.weights[level + 1][node], self.weights[level + 1][fails]


def neighbour_swaps(n: int) -> Iterator[int]:
    """Places to swap with the next one so that n items pass through all their orders."""
    if n < 2:
        return
    down = True
    inner = neighbour_swaps(n - 1)
    while True:
        yield from reversed(range(n - 1)) if down else range(n - 1)
        place = next(inner, None)
        if place is None:
            return
        # The last item now stands first or last, so the others are one place further on or not.
        yield place + 1 if down else place
        down = not down


def order_steps(names: Sequence[str], counts: dict[int, tuple[int, ...]]) -> list[tuple]:
    """Rows of ``STEPS`` without the part, for the failure counts of one part.

    The first step of an order meets every document, so it removes all that its filter fails.
    The last one meets only those that pass all other filters.
    """
    names = list(names)
    # The diagram's first level is the mask's lowest bit.
    diagram = Diagram(names, counts)
    paths = [("".join(diagram.order), list(diagram.steps()))]
    for place in neighbour_swaps(len(names)):
        diagram.swap(place)
        paths.append(("".join(diagram.order), list(diagram.steps())))
    fails = {path[0][0]: path[0][2][0] for _, path in paths}
    alone = {path[-1][0]: path[-1][2][0] for _, path in paths}
    overall = dict.fromkeys(names, 0)
    for _, path in paths:
        for name, _, removed in path:
            overall[name] += removed[0]
    return [
        (order, step, kept[0], removed[0], fails[name] - removed[0], alone[name], removed[1], removed[2], overall[name])
        for order, path in paths
        for step, (name, kept, removed) in enumerate(path, 1)
    ]


def filter_steps(masks: DataFrame, names: Sequence[str] = FILTERS) -> DataFrame:
    """Steps of every order of the filters in every part.

    ``masks`` has the columns part, mask, docs, good and toxic; bit i of a mask is set where
    filter i fails.  Rows that repeat a part and mask are added up.  No row gives no row.
    """
    summed = masks.groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in COUNTS])
    # A part has at most as many masks as the filters have subsets.
    parts = summed.groupBy("part").agg(F.collect_list(F.struct("mask", *COUNTS)).alias("masks"))

    def expand(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [column.split()[0] for column in STEPS.split(", ")]
        for frame in frames:
            for part, found in zip(frame["part"], frame["masks"], strict=True):
                counts = {int(row["mask"]): tuple(int(row[c]) for c in COUNTS) for row in found}
                yield pd.DataFrame([(part, *row) for row in order_steps(names, counts)], columns=columns)

    return parts.mapInPandas(expand, STEPS)


def _mask(text: Column) -> Column:
    """Failures that a text shows by itself, as bits in the order of ``FILTERS``."""
    trimmed = F.btrim(text, F.lit(SPACE))
    words = F.split(trimmed, r"[\x09-\x0D\x20]+")
    n_words = F.when(trimmed == "", 0).otherwise(F.size(words))
    distinct = F.when(trimmed == "", 0).otherwise(F.size(F.array_distinct(words)))
    failures = [
        n_words < 50,
        100 * distinct < 65 * n_words,
        100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.char_length(text),
        text.rlike("[#$%&*|]"),
    ]
    return sum((F.when(fails, 1 << bit).otherwise(0) for bit, fails in enumerate(failures)), F.lit(0))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts of failure masks per source, for five filters of whole texts.

    A document fails A with under 50 words, B with under 65 percent distinct words, C with over 5
    percent capitals A-Z, D with any of ``#$%&*|``, and E if a document with a smaller id has the
    same text.  ``good`` and ``toxic`` count the documents that ``labels`` marks so.

    A null text is empty, and a null source is the empty one.  Rows without an id count as the
    last ones.  Rows that repeat an id are documents of their own; of those with one text all but
    one fail E.  Other columns are left alone.
    """
    text = F.coalesce("text", F.lit(""))
    marks = labels.groupBy("doc_id").agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic")
    )
    seen = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), _mask(text).alias("mask"), F.unhex(F.sha2(text, 256)).alias("digest"))
    seen = seen.join(marks.where("good + toxic > 0"), "doc_id", "left").fillna(0, ["good", "toxic"])
    seen = store(seen, "failures")
    # Every document is first counted as a copy.  Then the first one of each text is moved to where it belongs.
    first = seen.groupBy("digest").agg(F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "part", "mask", "good", "toxic")).alias("first"))
    first = first.select("first.part", "first.mask", F.lit(1).alias("docs"), "first.good", "first.toxic")
    copy = 1 << FILTERS.index("E")
    moved = first.select("part", (F.col("mask") + copy).alias("mask"), *[(-F.col(c)).alias(c) for c in COUNTS])
    return seen.select("part", (F.col("mask") + copy).alias("mask"), F.lit(1).alias("docs"), "good", "toxic").unionByName(first).unionByName(moved)


def filter_interplay(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Steps of all 120 orders of the five filters of ``failure_counts``, per source."""
    return filter_steps(failure_counts(docs, labels))
