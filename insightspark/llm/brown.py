"""Language-model scores with Brown word classes.

Exchange clustering moves the most frequent words between classes as long as the classes of
neighbouring words predict each other better.  Every other training word then gets the class
whose words have the most likely neighbours, from counts of the classes before and after it.
A token's probability is that of its class after the class before it, times that of the word
within its class.  Words never seen are a class of their own, which takes its neighbours from
words seen once.

Counts are taken over all training texts by Spark.  Only the most frequent words, a bounded
number, are broadcast; the counts and classes of all others meet the texts' words in joins.

Texts are lower-cased, split at white space and closed by an end token.  A null or empty text
has only that token.  Rows without an id are scored, but never learned from.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from insightspark.llm import fragments as fr
from insightspark.llm import words as w

CLASSES = 24
#: Words that exchange clustering moves; their pair counts make a table of this size squared.
CLUSTERED_WORDS = 1_000
#: Words whose counts and classes are broadcast at most.
FREQUENT_WORDS = 100_000
#: Times that the clustering goes over all words at most.
SWEEPS = 6

_END = np.uint64(0x5DEECE66D1234567)
#: Besides the clustered classes: that of the end token, and that of words without a class.
_LAST, _NEW = CLASSES, CLASSES + 1
_SIZE = CLASSES + 2
#: A word's kind is twice its class, plus one if it was seen once.
_KINDS = 2 * _SIZE


@dataclass
class Words:
    """Counts and kinds of the frequent words, in the order of their hashes."""

    words: np.ndarray
    counts: np.ndarray
    kinds: np.ndarray


@dataclass
class Model:
    """Frequent words, log10 chances of each class after each other one, and tokens per class."""

    frequent: Words
    follows: np.ndarray
    per_class: np.ndarray
    tokens: int
    types: int


def _tokens(texts: w.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words, each text closed by an end token, and where texts begin."""
    words = w.split_words(w.Texts(w.FOLD[texts.data], texts.offsets, texts.row))
    return np.insert(words.hashes, words.offsets[1:], _END), words.offsets + np.arange(len(words.offsets))


def _token_counts(docs: DataFrame) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (tokens,) in fr.blocks(batches, lambda texts, ids: (_tokens(texts)[0],)):
            found, counts = np.unique(tokens, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], names=["word", "n"])

    return docs.mapInArrow(rows, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _places(words: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Place of each token in the sorted words, or their number if it is not there."""
    if not len(words):
        return np.zeros(len(tokens), dtype=np.int64)
    at = np.minimum(np.searchsorted(words, tokens), len(words) - 1)
    return np.where(words[at] == tokens, at, len(words))


def _pair_counts(docs: DataFrame, words: np.ndarray) -> np.ndarray:
    """How often each word follows each other one; all words that are not given count as one."""
    size = len(words) + 1

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, dtype=np.int64)
        end = int(_places(words, np.array([_END]))[0])
        for batch in batches:
            for texts in w.pieces(batch.column("text")):
                tokens, offsets = _tokens(texts)
                own = _places(words, tokens)
                # Before the first word of a text stands the end of another one.
                before = np.append(end, own[:-1])
                before[offsets[:-1]] = end
                total += np.bincount(before * size + own, minlength=size * size)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["pair", "n"])

    counts = np.zeros(size * size, dtype=np.int64)
    found = docs.mapInArrow(rows, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts[found.column("pair").to_numpy()] = found.column("n").to_numpy()
    return counts.reshape(size, size)


def _entropy(values: np.ndarray) -> np.ndarray:
    return values * np.log(np.maximum(values, 1))


def exchange(pairs: np.ndarray, order: np.ndarray, classes: int, sweeps: int) -> np.ndarray:
    """Class of each word; the last row of ``pairs`` stands for all other words and keeps a class of its own.

    ``order`` lists the words by frequency.  Ties go to the class with the smaller number.
    """
    size = len(pairs)
    own = np.full(size, classes)
    own[order] = np.arange(len(order)) % classes
    follow = np.zeros((size, classes + 1))  # how often a word of each class follows the word
    lead = np.zeros((size, classes + 1))  # how often one stands before it
    for c in range(classes + 1):
        follow[:, c], lead[:, c] = pairs[:, own == c].sum(axis=1), pairs[own == c].sum(axis=0)
    table = np.stack([follow[own == c].sum(axis=0) for c in range(classes + 1)])
    for _ in range(sweeps):
        moved = 0
        for word in order:
            old, after, before, twice = own[word], follow[word].copy(), lead[word].copy(), pairs[word, word]
            after[old] -= twice
            before[old] -= twice
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= twice
            rows, columns = table.sum(axis=1), table.sum(axis=0)
            gain = (_entropy(table + after) - _entropy(table)).sum(axis=1) + (_entropy(table.T + before) - _entropy(table.T)).sum(axis=1)
            both = np.diag(table)
            gain += _entropy(both + after + before + twice) - _entropy(both + after) - _entropy(both + before) + _entropy(both)
            gain -= _entropy(rows + after.sum() + twice) - _entropy(rows)
            gain -= _entropy(columns + before.sum() + twice) - _entropy(columns)
            new = int(np.argmax(gain[:classes]))
            if gain[new] <= gain[old] + 1e-6:
                new = old
            table[new] += after
            table[:, new] += before
            table[new, new] += twice
            if new != old:
                moved += 1
                own[word] = new
                follow[:, old] -= pairs[:, word]
                follow[:, new] += pairs[:, word]
                lead[:, old] -= pairs[word]
                lead[:, new] += pairs[word]
        if not moved:
            break
    return own


def _core(docs: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The most frequent words, their classes and that of all others, and how often classes follow each other."""
    top = _token_counts(docs).orderBy(F.desc("n"), "word").limit(CLUSTERED_WORDS).toArrow()
    words = np.unique(np.append(top.column("word").to_numpy().view(np.uint64), _END))
    pairs = _pair_counts(docs, words)
    end = int(_places(words, np.array([_END]))[0])
    frequent = np.argsort(-pairs[:-1].sum(axis=1), kind="stable")
    own = exchange(pairs, frequent[frequent != end], CLASSES, SWEEPS)
    own[end], own[-1] = _LAST, _NEW
    member = np.eye(_SIZE)[own]
    return words, own, member.T @ pairs @ member


def _word_kinds(docs: DataFrame) -> DataFrame:
    """Count and kind of every word."""
    core, classes, table = _core(docs)

    def read(texts: w.Texts, ids: np.ndarray) -> tuple[np.ndarray, ...]:
        tokens, offsets = _tokens(texts)
        own = classes[_places(core, tokens)]
        before, after = np.append(_LAST, own[:-1]), np.append(own[1:], _LAST)
        before[offsets[:-1]] = after[offsets[1:] - 1] = _LAST
        return tokens, before, after

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens, before, after in fr.blocks(batches, read):
            words, at = np.unique(tokens, return_inverse=True)
            found, n = np.unique(np.concatenate([at * _KINDS + before, at * _KINDS + _SIZE + after]), return_counts=True)
            columns = [pa.array(words[found // _KINDS].view(np.int64)), pa.array(found % _KINDS, pa.int32()), pa.array(n)]
            yield pa.RecordBatch.from_arrays(columns, names=["word", "side", "n"])

    # Chances of a class before and after the words of each class; whole numbers add up alike in any order.
    table = table + 0.1
    chances = np.concatenate([table / table.sum(axis=0), (table / table.sum(axis=1, keepdims=True)).T])[:, :CLASSES]
    chances = np.round(np.log(chances) * (1 << 20)).astype(np.int64)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            near, words = batch.column("near"), batch.column("word").to_numpy()
            starts = near.offsets.to_numpy()[:-1] - near.offsets[0].as_py()
            side, n = (near.flatten().field(name).to_numpy() for name in ("side", "n"))
            best = np.add.reduceat(n[:, None] * chances[side], starts).argmax(axis=1)
            place = _places(core, words.view(np.uint64))
            own = np.where(place < len(core), classes[place], best)
            total = np.add.reduceat(np.where(side < _SIZE, n, 0), starts)
            yield pa.RecordBatch.from_arrays([batch.column("word"), pa.array(total), pa.array(2 * own + (total == 1), pa.int32())], names=["word", "n", "kind"])

    sides = docs.mapInArrow(neighbours, "word long, side int, n long").groupBy("word", "side").agg(F.sum("n").alias("n"))
    return sides.groupBy("word").agg(F.collect_list(F.struct("side", "n")).alias("near")).mapInArrow(choose, "word long, n long, kind int")


def _neighbour_kinds(frequent: Words, tokens: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place of each token among the frequent words, its kind and the kind before it; -1 is left to a join."""
    place = _places(frequent.words, tokens)
    own = np.append(frequent.kinds, -1)[place]
    before = np.append(2 * _LAST, own[:-1])
    before[offsets[:-1]] = 2 * _LAST
    return place, own, before


def _open_keys(tokens: np.ndarray, own: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens that need a join for their own kind or the one before, and the two words to join by.

    Where a kind is known, the key is spread, so that a frequent word's rows don't meet in one task.
    """
    at = np.flatnonzero((own < 0) | (before < 0))
    first, second = tokens[at - 1], tokens[at]
    return at, np.where(before[at] < 0, first, w.mix(second)), np.where(own[at] < 0, second, w.mix(first))


def _with_kinds(pairs: DataFrame, table: DataFrame) -> DataFrame:
    """Settles the kinds that were left open, and adds the count of words whose own kind was."""
    first = table.select(F.col("word").alias("first"), F.col("kind").alias("first_kind"))
    second = table.select(F.col("word").alias("second"), F.col("kind").alias("second_kind"), F.col("n").alias("seen"))

    def settled(known: str, found: str) -> Column:
        return F.when(F.col(known) >= 0, F.col(known)).otherwise(F.coalesce(found, F.lit(2 * _NEW)))

    joined = pairs.join(first, "first", "left").join(second, "second", "left")
    kinds = {"before": settled("before", "first_kind"), "own": settled("own", "second_kind"), "seen": F.when(F.col("own") < 0, F.col("seen"))}
    return joined.withColumns(kinds)


def _kind_pairs(docs: DataFrame, frequent: Words, table: DataFrame) -> np.ndarray:
    """How often a word of each kind follows one of each other kind."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, names = np.zeros(_KINDS * _KINDS, dtype=np.int64), ["first", "second", "before", "own", "n"]
        for batch in batches:
            for texts in w.pieces(batch.column("text")):
                tokens, offsets = _tokens(texts)
                _, own, before = _neighbour_kinds(shared.value, tokens, offsets)
                at, first, second = _open_keys(tokens, own, before)
                closed = (own >= 0) & (before >= 0)
                total += np.bincount(before[closed] * _KINDS + own[closed], minlength=len(total))
                columns = [pa.array(x.view(np.int64)) for x in (first, second)] + [pa.array(x[at], pa.int32()) for x in (before, own)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(np.ones(len(at), dtype=np.int64))], names=names)
        at = np.flatnonzero(total)
        spread = pa.array(w.mix(at.astype(np.uint64)).view(np.int64))
        yield pa.RecordBatch.from_arrays([spread, spread, pa.array(at // _KINDS, pa.int32()), pa.array(at % _KINDS, pa.int32()), pa.array(total[at])], names=names)

    pairs = _with_kinds(docs.mapInArrow(rows, "first long, second long, before int, own int, n long"), table)
    found = pairs.groupBy("before", "own").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros((_KINDS, _KINDS), dtype=np.int64)
    counts[found.column("before").to_numpy(), found.column("own").to_numpy()] = found.column("n").to_numpy()
    return counts


def learn(docs: DataFrame) -> tuple[Model, DataFrame]:
    """The model, and the stored count and kind of every word."""
    table = fr.store(_word_kinds(docs), "words")
    total = table.agg(F.sum("n").alias("n"), F.count("*").alias("types")).first()
    top = table.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    words = top.column("word").to_numpy().view(np.uint64)
    order = np.argsort(words)
    frequent = Words(words[order], *(top.column(name).to_numpy()[order] for name in ("n", "kind")))
    pairs = _kind_pairs(docs, frequent, table).reshape(_SIZE, 2, _SIZE, 2)
    follows = pairs.sum(axis=(1, 3)) + 0.1
    # Words never seen stand where words seen once do.
    follows[:, _NEW] += pairs[..., 1].sum(axis=(1, 2))
    follows[_NEW] += pairs[:, 1].sum(axis=(0, 2))
    follows[_NEW, _NEW] = pairs[:, 1, :, 1].sum() + 0.1
    follows = np.log10(follows / follows.sum(axis=1, keepdims=True))
    return Model(frequent, follows, pairs.sum(axis=(0, 1, 3)), total["n"] or 0, total["types"]), table


def _text_parts(docs: DataFrame, model: Model) -> DataFrame:
    """Per text a row with what the broadcast words settle, and one for each token that needs a word beyond them."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        within = np.append(np.log10(m.frequent.counts / m.per_class[m.frequent.kinds // 2]), 0.0)
        base = np.append(np.log10((m.frequent.counts + 0.5) / (m.tokens + 0.5 * (m.types + 1))), 0.0)
        for batch in batches:
            for texts in w.pieces(batch.column("text")):
                tokens, offsets = _tokens(texts)
                place, own, before = _neighbour_kinds(m.frequent, tokens, offsets)
                at, first, second = _open_keys(tokens, own, before)
                after = m.follows[before // 2, own // 2]
                after[at] = 0.0
                sums = [w.span_totals(x, offsets) for x in (base[place], after + within[place])]
                known = w.span_totals(own >= 0, offsets)
                ids = batch.column("row").slice(texts.row, len(texts))
                text = np.repeat(np.arange(len(texts)), np.diff(offsets))[at]
                # Rows of whole texts meet no word; spread keys keep them from meeting in one task.
                spread, whole, zero = w.mix(np.arange(texts.row, texts.row + len(texts), dtype=np.uint64)), np.zeros(len(texts), dtype=np.int64), np.zeros(len(at))
                columns = [
                    pa.concat_arrays([ids, ids.take(pa.array(text))]),
                    pa.array(np.repeat([True, False], [len(texts), len(at)])),
                    *[pa.array(np.concatenate([spread, x]).view(np.int64)) for x in (first, second)],
                    *[pa.array(np.concatenate([whole, x[at]]), pa.int32()) for x in (before, own)],
                    *[pa.array(np.concatenate([x, np.zeros(len(at), dtype=np.int64)])) for x in (np.diff(offsets), known)],
                    *[pa.array(np.concatenate([x, zero])) for x in sums],
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["row", "whole", "first", "second", "before", "own", "n", "known", "base", "score"])

    kinds = "row long, whole boolean, first long, second long, before int, own int, n long, known long, base double, score double"
    return docs.select("row", "text").mapInArrow(rows, kinds).withColumn("open", F.col("own") < 0)


def text_scores(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Per id: tokens, those known from training, all training tokens, and log10 probabilities.

    ``base_score`` is that of smoothed single words, ``score`` that of the class model.  Rows
    that repeat an id are scored together, as are rows without one.
    """
    training = training.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    model, table = learn(training)
    parts = _with_kinds(_text_parts(docs.select(F.col("doc_id").cast("long").alias("row"), "text"), model), table)
    seen, own, before = F.col("seen"), F.floor(F.col("own") / 2).cast("int"), F.floor(F.col("before") / 2).cast("int")
    rest = F.log10((F.coalesce(seen, F.lit(0)) + 0.5) / F.lit(model.tokens + 0.5 * (model.types + 1)))
    follows, per_class = F.lit(model.follows.ravel().tolist()), F.lit(model.per_class.tolist())
    chance = F.get(follows, before * _SIZE + own) + F.coalesce(F.log10(seen / F.get(per_class, own)), F.lit(0.0))
    return (
        parts.groupBy(F.col("row").alias("doc_id"))
        .agg(
            F.sum("n").alias("n_tokens"),
            F.sum(F.when(seen > 0, 1).otherwise(F.col("known"))).alias("n_known"),
            F.sum(F.when(F.col("open"), rest).otherwise(F.col("base"))).alias("base_score"),
            F.sum(F.when(F.col("whole"), F.col("score")).otherwise(chance)).alias("score"),
        )
        .withColumn("train_tokens", F.lit(model.tokens).cast("long"))
    )
