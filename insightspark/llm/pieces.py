"""SentencePiece encoding and decoding with a byte-pair model, by vectorised merge rounds.

A text is cut before each word's leading space mark; no piece of a supported model
crosses that place, so words are encoded on their own, and a word that repeats within some
texts only once.  Their different words are merged together: the symbols lie in one flat
array, each round finds every word's best pair by a segmented minimum, merges it leftmost
first, and drops words that have no pair left.  Ids, digits and decoded bytes are gathered
from flat tables, so no Python object is made per word or id.

A round may merge all places of a word's best pair at once only if that can't create a
better pair; otherwise it merges the leftmost one.  The result is exactly the one that
merging one pair at a time gives.  Words are cut between letters that no piece holds side by
side, since no merge crosses such a place; so a very long word, such as encoded data, merges in
many places at once.

A null or empty text has no ids and decodes to an empty text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from insightspark.llm import words as w

MARK = "▁"
#: Bytes of different words that are merged together; a longer word is merged on its own.
MERGED_BYTES = 1 << 17
#: Texts whose white space is prepared at once.
PREPARED_ROWS = 512

_NONE = np.iinfo(np.int64).max


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of many spans, one span after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(sizes))


class Spelling:
    """Some bytes for each id, in one flat table."""

    def __init__(self, values: list[bytes]) -> None:
        self.data = np.frombuffer(b"".join(values), dtype=np.uint8)
        self.sizes = np.array([len(x) for x in values], dtype=np.int64)
        self.starts = _offsets(self.sizes)[:-1]

    def write(self, coded: Coded) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all ids, and where those of each text begin."""
        sizes = self.sizes[coded.ids]
        return self.data[_ranges(self.starts[coded.ids], sizes)], _offsets(sizes)[coded.offsets]


@dataclass
class Coded:
    """Ids of some texts, and where those of each text begin (one entry more than texts)."""

    ids: np.ndarray
    offsets: np.ndarray


class Pieces:
    """Vocabulary of a byte-pair model and the encoding of texts with it."""

    def __init__(self, path: str) -> None:
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        normal, trained = model.normalizer_spec, model.trainer_spec
        kinds = {kind: [i for i, p in enumerate(model.pieces) if p.type == kind] for kind in range(1, 7)}
        text = [p.piece for p in model.pieces]
        crossing = [p for p in text if MARK in p.lstrip(MARK)]
        ids = {text[i]: i for i in kinds[1]}
        if trained.model_type != 2 or not trained.byte_fallback or normal.precompiled_charsmap or crossing or kinds[4] or kinds[5] or MARK not in ids:
            raise ValueError("only byte-pair models with byte fallback, plain text and word-initial space marks are supported")
        self.prefix = normal.add_dummy_prefix
        if normal.remove_extra_whitespaces:
            raise ValueError("models that remove extra white space are not supported")
        self.size = len(text)
        values = {i: int(text[i][3:5], 16) for i in kinds[6]}
        self.bytes = np.zeros(256, dtype=np.int64)
        self.bytes[list(values.values())] = list(values)
        # The piece of each character, or -1 - code point for one without a piece.
        self.symbols = -1 - np.arange(0x110000)
        for piece in ids:
            if len(piece) == 1:
                self.symbols[ord(piece)] = ids[piece]
        self.symbols[ord(" ")] = ids[MARK]
        self.decoded = Spelling([bytes([values[i]]) if i in values else x.replace(MARK, " ").encode() for i, x in enumerate(text)])
        self.digits = Spelling([b"%d," % i for i in range(len(text))])
        self._set_pairs(ids, {i: model.pieces[i].score for i in kinds[1]})

    def _set_pairs(self, ids: dict[str, int], scores: dict[int, float]) -> None:
        """Each pair of pieces that joins to a piece, the order of joining and which joins are safe in bulk."""
        order = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
        pairs = [
            (ids[text[:cut]], ids[text[cut:]], piece, order[scores[piece]])
            for text, piece in ids.items()
            for cut in range(1, len(text))
            if text[:cut] in ids and text[cut:] in ids
        ]
        table = np.array(sorted(pairs), dtype=np.int64).reshape(-1, 4)
        self.keys, self.joined = table[:, 0] * self.size + table[:, 1], table[:, 2].copy()
        # The last rank stands for row -1: no pair.
        self.ranks = np.append(table[:, 3], _NONE)
        best = np.full(self.size, _NONE)
        np.minimum.at(best, table[:, 0], table[:, 3])
        np.minimum.at(best, table[:, 1], table[:, 3])
        self.beside = np.unique([ids[a] * self.size + ids[b] for text in ids for a, b in zip(text, text[1:], strict=False) if a in ids and b in ids])
        alone = np.bincount([order[s] for s in scores.values()], minlength=len(order)) == 1
        self.bulk = (best[self.joined] > table[:, 3]) & alone[table[:, 3]]

    def _pairs(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Row of the pair table for the symbols at these places and those after them in their word, or -1."""
        after = np.minimum(at + 1, len(symbols) - 1)
        left, right = symbols[at], symbols[after]
        wanted = left * self.size + right
        row = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where((self.keys[row] == wanted) & (left >= 0) & (right >= 0) & (owner[at] == owner[after]) & (at != after), row, -1)

    def _cuts(self, letters: np.ndarray) -> np.ndarray:
        """Which letters never join the one before them."""
        wanted = letters[:-1] * self.size + letters[1:]
        row = np.minimum(np.searchsorted(self.beside, wanted), len(self.beside) - 1)
        return np.append(True, (self.beside[row] != wanted) | (letters[:-1] < 0) | (letters[1:] < 0))[: len(letters)]

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of many words after all merges, and how many each word has left."""
        first = np.cumsum(lengths) - lengths
        begins = self._cuts(symbols)
        begins[first] = True
        owner, place = np.cumsum(begins), np.arange(len(symbols))
        out, left = symbols.copy(), np.zeros(len(symbols), dtype=bool)
        row = self._pairs(symbols, owner, place)
        while len(symbols):
            rank = self.ranks[row]
            begins = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            least = np.repeat(np.minimum.reduceat(rank, begins), np.diff(np.append(begins, len(symbols))))
            stays = least != _NONE
            ended = place[~stays]
            out[ended], left[ended] = symbols[~stays], True
            # Of overlapping places of one pair, as in a run of one letter, every second one merges.
            at = np.flatnonzero((rank == least) & stays)
            if not len(at):
                break
            run = np.flatnonzero(np.append(True, np.diff(at) != 1))
            nth = np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))
            leftmost = np.append(True, owner[at[1:]] != owner[at[:-1]])
            at = at[leftmost | (self.bulk[row[at]] & (nth % 2 == 0))]
            symbols[at] = self.joined[row[at]]
            stays[at + 1] = False
            at = np.cumsum(stays)[at] - 1
            symbols, owner, place, row = symbols[stays], owner[stays], place[stays], row[stays]
            # Only pairs with a merged symbol have changed.
            changed = np.concatenate([at, at[at > 0] - 1])
            row[changed] = self._pairs(symbols, owner, changed)
        return out[left], np.add.reduceat(left.astype(np.int64), first)

    def _spell_unknown(self, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put the pieces of its UTF-8 bytes for each character without a piece."""
        unknown = symbols < 0
        if not unknown.any():
            return symbols, sizes
        points = -1 - symbols[unknown]
        width = np.ones(len(symbols), dtype=np.int64)
        width[unknown] += (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
        out = np.repeat(symbols, width)
        coded = points.astype("<u4").tobytes().decode("utf-32-le").encode()
        out[np.repeat(unknown, width)] = self.bytes[np.frombuffer(coded, dtype=np.uint8)]
        return out, w.span_totals(width, _offsets(sizes))

    def _encode_words(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the words that lie at these spans of bytes, and how many each has."""
        ids, counts = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
        ends = np.cumsum(sizes)
        begin = 0
        while begin < len(starts):
            end = max(begin + 1, int(np.searchsorted(ends, ends[begin] - sizes[begin] + MERGED_BYTES, side="right")))
            own = data[_ranges(starts[begin:end], sizes[begin:end])]
            points = np.frombuffer(own.tobytes().decode().encode("utf-32-le"), dtype="<u4")
            lengths = w.span_totals((own & 0xC0) != 0x80, _offsets(sizes[begin:end]))
            found = self._spell_unknown(*self.merge(self.symbols[points], lengths))
            ids.append(found[0])
            counts.append(found[1])
            begin = end
        return np.concatenate(ids), np.concatenate(counts)

    @staticmethod
    def _distinct(texts: w.Texts, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """One place of each different word, and which of these each word equals.

        The words cover all bytes.  Each is compared with the first one of its hash; if they differ, it stands for itself.
        """
        _, first, word = np.unique(w.span_hashes(w.byte_sums(texts), starts, ends), return_index=True, return_inverse=True)
        sizes = ends - starts
        model = np.minimum(_ranges(starts[first][word], sizes), len(texts.data) - 1)
        wrong = w.span_totals(texts.data != texts.data[model], _offsets(sizes)) > 0
        apart = np.flatnonzero(wrong | (sizes != sizes[first][word]))
        word[apart] = len(first) + np.arange(len(apart))
        return np.append(first, apart), word

    def encode(self, column: pa.Array) -> Iterator[tuple[int, Coded]]:
        """Ids of the texts of a column, some texts at a time, each time with the row of the first one."""
        for at in range(0, len(column), PREPARED_ROWS):
            yield from ((at + row, coded) for row, coded in self._encode_some(column.slice(at, PREPARED_ROWS)))

    def _encode_some(self, column: pa.Array) -> Iterator[tuple[int, Coded]]:
        """``encode`` for few enough texts that copies of all of them are small."""
        texts = pc.replace_substring(pc.fill_null(column.cast(pa.large_string()), ""), MARK, " ")
        if self.prefix:
            space, empty = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
            texts = pc.if_else(pc.equal(texts, empty), texts, pc.binary_join_element_wise(space, texts, empty))
        for some in w.pieces(texts):
            begins = some.data == ord(" ")
            begins[1:] &= some.data[:-1] != ord(" ")
            begins[some.offsets[:-1][some.offsets[:-1] < len(some.data)]] = True
            starts = np.flatnonzero(begins)
            ends = np.append(starts[1:], len(some.data))[: len(starts)]
            first, word = self._distinct(some, starts, ends)
            ids, counts = self._encode_words(some.data, starts[first], (ends - starts)[first])
            sizes = counts[word]
            ids = ids[_ranges((np.cumsum(counts) - counts)[word], sizes)]
            yield some.row, Coded(ids, _offsets(sizes)[np.searchsorted(starts, some.offsets)])

    def decode(self, coded: Coded) -> pa.Array:
        """Texts of the ids, with spaces for marks and without the space that encoding put first."""
        data, offsets = self.decoded.write(coded)
        if self.prefix:
            filled = offsets[1:] > offsets[:-1]
            data = np.delete(data, offsets[:-1][filled])
            offsets = offsets - _offsets(filled)
        return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])


@cache
def load(name: str) -> Pieces:
    """The model that was sent along with the job, read once per Python worker."""
    return Pieces(SparkFiles.get(name))


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """Per text: its ids, and the text that decoding them gives."""

    def columns(model: Pieces, coded: Coded) -> list[pa.Array]:
        ids = pa.ListArray.from_arrays(pa.array(coded.offsets, pa.int32()), pa.array(coded.ids, pa.int32()))
        return [ids, model.decode(coded).cast(pa.string())]

    return _encoded(docs, model_path, "ids array<int>, decoded string", columns)


def encoding_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """Per text: the number of ids, and digests of the ids and of the decoded text."""

    def columns(model: Pieces, coded: Coded) -> list[pa.Array]:
        digits, offsets = model.digits.write(coded)
        # Each number ends with a comma, and the last one of a text has none.
        ids = [hashlib.sha256(digits[a : max(a, b - 1)]).hexdigest() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        texts = [hashlib.sha256(text.as_buffer()).hexdigest() for text in model.decode(coded)]
        return [pa.array(np.diff(coded.offsets), pa.int64()), pa.array(ids, pa.string()), pa.array(texts, pa.string())]

    return _encoded(docs, model_path, "n_tokens long, ids_sha256 string, decoded_sha256 string", columns)


def _encoded(docs: DataFrame, model_path: str, schema: str, columns: Callable[[Pieces, Coded], list[pa.Array]]) -> DataFrame:
    docs.sparkSession.sparkContext.addFile(model_path)
    name = model_path.rstrip("/").rpartition("/")[2]
    names = ["doc_id", *(field.split()[0] for field in schema.split(", "))]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load(name)
        for batch in batches:
            for row, coded in model.encode(batch.column("text")):
                own = batch.column("doc_id").slice(row, len(coded.offsets) - 1)
                yield pa.RecordBatch.from_arrays([own, *columns(model, coded)], names=names)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(rows, f"doc_id long, {schema}")
