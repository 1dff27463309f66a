"""Words and word windows of many texts at once, as flat numpy arrays.

An Arrow batch already holds its texts as one run of UTF-8 bytes.  Words, windows of
words and lines are spans of that run, and each gets a 64-bit polynomial hash from one
prefix sum over the bytes.  No Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text worked on at once; a longer text is one piece of its own.
PIECE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """Truth table over the 256 bytes, false inside the given inclusive ranges."""
    table = np.ones(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = False
    return table


#: A word is a run of anything but ASCII white space.
BY_SPACE = _byte_set((0x09, 0x0D), (0x20, 0x20))
#: A word is a run of lower-case ASCII letters, digits and anything beyond ASCII.
BY_SYMBOL = _byte_set((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
#: Lower-cases A-Z and leaves every other byte.
FOLD = np.arange(256, dtype=np.uint8)
FOLD[65:91] += 32


class _Powers:
    """Powers of the hash base and of its inverse, grown as longer pieces arrive."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, PIECE_BYTES + 1)
            self.up, self.down = (self._run(base, size) for base in (_BASE, pow(_BASE, -1, 2**64)))
        return self.up[:n], self.down[:n]

    @staticmethod
    def _run(base: int, size: int) -> np.ndarray:
        factors = np.full(size, base, dtype=np.uint64)
        factors[0] = 1
        return np.multiply.accumulate(factors)


_POWERS = _Powers()


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Running polynomial sums, from which ``span_hashes`` reads any span's hash."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _POWERS.get(len(values))[0], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span; equal content gives equal hashes wherever it stands."""
    return mix((sums[ends] - sums[starts]) * _POWERS.get(len(sums))[1][starts])


@dataclass
class Texts:
    """Some rows of a batch: their bytes, and where each text begins (one entry more than rows)."""

    data: np.ndarray
    offsets: np.ndarray
    row: int

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def totals(self, values: np.ndarray, offsets: np.ndarray | None = None) -> np.ndarray:
        """Sum of ``values`` over each text; they stand per byte unless ``offsets`` says otherwise."""
        return span_totals(values, self.offsets if offsets is None else offsets)

    def code_points(self) -> np.ndarray:
        """Per byte: whether a code point begins there."""
        return (self.data & 0xC0) != 0x80


def span_totals(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between neighbouring offsets."""
    kind = np.float64 if values.dtype.kind == "f" else np.int64
    sums = np.zeros(len(values) + 1, dtype=kind)
    np.cumsum(values, out=sums[1:], dtype=kind)
    return sums[offsets[1:]] - sums[offsets[:-1]]


@dataclass
class Words:
    """Words of some texts: byte spans, hashes, and where each text's words begin."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def texts(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``n`` words inside one text."""
        if len(self.starts) < n:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
        last = np.repeat(self.offsets[1:], self.counts()) - n
        at = np.flatnonzero(np.arange(len(self.starts)) <= last)
        return at, span_hashes(prefix_sums(self.hashes), at, at + n)


def pieces(column: pa.Array | pa.ChunkedArray, limit: int = PIECE_BYTES) -> Iterator[Texts]:
    """The texts of a batch in runs of about ``limit`` bytes; a null text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield Texts(data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row], row)
        row = end


def split_words(texts: Texts, inside: np.ndarray = BY_SPACE, sums: np.ndarray | None = None) -> Words:
    """Words of the texts: runs of bytes that ``inside`` marks, never across two texts."""
    member = inside[texts.data]
    before, after = np.zeros_like(member), np.zeros_like(member)
    before[1:], after[:-1] = member[:-1], member[1:]
    edges = texts.offsets[1:-1]
    before[edges[edges < len(member)]] = False
    after[edges[edges > 0] - 1] = False
    starts, ends = np.flatnonzero(member & ~before), np.flatnonzero(member & ~after) + 1
    if sums is None:
        sums = prefix_sums(_BYTE_VALUES[texts.data])
    return Words(starts, ends, span_hashes(sums, starts, ends), np.searchsorted(starts, texts.offsets))


def byte_sums(texts: Texts) -> np.ndarray:
    """Prefix sums over all bytes, for hashing words, lines and other spans alike."""
    return prefix_sums(_BYTE_VALUES[texts.data])


def repeated(groups: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which entries have an equal one elsewhere in their group."""
    keys = mix(hashes + mix(groups.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys)
    same = np.zeros(len(keys) + 1, dtype=bool)
    same[1:-1] = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), dtype=bool)
    out[order] = same[1:] | same[:-1]
    return out


def covered(starts: np.ndarray, length: int | np.ndarray, total: int) -> np.ndarray:
    """Which of ``total`` places lie in any span of ``length`` that begins at ``starts``."""
    steps = np.bincount(starts, minlength=total + 1)[: total + 1] - np.bincount(starts + length, minlength=total + 1)[: total + 1]
    return np.cumsum(steps)[:total] > 0
