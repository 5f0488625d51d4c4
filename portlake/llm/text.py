"""Hashes of words and passages for whole Arrow batches of text, in numpy.

Texts stay UTF-8 bytes from Spark's Arrow buffers; no Python string is made
per word.  A passage hash is a polynomial over 64-bit values, read from
prefix sums: the hash of any span costs two look-ups, wherever it starts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from portlake.session import ship_package

#: Bytes that separate words: space and the control characters 9 to 13.
SPACES = bytes([32, *range(9, 14)])

#: Texts are hashed in slices of about this size, which bounds a task's memory.
SLICE_BYTES = 1 << 20

#: Longer words get a hash of another kind: sums modulo 2**64 are equal for some pairs of very long ones.
LONG_WORD = 512

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(20).integers(0, 2**64, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def map_batches(df: DataFrame, function, schema) -> DataFrame:
    """``mapInArrow`` with this package importable on every executor."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any part of them can be used."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def signed(x: np.ndarray) -> pa.Array:
    """64-bit hashes as Spark longs."""
    return pa.array(x.view(np.int64))


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` each."""
    if len(_powers[0]) < n:
        size = max(n, 2 * len(_powers[0]))
        for k, factor in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers


class Prefixes:
    """Hashes of any span of a sequence of 64-bit values."""

    def __init__(self, values: np.ndarray):
        power, self._inverse = _power_tables(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * power[:len(values)], out=self._sums[1:])

    def span(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return mix((self._sums[stop] - self._sums[start]) * self._inverse[start])


@dataclass
class Bytes:
    """Some texts as one byte array; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    def prefixes(self, lower: bool = False) -> Prefixes:
        values = _BYTE_VALUES
        if lower:
            values = values.copy()
            values[65:91] = values[97:123]
        return Prefixes(values[self.data])


@dataclass
class Words:
    """The words of some texts: hashes, byte spans, and where each text's words begin."""

    hashes: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray


def slices(column: pa.Array) -> Iterator[tuple[int, int, Bytes]]:
    """Cut a column of texts into runs of rows of about ``SLICE_BYTES`` each.

    Yields the first row, the row after the last, and the texts' bytes.  A
    null text counts as empty; a text is never cut.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1
        to = min(max(to, at + 1), len(column))
        yield at, to, Bytes(data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
        at = to


def without_punctuation(texts: Bytes) -> Bytes:
    """The texts with spaces in place of punctuation and spaces beyond ASCII; all else keeps its place."""
    data = texts.data.copy()
    first, second, third = texts.data[:-2], texts.data[1:-1], texts.data[2:]
    # U+0080 to U+00BF but for the letters among them, in two bytes
    pairs = np.flatnonzero((texts.data[:-1] == 0xC2) & ~np.isin(texts.data[1:], [0xAA, 0xB5, 0xBA]))
    # general punctuation, that of Chinese and Japanese, and its wide forms, in three
    wide = (first == 0xEF) & (second == 0xBC) & ((third <= 0x8F) | (third >= 0x9A) & (third <= 0xA0))
    triples = np.flatnonzero((first == 0xE2) & (second <= 0x81) | (first == 0xE3) & (second == 0x80) | wide)
    for places, size in ((pairs, 2), (triples, 3)):
        for i in range(size):
            data[places + i] = 32
    return Bytes(data, texts.offsets)


def words(texts: Bytes, lower: bool = False, separators: bytes = SPACES, characters: bool = False) -> Words:
    """Split texts at ``separators`` and hash each word; ``lower`` folds A-Z to a-z.

    With ``characters``, each character of Chinese and Japanese, which put no spaces between words, is a word.
    """
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    inside = inside[texts.data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    if characters:
        alone = np.flatnonzero((texts.data >= 0xE3) & (texts.data <= 0xE9))
        begins[alone] = ends[alone + 2] = True
        after = alone[alone + 3 < len(inside)] + 3
        begins[after] = inside[after]
        before = alone[alone > 0] - 1
        ends[before] = inside[before]
    full = texts.offsets[1:] > texts.offsets[:-1]
    heads, tails = texts.offsets[:-1][full], texts.offsets[1:][full] - 1
    begins[heads] = inside[heads]
    ends[tails] = inside[tails]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    hashes = texts.prefixes(lower).span(starts, stops)
    for i in np.flatnonzero(stops - starts > LONG_WORD).tolist():
        word = texts.data[starts[i]:stops[i]].tobytes()
        hashes[i] = xxhash.xxh3_64_intdigest(word.lower() if lower else word)
    return Words(hashes, starts, stops, np.searchsorted(starts, texts.offsets))


def grams(items: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions at which ``n`` words of one text follow each other, and their hashes."""
    ends = np.repeat(items.offsets[1:], np.diff(items.offsets))
    at = np.flatnonzero(np.arange(len(ends)) + n <= ends)
    return at, Prefixes(items.hashes).span(at, at + n)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values, by doubling."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Rows with equal keys, from batches sorted by those keys, one table a group.

    Only the group at the end of a batch waits for the next one.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        change = np.zeros(batch.num_rows - 1, bool)
        for c in columns:
            change |= c[1:] != c[:-1]
        cuts = [0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows]
        if held and any(held[-1].column(k)[-1] != batch.column(k)[0] for k in keys):
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip(cuts, cuts[1:]):
            if b == batch.num_rows:
                held.append(batch.slice(a, b - a))
            else:
                yield pa.Table.from_batches([*held, batch.slice(a, b - a)])
                held = []
    if held:
        yield pa.Table.from_batches(held)
