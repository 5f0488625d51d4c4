"""Remove byte strings that occurred before, by sorting suffixes.

Only suffixes that can matter are sorted: those at which a window of ``LENGTH``
bytes begins whose elected seed also occurs elsewhere in other text (equal
stretches of text are first collapsed to their earliest occurrence).  The
suffixes of one seed that begin with the same eight bytes share a bucket, which is
sorted by a mergesort.  Two suffixes are
compared through polynomial prefix hashes: a binary search over the length finds
how far they agree, in seven steps instead of a hundred.  Neighbours in
the sorted order that agree on ``LENGTH`` bytes are repeats; a comparison of
their bytes guards against colliding hashes.

A seed that is common in different surroundings would bring all of them to one
task.  Its windows are shuffled one by one instead, each under its own digest:
equal windows still meet, and all others spread over the tasks.

Defined results: a null text is empty; a document with a null id is returned
whole and is no source for others; rows that repeat an id count as one
document and share its spans.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from portlake.llm import repeats
from portlake.llm.text import Bytes, map_batches, slices
from portlake.session import run_dir

LENGTH = 100
SEED = 32

#: Bytes of text whose suffixes are sorted at a time; the suffixes of one seed stay together.
SORT_BYTES = 2 << 20
#: The most pieces of text around one seed that a task sorts; their bytes are fewer than ``SORT_BYTES``.
SEED_PIECES = 5000
#: Bytes of a window's digest: eight choose the task, the others are sent along.
DIGEST = 16


class Suffixes:
    """Suffixes of a byte array, compared by their first ``length`` bytes."""

    def __init__(self, data: np.ndarray, length: int):
        self.data, self.length, self.prefixes = data, length, Bytes(data, np.zeros(1)).prefixes()

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many bytes the suffixes at ``a`` and ``b`` share, ``length`` at most."""
        shared = np.zeros(len(a), np.int64)
        step = 1 << (self.length.bit_length() - 1)
        while step:
            longer = np.minimum(shared + step, self.length)
            equal = self.prefixes.span(a, a + longer) == self.prefixes.span(b, b + longer)
            shared = np.where(equal, longer, shared)
            step >>= 1
        return shared

    def order(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Negative, zero or positive as the suffix at ``a`` sorts before, with or after ``b``."""
        sign = np.zeros(len(a), np.int64)
        other = np.flatnonzero(~self.same_hash(a, b))
        a, b = a[other], b[other]
        at = np.minimum(self.common(a, b), self.length - 1)
        sign[other] = self.data[a + at].astype(np.int64) - self.data[b + at]
        return sign

    def same_hash(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return self.prefixes.span(a, a + self.length) == self.prefixes.span(b, b + self.length)

    def beginnings(self) -> np.ndarray:
        """The eight bytes from each place on, as a number that sorts like them."""
        heads = np.concatenate([self.data, np.zeros(7, np.uint8)]).astype(np.uint64)
        for n in (1, 2, 4):
            heads = (heads[:-n] << np.uint64(8 * n)) | heads[n:]
        return heads

    def sort(self, starts: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """The order of suffixes by group, then text: a bottom-up mergesort of all groups at once.

        In each round every suffix finds its place in the neighbouring block by
        binary search.  ``groups`` must be sorted.
        """
        n = len(starts)
        first = np.searchsorted(groups, groups)
        last = np.searchsorted(groups, groups, "right")
        order, width = np.arange(n), 1
        while n and width < (last - first).max():
            block = (np.arange(n) - first) // width
            low = first + (block ^ 1) * width
            own = np.flatnonzero(low < last)
            lo, hi = low[own], np.minimum(low[own] + width, last[own])
            after = (block[own] & 1).astype(bool)       # equal suffixes keep the left block first
            suffix = starts[order[own]]
            going = np.arange(len(own))
            while len(going):
                mid = (lo[going] + hi[going]) // 2
                sign = self.order(starts[order[mid]], suffix[going])
                up = (sign < 0) | (after[going] & (sign == 0))
                lo[going[up]] = mid[up] + 1
                hi[going[~up]] = mid[~up]
                going = going[lo[going] < hi[going]]
            place = np.arange(n)
            place[own] += np.where(after, -width, 0) + lo - low[own]
            merged = np.empty_like(order)
            merged[place] = order
            order, width = merged, 2 * width
        return order

    def equal(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether suffixes agree on all ``length`` bytes; hashes first, then the bytes themselves."""
        same = self.same_hash(a, b)
        views = np.lib.stride_tricks.sliding_window_view(self.data, self.length)
        at = np.flatnonzero(same)
        for part in np.array_split(at, len(at) // 50_000 + 1):
            same[part] = (views[a[part]] == views[b[part]]).all(axis=1)
        return same


def find_repeats(data: np.ndarray, offsets: np.ndarray, groups: np.ndarray, doc: np.ndarray, start: np.ndarray,
                 length: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of some text pieces that begin earlier in another piece of the same group.

    Piece ``i`` is ``data[offsets[i]:offsets[i + 1]]`` and begins at byte
    ``start[i]`` of document ``doc[i]``.  Returns documents and window starts.
    """
    counts = np.diff(offsets) - length + 1
    piece = np.repeat(np.arange(len(counts)), counts)
    shift = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts)
    at, doc, start, groups = offsets[piece] + shift, doc[piece], start[piece] + shift, groups[piece]
    suffixes = Suffixes(data, length)
    # suffixes of one seed that begin alike share a bucket; one alone in its bucket is no repeat
    heads = suffixes.beginnings()[at]
    order = np.lexsort((heads, groups))
    groups, heads = groups[order], heads[order]
    new = np.concatenate([[True], (groups[1:] != groups[:-1]) | (heads[1:] != heads[:-1])])[:len(at)]
    buckets = np.cumsum(new)
    several = ~(new & np.append(new[1:], True)[:len(at)])
    order, buckets = order[several], buckets[several]
    order = order[suffixes.sort(at[order], buckets)]
    at, doc, start = at[order], doc[order], start[order]
    if len(at) < 2:
        return doc[:0], start[:0]
    new = np.concatenate([[True], (buckets[1:] != buckets[:-1]) | ~suffixes.equal(at[:-1], at[1:])])
    same = np.cumsum(new)
    # by text, then document and start: all but the first of equal texts are repeats
    order = np.lexsort((start, doc, same))
    same, doc, start = same[order], doc[order], start[order]
    first = np.searchsorted(same, same)
    later = (doc != doc[first]) | (start != start[first])
    return doc[later], start[later]


def _seed_rows(length: int, seed: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for at, _, texts in slices(batch.column("text")):
                part = repeats.runs(texts.prefixes(), len(texts.data), texts.offsets, length, seed)
                found.append(part | {"text": part["text"] + at})
            yield repeats.batch_rows(found, batch.column("doc_id").to_numpy(), within=True)
    return rows


def _digests(docs: np.ndarray, starts: np.ndarray, parts: list[bytes], length: int
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """One row per window of some pieces, with a digest in place of seed and text.

    Windows seen earlier among these pieces need no comparing: their text is
    empty, and their place stands for the digest so that they spread.
    """
    counts = np.array([len(p) - length + 1 for p in parts], np.int64)
    digests = [hashlib.blake2b(p[i:i + length], digest_size=DIGEST).digest()
               for p, n in zip(parts, counts.tolist()) for i in range(n)]
    shift = np.arange(len(digests)) - np.repeat(np.cumsum(counts) - counts, counts)
    docs, starts = np.repeat(docs, counts), np.repeat(starts, counts) + shift
    first: dict[bytes, tuple[int, int]] = {}
    places = list(zip(docs.tolist(), starts.tolist()))
    for digest, place in zip(digests, places):
        first[digest] = min(first.get(digest, place), place)
    later = np.array([first[d] != p for d, p in zip(digests, places)], bool)
    keys = np.frombuffer(b"".join(digests), np.int64).reshape(-1, DIGEST // 8)[:, 0]
    return (np.where(later, docs + starts, keys), docs, starts,
            [b"" if known else d[8:] for d, known in zip(digests, later.tolist())])


def _pieces(length: int, common: np.ndarray):
    """The text of each span, with its seed and place; single windows around ``common`` seeds."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, ids = repeats.span_arrays(batch.column("spans")), batch.column("doc_id").to_numpy()
            for at, to, texts in slices(batch.column("text")):
                seeds, docs, starts, parts = [], [], [], []
                raw = texts.data.tobytes()
                for text in range(to - at):
                    base = int(texts.offsets[text])
                    seed, start, stop = next(spans)
                    seeds.append(seed)
                    starts.append(start)
                    docs.append(np.full(len(seed), ids[at + text]))
                    parts += [raw[base + a:base + b] for a, b in zip(start.tolist(), stop.tolist())]
                seeds, docs, starts = (np.concatenate(x).astype(np.int64) for x in (seeds, docs, starts))
                spread = np.isin(seeds, common)
                if spread.any():
                    own, others = np.flatnonzero(spread), np.flatnonzero(~spread)
                    windows = _digests(docs[own], starts[own], [parts[i] for i in own], length)
                    seeds, docs, starts = (np.concatenate([a[others], b])
                                           for a, b in zip((seeds, docs, starts), windows))
                    parts = [parts[i] for i in others] + windows[3]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(seeds, pa.int64()), pa.array(docs, pa.int64()), pa.array(starts, pa.int32()),
                     pa.array(parts, pa.binary())], ["seed", "doc_id", "start", "piece"])
    return rows


def _equal_digests(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Documents and starts of the single windows that are not the first of their text."""
    doc, start = table["doc_id"].to_numpy(), table["start"].to_numpy()
    first: dict[tuple[int, bytes], tuple[int, int]] = {}
    keys = list(zip(table["seed"].to_pylist(), table["piece"].to_pylist()))
    places = list(zip(doc.tolist(), start.tolist()))
    for key, place in zip(keys, places):
        first[key] = min(first.get(key, place), place)
    later = np.array([not key[1] or first[key] != place for key, place in zip(keys, places)], bool)
    return doc[later], start[later]


def _sort_pieces(length: int):
    def search(table: pa.Table) -> pa.RecordBatch:
        single = pc.less(pc.binary_length(table["piece"]), length)
        doc, start = _equal_digests(table.filter(single))
        table = table.filter(pc.invert(single)).combine_chunks()
        if len(table):
            pieces = table["piece"].combine_chunks().cast(pa.large_binary())
            pieces = pieces.chunk(0) if isinstance(pieces, pa.ChunkedArray) else pieces
            _, offsets, data = pieces.buffers()
            offsets = np.frombuffer(offsets, np.int64)[pieces.offset:pieces.offset + len(pieces) + 1]
            data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]
            found = find_repeats(data, offsets - offsets[0], table["seed"].to_numpy(),
                                 table["doc_id"].to_numpy(), table["start"].to_numpy(), length)
            doc, start = (np.concatenate(x) for x in zip((doc, start), found))
        # neighbouring windows become one span
        order = np.lexsort((start, doc))
        doc, start = doc[order], start[order]
        new = np.concatenate([[True], (np.diff(doc) != 0) | (np.diff(start) > 1)])[:len(doc)]
        last = np.append(new[1:], True)[:len(doc)]
        return repeats._marks(np.zeros(int(new.sum()), np.int64), doc[new], start[new], start[last] + length, True)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            held.append(batch)
            size += batch.column("piece").nbytes
            if size < SORT_BYTES:
                continue
            table = pa.Table.from_batches(held)
            seeds = table["seed"].to_numpy()
            cut = int(np.searchsorted(seeds, seeds[-1]))        # the last seed may go on
            if cut:
                yield search(table.slice(0, cut))
                held = table.slice(cut).combine_chunks().to_batches()
                size = sum(b.column("piece").nbytes for b in held)
        if size:
            yield search(pa.Table.from_batches(held))
    return rows


def text_pieces(docs: DataFrame, marks: DataFrame, length: int) -> DataFrame:
    """The text around seeds that also occur in other text; rows to compare share their ``seed``."""
    marks = marks.where("not repeated")
    # every common seed has thousands of marks, so there are few
    common = marks.groupBy("seed").count().where(f"count > {SEED_PIECES}").select("seed").toArrow()["seed"].to_numpy()
    return map_batches(docs.join(repeats.by_document(marks), "doc_id"), _pieces(length, common),
                       "seed long, doc_id long, start int, piece binary")


def repeated_strings(docs: DataFrame, length: int = LENGTH, seed: int = SEED) -> DataFrame:
    """``doc_id`` and ``spans`` (``start``, ``stop`` in bytes) that occurred before."""
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    folder = run_dir(spark, "suffixes")
    repeats.mark_repeats(map_batches(docs, _seed_rows(length, seed), repeats.ROWS), within=True).write.parquet(folder)
    marks = spark.read.parquet(folder)
    pieces = text_pieces(docs, marks, length).repartition("seed").sortWithinPartitions("seed")
    finer = map_batches(pieces, _sort_pieces(length), repeats.MARKS)
    return repeats.by_document(marks.where("repeated").unionByName(finer))


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH, seed: int = SEED) -> DataFrame:
    """Each document without the bytes that a string seen earlier covers.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, and the
    remaining bytes ``kept`` with their SHA-256 ``kept_sha256``.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, (_, starts, stops) in zip(batch.column("text"), repeats.span_arrays(batch.column("spans"))):
                data = (text.as_py() or "").encode()
                spans, kept, at = repeats.merge(starts, stops), [], 0
                for start, stop in spans:
                    kept.append(data[at:start])
                    at = stop
                rest = b"".join([*kept, data[at:]])
                rows.append((len(data), len(data) - len(rest), len(spans), rest, hashlib.sha256(rest).hexdigest()))
            n, removed, spans, texts, digests = zip(*rows) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(spans, pa.int64()), pa.array(texts, pa.binary()), pa.array(digests, pa.string())],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])

    joined = docs.select("doc_id", "text").join(repeated_strings(docs, length, seed), "doc_id", "left")
    return map_batches(joined, cut, "doc_id long, n_bytes long, n_removed long, n_spans long, "
                                    "kept binary, kept_sha256 string")
