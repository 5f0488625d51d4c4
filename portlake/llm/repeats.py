"""Find which parts of documents were seen before, without comparing documents in pairs.

A window is ``length`` consecutive items (words or bytes) of a document.  Each
window elects the short seed in it with the smallest hash, so equal windows
elect equal seeds at equal places.  Neighbouring windows with the same seed form
a run, and a run's hash covers all of its text.  One row per run is shuffled
instead of one per window:

* runs with equal text are the same text; all but the earliest are repeats;
* different runs around equal seeds may still share some windows; only these
  are compared more finely, by the caller.

Copies within a batch are settled there, so a passage that a third of all
documents share sends one row per batch to the task that compares it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portlake.llm.text import Prefixes, map_batches, signed, sliding_minimum

ROWS = "seed long, content long, doc_id long, start int, stop int, settled boolean"
MARKS = "seed long, doc_id long, start int, stop int, repeated boolean"


def runs(prefixes: Prefixes, size: int, offsets: np.ndarray, length: int, seed: int) -> dict[str, np.ndarray]:
    """The runs of windows in ``size`` items that belong to texts bounded by ``offsets``.

    ``start`` and ``stop`` count from the beginning of the run's own text.
    """
    if size < length:
        return {k: np.zeros(0, np.int64) for k in ("seed", "content", "text", "start", "stop")}
    at = np.arange(size - seed + 1)
    hashes = prefixes.span(at, at + seed)
    high = np.uint64(0xFFFFFFFF00000000)
    # the leftmost of equal seeds wins, as the place fills the lower half
    elected = sliding_minimum((hashes & high) | at.astype(np.uint64), length - seed + 1)
    ends = np.repeat(offsets[1:], np.diff(offsets))
    window = np.flatnonzero(np.arange(len(elected)) + length <= ends[:len(elected)])
    place = (elected[window] & ~high).astype(np.int64)
    if not len(window):
        return runs(prefixes, 0, offsets, length, seed)
    first = np.concatenate([[True], (np.diff(place) != 0) | (np.diff(window) != 1)])
    start = window[first]
    stop = window[np.append(first[1:], True)] + length
    text = np.searchsorted(offsets, start, "right") - 1
    return {"seed": hashes[place[first]], "content": prefixes.span(start, stop), "text": text,
            "start": start - offsets[text], "stop": stop - offsets[text]}


def batch_rows(found: list[dict[str, np.ndarray]], doc_ids: np.ndarray, within: bool) -> pa.RecordBatch:
    """Rows of one batch; ``text`` numbers become ids, and copies within the batch are settled.

    ``within`` says whether a repeat in the same document counts.
    """
    rows = {k: np.concatenate([f[k] for f in found]) if found else np.zeros(0, np.int64)
            for k in ("seed", "content", "text", "start", "stop")}
    doc = doc_ids[rows["text"]] if len(doc_ids) else np.zeros(0, np.int64)
    content, seed = rows["content"].astype(np.uint64), rows["seed"].astype(np.uint64)
    order = np.lexsort((rows["start"], doc, content))
    content, doc, seed, start, stop = (x[order] for x in (content, doc, seed, rows["start"], rows["stop"]))
    head = np.concatenate([[True], content[1:] != content[:-1]])[:len(content)]
    first = np.maximum.accumulate(np.where(head, np.arange(len(head)), 0)) if len(head) else head
    settled = _later(doc, start, doc[first], start[first], within)
    # settled rows need no comparing and may go anywhere
    seed = np.where(settled, content + start.astype(np.uint64) + doc.astype(np.uint64), seed)
    return pa.RecordBatch.from_arrays(
        [signed(seed), signed(content), pa.array(doc, pa.int64()), pa.array(start, pa.int32()),
         pa.array(stop, pa.int32()), pa.array(settled)],
        ["seed", "content", "doc_id", "start", "stop", "settled"])


def _later(doc, start, first_doc, first_start, within: bool) -> np.ndarray:
    return (doc > first_doc) | (within & (doc == first_doc) & (start > first_start))


def mark_repeats(rows: DataFrame, within: bool) -> DataFrame:
    """Tell repeated runs from those that need a finer comparison.

    Returns runs whose whole text was seen earlier (``repeated``), and first
    occurrences whose seed also occurs in other text (not ``repeated``).
    """
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None     # the latest first occurrence, and whether it was returned
        for batch in batches:
            settled = batch.column("settled").to_numpy(zero_copy_only=False)
            if settled.any():
                yield _marks(*(batch.column(c).to_numpy()[settled] for c in ("seed", "doc_id", "start", "stop")), True)
            seed, content, doc, start, stop = (batch.column(c).to_numpy()[~settled] for c in
                                               ("seed", "content", "doc_id", "start", "stop"))
            if not len(seed):
                continue
            done = last is not None and last[-1]
            if last is not None:
                seed, content, doc, start, stop = (np.concatenate([[a], b]) for a, b in
                                                   zip(last, (seed, content, doc, start, stop)))
            else:
                done = False
            new_seed = np.concatenate([[True], seed[1:] != seed[:-1]])
            head = new_seed | np.concatenate([[True], content[1:] != content[:-1]])
            heads = np.flatnonzero(head)
            first = heads[np.cumsum(head) - 1]
            later = _later(doc, start, doc[first], start[first], within)
            shared = ~new_seed[heads]                           # not the seed's first text
            several = shared | np.append(shared[1:], False)     # or followed by another one
            finer = ~later & ~head
            finer[heads] = several
            if last is not None:
                later[0] = False
                finer[0] &= not done
            yield _marks(seed[later], doc[later], start[later], stop[later], True)
            yield _marks(seed[finer], doc[finer], start[finer], stop[finer], False)
            at = heads[-1]
            last = seed[at], content[at], doc[at], start[at], stop[at], bool(finer[at]) or (done and at == 0)

    sorted_rows = rows.repartition("seed").sortWithinPartitions("seed", "content", "doc_id", "start")
    return map_batches(sorted_rows, mark, MARKS)


def _marks(seed, doc, start, stop, repeated: bool) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(seed, pa.int64()), pa.array(doc, pa.int64()), pa.array(start, pa.int32()),
         pa.array(stop, pa.int32()), pa.array(np.full(len(doc), repeated))],
        ["seed", "doc_id", "start", "stop", "repeated"])


def by_document(marks: DataFrame) -> DataFrame:
    """All marked spans of each document in one row; a document bounds their number."""
    return marks.groupBy("doc_id").agg(F.collect_list(F.struct("seed", "start", "stop")).alias("spans"))


def merge(starts: np.ndarray, stops: np.ndarray) -> list[tuple[int, int]]:
    """The maximal runs that some spans cover."""
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(stops[order]) if len(stops) else stops
    new = np.flatnonzero(starts[1:] > reach[:-1]) + 1
    return list(zip(starts[[0, *new]].tolist(), reach[[*(new - 1), -1]].tolist())) if len(starts) else []


def span_arrays(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Seeds, starts and stops of each row's spans; none for null."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    parts = [lists.values.field(k).to_numpy() for k in range(3)] if len(lists) else []
    offsets = lists.offsets.to_numpy()
    for i, valid in enumerate(lists.is_valid().to_pylist()):
        a, b = (offsets[i], offsets[i + 1]) if valid else (0, 0)
        yield tuple(p[a:b] for p in parts)
