"""Remove passages that earlier documents already hold: seed, extend, cut.

Documents are joined on winnowed anchors, the seeds that windows of ``LENGTH``
words elect.  Around each shared anchor the match is extended both ways: first
over the whole run of windows that elected it, and, where the runs differ,
window by window.  Matches that touch are merged into maximal repeats, and every
word in one is removed.

Defined results: a null or empty text has no words; a repeat within one
document stays; a document with a null id is returned whole and is no source
for others; rows that repeat an id count as one document and share its spans.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from portlake.llm import repeats
from portlake.llm.text import Prefixes, Words, map_batches, slices, words
from portlake.session import run_dir

LENGTH = 13
SEED = 6

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def _anchor_rows(length: int, seed: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for at, _, texts in slices(batch.column("text")):
                w = words(texts)
                part = repeats.runs(Prefixes(w.hashes), len(w.hashes), w.offsets, length, seed)
                found.append(part | {"text": part["text"] + at})
            yield repeats.batch_rows(found, batch.column("doc_id").to_numpy(), within=False)
    return rows


def _windows(w: Words, text: int, starts: np.ndarray, stops: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Each window of ``length`` words within some spans of one text."""
    counts = stops - starts - length + 1
    ends = np.cumsum(counts)
    start = np.unique(np.arange(ends[-1]) + np.repeat(starts - ends + counts, counts))
    at = start + w.offsets[text]
    hashes = Prefixes(w.hashes[at.min():at.max() + length]).span(at - at.min(), at - at.min() + length)
    return {"seed": hashes, "content": hashes, "start": start, "stop": start + length}


def _window_rows(length: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, found = repeats.span_arrays(batch.column("spans")), []
            for at, to, texts in slices(batch.column("text")):
                w = words(texts)
                for text in range(to - at):
                    _, starts, stops = next(spans)
                    part = _windows(w, text, starts, stops, length)
                    found.append(part | {"text": np.full(len(part["start"]), at + text)})
            yield repeats.batch_rows(found, batch.column("doc_id").to_numpy(), within=False)
    return rows


def repeated_passages(docs: DataFrame, length: int = LENGTH, seed: int = SEED) -> DataFrame:
    """``doc_id`` and ``spans`` (``start``, ``stop`` in words) that earlier documents hold."""
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    folder = run_dir(spark, "passages")
    repeats.mark_repeats(map_batches(docs, _anchor_rows(length, seed), repeats.ROWS), within=False) \
        .write.parquet(folder)
    marks = spark.read.parquet(folder)
    partial = docs.join(repeats.by_document(marks.where("not repeated")), "doc_id")
    finer = repeats.mark_repeats(map_batches(partial, _window_rows(length), repeats.ROWS), within=False)
    return repeats.by_document(marks.where("repeated").unionByName(finer.where("repeated")))


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH, seed: int = SEED) -> DataFrame:
    """Each document without the words that a window seen earlier covers.

    Returns ``doc_id``, ``n_words``, ``n_removed``, and ``kept_text`` with its
    SHA-256 ``kept_sha256``; the kept words are joined by single spaces.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, (_, starts, stops) in zip(batch.column("text"), repeats.span_arrays(batch.column("spans"))):
                found = _WORD.findall((text.as_py() or "").encode())
                kept, at = [], 0
                for start, stop in repeats.merge(starts, stops):
                    kept += found[at:start]
                    at = stop
                kept += found[at:]
                rest = b" ".join(kept)
                rows.append((len(found), len(found) - len(kept), rest, hashlib.sha256(rest).hexdigest()))
            n, removed, texts, digests = zip(*rows) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(texts, pa.binary()).cast(pa.string()), pa.array(digests, pa.string())],
                ["doc_id", "n_words", "n_removed", "kept_text", "kept_sha256"])

    joined = docs.select("doc_id", "text").join(repeated_passages(docs, length, seed), "doc_id", "left")
    return map_batches(joined, cut, "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string")
