"""Find stretches of text that repeat themselves, and keep their first period.

A run is a stretch of words that equals itself ``period`` words further on: a
line printed fifty times, a table of equal rows.  It is a diagonal of matches
between the text and itself, at a fixed lag.  The words are read in order.
Each one looks up where it last occurred, which makes the match at that lag one word
longer; when the lag changes, the diagonal has ended, and if it is long enough
it is a run.

A frequent word has very many earlier occurrences, and nearly all belong to no
run.  So an occurrence counts only if the words around it are equal too: ``span``
words for the periods from half of ``span`` up to ``span``, with ``span`` doubling
up to the longest period that a text has room for.  Inside a run, the last
occurrence of so many words lies exactly one period back, so one lag a word is
enough, and no run is lost.  The work grows with n log n.

Defined results: a null or empty text has no words and no run; repeated rows
are treated alike; a text is never cut, however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from portlake.llm.text import Words, map_batches, mix, slices, words

RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def last_occurrence(hashes: np.ndarray) -> np.ndarray:
    """How far back each value last occurred; 0 if it is new."""
    order = np.argsort(hashes, kind="stable")
    lag = np.zeros(len(hashes), np.int64)
    same = hashes[order[1:]] == hashes[order[:-1]]
    lag[order[1:][same]] = (order[1:] - order[:-1])[same]
    return lag


def find_runs(items: Words, min_words: int = 24, min_periods: int = 3) -> np.ndarray:
    """Rows of text number, start, length and smallest period, in this order.

    A run has at least ``min_words`` words and ``min_periods`` periods (3 or more), and
    no neighbouring word extends it.
    """
    if min_periods < 3 or min_words < 2:
        raise ValueError("a run needs at least two words and three periods")
    sizes = np.diff(items.offsets)
    text = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(text))
    # equal words of two texts differ from here on
    hashes = mix(items.hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    first = 1 << ((min_words // 2).bit_length() - 1)
    span, found = 1, [np.zeros((0, 4), np.int64)]
    while True:
        shortest = max(min_words, min_periods * (1 if span <= first else span // 2 + 1))
        fits = sizes[text] >= shortest
        text, place, hashes = text[fits], place[fits], hashes[fits]
        if not len(text):
            break
        if span >= first:
            lag = last_occurrence(hashes)
            ends = np.flatnonzero(np.diff(lag, append=-1))
            begins = np.concatenate([[0], ends[:-1] + 1])
            period = lag[ends]
            length = ends - begins + span + period
            run = (period > (0 if span == first else span // 2)) & (period <= span)
            run &= length >= np.maximum(min_words, min_periods * period)
            at = begins[run]
            found.append(np.stack([text[at], place[at] - items.offsets[text[at]] - period[run],
                                   length[run], period[run]], axis=1))
        # twice as many words from each place on; what crosses into the next text equals nothing
        hashes = mix(hashes[:-span] * np.uint64(0xD6E8FEB86659FD93) + hashes[span:])
        text, place, span = text[:len(hashes)], place[:len(hashes)], 2 * span
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def repeated_words(runs: np.ndarray, n: int) -> np.ndarray:
    """Which of a text's ``n`` words lie in a run, after its first period."""
    depth = np.zeros(n + 1, np.int64)
    np.add.at(depth, runs[:, 1] + runs[:, 3], 1)
    np.add.at(depth, runs[:, 1] + runs[:, 2], -1)
    return np.cumsum(depth[:-1]) > 0


def collapse_runs(docs: DataFrame, min_words: int = 24, min_periods: int = 3) -> DataFrame:
    """``doc_id``, ``n_words``, ``runs`` and ``collapsed`` of every document.

    ``runs`` are sorted by start and period; ``collapsed`` is the text's words,
    joined by a space, less what repeats the first period of a run.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, texts in slices(batch.column("text")):
                items = words(texts)
                runs = find_runs(items, min_words, min_periods)
                of_text = np.searchsorted(runs[:, 0], np.arange(to - at + 1))
                data, kept = texts.data.tobytes(), []
                for i in range(to - at):
                    parts = data[texts.offsets[i]:texts.offsets[i + 1]].split()
                    own = runs[of_text[i]:of_text[i + 1]]
                    if len(own):
                        repeated = repeated_words(own, len(parts))
                        parts = [w for w, again in zip(parts, repeated.tolist()) if not again]
                    kept.append(b" ".join(parts))
                entries = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in (1, 2, 3)], fields=list(RUNS.value_type))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, to - at), pa.array(np.diff(items.offsets), pa.int64()),
                     pa.ListArray.from_arrays(pa.array(of_text, pa.int32()), entries),
                     pa.array(kept, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "runs", "collapsed"])

    return map_batches(docs.select("doc_id", "text"), rows,
                       "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, "
                       "collapsed string")
