"""Find documents that contain benchmark texts, also with their parts reordered.

Documents and benchmark items are joined on shared seeds, which are runs of
``LEAST`` words with equal rolling (Karp-Rabin) hashes.  Seeds that follow each
other on both sides make up a match.  Greedy string tiling then marks the
longest match, shortens the others to words not yet marked, and repeats; since
matches may be taken in any order, a passage whose sentences were moved is
still covered.  A document is contaminated by an item if the tiles cover at
least ``COVERAGE`` of the item's words, and no fewer than ``SHORTEST``: a common
phrase that makes up half of a short question is no sign of it.  Items that are shorter still
must be there whole.

Case, punctuation and spacing are ignored; each Chinese or Japanese character counts as a word.  The benchmark is read in blocks of
bounded size, each sent to all tasks; a larger benchmark takes more passes.

Defined results: null or empty texts match nothing, and neither do items of under ``LEAST`` words, which
many texts hold by chance; texts are searched whole; repeated items are reported each; a document with a null id is
reported with a null id.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portlake.llm.text import Bytes, Words, grams, map_batches, slices, without_punctuation, words

LEAST = 5
COVERAGE = 0.5
SHORTEST = 8

#: Benchmark text in one block, in bytes.
BLOCK_BYTES = 16 << 20

#: Everything in ASCII but letters and digits.
_SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
_FILTER_BITS = 22


def _words(texts: Bytes) -> Words:
    return words(without_punctuation(texts), lower=True, separators=_SEPARATORS, characters=True)


@dataclass
class Block:
    """Some benchmark items and their seeds, sorted by hash."""

    ids: list
    sizes: np.ndarray       # words of each item
    seeds: np.ndarray
    items: np.ndarray       # the item of each seed
    places: np.ndarray      # and its place there
    likely: np.ndarray      # by the top bits of a hash: whether any seed has them


def _block(rows: pa.Table) -> Block:
    column = rows["text"].combine_chunks()
    sizes, seeds, items, places = [], [], [], []
    for at, _, texts in slices(column):
        w = _words(texts)
        where, hashes = grams(w, LEAST)
        item = np.searchsorted(w.offsets, where, "right") - 1
        sizes.append(np.diff(w.offsets))
        seeds.append(hashes)
        items.append(item + at)
        places.append(where - w.offsets[item])
    seeds, items, places = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (seeds, items, places))
    seeds = seeds.astype(np.uint64)
    order = np.argsort(seeds, kind="stable")
    likely = np.zeros(1 << _FILTER_BITS, bool)
    likely[seeds >> np.uint64(64 - _FILTER_BITS)] = True
    return Block(rows["item_id"].to_pylist(), np.concatenate(sizes) if sizes else np.zeros(0, int),
                 seeds[order], items[order], places[order], likely)


def benchmark_blocks(benchmark: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """The benchmark (``item_id``, ``text``) in blocks of about ``block_bytes`` of text."""
    rows = benchmark.select("item_id", "text").where("text is not null")
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-total // block_bytes)
    for part in range(parts):
        yield _block(rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow())


def tile(places: np.ndarray, others: np.ndarray, least: int = LEAST) -> list[tuple[int, int, int]]:
    """Greedy string tiling of two word sequences from their shared seeds.

    ``places`` and ``others`` hold where each seed of ``least`` words lies in
    either sequence.  Returns tiles ``(place, other, length)``, longest first.
    """
    order = np.lexsort((places, places - others))
    places, others = places[order], others[order]
    breaks = np.flatnonzero((np.diff(places) != 1) | (np.diff(others) != 1)) + 1
    starts = np.concatenate([[0], breaks])
    lengths = np.diff(np.concatenate([starts, [len(places)]])) + least - 1
    queue = [(-int(n), int(places[s]), int(others[s])) for s, n in zip(starts, lengths)]
    heapq.heapify(queue)
    marked, marked_other, tiles = set(), set(), []
    while queue:
        n, a, b = heapq.heappop(queue)
        free = [a + i not in marked and b + i not in marked_other for i in range(-n)]
        if all(free):
            tiles.append((a, b, -n))
            marked.update(range(a, a - n))
            marked_other.update(range(b, b - n))
            continue
        run = 0
        for i, ok in enumerate([*free, False]):
            if ok:
                run += 1
            else:
                if run >= least:
                    heapq.heappush(queue, (-run, a + i - run, b + i - run))
                run = 0
    return tiles


def _ranges(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each ``first`` to before its ``last``, after the places of their ranges."""
    sizes = last - first
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) + np.repeat(last - np.cumsum(sizes), sizes)


def _matches(w: Words, block: Block, coverage: float) -> Iterator[tuple[int, int, int]]:
    """Contaminated texts: the text's number, the item's number, and the words covered."""
    where, hashes = grams(w, LEAST)
    some = block.likely[hashes >> np.uint64(64 - _FILTER_BITS)]
    where, hashes = where[some], hashes[some]
    if not len(where):
        return
    text = np.searchsorted(w.offsets, where, "right") - 1
    order = np.lexsort((hashes, text))
    where, hashes, text = where[order], hashes[order], text[order]
    # a text's equal seeds are joined once; their places are looked up for the pairs that can match
    heads = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])))
    ends = np.append(heads[1:], len(where))
    seeds, entries = _ranges(np.searchsorted(block.seeds, hashes[heads]),
                             np.searchsorted(block.seeds, hashes[heads], "right"))
    texts, items = text[heads[seeds]], block.items[entries]
    order = np.lexsort((items, texts))
    texts, items, seeds, places = texts[order], items[order], seeds[order], block.places[entries[order]]
    starts = np.flatnonzero(np.append(True, (texts[1:] != texts[:-1]) | (items[1:] != items[:-1])))[:len(texts)]
    stops = np.append(starts[1:], len(texts))[:len(starts)]
    size = block.sizes[items[starts]]
    needed = np.maximum(coverage * size, np.minimum(size, SHORTEST))
    # a seed covers LEAST words of the item at most
    possible = LEAST * (stops - starts) >= needed
    for a, b, least in zip(starts[possible], stops[possible], needed[possible]):
        owner, at = _ranges(heads[seeds[a:b]], ends[seeds[a:b]])
        covered = sum(n for _, _, n in tile(places[a:b][owner], where[at]))
        if covered >= least:
            yield int(texts[a]), int(items[a]), covered


def find_contamination(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """One row per contaminated document and benchmark item: ids and the item's share covered."""
    schema = "doc_id long, item_id long, matched_words long, item_words long, coverage double"

    def search(block: Block):
        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids, rows = batch.column("doc_id"), []
                for at, _, texts in slices(batch.column("text")):
                    for text, item, n in _matches(_words(texts), block, coverage):
                        size = int(block.sizes[item])
                        rows.append((ids[at + text].as_py(), block.ids[item], n, size, n / size))
                columns = list(zip(*rows)) if rows else [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, [pa.int64()] * 4 + [pa.float64()])],
                    ["doc_id", "item_id", "matched_words", "item_words", "coverage"])
        return scan

    docs = docs.select("doc_id", "text")
    found = docs.sparkSession.createDataFrame([], schema)
    for block in benchmark_blocks(benchmark):
        found = found.unionByName(map_batches(docs, search(block), schema))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """The documents that no benchmark item contaminates, unchanged."""
    place = docs.columns.index("text")

    def search(block: Block):
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                for at, _, texts in slices(batch.column(place)):
                    clean[[at + text for text, _, _ in
                           _matches(_words(texts), block, coverage)]] = False
                yield batch.filter(pa.array(clean))
        return keep

    schema = docs.schema
    for block in benchmark_blocks(benchmark):
        docs = map_batches(docs, search(block), schema)
    return docs
