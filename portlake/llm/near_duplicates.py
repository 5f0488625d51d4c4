"""Group near-duplicate documents by the word shingles they share.

1. Every document's set of shingles is reduced to band keys (hashes of a few
   MinHash values each) and an odd sketch: a MinHash sample of the set folded
   into a bitmap that keeps only parities.  Documents with equal sets are one
   class from here on.
2. Classes that share a band key are compared by XOR and population count of
   their sketches, which tells high similarities apart precisely.  Clear cases
   are reduced to a spanning forest: one link per class is enough to keep a group
   together, however large it is.  Doubtful pairs are all kept, unless the forest
   already joins them.
3. The remaining pairs are confirmed on the full sets of shingles.  Where a
   link of a forest turns out false, the buckets that held it are compared again without it, since
   the forest may have stood in for true links.
4. Connected components of the confirmed links give the groups.

Defined results: very long texts are compared whole; an empty table has no groups; a document without words is in no group; rows that repeat an
id count as one document; a document with a null id is in no group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portlake.llm.components import connected_components
from portlake.llm.copies import join_copies
from portlake.llm.text import Bytes, Prefixes, grams, groups, map_batches, mix, signed, slices, words
from portlake.session import run_dir

#: With 32 bands of 6 values, a pair at similarity 0.85 is missed once in four million.
BANDS, ROWS = 32, 6
#: MinHash sample of a set (its smallest hashes) and bits of the parity bitmap.
SAMPLE, BITS = 1024, 2048
#: Classes compared at a time; larger buckets are compared block by block.
BLOCK = 1000

_MULTIPLIERS = np.random.default_rng(7).integers(0, 2**31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_PORTION = 4096


def shingle_sets(texts: Bytes, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's runs of ``size`` words, A-Z lower-cased.

    A shorter text's only shingle is all of its words.
    """
    w = words(texts, lower=True)
    at, hashes = grams(w, size)
    first = np.searchsorted(at, w.offsets)
    whole = Prefixes(w.hashes)
    for i, (a, b) in enumerate(zip(first, first[1:])):
        start, stop = w.offsets[i:i + 1], w.offsets[i + 1:i + 2]
        if a < b:
            yield np.unique(hashes[a:b])
        elif start[0] < stop[0]:
            yield mix(whole.span(start, stop) + np.uint64(stop[0] - start[0]))
        else:
            yield hashes[:0]


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One hash per band of the set's MinHash values."""
    values, least = (shingles >> np.uint64(32)).astype(np.uint32), None
    for at in range(0, len(values), _PORTION):
        part = (values[at:at + _PORTION, None] * _MULTIPLIERS).min(axis=0)
        least = part if least is None else np.minimum(least, part)
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in least.reshape(BANDS, ROWS).T:
        keys = mix(keys * np.uint64(31) + column)
    return keys


def odd_sketch(shingles: np.ndarray) -> bytes:
    """Parities of how many sampled hashes fall on each bit."""
    bits = (mix(shingles[:SAMPLE]) >> np.uint64(64 - BITS.bit_length() + 1)).astype(np.int64)
    return np.packbits(np.bincount(bits, minlength=BITS) & 1).tobytes()


def estimate(sketches: np.ndarray, sizes: np.ndarray, one: int) -> tuple[np.ndarray, np.ndarray]:
    """Similarity of set ``one`` to every set, and a bound on its error.

    With ``x`` of ``n`` bits set in the XOR of two sketches, the samples differ
    in about ``-n / 2 * log(1 - 2 * x / n)`` hashes.
    """
    odd = np.bitwise_count(sketches ^ sketches[one]).sum(axis=1, dtype=np.int64)
    differ = -BITS / 2 * np.log(np.maximum(1 - 2 * odd / BITS, 1e-3))
    sampled = np.minimum(sizes, SAMPLE)
    shared = (sampled + sampled[one] - differ) / 2 / np.minimum(1, SAMPLE / np.maximum(sizes, sizes[one]))
    likeness = shared / np.maximum(sizes + sizes[one] - shared, 1)
    return likeness, np.where(np.maximum(sizes, sizes[one]) > SAMPLE, 0.12, 0.03)


def _signatures(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, _, texts in slices(batch.column("text")):
                for s in shingle_sets(texts, size):
                    if len(s):
                        print_a, print_b = np.bitwise_xor.reduce(mix(s)), s.sum()
                        found.append((len(s), int(print_a.view(np.int64)), int(print_b.view(np.int64)),
                                      band_keys(s).view(np.int64), odd_sketch(s)))
                    else:
                        found.append((0, None, None, None, None))
            columns = list(zip(*found)) if found else [[]] * 5
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                ["doc_id", "n_shingles", "print_a", "print_b", "bands", "sketch"])
    return rows


def _candidates(threshold: float):
    """Pairs worth confirming among the classes of each bucket, and whether a forest relies on them."""
    def compare(table: pa.Table) -> tuple[list, list, list]:
        ids, sizes = table["node"].to_numpy(), table["n_shingles"].to_numpy()
        band = table["band"][0].as_py()
        bands = table["bands"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        sketches = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(len(ids), -1)
        left, right, doubtful = [], [], []
        false_links = table["false_links"].to_pylist()
        group = np.full(len(ids), -1)
        for root in range(len(ids)):
            if group[root] >= 0:
                continue
            group[root], queue = root, [root]
            for one in queue:
                likeness, error = estimate(sketches, sizes, one)
                if false_links[one]:
                    likeness[np.isin(ids, false_links[one])] = -1
                near = np.flatnonzero((likeness >= threshold + error) & (group < 0))
                group[near] = root
                queue += near.tolist()
                left += [one] * len(near)
                right += near.tolist()
                maybe = np.flatnonzero((np.abs(likeness - threshold) < error) & (np.arange(len(ids)) > one))
                # a pair shares several buckets; the one with the smallest key returns it
                least = np.where(bands[maybe] == bands[one], bands[maybe], np.iinfo(np.int64).max).min(axis=1)
                doubtful += [(one, x) for x in maybe[least == band].tolist()]
        clear = len(left)
        for a, b in doubtful:
            if group[a] != group[b]:
                left.append(a)
                right.append(b)
        return ids[left].tolist(), ids[right].tolist(), [i < clear for i in range(len(left))]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: tuple[list, list, list] = ([], [], [])
        pairs = lambda: pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(found, (pa.int64(), pa.int64(), pa.bool_()))], ["a", "b", "clear"])
        for bucket in groups(batches, ["band", "block_a", "block_b"]):
            for column, more in zip(found, compare(bucket)):
                column += more
            if len(found[0]) > 10_000:
                yield pairs()
                found = ([], [], [])
        yield pairs()
    return rows


def _classes(signatures: DataFrame) -> DataFrame:
    """One row per set of shingles with its ``bands`` and ``sketch``; ``node`` is the smallest id that has the set."""
    return signatures.where("n_shingles > 0").groupBy("n_shingles", "print_a", "print_b") \
        .agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands"), F.first("sketch").alias("sketch")) \
        .dropDuplicates(["node"]).select("node", "n_shingles", "bands", "sketch")


def _buckets(nodes: DataFrame, bands: DataFrame | None = None) -> DataFrame:
    """Classes by shared band key, in pairs of blocks where a key has many.

    Near copies share many keys; of buckets with the same members one is kept.  With
    ``bands`` only the buckets of these keys are returned.
    """
    entries = nodes.select("node", F.explode("bands").alias("band"))
    if bands is not None:
        entries = entries.join(bands, "band", "left_semi")
    members = [F.bit_xor(F.xxhash64("node", F.lit(i))).alias(f"members_{i}") for i in range(2)]
    shared = entries.groupBy("band").agg(F.count("*").alias("n"), *members) \
        .where("n > 1").groupBy("n", "members_0", "members_1").agg(F.min("band").alias("band")).select("band", "n")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    placed = entries.join(shared, "band").withColumns({
        "blocks": blocks, "own": F.pmod(F.xxhash64("node"), blocks).cast("int")})
    paired = placed.select("node", "band", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    return paired.select("node", "band", F.least("own", "other").alias("block_a"),
                         F.greatest("own", "other").alias("block_b"))


def _shingle_rows(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for _, to, texts in slices(batch.column("text")):
                sets = [signed(s) for s in shingle_sets(texts, size)]
                yield pa.RecordBatch.from_arrays([batch.column("node").slice(at, to - at),
                                                  pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])
                at = to
    return rows


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document with an id.

    Documents are linked if their sets of ``size``-word shingles overlap by at
    least ``percent`` per cent of their union; a component's id is its smallest
    document's.
    """
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "near-duplicates")
    docs = docs.select("doc_id", "text").where("doc_id is not null")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    signatures = stored(map_batches(docs, _signatures(size), "doc_id long, n_shingles long, print_a long, print_b long, "
                                                             "bands array<long>, sketch binary"), "signatures")
    prints = ["n_shingles", "print_a", "print_b"]
    classes = signatures.where("n_shingles > 0").groupBy(*prints).agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    # every pass reads the classes; sketches and band keys are gathered once
    nodes = stored(_classes(signatures), "classes")

    buckets, passes = _buckets(nodes).withColumn("false_links", F.array().cast("array<long>")), 0
    while buckets is not None:
        compared = buckets.join(nodes, "node").repartition("band", "block_a", "block_b") \
            .sortWithinPartitions("band", "block_a", "block_b")
        pairs = map_batches(compared, _candidates(percent / 100), "a long, b long, clear boolean") \
            .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.max("clear").alias("clear"))
        if passes:
            pairs = pairs.join(tried.select("a", "b"), ["a", "b"], "left_anti")
        links = stored(_confirmed(docs, stored(pairs, f"pairs/{passes}"), size, percent), f"links/{passes}")
        tried = spark.read.parquet(*[f"{folder}/links/{i}" for i in range(passes + 1)])
        buckets = None
        if not links.where("clear and not linked").isEmpty():
            # few links are false; written out, they and their buckets are small enough for Spark to send to the classes
            false_links = stored(tried.where("clear and not linked").select("a", "b"), f"false/{passes}")
            ends = [nodes.select(F.col("node").alias(c), F.col("bands").alias(f"{c}_bands")) for c in "ab"]
            bands = stored(false_links.join(ends[0], "a").join(ends[1], "b")
                           .select(F.explode(F.array_intersect("a_bands", "b_bands")).alias("band")).distinct(), f"bands/{passes}")
            own = false_links.union(false_links.select("b", "a")).groupBy(F.col("a").alias("node")).agg(F.collect_set("b").alias("own"))
            buckets = stored(_buckets(nodes, bands).join(own, "node", "left")
                             .withColumn("false_links", F.coalesce("own", F.array().cast("array<long>"))).drop("own"), f"buckets/{passes}")
        passes += 1
    components = connected_components(tried.where("linked").select("a", "b")).withColumnRenamed("component", "linked")
    grouped = join_copies(signatures.select("doc_id", *prints), classes, prints).join(components, "node", "left") \
        .select("doc_id", "n_shingles", F.coalesce("linked", "node").alias("component_id"))
    return grouped.unionByName(signatures.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))


def _confirmed(docs: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs with ``linked``: whether their full sets of shingles overlap enough."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    texts = docs.withColumnRenamed("doc_id", "node").join(ends, "node", "left_semi")
    sets = map_batches(texts, _shingle_rows(size), "node long, shingles array<long>")
    shared = F.size(F.array_intersect("x", "y"))
    return pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")), "a") \
        .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")), "b") \
        .select("a", "b", "clear", (100 * shared >= percent * (F.size("x") + F.size("y") - shared)).alias("linked"))


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group, the one with the smallest id; its columns are unchanged."""
    extra = near_duplicates(docs, size, percent).where("doc_id != component_id").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)
