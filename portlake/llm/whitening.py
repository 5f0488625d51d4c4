"""Whiten vectors: rotate them to their principal axes and give each axis unit variance.

Collections of embeddings hold many equal vectors.  They are grouped first, and
everything after works on distinct vectors, weighted by their number of copies
(or by one, to fit on distinct vectors alone):

1. sums of all dimensions, exactly;
2. the covariance: each task multiplies its centred vectors once, weighted, and
   only these square matrices are added up;
3. the axes, from a matrix of the vectors' width, on the driver;
4. each distinct vector is whitened once, and joined back to its copies.

Vectors of different widths share no axes, so each width has a fit of its own.

Defined results: null vectors are left out; an empty table gives no rows; axes
without variance (fewer distinct vectors than dimensions) are left out, since nothing can
be scaled to unit variance there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portlake.llm.copies import join_copies
from portlake.llm.text import map_batches
from portlake.session import run_dir

#: Axes whose share of the variance is smaller are rounding errors.
LEAST_SHARE = 1e-12


def matrices(batch: pa.RecordBatch, column: str) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The vectors of each fit in a batch: its width, row numbers, and the vectors as a matrix."""
    widths, entries = batch.column("width").to_numpy(), batch.column(column)
    offsets, flat = entries.offsets.to_numpy(), entries.flatten().to_numpy(zero_copy_only=False)
    for width in np.unique(widths).tolist():
        at = np.flatnonzero(widths == width)
        begin = offsets[at] - offsets[0]
        yield width, at, flat[begin[:, None] + np.arange(offsets[at[0] + 1] - offsets[at[0]])]


def column_sums(vectors: DataFrame, column: str, kind: str) -> dict[int, tuple[int, list]]:
    """For each fit: the sum of the weights, and the weighted sum of every dimension, added up as ``kind``."""
    sums = vectors.select("width", "weight", F.posexplode(column)).groupBy("width", "pos") \
        .agg(F.sum("weight").alias("n"), F.sum(F.col("col").cast(kind) * F.col("weight")).alias("total"))
    found: dict[int, tuple[int, list]] = {}
    for row in sums.orderBy("width", "pos").collect():
        found.setdefault(row["width"], (row["n"], []))[1].append(row["total"])
    return found


def covariances(vectors: DataFrame, column: str, means: dict[int, np.ndarray], n: dict[int, int]) -> dict[int, np.ndarray]:
    """The weighted covariance of each fit; vectors are centred before they are multiplied."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            weight = batch.column("weight").to_numpy().astype(np.float64)
            for width, at, x in matrices(batch, column):
                centred = x - means[width]
                sums[width] = sums.get(width, 0) + (centred * weight[at][:, None]).T @ centred
        for width, product in sums.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(product), width)), pa.array(np.arange(len(product))),
                 pa.array(list(product), pa.list_(pa.float64()))], ["width", "line", "values"])

    parts = map_batches(vectors.select("width", "weight", column), partial, "width long, line long, values array<double>")
    total = parts.select("width", "line", F.posexplode("values")).groupBy("width", "line", "pos").agg(F.sum("col").alias("total"))
    found = {width: np.zeros((len(mean), len(mean))) for width, mean in means.items()}
    for row in total.collect():
        found[row["width"]][row["line"], row["pos"]] = row["total"] / n[row["width"]]
    return found


def whiten(vectors: DataFrame, key: str, column: str, components: int = 8, count_copies: bool = True) -> DataFrame:
    """One row per vector and component, numbered from 1 by falling variance.

    ``column`` holds vectors of whole numbers.  ``n`` is the number of vectors in the fit,
    ``deviation`` the exact squared length of ``n * x - sum(x)`` (null if a long can't hold it),
    ``explained`` the component's share of the variance, and ``identity_error`` the largest entry of
    the whitened vectors' own covariance less the identity.
    """
    spark, folder = vectors.sparkSession, run_dir(vectors.sparkSession, "whitening")
    vectors = vectors.select(F.col(key).alias("key"), F.col(column).alias("x")).where("x is not null and size(x) > 0")
    weight = F.col("copies") if count_copies else F.lit(1).cast("long")
    vectors.groupBy("x").agg(F.count("*").alias("copies")) \
        .select("x", "copies", weight.alias("weight"), F.size("x").cast("long").alias("width")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")

    sums = column_sums(distinct, "x", "decimal(19,0)")
    n = {width: count for width, (count, _) in sums.items()}
    means = {width: np.array([float(t) for t in total]) / n[width] for width, (_, total) in sums.items()}
    # sums as longs that wrap around at 2**64
    wrapped = {width: np.array([int(t) % 2**64 for t in total], np.uint64).view(np.int64) for width, (_, total) in sums.items()}
    axes, shares = {}, {}
    for width, covariance in covariances(distinct, "x", means, n).items():
        values, directions = np.linalg.eigh(covariance)
        order = np.argsort(-values)[:components]
        order = order[values[order] > LEAST_SHARE * values.sum()]
        axes[width] = directions[:, order] / np.sqrt(values[order])
        shares[width] = (values[order] / values.sum()).tolist()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            deviation, fits = np.zeros(batch.num_rows, np.int64), np.ones(batch.num_rows, bool)
            whitened: list = [None] * batch.num_rows
            for width, at, x in matrices(batch, "x"):
                centred = x - means[width]
                # squares that wrap around still add up to the right sum, if a long can hold it
                deviation[at] = ((x * n[width] - wrapped[width]) ** 2).sum(axis=1)
                fits[at] = float(n[width]) ** 2 * (centred ** 2).sum(axis=1) < 2**63 * (1 - 1e-9)
                for i, row in zip(at.tolist(), centred @ axes[width]):
                    whitened[i] = row
            names = ["x", "copies", "weight", "width"]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in names], pa.array(deviation, mask=~fits), pa.array(whitened, pa.list_(pa.float64()))],
                [*names, "deviation", "whitened"])

    map_batches(distinct, project, "x array<long>, copies long, weight long, width long, deviation long, "
                                   "whitened array<double>").write.parquet(f"{folder}/whitened")
    whitened = spark.read.parquet(f"{folder}/whitened").where("size(whitened) > 0")
    centres = {width: np.array(total) / n[width] for width, (_, total) in column_sums(whitened, "whitened", "double").items()}
    errors = {width: float(np.abs(c - np.eye(len(c))).max()) for width, c in covariances(whitened, "whitened", centres, n).items()}
    fits = spark.createDataFrame([(width, n[width], shares[width], error) for width, error in errors.items()],
                                 "width long, n long, explained array<double>, identity_error double")
    rows = join_copies(vectors, whitened.drop("weight"), ["x"]).join(F.broadcast(fits), "width")
    return rows.select("key", "n", "deviation", "explained", "identity_error", F.posexplode("whitened")) \
        .select(F.col("key").alias(key), (F.col("pos") + 1).alias("component"), "n", "deviation",
                F.col("col").alias("whitened"), F.get("explained", "pos").alias("explained"), "identity_error")
