"""Connected components of a large graph, as a few joins per round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portlake.session import run_dir


def _smallest(edges: DataFrame) -> DataFrame:
    """Link the ends ``v`` of each node ``u`` to the smallest node next to ``u`` instead."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    return edges.join(least, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as ``node`` and ``component``.

    ``links`` holds node pairs ``a`` and ``b``.  Each round first links every
    node's larger neighbours to its smallest one, then its smaller ones; the
    graph turns into stars in about as many rounds as its diameter has binary
    digits.  Rounds are written to the shared folder, so each is planned alone
    and survives lost executors.
    """
    spark, folder, turn = links.sparkSession, run_dir(links.sparkSession, "components"), 0
    edges = links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    state = None
    while True:
        edges.write.parquet(f"{folder}/{turn}")
        edges = spark.read.parquet(f"{folder}/{turn}")
        # the stars are final once a round changes nothing
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")) \
                .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        state, turn = now, turn + 1
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _smallest(large)
        edges = small.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")) \
            .unionByName(small.select("u", F.col("m").alias("v"))).distinct()
