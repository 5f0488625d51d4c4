"""Trade-network analytics: places linked by cargo origin and destination.

Graph algorithms here are iterative DataFrame jobs: every round is a join of
the current node values with the edge list followed by a partially
aggregated group-by, and only a scalar (a change count or a residual) reaches
the driver per round.  Each round's result is written as a table in the
shared folder (``spark.checkpoint.dir``) and read back, which cuts lineage
and keeps the logical plan small; PageRank writes every few rounds and
caches in between.  A lost executor therefore recomputes little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portlake.functions import decimal_comma, is_present
from portlake.operators.rows import of_distinct_rows
from portlake.session import run_dir, shared_dir
from portlake.sources.lake import remove_tree

CHECKPOINT_EVERY = 4


def place_nodes(carga: DataFrame) -> DataFrame:
    """Distinct place codes (``code``) from origins and destinations.

    NULL, empty text and the missing tokens are not places.
    """
    origin = carga.select(F.col("Origem").alias("code"))
    destination = carga.select(F.col("Destino").alias("code"))
    both = origin.unionByName(destination)
    return both.filter(is_present(F.col("code"))).distinct()


def undirected_links(carga: DataFrame) -> DataFrame:
    """Distinct (src, dst) pairs in both directions for rows linking two places."""
    linked = carga.filter(is_present(F.col("Origem")) & is_present(F.col("Destino"))
                          & (F.col("Origem") != F.col("Destino")))
    pairs = linked.select(F.least("Origem", "Destino").alias("a"),
                          F.greatest("Origem", "Destino").alias("b")).distinct()
    return pairs.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        pairs.select(F.col("b").alias("src"), F.col("a").alias("dst")))


class _Rounds:
    """Per-round results written as tables in the shared folder.

    Writing a round's result and reading it back cuts both the lineage and
    the logical plan (a self-join would otherwise double the plan each
    round) in one Spark job.  Folders of earlier rounds, made by this run,
    are removed once a later round is written.
    """

    def __init__(self, spark, name: str):
        self.spark = spark
        self.root = run_dir(spark, f"graph_{name}")
        self.written: list[str] = []

    def keep(self, df: DataFrame, round_no: int, pinned: bool = False) -> DataFrame:
        """Write ``df`` for this round and read it back.  ``pinned`` tables
        (inputs used by every round) are never released."""
        path = f"{self.root}/round={round_no}"
        df.write.parquet(path)
        if not pinned:
            self.written.append(path)
        return self.spark.read.parquet(path)

    def release_older(self, keep_last: int = 2) -> None:
        while len(self.written) > keep_last:
            remove_tree(self.spark, self.written.pop(0))


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label every node with the smallest code of its connected component.

    Each round takes the minimum label over a node and its neighbours, then
    jumps to the label's own label (``label(label(v))``), which shortens
    long chains quickly.  Labels only decrease and are always codes within
    the component, so at the fixed point every node carries its component's
    minimum.  Returns ``code, component, size``.
    """
    spark = nodes.sparkSession
    rounds = _Rounds(spark, "components")
    links = rounds.keep(links, -1, pinned=True)
    labels = rounds.keep(nodes.select("code", F.col("code").alias("label")), 0)
    round_no = 0
    while True:
        round_no += 1
        neighbour = (links.join(labels.withColumnRenamed("code", "src"), "src")
                     .select(F.col("dst").alias("code"), "label"))
        smallest = (labels.unionByName(neighbour).groupBy("code")
                    .agg(F.min("label").alias("label")))
        hop = smallest.select(F.col("code").alias("_c"), F.col("label").alias("_l"))
        jumped = (smallest.join(hop, F.col("label") == F.col("_c"), "left")
                  .select("code", F.least(F.col("label"), F.coalesce("_l", "label")).alias("label"))
                  .join(labels.withColumnRenamed("label", "_old"), "code")
                  .select("code", "label", (F.col("label") != F.col("_old")).alias("_changed")))
        jumped = rounds.keep(jumped, round_no)
        changed = jumped.filter("_changed").count()
        labels = jumped.drop("_changed")
        rounds.release_older(keep_last=3)
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("code", F.col("label").alias("component"), "size")


def weighted_flows(carga: DataFrame) -> DataFrame:
    """Directed edges ``src -> dst`` (different places) with summed gross weight.

    Exact repeated cargo rows count once; weights are read with the
    decimal-comma rule and NULLs ignored; edges whose weight is not positive
    are dropped.
    """
    linked = carga.filter(
        is_present(F.col("Origem")) & is_present(F.col("Destino"))
        & (F.col("Origem") != F.col("Destino")))
    rows = of_distinct_rows(linked, F.col("Origem").alias("src"), F.col("Destino").alias("dst"),
                            decimal_comma(F.col("VLPesoCargaBruta")).alias("_weight"))
    return rows.groupBy("src", "dst").agg(F.sum("_weight").alias("w")).filter(F.col("w") > 0)


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85,
             tolerance: float = 1e-10, max_rounds: int = 300) -> DataFrame:
    """Weighted PageRank with uniform teleport and dangling-mass spreading.

    ``r(v) = (1 - d) / N + d * (sum over u->v of r(u) w(u,v) / out(u) + D / N)``
    where ``D`` is the rank held by nodes without out-edges.  Rounds stop
    when the L1 change falls under ``tolerance``.  Each round is one Spark
    job (the residual and the next dangling mass are computed while the
    cached ranks are filled); every few rounds the ranks are written out to
    cut lineage.  Returns ``code, score``.
    """
    spark = nodes.sparkSession
    rounds = _Rounds(spark, "rank")
    nodes = rounds.keep(nodes, -2, pinned=True)
    n = nodes.count()
    if n == 0:
        return nodes.select("code", F.lit(None).cast("double").alias("score"))
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("_out"))
    transitions = rounds.keep(edges.join(out_weight, "src")
                              .select("src", "dst", (F.col("w") / F.col("_out")).alias("p")), -1,
                              pinned=True)
    has_out = transitions.select(F.col("src").alias("code")).distinct() \
        .withColumn("_dangling", F.lit(False))
    base = rounds.keep(nodes.join(has_out, "code", "left")
                       .select("code", F.coalesce("_dangling", F.lit(True)).alias("dangling")), 0,
                       pinned=True)
    ranks = base.withColumn("score", F.lit(1.0 / n)).cache()
    dangling_mass = ranks.filter("dangling").agg(F.sum("score")).first()[0] or 0.0
    for round_no in range(1, max_rounds + 1):
        flow = (transitions.join(ranks.select(F.col("code").alias("src"), "score"), "src")
                .groupBy(F.col("dst").alias("code"))
                .agg(F.sum(F.col("score") * F.col("p")).alias("_in")))
        teleport = (1.0 - damping) / n + damping * dangling_mass / n
        updated = (base.join(flow, "code", "left")
                   .select("code", "dangling",
                           (F.lit(teleport) + damping * F.coalesce("_in", F.lit(0.0)))
                           .alias("score")))
        if round_no % CHECKPOINT_EVERY == 0:
            updated = rounds.keep(updated, round_no)
            rounds.release_older(keep_last=4)
        updated = updated.cache()
        stats = (updated.join(ranks.select("code", F.col("score").alias("_old")), "code")
                 .agg(F.sum(F.abs(F.col("score") - F.col("_old"))).alias("delta"),
                      F.sum(F.when(F.col("dangling"), F.col("score"))).alias("dm"))
                 .first())
        ranks.unpersist()
        ranks = updated
        dangling_mass = stats["dm"] or 0.0
        if stats["delta"] < tolerance:
            return ranks.select("code", "score")
    raise RuntimeError(f"the ranks have not settled after {max_rounds} rounds")


def hops_from(nodes: DataFrame, links: DataFrame, start: str) -> DataFrame:
    """Fewest links from ``start`` to every reachable node (breadth-first).

    Each round expands the frontier by one link and removes nodes already
    reached; the search ends when the frontier is empty.  Returns
    ``code, hops``; empty when ``start`` is not a node.
    """
    spark = nodes.sparkSession
    rounds = _Rounds(spark, "hops")
    links = rounds.keep(links, -1, pinned=True)
    # every round adds its frontier to one folder, which holds all nodes reached
    reached_path = f"{rounds.root}/reached"
    nodes.filter(F.col("code") == start).select("code", F.lit(0).alias("hops")) \
        .write.parquet(f"{reached_path}/depth=0")
    frontier = spark.read.parquet(f"{reached_path}/depth=0")
    depth = 0
    while frontier.count() > 0:
        depth += 1
        step = (frontier.select(F.col("code").alias("src")).join(links, "src")
                .select(F.col("dst").alias("code")).distinct()
                .join(spark.read.parquet(reached_path).select("code"), "code", "left_anti")
                .select("code", F.lit(depth).alias("hops")))
        step.write.parquet(f"{reached_path}/depth={depth}")
        frontier = spark.read.parquet(f"{reached_path}/depth={depth}")
    return spark.read.parquet(reached_path).select("code", F.col("hops").cast("int"))
