"""Streaming cargo tonnage joined to the stored berthing facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portlake.operators.cargo import distinct_facts, per_call, read_cargo
from portlake.session import read_table, run_dir
from portlake.streaming.streams import (
    partition_per_batch, read_output, run_available, stream_home, table_stream,
)

TOTALS = "SGUF string, Ano int, Mes int, cargo_rows long, gross_tonnes double"


def tonnage_by_state_month(cargo: DataFrame, facts: DataFrame) -> DataFrame:
    """Cargo rows and gross tonnes per fact state, year and month.

    Cargo is totalled per call before the join, so a call with very many cargo
    rows is one row by then.  ``facts`` carries one row per ``_call``.
    """
    calls = per_call(cargo, [], n=F.count(F.lit(1)), w=F.sum("_weight"))
    return calls.join(facts, "_call").groupBy("SGUF", "Ano", "Mes").agg(
        F.sum("n").alias("cargo_rows"), F.sum("w").alias("gross_tonnes"))


def streaming_cargo_tonnage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep monthly gross tonnes per state current while cargo rows stream in.

    Every micro-batch adds its own totals to a small table, whose sums are the
    result.  A replayed batch replaces its totals, so restarts are exact.  The
    facts are reduced to one row per call once, before the stream begins.
    """
    home, prepared = stream_home(spark, "cargo_tonnage", tables_dir), run_dir(spark, "cargo_tonnage_facts")
    distinct_facts(read_table(spark, tables_dir, "atracacao_fato"), ["SGUF", "Ano", "Mes"]).write.parquet(prepared)
    facts, add = spark.read.parquet(prepared), partition_per_batch(f"{home}/totals")
    cargo = read_cargo(table_stream(spark, tables_dir, "carga"), distinct=False)
    run_available(cargo.writeStream.foreachBatch(
        lambda batch, batch_id: add(tonnage_by_state_month(batch, facts), batch_id)), f"{home}/checkpoint")
    return read_output(spark, f"{home}/totals", TOTALS).groupBy("SGUF", "Ano", "Mes").agg(
        F.sum("cargo_rows").alias("cargo_rows"), F.sum("gross_tonnes").alias("gross_tonnes"))


def _tonnage_sql() -> str:
    from portlake.plans import sql_rules as R
    return f"""
WITH f AS (SELECT DISTINCT * FROM atracacao_fato)
SELECT f.SGUF, f.Ano, f.Mes, COUNT(*) AS cargo_rows,
       SUM({R.decimal_comma('c.VLPesoCargaBruta')}) AS gross_tonnes
FROM carga c JOIN f ON {R.read_bigint('c.IDAtracacao')} = f.IDAtracacao
GROUP BY 1, 2, 3
"""


STREAMING_CARGO_TONNAGE_SQL = _tonnage_sql()
