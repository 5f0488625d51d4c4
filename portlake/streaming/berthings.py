"""Streaming jobs over raw berthing rows."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portlake.functions import month_number, null_tokens, read_int
from portlake.operators import report
from portlake.operators.facts import milestone_times
from portlake.plans import sql_rules as R
from portlake.session import read_table
from portlake.sources.lake import path_exists
from portlake.streaming.streams import (
    overwrite_each_batch, partition_per_batch, read_output, run_available, stream_home,
    table_stream,
)


def monthly_counts(raw: DataFrame, years: tuple[int, int] = report.REPORT_YEARS) -> DataFrame:
    """Berthing counts per scope, year and month from raw rows (batch or stream)."""
    cleaned = raw.select(
        read_int(null_tokens(F.col("Ano"))).alias("Ano"),
        month_number(null_tokens(F.col("Mes"))).alias("Mes"),
        null_tokens(F.col("UF")).alias("UF"))
    kept = cleaned.filter(report.in_years(F.col("Ano"), *years))
    scoped = report.explode_scopes(kept, report.default_scopes())
    return scoped.groupBy("Localidade", "Ano", "Mes").agg(
        F.count(F.lit(1)).alias("Numero_Atracacoes"))


def streaming_monthly_berthing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep monthly berthing counts for the three scopes current as rows stream in.

    The aggregation state lives in the stream's checkpoint; each micro-batch
    rewrites the small result table, so a restart neither loses nor
    double-counts rows.
    """
    home = stream_home(spark, "monthly_berthing_counts", tables_dir)
    counts = monthly_counts(table_stream(spark, tables_dir, "atracacao"))
    writer = counts.writeStream.outputMode("complete").foreachBatch(
        overwrite_each_batch(f"{home}/result"))
    run_available(writer, f"{home}/checkpoint")
    return read_output(spark, f"{home}/result", counts.schema).select(
        "Localidade", "Ano", "Mes", "Numero_Atracacoes")


def row_key(df: DataFrame) -> F.Column:
    """SHA-256 of a row's values; NULL and empty text hash differently."""
    return F.sha2(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])), 256)


def streaming_berthing_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pass raw berthing rows on as they stream in, dropping exact repeats.

    The set of rows already passed is kept in the stream's state as one
    fixed-size key per distinct row, so it survives restarts without holding
    whole rows.  Each batch's new rows are appended to the lake under their
    batch id.
    """
    home = stream_home(spark, "berthing_dedup", tables_dir)
    raw = table_stream(spark, tables_dir, "atracacao")
    columns = raw.columns
    unique = raw.withColumn("_row_key", row_key(raw)).dropDuplicates(["_row_key"])
    writer = unique.writeStream.outputMode("append").foreachBatch(
        partition_per_batch(f"{home}/lake"))
    run_available(writer, f"{home}/checkpoint")
    return read_output(spark, f"{home}/lake", raw.schema).select(*columns)


def late_berthings_batch(batch: DataFrame, batch_id: int, home: str, allowed_lateness_days: int = 30) -> None:
    """Count one arrival's rows by month, and quarantine those that come too late.

    A month takes rows until the latest berthing time of earlier arrivals lies
    ``allowed_lateness_days`` past its end.  Rows without a berthing time belong to no month and are quarantined.
    Everything written is keyed by batch id, so a replay replaces itself.
    """
    spark = batch.sparkSession
    earlier = read_output(spark, f"{home}/marks", "latest timestamp_ntz, batch_id int").filter(F.col("batch_id") < batch_id)
    mark = F.lit(earlier.agg(F.max("latest")).first()[0]).cast("timestamp_ntz")
    berthed = milestone_times(batch)["berthed"]
    month_end = F.add_months(F.trunc(berthed, "month"), 1).cast("timestamp_ntz")
    closed = F.coalesce(month_end <= mark - F.expr(f"INTERVAL {allowed_lateness_days} DAYS"), F.lit(False))
    late = berthed.isNull() | closed
    partition_per_batch(f"{home}/quarantine")(batch.where(late), batch_id)
    counts = batch.groupBy(F.year(berthed).alias("year"), F.month(berthed).alias("month")) \
        .agg(F.count_if(~late).alias("counted"), F.count_if(late).alias("too_late"))
    partition_per_batch(f"{home}/counts")(counts, batch_id)
    partition_per_batch(f"{home}/marks")(batch.agg(F.max(berthed).alias("latest")), batch_id)


def yearly_arrivals(raw: DataFrame, folder: str) -> Iterator[str]:
    """Land raw berthings in ``folder`` as they would arrive: by year of unberthing, those without one last.

    Yields after each arrival, so that a stream can take it before the next one lands.  An arrival that
    has landed before is not written again.
    """
    spark, year = raw.sparkSession, F.year(milestone_times(raw)["unberthed"])
    years = sorted((r[0] for r in raw.select(year).distinct().collect()), key=lambda y: (y is None, y or 0))
    for number, y in enumerate(years):
        arrival = f"{folder}/arrival={number:05d}"
        if not path_exists(spark, f"{arrival}/_SUCCESS"):
            raw.where(year.eqNullSafe(F.lit(y))).write.mode("overwrite").parquet(arrival)
        yield arrival


def streaming_late_berthings(spark: SparkSession, tables_dir: str,
                             allowed_lateness_days: int = 30) -> DataFrame:
    """Monthly berthing counts while rows arrive year by year, and how many came too late.

    Each arrival is one batch of the stream (see :func:`late_berthings_batch`); its quarantined rows are
    kept as stored.  A restart goes on with the first arrival that was not finished.
    """
    home = stream_home(spark, "late_berthings", tables_dir)
    raw = read_table(spark, tables_dir, "atracacao")
    for arrival in yearly_arrivals(raw, f"{home}/arrivals"):
        stream = spark.readStream.schema(raw.schema).parquet(f"{home}/arrivals/*")
        run_available(stream.writeStream.foreachBatch(
            lambda batch, batch_id: late_berthings_batch(batch, batch_id, home, allowed_lateness_days)), f"{home}/checkpoint")
    return read_output(spark, f"{home}/counts", "year int, month int, counted bigint, too_late bigint, batch_id int") \
        .groupBy("year", "month").agg(F.sum("counted").alias("counted"), F.sum("too_late").alias("too_late"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the final results of the streams above.

STREAMING_BERTHING_DEDUP_SQL = "SELECT DISTINCT * FROM atracacao"


_BERTHED, _UNBERTHED = R.milestone(R.nt("DataAtracacao")), R.milestone(R.nt("DataDesatracacao"))

STREAMING_LATE_BERTHINGS_SQL = f"""
WITH t AS (SELECT {_BERTHED} AS berthed, year({_UNBERTHED}) AS arrival FROM atracacao),
arrivals AS (SELECT arrival, MAX(berthed) AS latest FROM t GROUP BY arrival),
marks AS (SELECT arrival, MAX(latest) OVER (ORDER BY arrival NULLS LAST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
          FROM arrivals),
judged AS (SELECT berthed, berthed IS NULL OR COALESCE(
             date_trunc('month', berthed) + INTERVAL 1 MONTH <= mark - INTERVAL 30 DAY, FALSE) AS late
           FROM t JOIN marks ON t.arrival IS NOT DISTINCT FROM marks.arrival)
SELECT CAST(year(berthed) AS INTEGER) AS year, CAST(month(berthed) AS INTEGER) AS month,
  COUNT(*) FILTER (NOT late) AS counted, COUNT(*) FILTER (late) AS too_late
FROM judged GROUP BY ALL
"""
