"""Account for every raw row: what a load does with it, and why."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portlake.functions import decimal_comma, read_bigint
from portlake.operators.rows import HASHES, row_hashes


def counted_rows(raw: DataFrame, key: str, call: str | None = None, weight: str | None = None) -> DataFrame:
    """How often each distinct row occurs: ``id``, ``call``, ``tonnes``, hashes of the row and ``copies``.

    ``id`` and ``call`` are columns read as whole numbers, ``tonnes`` a column read as a number; those not
    named are left out.
    """
    values = [read_bigint(F.col(key)).alias("id")]
    if call:
        values.append(read_bigint(F.col(call)).alias("call"))
    if weight:
        values.append(decimal_comma(F.col(weight)).alias("tonnes"))
    return raw.groupBy(*values, *row_hashes(raw)).agg(F.count(F.lit(1)).alias("copies"))


def _outcomes(rows: DataFrame, last: Column) -> DataFrame:
    """Hashes of each row, ``outcome`` and ``rows``; ``last`` is the outcome of one row of each consistent id."""
    entry = lambda outcome, n: F.struct(outcome.alias("outcome"), n.alias("rows"))
    all_of = lambda outcome: F.array(entry(F.lit(outcome), F.col("copies")))
    outcomes = F.when(F.col("id").isNull(), all_of("no_id")).when(F.col("conflict"), all_of("conflict")).otherwise(
        F.array(entry(last, F.lit(1).cast("long")), entry(F.lit("repeat"), F.col("copies") - 1)))
    kept = [c for c in (*HASHES, "tonnes") if c in rows.columns]
    return rows.select(*kept, F.explode(outcomes).alias("o")).select(*kept, "o.outcome", "o.rows").where("rows > 0")


def reconcile(berthings: DataFrame, cargo: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What becomes of each distinct berthing and cargo row, from :func:`counted_rows` of both.

    The first that fits counts: ``no_id``; ``conflict``, when rows with one id differ; ``repeat``, for
    all but one of equal rows; for cargo ``no_call``, when its call is unknown, and ``call_conflict``, when
    its call's rows differ; else ``loaded``.
    """
    conflicts = lambda rows: rows.where("id is not null").groupBy("id").agg((F.count(F.lit(1)) > 1).alias("conflict"))
    calls = conflicts(berthings)
    known = calls.select(F.col("id").alias("known_call"), F.col("conflict").alias("call_conflict"))
    of_cargo = cargo.join(conflicts(cargo), "id", "left").join(known, F.col("call") == F.col("known_call"), "left")
    last = F.when(F.col("call").isNotNull() & F.col("known_call").isNull(), "no_call") \
        .when(F.col("call_conflict"), "call_conflict")
    return (_outcomes(berthings.join(calls, "id", "left"), F.lit("loaded")),
            _outcomes(of_cargo, last.otherwise("loaded")))


def rejected_rows(raw: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The rows of ``raw`` that are not loaded, as stored and as often, with their ``outcome``."""
    lost = outcomes.where("outcome != 'loaded'").select(*HASHES, "outcome", F.col("rows").alias("_rows"))
    row = F.struct(*[F.col(f"`{c}`") for c in raw.columns])
    once = raw.select(row.alias("row"), *row_hashes(raw)).join(lost, list(HASHES)).select("row", "outcome", "_rows").distinct()
    copies = F.explode(F.sequence(F.lit(1).cast("long"), F.col("_rows")))
    return once.select("row.*", "outcome", copies.alias("_copy")).drop("_copy")


def totals(outcomes: DataFrame, dataset: str, weighed: bool = False) -> DataFrame:
    """Rows and gross tonnes per outcome; datasets that are not weighed have null tonnes."""
    tonnes = F.coalesce(F.sum(F.col("tonnes") * F.col("rows")), F.lit(0.0)) if weighed else F.lit(None).cast("double")
    return outcomes.groupBy("outcome").agg(F.sum("rows").alias("rows"), tonnes.alias("gross_tonnes")) \
        .select(F.lit(dataset).alias("dataset"), "outcome", "rows", "gross_tonnes")
