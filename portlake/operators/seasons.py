"""Take the seasonal pattern out of monthly counts, so that neighbouring months can be compared."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portlake.operators import report


def seasonally_adjusted(facts: DataFrame, scopes: Sequence[report.Scope] | None = None,
                        years: tuple[int, int] = report.REPORT_YEARS) -> DataFrame:
    """Monthly calls per scope, with their trend, seasonal factor, and the calls less the season.

    Classical decomposition by ratios to a moving average.  ``trend`` is the mean over twelve months centred on a
    month, whose outermost two months count half; it is NULL within six months of either end.  A calendar month's
    ``factor`` is its mean ratio of calls to trend, scaled so that a scope's twelve factors average 1;
    without a ratio for every calendar month, a scope has no factors.

    A series runs from a scope's first to its last month with calls; months between without calls count 0.  Calls
    are counted before anything else, so all windows hold a few months.
    """
    calls = facts.where(report.in_years(F.col("Ano"), *years) & F.col("Mes").between(1, 12)).dropDuplicates(["IDAtracacao"])
    month = (F.col("Ano") * 12 + F.col("Mes") - 1).alias("month")
    counts = report.explode_scopes(calls, report.default_scopes() if scopes is None else scopes) \
        .groupBy("Localidade", month).agg(F.count("*").alias("calls"))

    # each month is followed by the empty months up to the next one with calls
    in_order = Window.partitionBy("Localidade").orderBy("month")
    series = counts.withColumn("until", F.coalesce(F.lead("month").over(in_order) - 1, F.col("month")))
    series = series.select("Localidade", "calls", F.col("month").alias("counted"), F.explode(F.sequence("month", "until")).alias("month"))
    series = series.select("Localidade", "month", F.when(F.col("month") == F.col("counted"), F.col("calls")).otherwise(0).alias("calls"))

    inner, outer = in_order.rowsBetween(-5, 5), in_order.rowsBetween(-6, 6)
    trend = F.when(F.count("*").over(outer) == 13, (F.sum("calls").over(inner) + F.sum("calls").over(outer)) / 24)
    series = series.select("*", (F.col("month") % 12 + 1).alias("Mes"), trend.alias("trend"))
    ratio = F.avg(F.when(F.col("trend") > 0, F.col("calls") / F.col("trend")))
    series = series.withColumn("ratio", ratio.over(Window.partitionBy("Localidade", "Mes")))

    # a calendar month's ratio stands on each of its years, and is added up once
    scope = Window.partitionBy("Localidade")
    ratios = F.aggregate(
        F.collect_set(F.when(F.col("ratio").isNotNull(), F.struct("Mes", "ratio"))).over(scope),
        F.struct(F.lit(0).alias("months"), F.lit(0.0).alias("total")),
        lambda sums, r: F.struct((sums["months"] + 1).alias("months"), (sums["total"] + r["ratio"]).alias("total")))
    series = series.withColumn("ratios", ratios)
    factor = F.when((F.col("ratios.months") == 12) & (F.col("ratios.total") != 0), F.col("ratio") * 12 / F.col("ratios.total"))
    return series.select(
        "Localidade", F.floor(F.col("month") / 12).cast("int").alias("Ano"), F.col("Mes").cast("int").alias("Mes"),
        "calls", "trend", factor.alias("factor")) \
        .withColumn("adjusted", F.when(F.col("factor") != 0, F.col("calls") / F.col("factor")))
