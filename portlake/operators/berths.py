"""Berth and waiting-time analytics over the stored berthing facts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from portlake.operators import report


def occupancy(facts: DataFrame) -> DataFrame:
    """Monthly calls and berthed hours per berth (exact repeats once)."""
    keys = ("IDBerco", "Ano", "Mes")
    kept = facts.filter(
        F.col("IDBerco").isNotNull() & F.col("Ano").isNotNull() & F.col("Mes").isNotNull()).dropDuplicates(["IDAtracacao"])
    return kept.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("calls"), F.sum("TAtracado").alias("berthed_hours"),
        F.avg("TAtracado").alias("mean_berthed_hours"))


def overlaps(facts: DataFrame, berth: str = "IDBerco", start: str = "DataAtracacao",
             end: str = "DataDesatracacao") -> DataFrame:
    """Per berth: calls, pairs of calls sharing a day, and the busiest day.

    Calls occupy closed day ranges.  Rather than pairing calls (quadratic in
    a busy berth) this is a sweep over days: calls are reduced to per-day
    counts of arrivals ``s`` and departures ``e`` (a departure counts on the
    day after the last occupied day), a running sum over days gives the calls
    already present, and each day contributes ``s * present + s * (s - 1) / 2``
    overlapping pairs.  The sweep window sees one row per berth and day, so a
    berth's size in rows never lands in one task.
    """
    calls = facts.filter(
        F.col(berth).isNotNull() & F.col(start).isNotNull() & F.col(end).isNotNull()
        & (F.col(end) >= F.col(start))).dropDuplicates(["IDAtracacao"])
    starts = calls.select(F.col(berth).alias("b"), F.unix_date(F.col(start)).alias("day"),
                          F.lit(1).alias("s"), F.lit(0).alias("e"))
    ends = calls.select(F.col(berth).alias("b"), (F.unix_date(F.col(end)) + 1).alias("day"),
                        F.lit(0).alias("s"), F.lit(1).alias("e"))
    daily = starts.unionByName(ends).groupBy("b", "day").agg(
        F.sum("s").cast("long").alias("s"), F.sum("e").cast("long").alias("e"))
    upto = Window.partitionBy("b").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    swept = daily.select(
        "b", "s",
        (F.sum("s").over(upto) - F.col("s")).alias("started_before"),
        F.sum("e").over(upto).alias("ended_by"))
    present = F.col("started_before") - F.col("ended_by")
    return swept.groupBy(F.col("b").alias(berth)).agg(
        F.sum("s").alias("calls"),
        F.sum(F.col("s") * present + F.expr("s * (s - 1) div 2"))
        .alias("overlapping_pairs"),
        F.max(present + F.col("s")).alias("max_concurrent"))


def exact_quantiles(df: DataFrame, groups: Sequence[str], value: str,
                    probs: dict[str, float]) -> DataFrame:
    """Exact linearly interpolated quantiles per group.

    For ``n`` ascending values ``v0..v(n-1)`` the ``p`` quantile is read at
    position ``(n - 1) * p``.  Values are counted first; a running count over
    whole units of ``value`` finds the units that hold those positions, and
    only the values in these are ranked.  So no task sees more of a group than
    its units, or the distinct values of one unit.  The grouping columns may
    not be null.
    """
    unit = F.floor(value).alias("_unit")
    freq = df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_c"))
    units = freq.groupBy(*groups, unit).agg(F.sum("_c").alias("_in_unit"))
    by_group = Window.partitionBy(*groups)
    upto = Window.unboundedPreceding, Window.currentRow
    units = units.select(
        *groups, "_unit", F.sum("_in_unit").over(by_group).alias("_n"),
        F.sum("_in_unit").over(by_group.orderBy("_unit").rowsBetween(*upto)).alias("_end"), "_in_unit")
    before = F.col("_end") - F.col("_in_unit")
    at = {name: (F.col("_n") - 1) * F.lit(p) for name, p in probs.items()}
    holds = F.lit(False)
    for pos in at.values():
        holds = holds | ((F.ceil(pos) >= before) & (F.floor(pos) < F.col("_end")))
    wanted = units.filter(holds).select(*groups, "_unit", "_n", before.alias("_before"))
    in_unit = Window.partitionBy(*groups, "_unit").orderBy(value).rowsBetween(*upto)
    ranked = freq.withColumn("_unit", unit).join(wanted, [*groups, "_unit"]).select(
        *groups, value, "_n", (F.col("_before") + F.sum("_c").over(in_unit)).alias("_cum"))
    aggs = [F.first("_n").alias("_n")]
    for name, pos in at.items():
        aggs += [F.min(F.when(F.col("_cum") > F.floor(pos), F.col(value))).alias(f"_lo_{name}"),
                 F.min(F.when(F.col("_cum") > F.ceil(pos), F.col(value))).alias(f"_hi_{name}"),
                 F.first(pos - F.floor(pos)).alias(f"_f_{name}")]
    stats = ranked.groupBy(*groups).agg(*aggs)
    return stats.select(*groups, F.col("_n").alias("n"), *[
        (F.col(f"_lo_{n}") + F.col(f"_f_{n}") * (F.col(f"_hi_{n}") - F.col(f"_lo_{n}"))).alias(n)
        for n in probs])


def wait_outliers(facts: DataFrame, factor: float = 3.0) -> DataFrame:
    """Calls whose waiting time exceeds their facility's q75 + factor * IQR."""
    rows = facts.filter(
        F.col("CDTUP").isNotNull() & F.col("TEsperaAtracacao").isNotNull()).dropDuplicates(["IDAtracacao"])
    limits = exact_quantiles(rows, ["CDTUP"], "TEsperaAtracacao", {"q25": 0.25, "q75": 0.75})
    limits = limits.select("CDTUP", (F.col("q75") + factor * (F.col("q75") - F.col("q25")))
                           .alias("upper_limit"))
    return (rows.join(limits, "CDTUP")
            .filter(F.col("TEsperaAtracacao") > F.col("upper_limit"))
            .select("IDAtracacao", "CDTUP", "TEsperaAtracacao", "upper_limit").dropDuplicates())


def approx_wait_quantiles(facts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of waiting time per facility.

    ``percentile_approx`` keeps a bounded sketch per group; with the default
    accuracy the rank error is at most n / 10,000.
    """
    rows = facts.filter(
        F.col("CDTUP").isNotNull() & F.col("TEsperaAtracacao").isNotNull()).dropDuplicates(["IDAtracacao"])
    q = F.percentile_approx("TEsperaAtracacao", [0.5, 0.9], accuracy)
    return (rows.groupBy("CDTUP").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
            .select("CDTUP", "rows", F.col("_q")[0].alias("p50_wait"),
                    F.col("_q")[1].alias("p90_wait")))


def wait_time_yoy(facts: DataFrame, years: tuple[int, int] = report.REPORT_YEARS) -> DataFrame:
    """Mean waiting time per scope and month against the year before."""
    kept = facts.filter(report.in_years(F.col("Ano"), *years) & F.col("Mes").isNotNull())
    scoped = report.explode_scopes(kept, report.default_scopes())
    means = scoped.groupBy("Localidade", "Ano", "Mes").agg(
        F.avg("TEsperaAtracacao").alias("mean_wait"))
    prior = report.prior_year_value("mean_wait")
    return means.select(
        "Localidade", "Ano", "Mes", "mean_wait", prior.alias("prior_mean_wait")).withColumn(
        "change_pct", F.when(F.col("prior_mean_wait") != 0,
                             (F.col("mean_wait") - F.col("prior_mean_wait")) * 100
                             / F.col("prior_mean_wait")))


def scope_year_totals(facts: DataFrame, years: tuple[int, int] = report.REPORT_YEARS) -> DataFrame:
    """Calls and mean hours per scope and year, plus an all-years row per scope.

    One ``rollup`` produces both levels; the grand total is dropped.
    """
    kept = facts.filter(report.in_years(F.col("Ano"), *years))
    scoped = report.explode_scopes(kept, report.default_scopes())
    return (scoped.rollup("Localidade", "Ano")
            .agg(F.count(F.lit(1)).alias("calls"), F.avg("TEsperaAtracacao").alias("mean_wait"),
                 F.avg("TAtracado").alias("mean_berthed"), F.grouping("Localidade").alias("_g"))
            .filter(F.col("_g") == 0)
            .select("Localidade", "Ano", "calls", "mean_wait", "mean_berthed"))


def utilization(facts: DataFrame, berth: str = "IDBerco", start: str = "DataAtracacao",
                end: str = "DataDesatracacao") -> DataFrame:
    """Occupied days per berth and calendar month, and their share of the month.

    A day is occupied when at least one call holds the berth on it (closed
    day ranges, as in :func:`overlaps`).  The same day sweep gives the number
    of calls present after each event day; the stretch up to the next event
    day is occupied when that number is positive, and each stretch is split
    at month boundaries.  Work per berth grows with its event days and the
    months they span, never with pairs of calls.
    """
    calls = facts.filter(
        F.col(berth).isNotNull() & F.col(start).isNotNull() & F.col(end).isNotNull()
        & (F.col(end) >= F.col(start))).dropDuplicates(["IDAtracacao"])
    starts = calls.select(F.col(berth).alias("b"), F.unix_date(F.col(start)).alias("day"),
                          F.lit(1).alias("delta"))
    ends = calls.select(F.col(berth).alias("b"), (F.unix_date(F.col(end)) + 1).alias("day"),
                        F.lit(-1).alias("delta"))
    daily = starts.unionByName(ends).groupBy("b", "day").agg(F.sum("delta").alias("delta"))
    ordered = Window.partitionBy("b").orderBy("day")
    swept = daily.select(
        "b", "day",
        F.sum("delta").over(ordered.rowsBetween(Window.unboundedPreceding, 0)).alias("present"),
        F.lead("day").over(ordered).alias("next_day"))
    busy = swept.filter((F.col("present") > 0) & F.col("next_day").isNotNull())
    first = F.date_from_unix_date(F.col("day"))
    last = F.date_from_unix_date(F.col("next_day") - 1)
    months = F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH"))
    pieces = busy.select("b", first.alias("_s"), last.alias("_e"), F.explode(months).alias("month"))
    month_end = F.last_day(F.col("month"))
    overlap = (F.datediff(F.least(F.col("_e"), month_end), F.greatest(F.col("_s"), F.col("month")))
               + 1)
    per_month = pieces.groupBy(F.col("b").alias(berth), "month").agg(
        F.sum(overlap).cast("long").alias("occupied_days"))
    return per_month.select(
        berth, F.year("month").alias("Ano"), F.month("month").alias("Mes"), "occupied_days",
        (F.col("occupied_days") / F.dayofmonth(F.last_day(F.col("month")))).alias("occupied_share"))


def facility_wait_trend(facts: DataFrame) -> DataFrame:
    """Monthly median waiting time per facility against the year before.

    Exact repeated rows count once; rows without facility, year, month or
    waiting time are left out.  Medians are exact (interpolated between the
    two middle values) and computed over value counts, so a busy facility is
    never gathered in one task.
    """
    rows = facts.filter(
        F.col("CDTUP").isNotNull() & F.col("Ano").isNotNull() & F.col("Mes").isNotNull()
        & F.col("TEsperaAtracacao").isNotNull()).dropDuplicates(["IDAtracacao"])
    medians = exact_quantiles(rows, ["CDTUP", "Ano", "Mes"], "TEsperaAtracacao",
                              {"median_wait": 0.5})
    prior = report.prior_year_value("median_wait", partition=("CDTUP", "Mes"))
    out = medians.select("CDTUP", "Ano", "Mes", F.col("n").alias("calls"), "median_wait",
                         prior.alias("prior_median_wait"))
    return out.withColumn("change_pct", F.when(
        F.col("prior_median_wait") != 0,
        (F.col("median_wait") - F.col("prior_median_wait")) * 100 / F.col("prior_median_wait")))
