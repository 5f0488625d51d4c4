"""The monthly berthing report and its building blocks.

The report counts berthings per locality, year and month, averages the
waiting and berthed hours and compares each month's count with the same month
of the year before.  Localities ("scopes") may overlap: a berthing in Ceará
also counts for the Northeast and for Brazil.  Instead of one scan per scope
and a union, every row is exploded into the scopes it belongs to and a single
aggregation runs over one scan; the prior-year value comes from a range window
over the (small) aggregate, not from a self-join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portlake.functions import hours_between, month_number, null_tokens, read_int

# States of the Northeast region, as two-letter codes.
NORTHEAST_STATES = ("MA", "PI", "CE", "RN", "PB", "PE", "AL", "SE", "BA")

REPORT_YEARS = (2021, 2023)

REPORT_COLUMNS = ("Localidade", "Numero_Atracacoes", "Tempo_Espera_Medio",
                  "Tempo_Atracado_Medio", "Mes", "Ano", "Variacao_Num_Atracacoes")

Scope = tuple[str, Column]


def default_scopes(state_col: str = "UF") -> list[Scope]:
    """Brazil (every row), the Northeast and Ceará, matched on ``state_col``.

    State codes match exactly as stored: no trimming or case folding.
    """
    state = F.col(state_col)
    return [
        ("Brasil", F.lit(True)),
        ("Nordeste", state.isin(*NORTHEAST_STATES)),
        ("Ceará", state == F.lit("CE")),
    ]


def in_years(col: Column, lo: int, hi: int) -> Column:
    """``lo <= col <= hi``; a NULL year is left out."""
    return col.between(lo, hi)


def explode_scopes(df: DataFrame, scopes: Sequence[Scope],
                   name: str = "Localidade") -> DataFrame:
    """One output row per input row and matching scope.

    Scope predicates that are NULL (for example a NULL state) do not match.
    """
    labels = F.array(*[F.when(pred, F.lit(label)) for label, pred in scopes])
    return df.withColumn(name, F.explode(F.array_compact(labels)))


def column_scope(df: DataFrame, col: str, name: str = "Localidade") -> DataFrame:
    """Use a column's stored value as the scope; NULL values are left out."""
    return df.withColumn(name, F.col(col)).filter(F.col(name).isNotNull())


def int_div(numerator: Column, denominator: Column) -> Column:
    """Exact floor division of non-negative whole numbers."""
    return ((numerator - F.pmod(numerator, denominator)) / denominator).cast("long")


def pct_change_counts(current: Column, prior: Column) -> Column:
    """Percent change of a count, rounded exactly to 2 places, halves away
    from zero.  A missing or zero prior gives 0.

    Counts are whole numbers, so the rounding is done in integer arithmetic:
    ``sign(d) * floor((|d| * 20000 + p) / (2p)) / 100`` for difference ``d``
    and prior ``p``.  Doubles would miss ties such as 23 on 4,000.
    """
    diff = current.cast("long") - prior.cast("long")
    prior_l = prior.cast("long")
    hundredths = int_div(F.abs(diff) * 20000 + prior_l, prior_l * 2)
    change = F.signum(diff) * hundredths / F.lit(100.0)
    return F.coalesce(F.when(prior_l != 0, change), F.lit(0.0))


def pct_change_values(current: Column, prior: Column) -> Column:
    """Percent change of a measure, rounded half away from zero to 2 places;
    0 when the prior is missing or zero."""
    change = F.round((current - prior) * 100 / prior, 2)
    return F.coalesce(F.when(prior != 0, change), F.lit(0.0))


def prior_year_value(value: str, partition: Sequence[str] = ("Localidade", "Mes"),
                     year: str = "Ano", month: str = "Mes") -> Column:
    """The value of the same scope and month one year earlier, or NULL.

    A range frame of exactly ``year - 1`` finds the prior year even when a
    year in between is missing (a plain ``lag`` would reach across the gap).
    A NULL month never has a prior.
    """
    window = Window.partitionBy(*partition).orderBy(F.col(year)).rangeBetween(-1, -1)
    return F.when(F.col(month).isNotNull(), F.max(value).over(window))


def monthly_berthing_stats(scoped: DataFrame, count_col: str = "IDAtracacao",
                           wait_col: str = "TEsperaAtracacao",
                           berthed_col: str = "TAtracado") -> DataFrame:
    """Count and mean hours per scope, year and month (NULL month its own group)."""
    return scoped.groupBy("Localidade", "Ano", "Mes").agg(
        F.count(count_col).alias("Numero_Atracacoes"),
        F.avg(wait_col).alias("Tempo_Espera_Medio"),
        F.avg(berthed_col).alias("Tempo_Atracado_Medio"),
    )


def with_count_change(stats: DataFrame) -> DataFrame:
    """Add ``Variacao_Num_Atracacoes`` and order the report columns."""
    prior = prior_year_value("Numero_Atracacoes")
    return stats.select(
        "Localidade",
        "Numero_Atracacoes",
        "Tempo_Espera_Medio",
        "Tempo_Atracado_Medio",
        F.col("Mes").cast("int").alias("Mes"),
        F.col("Ano").cast("int").alias("Ano"),
        pct_change_counts(F.col("Numero_Atracacoes"), prior).alias("Variacao_Num_Atracacoes"),
    )


def sort_report(report: DataFrame) -> DataFrame:
    """Ascending by locality, year and month; NULLs first."""
    return report.orderBy(F.col("Localidade").asc_nulls_first(),
                          F.col("Ano").asc_nulls_first(),
                          F.col("Mes").asc_nulls_first())


def monthly_report(facts: DataFrame, scopes: Sequence[Scope] | None = None,
                   years: tuple[int, int] = REPORT_YEARS, state_col: str = "UF",
                   sort: bool = True) -> DataFrame:
    """Monthly berthing report over typed berthing facts.

    ``facts`` needs ``IDAtracacao``, ``Ano``, ``Mes``, the state column,
    ``TEsperaAtracacao`` and ``TAtracado``.  The year filter runs before the
    prior-year comparison, so the first kept year always shows 0.
    """
    scopes = default_scopes(state_col) if scopes is None else scopes
    kept = facts.filter(in_years(F.col("Ano"), *years))
    report = with_count_change(monthly_berthing_stats(explode_scopes(kept, scopes)))
    return sort_report(report) if sort else report


def monthly_report_by_column(facts: DataFrame, scope_col: str,
                             years: tuple[int, int] = REPORT_YEARS) -> DataFrame:
    """The monthly report with every value of ``scope_col`` as its own scope."""
    kept = facts.filter(in_years(F.col("Ano"), *years))
    return with_count_change(monthly_berthing_stats(column_scope(kept, scope_col)))


def berthings_from_raw(raw: DataFrame) -> DataFrame:
    """Report inputs straight from raw berthing text.

    Exact repeated rows count once; year, month and state are cleaned as the
    loader cleans them and the two report durations come from the parsed
    milestones (``TEsperaAtracacao`` arrived to berthed, ``TAtracado`` berthed
    to unberthed).
    """
    from portlake.operators.facts import milestone_times
    rows = raw.dropDuplicates()
    times = milestone_times(rows)
    return rows.select(
        F.col("IDAtracacao"),
        read_int(null_tokens(F.col("Ano"))).alias("Ano"),
        month_number(null_tokens(F.col("Mes"))).alias("Mes"),
        null_tokens(F.col("UF")).alias("UF"),
        hours_between(times["arrived"], times["berthed"]).alias("TEsperaAtracacao"),
        hours_between(times["berthed"], times["unberthed"]).alias("TAtracado"),
    )
