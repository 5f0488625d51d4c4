"""Data-quality checks over raw and stored port tables.

Each check returns a DataFrame of findings.  Row-level checks are single
projections followed by a distinct; key and repeat checks aggregate with
partial (map-side) aggregation, so a hot key costs one row per map task in
the shuffle, never one task holding all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portlake.functions import (
    MISSING_TOKENS, decimal_comma, digits_int, is_present, month_number, null_tokens,
    read_int, standardize_name,
)
from portlake.operators.facts import milestone_times
from portlake.operators.rows import row_hashes

# The 27 Brazilian state codes, upper case, alphabetical.
STATE_CODES = ("AC", "AL", "AM", "AP", "BA", "CE", "DF", "ES", "GO", "MA", "MG", "MS", "MT",
               "PA", "PB", "PE", "PI", "PR", "RJ", "RN", "RO", "RR", "RS", "SC", "SE", "SP", "TO")

# Milestone pairs checked for order: (name, earlier role, later role).
MILESTONE_ORDER = (
    ("arrived>berthed", "arrived", "berthed"),
    ("berthed>started", "berthed", "started"),
    ("started>ended", "started", "ended"),
    ("ended>unberthed", "ended", "unberthed"),
)


def repeat_counts(df: DataFrame, key: str, copied: bool = False) -> DataFrame:
    """Per stored key found on two or more rows: ``rows`` and ``distinct_rows``.

    Rows are compared on every column with NULL equal to NULL, by their
    hashes, so that only the key and 16 bytes a row are moved.  The first
    aggregation collapses exact copies (partially, before the shuffle); the
    second counts versions per key.  ``copied`` leaves out rows without an
    exact copy before they are moved again.
    """
    per_row = df.groupBy(F.col(f"`{key}`"), *row_hashes(df)).agg(F.count(F.lit(1)).alias("_n"))
    if copied:
        per_row = per_row.filter(F.col("_n") > 1)
    return (per_row.groupBy(F.col(f"`{key}`").alias(key))
            .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .filter(F.col("rows") > 1))


def exact_repeats(df: DataFrame, key: str, dataset: str) -> DataFrame:
    """Per key: rows beyond the distinct ones (``extra_copies`` > 0).

    A row without a copy adds as much to ``rows`` as to ``distinct_rows``, so it is left out early.
    """
    return (repeat_counts(df, key, copied=True)
            .select(F.lit(dataset).alias("dataset"), F.col(key).alias("id"),
                    (F.col("rows") - F.col("distinct_rows")).alias("extra_copies"))
            .filter(F.col("extra_copies") > 0))


def revisions(df: DataFrame, key: str) -> DataFrame:
    """Keys with two or more distinct rows and the columns that differ.

    A column differs when its values are not all the same, NULL counting as
    a value: some but not all rows are NULL, or the smallest and largest
    non-NULL values differ.  All three per-column aggregates are partial.
    """
    distinct_rows = df.dropDuplicates()
    others = [c for c in df.columns if c != key]
    aggs = [F.count(F.lit(1)).alias("versions")]
    for i, c in enumerate(others):
        col = F.col(f"`{c}`")
        aggs += [F.count(col).alias(f"_c{i}"), F.min(col).alias(f"_lo{i}"),
                 F.max(col).alias(f"_hi{i}")]
    grouped = distinct_rows.groupBy(F.col(f"`{key}`").alias(key)).agg(*aggs)
    changed = [F.when(((F.col(f"_c{i}") > 0) & (F.col(f"_c{i}") < F.col("versions")))
                      | (F.col(f"_lo{i}") != F.col(f"_hi{i}")), F.lit(c))
               for i, c in enumerate(others)]
    return (grouped.filter(F.col("versions") >= 2)
            .select(key, "versions",
                    F.array_sort(F.array_compact(F.array(*changed))).alias("changed_fields")))


def period_mismatch(raw: DataFrame, id_col: str = "IDAtracacao") -> DataFrame:
    """Raw berthings whose cleaned year and month disagree with the berthing date."""
    berthed = milestone_times(raw)["berthed"]
    rows = raw.select(
        F.col(id_col).alias("IDAtracacao"),
        read_int(null_tokens(F.col(_find(raw, "ano")))).alias("Ano"),
        month_number(null_tokens(F.col(_find(raw, "mes")))).alias("Mes"),
        F.year(berthed).alias("berthed_year"),
        F.month(berthed).alias("berthed_month"))
    complete = (F.col("berthed_year").isNotNull() & F.col("Ano").isNotNull()
                & F.col("Mes").isNotNull())
    differs = (F.col("Ano") != F.col("berthed_year")) | (F.col("Mes") != F.col("berthed_month"))
    return rows.filter(complete & differs).dropDuplicates()


def _find(df: DataFrame, standardized: str) -> str:
    """The stored column whose standardized name is ``standardized``."""
    for c in df.columns:
        if standardize_name(c) == standardized:
            return f"`{c}`"
    raise KeyError(standardized)


def milestone_order_violations(raw: DataFrame, id_col: str = "IDAtracacao") -> DataFrame:
    """Raw berthings whose milestones run backwards, with the failing pairs."""
    times = milestone_times(raw)
    failed = F.array_compact(F.array(*[
        F.when(times[a].isNotNull() & times[b].isNotNull() & (times[a] > times[b]), F.lit(name))
        for name, a, b in MILESTONE_ORDER]))
    return (raw.select(F.col(id_col).alias("IDAtracacao"), failed.alias("failed"))
            .filter(F.size("failed") > 0).dropDuplicates())


def cargo_number_parse_failures(raw: DataFrame, id_col: str = "IDCarga") -> DataFrame:
    """Raw cargo numbers the cleaning rules cannot read or would alter.

    ``unparsable`` when the reading is NULL, else ``sign_lost`` when the text
    holds ``-``, else ``altered`` when it holds more than digits and (for the
    decimal fields) one separator.
    """
    fields = (("TEU", decimal_comma, r"^[0-9]*[.,]?[0-9]*\z"),
              ("QTCarga", digits_int, r"^[0-9]*\z"),
              ("VLPesoCargaBruta", decimal_comma, r"^[0-9]*[.,]?[0-9]*\z"))
    findings = []
    for name, reader, clean_form in fields:
        value = F.col(name)
        reason = (F.when(reader(value).isNull(), F.lit("unparsable"))
                  .when(value.contains("-"), F.lit("sign_lost"))
                  .when(~value.rlike(clean_form), F.lit("altered")))
        findings.append(F.when(is_present(value) & reason.isNotNull(), F.struct(
            F.lit(name).alias("field"), value.alias("value"), reason.alias("reason"))))
    return (raw.select(F.col(id_col).alias("IDCarga"),
                       F.explode(F.array_compact(F.array(*findings))).alias("f"))
            .select("IDCarga", "f.field", "f.value", "f.reason").dropDuplicates())


def missing_token_profile(df: DataFrame, dataset: str,
                          tokens: Sequence[str] = MISSING_TOKENS) -> DataFrame:
    """How missing values are written per column: NULL, empty text or a token.

    One global aggregation computes every (column, token) count in one scan;
    the result is unpivoted and zero counts are dropped.
    """
    spellings = [("<null>", lambda c: c.isNull()), ("", lambda c: c == "")]
    spellings += [(t, (lambda tok: (lambda c: c == tok))(t)) for t in tokens]
    aggs, labels = [], []
    for i, name in enumerate(df.columns):
        col = F.col(f"`{name}`")
        for j, (token, test) in enumerate(spellings):
            aggs.append(F.count(F.when(test(col), F.lit(1))).alias(f"n{i}_{j}"))
            labels.append((name, token, f"n{i}_{j}"))
    counts = df.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(name).alias("field"), F.lit(token).alias("token"),
                                 F.col(alias).alias("rows")) for name, token, alias in labels])
    return (counts.select(F.explode(entries).alias("e"))
            .select(F.lit(dataset).alias("dataset"), "e.field", "e.token", "e.rows")
            .filter(F.col("rows") > 0))


def state_code_anomalies(raw: DataFrame, state_col: str = "UF") -> DataFrame:
    """Stored state values that are not one of the 27 codes, with row counts."""
    state = F.col(state_col)
    return (raw.groupBy(state.alias("value")).agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col("value").isNull() | ~F.col("value").isin(*STATE_CODES)))


def null_profile(df: DataFrame) -> DataFrame:
    """NULL count and fraction for every column (a floating NaN is not NULL)."""
    total = F.count(F.lit(1)).alias("_rows")
    counts = df.agg(total, *[F.count(F.when(F.col(f"`{c}`").isNull(), F.lit(1))).alias(f"n{i}")
                             for i, c in enumerate(df.columns)])
    entries = F.array(*[F.struct(F.lit(c).alias("field"), F.col(f"n{i}").alias("nulls"))
                        for i, c in enumerate(df.columns)])
    return (counts.select(F.explode(entries).alias("e"), "_rows")
            .select("e.field", "e.nulls", F.col("_rows").alias("rows"),
                    F.when(F.col("_rows") > 0, F.col("e.nulls") / F.col("_rows"))
                    .alias("null_fraction")))


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Key values held by more than one row, plus the NULL key if any row lacks one."""
    return (df.groupBy(F.col(key)).agg(F.count(F.lit(1)).alias("rows"))
            .filter((F.col("rows") > 1) | F.col(key).isNull()))


def orphans(child: DataFrame, parent_keys: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent (a NULL key is allowed)."""
    return child.filter(F.col(key).isNotNull()).join(parent_keys, key, "left_anti")


def row_count(df: DataFrame, name: str, label: str = "table_name") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias(label), "rows")


def schema_rows(df: DataFrame, dataset: str) -> list[tuple[str, int, str, str]]:
    """(dataset, position, field, data_type) for each column, from the schema."""
    return [(dataset, i, f.name, f.dataType.simpleString())
            for i, f in enumerate(df.schema.fields, start=1)]


def frequent_values(df: DataFrame, col: str, min_share: float) -> DataFrame:
    """Values of ``col`` holding at least ``min_share`` of all rows, with shares.

    NULL is not a value but counts in the total.  Counting is exact: the
    total comes from the Parquet footers (``count`` of a scan reads no data)
    and the per-value counts from one partially aggregated group-by.
    """
    total = df.count()
    per_value = df.filter(F.col(col).isNotNull()).groupBy(F.col(col)).agg(
        F.count(F.lit(1)).alias("_n"))
    share = F.col("_n") / F.lit(float(total)) if total else F.lit(None).cast("double")
    return per_value.select(col, share.alias("share")).filter(F.col("share") >= min_share)


def cargo_problems(versions: DataFrame, berthing_facts: DataFrame) -> DataFrame:
    """Repeated cargo ids, and cargo of calls that have no berthing fact.

    ``versions`` counts equal raw rows (see ``cargo_versions``), so a cargo id or call that holds many
    rows reaches the later steps as one row per task.  ``rows`` counts raw rows
    and ``distinct_rows`` how many different ones there are.
    """
    pairs = versions.groupBy("IDCarga", "IDAtracacao") \
        .agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    repeated = pairs.groupBy("IDCarga").agg(F.sum("rows").alias("rows"), F.sum("distinct_rows").alias("distinct_rows")) \
        .filter(F.col("rows") > 1).withColumn("IDAtracacao", F.lit(None).cast("long"))
    orphans = pairs.filter(F.col("IDAtracacao").isNotNull()) \
        .join(berthing_facts.select("IDAtracacao"), "IDAtracacao", "left_anti")
    columns = ["IDCarga", "IDAtracacao", "rows", "distinct_rows"]
    return repeated.select(F.lit("repeated_id").alias("problem"), *columns).unionByName(
        orphans.select(F.lit("orphan").alias("problem"), *columns))
