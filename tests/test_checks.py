import pytest

from portlake.plans import checks
from tests.helpers import assert_matches_sql, rows_of_spark

TABLES = ["atracacao", "carga", "atracacao_fato"]

CASES = [
    (checks.exact_repeat_rows, checks.EXACT_REPEAT_ROWS_SQL),
    (checks.berthing_key_violations, checks.BERTHING_KEY_VIOLATIONS_SQL),
    (checks.cargo_key_violations, checks.CARGO_KEY_VIOLATIONS_SQL),
    (checks.berthing_revisions, checks.BERTHING_REVISIONS_SQL),
    (checks.period_mismatch, checks.PERIOD_MISMATCH_SQL),
    (checks.milestone_order_violations, checks.MILESTONE_ORDER_VIOLATIONS_SQL),
    (checks.cargo_number_parse_failures, checks.CARGO_NUMBER_PARSE_FAILURES_SQL),
    (checks.missing_token_profile, checks.MISSING_TOKEN_PROFILE_SQL),
    (checks.state_code_anomalies, checks.STATE_CODE_ANOMALIES_SQL),
    (checks.fact_null_profile, checks.FACT_NULL_PROFILE_SQL),
    (checks.fact_key_violations, checks.FACT_KEY_VIOLATIONS_SQL),
    (checks.cargo_orphans, checks.CARGO_ORPHANS_SQL),
    (checks.table_row_counts, checks.TABLE_ROW_COUNTS_SQL),
    (checks.standardize_names, checks.STANDARDIZE_NAMES_SQL),
    (checks.heavy_commodities, checks.HEAVY_COMMODITIES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_check_matches_sql(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, tables), tables, TABLES, sql)


def test_explore_dataset(spark, data_root):
    tables = f"{data_root}/sf0.001"
    assert_matches_sql(checks.explore_dataset(spark, tables, show=False), tables, TABLES,
                       checks.EXPLORE_DATASET_SQL)


def test_preview_rows_are_input_rows(spark, small_dir):
    preview = checks.preview_rows(spark, small_dir)
    raw = spark.read.parquet(f"{small_dir}/atracacao.parquet")
    assert preview.count() == 5
    assert preview.columns == raw.columns
    assert preview.exceptAll(raw).count() == 0


def test_sample_is_repeatable_and_sized(spark, data_root):
    tables = f"{data_root}/sf0.01"
    first = checks.sample_berthings(spark, tables)
    second = checks.sample_berthings(spark, tables)
    n = spark.read.parquet(f"{tables}/atracacao.parquet").count()
    k = first.count()
    assert abs(k - 0.01 * n) <= 4 * (0.01 * 0.99 * n) ** 0.5 + 2
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    raw = spark.read.parquet(f"{tables}/atracacao.parquet")
    assert first.exceptAll(raw).count() == 0


def test_revisions_treat_null_as_a_value(spark):
    # made-up rows: id 1 has two versions differing only by a NULL
    df = spark.createDataFrame([("1", "a", None), ("1", "a", "x"), ("1", "a", "x"), ("2", "b", "y")],
                               "IDAtracacao string, A string, B string")
    from portlake.operators.quality import revisions
    rows = rows_of_spark(revisions(df, "IDAtracacao"))
    assert rows == [("1", 2, ("B",))]


def test_repeated_ids_are_counted_by_all_columns(spark):
    from portlake.operators.quality import repeat_counts
    # made-up rows: plain repeats, a value in another column, NULL beside empty text, rows without an id, a single row
    df = spark.createDataFrame(
        [("1", "a", None), ("1", "a", None), ("2", "a", None), ("2", None, "a"), ("2", "a", ""), ("2", "a", ""),
         (None, "b", "c"), (None, "b", "c"), (None, None, None), ("", "d", "e"), ("3", "f", "g")],
        "IDCarga string, A string, B string")
    assert set(rows_of_spark(repeat_counts(df, "IDCarga"))) == {("1", 2, 1), ("2", 4, 3), (None, 3, 2)}
    assert repeat_counts(df.limit(0), "IDCarga").count() == 0


def test_cargo_ids_are_compared_without_moving_whole_rows(spark, small_dir):
    plan = checks.cargo_key_violations(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    groups = [line for line in plan.splitlines() if "Aggregate [" in line]
    assert groups and not any("PesoLiquidoCarga" in line for line in groups)


def test_only_copied_rows_are_added_up_by_id(spark):
    from portlake.operators.quality import exact_repeats
    # made-up rows: three copies beside another version, two versions without a copy, copies without an id, a single row
    df = spark.createDataFrame(
        [("1", "a"), ("1", "a"), ("1", "a"), ("1", None), ("2", "b"), ("2", None), (None, None), (None, None), ("3", "c")],
        "IDCarga string, A string")
    repeats = exact_repeats(df, "IDCarga", "carga")
    assert set(rows_of_spark(repeats)) == {("carga", "1", 2), ("carga", None, 1)}
    by_id, by_row = repeats._jdf.queryExecution().optimizedPlan().toString().split("Aggregate [")[1:]
    assert "Filter (_n" in by_id


def test_profiles_of_an_empty_table(spark, small_dir):
    from portlake.operators import quality
    empty = spark.read.parquet(f"{small_dir}/atracacao_fato.parquet").limit(0)
    rows = rows_of_spark(quality.null_profile(empty))
    assert len(rows) == 29 and all(r[1] == 0 and r[2] == 0 and r[3] is None for r in rows)
    assert quality.missing_token_profile(empty, "x").count() == 0
