import pytest

from portlake.operators import facts as ops
from portlake.operators.rows import of_distinct_rows
from portlake.plans import analytics


def test_rows_are_told_apart_by_all_columns(spark):
    # made-up rows: an exact repeat, a value in another column, and NULL beside empty text
    rows = [("1", "a", None), ("1", "a", None), ("1", None, "a"), ("1", "a", ""), ("1", None, None)]
    df = spark.createDataFrame(rows, "id string, x string, y string")
    assert of_distinct_rows(df, "id").count() == 4
    assert sorted(map(str, of_distinct_rows(df, "id", "x", "y").collect())) == sorted(map(str, df.distinct().collect()))


def test_cargo_versions_carry_no_text(spark, small_dir):
    versions = ops.cargo_versions(spark.read.parquet(f"{small_dir}/carga.parquet"))
    assert {kind for _, kind in versions.dtypes} == {"bigint"}


def test_cargo_problems_need_only_the_counted_rows(spark):
    from portlake.operators.quality import cargo_problems
    # made-up counts: cargo 1 has two versions, cargo 2 belongs to an unknown call, and one cargo has no id
    versions = spark.createDataFrame([(1, 7, 2), (1, 7, 1), (2, 9, 1), (None, None, 1)], "IDCarga long, IDAtracacao long, rows long")
    found = cargo_problems(versions, spark.createDataFrame([(7,)], "IDAtracacao long"))
    assert {tuple(r) for r in found.collect()} == {("repeated_id", 1, None, 3, 2), ("orphan", 2, 9, 1, 1)}


def test_reconciled_rows_are_counted_without_their_text(spark, small_dir):
    from portlake.operators.reconcile import counted_rows
    rows = counted_rows(spark.read.parquet(f"{small_dir}/carga.parquet"), "IDCarga", "IDAtracacao", "VLPesoCargaBruta")
    assert {kind for _, kind in rows.dtypes} == {"bigint", "double"}


@pytest.mark.parametrize("job", [
    analytics.cargo_handling_rate,
    analytics.cargo_tonnage_by_state_month,
    analytics.cargo_per_call,
    analytics.commodity_tonnage_by_year,
    analytics.navigation_mix,
])
def test_cargo_jobs_group_only_the_columns_they_need(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    groups = [line for line in plan.splitlines() if "Aggregate [" in line]
    assert groups and not any("PesoLiquidoCarga" in line for line in groups)


def test_cargo_flows_group_only_the_columns_they_need(spark, small_dir):
    from portlake.operators.graph import weighted_flows
    plan = weighted_flows(spark.read.parquet(f"{small_dir}/carga.parquet"))._jdf.queryExecution().optimizedPlan().toString()
    groups = [line for line in plan.splitlines() if "Aggregate [" in line]
    assert groups and not any("PesoLiquidoCarga" in line for line in groups)


@pytest.mark.parametrize("job", [
    analytics.cargo_handling_rate,
    analytics.cargo_tonnage_by_state_month,
    analytics.commodity_tonnage_by_year,
    analytics.navigation_mix,
])
def test_cargo_jobs_deal_out_rows_before_comparing_them(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    moved = plan[plan.index("REPARTITION_BY_NUM"):].splitlines()[1:3]
    assert moved and not any("Aggregate" in line for line in moved)
