"""Properties of the monthly report on generated fact rows."""

import hypothesis.strategies as st
from hypothesis import HealthCheck, given, settings
from pyspark.sql import functions as F

from portlake.operators import report

STATES = ["CE", "BA", "MA", "SP", "RJ", None, "ce"]

rows = st.lists(
    st.tuples(st.integers(1, 10_000), st.sampled_from(STATES), st.integers(2019, 2024),
              st.one_of(st.none(), st.integers(1, 13)),
              st.one_of(st.none(), st.floats(0, 100, allow_nan=False)),
              st.one_of(st.none(), st.floats(0, 100, allow_nan=False))),
    min_size=1, max_size=40)

SCHEMA = ("IDAtracacao bigint, UF string, Ano int, Mes int, "
          "TEsperaAtracacao double, TAtracado double")


def _self_join_report(facts):
    """The report's year comparison written as a left self-join."""
    kept = facts.filter(F.col("Ano").between(2021, 2023))
    stats = report.monthly_berthing_stats(report.explode_scopes(kept, report.default_scopes()))
    prior = stats.select("Localidade", "Mes", (F.col("Ano") + 1).alias("Ano"),
                         F.col("Numero_Atracacoes").alias("_p"))
    joined = stats.join(prior, ["Localidade", "Mes", "Ano"], "left")
    return joined.select("Localidade", "Ano", "Mes", "Numero_Atracacoes",
                         report.pct_change_counts(F.col("Numero_Atracacoes"), F.col("_p")).alias("v"))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows)
def test_scopes_nest_and_window_equals_self_join(spark, data):
    facts = spark.createDataFrame(data, SCHEMA)
    out = report.monthly_report(facts).collect()
    counts = {(r.Localidade, r.Ano, r.Mes): r.Numero_Atracacoes for r in out}
    for (scope, year, month), n in counts.items():
        if scope == "Ceará":
            assert counts.get(("Nordeste", year, month), 0) >= n
        if scope in ("Ceará", "Nordeste"):
            assert counts.get(("Brasil", year, month), 0) >= n
    window_form = {(r.Localidade, r.Ano, r.Mes): r.Variacao_Num_Atracacoes for r in out}
    join_form = {(r.Localidade, r.Ano, r.Mes): r.v for r in _self_join_report(facts).collect()}
    assert window_form == join_form
    assert [(r.Localidade, r.Ano, r.Mes is not None, r.Mes or 0) for r in out] == sorted(
        (r.Localidade, r.Ano, r.Mes is not None, r.Mes or 0) for r in out)
