from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from portlake.operators import report
from portlake.plans import reports
from tests.helpers import assert_same_rows, rows_of_spark

NORTHEAST = ["MA", "PI", "CE", "RN", "PB", "PE", "AL", "SE", "BA"]


def by_hand(facts: pd.DataFrame, scope_of: dict[str, pd.Series]) -> dict:
    """The report's rows by scope, year and month, counted one scope at a time."""
    found = {}
    for scope, mask in scope_of.items():
        kept = facts[mask & facts["Ano"].between(2021, 2023)]
        for (year, month), rows in kept.groupby(["Ano", "Mes"], dropna=False):
            found[scope, int(year), None if pd.isna(month) else int(month)] = (
                len(rows), rows["TEsperaAtracacao"].mean(), rows["TAtracado"].mean())
    out = {}
    for (scope, year, month), (n, wait, berthed) in found.items():
        prior = found.get((scope, year - 1, month), (0,))[0] if month is not None else 0
        change = Decimal(100 * (n - prior)) / prior if prior else Decimal(0)
        out[scope, year, month] = (n, wait, berthed, float(change.quantize(Decimal("0.01"), ROUND_HALF_UP)))
    return out


def assert_report(job_rows: pd.DataFrame, expected: dict) -> None:
    got = {(r.Localidade, r.Ano, None if pd.isna(r.Mes) else int(r.Mes)):
           (r.Numero_Atracacoes, r.Tempo_Espera_Medio, r.Tempo_Atracado_Medio, r.Variacao_Num_Atracacoes)
           for r in job_rows.itertuples()}
    assert len(got) == len(job_rows) and got.keys() == expected.keys()
    for key, row in expected.items():
        assert got[key] == pytest.approx(row, nan_ok=True), key


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, state, column", [
    (reports.monthly_berthing_report, "UF", None), (reports.monthly_berthing_report_by_sguf, "SGUF", None),
    (reports.berthing_report_by_state, None, "UF"), (reports.berthing_report_by_region, None, "RegiaoGeografica"),
    (reports.facility_monthly_berthings, None, "CDTUP")])
def test_report_matches_a_count_by_hand(spark, data_root, folder, job, state, column):
    tables = f"{data_root}/{folder}"
    facts = pd.read_parquet(f"{tables}/atracacao_fato.parquet")
    if state:
        scopes = {"Brasil": facts["Ano"].notna(), "Nordeste": facts[state].isin(NORTHEAST),
                  "Ceará": facts[state] == "CE"}
    else:
        scopes = {v: facts[column] == v for v in facts[column].dropna().unique()}
    assert_report(job(spark, tables).toPandas(), by_hand(facts, scopes))


GOLDEN_INPUT = [
    (1, "CE", 2020, 1, 9.0, 9.0), (2, "CE", 2021, 1, 2.0, 10.0), (3, "BA", 2021, 1, 4.0, 20.0),
    (4, "SP", 2021, 1, None, 30.0), (5, "BA", 2022, 1, 1.0, 8.0), (6, "PE", 2022, 1, 3.0, 12.0),
    (7, "SP", 2022, 1, 5.0, 16.0), (8, None, 2022, 1, 7.0, 20.0), (9, "CE", 2023, 1, 6.0, 18.0),
    (10, "CE", 2023, 1, 8.0, 22.0), (11, "MA", 2023, 1, 1.0, 5.0), (12, "SP", 2023, 2, None, None),
    (13, "SP", 2022, None, 2.0, 4.0), (14, "SP", 2023, None, 2.0, 4.0), (15, "RJ", 2023, None, 4.0, 8.0),
    (16, "CE", 2024, 1, 9.0, 9.0),
]

GOLDEN_OUTPUT = [
    ("Brasil", 3, 3.0, 20.0, 1, 2021, 0.0),
    ("Brasil", 1, 2.0, 4.0, None, 2022, 0.0),
    ("Brasil", 4, 4.0, 14.0, 1, 2022, 33.33),
    ("Brasil", 2, 3.0, 6.0, None, 2023, 0.0),
    ("Brasil", 3, 5.0, 15.0, 1, 2023, -25.0),
    ("Brasil", 1, None, None, 2, 2023, 0.0),
    ("Ceará", 1, 2.0, 10.0, 1, 2021, 0.0),
    ("Ceará", 2, 7.0, 20.0, 1, 2023, 0.0),
    ("Nordeste", 2, 3.0, 15.0, 1, 2021, 0.0),
    ("Nordeste", 2, 2.0, 10.0, 1, 2022, 0.0),
    ("Nordeste", 3, 5.0, 15.0, 1, 2023, 50.0),
]


def test_golden_report_order_and_gaps(spark):
    facts = spark.createDataFrame(
        GOLDEN_INPUT,
        "IDAtracacao bigint, UF string, Ano int, Mes int, TEsperaAtracacao double, TAtracado double")
    out = report.monthly_report(facts)
    assert out.columns == list(report.REPORT_COLUMNS)
    assert_same_rows(rows_of_spark(out), GOLDEN_OUTPUT, ordered=True)


@pytest.mark.parametrize("current, prior, expected", [
    (4, 3, 33.33), (31, 32, -3.13), (4023, 4000, 0.58), (5, 0, 0.0), (5, None, 0.0),
])
def test_pct_change_rounds_exactly(spark, current, prior, expected):
    df = spark.createDataFrame([(current, prior)], "c bigint, p bigint")
    got = df.select(report.pct_change_counts(F.col("c"), F.col("p"))).first()[0]
    assert got == expected


def test_report_scans_facts_once(spark, small_dir):
    plan = reports.monthly_berthing_report(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1 or plan.count("Scan parquet") == 1


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_report_from_raw_matches_a_count_by_hand(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    facts = report.berthings_from_raw(spark.read.parquet(f"{tables}/atracacao.parquet")).toPandas()
    scopes = {"Brasil": facts["Ano"].notna(), "Nordeste": facts["UF"].isin(NORTHEAST), "Ceará": facts["UF"] == "CE"}
    assert_report(reports.monthly_berthing_report_from_lake(spark, tables).toPandas(), by_hand(facts, scopes))


def test_csv_export_round_trip_keeps_order(spark, small_dir):
    out = reports.report_csv_export(spark, small_dir)
    expected = reports.monthly_berthing_report(spark, small_dir)
    assert out.dtypes == expected.dtypes
    assert_same_rows(rows_of_spark(out), rows_of_spark(expected), ordered=True)
    path = out.inputFiles()[0].replace("file://", "")
    assert len(out.inputFiles()) == 1
    with open(path, encoding="utf-8") as fh:
        text = fh.read()
    assert text.splitlines()[0] == ",".join(report.REPORT_COLUMNS)
    assert "Ceará" in text
