import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from portlake.operators import berths
from portlake.plans import analytics
from tests.conftest import duck_views
from tests.helpers import assert_matches_sql, assert_same_rows, rows_of_spark

TABLES = ["atracacao", "carga", "atracacao_fato"]

CASES = [
    (analytics.cargo_tonnage_by_state_month, analytics.CARGO_TONNAGE_BY_STATE_MONTH_SQL),
    (analytics.commodity_tonnage_by_year, analytics.COMMODITY_TONNAGE_BY_YEAR_SQL),
    (analytics.top_commodities_by_port, analytics.TOP_COMMODITIES_BY_PORT_SQL),
    (analytics.teu_by_port_month, analytics.TEU_BY_PORT_MONTH_SQL),
    (analytics.navigation_mix, analytics.NAVIGATION_MIX_SQL),
    (analytics.cargo_per_call, analytics.CARGO_PER_CALL_SQL),
    (analytics.berth_occupancy, analytics.BERTH_OCCUPANCY_SQL),
    (analytics.berth_overlaps, analytics.BERTH_OVERLAPS_SQL),
    (analytics.wait_time_outliers, analytics.WAIT_TIME_OUTLIERS_SQL),
    (analytics.berth_utilization, analytics.BERTH_UTILIZATION_SQL),
    (analytics.waiting_ships_by_day, analytics.WAITING_SHIPS_BY_DAY_SQL),
    (analytics.cargo_handling_rate, analytics.CARGO_HANDLING_RATE_SQL),
    (analytics.coastal_trade_both_ends, analytics.COASTAL_TRADE_BOTH_ENDS_SQL),
    (analytics.seasonally_adjusted_berthings, analytics.SEASONALLY_ADJUSTED_BERTHINGS_SQL),
    (analytics.wait_change_drivers, analytics.WAIT_CHANGE_DRIVERS_SQL),
    (analytics.alternative_ports, analytics.ALTERNATIVE_PORTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_analytics_match_sql(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, tables), tables, TABLES, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_wait_quantiles_within_rank_bounds(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    got = {r[0]: r[1:] for r in rows_of_spark(analytics.approx_wait_quantiles(spark, tables))}
    con = duck_views(tables, ["atracacao_fato"])
    values = {}
    for cdtup, wait in con.execute(
            "SELECT CDTUP, TEsperaAtracacao FROM (SELECT DISTINCT * FROM atracacao_fato) "
            "WHERE CDTUP IS NOT NULL AND TEsperaAtracacao IS NOT NULL").fetchall():
        values.setdefault(cdtup, []).append(wait)
    assert set(got) == set(values)
    for cdtup, vs in values.items():
        vs.sort()
        n = len(vs)
        rows, p50, p90 = got[cdtup]
        assert rows == n
        for p, q in ((0.5, p50), (0.9, p90)):
            lo = min(max(math.ceil((p - 0.01) * n), 1), n)
            hi = min(max(math.ceil((p + 0.01) * n), 1), n)
            assert q in vs[lo - 1:hi], (cdtup, p, q)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_commodities_close_to_exact(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    got = {(r[0], r[1]): r[2] for r in rows_of_spark(analytics.approx_distinct_commodities(spark, tables))}
    con = duck_views(tables, ["carga", "atracacao_fato"])
    exact = dict(((r[0], r[1]), r[2]) for r in con.execute(f"""
        SELECT f.CDTUP, f.Ano, COUNT(DISTINCT c.CDMercadoria) FROM carga c
        JOIN atracacao_fato f ON {__import__('portlake.plans.sql_rules', fromlist=['x']).read_bigint('c.IDAtracacao')} = f.IDAtracacao
        WHERE f.CDTUP IS NOT NULL AND f.Ano IS NOT NULL GROUP BY 1, 2""").fetchall())
    assert set(got) == set(exact)
    close = sum(abs(got[k] - v) <= 0.05 * v for k, v in exact.items())
    assert all(abs(got[k] - v) <= 0.10 * v for k, v in exact.items())
    assert close >= 0.95 * len(exact)


def test_overlap_sweep_matches_pairs(spark):
    # made-up calls on two berths, with same-day starts and touching ranges
    rows = [(1, "2022-01-01", "2022-01-03"), (1, "2022-01-03", "2022-01-04"),
            (1, "2022-01-05", "2022-01-05"), (1, "2022-01-01", "2022-01-01"),
            (2, "2022-02-01", "2022-02-10"), (2, "2022-02-02", "2022-02-03"),
            (2, "2022-02-02", "2022-02-02"), (3, "2022-03-02", "2022-03-01")]
    rows = [(i, *row) for i, row in enumerate(rows)]
    df = spark.createDataFrame(rows, "IDAtracacao int, IDBerco int, a string, d string").select(
        "IDAtracacao", "IDBerco", F.to_date("a").alias("DataAtracacao"), F.to_date("d").alias("DataDesatracacao"))
    got = sorted(rows_of_spark(berths.overlaps(df)))
    assert got == [(1, 4, 2, 2), (2, 3, 3, 3)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_berth_utilization_matches_day_by_day_count(spark, data_root, folder):
    import calendar
    import datetime as dt

    import pandas as pd
    tables = f"{data_root}/{folder}"
    facts = pd.read_parquet(f"{tables}/atracacao_fato.parquet").drop_duplicates()
    facts = facts.dropna(subset=["IDBerco", "DataAtracacao", "DataDesatracacao"])
    days = {}
    for b, s, e in zip(facts["IDBerco"], facts["DataAtracacao"], facts["DataDesatracacao"]):
        if e < s:
            continue
        d = s
        while d <= e:
            days.setdefault(int(b), set()).add(d)
            d += dt.timedelta(days=1)
    expected = {}
    for b, ds in days.items():
        for d in ds:
            key = (b, d.year, d.month)
            expected[key] = expected.get(key, 0) + 1
    got = {(r[0], r[1], r[2]): (r[3], r[4]) for r in analytics.berth_utilization(spark, tables).collect()}
    assert {k: v[0] for k, v in got.items()} == expected
    for (b, y, m), (n, share) in got.items():
        assert share == pytest.approx(n / calendar.monthrange(y, m)[1])


# calls made up for the test: id, state, year, month, waiting and berthed hours
CALLS = [(1, "CE", 2021, 1, 2.0, 10.0), (2, "SP", 2021, 1, 4.0, 20.0), (3, "CE", 2022, 1, 3.0, 12.0),
         (4, "BA", 2022, 1, 6.0, 16.0), (5, "SP", 2022, None, 1.0, 2.0), (6, "CE", 2024, 1, 9.0, 9.0)]
CARGO = [("a", "1", "10,5"), ("b", "2", "1"), ("c", "3", "20"), ("c", "3", "20"), ("d", "4", "x"), ("e", "99", "7")]


@pytest.fixture(scope="module")
def small_port(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("port"))
    facts = spark.createDataFrame(CALLS, "IDAtracacao bigint, UF string, Ano int, Mes int, "
                                         "TEsperaAtracacao double, TAtracado double")
    facts.withColumns({"SGUF": F.col("UF"), "CDTUP": F.lit("BRAAA")}).write.parquet(f"{folder}/atracacao_fato.parquet")
    spark.createDataFrame(CARGO, "IDCarga string, IDAtracacao string, VLPesoCargaBruta string") \
        .withColumn("TEU", F.lit("0")).write.parquet(f"{folder}/carga.parquet")
    return folder


def test_monthly_cargo_report_rows(spark, small_port):
    assert_same_rows(rows_of_spark(analytics.monthly_cargo_report(spark, small_port)), [
        ("Brasil", 2021, 1, 2, 11.5, 0.0), ("Ceará", 2021, 1, 1, 10.5, 0.0), ("Nordeste", 2021, 1, 1, 10.5, 0.0),
        ("Brasil", 2022, 1, 2, 20.0, 73.91), ("Ceará", 2022, 1, 1, 20.0, 90.48), ("Nordeste", 2022, 1, 2, 20.0, 90.48)])


def test_wait_time_yoy_rows(spark, small_port):
    assert_same_rows(rows_of_spark(analytics.wait_time_yoy(spark, small_port)), [
        ("Brasil", 2021, 1, 3.0, None, None), ("Ceará", 2021, 1, 2.0, None, None),
        ("Nordeste", 2021, 1, 2.0, None, None), ("Brasil", 2022, 1, 4.5, 3.0, 50.0),
        ("Ceará", 2022, 1, 3.0, 2.0, 50.0), ("Nordeste", 2022, 1, 4.5, 2.0, 125.0)])


def test_scope_year_totals_rows(spark, small_port):
    assert_same_rows(rows_of_spark(analytics.scope_year_totals(spark, small_port)), [
        ("Brasil", 2021, 2, 3.0, 15.0), ("Brasil", 2022, 3, 10 / 3, 10.0), ("Brasil", None, 5, 3.2, 12.0),
        ("Ceará", 2021, 1, 2.0, 10.0), ("Ceará", 2022, 1, 3.0, 12.0), ("Ceará", None, 2, 2.5, 11.0),
        ("Nordeste", 2021, 1, 2.0, 10.0), ("Nordeste", 2022, 2, 4.5, 14.0), ("Nordeste", None, 3, 11 / 3, 38 / 3)])


def test_facility_wait_trend_rows(spark, small_port):
    assert_same_rows(rows_of_spark(analytics.facility_wait_trend(spark, small_port)), [
        ("BRAAA", 2021, 1, 2, 3.0, None, None), ("BRAAA", 2022, 1, 2, 4.5, 3.0, 50.0),
        ("BRAAA", 2024, 1, 1, 9.0, None, None)])


def test_exact_quantiles_of_a_hot_group(spark):
    rng = np.random.default_rng(3)
    groups = {"hot": rng.exponential(40, 3000).round(3), "ties": np.repeat([-1.5, 2.0, 2.25], [5, 1, 4]),
              "one": np.array([7.5]), "two": np.array([0.2, 9.0])}
    rows = [(g, float(v)) for g, vs in groups.items() for v in vs]
    got = berths.exact_quantiles(spark.createDataFrame(rows, "g string, v double"), ["g"], "v",
                          {"q25": 0.25, "q50": 0.5, "q99": 0.99}).collect()
    assert {r.g: r.n for r in got} == {g: len(vs) for g, vs in groups.items()}
    for r in got:
        assert np.allclose([r.q25, r.q50, r.q99], np.quantile(groups[r.g], [0.25, 0.5, 0.99]))


def test_queues_of_a_very_busy_facility_equal_a_count_by_second(spark):
    # made-up waits: 3,000 ships at one facility in two days, one that waits for weeks, one that never waits
    import datetime as dt
    import random
    from portlake.operators import queues
    rng, start = random.Random(8), dt.datetime(2022, 5, 1)
    found = [("BUSY", rng.randrange(86_400 * 2), rng.randrange(1, 40_000)) for _ in range(3000)]
    found += [("CALM", 5, 86_400 * 20), ("CALM", 86_400, 86_400), ("NONE", 9, 0)]
    text = lambda s: (start + dt.timedelta(seconds=s)).strftime("%d/%m/%Y %H:%M:%S")
    rows = [(str(i), place, text(a), text(a + n)) for i, (place, a, n) in enumerate(found)]
    raw = spark.createDataFrame(rows + rows[:50], "IDAtracacao string, CDTUP string, DataChegada string, DataAtracacao string")
    got = {(r.CDTUP, (r.day - start.date()).days): (r.ships, r.ship_hours, r.peak)
           for r in queues.waiting_by_day(queues.waits(raw)).collect()}
    for place in ("BUSY", "CALM", "NONE"):
        waiting = np.zeros(86_400 * 22, int)
        waits = [(a, a + n) for p, a, n in found if p == place and n]
        for a, b in waits:
            waiting[a:b] += 1
        for day, seconds in enumerate(waiting.reshape(-1, 86_400)):
            ships = sum(a < 86_400 * (day + 1) and b > 86_400 * day for a, b in waits)
            assert got.get((place, day), (0, 0.0, 0)) == (ships, pytest.approx(seconds.sum() / 3600), seconds.max())
