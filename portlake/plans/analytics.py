"""Cargo, berth and waiting-time analytics over the port tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from portlake.operators import berths, cargo, facilities, queues, report, seasons
from portlake.plans import sql_rules as R
from portlake.plans.facts import BUILD_FACILITY_DIMENSION_SQL
from portlake.session import read_table


def _cargo(spark: SparkSession, tables_dir: str, *columns: str, distinct: bool = True) -> DataFrame:
    return cargo.read_cargo(read_table(spark, tables_dir, "carga"), columns, distinct)


def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "atracacao_fato")


def cargo_tonnage_by_state_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly gross tonnes loaded and unloaded per state."""
    return cargo.tonnage_by_state_month(_cargo(spark, tables_dir, "Sentido"), _facts(spark, tables_dir))


def commodity_tonnage_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly gross tonnes and cargo rows per commodity code."""
    return cargo.tonnage_by_commodity_year(_cargo(spark, tables_dir, "CDMercadoria"), _facts(spark, tables_dir))


def top_commodities_by_port(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five heaviest commodities per facility and year."""
    return cargo.top_commodities(_cargo(spark, tables_dir, "CDMercadoria"), _facts(spark, tables_dir))


def teu_by_port_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly container throughput in TEU per facility."""
    return cargo.teu_by_port_month(_cargo(spark, tables_dir), _facts(spark, tables_dir))


def navigation_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly share of gross tonnes by navigation type and direction."""
    return cargo.navigation_mix(_cargo(spark, tables_dir, "TipoNavegacao", "Sentido"), _facts(spark, tables_dir))


def cargo_per_call(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per call: cargo rows, gross tonnes, TEU and distinct commodities."""
    return cargo.per_call_summary(_cargo(spark, tables_dir, "CDMercadoria"))


def monthly_cargo_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly gross tonnes with year-over-year change for the three scopes."""
    return cargo.monthly_cargo_report(_cargo(spark, tables_dir), _facts(spark, tables_dir))


def approx_distinct_commodities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct commodities per facility and year."""
    return cargo.distinct_commodities(_cargo(spark, tables_dir, "CDMercadoria", distinct=False),
                                      _facts(spark, tables_dir))


def berth_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly berthed hours and calls per berth."""
    return berths.occupancy(_facts(spark, tables_dir))


def berth_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per berth: calls, overlapping pairs of calls and the busiest day's calls."""
    return berths.overlaps(_facts(spark, tables_dir))


def berth_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occupied days per berth and month, and their share of the month."""
    return berths.utilization(_facts(spark, tables_dir))


def facility_wait_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly median waiting time per facility and its change on a year before."""
    return berths.facility_wait_trend(_facts(spark, tables_dir))


def wait_time_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls whose waiting time is extreme for their facility."""
    return berths.wait_outliers(_facts(spark, tables_dir))


def approx_wait_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of waiting time per facility."""
    return berths.approx_wait_quantiles(_facts(spark, tables_dir))


def wait_time_yoy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-over-year change of mean waiting time per month and scope."""
    return berths.wait_time_yoy(_facts(spark, tables_dir))


def scope_year_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly and all-years berthing totals per scope."""
    return berths.scope_year_totals(_facts(spark, tables_dir))


def waiting_ships_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ships that wait for a berth at each facility on each day, and the longest queue of the day."""
    return queues.waiting_by_day(queues.waits(read_table(spark, tables_dir, "atracacao")))


def cargo_handling_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tonnes handled per hour of cargo operation at each facility and year."""
    return cargo.handling_rate(_cargo(spark, tables_dir), _facts(spark, tables_dir))


def coastal_trade_both_ends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coastal tonnes per route and year as both ends report them, and what plain totals count twice."""
    return cargo.coastal_trade(_cargo(spark, tables_dir, "FlagCabotagem", "Sentido", "Origem", "Destino"), _facts(spark, tables_dir))


def seasonally_adjusted_berthings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly berthings of Brazil, the Northeast and Ceará without their seasonal pattern."""
    return seasons.seasonally_adjusted(_facts(spark, tables_dir))


def wait_change_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each facility adds to the yearly change in mean waiting time."""
    return facilities.wait_change_drivers(_facts(spark, tables_dir))


def alternative_ports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each facility and kind of cargo, the nearest other facility with shorter waits."""
    return facilities.alternative_ports(
        _cargo(spark, tables_dir, "STNaturezaCarga", distinct=False), _facts(spark, tables_dir),
        facilities.facility_dimension(read_table(spark, tables_dir, "atracacao")))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_CARGO_JOINED = f"""
cj AS (SELECT c.*, {R.read_bigint('c.IDAtracacao')} AS _call,
              {R.decimal_comma('c.VLPesoCargaBruta')} AS _w, {R.decimal_comma('c.TEU')} AS _teu
       FROM (SELECT DISTINCT * FROM carga) c),
f AS (SELECT DISTINCT * FROM atracacao_fato),
j AS (SELECT cj.*, f.SGUF AS f_SGUF, f.UF AS f_UF, f.Ano AS f_Ano, f.Mes AS f_Mes,
             f.CDTUP AS f_CDTUP
      FROM cj JOIN f ON cj._call = f.IDAtracacao)"""

CARGO_TONNAGE_BY_STATE_MONTH_SQL = f"""
WITH {_CARGO_JOINED}
SELECT f_SGUF AS SGUF, f_Ano AS Ano, f_Mes AS Mes, Sentido, COUNT(*) AS cargo_rows,
       SUM(_w) AS gross_tonnes
FROM j GROUP BY f_SGUF, f_Ano, f_Mes, Sentido
"""

COMMODITY_TONNAGE_BY_YEAR_SQL = f"""
WITH {_CARGO_JOINED}
SELECT CDMercadoria, f_Ano AS Ano, COUNT(*) AS cargo_rows, SUM(_w) AS gross_tonnes
FROM j GROUP BY CDMercadoria, f_Ano
"""

TOP_COMMODITIES_BY_PORT_SQL = f"""
WITH {_CARGO_JOINED},
t AS (SELECT f_CDTUP AS CDTUP, f_Ano AS Ano, CDMercadoria, SUM(_w) AS gross_tonnes FROM j
      WHERE f_CDTUP IS NOT NULL AND f_Ano IS NOT NULL AND CDMercadoria IS NOT NULL
      GROUP BY 1, 2, 3 HAVING SUM(_w) IS NOT NULL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY CDTUP, Ano
                ORDER BY gross_tonnes DESC, CDMercadoria ASC) AS INTEGER) AS commodity_rank FROM t)
SELECT CDTUP, Ano, commodity_rank, CDMercadoria, gross_tonnes FROM r WHERE commodity_rank <= 5
"""

TEU_BY_PORT_MONTH_SQL = f"""
WITH {_CARGO_JOINED}
SELECT f_CDTUP AS CDTUP, f_Ano AS Ano, f_Mes AS Mes, SUM(_teu) AS teu,
       COUNT(*) FILTER (WHERE _teu > 0) AS container_rows
FROM j GROUP BY 1, 2, 3 HAVING COUNT(_teu) > 0
"""

NAVIGATION_MIX_SQL = f"""
WITH {_CARGO_JOINED},
t AS (SELECT f_Ano AS Ano, TipoNavegacao, Sentido, COALESCE(SUM(_w), 0) AS gross_tonnes
      FROM j GROUP BY 1, 2, 3)
SELECT *, CASE WHEN SUM(gross_tonnes) OVER (PARTITION BY Ano) <> 0
          THEN gross_tonnes / SUM(gross_tonnes) OVER (PARTITION BY Ano) END AS share
FROM t
"""

CARGO_PER_CALL_SQL = f"""
WITH {_CARGO_JOINED}
SELECT _call AS IDAtracacao, COUNT(*) AS cargo_rows, SUM(_w) AS gross_tonnes, SUM(_teu) AS teu,
       COUNT(DISTINCT CDMercadoria) AS commodities
FROM cj WHERE _call IS NOT NULL GROUP BY _call
"""

BERTH_OCCUPANCY_SQL = """
SELECT IDBerco, Ano, Mes, COUNT(*) AS calls, SUM(TAtracado) AS berthed_hours,
       AVG(TAtracado) AS mean_berthed_hours
FROM (SELECT DISTINCT * FROM atracacao_fato)
WHERE IDBerco IS NOT NULL AND Ano IS NOT NULL AND Mes IS NOT NULL
GROUP BY IDBerco, Ano, Mes
"""

BERTH_OVERLAPS_SQL = """
WITH c AS (
  SELECT row_number() OVER () AS rid, IDBerco, DataAtracacao AS s, DataDesatracacao AS e
  FROM (SELECT DISTINCT * FROM atracacao_fato)
  WHERE IDBerco IS NOT NULL AND DataAtracacao IS NOT NULL AND DataDesatracacao IS NOT NULL
    AND DataDesatracacao >= DataAtracacao),
p AS (SELECT a.IDBerco, COUNT(*) AS n FROM c a JOIN c b
      ON a.IDBerco = b.IDBerco AND a.rid < b.rid AND a.s <= b.e AND b.s <= a.e
      GROUP BY a.IDBerco),
m AS (SELECT a.IDBerco, a.rid, COUNT(*) AS k FROM c a JOIN c b
      ON a.IDBerco = b.IDBerco AND b.s <= a.s AND a.s <= b.e GROUP BY a.IDBerco, a.rid)
SELECT c.IDBerco, COUNT(DISTINCT c.rid) AS calls, COALESCE(MAX(p.n), 0) AS overlapping_pairs,
       MAX(m.k) AS max_concurrent
FROM c LEFT JOIN p ON c.IDBerco = p.IDBerco LEFT JOIN m ON c.IDBerco = m.IDBerco
GROUP BY c.IDBerco
"""

WAIT_TIME_OUTLIERS_SQL = """
WITH r AS (SELECT DISTINCT * FROM atracacao_fato
           WHERE CDTUP IS NOT NULL AND TEsperaAtracacao IS NOT NULL),
l AS (SELECT CDTUP, quantile_cont(TEsperaAtracacao, 0.75)
             + 3 * (quantile_cont(TEsperaAtracacao, 0.75) - quantile_cont(TEsperaAtracacao, 0.25))
             AS upper_limit
      FROM r GROUP BY CDTUP)
SELECT DISTINCT r.IDAtracacao, r.CDTUP, r.TEsperaAtracacao, l.upper_limit
FROM r JOIN l ON r.CDTUP = l.CDTUP WHERE r.TEsperaAtracacao > l.upper_limit
"""

BERTH_UTILIZATION_SQL = """
WITH c AS (SELECT DISTINCT IDBerco, DataAtracacao AS s, DataDesatracacao AS e FROM atracacao_fato
           WHERE IDBerco IS NOT NULL AND DataAtracacao IS NOT NULL
             AND DataDesatracacao IS NOT NULL AND DataDesatracacao >= DataAtracacao),
d AS (SELECT DISTINCT IDBerco, CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS day
      FROM c)
SELECT IDBerco, CAST(year(day) AS INTEGER) AS Ano, CAST(month(day) AS INTEGER) AS Mes,
       COUNT(*) AS occupied_days,
       COUNT(*)::DOUBLE / day(last_day(min(day))) AS occupied_share
FROM d GROUP BY 1, 2, 3
"""

WAITING_SHIPS_BY_DAY_SQL = f"""
WITH w AS (SELECT DISTINCT IDAtracacao, CDTUP, {R.milestone('DataChegada')} AS a, {R.milestone('DataAtracacao')} AS b FROM atracacao
           WHERE CDTUP IS NOT NULL),
p AS (SELECT CDTUP, day, GREATEST(a, day) AS s, LEAST(b, day + INTERVAL 1 DAY) AS e
      FROM (SELECT *, UNNEST(generate_series(date_trunc('day', a), b - INTERVAL 1 SECOND, INTERVAL 1 DAY)) AS day FROM w WHERE a < b))
SELECT p.CDTUP, CAST(p.day AS DATE) AS day, COUNT(*) AS ships, SUM(epoch(e) - epoch(s)) / 3600.0 AS ship_hours,
  MAX((SELECT COUNT(*) FROM p o WHERE o.CDTUP = p.CDTUP AND o.day = p.day AND o.s <= p.s AND o.e > p.s)) AS peak
FROM p GROUP BY ALL
"""

CARGO_HANDLING_RATE_SQL = f"""
WITH {_CARGO_JOINED.replace("f.CDTUP AS f_CDTUP", "f.CDTUP AS f_CDTUP, f.TOperacao AS f_TOperacao")},
calls AS (SELECT f_CDTUP AS CDTUP, f_Ano AS Ano, _call, SUM(_w) AS w, ANY_VALUE(f_TOperacao) AS hours FROM j
          WHERE f_CDTUP IS NOT NULL AND f_Ano IS NOT NULL GROUP BY 1, 2, 3)
SELECT CDTUP, Ano, COUNT(*) AS calls, SUM(w) AS gross_tonnes, SUM(hours) AS operating_hours,
       SUM(w) / SUM(hours) AS tonnes_per_hour
FROM calls WHERE w > 0 AND hours > 0 AND NOT isnan(hours) GROUP BY CDTUP, Ano
"""

COASTAL_TRADE_BOTH_ENDS_SQL = f"""
WITH {_CARGO_JOINED},
t AS (SELECT Origem, Destino, f_Ano AS Ano,
        COALESCE(SUM(_w) FILTER (WHERE Sentido = 'Embarcados'), 0) AS loaded_tonnes,
        COALESCE(SUM(_w) FILTER (WHERE Sentido = 'Desembarcados'), 0) AS unloaded_tonnes
      FROM j WHERE FlagCabotagem = '1' AND Sentido IN ('Embarcados', 'Desembarcados') AND f_Ano IS NOT NULL
        AND {R.present('Origem')} AND {R.present('Destino')} GROUP BY 1, 2, 3)
SELECT *, LEAST(loaded_tonnes, unloaded_tonnes) AS counted_twice FROM t
"""

SEASONALLY_ADJUSTED_BERTHINGS_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM atracacao_fato WHERE Ano BETWEEN {report.REPORT_YEARS[0]} AND {report.REPORT_YEARS[1]} AND Mes BETWEEN 1 AND 12),
s AS (SELECT 'Brasil' AS Localidade, Ano * 12 + Mes - 1 AS m FROM f
      UNION ALL SELECT 'Nordeste', Ano * 12 + Mes - 1 FROM f WHERE UF IN {report.NORTHEAST_STATES}
      UNION ALL SELECT 'Ceará', Ano * 12 + Mes - 1 FROM f WHERE UF = 'CE'),
months AS (SELECT Localidade, UNNEST(generate_series(MIN(m), MAX(m))) AS m FROM s GROUP BY Localidade),
c AS (SELECT Localidade, m, COUNT(s.m) AS calls FROM months LEFT JOIN s USING (Localidade, m) GROUP BY Localidade, m),
t AS (SELECT a.Localidade, a.m, a.calls,
        CASE WHEN COUNT(*) = 13 THEN SUM(b.calls * CASE WHEN ABS(a.m - b.m) = 6 THEN 0.5 ELSE 1 END)::DOUBLE / 12 END AS trend
      FROM c a JOIN c b ON a.Localidade = b.Localidade AND ABS(a.m - b.m) <= 6 GROUP BY ALL),
r AS (SELECT Localidade, m % 12 AS k, AVG(calls / trend) AS raw FROM t WHERE trend > 0 GROUP BY ALL),
n AS (SELECT Localidade, SUM(raw) AS total FROM r GROUP BY Localidade HAVING COUNT(*) = 12 AND SUM(raw) <> 0),
x AS (SELECT t.*, raw * 12 / total AS factor FROM t LEFT JOIN n USING (Localidade)
      LEFT JOIN r ON r.Localidade = t.Localidade AND r.k = t.m % 12)
SELECT Localidade, CAST(m // 12 AS INTEGER) AS Ano, CAST(m % 12 + 1 AS INTEGER) AS Mes, calls, trend, factor,
       CASE WHEN factor <> 0 THEN calls / factor END AS adjusted
FROM x
"""

WAIT_CHANGE_DRIVERS_SQL = """
WITH f AS (SELECT DISTINCT * FROM atracacao_fato WHERE CDTUP IS NOT NULL AND Ano IS NOT NULL AND isfinite(TEsperaAtracacao)),
y AS (SELECT Ano, CDTUP, COUNT(*) AS n, AVG(TEsperaAtracacao) AS w FROM f GROUP BY ALL),
m AS (SELECT Ano, COUNT(*) AS n, AVG(TEsperaAtracacao) AS w FROM f GROUP BY ALL),
p AS (SELECT t.Ano, k.CDTUP, COALESCE(a.n, 0) AS calls, COALESCE(b.n, 0) AS previous_calls,
        COALESCE(a.w, b.w) AS w1, COALESCE(b.w, a.w) AS w0, COALESCE(a.n, 0) / t.n AS s1, COALESCE(b.n, 0) / l.n AS s0,
        t.w + l.w AS means
      FROM m t JOIN m l ON l.Ano = t.Ano - 1 CROSS JOIN (SELECT DISTINCT CDTUP FROM f) k
      LEFT JOIN y a ON a.Ano = t.Ano AND a.CDTUP = k.CDTUP LEFT JOIN y b ON b.Ano = l.Ano AND b.CDTUP = k.CDTUP
      WHERE t.Ano IN (2022, 2023) AND (a.n > 0 OR b.n > 0))
SELECT Ano, CDTUP, calls, previous_calls, (w1 - w0) * (s1 + s0) / 2 AS wait_effect, (s1 - s0) * (w1 + w0 - means) / 2 AS mix_effect
FROM p
"""

_KILOMETRES = f"""2 * {facilities.EARTH_RADIUS_KM} * asin(sqrt(least(1, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2))))"""

ALTERNATIVE_PORTS_SQL = f"""
WITH places AS ({BUILD_FACILITY_DIMENSION_SQL}),
k AS (SELECT DISTINCT {R.read_bigint('IDAtracacao')} AS id, STNaturezaCarga FROM carga WHERE {R.present('STNaturezaCarga')}),
f AS (SELECT DISTINCT IDAtracacao AS id, CDTUP, TEsperaAtracacao AS wait FROM atracacao_fato WHERE isfinite(TEsperaAtracacao)),
w AS (SELECT f.CDTUP, STNaturezaCarga, AVG(wait) AS wait, ANY_VALUE(latitude) AS latitude, ANY_VALUE(longitude) AS longitude
      FROM k JOIN f USING (id) JOIN places ON places.CDTUP = f.CDTUP WHERE latitude IS NOT NULL GROUP BY ALL)
SELECT a.CDTUP, a.STNaturezaCarga, a.wait AS mean_wait, b.CDTUP AS alternative, b.wait AS alternative_wait,
       CASE WHEN b.CDTUP IS NOT NULL THEN {_KILOMETRES} END AS distance_km
FROM w a LEFT JOIN w b ON a.STNaturezaCarga = b.STNaturezaCarga AND b.wait < a.wait
QUALIFY ROW_NUMBER() OVER (PARTITION BY a.CDTUP, a.STNaturezaCarga ORDER BY distance_km, b.CDTUP) = 1
"""
