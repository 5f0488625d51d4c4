"""Data-quality jobs over the raw and stored port tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portlake.functions import null_tokens, read_bigint
from portlake.operators import quality
from portlake.operators.clean import name_mapping
from portlake.operators.facts import BERTHING_FACT_SCHEMA
from portlake.plans import sql_rules as R
from portlake.session import read_table

RAW_BERTHING_COLUMNS = (
    "IDAtracacao", "CDTUP", "IDBerco", "Berco", "PortoAtracacao", "Coordenadas",
    "ApelidoInstalacaoPortuaria", "ComplexoPortuario", "TipoDaAutoridadePortuaria",
    "DataAtracacao", "DataChegada", "DataDesatracacao", "DataInicioOperacao",
    "DataTerminoOperacao", "Ano", "Mes", "TipoDeOperacao", "TipoDeNavegacaoDaAtracacao",
    "NacionalidadeDoArmador", "FlagMCOperacaoAtracacao", "Terminal", "Municipio", "UF",
    "SGUF", "RegiaoGeografica")

RAW_CARGO_COLUMNS = (
    "IDCarga", "IDAtracacao", "Origem", "Destino", "CDMercadoria", "TipoOperacaoCarga",
    "CargaGeralAcondicionamento", "STNaturezaCarga", "Sentido", "TipoNavegacao", "TEU",
    "FlagAutorizacao", "QTCarga", "FlagCabotagem", "VLPesoCargaBruta",
    "FlagCabotagemMovimentacao", "FlagConteinerTamanho", "FlagLongoCurso", "PesoLiquidoCarga")


def exact_repeat_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated rows per record id in raw berthings and cargo."""
    return quality.exact_repeats(read_table(spark, tables_dir, "atracacao"),
                                 "IDAtracacao", "atracacao").unionByName(
        quality.exact_repeats(read_table(spark, tables_dir, "carga"), "IDCarga", "carga"))


def berthing_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw call ids on more than one row, with how many distinct rows they form."""
    return quality.repeat_counts(read_table(spark, tables_dir, "atracacao"), "IDAtracacao")


def cargo_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw cargo ids on more than one row, with how many distinct rows they form."""
    return quality.repeat_counts(read_table(spark, tables_dir, "carga"), "IDCarga")


def berthing_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw call ids with conflicting versions and the columns that differ."""
    return quality.revisions(read_table(spark, tables_dir, "atracacao"), "IDAtracacao")


def period_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw berthings whose stated year and month disagree with the berthing date."""
    return quality.period_mismatch(read_table(spark, tables_dir, "atracacao"))


def milestone_order_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw berthings whose milestones run backwards in time."""
    return quality.milestone_order_violations(read_table(spark, tables_dir, "atracacao"))


def cargo_number_parse_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw cargo numbers the cleaning rules cannot read or would alter."""
    return quality.cargo_number_parse_failures(read_table(spark, tables_dir, "carga"))


def missing_token_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How missing values are written in each raw column."""
    return quality.missing_token_profile(
        read_table(spark, tables_dir, "atracacao"), "atracacao").unionByName(
        quality.missing_token_profile(read_table(spark, tables_dir, "carga"), "carga"))


def state_code_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw state values that are not one of the 27 state codes."""
    return quality.state_code_anomalies(read_table(spark, tables_dir, "atracacao"))


def fact_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of every column of the stored berthing facts."""
    return quality.null_profile(read_table(spark, tables_dir, "atracacao_fato"))


def fact_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated or missing call ids in the stored berthing facts."""
    return quality.key_violations(read_table(spark, tables_dir, "atracacao_fato"), "IDAtracacao")


def cargo_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cargo rows pointing to a call id that no raw berthing has."""
    cargo = read_table(spark, tables_dir, "carga").select(
        "IDCarga", read_bigint(null_tokens(F.col("IDAtracacao"))).alias("IDAtracacao"))
    calls = (read_table(spark, tables_dir, "atracacao")
             .select(read_bigint(null_tokens(F.col("IDAtracacao"))).alias("IDAtracacao"))
             .filter(F.col("IDAtracacao").isNotNull()).distinct())
    return (quality.orphans(cargo, calls, "IDAtracacao")
            .select("IDCarga", "IDAtracacao").dropDuplicates())


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each port table."""
    names = ("atracacao", "carga", "atracacao_fato")
    counts = [quality.row_count(read_table(spark, tables_dir, n), n) for n in names]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def explore_dataset(spark: SparkSession, tables_dir: str, show: bool = True) -> DataFrame:
    """Columns, types and row count of the raw datasets; shows five rows of each."""
    parts = []
    for name in ("atracacao", "carga"):
        df = read_table(spark, tables_dir, name)
        if show:
            df.limit(5).show(truncate=False)
        schema = spark.createDataFrame(
            quality.schema_rows(df, name), "dataset string, position int, field string, data_type string")
        parts.append(schema.join(quality.row_count(df, name, "dataset"), "dataset"))
    return parts[0].unionByName(parts[1])


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five raw berthing rows for a quick look, in no defined order."""
    return read_table(spark, tables_dir, "atracacao").limit(5)


def sample_berthings(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                     seed: int = 20240101) -> DataFrame:
    """A uniform Bernoulli sample of raw berthing rows; a fixed seed repeats it.

    Each row is drawn by a hash of the seed, its file and its place there, so
    the sample does not depend on how the scan is split.
    """
    rows = read_table(spark, tables_dir, "atracacao")
    drawn = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    return rows.where(F.pmod(drawn, F.lit(1 << 40)) < int(fraction * (1 << 40))).select(*rows.columns)


def standardize_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each raw column name is standardized for loading."""
    rows = []
    for name in ("atracacao", "carga"):
        columns = read_table(spark, tables_dir, name).columns
        rows += [(name, raw, clean) for raw, clean in name_mapping(columns)]
    return spark.createDataFrame(rows, "dataset string, raw_name string, clean_name string")


def heavy_commodities(spark: SparkSession, tables_dir: str, min_share: float = 0.05) -> DataFrame:
    """Commodity codes holding at least 5% of all raw cargo rows, with shares."""
    return quality.frequent_values(read_table(spark, tables_dir, "carga"), "CDMercadoria", min_share)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

def _repeat_sql(table: str, key: str) -> str:
    return (f"SELECT {key}, SUM(n) AS rows, COUNT(*) AS distinct_rows "
            f"FROM (SELECT *, COUNT(*) AS n FROM {table} GROUP BY ALL) "
            f"GROUP BY {key} HAVING SUM(n) > 1")


BERTHING_KEY_VIOLATIONS_SQL = _repeat_sql("atracacao", "IDAtracacao")
CARGO_KEY_VIOLATIONS_SQL = _repeat_sql("carga", "IDCarga")

EXACT_REPEAT_ROWS_SQL = f"""
SELECT 'atracacao' AS dataset, IDAtracacao AS id, rows - distinct_rows AS extra_copies
FROM ({BERTHING_KEY_VIOLATIONS_SQL}) WHERE rows > distinct_rows
UNION ALL
SELECT 'carga' AS dataset, IDCarga AS id, rows - distinct_rows AS extra_copies
FROM ({CARGO_KEY_VIOLATIONS_SQL}) WHERE rows > distinct_rows
"""

_REVISION_TESTS = ", ".join(
    f"CASE WHEN COUNT(DISTINCT {c}) + (CASE WHEN COUNT(*) > COUNT({c}) THEN 1 ELSE 0 END) > 1 "
    f"THEN '{c}' END" for c in RAW_BERTHING_COLUMNS if c != "IDAtracacao")

BERTHING_REVISIONS_SQL = f"""
SELECT IDAtracacao, COUNT(*) AS versions,
       list_sort(list_filter([{_REVISION_TESTS}], lambda x: x IS NOT NULL)) AS changed_fields
FROM (SELECT DISTINCT * FROM atracacao)
GROUP BY IDAtracacao HAVING COUNT(*) >= 2
"""

_BERTHED = R.milestone(R.nt("DataAtracacao"))

PERIOD_MISMATCH_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT IDAtracacao, {R.read_int(R.nt('Ano'))} AS Ano, {R.month(R.nt('Mes'))} AS Mes,
         CAST(year({_BERTHED}) AS INTEGER) AS berthed_year,
         CAST(month({_BERTHED}) AS INTEGER) AS berthed_month
  FROM atracacao)
WHERE berthed_year IS NOT NULL AND Ano IS NOT NULL AND Mes IS NOT NULL
  AND (Ano <> berthed_year OR Mes <> berthed_month)
"""

_T = {role: R.milestone(R.nt(col)) for role, col in (
    ("arrived", "DataChegada"), ("berthed", "DataAtracacao"), ("started", "DataInicioOperacao"),
    ("ended", "DataTerminoOperacao"), ("unberthed", "DataDesatracacao"))}
_ORDER_TESTS = ", ".join(
    f"CASE WHEN {_T[a]} > {_T[b]} THEN '{a}>{b}' END"
    for a, b in (("arrived", "berthed"), ("berthed", "started"), ("started", "ended"),
                 ("ended", "unberthed")))

MILESTONE_ORDER_VIOLATIONS_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT IDAtracacao, list_filter([{_ORDER_TESTS}], lambda x: x IS NOT NULL) AS failed FROM atracacao)
WHERE len(failed) > 0
"""


def _parse_failure_sql(field: str, reading: str, clean_form: str) -> str:
    return f"""SELECT IDCarga, '{field}' AS field, {field} AS value,
    CASE WHEN {reading} IS NULL THEN 'unparsable'
         WHEN contains({field}, '-') THEN 'sign_lost'
         WHEN NOT regexp_matches({field}, '{clean_form}') THEN 'altered' END AS reason
  FROM carga WHERE {R.present(field)}"""


CARGO_NUMBER_PARSE_FAILURES_SQL = "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join([
    _parse_failure_sql("TEU", R.decimal_comma("TEU"), r"^[0-9]*[.,]?[0-9]*$"),
    _parse_failure_sql("QTCarga", R.digits("QTCarga"), r"^[0-9]*$"),
    _parse_failure_sql("VLPesoCargaBruta", R.decimal_comma("VLPesoCargaBruta"),
                       r"^[0-9]*[.,]?[0-9]*$"),
]) + "\n) WHERE reason IS NOT NULL"


def _token_profile_sql(table: str, columns) -> str:
    parts = []
    for c in columns:
        parts.append(f"""SELECT '{table}' AS dataset, '{c}' AS field,
    CASE WHEN {c} IS NULL THEN '<null>' ELSE {c} END AS token, COUNT(*) AS rows
  FROM {table} WHERE {c} IS NULL OR {c} IN ('', 'NaN', 'NULL', 'None') GROUP BY 1, 2, 3""")
    return "\nUNION ALL\n".join(parts)


MISSING_TOKEN_PROFILE_SQL = (_token_profile_sql("atracacao", RAW_BERTHING_COLUMNS)
                             + "\nUNION ALL\n" + _token_profile_sql("carga", RAW_CARGO_COLUMNS))

STATE_CODE_ANOMALIES_SQL = f"""
SELECT UF AS value, COUNT(*) AS rows FROM atracacao
WHERE UF IS NULL OR UF NOT IN ({", ".join(f"'{s}'" for s in quality.STATE_CODES)})
GROUP BY UF
"""

FACT_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS field, COUNT(*) - COUNT({c}) AS nulls, COUNT(*) AS rows, "
    f"(COUNT(*) - COUNT({c}))::DOUBLE / COUNT(*) AS null_fraction FROM atracacao_fato"
    for c in BERTHING_FACT_SCHEMA.fieldNames())

FACT_KEY_VIOLATIONS_SQL = """
SELECT IDAtracacao, COUNT(*) AS rows FROM atracacao_fato
GROUP BY IDAtracacao HAVING COUNT(*) > 1 OR IDAtracacao IS NULL
"""

CARGO_ORPHANS_SQL = f"""
SELECT DISTINCT IDCarga, {R.read_bigint(R.nt('IDAtracacao'))} AS IDAtracacao FROM carga
WHERE {R.read_bigint(R.nt('IDAtracacao'))} IS NOT NULL
  AND {R.read_bigint(R.nt('IDAtracacao'))} NOT IN (
    SELECT {R.read_bigint(R.nt('IDAtracacao'))} FROM atracacao
    WHERE {R.read_bigint(R.nt('IDAtracacao'))} IS NOT NULL)
"""

TABLE_ROW_COUNTS_SQL = """
SELECT 'atracacao' AS table_name, COUNT(*) AS rows FROM atracacao
UNION ALL SELECT 'carga', COUNT(*) FROM carga
UNION ALL SELECT 'atracacao_fato', COUNT(*) FROM atracacao_fato
"""

EXPLORE_DATASET_SQL = """
SELECT table_name AS dataset, CAST(ordinal_position AS INTEGER) AS position,
       column_name AS field,
       CASE data_type WHEN 'VARCHAR' THEN 'string' ELSE lower(data_type) END AS data_type,
       CASE table_name WHEN 'atracacao' THEN (SELECT COUNT(*) FROM atracacao)
                       ELSE (SELECT COUNT(*) FROM carga) END AS rows
FROM information_schema.columns WHERE table_name IN ('atracacao', 'carga')
"""

STANDARDIZE_NAMES_SQL = """
SELECT table_name AS dataset, column_name AS raw_name,
       replace(replace(replace(replace(lower(column_name), ' ', '_'), 'ã', 'a'), 'ç', 'c'),
               'é', 'e') AS clean_name
FROM information_schema.columns WHERE table_name IN ('atracacao', 'carga')
"""

HEAVY_COMMODITIES_SQL = """
SELECT CDMercadoria, COUNT(*)::DOUBLE / (SELECT COUNT(*) FROM carga) AS share
FROM carga WHERE CDMercadoria IS NOT NULL GROUP BY CDMercadoria
HAVING COUNT(*)::DOUBLE / (SELECT COUNT(*) FROM carga) >= 0.05
"""
