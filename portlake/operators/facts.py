"""Typed fact tables built from raw berthing and cargo text.

Raw names are matched to fact columns ignoring case, accents, spaces and
underscores (plus two aliases), values are read with the loader's rules,
milestones become zone-less timestamps from which the operation period and
six stay durations are derived, and each call id yields exactly one fact row:
exact repeats collapse, and an id whose raw rows disagree yields none and is
reported instead.

Equal raw rows are collapsed before anything is shuffled, so even an id carrying
a third of all rows sends one row per map task for each of its versions.  An id with more
than one version is in conflict.  Where versions are only counted, hashes stand for the rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType, DateType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType,
)

from portlake.functions import (
    decimal_comma, digits_double, hours_between, is_present, match_key,
    month_number, null_tokens, parse_milestone, read_bigint, read_flag, read_int,
)
from portlake.operators.rows import row_hashes

BERTHING_FACT_SCHEMA = StructType([
    StructField("IDAtracacao", LongType()),
    StructField("CDTUP", StringType()),
    StructField("IDBerco", IntegerType()),
    StructField("Berco", StringType()),
    StructField("PortoAtracacao", StringType()),
    StructField("Municipio", StringType()),
    StructField("ApelidoInstalacaoPortuaria", StringType()),
    StructField("UF", StringType()),
    StructField("ComplexoPortuario", StringType()),
    StructField("SGUF", StringType()),
    StructField("TipoAutoridadePortuaria", StringType()),
    StructField("RegiaoGeografica", StringType()),
    StructField("DataAtracacao", DateType()),
    StructField("DataChegada", DateType()),
    StructField("DataDesatracacao", DateType()),
    StructField("DataInicioOperacao", DateType()),
    StructField("DataTerminoOperacao", DateType()),
    StructField("AnoInicioOperacao", IntegerType()),
    StructField("MesInicioOperacao", IntegerType()),
    StructField("TipoOperacao", StringType()),
    StructField("TEsperaAtracacao", DoubleType()),
    StructField("TEsperaInicioOp", DoubleType()),
    StructField("TOperacao", DoubleType()),
    StructField("TEsperaDesatracacao", DoubleType()),
    StructField("TAtracado", DoubleType()),
    StructField("TEstadia", DoubleType()),
    StructField("Ano", IntegerType()),
    StructField("Mes", IntegerType()),
    StructField("FlagMCOperacaoAtracacao", IntegerType()),
])

CARGO_FACT_SCHEMA = StructType([
    StructField("IDCarga", LongType()),
    StructField("IDAtracacao", LongType()),
    StructField("Origem", StringType()),
    StructField("Destino", StringType()),
    StructField("CDMercadoria", StringType()),
    StructField("STNaturezaCarga", StringType()),
    StructField("TipoOperacaoCarga", StringType()),
    StructField("CargaGeralAcondicionamento", StringType()),
    StructField("Sentido", StringType()),
    StructField("TipoNavegacao", StringType()),
    StructField("TEU", DoubleType()),
    StructField("FlagAutorizacao", BooleanType()),
    StructField("QTCarga", DoubleType()),
    StructField("FlagCabotagem", BooleanType()),
    StructField("VLPesoCargaBruta", DoubleType()),
    StructField("FlagCabotagemMovimentacao", BooleanType()),
    StructField("AnoInicioOperacao", IntegerType()),
    StructField("FlagConteinerTamanho", BooleanType()),
    StructField("MesInicioOperacao", IntegerType()),
    StructField("FlagLongoCurso", BooleanType()),
    StructField("PortoAtracacao", StringType()),
    StructField("SGUF", StringType()),
    StructField("PesoLiquidoCarga", DoubleType()),
])

# Raw names whose fact column is spelled differently.
BERTHING_ALIASES = {
    "TipoDaAutoridadePortuaria": "TipoAutoridadePortuaria",
    "TipoDeOperacao": "TipoOperacao",
}

# Milestone fact columns, keyed by their role in a call.
MILESTONES = {
    "arrived": "DataChegada",
    "berthed": "DataAtracacao",
    "started": "DataInicioOperacao",
    "ended": "DataTerminoOperacao",
    "unberthed": "DataDesatracacao",
}

# The six stay durations: (fact column, earlier milestone, later milestone).
DURATIONS = (
    ("TEsperaAtracacao", "arrived", "berthed"),
    ("TEsperaInicioOp", "berthed", "started"),
    ("TOperacao", "started", "ended"),
    ("TEsperaDesatracacao", "ended", "unberthed"),
    ("TAtracado", "berthed", "unberthed"),
    ("TEstadia", "arrived", "unberthed"),
)

# Declared widths of the berthing fact's text columns.
TEXT_WIDTHS = {
    "CDTUP": 50, "Berco": 100, "PortoAtracacao": 100, "Municipio": 100,
    "ApelidoInstalacaoPortuaria": 100, "UF": 2, "ComplexoPortuario": 100,
    "SGUF": 2, "TipoAutoridadePortuaria": 100, "RegiaoGeografica": 100,
    "TipoOperacao": 50,
}

BERTHING_INT_FIELDS = ("IDBerco", "FlagMCOperacaoAtracacao", "Ano")

CARGO_DOUBLES = ("TEU", "VLPesoCargaBruta", "PesoLiquidoCarga")
CARGO_FLAGS = ("FlagAutorizacao", "FlagCabotagem", "FlagCabotagemMovimentacao",
               "FlagConteinerTamanho", "FlagLongoCurso")
ENRICHED_FROM_BERTHING = ("AnoInicioOperacao", "MesInicioOperacao", "PortoAtracacao", "SGUF")


def resolve_columns(columns: Iterable[str], targets: Iterable[str],
                    aliases: Mapping[str, str] | None = None) -> dict[str, list[str]]:
    """Map each target name to the raw columns that match it.

    Names match ignoring case, accents, spaces and underscores; ``aliases``
    maps further raw spellings to targets.
    """
    by_key = {match_key(t): t for t in targets}
    for raw, target in (aliases or {}).items():
        by_key[match_key(raw)] = target
    found: dict[str, list[str]] = {}
    for c in columns:
        target = by_key.get(match_key(c))
        if target is not None:
            found.setdefault(target, []).append(c)
    return found


def _raw(mapping: Mapping[str, list[str]], target: str) -> Column:
    """The raw text of ``target`` with missing tokens as NULL; twins coalesce."""
    names = mapping.get(target, [])
    if not names:
        return F.lit(None).cast(StringType())
    cols = [null_tokens(F.col(f"`{n}`")) for n in names]
    return cols[0] if len(cols) == 1 else F.coalesce(*cols)


def berthing_columns(raw: DataFrame) -> dict[str, list[str]]:
    return resolve_columns(raw.columns, BERTHING_FACT_SCHEMA.fieldNames(), BERTHING_ALIASES)


def milestone_times(raw: DataFrame) -> dict[str, Column]:
    """Zone-less timestamps of the five milestones, by role."""
    mapping = berthing_columns(raw)
    return {role: parse_milestone(_raw(mapping, col)) for role, col in MILESTONES.items()}


def stay_durations(raw: DataFrame, id_col: str = "IDAtracacao") -> DataFrame:
    """The six stay durations of each raw row, in hours, negatives kept."""
    times = milestone_times(raw)
    return raw.select(
        F.col(id_col),
        *[hours_between(times[a], times[b]).alias(name) for name, a, b in DURATIONS])


def operation_period(raw: DataFrame, id_col: str = "IDAtracacao") -> DataFrame:
    """Year and month in which each raw berthing's cargo operation started."""
    started = milestone_times(raw)["started"]
    return raw.select(F.col(id_col),
                      F.year(started).alias("AnoInicioOperacao"),
                      F.month(started).alias("MesInicioOperacao"))


def type_berthings(raw: DataFrame) -> DataFrame:
    """Raw berthing rows to the berthing fact schema, row for row."""
    mapping = berthing_columns(raw)
    times = {role: parse_milestone(_raw(mapping, col)) for role, col in MILESTONES.items()}
    typed: dict[str, Column] = {}
    for field in BERTHING_FACT_SCHEMA.fields:
        name = field.name
        if name == "IDAtracacao":
            typed[name] = read_bigint(_raw(mapping, name))
        elif name in ("IDBerco", "Ano", "FlagMCOperacaoAtracacao"):
            typed[name] = read_int(_raw(mapping, name))
        elif name == "Mes":
            typed[name] = month_number(_raw(mapping, name))
        elif name in MILESTONES.values():
            role = next(r for r, c in MILESTONES.items() if c == name)
            typed[name] = F.to_date(times[role])
        elif name == "AnoInicioOperacao":
            typed[name] = F.year(times["started"])
        elif name == "MesInicioOperacao":
            typed[name] = F.month(times["started"])
        elif isinstance(field.dataType, DoubleType):
            _, a, b = next(d for d in DURATIONS if d[0] == name)
            typed[name] = hours_between(times[a], times[b])
        else:
            typed[name] = _raw(mapping, name)
    return raw.select(*[typed[f.name].cast(f.dataType).alias(f.name)
                        for f in BERTHING_FACT_SCHEMA.fields])


def row_versions(raw: DataFrame, key: Column, key_name: str) -> DataFrame:
    """The distinct raw rows of each key, as ``key_name, row, rows``.

    ``rows`` counts how often a row occurs.  Equal rows are collapsed before
    the shuffle, which then moves each distinct row once.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in raw.columns])
    return raw.groupBy(key.alias(key_name), row.alias("row")).agg(F.count(F.lit(1)).alias("rows")) \
        .filter(F.col(key_name).isNotNull())


def key_counts(versions: DataFrame) -> DataFrame:
    """Per key: its raw rows, and whether they ``conflict`` (are not all identical)."""
    key = versions.columns[0]
    return versions.groupBy(key).agg(F.sum("rows").alias("rows"), (F.count(F.lit(1)) > 1).alias("conflict"))


def conflicting_keys(versions: DataFrame) -> DataFrame:
    """Keys whose raw rows are not all identical, with their row count."""
    return key_counts(versions).filter("conflict").drop("conflict")


def consistent_rows(versions: DataFrame, conflicting: DataFrame | None = None) -> DataFrame:
    """One raw row per key whose rows are all identical.

    ``conflicting`` gives the other keys where they are known already.
    """
    key = versions.columns[0]
    conflicting = conflicting_keys(versions) if conflicting is None else conflicting
    return versions.join(conflicting.select(key), key, "left_anti").select("row.*")


def berthing_versions(raw: DataFrame) -> DataFrame:
    """Distinct raw berthings by call id (rows without a whole-number id dropped)."""
    mapping = berthing_columns(raw)
    return row_versions(raw, read_bigint(_raw(mapping, "IDAtracacao")), "IDAtracacao")


def build_berthing_facts(raw: DataFrame, *columns: Column) -> tuple[DataFrame, DataFrame]:
    """Typed berthing facts, one row per call id, and the conflicting ids.

    Rows whose id is not a whole number have no call id and give no fact.
    ``columns``, the id among them, are worked out from each fact before it is
    moved; by default these are all columns.  Raw rows are compared by hashes.
    """
    ids = [F.col(f"`{c}`") for c in berthing_columns(raw).get("IDAtracacao", [])]
    conflicting = conflicting_keys(berthing_versions(raw.select(*ids, *row_hashes(raw))))
    facts = type_berthings(raw).select(*(columns or ["*"]))
    return consistent_rows(row_versions(facts, F.col("IDAtracacao"), "IDAtracacao"), conflicting), conflicting


def conformance_rejects(raw: DataFrame, id_col: str = "IDAtracacao") -> DataFrame:
    """Raw berthing values that do not fit the fact types or widths.

    One row per distinct (id, field, value, reason): ``unparsable`` for ints,
    months and milestones that cannot be read, ``too_long`` for text longer
    than its declared width (in code points).  Missing values never fail.
    """
    mapping = berthing_columns(raw)
    checks = []
    for field, names in mapping.items():
        for name in names:
            value = F.col(f"`{name}`")
            present = is_present(value)
            if field in BERTHING_INT_FIELDS:
                bad = read_int(value).isNull()
                reason = "unparsable"
            elif field == "Mes":
                bad = month_number(value).isNull()
                reason = "unparsable"
            elif field in MILESTONES.values():
                bad = parse_milestone(value).isNull()
                reason = "unparsable"
            elif field in TEXT_WIDTHS:
                bad = F.length(value) > TEXT_WIDTHS[field]
                reason = "too_long"
            else:
                continue
            checks.append(F.when(present & bad, F.struct(
                F.lit(field).alias("field"), value.alias("value"),
                F.lit(reason).alias("reason"))))
    failures = F.explode(F.array_compact(F.array(*checks).cast(
        "array<struct<field: string, value: string, reason: string>>")))
    return (raw.select(F.col(id_col).alias("IDAtracacao"), failures.alias("f"))
            .select("IDAtracacao", "f.field", "f.value", "f.reason")
            .dropDuplicates())


def cargo_columns(raw: DataFrame) -> dict[str, list[str]]:
    return resolve_columns(raw.columns, CARGO_FACT_SCHEMA.fieldNames())


def type_cargo(raw: DataFrame) -> DataFrame:
    """Raw cargo rows to the cargo fact columns (enrichment left NULL)."""
    mapping = cargo_columns(raw)
    typed: dict[str, Column] = {}
    for field in CARGO_FACT_SCHEMA.fields:
        name = field.name
        if name in ("IDCarga", "IDAtracacao"):
            typed[name] = read_bigint(_raw(mapping, name))
        elif name in CARGO_DOUBLES:
            typed[name] = decimal_comma(_raw(mapping, name))
        elif name == "QTCarga":
            typed[name] = digits_double(_raw(mapping, name))
        elif name in CARGO_FLAGS:
            typed[name] = read_flag(_raw(mapping, name))
        elif name == "CargaGeralAcondicionamento" or name in ENRICHED_FROM_BERTHING:
            typed[name] = F.lit(None)
        else:
            typed[name] = _raw(mapping, name)
    return raw.select(*[typed[f.name].cast(f.dataType).alias(f.name)
                        for f in CARGO_FACT_SCHEMA.fields])


def enrich_from_berthings(cargo: DataFrame, berthing_facts: DataFrame,
                          key: str = "IDAtracacao") -> DataFrame:
    """Fill the berthing-derived cargo columns from the fact with the same id.

    ``berthing_facts`` must hold one row per id; cargo rows are never
    multiplied.  Cargo without a matching fact keeps NULLs.
    """
    parent = berthing_facts.select(
        F.col(key).alias("_parent"), *[F.col(c).alias(f"_p_{c}") for c in ENRICHED_FROM_BERTHING])
    joined = cargo.join(parent, cargo[key] == parent["_parent"], "left")
    return joined.select(*[
        (F.col(f"_p_{c}") if c in ENRICHED_FROM_BERTHING else cargo[c]).alias(c)
        for c in cargo.columns], F.col("_parent").isNotNull().alias("_has_parent"))


def cargo_versions(raw: DataFrame) -> DataFrame:
    """How often each distinct raw cargo row occurs, as ``IDCarga, IDAtracacao``, hashes of the row and ``rows``.

    Ids that are not whole numbers are NULL.
    """
    mapping = cargo_columns(raw)
    ids = [read_bigint(_raw(mapping, name)).alias(name) for name in ("IDCarga", "IDAtracacao")]
    return raw.groupBy(*ids, *row_hashes(raw)).agg(F.count(F.lit(1)).alias("rows"))


def cargo_ids(versions: DataFrame, berthing_facts: DataFrame) -> DataFrame:
    """Per cargo id: its raw rows, whether they ``conflict``, and what its berthing fact says.

    ``has_call`` tells whether the fact exists.  ``IDAtracacao`` is the call of consistent ids.
    """
    ids = versions.filter(F.col("IDCarga").isNotNull()).groupBy("IDCarga").agg(
        F.sum("rows").alias("rows"), (F.count(F.lit(1)) > 1).alias("conflict"), F.min("IDAtracacao").alias("IDAtracacao"))
    return enrich_from_berthings(ids.withColumns({c: F.lit(None) for c in ENRICHED_FROM_BERTHING}), berthing_facts) \
        .withColumnRenamed("_has_parent", "has_call")


def repeated_cargo_ids(ids: DataFrame) -> DataFrame:
    """Cargo ids on more than one raw row, and whether their rows conflict."""
    return ids.filter("rows > 1").select("IDCarga", "rows", "conflict")


def cargo_facts_from_ids(raw: DataFrame, ids: DataFrame) -> DataFrame:
    """Typed, enriched cargo facts of consistent cargo ids (see :func:`cargo_ids`).

    Cargo whose call id is set but has no berthing fact is left out.  Only ids on several raw rows
    are reduced to one row; the others pass as they are.
    """
    loaded = ids.filter(~F.col("conflict") & (F.col("IDAtracacao").isNull() | F.col("has_call"))) \
        .select("IDCarga", "rows", *ENRICHED_FROM_BERTHING)
    typed = type_cargo(raw).drop(*ENRICHED_FROM_BERTHING)
    facts = lambda found: typed.join(loaded.filter(found), "IDCarga").select(*CARGO_FACT_SCHEMA.fieldNames())
    # grouped as a struct, so that an id with very many rows can be dealt over several tasks before they collapse
    repeated = facts("rows > 1").select(F.struct("*").alias("row")).distinct().select("row.*")
    return facts("rows = 1").unionByName(repeated)


def cargo_orphans(ids: DataFrame) -> DataFrame:
    """(IDCarga, IDAtracacao) of consistent cargo whose call has no berthing fact."""
    return ids.filter(~F.col("conflict") & F.col("IDAtracacao").isNotNull() & ~F.col("has_call")) \
        .select("IDCarga", "IDAtracacao")


def build_cargo_facts(raw: DataFrame, berthing_facts: DataFrame
                      ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Typed cargo facts plus two checks: repeated cargo ids and orphans.

    Returns ``(facts, repeated, orphans)``.  ``repeated`` lists every cargo id
    found on more than one raw row with ``rows`` and whether the rows
    ``conflict``; conflicting ids give no fact.  ``orphans`` lists cargo whose
    call id is set but has no berthing fact; such cargo is left out of the
    facts.  Cargo with a NULL call id is kept.
    """
    ids = cargo_ids(cargo_versions(raw), berthing_facts)
    return cargo_facts_from_ids(raw, ids), repeated_cargo_ids(ids), cargo_orphans(ids)


def one_row_per_call(facts: DataFrame, key: str = "IDAtracacao") -> DataFrame:
    """Stored facts with one row per call id.

    Stored rows sharing an id are copies of one another, so keeping any one
    of them is exact; ``dropDuplicates`` on the key aggregates partially.
    """
    return facts.dropDuplicates([key])


def enrich_cargo_rows(raw_cargo: DataFrame, facts: DataFrame) -> DataFrame:
    """Every raw cargo row with its berthing's operation period, port and state.

    Repeats are kept; the call id is read as an integer and a repeated fact
    row never multiplies cargo.
    """
    cargo = raw_cargo.select(F.col("IDCarga"),
                             read_bigint(null_tokens(F.col("IDAtracacao"))).alias("IDAtracacao"))
    enriched = enrich_from_berthings(
        cargo.withColumns({c: F.lit(None) for c in ENRICHED_FROM_BERTHING}),
        one_row_per_call(facts))
    return enriched.select("IDCarga", "IDAtracacao", *ENRICHED_FROM_BERTHING)


def cascade_delete(facts: DataFrame, raw_cargo: DataFrame, deleted: Column,
                   key: str = "IDAtracacao") -> tuple[DataFrame, DataFrame]:
    """Delete the facts matching ``deleted`` and every cargo row of those calls.

    Returns the surviving facts and surviving raw cargo (all columns as
    stored).  A fact whose predicate is NULL survives; cargo whose call id is
    NULL or unknown survives.
    """
    gone = facts.filter(deleted).select(F.col(key).alias("_gone")).distinct()
    surviving_facts = facts.filter(~F.coalesce(deleted, F.lit(False)))
    call = read_bigint(null_tokens(F.col(key)))
    surviving_cargo = (raw_cargo.join(gone, call == F.col("_gone"), "left_anti"))
    return surviving_facts, surviving_cargo


def _same(a: Column, b: Column, dtype) -> Column:
    if isinstance(dtype, DoubleType):
        close = F.abs(a - b) <= F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b))
        return (a.isNull() & b.isNull()) | F.coalesce(a.eqNullSafe(b) | close, F.lit(False))
    return a.eqNullSafe(b)


def compared_columns(key: str = "IDAtracacao") -> list[Column]:
    """What :func:`change_set` needs of a fact: its id, its doubles, and two hashes of all the rest.

    The hashes also cover which columns are missing, the doubles among them.
    """
    fields = [f for f in BERTHING_FACT_SCHEMA.fields if f.name != key]
    doubles = [F.col(f.name) for f in fields if isinstance(f.dataType, DoubleType)]
    parts = [F.col(f.name).isNull() for f in fields]
    parts += [F.col(f.name).cast(f.dataType) for f in fields if not isinstance(f.dataType, DoubleType)]
    return [F.col(key), F.xxhash64(*parts).alias("_rest_a"), F.xxhash64(*reversed(parts)).alias("_rest_b"), *doubles]


def change_set(stored: DataFrame, built: DataFrame, conflicting: DataFrame,
               key: str = "IDAtracacao") -> DataFrame:
    """Classify each call as ``new``, ``changed`` or ``withdrawn``.

    ``stored`` is the current fact table, ``built`` the :func:`compared_columns`
    of freshly built facts and ``conflicting`` the ids whose raw rows disagree
    (built, but differing).  Unchanged calls are left out.  Doubles compare
    within 1e-9 relative.  Stored rows of one call are copies if the smallest
    and largest value of each compared column are equal.
    """
    columns = [f for f in built.schema.fields if f.name != key]
    row = F.struct(*[F.col(f.name) for f in columns])
    copies = F.lit(True)
    for f in columns:
        copies = copies & F.min(f.name).eqNullSafe(F.max(f.name))
    old = (stored.select(*compared_columns(key)).groupBy(key)
           .agg(copies.alias("_copies"), F.struct(*[F.max(f.name).alias(f.name) for f in columns]).alias("_old")))
    new = (built.select(key, row.alias("_new"), F.lit(False).alias("_conflict"))
           .unionByName(conflicting.select(key, F.lit(None).cast(row_type(columns)).alias("_new"),
                                           F.lit(True).alias("_conflict"))))
    joined = new.join(old, key, "full_outer")
    same = F.lit(True)
    for f in columns:
        same = same & _same(F.col(f"_old.{f.name}"), F.col(f"_new.{f.name}"), f.dataType)
    change = (F.when(F.col("_copies").isNull(), F.lit("new"))
              .when(F.col("_conflict").isNull(), F.lit("withdrawn"))
              .when(F.col("_conflict") | ~F.col("_copies") | ~same, F.lit("changed")))
    return joined.select(key, change.alias("change")).filter(F.col("change").isNotNull())


def row_type(fields) -> StructType:
    return StructType([StructField(f.name, f.dataType) for f in fields])


def upsert(stored: DataFrame, new: DataFrame, key: str = "IDAtracacao") -> DataFrame:
    """Merge ``new`` facts into ``stored`` by call id.

    A call among the new facts takes the new row whole; any other stored call
    keeps its stored row once.  Values are never mixed across the two sides,
    and merging the output again with the same new facts changes nothing.
    """
    kept = stored.dropDuplicates().join(new.select(key), key, "left_anti")
    return new.unionByName(kept.select(*new.columns))
