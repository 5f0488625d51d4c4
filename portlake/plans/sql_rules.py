"""The reading rules spelled in DuckDB SQL.

Jobs state what they return as reference SQL over the port tables registered
as views (``atracacao``, ``carga``, ``atracacao_fato``).  These helpers spell
the same value-reading rules the Column functions implement, so each
reference query reads like the rule it checks.
"""

from __future__ import annotations

WHOLE_NUMBER = r"^\s*[+-]?[0-9]+\s*$"
MILESTONE = r"(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2})"
MONTHS = ("jan", "fev", "mar", "abr", "mai", "jun", "jul", "ago", "set", "out", "nov", "dez")


def q(name: str) -> str:
    return f'"{name}"'


def nt(expr: str) -> str:
    """Whole-value NaN/NULL/None to NULL."""
    return f"(CASE WHEN {expr} IN ('NaN', 'NULL', 'None') THEN NULL ELSE {expr} END)"


def present(expr: str) -> str:
    return f"({expr} IS NOT NULL AND {expr} <> '' AND {expr} NOT IN ('NaN', 'NULL', 'None'))"


def read_int(expr: str, kind: str = "INTEGER") -> str:
    return (f"(CASE WHEN regexp_matches({expr}, '{WHOLE_NUMBER}') "
            f"THEN TRY_CAST({expr} AS {kind}) END)")


def read_bigint(expr: str) -> str:
    return read_int(expr, "BIGINT")


def month(expr: str) -> str:
    cases = " ".join(f"WHEN '{m}' THEN {i}" for i, m in enumerate(MONTHS, start=1))
    return f"(CASE {expr} {cases} ELSE {read_int(expr)} END)"


def decimal_comma(expr: str) -> str:
    return (f"TRY_CAST(replace(regexp_replace({expr}, '[^0-9.,]', '', 'g'), ',', '.') "
            f"AS DOUBLE)")


def digits(expr: str, kind: str = "INTEGER") -> str:
    return f"TRY_CAST(regexp_replace({expr}, '[^0-9]', '', 'g') AS {kind})"


def milestone(expr: str) -> str:
    return (f"(CASE WHEN regexp_full_match({expr}, '{MILESTONE}') "
            f"AND CAST(substr({expr}, 18, 2) AS INTEGER) < 60 "
            f"THEN try_strptime({expr}, '%d/%m/%Y %H:%M:%S') END)")


def hours(start: str, end: str) -> str:
    return f"((epoch({end}) - epoch({start})) / 3600.0)"


def flag(expr: str) -> str:
    return f"(CASE WHEN {expr} = '1' THEN TRUE WHEN {expr} = '0' THEN FALSE END)"
