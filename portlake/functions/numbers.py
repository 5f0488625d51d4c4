"""Number, month and flag readers for raw text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Portuguese month abbreviations, January to December.
MONTH_ABBREVIATIONS = ("jan", "fev", "mar", "abr", "mai", "jun",
                       "jul", "ago", "set", "out", "nov", "dez")

_WHOLE_NUMBER = r"^\s*[+-]?[0-9]+\s*$"


def read_int(col: Column) -> Column:
    """A whole number in int range, surrounding spaces allowed; else NULL."""
    return F.when(col.rlike(_WHOLE_NUMBER), col.try_cast("int"))


def read_bigint(col: Column) -> Column:
    """A whole number in bigint range, surrounding spaces allowed; else NULL."""
    return F.when(col.rlike(_WHOLE_NUMBER), col.try_cast("bigint"))


def decimal_comma(col: Column) -> Column:
    """Keep digits, ``.`` and ``,``; turn ``,`` into ``.``; read a double.

    This is the loader's rule, faithfully: the sign is lost (``-3,5`` is 3.5)
    and a value with two separators (``1.234,5``) does not parse.
    """
    kept = F.regexp_replace(col, r"[^0-9.,]", "")
    return F.translate(kept, ",", ".").try_cast("double")


def digits_int(col: Column) -> Column:
    """Keep only digits and read an int; NULL when nothing is left or too big."""
    return F.regexp_replace(col, r"[^0-9]", "").try_cast("int")


def digits_double(col: Column) -> Column:
    """Keep only digits and read a double; NULL when nothing is left."""
    return F.regexp_replace(col, r"[^0-9]", "").try_cast("double")


def month_number(col: Column) -> Column:
    """Month 1-12 from an exact lower-case abbreviation, else an int read.

    ``13`` stays 13; ``Jan`` and ``feb`` are NULL.
    """
    expr = None
    for number, abbreviation in enumerate(MONTH_ABBREVIATIONS, start=1):
        expr = (F.when(col == abbreviation, F.lit(number)) if expr is None
                else expr.when(col == abbreviation, F.lit(number)))
    return expr.otherwise(read_int(col))


def read_flag(col: Column) -> Column:
    """``1`` is true, ``0`` is false, anything else NULL."""
    return F.when(col == "1", F.lit(True)).when(col == "0", F.lit(False))
