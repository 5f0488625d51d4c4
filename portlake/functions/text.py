"""Missing-value tokens and column-name rules."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-cell strings that the loader treats as a missing value (case-sensitive).
MISSING_TOKENS = ("NaN", "NULL", "None")

# Strings a delimited-text reader treats as missing, besides the empty field
# (the default list of the pandas CSV reader).
READER_MISSING_TOKENS = (
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
    "n/a", "nan", "null",
)


def null_tokens(col: Column, tokens=MISSING_TOKENS) -> Column:
    """NULL when the whole value is one of ``tokens``; otherwise the value.

    Matching is exact: no trimming and no case folding, so ``null`` and
    `` NaN`` are ordinary values.
    """
    return F.when(col.isin(*tokens), F.lit(None).cast("string")).otherwise(col)


def is_present(col: Column, tokens=MISSING_TOKENS) -> Column:
    """True when a raw value is neither NULL, empty nor a missing token."""
    return col.isNotNull() & (col != "") & ~col.isin(*tokens)


def reader_missing(col: Column) -> Column:
    """NULL for the empty field and the reader's missing tokens."""
    return F.when((col == "") | col.isin(*READER_MISSING_TOKENS),
                  F.lit(None).cast("string")).otherwise(col)


def standardize_name(name: str) -> str:
    """Loader column naming: lower case, space to ``_``, and three accents.

    Only ``ã``, ``ç`` and ``é`` lose their accent; every other character
    stays, so ``Complexo Portuário`` becomes ``complexo_portuário``.
    """
    out = name.lower().replace(" ", "_")
    return out.replace("ã", "a").replace("ç", "c").replace("é", "e")


def _strip_accents(text: str) -> str:
    decomposed = unicodedata.normalize("NFKD", text)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


def match_key(name: str) -> str:
    """Key for matching a column name ignoring case, accents, spaces, ``_``."""
    return _strip_accents(name).lower().replace(" ", "").replace("_", "")


def lake_name(header: str) -> str:
    """Lake column name for a published header.

    Words lose accents, start with a capital and are joined without spaces:
    ``Porto Atracação`` becomes ``PortoAtracacao`` while ``IDAtracacao``
    stays as it is.
    """
    words = _strip_accents(header.replace("\ufeff", "")).split()
    return "".join(w[:1].upper() + w[1:] for w in words)
