"""Column expressions for reading raw port text.

All helpers return ``pyspark.sql.Column`` objects built only from Spark
built-in functions, so they stay inside whole-stage code generation.
"""

from portlake.functions.text import (
    MISSING_TOKENS,
    READER_MISSING_TOKENS,
    is_present,
    null_tokens,
    reader_missing,
    standardize_name,
    match_key,
    lake_name,
)
from portlake.functions.numbers import (
    read_int,
    read_bigint,
    decimal_comma,
    digits_int,
    digits_double,
    month_number,
    read_flag,
    MONTH_ABBREVIATIONS,
)
from portlake.functions.timecols import (
    MILESTONE_PATTERN,
    parse_milestone,
    hours_between,
)

__all__ = [
    "MISSING_TOKENS",
    "READER_MISSING_TOKENS",
    "is_present",
    "null_tokens",
    "reader_missing",
    "standardize_name",
    "match_key",
    "lake_name",
    "read_int",
    "read_bigint",
    "decimal_comma",
    "digits_int",
    "digits_double",
    "month_number",
    "read_flag",
    "MONTH_ABBREVIATIONS",
    "MILESTONE_PATTERN",
    "parse_milestone",
    "hours_between",
]
