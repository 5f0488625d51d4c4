"""Milestone timestamps and durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Milestones are written day/month/year hour:minute:second, with no zone.
MILESTONE_PATTERN = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2})\z"


def parse_milestone(col: Column) -> Column:
    """Read ``dd/MM/yyyy HH:mm:ss`` as a zone-less timestamp.

    Any other form (date only, ISO, one-digit day) and impossible times such
    as ``31/02/2022 10:00:00`` give NULL.  The parts are assembled with
    ``try_make_timestamp_ntz`` so the session time zone never shifts a value.
    """
    # once the pattern matches, every part sits at a fixed position
    day, month, year, hour, minute, second = (
        F.substring(col, pos, length).try_cast("int")
        for pos, length in ((1, 2), (4, 2), (7, 4), (12, 2), (15, 2), (18, 2)))
    well_formed = col.rlike(MILESTONE_PATTERN) & (F.substring(col, 18, 2) < F.lit("60"))
    return F.when(well_formed,
                  F.try_make_timestamp_ntz(year, month, day, hour, minute, second))


def hours_between(start: Column, end: Column) -> Column:
    """``end - start`` in hours (seconds / 3600); negative values are kept."""
    return F.timestamp_diff("SECOND", start, end) / F.lit(3600.0)
