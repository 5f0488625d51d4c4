"""Finding equal rows without carrying whole rows along.

Port tables are wide text tables.  Grouping them by every column keeps whole rows in memory and moves
them over the network; two 64-bit hashes stand for a row in 16 bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASHES = ("_hash_a", "_hash_b")

#: Tasks that compare the rows of one part of the input.
PARTS = 8


def row_hashes(df: DataFrame) -> list[Column]:
    """Two hashes over all columns of ``df``, 128 bits together, named as in ``HASHES``.

    Each column is hashed with a flag for NULL, which a hash would otherwise pass over, so that a
    value that moves to the next column counts as a difference.
    """
    parts = [part for c in df.columns for part in (F.col(f"`{c}`").isNull(), F.col(f"`{c}`"))]
    return [F.xxhash64(*parts).alias(HASHES[0]), F.xxhash64(*reversed(parts)).alias(HASHES[1])]


def of_distinct_rows(df: DataFrame, *columns: str | Column, by: str | None = None) -> DataFrame:
    """``columns`` of every distinct row of ``df``: exact repeats count once, over all its columns.

    Nearly all rows are distinct, so collecting them before they are moved would only fill memory.  They
    are dealt out first, to more tasks the more parts ``df`` has; each task then holds a small share.  ``by``
    names one of ``columns`` whose equal values should stay together, for grouping by it afterwards.
    """
    parts = PARTS * df.rdd.getNumPartitions()
    return df.select(*columns, *row_hashes(df)).repartition(max(1, parts), *([by] if by else HASHES)).dropDuplicates().drop(*HASHES)
