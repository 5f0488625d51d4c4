"""Join groups back to their members when one group may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group with more than this part of all rows is large; there are fewer such groups than this.
LARGE = 512


def join_copies(rows: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with the columns of their group; ``groups`` has one row per key, and its size as ``copies``.

    Joining on the key alone would send all members of a group to one task.
    Large groups are broadcast instead, so their members stay where they are.
    There are at most ``LARGE`` of them however large the tables are, because each
    holds more than that part of all rows.  Rows whose key is null have no group
    and are left out.
    """
    total = groups.agg(F.sum("copies")).first()[0] or 0
    large = F.col("copies") * LARGE > total
    hot = F.broadcast(groups.where(large))
    return rows.join(hot, keys).unionByName(
        rows.join(hot.select(*keys), keys, "left_anti").join(groups.where(~large), keys)).drop("copies")
