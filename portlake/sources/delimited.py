"""Delimited text files read with Spark's own CSV reader.

For text members already extracted to shared storage (or landed without a
ZIP wrapper).  Files are read per header so that reordered or extra columns
align by name, then combined with ``unionByName``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portlake.functions import reader_missing


def read_delimited(spark: SparkSession, paths: Sequence[str], sep: str = ";",
                   multiline: bool = True, mode: str = "PERMISSIVE") -> DataFrame:
    """Read ``;``-delimited UTF-8 files with a header, every value as text.

    Double quotes enclose values holding the separator, line breaks or
    doubled quotes (``multiline`` keeps quoted line breaks inside a value; it
    stops Spark from splitting a file).  A byte-order mark never becomes part
    of the first column name.  Empty fields and the reader's missing tokens
    are NULL.  ``mode="FAILFAST"`` raises on malformed lines.
    """
    frames = []
    for path in paths:
        df = (spark.read.option("header", "true").option("sep", sep)
              .option("quote", '"').option("escape", '"').option("multiLine", str(multiline).lower())
              .option("encoding", "UTF-8").option("inferSchema", "false").option("mode", mode)
              .csv(path))
        names = [c.lstrip("\ufeff") for c in df.columns]
        df = df.toDF(*names)
        frames.append(df.select(*[reader_missing(F.col(f"`{c}`")).alias(c) for c in names]))
    if not frames:
        raise ValueError("no paths to read")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out
