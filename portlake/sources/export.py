"""CSV export of small, aggregated results for spreadsheet users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a single UTF-8 CSV file with a header, keeping its order.

    Meant for aggregates such as the monthly report: ``coalesce(1)`` after the
    sort concatenates the sorted partitions in order into one task.  NULL is
    written as an empty field.
    """
    (df.coalesce(1).write.mode("errorifexists")
     .option("header", "true").option("encoding", "UTF-8").option("nullValue", "")
     .csv(path))


def read_exported(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read an exported CSV back with the given column types."""
    return (spark.read.schema(schema).option("header", "true").option("encoding", "UTF-8")
            .option("enforceSchema", "false").csv(path))
