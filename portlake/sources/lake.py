"""Reading and writing lake datasets and versioned tables.

A versioned table is a folder of ``version=<n>`` sub-folders.  Each write adds
a new version; readers take the newest version whose write committed (has a
``_SUCCESS`` marker), so a reader sees either the old or the new table, never
a half-written one.  Older versions are left for an operator's retention job.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.getFileStatus(hpath).isDirectory())


def remove_tree(spark: SparkSession, path: str) -> None:
    """Delete a folder this library wrote earlier in the same run."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def committed_folders(spark: SparkSession, root: str, prefix: str) -> list[str]:
    """Sub-folders of ``root`` whose names begin with ``prefix`` and whose write ended."""
    return [f"{root}/{name}" for name in list_dirs(spark, root)
            if name.startswith(prefix) and path_exists(spark, f"{root}/{name}/_SUCCESS")]


def read_lake(spark: SparkSession, path: str) -> DataFrame:
    """Read a lake dataset (Parquet, possibly partitioned)."""
    return spark.read.parquet(path)


def write_lake(df: DataFrame, path: str, mode: str = "overwrite",
               partition_by: tuple[str, ...] = ()) -> None:
    """Write a lake dataset.

    With ``partition_by`` and ``mode="overwrite"`` only the partitions present
    in ``df`` are replaced (dynamic partition overwrite), so re-ingesting one
    year never touches the others.  ``mode="append"`` keeps what is there.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        if mode == "overwrite":
            writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def append_run(df: DataFrame, path: str, run: str) -> None:
    """Append ``df`` to a lake dataset as the rows of ``run``, which stays recorded with them.

    Appending a run again, after a failure or by a retry, replaces its rows and adds none.  The dataset
    is partitioned by ``run``.
    """
    write_lake(df.withColumn("run", F.lit(run)), path, "overwrite", ("run",))


def publish_version(df: DataFrame, root: str, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as a new version of the table at ``root``; return its path."""
    version = f"{int(time.time() * 1000):015d}{uuid.uuid4().hex[:6]}"
    path = f"{root.rstrip('/')}/version={version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def current_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest committed version of the table at ``root``."""
    versions = committed_folders(spark, root.rstrip("/"), "version=")
    return versions[-1] if versions else None


def read_current(spark: SparkSession, root: str) -> DataFrame:
    path = current_version(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed version under {root}")
    return spark.read.parquet(path)


def recreate_catalog_table(spark: SparkSession, name: str, schema, path: str | None = None
                           ) -> DataFrame:
    """Drop a catalog table if present and create it empty with ``schema``.

    Parquet catalog tables accept no key constraints, so keys are checked by
    the fact builders before any write.
    """
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    options = {"path": path} if path else {}
    return spark.catalog.createTable(name, source="parquet", schema=schema, **options)
