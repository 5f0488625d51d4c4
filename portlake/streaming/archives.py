"""Incremental ingest of landing archives as a stream of landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portlake.plans.ingest import ingest
from portlake.sources import landing
from portlake.sources.lake import path_exists
from portlake.streaming.streams import partition_per_batch, read_output, run_available, stream_home, table_stream

PROCESSED_SCHEMA = "path string, batch_id bigint"


def ingest_batch(files: DataFrame, batch_id: int, home: str) -> None:
    """Ingest one micro-batch of landed files.

    Files are taken once by path: paths already recorded by earlier batches
    are skipped.  The batch is ingested like a full run (lake by dataset and
    source year, under the batch id so a replay replaces it; reports of
    rejected files for the batch), and finally its paths are recorded as
    processed.  Only paths are compared and stored; the archives' contents are read where
    they are unpacked.
    """
    spark = files.sparkSession
    processed_path, work = f"{home}/processed", f"{home}/work/batch_id={batch_id}"
    fresh = files.select("path").distinct()
    if path_exists(spark, processed_path):
        done = spark.read.schema(PROCESSED_SCHEMA).parquet(processed_path).filter(F.col("batch_id") < batch_id)
        fresh = fresh.join(done, "path", "left_anti")
    fresh.write.mode("overwrite").parquet(f"{work}/paths")
    paths = spark.read.parquet(f"{work}/paths")
    ingest(spark, files.join(paths, "path", "left_semi"), f"{home}/lake", work, batch_id=batch_id, staging=f"{home}/unpacked")
    partition_per_batch(processed_path)(paths, batch_id)


LANDING_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def landing_folder_stream(spark: SparkSession, folder: str,
                          max_files_per_batch: int | None = None) -> DataFrame:
    """New ``.zip`` files of a landing folder as a stream of binary-file rows."""
    reader = (spark.readStream.format("binaryFile").schema(LANDING_SCHEMA)
              .option("pathGlobFilter", "*.zip"))
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
    return reader.load(folder)


def run_archive_stream(spark: SparkSession, files: DataFrame, home: str) -> DataFrame:
    """Ingest a stream of landed files into ``home`` and return all lines so far.

    Progress lives in ``<home>/checkpoint``: a stopped run restarts with the
    first file it had not finished, and :func:`ingest_batch` skips any path
    an earlier batch already took.
    """
    run_available(files.writeStream.foreachBatch(lambda batch, batch_id: ingest_batch(batch, batch_id, home)),
                  f"{home}/checkpoint")
    members = read_output(spark, f"{home}/work", f"{landing.MEMBER_COLUMNS}, run string", "batch_id=*/members")
    return landing.long_rows(landing.data_lines(f"{home}/unpacked", members))


def incremental_archive_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest landed archives as they arrive, restartable, into the text lake.

    The landing listing table is read as a stream; each micro-batch is
    ingested by :func:`ingest_batch`.  The result is every ingested line and
    field so far, read from the unpacked archives.  A landing folder is streamed the same way with
    :func:`landing_folder_stream`.
    """
    home = stream_home(spark, "archive_ingest", tables_dir)
    return run_archive_stream(spark, table_stream(spark, tables_dir, "landing_files"), home)
