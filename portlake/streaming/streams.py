"""Stream sources, sinks and runners shared by the streaming jobs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from portlake.session import shared_dir
from portlake.sources.lake import is_folder


def table_stream(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_batch: int | None = None) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet`` as a stream of new files.

    The table is a folder of part files, or one file, which is streamed
    through the folder that holds it.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def stream_home(spark: SparkSession, job: str, source: str) -> str:
    """Stable folder for one job's checkpoint and sink, per source.

    The package version is part of the path: a new release starts its
    streams afresh instead of resuming state written in another layout.
    """
    from portlake import __version__
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/portlake/streams/v{__version__}/{job}/{tag}"


def run_available(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> None:
    """Process everything available now, then stop; progress is checkpointed."""
    query = (writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True))
    if name:
        query = query.queryName(name)
    query.start().awaitTermination()


def overwrite_each_batch(path: str):
    """A ``foreachBatch`` sink that replaces ``path`` with each batch's rows.

    Meant for complete-mode aggregates: every batch carries the whole,
    small, up-to-date result, so replaying a batch rewrites the same rows.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return sink


def partition_per_batch(path: str, partition_by: tuple[str, ...] = ()):
    """A ``foreachBatch`` sink writing each batch under ``batch_id=<id>``.

    With dynamic partition overwrite a replayed batch replaces exactly its
    own partitions, so the sink never holds a batch twice.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        from pyspark.sql import functions as F
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id", *partition_by).parquet(path))
    return sink


def read_output(spark: SparkSession, path: str, schema, tables: str = "") -> DataFrame:
    """Read a stream's output table; empty (with ``schema``) before any batch.

    ``tables`` is a pattern for tables below ``path``, if it is not one itself.
    """
    from portlake.sources.lake import path_exists
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/{tables}" if tables else path)
