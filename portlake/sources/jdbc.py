"""Relational database sink for the fact tables, through Spark's JDBC source.

Writes go through ``DataFrameWriter.jdbc`` in batches (``batchsize``), one
connection per partition; ``numPartitions`` caps the connections a load
opens.  Any failure raises: a load is never reported as done when it is not.
Each partition commits on its own, so a failed write can leave some rows
behind.  :func:`load_tables` therefore writes to tables of its own first, and moves their
rows in one transaction: readers see all of a load or nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

URL_SETTING = "spark.portlake.jdbc.url"

# settings whose values are passed to the database as connection properties
PROPERTY_SETTINGS = {"user": "spark.portlake.jdbc.user", "password": "spark.portlake.jdbc.password",
                     "driver": "spark.portlake.jdbc.driver"}


def connection_properties(spark: SparkSession) -> dict[str, str]:
    """User, password and driver class, where the session sets them."""
    found = {k: spark.conf.get(name, None) for k, name in PROPERTY_SETTINGS.items()}
    return {k: v for k, v in found.items() if v}


def database_url(spark: SparkSession, name: str = "portlake") -> str:
    """The JDBC URL of the fact database.

    Taken from the ``spark.portlake.jdbc.url`` setting.  When it is unset and
    Spark runs in local mode, a private in-memory Derby database is created
    for this run; Derby runs inside the JVM and opens no port, so it only
    serves a single-process (local) session.
    """
    configured = spark.conf.get(URL_SETTING, None)
    if configured:
        return configured
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {URL_SETTING} to the fact database's JDBC URL")
    return f"jdbc:derby:memory:{name}_{uuid.uuid4().hex[:12]};create=true"


def write_table(df: DataFrame, url: str, table: str, mode: str = "append",
                batch_size: int = 10_000, max_connections: int | None = None,
                properties: dict | None = None) -> None:
    """Write ``df`` to ``table``; ``mode`` as in ``DataFrameWriter.jdbc``."""
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)).mode(mode))
    if max_connections:
        writer = writer.option("numPartitions", str(max_connections))
    for k, v in (connection_properties(df.sparkSession) | (properties or {})).items():
        writer = writer.option(k, v)
    writer.save()


def load_tables(tables: dict[str, DataFrame], url: str, replace: bool = False, batch_size: int = 10_000) -> None:
    """Add rows to database tables, all of them or none.

    Every DataFrame is first written to a staging table, over many connections.  When all have arrived, one
    transaction moves the rows on: with ``replace`` after emptying the tables, last table first, so that a table
    may refer to those named before it.  If anything fails, the tables are as they were.  Tables that
    don't exist are created.
    """
    spark = next(iter(tables.values())).sparkSession
    quote = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier
    run = uuid.uuid4().hex[:12]
    staged = {table: f"{table}_load_{run}" for table in tables}
    try:
        for table, df in tables.items():
            write_table(df, url, staged[table], "errorifexists", batch_size)
            write_table(spark.createDataFrame([], df.schema), url, table)
        moves = [f"DELETE FROM {table}" for table in reversed(tables)] if replace else []
        for table, df in tables.items():
            columns = ", ".join(quote(c) for c in df.columns)
            moves.append(f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {staged[table]}")
        _execute(spark, url, moves)
    finally:
        for name in staged.values():
            if _has_table(spark, url, name):
                _execute(spark, url, [f"DROP TABLE {name}"])


def _connect(spark: SparkSession, url: str):
    jvm, known = spark._jvm, connection_properties(spark)
    if "driver" in known:
        jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(known["driver"])
    properties = jvm.java.util.Properties()
    for name, value in known.items():
        properties.setProperty(name, value)
    return jvm.java.sql.DriverManager.getConnection(url, properties)


def _execute(spark: SparkSession, url: str, statements: list[str]) -> None:
    """Run statements in one transaction."""
    connection = _connect(spark, url)
    try:
        connection.setAutoCommit(False)
        for statement in statements:
            connection.createStatement().execute(statement)
        connection.commit()
    except Exception:
        connection.rollback()
        raise
    finally:
        connection.close()


def _has_table(spark: SparkSession, url: str, table: str) -> bool:
    connection = _connect(spark, url)
    try:
        found = connection.getMetaData().getTables(None, None, None, None)
        while found.next():
            if found.getString("TABLE_NAME").lower() == table.lower():
                return True
        return False
    finally:
        connection.close()


def recreate_table(spark: SparkSession, url: str, table: str, schema: StructType) -> None:
    """Drop ``table`` if present and create it empty with ``schema``'s types."""
    empty = spark.createDataFrame([], schema)
    write_table(empty, url, table, mode="overwrite")


def read_table(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
               lower: int = 0, upper: int = 0, partitions: int = 1) -> DataFrame:
    """Read a table back, optionally split into ``partitions`` key ranges."""
    reader = spark.read.format("jdbc").options(**connection_properties(spark)) \
        .option("url", url).option("dbtable", table)
    if partition_column and partitions > 1:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(partitions)))
    return reader.load()


def read_parts(spark: SparkSession, url: str, table: str, digits_column: str) -> DataFrame:
    """Read a table over one connection per core, each for some last digits of a text column."""
    quote = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier
    parts = min(10, max(2, spark.sparkContext.defaultParallelism))
    column = quote(digits_column)
    ends = [[str(d) for d in range(10) if d % parts == part] for part in range(parts)]
    predicates = [" OR ".join(f"{column} LIKE '%{d}'" for d in part) for part in ends]
    predicates.append(f"{column} IS NULL OR NOT ({' OR '.join(predicates)})")
    return spark.read.jdbc(url, table, predicates=predicates, properties=connection_properties(spark))
