"""Complete jobs over a folder of port tables.

Every job is a function ``job(spark, tables_dir)`` that reads the tables it
needs from ``<tables_dir>/<name>.parquet`` and returns a DataFrame.  Jobs that
also write (facts, lake datasets, exports) write under the shared folder named
by ``spark.checkpoint.dir`` and return what they wrote, read back.
"""
