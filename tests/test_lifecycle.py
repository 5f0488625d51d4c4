import pytest
from tests.helpers import rows_of_spark

TABLES = ["atracacao", "carga", "atracacao_fato"]


def test_upsert_is_idempotent(spark, small_dir):
    from portlake.operators import facts as ops
    built, _ = ops.build_berthing_facts(spark.read.parquet(f"{small_dir}/atracacao.parquet"))
    stored = spark.read.parquet(f"{small_dir}/atracacao_fato.parquet")
    once = ops.upsert(stored, built)
    twice = ops.upsert(once, built)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_calls_are_classified_by_all_their_columns(spark):
    from pyspark.sql import functions as F
    from portlake.operators import facts as ops
    # made-up calls: most berth three hours after they arrive
    call = lambda i, berth="A", port=None, berthed="01/02/2021 06:10:00": (str(i), berth, port, "01/02/2021 03:10:00", berthed)
    table = lambda *rows: spark.createDataFrame(
        rows, "IDAtracacao string, Berco string, PortoAtracacao string, DataChegada string, DataAtracacao string")
    stored = ops.type_berthings(table(
        call(1), call(2), call(3, None, "A"), call(4, ""), call(5), call(6, berthed=None), call(7), call(7), call(8), call(8, "B"),
        call(9), call(10), call(11)))
    nearly = F.when(F.col("IDAtracacao") == 5, F.col("TEsperaAtracacao") * (1 + 1e-12)).otherwise(F.col("TEsperaAtracacao"))
    raw = table(
        call(1), call(1), call(2, "B"), call(3), call(4, None), call(5), call(6), call(7), call(8), call(9), call(9, "B"),
        call(10, berthed="01/02/2021 06:10:01"), call(12), call(13), call(13, "B"), call("x"), call("y"))
    built, conflicting = ops.build_berthing_facts(raw, *ops.compared_columns())
    changes = ops.change_set(stored.withColumn("TEsperaAtracacao", nearly), built, conflicting)
    assert dict(changes.collect()) == {
        **dict.fromkeys([2, 3, 4, 6, 8, 9, 10], "changed"), 11: "withdrawn", 12: "new", 13: "new"}
    assert changes.count() == 10


def test_key_cases(spark):
    # made-up keys: berthings 1 and 2; cargo with a repeated id, an orphan and NULLs
    from pyspark.sql import functions as F
    from portlake.operators import quality
    cargo = spark.createDataFrame([(10, 1), (11, 1), (11, 2), (12, 9), (13, None), (None, 2)],
                                  "IDCarga bigint, IDAtracacao bigint")
    parents = spark.createDataFrame([(1,), (2,)], "IDAtracacao bigint")
    violations = sorted(rows_of_spark(quality.key_violations(cargo, "IDCarga")),
                        key=lambda r: (r[0] is not None, r[0]))
    assert violations == [(None, 1), (11, 2)]
    assert rows_of_spark(quality.orphans(cargo, parents, "IDAtracacao").select("IDCarga", "IDAtracacao")) == [(12, 9)]
    facts_ = spark.createDataFrame([(1, 2020), (2, 2021)], "IDAtracacao bigint, Ano int")
    raw = cargo.select(F.col("IDCarga").cast("string"), F.col("IDAtracacao").cast("string"))
    _, left = ops_cascade(facts_, raw)
    assert sorted(rows_of_spark(left), key=str) == sorted(
        [("11", "2"), ("12", "9"), ("13", None), (None, "2")], key=str)


def ops_cascade(facts_, raw):
    from pyspark.sql import functions as F
    from portlake.operators import facts as ops
    return ops.cascade_delete(facts_, raw, F.col("Ano") == 2020)


def test_versioned_table_reads_newest(spark, small_dir, tmp_path):
    from portlake.sources.lake import publish_version, read_current
    root = str(tmp_path / "facts")
    raw = spark.read.parquet(f"{small_dir}/atracacao_fato.parquet")
    publish_version(raw.limit(3), root)
    publish_version(raw.limit(7), root)
    assert read_current(spark, root).count() == 7


def test_a_load_that_fails_leaves_the_tables_as_they_were(spark):
    from pyspark.sql import functions as F
    from portlake.sources import jdbc
    url = jdbc.database_url(spark)
    calls, cargo = spark.range(5).toDF("call"), spark.range(7).toDF("cargo")
    jdbc.load_tables({"calls": calls, "cargo": cargo}, url)
    jdbc.load_tables({"calls": calls}, url)
    # one partition of the second table can't be computed, after others have been written
    broken = spark.range(0, 100, 1, 4).select(F.when(F.col("id") < 99, F.col("id")).otherwise(F.raise_error(F.lit("x"))).alias("cargo"))
    with pytest.raises(Exception, match="x"):
        jdbc.load_tables({"calls": calls.limit(1), "cargo": broken.select(F.col("cargo").cast("long"))}, url, replace=True)
    assert jdbc.read_table(spark, url, "calls").count() == 10 and jdbc.read_table(spark, url, "cargo").count() == 7
    jdbc.load_tables({"calls": calls.limit(1), "cargo": cargo.limit(2)}, url, replace=True)
    assert jdbc.read_table(spark, url, "calls").count() == 1 and jdbc.read_table(spark, url, "cargo").count() == 2


def test_a_run_appended_twice_is_there_once(spark, tmp_path):
    from portlake.sources.lake import append_run, read_lake
    for run, n in (("monday", 3), ("tuesday", 4), ("tuesday", 4)):
        append_run(spark.range(n), str(tmp_path / "lake"), run)
    assert read_lake(spark, str(tmp_path / "lake")).groupBy("run").count().orderBy("run").collect() == [("monday", 3), ("tuesday", 4)]
