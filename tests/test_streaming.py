import datetime as dt

import pytest
from pyspark.sql import functions as F
from portlake.streaming import archives, berthings, cargo
from portlake.streaming.streams import overwrite_each_batch, run_available
from tests.helpers import assert_matches_sql, assert_same_rows, rows_of_spark

TABLES = ["atracacao", "carga", "atracacao_fato"]

CASES = [
    (berthings.streaming_berthing_dedup, berthings.STREAMING_BERTHING_DEDUP_SQL),
    (cargo.streaming_cargo_tonnage, cargo.STREAMING_CARGO_TONNAGE_SQL),
    (berthings.streaming_late_berthings, berthings.STREAMING_LATE_BERTHINGS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_stream_final_result_matches_sql(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    assert_matches_sql(job(spark, tables), tables, TABLES, sql)
    # a restart finds nothing new and keeps the same totals
    assert_matches_sql(job(spark, tables), tables, TABLES, sql)


def test_counts_over_several_batches_and_a_restart(spark, small_dir, tmp_path):
    raw = spark.read.parquet(f"{small_dir}/atracacao.parquet")
    src = tmp_path / "src"
    parts = raw.randomSplit([1.0, 1.0, 1.0], seed=7)
    for i, part in enumerate(parts[:2]):
        part.write.parquet(str(src / f"p{i}"))
    home = str(tmp_path / "home")

    def run():
        stream = (spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", "1")
                  .option("recursiveFileLookup", "true").parquet(str(src)))
        writer = berthings.monthly_counts(stream).writeStream.outputMode("complete") \
            .foreachBatch(overwrite_each_batch(f"{home}/result"))
        run_available(writer, f"{home}/checkpoint")
        return rows_of_spark(spark.read.parquet(f"{home}/result"))

    run()
    parts[2].write.parquet(str(src / "p2"))
    after_restart = run()
    expected = rows_of_spark(berthings.monthly_counts(raw))
    assert_same_rows(after_restart, expected)


def test_late_rows_are_quarantined_and_counted(spark, tmp_path, monkeypatch):
    # made-up berthings: month, year of unberthing; the marks after each year are 20 May 2022 and 10 July 2022
    row = lambda i, berthed, left: (str(i), berthed and f"{berthed} 08:00:00", left and f"{left} 09:00:00")
    rows = [row(1, "10/05/2022", "11/05/2022"), row(2, "20/05/2022", "21/05/2022"), row(3, None, "21/05/2022"),
            row(4, "19/04/2022", "01/01/2023"), row(5, "15/03/2022", "01/01/2023"), row(6, "10/07/2022", "01/02/2023"),
            row(7, "31/05/2022", None), row(7, "31/05/2022", None), row(8, "01/06/2022", None), row(9, "soon", None)]
    raw = spark.createDataFrame(rows, "IDAtracacao string, DataAtracacao string, DataDesatracacao string")
    raw.write.parquet(str(tmp_path / "atracacao.parquet"))
    expected = {(2022, 5): (2, 2), (2022, 4): (1, 0), (2022, 3): (0, 1), (2022, 7): (1, 0), (2022, 6): (1, 0), (None, None): (0, 2)}

    # the run stops after the first arrival, then in the middle of the second
    work, calls = berthings.late_berthings_batch, []

    def stop(batch, batch_id, home, days):
        calls.append(batch_id)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        work(batch, batch_id, home, days)

    monkeypatch.setattr(berthings, "late_berthings_batch", stop)
    with pytest.raises(Exception, match="stopped"):
        berthings.streaming_late_berthings(spark, str(tmp_path))
    for _ in range(2):
        got = berthings.streaming_late_berthings(spark, str(tmp_path)).collect()
        assert {(r.year, r.month): (r.counted, r.too_late) for r in got} == expected
    assert calls == [0, 1, 1, 2]
    home = berthings.stream_home(spark, "late_berthings", str(tmp_path))
    kept = spark.read.parquet(f"{home}/quarantine").select(*raw.columns)
    assert sorted(r.IDAtracacao for r in kept.collect()) == ["3", "5", "7", "7", "9"]


STREAMS = [berthings.streaming_monthly_berthing_counts, berthings.streaming_berthing_dedup,
           berthings.streaming_late_berthings, cargo.streaming_cargo_tonnage, archives.incremental_archive_ingest]


@pytest.mark.parametrize("job", STREAMS, ids=[j.__name__ for j in STREAMS])
def test_a_table_of_part_files_streams_like_one_file(spark, small_dir, tmp_path, job):
    for name in [*TABLES, "landing_files"]:
        spark.read.parquet(f"{small_dir}/{name}.parquet").coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    expected = rows_of_spark(job(spark, small_dir))
    assert expected
    assert_same_rows(rows_of_spark(job(spark, str(tmp_path))), expected)
    # a restart finds nothing new
    assert_same_rows(rows_of_spark(job(spark, str(tmp_path))), expected)


def test_cargo_tonnage_over_several_arrivals_with_a_hot_call(spark, tmp_path):
    # made-up rows: one call has nearly all the cargo, and one call is unknown
    spark.createDataFrame([(1, "CE", 2023, 5), (1, "CE", 2023, 5), (2, "BA", 2023, 6)],
                          "IDAtracacao long, SGUF string, Ano int, Mes int").write.parquet(f"{tmp_path}/atracacao_fato.parquet")
    for arrivals in (1, 2):
        spark.createDataFrame([("1", "0,5", "1")] * 400 + [("2", "3", None), ("9", "7", None), (None, "7", None)],
                              "IDAtracacao string, VLPesoCargaBruta string, TEU string") \
            .write.mode("append").parquet(f"{tmp_path}/carga.parquet")
        got = {tuple(r) for r in cargo.streaming_cargo_tonnage(spark, str(tmp_path)).collect()}
        assert got == {("CE", 2023, 5, 400 * arrivals, 200.0 * arrivals), ("BA", 2023, 6, arrivals, 3.0 * arrivals)}
