"""Web archives and vector search, on rows made up for the tests."""

import io
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from portlake.llm import jobs, neighbours, warc
from portlake.llm.neighbours import nearest_neighbours

LONG = "<p>é</p>" * 30


@pytest.fixture(scope="module")
def pages(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("pages"))
    rows = [(5, "http://a/", LONG), (3, "http://b/\r\nX: y", LONG), (9, None, LONG), (4, "http://c/", "short"),
            (1, "http://d/", "short"), (2, "http://e/", None), (6, "", "WARC/1.1\r\n\r\n" * 20), (7, "u", "x" * 3_000_000)]
    spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3) \
        .write.parquet(f"{folder}/pages.parquet")
    return folder, rows


def test_pages_survive_the_archive(spark, pages):
    import hashlib
    folder, rows = pages
    got = {r.page_id: tuple(r)[1:] for r in jobs.archived_pages(spark, folder).collect()}
    for page_id, _, html in rows:
        data = (html or "").encode()
        again = html == LONG and page_id != 3
        assert got[page_id] == (len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response",
                                3 if again else None)


def test_filters_and_columns_reach_the_reader(spark, pages, tmp_path):
    warc.write_warc(jobs.page_records(jobs.read(spark, pages[0], "pages")), str(tmp_path))
    found = warc.read_warc(spark, str(tmp_path), ["record_id", "record_type"]).where("record_type = 'revisit'")
    assert found.count() == 2
    assert found.where("record_id is null").count() == 0
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Filter (" not in plan.replace("PushedFilters", "")
    assert warc.read_warc(spark, str(tmp_path / "empty")).count() == 0 if (tmp_path / "empty").mkdir() is None else True


def test_rejected_payloads_are_skipped():
    class Counted(io.BytesIO):
        pass
    records = b"".join(warc.format_record({"WARC-Type": k, "WARC-Record-ID": k}, b"", b"x" * n)
                       for k, n in (("request", 10), ("response", 5_000_000), ("response", 3)))
    got = list(warc.read_records(Counted(records), lambda r: r["record_type"] == "request", True))
    assert [r["payload"] for r in got] == [b"x" * 10]
    with pytest.raises(EOFError):
        list(warc.read_records(io.BytesIO(b"WARC/1.1\r\nContent-Length: 50\r\n\r\nabc"), lambda r: True, True))


def nearest_by_hand(ids, data, query, k):
    distance = np.sqrt(((data - data[ids == query][0]) ** 2).sum(axis=1))
    order = [i for i in np.lexsort((ids, distance)) if ids[i] != query][:k]
    return [(int(ids[i]), distance[i]) for i in order]


def test_neighbours_of_few_vectors_are_exact(spark):
    rng = np.random.default_rng(3)
    data = np.concatenate([rng.normal(size=(60, 8)), np.ones((30, 8))])
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)]
    odd = [(200, None), (201, [0.0] * 8), (202, [float("nan")] * 8), (203, [None] * 8), (204, [1.0]), (None, [1.0] * 8),
           (0, rows[0][1])]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<float>")
    got = nearest_neighbours(table, F.col("vec_id") % 10 == 0, leaves=16 * 64).collect()
    ids, data = np.arange(90), data.astype(np.float32).astype(float)
    for query in range(0, 90, 10):
        mine = sorted((r.rank, r.vec_id, r.score) for r in got if r.query_id == query)
        expected = nearest_by_hand(ids, data, query, 10)
        assert [(v, pytest.approx(s)) for _, v, s in mine] == expected, query
        assert [r for r, _, _ in mine] == list(range(1, 11))
    assert {r.query_id for r in got} == set(range(0, 90, 10))
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("leaf_rows", [neighbours.LEAF_ROWS, 8])
def test_recall_against_brute_force(spark, data_root, monkeypatch, leaf_rows):
    # small leaves make the trees as deep as those of a million vectors
    monkeypatch.setattr(neighbours, "LEAF_ROWS", leaf_rows)
    tables = f"{data_root}/sf0.1"
    table = spark.read.parquet(f"{tables}/embeddings.parquet").toPandas()
    ids, data = table["vec_id"].to_numpy(), np.array(table["embedding"].tolist(), float)
    got = jobs.nearest_vectors(spark, tables).toPandas()
    hits = [len({v for v, _ in nearest_by_hand(ids, data, q, 10)} & set(rows["vec_id"])) / 10
            for q, rows in got.groupby("query_id")]
    assert len(hits) == (ids % 100 == 0).sum() and np.mean(hits) >= 0.9


def test_every_cut_of_an_archive_is_an_error():
    headers = {"WARC-Type": "response", "WARC-Record-ID": "<a>", "Content-Type": "text/plain"}
    one = warc.format_record(headers, b"", b"some payload " * 5)
    read = lambda data: list(warc.read_records(io.BytesIO(data), lambda row: True, True))
    assert len(read(one * 3)) == 3
    for cut in range(1, len(one)):
        with pytest.raises((EOFError, zlib.error)):
            read(one * 2 + one[:cut])


def test_an_empty_table_makes_an_empty_archive(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(str(tmp_path / "pages.parquet"))
    assert jobs.archived_pages(spark, str(tmp_path)).count() == 0


def test_vectors_of_each_length_are_searched_apart(spark):
    rows = [(i, [float(i), 1.0] if i % 3 else [float(i), 1.0, 2.0]) for i in range(1, 31)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_neighbours(vectors, F.lit(True), k=1).collect()
    assert {r.query_id for r in got} == set(range(1, 31))
    assert all((r.query_id % 3 == 0) == (r.vec_id % 3 == 0) for r in got)
