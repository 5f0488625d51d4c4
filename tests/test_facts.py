import re

import pytest

from portlake.operators import facts as ops

RAW = ["atracacao", "carga", "atracacao_fato"]


def test_versions_of_a_key_are_counted_without_sorting_rows(spark):
    raw = spark.createDataFrame(
        [("1", "a"), ("1", "a"), ("2", "b"), ("2", None), ("3", None), ("3", None), ("x", "c"), (None, "d")] + [("7", "hot")] * 500,
        "IDAtracacao string, Berco string")
    versions = ops.berthing_versions(raw)
    assert {tuple(r) for r in ops.key_counts(versions).collect()} == \
        {(1, 2, False), (2, 2, True), (3, 2, False), (7, 500, False)}
    assert {tuple(r) for r in ops.conflicting_keys(versions).collect()} == {(2, 2)}
    kept = ops.consistent_rows(versions)
    assert sorted(map(tuple, kept.collect())) == [("1", "a"), ("3", None), ("7", "hot")]
    assert "SortAggregate" not in kept._jdf.queryExecution().toString()
