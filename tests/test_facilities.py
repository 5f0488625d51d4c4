import math

import pytest
from pyspark.sql import functions as F

from portlake.operators import seasons


def test_adjusted_months_of_a_purely_seasonal_series_are_level(spark):
    # made-up counts: 24 calls a month on average, every March three times as many as every April, no trend
    season = [24, 24, 36, 12, 24, 30, 18, 24, 24, 24, 20, 28]
    months = spark.createDataFrame([(year, month + 1, n) for year in (2021, 2022, 2023) for month, n in enumerate(season)],
                                   "Ano int, Mes int, n int")
    calls = months.select("Ano", "Mes", F.explode(F.sequence(F.lit(1), "n")).alias("i"), F.lit("SP").alias("UF")) \
        .select("*", F.concat_ws("-", "Ano", "Mes", "i").alias("IDAtracacao"))
    got = seasons.seasonally_adjusted(calls).collect()
    assert len(got) == 36 and {row.Localidade for row in got} == {"Brasil"}
    assert all(row.adjusted == pytest.approx(24) and row.factor == pytest.approx(row.calls / 24) for row in got)
    assert sum(row.trend is None for row in got) == 12
    assert all(row.factor is None for row in seasons.seasonally_adjusted(calls.where("Ano = 2021 OR Mes < 3")).collect()
               if row.Ano == 2021 and row.calls == 0)
