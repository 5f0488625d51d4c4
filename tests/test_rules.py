"""Golden cases for the value-reading rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from portlake.functions import (
    decimal_comma, digits_int, hours_between, month_number, null_tokens, parse_milestone,
    standardize_name,
)


@pytest.mark.parametrize("raw, clean", [
    ("Porto Atracação", "porto_atracacao"),
    ("Data Término Operação", "data_termino_operacao"),
    ("BERÇO", "berco"),
    ("Complexo Portuário", "complexo_portuário"),
    ("Município", "município"),
])
def test_standardize_name(raw, clean):
    assert standardize_name(raw) == clean


CASES = [
    (decimal_comma, "2,25", 2.25), (decimal_comma, "2.5 TEU", 2.5), (decimal_comma, "-3,5", 3.5),
    (decimal_comma, "1.234", 1.234), (decimal_comma, "1.234,5", None), (decimal_comma, "NaN", None),
    (digits_int, "1.234", 1234), (digits_int, "12,5", 125), (digits_int, "-7 un", 7),
    (digits_int, "2147483648", None), (digits_int, "abc", None),
    (month_number, "fev", 2), (month_number, "dez", 12), (month_number, "07", 7),
    (month_number, "13", 13), (month_number, "Jan", None), (month_number, "feb", None),
    (null_tokens, "NaN", None), (null_tokens, "NULL", None), (null_tokens, "None", None),
    (null_tokens, "null", "null"), (null_tokens, "None yet", "None yet"),
]


def test_reading_rules(spark):
    df = spark.createDataFrame([(v,) for _, v, _ in CASES], "v string")
    exprs = [rule(F.col("v")) for rule, _, _ in CASES]
    values = df.collect()
    got = [spark.createDataFrame([values[i]], "v string").select(expr).first()[0]
           for i, expr in enumerate(exprs)]
    assert got == [expected for _, _, expected in CASES]


def test_durations_and_period(spark):
    milestones = {"arrived": "31/12/2021 20:00:00", "berthed": "31/12/2021 23:30:00",
                  "started": "01/01/2022 00:30:00", "ended": "01/01/2022 10:30:00",
                  "unberthed": "01/01/2022 12:00:00"}
    df = spark.createDataFrame([tuple(milestones.values())], ", ".join(f"{k} string" for k in milestones))
    t = {k: parse_milestone(F.col(k)) for k in milestones}
    row = df.select(
        hours_between(t["arrived"], t["berthed"]), hours_between(t["berthed"], t["started"]),
        hours_between(t["started"], t["ended"]), hours_between(t["ended"], t["unberthed"]),
        hours_between(t["berthed"], t["unberthed"]), hours_between(t["arrived"], t["unberthed"]),
        F.year(t["started"]), F.month(t["started"])).first()
    assert tuple(row) == (3.5, 1.0, 10.0, 1.5, 12.5, 16.0, 2022, 1)


@pytest.mark.parametrize("text, expected", [
    ("05/01/2022 10:00:00", dt.datetime(2022, 1, 5, 10, 0)),
    ("31/02/2022 10:00:00", None), ("05/01/2022", None), ("2022-01-05T10:00:00", None),
    ("5/1/2022 10:00:00", None), ("05/01/2022 10:00:60", None), (" 05/01/2022 10:00:00", None),
])
def test_milestone_forms(spark, text, expected):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(parse_milestone(F.col("v"))).first()[0] == expected


def test_a_line_break_after_a_time_or_number_is_another_form(spark):
    from portlake.functions.timecols import parse_milestone
    from portlake.operators.quality import cargo_number_parse_failures
    row = spark.createDataFrame([("01/02/2022 10:00:00\n",)], "t string")
    assert row.select(parse_milestone(row.t)).first()[0] is None
    cargo = spark.createDataFrame([("1", "12\n", None, None)],
                                  "IDCarga string, QTCarga string, TEU string, VLPesoCargaBruta string")
    assert [r.reason for r in cargo_number_parse_failures(cargo).collect()] == ["altered"]
