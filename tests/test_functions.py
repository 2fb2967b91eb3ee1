"""Column rules on small rows built here, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from civload.functions.dates import (
    as_of_literal, duration_days, parse_timestamp_lenient, parse_timestamp_strict, tenure_years,
)
from civload.functions.text import (
    blank_to_null, blank_to_null_columns, cast_integer, normalize_id, request_url, strip_leading_digits,
)


def _one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_blank_to_null_unicode_white_space(spark):
    values = ["", " ", "\t\n", " ", " ", "\u001c", " a ", "x", None]
    got = [r[0] for r in _one_col(spark, values).select(blank_to_null(F.col("v"))).collect()]
    assert got == [None, None, None, None, None, None, " a ", "x", None]


def test_blank_to_null_is_idempotent(spark):
    df = _one_col(spark, ["", " b", "　", None])
    once = blank_to_null_columns(df)
    assert once.collect() == blank_to_null_columns(once).collect()


def test_strip_leading_digits(spark):
    values = ["01Safety", "2. Audit", "123", "ISO 9001", " 7A", "١٢X", None]
    got = [r[0] for r in _one_col(spark, values).select(strip_leading_digits(F.col("v"))).collect()]
    assert got == ["Safety", ". Audit", "", "ISO 9001", " 7A", "١٢X", None]


def test_lenient_dates(spark):
    values = ["junk", "", "0000-00-00", "2020-02-30", "0001-01-01", "12/11/2015", "2020-1-1",
              " 2020-01-01", "2020-01-01\n", "2020-01-01T10:00:00", "2020-03-01", "2020-03-01 10:11:12"]
    got = [r[0] for r in _one_col(spark, values).select(parse_timestamp_lenient(F.col("v"))).collect()]
    assert got[:10] == [None] * 10
    assert got[10:] == [dt.datetime(2020, 3, 1), dt.datetime(2020, 3, 1, 10, 11, 12)]


def test_strict_dates_fail_on_bad_text(spark):
    ok = _one_col(spark, ["", None, "2020-01-01"]).select(parse_timestamp_strict(F.col("v"))).collect()
    assert [r[0] for r in ok] == [None, None, dt.datetime(2020, 1, 1)]
    with pytest.raises(Exception):
        _one_col(spark, ["junk"]).select(parse_timestamp_strict(F.col("v"))).collect()


def test_tenure_years_mean_year_truncated(spark):
    values = ["2000-01-01", "2010-06-15", "2023-01-01", "2024-07-01", "2025-07-01", None]
    df = _one_col(spark, values).select(
        tenure_years(parse_timestamp_lenient(F.col("v")), as_of_literal("2024-01-01 00:00:00")))
    assert [r[0] for r in df.collect()] == [24, 13, 0, 0, -1, 0]


def test_duration_days_floored(spark):
    df = spark.createDataFrame([("2020-01-01 23:00:00", "2020-01-02 01:00:00"),
                                ("2020-01-02 01:00:00", "2020-01-01 23:00:00"),
                                ("2020-01-05", "2020-01-05"), (None, "2020-01-05")], "s string, e string")
    got = df.select(duration_days(parse_timestamp_lenient(F.col("s")), parse_timestamp_lenient(F.col("e"))))
    assert [r[0] for r in got.collect()] == [0, -1, 0, None]


def test_request_url_form_encoding(spark):
    df = spark.createDataFrame([("00 1", "a/b&cé*._-")], "k string, n string")
    url = df.select(request_url("https://x.invalid/q?k=", F.col("k"), ("nip", F.col("n")))).first()[0]
    assert url == "https://x.invalid/q?k=00+1&nip=a%2Fb%26c%C3%A9*._-"


def test_normalize_id_removes_only_a_decimal_suffix(spark):
    got = _one_col(spark, ["10.0", "100", "7.0", "7.5", "abc", None]).select(normalize_id(F.col("v"))).collect()
    assert [r[0] for r in got] == [10, 100, 7, None, None, None]


def test_cast_integer_truncates_and_keeps_null(spark):
    df = spark.createDataFrame([(2.7,), (-2.7,), (float("nan"),), (None,)], "v double")
    assert [r[0] for r in df.select(cast_integer(F.col("v"))).collect()] == [2, -2, None, None]


def test_extra_date_formats_are_explicit(spark):
    df = _one_col(spark, ["12/11/2015", "2015-11-12", "31/02/2015"])
    plain = [r[0] for r in df.select(parse_timestamp_lenient(F.col("v"))).collect()]
    extra = [r[0] for r in df.select(parse_timestamp_lenient(F.col("v"), ("dd/MM/yyyy",))).collect()]
    assert plain == [None, dt.datetime(2015, 11, 12), None]
    assert extra == [dt.datetime(2015, 11, 12), dt.datetime(2015, 11, 12), None]
