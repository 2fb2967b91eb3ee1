"""Property checks: the column rules agree with plain Python definitions on generated text, and
results do not depend on the number of shuffle partitions."""

from __future__ import annotations

import string

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from compare import spark_rows
from civload.functions.text import is_blank, strip_leading_digits
from civload.plans import employees, reports, training

# Characters Python treats as white space, plus ordinary text, digits and near-misses
# (zero-width space and the BOM are not white space).
ALPHABET = st.sampled_from(
    [c for c in map(chr, range(0x3001)) if c.isspace()] + list("aZ09._- ") + ["​", "﻿", "٠"])
TEXT = st.lists(st.text(alphabet=ALPHABET, max_size=6), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(TEXT)
def test_blank_matches_python_isspace(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(is_blank(F.col("v"))).collect()]
    assert got == [v == "" or v.isspace() for v in values]


@settings(max_examples=15, deadline=None)
@given(TEXT)
def test_strip_matches_python_lstrip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(strip_leading_digits(F.col("v"))).collect()]
    assert got == [v.lstrip(string.digits) for v in values]


def test_results_do_not_depend_on_partition_count(spark, sf001):
    plans = [training.training_sessions, reports.course_participation, employees.prepare_employees,
             reports.employee_training_history]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append([spark_rows(p(spark, sf001)) for p in plans])
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def _python_parse(text: str):
    import datetime as dt
    import re
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?", text):
        return None
    fmt = "%Y-%m-%d %H:%M:%S" if " " in text else "%Y-%m-%d"
    try:
        value = dt.datetime.strptime(text, fmt)
    except ValueError:
        return None
    return value if 1678 <= value.year <= 2261 else None


DIGITS = st.text(alphabet="0123456789", min_size=2, max_size=2)
DATE_TEXT = st.builds(
    lambda y, m, d, t: f"{y:04d}-{m}-{d}" + (f" {t[0]}:{t[1]}:{t[2]}" if t else ""),
    st.integers(0, 9999), st.sampled_from(["00", "01", "02", "09", "12", "13"]),
    st.sampled_from(["00", "01", "28", "29", "30", "31", "32"]),
    st.one_of(st.none(), st.tuples(st.sampled_from(["00", "09", "23", "24"]), DIGITS, DIGITS)))


@settings(max_examples=10, deadline=None)
@given(st.lists(DATE_TEXT, min_size=1, max_size=60))
def test_lenient_parse_matches_python(spark, values):
    from civload.functions.dates import parse_timestamp_lenient
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(parse_timestamp_lenient(F.col("v"))).collect()]
    assert got == [_python_parse(v) for v in values]
