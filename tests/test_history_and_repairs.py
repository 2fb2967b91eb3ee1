"""Laws of the loads that keep history, repair courses and run day by day. All rows are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from civload.operators.merge import merge_versions
from civload.plans import daily, history, training
from civload.sources.tables import read_table

OLD, NOW = dt.date(2020, 1, 1), dt.date(2027, 1, 1)


def test_versions(spark):
    ddl = "kode string, nama string, unit string, valid_from date, valid_to date"
    before = spark.createDataFrame([
        ("1", "A", None, OLD, None), ("2", "B", "x", OLD, None), ("2", "b", "x", OLD, OLD), ("3", "C", "x", OLD, None),
        ("4", "D", "x", OLD, None), ("4", "d", "x", OLD, None), (None, "E", "x", None, None)], ddl)
    source = spark.createDataFrame([("1", "A", None), ("2", "b", "x"), ("4", "d", "x"), ("5", None, "x")], "kode string, nama string, unit string")
    after = merge_versions(source, before, "kode", "2027-01-01")
    rows = {tuple(r) for r in after.collect()}
    assert rows == {
        ("1", "A", None, OLD, None), ("2", "B", "x", OLD, NOW), ("2", "b", "x", OLD, OLD), ("2", "b", "x", NOW, None),
        ("3", "C", "x", OLD, None), ("4", "D", "x", OLD, NOW), ("4", "d", "x", OLD, None), (None, "E", "x", None, None),
        ("5", None, "x", NOW, None)} and after.count() == len(rows)
    again = merge_versions(source, after, "kode", "2027-02-01")
    assert {tuple(r) for r in again.collect()} == rows


def test_second_history_load_changes_nothing(spark, sf0001):
    first = history.employee_history_load(spark, sf0001)
    again = history.employee_history_load(spark, sf0001, load_date="2027-02-01", history=first)
    assert first.exceptAll(again).count() == 0 and again.count() == first.count()


def test_days(spark, sf0001, tmp_path):
    rows = daily.daily_training_loads(spark, sf0001, out_dir=f"{tmp_path}/a").orderBy("load_date").collect()
    total = read_table(spark, sf0001, "course_sessions").count()
    for r in rows:
        total += r["sessions_added"]
        assert r["sessions_total"] == total
    assert sum(r["records"] for r in rows) > 0
    last = f"{tmp_path}/a/{rows[-1]['load_date']}"
    courses, sessions = spark.read.parquet(f"{last}/courses"), spark.read.parquet(f"{last}/course_sessions")
    names = courses.groupBy("kursus").agg(F.count(F.lit(1)).alias("n"))
    stored = read_table(spark, sf0001, "courses").groupBy("kursus").agg(F.count(F.lit(1)).alias("n"))
    assert names.where("n > 1").exceptAll(stored).count() == 0
    # The last day once more, on its own tables.
    landing = read_table(spark, sf0001, "training_responses").where(F.to_date("fetched_at") == F.lit(rows[-1]["load_date"]))
    landing.write.parquet(f"{tmp_path}/b/training_responses.parquet")
    again = daily.daily_training_loads(spark, f"{tmp_path}/b", courses=courses, sessions=sessions).collect()
    assert [(r["courses_added"], r["sessions_added"], r["sessions_total"]) for r in again] == [(0, 0, total)]
    assert again[0]["sessions_matched"] >= rows[-1]["sessions_added"]
