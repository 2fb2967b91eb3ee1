"""Properties of the whole loads on the test tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from civload.plans import employees, training


def test_employee_sync_keeps_ids_and_target_rows(spark, sf001):
    stored = employees.read_table(spark, sf001, "employees")
    state = employees.employee_sync(spark, sf001)
    assert state.count() == stored.count() + employees.assign_employee_ids(spark, sf001).count()
    assert state.select("id").distinct().count() == state.count()
    s = state.select(F.col("id").alias("s_id"), F.col("kode").alias("s_kode"))
    cond = (stored["id"] == s["s_id"]) & stored["kode"].eqNullSafe(s["s_kode"])
    assert stored.join(s, cond, "left_anti").count() == 0


def test_rerun_changes_nothing(spark, sf0001):
    assert all(r.n_diff == 0 for r in employees.rerun_employee_sync(spark, sf0001).collect())


def test_rejects_plus_sources_equal_records(spark, sf001):
    accepted, rejected = employees.accepted_and_rejected(spark, sf001)
    total = employees.employee_source(spark, sf001).count()
    assert accepted.count() + rejected.count() == total
    assert employees.employee_rejects(spark, sf001).count() == rejected.count()


def test_assign_ids_continue_after_max(spark, sf001):
    ids = employees.assign_employee_ids(spark, sf001)
    m = employees.read_table(spark, sf001, "employees").agg(F.max("id")).first()[0]
    got = sorted(r.id for r in ids.collect())
    assert got == list(range(m + 1, m + 1 + len(got)))


def test_training_sync_merges_courses_first(spark, sf001):
    sessions = training.training_sync(spark, sf001)
    stored = training.read_table(spark, sf001, "course_sessions")
    assert sessions.select("id").distinct().count() == sessions.count()
    assert stored.join(sessions.select("id"), ["id"], "left_anti").count() == 0
    before = training.upsert_sessions_before_courses(spark, sf001)
    assert sessions.count() > before.count()


def test_course_sync_adds_only_new_names(spark, sf001):
    courses = training.course_sync(spark, sf001)
    stored = training.read_table(spark, sf001, "courses")
    new = training.insert_new_courses(spark, sf001)
    assert courses.count() == stored.count() + new.count()
    assert courses.select("id").distinct().count() == courses.count()
