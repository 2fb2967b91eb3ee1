"""Merge, lookup and id operators on small tables built here."""

from __future__ import annotations

from pyspark.sql import functions as F
from civload.operators.ids import assign_ids
from civload.operators.lookups import match_sessions, resolve_employee
from civload.operators.merge import CHANGE, classify_changes, insert_if_absent, last_per_key, upsert
from civload.plans.training import SESSION_COLUMNS, merge_sessions

TARGET_DDL = "id bigint, kode string, nama string, extra string"


def test_upsert_sets_supplied_values_including_null(spark):
    target = spark.createDataFrame([(1, "a", "old", "keep"), (2, "b", "old", "keep"), (7, None, "orphan", "x")],
                                   TARGET_DDL)
    source = spark.createDataFrame([("a", None), ("c", "new")], "kode string, nama string")
    state, parts = upsert(source, target, ["kode"])
    rows = {(r.id, r.kode, r.nama, r.extra) for r in state.collect()}
    assert rows == {(1, "a", None, "keep"), (2, "b", "old", "keep"), (7, None, "orphan", "x"), (8, "c", "new", None)}
    assert parts["inserted"].count() == 1


def test_upsert_is_idempotent(spark):
    target = spark.createDataFrame([(1, "a", "old", "k")], TARGET_DDL)
    source = spark.createDataFrame([("a", "v"), ("b", "w")], "kode string, nama string")
    first, _ = upsert(source, target, ["kode"])
    first = spark.createDataFrame(first.drop(CHANGE).collect(), TARGET_DDL)
    second, parts = upsert(source, first, ["kode"])
    assert sorted(first.collect()) == sorted(second.drop(CHANGE).collect())
    assert parts["inserted"].count() == 0


def test_last_per_key_takes_highest_order(spark):
    df = spark.createDataFrame([("k", 1, 0, "first"), ("k", 2, 0, "second"), ("k", 2, 1, "third"), ("j", 1, 0, "x")],
                               "k string, seq int, pos int, v string")
    got = {r.k: r.v for r in last_per_key(df, ["k"], ["seq", "pos"]).collect()}
    assert got == {"k": "third", "j": "x"}


def test_assign_ids_contiguous_and_deterministic(spark):
    df = spark.range(0, 500).select(F.format_string("n%04d", "id").alias("nip")).repartition(7)
    ids = assign_ids(df, ["nip"], 41)
    got = sorted((r.nip, r.id) for r in ids.collect())
    assert [i for _, i in got] == list(range(42, 542))
    again = sorted((r.nip, r.id) for r in assign_ids(df.repartition(3), ["nip"], 41).collect())
    assert got == again


def test_classify_changes_does_not_multiply(spark):
    src = spark.createDataFrame([("a",), ("b",)], "k string")
    tgt = spark.createDataFrame([("a",), ("a",)], "k string")
    got = {r.k: r.action for r in classify_changes(src, tgt, ["k"]).collect()}
    assert got == {"a": "update", "b": "insert"}


def test_insert_if_absent_keeps_stored_rows(spark):
    tgt = spark.createDataFrame([(3, "Safety", None), (9, "Safety", "seed")], "id bigint, kursus string, sumber_data string")
    src = spark.createDataFrame([("Safety", "L"), ("Audit", "L")], "kursus string, sumber_data string")
    state, inserted, matched = insert_if_absent(src, tgt, ["kursus"])
    assert sorted(tuple(r) for r in state.collect()) == [
        (3, "Safety", None, "unchanged"), (9, "Safety", "seed", "unchanged"), (10, "Audit", "L", "insert")]
    assert matched.count() == 1


def test_null_safe_session_match_and_plain_employee_match(spark):
    recs = spark.createDataFrame([("c", None, None, "2020", None, None)],
                                 "kursus string, tanggal_mulai date, tanggal_selesai date, tahun string, lokasi string, nip string")
    sessions = spark.createDataFrame([(5, "c", None, None, "2020", None)],
                                     "id bigint, kursus string, tanggal_mulai date, tanggal_selesai date, tahun string, tempat string")
    assert match_sessions(recs, sessions).select("data_diklat_id").collect()[0][0] == 5
    employees = spark.createDataFrame([(1, None)], "id bigint, kode string")
    assert resolve_employee(recs, employees).count() == 0


def test_merge_sessions_updates_only_the_matching_one(spark):
    ddl = "id bigint, diklat_id bigint, tanggal_mulai date, tanggal_selesai date, tahun string, tempat string, lama_pelatihan bigint"
    stored = spark.createDataFrame([(1, 10, None, None, "2020", "A", 99), (2, 10, None, None, "2021", "B", 99)], ddl)
    incoming = spark.createDataFrame([(10, None, None, "2020", "A", 3), (10, None, None, "2022", "C", 1)],
                                     "diklat_id bigint, tanggal_mulai date, tanggal_selesai date, tahun string, tempat string, lama_pelatihan bigint")
    state = merge_sessions(incoming, stored)
    rows = {r.id: (r.tahun, r.lama_pelatihan) for r in state.select(*SESSION_COLUMNS).collect()}
    assert rows == {1: ("2020", 3), 2: ("2021", 99), 3: ("2022", 1)}
