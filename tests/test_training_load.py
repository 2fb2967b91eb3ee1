"""The training load on small made-up responses: session keys, odd bodies, repeated records."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from civload.plans import reports, training
from civload.plans.records import training_records


def body(*records, **more):
    return json.dumps({"status": {"statusCode": "1"}, "diklatPerPegawaiPerKantor": list(records)} | more)


def record(kursus="Safety", mulai="2020-01-01", selesai="2020-01-03", **more):
    return {"nip": "7", "kursus": kursus, "mulai": mulai, "selesai": selesai, "tahun": "2020", "lokasi": "A"} | more


@pytest.fixture
def root(spark, tmp_path):
    spark.createDataFrame([(5, "Safety", None)], "id bigint, kursus string, sumber_data string").write.parquet(f"{tmp_path}/courses.parquet")
    spark.createDataFrame([], "id bigint, diklat_id bigint, tanggal_mulai date, tanggal_selesai date, tahun string, tempat string, "
                              "lama_pelatihan bigint").write.parquet(f"{tmp_path}/course_sessions.parquet")

    def land(*bodies):
        rows = [(k, "K", str(k), k, 200, text) for k, text in enumerate(bodies)]
        spark.createDataFrame(rows, "response_id bigint, kode_kantor string, nip string, seq bigint, http_status int, body string") \
            .write.parquet(f"{tmp_path}/training_responses.parquet")
        return str(tmp_path)

    return land


def test_times_of_day_make_no_session(spark, root):
    late = record(mulai="2020-01-01 23:00:00", selesai="2020-01-03 08:00:00")
    folder = root(body(record()), body(record("New"), late))
    first = training.training_sync(spark, folder)
    rows = sorted(tuple(r) for r in first.drop("id").collect())
    day = dt.date(2020, 1, 1), dt.date(2020, 1, 3), "2020", "A"
    assert rows == [(5, *day, 1), (6, *day, 2)]
    again = training.training_sync(spark, folder, sessions=first)
    assert sorted(again.collect()) == sorted(first.collect())


def test_only_one_object_is_an_answer(spark, root):
    good = body(record())
    folder = root(good, good + good, good + "," + good, good + " x", f"[{good}]", " " + good + "\n", "{}", "")
    assert sorted(r["request_nip"] for r in training_records(spark, folder).collect()) == ["0", "5"]


def test_copies_agree_in_all_fields(spark, root):
    folder = root(body(record(), record(), record(other=1), record(other=None)),
                  body(record(jam_pelajaran="4.5"), record(jam_pelajaran="many")),
                  body({"b": "1", "a": "2"}, {"a": "2", "b": "1"}))
    assert {tuple(r) for r in reports.duplicate_training_records(spark, folder).collect()} == {("K", "0", 4, 2), ("K", "2", 2, 1)}


def test_stored_sessions_are_merged_without_a_broadcast(spark):
    ddl = "id bigint, diklat_id bigint, tanggal_mulai date, tanggal_selesai date, tahun string, tempat string, lama_pelatihan bigint"
    stored = spark.createDataFrame([(1, 2, None, None, "2020", "A", 1)], ddl)
    incoming = spark.createDataFrame([(0, 2, None, None, "2020", "A", 3), (0, 2, None, None, "2020", "B", 4)], ddl).drop("id")
    merged = training.merge_sessions(incoming, stored)
    assert sorted((r["id"], r["lama_pelatihan"]) for r in merged.collect()) == [(1, 3), (2, 4)]
    joins = [line for line in merged._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in line and "_i_diklat_id" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
