"""Odd response bodies, required fields and quarantines. All bodies are made up for the tests."""

from __future__ import annotations

import json

import pytest

from civload.plans import employees, landing_health, training
from civload.plans.records import training_records
from civload.sources.tables import read_table

FIELDS = {"nip": "7", "kursus": "A", "kelompok": "x", "sektor": "y"}


def body(records, list_field="diklatPerPegawaiPerKantor"):
    return json.dumps({"status": {"statusCode": "1"}, list_field: records})


def landing(spark, root, bodies):
    rows = [(k, "K", str(k), k, 200, text) for k, text in enumerate(bodies)]
    spark.createDataFrame(rows, "response_id bigint, kode_kantor string, nip string, seq bigint, http_status int, body string") \
        .write.parquet(f"{root}/training_responses.parquet")


def test_odd_hour_counts_lose_no_record(spark, tmp_path):
    hours = [4, "4", "", 4.5, None, "many"]
    landing(spark, tmp_path, [
        body([{**FIELDS, "jam_pelajaran": h} for h in hours]),
        body([FIELDS]) + "<html>bad gateway</html>",
        body([FIELDS]).replace('"', "'"),
        body([FIELDS]) + " \n"])
    rows = training_records(spark, str(tmp_path)).orderBy("request_nip", "pos").collect()
    assert [r["jam_pelajaran"] for r in rows if r["request_nip"] == "0"] == [4, 4, None, None, None, None]
    assert {r["request_nip"] for r in rows} == {"0", "3"}
    spark.createDataFrame([], "response_id bigint, http_status int, body string").write.parquet(
        f"{tmp_path}/employee_responses.parquet")
    status = {r["response_id"]: r["outcome"] for r in landing_health.response_status(spark, str(tmp_path)).collect()}
    assert status == {0: "found", 1: "corrupt", 2: "corrupt", 3: "found"}


def test_clean_training_needs_its_fields(spark, tmp_path):
    landing(spark, tmp_path / "a", [body([{"nip": "7", "sektor": "y"}])])
    with pytest.raises(ValueError, match="kelompok"):
        training.clean_training(spark, str(tmp_path / "a"))
    landing(spark, tmp_path / "b", [body([])])
    assert training.clean_training(spark, str(tmp_path / "b")).count() == 0


@pytest.mark.parametrize("load", [employees.prepare_employees, employees.employee_sync])
def test_employee_loads_need_their_fields(spark, sf0001, tmp_path, load):
    rows = read_table(spark, sf0001, "employee_responses")
    for name in ("agencies", "employees"):
        read_table(spark, sf0001, name).write.parquet(f"{tmp_path}/{name}.parquet")
    rows.selectExpr("* except (body)", "replace(body, '\"unit\":', '\"unit_2\":') as body").write.parquet(
        f"{tmp_path}/employee_responses.parquet")
    with pytest.raises(ValueError, match="unit"):
        load(spark, str(tmp_path))


def test_prepare_employees_writes_its_quarantine(spark, sf001, tmp_path):
    employees.prepare_employees(spark, sf001, out_dir=str(tmp_path))
    written = spark.read.parquet(f"{tmp_path}/rejects")
    assert written.count() > 0 and {r["reason"] for r in written.select("reason").distinct().collect()} == {"bad_hire_date"}
    assert sorted(written.collect()) == sorted(employees.hire_date_rejects(spark, sf001).collect())
