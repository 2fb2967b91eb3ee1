"""Smaller operators on rows built here."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from civload.functions.responses import (
    TRAINING_LIST, envelope_is_corrupt, envelope_is_found, extract_field, parse_json_response, status_filter,
)
from civload.operators.merge import upsert_by_parent_key
from civload.plans.records import (
    EMPLOYEE_COUNT_SCHEMA, EMPLOYEE_SCHEMA, TRAINING_COUNT_SCHEMA, TRAINING_SCHEMA, employee_schema, training_schema,
)
from civload.sources.tables import records_to_table


def test_upsert_by_parent_key(spark):
    target = spark.createDataFrame([(1, 10, "a", 1), (2, 10, "b", 2), (3, 20, "c", 3)],
                                   "id bigint, parent bigint, v string, w int")
    source = spark.createDataFrame([(10, "x", 9, 1), (10, "y", 8, 2), (30, "n1", 1, 1), (30, "n2", 2, 2)],
                                   "parent bigint, v string, w int, ord int")
    got = upsert_by_parent_key(source, target, "parent", ["ord"], ["v", "w"])
    rows = sorted(tuple(r) for r in got.collect())
    assert rows == [(1, 10, "y", 8), (2, 10, "y", 8), (3, 20, "c", 3), (4, 30, "n1", 1), (5, 30, "n2", 2)]


def test_records_to_table_union_of_keys(spark, tmp_path):
    path = tmp_path / "records.json"
    path.write_text("\n".join(json.dumps(r) for r in [{"a": "1"}, {"b": "2"}, {"a": "3", "b": None}]))
    df = records_to_table(spark, str(path))
    assert sorted(df.columns) == ["a", "b"]
    assert sorted(((r.a or ""), (r.b or "")) for r in df.collect()) == [("", "2"), ("1", ""), ("3", "")]


def test_status_filter_and_extract_field(spark):
    bodies = ['{"status": {"statusCode": "1"}, "diklatPerPegawaiPerKantor": [{"nip": "7"}]}',
              '{"status": {"statusCode": 1}, "diklatPerPegawaiPerKantor": []}',
              '{"status": {"statusCode": "0"}, "diklatPerPegawaiPerKantor": null}',
              "<html>502</html>"]  # made-up error page standing in for a broken body
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    parsed = df.select("body", parse_json_response(F.col("body"), TRAINING_SCHEMA).alias("env"))
    found = status_filter(parsed)
    assert found.count() == 2
    recs = found.select(F.explode("env.diklatPerPegawaiPerKantor").alias("r"))
    assert [r.nip for r in extract_field(recs, "r", "nip").collect()] == ["7"]


def test_narrow_training_schema_keeps_outcomes(spark):
    # Made-up bodies: text fields holding objects, numbers and lists, an hour count that is no number,
    # a record that is not an object, truncated JSON and a body without a status.
    bodies = [
        '{"status": {"statusCode": "1"}, "diklatPerPegawaiPerKantor": [{"nip": "7", "kursus": "1 A", "jam_pelajaran": 4}]}',
        '{"status": {"statusCode": "1"}, "diklatPerPegawaiPerKantor": [{"nip": {"x": 1}, "kursus": [1, 2], "tahun": 2020}]}',
        '{"status": {"statusCode": "1"}, "diklatPerPegawaiPerKantor": [{"nip": "8", "jam_pelajaran": "many"}]}',
        '{"status": {"statusCode": "1"}, "diklatPerPegawaiPerKantor": ["not a record", {"nip": "9"}]}',
        '{"status": {"statusCode": "1"}, "diklatPerPegawaiPerKantor": [{"nip": "9", "lokasi": "X"',
        '{"diklatPerPegawaiPerKantor": [{"nip": "10"}]}',
        '{"status": {"statusCode": "0"}, "diklatPerPegawaiPerKantor": [{"lokasi": "  "}]}',
        None,
    ]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")

    def outcomes(schema, fields):
        env = parse_json_response(F.col("body"), schema)
        parsed = df.select("i", "body", env.alias("env"))
        body, e = F.col("body"), F.col("env")
        recs = F.when(envelope_is_found(body, e), e[TRAINING_LIST])
        rows = parsed.select("i", envelope_is_corrupt(body, e).alias("corrupt"),
                             envelope_is_found(body, e).alias("found"), F.size(recs).alias("n"),
                             F.transform(recs, lambda r: F.struct(*[r[f] for f in fields])).alias("recs"))
        return sorted(tuple(r) for r in rows.collect())

    fields = ["nip", "jam_pelajaran"]
    full = outcomes(TRAINING_SCHEMA, fields)
    assert outcomes(training_schema(["nip"]), fields) == full
    assert [row[:4] for row in outcomes(TRAINING_COUNT_SCHEMA, ["jam_pelajaran"])] == [row[:4] for row in full]
    with pytest.raises(ValueError):
        training_schema(["no_such_field"])


def test_narrow_employee_schema_keeps_outcomes(spark):
    # Made-up bodies: a record field holding an object, a record that is not an object, an
    # unclosed body and a body without a status.
    bodies = [
        '{"status": {"statusCode": "1"}, "dataPegawaiPerKantor": [{"nip": "1", "kode_kantor": "K1", "nama": "A"}]}',
        '{"status": {"statusCode": "1"}, "dataPegawaiPerKantor": [{"nip": "2", "nama": {"first": "B"}}]}',
        '{"status": {"statusCode": "1"}, "dataPegawaiPerKantor": [7, {"nip": "3"}]}',
        '{"status": {"statusCode": "1"}, "dataPegawaiPerKantor": [{"nip": "4"',
        '{"dataPegawaiPerKantor": []}',
        None,
    ]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")

    def outcomes(schema):
        env = parse_json_response(F.col("body"), schema)
        body, e = F.col("body"), F.col("env")
        recs = F.when(envelope_is_found(body, e), e["dataPegawaiPerKantor"])
        rows = df.select("i", "body", env.alias("env")).select(
            "i", envelope_is_corrupt(body, e).alias("corrupt"), envelope_is_found(body, e).alias("found"),
            F.transform(recs, lambda r: r["nip"]).alias("nips"))
        return sorted(tuple(r) for r in rows.collect())

    full = outcomes(EMPLOYEE_SCHEMA)
    assert outcomes(EMPLOYEE_COUNT_SCHEMA) == full
    assert outcomes(employee_schema(["nip", "kode_kantor"])) == full
    with pytest.raises(ValueError):
        employee_schema([])
