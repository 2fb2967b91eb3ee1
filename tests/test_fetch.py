"""fetch_by_key with fake transports: retries, exhaustion, transport errors and pacing."""

from __future__ import annotations

import sys
import time

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import functions as F

from civload.sources import fetch
from civload.sources.fetch import FetchPolicy, call_with_retries, fetch_by_key
from civload.sources.retry import Service, fetch_until_answered


def Scripted(script):
    """A made-up service that answers each key with a scripted list of statuses (None: timeout).
    Built as a closure so it ships to Python workers by value."""

    def call(request, attempt, timeout):
        answers = script[request["k"]]
        status = answers[min(attempt, len(answers)) - 1]
        if status is None:
            raise TimeoutError("read timed out")
        return status, f"body-{request['k']}-{attempt}"

    return call


SCRIPT = {"a": [503, 503, 200], "b": [503], "c": [404], "d": [None, 200], "e": [None]}
NO_WAIT = FetchPolicy(min_interval=0.0)

# Python workers cannot import this test module, so its functions travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_retry_policy():
    t = Scripted(SCRIPT)
    assert call_with_retries(t, {"k": "a"}, NO_WAIT)[:3] == (200, "body-a-3", 3)
    status, _, attempts, error = call_with_retries(t, {"k": "b"}, NO_WAIT)
    assert (status, attempts) == (503, 4) and "exhausted" in error
    assert call_with_retries(t, {"k": "c"}, NO_WAIT)[2] == 1
    assert call_with_retries(t, {"k": "d"}, NO_WAIT)[:3] == (200, "body-d-2", 2)
    status, body, attempts, error = call_with_retries(t, {"k": "e"}, NO_WAIT)
    assert status is None and attempts == 4 and error.startswith("TimeoutError")


def test_fetch_by_key_lands_one_row_per_key(spark):
    keys = spark.createDataFrame([(k,) for k in SCRIPT], "k string")
    landed = fetch_by_key(keys, ["k"], lambda: Scripted(SCRIPT), NO_WAIT, partitions=3)
    rows = {r.k: (r.http_status, r.attempts, r.error is not None) for r in landed.collect()}
    assert rows == {"a": (200, 3, False), "b": (503, 4, True), "c": (404, 1, False),
                    "d": (200, 2, False), "e": (None, 4, True)}
    assert sorted(r.seq for r in landed.collect()) == [1, 2, 3, 4, 5]


def test_pacing_spaces_requests_within_a_partition(spark):
    keys = spark.createDataFrame([(f"k{i}",) for i in range(5)], "k string").coalesce(1)
    script = {f"k{i}": [200] for i in range(5)}
    start = time.monotonic()
    fetch_by_key(keys, ["k"], lambda: Scripted(script), FetchPolicy(min_interval=0.2), partitions=1).collect()
    assert time.monotonic() - start >= 0.8


def test_soap_and_rest_requests_are_escaped(spark):
    from civload.sources.services import office_requests, training_requests
    # Made-up unit code with markup characters.
    units = spark.createDataFrame([("<1&2>",)], "kode_unit string")
    body = office_requests(units, "http://ws.example.invalid/").first().soap_body
    assert "<kode_unit>&lt;1&amp;2&gt;</kode_unit>" in body and "<ws:get_list_data_kantor>" in body
    pairs = spark.createDataFrame([("0001", "19 9")], "kode_kantor string, nip string")
    assert training_requests(pairs, "https://x.invalid/d?k=").first().url == "https://x.invalid/d?k=0001&nip=19+9"


def test_chain_asks_until_answered_and_goes_on_after_a_stop(spark, tmp_path):
    """Made-up services: employee 1 is answered at the third try, employee 3 never, employee 4 is refused."""
    from civload.plans.fetch_chain import fetch_all
    from civload.plans.records import training_records
    from civload.sources.retry import Service, request_outcomes
    from civload.sources.services import employee_requests, office_requests, training_requests
    from civload.sources.tables import read_table
    office_body = ('<?xml version="1.0"?><S:Envelope xmlns:S="http://schemas.xmlsoap.org/soap/envelope/"><S:Body>'
                   '<ns2:get_list_data_kantorResponse xmlns:ns2="http://ws.example.invalid/"><return><kode_unit>01'
                   '</kode_unit><nama_kantor>A</nama_kantor><kode_kantor>0101</kode_kantor></return>'
                   '</ns2:get_list_data_kantorResponse></S:Body></S:Envelope>')
    people = '{"status": {"statusCode": "1"}, "dataPegawaiPerKantor": [%s]}' % ", ".join(
        '{"nip": "%s", "kode_kantor": "0101"}' % nip for nip in ("1", "2", "3", "4", "3", " "))
    courses = '{"status": {"statusCode": "1"}, "diklatPerPegawaiPerKantor": [{"nip": "%s", "kursus": "K"}]}'

    def training(request, attempt, timeout):
        assert request["url"].endswith(f"&nip={request['nip']}") and attempt == 1
        if request["nip"] == "3":
            raise ConnectionError("down")
        if request["nip"] == "4":
            return 404, None
        return (503, None) if request["nip"] == "1" and request["tries"] < 2 else (200, courses % request["nip"])

    def stopped(request, attempt, timeout):
        raise AssertionError("already answered")

    def run(retries, office=lambda *_: (200, office_body)):
        return fetch_all(
            spark, spark.createDataFrame([("01",)], "kode_unit string"),
            Service(lambda: office, lambda keys: office_requests(keys, "http://ws.example.invalid/")),
            Service(lambda: lambda *_: (200, people), lambda keys: employee_requests(keys, "https://x.invalid/p?k=")),
            Service(lambda: training, lambda keys: training_requests(keys, "https://x.invalid/d?k=")),
            str(tmp_path), 2, FetchPolicy(retries=retries, min_interval=0.0))

    left = {(r.service, r.request, r.tries, r.outcome) for r in run(1).collect()}
    name = '{"kode_kantor":"0101","nip":"%s"}'
    assert left == {("training", name % "1", 2, "unanswered"), ("training", name % "3", 2, "unanswered"), ("training", name % "4", 1, "failed")}
    left = {(r.request, r.tries) for r in run(3, stopped).collect()}
    assert left == {(name % "3", 4), (name % "4", 1)}
    landed = read_table(spark, str(tmp_path), "training_responses")
    assert {r.nip: r.tries for r in request_outcomes(landed, ["kode_kantor", "nip"]).collect()} == {"1": 3, "2": 1, "3": 4, "4": 1}
    assert landed.select("response_id").distinct().count() == landed.count() == 9
    assert sorted(r.request_nip for r in training_records(spark, str(tmp_path)).collect()) == ["1", "2"]


def test_no_requests_leave_an_empty_landing_table(spark, tmp_path):
    from civload.sources.retry import Service, fetch_until_answered
    keys = spark.createDataFrame([], "kode_unit string")
    assert fetch_until_answered(keys, Service(lambda: None, lambda todo: todo), f"{tmp_path}/log", 1).count() == 0


def test_answers_are_handed_on_before_all_requests_are_sent(monkeypatch):
    monkeypatch.setattr(fetch, "ANSWER_CHARS", 25)
    sent = []

    def transport(request, attempt, timeout):
        sent.append(request["k"])
        return 200, "x" * 10

    requests = pa.RecordBatch.from_pydict({"k": list("abcdefgh"), "seq": list(range(8))})
    answers = fetch.answer_requests(iter([requests]), ["k"], transport, fetch.FetchPolicy(min_interval=0.0))
    assert next(answers).num_rows == len(sent) == 3
    assert sum(batch.num_rows for batch in answers) == 5 and sent == list("abcdefgh")


def test_requests_are_numbered_before_they_are_filled(spark, tmp_path):
    seen = []

    def filled(todo):
        seen.append(todo.columns)
        return todo.withColumn("large", F.lit("x"))

    keys = spark.createDataFrame([("a",), ("b",)], "k string")
    service = Service(lambda: lambda request, attempt, timeout: (200, request["large"]), filled)
    assert fetch_until_answered(keys, service, f"{tmp_path}/log", 2, FetchPolicy(min_interval=0.0)).count() == 2
    assert "seq" in seen[0] and [r["body"] for r in spark.read.parquet(f"{tmp_path}/log").collect()] == ["x", "x"]
