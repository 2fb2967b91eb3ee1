"""Archives read back exactly, also plain and foreign gzip ones."""

from __future__ import annotations

import gzip
import os

import pyarrow as pa

from civload.llm import warc

DATE = "2020-01-01T00:00:00Z"
PAGES = [(3, "http://a.example/", "<p>é</p>"), (1, "http://b.example/x y", "<p>é</p>"), (2, None, None), (4, "u", ""),
         (5, "http://c.example/\r\nEvil: 1", "x" * 300_000), (6, "http://a.example/", "<p>é</p>")]


def test_round_trip_and_filters(spark, tmp_path):
    pages = spark.createDataFrame(PAGES, "page_id bigint, url string, html string")
    warc.write_pages(pages, str(tmp_path), DATE)
    records = spark.read.format("warc").load(str(tmp_path))
    rows = {int(r["record_id"].rpartition(":")[2]): r for r in records.collect()}
    assert {k: r["record_type"] for k, r in rows.items()} == {
        1: "response", 2: "response", 3: "revisit", 4: "revisit", 5: "response", 6: "revisit"}
    assert rows[3]["refers_to"] == rows[6]["refers_to"] == "urn:record:1" and rows[4]["refers_to"] == "urn:record:2"
    for k, _, html in PAGES:
        payload = (html or "").encode()
        assert rows[k]["payload_bytes"] == len(payload) and rows[k]["payload_digest"] == warc.payload_digest(payload)
        assert rows[k]["record_type"] == "revisit" or bytes(rows[k]["payload"]) == payload
    assert rows[2]["target_uri"] is None and rows[5]["target_uri"] == "http://c.example/%0D%0AEvil:%201"
    assert records.filter("record_type = 'revisit' and target_uri like 'http://a%'").count() == 2
    assert records.filter("target_uri is null").count() == 1


def test_small_payloads_can_stay_responses(spark, tmp_path):
    warc.write_pages(spark.createDataFrame(PAGES, "page_id bigint, url string, html string"), str(tmp_path), DATE,
                     min_revisit_bytes=100)
    assert spark.read.format("warc").load(str(tmp_path)).filter("record_type = 'revisit'").count() == 0


def test_other_archives():
    records = [warc.format_record(f"urn:{k}", None, DATE, os.urandom(k * 40_000), "urn:0" if k == 2 else None) for k in range(4)]
    for data in (b"".join(records), b"".join(gzip.compress(r) for r in records)):
        skipped = [r.headers["warc-record-id"] for r in warc._Stream(pa.BufferReader(data)).records()]
        assert skipped == [f"<urn:{k}>" for k in range(4)]
        sizes = [(int(r.http_head()["content-length"]), len(r.block())) for r in warc._Stream(pa.BufferReader(data)).records()]
        assert sizes == [(0, 0), (40_000, 40_000), (80_000, 0), (120_000, 120_000)]
