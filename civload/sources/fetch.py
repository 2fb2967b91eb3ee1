"""Keyed fetching: a table of request keys becomes a landing table of responses.

Requests run on executors inside ``mapInArrow``: each partition opens one client session
(made by ``transport_factory``), paces its own requests, applies the timeout, and retries on
transport errors and on retryable HTTP statuses. Running out of retries yields a landing row
with the last status and an error text instead of failing the job. The landing table should
be written right away (``fetch_to_landing``): requests inside a lazy plan would repeat on
every action and on task retries, and only read-only calls belong here. Keep credentials in
the transport, never in the key table or the plan. Turn speculative execution off for fetch
jobs so no request is sent twice by a speculative copy.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from civload.operators.ids import assign_ids
from civload.sources.tables import write_snapshot

# Statuses worth another try: rate limiting and server-side failures.
RETRY_STATUSES = (429, 500, 502, 503, 504)


@dataclass(frozen=True)
class FetchPolicy:
    retries: int = 3                        # extra tries after the first
    retry_statuses: tuple[int, ...] = RETRY_STATUSES
    min_interval: float = 1.0               # seconds between request starts within one partition
    timeout: float = 120.0                  # seconds per request, passed to the transport


# A transport is called as transport(request, attempt, timeout) -> (http_status, body), where
# request is the key row as a dict and attempt counts from 1. It raises on a transport error
# (connection refused, timeout); the exception text becomes the landing row's error.
Transport = Callable[[dict, int, float], tuple[int, str | None]]


# Answers are handed on when they hold so many characters, so a task never gathers those of all its requests.
ANSWER_CHARS = 4_000_000


def _landing_schema(keys: DataFrame, key_cols: Sequence[str]) -> StructType:
    return StructType([
        *[keys.schema[c] for c in key_cols],
        StructField("seq", LongType()),
        StructField("fetched_at", TimestampNTZType()),
        StructField("http_status", IntegerType()),
        StructField("attempts", IntegerType()),
        StructField("body", StringType()),
        StructField("error", StringType()),
    ])


def call_with_retries(transport: Transport, request: dict, policy: FetchPolicy,
                      wait: Callable[[], None] = lambda: None) -> tuple[int | None, str | None, int, str | None]:
    """One request with the retry policy: (http_status, body, attempts, error)."""
    status, body, error = None, None, None
    attempt = 0
    while attempt <= policy.retries:
        attempt += 1
        wait()
        try:
            status, body = transport(request, attempt, policy.timeout)
            error = None
        except Exception as exc:  # transport failure: no HTTP answer
            status, body, error = None, None, f"{type(exc).__name__}: {exc}"
        if status is not None and status not in policy.retry_statuses:
            return status, body, attempt, None
    if error is None:
        error = f"retries exhausted after {attempt} attempts, last status {status}"
    return status, body, attempt, error


def answer_requests(batches: Iterator[pa.RecordBatch], key_cols: Sequence[str], transport: Transport,
                    policy: FetchPolicy) -> Iterator[pa.RecordBatch]:
    """Landing rows of numbered requests, sent one after the other at the policy's pace."""
    last_start = [0.0]

    def wait() -> None:
        delay = last_start[0] + policy.min_interval - time.monotonic()
        if delay > 0:
            time.sleep(delay)
        last_start[0] = time.monotonic()

    for batch in batches:
        schema = pa.schema([*[batch.schema.field(c) for c in key_cols], ("seq", pa.int64()), ("fetched_at", pa.timestamp("us")),
                            ("http_status", pa.int32()), ("attempts", pa.int32()), ("body", pa.string()), ("error", pa.string())])
        rows, chars = [], 0
        for place in range(batch.num_rows):
            req = batch.slice(place, 1).to_pylist()[0]
            status, body, attempts, error = call_with_retries(transport, req, policy, wait)
            rows.append({**{c: req[c] for c in key_cols}, "seq": req["seq"],
                         "fetched_at": dt.datetime.now().replace(microsecond=0),
                         "http_status": status, "attempts": attempts, "body": body, "error": error})
            chars += len(body or "")
            if chars >= ANSWER_CHARS:
                yield pa.RecordBatch.from_pylist(rows, schema=schema)
                rows, chars = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=schema)


def fetch_by_key(keys: DataFrame, key_cols: Sequence[str], transport_factory: Callable[[], Transport],
                 policy: FetchPolicy = FetchPolicy(), partitions: int | None = None,
                 seq_start: int = 0, requests: Callable[[DataFrame], DataFrame] = lambda numbered: numbered) -> DataFrame:
    """One request per key row (all columns of ``keys`` reach the transport; ``key_cols`` are
    kept in the output). seq numbers requests seq_start+1.. in key order, so a later round
    continues the sequence. ``requests`` adds what only the transport needs to the numbered keys: columns
    added there are not sorted and stored with them. Returns the (lazy) landing rows."""
    numbered = requests(assign_ids(keys, list(key_cols), seq_start, "seq"))
    if partitions:
        numbered = numbered.repartition(partitions, *key_cols)
    cols = list(key_cols)
    return numbered.mapInArrow(lambda batches: answer_requests(batches, cols, transport_factory(), policy), _landing_schema(keys, cols))


def fetch_to_landing(keys: DataFrame, key_cols: Sequence[str], transport_factory: Callable[[], Transport],
                     path: str, policy: FetchPolicy = FetchPolicy(), partitions: int | None = None,
                     seq_start: int = 0, response_id_start: int = 0, append: bool = False,
                     requests: Callable[[DataFrame], DataFrame] = lambda numbered: numbered) -> DataFrame:
    """Fetch and write the landing rows once (with response ids), returning them read back.

    ``append`` adds them to a landing table that may exist; ``seq_start`` must then be its highest seq."""
    landed = fetch_by_key(keys, key_cols, transport_factory, policy, partitions, seq_start, requests)
    with_ids = landed.withColumn("response_id", F.lit(response_id_start).cast("bigint") + F.col("seq") - seq_start)
    rows = with_ids.select("response_id", *landed.columns)
    if not append:
        return write_snapshot(rows, path)
    rows.write.mode("append").parquet(path)
    return keys.sparkSession.read.parquet(path).where(F.col("seq") > seq_start)
