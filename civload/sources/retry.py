"""Fetch rounds until every request is answered or given up.

The landing table is the log of all tries: each try lands one row, so a restarted fetch goes on where the last
one stopped, and the loads read every answer.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civload.session import new_work_dir
from civload.sources.fetch import FetchPolicy, Transport, fetch_to_landing
from civload.sources.landing import distinct_landing_rows, latest_rows
from civload.sources.tables import write_snapshot


@dataclass(frozen=True)
class Service:
    """A web service: how to open a session, and how to add what a request needs, such as its URL, to a table of
    keys. The requests also hold ``tries``, how often each was tried before, and their number ``seq``."""

    transport: Callable[[], Transport]
    requests: Callable[[DataFrame], DataFrame]


def _needs_retry(policy: FetchPolicy) -> Column:
    status = F.col("http_status")
    return status.isNull() | status.isin(*policy.retry_statuses)


def _read_log(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return distinct_landing_rows(spark.read.parquet(path))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def request_outcomes(log: DataFrame, keys: Sequence[str], policy: FetchPolicy = FetchPolicy()) -> DataFrame:
    """Each request's number of ``tries``, latest status and error, and its ``outcome``: 'answered' (HTTP 200),
    'failed' (another final status) or 'unanswered'."""
    tries = log.groupBy(*keys).agg(F.sum("attempts").alias("tries"))
    last = latest_rows(log.select(*keys, "seq", "response_id", "http_status", "error"), list(keys))
    outcome = F.when(F.col("http_status") == 200, "answered").when(_needs_retry(policy), "unanswered").otherwise("failed")
    return last.join(tries, list(keys)).select(*keys, "tries", "http_status", "error", outcome.alias("outcome"))


def fetch_until_answered(keys: DataFrame, service: Service, path: str, partitions: int,
                         policy: FetchPolicy = FetchPolicy()) -> DataFrame:
    """Ask for every row of ``keys`` until it is answered or was tried ``policy.retries`` times after the first.

    Each round sends what is still open, one try each, and appends the rows to the landing table in the folder
    ``path``. Tries that the table holds from an earlier run count. ``partitions`` is the number of client
    sessions, each with its own pacing. Returns ``request_outcomes``.
    """
    spark, names, once = keys.sparkSession, keys.columns, replace(policy, retries=0)
    keys = write_snapshot(keys.distinct(), new_work_dir(spark, "requests"))
    while True:
        log = _read_log(spark, path)
        if log is None:
            todo, top = keys.withColumn("tries", F.lit(0).cast("bigint")), (0, 0)
        else:
            done = request_outcomes(log, names, policy)
            open_ = (F.col("outcome").isNull() | (F.col("outcome") == "unanswered")) & (F.coalesce("tries", F.lit(0)) <= policy.retries)
            todo = keys.join(done, names, "left").where(open_).select(*names, F.coalesce("tries", F.lit(0)).alias("tries"))
            if todo.isEmpty():
                return done
            top = log.agg(F.coalesce(F.max("seq"), F.lit(0)), F.coalesce(F.max("response_id"), F.lit(0))).first()
        fetch_to_landing(todo, names, service.transport, path, once, partitions, seq_start=int(top[0]),
                         response_id_start=int(top[1]), append=True, requests=service.requests)


def retry_until_done(landing: DataFrame, key_cols: Sequence[str], transport_factory: Callable[[], Transport],
                     path: str, policy: FetchPolicy = FetchPolicy(), max_rounds: int = 3,
                     transport_columns: DataFrame | None = None) -> DataFrame:
    """Re-fetch requests whose latest landing row failed (no answer or a retryable status), one
    round at a time, until none is left or ``max_rounds`` is used. Each round's rows are appended to
    the table in the folder ``path``: give the landing table's own path, and the loads read the
    recovered answers. ``transport_columns`` (joined on the keys) adds per-request columns the
    transport needs. Returns the latest row per request with the round that produced it and
    its outcome: 'answered' (HTTP 200), 'failed' (another final status) or 'given_up'."""
    spark = landing.sparkSession
    keys = list(key_cols)
    kept = [*keys, "response_id", "seq", "http_status", "attempts", "error"]
    state = distinct_landing_rows(landing.select(*kept)).withColumn("round", F.lit(0))
    for rnd in range(1, max_rounds + 1):
        todo = latest_rows(state, keys).where(_needs_retry(policy)).select(*keys)
        if todo.isEmpty():
            break
        if transport_columns is not None:
            todo = todo.join(transport_columns, keys, "left")
        top = state.agg(F.max("seq"), F.max("response_id")).first()
        fetched = fetch_to_landing(todo, keys, transport_factory, path, policy, seq_start=int(top[0] or 0),
                                   response_id_start=int(top[1] or 0) + 1, append=True)
        state = state.unionByName(fetched.select(*kept).withColumn("round", F.lit(rnd)))
    last = latest_rows(state, keys)
    status = F.col("http_status")
    outcome = F.when(status == 200, "answered").when(_needs_retry(policy), "given_up").otherwise("failed")
    return last.select(*keys, "round", "http_status", "attempts", "error", outcome.alias("outcome"))
