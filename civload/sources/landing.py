"""Landing tables: one row per web-service request, as fetched.

Each landing table holds ``response_id, <request keys>, seq, fetched_at, http_status,
attempts, body, error``. Rows with the same response_id are copies. A request may be fetched
several times; its *current* response is the successful (HTTP 200) row with the highest seq.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civload.sources.tables import read_table

OFFICE_REQUEST = ["kode_unit"]
EMPLOYEE_REQUEST = ["kode_kantor", "page"]
TRAINING_REQUEST = ["kode_kantor", "nip"]

LANDING_META = ["response_id", "seq", "fetched_at", "http_status", "attempts", "body", "error"]


def read_landing(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def distinct_landing_rows(landing: DataFrame) -> DataFrame:
    """One row per response_id (copies of a landing row count once)."""
    return landing.dropDuplicates(["response_id"])


def current_responses(landing: DataFrame, request_keys: list[str]) -> DataFrame:
    """Per request, its landing row with the highest seq among rows with http_status 200.

    A grouped max_by keeps one candidate per request in each map task before the shuffle,
    so a request fetched many times, or a hot request key, never gathers all its rows in one
    task. Ties on seq can only be copies; response_id breaks them deterministically.
    """
    cols = [c for c in landing.columns if c not in request_keys]
    best = F.max_by(F.struct(*cols), F.struct("seq", "response_id")).alias("_best")
    return (
        landing.where(F.col("http_status") == 200)
        .groupBy(*request_keys)
        .agg(best)
        .select(*request_keys, "_best.*")
    )


def require_record_fields(landing: DataFrame, list_field: str, required: list[str]) -> None:
    """Fail when the successful responses hold records but a required field occurs in none of them, even
    if the load would only drop it: the service has then changed its format.

    Usually the first bodies read have every field and settle it; only otherwise all are searched.
    """
    ok = landing.where((F.col("http_status") == 200) & F.col("body").rlike(f'"{list_field}"\\s*:\\s*\\[\\s*\\{{'))
    present = {f: F.col("body").rlike(f'"{f}"\\s*:') for f in required}
    if not ok.where(reduce(Column.__and__, present.values())).select("http_status").isEmpty():
        return
    seen = ok.agg(*[F.max(c).alias(f) for f, c in present.items()]).first().asDict()
    missing = [f for f, found in seen.items() if found is False]
    if missing:
        raise ValueError(f"records in {list_field} lack required fields: {', '.join(missing)}")


def latest_rows(landing: DataFrame, request_keys: list[str]) -> DataFrame:
    """Per request, its landing row with the highest seq, successful or not."""
    cols = [c for c in landing.columns if c not in request_keys]
    best = F.max_by(F.struct(*cols), F.struct("seq", "response_id")).alias("_best")
    return landing.groupBy(*request_keys).agg(best).select(*request_keys, "_best.*")
