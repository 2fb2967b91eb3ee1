"""Health of the landing tables: outcomes, retries, current rows and re-fetch differences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civload.functions import responses as R
from civload.plans.records import EMPLOYEE_COUNT_SCHEMA, TRAINING_COUNT_SCHEMA
from civload.sources.landing import TRAINING_REQUEST, current_responses, distinct_landing_rows
from civload.sources.tables import read_table


def _status_rows(spark: SparkSession, root: str, table: str, source: str, schema, list_field: str) -> DataFrame:
    parsed = read_table(spark, root, table).select("response_id", "http_status", "body",
                         R.parse_json_response(F.col("body"), schema).alias("env"))
    env, body, status = F.col("env"), F.col("body"), F.col("http_status")
    failed = status.isNull() | (status != 200)
    corrupt = R.envelope_is_corrupt(body, env)
    code = env["status"]["statusCode"]
    outcome = (F.when(failed, "failed").when(corrupt, "corrupt")
               .when(code == F.lit(R.FOUND_STATUS), "found").otherwise("not_found"))
    size = F.coalesce(F.size(env[list_field]), F.lit(0))
    n = F.when(failed | corrupt, F.lit(None).cast("int")).otherwise(F.when(size < 0, 0).otherwise(size))
    # Copies of a landing row go once the bodies are reduced to their outcome.
    return distinct_landing_rows(parsed.select(
        F.lit(source).alias("source"), "response_id", outcome.alias("outcome"),
        F.when(failed | corrupt, F.lit(None).cast("string")).otherwise(code).alias("status_code"),
        n.cast("int").alias("n_records")))


def response_status(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct landing row of the REST tables as found, not_found, corrupt or failed."""
    return _status_rows(spark, root, "employee_responses", "employee", EMPLOYEE_COUNT_SCHEMA, R.EMPLOYEE_LIST) \
        .unionByName(_status_rows(spark, root, "training_responses", "training", TRAINING_COUNT_SCHEMA, R.TRAINING_LIST))


def fetch_retry_report(spark: SparkSession, root: str) -> DataFrame:
    """Distinct landing rows per source, HTTP status and attempts, and how many carry an error."""
    parts = []
    for table, source in [("office_responses", "office"), ("employee_responses", "employee"),
                          ("training_responses", "training")]:
        rows = distinct_landing_rows(read_table(spark, root, table).select("response_id", "http_status",
                                                                           "attempts", "error"))
        parts.append(rows.select(F.lit(source).alias("source"), "http_status", "attempts", "error"))
    allrows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return allrows.groupBy("source", "http_status", "attempts").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("error").alias("n_with_error"))


def current_training_responses(spark: SparkSession, root: str) -> DataFrame:
    """The landing row a load uses per training request, and the request's distinct landing rows."""
    landing = read_table(spark, root, "training_responses")
    cur = current_responses(landing.select(*TRAINING_REQUEST, "response_id", "seq", "fetched_at", "http_status"),
                            TRAINING_REQUEST)
    n = landing.groupBy(*TRAINING_REQUEST).agg(F.count_distinct("response_id").alias("n_rows"))
    return cur.join(n, TRAINING_REQUEST, "inner").select(*TRAINING_REQUEST, "response_id", "seq", "fetched_at", "n_rows")


def refetch_changes(spark: SparkSession, root: str) -> DataFrame:
    """Training requests answered (HTTP 200) more than once with differing bodies."""
    ok = read_table(spark, root, "training_responses").where(F.col("http_status") == 200)
    parsed = ok.select(*TRAINING_REQUEST, "seq", "response_id", "body",
                       R.parse_json_response(F.col("body"), TRAINING_COUNT_SCHEMA).alias("env"))
    env = F.col("env")
    size = F.when(R.envelope_is_corrupt(F.col("body"), env), 0).otherwise(F.coalesce(F.size(env[R.TRAINING_LIST]), F.lit(0)))
    rows = distinct_landing_rows(parsed.select(*TRAINING_REQUEST, "seq", "response_id", F.sha2("body", 256).alias("version"),
                                               F.when(size < 0, 0).otherwise(size).cast("int").alias("_n")))
    per = rows.groupBy(*TRAINING_REQUEST).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("version").alias("n_versions"),
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"),
        F.min_by("_n", F.struct("seq", "response_id")).alias("n_records_first"),
        F.max_by("_n", F.struct("seq", "response_id")).alias("n_records_last"))
    return per.where((F.col("_rows") >= 2) & (F.col("n_versions") >= 2)).select(
        *TRAINING_REQUEST, F.col("n_versions").cast("bigint"), "first_seq", "last_seq",
        "n_records_first", "n_records_last")


# ---------------------------------------------------------------- DuckDB reference SQL

def _status_sql(table: str, source: str, list_field: str) -> str:
    return f"""SELECT '{source}' AS source, response_id,
       CASE WHEN http_status IS NULL OR http_status <> 200 THEN 'failed'
            WHEN j IS NULL OR json_type(j) <> 'OBJECT' OR coalesce(json_type(j, '$.status'), '') <> 'OBJECT' THEN 'corrupt'
            WHEN j->>'$.status.statusCode' = '1' THEN 'found' ELSE 'not_found' END AS outcome,
       CASE WHEN http_status IS NULL OR http_status <> 200 OR j IS NULL OR json_type(j) <> 'OBJECT'
                 OR coalesce(json_type(j, '$.status'), '') <> 'OBJECT' THEN NULL
            ELSE j->>'$.status.statusCode' END AS status_code,
       CASE WHEN http_status IS NULL OR http_status <> 200 OR j IS NULL OR json_type(j) <> 'OBJECT'
                 OR coalesce(json_type(j, '$.status'), '') <> 'OBJECT' THEN NULL
            ELSE CAST(coalesce(json_array_length(j, '$.{list_field}'), 0) AS INTEGER) END AS n_records
FROM (SELECT DISTINCT ON (response_id) response_id, http_status,
             CASE WHEN json_valid(body) THEN body::JSON END AS j FROM {table})"""


RESPONSE_STATUS_SQL = (_status_sql("employee_responses", "employee", R.EMPLOYEE_LIST) + "\nUNION ALL\n"
                       + _status_sql("training_responses", "training", R.TRAINING_LIST))

FETCH_RETRY_REPORT_SQL = """SELECT source, http_status, attempts, count(*) AS n_rows, count(error) AS n_with_error FROM (
  SELECT DISTINCT ON (response_id) 'office' AS source, response_id, http_status, attempts, error FROM office_responses
  UNION ALL
  SELECT DISTINCT ON (response_id) 'employee', response_id, http_status, attempts, error FROM employee_responses
  UNION ALL
  SELECT DISTINCT ON (response_id) 'training', response_id, http_status, attempts, error FROM training_responses)
GROUP BY ALL"""

CURRENT_RESPONSES_SQL = """SELECT c.kode_kantor, c.nip, c.response_id, c.seq, c.fetched_at, n.n_rows
FROM (SELECT * FROM training_responses WHERE http_status = 200
      QUALIFY row_number() OVER (PARTITION BY kode_kantor, nip ORDER BY seq DESC, response_id DESC) = 1) c
JOIN (SELECT kode_kantor, nip, count(DISTINCT response_id) AS n_rows FROM training_responses GROUP BY ALL) n
  ON n.kode_kantor = c.kode_kantor AND n.nip = c.nip"""

REFETCH_CHANGES_SQL = """WITH ok AS (
  SELECT DISTINCT ON (response_id) kode_kantor, nip, response_id, seq, body,
         CASE WHEN json_valid(body) THEN body::JSON END AS j
  FROM training_responses WHERE http_status = 200),
sized AS (SELECT *, CASE WHEN j IS NULL OR json_type(j) <> 'OBJECT' OR coalesce(json_type(j, '$.status'), '') <> 'OBJECT'
                         THEN 0 ELSE CAST(coalesce(json_array_length(j, '$.diklatPerPegawaiPerKantor'), 0) AS INTEGER) END AS n
          FROM ok)
SELECT kode_kantor, nip, count(DISTINCT body) AS n_versions, min(seq) AS first_seq, max(seq) AS last_seq,
       arg_min(n, (seq, response_id)) AS n_records_first, arg_max(n, (seq, response_id)) AS n_records_last
FROM sized GROUP BY kode_kantor, nip HAVING count(*) >= 2 AND count(DISTINCT body) >= 2"""
