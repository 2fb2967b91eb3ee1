"""Building blocks of the DuckDB reference SQL that tests compare the Spark plans with.

The reference SQL restates each rule independently of the Spark code: JSON is read with
DuckDB's JSON functions, current responses are chosen with a window, and the text and date
rules are written as SQL expressions below.
"""

from __future__ import annotations

from civload import settings
from civload.functions.dates import MAX_YEAR, MIN_YEAR
from civload.functions.responses import EMPLOYEE_FIELDS, EMPLOYEE_LIST, TRAINING_FIELDS, TRAINING_LIST
from civload.functions.text import BLANK_PATTERN

# yyyy-MM-dd with an optional time of day that exists on a clock.
ISO_DATE_SQL_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"


def blank(x: str) -> str:
    return f"regexp_matches({x}, '{BLANK_PATTERN}')"


def nb(x: str) -> str:
    """Blank text to NULL."""
    return f"(CASE WHEN NOT {blank(x)} THEN {x} END)"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^[0-9]+', '')"


def ts(x: str) -> str:
    """Lenient parse of yyyy-MM-dd[ HH:mm:ss] with the year range."""
    return (f"(CASE WHEN regexp_matches({x}, '{ISO_DATE_SQL_PATTERN}') "
            f"AND year(try_cast({x} AS TIMESTAMP)) BETWEEN {MIN_YEAR} AND {MAX_YEAR} "
            f"THEN try_cast({x} AS TIMESTAMP) END)")


def bad_date(x: str) -> str:
    return f"({x} IS NOT NULL AND NOT {blank(x)} AND {ts(x)} IS NULL)"


def days(s: str, e: str) -> str:
    return f"CAST(floor(date_diff('second', {s}, {e}) / 86400) AS BIGINT)"


def tenure(s: str) -> str:
    return (f"coalesce(CAST(trunc(date_diff('second', {s}, TIMESTAMP '{settings.AS_OF}') "
            f"/ {settings.SECONDS_PER_MEAN_YEAR}) AS BIGINT), 0)")


def _records_cte(prefix: str, table: str, keys: list[str], renames: dict[str, str], list_field: str,
                 fields: list[str], numeric: list[str]) -> str:
    key_list = ", ".join(keys)
    out_keys = ", ".join(f"{k} AS {renames.get(k, k)}" for k in keys)
    names = ", ".join(renames.get(k, k) for k in keys)
    cols = ", ".join([f"r->>'{f}' AS {f}" for f in fields] +
                     [f"CAST(r->>'{f}' AS BIGINT) AS {f}" for f in numeric])
    return f"""{prefix}_cur AS (
  SELECT * FROM {table} WHERE http_status = 200
  QUALIFY row_number() OVER (PARTITION BY {key_list} ORDER BY seq DESC, response_id DESC) = 1),
{prefix}_env AS (
  SELECT {out_keys}, seq, response_id, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM {prefix}_cur),
{prefix}_lists AS (
  SELECT {names}, seq, response_id, CAST(j->'$.{list_field}' AS JSON[]) AS l FROM {prefix}_env
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.status') = 'OBJECT' AND j->>'$.status.statusCode' = '1'),
{prefix}_items AS (
  SELECT {names}, seq, response_id, CAST(generate_subscripts(l, 1) - 1 AS INTEGER) AS pos, unnest(l) AS r
  FROM {prefix}_lists),
{prefix}_rec AS (SELECT {names}, seq, response_id, pos, {cols} FROM {prefix}_items)"""


# CTEs emp_rec(request_office, page, seq, response_id, pos, <employee fields>) over the current
# employee responses, and emp_clean with blank text as NULL.
EMPLOYEE_RECORDS_SQL = _records_cte(
    "emp", "employee_responses", ["kode_kantor", "page"], {"kode_kantor": "request_office"},
    EMPLOYEE_LIST, EMPLOYEE_FIELDS, []) + ",\nemp_clean AS (SELECT request_office, page, seq, response_id, pos, " + \
    ", ".join(f"{nb(f)} AS {f}" for f in EMPLOYEE_FIELDS) + " FROM emp_rec)"

# Accepted employee records (non-NULL nip, no bad hire date) and the last one per nip.
INCOMING_EMPLOYEES_SQL = EMPLOYEE_RECORDS_SQL + f""",
emp_ok AS (SELECT * FROM emp_clean WHERE nip IS NOT NULL AND NOT {bad_date('tmt_cpns')}),
emp_last AS (SELECT *, {tenure(ts('tmt_cpns'))} AS masa_kerja FROM emp_ok
  QUALIFY row_number() OVER (PARTITION BY nip ORDER BY seq DESC, pos DESC, request_office DESC, page DESC) = 1)"""

# CTEs tr_rec(request_office, request_nip, seq, response_id, pos, <training fields>) and
# tr_norm: blank text NULL, k the stripped course name, s and e the parsed start and end.
TRAINING_RECORDS_SQL = _records_cte(
    "tr", "training_responses", ["kode_kantor", "nip"], {"kode_kantor": "request_office", "nip": "request_nip"},
    TRAINING_LIST, TRAINING_FIELDS, ["jam_pelajaran"]) + ",\ntr_clean AS (SELECT request_office, request_nip, seq, " \
    "response_id, pos, " + ", ".join(f"{nb(f)} AS {f}" for f in TRAINING_FIELDS) + ", jam_pelajaran FROM tr_rec)" + \
    f""",
tr_norm AS (SELECT *, {strip('kursus')} AS k, {ts('mulai')} AS s, {ts('selesai')} AS e FROM tr_clean)"""
