"""Parsed records of the current responses: offices, employees and training records.

Every downstream plan starts here. Each function picks the current response per request
(highest seq among HTTP 200 rows), parses its body once against a declared envelope schema,
and flattens the record list with 0-based positions. Bodies that do not parse are routed to
a reject table with a reason instead of failing the run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civload.functions import responses as R
from civload.functions.text import blank_to_null_columns
from civload.plans import sql_parts as _S
from civload.session import new_work_dir
from civload.sources.landing import (
    EMPLOYEE_REQUEST, OFFICE_REQUEST, TRAINING_REQUEST, current_responses, read_landing,
)
from civload.sources.tables import write_snapshot



def employee_schema(fields: list[str] = R.EMPLOYEE_FIELDS) -> StructType:
    """Employee envelope schema reading only the given record fields (at least one). Every
    employee field is text, which takes any JSON value, so the choice of fields never changes
    which bodies are rejected or found."""
    unknown = sorted(set(fields) - set(R.EMPLOYEE_FIELDS))
    if unknown or not fields:
        raise ValueError(f"need known employee record fields, got: {sorted(fields)}")
    keep = [f for f in R.EMPLOYEE_FIELDS if f in set(fields)]
    return R.json_envelope_schema(R.EMPLOYEE_LIST, R.record_struct(keep))


EMPLOYEE_SCHEMA = employee_schema()
# For jobs that only count records or read the status.
EMPLOYEE_COUNT_SCHEMA = employee_schema(["nip"])


def training_schema(fields: list[str] = R.TRAINING_FIELDS) -> StructType:
    """Training envelope schema reading only the given text fields of each record.

    The JSON reader skips undeclared fields without building values, so a job that uses two
    fields parses far less per body. The choice of fields never changes which bodies are
    rejected or found, as text takes any JSON value. The hour count is always read."""
    unknown = sorted(set(fields) - set(R.TRAINING_FIELDS))
    if unknown:
        raise ValueError(f"not training record fields: {unknown}")
    keep = [f for f in R.TRAINING_FIELDS if f in set(fields)]
    return R.json_envelope_schema(R.TRAINING_LIST, R.record_struct([*keep, *R.TRAINING_NUMERIC_FIELDS]))


TRAINING_SCHEMA = training_schema()
# For jobs that only count records or read the status.
TRAINING_COUNT_SCHEMA = training_schema([])
OFFICE_SCHEMA = R.soap_envelope_schema()

# Landing columns the parsers need; the rest (fetch time, attempts, error) is never read.
PARSE_COLUMNS = ["response_id", "seq", "http_status", "body"]


def _parsed(landing: DataFrame, keys: list[str], envelope: Column) -> DataFrame:
    """Landing rows with their parsed envelope instead of the body, so that choosing the current
    response shuffles only what was parsed. ``answer`` is NULL where there was no body."""
    return landing.select(*keys, "response_id", "seq", "http_status",
                          F.when(F.col("body").isNotNull(), F.lit("")).alias("answer"), envelope.alias("env"))


# ---------------------------------------------------------------- offices (SOAP)

def parsed_office_responses(spark: SparkSession, root: str) -> DataFrame:
    """Current office response per unit with its parsed envelope."""
    landing = read_landing(spark, root, "office_responses").select(*PARSE_COLUMNS, *OFFICE_REQUEST)
    parsed = _parsed(landing, OFFICE_REQUEST, R.parse_soap_response(F.col("body"), OFFICE_SCHEMA))
    return current_responses(parsed, OFFICE_REQUEST).withColumnRenamed("kode_unit", "request_unit")


def _office_items_col():
    return F.col("env")["Body"][R.OFFICE_RESPONSE_ELEMENT][R.OFFICE_ITEM_ELEMENT]


def office_items(spark: SparkSession, root: str) -> DataFrame:
    """One row per office item of each unit's current response; duplicates kept, nothing trimmed."""
    parsed = parsed_office_responses(spark, root)
    return R.explode_records(parsed, _office_items_col(), ["request_unit"])


def office_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Current office responses whose body is not a SOAP envelope, with the reason."""
    parsed = parsed_office_responses(spark, root)
    env = F.col("env")
    reason = (
        F.when(F.col("answer").isNull(), "empty_body")
        .when(env.isNull() | env[R.CORRUPT_FIELD].isNotNull(), "not_xml")
        .when(env["Body"].isNull(), "not_soap_envelope")
    )
    tagged = parsed.select("request_unit", "response_id", "seq", reason.alias("reason"))
    return R.rows_where(tagged, F.col("reason").isNotNull(), ["request_unit", "response_id", "seq", "reason"])


def office_directory(spark: SparkSession, root: str) -> DataFrame:
    """Offices listed by the current SOAP office responses, one row per item; unparseable
    bodies go to a reject table written next to the run's other snapshots."""
    write_snapshot(office_rejects(spark, root), f"{new_work_dir(spark, 'office_rejects')}/rejects")
    return office_items(spark, root).select(
        "request_unit", "pos", "kode_unit", "nama_kantor", "kode_kantor")


def listed_offices(spark: SparkSession, root: str) -> DataFrame:
    """Distinct office codes listed by the current office responses."""
    return office_items(spark, root).select("kode_kantor").where(F.col("kode_kantor").isNotNull()).distinct()


# ---------------------------------------------------------------- JSON record lists

def _records(parsed: DataFrame, keys: list[str], list_field: str) -> DataFrame:
    body, env = F.col("answer"), F.col("env")
    found_list = F.when(R.envelope_is_found(body, env), env[list_field])
    return parsed.select(*keys, "response_id", "seq", F.posexplode(found_list).alias("pos", "_rec")) \
        .select(*keys, "response_id", "seq", F.col("pos").cast("int").alias("pos"), "_rec.*") \
        .withColumns({f: R.whole_number(F.col(f)) for f in R.TRAINING_NUMERIC_FIELDS if list_field == R.TRAINING_LIST})


def _json_rejects(parsed: DataFrame, keys: list[str]) -> DataFrame:
    body, env = F.col("answer"), F.col("env")
    reason = (
        F.when(body.isNull(), "empty_body")
        .when(env.isNull() | env[R.CORRUPT_FIELD].isNotNull(), "not_json")
        .when(env["status"].isNull(), "no_status")
    )
    tagged = parsed.select(*keys, "response_id", "seq", reason.alias("reason"))
    return R.rows_where(tagged, F.col("reason").isNotNull(), [*keys, "response_id", "seq", "reason"])


def parsed_employee_responses(spark: SparkSession, root: str, current: DataFrame | None = None) -> DataFrame:
    """Current employee responses (or the given ones) with their parsed envelope."""
    envelope = R.parse_json_response(F.col("body"), EMPLOYEE_SCHEMA)
    if current is not None:
        return _parsed(current.withColumn("http_status", F.lit(200)), EMPLOYEE_REQUEST, envelope)
    landing = read_landing(spark, root, "employee_responses").select(*PARSE_COLUMNS, *EMPLOYEE_REQUEST)
    return current_responses(_parsed(landing, EMPLOYEE_REQUEST, envelope), EMPLOYEE_REQUEST)


def employee_source(spark: SparkSession, root: str, current: DataFrame | None = None) -> DataFrame:
    """Flat employee records with request_office, page, response_id, seq, pos and raw fields."""
    return records_of_employees(parsed_employee_responses(spark, root, current))


def records_of_employees(parsed: DataFrame) -> DataFrame:
    """The flat records of parsed employee responses."""
    return _records(parsed.withColumnRenamed("kode_kantor", "request_office"), ["request_office", "page"], R.EMPLOYEE_LIST)


def employee_rejected_bodies(spark: SparkSession, root: str) -> DataFrame:
    parsed = parsed_employee_responses(spark, root).withColumnRenamed("kode_kantor", "request_office")
    return _json_rejects(parsed, ["request_office", "page"])


def employee_records(spark: SparkSession, root: str) -> DataFrame:
    """Flat employee records of the current responses, every field as the exact text sent;
    bodies that are not JSON are written to a reject table."""
    write_snapshot(employee_rejected_bodies(spark, root), f"{new_work_dir(spark, 'employee_rejects')}/rejects")
    return employee_source(spark, root).select("request_office", "page", "pos", "seq", *R.EMPLOYEE_FIELDS)


def clean_employee_source(spark: SparkSession, root: str, current: DataFrame | None = None) -> DataFrame:
    """Employee records with blank text as NULL in every field (request keys untouched)."""
    return blank_to_null_columns(employee_source(spark, root, current), R.EMPLOYEE_FIELDS)


def parsed_training_responses(spark: SparkSession, root: str, fields: list[str] = R.TRAINING_FIELDS,
                              landing: DataFrame | None = None, per: tuple[str, ...] = ()) -> DataFrame:
    """Current training responses with their envelope parsed for the given record fields.

    ``landing`` gives other landing rows than the stored ones; each value of its columns ``per`` has current
    responses of its own."""
    landing = landing if landing is not None else read_landing(spark, root, "training_responses")
    parsed = _parsed(landing.select(*PARSE_COLUMNS, *TRAINING_REQUEST, *per), [*TRAINING_REQUEST, *per],
                     R.parse_json_response(F.col("body"), training_schema(fields)))
    return current_responses(parsed, [*TRAINING_REQUEST, *per]) \
        .withColumnRenamed("kode_kantor", "request_office").withColumnRenamed("nip", "request_nip")


def training_source(spark: SparkSession, root: str, fields: list[str] = R.TRAINING_FIELDS,
                    landing: DataFrame | None = None, per: tuple[str, ...] = ()) -> DataFrame:
    """Flat training records with request_office, request_nip, response_id, seq, pos, the given
    text fields (all by default) and jam_pelajaran."""
    return _records(parsed_training_responses(spark, root, fields, landing, per), ["request_office", "request_nip", *per],
                    R.TRAINING_LIST)


def training_rejected_bodies(spark: SparkSession, root: str) -> DataFrame:
    return _json_rejects(parsed_training_responses(spark, root, []), ["request_office", "request_nip"])


def training_records(spark: SparkSession, root: str) -> DataFrame:
    """Flat training records of the current responses, text exact, jam_pelajaran as a number;
    bodies that are not JSON are written to a reject table."""
    write_snapshot(training_rejected_bodies(spark, root), f"{new_work_dir(spark, 'training_rejects')}/rejects")
    return training_source(spark, root).select(
        "request_office", "request_nip", "pos", *R.TRAINING_FIELDS, *R.TRAINING_NUMERIC_FIELDS)


def clean_training_source(spark: SparkSession, root: str, fields: list[str] = R.TRAINING_FIELDS,
                          landing: DataFrame | None = None, per: tuple[str, ...] = ()) -> DataFrame:
    """Training records with blank text as NULL in every text field read."""
    src = training_source(spark, root, fields, landing, per)
    return blank_to_null_columns(src, [f for f in R.TRAINING_FIELDS if f in src.columns])


# ---------------------------------------------------------------- DuckDB reference SQL

EMPLOYEE_RECORDS_SQL = f"""WITH {_S.EMPLOYEE_RECORDS_SQL}
SELECT request_office, page, pos, seq, {', '.join(R.EMPLOYEE_FIELDS)} FROM emp_rec"""

TRAINING_RECORDS_SQL = f"""WITH {_S.TRAINING_RECORDS_SQL}
SELECT request_office, request_nip, pos, {', '.join(R.TRAINING_FIELDS)}, jam_pelajaran FROM tr_rec"""
