"""Reports over the incoming records: participation, training load, tenure and coverage.

All of them aggregate with partial (map-side) aggregation first; distinct counts are
expanded by Spark into a (group, value) shuffle followed by a small per-group shuffle, so a
course or office holding a large share of the records never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from civload import settings
from civload.functions.responses import (
    EMPLOYEE_LIST, TRAINING_FIELDS, TRAINING_LIST, TRAINING_NUMERIC_FIELDS, envelope_is_found, json_envelope_schema,
    parse_json_response,
)
from civload.functions.text import blank_to_null, is_blank
from civload.plans import sql_parts as _S
from civload.plans.employees import incoming_with_agency, incoming_employees
from civload.plans.training import normalized_training
from civload.plans.records import employee_schema, training_source
from civload.sources.landing import TRAINING_REQUEST, current_responses
from civload.sources.tables import read_table

# Remark text that means "no certificate".
NO_CERTIFICATE = "-"


def course_participation(spark: SparkSession, root: str) -> DataFrame:
    """Distinct employees and records per stripped course name and start year."""
    recs = normalized_training(spark, root, ["nip"]).where(F.col("kursus").isNotNull())
    return recs.groupBy("kursus", F.year("start").alias("year")).agg(
        F.count_distinct("nip").alias("n_employees"), F.count(F.lit(1)).alias("n_records"))


def training_days_per_employee(spark: SparkSession, root: str) -> DataFrame:
    """Distinct sessions and their total days (end - start + 1, at least 0) per employee and year."""
    recs = normalized_training(spark, root, ["nip", "tahun", "lokasi"]).where(F.col("nip").isNotNull())
    sessions = recs.select("nip", "kursus", "start", "end", "tahun", "lokasi", "lama_pelatihan").distinct()
    days = F.coalesce(F.greatest(F.col("lama_pelatihan") + 1, F.lit(0)), F.lit(0))
    return sessions.groupBy("nip", F.year("start").alias("year")).agg(
        F.count(F.lit(1)).alias("n_sessions"), F.sum(days).cast("bigint").alias("total_days"))


def employee_training_history(spark: SparkSession, root: str) -> DataFrame:
    """Per employee: distinct courses ordered by their earliest start (no start last, ties by
    name), record count, and first and last start dates."""
    recs = normalized_training(spark, root, ["nip"]).where(F.col("nip").isNotNull() & F.col("kursus").isNotNull())
    per_course = recs.groupBy("nip", "kursus").agg(
        F.min("start").alias("first"), F.max("start").alias("last"), F.count(F.lit(1)).alias("n"))
    ordered = F.array_sort(F.collect_list(F.struct(
        F.col("first").isNull().alias("no_start"), F.col("first"), F.col("kursus"))))
    return per_course.groupBy("nip").agg(
        F.transform(ordered, lambda s: s["kursus"]).alias("courses"),
        F.sum("n").cast("bigint").alias("n_records"),
        F.to_date(F.min("first")).alias("first_start"),
        F.to_date(F.max("last")).alias("last_start"),
    )


def session_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Per month of start and place: distinct sessions and records."""
    recs = normalized_training(spark, root, ["tahun", "lokasi"]).where(F.col("start").isNotNull())
    return recs.groupBy(F.trunc("start", "month").alias("month"), "lokasi").agg(
        F.count_distinct(F.struct("kursus", "start", "end", "tahun")).alias("n_sessions"),
        F.count(F.lit(1)).alias("n_records"))


def certificate_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Share of records with a certificate remark (not blank, not '-') per stripped course name."""
    recs = normalized_training(spark, root, ["keterangan"]).where(F.col("kursus").isNotNull())
    k = F.col("keterangan")
    certified = k.isNotNull() & (k != F.lit(NO_CERTIFICATE))
    agg = recs.groupBy("kursus").agg(F.count(F.lit(1)).alias("n_records"),
                                     F.sum(F.when(certified, 1).otherwise(0)).cast("bigint").alias("n_certified"))
    return agg.select("kursus", "n_records", "n_certified",
                      (F.col("n_certified") / F.col("n_records")).alias("share"))


def top_courses_per_year(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The ``top`` courses with most distinct participants per source year text (rank 1-based,
    ties by name in code-point order)."""
    recs = normalized_training(spark, root, ["nip", "tahun"]).where(
        F.col("kursus").isNotNull() & F.col("tahun").isNotNull() & F.col("nip").isNotNull())
    per = recs.groupBy("tahun", "kursus").agg(F.count_distinct("nip").alias("n_employees"))
    w = Window.partitionBy("tahun").orderBy(F.col("n_employees").desc(), F.col("kursus"))
    return per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top) \
        .select("tahun", F.col("rank").cast("int"), "kursus", "n_employees")


def _records_as_maps(spark: SparkSession, root: str) -> DataFrame:
    """``records`` of each request's current training response, if found: every field sent, as text."""
    schema = json_envelope_schema(TRAINING_LIST, MapType(StringType(), StringType()))
    landing = read_table(spark, root, "training_responses").select(
        *TRAINING_REQUEST, "response_id", "seq", "http_status", parse_json_response(F.col("body"), schema).alias("env"))
    found_list = F.when(envelope_is_found(F.lit(""), F.col("env")), F.col("env")[TRAINING_LIST])
    return current_responses(landing, TRAINING_REQUEST).select(*TRAINING_REQUEST, found_list.alias("records"))


def duplicate_training_records(spark: SparkSession, root: str) -> DataFrame:
    """Requests whose current response repeats a record exactly, with list length and distinct count. All
    fields count, also those no load knows; an absent field equals null."""
    fields = lambda record: F.array_sort(F.map_entries(F.map_filter(record, lambda _, value: value.isNotNull())))
    counted = _records_as_maps(spark, root).select(
        *TRAINING_REQUEST, F.size("records").cast("bigint").alias("n_records"),
        F.size(F.array_distinct(F.transform("records", fields))).cast("bigint").alias("n_distinct"))
    return counted.where(F.col("n_distinct") < F.col("n_records"))


def approx_participants_per_course(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct participants per stripped course name."""
    recs = normalized_training(spark, root, ["nip"]).where(F.col("kursus").isNotNull() & F.col("nip").isNotNull())
    return recs.groupBy("kursus").agg(F.approx_count_distinct("nip", rsd).cast("double").alias("n_employees"))


def record_field_presence(spark: SparkSession, root: str) -> DataFrame:
    """For every field name seen in any training record: records without it, with JSON null,
    with blank text and filled. Bodies are parsed once, with the records as maps so unknown
    field names are seen too."""
    records = _records_as_maps(spark, root).select(F.explode("records").alias("rec"))
    # One more entry for each record counts them in the same aggregate.
    every = F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit("").alias("value")))
    entries = records.select(F.inline(F.concat(F.map_entries("rec"), every)).alias("field", "value"))
    per_field = entries.groupBy("field").agg(
        F.count(F.lit(1)).alias("n_present"),
        F.sum(F.when(F.col("value").isNull(), 1).otherwise(0)).alias("n_null"),
        F.sum(F.when(is_blank(F.col("value")), 1).otherwise(0)).alias("n_blank"))
    # One row for each field name, so a single window is small.
    total = F.max(F.when(F.col("field").isNull(), F.col("n_present"))).over(Window.partitionBy())
    return per_field.withColumn("n_records", total).where("field is not null").select(
        "field", (F.col("n_records") - F.col("n_present")).cast("bigint").alias("n_absent"),
        F.col("n_null").cast("bigint"), F.col("n_blank").cast("bigint"),
        (F.col("n_present") - F.col("n_null") - F.col("n_blank")).cast("bigint").alias("n_filled"))


def _training_years(spark: SparkSession, root: str) -> DataFrame:
    recs = normalized_training(spark, root, ["nip"]).where(F.col("nip").isNotNull() & F.col("start").isNotNull())
    return recs.select("nip", F.year("start").alias("year")).distinct()


def agency_training_coverage(spark: SparkSession, root: str, as_of: str = settings.AS_OF) -> DataFrame:
    """Per agency and year: headcount, employees with a training record starting that year, share."""
    emp = incoming_with_agency(spark, root, as_of, all_agencies=True).select(F.col("kode").alias("nip"), "instansi_id")
    headcount = emp.groupBy("instansi_id").agg(F.count(F.lit(1)).alias("n_employees"))
    trained = emp.join(_training_years(spark, root), ["nip"], "inner") \
        .groupBy("instansi_id", "year").agg(F.count_distinct("nip").alias("n_trained"))
    out = trained.join(headcount, trained["instansi_id"].eqNullSafe(headcount["instansi_id"]), "inner") \
        .select(trained["instansi_id"], "year", "n_employees", "n_trained")
    return out.select("instansi_id", F.col("year").cast("int"), "n_employees", "n_trained",
                      (F.col("n_trained") / F.col("n_employees")).alias("share"))


def agency_headcount(spark: SparkSession, root: str, as_of: str = settings.AS_OF) -> DataFrame:
    """Incoming employees per agency (both agencies of a doubly stored code count), mean and max tenure."""
    emp = incoming_with_agency(spark, root, as_of, all_agencies=True)
    return emp.groupBy("instansi_id").agg(
        F.count(F.lit(1)).alias("n_employees"),
        F.avg("masa_kerja").alias("mean_masa_kerja"),
        F.max("masa_kerja").alias("max_masa_kerja"))


def tenure_distribution(spark: SparkSession, root: str, as_of: str = settings.AS_OF) -> DataFrame:
    """Incoming employees per sex and five-year tenure band (band = lower bound; negatives -5)."""
    emp = incoming_employees(spark, root, as_of)
    band = (F.floor(F.col("masa_kerja") / F.lit(5)) * 5).cast("int")
    return emp.groupBy("jenis_kelamin", band.alias("band")).agg(F.count(F.lit(1)).alias("n_employees"))


def approx_tenure_median(spark: SparkSession, root: str, as_of: str = settings.AS_OF) -> DataFrame:
    """Approximate 50th and 90th percentile of tenure per agency (exact headcount)."""
    emp = incoming_with_agency(spark, root, as_of, all_agencies=True)
    q = F.percentile_approx("masa_kerja", [0.5, 0.9], 10000)
    return emp.groupBy("instansi_id").agg(F.count(F.lit(1)).alias("n_employees"), q.alias("_q")) \
        .select("instansi_id", "n_employees", F.col("_q")[0].cast("bigint").alias("p50"),
                F.col("_q")[1].cast("bigint").alias("p90"))


def training_hours_per_agency(spark: SparkSession, root: str, as_of: str = settings.AS_OF) -> DataFrame:
    """Training volume per agency and start year: records, records carrying lesson hours
    (jam_pelajaran), and their total. Exact copies of a record count once. Records join the incoming employees by number; an office
    stored under two agencies counts for the smaller id, no agency is its own group."""
    emp = incoming_with_agency(spark, root, as_of).select(F.col("kode").alias("nip"), "instansi_id")
    recs = normalized_training(spark, root).where(F.col("nip").isNotNull()) \
        .select(*TRAINING_FIELDS, "kursus_raw", "start", "jam_pelajaran").distinct() \
        .select("nip", F.year("start").alias("year"), "jam_pelajaran")
    joined = recs.join(emp, ["nip"], "inner")
    return joined.groupBy("instansi_id", F.col("year").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count("jam_pelajaran").alias("n_with_hours"),
        F.coalesce(F.sum("jam_pelajaran"), F.lit(0)).cast("bigint").alias("total_hours"))


def employee_office_moves(spark: SparkSession, root: str) -> DataFrame:
    """Employees who left one office and joined another between the first and the current successful
    answer to each employee request: the offices left and those joined. Someone listed in two offices
    all along has not moved."""
    landing = read_table(spark, root, "employee_responses").where(F.col("http_status") == 200)
    envelope = parse_json_response(F.col("body"), employee_schema(["nip", "kode_kantor"]))
    answers = landing.select("kode_kantor", "page", "seq", "response_id", envelope.alias("env")).withColumn(
        "records", F.when(envelope_is_found(F.lit(""), F.col("env")), F.col("env")[EMPLOYEE_LIST]))
    order = F.struct("seq", "response_id")
    rounds = answers.groupBy("kode_kantor", "page").agg(
        F.min_by(F.struct("records"), order)["records"].alias("first"), F.max_by(F.struct("records"), order)["records"].alias("now"))
    listed = rounds.select(F.explode("first").alias("r"), F.lit(True).alias("before")).union(
        rounds.select(F.explode("now"), F.lit(False)))
    offices = listed.select("before", blank_to_null(F.col("r.nip")).alias("nip"),
                            blank_to_null(F.col("r.kode_kantor")).alias("office")).where("nip is not null and office is not null")
    per_employee = offices.groupBy("nip").agg(F.collect_set(F.when(F.col("before"), F.col("office"))).alias("a"),
                                              F.collect_set(F.when(~F.col("before"), F.col("office"))).alias("b"))
    return per_employee.select("nip", F.array_sort(F.array_except("a", "b")).alias("left_offices"),
                               F.array_sort(F.array_except("b", "a")).alias("joined_offices")) \
        .where((F.size("left_offices") > 0) & (F.size("joined_offices") > 0))


def training_coverage_by_rank(spark: SparkSession, root: str, as_of: str = settings.AS_OF,
                              years: int = 3) -> DataFrame:
    """Per rank (golongan) of the incoming employees: headcount, employees with a training
    record starting in the ``years`` years before ``as_of``, and their share; NULL rank is its
    own group. Training records join by the record's employee number."""
    from civload.functions.dates import as_of_literal
    emp = incoming_employees(spark, root, as_of).select(F.col("kode").alias("nip"), "golongan")
    end = as_of_literal(as_of)
    start = F.add_months(end, -12 * years).cast("timestamp_ntz")
    recent = normalized_training(spark, root, ["nip"]).where(
        F.col("nip").isNotNull() & (F.col("start") >= start) & (F.col("start") < end)) \
        .select("nip").distinct().withColumn("_trained", F.lit(1))
    joined = emp.join(recent, ["nip"], "left")
    return joined.groupBy("golongan").agg(
        F.count(F.lit(1)).alias("n_employees"),
        F.coalesce(F.sum("_trained"), F.lit(0)).cast("bigint").alias("n_trained")) \
        .select("golongan", "n_employees", "n_trained", (F.col("n_trained") / F.col("n_employees")).alias("share"))


# ---------------------------------------------------------------- DuckDB reference SQL

_T = _S.TRAINING_RECORDS_SQL

COURSE_PARTICIPATION_SQL = f"""WITH {_T}
SELECT k AS kursus, CAST(year(s) AS INTEGER) AS year, count(DISTINCT nip) AS n_employees, count(*) AS n_records
FROM tr_norm WHERE k IS NOT NULL GROUP BY ALL"""

TRAINING_DAYS_PER_EMPLOYEE_SQL = f"""WITH {_T},
sess AS (SELECT DISTINCT nip, k, s, e, tahun, lokasi FROM tr_norm WHERE nip IS NOT NULL)
SELECT nip, CAST(year(s) AS INTEGER) AS year, count(*) AS n_sessions,
       CAST(sum(coalesce(greatest({_S.days('s', 'e')} + 1, 0), 0)) AS BIGINT) AS total_days
FROM sess GROUP BY ALL"""

EMPLOYEE_TRAINING_HISTORY_SQL = f"""WITH {_T},
pc AS (SELECT nip, k, min(s) AS first, max(s) AS last, count(*) AS n FROM tr_norm
       WHERE nip IS NOT NULL AND k IS NOT NULL GROUP BY nip, k)
SELECT nip, list(k ORDER BY first IS NULL, first, k) AS courses, CAST(sum(n) AS BIGINT) AS n_records,
       CAST(min(first) AS DATE) AS first_start, CAST(max(last) AS DATE) AS last_start
FROM pc GROUP BY nip"""

SESSION_CALENDAR_SQL = f"""WITH {_T}
SELECT CAST(date_trunc('month', s) AS DATE) AS month, lokasi,
       count(DISTINCT (k, s, e, tahun)) AS n_sessions, count(*) AS n_records
FROM tr_norm WHERE s IS NOT NULL GROUP BY ALL"""

CERTIFICATE_COVERAGE_SQL = f"""WITH {_T}
SELECT k AS kursus, count(*) AS n_records,
       CAST(sum(CASE WHEN keterangan IS NOT NULL AND keterangan <> '-' THEN 1 ELSE 0 END) AS BIGINT) AS n_certified,
       sum(CASE WHEN keterangan IS NOT NULL AND keterangan <> '-' THEN 1 ELSE 0 END) / count(*) AS share
FROM tr_norm WHERE k IS NOT NULL GROUP BY k"""

TOP_COURSES_PER_YEAR_SQL = f"""WITH {_T},
per AS (SELECT tahun, k AS kursus, count(DISTINCT nip) AS n_employees FROM tr_norm
        WHERE k IS NOT NULL AND tahun IS NOT NULL AND nip IS NOT NULL GROUP BY ALL)
SELECT tahun, CAST(row_number() OVER (PARTITION BY tahun ORDER BY n_employees DESC, kursus) AS INTEGER) AS rank,
       kursus, n_employees
FROM per QUALIFY rank <= 10"""

DUPLICATE_TRAINING_RECORDS_SQL = f"""WITH {_T},
per AS (SELECT request_office, request_nip, count(*) AS n FROM tr_rec GROUP BY request_office, request_nip, nip,
        kursus, mulai, selesai, tahun, lama, lokasi, keterangan, kelompok, sektor, jam_pelajaran)
SELECT request_office AS kode_kantor, request_nip AS nip, CAST(sum(n) AS BIGINT) AS n_records, count(*) AS n_distinct
FROM per GROUP BY ALL HAVING count(*) < sum(n)"""

AGENCY_HEADCOUNT_SQL = f"""WITH {_S.INCOMING_EMPLOYEES_SQL}
SELECT a.id AS instansi_id, count(*) AS n_employees, avg(l.masa_kerja) AS mean_masa_kerja,
       max(l.masa_kerja) AS max_masa_kerja
FROM emp_last l LEFT JOIN agencies a ON l.kode_kantor = a.kode GROUP BY a.id"""

TENURE_DISTRIBUTION_SQL = f"""WITH {_S.INCOMING_EMPLOYEES_SQL}
SELECT jenis_kelamin, CAST(floor(masa_kerja / 5) * 5 AS INTEGER) AS band, count(*) AS n_employees
FROM emp_last GROUP BY ALL"""

AGENCY_TRAINING_COVERAGE_SQL = f"""WITH {_S.INCOMING_EMPLOYEES_SQL}, {_T},
emp AS (SELECT l.nip, a.id AS instansi_id FROM emp_last l LEFT JOIN agencies a ON l.kode_kantor = a.kode),
hc AS (SELECT instansi_id, count(*) AS n_employees FROM emp GROUP BY instansi_id),
yrs AS (SELECT DISTINCT nip, CAST(year(s) AS INTEGER) AS year FROM tr_norm WHERE nip IS NOT NULL AND s IS NOT NULL),
tr AS (SELECT e.instansi_id, y.year, count(DISTINCT e.nip) AS n_trained FROM emp e JOIN yrs y ON e.nip = y.nip GROUP BY ALL)
SELECT t.instansi_id, t.year, h.n_employees, t.n_trained, t.n_trained / h.n_employees AS share
FROM tr t JOIN hc h ON t.instansi_id IS NOT DISTINCT FROM h.instansi_id"""

TRAINING_HOURS_PER_AGENCY_SQL = f"""WITH {_S.INCOMING_EMPLOYEES_SQL}, {_T},
emp AS (SELECT l.nip, (SELECT min(id) FROM agencies a WHERE a.kode = l.kode_kantor) AS instansi_id FROM emp_last l)
SELECT e.instansi_id, CAST(year(n.s) AS INTEGER) AS year, count(*) AS n_records,
       count(n.jam_pelajaran) AS n_with_hours, CAST(coalesce(sum(n.jam_pelajaran), 0) AS BIGINT) AS total_hours
FROM (SELECT DISTINCT {', '.join(TRAINING_FIELDS)}, s, jam_pelajaran FROM tr_norm) n
JOIN emp e ON e.nip = n.nip WHERE n.nip IS NOT NULL GROUP BY ALL"""

EMPLOYEE_OFFICE_MOVES_SQL = f"""WITH ok AS (
  SELECT DISTINCT ON (response_id) response_id, kode_kantor, page, seq,
         CASE WHEN json_valid(body) THEN body::JSON END AS j
  FROM employee_responses WHERE http_status = 200),
ends AS (SELECT j, true AS before FROM ok QUALIFY row_number() OVER (PARTITION BY kode_kantor, page ORDER BY seq, response_id) = 1
  UNION ALL
  SELECT j, false FROM ok QUALIFY row_number() OVER (PARTITION BY kode_kantor, page ORDER BY seq DESC, response_id DESC) = 1),
items AS (SELECT before, unnest(CAST(j->'$.dataPegawaiPerKantor' AS JSON[])) AS r FROM ends
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.status') = 'OBJECT' AND j->>'$.status.statusCode' = '1'),
recs AS (SELECT DISTINCT before, {_S.nb("r->>'nip'")} AS nip, {_S.nb("r->>'kode_kantor'")} AS office FROM items),
gone AS (SELECT nip, list(office ORDER BY office) AS left_offices FROM recs a WHERE before AND nip IS NOT NULL AND office IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM recs b WHERE NOT b.before AND b.nip = a.nip AND b.office = a.office) GROUP BY nip),
come AS (SELECT nip, list(office ORDER BY office) AS joined_offices FROM recs a WHERE NOT before AND nip IS NOT NULL AND office IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM recs b WHERE b.before AND b.nip = a.nip AND b.office = a.office) GROUP BY nip)
SELECT nip, left_offices, joined_offices FROM gone JOIN come USING (nip)"""

RECORD_FIELD_PRESENCE_SQL = f"""WITH {_T},
kv AS (SELECT f AS field, json_type(r, '$."' || f || '"') AS ty, json_extract_string(r, '$."' || f || '"') AS v
       FROM (SELECT r, unnest(json_keys(r)) AS f FROM tr_items)),
n AS (SELECT count(*) AS n FROM tr_items)
SELECT field, CAST((SELECT n FROM n) - count(*) AS BIGINT) AS n_absent,
       CAST(sum(CASE WHEN ty = 'NULL' THEN 1 ELSE 0 END) AS BIGINT) AS n_null,
       CAST(sum(CASE WHEN ty <> 'NULL' AND {_S.blank('v')} THEN 1 ELSE 0 END) AS BIGINT) AS n_blank,
       CAST(sum(CASE WHEN ty <> 'NULL' AND NOT {_S.blank('v')} THEN 1 ELSE 0 END) AS BIGINT) AS n_filled
FROM kv GROUP BY field"""

TRAINING_COVERAGE_BY_RANK_SQL = f"""WITH {_S.INCOMING_EMPLOYEES_SQL}, {_T},
recent AS (SELECT DISTINCT nip FROM tr_norm WHERE nip IS NOT NULL
           AND s >= TIMESTAMP '{settings.AS_OF}' - INTERVAL 3 YEAR AND s < TIMESTAMP '{settings.AS_OF}')
SELECT l.golongan, count(*) AS n_employees, count(r.nip) AS n_trained, count(r.nip) / count(*) AS share
FROM emp_last l LEFT JOIN recent r ON r.nip = l.nip GROUP BY l.golongan"""
