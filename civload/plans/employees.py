"""The employee load and the views around it.

Source: records of the current employee responses (one response per office and page).
Blank text becomes NULL. Records without an employee number, or with a hire date that is
present but not a real yyyy-MM-dd[ HH:mm:ss] date, are quarantined with a reason. Each
remaining employee number keeps its last record by (seq, array position). The load adds
the agency id by office code, years of service, status and load date, and upserts by
employee number into the stored employees table, writing the new state as a snapshot.
"""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civload import settings
from civload.functions.dates import as_of_literal, is_bad_date_text, parse_timestamp_lenient, tenure_years
from civload.functions.responses import EMPLOYEE_FIELDS, EMPLOYEE_LIST, envelope_is_found
from civload.functions.text import blank_to_null, blank_to_null_columns, is_blank
from civload.operators.cleaning import reject_reason, split_rejects
from civload.operators.ids import assign_ids, max_id
from civload.operators.lookups import enrich_agency as join_agency, existing_keys, new_keys
from civload.operators.merge import CHANGE, classify_changes, last_per_key, upsert
from civload.plans import sql_parts as _S
from civload.plans.records import clean_employee_source, employee_source, parsed_employee_responses, records_of_employees
from civload.session import new_work_dir
from civload.sources.keyed_tables import write_by_key
from civload.sources.landing import require_record_fields
from civload.sources.tables import read_table, scan_lookup, write_counted, write_snapshot

log = logging.getLogger(__name__)

# Source fields the employee table does not store: unit, office, position and their dates.
DROPPED_FIELDS = [
    "unit", "kode_unit", "kode_unit_lama", "kantor", "kode_kantor", "kode_kantor_lama",
    "jabatan_struktural", "tmt_jabatan_struktural", "jabatan_fungsional", "tmt_jabatan_fungsional",
    "tmt_cpns", "tmt_pns",
]
# Source fields stored as sent (after blank to NULL).
PASSED_FIELDS = [
    "nama", "gelar_depan", "gelar_belakang", "tempat_lahir", "tanggal_lahir", "jenis_kelamin",
    "golongan", "pendidikan_terakhir",
]
EMPLOYEE_COLUMNS = ["id", "kode", *PASSED_FIELDS, "status", "last_updated", "instansi_id", "masa_kerja"]
COMPARED_COLUMNS = [*PASSED_FIELDS, "status", "instansi_id", "masa_kerja"]

MISSING_NIP = "missing_nip"
BAD_HIRE_DATE = "bad_hire_date"


# ---------------------------------------------------------------- building blocks

def agency_lookup(spark: SparkSession, root: str) -> DataFrame:
    """The stored agency table as the load's lookup: instansi_id by office code, repeats kept."""
    return scan_lookup(spark, root, "agencies", {"id": "instansi_id", "kode": "kode_kantor"})


def single_agency_lookup(spark: SparkSession, root: str) -> DataFrame:
    """One agency per office code: where a code is stored twice, the smallest id."""
    return agency_lookup(spark, root).where(F.col("kode_kantor").isNotNull()) \
        .groupBy("kode_kantor").agg(F.min("instansi_id").alias("instansi_id"))


def _reject_rules():
    return [
        (MISSING_NIP, F.col("nip").isNull()),
        (BAD_HIRE_DATE, F.col("tmt_cpns").isNotNull() & parse_timestamp_lenient(F.col("tmt_cpns")).isNull()),
    ]


def _with_load_columns(df: DataFrame, as_of: str, load_date: str) -> DataFrame:
    hire = parse_timestamp_lenient(F.col("tmt_cpns"))
    return df.withColumns({
        "masa_kerja": tenure_years(hire, as_of_literal(as_of)),
        "status": F.lit(settings.EMPLOYEE_STATUS),
        "last_updated": F.lit(load_date).cast("date"),
    })


def accepted_and_rejected(spark: SparkSession, root: str,
                          current: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Clean employee records split into (accepted, rejected with reject_reason)."""
    return split_rejects(clean_employee_source(spark, root, current), _reject_rules())


def incoming_from_clean(clean: DataFrame, as_of: str = settings.AS_OF,
                        load_date: str = settings.LOAD_DATE) -> DataFrame:
    """Last accepted record per employee number of clean records, with load columns."""
    accepted, _ = split_rejects(clean, _reject_rules())
    last = last_per_key(accepted.select("nip", "seq", "pos", "request_office", "page", "kode_kantor",
                                        "tmt_cpns", *PASSED_FIELDS),
                        ["nip"], ["seq", "pos", "request_office", "page"])
    return _with_load_columns(last, as_of, load_date).withColumnRenamed("nip", "kode")


def incoming_employees(spark: SparkSession, root: str, as_of: str = settings.AS_OF,
                       load_date: str = settings.LOAD_DATE, current: DataFrame | None = None) -> DataFrame:
    """The rows the load applies: last accepted record per employee number by (seq, position),
    with status, load date and years of service (no agency yet). Column kode is the nip."""
    return incoming_from_clean(clean_employee_source(spark, root, current), as_of, load_date)


def incoming_with_agency(spark: SparkSession, root: str, as_of: str = settings.AS_OF,
                         load_date: str = settings.LOAD_DATE, all_agencies: bool = False,
                         current: DataFrame | None = None) -> DataFrame:
    """Incoming rows with instansi_id; with ``all_agencies`` a code stored twice gives two rows,
    otherwise the smallest agency id is chosen so every employee gets one row."""
    inc = incoming_employees(spark, root, as_of, load_date, current)
    lookup = agency_lookup(spark, root) if all_agencies else single_agency_lookup(spark, root)
    return join_agency(inc, lookup)


# ---------------------------------------------------------------- record-level views

def enrich_agency(spark: SparkSession, root: str) -> DataFrame:
    """Every current employee record with the agency id of its own office code (exact text);
    no agency gives NULL, two agencies give two rows."""
    recs = employee_source(spark, root).select("request_office", "page", "pos", "nip", "kode_kantor")
    return join_agency(recs, agency_lookup(spark, root)).select(
        "request_office", "page", "pos", "nip", "kode_kantor", "instansi_id")


def tenure_years_view(spark: SparkSession, root: str, as_of: str = settings.AS_OF) -> DataFrame:
    """Years of service per current employee record; invalid hire dates give NULL and valid=false."""
    recs = employee_source(spark, root)
    t = F.col("tmt_cpns")
    bad = is_bad_date_text(t)
    years = tenure_years(parse_timestamp_lenient(t), as_of_literal(as_of))
    return recs.select("request_office", "page", "pos", "nip", "tmt_cpns",
                       F.when(bad, F.lit(None).cast("bigint")).otherwise(years).alias("masa_kerja"),
                       (~bad).alias("valid"))


def hire_date_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Current employee records whose hire date text is present, not blank and not a valid date."""
    recs = employee_source(spark, root)
    return recs.where(is_bad_date_text(F.col("tmt_cpns"))).select(
        "request_office", "page", "pos", "nip", "tmt_cpns", F.lit(BAD_HIRE_DATE).alias("reason"))


def employee_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Records the employee load cannot store, with raw nip and tmt_cpns and the reason."""
    recs = employee_source(spark, root)
    nip, t = F.col("nip"), F.col("tmt_cpns")
    reason = reject_reason([(MISSING_NIP, nip.isNull() | is_blank(nip)), (BAD_HIRE_DATE, is_bad_date_text(t))])
    return recs.select("request_office", "page", "pos", "nip", "tmt_cpns", reason.alias("reason")) \
        .where(F.col("reason").isNotNull())


def reject_employee_rows(spark: SparkSession, root: str) -> DataFrame:
    """Write the employee quarantine table to a new snapshot and return it."""
    return write_snapshot(employee_rejects(spark, root), f"{new_work_dir(spark, 'employee_rejects')}/rejects")


def prepare_employees(spark: SparkSession, root: str, as_of: str = settings.AS_OF,
                      load_date: str = settings.LOAD_DATE, out_dir: str | None = None) -> DataFrame:
    """Current employee records shaped for the target, one row per record and matching agency,
    without deduplication; records with an invalid hire date go to a quarantine table instead,
    ``rejects`` under ``out_dir``."""
    require_record_fields(read_table(spark, root, "employee_responses"), EMPLOYEE_LIST, DROPPED_FIELDS)
    clean = clean_employee_source(spark, root)
    write_snapshot(hire_date_rejects(spark, root), f"{out_dir or new_work_dir(spark, 'prepare_employees')}/rejects")
    bad = F.col("tmt_cpns").isNotNull() & parse_timestamp_lenient(F.col("tmt_cpns")).isNull()
    kept = _with_load_columns(clean.where(~bad), as_of, load_date)
    enriched = join_agency(kept, agency_lookup(spark, root))
    return enriched.select(F.col("nip").alias("kode"), *PASSED_FIELDS, "instansi_id", "masa_kerja",
                           "status", "last_updated")


def employee_load_preview(spark: SparkSession, root: str, as_of: str = settings.AS_OF,
                          load_date: str = settings.LOAD_DATE) -> DataFrame:
    """Which records this load would insert, update or reject, with agency and years of service."""
    clean = clean_employee_source(spark, root)
    t = F.col("tmt_cpns")
    bad = t.isNotNull() & parse_timestamp_lenient(t).isNull()
    shaped = _with_load_columns(clean, as_of, load_date).withColumn(
        "masa_kerja", F.when(bad, F.lit(None).cast("bigint")).otherwise(F.col("masa_kerja")))
    enriched = join_agency(shaped, agency_lookup(spark, root))
    stored = read_table(spark, root, "employees").select(F.col("kode").alias("nip"))
    labelled = classify_changes(enriched, stored, ["nip"])
    action = F.when(F.col("nip").isNull() | bad, "reject").otherwise(F.col("action"))
    return labelled.select(F.col("nip").alias("kode"), "nama", "instansi_id", "masa_kerja", "status",
                           "last_updated", action.alias("action"))


def _records_with_nip(spark: SparkSession, root: str) -> DataFrame:
    recs = employee_source(spark, root)
    return recs.select("request_office", "page", "pos", blank_to_null(F.col("nip")).alias("nip")) \
        .where(F.col("nip").isNotNull())


def existing_employees(spark: SparkSession, root: str) -> DataFrame:
    """Current records whose employee number is already stored (exact text)."""
    stored = scan_lookup(spark, root, "employees", {"kode": "nip"})
    return existing_keys(_records_with_nip(spark, root), stored, ["nip"]).select("request_office", "page", "pos", "nip")


def new_employees(spark: SparkSession, root: str) -> DataFrame:
    """Current records with a non-NULL employee number that is not stored yet."""
    stored = scan_lookup(spark, root, "employees", {"kode": "nip"})
    return new_keys(_records_with_nip(spark, root), stored, ["nip"]).select("request_office", "page", "pos", "nip")


def classify_employee_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each incoming employee number labelled insert or update against the stored table."""
    per_nip = _records_with_nip(spark, root).groupBy("nip").agg(F.count(F.lit(1)).alias("n_records"))
    stored = read_table(spark, root, "employees").select(F.col("kode").alias("nip"))
    return classify_changes(per_nip, stored, ["nip"]).select("nip", "action", "n_records")


def assign_employee_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids for new employee numbers: the largest stored id plus 1, 2, ... in employee-number order."""
    accepted_or_missing_date = clean_employee_source(spark, root).where(
        F.col("nip").isNotNull()
        & ~(F.col("tmt_cpns").isNotNull() & parse_timestamp_lenient(F.col("tmt_cpns")).isNull()))
    employees = read_table(spark, root, "employees")
    new = accepted_or_missing_date.select("nip").distinct() \
        .join(employees.select(F.col("kode").alias("nip")), ["nip"], "left_anti")
    return assign_ids(new, ["nip"], max_id(employees)).select("nip", "id")


# ---------------------------------------------------------------- the load

def employee_merge(spark: SparkSession, root: str, employees: DataFrame, as_of: str = settings.AS_OF,
                   load_date: str = settings.LOAD_DATE, incoming: DataFrame | None = None) -> tuple[DataFrame, dict]:
    """The new employees state (lazy, with a ``_change`` column) for a given stored table."""
    inc = incoming if incoming is not None else incoming_with_agency(spark, root, as_of, load_date)
    inc = inc.select("kode", *PASSED_FIELDS, "status", "last_updated", "instansi_id", "masa_kerja")
    return upsert(inc, employees.select(*EMPLOYEE_COLUMNS), ["kode"])


def affected_rows(winners: DataFrame, affected: DataFrame, base: DataFrame, earlier: DataFrame, id_mark: int) -> DataFrame:
    """The rows that the ``affected`` employee numbers (``kode``, distinct) have after a batch of a continuous load.

    ``base`` is the stored table before the first batch, ``earlier`` what earlier batches left of the affected
    numbers, and ``winners`` their current winning records (kode plus supplied columns). Stored rows take their
    winner's values, or go back to their stored ones when it has none any more. Numbers new to the stored table
    keep the id they got earlier, or get a new one above ``id_mark``. A number that is left without any row gives
    one marked ``gone``."""
    supplied = [c for c in EMPLOYEE_COLUMNS if c not in ("id", "kode")]
    known = base.join(affected, ["kode"], "left_semi")
    w = winners.select(F.col("kode").alias("_w_kode"), *[F.col(c).alias(f"_w_{c}") for c in supplied],
                       F.lit(True).alias("_w"))
    stored = known.join(w, known["kode"] == w["_w_kode"], "left").select(
        "id", "kode", *[F.when(F.col("_w"), F.col(f"_w_{c}")).otherwise(F.col(c)).alias(c) for c in supplied])
    new = winners.join(known.select("kode"), ["kode"], "left_anti")
    kept = new.join(earlier.select("kode", "id"), ["kode"])
    fresh = assign_ids(new.join(earlier, ["kode"], "left_anti"), ["kode"], id_mark)
    gone = affected.join(known.select("kode"), ["kode"], "left_anti").join(winners.select("kode"), ["kode"], "left_anti")
    rows = stored.unionByName(kept.select(*EMPLOYEE_COLUMNS)).unionByName(fresh.select(*EMPLOYEE_COLUMNS))
    return rows.withColumn("gone", F.lit(False)).unionByName(gone.withColumn("gone", F.lit(True)), allowMissingColumns=True)


def write_records(spark: SparkSession, root: str, out_dir: str) -> tuple[DataFrame, int]:
    """Parse the responses once: write the clean records and, with the reason, those that no load can store.
    Returns the records and the number rejected."""
    clean = clean_employee_source(spark, root)
    clean = write_snapshot(clean.select("request_office", "page", "response_id", "seq", "pos", *EMPLOYEE_FIELDS),
                           f"{out_dir}/records")
    _, rejected = split_rejects(clean, _reject_rules())
    _, counts = write_counted(
        rejected.select("request_office", "page", "pos", "nip", "tmt_cpns", F.col("reject_reason").alias("reason")),
        f"{out_dir}/rejects")
    return clean, counts["rows"]


def employee_sync(spark: SparkSession, root: str, as_of: str = settings.AS_OF,
                  load_date: str = settings.LOAD_DATE, out_dir: str | None = None,
                  employees: DataFrame | None = None, buckets: int | None = None) -> DataFrame:
    """The whole employee load. Writes the quarantine, the incoming rows, the new employees
    snapshot and a table of inserted/updated/rejected counts under ``out_dir``; returns the new
    employees table.

    The responses are parsed once into a records table; the quarantine and the incoming rows
    (one per employee number, with agency and tenure) are derived from it, the merge and its id
    assignment read the small incoming table, and the counts are observed while the snapshots
    are written.

    With ``buckets`` the new table is laid out by employee number. Given as ``employees`` to the next
    load, or joined on the number by other jobs, it is read without a shuffle."""
    out_dir = out_dir or new_work_dir(spark, "employee_sync")
    stored = employees if employees is not None else read_table(spark, root, "employees")
    require_record_fields(read_table(spark, root, "employee_responses"), EMPLOYEE_LIST, ["nip", *DROPPED_FIELDS])
    clean, n_rejected = write_records(spark, root, out_dir)
    incoming = write_snapshot(
        join_agency(incoming_from_clean(clean, as_of, load_date), single_agency_lookup(spark, root)),
        f"{out_dir}/incoming")
    state, _ = employee_merge(spark, root, stored, as_of, load_date, incoming=incoming)
    write = partial(write_by_key, key="kode", buckets=buckets) if buckets else write_snapshot
    new_state, changes = write_counted(state, f"{out_dir}/employees", CHANGE, ("insert", "update"), write)
    counts = spark.createDataFrame(
        [("inserted", changes["insert"]), ("updated", changes["update"]), ("rejected", n_rejected)],
        "metric string, value bigint")
    write_snapshot(counts, f"{out_dir}/counts")
    log.info("employee load: inserted %d, updated %d, rejected %d",
             changes["insert"], changes["update"], n_rejected)
    return new_state


def rerun_employee_sync(spark: SparkSession, root: str, as_of: str = settings.AS_OF,
                        load_date: str = settings.LOAD_DATE) -> DataFrame:
    """Run the load twice, the second time on the first run's output; count differences per column."""
    a = employee_sync(spark, root, as_of, load_date)
    b = employee_sync(spark, root, as_of, load_date, employees=a)
    pa = a.select(*[F.col(c).alias(f"a_{c}") for c in EMPLOYEE_COLUMNS])
    pb = b.select(*[F.col(c).alias(f"b_{c}") for c in EMPLOYEE_COLUMNS])
    both = pa.join(pb, pa["a_id"] == pb["b_id"], "full_outer")
    matched = F.col("a_id").isNotNull() & F.col("b_id").isNotNull()
    aggs = [F.sum(F.when(matched & ~F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}")), 1).otherwise(0)).alias(c)
            for c in EMPLOYEE_COLUMNS if c != "id"]
    aggs.append(F.sum(F.when(~matched, 1).otherwise(0)).alias("_rows"))
    wide = both.agg(*aggs)
    names = [c for c in EMPLOYEE_COLUMNS if c != "id"] + ["_rows"]
    stack = F.expr("stack({n}, {args}) as (`column`, n_diff)".format(
        n=len(names), args=", ".join(f"'{c}', cast(`{c}` as bigint)" for c in names)))
    return wide.select(stack).select(F.col("column"), F.coalesce("n_diff", F.lit(0)).cast("bigint").alias("n_diff"))


def load_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts of one employee load: requests, failed, found, not_found, records, rejected,
    inserted and updated, one row per metric."""
    landing = read_table(spark, root, "employee_responses")
    per_request = landing.groupBy("kode_kantor", "page").agg(
        F.max(F.when(F.col("http_status") == 200, 1).otherwise(0)).alias("answered"))
    # The bodies are parsed once; all further counts read this table.
    parsed = write_snapshot(parsed_employee_responses(spark, root), f"{new_work_dir(spark, 'load_counts')}/parsed")
    found = parsed.select(envelope_is_found(F.col("answer"), F.col("env")).alias("found"))
    request_counts = per_request.agg(F.count(F.lit(1)).alias("requests"), F.sum(1 - F.col("answered")).alias("failed"))
    found_counts = found.agg(F.count_if("found").alias("found"), F.count_if(~F.col("found")).alias("not_found"))
    records = blank_to_null_columns(records_of_employees(parsed), EMPLOYEE_FIELDS).select("nip", reject_reason(_reject_rules()).alias("reason"))
    record_counts = records.agg(F.count(F.lit(1)).alias("records"), F.count("reason").alias("rejected"))
    stored = scan_lookup(spark, root, "employees", {"kode": "nip"}).distinct().withColumn("_stored", F.lit(True))
    nips = records.where("reason is null").select("nip").distinct().join(stored, ["nip"], "left")
    nip_counts = nips.agg(F.count_if(F.col("_stored").isNull()).alias("inserted"), F.count_if("_stored").alias("updated"))
    rows = [df.select(*[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in df.columns])
            .unpivot([], df.columns, "metric", "value")
            for df in (request_counts, found_counts, record_counts, nip_counts)]
    return reduce(DataFrame.union, rows)



def employee_field_changes(spark: SparkSession, root: str, as_of: str = settings.AS_OF,
                           load_date: str = settings.LOAD_DATE) -> DataFrame:
    """Per column, how many stored employees the load would change; '_none' counts matched rows
    that the load would leave as they are."""
    inc = incoming_with_agency(spark, root, as_of, load_date)
    i = inc.select(F.col("kode").alias("_k"), *[F.col(c).alias(f"n_{c}") for c in COMPARED_COLUMNS])
    stored = read_table(spark, root, "employees")
    joined = stored.join(i, stored["kode"] == i["_k"], "inner")
    diff = {c: ~F.col(c).eqNullSafe(F.col(f"n_{c}")) for c in COMPARED_COLUMNS}
    any_diff = F.lit(False)
    for d in diff.values():
        any_diff = any_diff | d
    aggs = [F.sum(F.when(d, 1).otherwise(0)).alias(c) for c, d in diff.items()]
    aggs.append(F.sum(F.when(any_diff, 0).otherwise(1)).alias("_none"))
    names = [*COMPARED_COLUMNS, "_none"]
    stack = F.expr("stack({n}, {args}) as (`column`, n_changed)".format(
        n=len(names), args=", ".join(f"'{c}', cast(`{c}` as bigint)" for c in names)))
    return joined.agg(*aggs).select(stack).select(
        "column", F.coalesce("n_changed", F.lit(0)).cast("bigint").alias("n_changed"))


def target_only_employees(spark: SparkSession, root: str) -> DataFrame:
    """Stored employees that no current response mentions (or with NULL kode); kept by the load."""
    incoming = employee_source(spark, root).select(F.col("nip").alias("kode")).where(F.col("kode").isNotNull())
    stored = read_table(spark, root, "employees")
    return stored.join(incoming, ["kode"], "left_anti").select("id", "kode", "nama", "last_updated")


# ---------------------------------------------------------------- DuckDB reference SQL
# Each constant restates one view over tables registered under their stored names.

_PASSED = ", ".join(PASSED_FIELDS)
_BAD = _S.bad_date("tmt_cpns")

AGENCY_LOOKUP_SQL = "SELECT id AS instansi_id, kode AS kode_kantor FROM agencies"

ENRICH_AGENCY_SQL = f"""WITH {_S.EMPLOYEE_RECORDS_SQL}
SELECT r.request_office, r.page, r.pos, r.nip, r.kode_kantor, a.id AS instansi_id
FROM emp_rec r LEFT JOIN agencies a ON r.kode_kantor = a.kode"""

TENURE_YEARS_SQL = f"""WITH {_S.EMPLOYEE_RECORDS_SQL}
SELECT request_office, page, pos, nip, tmt_cpns,
       CASE WHEN {_BAD} THEN NULL ELSE {_S.tenure(_S.ts('tmt_cpns'))} END AS masa_kerja,
       NOT {_BAD} AS valid
FROM emp_rec"""

HIRE_DATE_REJECTS_SQL = f"""WITH {_S.EMPLOYEE_RECORDS_SQL}
SELECT request_office, page, pos, nip, tmt_cpns, 'bad_hire_date' AS reason FROM emp_rec WHERE {_BAD}"""

EMPLOYEE_REJECTS_SQL = f"""WITH {_S.EMPLOYEE_RECORDS_SQL}
SELECT * FROM (
  SELECT request_office, page, pos, nip, tmt_cpns,
         CASE WHEN nip IS NULL OR {_S.blank('nip')} THEN 'missing_nip' WHEN {_BAD} THEN 'bad_hire_date' END AS reason
  FROM emp_rec) WHERE reason IS NOT NULL"""

PREPARE_EMPLOYEES_SQL = f"""WITH {_S.EMPLOYEE_RECORDS_SQL}
SELECT c.nip AS kode, {', '.join('c.' + f for f in PASSED_FIELDS)}, a.id AS instansi_id,
       {_S.tenure(_S.ts('c.tmt_cpns'))} AS masa_kerja, 'ASN' AS status, DATE '{settings.LOAD_DATE}' AS last_updated
FROM emp_clean c LEFT JOIN agencies a ON c.kode_kantor = a.kode
WHERE NOT {_S.bad_date('c.tmt_cpns')}"""

EMPLOYEE_LOAD_PREVIEW_SQL = f"""WITH {_S.EMPLOYEE_RECORDS_SQL}
SELECT c.nip AS kode, c.nama, a.id AS instansi_id,
       CASE WHEN {_S.bad_date('c.tmt_cpns')} THEN NULL ELSE {_S.tenure(_S.ts('c.tmt_cpns'))} END AS masa_kerja,
       'ASN' AS status, DATE '{settings.LOAD_DATE}' AS last_updated,
       CASE WHEN c.nip IS NULL OR {_S.bad_date('c.tmt_cpns')} THEN 'reject'
            WHEN c.nip IN (SELECT kode FROM employees WHERE kode IS NOT NULL) THEN 'update' ELSE 'insert' END AS action
FROM emp_clean c LEFT JOIN agencies a ON c.kode_kantor = a.kode"""

EXISTING_EMPLOYEES_SQL = f"""WITH {_S.EMPLOYEE_RECORDS_SQL}
SELECT request_office, page, pos, nip FROM emp_clean
WHERE nip IS NOT NULL AND nip IN (SELECT kode FROM employees WHERE kode IS NOT NULL)"""

NEW_EMPLOYEES_SQL = f"""WITH {_S.EMPLOYEE_RECORDS_SQL}
SELECT request_office, page, pos, nip FROM emp_clean
WHERE nip IS NOT NULL AND nip NOT IN (SELECT kode FROM employees WHERE kode IS NOT NULL)"""

CLASSIFY_EMPLOYEE_CHANGES_SQL = f"""WITH {_S.EMPLOYEE_RECORDS_SQL}
SELECT nip, CASE WHEN nip IN (SELECT kode FROM employees WHERE kode IS NOT NULL) THEN 'update' ELSE 'insert' END AS action,
       count(*) AS n_records
FROM emp_clean WHERE nip IS NOT NULL GROUP BY nip"""

TARGET_ONLY_EMPLOYEES_SQL = f"""WITH {_S.EMPLOYEE_RECORDS_SQL}
SELECT id, kode, nama, last_updated FROM employees
WHERE kode IS NULL OR kode NOT IN (SELECT nip FROM emp_rec WHERE nip IS NOT NULL)"""

EMPLOYEE_FIELD_CHANGES_SQL = f"""WITH {_S.INCOMING_EMPLOYEES_SQL},
inc AS (SELECT l.*, 'ASN' AS status, (SELECT min(id) FROM agencies a WHERE a.kode = l.kode_kantor) AS instansi_id
        FROM emp_last l),
m AS (SELECT {', '.join(f'CASE WHEN e.{c} IS DISTINCT FROM i.{c} THEN 1 ELSE 0 END AS d_{c}' for c in COMPARED_COLUMNS)}
      FROM employees e JOIN inc i ON e.kode = i.nip)
SELECT * FROM (
{' UNION ALL '.join(f"SELECT '{c}' AS column, CAST(coalesce(sum(d_{c}), 0) AS BIGINT) AS n_changed FROM m" for c in COMPARED_COLUMNS)}
UNION ALL SELECT '_none', CAST(coalesce(sum(CASE WHEN {' + '.join('d_' + c for c in COMPARED_COLUMNS)} = 0 THEN 1 ELSE 0 END), 0) AS BIGINT) FROM m)"""

LOAD_COUNTS_SQL = f"""WITH {_S.INCOMING_EMPLOYEES_SQL},
req AS (SELECT kode_kantor, page, max(CASE WHEN http_status = 200 THEN 1 ELSE 0 END) AS ok
        FROM employee_responses GROUP BY kode_kantor, page),
found AS (SELECT count(*) AS n FROM emp_lists),
bad AS (SELECT count(*) AS n FROM emp_clean WHERE nip IS NULL OR {_BAD}),
nips AS (SELECT DISTINCT nip FROM emp_ok)
SELECT 'requests' AS metric, CAST(count(*) AS BIGINT) AS value FROM req
UNION ALL SELECT 'failed', CAST(sum(1 - ok) AS BIGINT) FROM req
UNION ALL SELECT 'found', CAST((SELECT n FROM found) AS BIGINT)
UNION ALL SELECT 'not_found', CAST(sum(ok) - (SELECT n FROM found) AS BIGINT) FROM req
UNION ALL SELECT 'records', CAST(count(*) AS BIGINT) FROM emp_rec
UNION ALL SELECT 'rejected', CAST((SELECT n FROM bad) AS BIGINT)
UNION ALL SELECT 'inserted', CAST(count(*) AS BIGINT) FROM nips WHERE nip NOT IN (SELECT kode FROM employees WHERE kode IS NOT NULL)
UNION ALL SELECT 'updated', CAST(count(*) AS BIGINT) FROM nips WHERE nip IN (SELECT kode FROM employees WHERE kode IS NOT NULL)"""

ASSIGN_EMPLOYEE_IDS_SQL = f"""WITH {_S.EMPLOYEE_RECORDS_SQL},
new AS (SELECT DISTINCT nip FROM emp_clean WHERE nip IS NOT NULL AND NOT {_BAD}
        AND nip NOT IN (SELECT kode FROM employees WHERE kode IS NOT NULL))
SELECT nip, (SELECT coalesce(max(id), 0) FROM employees) + row_number() OVER (ORDER BY nip) AS id FROM new"""

_SUPPLIED = [*PASSED_FIELDS, "status", "last_updated", "instansi_id", "masa_kerja"]

EMPLOYEE_SYNC_SQL = f"""WITH {_S.INCOMING_EMPLOYEES_SQL},
inc AS (SELECT l.nip AS kode, {', '.join('l.' + f for f in PASSED_FIELDS)}, 'ASN' AS status,
               DATE '{settings.LOAD_DATE}' AS last_updated,
               (SELECT min(id) FROM agencies a WHERE a.kode = l.kode_kantor) AS instansi_id, l.masa_kerja
        FROM emp_last l),
upd AS (SELECT e.id, e.kode, {', '.join(f'CASE WHEN i.kode IS NOT NULL THEN i.{c} ELSE e.{c} END AS {c}' for c in _SUPPLIED)}
        FROM employees e LEFT JOIN inc i ON e.kode = i.kode),
new AS (SELECT (SELECT coalesce(max(id), 0) FROM employees) + row_number() OVER (ORDER BY kode) AS id, *
        FROM inc WHERE kode NOT IN (SELECT kode FROM employees WHERE kode IS NOT NULL))
SELECT {', '.join(EMPLOYEE_COLUMNS)} FROM upd
UNION ALL SELECT {', '.join(EMPLOYEE_COLUMNS)} FROM new"""
