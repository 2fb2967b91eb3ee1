"""The training load: course catalog, sessions and participants, and the views around them.

Source: records of the current training responses (one response per office and employee).
Blank text becomes NULL; course names lose leading ASCII digits; start and end dates parse
leniently (bad text is NULL). New course names are merged into the catalog first, so their
sessions resolve in the same run; sessions then merge by the five-column key (course id,
start date, end date, year, place) with NULL equal to NULL.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civload import settings
from civload.functions.dates import duration_days, parse_timestamp_lenient
from civload.functions.responses import TRAINING_FIELDS, TRAINING_LIST, TRAINING_NUMERIC_FIELDS
from civload.functions.text import blank_to_null_columns, strip_leading_digits
from civload.operators.ids import assign_ids, max_id
from civload.operators.lookups import (
    all_equal, match_sessions as join_sessions, resolve_course as join_course,
    resolve_employee as join_employee, sessions_with_course as join_course_name,
)
from civload.operators.merge import CHANGE, insert_if_absent, update_matched, upsert_by_parent_key
from civload.plans import sql_parts as _S
from civload.plans.records import clean_training_source, training_source
from civload.session import new_work_dir
from civload.sources.landing import require_record_fields
from civload.sources.tables import read_table, write_counted, write_snapshot

log = logging.getLogger(__name__)

SESSION_KEY = ["diklat_id", "tanggal_mulai", "tanggal_selesai", "tahun", "tempat"]
SESSION_COLUMNS = ["id", *SESSION_KEY, "lama_pelatihan"]
# What tells the sessions of normalised records apart.
SESSION_SOURCE = ["kursus", "tanggal_mulai", "tanggal_selesai", "tahun", "lokasi"]
# Record fields normalized_training always reads, and those a session row is built from.
NORMALIZED_FIELDS = ["kursus", "mulai", "selesai"]
SESSION_FIELDS = ["kursus", "mulai", "selesai", "tahun", "lokasi"]
COURSE_COLUMNS = ["id", "kursus", "sumber_data"]


# ---------------------------------------------------------------- building blocks

def normalized_training(spark: SparkSession, root: str, fields: list[str] = TRAINING_FIELDS,
                        landing: DataFrame | None = None, per: tuple[str, ...] = ()) -> DataFrame:
    """Clean records with the course name stripped (raw kept as kursus_raw), parsed start and
    end timestamps, their dates, and the floored day count lama_pelatihan. Only the given text
    fields are parsed, besides the course name and the two dates this always needs. ``landing`` and ``per``
    are those of ``records.parsed_training_responses``."""
    return normalize(clean_training_source(spark, root, [*NORMALIZED_FIELDS, *fields], landing, per))


def normalize(recs: DataFrame) -> DataFrame:
    """What ``normalized_training`` adds to clean records."""
    start = parse_timestamp_lenient(F.col("mulai"))
    end = parse_timestamp_lenient(F.col("selesai"))
    return recs.withColumns({
        "kursus_raw": F.col("kursus"),
        "kursus": strip_leading_digits(F.col("kursus")),
        "start": start,
        "end": end,
    }).withColumns({
        "tanggal_mulai": F.to_date("start"),
        "tanggal_selesai": F.to_date("end"),
        "lama_pelatihan": duration_days(F.col("start"), F.col("end")),
    })


def course_names(spark: SparkSession, root: str) -> DataFrame:
    """Distinct stripped non-NULL course names of the current records (strip, then dedup)."""
    return normalized_training(spark, root, ["kursus"]).select("kursus").where(F.col("kursus").isNotNull()).distinct()


def incoming_sessions(records: DataFrame, courses: DataFrame) -> DataFrame:
    """Distinct session rows of records whose stripped name equals a catalog name exactly;
    a name stored under two ids gives a session for each."""
    named = records.where(F.col("kursus").isNotNull())
    resolved = join_course(named, courses)
    return resolved.select("tanggal_mulai", "tanggal_selesai", "tahun", F.col("lokasi").alias("tempat"),
                           "lama_pelatihan", "diklat_id").distinct()


def named_sessions(records: DataFrame) -> DataFrame:
    """One row for each course name, start and end date, year and place of the records, with the duration of
    its last record by (seq, response_id, position): times of day make no session of their own."""
    last = F.max_by("lama_pelatihan", F.struct("seq", "response_id", "pos")).alias("lama_pelatihan")
    return records.where(F.col("kursus").isNotNull()).groupBy(*SESSION_SOURCE).agg(last)


def merge_sessions(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Upsert sessions by the five-column key, NULL equal to NULL.

    A stored session equal on the key keeps its id and takes the incoming lama_pelatihan (the largest if
    several incoming rows share its key); other incoming rows are inserted with new ids above the stored
    maximum. Returns the new state with a ``_change`` column. Both sides grow with the answers, so they are
    merged in shuffled parts and neither is gathered for a broadcast."""
    per_key = incoming.groupBy(*SESSION_KEY).agg(F.max("lama_pelatihan").alias("_new_lama"))
    s = per_key.select(*[F.col(k).alias(f"_i_{k}") for k in SESSION_KEY], "_new_lama", F.lit(True).alias("_hit")).hint("merge")
    merged = stored.join(s, all_equal((stored[k], s[f"_i_{k}"]) for k in SESSION_KEY), "left")
    state_old = merged.select(*[
        F.when(F.col("_hit"), F.col("_new_lama")).otherwise(F.col("lama_pelatihan")).alias(c)
        if c == "lama_pelatihan" else F.col(c) for c in SESSION_COLUMNS],
        F.when(F.col("_hit"), F.lit("update")).alias(CHANGE))
    st = stored.select(*[F.col(k).alias(f"_t_{k}") for k in SESSION_KEY]).hint("merge")
    new_rows = incoming.join(st, all_equal((incoming[k], st[f"_t_{k}"]) for k in SESSION_KEY), "left_anti")
    inserted = assign_ids(new_rows, [*SESSION_KEY, "lama_pelatihan"], max_id(stored)).select(*SESSION_COLUMNS)
    return state_old.unionByName(inserted.withColumn(CHANGE, F.lit("insert")))


# ---------------------------------------------------------------- record-level views

def clean_training(spark: SparkSession, root: str) -> DataFrame:
    """Drop exact duplicate records (all fields, NULL equal), then blank text to NULL and drop
    the group and sector fields; equal rows may remain afterwards."""
    require_record_fields(read_table(spark, root, "training_responses"), TRAINING_LIST, ["kelompok", "sektor"])
    recs = training_source(spark, root)
    fields = [*TRAINING_FIELDS, *TRAINING_NUMERIC_FIELDS]
    deduped = recs.select(*fields).distinct()
    cleaned = blank_to_null_columns(deduped, TRAINING_FIELDS).drop("kelompok", "sektor")
    return cleaned.select("nip", "kursus", "mulai", "selesai", "tahun", "lama", "lokasi", "keterangan",
                          "jam_pelajaran")


def null_blank_training_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every current training record with blank text fields as NULL, all else exact."""
    return clean_training_source(spark, root).select("request_office", "request_nip", "pos", *TRAINING_FIELDS)


def strip_course_prefix(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw course name (blank included) and its name without leading digits."""
    recs = training_source(spark, root, ["kursus"]).where(F.col("kursus").isNotNull())
    return recs.groupBy(F.col("kursus").alias("raw")).agg(F.count(F.lit(1)).alias("n_records")) \
        .select("raw", strip_leading_digits(F.col("raw")).alias("stripped"), "n_records")


def course_catalog(spark: SparkSession, root: str, label: str = settings.SOURCE_LABEL) -> DataFrame:
    """The course dimension of the current records: distinct stripped names with the source label."""
    return course_names(spark, root).select("kursus", F.lit(label).alias("sumber_data"))


def course_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Stripped names reached from two or more raw spellings, with the spellings and record count."""
    recs = clean_training_source(spark, root, ["kursus"]).where(F.col("kursus").isNotNull())
    per_raw = recs.groupBy(F.col("kursus").alias("raw")).agg(F.count(F.lit(1)).alias("n"))
    per_name = per_raw.groupBy(strip_leading_digits(F.col("raw")).alias("kursus")).agg(
        F.array_sort(F.collect_list("raw")).alias("variants"), F.sum("n").alias("n_records"))
    return per_name.where(F.size("variants") >= 2).select("kursus", "variants", F.col("n_records").cast("bigint"))


def parse_session_dates(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw start or end text with its lenient parse and its occurrence count."""
    recs = training_source(spark, root, ["mulai", "selesai"])
    values = recs.select(F.explode(F.array("mulai", "selesai")).alias("raw")).where(F.col("raw").isNotNull())
    return values.groupBy("raw").agg(F.count(F.lit(1)).alias("n_values")) \
        .select("raw", parse_timestamp_lenient(F.col("raw")).alias("parsed"), "n_values")


def session_duration(spark: SparkSession, root: str) -> DataFrame:
    """Whole-day duration of each distinct (start text, end text) pair."""
    pairs = training_source(spark, root, ["mulai", "selesai"]).select("mulai", "selesai").distinct()
    return pairs.select("mulai", "selesai", duration_days(parse_timestamp_lenient(F.col("mulai")),
                                                          parse_timestamp_lenient(F.col("selesai"))).alias("lama_pelatihan"))


def negative_durations(spark: SparkSession, root: str) -> DataFrame:
    """Current records whose parsed end comes before their parsed start, with the (negative) days."""
    recs = training_source(spark, root, ["kursus", "mulai", "selesai"])
    start, end = parse_timestamp_lenient(F.col("mulai")), parse_timestamp_lenient(F.col("selesai"))
    return recs.select("request_office", "request_nip", "pos", "kursus", "mulai", "selesai",
                       start.alias("_s"), end.alias("_e")) \
        .where(F.col("_e") < F.col("_s")) \
        .select("request_office", "request_nip", "pos", "kursus", "mulai", "selesai",
                duration_days(F.col("_s"), F.col("_e")).alias("days"))


def training_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Distinct session rows of the current records resolved against the stored catalog."""
    return incoming_sessions(normalized_training(spark, root, SESSION_FIELDS), read_table(spark, root, "courses")) \
        .select("tanggal_mulai", "tanggal_selesai", "tahun", "tempat", "lama_pelatihan", "diklat_id")


def resolve_course(spark: SparkSession, root: str) -> DataFrame:
    """Each stripped course name with every stored id of that exact name and its record count."""
    recs = normalized_training(spark, root, ["kursus"]).where(F.col("kursus").isNotNull())
    per_name = recs.groupBy("kursus").agg(F.count(F.lit(1)).alias("n_records"))
    return join_course(per_name, read_table(spark, root, "courses")).select("kursus", "diklat_id", "n_records")


def sessions_with_course(spark: SparkSession, root: str) -> DataFrame:
    """Stored sessions with the name of their course (NULL when the course is missing)."""
    return join_course_name(read_table(spark, root, "course_sessions"), read_table(spark, root, "courses")) \
        .select(*SESSION_COLUMNS, "kursus")


def _named_sessions(spark: SparkSession, root: str) -> DataFrame:
    return join_course_name(read_table(spark, root, "course_sessions"), read_table(spark, root, "courses")) \
        .where(F.col("kursus").isNotNull())


def match_sessions(spark: SparkSession, root: str) -> DataFrame:
    """The stored session of each current record by course, dates, year and place."""
    recs = normalized_training(spark, root, SESSION_FIELDS)
    return join_sessions(recs, _named_sessions(spark, root)).select(
        "request_office", "request_nip", "pos", "data_diklat_id")


def resolve_employee(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct employee number of the current records with every stored id of it."""
    nips = clean_training_source(spark, root, ["nip"]).select("nip").where(F.col("nip").isNotNull()).distinct()
    return join_employee(nips, read_table(spark, root, "employees")).select("nip", "pegawai_id")


def classify_session_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each incoming session key labelled update (stored, smallest stored id) or insert."""
    keys = training_sessions(spark, root).select(*SESSION_KEY).distinct()
    stored = read_table(spark, root, "course_sessions").groupBy(*SESSION_KEY).agg(F.min("id").alias("stored_id"))
    st = stored.select(*[F.col(k).alias(f"_t_{k}") for k in SESSION_KEY], "stored_id")
    joined = keys.join(st, all_equal((keys[k], st[f"_t_{k}"]) for k in SESSION_KEY), "left")
    return joined.select(*SESSION_KEY, F.when(F.col("stored_id").isNotNull(), "update").otherwise("insert")
                         .alias("action"), "stored_id")


def insert_new_courses(spark: SparkSession, root: str, label: str = settings.SOURCE_LABEL) -> DataFrame:
    """Stripped course names equal to no stored name, with the source label."""
    stored = read_table(spark, root, "courses").select("kursus")
    return course_catalog(spark, root, label).join(stored, ["kursus"], "left_anti")


# ---------------------------------------------------------------- the loads

def course_merge(spark: SparkSession, root: str, label: str = settings.SOURCE_LABEL,
                 names: DataFrame | None = None, courses: DataFrame | None = None):
    """(new catalog state, inserted rows, matched names) without writing anything; ``names``
    (distinct stripped names) defaults to those of the current records."""
    courses = (courses if courses is not None else read_table(spark, root, "courses")).select(*COURSE_COLUMNS)
    catalog = (names if names is not None else course_names(spark, root)) \
        .select("kursus", F.lit(label).alias("sumber_data"))
    return insert_if_absent(catalog, courses, ["kursus"])


def course_sync(spark: SparkSession, root: str, label: str = settings.SOURCE_LABEL,
                out_dir: str | None = None) -> DataFrame:
    """Add unseen course names to the catalog; write the new snapshot and return it."""
    return _course_sync(spark, root, label, out_dir)[0]


def _course_sync(spark: SparkSession, root: str, label: str, out_dir: str | None,
                 names: DataFrame | None = None, courses: DataFrame | None = None) -> tuple[DataFrame, dict]:
    out_dir = out_dir or new_work_dir(spark, "course_sync")
    state, _, _ = course_merge(spark, root, label, names, courses)
    result, counts = write_counted(state, f"{out_dir}/courses", CHANGE, ("insert", "unchanged"))
    log.info("courses: %d added, %d names already stored and left unchanged", counts["insert"], counts["unchanged"])
    return result, counts


def training_merge(spark: SparkSession, records: DataFrame, courses: DataFrame, sessions: DataFrame,
                   label: str, out_dir: str) -> tuple[DataFrame, DataFrame, dict[str, int]]:
    """Load normalised training records into the given tables: new courses first, then the sessions against the
    new catalog. Writes both tables under ``out_dir`` and returns them with the counts ``courses_added``,
    ``sessions_added`` and ``sessions_matched``."""
    # The records are parsed once: the course names and the sessions both come from this table.
    named = write_snapshot(named_sessions(records), f"{out_dir}/session_records")
    courses, course_counts = _course_sync(spark, "", label, out_dir, names=named.select("kursus").distinct(), courses=courses)
    incoming = write_snapshot(incoming_sessions(named, courses), f"{out_dir}/incoming_sessions")
    state = merge_sessions(incoming, sessions.select(*SESSION_COLUMNS))
    sessions, session_counts = write_counted(state, f"{out_dir}/course_sessions", CHANGE, ("insert", "update"))
    return courses, sessions, {"courses_added": course_counts["insert"], "sessions_added": session_counts["insert"],
                               "sessions_matched": session_counts["update"], "sessions_total": session_counts["rows"]}


def training_sync(spark: SparkSession, root: str, label: str = settings.SOURCE_LABEL, out_dir: str | None = None,
                  courses: DataFrame | None = None, sessions: DataFrame | None = None) -> DataFrame:
    """The whole training load: merge new courses first, then upsert sessions against the new
    catalog. Writes both snapshots and a count table; returns the new sessions table. ``courses``
    and ``sessions`` are the stored tables, those under ``root`` by default."""
    out_dir = out_dir or new_work_dir(spark, "training_sync")
    courses = courses if courses is not None else read_table(spark, root, "courses")
    stored = sessions if sessions is not None else read_table(spark, root, "course_sessions")
    _, sessions, done = training_merge(spark, normalized_training(spark, root, SESSION_FIELDS), courses, stored, label, out_dir)
    counts = spark.createDataFrame([
        ("courses", "inserted", done["courses_added"]),
        ("courses", "updated", 0),
        ("course_sessions", "inserted", done["sessions_added"]),
        ("course_sessions", "updated", done["sessions_matched"]),
    ], "table_name string, metric string, value bigint")
    write_snapshot(counts, f"{out_dir}/counts")
    return sessions


def upsert_sessions_before_courses(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The session load resolved only against the catalog as stored, so sessions of new course
    names wait for a later run; the catalog is not changed. Writes the sessions snapshot."""
    out_dir = out_dir or new_work_dir(spark, "sessions_before_courses")
    stored = read_table(spark, root, "course_sessions").select(*SESSION_COLUMNS)
    incoming = incoming_sessions(normalized_training(spark, root, SESSION_FIELDS), read_table(spark, root, "courses"))
    return write_snapshot(merge_sessions(incoming, stored).drop(CHANGE), f"{out_dir}/course_sessions")


def upsert_sessions_by_course(spark: SparkSession, root: str) -> DataFrame:
    """The session merge keyed on course id alone: if a course has stored sessions, all of them
    take the values of its last incoming session (by the smallest (seq, response_id, position)
    of the records giving it); otherwise every incoming session of it is inserted."""
    recs = normalized_training(spark, root, SESSION_FIELDS).where(F.col("kursus").isNotNull())
    resolved = join_course(recs, read_table(spark, root, "courses"))
    values = ["tanggal_mulai", "tanggal_selesai", "tahun", "tempat", "lama_pelatihan"]
    sess = resolved.groupBy("tanggal_mulai", "tanggal_selesai", "tahun", F.col("lokasi").alias("tempat"),
                            "lama_pelatihan", "diklat_id").agg(F.min(F.struct("seq", "response_id", "pos")).alias("_first"))
    stored = read_table(spark, root, "course_sessions").select(*SESSION_COLUMNS)
    return upsert_by_parent_key(sess, stored, "diklat_id", ["_first"], values,
                                id_order=[*SESSION_KEY, "lama_pelatihan"]).select(*SESSION_COLUMNS)


def update_courses_matched(spark: SparkSession, root: str, label: str = settings.SOURCE_LABEL) -> DataFrame:
    """Update-only course merge matching the stored name column to the incoming stripped name:
    matched rows take the incoming source label; nothing is inserted."""
    courses = read_table(spark, root, "courses").select(*COURSE_COLUMNS)
    return update_matched(course_catalog(spark, root, label), courses, "kursus", "kursus", ["sumber_data"])


def participant_links(spark: SparkSession, root: str, load_date: str = settings.LOAD_DATE,
                      tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Distinct (pegawai_id, data_diklat_id, last_updated, status, sertifikat_kompetensi). ``tables``
    may give ``employees``, ``courses`` and ``course_sessions``; others are read from ``root``."""
    stored = {name: read_table(spark, root, name) for name in ("employees", "courses", "course_sessions")} | (tables or {})
    recs = normalized_training(spark, root, [*SESSION_FIELDS, "nip", "keterangan"])
    matched = join_sessions(recs, join_course_name(stored["course_sessions"], stored["courses"]))
    emp = stored["employees"].select(F.col("id").alias("pegawai_id"), F.col("kode").alias("_k")) \
        .where(F.col("_k").isNotNull())
    linked = matched.join(emp, matched["nip"] == emp["_k"], "inner")
    return linked.select("pegawai_id", "data_diklat_id", F.lit(load_date).cast("date").alias("last_updated"),
                         F.lit(settings.PARTICIPANT_STATUS).alias("status"),
                         F.col("keterangan").alias("sertifikat_kompetensi")).distinct()


def participant_sync(spark: SparkSession, root: str, load_date: str = settings.LOAD_DATE,
                     out_dir: str | None = None, tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Participant linking; writes the participants table and returns it."""
    out_dir = out_dir or new_work_dir(spark, "participant_sync")
    return write_snapshot(participant_links(spark, root, load_date, tables), f"{out_dir}/participants")


def session_participants(spark: SparkSession, root: str) -> DataFrame:
    """Per stored session: distinct linked employees and those with a certificate."""
    links = participant_links(spark, root)
    per = links.groupBy("data_diklat_id").agg(
        F.count_distinct("pegawai_id").alias("n_participants"),
        F.count_distinct(F.when(F.col("sertifikat_kompetensi").isNotNull(), F.col("pegawai_id"))).alias("n_certified"))
    sessions = read_table(spark, root, "course_sessions").select(F.col("id").alias("data_diklat_id"))
    return sessions.join(per, ["data_diklat_id"], "left").select(
        "data_diklat_id", F.coalesce("n_participants", F.lit(0)).alias("n_participants"),
        F.coalesce("n_certified", F.lit(0)).alias("n_certified"))


# ---------------------------------------------------------------- DuckDB reference SQL

_T = _S.TRAINING_RECORDS_SQL
_SESSIONS = """tr_sessions AS (
  SELECT DISTINCT CAST(n.s AS DATE) AS tanggal_mulai, CAST(n.e AS DATE) AS tanggal_selesai, n.tahun,
         n.lokasi AS tempat, """ + _S.days("n.s", "n.e") + """ AS lama_pelatihan, c.id AS diklat_id
  FROM tr_norm n JOIN courses c ON n.k = c.kursus)"""
_NAMED_SESSIONS = """named AS (SELECT s.*, c.kursus FROM course_sessions s JOIN courses c ON c.id = s.diklat_id)"""
_MATCH = """n.k = m.kursus AND CAST(n.s AS DATE) IS NOT DISTINCT FROM m.tanggal_mulai
  AND CAST(n.e AS DATE) IS NOT DISTINCT FROM m.tanggal_selesai AND n.tahun IS NOT DISTINCT FROM m.tahun
  AND n.lokasi IS NOT DISTINCT FROM m.tempat"""

CLEAN_TRAINING_SQL = f"""WITH {_T}
SELECT {', '.join(_S.nb(f) + ' AS ' + f for f in ['nip', 'kursus', 'mulai', 'selesai', 'tahun', 'lama', 'lokasi', 'keterangan'])},
       jam_pelajaran
FROM (SELECT DISTINCT nip, kursus, mulai, selesai, tahun, lama, lokasi, keterangan, kelompok, sektor, jam_pelajaran
      FROM tr_rec)"""

NULL_BLANK_TRAINING_FIELDS_SQL = f"""WITH {_T}
SELECT request_office, request_nip, pos, {', '.join(TRAINING_FIELDS)} FROM tr_clean"""

STRIP_COURSE_PREFIX_SQL = f"""WITH {_T}
SELECT kursus AS raw, {_S.strip('kursus')} AS stripped, count(*) AS n_records
FROM tr_rec WHERE kursus IS NOT NULL GROUP BY kursus"""

COURSE_CATALOG_SQL = f"""WITH {_T}
SELECT DISTINCT k AS kursus, '{settings.SOURCE_LABEL}' AS sumber_data FROM tr_norm WHERE k IS NOT NULL"""

COURSE_NAME_VARIANTS_SQL = f"""WITH {_T}
SELECT {_S.strip('kursus')} AS kursus, list(DISTINCT kursus ORDER BY kursus) AS variants, count(*) AS n_records
FROM tr_clean WHERE kursus IS NOT NULL GROUP BY 1 HAVING count(DISTINCT kursus) >= 2"""

PARSE_SESSION_DATES_SQL = f"""WITH {_T}
SELECT raw, {_S.ts('raw')} AS parsed, count(*) AS n_values
FROM (SELECT mulai AS raw FROM tr_rec UNION ALL SELECT selesai FROM tr_rec) WHERE raw IS NOT NULL GROUP BY raw"""

SESSION_DURATION_SQL = f"""WITH {_T}
SELECT mulai, selesai, {_S.days(_S.ts('mulai'), _S.ts('selesai'))} AS lama_pelatihan
FROM (SELECT DISTINCT mulai, selesai FROM tr_rec)"""

NEGATIVE_DURATIONS_SQL = f"""WITH {_T}
SELECT request_office, request_nip, pos, kursus, mulai, selesai, {_S.days(_S.ts('mulai'), _S.ts('selesai'))} AS days
FROM tr_rec WHERE {_S.ts('selesai')} < {_S.ts('mulai')}"""

TRAINING_SESSIONS_SQL = f"""WITH {_T}, {_SESSIONS}
SELECT tanggal_mulai, tanggal_selesai, tahun, tempat, lama_pelatihan, diklat_id FROM tr_sessions"""

RESOLVE_COURSE_SQL = f"""WITH {_T}
SELECT n.k AS kursus, c.id AS diklat_id, n.n AS n_records
FROM (SELECT k, count(*) AS n FROM tr_norm WHERE k IS NOT NULL GROUP BY k) n JOIN courses c ON n.k = c.kursus"""

SESSIONS_WITH_COURSE_SQL = """SELECT s.id, s.diklat_id, s.tanggal_mulai, s.tanggal_selesai, s.tahun, s.tempat,
       s.lama_pelatihan, c.kursus
FROM course_sessions s LEFT JOIN courses c ON c.id = s.diklat_id"""

MATCH_SESSIONS_SQL = f"""WITH {_T}, {_NAMED_SESSIONS}
SELECT n.request_office, n.request_nip, n.pos, m.id AS data_diklat_id FROM tr_norm n JOIN named m ON {_MATCH}"""

RESOLVE_EMPLOYEE_SQL = f"""WITH {_T}
SELECT DISTINCT n.nip, e.id AS pegawai_id
FROM (SELECT DISTINCT nip FROM tr_clean WHERE nip IS NOT NULL) n JOIN employees e ON e.kode = n.nip"""

CLASSIFY_SESSION_CHANGES_SQL = f"""WITH {_T}, {_SESSIONS},
keys AS (SELECT DISTINCT diklat_id, tanggal_mulai, tanggal_selesai, tahun, tempat FROM tr_sessions),
stored AS (SELECT diklat_id, tanggal_mulai, tanggal_selesai, tahun, tempat, min(id) AS stored_id
           FROM course_sessions GROUP BY ALL)
SELECT k.diklat_id, k.tanggal_mulai, k.tanggal_selesai, k.tahun, k.tempat,
       CASE WHEN s.stored_id IS NULL THEN 'insert' ELSE 'update' END AS action, s.stored_id
FROM keys k LEFT JOIN stored s ON k.diklat_id IS NOT DISTINCT FROM s.diklat_id
  AND k.tanggal_mulai IS NOT DISTINCT FROM s.tanggal_mulai AND k.tanggal_selesai IS NOT DISTINCT FROM s.tanggal_selesai
  AND k.tahun IS NOT DISTINCT FROM s.tahun AND k.tempat IS NOT DISTINCT FROM s.tempat"""

INSERT_NEW_COURSES_SQL = f"""WITH {_T}
SELECT DISTINCT k AS kursus, '{settings.SOURCE_LABEL}' AS sumber_data FROM tr_norm
WHERE k IS NOT NULL AND k NOT IN (SELECT kursus FROM courses WHERE kursus IS NOT NULL)"""

UPDATE_COURSES_MATCHED_SQL = f"""WITH {_T}
SELECT id, kursus, CASE WHEN kursus IN (SELECT k FROM tr_norm WHERE k IS NOT NULL) THEN '{settings.SOURCE_LABEL}'
       ELSE sumber_data END AS sumber_data FROM courses"""

PARTICIPANT_LINKS_SQL = f"""WITH {_T}, {_NAMED_SESSIONS}
SELECT DISTINCT e.id AS pegawai_id, m.id AS data_diklat_id, DATE '{settings.LOAD_DATE}' AS last_updated,
       '{settings.PARTICIPANT_STATUS}' AS status, n.keterangan AS sertifikat_kompetensi
FROM tr_norm n JOIN named m ON {_MATCH} JOIN employees e ON e.kode = n.nip"""

SESSION_PARTICIPANTS_SQL = f"""WITH links AS ({PARTICIPANT_LINKS_SQL})
SELECT s.id AS data_diklat_id, count(DISTINCT l.pegawai_id) AS n_participants,
       count(DISTINCT CASE WHEN l.sertifikat_kompetensi IS NOT NULL THEN l.pegawai_id END) AS n_certified
FROM course_sessions s LEFT JOIN links l ON l.data_diklat_id = s.id GROUP BY s.id"""

_NEW_COURSES = f"""new_courses AS (
  SELECT (SELECT coalesce(max(id), 0) FROM courses) + row_number() OVER (ORDER BY k) AS id, k AS kursus,
         '{settings.SOURCE_LABEL}' AS sumber_data
  FROM (SELECT DISTINCT k FROM tr_norm WHERE k IS NOT NULL) WHERE k NOT IN (SELECT kursus FROM courses)),
all_courses AS (SELECT id, kursus, sumber_data FROM courses UNION ALL SELECT * FROM new_courses)"""

COURSE_SYNC_SQL = f"""WITH {_T}, {_NEW_COURSES}
SELECT id, kursus, sumber_data FROM all_courses"""


def _session_merge_sql(catalog: str, last_record: bool) -> str:
    """``last_record``: one incoming row for each key, with the duration of its last record."""
    one = """QUALIFY row_number() OVER (PARTITION BY c.id, CAST(n.s AS DATE), CAST(n.e AS DATE), n.tahun, n.lokasi
          ORDER BY n.seq DESC, n.response_id DESC, n.pos DESC) = 1""" if last_record else ""
    key_eq = " AND ".join(f"s.{k} IS NOT DISTINCT FROM i.{k}" for k in SESSION_KEY)
    return f"""incoming AS (
  SELECT DISTINCT CAST(n.s AS DATE) AS tanggal_mulai, CAST(n.e AS DATE) AS tanggal_selesai, n.tahun,
         n.lokasi AS tempat, {_S.days("n.s", "n.e")} AS lama_pelatihan, c.id AS diklat_id
  FROM tr_norm n JOIN {catalog} c ON n.k = c.kursus {one}),
per_key AS (SELECT diklat_id, tanggal_mulai, tanggal_selesai, tahun, tempat, max(lama_pelatihan) AS lama
            FROM incoming GROUP BY ALL),
upd AS (SELECT s.id, s.diklat_id, s.tanggal_mulai, s.tanggal_selesai, s.tahun, s.tempat,
               CASE WHEN i.diklat_id IS NOT NULL THEN i.lama ELSE s.lama_pelatihan END AS lama_pelatihan
        FROM course_sessions s LEFT JOIN per_key i ON {key_eq}),
new AS (SELECT i.* FROM incoming i WHERE NOT EXISTS (SELECT 1 FROM course_sessions s WHERE {key_eq})),
numbered AS (SELECT (SELECT coalesce(max(id), 0) FROM course_sessions) + row_number() OVER (
               ORDER BY diklat_id NULLS FIRST, tanggal_mulai NULLS FIRST, tanggal_selesai NULLS FIRST,
                        tahun NULLS FIRST, tempat NULLS FIRST, lama_pelatihan NULLS FIRST) AS id, * FROM new)
SELECT id, diklat_id, tanggal_mulai, tanggal_selesai, tahun, tempat, lama_pelatihan FROM upd
UNION ALL SELECT id, diklat_id, tanggal_mulai, tanggal_selesai, tahun, tempat, lama_pelatihan FROM numbered"""


TRAINING_SYNC_SQL = f"""WITH {_T}, {_NEW_COURSES}, {_session_merge_sql("all_courses", True)}"""

UPSERT_SESSIONS_BEFORE_COURSES_SQL = f"""WITH {_T}, {_session_merge_sql("courses", False)}"""

UPSERT_SESSIONS_BY_COURSE_SQL = f"""WITH {_T},
incoming AS (
  SELECT CAST(n.s AS DATE) AS tanggal_mulai, CAST(n.e AS DATE) AS tanggal_selesai, n.tahun, n.lokasi AS tempat,
         {_S.days("n.s", "n.e")} AS lama_pelatihan, c.id AS diklat_id, min((n.seq, n.response_id, n.pos)) AS first
  FROM tr_norm n JOIN courses c ON n.k = c.kursus GROUP BY ALL),
last AS (SELECT diklat_id, arg_max((tanggal_mulai, tanggal_selesai, tahun, tempat, lama_pelatihan), first) AS v
         FROM incoming GROUP BY diklat_id),
upd AS (SELECT s.id, s.diklat_id,
               CASE WHEN l.diklat_id IS NOT NULL THEN l.v[1] ELSE s.tanggal_mulai END AS tanggal_mulai,
               CASE WHEN l.diklat_id IS NOT NULL THEN l.v[2] ELSE s.tanggal_selesai END AS tanggal_selesai,
               CASE WHEN l.diklat_id IS NOT NULL THEN l.v[3] ELSE s.tahun END AS tahun,
               CASE WHEN l.diklat_id IS NOT NULL THEN l.v[4] ELSE s.tempat END AS tempat,
               CASE WHEN l.diklat_id IS NOT NULL THEN l.v[5] ELSE s.lama_pelatihan END AS lama_pelatihan
        FROM course_sessions s LEFT JOIN last l ON l.diklat_id = s.diklat_id),
new AS (SELECT * FROM incoming WHERE diklat_id NOT IN (SELECT diklat_id FROM course_sessions)),
numbered AS (SELECT (SELECT coalesce(max(id), 0) FROM course_sessions) + row_number() OVER (
               ORDER BY diklat_id NULLS FIRST, tanggal_mulai NULLS FIRST, tanggal_selesai NULLS FIRST,
                        tahun NULLS FIRST, tempat NULLS FIRST, lama_pelatihan NULLS FIRST) AS id, * FROM new)
SELECT id, diklat_id, tanggal_mulai, tanggal_selesai, tahun, tempat, lama_pelatihan FROM upd
UNION ALL SELECT id, diklat_id, tanggal_mulai, tanggal_selesai, tahun, tempat, lama_pelatihan FROM numbered"""
