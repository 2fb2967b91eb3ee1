"""Integrity checks of the stored tables: orphans, duplicate natural keys, session key
collisions and stale durations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civload.sources.tables import read_table

SESSION_KEY = ["diklat_id", "tanggal_mulai", "tanggal_selesai", "tahun", "tempat"]


def _orphans(refs: DataFrame, ref_col: str, targets: DataFrame, relation: str) -> DataFrame:
    ids = targets.select(F.col("id").alias("_id")).distinct().withColumn("_hit", F.lit(True))
    joined = refs.select(F.col(ref_col).alias("_ref")).join(ids, F.col("_ref") == F.col("_id"), "left")
    return joined.agg(
        F.count("_ref").alias("n_rows"),
        F.sum(F.when(F.col("_ref").isNotNull() & F.col("_hit").isNull(), 1).otherwise(0)).cast("bigint").alias("n_orphans"),
        F.sum(F.when(F.col("_ref").isNull(), 1).otherwise(0)).cast("bigint").alias("n_null"),
    ).select(F.lit(relation).alias("relation"), "n_rows",
             F.coalesce("n_orphans", F.lit(0)).alias("n_orphans"), F.coalesce("n_null", F.lit(0)).alias("n_null"))


def referential_check(spark: SparkSession, root: str) -> DataFrame:
    """Per foreign key of the stored tables: non-NULL references, orphans and NULLs."""
    def t(name: str) -> DataFrame:
        return read_table(spark, root, name)

    return _orphans(t("employees"), "instansi_id", t("agencies"), "employees.instansi_id->agencies.id") \
        .unionByName(_orphans(t("course_sessions"), "diklat_id", t("courses"), "course_sessions.diklat_id->courses.id"))


def duplicate_stored_keys(spark: SparkSession, root: str) -> DataFrame:
    """Natural keys stored more than once (NULL counted as a value), with the rows' ids."""
    parts = []
    for table, key in [("agencies", "kode"), ("employees", "kode"), ("courses", "kursus")]:
        df = read_table(spark, root, table)
        parts.append(df.groupBy(F.col(key).alias("value")).agg(
            F.count(F.lit(1)).alias("n_rows"), F.array_sort(F.collect_list("id")).alias("ids"))
            .where(F.col("n_rows") >= 2).select(F.lit(table).alias("table_name"), "value", "n_rows", "ids"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def session_key_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Five-column session keys held by two or more stored sessions."""
    s = read_table(spark, root, "course_sessions")
    return s.groupBy(*SESSION_KEY).agg(F.count(F.lit(1)).alias("n_rows"), F.array_sort(F.collect_list("id")).alias("ids")) \
        .where(F.col("n_rows") >= 2)


def stale_session_durations(spark: SparkSession, root: str) -> DataFrame:
    """Stored sessions whose duration differs from end date minus start date (NULLs compared)."""
    s = read_table(spark, root, "course_sessions")
    computed = F.datediff("tanggal_selesai", "tanggal_mulai").cast("bigint")
    return s.select("id", "diklat_id", "lama_pelatihan", computed.alias("computed")) \
        .where(~F.col("lama_pelatihan").eqNullSafe(F.col("computed")))


# ---------------------------------------------------------------- DuckDB reference SQL

REFERENTIAL_CHECK_SQL = """SELECT 'employees.instansi_id->agencies.id' AS relation, count(instansi_id) AS n_rows,
       CAST(coalesce(sum(CASE WHEN instansi_id IS NOT NULL AND instansi_id NOT IN (SELECT id FROM agencies) THEN 1 ELSE 0 END), 0) AS BIGINT) AS n_orphans,
       CAST(coalesce(sum(CASE WHEN instansi_id IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS n_null
FROM employees
UNION ALL
SELECT 'course_sessions.diklat_id->courses.id', count(diklat_id),
       CAST(coalesce(sum(CASE WHEN diklat_id IS NOT NULL AND diklat_id NOT IN (SELECT id FROM courses) THEN 1 ELSE 0 END), 0) AS BIGINT),
       CAST(coalesce(sum(CASE WHEN diklat_id IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT)
FROM course_sessions"""

DUPLICATE_STORED_KEYS_SQL = """SELECT 'agencies' AS table_name, kode AS value, count(*) AS n_rows, list(id ORDER BY id) AS ids
FROM agencies GROUP BY kode HAVING count(*) >= 2
UNION ALL SELECT 'employees', kode, count(*), list(id ORDER BY id) FROM employees GROUP BY kode HAVING count(*) >= 2
UNION ALL SELECT 'courses', kursus, count(*), list(id ORDER BY id) FROM courses GROUP BY kursus HAVING count(*) >= 2"""

SESSION_KEY_COLLISIONS_SQL = """SELECT diklat_id, tanggal_mulai, tanggal_selesai, tahun, tempat, count(*) AS n_rows,
       list(id ORDER BY id) AS ids
FROM course_sessions GROUP BY ALL HAVING count(*) >= 2"""

STALE_SESSION_DURATIONS_SQL = """SELECT id, diklat_id, lama_pelatihan, computed FROM (
  SELECT id, diklat_id, lama_pelatihan, CAST(date_diff('day', tanggal_mulai, tanggal_selesai) AS BIGINT) AS computed
  FROM course_sessions) WHERE lama_pelatihan IS DISTINCT FROM computed"""
