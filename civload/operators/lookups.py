"""Lookups against stored tables: foreign-key resolution and key membership.

Spark chooses each join by the size in bytes of its sides: small lookups such as the course catalog
are broadcast, larger ones shuffled, and adaptive execution splits skewed partitions such as the head
office's or the most common course's.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def all_equal(pairs: Iterable[tuple[Column, Column]]) -> Column:
    """Both columns of every pair are equal, NULL equal to NULL."""
    return reduce(Column.__and__, (a.eqNullSafe(b) for a, b in pairs))


def enrich_agency(employees: DataFrame, agencies: DataFrame, code_col: str = "kode_kantor") -> DataFrame:
    """Left join of records to the agency lookup (instansi_id, kode_kantor) by office code.
    Records without an agency keep NULL; a code stored under two agencies gives two rows."""
    lookup = agencies.select("instansi_id", F.col("kode_kantor").alias("_agency_code"))
    return employees.join(lookup, employees[code_col] == lookup["_agency_code"], "left").drop("_agency_code")


def resolve_course(df: DataFrame, courses: DataFrame, name_col: str = "kursus") -> DataFrame:
    """Inner join of course names to the catalog (id -> diklat_id); unknown names drop, a name
    stored twice gives both ids."""
    cat = courses.select(F.col("id").alias("diklat_id"), F.col("kursus").alias("_course_name"))
    return df.join(cat, df[name_col] == cat["_course_name"], "inner").drop("_course_name")


def sessions_with_course(sessions: DataFrame, courses: DataFrame) -> DataFrame:
    """Stored sessions plus the course name of their diklat_id (NULL when no course has it)."""
    cat = courses.select(F.col("id").alias("_course_id"), "kursus")
    return sessions.join(cat, sessions["diklat_id"] == cat["_course_id"], "left").drop("_course_id")


SESSION_MATCH = [("kursus", "kursus"), ("tanggal_mulai", "tanggal_mulai"),
                 ("tanggal_selesai", "tanggal_selesai"), ("tahun", "tahun"), ("lokasi", "tempat")]


def match_sessions(records: DataFrame, sessions_named: DataFrame) -> DataFrame:
    """Inner join of records (kursus, tanggal_mulai, tanggal_selesai, tahun, lokasi) to stored
    sessions with course names; adds data_diklat_id. The course name must be equal (a session
    whose course is missing never matches); dates, year and place treat NULL as equal to NULL."""
    s = sessions_named.select(
        F.col("id").alias("data_diklat_id"),
        *[F.col(c).alias(f"_s_{c}") for _, c in SESSION_MATCH],
    )
    cond = None
    for lk, rk in SESSION_MATCH:
        term = records[lk] == s[f"_s_{rk}"] if lk == "kursus" else records[lk].eqNullSafe(s[f"_s_{rk}"])
        cond = term if cond is None else cond & term
    return records.join(s, cond, "inner").drop(*[f"_s_{c}" for _, c in SESSION_MATCH])


def resolve_employee(df: DataFrame, employees: DataFrame, nip_col: str = "nip") -> DataFrame:
    """Inner join to distinct stored (id, kode) pairs by employee number; NULL never matches."""
    lookup = employees.select(F.col("id").alias("pegawai_id"), F.col("kode").alias("_emp_kode")) \
        .where(F.col("_emp_kode").isNotNull()).distinct()
    return df.join(lookup, df[nip_col] == lookup["_emp_kode"], "inner").drop("_emp_kode")


def existing_keys(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows whose key is stored (left semi join; never multiplies rows)."""
    return source.join(target.select(*keys), list(keys), "left_semi")


def new_keys(source: DataFrame, target: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows whose key is not stored (left anti join); a NULL key never matches."""
    return source.join(target.select(*keys), list(keys), "left_anti")
