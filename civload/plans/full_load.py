"""All loads in one run, each on the tables that the loads before it wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civload import settings
from civload.plans.employees import employee_sync
from civload.plans.training import participant_sync, training_sync
from civload.session import new_work_dir

LOADED_TABLES = ("employees", "courses", "course_sessions")


def full_load(spark: SparkSession, root: str, as_of: str = settings.AS_OF, load_date: str = settings.LOAD_DATE,
              out_dir: str | None = None, stored: dict[str, DataFrame] | None = None) -> DataFrame:
    """Load employees, then courses and sessions, then participants, so that new employees and new
    sessions get participants in the same run.

    Writes every table, the rejected records and the change counts under ``out_dir``. ``stored`` may give
    the tables of an earlier run to start from (``read_loaded``). Returns the participants by employee
    number, course name and session instead of ids."""
    out_dir = out_dir or new_work_dir(spark, "full_load")
    stored = stored or {}
    employee_sync(spark, root, as_of, load_date, f"{out_dir}/employee_load", employees=stored.get("employees"))
    training_sync(spark, root, out_dir=f"{out_dir}/training_load", courses=stored.get("courses"),
                  sessions=stored.get("course_sessions"))
    tables = read_loaded(spark, out_dir)
    links = participant_sync(spark, root, load_date, f"{out_dir}/participant_load", tables)
    employees = tables["employees"].select(F.col("id").alias("pegawai_id"), F.col("kode").alias("nip"))
    courses = tables["courses"].select(F.col("id").alias("diklat_id"), "kursus")
    sessions = tables["course_sessions"].withColumnRenamed("id", "data_diklat_id").join(courses, "diklat_id")
    return links.join(employees, "pegawai_id").join(sessions, "data_diklat_id").select(
        "nip", "kursus", "tanggal_mulai", "tanggal_selesai", "tahun", "tempat", "sertifikat_kompetensi", "status",
        "last_updated").distinct()


def read_loaded(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The employees, courses and sessions tables that a full load wrote."""
    folders = {"employees": "employee_load", "courses": "training_load", "course_sessions": "training_load"}
    return {name: spark.read.parquet(f"{out_dir}/{folders[name]}/{name}") for name in LOADED_TABLES}
