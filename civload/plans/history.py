"""The employee load with history: what a plain load would overwrite stays as a dated version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civload import settings
from civload.operators.merge import merge_versions
from civload.plans import sql_parts as _S
from civload.plans.employees import PASSED_FIELDS, incoming_from_clean, write_records
from civload.session import new_work_dir
from civload.sources.tables import read_table, write_snapshot


def employee_versions(employees: DataFrame) -> DataFrame:
    """The stored employees as the first versions, valid since they were last updated."""
    return employees.select("kode", *PASSED_FIELDS, F.col("last_updated").alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))


def employee_history_load(spark: SparkSession, root: str, load_date: str = settings.LOAD_DATE,
                          out_dir: str | None = None, history: DataFrame | None = None) -> DataFrame:
    """Load the current employee responses into the table of employee versions and return it.

    Every accepted employee number has one valid version with its incoming values afterwards; employees
    that no response names stay valid. Writes the history and the rejected records under ``out_dir``.
    ``history`` is the table an earlier load returned; without it, history starts from the stored employees."""
    out_dir = out_dir or new_work_dir(spark, "employee_history")
    clean, _ = write_records(spark, root, out_dir)
    incoming = incoming_from_clean(clean, load_date=load_date).select("kode", *PASSED_FIELDS)
    history = history if history is not None else employee_versions(read_table(spark, root, "employees"))
    return write_snapshot(merge_versions(incoming, history, "kode", load_date), f"{out_dir}/history")


_COLUMNS = ", ".join(PASSED_FIELDS)
_SAME = " AND ".join(f"e.{c} IS NOT DISTINCT FROM i.{c}" for c in PASSED_FIELDS)

EMPLOYEE_HISTORY_SQL = f"""WITH {_S.INCOMING_EMPLOYEES_SQL}
SELECT e.kode, {', '.join('e.' + c for c in PASSED_FIELDS)}, e.last_updated AS valid_from,
       CASE WHEN i.nip IS NOT NULL AND NOT ({_SAME}) THEN DATE '{settings.LOAD_DATE}' END AS valid_to
FROM employees e LEFT JOIN emp_last i ON i.nip = e.kode
UNION ALL
SELECT nip, {_COLUMNS}, DATE '{settings.LOAD_DATE}', NULL FROM emp_last i
WHERE NOT EXISTS (SELECT 1 FROM employees e WHERE e.kode = i.nip AND {_SAME})"""
