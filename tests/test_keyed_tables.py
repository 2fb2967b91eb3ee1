"""Tables laid out by key, and changes merged when they are read."""

from __future__ import annotations

import tempfile

import pytest

from compare import spark_rows
from civload.plans.employees import employee_merge, employee_sync

COLUMNS = "id bigint, kode string, nama string"


@pytest.fixture
def stored(spark):
    rows = [(k, str(k % 40), f"n{k}") for k in range(100)] + [(100, None, "no number")]
    return spark.createDataFrame(rows, COLUMNS)


def test_employee_load_on_its_own_table_laid_out_by_number(spark, sf0001):
    plain = employee_sync(spark, sf0001)
    table = employee_sync(spark, sf0001, buckets=4)
    assert spark_rows(table) == spark_rows(plain)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        state, _ = employee_merge(spark, sf0001, table)
        plan = state._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    stored_side = plan[plan.index("SortMergeJoin"):plan.index("FileScan")]
    assert "Exchange" not in stored_side, plan
    assert spark_rows(employee_sync(spark, sf0001, employees=table, buckets=4)) == spark_rows(plain)
