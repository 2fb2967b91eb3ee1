"""Stored tables and snapshots.

Stored tables are Parquet files named ``<folder>/<table>.parquet``. A merge never rewrites a
table in place: it writes the new state to a fresh snapshot folder and reads it back, so no
plan ever reads a path it is overwriting, and the written table cuts the lineage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def scan_lookup(spark: SparkSession, root: str, name: str, columns: dict[str, str]) -> DataFrame:
    """Read chosen columns of a stored table under new names, e.g. {'id': 'instansi_id'}."""
    return read_table(spark, root, name).select(*[F.col(src).alias(dst) for src, dst in columns.items()])


def write_snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write a table state to a new folder (failing if it exists) and return it read back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_counted(df: DataFrame, path: str, label_col: str | None = None, labels: tuple[str, ...] = (),
                  write: Callable[[DataFrame, str], DataFrame] = write_snapshot) -> tuple[DataFrame, dict[str, int]]:
    """Write a snapshot and count its rows, and rows per label of ``label_col`` (which is not
    written), while the write runs: no extra pass over the data. ``write`` writes and reads back."""
    obs = Observation()
    metrics = [F.count(F.lit(1)).alias("rows")]
    metrics += [F.sum(F.when(F.col(label_col) == F.lit(v), 1).otherwise(0)).alias(v) for v in labels]
    observed = df.observe(obs, *metrics)
    if label_col:
        observed = observed.drop(label_col)
    result = write(observed, path)
    return result, {k: int(v or 0) for k, v in obs.get.items()}


def records_to_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """JSON-lines records as a table: with a schema, absent keys are NULL; without one, the
    columns are the union of all keys seen."""
    reader = spark.read.option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
