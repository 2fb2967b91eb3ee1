"""Surrogate ids for new rows, as a database sequence would hand them out.

New rows get ``start + 1 .. start + n`` in the order of a unique sort key, computed without
a single-partition window: the rows are range-partitioned and sorted by the key, written to
a reliable checkpoint so partition contents are fixed, and each row's id is its partition's
offset (a running sum over the per-partition counts, one row per partition) plus its index
inside the partition. The same inputs always give the same ids, whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civload.session import shared_dir


def max_id(df: DataFrame, id_col: str = "id") -> int:
    """Largest stored id, 0 for an empty table (a single scalar reaches the driver)."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value) if value is not None else 0


def assign_ids(df: DataFrame, order_by: Sequence[str], start_after: int, id_col: str = "id") -> DataFrame:
    """Add ``id_col`` numbering rows start_after+1.. by ``order_by`` (which must be unique)."""
    spark = df.sparkSession
    shared_dir(spark)  # make sure reliable checkpoints have a shared home
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by).checkpoint(eager=True)
    # The row travels as one column, so that no column of the caller can clash with the helper columns.
    indexed = ordered.select(F.struct("*").alias("row"), F.spark_partition_id().alias("part"),
                             F.monotonically_increasing_id().alias("place"))
    counts = indexed.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    offsets = counts.select(
        "part",
        F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("offset"),
    )
    # One row per partition: a bounded broadcast.
    joined = indexed.join(F.broadcast(offsets), "part")
    within = F.col("place") - F.shiftleft(F.col("part").cast("bigint"), 33)
    return joined.select((F.lit(start_after).cast("bigint") + F.col("offset") + within + F.lit(1)).alias(id_col), "row.*")
