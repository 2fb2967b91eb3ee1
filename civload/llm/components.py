"""Connected components of a graph that is given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civload.session import shared_dir


EDGES_PER_TASK = 1 << 17


def _attach(edges: DataFrame, larger_only: bool) -> DataFrame:
    """For each node, tie neighbours to the smallest id among the node and its neighbours.

    ``larger_only``: ties the larger neighbours; otherwise the smaller ones and the node itself.
    Minima are taken with partial aggregates, so a node with very many neighbours gathers nowhere.
    """
    if larger_only:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        tied = both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        tied = edges.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            low.select("a", F.col("low").alias("b")))
    return tied.filter("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(``id``, ``component``) of every id in the two columns of ``edges``; a component is named by its
    smallest id. Edges with a null end and loops count for nothing.

    Each pass ties neighbours to ever smaller ids until every node hangs on its component's smallest;
    the passes needed grow with the logarithm of the longest path. Only two totals reach the driver.
    """
    shared_dir(edges.sparkSession)
    most = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    a, b = edges.columns
    now = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).filter(
        f"`{a}` is not null and `{b}` is not null and `{a}` <> `{b}`").distinct().checkpoint()
    before, count = None, now.count()
    while True:
        # Few edges need few tasks: every task of every shuffle leaves files of its own.
        tasks = min(most, 1 + count // EDGES_PER_TASK)
        now = _attach(_attach(now.coalesce(tasks), True).coalesce(tasks), False).coalesce(tasks).checkpoint()
        state = tuple(now.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first())
        if state == before or not state[0]:
            break
        before, count = state, state[0]
    return now.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        now.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
