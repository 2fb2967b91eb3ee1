"""Exact k-means over integer vectors that keeps most distances from being computed.

Vectors are scaled to integers, so every distance, tie and mean is exact and the same on any cluster. A vector
carries its nearest and second-nearest centroid, an upper bound on the distance to the nearest and a lower
bound on the distance to all others. When centroids move, the bounds widen by how far they moved:

1. While the upper bound stays below the lower one, the vector keeps its centroid unseen.
2. Otherwise the scan starts from the closer of the two remembered centroids and goes through its neighbours
   in order of distance. By the triangle inequality it ends at the neighbour that lies further away than
   the distance to the start plus that to the second-nearest found; this ball shrinks as nearer ones turn up.
3. The centroids that remain are compared by squared distance in integers, ties by the smaller number.

Each round reads the table that the round before wrote, assigns, and adds up the vectors of each centroid in the
same pass. Only ``k`` sums and centroids pass through the driver.

Vectors that are null, of another length, or hold a null, NaN or infinite component are left out. Scaled components
beyond ±2**27 count as that, so that squares fit 64 bits. With fewer than ``k`` vectors each starts a cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civload.session import new_work_dir
from civload.sources.tables import read_table, write_snapshot

LIMIT = 1 << 27
ROWS = 4096
SLACK = 1e-9  # more than the rounding error of a square root and the sums below
STATE = "id {id}, vector binary, cluster int, second int, upper double, lower double, distance bigint, counted int, n bigint, total array<bigint>"


def integer_vectors(df: DataFrame, id_col: str, vector_col: str, dims: int, scale: int) -> DataFrame:
    """(``id``, ``vector``) of the usable vectors, their integers packed in 32 bits each."""
    x = F.col(vector_col).cast("array<double>")
    usable = (F.size(x) == dims) & F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1).flatten().to_numpy().reshape(-1, dims)
            packed = np.clip(np.floor(scale * values), -LIMIT, LIMIT).astype("<i4")
            yield pa.RecordBatch.from_arrays([batch.column(0), _pack(packed)], ["id", "vector"])

    id_type = df.schema[id_col].dataType.simpleString()
    return df.filter(usable).select(id_col, x.alias("vector")).mapInArrow(work, f"id {id_type}, vector binary")


def _pack(vectors: np.ndarray) -> pa.Array:
    ends = np.arange(len(vectors) + 1, dtype=np.int32) * vectors.shape[1] * 4
    return pa.Array.from_buffers(pa.binary(), len(vectors), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(vectors))])


def _unpack(column: pa.Array, dims: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").reshape(-1, dims).astype(np.int64)


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    apart = a - b
    return np.einsum("...d,...d->...", apart, apart)


def nearest_two(vectors: np.ndarray, centroids: np.ndarray, first: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, ...]:
    """(nearest, second-nearest, squared distance to each) of every vector; ``first`` and ``other`` are two
    different centroids to start from."""
    between = np.sqrt(squared(centroids[:, None], centroids[None]).astype(float))
    order = np.argsort(between, axis=1, kind="stable")
    d_first, d_other = squared(vectors, centroids[first]), squared(vectors, centroids[other])
    closer = (d_other < d_first) | ((d_other == d_first) & (other < first))
    start = np.where(closer, other, first)
    best, second = start.copy(), np.where(closer, first, other)
    d_best, d_second = np.where(closer, d_other, d_first), np.where(closer, d_first, d_other)
    from_start, known = np.sqrt(d_best.astype(float)), second.copy()
    todo = np.arange(len(vectors))
    for rank in range(len(centroids)):
        near = order[start[todo], rank]
        ball = (from_start[todo] + np.sqrt(d_second[todo].astype(float))) * (1 + SLACK)
        inside = between[start[todo], near] <= ball
        todo, near = todo[inside], near[inside]
        if not len(todo):
            break
        new = (near != start[todo]) & (near != known[todo])
        at, near = todo[new], near[new]
        d = squared(vectors[at], centroids[near])
        wins = (d < d_best[at]) | ((d == d_best[at]) & (near < best[at]))
        places = ~wins & (d < d_second[at])
        second[at[wins]], d_second[at[wins]] = best[at[wins]], d_best[at[wins]]
        best[at[wins]], d_best[at[wins]] = near[wins], d[wins]
        second[at[places]], d_second[at[places]] = near[places], d[places]
    return best, second, d_best, d_second


def _assign(state: DataFrame, centroids: np.ndarray, moved: np.ndarray | None, exact: bool) -> DataFrame:
    """State of every vector under ``centroids``, and a row for each task and centroid with the sum of its vectors.

    ``moved`` says how far each centroid moved since ``state``; without it there is no earlier state.
    ``exact`` computes the distance to the nearest centroid also where the bounds decide.
    """
    k, dims = centroids.shape
    id_type = state.schema["id"].dataType.simpleString()

    def place(vectors: np.ndarray, batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        if k == 1:
            d = squared(vectors, centroids[0])
            zero = np.zeros(len(d), np.int64)
            return zero, zero, np.sqrt(d.astype(float)), np.full(len(d), np.inf), d
        if moved is None:
            best, second, d_best, d_second = nearest_two(vectors, centroids, np.zeros(len(vectors), int), np.ones(len(vectors), int))
            return best, second, np.sqrt(d_best.astype(float)), np.sqrt(d_second.astype(float)), d_best
        best, second, upper, lower = (batch.column(c).to_numpy().copy() for c in ("cluster", "second", "upper", "lower"))
        furthest = np.array([np.delete(moved, c).max() for c in range(k)])
        upper, lower = (upper + moved[best]) * (1 + SLACK), (lower - furthest[best]) * (1 - SLACK)
        d = np.zeros(len(vectors), np.int64)
        open_ = np.flatnonzero(upper >= lower) if not exact else np.arange(len(vectors))
        d[open_] = squared(vectors[open_], centroids[best[open_]])
        upper[open_] = np.sqrt(d[open_].astype(float)) * (1 + SLACK)
        open_ = open_[upper[open_] >= lower[open_]]
        found = nearest_two(vectors[open_], centroids, best[open_], second[open_])
        best[open_], second[open_], d[open_] = found[:3]
        upper[open_], lower[open_] = np.sqrt(found[2].astype(float)), np.sqrt(found[3].astype(float))
        return best, second, upper, lower, d

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(k, np.int64), np.zeros((k, dims), np.int64)
        schema = None
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch = whole.slice(at, ROWS)
                vectors = _unpack(batch.column("vector"), dims)
                best, second, upper, lower, d = place(vectors, batch)
                count += np.bincount(best, minlength=k)
                for c in np.unique(best):
                    total[c] += vectors[best == c].sum(axis=0)
                none = pa.nulls(len(best))
                said = pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("vector"), pa.array(best, pa.int32()), pa.array(second, pa.int32()), pa.array(upper),
                     pa.array(lower), pa.array(d), none.cast(pa.int32()), none.cast(pa.int64()), none.cast(pa.list_(pa.int64()))],
                    ["id", "vector", "cluster", "second", "upper", "lower", "distance", "counted", "n", "total"])
                schema = said.schema
                yield said
        if schema is not None:
            used = np.flatnonzero(count)
            sums = [*[pa.nulls(len(used)).cast(f.type) for f in schema][:7], pa.array(used, pa.int32()), pa.array(count[used]),
                    pa.array(total[used].tolist(), pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(sums, schema=schema)

    return state.mapInArrow(work, STATE.format(id=id_type))


def _means(state: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Floored mean of each centroid's vectors; one without vectors stays."""
    parts = state.filter("counted is not null").select("counted", "n", F.posexplode("total").alias("dim", "x"))
    sums = parts.groupBy("counted", "dim").agg(F.sum("n").alias("n"), F.sum(F.col("x").cast("decimal(38,0)")).alias("x")).collect()
    new = centroids.copy()
    for row in sums:
        new[row["counted"], row["dim"]] = int(row["x"]) // row["n"]
    return new


def cluster(df: DataFrame, k: int = 16, rounds: int = 3, dims: int = 64, scale: int = 64, seed: int = 1,
            id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """(``id``, ``cluster``, squared ``distance``) of every usable vector, and the final centroids.

    The first centroids are the vectors whose ids have the smallest SHA-256 hashes under ``seed``. Each round
    assigns all vectors and moves every centroid to the floored mean of its own; a last pass assigns them again.
    """
    spark = df.sparkSession
    state = write_snapshot(integer_vectors(df, id_col, vector_col, dims, scale), new_work_dir(spark, "clusters"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    starts = state.orderBy(order.asc_nulls_last(), "vector").limit(k).select("vector").toArrow()["vector"].combine_chunks()
    centroids = _unpack(starts, dims)
    if not len(centroids):
        return state.selectExpr("id", "0 as cluster", "0L as distance"), centroids
    moved = None
    for last in [False] * rounds + [True]:
        written = write_snapshot(_assign(state, centroids, moved, last), new_work_dir(spark, "clusters"))
        state = written.filter("counted is null")
        if not last:
            new = _means(written, centroids)
            moved, centroids = np.sqrt(squared(new, centroids).astype(float)), new
    return state.select("id", "cluster", "distance"), centroids


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster, squared distance and centroid of every usable embedding, with the sums of distances."""
    found, centroids = cluster(read_table(spark, root, "embeddings"))
    hashes = [(c, hashlib.sha256(",".join(map(str, row.tolist())).encode()).hexdigest()) for c, row in enumerate(centroids)]
    sums = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).crossJoin(
        found.agg(F.sum("distance").alias("inertia")))
    known = sums.join(spark.createDataFrame(hashes, "cluster int, centroid_sha256 string"), "cluster")
    # One row for each cluster: a bounded broadcast.
    return found.join(F.broadcast(known), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
