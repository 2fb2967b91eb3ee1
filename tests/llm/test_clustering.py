"""k-means against a plain computation with all distances."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from civload.llm import clustering


def plain(rows, k, rounds, dims, scale, seed):
    kept = {i: [math.floor(scale * x) for x in v] for i, v in rows
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)}
    first = sorted(kept, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())[:k]
    centroids = [kept[i] for i in first]
    apart = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min((apart(v, c), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        of = {i: nearest(v)[1] for i, v in kept.items()}
        for c in range(len(centroids)):
            own = [kept[i] for i in of if of[i] == c]
            if own:
                centroids[c] = [sum(x) // len(own) for x in zip(*own)]
    return {i: nearest(v)[::-1] for i, v in kept.items()}, centroids


def odd_vectors(dims: int, seed: int):
    rng = random.Random(seed)
    middles = [[rng.uniform(-1, 1) for _ in range(dims)] for _ in range(6)]
    rows = [(k, [x + rng.gauss(0, 0.15) for x in rng.choice(middles)]) for k in range(300)]
    rows += [(k, [float(rng.randrange(2)) for _ in range(dims)]) for k in range(300, 500)]  # many ties and copies
    odd = [None, [], [0.5] * (dims - 1), [None] * dims, [math.nan] * dims, [math.inf] + [0.0] * (dims - 1), [-0.0] * dims]
    return rows + [(1000 + k, v) for k, v in enumerate(odd)]


@pytest.mark.parametrize(("k", "dims", "rounds"), [(1, 3, 2), (2, 2, 3), (9, 3, 6), (16, 8, 3), (700, 2, 1)])
def test_cluster(spark, k, dims, rounds):
    rows = odd_vectors(dims, k)
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id bigint, embedding array<double>, cluster string")
    found, centroids = clustering.cluster(df.repartition(3), k=k, rounds=rounds, dims=dims, scale=8)
    expected, means = plain(rows, k, rounds, dims, 8, 1)
    assert centroids.tolist() == means
    assert {r["id"]: (r["cluster"], r["distance"]) for r in found.collect()} == expected


def test_no_usable_vectors(spark):
    df = spark.createDataFrame([(1, None), (2, [1.0])], "vec_id bigint, embedding array<float>")
    found, centroids = clustering.cluster(df)
    assert found.count() == 0 and len(centroids) == 0


def test_huge_components(spark):
    df = spark.createDataFrame([(1, [1e300, -1e300]), (2, [0.0, 0.0])], "vec_id bigint, embedding array<double>")
    found, centroids = clustering.cluster(df, k=1, rounds=0, dims=2)
    assert sorted(r["distance"] for r in found.collect()) == [0, 2 * clustering.LIMIT ** 2]


def test_table_of_clusters(spark, sf0001):
    rows = clustering.vector_clusters(spark, sf0001).collect()
    sums = {}
    for r in rows:
        sums[r["cluster"]] = sums.get(r["cluster"], 0) + r["distance"]
    assert rows and all(r["cluster_inertia"] == sums[r["cluster"]] and r["inertia"] == sum(sums.values()) for r in rows)
