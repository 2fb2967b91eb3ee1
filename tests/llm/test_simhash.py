"""SimHash components against all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from civload.llm import simhash
from civload.llm.components import connected_components
from texts import as_table, odd_texts


def plain_fingerprint(text: str | None, n: int) -> int:
    words = (text or "").encode().lower().split()
    grams = [b" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(values: list[int], differ: int) -> list[int]:
    """Place of the first value that each value reaches over links."""
    root = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for a, x in enumerate(values):
            for b, y in enumerate(values):
                if root[b] < root[a] and (x ^ y).bit_count() <= differ:
                    root[a], changed = root[b], True
    return root


def test_documents(spark):
    rng = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    texts = odd_texts()
    for _ in range(40):
        words[rng.randrange(400)] = f"new{rng.randrange(1000)}"
        texts.append(" ".join(words))
    prints = [plain_fingerprint(t, 3) for t in texts]
    got = simhash.near_documents(as_table(spark, texts), n=3).collect()
    assert {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in got} == {
        k: (f"{prints[k]:016x}", root) for k, root in enumerate(smallest_reachable(prints, 3))}
    assert simhash.near_documents(as_table(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize(("differ", "crowd"), [(0, 1 << 15), (1, 1 << 15), (3, 1 << 15), (3, 2), (4, 3), (6, 1 << 15)])
def test_near_fingerprints(spark, tmp_path, monkeypatch, differ, crowd):
    monkeypatch.setattr(simhash, "PLACE_SIZE", crowd)
    rng = random.Random(differ)
    values = set()
    for _ in range(30):  # clouds of values around random ones, of very different density
        middle, reach = rng.getrandbits(64), rng.randrange(1, 12)
        for _ in range(rng.choice([1, 5, 20])):
            values.add(middle ^ sum(1 << b for b in {rng.randrange(64) for _ in range(rng.randrange(reach + 1))}))
    values = sorted(values)
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    spark.createDataFrame([(v,) for v in signed], "print bigint").write.parquet(f"{tmp_path}/prints")
    ties = simhash.near_fingerprints(spark.read.parquet(f"{tmp_path}/prints"), differ)
    where = {r["id"]: r["component"] for r in connected_components(ties).collect()}
    roots = smallest_reachable(values, differ)
    groups = lambda names: {frozenset(np.flatnonzero([n == name for n in names]).tolist()) for name in names}
    assert groups([where.get(v, v) for v in signed]) == groups(roots)


@pytest.mark.parametrize("parts", [1, 2, 3, 4])
def test_thresholds_add_up_and_cost_least(parts):
    rng = np.random.default_rng(1)
    near = rng.random((8, 256, 4)) / 100
    plan = simhash.Plan(np.arange(64), near, 1000, np.array_split(np.arange(8), parts), 3)
    values = rng.integers(0, 1 << 63, 50).astype(np.uint64)
    chosen, cost = plan.thresholds(plan.near_blocks(values))
    assert (chosen.sum(axis=1) == 3 - parts + 1).all() and (chosen >= -1).all()
    costs = plan.costs(plan.near_blocks(values))
    for k in range(50):
        every = [sum(c[k, a] for c, a in zip(costs, some)) for some in np.ndindex(*[5] * parts) if sum(some) == 4]
        assert cost[k] == pytest.approx(min(every))
