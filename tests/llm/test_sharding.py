from __future__ import annotations

import numpy as np
import pytest

from civload.llm import sharding


@pytest.mark.parametrize("n", [1, 2, 3, 17, 1000, 4097])
def test_permutation_is_one_to_one_and_invertible(n):
    places = sharding.permute(np.arange(n), n)
    assert sorted(places) == list(range(n))
    assert (sharding.permute(places, n, inverse=True) == np.arange(n)).all()


def test_shards(spark):
    ids = [k * 7 for k in range(500)]
    table = spark.createDataFrame([(k, "t") for k in ids], "doc_id bigint, text string")
    rows = sharding.shuffle_into_shards(table.repartition(5), 24, ["doc_id"]).collect()
    again = sharding.shuffle_into_shards(table.repartition(2), 24, ["doc_id"]).collect()
    assert sorted(rows) == sorted(again)
    slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(24)}
    assert all(v == list(range(len(v))) and len(v) in (20, 21) for v in slots.values())
    for r in rows:
        assert r["doc_id"] == ids[r["row_number"]]
        assert sharding.place_of(r["row_number"], 500, 24) == (r["shard"], r["slot"])
        assert sharding.row_at(r["shard"], r["slot"], 500, 24) == r["row_number"]
    assert sharding.shuffle_into_shards(table.limit(0), 24, ["doc_id"]).count() == 0


def test_columns_of_the_caller_stay(spark):
    names = ["doc_id", "_place", "place", "part", "_part", "row", "offset", "n"]
    table = spark.createDataFrame([(k, *range(7)) for k in range(20)], names)
    placed = sharding.shuffle_into_shards(table, 3, ["doc_id"])
    assert set(placed.columns) == {*names, "row_number", "shard", "slot"}
    assert sorted(placed.select(*names).collect()) == sorted(table.collect())
