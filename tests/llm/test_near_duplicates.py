"""The n-gram join against all pairs, and connected components on shapes that take many passes."""

from __future__ import annotations

import random
from fractions import Fraction

import pytest

from civload.llm import shingle_join
from civload.llm.components import connected_components
from texts import as_table, odd_texts


def all_pairs(texts, n, share):
    """{id: (set size, smallest linked id, links)} by comparing every pair."""
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        count = max(1, len(words) - n + 1) if words else 0
        sets.append({tuple(words[i:i + n]) for i in range(count)})
    links = {k: [m for m in range(len(sets)) if m != k and sets[k] and sets[m]
                 and Fraction(100 * len(sets[k] & sets[m]), len(sets[k] | sets[m])) >= share] for k in range(len(sets))}
    said = {}
    for k in links:
        seen, todo = {k}, [k]
        while todo:
            new = [m for m in links[todo.pop()] if m not in seen]
            seen.update(new)
            todo += new
        said[k] = (len(sets[k]), min(seen), len(links[k]))
    return said


@pytest.mark.parametrize(("n", "share", "block"), [(3, 90, 1024), (5, 80, 1024), (2, 60, 4)])
def test_near_duplicates(spark, monkeypatch, n, share, block):
    monkeypatch.setattr(shingle_join, "BLOCK_ROWS", block)
    rng = random.Random(1)
    words = [f"w{k}" for k in range(60)]
    texts = odd_texts()
    for _ in range(25):  # copies of one text with more and more words changed
        words[rng.randrange(60)] = f"new{rng.randrange(1000)}"
        texts.append(" ".join(words))
    got = shingle_join.near_duplicates(as_table(spark, texts), n, share).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["n_links"]) for r in got} == all_pairs(texts, n, share)


def test_keep_one_of_each(spark):
    text = " ".join(f"w{k}" for k in range(40))
    kept = shingle_join.keep_one_of_each(as_table(spark, ["other", text, text + " more", None, text, ""]))
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 1, 3, 5]
    assert shingle_join.keep_one_of_each(as_table(spark, ["x"]).limit(0)).count() == 0


def test_components_of_paths_and_stars(spark):
    path = [(k, k + 1) for k in range(100, 160)]
    star = [(7, k) for k in range(200, 260)]
    edges = spark.createDataFrame([*path, *star, (5, 5), (None, 9), (300, 299), (300, 299)], "a bigint, b bigint")
    got = {r["id"]: r["component"] for r in connected_components(edges).collect()}
    assert got == {**{k: 100 for k in range(100, 161)}, **{k: 7 for k in [7, *range(200, 260)]}, 299: 299, 300: 299}
