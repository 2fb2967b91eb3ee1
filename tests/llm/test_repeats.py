"""Repeated bytes and passages against a direct search of all windows."""

from __future__ import annotations

from collections import defaultdict

import pytest

from civload.llm import segments
from civload.llm.repeated_bytes import remove_repeated_bytes
from civload.llm.repeated_passages import remove_repeated_passages
from texts import as_table, odd_texts


def expected(sequences, length, gone):
    """(what is left, number removed) when the windows that ``gone(place, all places)`` names go."""
    places = defaultdict(list)
    for k, s in enumerate(sequences):
        for i in range(len(s) - length + 1):
            places[tuple(s[i:i + length])].append((k, i))
    removed = [[False] * len(s) for s in sequences]
    for found in places.values():
        for k, i in found:
            if gone((k, i), found):
                removed[k][i:i + length] = [True] * length
    return [[x for x, r in zip(s, flags, strict=True) if not r] for s, flags in zip(sequences, removed, strict=True)]


@pytest.mark.parametrize("hot", [20_000, 3])
@pytest.mark.parametrize("keep", ["first", "none"])
def test_repeated_bytes(spark, monkeypatch, hot, keep):
    monkeypatch.setattr(segments, "HOT_SEGMENTS", hot)
    texts = odd_texts()
    data = [(t or "").encode() for t in texts]
    want = expected(data, 60, (lambda at, found: len(found) > 1) if keep == "none" else (lambda at, found: at > min(found)))
    rows = remove_repeated_bytes(as_table(spark, texts), 60, keep).collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in rows} == {k: bytes(w) for k, w in enumerate(want)}
    for r in rows:
        assert r["n_bytes"] == len(data[r["doc_id"]])
        assert sum(s["end"] - s["start"] for s in r["spans"]) == r["n_bytes"] - len(r["kept"])


@pytest.mark.parametrize("hot", [20_000, 3])
def test_repeated_passages(spark, monkeypatch, hot):
    monkeypatch.setattr(segments, "HOT_SEGMENTS", hot)
    texts = odd_texts(5)
    words = [(t or "").encode().split() for t in texts]
    want = expected(words, 12, lambda at, found: min(found)[0] < at[0])
    rows = remove_repeated_passages(as_table(spark, texts), 12).collect()
    assert {r["doc_id"]: r["kept"].encode() for r in rows} == {k: b" ".join(w) for k, w in enumerate(want)}
    assert all(r["n_words"] == len(words[r["doc_id"]]) for r in rows)


def test_no_documents(spark):
    empty = as_table(spark, ["x"]).limit(0)
    assert remove_repeated_bytes(empty).count() == 0
    assert remove_repeated_passages(empty).count() == 0
