"""Prefix CRCs against zlib, and the draw against a plain computation."""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from math import floor, log
from zlib import crc32

import pytest

from civload.llm import resampling
from texts import as_table, odd_texts


def features(text: str | None, longest: int) -> tuple[int, list[bytes]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [" ".join(words[i:i + n]).encode() for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("text", ["", "a", " One, two-three; été  x9 " * 50, "…" * 3000 + " end", "ß\x00\x7f Ü"])
def test_ngram_crcs(text):
    count, grams = features(text, 4)
    got = resampling.ngram_crcs(text.encode(), 4)
    assert (got[0], got[1].tolist()) == (count, [crc32(g) for g in grams])


@pytest.mark.parametrize(("longest", "buckets"), [(1, 10_000), (3, 97), (2, 1 << 17)])
def test_draw(spark, longest, buckets):
    texts = odd_texts() + ["Some LONG text, 1-2-3! " * 9, "ab cd " * 15]
    target = ["ab cd ab é", None, "", "some text", "some text"]
    found = [features(t, longest) for t in texts]
    corpus = Counter(crc32(g) % buckets for _, grams in found for g in grams)
    wanted = Counter(crc32(g) % buckets for t in target for g in features(t, longest)[1])
    s_all, t_all = corpus.total() + buckets, wanted.total() + buckets
    rows = {}
    for k, (words, grams) in enumerate(found):
        gains = [floor(1000 * log((wanted[b] + 1) * s_all / ((corpus[b] + 1) * t_all))) for b in (crc32(g) % buckets for g in grams)]
        weight = sum(gains) // len(gains) if gains else 0
        noise = int(hashlib.sha256(f"2024:{k}".encode()).hexdigest()[:8], 16)
        rows[k] = [len(grams), weight, weight + floor(-1000 * log(-log((noise + 0.5) / 4294967296))), words]
    able = sorted((k for k in rows if rows[k][3] >= 20), key=lambda k: (-rows[k][2], k))
    ranks = {k: i + 1 for i, k in enumerate(able[:len(able) * 30 // 100])}
    docs, table = as_table(spark, texts), as_table(spark, target)
    got = resampling.draw_like(docs.repartition(3), table, percent=30, longest=longest, buckets=buckets).collect()
    assert len(ranks) > 5
    assert {tuple(r) for r in got} == {(k, *rows[k][:3], ranks.get(k)) for k in rows}


def test_empty_tables_and_null_ids(spark):
    docs = as_table(spark, ["a b c"])
    assert resampling.draw_like(docs.limit(0), docs).count() == 0
    unnamed = docs.selectExpr("cast(null as bigint) as doc_id", "text")
    assert [tuple(r) for r in resampling.draw_like(unnamed, docs.limit(0), min_words=1).collect()] == [(None, 5, floor(1000 * log(10_005 / 20_000)), None, None)]
