from __future__ import annotations

import random

from pyspark.sql import functions as F

from civload.llm.fingerprints import SLOTS, fingerprint, fingerprint_texts, likeness
from texts import as_table, odd_texts


def test_equal_texts_and_shifted_copies(spark):
    rng = random.Random(6)
    text = "".join(rng.choice("abcdefgh ") for _ in range(6000))
    other = "".join(rng.choice("abcdefgh ") for _ in range(6000))
    texts = [text, "new start, " + text, text[:4000] + other[:2000], other, text, None, ""]
    rows = as_table(spark, texts).withColumn("f", fingerprint("text"))
    first = rows.filter("doc_id = 0").select(F.col("f").alias("g"))
    near = {r[0]: r[1] for r in rows.crossJoin(first).select("doc_id", likeness("f", "g")).collect()}
    assert near[0] == near[4] == 1 and near[1] > 0.9 and 0.3 < near[2] < 0.75 and near[3] < 0.1 and near[5] == near[6] == 0


def test_fingerprints_do_not_depend_on_neighbours():
    texts = [(t or "").encode() for t in odd_texts()]
    assert fingerprint_texts(texts) == [fingerprint_texts([t])[0] for t in texts]
    assert fingerprint_texts([b""]) == ["0000" * SLOTS]
