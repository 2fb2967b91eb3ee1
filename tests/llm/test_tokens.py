"""Encoding must equal the tokenizer library's own, and decoding must give the text back."""

from __future__ import annotations

import random

from civload.llm import tokens
from texts import as_table, odd_texts


def test_round_trip_and_ids(spark):
    with open(tokens.default_rank_file(), "rb") as f:
        library = tokens._encoding(f.read())
    rng = random.Random(2)
    parts = ["a", "Ab", " ", "  ", "\n", "'s", "é", "9", "!", "　", "<|endoftext|>", "日本", "🙂"]
    texts = [*odd_texts(), "".join(rng.choice(parts) for _ in range(150_000)), "x" + " " * 5000 + "y", "\t" * 5000]
    bpe = tokens.ByteBpe(spark, tokens.default_rank_file())
    rows = as_table(spark, texts).withColumn("ids", bpe.encode("text")).withColumn("said", bpe.decode("ids")).collect()
    for r in rows:
        assert r["ids"] == library.encode_ordinary(texts[r["doc_id"]] or "")
        assert bytes(r["said"]).decode() == (texts[r["doc_id"]] or "")


def test_very_long_white_space():
    with open(tokens.default_rank_file(), "rb") as f:
        library = tokens._encoding(f.read())
    text = "a" + " " * 1_000_000 + "b"
    assert library.decode(tokens.encode_text(library, text)) == text
