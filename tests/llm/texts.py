"""Small sets of texts for the tests, all made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession


def odd_texts(seed: int = 3) -> list[str | None]:
    """Random word texts that repeat parts of each other, with null, empty, periodic and one-word rows."""
    rng = random.Random(seed)
    passages = [" ".join(rng.choice("ab cd é fgh i jk".split()) for _ in range(90)) for _ in range(4)]
    texts: list[str | None] = [None, "", " \t\n", "one", "two words", "a" * 700, "ab " * 300, "x y " * 80]
    for _ in range(40):
        start = rng.randrange(100)
        texts.append(passages[rng.randrange(4)][start:start + rng.randrange(250)] + rng.choice(["", " Zz", "é "])
                     + rng.choice(passages))
    return [*texts, texts[-1], texts[-1], passages[0].upper()]


def as_table(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """The texts as documents, with columns whose names the operators use themselves."""
    rows = [(k, text, "x", k, None) for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, doc string, start int, changed string")
