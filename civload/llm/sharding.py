"""Reproducible shuffling of rows into shards of equal row counts.

Rows are numbered 0..n-1 in the order of a key, whatever the partitioning of the input, and
a keyed Feistel permutation of 0..n-1 gives every row its place in the shuffled order. Place p
is slot p div s of shard p mod s. The permutation is a formula, so a loader can compute where a
row went (``place_of``) or which row lies in a slot (``row_at``) without reading a table.

The permutation works on the smallest even number of bits that holds n values; a result of n or
more is permuted again until it falls below n (cycle walking), which keeps it one-to-one.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civload.operators.ids import assign_ids, max_id
from civload.sources.tables import read_table

ROUNDS = 6
SEED = 20_240_501


def _half_bits(n: int) -> int:
    return max(1, (max(n - 1, 1).bit_length() + 1) // 2)


def _mix(half: np.ndarray, key: int) -> np.ndarray:
    """Scramble 64-bit values under a round key (multiply and shift, wrapping)."""
    x = half ^ np.uint64(key)
    for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        x = (x ^ (x >> np.uint64(29))) * np.uint64(multiplier)
    return x ^ (x >> np.uint64(32))


def _round_keys(seed: int) -> list[int]:
    return [int(k) for k in np.random.SeedSequence(seed).generate_state(ROUNDS, np.uint64)]


def permute(rows: np.ndarray, n: int, seed: int = SEED, inverse: bool = False) -> np.ndarray:
    """Map row numbers below ``n`` one-to-one to places below ``n``, or back with ``inverse``."""
    bits = np.uint64(_half_bits(n))
    mask = np.uint64((1 << int(bits)) - 1)
    keys = _round_keys(seed)
    out = np.asarray(rows).astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> bits, out[todo] & mask
        if inverse:
            for key in reversed(keys):
                left, right = right ^ (_mix(left, key) & mask), left
        else:
            for key in keys:
                left, right = right, left ^ (_mix(right, key) & mask)
        out[todo] = (left << bits) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def place_of(row: int, n: int, shards: int, seed: int = SEED) -> tuple[int, int]:
    """(shard, slot) of a row number."""
    place = int(permute(np.array([row]), n, seed)[0])
    return place % shards, place // shards


def row_at(shard: int, slot: int, n: int, shards: int, seed: int = SEED) -> int:
    """Row number stored in a slot of a shard."""
    return int(permute(np.array([slot * shards + shard]), n, seed, inverse=True)[0])


def shuffle_into_shards(df: DataFrame, shards: int, order_by: list[str], seed: int = SEED) -> DataFrame:
    """Add ``row_number`` (from 0, by ``order_by``), ``shard`` and ``slot`` to each row.

    Shard sizes differ by one row at most and slots of a shard run from 0 without gaps. Rows that
    tie on ``order_by`` take neighbouring numbers in an order that is fixed within the run; an
    empty table stays empty. The frame should be narrow: it is sorted once by ``order_by``.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    clash = {"row_number", "shard", "slot"} & {c.lower() for c in df.columns}
    if clash:
        raise ValueError(f"rename the columns {sorted(clash)} first")
    numbered = assign_ids(df, order_by, -1, "row_number")
    n = max_id(numbered, "row_number") + 1

    @F.pandas_udf("bigint")
    def place(rows: pd.Series) -> pd.Series:
        return pd.Series(permute(rows.to_numpy(), n, seed))

    placed = numbered.select(F.struct("*").alias("row"), place("row_number").alias("place"))
    return placed.select("row.*", (F.col("place") % shards).cast("int").alias("shard"), F.expr(f"place div {shards}").alias("slot"))


def document_shards(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """Shard and slot of every document; ``size`` is its UTF-8 bytes plus an 8-byte length.

    A null text counts as empty. ``law`` names what is balanced: row counts.
    """
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = shuffle_into_shards(docs, shards, ["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
