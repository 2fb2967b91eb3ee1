"""Draw the documents that look most like a target set, by importance weights over hashed word n-grams.

Each text is normalised (lower case, words joined by one space) and scanned once; the CRC-32 of every
prefix that ends with a word is kept. An n-gram's CRC follows from the two prefixes at its ends: CRCs are
linear over GF(2), so the earlier prefix, shifted by the n-gram's length, cancels out of the later one. The CRC
modulo ``buckets`` is the feature.

An n-gram's gain compares how often its bucket occurs in the target and in the corpus, both counted in
full. A document's weight is its mean gain, and Gumbel noise from a hash of its id turns the highest scores
into a weighted draw without replacement. Only tables of ``buckets`` numbers reach the driver.

Words are runs of digits, ASCII letters and any other than ASCII characters. A null text and one without
words have no features and weight 0. Rows with a null id are returned without a score and are never drawn.
Columns other than id and text are left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civload.llm.words import LETTERS, text_slices
from civload.operators.ids import assign_ids
from civload.session import new_work_dir
from civload.sources.tables import read_table, write_snapshot

POLYNOMIAL = 0xEDB88320
# Bytes of words in lower case, all others as a space.
NORMAL = bytes(ord(chr(b).lower()) if b < 128 and LETTERS[b] else b if LETTERS[b] else 32 for b in range(256))


def _byte_table() -> np.ndarray:
    crcs = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        crcs = (crcs >> np.uint32(1)) ^ np.where(crcs & np.uint32(1), np.uint32(POLYNOMIAL), np.uint32(0))
    return crcs


BYTE_TABLE = _byte_table()


def _apply(tables: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    """A linear map of 32 bits, given by its values for each of the four bytes."""
    said = tables[0][crcs & np.uint32(255)]
    for k in range(1, 4):
        said = said ^ tables[k][(crcs >> np.uint32(8 * k)) & np.uint32(255)]
    return said


def _shift_tables() -> list[np.ndarray]:
    """Maps that shift a CRC by 1, 2, 4, ... bytes, each made of the one before applied twice."""
    values = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    tables = [BYTE_TABLE[values & np.uint32(255)] ^ (values >> np.uint32(8))]
    while len(tables) < 40:
        tables.append(_apply(tables[-1], tables[-1]))
    return tables


SHIFTS = _shift_tables()


def shift(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What the CRC of a prefix adds to the CRC of a text that goes on for ``lengths`` bytes."""
    crcs = crcs.copy()
    for k in range(int(lengths.max(initial=0)).bit_length()):
        longer = (lengths >> k) & 1 == 1
        crcs[longer] = _apply(SHIFTS[k], crcs[longer])
    return crcs


def ngram_crcs(text: bytes, longest: int) -> tuple[int, np.ndarray]:
    """(number of words, CRC-32 of every run of 1 to ``longest`` words joined by one space)."""
    words = b" ".join(text.translate(NORMAL).split())
    ends, crc = [], 0
    pieces = re.findall(rb" ?[^ ]+", words)
    for piece in pieces:
        crc = crc32(piece, crc)
        ends.append(crc)
    ends = np.array(ends, np.uint32)
    end = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
    # CRCs of the prefixes before each word: one space on from the last word's end.
    before = ~ends[:-1]
    before = np.append(np.uint32(0), ~(BYTE_TABLE[(before ^ np.uint32(32)) & np.uint32(255)] ^ (before >> np.uint32(8))))
    start = np.append(0, end[:-1] + 1)
    found = [ends[n:] ^ shift(before[:len(ends) - n], end[n:] - start[:len(ends) - n]) for n in range(min(longest, len(ends)))]
    return len(ends), np.concatenate(found) if found else ends


def hashed_features(texts: DataFrame, id_col: str, text_col: str, longest: int, buckets: int) -> DataFrame:
    """(``id``, ``n_words``, ``features``) of every text: its buckets, packed as unsigned integers."""
    id_type, kind = texts.schema[id_col].dataType.simpleString(), np.min_scalar_type(buckets - 1)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_slices(batch.column(1)):
                found = [ngram_crcs(data[a:b].tobytes(), longest) for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(found)), pa.array([n for n, _ in found], pa.int64()),
                     pa.array([(crcs % buckets).astype(kind).tobytes() for _, crcs in found], pa.binary())],
                    ["id", "n_words", "features"])

    return texts.select(id_col, text_col).mapInArrow(work, f"id {id_type}, n_words bigint, features binary")


def count_features(features: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs, over all rows."""
    kind = np.min_scalar_type(buckets - 1)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, data, _ in text_slices(batch.column(0)):
                total += np.bincount(data.view(kind), minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    counts = features.select("features").mapInArrow(work, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(buckets, np.int64)
    total[counts["bucket"].to_numpy()] = counts["n"].to_numpy()
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's smoothed share of the target to that of the corpus."""
    in_corpus, in_target = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([floor(1000 * log((t + 1) * in_corpus / ((s + 1) * in_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def mean_gains(features: DataFrame, gains: np.ndarray) -> DataFrame:
    """(``id``, ``n_words``, ``n_features``, ``weight``): the floored mean gain of each row's features."""
    kind = np.min_scalar_type(len(gains) - 1)
    shared = features.sparkSession.sparkContext.broadcast(gains)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_slices(batch.column(2)):
                offsets = offsets // kind.itemsize
                total = np.append(0, np.cumsum(shared.value[data.view(kind)]))
                count = np.diff(offsets)
                weight = (total[offsets[1:]] - total[offsets[:-1]]) // np.maximum(count, 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(count)), batch.column(1).slice(at, len(count)), pa.array(count), pa.array(weight)],
                    ["id", "n_words", "n_features", "weight"])

    id_type = features.schema["id"].dataType.simpleString()
    return features.mapInArrow(work, f"id {id_type}, n_words bigint, n_features bigint, weight bigint")


def draw_like(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 2, buckets: int = 10_000,
              min_words: int = 20, seed: int = 2024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``doc_id``, ``n_features``, ``weight``, ``score``, ``rank``) of every document.

    Of the documents with at least ``min_words`` words the best ``percent`` percent are drawn and ranked
    from 1, equal scores by the smaller id; the others have no rank. ``target`` needs the column ``text_col``.
    """
    spark = docs.sparkSession
    scan = lambda df, key: write_snapshot(hashed_features(df, key, text_col, longest, buckets), new_work_dir(spark, "features"))
    corpus, wanted = scan(docs, id_col), scan(target, text_col)
    gains = bucket_gains(count_features(corpus, buckets), count_features(wanted, buckets))

    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log((noise + 0.5) / 4294967296)))
    scored = mean_gains(corpus, gains).withColumn("score", score).withColumn(
        "left_out", (F.col("n_words") < min_words) | F.col("score").isNull()).withColumn("place", -F.col("score"))
    scored = write_snapshot(scored, new_work_dir(spark, "features"))
    drawn = scored.filter("not left_out").count() * percent // 100
    ranked = assign_ids(scored, ["left_out", "place", "id"], 0, "rank")
    return ranked.select(F.col("id").alias("doc_id"), "n_features", "weight", "score",
                         F.when((F.col("rank") <= drawn) & ~F.col("left_out"), F.col("rank")).alias("rank"))


def documents_like_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Draw a tenth of the documents by how much their words resemble those of the benchmark texts."""
    return draw_like(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), longest=1)
