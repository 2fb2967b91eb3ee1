"""Remove byte strings that occur more than once in a corpus, found with suffix arrays.

``segments`` brings texts that may share a string of ``length`` bytes into one task. There the suffixes
that start a window are sorted by their first ``length`` bytes, by prefix doubling; equal ones stay in
text order. A position's longest previous factor reaches ``length`` when the previous smaller position
in suffix order (or the next one) shares that many bytes. Texts count as one sequence in the order of
their ids, but no match crosses from one text into another.

``keep="first"`` removes the bytes of every string that also starts earlier; ``keep="none"`` removes the
first copy, too. Strings are judged on the input, not on what is left, and overlapping ones add up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civload.llm.segments import Unit, attach_runs, compare_by_key, hot_runs, joined_spans, repeated_segments
from civload.llm.suffixes import suffix_order
from civload.sources.tables import read_table


def previous_factors(order: np.ndarray, ranks: np.ndarray, valid: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each position: whether an earlier valid one, and whether a later one, shares the factor.

    In suffix order equal suffixes lie together in text order, so the previous smaller position is the
    neighbour above and the next larger one the neighbour below.
    """
    order = order[valid[order]]
    same = ranks[order[1:]] == ranks[order[:-1]]
    earlier, later = np.zeros(len(valid), bool), np.zeros(len(valid), bool)
    earlier[order[1:]] = same
    later[order[:-1]] = same
    return earlier, later


def _compare(table: pa.Table, length: int, keep_first: bool) -> pa.Table:
    """Runs of repeated bytes among the segments of some keys."""
    table = table.sort_by([("doc", "ascending"), ("start", "ascending")]) if keep_first else table
    start = table["start"].to_numpy()
    coded = pc.dictionary_encode(table["piece"].combine_chunks())
    coded = coded.combine_chunks() if isinstance(coded, pa.ChunkedArray) else coded
    which = coded.indices.to_numpy()
    pieces = coded.dictionary.to_pylist()
    copies = np.bincount(which, minlength=len(pieces))
    again = np.ones(len(which), bool)  # rows after the first with their piece
    again[np.unique(which, return_index=True)[1]] = False

    sizes = np.array([len(p) for p in pieces])
    first = np.cumsum(sizes) - sizes
    data = np.frombuffer(b"".join(pieces), np.uint8)
    owner = np.repeat(np.arange(len(pieces)), sizes)
    valid = np.arange(len(data)) + length <= (first + sizes)[owner]
    earlier, later = previous_factors(*suffix_order(data, length), valid)
    found = earlier if keep_first else earlier | later | (copies > 1)[owner]
    begin = np.flatnonzero(found & valid)
    # Neighbouring windows make one run.
    new = np.ones(len(begin), bool)
    new[1:] = (np.diff(begin) > 1) | (owner[begin[1:]] != owner[begin[:-1]])
    lead = np.flatnonzero(new)
    run_start, run_size = begin[lead], np.diff(lead, append=len(begin)) + length - 1

    # Runs within a piece hold for its first row; all later rows with the piece are repeated wholly.
    whole = np.flatnonzero(again | (copies[which] > 1)) if not keep_first else np.flatnonzero(again)
    home = np.zeros(len(pieces), np.int64)
    home[which[~again]] = np.flatnonzero(~again)
    part = owner[run_start]
    if not keep_first:
        run_start, run_size, part = (x[copies[part] == 1] for x in (run_start, run_size, part))
    rows = np.concatenate([whole, home[part]])
    return pa.table({
        "doc": table["doc"].take(pa.array(rows)),
        "start": pa.array(np.concatenate([start[whole], start[home[part]] + run_start - first[part]]).astype(np.int32)),
        "size": pa.array(np.concatenate([sizes[which[whole]], run_size]).astype(np.int32))})


def remove_repeated_bytes(docs: DataFrame, length: int = 200, keep: str = "first", id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """(``id_col``, ``kept`` binary, ``n_bytes``, ``spans``) of every text: what is left of its UTF-8 bytes
    and the (start, end) spans removed.

    Null texts are empty. Ids are unique and not null. A cut may fall inside a character.
    """
    if keep not in ("first", "none") or length < 16:
        raise ValueError("keep is 'first' or 'none', and length 16 or more")
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    unit = Unit(words=False, length=length, gram=max(8, length // 6))
    segments, hot = repeated_segments(texts, unit)
    runs = compare_by_key(segments, lambda table: _compare(table, length, keep == "first"))
    if keep == "none":
        runs = runs.union(hot_runs(hot, "true", length))
    else:
        firsts = hot.groupBy("window").agg(F.min(F.struct("doc", "start")).alias("low"))
        runs = runs.union(hot.join(firsts, "window").filter("struct(doc, start) > low")
                          .select("doc", "start", F.lit(length).alias("size")))
    schema = f"{id_col} {texts.schema[0].dataType.simpleString()}, kept binary, n_bytes bigint, spans array<struct<start:int,end:int>>"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, spans = [], [], []
            for text, found in zip(batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist(), strict=True):
                text = text or b""
                own = joined_spans(found)
                at = [0, *(x for span in own for x in span), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(at[::2], at[1::2], strict=True)) if own else text)
                sizes.append(len(text))
                spans.append([{"start": a, "end": b} for a, b in own])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()), pa.array(sizes, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                [id_col, "kept", "n_bytes", "spans"])

    return attach_runs(texts, runs).mapInArrow(cut, schema)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the bytes of 200-byte strings that also start anywhere else."""
    left = remove_repeated_bytes(read_table(spark, root, "documents"), 200, keep="none")
    return left.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                       F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
