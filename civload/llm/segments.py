"""Bring every two equal windows of a corpus into one task, without comparing all with all.

A window is ``length`` consecutive symbols (bytes or words) of one text. Among the hashes of the short
grams inside a window the smallest is its key: equal windows have equal keys, and neighbouring windows
mostly share theirs, so a text falls into segments of windows with one key. A first pass counts the
places of each key; the second sends only segments whose key occurs more than once, grouped by key.

Keys that repeat are passed to the second pass as a bit filter of bounded size. Where a very large corpus
fills it, more segments travel than need to; results stay the same. Keys with more than
``HOT_SEGMENTS`` segments would overfill a task: their windows are compared one by one through hashes
in a plain aggregation (``hot_windows``). There are at most ``HOT_KEYS`` such keys, as the bound rises
with the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civload.llm.filters import bit_filter, in_filter, split_by_ids
from civload.llm.words import BYTE_VALUES, find_words, power_tables, scramble, text_slices

HOT_SEGMENTS = 20_000
HOT_KEYS = 1 << 16
CHUNK_BYTES = 1 << 20

SEGMENT = "key bigint, doc {id}, start int, piece binary"


@dataclass(frozen=True)
class Unit:
    """What windows are made of: ``words`` or bytes, how many, and the symbols of a gram."""

    words: bool
    length: int
    gram: int


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done * 2 <= width:
        x = np.minimum(x[:-done], x[done:])
        done *= 2
    rest = width - done
    return np.minimum(x[:len(x) - rest], x[rest:]) if rest else x


def run_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` symbols from each position on."""
    power, inverse = power_tables(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:len(values)], out=total[1:])
    said = (total[length:] - total[:-length]) * inverse[:len(values) - length + 1]
    return (said ^ (said >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def cut_segments(values: np.ndarray, first: np.ndarray, unit: Unit) -> tuple[np.ndarray, ...]:
    """(first window, windows, key, places of the key) of each segment; text i is
    values[first[i]:first[i + 1]]. The key is the hash of the leftmost of the smallest grams."""
    windows = len(values) - unit.length + 1
    if windows < 1:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64), np.zeros(0, np.int64))
    grams = run_hashes(values, unit.gram)
    half = np.uint64(32)
    smallest = _sliding_min((grams >> half << half) | np.arange(len(grams), dtype=np.uint64), unit.length - unit.gram + 1)
    moved = np.ones(windows, bool)
    moved[1:] = smallest[1:] != smallest[:-1]
    # Windows that run over the end of a text do not count.
    over = np.zeros(windows + 1, np.int32)
    begin = np.clip(np.maximum(first[1:] - unit.length + 1, first[:-1]), 0, windows)
    np.add.at(over, begin, 1)
    np.add.at(over, np.maximum(np.minimum(first[1:], windows), begin), -1)
    inside = np.cumsum(over)[:-1] == 0
    moved[1:] |= inside[1:] != inside[:-1]
    moved[first[:-1][first[:-1] < windows]] = True
    at = np.flatnonzero(moved)
    keys = scramble(grams[smallest[at] & np.uint64(0xFFFFFFFF)])  # the smallest hashes lie close together
    # A run of places with one key, as in periodic text, is one segment.
    new = np.ones(len(at), bool)
    new[1:] = (keys[1:] != keys[:-1]) | (inside[at[1:]] != inside[at[:-1]])
    new[np.searchsorted(at, first[:-1][first[:-1] < windows])] = True
    lead = np.flatnonzero(new)
    kept = inside[at[lead]]
    return (at[lead][kept], np.diff(at[lead], append=windows)[kept], keys[lead][kept],
            np.diff(lead, append=len(at))[kept])


def _symbols(data: np.ndarray, offsets: np.ndarray, unit: Unit) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(symbols, first symbol of each text, first byte and end byte of each symbol)."""
    if unit.words:
        words = find_words(data, offsets)
        return words.hashes, words.first, words.starts, words.ends
    place = np.arange(len(data) + 1)
    return BYTE_VALUES[data], offsets, place[:-1], place[1:]


def _scan(docs: DataFrame, schema: str, unit: Unit, rows: Callable) -> DataFrame:
    """Apply ``rows(ids, texts of the slice, segments)`` to each slice of texts."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_slices(batch.column(1)):
                values, first, begin, end = _symbols(data, offsets, unit)
                start, count, key, places = cut_segments(values, first, unit)
                owner = np.searchsorted(first, start, side="right") - 1
                yield from rows(batch.column(0).slice(at, len(first) - 1), data, values, begin, end, first, owner,
                                start, count, key, places)

    return docs.mapInArrow(work, schema)


def repeated_segments(docs: DataFrame, unit: Unit) -> tuple[DataFrame, DataFrame]:
    """Segments whose key occurs again, of (id, text) rows: (segments to compare by key, hot windows).

    A segment has its ``key``, ``doc``, ``start`` (first symbol in the text) and ``piece``: the bytes of
    all its windows. Hot windows have ``doc``, ``start`` and the ``window`` hash.
    """
    spark = docs.sparkSession
    id_type = docs.schema[0].dataType.simpleString()

    def only_keys(ids, data, values, begin, end, first, owner, start, count, key, places):
        yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(places)], ["key", "n"])

    counted = _scan(docs, "key bigint, n bigint", unit, only_keys).groupBy("key").agg(
        F.count(F.lit(1)).alias("segments"), F.sum("n").alias("n")).filter("n > 1").checkpoint()
    many, total = counted.agg(F.count(F.lit(1)), F.sum("segments")).first()
    limit = max(HOT_SEGMENTS, (total or 0) // HOT_KEYS)
    hot = np.array([r[0] for r in counted.filter(F.col("segments") > limit).select("key").collect()], np.int64)
    shared = spark.sparkContext.broadcast((bit_filter(counted, many), np.sort(hot.view(np.uint64))))

    def chosen(key: np.ndarray, hot_ones: bool) -> np.ndarray:
        table, hot = shared.value
        is_hot = np.isin(key, hot)
        return np.flatnonzero(is_hot if hot_ones else in_filter(table, key) & ~is_hot)

    def pieces(ids, data, values, begin, end, first, owner, start, count, key, places):
        at = chosen(key, False)
        a, b = begin[start[at]], end[start[at] + count[at] + unit.length - 2]
        raw = data.tobytes()
        yield pa.RecordBatch.from_arrays(
            [pa.array(key[at].view(np.int64)), ids.take(pa.array(owner[at])),
             pa.array((start[at] - first[owner[at]]).astype(np.int32)),
             pa.array([raw[x:y] for x, y in zip(a.tolist(), b.tolist(), strict=True)], pa.binary())],
            ["key", "doc", "start", "piece"])

    def windows(ids, data, values, begin, end, first, owner, start, count, key, places):
        at = chosen(key, True)
        every = np.repeat(start[at] - np.cumsum(count[at]) + count[at], count[at]) + np.arange(count[at].sum())
        who = np.repeat(owner[at], count[at])
        said = run_hashes(values, unit.length)[every] if len(every) else np.zeros(0, np.uint64)
        yield pa.RecordBatch.from_arrays(
            [ids.take(pa.array(who)), pa.array((every - first[who]).astype(np.int32)), pa.array(said.view(np.int64))],
            ["doc", "start", "window"])

    found = _scan(docs, SEGMENT.format(id=id_type), unit, pieces)
    hot_schema = f"doc {id_type}, start int, window bigint"
    return found, (_scan(docs, hot_schema, unit, windows) if len(hot) else spark.createDataFrame([], hot_schema))


def compare_by_key(segments: DataFrame, compare: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """Apply ``compare`` to chunks of segments that hold all segments of their keys. It returns ``doc``,
    ``start`` and ``size`` of runs of symbols."""
    id_type = segments.schema["doc"].dataType.simpleString()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(0).to_numpy()
            ends = np.flatnonzero(np.append(keys[1:] != keys[:-1], False)) + 1
            at = 0
            if waiting and waiting[-1].column(0)[-1].as_py() != keys[0] and size > CHUNK_BYTES:
                yield from compare(pa.Table.from_batches(waiting)).to_batches()
                waiting, size = [], 0
            lengths = np.cumsum(np.diff(np.array(batch.column(3).buffers()[1]).view(np.int32)[
                batch.column(3).offset:batch.column(3).offset + len(keys) + 1]))
            for end in ends:
                if size + lengths[end - 1] - (lengths[at - 1] if at else 0) > CHUNK_BYTES:
                    waiting.append(batch.slice(at, end - at))
                    yield from compare(pa.Table.from_batches(waiting)).to_batches()
                    waiting, size, at = [], 0, end
            if at < len(keys):
                waiting.append(batch.slice(at))
                size += lengths[-1] - (lengths[at - 1] if at else 0)
        if waiting:
            yield from compare(pa.Table.from_batches(waiting)).to_batches()

    return (segments.repartition("key").sortWithinPartitions("key")
            .mapInArrow(work, f"doc {id_type}, start int, size int"))


def hot_runs(windows: DataFrame, repeated: str, length: int) -> DataFrame:
    """Runs of the hot windows for which ``repeated`` holds: SQL over ``doc``, the ``copies`` of the
    window and ``low``, the smallest doc that has it."""
    seen = windows.groupBy("window").agg(F.count(F.lit(1)).alias("copies"), F.min("doc").alias("low")).filter("copies > 1")
    return windows.join(seen, "window").filter(repeated).select("doc", "start", F.lit(length).alias("size"))


def attach_runs(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """Add to (``doc``, ``text``) the sorted ``runs`` of each text, null without any. Only texts that may
    have runs are shuffled."""
    merged = runs.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("start", "size"))).alias("runs")).checkpoint()
    maybe, sure = split_by_ids(texts, "doc", merged.select("doc"))
    return maybe.join(merged, "doc", "left").union(sure.withColumn("runs", F.lit(None).cast(merged.schema["runs"].dataType)))


def joined_spans(runs: list[dict] | None) -> list[tuple[int, int]]:
    """Merge sorted runs that overlap or touch into (start, end) spans."""
    spans: list[tuple[int, int]] = []
    for run in runs or []:
        start, end = run["start"], run["start"] + run["size"]
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
        else:
            spans.append((start, end))
    return spans
