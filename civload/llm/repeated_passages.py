"""Remove word passages that also occur in an earlier document, found with a compressed index.

``segments`` deals the texts out so that documents that may share ``length`` consecutive words meet in
one shard. A shard indexes its distinct segments with an FM-index: the Burrows-Wheeler transform of their
words in a wavelet matrix of packed bits with block counts. Every window of every segment is then
streamed through it by backward search, word by word from its end; the number of words matched so far is
its matching statistic. A search goes on while some document with a smaller id holds the words, which
the smallest id over the matching range of suffixes tells. Windows that reach ``length`` are reported.

Passages are judged on the input, not on what is left, and overlapping ones add up. Repeats within one
document do not count. Words are runs of anything but ASCII white space and compared as they are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civload.llm.segments import Unit, attach_runs, compare_by_key, hot_runs, joined_spans, repeated_segments
from civload.llm.suffixes import suffix_order
from civload.llm.words import scramble, word_hashes
from civload.sources.tables import read_table


class WaveletMatrix:
    """Counts of a symbol before a position, over packed bits: 1.5 bits for each symbol and level."""

    def __init__(self, symbols: np.ndarray):
        self.levels = max(1, int(symbols.max()).bit_length()) if len(symbols) else 1
        self.bits, self.blocks, self.zeros = [], [], []
        for level in reversed(range(self.levels)):
            bit = (symbols >> level) & 1 == 1
            packed = np.packbits(np.append(bit, np.zeros(64 + -len(bit) % 64, bool)), bitorder="little").view(np.uint64)
            self.bits.append(packed)
            self.blocks.append(np.cumsum(np.append(0, np.bitwise_count(packed)[:-1]), dtype=np.int32))
            self.zeros.append(int(len(bit) - bit.sum()))
            symbols = np.concatenate([symbols[~bit], symbols[bit]])

    def follow(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Place of each position after sorting by the bits of its symbol; the distance between two
        positions is then the number of the symbol between them."""
        for k, (bits, blocks, zeros) in enumerate(zip(self.bits, self.blocks, self.zeros, strict=True)):
            word = at >> 6
            ones = blocks[word] + np.bitwise_count(bits[word] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)))
            at = np.where((symbol >> (self.levels - 1 - k)) & 1 == 1, zeros + ones, at - ones)
        return at


class PassageIndex:
    """FM-index over the words of a shard, with the document of each suffix."""

    def __init__(self, symbols: np.ndarray, docs: np.ndarray):
        """``symbols`` are numbered from 1, with 0 between segments and at the end."""
        order, _ = suffix_order(symbols)
        self.before = WaveletMatrix(symbols[order - 1])
        count = np.bincount(symbols)
        self.first = np.cumsum(count) - count
        self.count = count
        every = np.arange(len(count))
        self.base = self.before.follow(every, np.zeros(len(count), np.int64))
        self.low = [docs[order]]  # smallest document over 1, 2, 4, ... suffixes from each on
        while 1 << len(self.low) <= len(order):
            half = 1 << (len(self.low) - 1)
            self.low.append(np.minimum(self.low[-1][:-half], self.low[-1][half:]))

    def _smallest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Smallest document over the suffixes from ``low`` up to ``high`` (not empty)."""
        level = np.frexp((high - low).astype(np.float64))[1] - 1
        said = np.empty(len(low), self.low[0].dtype)
        for k in np.unique(level):
            at = level == k
            said[at] = np.minimum(self.low[k][low[at]], self.low[k][high[at] - (1 << k)])
        return said

    def matched(self, symbols: np.ndarray, ends: np.ndarray, length: int, docs: np.ndarray) -> np.ndarray:
        """Words before each end, up to ``length``, that a document smaller than ``docs`` also has in a row."""
        said = np.zeros(len(ends), np.int64)
        lanes = np.arange(len(ends))
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), len(symbols), np.int64)
        for step in range(length):
            symbol = symbols[ends[lanes] - 1 - step]
            if step:
                shift = self.first[symbol] - self.base[symbol]
                both = self.before.follow(np.concatenate([symbol, symbol]), np.concatenate([low, high]))
                low, high = both[:len(lanes)] + shift, both[len(lanes):] + shift
            else:
                low, high = self.first[symbol], self.first[symbol] + self.count[symbol]
            alive = high > low
            alive[alive] = self._smallest(low[alive], high[alive]) < docs[lanes[alive]]
            lanes, low, high = lanes[alive], low[alive], high[alive]
            if not len(lanes):
                break
            said[lanes] = step + 1
        return said


def _compare(table: pa.Table, length: int) -> pa.Table:
    """Runs of words in the segments of some keys that a smaller document also has."""
    docs, numbers = np.unique(table["doc"].to_numpy(), return_inverse=True)
    start = table["start"].to_numpy()
    pieces = table["piece"].combine_chunks()
    hashes, first = word_hashes(pieces if isinstance(pieces, pa.Array) else pa.concat_arrays(pieces.chunks))
    counts = np.diff(first)

    # Segments with equal words are indexed once, for the smallest document that has them.
    place = np.arange(len(hashes)) - np.repeat(first[:-1], counts)
    total = np.append(np.uint64(0), np.cumsum(scramble(hashes + place.astype(np.uint64)), dtype=np.uint64))
    same = total[first[1:]] - total[first[:-1]]
    order = np.lexsort((numbers, same))
    lead = np.append(True, same[order[1:]] != same[order[:-1]])
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(lead) - 1
    smallest = numbers[order[lead]][group]
    whole = np.flatnonzero(numbers > smallest)
    chosen = np.sort(order[lead])
    run_row, run_start, run_size = whole, start[whole].astype(np.int64), counts[whole]

    if len(chosen) > 1:
        every = np.concatenate([np.arange(first[k], first[k + 1] + 1) for k in chosen])
        _, ids = np.unique(hashes, return_inverse=True)
        ends = np.cumsum(counts[chosen] + 1) - 1  # where the separators are
        symbols = np.append(ids, 0)[every] + 1
        symbols[ends] = 0
        owner = np.repeat(np.arange(len(chosen)), counts[chosen] + 1)
        index = PassageIndex(symbols, numbers[chosen][owner].astype(np.int32))
        windows = np.repeat(chosen, counts[chosen] - length + 1)
        nth = np.arange(len(windows)) - np.repeat(np.cumsum(counts[chosen] - length + 1) - (counts[chosen] - length + 1),
                                                  counts[chosen] - length + 1)
        last = np.repeat(ends - counts[chosen], counts[chosen] - length + 1) + nth + length
        found = np.flatnonzero(index.matched(symbols, last, length, numbers[windows]) == length)
        new = np.append(True, (np.diff(windows[found]) != 0) | (np.diff(nth[found]) != 1))[:len(found)]
        lead = np.flatnonzero(new)
        part = group[windows[found][lead]]
        # They hold for every segment of that document with these words.
        twins = np.flatnonzero(numbers == smallest)
        twins = twins[np.argsort(group[twins], kind="stable")]
        begin = np.searchsorted(group[twins], part)
        times = np.searchsorted(group[twins], part, side="right") - begin
        rows = twins[np.repeat(begin - np.cumsum(times) + times, times) + np.arange(times.sum())]
        run_row = np.concatenate([run_row, rows])
        run_start = np.concatenate([run_start, start[rows] + np.repeat(nth[found][lead], times)])
        run_size = np.concatenate([run_size, np.repeat(np.diff(lead, append=len(found)) + length - 1, times)])
    return pa.table({"doc": pa.array(docs[numbers[run_row]]), "start": pa.array(run_start.astype(np.int32)),
                     "size": pa.array(run_size.astype(np.int32))})


def remove_repeated_passages(docs: DataFrame, length: int = 50, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """(``id_col``, ``kept``, ``n_words``, ``spans``) of every text: the words that are left, joined by one
    space, and the (start, end) spans of words removed.

    A word goes when it lies in ``length`` consecutive words that also occur in a document with a smaller
    id. Null texts have no words. Ids are unique integers, not null.
    """
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    segments, hot = repeated_segments(texts, Unit(words=True, length=length, gram=max(1, length // 6)))
    runs = compare_by_key(segments, lambda table: _compare(table, length)).union(hot_runs(hot, "low < doc", length))
    schema = f"{id_col} {texts.schema[0].dataType.simpleString()}, kept string, n_words bigint, spans array<struct<start:int,end:int>>"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, spans = [], [], []
            for text, found in zip(batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist(), strict=True):
                words = (text or b"").split()
                own = joined_spans(found)
                at = [0, *(x for span in own for x in span), len(words)]
                kept.append(b" ".join(w for a, b in zip(at[::2], at[1::2], strict=True) for w in words[a:b]))
                sizes.append(len(words))
                spans.append([{"start": a, "end": b} for a, b in own])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(sizes, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                [id_col, "kept", "n_words", "spans"])

    return attach_runs(texts, runs).mapInArrow(cut, schema)


def documents_without_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without passages of 50 words or more that an earlier document also has."""
    left = remove_repeated_passages(read_table(spark, root, "documents"), 50)
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return left.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))
