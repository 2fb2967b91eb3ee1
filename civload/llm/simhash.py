"""Near-duplicate documents by SimHash: 64-bit fingerprints that differ in at most a few bits.

The search for near fingerprints follows the general pigeonhole principle. The 64 bits are dealt into parts,
correlated bits together. A fingerprint gives each part i a threshold t_i of its own, -1 (skip the part) or
more. If the thresholds add up to the allowed difference minus the number of parts plus one, every near
fingerprint is within t_i in some part i. So each fingerprint is filed under its parts' values and looks under
all values within its thresholds; who meets is compared in full.

Dynamic programming picks the thresholds that cost least for each fingerprint: lookups, plus the candidates
expected from counts over all fingerprints. The same estimate picks the number of parts, so the cost of a
fingerprint hardly grows with the corpus.

Places where over ``PLACE_SIZE`` fingerprints meet are not compared in one task. Their fingerprints are spread
over all neighbours within half the allowed difference instead, and who shares a neighbour is linked; that
takes a fixed number of rows for each and loses no link.

Only different fingerprints take part, so copies cost nothing. A null text and one without words have the
fingerprint zero, which links like any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civload.llm.components import connected_components
from civload.llm.words import scramble
from civload.session import new_work_dir
from civload.sources.tables import read_table, write_snapshot

BITS, BLOCK = 64, 8
HASH_SEED = 42
PLACE_SIZE = 1 << 15
CHUNK = 1 << 16


def _bits(values: np.ndarray) -> np.ndarray:
    """One row of 64 zeros and ones, lowest bit first, for each value."""
    return np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def fingerprint(text: str | None, n: int) -> int:
    """Majority vote of the hashes of all word n-grams on each bit."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words])
    starts, ends = np.append(0, ends[:-1]).tolist(), (ends - 1).tolist()
    votes, count = np.zeros(BITS, np.int64), len(words) - min(n, len(words)) + 1
    for at in range(0, count, CHUNK):
        spans = zip(starts[at:min(at + CHUNK, count)], ends[len(words) - count + at:])
        votes += _bits(np.array([xxhash.xxh64_intdigest(joined[a:b], HASH_SEED) for a, b in spans], np.uint64)).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, n: int, id_col: str, text_col: str) -> DataFrame:
    """(``id``, ``print``) of every document; the fingerprint's 64 bits are read as a signed integer."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(text.as_py(), n) for text in batch.column(1)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "print"])

    return docs.select(id_col, text_col).mapInArrow(work, f"id {docs.schema[id_col].dataType.simpleString()}, print bigint")


def _totals(prints: DataFrame, count: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Add up the ``size`` numbers that ``count`` gives for each batch of fingerprints."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += count(batch.column(0).to_numpy().view(np.uint64)).astype(np.int64).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["place", "n"])

    sums = prints.select("print").mapInArrow(work, "place bigint, n bigint").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(size, np.int64)
    total[sums["place"].to_numpy()] = sums["n"].to_numpy()
    return total


def _joint_bits(values: np.ndarray) -> np.ndarray:
    """For each pair of bits, in how many values both are set."""
    bits = _bits(values).astype(np.float32)
    return bits.T @ bits


def correlated_order(joint: np.ndarray, rows: int) -> np.ndarray:
    """The bits in an order that keeps correlated ones together, block by block."""
    share = np.diag(joint) / max(rows, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    alike = np.abs(joint / max(rows, 1) - np.outer(share, share)) / np.outer(spread, spread)
    order, left = [], list(range(BITS))
    while left:
        block = order[len(order) // BLOCK * BLOCK:] or order[-BLOCK:] or left
        order.append(max(left, key=lambda bit: (alike[bit, block].mean(), -bit)))
        left.remove(order[-1])
    return np.array(order)


def _block_values(values: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The values of the blocks of ``BLOCK`` bits, one column for each."""
    return np.packbits(_bits(values)[:, order], axis=1)


def _count_blocks(values: np.ndarray, order: np.ndarray) -> np.ndarray:
    return np.stack([np.bincount(column, minlength=256) for column in _block_values(values, order).T])


@dataclass
class Plan:
    """Parts of the fingerprint and what is needed to choose thresholds for them.

    ``near[b, v, d]`` is the share of fingerprints whose block b differs from v in d bits.
    """

    order: np.ndarray
    near: np.ndarray
    rows: int
    parts: list[np.ndarray]
    differ: int

    def costs(self, near: np.ndarray) -> list[np.ndarray]:
        """For each part the cost of thresholds -1, 0, ...; ``near`` is (fingerprint, block, bits that differ)."""
        said = []
        for blocks in self.parts:
            share = near[:, blocks[0]]
            for b in blocks[1:]:
                share = np.stack([sum(share[:, k] * near[:, b, d - k] for k in range(d + 1)) for d in range(self.differ + 1)], axis=1)
            lookups = np.cumsum([comb(BLOCK * len(blocks), k) for k in range(self.differ + 1)])
            said.append(np.concatenate([np.zeros((len(near), 1)), lookups + self.rows * np.cumsum(share, axis=1)], axis=1))
        return said

    def thresholds(self, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(threshold of each part, total cost) for each fingerprint, by dynamic programming over the parts."""
        room = self.differ + 1  # thresholds plus one add up to this
        best = np.full((len(near), room + 1), np.inf)
        best[:, 0], chosen = 0, []
        for cost in self.costs(near):
            options = np.full((len(near), room + 1, room + 1), np.inf)  # (spent after, spent here)
            for spent in range(room + 1):
                options[:, spent, :spent + 1] = best[:, spent::-1] + cost[:, :spent + 1]
            chosen.append(options.argmin(axis=2))
            best = options.min(axis=2)
        left, found, row = np.full(len(near), room), [], np.arange(len(near))
        for choice in reversed(chosen):
            found.append(choice[row, left] - 1)
            left = left - found[-1] - 1
        return np.stack(found[::-1], axis=1), best[:, room]

    def near_blocks(self, values: np.ndarray) -> np.ndarray:
        return self.near[np.arange(BITS // BLOCK), _block_values(values, self.order)]


def make_plan(prints: DataFrame, rows: int, differ: int) -> Plan:
    """Choose parts for the different fingerprints in ``prints``, from counts over all of them."""
    order = correlated_order(_totals(prints, _joint_bits, BITS * BITS).reshape(BITS, BITS), rows)
    counts = _totals(prints, lambda values: _count_blocks(values, order), BITS * 256 // BLOCK).reshape(-1, 256)
    every = np.arange(256, dtype=np.uint8)
    apart = np.bitwise_count(every[:, None] ^ every)
    near = np.stack([counts @ (apart == d) for d in range(differ + 1)], axis=2) / max(rows, 1)
    mean = np.einsum("bv,bvd->bd", counts / max(rows, 1), near)[None]
    plans = [Plan(order, near, rows, np.array_split(np.arange(BITS // BLOCK), m), differ) for m in range(1, min(differ + 1, BITS // BLOCK) + 1)]
    return min(plans, key=lambda plan: plan.thresholds(mean)[1][0])


def _flips(bits: np.ndarray, most: int) -> np.ndarray:
    """Masks that flip at most ``most`` of the given bits, none first."""
    return np.array([sum(1 << int(b) for b in some) for k in range(most + 1) for some in combinations(bits, k)], np.uint64)


def _places(prints: DataFrame, plan: Plan) -> DataFrame:
    """(``place``, ``print``, ``filed``): where each fingerprint is filed, and where else it looks."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part_bits = [np.concatenate([plan.order[b * BLOCK:(b + 1) * BLOCK] for b in blocks]) for blocks in plan.parts]
        masks = [np.bitwise_or.reduce(_flips(bits, 1)) for bits in part_bits]
        flips: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                values = batch.column(0).slice(at, 1024).to_numpy().view(np.uint64)
                chosen, _ = plan.thresholds(plan.near_blocks(values))
                for part, bits in enumerate(part_bits):
                    for most in np.unique(chosen[:, part]).tolist():
                        key = (part, max(most, 0))
                        if key not in flips:
                            flips[key] = _flips(bits, key[1])
                        own = values[chosen[:, part] == most]
                        place = scramble((own & masks[part])[:, None] ^ flips[key]) + np.uint64(part)
                        filed = np.zeros(place.shape, bool)
                        filed[:, 0] = True
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(place.ravel().view(np.int64)), pa.array(np.repeat(own, place.shape[1]).view(np.int64)),
                             pa.array(filed.ravel())], ["place", "print", "filed"])

    # Declared not null, so that both uses below plan the same shuffle and share it.
    return prints.select("print").mapInArrow(work, "place bigint not null, print bigint not null, filed boolean not null")


def _link_place(values: np.ndarray, differ: int) -> Iterator[tuple[int, np.ndarray]]:
    """Groups that hang together: (one fingerprint, those tied to it)."""
    while len(values) > 1:
        first, values = values[0], values[1:]
        todo, tied = [first], []
        while todo and len(values):
            near = np.bitwise_count(values ^ todo.pop()) <= differ
            if near.any():
                tied.append(values[near])
                todo += list(tied[-1])
                values = values[~near]
        if tied:
            yield first, np.concatenate(tied)


def _link_places(places: DataFrame, differ: int) -> DataFrame:
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = batch.column(0).offsets.to_numpy()
            values = batch.column(0).values.to_numpy().view(np.uint64)
            said = [(first, tied) for a, b in zip(ends[:-1], ends[1:]) for first, tied in _link_place(values[a:b], differ)]
            a = np.repeat(np.array([first for first, _ in said], np.uint64), [len(tied) for _, tied in said])
            b = np.concatenate([np.zeros(0, np.uint64), *(tied for _, tied in said)])
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return places.select("prints").mapInArrow(work, "a bigint, b bigint")


def _link_by_neighbours(prints: DataFrame, differ: int) -> DataFrame:
    """Ties between near fingerprints through values that lie between them.

    Two fingerprints are near if and only if some value is within half the difference (rounded down) of one and
    within the rest of the other; all who are within the half are near each other.
    """
    half = differ // 2

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flips = _flips(np.arange(BITS), differ - half)
        close = np.bitwise_count(flips) <= half
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                values = batch.column(0).slice(at, 256).to_numpy().view(np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array((values[:, None] ^ flips).ravel().view(np.int64)), pa.array(np.repeat(values, len(flips)).view(np.int64)),
                     pa.array(np.tile(close, len(values)))], ["between", "print", "close"])

    spread = prints.mapInArrow(work, "between bigint not null, print bigint not null, close boolean not null")
    low = spread.filter("close").groupBy("between").agg(F.min("print").alias("low"))
    return spread.join(low, "between").filter("print <> low").select(F.col("low").alias("a"), F.col("print").alias("b")).distinct()


def near_fingerprints(prints: DataFrame, differ: int) -> DataFrame:
    """(``a``, ``b``): ties that connect all different fingerprints that differ in at most ``differ`` bits,
    directly or through others. The column ``print`` of the stored table ``prints`` has no repeats."""
    spark = prints.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    places = _places(prints, make_plan(prints, prints.count(), differ)).repartition(partitions, "place")
    shared = places.groupBy("place").agg(F.count(F.lit(1)).alias("size"), F.max("filed").alias("used")).filter("size > 1 and used")
    met = write_snapshot(places.join(shared, "place").select("place", "size", "print"), new_work_dir(spark, "simhash"))
    compared = met.filter(F.col("size") <= PLACE_SIZE).groupBy("place").agg(F.collect_list("print").alias("prints"))
    crowded = met.filter(F.col("size") > PLACE_SIZE).select("print").distinct()
    return _link_places(compared, differ).union(_link_by_neighbours(crowded, differ))


def near_documents(docs: DataFrame, n: int = 5, differ: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``doc_id``, ``fingerprint``, ``component_id``) of every document.

    ``component_id`` is the smallest id that can be reached over links, the document's own included. Rows with
    a null id take part in links, but name no component. Other columns are left out.
    """
    spark = docs.sparkSession
    found = write_snapshot(fingerprints(docs, n, id_col, text_col), new_work_dir(spark, "simhash"))
    prints = write_snapshot(found.groupBy("print").agg(F.min("id").alias("low")), new_work_dir(spark, "simhash"))
    classes = connected_components(near_fingerprints(prints, differ))
    known = prints.join(classes, prints["print"] == classes["id"]).select("print", "low", "component")
    lowest = known.groupBy("component").agg(F.min("low").alias("lowest"))
    linked = known.join(lowest, "component").select("print", "lowest")
    best = prints.join(linked, "print", "left").select("print", F.coalesce("lowest", "low").alias("component_id"))
    return found.join(best, "print").select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_components(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents whose fingerprints of three-word shingles differ in at most three bits."""
    return near_documents(read_table(spark, root, "documents"), n=3)
