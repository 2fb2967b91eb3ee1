"""Find passages of test items inside training documents, also edited ones.

1. Seeds are pairs of words of the test items, neighbours and those with one word between them, so a copy in
   which every second word was changed still has some. A first pass counts each seed in all documents.
2. Of every three seeds in a row an item keeps the rarest, so each part of it has some, however often it was
   copied. A second pass looks these up in every document; several on about the same diagonal (place in the
   document minus place in the item) make a candidate passage. One whose words cannot reach the score
   needed, in whatever order, is left out.
3. Candidates are scored by Smith-Waterman alignment over words (match 1, other word or gap -0.5). A passage
   counts when its score reaches ``min_share`` of the item's words, or ``min_words``.

Words are runs of letters and digits in lower case, so punctuation and case make no difference. Items are taken
in blocks of about ``BLOCK_BYTES``, each compared with all documents; only a block is ever sent to the tasks.
Null or empty texts and items match nothing; an item of one word is looked up as it is. Repeated items are each
reported. Candidates are cut into windows that no alignment can exceed, so a text that repeats an item for ever
needs no more memory than others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civload.llm.filters import without_ids
from civload.llm.words import LETTERS, Words, find_words, ngrams, scramble, text_slices
from civload.sources.tables import read_table

BLOCK_BYTES = 8 << 20
MARGIN = 6
PENALTY = 0.5
CELLS = 1 << 18  # words aligned at once
FEW_SEEDS = 16  # items with fewer keep them all, and one is enough for a candidate
# Seeds by the distance of their words; an item of one word is its own seed.
GAPS = (1, 2)


def _pairs(hashes: np.ndarray, gap: int) -> np.ndarray:
    """Hashes of the pairs of words ``gap`` apart, or of single words."""
    return scramble(ngrams(np.stack([hashes[:-gap], hashes[gap:]], axis=1).ravel(), 2)[::2] + np.uint64(gap)) if gap else hashes


class ItemSeeds:
    """Sorted seeds of a block of items, with the item and place of each occurrence."""

    def __init__(self, texts: list[str]):
        seeds, items, places, rows, self.words = [], [], [], [], []
        for k, text in enumerate(texts):
            data = np.frombuffer(text.encode(), np.uint8)
            hashes = find_words(data, np.array([0, len(data)]), LETTERS).hashes
            self.words.append(hashes)
            for gap in GAPS if len(hashes) > 1 else (0,):
                own = _pairs(hashes, gap) if len(hashes) > gap else hashes[:0]
                seeds.append(own)
                items.append(np.full(len(own), k))
                places.append(np.arange(len(own)))
                rows.append(np.full(len(own), len(rows)))
        self.lengths = np.array([len(w) for w in self.words])
        self.gaps = GAPS if (self.lengths != 1).all() else (0, *GAPS)
        self._keep(*(np.concatenate(x) for x in (seeds, items, places, rows)))

    def _keep(self, seeds: np.ndarray, items: np.ndarray, places: np.ndarray, rows: np.ndarray) -> None:
        """``rows`` numbers the rows of seeds, one for each item and gap."""
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.items, self.places, self.rows = seeds[order], items[order], places[order], rows[order]
        self.filter = np.zeros(1 << 22, bool)
        self.filter[seeds >> np.uint64(42)] = True
        self.least = np.where(np.bincount(items, minlength=len(self.words)) < FEW_SEEDS, 1, 2)

    def keep_rare(self, counts: np.ndarray) -> None:
        """Keep the seeds whose ``counts`` (one for each occurrence here) are the smallest of three in a row."""
        order = np.lexsort((self.places, self.rows))
        counts, rows = counts[order].astype(float), self.rows[order]
        near = np.full((5, len(order)), np.inf)  # counts of the seeds from two places before to two after
        for k, shift in enumerate(range(-2, 3)):
            a, b = slice(max(0, -shift), len(order) - max(0, shift)), slice(max(0, shift), len(order) - max(0, -shift))
            near[k, a] = np.where(rows[a] == rows[b], counts[b], np.inf)
        smallest = np.max([near[k:k + 3].min(axis=0) for k in range(3)], axis=0)
        kept = order[(counts <= smallest) | (self.least[self.items[order]] == 1)]
        self._keep(self.seeds[kept], self.items[kept], self.places[kept], self.rows[kept])

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """(word, first occurrence here) of each seed in the texts."""
        owner, found = words.owner(), []
        for gap in self.gaps:
            if len(words.hashes) > gap:
                seeds = _pairs(words.hashes, gap)
                at = np.flatnonzero(self.filter[seeds >> np.uint64(42)])
                at = at[owner[at] == owner[at + gap]]
                low = np.searchsorted(self.seeds, seeds[at])
                hit = self.seeds[np.minimum(low, len(self.seeds) - 1)] == seeds[at]
                found.append((at[hit], low[hit]))
        none = np.zeros(0, np.int64)
        return tuple(np.concatenate(x) for x in zip((none, none), *found))

    def candidates(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, first word, end word) of each group of seeds on about one diagonal, in windows of six times
        the item's length that overlap by half: an alignment spans three times its length at most."""
        place, low = self.find(words)
        if not len(place):
            return
        count = np.searchsorted(self.seeds, self.seeds[low], side="right") - low
        which = np.repeat(low, count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        place, item = np.repeat(place, count), self.items[which]
        text, diagonal = words.owner()[place], place - self.places[which]
        order = np.lexsort((diagonal, item, text))
        text, item, diagonal = text[order], item[order], diagonal[order]
        slack = MARGIN + self.lengths[item] // 4
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (np.diff(diagonal) > slack[1:])
        starts = np.flatnonzero(new)
        ends = np.append(starts[1:], len(new))
        for start, end in zip(starts, ends):
            t, i = int(text[start]), int(item[start])
            if end - start < self.least[i]:
                continue
            length = int(self.lengths[i])
            first = max(int(words.first[t]), int(diagonal[start]) - int(slack[start]))
            last = min(int(words.first[t + 1]), int(diagonal[end - 1]) + length + int(slack[start]))
            for at in range(first, max(first + 1, last - 3 * length), 3 * length):
                yield t, i, at, min(last, at + 6 * length)


def highest_score(item: np.ndarray, passage: np.ndarray) -> float:
    """A score that no alignment of the two exceeds: each word of the passage that the item has anywhere
    counts as a match, each other one as a penalty."""
    total = np.append(0, np.cumsum(np.where(np.isin(passage, item), 1.0, -PENALTY)))
    return float((total - np.minimum.accumulate(total)).max())


def align(item: np.ndarray, passages: list[np.ndarray]) -> list[tuple[float, int, int]]:
    """Smith-Waterman over words of one item and several passages: (score, first word, end word)."""
    width = max(len(p) for p in passages)
    said = np.zeros((len(passages), width), np.uint64)
    inside = np.zeros((len(passages), width), bool)
    for k, p in enumerate(passages):
        said[k, :len(p)], inside[k, :len(p)] = p, True
    rows = np.arange(len(passages))
    slope = np.arange(width + 1) * PENALTY
    score = np.zeros((len(passages), width + 1))
    start = np.tile(np.arange(width + 1), (len(passages), 1))
    best, span = np.zeros(len(passages)), np.zeros((len(passages), 2), int)
    for word in item:
        step = np.where((said == word) & inside, 1.0, -PENALTY)
        above, across = score - PENALTY, np.zeros_like(score)
        across[:, 1:] = score[:, :-1] + step
        came = start.copy()
        came[:, 1:] = np.where(across[:, 1:] >= above[:, 1:], start[:, :-1], start[:, 1:])
        now = np.maximum(above, across)
        came = np.where(now > 0, came, np.arange(width + 1))
        now = np.maximum(now, 0)
        # A gap along the passage: the best earlier cell less the penalty for each word since.
        lifted = np.maximum.accumulate(now + slope, axis=1)
        from_cell = np.maximum.accumulate(np.where(now + slope >= lifted, np.arange(width + 1), 0), axis=1)
        start = np.take_along_axis(came, from_cell, axis=1)
        score = lifted - slope
        top = score.argmax(axis=1)
        better = score[rows, top] > best
        best = np.where(better, score[rows, top], best)
        span[better] = np.stack([start[rows, top], top], axis=1)[better]
    return [(float(s), int(a), int(b)) for s, (a, b) in zip(best, span, strict=True)]


def _count_seeds(docs: DataFrame, seeds: Broadcast) -> np.ndarray:
    """How often each seed occurs in all documents."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(seeds.value.seeds), np.int64)
        for batch in batches:
            for _, data, offsets in text_slices(batch.column(1)):
                total += np.bincount(seeds.value.find(find_words(data, offsets, LETTERS))[1], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["seed", "n"])

    # As many rows as the block has seeds at most.
    sums = docs.mapInArrow(work, "seed bigint, n bigint").groupBy("seed").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(len(seeds.value.seeds), np.int64)
    total[sums["seed"].to_numpy()] = sums["n"].to_numpy()
    return total[np.searchsorted(seeds.value.seeds, seeds.value.seeds)]


def _score_candidates(table: ItemSeeds, passages: dict[int, list[tuple]], needed: np.ndarray) -> Iterator[tuple]:
    """(row, item, score, first word, end word) of the candidates that reach their score. Those of one item are
    aligned together, as many as ``CELLS`` allows."""
    for i, members in passages.items():
        members.sort(key=lambda m: len(m[2]))
        while members:
            rows = max(1, CELLS // len(members[-1][2]))
            part, members = members[-rows:], members[:-rows]
            for (row, first, _), (score, a, b) in zip(part, align(table.words[i], [m[2] for m in part])):
                if score >= needed[i]:
                    yield row, i, score / len(table.words[i]), first + a, first + b


def _find_in_block(docs: DataFrame, items: list[tuple], id_col: str, text_col: str, min_share: float,
                   min_words: int) -> DataFrame:
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.col(id_col).alias("doc_id"), F.lower(text_col))
    table = ItemSeeds([text for _, text in items])
    table.keep_rare(_count_seeds(texts, context.broadcast(table)))
    seeds, id_type = context.broadcast(table), docs.schema[id_col].dataType.simpleString()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = seeds.value
        needed = np.minimum(min_share * table.lengths, min_words)
        for batch in batches:
            passages: dict[int, list[tuple]] = {}
            for at, data, offsets in text_slices(batch.column(1)):
                words = find_words(data, offsets, LETTERS)
                for t, i, a, b in table.candidates(words):
                    if highest_score(table.words[i], words.hashes[a:b]) >= needed[i]:
                        passages.setdefault(i, []).append((at + t, a - int(words.first[t]), words.hashes[a:b]))
            row, i, share, a, b = zip(*found) if (found := list(_score_candidates(table, passages, needed))) else [()] * 5
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(row, pa.int64())), pa.array(i, pa.int32()), pa.array(share, pa.float64()),
                pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["doc_id", "item", "score", "first_word", "end_word"])

    scored = texts.mapInArrow(work, f"doc_id {id_type}, item int, score double, first_word bigint, end_word bigint")
    keys = docs.sparkSession.createDataFrame([(k, i) for k, (i, _) in enumerate(items)], "item int, item_id bigint")
    return scored.join(F.broadcast(keys), "item").drop("item")


def find_test_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", min_share: float = 0.5,
                       min_words: int = 20) -> DataFrame:
    """One row for each document and item it holds a passage of: ``doc_id``, ``item_id``, ``score``
    (aligned words less penalties, as a share of the item's words) and the words the passage spans."""
    items = items.select(F.col(item_col).alias("item_id"), F.lower(item_text_col).alias("text")).filter(
        F.col("text").rlike(r"[\p{L}\p{N}]"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    found = []
    for k in range(blocks):
        block = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        if rows := sorted((tuple(r) for r in block.collect()), key=lambda r: (r[0] is None, r[0] or 0, r[1])):
            found.append(_find_in_block(docs, rows, id_col, text_col, min_share, min_words))
    if not found:
        id_type = docs.schema[id_col].dataType.simpleString()
        return docs.sparkSession.createDataFrame(
            [], f"doc_id {id_type}, item_id bigint, score double, first_word bigint, end_word bigint")
    best = F.max_by(F.struct("first_word", "end_word"), "score")
    return (reduce(DataFrame.union, found).groupBy("doc_id", "item_id")
            .agg(F.max("score").alias("score"), best.alias("at")).select("doc_id", "item_id", "score", "at.*"))


def documents_with_test_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of the benchmark's items in the documents."""
    return find_test_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents without a passage of any item; the columns stay as they are."""
    found = find_test_passages(docs, items).select(F.col("doc_id").alias("found")).distinct().checkpoint()
    return without_ids(docs, "doc_id", found)
