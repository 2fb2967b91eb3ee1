"""Near-duplicate documents: an exact join on the Jaccard similarity of word n-gram sets.

Two documents link when their sets' intersection is at least ``share`` percent of the union. Overlaps
come from a sparse matrix product, documents by n-grams times its transpose, done in blocks of
documents that can link at all:

1. Documents with equal sets are one row of the matrix.
2. From the sizes follows how many n-grams two linked sets can differ in at most. Each set is dealt by
   hash into more parts than that, so linked sets have equal parts. This only needs a hash for each part.
   As there are some parts to spare, each set leaves out as many of its most frequent ones; linked sets
   still have one in common, while passages that many unlike texts share no longer bring them together.
   Sets that share a part, directly or through others, form a block.
3. Each block multiplies its incidence matrix in column tiles, accumulates the overlap counts and drops
   the pairs below the bound that their two sizes set. A block over ``BLOCK_ROWS`` rows or
   ``BLOCK_NGRAMS`` n-grams is split, first by size, and its pieces are multiplied pair by pair where
   the sizes allow links, in separate tasks.
4. Links within a block leave it as ties to one member, so a group of copies costs a row for each
   member, not for each pair. Connected components give the classes.

Sets and words are compared by 64-bit hashes. A null text and one without words have an empty set and
link with nothing; a text with fewer than n words has its whole word sequence as its only n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civload.llm.components import connected_components
from civload.llm.filters import split_by_ids, without_ids
from civload.llm.words import find_words, ngrams, scramble, text_slices
from civload.session import new_work_dir
from civload.sources.tables import read_table, write_snapshot

BLOCK_ROWS = 1024
BLOCK_NGRAMS = 1 << 20
TILE = 4096
# Declared not null, so that both uses of the parts plan the same shuffle and share it.
PART = "part bigint not null, same bigint not null"


def ngram_sets(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text, sorted: (hashes, where each text's set starts and ends)."""
    words = find_words(data, offsets, lower=True)
    owner, counts = words.owner(), np.diff(words.first)
    grams = ngrams(words.hashes, n)
    inside = owner[:len(grams)] == owner[n - 1:] if len(grams) else np.zeros(0, bool)
    grams, who = grams[inside], owner[:len(inside)][inside]
    for k in range(1, n):
        few = np.flatnonzero(counts == k)
        if len(few):
            whole = ngrams(words.hashes, k)[words.first[few]]
            grams, who = np.concatenate([grams, scramble(whole + np.uint64(k))]), np.concatenate([who, few])
    # Sorted by text and leading bits of the hash; equal hashes are then neighbours.
    bits = np.uint64(max(1, int(len(counts)).bit_length()))
    order = np.argsort((who.astype(np.uint64) << (np.uint64(64) - bits)) | (grams >> bits), kind="stable")
    grams, who = grams[order], who[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (who[1:] != who[:-1])
    return grams[new], np.searchsorted(who[new], np.arange(len(counts) + 1))


class SizeClasses:
    """Classes of set sizes, and into how many parts the sets of each are dealt."""

    def __init__(self, share: int):
        self.share = share
        self.low = [1]
        while self.low[-1] < 1 << 40:
            self.low.append(self.low[-1] * 3 // 2 + 1)
        self.low = np.array(self.low)
        most = 2 * (self.low[1:] - 1) * (100 - share) // (100 + share)  # n-grams that linked sets differ in
        self.spare = 2 + most // 4
        self.parts = np.where(most > 0, most + 1 + self.spare, 0)

    def of(self, sizes: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """(rows, class) of the sets: their own class, and the next if a set there can link with them."""
        own = np.searchsorted(self.low, sizes, side="right") - 1
        near = np.flatnonzero((sizes > 0) & (sizes * 100 >= self.low[own + 1] * self.share))
        return [(np.flatnonzero(sizes > 0), own[sizes > 0]), (near, own[near] + 1)]


def _part_hashes(grams: np.ndarray, bounds: np.ndarray, classes: SizeClasses) -> tuple[np.ndarray, ...]:
    """(set, hash, 0 or 1 for the set's own size class or the next) of every part of every set, and how many
    parts each set can do without in either class. Empty parts count for nothing, as spare parts make up for them; a
    set with more empty parts than spare ones also gets one hash that all such sets share."""
    sizes = np.diff(bounds)
    free = np.zeros((2, len(sizes)), np.int64)
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for which, (rows, kind) in enumerate(classes.of(sizes)):
        rows, kind = rows[classes.parts[kind] > 0], kind[classes.parts[kind] > 0]
        if not len(rows):
            continue
        count = sizes[rows]
        first = np.cumsum(count) - count
        at = np.repeat(bounds[rows] - first, count) + np.arange(count.sum())
        own = np.repeat(np.arange(len(rows)), count)
        parts = classes.parts[kind].astype(np.uint64)
        part = ((grams[at] >> np.uint64(32)) * parts[own]) >> np.uint64(32)  # rises with the hash
        new = np.ones(len(at), bool)
        new[1:] = (part[1:] != part[:-1]) | (own[1:] != own[:-1])
        starts = np.flatnonzero(new)
        salt = scramble(kind.astype(np.uint64) << np.uint64(40))
        total = np.add.reduceat(scramble(grams[at] + np.uint64(1)), starts)
        own = own[starts]
        spare = classes.spare[kind] - (parts.astype(np.int64) - np.bincount(own, minlength=len(rows)))
        free[which, rows] = np.maximum(spare, 0)
        found.append((rows[own], scramble(total + salt[own] + scramble(part[starts])), np.full(len(own), which)))
        found.append((rows[spare < 0], salt[spare < 0], np.full((spare < 0).sum(), which)))
    return *(np.concatenate(column) for column in zip(*found)), free


def _scan(docs: DataFrame, id_col: str, text_col: str, n: int, share: int, parts: bool) -> DataFrame:
    """Either (id, set size, hash of the set, parts it can do without in its own size class and in the next) of
    every text, or (hash of a part, hash of its set) of every part, the latter one higher for the next class."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes = SizeClasses(share)
        for batch in batches:
            for at, data, offsets in text_slices(batch.column(1)):
                grams, bounds = ngram_sets(data, offsets, n)
                total = np.zeros(len(grams) + 1, np.uint64)
                np.cumsum(scramble(grams), out=total[1:])
                sizes = np.diff(bounds)
                same = scramble(total[bounds[1:]] - total[bounds[:-1]] + sizes.astype(np.uint64)) & ~np.uint64(1)
                who, said, which, free = _part_hashes(grams, bounds, classes)
                if parts:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(said.view(np.int64)), pa.array((same[who] + which.astype(np.uint64)).view(np.int64))], ["part", "same"])
                else:
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(at, len(sizes)), pa.array(sizes, pa.int64()), pa.array(same.view(np.int64)),
                         pa.array(free[0]), pa.array(free[1])], ["id", "size", "same", "free", "free_next"])

    schema = PART if parts else f"id {id_type}, size bigint, same bigint, free bigint, free_next bigint"
    return docs.select(id_col, text_col).mapInArrow(work, schema)


def overlaps(grams: np.ndarray, bounds: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Overlap counts of the sets ``left`` with the sets ``right``, accumulated over column tiles."""
    sizes = np.diff(bounds)
    own = np.repeat(np.arange(len(sizes)), sizes)
    _, column, seen = np.unique(grams, return_inverse=True, return_counts=True)
    shared = seen[column] > 1  # an n-gram of one set only adds nothing
    own, column = own[shared], column[shared]
    _, column = np.unique(column, return_inverse=True)
    order = np.argsort(column, kind="stable")
    own, column = own[order], column[order]
    counts = np.zeros((len(left), len(right)), np.int64)
    width = int(column[-1]) + 1 if len(column) else 0
    for start in range(0, width, TILE):
        a, b = np.searchsorted(column, [start, start + TILE])
        tile = np.zeros((len(sizes), min(TILE, width - start)), np.float32)
        tile[own[a:b], column[a:b] - start] = 1
        counts += (tile[left] @ tile[right].T).astype(np.int64)
    return counts


def _link_block(table: pa.Table, n: int, share: int) -> pa.Table:
    """Links in one block: for each linked set the smallest id tied to it here and its links."""
    ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
    texts = table["text"].combine_chunks()
    texts = texts if isinstance(texts, pa.Array) else pa.concat_arrays(texts.chunks)
    data, offsets = next((d, o) for _, d, o in text_slices(texts, 1 << 62))
    grams, bounds = ngram_sets(data, offsets, n)
    piece, pair = table["piece"].to_numpy(), table["pair"].to_numpy()
    left = np.flatnonzero(piece == piece.min())
    right = left if (pair == piece).all() else np.flatnonzero(piece != piece.min())
    sizes = np.diff(bounds)
    root, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)
    if len(right):
        both = overlaps(grams, bounds, left, right)
        linked = both * (100 + share) >= share * (sizes[left][:, None] + sizes[right][None, :])
        linked &= left[:, None] != right[None, :]
        links[left] += linked @ copies[right]
        if right is not left:
            links[right] += copies[left] @ linked
        for a, b in zip(*np.nonzero(linked), strict=True):
            _unite(root, int(left[a]), int(right[b]))
    kept = np.flatnonzero(links)
    top = np.array([_find(root, int(k)) for k in kept], int)
    return pa.table({"id": ids[kept], "tied": ids[top] if len(kept) else ids[:0], "links": links[kept]})


def _find(root: np.ndarray, k: int) -> int:
    while root[k] != k:
        root[k] = root[root[k]]
        k = root[k]
    return k


def _unite(root: np.ndarray, a: int, b: int) -> None:
    a, b = _find(root, a), _find(root, b)
    if a != b:
        root[max(a, b)] = min(a, b)


def _split_blocks(members: DataFrame, share: int) -> DataFrame:
    """Give each member of a block its ``piece`` and the pieces it has to be multiplied with (``pair``).

    A block that fits a task is one piece. Larger ones are split by set size, in steps so wide that linked
    sets are at most one step apart, and by hash where a step is still too large.
    """
    def pieces(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS),
                                                F.ceil(F.sum("size") / BLOCK_NGRAMS)).cast("int").alias("pieces"))

    sized = members.join(pieces(members, "block").withColumnRenamed("pieces", "whole"), "block").withColumn(
        "step", F.when(F.col("whole") == 1, 0).otherwise(F.floor(F.log("size") / F.log(F.lit(100.1 / share)))).cast("int"))
    steps = pieces(sized, "block", "step")
    number = lambda step, part: F.col(step).cast("bigint") * (1 << 32) + part
    own = sized.join(steps, ["block", "step"]).withColumn(
        "piece", number("step", F.pmod(F.xxhash64("id"), F.col("pieces")))).drop("pieces")
    near = F.when(F.col("whole") == 1, F.array("step")).otherwise(F.array(F.col("step") - 1, F.col("step"), F.col("step") + 1))
    others = steps.select("block", F.col("step").alias("near"), "pieces")
    return (own.withColumn("near", F.explode(near)).join(others, ["block", "near"])
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
            .select("id", "copies", "size", "block", "piece", number("near", F.col("part")).alias("pair")))


def _ties(parts: DataFrame, rows: DataFrame) -> DataFrame:
    """(``same``, ``low``): ties between sets that share a part, after each set left out its most frequent ones.

    Linked sets have more equal parts than either may leave out, and both rank them alike, so the least frequent
    of these stays with both.
    """
    parts = parts.repartition(int(parts.sparkSession.conf.get("spark.sql.shuffle.partitions")), "part")
    shared = parts.groupBy("part").agg(F.min("same").alias("low"), F.max("same").alias("high"), F.count("same").alias("seen"))
    met = parts.join(shared.filter("low <> high").select("part", "seen"), "part").distinct()
    of = met.select("part", "seen", F.expr("same & ~1L").alias("same"), F.expr("same & 1L").alias("next"))
    free = F.when(F.col("next") == 1, F.col("free_next")).otherwise(F.col("free"))
    rank = F.row_number().over(Window.partitionBy("same", "next").orderBy(F.desc("seen"), "part"))
    kept = of.join(rows.select("same", "free", "free_next"), "same").withColumn("rank", rank).filter(F.col("rank") > free)
    kept = write_snapshot(kept.select("part", "same"), new_work_dir(parts.sparkSession, "shingles"))
    low = kept.groupBy("part").agg(F.min("same").alias("low"))
    return kept.join(low, "part").filter("same <> low").select("same", "low").distinct()


def near_duplicates(docs: DataFrame, n: int = 5, share: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """(``doc_id``, ``n_shingles``, ``component_id``, ``n_links``) of every document.

    ``component_id`` is the smallest id that can be reached over links, the document's own included;
    ``n_links`` counts the documents linked with it directly. Ids are integers and unique; rows with a
    null id are returned and link with nothing.
    """
    spark = docs.sparkSession
    sets = write_snapshot(_scan(docs, id_col, text_col, n, share, False), new_work_dir(spark, "shingles"))
    rows = sets.filter("size > 0 and id is not null").groupBy("same").agg(
        F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(c) for c in ("size", "free", "free_next")])
    rows = write_snapshot(rows, new_work_dir(spark, "shingles"))

    ties = _ties(_scan(docs.filter(F.col(id_col).isNotNull()), id_col, text_col, n, share, True), rows)
    blocks = connected_components(ties).select(F.col("id").alias("same"), F.col("component").alias("block"))

    members = blocks.join(rows, "same").select("id", "copies", "size", "block")
    placed = _split_blocks(members, share)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    low, high = F.least("piece", "pair").alias("low"), F.greatest("piece", "pair").alias("high")
    placed = placed.checkpoint()
    texts, _ = split_by_ids(texts, "id", placed.select("id"))
    links = placed.join(texts, "id").groupBy("block", low, high).applyInArrow(
        lambda table: _link_block(table, n, share), "id bigint, tied bigint, links bigint").checkpoint()

    classes = connected_components(links.select("id", "tied"))
    degrees = links.groupBy("id").agg(F.sum("links").alias("links"))
    known = rows.join(classes, "id", "left").join(degrees, "id", "left").select(
        "same", F.coalesce("component", "id").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    found = sets.select("id", "size", F.when((F.col("size") > 0) & F.col("id").isNotNull(), F.col("same")).alias("same"))
    return found.join(known, "same", "left").select(
        F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"),
        F.coalesce("component", "id").alias("component_id"), F.coalesce("links", F.lit(0)).alias("n_links"))


def document_classes(spark: SparkSession, root: str) -> DataFrame:
    """Classes of documents that share 90 % of their three-word shingles."""
    return near_duplicates(read_table(spark, root, "documents"), n=3, share=90)


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates, all columns as they are."""
    gone = near_duplicates(docs).filter("doc_id <> component_id").select(F.col("doc_id").alias("gone")).checkpoint()
    return without_ids(docs, "doc_id", gone)
