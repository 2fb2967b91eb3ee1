"""Bit filters that keep rows out of a shuffle when they cannot match.

A filter holds one bit for each key's hash in at most ``FILTER_BITS`` bits, whatever the number of keys.
It never misses a key; of other rows a share passes that grows as the filter fills up, and the join
after it removes them. So only speed depends on the corpus fitting the filter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 1 << 28


def bit_filter(keys: DataFrame, count: int) -> np.ndarray:
    """Filter over the leading bits of the column ``key`` of hashes, with some 16 bits for each key."""
    width = min(FILTER_BITS.bit_length() - 1, max(10, (16 * count).bit_length()))
    place = F.shiftrightunsigned("key", 64 - width)
    words = keys.select(place.alias("p")).groupBy(F.shiftrightunsigned("p", 6).alias("w")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(p & 63 as int))")).alias("b")).toArrow()
    table = np.zeros(1 << (width - 6), np.int64)
    table[words["w"].to_numpy()] = words["b"].to_numpy()
    return table


def in_filter(table: np.ndarray, key: np.ndarray) -> np.ndarray:
    place = (key.astype(np.uint64) >> np.uint64(64 - (len(table) * 64 - 1).bit_length())).astype(np.int64)
    return (table[place >> 6] >> (place & 63)) & 1 == 1


def _may_hold(shared: Broadcast, key: Column) -> Column:
    @F.arrow_udf("boolean")
    def test(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(in_filter(shared.value, batch.to_numpy(zero_copy_only=False)))

    return test(key)


def split_by_ids(df: DataFrame, id_col: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows that may have one of the ids, rows that surely have none); ``ids`` has one column. Rows with a
    null id are among the latter."""
    keys = ids.select(F.xxhash64(ids.columns[0]).alias("key"))
    shared = df.sparkSession.sparkContext.broadcast(bit_filter(keys, keys.count()))
    may = F.coalesce(_may_hold(shared, F.xxhash64(id_col)), F.lit(False)) & F.col(id_col).isNotNull()
    return df.filter(may), df.filter(~may)


def without_ids(df: DataFrame, id_col: str, ids: DataFrame) -> DataFrame:
    """Rows whose id is not in ``ids`` (one column). Only rows that the filter cannot clear are shuffled."""
    maybe, sure = split_by_ids(df, id_col, ids)
    return sure.union(maybe.join(ids, maybe[id_col] == ids[ids.columns[0]], "left_anti"))
