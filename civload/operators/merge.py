"""Merges of a computed source into a stored target, returning the target's new state.

All rows are compared with the target as it was before the load. Nothing is deleted: target
rows without a source row survive unchanged. A matched row keeps its id and takes every
supplied column, NULLs included (a presence marker decides, never ``coalesce(new, old)``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civload.operators.ids import assign_ids, max_id
from civload.operators.lookups import all_equal

PRESENT = "_src_present"
CHANGE = "_change"  # 'insert', 'update' or NULL on merge results, for counting during the write


def _key_condition(target: DataFrame, source: DataFrame, keys: Sequence[str], source_prefix: str,
                   null_safe: bool) -> Column:
    cond = None
    for k in keys:
        t, s = target[k], source[f"{source_prefix}{k}"]
        term = t.eqNullSafe(s) if null_safe else t == s
        cond = term if cond is None else cond & term
    return cond


def classify_changes(source: DataFrame, target: DataFrame, keys: Sequence[str], null_safe: bool = False,
                     action_col: str = "action") -> DataFrame:
    """Label each source row 'update' when its key is stored, else 'insert' (unchanged rows count
    as updates). The target's keys are deduplicated first, so nothing multiplies."""
    stored = target.select(*keys).distinct().withColumn(PRESENT, F.lit(True))
    if null_safe:
        stored = stored.select(*[F.col(k).alias(f"_t_{k}") for k in keys], PRESENT)
        cond = None
        for k in keys:
            term = source[k].eqNullSafe(stored[f"_t_{k}"])
            cond = term if cond is None else cond & term
        joined = source.join(stored, cond, "left").drop(*[f"_t_{k}" for k in keys])
    else:
        joined = source.join(stored, list(keys), "left")
    return joined.withColumn(action_col, F.when(F.col(PRESENT), "update").otherwise("insert")).drop(PRESENT)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (last write wins).
    Partial aggregation keeps one candidate per key per task before the shuffle."""
    others = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*[F.col(f"`{c}`") for c in others]), F.struct(*order)).alias("_last")
    return df.groupBy(*keys).agg(best).select(*keys, "_last.*")


def upsert(source: DataFrame, target: DataFrame, keys: Sequence[str], id_col: str = "id",
           id_order: Sequence[str] | None = None, null_safe: bool = False) -> tuple[DataFrame, dict]:
    """Merge a source with unique keys into the target.

    Matched target rows (every stored row equal on the keys) keep their id and unsupplied
    columns and take every supplied column. Unmatched source rows are inserted with new ids
    above the stored maximum, in ``id_order`` (default: the keys). Returns the new state, with
    a ``_change`` column marking inserted and updated rows, and lazily computed frames of
    inserted and updated rows.
    """
    supplied = [c for c in source.columns if c not in keys and c != id_col]
    src = source.select(*[F.col(k).alias(f"_s_{k}") for k in keys],
                        *[F.col(c).alias(f"_s_{c}") for c in supplied], F.lit(True).alias(PRESENT))
    cond = _key_condition(target, src, keys, "_s_", null_safe)
    merged = target.join(src, cond, "left")
    out_cols = []
    for c in target.columns:
        if c in supplied:
            out_cols.append(F.when(F.col(PRESENT), F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out_cols.append(F.col(c))
    out_cols.append(F.when(F.col(PRESENT), F.lit("update")).alias(CHANGE))
    updated_state = merged.select(*out_cols)

    stored_keys = target.select(*[F.col(k).alias(f"_t_{k}") for k in keys])
    if not null_safe:
        stored_keys = stored_keys.where(F.coalesce(*[F.col(f"_t_{k}").isNotNull() for k in keys]))
    ncond = None
    for k in keys:
        term = source[k].eqNullSafe(stored_keys[f"_t_{k}"]) if null_safe else source[k] == stored_keys[f"_t_{k}"]
        ncond = term if ncond is None else ncond & term
    new_rows = source.join(stored_keys, ncond, "left_anti")
    start = max_id(target, id_col)
    inserted = assign_ids(new_rows, list(id_order or keys), start, id_col)
    inserted = inserted.select(*[
        F.col(c) if c in inserted.columns else F.lit(None).cast(target.schema[c].dataType).alias(c)
        for c in target.columns
    ])
    state = updated_state.unionByName(inserted.withColumn(CHANGE, F.lit("insert")))
    return state, {"inserted": inserted, "updated": merged.where(F.col(PRESENT)).select(*target.columns)}


def insert_if_absent(source: DataFrame, target: DataFrame, keys: Sequence[str], id_col: str = "id",
                     id_order: Sequence[str] | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Add source rows whose key is not stored; stored rows never change.
    Returns (new state with a ``_change`` column: 'insert' for added rows, 'unchanged' for
    stored rows an incoming key matched, NULL otherwise; inserted rows; matched source rows)."""
    new_rows = source.join(target.select(*keys), list(keys), "left_anti")
    matched = source.join(target.select(*keys), list(keys), "left_semi")
    inserted = assign_ids(new_rows, list(id_order or keys), max_id(target, id_col), id_col)
    inserted = inserted.select(*[
        F.col(c) if c in inserted.columns else F.lit(None).cast(target.schema[c].dataType).alias(c)
        for c in target.columns
    ])
    hits = source.select(*keys).distinct().withColumn(PRESENT, F.lit(True))
    marked = target.join(hits, list(keys), "left").select(
        *target.columns, F.when(F.col(PRESENT), F.lit("unchanged")).alias(CHANGE))
    return marked.unionByName(inserted.withColumn(CHANGE, F.lit("insert"))), inserted, matched


def update_matched(source: DataFrame, target: DataFrame, target_key: str, source_key: str,
                   columns: Sequence[str]) -> DataFrame:
    """Update-only merge with differently named keys: target rows whose ``target_key`` equals a
    source ``source_key`` take the source's ``columns``; nothing is inserted. The source must
    have unique keys."""
    src = source.select(F.col(source_key).alias("_s_key"),
                        *[F.col(c).alias(f"_s_{c}") for c in columns], F.lit(True).alias(PRESENT))
    merged = target.join(src, target[target_key] == src["_s_key"], "left")
    return merged.select(*[
        F.when(F.col(PRESENT), F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c) if c in columns else F.col(c)
        for c in target.columns
    ])


def upsert_by_parent_key(source: DataFrame, target: DataFrame, key: str, order_by: Sequence[str],
                         columns: Sequence[str], id_col: str = "id", id_order: Sequence[str] | None = None) -> DataFrame:
    """Merge keyed on a parent key alone: when the target holds any row of a key, every such row
    takes ``columns`` of the last source row of that key (greatest ``order_by``) and keeps its id;
    otherwise every source row of the key is inserted with a new id. Other target rows stay."""
    last = source.groupBy(key).agg(F.max_by(F.struct(*columns), F.struct(*order_by)).alias("_last"))
    lk = last.select(F.col(key).alias("_k"), "_last")
    merged = target.join(lk, target[key] == lk["_k"], "left")
    updated = merged.select(*[
        F.when(F.col("_k").isNotNull(), F.col(f"_last.{c}")).otherwise(F.col(c)).alias(c) if c in columns
        else F.col(c) for c in target.columns])
    new_rows = source.join(target.select(key).distinct(), [key], "left_anti").select(key, *columns)
    inserted = assign_ids(new_rows, list(id_order or [key, *columns]), max_id(target, id_col), id_col)
    return updated.unionByName(inserted.select(*target.columns))


def merge_versions(source: DataFrame, versions: DataFrame, key: str, load_date: str) -> DataFrame:
    """Keep history instead of overwriting: close changed rows and open new ones.

    ``versions`` holds the columns of ``source`` with ``valid_from`` and ``valid_to`` (NULL: still valid). A valid
    version whose key is in the source with other values ends on the load date. A source row is added, valid
    from then on, unless a valid version of its key has the same values. ``source`` has one row for each key;
    values are compared exactly, NULL equal to NULL. Loading the same source again changes nothing.
    """
    values = [c for c in source.columns if c != key]
    date = F.lit(load_date).cast("date")
    new = source.select(F.col(key).alias("_s_key"), *[F.col(c).alias(f"_s_{c}") for c in values])
    same = all_equal((versions[c], new[f"_s_{c}"]) for c in values)
    met = versions.join(new, versions[key] == new["_s_key"], "left")
    ends = F.when(F.col("valid_to").isNotNull(), F.col("valid_to")).when(F.col("_s_key").isNotNull() & ~same, date)
    old = met.select(key, *values, "valid_from", ends.alias("valid_to"))
    valid = versions.where(F.col("valid_to").isNull()).select(F.col(key).alias("_v_key"), *[F.col(c).alias(f"_v_{c}") for c in values])
    known = (source[key] == valid["_v_key"]) & all_equal((source[c], valid[f"_v_{c}"]) for c in values)
    opened = source.join(valid, known, "left_anti").select(key, *values, date.alias("valid_from"), F.lit(None).cast("date").alias("valid_to"))
    return old.unionByName(opened)
