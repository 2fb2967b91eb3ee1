"""Applying computed changes to a relational database.

The change rows are written in parallel by Spark's JDBC writer to a staging table, then one
set-based MERGE moves them into the target inside a single transaction, so a table is
updated completely or not at all. Values travel only as data; the SQL text holds nothing but
validated identifiers. Keys can match NULL to NULL (``IS NOT DISTINCT FROM``), which a plain
unique index would not do for composite session keys.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def _ident(name: str) -> str:
    if not _IDENTIFIER.match(name):
        raise ValueError(f"not a plain SQL identifier: {name!r}")
    return name


def merge_statement(target: str, staging: str, columns: Sequence[str], keys: Sequence[str],
                    null_safe_keys: bool = False, update: bool = True) -> str:
    """MERGE of staging rows into target: matched rows take every non-key column, others are
    inserted. Only identifiers appear in the text."""
    t, s = _ident(target), _ident(staging)
    cols = [_ident(c) for c in columns]
    ks = [_ident(k) for k in keys]
    op = "IS NOT DISTINCT FROM" if null_safe_keys else "="
    on = " AND ".join(f"t.{k} {op} s.{k}" for k in ks)
    sets = ", ".join(f"{c} = s.{c}" for c in cols if c not in ks)
    matched = f"WHEN MATCHED THEN UPDATE SET {sets} " if update and sets else ""
    return (f"MERGE INTO {t} AS t USING {s} AS s ON ({on}) {matched}"
            f"WHEN NOT MATCHED THEN INSERT ({', '.join(cols)}) VALUES ({', '.join('s.' + c for c in cols)})")


def jdbc_apply(changes: DataFrame, url: str, table: str, keys: Sequence[str], properties: dict[str, str],
               staging_table: str | None = None, null_safe_keys: bool = False, update: bool = True,
               num_partitions: int = 8, batch_size: int = 10_000) -> None:
    """Write ``changes`` to a new staging table and merge it into ``table`` in one transaction.
    ``properties`` carries the JDBC user, password and driver. The staging table gets a fresh
    name per call (writing fails if it exists) and is dropped once merged."""
    staging = _ident(staging_table or f"{table}_staging_{uuid.uuid4().hex[:12]}")
    statement = merge_statement(table, staging, changes.columns, keys, null_safe_keys, update)
    (changes.repartition(num_partitions).write.mode("errorifexists")
     .option("batchsize", batch_size).option("isolationLevel", "READ_COMMITTED")
     .jdbc(url, staging, properties=properties))
    jvm = changes.sparkSession._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    if "driver" in properties:
        jvm.java.lang.Class.forName(properties["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        stmt.executeUpdate(statement)
        stmt.executeUpdate(f"DROP TABLE {staging}")
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
