"""Database writes over JDBC: batched appends and merges by key."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame


def append(df: DataFrame, url: str, table: str, properties: dict | None = None,
           batch_size: int = 10_000) -> None:
    """Append rows in JDBC batches, one connection per partition."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    df.write.jdbc(url, table, mode="append", properties=props)


def merge_statement(target: str, staging: str, keys: Sequence[str], cols: Sequence[str]) -> str:
    """A standard ``MERGE`` that updates rows matched on ``keys`` and inserts the rest."""
    on = " AND ".join(f"t.{k} = s.{k}" for k in keys)
    updates = ", ".join(f"{c} = s.{c}" for c in cols if c not in keys)
    names = ", ".join(cols)
    values = ", ".join(f"s.{c}" for c in cols)
    update = f" WHEN MATCHED THEN UPDATE SET {updates}" if updates else ""
    return (f"MERGE INTO {target} t USING {staging} s ON {on}{update} "
            f"WHEN NOT MATCHED THEN INSERT ({names}) VALUES ({values})")


def merge(df: DataFrame, url: str, target: str, keys: Sequence[str], run_statement,
          properties: dict | None = None) -> None:
    """Merge ``df`` into ``target`` by ``keys``: parallel staging write, then one MERGE.

    ``run_statement(sql)`` executes a statement on the database (a caller's
    connection).  Each call stages its rows in a table of its own and drops that
    table after the merge; a replayed batch merges the same rows again and leaves
    the same table.
    """
    staging = f"{target}_{uuid.uuid4().hex[:12]}"
    df.write.jdbc(url, staging, mode="error", properties=dict(properties or {}))
    run_statement(merge_statement(target, staging, keys, df.columns))
    run_statement(f"DROP TABLE {staging}")
