"""Small tables built by the tests, written where the jobs expect landed tables."""

from __future__ import annotations

import os
import tempfile

from eventflow.sources.tables import SCHEMAS


def table_root(spark, tables: dict[str, list[tuple]]) -> str:
    """Write each named table (rows in its declared column order) under a new folder."""
    root = tempfile.mkdtemp(prefix="eventflow-case-")
    for name, rows in tables.items():
        df = spark.createDataFrame(rows, SCHEMAS[name])
        df.coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root
