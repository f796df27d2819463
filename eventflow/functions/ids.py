"""Deterministic row ids, so that replays write the same ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def content_id(*cols: Column) -> Column:
    """Hex SHA-256 of the columns' values, nulls kept distinct from text.

    Equal values give equal ids on every run; the JSON encoding names every
    field, so moving a value from one column to another changes the id.
    """
    record = F.struct(*[c.alias(f"c{i}") for i, c in enumerate(cols)])
    return F.sha2(F.to_json(record, {"ignoreNullFields": "false"}), 256)


def short_id(*cols: Column) -> Column:
    """32 hex digits (MD5) of the columns' values, for tables keyed that way."""
    record = F.struct(*[c.alias(f"c{i}") for i, c in enumerate(cols)])
    return F.md5(F.to_json(record, {"ignoreNullFields": "false"}))
