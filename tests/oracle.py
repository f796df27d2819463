"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return ("ts", round((value - _EPOCH).total_seconds() * 1_000_000))
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return float(f"{value:.9g}")
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def spark_rows(df: DataFrame) -> Counter:
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (TimestampType, TimestampNTZType)):
            c = F.unix_micros(c.cast("timestamp"))
            cols.append(F.when(c.isNotNull(), F.struct(F.lit("ts").alias("k"), c.alias("v")))
                        .alias(field.name))
        else:
            cols.append(c)
    rows = []
    for row in df.select(*cols).collect():
        rows.append(tuple(tuple(v) if hasattr(v, "asDict") and list(v.asDict()) == ["k", "v"]
                          else _norm(v) for v in row))
    return Counter(rows)


def duckdb_rows(sql: str, root: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(root):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{root}/{name}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())


def assert_same(df: DataFrame, sql: str, root: str) -> int:
    """Assert equal column names and equal multisets of rows; return the row count."""
    cols, expected = duckdb_rows(sql, root)
    assert df.columns == cols, (df.columns, cols)
    got = spark_rows(df)
    if got != expected:
        missing = list((expected - got).items())[:5]
        extra = list((got - expected).items())[:5]
        raise AssertionError(f"rows differ: {sum(expected.values())} expected, "
                             f"{sum(got.values())} got; missing {missing}; extra {extra}")
    return sum(got.values())
