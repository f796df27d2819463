"""Parallel reads of database tables over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_ranges(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
                partitions: int, properties: dict | None = None) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel ranges of a numeric ``column``.

    Spark issues one query per range (the first and last ranges are open
    ended), so every row is read exactly once whatever the bounds; the bounds
    only decide how evenly rows spread over the ranges.
    """
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=partitions, properties=dict(properties or {}))


def column_bounds(spark: SparkSession, url: str, table: str, column: str,
                  properties: dict | None = None) -> tuple[int, int]:
    """Smallest and largest value of ``column``, computed by the database."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=dict(properties or {})).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)
