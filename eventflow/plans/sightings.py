"""Sightings of watch-listed people."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventflow.functions.time import from_millis
from eventflow.sources.tables import read_table


def watched(sightings: DataFrame, watch_list: DataFrame) -> DataFrame:
    """Sightings whose id equals a listed id exactly; each sighting at most once.

    A semi join: the list is never multiplied into the sightings, and Spark
    broadcasts it only when its measured size allows.
    """
    listed = watch_list.select("id")
    return sightings.join(listed, "id", "left_semi")


def watch_list_match(spark: SparkSession, root: str) -> DataFrame:
    """Sightings of people whose id is on the watch list."""
    found = watched(read_table(spark, root, "sightings"), read_table(spark, root, "watch_list"))
    return found.select("id", "name", from_millis("catchtime").alias("catchtime"))


WATCH_LIST_MATCH_SQL = """
SELECT s.id, s.name, epoch_ms(s.catchtime) AS catchtime FROM sightings s
WHERE s.id IN (SELECT id FROM watch_list)
"""
