"""Wiki change feed: signed byte volume per user in 5-second windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.sources.tables import read_table

WINDOW = "5 seconds"


def edit_volume_of(edits: DataFrame) -> DataFrame:
    """Per user and window: the byte change sum and the number of distinct edits."""
    return (edits.groupBy("user", F.window("ts", WINDOW).alias("w"))
                 .agg(F.sum("byte_diff").cast("bigint").alias("bytes"),
                      F.count(F.lit(1)).alias("n"))
                 .select("user", F.col("w.start").alias("window_start"),
                         F.col("w.end").alias("window_end"), "bytes", "n"))


def edit_volume(spark: SparkSession, root: str) -> DataFrame:
    """Signed byte changes of each user summed over 5-second tumbling windows."""
    edits = (read_table(spark, root, "edits").select("edit_id", "ts", "user", "byte_diff")
             .dropDuplicates(["edit_id"]))
    return edit_volume_of(edits)


EDIT_VOLUME_SQL = """
WITH e AS (SELECT DISTINCT * FROM edits)
SELECT "user", epoch_ms((epoch_ms(ts) // 5000) * 5000) AS window_start,
       epoch_ms((epoch_ms(ts) // 5000) * 5000 + 5000) AS window_end,
       sum(byte_diff)::BIGINT AS bytes, count(*) AS n
FROM e GROUP BY "user", epoch_ms(ts) // 5000
"""
