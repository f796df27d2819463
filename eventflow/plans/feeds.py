"""Joins and co-groups of the two measurement feeds.

Feed ``a`` is the left side and feed ``b`` the right; both are the distinct
messages with a non-null code, joined on equal code.  Window joins key on
(code, epoch-aligned window), so a busy code is spread over its windows.  The
messages are deduplicated inside that same partitioning, and both sides come
from it, so the join needs no shuffle beyond the one that deduplicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.functions.time import from_millis
from eventflow.operators.frames import distinct_within
from eventflow.operators.joins import interval_join as _interval_join
from eventflow.operators.scan import running_scan
from eventflow.plans.common import measurements, time_bucket

_FEEDS = "WITH m AS (SELECT DISTINCT * FROM measurements WHERE code IS NOT NULL)\n"


def windowed_feeds(spark: SparkSession, root: str, size_ms: int) -> tuple[DataFrame, DataFrame]:
    """Distinct coded messages of feeds a and b with ``window_start`` of ``size_ms``."""
    df = (measurements(spark, root, ["msg_id", "source", "code", "create_time", "data"])
          .filter(F.col("code").isNotNull())
          .withColumn("window_start",
                      from_millis(F.floor(F.col("create_time") / size_ms).cast("bigint") * size_ms)))
    df = distinct_within(df, ["code", "window_start"], "msg_id", measurements(spark, root).count())
    side_a = df.filter(F.col("source") == "a")
    side_b = df.filter(F.col("source") == "b")
    return side_a, side_b


def _pairs(spark: SparkSession, root: str, size_ms: int, how: str) -> DataFrame:
    side_a, side_b = windowed_feeds(spark, root, size_ms)
    left = side_a.select("code", "window_start", F.col("msg_id").alias("a_msg_id"),
                         F.col("data").alias("a_data"))
    right = side_b.select("code", "window_start", F.col("msg_id").alias("b_msg_id"),
                          F.col("data").alias("b_data"))
    return left.join(right, ["code", "window_start"], how)


def window_join(spark: SparkSession, root: str) -> DataFrame:
    """Every (a, b) message pair of one code in the same 10-second window."""
    return _pairs(spark, root, 10_000, "inner").select(
        "code", "window_start", "a_msg_id", "a_data", "b_msg_id", "b_data")


def _pairs_sql(size_ms: int, join: str) -> str:
    return _FEEDS + f"""
, a AS (SELECT code, create_time // {size_ms} AS w, msg_id AS a_msg_id, data AS a_data
        FROM m WHERE source = 'a')
, b AS (SELECT code, create_time // {size_ms} AS w, msg_id AS b_msg_id, data AS b_data
        FROM m WHERE source = 'b')
SELECT coalesce(a.code, b.code) AS code, epoch_ms(coalesce(a.w, b.w) * {size_ms}) AS window_start,
       a_msg_id, a_data, b_msg_id, b_data
FROM a {join} JOIN b ON a.code = b.code AND a.w = b.w
"""


WINDOW_JOIN_SQL = _pairs_sql(10_000, "INNER")


def window_join_swapped(spark: SparkSession, root: str) -> DataFrame:
    """Pairs per code and 3-second window with the second feed's fields first."""
    return _pairs(spark, root, 3_000, "inner").select(
        "code", "window_start", "b_msg_id", "b_data", "a_msg_id", "a_data")


WINDOW_JOIN_SWAPPED_SQL = _FEEDS + """
, a AS (SELECT code, create_time // 3000 AS w, msg_id, data FROM m WHERE source = 'a')
, b AS (SELECT code, create_time // 3000 AS w, msg_id, data FROM m WHERE source = 'b')
SELECT a.code, epoch_ms(a.w * 3000) AS window_start, b.msg_id AS b_msg_id, b.data AS b_data,
       a.msg_id AS a_msg_id, a.data AS a_data
FROM a JOIN b ON a.code = b.code AND a.w = b.w
"""


def window_outer_left(spark: SparkSession, root: str) -> DataFrame:
    """Left outer join of feed a to feed b per code and 3-second window."""
    return _pairs(spark, root, 3_000, "left_outer").select(
        "code", "window_start", "a_msg_id", "a_data", "b_msg_id", "b_data")


WINDOW_OUTER_LEFT_SQL = _pairs_sql(3_000, "LEFT")


def window_outer_right(spark: SparkSession, root: str) -> DataFrame:
    """Right outer join of feed a to feed b per code and 3-second window."""
    return _pairs(spark, root, 3_000, "right_outer").select(
        "code", "window_start", "a_msg_id", "a_data", "b_msg_id", "b_data")


WINDOW_OUTER_RIGHT_SQL = _pairs_sql(3_000, "RIGHT")


def _semi(spark: SparkSession, root: str, keep: str) -> DataFrame:
    side_a, side_b = windowed_feeds(spark, root, 3_000)
    left, right = (side_a, side_b) if keep == "a" else (side_b, side_a)
    return (left.join(right.select("code", "window_start"), ["code", "window_start"], "left_semi")
                .select("msg_id", "code", "window_start", "data"))


def window_semi_left(spark: SparkSession, root: str) -> DataFrame:
    """Feed-a messages whose code has a feed-b message in the same 3-second window."""
    return _semi(spark, root, "a")


def window_semi_right(spark: SparkSession, root: str) -> DataFrame:
    """Feed-b messages whose code has a feed-a message in the same 3-second window."""
    return _semi(spark, root, "b")


def _semi_sql(keep: str, other: str) -> str:
    return _FEEDS + f"""
SELECT x.msg_id, x.code, epoch_ms((x.create_time // 3000) * 3000) AS window_start, x.data
FROM m x WHERE x.source = '{keep}' AND EXISTS (
  SELECT 1 FROM m y WHERE y.source = '{other}' AND y.code = x.code
    AND y.create_time // 3000 = x.create_time // 3000)
"""


WINDOW_SEMI_LEFT_SQL = _semi_sql("a", "b")
WINDOW_SEMI_RIGHT_SQL = _semi_sql("b", "a")


def window_cogroup_sorted(spark: SparkSession, root: str) -> DataFrame:
    """Both feeds merged per code and 3 s window, sorted by value, with a running sum."""
    side_a, side_b = windowed_feeds(spark, root, 3_000)
    merged = side_a.unionByName(side_b).filter(F.col("data").isNotNull())
    order = Window.partitionBy("code", "window_start").orderBy("data", "source", "msg_id")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return merged.select("code", "window_start",
                         F.row_number().over(order).cast("int").alias("pos"),
                         F.col("source").alias("side"), "msg_id", "data",
                         F.sum("data").over(upto).alias("running_total"))


WINDOW_COGROUP_SORTED_SQL = _FEEDS + """
, x AS (SELECT * FROM m WHERE data IS NOT NULL AND source IN ('a', 'b'))
SELECT code, epoch_ms((create_time // 3000) * 3000) AS window_start,
       CAST(row_number() OVER w AS INTEGER) AS pos, source AS side, msg_id, data,
       (sum(data) OVER w)::BIGINT AS running_total
FROM x WINDOW w AS (PARTITION BY code, create_time // 3000 ORDER BY data, source, msg_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def interval_join(spark: SparkSession, root: str) -> DataFrame:
    """Each feed-a message with the feed-b messages of its code from 2 s before to 3 s after."""
    df = (measurements(spark, root, ["msg_id", "source", "code", "create_time"])
          .filter(F.col("code").isNotNull()).dropDuplicates(["msg_id"]))
    left = df.filter(F.col("source") == "a").select(
        "code", F.col("msg_id").alias("a_msg_id"), F.col("create_time").alias("a_ms"))
    right = df.filter(F.col("source") == "b").select(
        "code", F.col("msg_id").alias("b_msg_id"), F.col("create_time").alias("b_ms"))
    pairs = _interval_join(left, right, ["code"], "a_ms", "b_ms", -2_000, 3_000, bucket_ms=5_000)
    return pairs.select("code", "a_msg_id", from_millis("a_ms").alias("a_time"),
                        "b_msg_id", from_millis("b_ms").alias("b_time"))


INTERVAL_JOIN_SQL = _FEEDS + """
SELECT a.code, a.msg_id AS a_msg_id, epoch_ms(a.create_time) AS a_time,
       b.msg_id AS b_msg_id, epoch_ms(b.create_time) AS b_time
FROM m a JOIN m b ON a.code = b.code
  AND b.create_time >= a.create_time - 2000 AND b.create_time < a.create_time + 3000
WHERE a.source = 'a' AND b.source = 'b'
"""


def shared_key_count(spark: SparkSession, root: str) -> DataFrame:
    """One counter per code over both feeds; every message after the tenth is reported."""
    both = (measurements(spark, root, ["msg_id", "source", "code", "create_time"])
            .filter(F.col("code").isNotNull() & F.col("source").isin("a", "b"))
            .dropDuplicates(["msg_id"]))
    counted = running_scan(both, ["code"], ["create_time", "msg_id"], time_bucket("create_time"),
                           seq="count")
    return counted.filter(F.col("count") > 10).select("code", "msg_id", "source", "count")


SHARED_KEY_COUNT_SQL = _FEEDS + """
, c AS (SELECT code, msg_id, source,
          row_number() OVER (PARTITION BY code ORDER BY create_time, msg_id) AS count
        FROM m WHERE source IN ('a', 'b'))
SELECT code, msg_id, source, count FROM c WHERE count > 10
"""
