"""Customer versions: trades enriched with the one valid at the trade time, and the history table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.joins import asof_join
from eventflow.operators.scan import running_scan
from eventflow.sinks.tables import written
from eventflow.sources.tables import read_table

# Seconds per bucket when a busy customer's history is split over tasks.
BUCKET_SECONDS = 3_600


def _hour_bucket(ts):
    return F.floor(F.unix_seconds(ts) / BUCKET_SECONDS)


def trades_with_versions(trades: DataFrame, versions: DataFrame) -> DataFrame:
    """Each trade with the latest version of its customer at or before the trade.

    Among versions with equal times the greatest payload wins (a null payload
    is the lowest).  Trades with no such version keep null version fields.
    """
    version = F.struct(F.col("ts").alias("vts"),
                       F.col("payload").isNotNull().alias("has_payload"),
                       F.col("payload").alias("payload"))
    joined = asof_join(trades, versions, ["customer_id"], "ts", version, left_id="trade_id",
                       bucket_of=_hour_bucket)
    return joined.select("trade_id", "customer_id", "ts",
                         F.col("version.vts").alias("version_ts"),
                         F.col("version.payload").alias("version_payload"))


def asof_trade_join(spark: SparkSession, root: str) -> DataFrame:
    """Attach to each trade the customer version valid at the trade time."""
    trades = read_table(spark, root, "trades").select("trade_id", "customer_id", "ts")
    versions = read_table(spark, root, "customer_updates").select("customer_id", "ts", "payload")
    return trades_with_versions(trades, versions)


ASOF_TRADE_JOIN_SQL = """
SELECT t.trade_id, t.customer_id, t.ts, v.ts AS version_ts, v.payload AS version_payload
FROM trades t LEFT JOIN LATERAL (
  SELECT u.ts, u.payload FROM customer_updates u
  WHERE u.customer_id = t.customer_id AND u.ts <= t.ts
  ORDER BY u.ts DESC, u.payload DESC NULLS LAST LIMIT 1) v ON true
"""


def valid_periods(versions: DataFrame) -> DataFrame:
    """Each version of a customer with the period from its own time to the next version's.

    Among versions with equal times only the greatest payload is ever valid (a
    null payload is the lowest).  Read from the latest version back, the next
    time is the smallest one met so far; a busy customer is split by hour.
    """
    valid = versions.withColumn("hours_back", -_hour_bucket(F.col("ts"))).repartition("customer_id", "hours_back") \
        .groupBy("customer_id", "hours_back", "ts").agg(F.max("payload").alias("payload")) \
        .withColumn("back", -F.unix_micros("ts"))
    followed = running_scan(valid, ["customer_id"], ["back"], F.col("hours_back"), seq=None,
                            maxes_before={"next": "back"}, in_place=True)
    return followed.select("customer_id", F.col("ts").alias("valid_from"),
                           F.timestamp_micros(-F.col("next")).alias("valid_to"), "payload")


def customer_history(spark: SparkSession, root: str) -> DataFrame:
    """Write the history table of customers: every version with the period in which it was valid."""
    return written(valid_periods(read_table(spark, root, "customer_updates")), "customer_history")


CUSTOMER_HISTORY_SQL = """
WITH v AS (SELECT customer_id, ts, max(payload) AS payload FROM customer_updates GROUP BY customer_id, ts)
SELECT customer_id, ts AS valid_from, lead(ts) OVER (PARTITION BY customer_id ORDER BY ts) AS valid_to, payload FROM v
"""
