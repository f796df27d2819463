"""Measurements enriched through an external key lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.enrich import enrich
from eventflow.operators.frames import task_count
from eventflow.operators.scan import running_scan
from eventflow.plans.common import coded_messages, measurements, time_bucket
from eventflow.sinks.tables import written

MAX_IN_FLIGHT = 20
TIMEOUT_S = 10.0
# Messages per bucket of the id-ordered scan that numbers the input.
ID_BUCKET = 100_000


def key_service(value):
    """The key service's answer for a reading: ``key-`` and the value mod 10."""
    if value is None:
        return None
    return f"key-{int(value) % 10}"


def enrich_then_count(spark: SparkSession, root: str, lookup=key_service) -> DataFrame:
    """Look up a key per distinct message, then number each key's messages in time order.

    The answers are written down before they are counted, so the service is
    called once per message however often the count reads them.
    """
    msgs = coded_messages(measurements(spark, root, ["msg_id", "code", "create_time", "data"]))
    keyed = enrich(msgs.select("msg_id", "create_time", "data"), "data", lookup, "key", "string",
                   max_in_flight=MAX_IN_FLIGHT, timeout_s=TIMEOUT_S, ordered=False)
    keyed = written(keyed, "looked_up_keys").filter(F.col("key").isNotNull())
    counted = running_scan(keyed, ["key"], ["create_time", "msg_id"], time_bucket("create_time"),
                           seq="running_n")
    return counted.select("key", "msg_id", "running_n")


ENRICH_THEN_COUNT_SQL = """
WITH m AS (SELECT DISTINCT * FROM measurements WHERE code IS NOT NULL AND data IS NOT NULL)
SELECT 'key-' || CAST(data % 10 AS VARCHAR) AS key, msg_id,
       row_number() OVER (PARTITION BY data % 10 ORDER BY create_time, msg_id) AS running_n
FROM m
"""


def numbered_input(spark: SparkSession, root: str) -> DataFrame:
    """Every measurement row with ``seq``, its 1-based position in msg_id order."""
    rows = measurements(spark, root, ["msg_id", "data"])
    bucket = F.floor(F.col("msg_id") / ID_BUCKET).cast("bigint")
    return running_scan(rows, [], ["msg_id"], bucket)


def ordered_async_lookup(spark: SparkSession, root: str, lookup=key_service) -> DataFrame:
    """Every row enriched by concurrent lookups, delivered in input (seq) order."""
    ordered_rows = numbered_input(spark, root).orderBy("seq")
    enriched = enrich(ordered_rows, "data", lookup, "result", "string",
                      max_in_flight=MAX_IN_FLIGHT, timeout_s=TIMEOUT_S, ordered=True)
    return enriched.select("seq", "msg_id", "result")


ORDERED_ASYNC_LOOKUP_SQL = """
SELECT row_number() OVER (ORDER BY msg_id) AS seq, msg_id,
       CASE WHEN data IS NULL THEN NULL ELSE 'key-' || CAST(data % 10 AS VARCHAR) END AS result
FROM measurements
"""


def unordered_async_lookup(spark: SparkSession, root: str, lookup=key_service) -> DataFrame:
    """Every row enriched by concurrent lookups, delivered as the lookups complete."""
    rows = measurements(spark, root, ["msg_id", "data"])
    tasks = task_count(measurements(spark, root).count(), spark.sparkContext.defaultParallelism)
    enriched = enrich(rows.repartition(tasks), "data", lookup, "result", "string",
                      max_in_flight=MAX_IN_FLIGHT, timeout_s=TIMEOUT_S, ordered=False)
    return enriched.select("msg_id", "result")


UNORDERED_ASYNC_LOOKUP_SQL = """
SELECT msg_id,
       CASE WHEN data IS NULL THEN NULL ELSE 'key-' || CAST(data % 10 AS VARCHAR) END AS result
FROM measurements
"""
