"""Rack monitoring: hot readings, temperature warnings and alerts.

``rack_events`` mixes temperature and power readings of server racks.  A
warning is two adjacent readings of a rack (nothing of that rack between
them), both temperatures of at least 26 degrees, less than 10 s apart.  An
alert is two adjacent warnings of a rack less than 20 s apart (by the time of
each warning's second reading) whose mean temperature rises strictly.

A data centre has few racks, each holding a large share of the events, so
both steps run on time frames per rack that overlap by the pattern's reach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.time import from_millis, to_millis
from eventflow.operators.frames import FRAME, OWNED, time_frames
from eventflow.operators.patterns import NEXT, Stage, match_chain
from eventflow.plans.common import BUCKET_MS
from eventflow.sources.tables import read_table

HOT = 26.0
WARNING_WITHIN_MS = 10_000
ALERT_WITHIN_MS = 20_000
_ORDER = ["ts_ms", "machine_name", "kind", "temperature", "voltage"]


def rack_hot_readings(spark: SparkSession, root: str) -> DataFrame:
    """Temperature readings of at least 26 degrees out of the mixed monitoring events."""
    df = read_table(spark, root, "rack_events").select(
        "rack_id", "machine_name", "kind", "event_ts", "temperature")
    return (df.filter((F.col("kind") == "temperature") & (F.col("temperature") >= HOT))
              .select("rack_id", "machine_name", "event_ts", "temperature"))


RACK_HOT_READINGS_SQL = """
SELECT rack_id, machine_name, event_ts, temperature FROM rack_events
WHERE kind = 'temperature' AND temperature >= 26
"""


def temperature_warnings(events: DataFrame) -> DataFrame:
    """Warnings from rack events: rack_id, first_ts, second_ts, temperature (mean)."""
    df = events.withColumn("ts_ms", to_millis("event_ts"))
    framed = time_frames(df, F.col("ts_ms"), BUCKET_MS, ahead_ms=WARNING_WITHIN_MS)
    hot = (F.col("kind") == "temperature") & (F.col("temperature") >= HOT)
    pairs = match_chain(framed, ["rack_id", FRAME], _ORDER,
                        [Stage("first", hot), Stage("second", hot, NEXT)],
                        ["ts_ms", "temperature"], time_col="ts_ms",
                        within_ms=WARNING_WITHIN_MS, carry=["rack_id", OWNED])
    return pairs.filter(F.col(OWNED)).select(
        "rack_id", from_millis("first.ts_ms").alias("first_ts"),
        from_millis("second.ts_ms").alias("second_ts"),
        ((F.col("first.temperature") + F.col("second.temperature")) / 2).alias("temperature"))


def temperature_alerts(warnings: DataFrame) -> DataFrame:
    """Alerts from warnings: two adjacent warnings within 20 s with a rising mean."""
    df = (warnings.withColumn("second_ms", to_millis("second_ts"))
                  .withColumn("first_ms", to_millis("first_ts")))
    framed = time_frames(df, F.col("second_ms"), BUCKET_MS, ahead_ms=ALERT_WITHIN_MS)
    every = F.lit(True)
    pairs = match_chain(framed, ["rack_id", FRAME], ["second_ms", "first_ms", "temperature"],
                        [Stage("earlier", every), Stage("later", every, NEXT)],
                        ["second_ms", "temperature"], time_col="second_ms",
                        within_ms=ALERT_WITHIN_MS, carry=["rack_id", OWNED])
    rising = F.col("later.temperature") > F.col("earlier.temperature")
    return pairs.filter(F.col(OWNED) & rising).select(
        "rack_id", from_millis("earlier.second_ms").alias("first_warning_ts"),
        from_millis("later.second_ms").alias("second_warning_ts"),
        F.col("earlier.temperature").alias("first_temperature"),
        F.col("later.temperature").alias("second_temperature"))


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "rack_events").select(
        "rack_id", "machine_name", "kind", "temperature", "voltage", "event_ts")


def rack_temperature_warnings(spark: SparkSession, root: str) -> DataFrame:
    """Two adjacent readings of a rack of at least 26 degrees within 10 s."""
    return temperature_warnings(_events(spark, root))


_WARNINGS_SQL = """
WITH e AS (SELECT *, row_number() OVER (PARTITION BY rack_id
             ORDER BY event_ts, machine_name, kind, temperature, voltage) AS rn,
             coalesce(kind = 'temperature' AND temperature >= 26, false) AS hot
           FROM rack_events)
, w AS (SELECT x.rack_id, x.event_ts AS first_ts, y.event_ts AS second_ts,
          (x.temperature + y.temperature) / 2 AS temperature
        FROM e x JOIN e y ON x.rack_id = y.rack_id AND y.rn = x.rn + 1
        WHERE x.hot AND y.hot AND epoch_ms(y.event_ts) - epoch_ms(x.event_ts) < 10000)
"""

RACK_TEMPERATURE_WARNINGS_SQL = _WARNINGS_SQL + "SELECT * FROM w"


def rack_temperature_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Two adjacent warnings of a rack within 20 s with a strictly rising mean."""
    return temperature_alerts(temperature_warnings(_events(spark, root)))


RACK_TEMPERATURE_ALERTS_SQL = _WARNINGS_SQL + """
, a AS (SELECT *, row_number() OVER (PARTITION BY rack_id
          ORDER BY second_ts, first_ts, temperature) AS wn FROM w)
SELECT x.rack_id, x.second_ts AS first_warning_ts, y.second_ts AS second_warning_ts,
       x.temperature AS first_temperature, y.temperature AS second_temperature
FROM a x JOIN a y ON x.rack_id = y.rack_id AND y.wn = x.wn + 1
WHERE epoch_ms(y.second_ts) - epoch_ms(x.second_ts) < 20000 AND y.temperature > x.temperature
"""
