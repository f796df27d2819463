"""Zone imbalance alerts from gate counter events.

Counter events of a zone come in bursts.  An imbalance alert is any run of
five or more busy events (``count > 50``, quieter events skipped) of a zone
within 3 s whose in-count (type ``1``) and out-count (type ``0``) differ by
more than 30.  Every such run is reported, of every length.  A repeat
warning is two adjacent alerts of a zone less than 5 s apart.

Busy zones hold a large share of the events, so runs are found on time
frames per zone that overlap by the 3 s reach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.time import from_millis, to_millis
from eventflow.operators.frames import FRAME, OWNED, distinct_within, time_frames
from eventflow.operators.patterns import NEXT, Stage, match_chain, match_ranges
from eventflow.plans.common import BUCKET_MS
from eventflow.sources.tables import read_table

RUN_WITHIN_MS = 3_000
REPEAT_WITHIN_MS = 5_000
MIN_RUN = 5
BUSY = 50
MIN_GAP = 30


def imbalance_alerts(events: DataFrame) -> DataFrame:
    """Alerts from distinct footfall events with a zone (columns as ``footfall``)."""
    framed = time_frames(events, F.col("catchtime"), BUCKET_MS, ahead_ms=RUN_WITHIN_MS)
    framed = distinct_within(framed, ["zone", FRAME], "id")
    runs = match_ranges(framed, ["zone", FRAME], "catchtime", "id", F.col("count") > BUSY,
                        RUN_WITHIN_MS, min_len=MIN_RUN,
                        sums={"in_count": F.when(F.col("type") == "1", F.col("count")),
                              "out_count": F.when(F.col("type") == "0", F.col("count"))},
                        carry=["zone", OWNED])
    gap = F.abs(F.col("in_count") - F.col("out_count"))
    return (runs.filter(F.col(OWNED)).withColumn("gap", gap).filter(F.col("gap") > MIN_GAP)
                .select("zone", F.col("id").alias("first_id"), F.col("last_id"),
                        from_millis("catchtime").alias("first_time"),
                        from_millis("last_time").alias("last_time"),
                        "n", "in_count", "out_count", "gap"))


def _footfall(spark: SparkSession, root: str) -> DataFrame:
    return (read_table(spark, root, "footfall")
            .select("id", "catchtime", "zone", "type", "count")
            .filter(F.col("zone").isNotNull()))


def zone_imbalance(spark: SparkSession, root: str) -> DataFrame:
    """Runs of five or more busy events of a zone within 3 s with in/out differing by > 30."""
    return imbalance_alerts(_footfall(spark, root))


_ALERTS_SQL = """
WITH f AS (SELECT DISTINCT * FROM footfall WHERE zone IS NOT NULL)
, h AS (SELECT *, row_number() OVER (PARTITION BY zone ORDER BY catchtime, id) AS hr
        FROM f WHERE count > 50)
, r AS (SELECT x.zone, x.id AS first_id, y.id AS last_id, x.catchtime AS t1, y.catchtime AS t2,
          CAST(y.hr - x.hr + 1 AS INTEGER) AS n,
          coalesce(sum(z.count) FILTER (WHERE z.type = '1'), 0)::BIGINT AS in_count,
          coalesce(sum(z.count) FILTER (WHERE z.type = '0'), 0)::BIGINT AS out_count
        FROM h x JOIN h y ON x.zone = y.zone AND y.hr >= x.hr + 4
                 JOIN h z ON z.zone = x.zone AND z.hr BETWEEN x.hr AND y.hr
        WHERE y.catchtime - x.catchtime < 3000
        GROUP BY x.zone, x.id, y.id, x.catchtime, y.catchtime, x.hr, y.hr)
, a AS (SELECT zone, first_id, last_id, epoch_ms(t1) AS first_time, epoch_ms(t2) AS last_time,
          n, in_count, out_count, abs(in_count - out_count) AS gap
        FROM r WHERE abs(in_count - out_count) > 30)
"""

ZONE_IMBALANCE_SQL = _ALERTS_SQL + "SELECT * FROM a"


def repeated_alerts(alerts: DataFrame) -> DataFrame:
    """Pairs of adjacent imbalance alerts of a zone less than 5 s apart."""
    df = (alerts.withColumn("t_ms", to_millis("last_time"))
                .withColumn("t0_ms", to_millis("first_time")))
    framed = time_frames(df, F.col("t_ms"), BUCKET_MS, ahead_ms=REPEAT_WITHIN_MS)
    every = F.lit(True)
    pairs = match_chain(framed, ["zone", FRAME], ["t_ms", "t0_ms", "first_id", "last_id"],
                        [Stage("one", every), Stage("two", every, NEXT)],
                        ["first_id", "last_id", "t_ms", "gap"], time_col="t_ms",
                        within_ms=REPEAT_WITHIN_MS, carry=["zone", OWNED])
    return pairs.filter(F.col(OWNED)).select(
        "zone", F.col("one.first_id").alias("first_alert_first_id"),
        F.col("one.last_id").alias("first_alert_last_id"),
        F.col("two.first_id").alias("second_alert_first_id"),
        F.col("two.last_id").alias("second_alert_last_id"),
        from_millis("one.t_ms").alias("first_alert_time"),
        from_millis("two.t_ms").alias("second_alert_time"),
        F.col("one.gap").alias("first_gap"), F.col("two.gap").alias("second_gap"))


def zone_imbalance_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Warnings for two adjacent imbalance alerts of a zone within 5 s."""
    return repeated_alerts(imbalance_alerts(_footfall(spark, root)))


ZONE_IMBALANCE_REPEATS_SQL = _ALERTS_SQL + """
, o AS (SELECT *, row_number() OVER (PARTITION BY zone
          ORDER BY last_time, first_time, first_id, last_id) AS an FROM a)
SELECT x.zone, x.first_id AS first_alert_first_id, x.last_id AS first_alert_last_id,
       y.first_id AS second_alert_first_id, y.last_id AS second_alert_last_id,
       x.last_time AS first_alert_time, y.last_time AS second_alert_time,
       x.gap AS first_gap, y.gap AS second_gap
FROM o x JOIN o y ON x.zone = y.zone AND y.an = x.an + 1
WHERE epoch_ms(y.last_time) - epoch_ms(x.last_time) < 5000
"""
