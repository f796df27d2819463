"""Car telemetry: parsing, driving sessions, segments between stops, event-time order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.time import from_millis
from eventflow.operators.scan import running_scan
from eventflow.operators.sessions import gap_sessions, stop_segments
from eventflow.plans.common import BUCKET_MS, time_bucket
from eventflow.session import run_dir, table_path
from eventflow.sources.car_log import TELEMETRY_COLUMNS, parse_car_log
from eventflow.sources.tables import read_table

SESSION_GAP_MS = 15_000
DISORDER_MS = 30_000
# Lines per bucket of the arrival-order scan that derives the watermark.
ARRIVAL_BUCKET_LINES = 100_000

_VALID_SQL = r"""
WITH v AS (SELECT CAST(split_part(line, ',', 1) AS BIGINT) AS car_id,
             CAST(split_part(line, ',', 2) AS BIGINT) AS ts_ms,
             CAST(split_part(line, ',', 3) AS FLOAT) AS speed,
             CAST(split_part(line, ',', 4) AS FLOAT) AS throttle,
             CAST(split_part(line, ',', 5) AS DOUBLE) AS lat,
             CAST(split_part(line, ',', 6) AS DOUBLE) AS lon
           FROM car_log
           WHERE regexp_full_match(line,
             '-?[0-9]+,-?[0-9]+,-?[0-9]+(\.[0-9]+)?,-?[0-9]+(\.[0-9]+)?,-?[0-9]+(\.[0-9]+)?,-?[0-9]+(\.[0-9]+)?'))
"""


def telemetry(spark: SparkSession, root: str) -> DataFrame:
    """The valid car_log lines as typed telemetry."""
    valid, _ = parse_car_log(read_table(spark, root, "car_log"))
    return valid


def land_telemetry(lines: DataFrame, out: str) -> tuple[str, str]:
    """Parse lines and write the typed table and the quarantine under ``out``."""
    valid, quarantine = parse_car_log(lines)
    typed_path, bad_path = f"{out}/telemetry", f"{out}/quarantine"
    valid.select(*TELEMETRY_COLUMNS).write.parquet(typed_path)
    quarantine.write.parquet(bad_path)
    return typed_path, bad_path


def car_log_parse(spark: SparkSession, root: str) -> DataFrame:
    """Typed telemetry from the raw lines, written beside a quarantine of invalid lines."""
    typed_path, _ = land_telemetry(read_table(spark, root, "car_log"),
                                   run_dir(spark, "car_log_parse"))
    return spark.read.parquet(typed_path)


CAR_LOG_PARSE_SQL = _VALID_SQL + """
SELECT car_id, epoch_ms(ts_ms) AS ts, speed, throttle, lat, lon FROM v
"""


def driving_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each car's sessions, split where more than 15 s pass without a reading."""
    sessions = gap_sessions(telemetry(spark, root), ["car_id"], "ts_ms", "speed",
                            SESSION_GAP_MS,
                            {"n": F.count(F.lit(1)), "max_speed": F.max("speed")},
                            frame_ms=BUCKET_MS)
    return sessions.select("car_id", from_millis("session_start_ms").alias("session_start"),
                           from_millis("session_last_ms").alias("session_end"), "n", "max_speed")


DRIVING_SESSIONS_SQL = _VALID_SQL + """
, g AS (SELECT *, CASE WHEN ts_ms - lag(ts_ms) OVER (PARTITION BY car_id ORDER BY ts_ms)
                  <= 15000 THEN 0 ELSE 1 END AS s FROM v)
, k AS (SELECT *, sum(s) OVER (PARTITION BY car_id ORDER BY ts_ms
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT car_id, epoch_ms(min(ts_ms)) AS session_start, epoch_ms(max(ts_ms)) AS session_end,
       count(*) AS n, max(speed) AS max_speed
FROM k GROUP BY car_id, sid
"""


def driving_segments(spark: SparkSession, root: str) -> DataFrame:
    """Each car's stretches of driving that a stop (speed 0) closes."""
    segments = stop_segments(telemetry(spark, root), ["car_id"], ["ts_ms", "speed"],
                             F.col("speed") == 0, time_bucket("ts_ms"),
                             {"segment_start": F.min("ts"), "segment_end": F.max("ts"),
                              "n": F.count(F.lit(1)), "max_speed": F.max("speed")})
    return segments.select("car_id", "segment_start", "segment_end", "n", "max_speed")


DRIVING_SEGMENTS_SQL = _VALID_SQL + """
, s AS (SELECT *, sum(CASE WHEN speed = 0 THEN 1 ELSE 0 END) OVER (PARTITION BY car_id
          ORDER BY ts_ms, speed ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg,
          sum(CASE WHEN speed = 0 THEN 1 ELSE 0 END) OVER (PARTITION BY car_id) AS stops
        FROM v)
SELECT car_id, epoch_ms(min(ts_ms)) AS segment_start, epoch_ms(max(ts_ms)) AS segment_end,
       count(*) AS n, max(speed) AS max_speed
FROM s WHERE speed <> 0 AND seg < stops GROUP BY car_id, seg
"""


def sort_by_event_time(valid: DataFrame, arrival: list[str], disorder_ms: int = DISORDER_MS,
                       arrival_bucket: F.Column | None = None) -> DataFrame:
    """Drop readings behind the watermark and number each car's rest in time order.

    ``arrival`` columns give the arrival order.  The watermark at a reading is
    the largest time among all earlier readings minus ``disorder_ms``; a
    reading at or before it is late.  Kept readings get ``seq``, their place
    among the car's kept readings by (ts, arrival).
    """
    bucket = arrival_bucket if arrival_bucket is not None else F.lit(0)
    seen = running_scan(valid, [], arrival, bucket, seq=None,
                        maxes_before={"__seen_ms": F.col("ts_ms")})
    kept = seen.filter(F.col("__seen_ms").isNull()
                       | (F.col("ts_ms") > F.col("__seen_ms") - F.lit(disorder_ms)))
    return running_scan(kept.drop("__seen_ms"), ["car_id"], ["ts_ms", *arrival],
                        time_bucket("ts_ms"))


def car_event_sort(spark: SparkSession, root: str) -> DataFrame:
    """Each car's telemetry in event-time order, without readings behind the watermark.

    Arrival order is the order of lines in the landed files: file name, then
    the row's position in its file.
    """
    lines = (spark.read.schema("line string").parquet(table_path(root, "car_log"))
             .select("line", F.col("_metadata.file_path").alias("file"),
                     F.col("_metadata.row_index").alias("row")))
    valid, _ = parse_car_log(lines, keep=("file", "row"))
    bucket = F.struct(F.col("file"), F.floor(F.col("row") / ARRIVAL_BUCKET_LINES))
    ordered = sort_by_event_time(valid, ["file", "row"], arrival_bucket=bucket)
    return ordered.select("car_id", "seq", "ts", "speed")
