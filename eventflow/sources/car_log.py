"""Car telemetry landed as CSV text lines: parsing with a quarantine.

Layout: ``car_id,ts_ms,speed_kmh,throttle,lat,lon``.  A valid line has
exactly these six fields with no surrounding space: two decimal integers,
then four finite decimal numbers.  Every other line (a header, a blank line,
``NaN``, another separator, a missing or extra field) goes to the quarantine
with its text, so valid plus quarantined lines always equal the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_INT = r"-?[0-9]+"
_NUM = r"-?[0-9]+(\.[0-9]+)?"
# One valid telemetry line: car id, epoch ms, speed, throttle, latitude, longitude.
VALID_LINE = rf"^{_INT},{_INT},{_NUM},{_NUM},{_NUM},{_NUM}\z"

TELEMETRY_COLUMNS = ["car_id", "ts", "speed", "throttle", "lat", "lon"]


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read landed text files as one ``line`` per row."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def _parsed(lines: DataFrame) -> DataFrame:
    parts = F.split(F.col("line"), ",")
    shaped = F.coalesce(F.col("line").rlike(VALID_LINE), F.lit(False))
    typed = lines.withColumns({
        "__shaped": shaped,
        "car_id": F.when(shaped, parts[0].try_cast("bigint")),
        "ts_ms": F.when(shaped, parts[1].try_cast("bigint")),
        "speed": F.when(shaped, parts[2].try_cast("float")),
        "throttle": F.when(shaped, parts[3].try_cast("float")),
        "lat": F.when(shaped, parts[4].try_cast("double")),
        "lon": F.when(shaped, parts[5].try_cast("double")),
    })
    ok = (F.col("__shaped") & F.col("car_id").isNotNull() & F.col("ts_ms").isNotNull()
          & _finite(F.col("speed")) & _finite(F.col("throttle"))
          & _finite(F.col("lat")) & _finite(F.col("lon")))
    return typed.withColumn("__valid", ok)


def parse_car_log(lines: DataFrame, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Split ``line`` rows into typed telemetry and a quarantine of invalid lines.

    Telemetry columns: car_id, ts (the epoch milliseconds as an instant),
    ts_ms, speed, throttle, lat, lon, plus any ``keep`` columns.  The
    quarantine holds ``line`` and a ``reason``.
    """
    parsed = _parsed(lines)
    valid = parsed.filter("__valid").select(
        "car_id", F.timestamp_millis("ts_ms").alias("ts"), "ts_ms", "speed", "throttle",
        "lat", "lon", *keep)
    reason = F.when(~F.col("__shaped"), F.lit("layout")).otherwise(F.lit("value out of range"))
    quarantine = parsed.filter(~F.col("__valid")).select("line", reason.alias("reason"), *keep)
    return valid, quarantine
