"""Live car telemetry: readings back in event-time order, and stretches of driving between stops."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.operators.scan import running_scan
from eventflow.plans.cars import DISORDER_MS
from eventflow.sinks.kept import KeptTable
from eventflow.sources.tables import SCHEMAS
from eventflow.streaming.core import StreamFolders, file_stream, folders
from eventflow.streaming.slices import CLOCK, Feed, Span, run_slices, written_rows

#: Width of the time buckets that split the readings of a busy car, and of all cars.
BUCKET_US = 60_000_000


def _bucket(micros: str) -> F.Column:
    return F.floor(F.col(micros) / BUCKET_US)


def _sorted_readings(spark: SparkSession, source: str, where: StreamFolders, close: bool, max_files: int | None,
                     use: Callable[[DataFrame, Span], DataFrame]) -> None:
    """Drop late readings and hand the others to ``use`` once all earlier ones are in.

    The watermark at a reading is the largest ``ts`` (of any car) among the
    readings that arrived before it, less 30 seconds; a reading at or behind its
    watermark is late.  ``use`` gets the readings between the watermarks of two
    slices, with ``us`` for their ``ts`` in microseconds: no later slice brings an
    earlier one.
    """
    def step(rows: DataFrame, span: Span) -> tuple[DataFrame, DataFrame]:
        # The newest reading is always among those that still wait, so the rows at hand tell every watermark.
        timed = rows.withColumn("us", F.unix_micros("ts"))
        peaks = timed.groupBy(CLOCK).agg(F.max("us").alias("top"))
        before = running_scan(peaks, [], [CLOCK], _bucket(CLOCK), seq=None, maxes_before={"seen": "top"})
        in_time = F.col("seen").isNull() | (F.col("us") > F.col("seen") - DISORDER_MS * 1_000)
        kept = timed.join(before.select(CLOCK, "seen"), CLOCK).filter(in_time | ~span.new())
        top = peaks.agg(F.max("top")).first()[0]
        passed = F.lit(True) if span.last or top is None else F.col("us") <= top - DISORDER_MS * 1_000
        return use(kept.filter(passed).drop("seen"), span), kept.filter(~passed)

    rows = file_stream(spark, source, SCHEMAS["car_readings"], max_files_per_trigger=max_files)
    run_slices(rows, where, Feed(F.unix_micros("arrival_ts"), ["reading_id"]), step, close)


def car_event_sort_stream(spark: SparkSession, source: str, base: str | None = None, close: bool = False,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Each car's readings in event-time order (``seq``), without those that arrive behind the watermark.

    Readings of equal time keep their order of arrival.  Returns the readings
    written so far: car_id, seq, reading_id, ts, speed.
    """
    where = folders(spark, "car_event_sort_stream", base)
    counts = KeptTable(where.side("counts"), "car_id bigint, n bigint", ["car_id"])

    def use(ready: DataFrame, span: Span) -> DataFrame:
        placed = running_scan(ready, ["car_id"], ["us", CLOCK, "reading_id"], _bucket("us"), seq="place")
        before = counts.rows(ready.sparkSession, span.number)
        new = ready.groupBy("car_id").agg(F.count("*").alias("new"))
        counts.put(new.join(before, "car_id", "left")
                   .select("car_id", (F.col("new") + F.coalesce("n", F.lit(0))).alias("n")), span.number)
        return placed.join(before, "car_id", "left").select(
            "car_id", (F.col("place") + F.coalesce("n", F.lit(0))).alias("seq"), "reading_id", "ts", "speed")

    _sorted_readings(spark, source, where, close, max_files_per_trigger, use)
    return written_rows(spark, where, "car_id bigint, seq bigint, reading_id bigint, ts timestamp, speed float")


def driving_segments_stream(spark: SparkSession, source: str, base: str | None = None, close: bool = False,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Each car's stretches of driving, as soon as a stop (speed 0) ends them.

    Late readings are dropped as in ``car_event_sort_stream``, and those without a
    speed are left out.  Of a stretch that no stop has ended yet only a summary is
    kept.  Returns the segments written so far: car_id, first_reading_id,
    segment_start, segment_end, n, max_speed.
    """
    where = folders(spark, "driving_segments_stream", base)
    fields = ("car_id bigint, first_reading_id bigint, segment_start timestamp, segment_end timestamp, "
              "n bigint, max_speed float")
    driving = KeptTable(where.side("driving"), fields, ["car_id"])

    def use(ready: DataFrame, span: Span) -> DataFrame:
        parts = ready.filter("speed is not null and not isnan(speed)").select(
            "car_id", F.col("reading_id").alias("first_reading_id"), F.col("ts").alias("segment_start"),
            F.col("ts").alias("segment_end"), F.lit(1).cast("bigint").alias("n"), F.col("speed").alias("max_speed"),
            "us", CLOCK, (F.col("speed") == 0).cast("bigint").alias("stop"))
        # An open stretch goes on as if it were one reading, before all new ones.
        unfinished = driving.rows(ready.sparkSession, span.number).filter("n > 0") \
            .join(parts.select("car_id"), "car_id", "left_semi") \
            .withColumns({"us": F.unix_micros("segment_end"), CLOCK: F.lit(-1).cast("bigint"), "stop": F.lit(0).cast("bigint")})
        scanned = running_scan(parts.unionByName(unfinished), ["car_id"], ["us", CLOCK, "first_reading_id"],
                               _bucket("us"), seq=None, sums={"stops": "stop"}, totals={"all_stops": "stop"})

        def driven(value: F.Column) -> F.Column:
            return F.when(F.col("stop") == 0, value)

        order = driven(F.struct("us", CLOCK, "first_reading_id"))
        runs = scanned.groupBy("car_id", "stops", "all_stops").agg(
            F.min_by("first_reading_id", order).alias("first_reading_id"),
            F.min_by("segment_start", order).alias("segment_start"),
            F.max(driven(F.col("segment_end"))).alias("segment_end"),
            F.coalesce(F.sum(driven(F.col("n"))), F.lit(0)).alias("n"),
            F.max(driven(F.col("max_speed"))).alias("max_speed"))
        # The last run of each car is open, or empty where the car stands.
        driving.put(runs.filter("stops = all_stops"), span.number)
        return runs.filter("stops < all_stops and n > 0").drop("stops", "all_stops")

    _sorted_readings(spark, source, where, close, max_files_per_trigger, use)
    return written_rows(spark, where, fields)
