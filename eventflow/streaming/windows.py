"""Event-time window aggregates over live feeds.

The feeds are read slice by slice (see ``slices``): each message counts once,
whatever the micro-batches, and a job called again with the same ``base`` folder
resumes where it stopped.  A window is written once its time is over.  Messages
that come later than that are dropped and counted, or correct the window they
belong to, as each job says.  Spark combines rows before it shuffles them, so a
busy key costs one partial sum per task.

``popular_places_stream`` aggregates overlapping windows in Spark's own state store
instead, with a watermark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.geo import CITY_GRID, cell_center_lat, cell_center_lon, grid_cell
from eventflow.functions.time import floor_millis, from_millis
from eventflow.plans.rides import POPULAR_MIN, cleanse
from eventflow.sinks.kept import KeptTable
from eventflow.sources.tables import SCHEMAS
from eventflow.streaming.core import (StreamFolders, close_input, file_stream, folders, mark_closed, require_open,
                                      run_available, sink_table, with_watermark)
from eventflow.streaming.slices import CLOCK, Feed, Span, run_slices, written_rows


def _window_cols(key: str) -> list:
    return [key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")]


def _finish(spark: SparkSession, where: StreamFolders, start, close: bool):
    """Run the query built by ``start`` to the end of what has landed; close if asked."""
    require_open(spark, where)
    query = start()
    if close:
        close_input(spark, where, "t")
        query = start()
        mark_closed(spark, where)
    return query


# --- wiki edits ---------------------------------------------------------------

def edit_volume_stream(spark: SparkSession, source: str, base: str | None = None, close: bool = False,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-user byte sums over 5-second windows of the wiki change feed, read in time order.

    Copies of an edit (same ``edit_id``) count once.  Returns the windows written so far.
    """
    where = folders(spark, "edit_volume_stream", base)

    def step(rows: DataFrame, span: Span) -> tuple[DataFrame, None]:
        sums = rows.groupBy("user", F.window("ts", "5 seconds").alias("w")).agg(
            F.sum("byte_diff").alias("bytes"), F.count("*").alias("n"))
        return sums.select(*_window_cols("user"), "bytes", "n"), None

    rows = file_stream(spark, source, SCHEMAS["edits"], max_files_per_trigger=max_files_per_trigger) \
        .select("edit_id", "ts", "user", "byte_diff")
    run_slices(rows, where, Feed(F.unix_micros("ts"), ["edit_id"], align_ms=5_000), step, close)
    return written_rows(spark, where, "user string, window_start timestamp, window_end timestamp, bytes bigint, n bigint")


# --- measurements -------------------------------------------------------------

WINDOW_MS = 3_000
SUMS = "code string, window_start timestamp, window_end timestamp, total bigint"


def window_over(size_ms: int, wait_ms: int = 0) -> Column:
    """When the window of ``size_ms`` that holds ``create_time`` is over and ``wait_ms`` have passed, in microseconds."""
    return (floor_millis(F.col("create_time"), size_ms) + size_ms + wait_ms) * 1_000


def coded_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None) -> DataFrame:
    """The measurement feed without messages that lack a code."""
    rows = file_stream(spark, source, SCHEMAS["measurements"], max_files_per_trigger=max_files_per_trigger)
    return rows.filter("code is not null")


def by_arrival(**kwargs) -> Feed:
    """The order of the measurement feed: by arrival, copies sharing the message id."""
    return Feed(F.unix_micros("arrival_ts"), ["msg_id"], **kwargs)


def tumbling_window_late(spark: SparkSession, source: str, base: str | None = None, close: bool = False,
                         late_after_ms: int = 2_000, max_files_per_trigger: int | None = None
                         ) -> tuple[DataFrame, DataFrame]:
    """3-second window sums per code, dropping and counting messages that arrive late.

    A message is late when it arrives more than ``late_after_ms`` after its event
    time.  Returns the windows written so far, and how many late messages each
    hour of event time has had (hour_start, late), however late they came.
    """
    where = folders(spark, "tumbling_window_late", base)
    dropped = KeptTable(where.side("late"), "hour_start timestamp, late bigint", ["hour_start"])
    late = F.col(CLOCK) - F.col("create_time") * 1_000 > late_after_ms * 1_000

    def step(rows: DataFrame, span: Span) -> tuple[DataFrame, DataFrame]:
        hours = rows.filter(late).groupBy(from_millis(floor_millis(F.col("create_time"), 3_600_000)).alias("hour_start")) \
            .agg(F.count("*").alias("new"))
        dropped.put(hours.join(dropped.rows(rows.sparkSession, span.number), "hour_start", "left")
                    .select("hour_start", (F.col("new") + F.coalesce("late", F.lit(0))).alias("late")), span.number)
        over = window_over(WINDOW_MS, late_after_ms) <= span.until
        sums = rows.filter(~late & over).groupBy("code", F.window(from_millis("create_time"), f"{WINDOW_MS} milliseconds").alias("w")) \
            .agg(F.sum("data").alias("total"), F.count("*").alias("n"))
        return sums.select(*_window_cols("code"), "total", "n"), rows.filter(~late & ~over)

    run_slices(coded_stream(spark, source, max_files_per_trigger), where, by_arrival(), step, close)
    return written_rows(spark, where, f"{SUMS}, n bigint"), dropped.rows(spark)


# Rules that decide which window sums a window-sum job keeps.
SUM_RULES = {
    "even": lambda total: (total % 2) == 0,
    "above_50": lambda total: total > 50,
}


def window_sums(spark: SparkSession, source: str, base: str | None = None, close: bool = False, rule: str = "even",
                max_files_per_trigger: int | None = None, table: str | None = None) -> DataFrame:
    """Per-code 3-second window sums that pass ``rule``, in a table that is kept up to date.

    A window enters the table once its time is over.  A message that arrives
    later, however late, corrects its window.  The rule may change between runs:
    windows that no message has changed since keep the old rule's verdict.  The
    table is at ``table`` if given, else below ``base``.
    """
    where = folders(spark, "window_sums", base)
    sums = KeptTable(table or where.side("sums"), f"{SUMS}, passes boolean", ["code", "window_start"])

    def step(rows: DataFrame, span: Span) -> tuple[None, DataFrame]:
        over = window_over(WINDOW_MS) <= span.until
        new = rows.filter(over).groupBy("code", F.window(from_millis("create_time"), f"{WINDOW_MS} milliseconds").alias("w")) \
            .agg(F.sum("data").alias("new")).select(*_window_cols("code"), "new").persist()
        earliest = new.agg(F.min("window_start")).first()[0]
        before = sums.rows(rows.sparkSession, span.number).filter(F.col("window_start") >= F.lit(earliest)) \
            .select("code", "window_start", F.col("total").alias("old"))
        total = F.coalesce(F.col("new") + F.col("old"), "new", "old")
        changed = new.join(before, ["code", "window_start"], "left").withColumn("total", total)
        sums.put(changed.withColumn("passes", F.coalesce(SUM_RULES[rule](F.col("total")), F.lit(False))), span.number)
        new.unpersist()
        return None, rows.filter(~over)

    run_slices(coded_stream(spark, source, max_files_per_trigger), where, by_arrival(), step, close)
    return sums.rows(spark).filter("passes").drop("passes")


# --- taxi rides ---------------------------------------------------------------

def popular_places_stream(spark: SparkSession, source: str, base: str | None = None,
                          close: bool = False, late_after_s: int = 60,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Popular cells over sliding 15-minute windows of the cleansed ride stream.

    Events arriving more than ``late_after_s`` seconds after their event time
    are never counted.  Returns rows of cell centre, window end, kind and count.
    """
    where = folders(spark, "popular_places_stream", base)
    late = (F.col("arrival_ts").cast("double") - F.col("event_ts").cast("double")) > late_after_s
    cell = F.when(F.col("is_start"), grid_cell(F.col("start_lon"), F.col("start_lat"), CITY_GRID)) \
            .otherwise(grid_cell(F.col("end_lon"), F.col("end_lat"), CITY_GRID))
    rides = (cleanse(file_stream(spark, source, SCHEMAS["ride_events"],
                                 max_files_per_trigger=max_files_per_trigger))
             .filter(~late)
             .select(cell.alias("cell"), "is_start", F.col("event_ts").alias("t")))
    stream = with_watermark(rides, where, "t", f"{late_after_s + 10} seconds")
    counts = (stream.groupBy("cell", "is_start",
                             F.window("t", "15 minutes", "5 minutes").alias("w"))
                    .agg(F.count(F.lit(1)).alias("n"))
                    .filter(F.col("n") >= POPULAR_MIN)
                    .select(cell_center_lon(F.col("cell"), CITY_GRID).alias("lon"),
                            cell_center_lat(F.col("cell"), CITY_GRID).alias("lat"),
                            F.col("w.end").alias("window_end"), "is_start", "n"))

    def start():
        return run_available(counts.writeStream.outputMode("append").format("parquet")
                             .option("path", where.output), where)

    _finish(spark, where, start, close)
    return sink_table(spark, where.output, counts.schema)
