"""Joins and shared counts of the two live measurement feeds.

Both feeds are read slice by slice in order of arrival (see ``slices``).  A slice
ends where the slower feed has got to, so neither has to wait for the other.  A
message is looked at again only as long as a partner may still arrive.  Each
function returns what the job has written so far; calling it again with the same
``base`` resumes the job.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.time import floor_millis, from_millis
from eventflow.operators.joins import interval_join
from eventflow.operators.scan import running_scan
from eventflow.sinks.kept import KeptTable
from eventflow.streaming.core import folders
from eventflow.streaming.slices import CLOCK, Span, run_slices, written_rows
from eventflow.streaming.windows import by_arrival, coded_stream, window_over

PAIRS = "code string, window_start timestamp, a_msg_id bigint, a_data bigint, b_msg_id bigint, b_data bigint"


def _two_feeds():
    return by_arrival(of=F.col("source"), names=("a", "b"))


def _side(rows: DataFrame, name: str, *columns: str) -> DataFrame:
    """The messages of one feed: code, and ``columns`` named for the feed."""
    return rows.filter(F.col("source") == name).select("code", *[F.col(c).alias(f"{name}_{c.strip('_')}") for c in columns])


def _window_pairs(spark: SparkSession, source: str, job: str, base: str | None, close: bool, size_ms: int,
                  late_after_ms: int, how: str, max_files_per_trigger: int | None) -> DataFrame:
    where = folders(spark, job, base)

    def step(rows: DataFrame, span: Span) -> tuple[DataFrame, DataFrame]:
        end = window_over(size_ms, late_after_ms)
        timed = rows.filter(F.col(CLOCK) < end)
        over = timed.filter(end <= span.until).withColumn("start", floor_millis(F.col("create_time"), size_ms))
        a, b = (_side(over, name, "start", "msg_id", "data").withColumnRenamed(f"{name}_start", "start") for name in "ab")
        pairs = a.join(b, ["code", "start"], how).select(
            "code", from_millis("start").alias("window_start"), "a_msg_id", "a_data", "b_msg_id", "b_data")
        return pairs, timed.filter(end > span.until)

    run_slices(coded_stream(spark, source, max_files_per_trigger), where, _two_feeds(), step, close)
    return written_rows(spark, where, PAIRS)


def window_join_stream(spark: SparkSession, source: str, base: str | None = None, close: bool = False,
                       size_ms: int = 10_000, late_after_ms: int = 2_000,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Pairs of messages of both feeds with one code in one event-time window.

    A message that arrives ``late_after_ms`` or more after the end of its window is
    late and left out.  Pairs are written when their window closes.
    """
    return _window_pairs(spark, source, "window_join_stream", base, close, size_ms, late_after_ms, "inner",
                         max_files_per_trigger)


def window_outer_left_stream(spark: SparkSession, source: str, base: str | None = None, close: bool = False,
                             size_ms: int = 3_000, late_after_ms: int = 2_000,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """The pairs of ``window_join_stream``, and the messages of feed ``a`` that found no partner in their window."""
    return _window_pairs(spark, source, "window_outer_left_stream", base, close, size_ms, late_after_ms, "left",
                         max_files_per_trigger)


def interval_join_stream(spark: SparkSession, source: str, base: str | None = None, close: bool = False,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Each message of feed ``a`` with those of feed ``b`` of its code that arrive from 2 s before to 3 s after it."""
    where = folders(spark, "interval_join_stream", base)
    behind, ahead = 2_000_000, 3_000_000

    def step(rows: DataFrame, span: Span) -> tuple[DataFrame, DataFrame]:
        a, b = (_side(rows, name, "msg_id", "arrival_ts", CLOCK) for name in "ab")
        pairs = interval_join(a, b, ["code"], "a_clock", "b_clock", -behind, ahead, bucket_ms=behind + ahead)
        new = pairs.filter(span.new(F.greatest("a_clock", "b_clock")))
        return new.drop("a_clock", "b_clock"), rows.filter(F.col(CLOCK) > span.until - max(behind, ahead))

    run_slices(coded_stream(spark, source, max_files_per_trigger), where, _two_feeds(), step, close)
    return written_rows(spark, where, "code string, a_msg_id bigint, a_arrival_ts timestamp, "
                                      "b_msg_id bigint, b_arrival_ts timestamp")


def _run_timers(timer_us: int, until: int):
    """Split each code's arrivals into counts: a timer starts with the first message that finds none running."""
    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(parts)).sort_values(["code", "started"], kind="stable")
        out = []
        for code, own in rows.groupby("code", sort=False):
            times, sums = own["started"].to_numpy(), np.r_[0, own["n"].to_numpy().cumsum()]
            at = 0
            while at < len(times):
                end = int(np.searchsorted(times, times[at] + timer_us))
                out.append((code, times[at], sums[end] - sums[at], bool(times[at] + timer_us <= until)))
                at = end
        yield pd.DataFrame(out, columns=["code", "started", "n", "done"])

    return run


def shared_count_flush_stream(spark: SparkSession, source: str, base: str | None = None, close: bool = False,
                              timer_ms: int = 300_000, max_files_per_trigger: int | None = None) -> DataFrame:
    """Count the messages of both feeds together per code; report and clear each count when its timer runs out.

    The first message of a count starts its timer.  A message that arrives just as
    the timer runs out belongs to the next count.  Returns the reports so far:
    code, flush_ts, count.
    """
    where = folders(spark, "shared_count_flush_stream", base)
    running = KeptTable(where.side("running"), "code string, started bigint, n bigint", ["code"])

    def step(rows: DataFrame, span: Span) -> tuple[DataFrame, None]:
        spark = rows.sparkSession
        # One row per code and instant, so a busy code's rows follow the time it covers, not its messages.
        arrived = rows.groupBy("code", F.col(CLOCK).alias("started")).agg(F.count("*").alias("n"))
        counting = running.rows(spark, span.number).filter("n > 0")
        timed = arrived.unionByName(counting).groupBy(F.pmod(F.xxhash64("code"), F.lit(256))) \
            .applyInPandas(_run_timers(timer_ms * 1_000, span.until), "code string, started bigint, n bigint, done boolean") \
            .persist()
        still = timed.filter("not done").select("code", "started", "n")
        over = timed.filter("done").select("code", F.lit(0).cast("bigint").alias("started"), F.lit(0).cast("bigint").alias("n"))
        running.put(still.unionByName(over.distinct().join(still, "code", "left_anti")), span.number)
        return timed.filter("done").select(
            "code", F.timestamp_micros(F.col("started") + timer_ms * 1_000).alias("flush_ts"), F.col("n").alias("count")), None

    run_slices(coded_stream(spark, source, max_files_per_trigger), where, by_arrival(), step, close)
    return written_rows(spark, where, "code string, flush_ts timestamp, count bigint")


def retract_changelog_stream(spark: SparkSession, source: str, base: str | None = None, close: bool = False,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """The changelog of each code's running sum: every message retracts the old total and adds the new one.

    Messages count in order of arrival; ``seq`` is their place within the code.
    Returns the changes so far: code, seq, is_add, total.
    """
    where = folders(spark, "retract_changelog_stream", base)
    totals = KeptTable(where.side("totals"), "code string, seq bigint, total bigint", ["code"])

    def step(rows: DataFrame, span: Span) -> tuple[DataFrame, None]:
        before = totals.rows(rows.sparkSession, span.number).select(
            "code", F.col("seq").alias("old_seq"), F.col("total").alias("old_total"))
        data = rows.select("code", "msg_id", CLOCK, F.coalesce("data", F.lit(0)).alias("data"))
        sums = data.groupBy("code").agg(F.count("*").alias("seq"), F.sum("data").alias("total")).join(before, "code", "left")
        both = [(F.col(c) + F.coalesce(f"old_{c}", F.lit(0))).alias(c) for c in ("seq", "total")]
        totals.put(sums.select("code", *both), span.number)
        counted = running_scan(data, ["code"], [CLOCK, "msg_id"], F.floor(F.col(CLOCK) / 60_000_000), sums={"total": "data"}) \
            .join(before, "code", "left").select("code", "data", *both)
        change = F.struct(F.lit(True).alias("is_add"), F.col("total"))
        undo = F.struct(F.lit(False).alias("is_add"), (F.col("total") - F.col("data")).alias("total"))
        changes = F.when(F.col("seq") == 1, F.array(change)).otherwise(F.array(undo, change))
        return counted.select("code", "seq", F.explode(changes).alias("c")).select("code", "seq", "c.*"), None

    run_slices(coded_stream(spark, source, max_files_per_trigger), where, by_arrival(), step, close)
    return written_rows(spark, where, "code string, seq bigint, is_add boolean, total bigint")
