"""Keyed stateful streams: event-time reordering, adjacent-pair rules, timers.

These jobs need per-key order or per-key timers that a window aggregate can
not express.  The running sums read the feed in slices of time.  The others keep
state through ``applyInPandasWithState`` with event-time timeouts.  Rows wait in
state until the watermark passes them; then they are released in event-time
order, and each key's carried values (the previous reading, the previous
warning, a ride's START) continue from one micro-batch to the next.  State holds
only the rows inside the watermark delay plus a few carried values per key, so
it does not grow with a key's history.

Where keys are many and small (rides), they are hashed into a fixed number of
state buckets and one vectorised pandas call serves a whole bucket, so the
Python cost is per bucket and batch rather than per key.
Racks are few and keep one state group each.

Every job writes through an exactly-once Parquet sink and resumes from its
checkpoint when called again with the same ``base`` folder.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventflow.functions.time import from_millis, to_millis
from eventflow.operators.scan import running_scan
from eventflow.plans.common import time_bucket
from eventflow.plans.racks import ALERT_WITHIN_MS, HOT, WARNING_WITHIN_MS
from eventflow.sinks.kept import KeptTable
from eventflow.sources.tables import SCHEMAS
from eventflow.streaming.core import (close_input, file_stream, folders, mark_closed, require_open,
                                      run_available, sink_table, with_watermark)
from eventflow.streaming.slices import Span, run_slices, written_rows
from eventflow.streaming.windows import by_arrival, coded_stream

# The state functions travel to the Python workers by value, so the workers
# need only PySpark, pandas and numpy installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _frames(pdfs: Iterator[pd.DataFrame], columns: list[str]) -> pd.DataFrame:
    parts = [p for p in pdfs if len(p)]
    return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(columns=columns)


def _run(spark: SparkSession, where, query_df: DataFrame, close: bool, partition_by=None):
    def start():
        writer = query_df.writeStream.outputMode("append").format("parquet")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        return run_available(writer.option("path", where.output), where)

    require_open(spark, where)
    start()
    if close:
        close_input(spark, where, "t")
        start()
        mark_closed(spark, where)


# --- running sums in event-time order ------------------------------------------

def running_sum_stream(spark: SparkSession, source: str, base: str | None = None,
                       close: bool = False, late_after_ms: int = 10_000,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count and sum per code in event-time order, on the measurement stream.

    Messages arriving more than ``late_after_ms`` after their event time are
    dropped.  The others wait until no earlier one can arrive in time, then
    continue their code's count and total in (event time, message id) order;
    copies of a message count once.  The feed is read slice by slice (see
    ``slices``), and a busy code is split over tasks.  Returns rows of code,
    seq, msg_id, running_count, running_total.
    """
    where = folders(spark, "running_sum_stream", base)
    sums = KeptTable(where.side("sums"), "code string, seq bigint, total bigint", ["code"])

    def step(rows: DataFrame, span: Span) -> tuple[DataFrame, DataFrame]:
        ripe = F.col("create_time") < span.until // 1_000 - late_after_ms
        data = rows.filter(ripe).select("code", "msg_id", "create_time", F.coalesce("data", F.lit(0)).alias("data"))
        before = sums.rows(rows.sparkSession, span.number).select(
            "code", F.col("seq").alias("old_seq"), F.col("total").alias("old_total"))
        both = [(F.col(c) + F.coalesce(f"old_{c}", F.lit(0))).alias(c) for c in ("seq", "total")]
        new = data.groupBy("code").agg(F.count("*").alias("seq"), F.sum("data").alias("total"))
        sums.put(new.join(before, "code", "left").select("code", *both), span.number)
        counted = running_scan(data, ["code"], ["create_time", "msg_id"], time_bucket("create_time"),
                               sums={"total": "data"}).join(before, "code", "left").select("code", "msg_id", *both)
        return counted.select("code", "seq", "msg_id", F.col("seq").alias("running_count"),
                              F.col("total").alias("running_total")), rows.filter(~ripe)

    late = (F.unix_millis("arrival_ts") - F.col("create_time")) > F.lit(late_after_ms)
    # Files may land up to 10 seconds out of arrival order.
    run_slices(coded_stream(spark, source, max_files_per_trigger).filter(~late), where,
               by_arrival(disorder_ms=10_000), step, close)
    return written_rows(spark, where, "code string, seq bigint, msg_id bigint, running_count bigint, running_total bigint")


# --- rack warnings and alerts ----------------------------------------------------

_RACK_COLS = ["ms", "machine_name", "kind", "temperature", "voltage"]
_RACK_STATE = ("last_ms long, last_hot boolean, last_temp double, "
               "warn_ms long, warn_temp double, "
               "ms array<long>, machine_name array<string>, kind array<string>, "
               "temperature array<double>, voltage array<double>")
_RACK_OUT = ("rack_id int, kind string, first_ms long, second_ms long, "
             "first_temperature double, second_temperature double")


def _rack_rules(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    watermark = state.getCurrentWatermarkMs()
    if state.exists:
        last_ms, last_hot, last_temp, warn_ms, warn_temp, *held_cols = state.get
    else:
        last_ms, last_hot, last_temp, warn_ms, warn_temp = None, False, None, None, None
        held_cols = [[] for _ in _RACK_COLS]
    held = pd.DataFrame(dict(zip(_RACK_COLS, held_cols)), columns=_RACK_COLS)
    if not state.hasTimedOut:
        new = _frames(pdfs, _RACK_COLS)[_RACK_COLS]
        # Rows behind the last released reading are too late to keep the order.
        if last_ms is not None:
            new = new[new["ms"] >= last_ms]
        held = pd.concat([held, new], ignore_index=True)
    held = held.astype({"ms": "int64", "temperature": "float64", "voltage": "float64"})
    ready = held[held["ms"] < watermark].sort_values(_RACK_COLS, na_position="first", kind="stable")
    held = held[held["ms"] >= watermark]
    hot = ((ready["kind"] == "temperature") & (ready["temperature"] >= HOT)).to_numpy()
    ms = ready["ms"].to_numpy(dtype="int64")
    temp = ready["temperature"].to_numpy(dtype="float64")
    if last_ms is not None:
        # The rack's last released reading pairs with its first new one.
        hot, ms = np.r_[last_hot, hot], np.r_[last_ms, ms]
        temp = np.r_[np.nan if last_temp is None else last_temp, temp]
    pair = hot[1:] & hot[:-1] & (ms[1:] - ms[:-1] < WARNING_WITHIN_MS)
    warnings = pd.DataFrame({"first_ms": ms[:-1][pair], "second_ms": ms[1:][pair],
                             "mean": (temp[:-1][pair] + temp[1:][pair]) / 2})
    w_ms, w_mean = warnings["second_ms"].to_numpy(), warnings["mean"].to_numpy()
    if warn_ms is not None:
        w_ms, w_mean = np.r_[warn_ms, w_ms], np.r_[warn_temp, w_mean]
    rising = (w_ms[1:] - w_ms[:-1] < ALERT_WITHIN_MS) & (w_mean[1:] > w_mean[:-1])
    alerts = pd.DataFrame({"first_ms": w_ms[:-1][rising], "second_ms": w_ms[1:][rising],
                           "first_temperature": w_mean[:-1][rising],
                           "second_temperature": w_mean[1:][rising]})
    if len(ms):
        last_ms, last_hot, last_temp = int(ms[-1]), bool(hot[-1]), float(temp[-1])
    if len(w_ms):
        warn_ms, warn_temp = int(w_ms[-1]), float(w_mean[-1])
    state.update((last_ms, last_hot, last_temp, warn_ms, warn_temp,
                  *[[None if pd.isna(v) else v for v in held[c].tolist()] for c in _RACK_COLS]))
    if len(held):
        state.setTimeoutTimestamp(int(held["ms"].min()))
    if len(warnings) or len(alerts):
        out = pd.concat([
            warnings.rename(columns={"mean": "first_temperature"}).assign(kind="warning",
                                                                         second_temperature=np.nan),
            alerts.assign(kind="alert")], ignore_index=True)
        out.insert(0, "rack_id", key[0])
        yield out[["rack_id", "kind", "first_ms", "second_ms", "first_temperature",
                   "second_temperature"]]


def rack_alerts_stream(spark: SparkSession, source: str, base: str | None = None,
                       close: bool = False, disorder: str = "10 seconds",
                       max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Rack temperature warnings and alerts on the rack event stream.

    Per rack, events wait until the watermark (``disorder`` behind the newest
    event) passes them, then are taken in time order: two adjacent hot
    readings within 10 s make a warning, two adjacent warnings within 20 s
    with a rising mean make an alert.  The last reading and warning of a rack
    carry over between micro-batches.  Both streams land in the sink,
    partitioned by ``kind``; returns (warnings, alerts).
    """
    where = folders(spark, "rack_alerts_stream", base)
    rows = (file_stream(spark, source, SCHEMAS["rack_events"],
                        max_files_per_trigger=max_files_per_trigger)
            .select("rack_id", to_millis("event_ts").alias("ms"), "machine_name", "kind",
                    "temperature", "voltage", F.col("event_ts").alias("t")))
    stream = with_watermark(rows, where, "t", disorder)
    rules = stream.groupBy("rack_id").applyInPandasWithState(
        _rack_rules, _RACK_OUT, _RACK_STATE, "append", GroupStateTimeout.EventTimeTimeout)
    _run(spark, where, rules, close, partition_by="kind")
    out = sink_table(spark, where.output, rules.schema)
    warnings = out.filter(F.col("kind") == "warning").select(
        "rack_id", from_millis("first_ms").alias("first_ts"),
        from_millis("second_ms").alias("second_ts"),
        F.col("first_temperature").alias("temperature"))
    alerts = out.filter(F.col("kind") == "alert").select(
        "rack_id", from_millis("first_ms").alias("first_warning_ts"),
        from_millis("second_ms").alias("second_warning_ts"),
        "first_temperature", "second_temperature")
    return warnings, alerts


# --- long rides ------------------------------------------------------------------

# One state row per bucket of rides: parallel arrays, one entry per ride in flight.
_RIDE_FIELDS = ["ride_id", "start_ms", "taxi_id", "driver_id", "end_ms", "done"]
_RIDE_STATE = ("ride_id array<long>, start_ms array<long>, taxi_id array<long>, "
               "driver_id array<long>, end_ms array<long>, done array<boolean>")
_RIDE_OUT = "ride_id long, start_ms long, taxi_id long, driver_id long"


def _nullable(values) -> list:
    return [None if pd.isna(v) else int(v) for v in values]


def _long_rides(limit_ms: int, keep_ms: int):
    """State function over a bucket of rides, all rides of the bucket at once."""
    def rule(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        watermark = state.getCurrentWatermarkMs()
        held = pd.DataFrame(dict(zip(_RIDE_FIELDS, state.get)) if state.exists
                            else {f: [] for f in _RIDE_FIELDS})
        held = held.astype({"ride_id": "int64", "start_ms": "Int64", "taxi_id": "Int64",
                            "driver_id": "Int64", "end_ms": "Int64", "done": "bool"})
        if not state.hasTimedOut:
            rows = _frames(pdfs, ["ride_id", "is_start", "ms", "taxi_id", "driver_id"])
            if len(rows):
                starts = (rows[rows["is_start"].astype(bool)].sort_values("ms", kind="stable")
                          .drop_duplicates("ride_id")[["ride_id", "ms", "taxi_id", "driver_id"]]
                          .rename(columns={"ms": "new_start"}))
                ends = (rows[~rows["is_start"].astype(bool)].groupby("ride_id", as_index=False)["ms"]
                        .min().rename(columns={"ms": "new_end"}))
                new = starts.merge(ends, on="ride_id", how="outer")
                held = held.merge(new, on="ride_id", how="outer", suffixes=("", "_new"))
                # A ride keeps the first START it saw; its END is the earliest seen.
                fresh = held["start_ms"].isna() & held["new_start"].notna()
                for col, src in (("start_ms", "new_start"), ("taxi_id", "taxi_id_new"),
                                 ("driver_id", "driver_id_new")):
                    held[col] = held[col].astype("Int64").where(~fresh, held[src].astype("Int64"))
                held["end_ms"] = pd.concat([held["end_ms"].astype("Int64"),
                                            held["new_end"].astype("Int64")], axis=1).min(axis=1)
                held["end_ms"] = held["end_ms"].astype("Int64")
                held["done"] = held["done"].fillna(False).astype(bool)
                held = held[_RIDE_FIELDS]
        start, end = held["start_ms"], held["end_ms"]
        deadline = start + limit_ms
        # An END up to two hours after the START (or any earlier END) settles the ride.
        held.loc[(start.notna() & end.notna() & (end <= deadline)).fillna(False), "done"] = True
        due = (~held["done"] & start.notna() & (deadline < watermark)).fillna(False)
        alerts = held[due]
        held.loc[due, "done"] = True
        # Settled rides, and END-only rides, are forgotten ``keep_ms`` after their deadline.
        last = pd.concat([start, end], axis=1).max(axis=1).astype("Int64")
        forget_at = last + limit_ms + keep_ms
        waiting = ~held["done"] & start.notna()
        forget = (~waiting & (forget_at < watermark)).fillna(False)
        held = held[~forget]
        start, last = held["start_ms"], pd.concat([held["start_ms"], held["end_ms"]], axis=1).max(axis=1)
        if len(held):
            waiting = ~held["done"] & start.notna()
            wake = (start + limit_ms).where(waiting, last + limit_ms + keep_ms)
            state.update((held["ride_id"].tolist(), *[_nullable(held[c]) for c in
                                                      ("start_ms", "taxi_id", "driver_id", "end_ms")],
                          held["done"].tolist()))
            state.setTimeoutTimestamp(max(int(wake.min()), watermark))
        else:
            state.remove()
        if len(alerts):
            yield pd.DataFrame({"ride_id": alerts["ride_id"].to_numpy("int64"),
                                "start_ms": alerts["start_ms"].to_numpy("int64"),
                                "taxi_id": alerts["taxi_id"].to_numpy("int64"),
                                "driver_id": alerts["driver_id"].to_numpy("int64")})
    return rule


def long_rides_stream(spark: SparkSession, source: str, base: str | None = None,
                      close: bool = False, lateness: str = "3 hours", buckets: int = 256,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Rides whose START has no END within two hours, from the ride event stream.

    Per ride the state holds its first START, its earliest END and whether it
    is settled.  An END up to two hours after the START, or any END seen
    before it, settles the ride at once; otherwise the ride alerts when the
    watermark (``lateness`` behind the newest event) passes START + 2 h, since
    no END up to that time can still arrive.  A settled ride is remembered
    for another ``lateness`` so that repeated rows can not alert twice, then
    forgotten.

    Rides are hashed into ``buckets`` state groups and each call settles all
    rides of a bucket with vectorised pandas, so the Python cost is per
    bucket and micro-batch, not per ride; a bucket's state is the rides in
    flight in it.  Returns ride_id, the START event_ts, taxi_id and driver_id.
    """
    where = folders(spark, "long_rides_stream", base)
    limit_ms = 2 * 3600 * 1000
    keep_ms = _interval_ms(lateness)
    rows = (file_stream(spark, source, SCHEMAS["ride_events"],
                        max_files_per_trigger=max_files_per_trigger)
            .select("ride_id", "is_start", to_millis("event_ts").alias("ms"), "taxi_id",
                    "driver_id", F.col("event_ts").alias("t")))
    stream = with_watermark(rows, where, "t", lateness)
    bucketed = stream.withColumn("bucket", F.pmod(F.xxhash64("ride_id"), F.lit(buckets)))
    alerts = bucketed.groupBy("bucket").applyInPandasWithState(
        _long_rides(limit_ms, keep_ms), _RIDE_OUT, _RIDE_STATE, "append",
        GroupStateTimeout.EventTimeTimeout)
    _run(spark, where, alerts, close)
    return sink_table(spark, where.output, alerts.schema).select(
        "ride_id", from_millis("start_ms").alias("event_ts"), "taxi_id", "driver_id")


_UNIT_MS = {"millisecond": 1, "second": 1000, "minute": 60_000, "hour": 3_600_000, "day": 86_400_000}


def _interval_ms(text: str) -> int:
    """Milliseconds of a delay such as ``'3 hours'``."""
    amount, unit = text.split()
    return int(float(amount) * _UNIT_MS[unit.lower().rstrip("s")])
