"""Gap sessions and stop-delimited segments per key, parallel on hot keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.operators.frames import FRAME, OWNED, time_frames
from eventflow.operators.scan import running_scan


def gap_sessions(events: DataFrame, keys: Sequence[str], time_ms: str, id_col: str,
                 gap_ms: int, aggs: Mapping[str, Column], *, frame_ms: int) -> DataFrame:
    """One row per session: events of a key closer than ``gap_ms`` chain together.

    A new session starts where the time since the key's previous event (in
    (``time_ms``, ``id_col``) order) exceeds ``gap_ms``; events exactly
    ``gap_ms`` apart share a session.  Output: keys, ``session_start_ms``,
    ``session_last_ms`` and the named ``aggs``.

    The previous event is looked up inside time frames that overlap by
    ``gap_ms``, and each event's session start is a running maximum of start
    times, so a busy key is spread over many tasks.  Sessions themselves are
    plain group-by aggregates, which Spark combines map-side.
    """
    keys = list(keys)
    framed = time_frames(events, F.col(time_ms), frame_ms, behind_ms=gap_ms)
    w = Window.partitionBy(*keys, FRAME).orderBy(F.col(time_ms), F.col(id_col))
    prev = F.lag(time_ms).over(w)
    starts = (F.col(time_ms) - prev > F.lit(gap_ms)) | prev.isNull()
    owned = (framed.withColumn("__start", F.when(starts, F.col(time_ms)))
                   .filter(F.col(OWNED)))
    scanned = running_scan(owned, keys, [time_ms, id_col], F.col(FRAME), seq=None,
                           maxes={"session_start_ms": F.col("__start")}, in_place=True)
    return (scanned.groupBy(*keys, "session_start_ms")
                   .agg(F.max(time_ms).alias("session_last_ms"),
                        *[expr.alias(name) for name, expr in aggs.items()]))


def stop_segments(events: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                  is_stop: Column, bucket: Column, aggs: Mapping[str, Column]) -> DataFrame:
    """Summaries of the maximal runs of non-stop events that a stop closes.

    Each non-stop event belongs to the segment numbered by the count of stops
    before it.  A segment is reported only when a later stop closes it, so
    the open tail of a key gives nothing; adjacent stops give no empty
    segment.  Output: keys, ``segment`` and the named ``aggs``.
    """
    keys = list(keys)
    flagged = events.withColumn("__stop", F.coalesce(is_stop, F.lit(False)))
    stop = F.col("__stop").cast("bigint")
    scanned = running_scan(flagged, keys, order_by, bucket, seq=None,
                           sums={"__stops": stop}, totals={"__n_stops": stop})
    return (scanned.filter(~F.col("__stop") & (F.col("__stops") < F.col("__n_stops")))
                   .groupBy(*keys, F.col("__stops").alias("segment"))
                   .agg(*[expr.alias(name) for name, expr in aggs.items()]))
