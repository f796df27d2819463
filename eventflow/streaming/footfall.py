"""Imbalance alerts on the live counters at zone gates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.plans.footfall import RUN_WITHIN_MS, imbalance_alerts
from eventflow.sources.tables import SCHEMAS
from eventflow.streaming.core import file_stream, folders
from eventflow.streaming.slices import CLOCK, Feed, Span, run_slices, written_rows

ALERTS = ("zone string, first_id string, last_id string, first_time timestamp, last_time timestamp, n int, "
          "in_count bigint, out_count bigint, gap bigint")


def zone_imbalance_stream(spark: SparkSession, source: str, base: str | None = None, close: bool = False,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Alert when five or more busy events of a zone within 3 seconds differ by over 30 between in and out.

    Events of the last 3 seconds are looked at again with the next ones, so a run
    may span any number of micro-batches; an alert is written with the slice that
    brings its last event.  Returns the alerts written so far.
    """
    where = folders(spark, "zone_imbalance_stream", base)

    def step(rows: DataFrame, span: Span) -> tuple[DataFrame, DataFrame]:
        alerts = imbalance_alerts(rows.drop(CLOCK)).filter(span.new(F.unix_micros("last_time")))
        return alerts, rows.filter(F.col(CLOCK) > span.until - RUN_WITHIN_MS * 1_000)

    rows = file_stream(spark, source, SCHEMAS["footfall"], max_files_per_trigger=max_files_per_trigger)
    run_slices(rows.filter("zone is not null"), where, Feed(F.col("catchtime") * 1_000, ["id"]), step, close)
    return written_rows(spark, where, ALERTS)
