"""Camera detections as they arrive: a colour table kept up to date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.ids import short_id
from eventflow.plans.detections import NO_COLOUR, VOTE_WINDOW_MS
from eventflow.sinks.kept import KeptTable
from eventflow.sources.tables import SCHEMAS
from eventflow.streaming.core import file_stream, folders
from eventflow.streaming.slices import CLOCK, Feed, Span, run_slices


def colour_counts_stream(spark: SparkSession, source: str, colours: DataFrame, base: str | None = None,
                         close: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Count detections by colour as they arrive and keep the colour table up to date.

    Each object type votes once per 3-second window of arrival, for the first
    colour of the window's first detection; a missing colour has a label of its
    own.  ``colours`` (id, color, count) fills the table at the start.  From its
    first vote on, a colour's count is its votes in the whole stream; colours
    without votes stay as they are, and new ones get an id of their own.
    Returns the table.
    """
    where = folders(spark, "colour_counts_stream", base)
    table = KeptTable(where.side("colours"), "id string, color string, count bigint, votes bigint", ["color"])
    table.start_with(colours.select("id", "color", "count", F.lit(0).cast("bigint").alias("votes")))

    def step(rows: DataFrame, span: Span) -> tuple[None, None]:
        first = F.min_by("color1", F.struct(CLOCK, "detection_id"))
        windows = rows.groupBy("objtype", F.floor(F.col(CLOCK) / (VOTE_WINDOW_MS * 1_000))) \
            .agg(F.coalesce(first, F.lit(NO_COLOUR)).alias("color"))
        new = windows.groupBy("color").agg(F.count("*").alias("new"))
        votes = F.coalesce("votes", F.lit(0)) + F.col("new")
        table.put(new.join(table.rows(rows.sparkSession, span.number), "color", "left").select(
            F.coalesce("id", short_id(F.col("color"))).alias("id"), "color", votes.alias("count"), votes.alias("votes")),
            span.number)
        return None, None

    rows = file_stream(spark, source, SCHEMAS["detection_feed"], max_files_per_trigger=max_files_per_trigger) \
        .select("detection_id", "objtype", "color1", "arrival_ts")
    run_slices(rows, where, Feed(F.unix_micros("arrival_ts"), ["detection_id"], align_ms=VOTE_WINDOW_MS), step, close)
    return table.rows(spark).select("id", "color", "count")
