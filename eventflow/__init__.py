"""Event-stream analytics on Spark DataFrames.

Plain ``DataFrame -> DataFrame`` functions for keyed running aggregates and
changelogs, time and count windows, window/interval/as-of joins, sequence
patterns, missing-event alerts, event-time reordering, enrichment and
restartable file/table pipelines.  Planning, scheduling and state storage are
left to Spark.
"""

__all__ = ["session"]
