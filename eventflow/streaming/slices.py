"""Feeds that are read in time order, handed to a job as complete slices of time.

What a micro-batch holds is chance: it ends wherever the reader stopped.  Here a
job sees slices instead.  A slice holds every row of the feed whose clock lies
between two instants, each row once, however many micro-batches, stops and
restarts it took to read them.  Rows beyond the last complete instant wait in a
table.  A job is then an ordinary plan over one slice, built from the same
operators as the batch jobs, and busy keys are split over tasks as there.

Where several feeds are read together, a slice ends where the slowest of them
has got to, so one feed may run ahead of another.

A job may ask to see rows again with the next slice (a pattern or a window that
is still open) and may keep per-key values in a ``KeptTable``.  All that a batch
writes is filed under its number.  A batch that is replayed after a failure reads
what the batch before it left and replaces only its own files.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.sinks.kept import batch_numbers
from eventflow.streaming.core import StreamFolders, mark_closed, require_open, run_available

_START, _END = -(1 << 62), 1 << 62
CLOCK = "_clock"


@dataclass(frozen=True)
class Span:
    """A slice: rows with ``since <= clock < until``, in epoch microseconds, filed under ``number``."""

    number: int
    since: int
    until: int

    @property
    def last(self) -> bool:
        """Whether the input has ended, so that nothing can follow."""
        return self.until == _END

    def new(self, micros: Column | None = None) -> Column:
        """Whether a row (or an instant) lies in this slice rather than in an earlier one."""
        return (F.col(CLOCK) if micros is None else micros) >= self.since


@dataclass(frozen=True)
class Feed:
    """How a stream is ordered: its ``clock`` (epoch microseconds) and the columns ``ids`` that copies of a row share.

    ``of`` names the feed of each row where several (``names``) are read together.
    Files may be read up to ``disorder_ms`` out of order.  Slices end at multiples
    of ``align_ms``.
    """

    clock: Column
    ids: Sequence[str]
    of: Column | None = None
    names: Sequence[str] = ("",)
    disorder_ms: int = 1_000
    align_ms: int = 1


#: A job over one slice: takes the rows of the slice and those asked for before, and
#: returns the rows to write (or None) and those to see again (or None).
Step = Callable[[DataFrame, Span], tuple[DataFrame | None, DataFrame | None]]


def _apply(new: DataFrame | None, number: int, where: StreamFolders, feed: Feed, step: Step, schema: str,
           spark: SparkSession) -> None:
    """Process one micro-batch, or with ``new`` None the end of the input."""
    held_at = lambda n: f"{where.side('held')}/batch={n}"
    past = json.loads(spark.read.text(f"{where.side('frontier')}/batch={number - 1}").first()[0]) if number else {}
    since, tops = past.get("until", _START), past.get("tops", {})
    pool = spark.read.schema(schema).parquet(held_at(number - 1)) if number else spark.createDataFrame([], schema)
    until = _END
    if new is not None:
        for name, top in new.groupBy(F.lit("") if feed.of is None else feed.of).agg(F.max(feed.clock)).collect():
            tops[name] = max(top, tops.get(name, _START))
        until = since
        if all(name in tops for name in feed.names):
            reached = min(tops[name] for name in feed.names) - feed.disorder_ms * 1_000
            until = max(since, reached // (feed.align_ms * 1_000) * (feed.align_ms * 1_000))
        # What lies before the slice has been handed on: it can only be a copy.
        pool = pool.unionByName(new.withColumn(CLOCK, feed.clock).filter(F.col(CLOCK) >= since))
    pool = pool.dropDuplicates([*feed.ids]).persist()
    try:
        held = pool
        if until > since:
            out, again = step(pool.filter(F.col(CLOCK) < until), Span(number, since, until))
            held = pool.filter(F.col(CLOCK) >= until)
            held = held.unionByName(again.select(*held.columns)) if again is not None else held
            if out is not None:
                out.write.mode("overwrite").parquet(f"{where.output}/batch={number}")
        if new is not None:
            held.write.mode("overwrite").parquet(held_at(number))
            spark.range(1).select(F.lit(json.dumps({"until": until, "tops": tops}))) \
                .write.mode("overwrite").text(f"{where.side('frontier')}/batch={number}")
    finally:
        pool.unpersist()


def run_slices(rows: DataFrame, where: StreamFolders, feed: Feed, step: Step, close: bool) -> None:
    """Hand what has landed in the stream ``rows`` to ``step``, slice by slice; with ``close``, the rest as well."""
    spark = rows.sparkSession
    require_open(spark, where)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema) + f", {CLOCK} bigint"

    def each(batch: DataFrame, number: int) -> None:
        _apply(batch, number, where, feed, step, schema, batch.sparkSession)

    run_available(rows.writeStream.foreachBatch(each), where)
    if close:
        done = batch_numbers(spark, f"{where.side('frontier')}/batch=*/_SUCCESS")
        if done:
            _apply(None, done[-1] + 1, where, feed, step, schema, spark)
        mark_closed(spark, where)


def written_rows(spark: SparkSession, where: StreamFolders, schema: str) -> DataFrame:
    """All rows that the job in ``where`` has written; none before its first slice."""
    if not batch_numbers(spark, f"{where.output}/batch=*/_SUCCESS"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, batch int").parquet(where.output).drop("batch")
