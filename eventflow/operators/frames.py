"""Time frames with overlap, so that short-range work on a hot key runs in parallel.

Sequence patterns, adjacency tests and gap checks look a bounded time ahead
or behind each event.  ``time_frames`` cuts each key's timeline into frames of
``frame_ms`` and copies the events that lie within ``ahead_ms`` after a frame's
end (or ``behind_ms`` before its start) into that frame as well, marked as not
owned.  A window over (key, frame) then sees every event an owned event can
reach, so results computed for owned events are exact, while a key's rows are
spread over many tasks instead of one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FRAME = "_frame"
OWNED = "_owned"
#: Rows that one task takes, on average, of a large table's shuffle.
TASK_ROWS = 500_000


def time_frames(df: DataFrame, time_ms: Column, frame_ms: int, *, ahead_ms: int = 0,
                behind_ms: int = 0) -> DataFrame:
    """Add ``_frame`` and ``_owned``; rows near a frame edge are repeated.

    A row is owned by the frame holding its time.  It is also copied, not
    owned, into the previous frame when it lies less than ``ahead_ms`` after
    that frame's end, and into the next frame when it lies within
    ``behind_ms`` before that frame's start.
    """
    if ahead_ms > frame_ms or behind_ms > frame_ms:
        raise ValueError("frame_ms must be at least ahead_ms and behind_ms")
    frame = F.floor(time_ms / F.lit(frame_ms)).cast("bigint")
    offset = time_ms - frame * F.lit(frame_ms)
    entry = "struct<f:bigint,o:boolean>"
    empty = F.array().cast(f"array<{entry}>")
    own = F.array(F.struct(frame.alias("f"), F.lit(True).alias("o")))
    prev = F.when(offset < F.lit(ahead_ms),
                  F.array(F.struct((frame - 1).alias("f"), F.lit(False).alias("o"))))
    nxt = F.when(F.lit(frame_ms) - offset <= F.lit(behind_ms),
                 F.array(F.struct((frame + 1).alias("f"), F.lit(False).alias("o"))))
    copies = F.concat(own, F.coalesce(prev, empty), F.coalesce(nxt, empty))
    return (df.withColumn("__fr", F.explode(copies))
              .withColumn(FRAME, F.col("__fr.f"))
              .withColumn(OWNED, F.col("__fr.o"))
              .drop("__fr"))


def task_count(rows: int, cores: int) -> int:
    """How many tasks share ``rows`` rows: so many for each core that none takes too many rows."""
    return cores * max(1, -(-rows // (cores * TASK_ROWS)))


def spread(df: DataFrame, rows: int, *cols: str) -> DataFrame:
    """Shuffle ``df`` by ``cols`` into partitions that don't grow with its number of ``rows``.

    One task can take a small table whole, so adaptive execution may merge its
    partitions.  It would merge a large table's into about one per core, whose
    sorts and hash tables take memory in proportion to the table; a partition
    number that is given here stays as it is.
    """
    if rows <= TASK_ROWS:
        return df.repartition(*cols)
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(usual, -(-rows // TASK_ROWS)), *cols)


def distinct_within(df: DataFrame, cols: Sequence[str], id_col: str, rows: int = 0) -> DataFrame:
    """Drop repeated ``id_col`` rows after hash-partitioning on ``cols``.

    Copies of a row share ``cols``, so deduplicating inside the partitioning a
    later window or join needs costs no extra shuffle.  ``rows`` is about how many
    there are, so that many are spread over more tasks.
    """
    return spread(df, rows, *cols).dropDuplicates([*cols, id_col])
