"""Shared preparation of the sensor measurement feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.time import from_millis
from eventflow.operators.frames import spread
from eventflow.sources.tables import read_table

# Width of the time buckets that split a key's history in running scans and
# frames.  A bucket bounds the rows one task handles for a hot key (density x
# width), and a key's bucket count (time span / width) bounds the small carry
# window, so neither grows with a key's total size.
BUCKET_MS = 60_000


def measurements(spark: SparkSession, root: str, cols: Sequence[str] | None = None) -> DataFrame:
    """The landed measurements, optionally projected to ``cols``."""
    df = read_table(spark, root, "measurements")
    return df.select(*cols) if cols else df


def distinct_messages(df: DataFrame, rows: int) -> DataFrame:
    """Distinct messages (copies share ``msg_id``) of about ``rows`` rows."""
    return spread(df, rows, "msg_id").dropDuplicates(["msg_id"])


def coded_messages(df: DataFrame) -> DataFrame:
    """Distinct messages with a non-null code, plus ``t``."""
    return (distinct_messages(df.filter(F.col("code").isNotNull()), df.count())
              .withColumn("t", from_millis("create_time")))


def time_bucket(millis_col: str, width_ms: int = BUCKET_MS):
    """Bucket number of an epoch-millisecond column."""
    return F.floor(F.col(millis_col) / F.lit(width_ms)).cast("bigint")
