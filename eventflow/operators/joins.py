"""Interval and as-of joins expressed as equi-joins that spread hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.operators.scan import running_scan


def interval_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_ms: str,
                  right_ms: str, lower_ms: int, upper_ms: int, *, bucket_ms: int) -> DataFrame:
    """Pairs with equal ``keys`` and ``left + lower_ms <= right < left + upper_ms``.

    Right rows are keyed by the time bucket of ``bucket_ms`` holding them;
    each left row is repeated for the buckets its interval touches.  The
    join key (keys, bucket) splits a hot key by time, and every pair is found
    exactly once because a right row lies in one bucket.
    """
    keys = list(keys)
    b = "__ij_bucket"
    r = right.withColumn(b, F.floor(F.col(right_ms) / F.lit(bucket_ms)).cast("bigint"))
    lo = F.floor((F.col(left_ms) + F.lit(lower_ms)) / F.lit(bucket_ms)).cast("bigint")
    hi = F.floor((F.col(left_ms) + F.lit(upper_ms - 1)) / F.lit(bucket_ms)).cast("bigint")
    lft = left.withColumn(b, F.explode(F.sequence(lo, hi)))
    cond = ((F.col(right_ms) >= F.col(left_ms) + F.lit(lower_ms))
            & (F.col(right_ms) < F.col(left_ms) + F.lit(upper_ms)))
    return lft.join(r, [*keys, b], "inner").filter(cond).drop(b)


def asof_join(left: DataFrame, right: DataFrame, keys: Sequence[str], time_col: str,
              version: Column, *, left_id: str, bucket: Column | None = None,
              bucket_of=None) -> DataFrame:
    """Attach to each left row the greatest ``version`` of its key at or before it.

    ``version`` is a struct expression over ``right`` whose first field is the
    right row's time, so the greatest version at or before a left row is the
    latest one (later fields break ties).  Both sides are merged into one
    time-ordered stream per key, versions before left rows at equal times,
    and a running maximum carries the version forward.  ``bucket_of`` maps the
    time column to a bucket so a busy key is split over tasks.
    Output: the left columns plus ``version`` (null when none exists).
    """
    keys = list(keys)
    left_cols = left.columns
    vtype = right.select(version.alias("v")).schema["v"].dataType.simpleString()
    lside = left.select(*left_cols, F.lit(1).alias("__tag"), F.lit(None).cast(vtype).alias("__v"))
    rside = right.select(*[F.col(k) for k in keys], F.col(time_col), F.lit(0).alias("__tag"),
                         version.alias("__v"))
    for c in left_cols:
        if c not in keys and c != time_col:
            rside = rside.withColumn(c, F.lit(None).cast(left.schema[c].dataType))
    merged = lside.unionByName(rside.select(*left_cols, "__tag", "__v"))
    bucket = bucket if bucket is not None else bucket_of(F.col(time_col))
    scanned = running_scan(merged, keys, [time_col, "__tag", left_id], bucket, seq=None,
                           maxes={"version": F.col("__v")})
    return scanned.filter(F.col("__tag") == 1).select(*left_cols, "version")
