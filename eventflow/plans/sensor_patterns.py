"""Sequence patterns over each code's measurements.

Per code, the distinct messages are ordered by (``create_time``, ``msg_id``).
Low readings have ``data < 50``, high readings ``data > 1000``; a null value is
neither.  Every pattern must complete within 10 seconds (last event time minus
first below 10 s), and every event may start a match, so overlapping matches
are all reported.

Because every match spans under 10 s, each code's timeline is cut into
one-minute frames that also see the first 10 s of the next frame.  Matches
are computed per (code, frame) and kept when their first event belongs to the
frame, which spreads a busy code over many tasks and finds each match once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventflow.functions.time import from_millis
from eventflow.operators.frames import FRAME, OWNED, distinct_within, time_frames
from eventflow.operators.patterns import FOLLOWED_BY, NEXT, Stage, match_chain, match_ranges
from eventflow.plans.common import BUCKET_MS, measurements

WITHIN_MS = 10_000


def low():
    """A low reading: value below 50."""
    return F.col("data") < 50


def high():
    """A high reading: value above 1000."""
    return F.col("data") > 1000


FIELDS = ["msg_id", "create_time", "data", "source"]

_EVENTS = """WITH m AS (SELECT DISTINCT * FROM measurements WHERE code IS NOT NULL)
, e AS (SELECT *, row_number() OVER (PARTITION BY code ORDER BY create_time, msg_id) AS rn,
          coalesce(data < 50, false) AS low, coalesce(data > 1000, false) AS high FROM m)
"""


def framed_events(spark: SparkSession, root: str) -> DataFrame:
    """Distinct coded messages, cut into overlapping one-minute frames per code."""
    df = (measurements(spark, root, ["msg_id", "source", "code", "create_time", "data"])
          .filter(F.col("code").isNotNull()))
    framed = time_frames(df, F.col("create_time"), BUCKET_MS, ahead_ms=WITHIN_MS)
    return distinct_within(framed, ["code", FRAME], "msg_id", measurements(spark, root).count())


def _chain(spark: SparkSession, root: str, *stages: Stage) -> DataFrame:
    matches = match_chain(framed_events(spark, root), ["code", FRAME], ["create_time", "msg_id"],
                          stages, FIELDS, time_col="create_time", within_ms=WITHIN_MS,
                          carry=["code", OWNED])
    return matches.filter(F.col(OWNED))


def pattern_next(spark: SparkSession, root: str) -> DataFrame:
    """A low reading whose very next reading of the code is high."""
    m = _chain(spark, root, Stage("first", low()), Stage("second", high(), NEXT))
    return m.select("code", F.col("first.msg_id").alias("first_msg_id"),
                    F.col("second.msg_id").alias("second_msg_id"),
                    from_millis("first.create_time").alias("first_time"),
                    from_millis("second.create_time").alias("second_time"))


PATTERN_NEXT_SQL = _EVENTS + """
SELECT x.code, x.msg_id AS first_msg_id, y.msg_id AS second_msg_id,
       epoch_ms(x.create_time) AS first_time, epoch_ms(y.create_time) AS second_time
FROM e x JOIN e y ON x.code = y.code AND y.rn = x.rn + 1
WHERE x.low AND y.high AND y.create_time - x.create_time < 10000
"""


def pattern_followed_by(spark: SparkSession, root: str) -> DataFrame:
    """A low reading and the first later high reading of the code, others skipped."""
    m = _chain(spark, root, Stage("first", low()), Stage("second", high(), FOLLOWED_BY))
    return m.select("code", F.col("first.msg_id").alias("first_msg_id"),
                    F.col("second.msg_id").alias("second_msg_id"),
                    from_millis("first.create_time").alias("first_time"),
                    from_millis("second.create_time").alias("second_time"))


PATTERN_FOLLOWED_BY_SQL = _EVENTS + """
, p AS (SELECT x.code, x.msg_id AS first_msg_id, x.create_time AS t1,
          min(y.rn) AS nrn
        FROM e x JOIN e y ON x.code = y.code AND y.rn > x.rn AND y.high
        WHERE x.low GROUP BY x.code, x.msg_id, x.create_time)
SELECT p.code, p.first_msg_id, y.msg_id AS second_msg_id, epoch_ms(p.t1) AS first_time,
       epoch_ms(y.create_time) AS second_time
FROM p JOIN e y ON y.code = p.code AND y.rn = p.nrn
WHERE y.create_time - p.t1 < 10000
"""


def pattern_mixed_chain(spark: SparkSession, root: str) -> DataFrame:
    """Any reading, then immediately a feed-a reading, then later a value of at least 50."""
    m = _chain(spark, root, Stage("first", F.lit(True)),
               Stage("second", F.col("source") == "a", NEXT),
               Stage("last", F.col("data") >= 50, FOLLOWED_BY))
    return m.select("code", F.col("first.msg_id").alias("first_msg_id"),
                    F.col("second.msg_id").alias("second_msg_id"),
                    F.col("last.msg_id").alias("last_msg_id"),
                    F.col("last.data").alias("last_data"),
                    from_millis("last.create_time").alias("last_time"))


PATTERN_MIXED_CHAIN_SQL = _EVENTS + """
, p AS (SELECT x.code, x.msg_id AS first_msg_id, x.create_time AS t1, y.msg_id AS second_msg_id,
          (SELECT min(z.rn) FROM e z WHERE z.code = y.code AND z.rn > y.rn AND z.data >= 50) AS zrn
        FROM e x JOIN e y ON x.code = y.code AND y.rn = x.rn + 1 WHERE y.source = 'a')
SELECT p.code, p.first_msg_id, p.second_msg_id, z.msg_id AS last_msg_id, z.data AS last_data,
       epoch_ms(z.create_time) AS last_time
FROM p JOIN e z ON z.code = p.code AND z.rn = p.zrn
WHERE z.create_time - p.t1 < 10000
"""


def pattern_times(spark: SparkSession, root: str) -> DataFrame:
    """A low reading, immediately a high one, then a second high one later."""
    m = _chain(spark, root, Stage("first", low()), Stage("second", high(), NEXT),
               Stage("third", high(), FOLLOWED_BY))
    return m.select("code", F.col("first.msg_id").alias("first_msg_id"),
                    F.col("second.msg_id").alias("second_msg_id"),
                    F.col("third.msg_id").alias("third_msg_id"))


PATTERN_TIMES_SQL = _EVENTS + """
, p AS (SELECT x.code, x.msg_id AS first_msg_id, x.create_time AS t1, y.msg_id AS second_msg_id,
          (SELECT min(z.rn) FROM e z WHERE z.code = y.code AND z.rn > y.rn AND z.high) AS zrn
        FROM e x JOIN e y ON x.code = y.code AND y.rn = x.rn + 1 WHERE x.low AND y.high)
SELECT p.code, p.first_msg_id, p.second_msg_id, z.msg_id AS third_msg_id
FROM p JOIN e z ON z.code = p.code AND z.rn = p.zrn
WHERE z.create_time - p.t1 < 10000
"""


def pattern_times_consecutive(spark: SparkSession, root: str) -> DataFrame:
    """A low reading followed immediately by exactly two adjacent high readings."""
    m = _chain(spark, root, Stage("first", low()), Stage("second", high(), NEXT),
               Stage("third", high(), NEXT))
    return m.select("code", F.col("first.msg_id").alias("first_msg_id"),
                    F.col("second.msg_id").alias("second_msg_id"),
                    F.col("third.msg_id").alias("third_msg_id"))


PATTERN_TIMES_CONSECUTIVE_SQL = _EVENTS + """
SELECT x.code, x.msg_id AS first_msg_id, y.msg_id AS second_msg_id, z.msg_id AS third_msg_id
FROM e x JOIN e y ON x.code = y.code AND y.rn = x.rn + 1
         JOIN e z ON x.code = z.code AND z.rn = x.rn + 2
WHERE x.low AND y.high AND z.high AND z.create_time - x.create_time < 10000
"""


def _ranges(spark: SparkSession, root: str, qualify: Column, *, contiguous: bool,
            min_len: int = 1, sums: dict | None = None) -> DataFrame:
    found = match_ranges(framed_events(spark, root), ["code", FRAME], "create_time", "msg_id",
                         qualify, WITHIN_MS, min_len=min_len, contiguous=contiguous,
                         sums=sums, carry=["code", OWNED])
    return found.filter(F.col(OWNED)).withColumnRenamed("msg_id", "first_msg_id") \
                .withColumnRenamed("last_id", "last_msg_id")


def pattern_one_or_more(spark: SparkSession, root: str) -> DataFrame:
    """Every range of one or more high readings within 10 s; other readings skipped."""
    return _ranges(spark, root, high(), contiguous=False).select(
        "code", "first_msg_id", "last_msg_id", "n")


def _ranges_sql(qualify: str, contiguous: bool, min_len: int, total: bool) -> str:
    island = ("sum(CASE WHEN {q} THEN 0 ELSE 1 END) OVER (PARTITION BY code ORDER BY rn "
              "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)").format(q=qualify)
    return _EVENTS + f"""
, q AS (SELECT *, {island if contiguous else '0'} AS island FROM e)
, h AS (SELECT *, row_number() OVER (PARTITION BY code, island ORDER BY rn) AS hr
        FROM q WHERE {qualify})
SELECT x.code, x.msg_id AS first_msg_id, y.msg_id AS last_msg_id,
       CAST(y.hr - x.hr + 1 AS INTEGER) AS n{', sum(z.data)::BIGINT AS total' if total else ''}
FROM h x JOIN h y ON x.code = y.code AND x.island = y.island AND y.hr >= x.hr + {min_len - 1}
{'JOIN h z ON z.code = x.code AND z.island = x.island AND z.hr BETWEEN x.hr AND y.hr' if total else ''}
WHERE y.create_time - x.create_time < 10000
{'GROUP BY x.code, x.msg_id, y.msg_id, x.hr, y.hr' if total else ''}
"""


PATTERN_ONE_OR_MORE_SQL = _ranges_sql("high", False, 1, False)


def pattern_one_or_more_consecutive(spark: SparkSession, root: str) -> DataFrame:
    """Every range of adjacent high readings within 10 s."""
    return _ranges(spark, root, high(), contiguous=True).select(
        "code", "first_msg_id", "last_msg_id", "n")


PATTERN_ONE_OR_MORE_CONSECUTIVE_SQL = _ranges_sql("high", True, 1, False)


def pattern_until(spark: SparkSession, root: str) -> DataFrame:
    """Every range of consecutive readings up to, not including, a value above 50."""
    not_stop = ~F.coalesce(F.col("data") > 50, F.lit(False))
    return _ranges(spark, root, not_stop, contiguous=True).select(
        "code", "first_msg_id", "last_msg_id", "n")


PATTERN_UNTIL_SQL = _ranges_sql("NOT coalesce(data > 50, false)", True, 1, False)


def pattern_times_or_more(spark: SparkSession, root: str) -> DataFrame:
    """Every range of three or more high readings within 10 s, with their total."""
    return _ranges(spark, root, high(), contiguous=False, min_len=3,
                   sums={"total": F.col("data")}).select(
        "code", "first_msg_id", "last_msg_id", "n", "total")


PATTERN_TIMES_OR_MORE_SQL = _ranges_sql("high", False, 3, True)


def pattern_combinations(spark: SparkSession, root: str) -> DataFrame:
    """A low reading, the first later high one, and any subset of the later high ones.

    All events lie within 10 s of the low reading.  The number of subsets
    doubles with every optional event, so a match is stated compactly: one row
    per (low, first high) pair with the optional later high readings in order
    and the number of combinations they give (``2 ** len(optional_msg_ids)``).
    ``expand_combinations`` lists them one per row when that is wanted.
    """
    reach = (Window.partitionBy("code", FRAME).orderBy("create_time")
             .rangeBetween(0, WITHIN_MS - 1))
    highs = F.collect_list(
        F.when(high(), F.struct(F.col("create_time").alias("t"), F.col("msg_id").alias("id")))).over(reach)
    matches = match_chain(framed_events(spark, root), ["code", FRAME], ["create_time", "msg_id"],
                          [Stage("first", low()), Stage("second", high(), FOLLOWED_BY)],
                          FIELDS, time_col="create_time", within_ms=WITHIN_MS,
                          carry=["code", OWNED], around={"later_highs": highs}).filter(F.col(OWNED))
    second = F.struct(F.col("second.create_time").alias("t"), F.col("second.msg_id").alias("id"))
    optional = F.transform(F.array_sort(F.filter("later_highs", lambda x: x > second)),
                           lambda x: x["id"])
    return matches.select("code", F.col("first.msg_id").alias("first_msg_id"),
                          F.col("second.msg_id").alias("second_msg_id"),
                          optional.alias("optional_msg_ids"),
                          F.pow(F.lit(2.0), F.size(optional)).alias("combinations"))


def expand_combinations(matches: DataFrame, max_optional: int = 20) -> DataFrame:
    """One row per combination of ``pattern_combinations`` matches, as ``loop_msg_ids``.

    Raises when a match has more than ``max_optional`` optional events rather
    than dropping any of its combinations.
    """
    size = F.size("optional_msg_ids")
    guarded = matches.withColumn("__size", F.when(
        size <= max_optional, size).otherwise(F.raise_error(F.lit(
            f"a match has more than {max_optional} optional events"))))
    masks = F.sequence(F.lit(0), F.pow(F.lit(2), F.col("__size")).cast("int") - 1)
    mask = F.col("__mask")
    # Optional event i is in the combination when bit i of the mask is set.
    picked = F.filter("optional_msg_ids",
                      lambda _x, i: (mask / F.pow(F.lit(2), i)).cast("int") % 2 == 1)
    return (guarded.select("*", F.explode(masks).alias("__mask"))
                   .select("code", "first_msg_id", "second_msg_id",
                           F.concat(F.array("second_msg_id"), picked).alias("loop_msg_ids")))
