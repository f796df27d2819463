"""Window aggregates, running aggregates, changelogs and filters on sensor measurements.

Every job reads the landed ``measurements`` table: two feeds (``a``, ``b``)
of readings per sensor ``code`` with event time ``create_time`` (epoch ms).
A redelivered message repeats its row, so jobs that count messages keep one
row per ``msg_id``.  Jobs that are keyed by code drop rows with a null code and
compare codes exactly as stored.

Each job has a DuckDB statement beside it that states the same result over
the same tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.time import from_millis, to_millis, utc_text
from eventflow.operators.frames import spread
from eventflow.operators.scan import running_scan
from eventflow.operators.sessions import gap_sessions
from eventflow.plans.common import BUCKET_MS, coded_messages, distinct_messages, measurements, time_bucket
from eventflow.session import run_dir
from eventflow.sinks.kept import KeptTable
from eventflow.sinks.tables import written

_DISTINCT_CODED = "WITH m AS (SELECT DISTINCT * FROM measurements WHERE code IS NOT NULL)\n"
_DISTINCT_ALL = "WITH m AS (SELECT DISTINCT * FROM measurements)\n"


def _keyed(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    base = ["msg_id", "code", "create_time", *cols]
    return coded_messages(measurements(spark, root, list(dict.fromkeys(base))))


def _all_messages(spark: SparkSession, root: str, *cols: str) -> DataFrame:
    df = measurements(spark, root, ["msg_id", *cols])
    return distinct_messages(df, df.count())


def _by_window(df: DataFrame, size: str, rows: int) -> GroupedData:
    return spread(df.withColumn("w", F.window("t", size)), rows, "code", "w").groupBy("code", "w")


def _window_totals(df: DataFrame, size: str, rows: int) -> DataFrame:
    return (_by_window(df, size, rows)
              .agg(F.sum("data").alias("total"), F.count(F.lit(1)).alias("n"))
              .select("code", F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "total", "n"))


# --- time windows -----------------------------------------------------------

def tumbling_window_sum(spark: SparkSession, root: str) -> DataFrame:
    """Sum and count of each code's messages per 3-second event-time window."""
    totals = _window_totals(_keyed(spark, root, "data"), "3 seconds", measurements(spark, root).count())
    return written(totals, "tumbling_window_sum")


TUMBLING_WINDOW_SUM_SQL = _DISTINCT_CODED + """
SELECT code, epoch_ms((create_time // 3000) * 3000) AS window_start,
       epoch_ms((create_time // 3000) * 3000 + 3000) AS window_end,
       sum(data)::BIGINT AS total, count(*) AS n
FROM m GROUP BY code, create_time // 3000
"""


def table_window_sum(spark: SparkSession, root: str) -> DataFrame:
    """Sum of each code's values per 5-minute window, written as a SQL table query."""
    windows = _keyed(spark, root, "data").withColumn("w", F.window("t", "5 minutes"))
    spread(windows, measurements(spark, root).count(), "code", "w").createOrReplaceTempView("coded_measurements")
    return spark.sql("""
        SELECT code, w.start AS window_start, w.end AS window_end, sum(data) AS total
        FROM coded_measurements
        GROUP BY code, w
    """)


TABLE_WINDOW_SUM_SQL = _DISTINCT_CODED + """
SELECT code, epoch_ms((create_time // 300000) * 300000) AS window_start,
       epoch_ms((create_time // 300000) * 300000 + 300000) AS window_end,
       sum(data)::BIGINT AS total
FROM m GROUP BY code, create_time // 300000
"""


def window_all_sum(spark: SparkSession, root: str) -> DataFrame:
    """Sum and count of all messages, every code together, per 100 ms window."""
    df = _all_messages(spark, root, "create_time", "data").withColumn("t", from_millis("create_time"))
    return (df.groupBy(F.window("t", "100 milliseconds").alias("w"))
              .agg(F.sum("data").alias("total"), F.count(F.lit(1)).alias("n"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "total", "n"))


WINDOW_ALL_SUM_SQL = _DISTINCT_ALL + """
SELECT epoch_ms((create_time // 100) * 100) AS window_start,
       epoch_ms((create_time // 100) * 100 + 100) AS window_end,
       sum(data)::BIGINT AS total, count(*) AS n
FROM m GROUP BY create_time // 100
"""


def sliding_window_count(spark: SparkSession, root: str) -> DataFrame:
    """Messages per code in 15-minute windows sliding every 5 minutes, by window end."""
    rows = measurements(spark, root).count()
    # Counted per 5 minutes first, a message is shuffled once and not once per window.
    slots = (spread(_keyed(spark, root).withColumn("slot", F.window("t", "5 minutes")["end"]), rows, "code", "slot")
             .groupBy("code", "slot").agg(F.count(F.lit(1)).alias("n")))
    ends = F.array(*[F.col("slot") + F.expr(f"INTERVAL {m} MINUTES") for m in (0, 5, 10)])
    return (spread(slots.select("code", F.explode(ends).alias("window_end"), "n"), 3 * rows, "code", "window_end")
            .groupBy("code", "window_end").agg(F.sum("n").alias("n")))


SLIDING_WINDOW_COUNT_SQL = _DISTINCT_CODED + """
, w AS (SELECT code, (create_time // 300000) * 300000 + k * 300000 AS window_end
        FROM m, range(1, 4) r(k))
SELECT code, epoch_ms(window_end) AS window_end, count(*) AS n FROM w GROUP BY code, window_end
"""


def session_window_count(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of each code's messages, cut where more than 8 s pass without one."""
    gap = 8_000
    df = _keyed(spark, root, "data")
    sessions = gap_sessions(df, ["code"], "create_time", "msg_id", gap,
                            {"n": F.count(F.lit(1)), "total": F.sum("data")},
                            frame_ms=BUCKET_MS)
    return sessions.select("code", from_millis("session_start_ms").alias("session_start"),
                           from_millis(F.col("session_last_ms") + gap).alias("session_end"),
                           "n", "total")


SESSION_WINDOW_COUNT_SQL = _DISTINCT_CODED + """
, g AS (SELECT *, CASE WHEN create_time - lag(create_time) OVER (PARTITION BY code
                   ORDER BY create_time, msg_id) <= 8000 THEN 0 ELSE 1 END AS s FROM m)
, k AS (SELECT *, sum(s) OVER (PARTITION BY code ORDER BY create_time, msg_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT code, epoch_ms(min(create_time)) AS session_start,
       epoch_ms(max(create_time) + 8000) AS session_end,
       count(*) AS n, sum(data)::BIGINT AS total
FROM k GROUP BY code, sid
"""


def count_window(spark: SparkSession, root: str) -> DataFrame:
    """On each even-numbered message of a code, sum and count its last three messages."""
    df = _keyed(spark, root, "data")
    numbered = running_scan(df, ["code"], ["create_time", "msg_id"], time_bucket("create_time"))
    # Message j belongs to the windows ending at the even positions j, j+1, j+2.
    anchors = F.filter(F.sequence(F.col("seq"), F.col("seq") + 2), lambda i: i % 2 == 0)
    spread = numbered.select("code", "seq", "msg_id", "data", F.explode(anchors).alias("end_seq"))
    grouped = spread.groupBy("code", "end_seq").agg(
        F.sum("data").alias("total"), F.count(F.lit(1)).alias("n"),
        F.max(F.when(F.col("seq") == F.col("end_seq"), F.col("msg_id"))).alias("msg_id"))
    return (grouped.filter(F.col("msg_id").isNotNull())
                   .select("code", F.col("end_seq").alias("seq"), "msg_id", "total", "n"))


COUNT_WINDOW_SQL = _DISTINCT_CODED + """
, s AS (SELECT *, row_number() OVER (PARTITION BY code ORDER BY create_time, msg_id) AS seq FROM m)
, w AS (SELECT code, seq, msg_id,
          sum(data) OVER (PARTITION BY code ORDER BY seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS total,
          count(*) OVER (PARTITION BY code ORDER BY seq ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS n
        FROM s)
SELECT code, seq, msg_id, total::BIGINT AS total, n FROM w WHERE seq % 2 = 0
"""


def window_field_sum(spark: SparkSession, root: str) -> DataFrame:
    """Per code and 3 s window: the sum of values and the fields of the first message."""
    df = _keyed(spark, root, "data", "source", "arrival_ts")
    first = F.min_by(F.struct("msg_id", "source", "arrival_ts"), F.struct("create_time", "msg_id"))
    return (_by_window(df, "3 seconds", measurements(spark, root).count())
              .agg(F.sum("data").alias("total"), first.alias("f"))
              .select("code", F.col("w.start").alias("window_start"), "total",
                      F.col("f.msg_id").alias("first_msg_id"),
                      F.col("f.source").alias("first_source"),
                      F.col("f.arrival_ts").alias("first_arrival_ts")))


WINDOW_FIELD_SUM_SQL = _DISTINCT_CODED + """
SELECT code, epoch_ms((create_time // 3000) * 3000) AS window_start, sum(data)::BIGINT AS total,
       arg_min(msg_id, (create_time, msg_id)) AS first_msg_id,
       arg_min(source, (create_time, msg_id)) AS first_source,
       arg_min(arrival_ts, (create_time, msg_id)) AS first_arrival_ts
FROM m GROUP BY code, create_time // 3000
"""


def arrival_time_window(spark: SparkSession, root: str) -> DataFrame:
    """Messages and their sum per one-second window of arrival time, bounds as UTC text."""
    df = _all_messages(spark, root, "data", "arrival_ts")
    return (df.groupBy(F.window("arrival_ts", "1 second").alias("w"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum("data").alias("total"))
              .select(utc_text("w.start").alias("window_start"),
                      utc_text("w.end").alias("window_end"), "n", "total"))


ARRIVAL_TIME_WINDOW_SQL = _DISTINCT_ALL + """
, a AS (SELECT *, epoch_ms(arrival_ts) // 1000 AS sec FROM m)
SELECT strftime(epoch_ms(sec * 1000), '%Y-%m-%d %H:%M:%S.%g') AS window_start,
       strftime(epoch_ms(sec * 1000 + 1000), '%Y-%m-%d %H:%M:%S.%g') AS window_end,
       count(*) AS n, sum(data)::BIGINT AS total
FROM a GROUP BY sec
"""


LATE_AFTER_MS = 2_000
PUBLISHED = "code string, window_start timestamp, total bigint, n bigint"


def window_corrections(messages: DataFrame, rows: int) -> DataFrame:
    """The 3-second windows that late messages change, with their sums before and after.

    ``messages`` are distinct, with a code, and about ``rows``.  One pass sums each window without and
    with the messages that arrived more than 2 seconds after their event time.
    """
    late = F.unix_micros("arrival_ts") - F.col("create_time") * 1_000 > LATE_AFTER_MS * 1_000
    sums = _by_window(messages, "3 seconds", rows).agg(
        F.sum(F.when(~late, F.col("data"))).alias("published_total"), F.count_if(~late).alias("published_n"),
        F.sum("data").alias("total"), F.count("*").alias("n"))
    return sums.filter("n > published_n").select(
        "code", F.col("w.start").alias("window_start"), "published_total", "published_n", "total", "n")


def late_window_corrections(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Correct the published window sums once late messages are in; return the windows they change.

    The sums of the messages in time are published at ``table`` unless they are
    there already.  Only the changed windows are then replaced, so a second run
    leaves the table as it is.
    """
    messages = _keyed(spark, root, "data", "arrival_ts")
    rows = measurements(spark, root).count()
    published = KeptTable(table or run_dir(spark, "published_windows"), PUBLISHED, ["code", "window_start"])
    in_time = F.unix_micros("arrival_ts") - F.col("create_time") * 1_000 <= LATE_AFTER_MS * 1_000
    totals = _window_totals(messages.filter(in_time), "3 seconds", rows)
    published.start_with(totals.drop("window_end"))
    changed = written(window_corrections(messages, rows), "window_corrections")
    published.merge(changed.select("code", "window_start", "total", "n"))
    return changed


LATE_WINDOW_CORRECTIONS_SQL = _DISTINCT_CODED + """
, w AS (SELECT code, epoch_ms((create_time // 3000) * 3000) AS window_start, data,
          epoch_us(arrival_ts) - create_time * 1000 > 2000000 AS late FROM m)
SELECT code, window_start, (sum(data) FILTER (WHERE NOT late))::BIGINT AS published_total,
       count(*) FILTER (WHERE NOT late) AS published_n, sum(data)::BIGINT AS total, count(*) AS n
FROM w GROUP BY code, window_start HAVING bool_or(late)
"""


def late_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and event-time hour: messages, late messages and the largest lateness."""
    df = (_all_messages(spark, root, "source", "create_time", "arrival_ts")
          .withColumn("lateness", to_millis("arrival_ts") - F.col("create_time")))
    hour = from_millis(F.floor(F.col("create_time") / 3_600_000).cast("bigint") * 3_600_000)
    return (df.groupBy("source", hour.alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("n"),
                   F.count(F.when(F.col("lateness") > 2000, 1)).alias("late"),
                   F.max("lateness").alias("max_lateness_ms")))


LATE_ROWS_REPORT_SQL = _DISTINCT_ALL + """
, l AS (SELECT *, epoch_ms(arrival_ts) - create_time AS lateness FROM m)
SELECT source, epoch_ms((create_time // 3600000) * 3600000) AS hour_start, count(*) AS n,
       count(*) FILTER (WHERE lateness > 2000) AS late, max(lateness) AS max_lateness_ms
FROM l GROUP BY source, create_time // 3600000
"""


# --- totals and running aggregates -----------------------------------------

def group_total(spark: SparkSession, root: str) -> DataFrame:
    """Final total and message count per code."""
    return (_keyed(spark, root, "data").groupBy("code")
            .agg(F.sum("data").alias("total"), F.count(F.lit(1)).alias("n")))


GROUP_TOTAL_SQL = _DISTINCT_CODED + """
SELECT code, sum(data)::BIGINT AS total, count(*) AS n FROM m GROUP BY code
"""


def _running(df: DataFrame, **aggs) -> DataFrame:
    return running_scan(df, ["code"], ["create_time", "msg_id"], time_bucket("create_time"), **aggs)


def running_sum(spark: SparkSession, root: str) -> DataFrame:
    """Running count and sum of each code's messages in event-time order."""
    scanned = _running(_keyed(spark, root, "data"), sums={"running_total": F.col("data")})
    return scanned.select("code", "seq", "msg_id", F.col("seq").alias("running_count"),
                          F.coalesce("running_total", F.lit(0)).alias("running_total"))


RUNNING_SUM_SQL = _DISTINCT_CODED + """
SELECT code, row_number() OVER w AS seq, msg_id, row_number() OVER w AS running_count,
       coalesce(sum(data) OVER w, 0)::BIGINT AS running_total
FROM m WINDOW w AS (PARTITION BY code ORDER BY create_time, msg_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def running_max(spark: SparkSession, root: str) -> DataFrame:
    """Running maximum of each code's values; the source comes from its first message."""
    scanned = _running(_keyed(spark, root, "data", "source"),
                       maxes={"running_max": F.col("data")}, firsts={"first_source": "source"})
    return scanned.select("code", "seq", "msg_id", "running_max", "first_source")


RUNNING_MAX_SQL = _DISTINCT_CODED + """
SELECT code, row_number() OVER w AS seq, msg_id, max(data) OVER w AS running_max,
       first_value(source) OVER w AS first_source
FROM m WINDOW w AS (PARTITION BY code ORDER BY create_time, msg_id
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def row_with_max(spark: SparkSession, root: str) -> DataFrame:
    """Per code, the message with the largest value; the earliest wins ties.

    Copies of a message are identical, so no deduplication is needed: the
    group-by combines map-side and only one row per code and task moves.
    """
    df = (measurements(spark, root, ["msg_id", "code", "create_time", "source", "data"])
          .filter(F.col("code").isNotNull() & F.col("data").isNotNull()))
    best = F.max_by(F.struct("msg_id", "create_time", "source", "data"),
                    F.struct(F.col("data"), -F.col("create_time"), -F.col("msg_id")))
    return (df.groupBy("code").agg(best.alias("b"))
              .select("code", "b.msg_id", "b.create_time", "b.source", "b.data"))


ROW_WITH_MAX_SQL = _DISTINCT_CODED + """
SELECT code, arg_max(msg_id, (data, -create_time, -msg_id)) AS msg_id,
       arg_max(create_time, (data, -create_time, -msg_id)) AS create_time,
       arg_max(source, (data, -create_time, -msg_id)) AS source,
       max(data) AS data
FROM m WHERE data IS NOT NULL GROUP BY code
"""


def running_reduce(spark: SparkSession, root: str) -> DataFrame:
    """Running reduction: the first message passes; later ones carry a label and the sum."""
    scanned = _running(_keyed(spark, root, "data", "source"), sums={"total": F.col("data")})
    first = F.col("seq") == 1
    return scanned.select("code", "seq", "msg_id",
                          F.when(first, F.col("source")).otherwise(F.lit("reduced")).alias("label"),
                          F.when(first, F.col("data")).otherwise(F.col("total")).alias("value"))


RUNNING_REDUCE_SQL = _DISTINCT_CODED + """
, s AS (SELECT *, row_number() OVER w AS seq, sum(data) OVER w AS total
        FROM m WINDOW w AS (PARTITION BY code ORDER BY create_time, msg_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT code, seq, msg_id, CASE WHEN seq = 1 THEN source ELSE 'reduced' END AS label,
       (CASE WHEN seq = 1 THEN data ELSE total END)::BIGINT AS value
FROM s
"""


def retract_changelog(spark: SparkSession, root: str) -> DataFrame:
    """Changelog of each code's sum: every update retracts the old total, adds the new."""
    scanned = _running(_keyed(spark, root, "data"),
                       sums={"total": F.coalesce(F.col("data"), F.lit(0))})
    previous = F.col("total") - F.coalesce(F.col("data"), F.lit(0))
    entries = F.when(F.col("seq") == 1,
                     F.array(F.struct(F.lit(True).alias("is_add"), F.col("total").alias("total"))))
    entries = entries.otherwise(F.array(F.struct(F.lit(False).alias("is_add"), previous.alias("total")),
                                        F.struct(F.lit(True).alias("is_add"), F.col("total").alias("total"))))
    return (scanned.select("code", "seq", F.explode(entries).alias("e"))
                   .select("code", "seq", "e.is_add", "e.total"))


RETRACT_CHANGELOG_SQL = _DISTINCT_CODED + """
, s AS (SELECT *, row_number() OVER w AS seq, sum(coalesce(data, 0)) OVER w AS total
        FROM m WINDOW w AS (PARTITION BY code ORDER BY create_time, msg_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT code, seq, true AS is_add, total::BIGINT AS total FROM s
UNION ALL
SELECT code, seq, false AS is_add, (total - coalesce(data, 0))::BIGINT AS total FROM s WHERE seq > 1
"""


# --- projections, filters and side outputs ---------------------------------

def side_outputs(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split one frame into the main output (every value) and the side output (> 1000)."""
    main = df.select(F.lit("main").alias("output"), "msg_id",
                     F.col("data").cast("string").alias("value"))
    side = df.filter(F.col("data") > 1000).select(
        F.lit("side").alias("output"), "msg_id",
        F.concat(F.lit("sideout-"), F.col("data").cast("string")).alias("value"))
    return main, side


def side_output(spark: SparkSession, root: str) -> DataFrame:
    """Every value on the main output, values above 1000 also on a labelled side output."""
    main, side = side_outputs(measurements(spark, root, ["msg_id", "data"]))
    return written(main, "main_output").unionByName(written(side, "side_output"))


SIDE_OUTPUT_SQL = """
SELECT 'main' AS output, msg_id, CAST(data AS VARCHAR) AS value FROM measurements
UNION ALL
SELECT 'side' AS output, msg_id, 'sideout-' || CAST(data AS VARCHAR) AS value
FROM measurements WHERE data > 1000
"""


def code_data_filter(spark: SparkSession, root: str) -> DataFrame:
    """Measurements of code 00000001 with a value above 50, as chained table filters."""
    df = measurements(spark, root, ["msg_id", "code", "create_time", "data"])
    return df.where(F.col("code") == "00000001").where(F.col("data") > 50)


CODE_DATA_FILTER_SQL = """
SELECT msg_id, code, create_time, data FROM measurements WHERE code = '00000001' AND data > 50
"""


def code_or_filter(spark: SparkSession, root: str) -> DataFrame:
    """Measurements of code 00000001, or with a value of at least 50."""
    df = measurements(spark, root, ["msg_id", "code", "create_time", "data"])
    keep = F.coalesce(F.col("code") == "00000001", F.lit(False)) | F.coalesce(
        F.col("data") >= 50, F.lit(False))
    return df.where(keep)


CODE_OR_FILTER_SQL = """
SELECT msg_id, code, create_time, data FROM measurements
WHERE coalesce(code = '00000001', false) OR coalesce(data >= 50, false)
"""


def merged_threshold_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Merge the two feeds and alert once per message whose value exceeds 5000."""
    cols = ["msg_id", "source", "code", "data"]
    df = measurements(spark, root, cols)
    feed_a = df.filter(F.col("source") == "a")
    feed_b = df.filter(F.col("source") == "b")
    merged = feed_a.unionByName(feed_b)
    return merged.filter(F.col("data") > 5000).dropDuplicates(["msg_id"])


MERGED_THRESHOLD_ALERTS_SQL = """
SELECT DISTINCT msg_id, source, code, data FROM measurements
WHERE source IN ('a', 'b') AND data > 5000
"""

