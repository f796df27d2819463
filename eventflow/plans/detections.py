"""Roadside camera detections: colour counts, per-type counts, copies and messages.

``detections`` is a database table of objects seen by cameras; the jobs here
run on its landed copy.  The database transport itself is in
``eventflow.sources.jdbc`` and ``eventflow.sinks.jdbc``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.ids import content_id, short_id
from eventflow.functions.time import floor_millis, from_millis
from eventflow.session import run_dir
from eventflow.sinks.kept import KeptTable
from eventflow.sinks.topic import json_messages, write_landed
from eventflow.sources.tables import read_table

# Label that stands for a missing colour in the colour-count table.
NO_COLOUR = "没颜色"
VOTE_WINDOW_MS = 3_000
COPY = "id string, objtype int, createtime timestamp, color1 string, color2 string, license string"
DETECTION_FIELDS = ["objtype", "createtime", "color1", "color2", "license"]


def colour_votes(detections: DataFrame) -> DataFrame:
    """One vote per (object type, 3 s window): the colour of the window's first row.

    The first row is the least by (createtime, color1, color2, license), nulls
    first; a null colour votes for the missing-colour label.
    """
    first = F.min_by(F.col("color1"), F.struct(
        "createtime", F.col("color1").isNotNull(), "color1", F.col("color2").isNotNull(),
        "color2", F.col("license").isNotNull(), "license"))
    windows = (detections.groupBy("objtype", floor_millis(F.col("createtime"), VOTE_WINDOW_MS))
                         .agg(first.alias("color")))
    labelled = windows.select(F.coalesce("color", F.lit(NO_COLOUR)).alias("color"))
    return labelled.groupBy("color").agg(F.count(F.lit(1)).alias("votes"))


def upsert_counts(current: DataFrame, votes: DataFrame) -> DataFrame:
    """The colour table after the votes: counts replaced, new colours added.

    A voted colour keeps its id and takes its vote count; a new colour gets an
    id derived from the colour text, so a rerun yields the same ids; colours
    without votes stay as they are.
    """
    joined = current.join(votes, "color", "full_outer")
    return joined.select(
        F.coalesce(F.col("id"), short_id(F.col("color"))).alias("id"), "color",
        F.coalesce(F.col("votes"), F.col("count")).cast("bigint").alias("count"))


def colour_counts_upsert(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Count detections by colour, one vote per type and 3 s window, and merge the counts into the colour table.

    The colour table is at ``table``; it starts as the landed one.  Running the job
    again leaves the same table.
    """
    colours = KeptTable(table or run_dir(spark, "colour_counts"), "id string, color string, count bigint", ["color"])
    colours.start_with(read_table(spark, root, "color_counts"))
    detections = read_table(spark, root, "detections").select(*DETECTION_FIELDS)
    colours.merge(upsert_counts(colours.rows(spark), colour_votes(detections)))
    return colours.rows(spark).select("id", "color", "count")


COLOUR_COUNTS_UPSERT_SQL = """
WITH w AS (SELECT objtype, createtime // 3000 AS win,
             arg_min(coalesce(color1, '没颜色'),
                     (createtime, color1 IS NOT NULL, color1, color2 IS NOT NULL, color2,
                      license IS NOT NULL, license)) AS color
           FROM detections GROUP BY objtype, createtime // 3000)
, v AS (SELECT color, count(*) AS votes FROM w GROUP BY color)
SELECT coalesce(c.id, md5(to_json(struct_pack(c0 := v.color)))) AS id,
       coalesce(c.color, v.color) AS color,
       coalesce(v.votes, c.count)::BIGINT AS count
FROM color_counts c FULL OUTER JOIN v ON c.color = v.color
"""


def object_counts(detections: DataFrame) -> DataFrame:
    """Rows per object type, repeated rows included."""
    return detections.groupBy("objtype").agg(F.count(F.lit(1)).alias("n"))


def object_counts_from_db(spark: SparkSession, root: str) -> DataFrame:
    """Detections per object type, every stored row counted once."""
    return object_counts(read_table(spark, root, "detections").select("objtype"))


OBJECT_COUNTS_FROM_DB_SQL = "SELECT objtype, count(*) AS n FROM detections GROUP BY objtype"


def copy_rows(detections: DataFrame) -> DataFrame:
    """Distinct detections with typed times and an id computed from the row's values."""
    rid = content_id(*[F.col(c) for c in DETECTION_FIELDS])
    return (detections.select(rid.alias("id"), *DETECTION_FIELDS).dropDuplicates(["id"])
                      .select("id", "objtype", from_millis("createtime").alias("createtime"),
                              "color1", "color2", "license"))


def detections_db_copy(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge the detections into a target table keyed by replay-safe row ids; a second copy adds nothing."""
    target = KeptTable(table or run_dir(spark, "detections_copy"), COPY, ["id"])
    target.merge(copy_rows(read_table(spark, root, "detections").select(*DETECTION_FIELDS)))
    return target.rows(spark)


def detections_to_topic(spark: SparkSession, root: str) -> DataFrame:
    """Every detection row as one JSON message, written to a landed topic folder."""
    messages = json_messages(read_table(spark, root, "detections"), DETECTION_FIELDS)
    out = run_dir(spark, "detections_topic")
    write_landed(messages, out)
    return spark.read.text(out)


DETECTIONS_TO_TOPIC_SQL = """
SELECT to_json(json_object('objtype', objtype, 'createtime', createtime, 'color1', color1,
                           'color2', color2, 'license', license))::VARCHAR AS value
FROM detections
"""
