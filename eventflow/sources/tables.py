"""Typed readers for the landed event tables.

Every reader takes the folder holding the tables and returns a plain
DataFrame; callers select columns and filter, and Spark pushes both into the
Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventflow.session import table_path

# Declared schemas of the landed tables (Spark DDL).  Reading with a declared
# schema keeps a job's types fixed whatever a writer put in the files.
SCHEMAS = {
    "measurements": "msg_id bigint, source string, code string, create_time bigint, "
                    "data bigint, arrival_ts timestamp",
    "ride_events": "ride_id bigint, is_start boolean, event_ts timestamp, start_lon float, "
                   "start_lat float, end_lon float, end_lat float, passenger_cnt smallint, "
                   "taxi_id bigint, driver_id bigint, arrival_ts timestamp",
    "car_log": "line string",
    "rack_events": "rack_id int, machine_name string, kind string, temperature double, "
                   "voltage double, event_ts timestamp",
    "footfall": "id string, catchtime bigint, zone string, type string, count int",
    "detections": "objtype int, createtime bigint, color1 string, color2 string, license string",
    "color_counts": "id string, color string, count bigint",
    "edits": "edit_id bigint, ts timestamp, user string, title string, byte_diff int, "
             "is_minor boolean, comment string",
    "customer_updates": "customer_id bigint, ts timestamp, payload string",
    "trades": "trade_id bigint, customer_id bigint, ts timestamp, payload string",
    "sightings": "id string, name string, catchtime bigint",
    "watch_list": "id string, name string, listed_ts timestamp, reason string",
    "car_readings": "reading_id bigint, car_id bigint, ts timestamp, speed float, arrival_ts timestamp",
    "detection_feed": "detection_id bigint, objtype int, createtime bigint, color1 string, color2 string, "
                      "arrival_ts timestamp",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
