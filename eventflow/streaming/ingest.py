"""Landing raw feeds as typed tables: files and topic messages, exactly once.

An ingest job reads what has landed with a declared schema, sends rows that
do not fit it to a quarantine table, and writes the rest through the
exactly-once file sink.  Both outputs commit with the same micro-batch, so a
stop or crash at any point followed by a restart writes every input row once
in total.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StructType

from eventflow.sources.ride_archive import parse_rides
from eventflow.sources.tables import SCHEMAS
from eventflow.sources.topic import decode
from eventflow.streaming.core import StreamFolders, file_stream, folders, run_available, sink_table

# Columns a ride event can not do without; a row missing one is quarantined.
RIDE_REQUIRED = ("ride_id", "is_start", "event_ts", "start_lon", "start_lat", "end_lon",
                 "end_lat", "taxi_id", "driver_id", "arrival_ts")

# Fields a measurement message must carry to be landed.
MESSAGE_REQUIRED = ("msg_id", "source", "create_time", "arrival_ts")


def _typed(spark: SparkSession, paths: list[str], schema: StructType) -> DataFrame:
    """Read files as they were stored and cast to ``schema``; ``__ok`` tells whether a row fits.

    Files of one stored schema are read together.  A value that can't be cast
    becomes null and makes its row unfit; ``__raw`` keeps the stored row.
    """
    stored: dict[str, list[str]] = {}
    for path in paths:
        stored.setdefault(spark.read.parquet(path).schema.json(), []).append(path)
    parts = []
    for same in stored.values():
        rows = spark.read.parquet(*same)
        have = set(rows.columns)
        cols, ok = [], F.lit(True)
        for field in schema.fields:
            value = F.col(field.name).try_cast(field.dataType) if field.name in have else F.lit(None).cast(field.dataType)
            cols.append(value.alias(field.name))
            if field.name in RIDE_REQUIRED:
                ok = ok & value.isNotNull()
            if field.name in have and isinstance(field.dataType, IntegralType) \
                    and isinstance(rows.schema[field.name].dataType, NumericType):
                # A number with a fraction is cut off by the cast, not refused.
                ok = ok & (value.eqNullSafe(F.col(field.name)))
            elif field.name in have:
                ok = ok & (value.isNotNull() | F.col(field.name).isNull())
        parts.append(rows.select(*cols, F.to_json(F.struct(*rows.columns)).alias("__raw"), ok.alias("__ok")))
    return functools.reduce(DataFrame.unionByName, parts)


def _split_writer(schema: StructType, where: StreamFolders):
    """A micro-batch writer landing the rows of new files, or quarantining them, once per batch.

    Each batch is written to its own ``batch_id`` partition of both tables and
    a replayed batch overwrites only that partition, so retries never double.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        paths = [r.path for r in batch.select("path").distinct().collect()]
        if not paths:
            return
        tagged = _typed(batch.sparkSession, paths, schema).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        raw = F.col("__raw").alias("stored_row")
        for rows, path in ((tagged.filter("__ok").drop("__ok", "__raw"), where.output),
                           (tagged.filter("not __ok").select(*schema.fieldNames(), raw, "batch_id"),
                            where.side("quarantine"))):
            (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy("batch_id").parquet(path))
    return write


def ride_log_ingest(spark: SparkSession, source: str, base: str | None = None,
                    max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Land ride event files as a typed event table, every row exactly once.

    Rows are kept as they are (repeats, late rows and rows outside the city
    included).  A row missing a required value, or with one that does not fit
    its declared type, goes to the quarantine with the stored row as JSON.
    Returns (events, quarantine).
    """
    where = folders(spark, "ride_log_ingest", base)
    schema = SCHEMAS["ride_events"]
    files = file_stream(spark, source, "path string, modificationTime timestamp, length long, content binary",
                        fmt="binaryFile", max_files_per_trigger=max_files_per_trigger).select("path")
    spec = spark.createDataFrame([], schema).schema
    run_available(files.writeStream.foreachBatch(_split_writer(spec, where)), where)
    return (_table(spark, where.output, schema),
            _table(spark, where.side("quarantine"), f"{schema}, stored_row string"))


def ride_archive_ingest(spark: SparkSession, source: str, base: str | None = None,
                        max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Land the rides of text archives (see ``sources.ride_archive``), plain or gzipped, as a typed event table.

    Every line is landed once, repeats included; lines that don't fit the layout go
    to the quarantine with their text.  Returns (events, quarantine).
    """
    where = folders(spark, "ride_archive_ingest", base)

    def write(batch: DataFrame, batch_id: int) -> None:
        for rows, path in zip(parse_rides(batch), (where.output, where.side("quarantine")), strict=True):
            rows.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    lines = file_stream(spark, source, "value string", fmt="text", max_files_per_trigger=max_files_per_trigger)
    run_available(lines.writeStream.foreachBatch(write), where)
    return _table(spark, where.output, SCHEMAS["ride_events"]), _table(spark, where.side("quarantine"), "value string")


def _table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table written at ``path`` without its batch column; empty when none was."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    if not hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath):
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, batch_id bigint").parquet(path).drop("batch_id")


def topic_ingest(spark: SparkSession, messages: DataFrame, base: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Land measurement messages (a stream of JSON ``value`` strings) as a typed table.

    ``messages`` is a streaming DataFrame with a ``value`` column: a Kafka
    topic read from the earliest offset (``read_kafka_stream``) or a folder
    of landed message files (``message_files``).  Each message is parsed with
    the declared measurement schema; one that does not parse or lacks a
    required field goes to the quarantine.  A redelivered message (same
    ``msg_id``) is landed once, in whatever order and however late the copies
    come: the ids seen are kept in the state store, spread over all executors.
    Returns (table, quarantine).
    """
    where = folders(spark, "topic_ingest", base)
    schema = SCHEMAS["measurements"]
    spec = spark.createDataFrame([], schema).schema
    good, bad = decode(messages, spec, MESSAGE_REQUIRED)
    landed = good.dropDuplicates(["msg_id"])
    run_available(landed.writeStream.format("parquet").option("path", where.output), where)
    bad_folders = StreamFolders(where.side("quarantine"))
    run_available(bad.writeStream.format("parquet").option("path", bad_folders.output), bad_folders)
    return (sink_table(spark, where.output, spec),
            sink_table(spark, bad_folders.output, bad.schema))


def message_files(spark: SparkSession, source: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of messages landed as text files, one message per line."""
    return file_stream(spark, source, "value string", fmt="text",
                       max_files_per_trigger=max_files_per_trigger)
