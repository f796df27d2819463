"""Running file-fed streams to the end of their input, restartably.

A streaming job here reads landed files as a Structured Streaming source,
keeps its progress and operator state in a checkpoint, and writes through an
exactly-once sink.  Each run uses ``Trigger.AvailableNow``: it processes what
has landed, then stops; the next run with the same folders resumes from the
checkpoint, so a stop, a crash or a redeploy between runs loses and repeats
nothing.

Event-time operators only release a window or fire a timer once the
watermark passes it, and a watermark only moves when rows arrive.  When the
input is complete, :func:`close_input` lands one marker row whose event time
is :data:`END_OF_INPUT` in a control folder that the job owns; the job unions
that folder into its stream, the watermark jumps past every open window and
timer, and everything still held in state is emitted.  The marker is removed
right after the watermark, before any stateful operator.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from eventflow.session import run_dir

# Event time of the end-of-input marker: later than any real event.
END_OF_INPUT = "2999-01-01 00:00:00"


def end_of_input() -> F.Column:
    return F.lit(END_OF_INPUT).cast("timestamp")


@dataclass(frozen=True)
class StreamFolders:
    """Folders of one streaming job below the shared root.

    ``checkpoint`` holds offsets, commits and state; ``output`` the sink
    table; ``control`` the end-of-input marker; ``side`` any side outputs.
    Reusing the same folders resumes the job where it stopped.
    """

    base: str

    @property
    def checkpoint(self) -> str:
        return f"{self.base}/checkpoint"

    @property
    def output(self) -> str:
        return f"{self.base}/output"

    @property
    def control(self) -> str:
        return f"{self.base}/control"

    def side(self, name: str) -> str:
        return f"{self.base}/side/{name}"


def folders(spark: SparkSession, job: str, base: str | None = None) -> StreamFolders:
    """Folders of ``job``: those under ``base`` to resume, else a fresh set."""
    return StreamFolders(base.rstrip("/") if base else run_dir(spark, job))


def file_stream(spark: SparkSession, source: str, schema: StructType | str,
                fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files landing in ``source``, read with a declared schema."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source)


def _ensure_control(spark: SparkSession, control: str, time_col: str) -> None:
    # An empty table with the marker's schema, so the control stream can start
    # before any marker has landed.
    if not _exists(spark, control):
        (spark.createDataFrame([], f"{time_col} timestamp")
              .write.mode("ignore").parquet(control))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def with_watermark(prepared: DataFrame, where: StreamFolders, time_col: str,
                   delay: str) -> DataFrame:
    """Add the end-of-input control stream to ``prepared``, then set the watermark.

    ``prepared`` is the data stream after its row filters and projections,
    with ``time_col`` as a timestamp.  The marker joins after those filters
    (a filter can not drop it), passes the watermark and is dropped at once.
    """
    spark = prepared.sparkSession
    _ensure_control(spark, where.control, time_col)
    marks = spark.readStream.schema(prepared.schema).parquet(where.control)
    stream = prepared.unionByName(marks).withWatermark(time_col, delay)
    # The filter names the event-time column, so it stays above the watermark.
    return stream.filter(F.col(time_col) < end_of_input())


def close_input(spark: SparkSession, where: StreamFolders, time_col: str) -> None:
    """Declare the input complete: land the end-of-input marker for the job."""
    _ensure_control(spark, where.control, time_col)
    (spark.range(1).select(end_of_input().alias(time_col))
          .write.mode("append").parquet(where.control))


def require_open(spark: SparkSession, where: StreamFolders) -> None:
    """Refuse to resume a job whose input was declared complete.

    Its watermark has passed every possible event time, so all new rows would
    be dropped as late.
    """
    if _exists(spark, f"{where.base}/closed"):
        raise RuntimeError(f"the input of the job in {where.base} was closed; start it in a new folder")


def mark_closed(spark: SparkSession, where: StreamFolders) -> None:
    """Note that the job has emitted everything and can't take more rows."""
    spark.range(1).write.mode("overwrite").parquet(f"{where.base}/closed")


def run_available(writer: DataStreamWriter, where: StreamFolders,
                  name: str | None = None) -> StreamingQuery:
    """Process everything landed so far from the checkpoint on, then stop."""
    if name:
        writer = writer.queryName(name)
    query = (writer.option("checkpointLocation", where.checkpoint)
                   .trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def sink_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The table a file sink wrote at ``path``; empty (with ``schema``) before any batch."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
