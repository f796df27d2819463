"""What steps of a job share: tables in the cluster's folder, and values sent to all tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.session import run_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: a lost executor costs no recomputation of what came
    before, and later steps all see the same rows.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame) -> DataFrame:
    """``df`` written once with a number per row, ``__row``.

    It tells rows apart whose other columns are null or equal, and stays the
    same however often the table is read.
    """
    return saved(df.withColumn("__row", F.monotonically_increasing_id()), "numbered_rows")


def by_value(spark: SparkSession, value) -> Broadcast:
    """Broadcast ``value`` pickled with its classes; tasks read it with ``pickle.loads``."""
    return spark.sparkContext.broadcast(cloudpickle.dumps(value))


def tidy(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``run`` for ``mapInArrow``, handing freed memory back to the system when a task ends.

    Python workers live on between tasks.  What an idle one still holds of its last
    task would be missing to the executor's other work.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from run(batches)
        finally:
            pa.default_memory_pool().release_unused()
            trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
            if trim:
                trim(0)

    return task
