"""Keyed tables that batches keep up to date.

``KeptTable`` is a table with one row per key.  A batch hands in the rows that it
changed or added, each with its new values, under the batch's number.  They land
as one folder named for that number, so a batch that is replayed after a failure
replaces its own earlier attempt and leaves the table as it was.  The row with
the highest number is the current one.

A batch writes only what it changed.  Once ``FULL_EVERY`` batches have come in,
the next one writes the whole table, and from then on readers start there, so
reading takes a bounded number of folders.  Earlier folders stay as they are for
readers that still use them; remove them by the storage's own retention rule.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FULL_EVERY = 50
#: Number under which the first contents of a table land, before any batch.
FIRST = -1


def batch_numbers(spark: SparkSession, pattern: str) -> list[int]:
    """The numbers N of the folders ``.../name=N/...`` that match ``pattern``."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in files or [])


@dataclass(frozen=True)
class KeptTable:
    """The table at ``path`` with columns ``schema`` (Spark DDL), one row per ``keys``."""

    path: str
    schema: str
    keys: Sequence[str]

    def _folders(self, spark: SparkSession, before: int | None) -> tuple[int | None, list[int]]:
        """The latest number with the whole table, and the finished batches since, up to ``before``."""
        wanted = lambda found: [n for n in found if before is None or n < before]
        whole = wanted(batch_numbers(spark, f"{self.path}/from=*/_whole"))
        if not whole:
            return None, []
        return whole[-1], wanted(batch_numbers(spark, f"{self.path}/from={whole[-1]}/batch=*/_SUCCESS"))

    def rows(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The current rows, or those that the batches numbered below ``before`` left."""
        start, batches = self._folders(spark, before)
        if start is None:
            return spark.createDataFrame([], self.schema)
        base = f"{self.path}/from={start}"
        found = spark.read.schema(f"{self.schema}, batch int").option("basePath", base) \
            .parquet(*[f"{base}/batch={n}" for n in batches])
        names = [c for c in found.columns if c not in ("batch", *self.keys)]
        if len(batches) == 1:
            return found.drop("batch")
        latest = found.groupBy(*self.keys).agg(F.max_by(F.struct(*names), "batch").alias("row"))
        return latest.select(*[F.col(c) if c in self.keys else F.col(f"row.{c}") for c in found.columns if c != "batch"])

    def put(self, changed: DataFrame, batch: int) -> None:
        """Add ``changed`` (one row per key) as batch number ``batch``; rows with a known key replace the old ones."""
        spark = changed.sparkSession
        names = spark.createDataFrame([], self.schema).columns
        start, batches = self._folders(spark, batch)
        changed = changed.select(*names)
        if start is not None and len(batches) < FULL_EVERY:
            changed.write.mode("overwrite").parquet(f"{self.path}/from={start}/batch={batch}")
            return
        unchanged = self.rows(spark, batch).join(changed.select(*self.keys), [*self.keys], "left_anti")
        unchanged.select(*names).union(changed).write.mode("overwrite").parquet(f"{self.path}/from={batch}/batch={batch}")
        mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/from={batch}/_whole")
        mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(mark, True).close()

    def start_with(self, rows: DataFrame) -> None:
        """Fill the table with ``rows`` unless it exists."""
        if self._folders(rows.sparkSession, None)[0] is None:
            self.put(rows, FIRST)

    def merge(self, rows: DataFrame) -> None:
        """Add or replace ``rows`` (one per key) as the next batch; rows that are already so are not written again."""
        spark = rows.sparkSession
        _, batches = self._folders(spark, None)
        current = self.rows(spark)
        same = F.lit(True)
        for c in current.columns:
            same = same & F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}"))
        self.put(rows.alias("new").join(current.alias("old"), same, "left_anti"), max([FIRST, *batches]) + 1)
