"""Result tables in the folder the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eventflow.session import run_dir


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once as a table of this run of ``job`` and return that table."""
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
