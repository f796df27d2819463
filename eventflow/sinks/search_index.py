"""Bulk index requests for a search index.

Each document becomes two lines of the bulk format: an ``index`` action
naming the document id, then the document.  Indexing by id makes a replay
overwrite the same documents.  The lines are written as text files, one per
partition, for a loader to post; a caller with a client library can instead
post each partition's lines from ``foreachPartition``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bulk_lines(docs: DataFrame, index: str, id_col: str = "id") -> DataFrame:
    """The action and source lines of each document, as one text column."""
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"),
                                         F.col(id_col).alias("_id")).alias("index")))
    source = F.to_json(F.struct(*[F.col(c) for c in docs.columns if c != id_col]))
    return docs.select(F.concat_ws("\n", action, source).alias("value"))


def write_bulk_requests(docs: DataFrame, path: str, index: str, id_col: str = "id") -> None:
    """Write the bulk request lines of ``docs`` as text files under ``path``, a new folder."""
    bulk_lines(docs, index, id_col).write.text(path)
