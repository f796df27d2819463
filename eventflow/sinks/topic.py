"""Messages for a topic: JSON encoding and writers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def json_messages(df: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """One ``value`` per row: a JSON object of ``fields``, nulls written as JSON null."""
    cols = list(fields or df.columns)
    return df.select(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("value"))


def write_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish ``value`` (and ``key`` when present) to a Kafka topic."""
    (messages.write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("topic", topic).save())


def write_landed(messages: DataFrame, path: str) -> None:
    """Land messages as text files, one per line, in a new folder for a file-fed topic."""
    messages.select("value").write.text(path)
