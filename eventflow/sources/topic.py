"""Reading messages from a topic and decoding them with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_kafka_stream(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Stream a Kafka topic from the earliest offset when no position is committed."""
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("startingOffsets", "earliest").load()
            .select(F.col("value").cast("string").alias("value")))


def decode(messages: DataFrame, schema: StructType, required: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Parse JSON ``value`` into typed columns; unparsable messages go to a quarantine.

    A message is quarantined when it is not a JSON object of the schema's
    types, when a field is present but not of its declared type, or when one
    of ``required`` is missing.
    """
    parsed = messages.withColumn("__r", F.from_json("value", schema, {"mode": "PERMISSIVE"}))
    given = F.from_json("value", "map<string, string>")
    parsed = parsed.withColumn("__given", given)
    ok = F.col("__r").isNotNull() & F.col("__given").isNotNull()
    for name in schema.fieldNames():
        ok = ok & (F.col(f"__r.{name}").isNotNull() | F.try_element_at("__given", F.lit(name)).isNull())
    for name in required:
        ok = ok & F.col(f"__r.{name}").isNotNull()
    good = parsed.filter(ok).select("__r.*")
    bad = parsed.filter(~ok).select("value")
    return good, bad
