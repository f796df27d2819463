"""Prepare a text corpus for training, from landed documents to shards.

Each stage takes (spark, docs, root), with ``root`` the folder of landed
tables, and returns the documents that go on.  ``run`` writes every stage's
result to the shared folder before the next one reads it, so a lost executor
never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventflow.llm import decontaminate, jaccard_join, jobs, language, mixing, sharding
from eventflow.llm.storage import saved
from eventflow.session import table_path


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose language can't be told."""
    return language.with_known_language(docs, jobs.language_model(docs))


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard_join.without_near_copies(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that repeat passages of the benchmark."""
    return decontaminate.without_contaminated(docs, spark.read.parquet(table_path(root, "benchmark")))


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents until sources have their target weights."""
    return mixing.mixed(docs)


def shards(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Give every document a shard and a slot."""
    return sharding.sharded(docs, jobs.SHARDS)


STAGES = [("language", known_language), ("near_copies", one_of_each), ("benchmark", without_benchmarks),
          ("mix", mixed_sources), ("shards", shards)]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(table_path(root, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), f"corpus_{name}")
    return docs
