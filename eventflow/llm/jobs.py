"""The corpus jobs over a folder of landed tables, one function (spark, root) each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm import (decontaminate, html_text, jaccard_join, language, mixing, quality, sharding,
                           text_rules, url_rules)
from eventflow.session import table_path

#: Hosts and paths to allow or block: (host, path, verdict).
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block")]
SHARDS = 24
#: Score from which a text counts as good.
GOOD = 0.7


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def held_out() -> Column:
    """One document in four, by its id, is kept from learning to measure accuracy on."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def language_model(documents: DataFrame) -> language.LanguageModel:
    """The language model, learned from the documents that are not held out."""
    return language.fit(documents.filter(~held_out()))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents connected by a Jaccard similarity of 0.75 or more of 5-word shingles."""
    return jaccard_join.similar_documents(_read(spark, root, "documents"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document's place in one of 24 shards of near equal bytes."""
    return sharding.sharded(_read(spark, root, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix with sources weighted 5, 2, 1 takes."""
    return mixing.repetitions(_read(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document."""
    docs = _read(spark, root, "documents")
    return language.identified(docs, language_model(docs)) \
        .select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Which pages the url rules allow."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judged(_read(spark, root, "pages").select("page_id", "url"), rules) \
        .select("page_id", "host", "path", "rule", "verdict")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats 13 or more words of a benchmark item."""
    found = decontaminate.contamination(_read(spark, root, "documents"), _read(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every page."""
    return html_text.extracted(_read(spark, root, "pages")) \
        .withColumn("n_chars", F.length("text").cast("long"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, learned from the labelled ones that are not held out."""
    docs = _read(spark, root, "documents")
    model = quality.fit(docs, _read(spark, root, "labels").filter(~held_out()))
    return quality.scored(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts they rest on."""
    return text_rules.judged(_read(spark, root, "documents"))
