"""Word counts over document texts: final counts and running counts in read order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.functions.text import words
from eventflow.operators.scan import running_scan
from eventflow.sources.tables import read_table

# Documents per bucket when a frequent word's occurrences are split over tasks.
DOC_BUCKET = 100


def word_counts(docs: DataFrame) -> DataFrame:
    """Occurrences per distinct word; combined map-side, so frequent words stay cheap."""
    tokens = docs.select(F.explode(words(F.col("text"))).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """Count words over all document texts, case kept."""
    return word_counts(read_table(spark, root, "documents").select("text"))


WORD_COUNT_SQL = """
WITH t AS (SELECT unnest(regexp_extract_all(text, '[A-Za-z0-9_]+')) AS word FROM documents)
SELECT word, count(*) AS n FROM t GROUP BY word
"""


def running_word_counts(docs: DataFrame) -> DataFrame:
    """Each token occurrence with the count of its word so far in (doc_id, pos) order."""
    tokens = docs.select("doc_id", F.posexplode(words(F.col("text"))).alias("pos0", "word"))
    tokens = tokens.withColumn("pos", (F.col("pos0") + 1).cast("int")).drop("pos0")
    bucket = F.floor(F.col("doc_id") / DOC_BUCKET).cast("bigint")
    counted = running_scan(tokens, ["word"], ["doc_id", "pos"], bucket, seq="running_n")
    return counted.select("doc_id", "pos", "word", "running_n")


def word_count_running(spark: SparkSession, root: str) -> DataFrame:
    """Running count of each word as the texts are read in doc_id order."""
    return running_word_counts(read_table(spark, root, "documents").select("doc_id", "text"))


WORD_COUNT_RUNNING_SQL = """
WITH t AS (SELECT doc_id, unnest(regexp_extract_all(text, '[A-Za-z0-9_]+')) AS word,
             unnest(range(1, len(regexp_extract_all(text, '[A-Za-z0-9_]+')) + 1)) AS pos
           FROM documents)
SELECT doc_id, CAST(pos AS INTEGER) AS pos, word,
       row_number() OVER (PARTITION BY word ORDER BY doc_id, pos) AS running_n
FROM t
"""
