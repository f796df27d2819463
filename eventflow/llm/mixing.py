"""Mix the sources of a corpus to target weights by repeating documents.

Everything is a DataFrame expression: one aggregate of words per source gives
each source a repetition rate; a document is then taken ``floor(rate)`` times,
and once more when a hash of its id falls below the remaining fraction.  The
hash needs no random state, so a rerun or a retried task takes the same copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def word_count(text: Column) -> Column:
    """Number of runs of characters other than white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float,
                   most: float) -> DataFrame:
    """Share out ``share`` times all words among the sources by weight.

    ``sizes`` has one row per source: source, source_size.  In code point order
    of the source (null last) the sources take the weights in turn, again and
    again.  No source gets more than ``most`` times its size; what that cuts
    off goes to the others by weight until no target is above.  Returns source,
    source_size, target.

    With the sources sorted by the level at which they fill up, running sums
    give at each source the level if all before it were full and no other.  The
    highest of these is the one at which everything is shared out.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_level = Window.orderBy("full_at", F.col("source").isNull(), "source")
    every = Window.partitionBy()
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = sizes \
        .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1)) \
        .withColumn("cap", F.col("source_size") * float(most)) \
        .withColumn("full_at", F.col("cap") / F.col("weight"))
    level = (F.sum("source_size").over(every) * float(share)
             - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) \
        / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    return weighed.withColumn("level", level).withColumn("level", F.max("level").over(every)) \
        .select("source", "source_size", F.least("cap", F.col("weight") * F.col("level")).alias("target"))


def _taken(docs: DataFrame, keep: Sequence[str], weights: Sequence[float], share: float, most: float,
           seed: int) -> DataFrame:
    """Columns ``keep`` of each row as ``row``, with the sizes and target of its source and its copies."""
    point = F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text"), F.lit(1 << 52)) / F.lit(float(1 << 52))
    sized = docs.select(F.struct(*keep).alias("row"), F.col("source").alias("of"), point.alias("point"),
                        word_count(F.col("text")).alias("size"))
    sizes = docs.groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("source_size"))
    rate = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(1.0))
    copies = F.floor(rate) + (F.col("point") < rate - F.floor(rate)).cast("int")
    return sized.join(source_targets(sizes, weights, share, most), F.col("of").eqNullSafe(F.col("source"))) \
        .select("row", "size", "source_size", "target", copies.cast("int").alias("copies"))


def repetitions(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                most: float = 2.0, seed: int = 17) -> DataFrame:
    """The number of times a mix takes every document.

    Reads ``doc_id``, ``text`` and ``source`` and returns doc_id, size (words in
    the text), source_size, target (both of its source) and copies.  Documents
    of the null source form a source of their own.  An empty document has size
    0 and is repeated like the others of its source; in a source without any
    words each is taken once.  Rows equal in doc_id and text are taken equally
    often.
    """
    return _taken(docs, ["doc_id"], weights, share, most, seed) \
        .select("row.doc_id", "size", "source_size", "target", "copies")


def mixed(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
          most: float = 2.0, seed: int = 17) -> DataFrame:
    """The mix itself: every document as often as its source's rate asks, with its own columns."""
    return _taken(docs, docs.columns, weights, share, most, seed).filter("copies > 0") \
        .select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
