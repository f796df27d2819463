"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two columns of comparable ids; direction and repeats do not
    matter.  Returns (node, component), without nodes that have no link to
    another node.

    Large-star and small-star steps alternate until the links stop changing:
    each step points a node's neighbours at the smallest of them, so every
    component turns into a star around its smallest node after a number of
    rounds that grows with the logarithm of its size.  A step is an aggregate
    and a join on the node, which Spark can split for a node with very many
    links; no list of neighbours is ever built.
    """
    a, b = links.columns[:2]
    edges = saved(links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
                  .filter("hi > lo").distinct(), "components")
    before = None
    while True:
        both = edges.select("hi", "lo").union(edges.select("lo", "hi")).toDF("node", "other")
        smallest = both.groupBy("node").agg(F.min("other").alias("low")) \
            .select("node", F.least("node", "low").alias("low"))
        large = both.join(smallest, "node").filter("other > node") \
            .select(F.col("other").alias("hi"), F.col("low").alias("lo")).distinct()
        lower = large.groupBy("hi").agg(F.min("lo").alias("low"))
        small = large.join(lower, "hi") \
            .select(F.explode(F.array(F.struct("hi", F.col("low").alias("lo")),
                                      F.struct(F.col("lo").alias("hi"), F.col("low").alias("lo"))))
                    .alias("e")).select("e.*").filter("hi > lo").distinct()
        edges = saved(small, "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")) \
        .union(edges.select("lo", "lo")).distinct()
