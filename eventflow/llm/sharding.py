"""Cut a corpus into shards of equal bytes with a k-d tree over document metadata.

The tree splits its widest dimension at the weighted median again and again
until every leaf holds the target bytes.  Medians come from histograms that
Spark sums over all rows of a level at once; each pass narrows the bin that
holds the median, so the driver only ever sees bin totals.  The finished tree
is a handful of comparisons that any task can apply to a row by itself.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.llm.storage import saved

#: A row's key in a dimension: its coordinate, then a hash that orders equal coordinates.
COORDINATE_BITS, HASH_BITS, BIN_BITS = 18, 30, 12
DIMENSIONS = ("size", "source", "lang", "doc_id")


@dataclass
class Node:
    """A leaf with its shard number, or a cut of one dimension into two subtrees."""

    first: int
    count: int
    dimension: str | None = None
    cut: int = 0
    below: Node | None = None
    above: Node | None = None


def _measures(docs: DataFrame) -> dict[str, Column]:
    """The metadata dimensions as numbers; a missing column or value is 0."""
    text = F.col("text")
    have = set(docs.columns)
    named = {c: F.crc32(F.col(c).cast("string")).cast("double") for c in ("source", "lang") if c in have}
    return {"size": F.log2(F.octet_length(text).cast("double") + 8), "doc_id": F.col("doc_id").cast("double"),
            **named}


def _with_keys(docs: DataFrame) -> DataFrame:
    """Add to each row its key in every dimension, scaled over the whole table."""
    measures = {k: F.coalesce(v, F.lit(0.0)) for k, v in _measures(docs).items()}
    extent = docs.agg(*[f(v).alias(f"{f.__name__}_{k}") for k, v in measures.items() for f in (F.min, F.max)]) \
        .first()
    tie = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << HASH_BITS))
    keys = {}
    for name, value in measures.items():
        low, high = extent[f"min_{name}"] or 0.0, extent[f"max_{name}"] or 0.0
        step = ((1 << COORDINATE_BITS) - 1) / (high - low) if high > low else 0.0
        keys[f"__key_{name}"] = F.floor((value - low) * step).cast("long") * (1 << HASH_BITS) + tie
    return docs.withColumns(keys)


def _place(tree: Node, leaf_value) -> Column:
    if tree.dimension is None:
        return F.lit(leaf_value(tree))
    return F.when(F.col(f"__key_{tree.dimension}") < tree.cut, _place(tree.below, leaf_value)) \
        .otherwise(_place(tree.above, leaf_value))


def _leaves(tree: Node) -> list[Node]:
    return [tree] if tree.dimension is None else _leaves(tree.below) + _leaves(tree.above)


def build_tree(rows: DataFrame, shards: int) -> Node:
    """Split rows (``size`` and keys) into ``shards`` leaves of equal bytes."""
    names = [c.removeprefix("__key_") for c in rows.columns if c.startswith("__key_")]
    root = Node(0, shards)
    while open_nodes := {n.first: n for n in _leaves(root) if n.count > 1}:
        node = _place(root, lambda n: n.first)
        placed = rows.withColumn("node", node).filter(F.col("node").isin(list(open_nodes)))
        spans = {r.node: r for r in placed.groupBy("node").agg(
            F.sum("size").alias("total"),
            *[(F.max(f"__key_{n}") - F.min(f"__key_{n}")).alias(n) for n in names]).collect()}
        search = {}
        for first, n in open_nodes.items():
            span = spans.get(first)
            n.dimension = max(names, key=lambda name: span[name]) if span else names[0]
            search[first] = [0, 0, (span.total if span else 0) * (n.count // 2) / n.count]
        shift = COORDINATE_BITS + HASH_BITS
        while shift:
            shift -= BIN_BITS
            key = F.lit(None).cast("long")
            low = F.lit(None).cast("long")
            for first, n in open_nodes.items():
                here = F.col("node") == first
                key = F.when(here, F.col(f"__key_{n.dimension}")).otherwise(key)
                low = F.when(here, F.lit(search[first][0])).otherwise(low)
            bins = placed.select("node", "size", F.shiftright(key - low, shift).alias("bin")) \
                .filter(F.col("bin").between(0, (1 << BIN_BITS) - 1)) \
                .groupBy("node", "bin").agg(F.sum("size").alias("size")).toArrow().to_pandas()
            for first, part in bins.sort_values("bin").groupby("node"):
                state = search[first]
                upto = state[1] + np.cumsum(part["size"].to_numpy())
                at = min(int(np.searchsorted(upto, state[2])), len(upto) - 1)
                before = int(upto[at - 1]) if at else state[1]
                state[0] += int(part["bin"].iloc[at]) << shift
                if shift == 0 and upto[at] - state[2] < state[2] - before:
                    state[0] += 1
                state[1] = before
        for first, n in open_nodes.items():
            half = n.count // 2
            n.cut = search[first][0]
            n.below, n.above = Node(n.first, half), Node(n.first + half, n.count - half)
    return root


def sharded(docs: DataFrame, shards: int | None = None, target_bytes: int = 256 << 20,
            slot_rows: int = 50_000) -> DataFrame:
    """Add to every document its size, text_crc32, shard and slot.

    Reads ``doc_id`` and ``text``, and ``source`` and ``lang`` where present.
    A document's size is its UTF-8 bytes plus 8 (null: 8); ``shards`` leaves,
    or as many as ``target_bytes`` each asks for, get sizes as equal as whole
    documents allow.  Slots number a shard's rows from 0 without gaps.  Rows
    that are equal in doc_id and text share a shard.  Columns of these names
    are replaced.  An empty table stays empty.

    Slots come from counts per bucket of about ``slot_rows`` rows, so no task
    numbers a whole shard.
    """
    own = [c for c in docs.columns if c not in ("size", "text_crc32", "shard", "slot")]
    sized = _with_keys(docs.select(*own)) \
        .withColumn("size", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8) \
        .withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit(""))))
    keys = saved(sized.select("size", *[c for c in sized.columns if c.startswith("__key_")]), "shard_keys")
    total, rows = keys.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    shards = shards or max(1, -(-total // target_bytes))
    tree = build_tree(keys, shards)
    buckets = rows // (shards * slot_rows) + 1
    placed = sized.withColumn("shard", _place(tree, lambda n: n.first).cast("int")) \
        .withColumn("__bucket", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(buckets))) \
        .drop(*[c for c in sized.columns if c.startswith("__key_")])
    counts = placed.groupBy("shard", "__bucket").agg(F.count("*").alias("__rows"))
    earlier = Window.partitionBy("shard").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "__bucket", F.coalesce(F.sum("__rows").over(earlier), F.lit(0))
                            .alias("__offset"))
    order = Window.partitionBy("shard", "__bucket").orderBy("doc_id", "text_crc32")
    return placed.withColumn("__place", F.row_number().over(order) - 1) \
        .join(offsets, ["shard", "__bucket"]) \
        .select(*own, "size", "text_crc32", "shard", (F.col("__offset") + F.col("__place")).alias("slot"))
