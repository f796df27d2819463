"""The prefix tree of conversations against one built from the full texts."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from eventflow.llm import prefix_tree

SCHEMA = "conv_id long, turn int, role string, text string"


def _expected(rows: list[tuple], base=None, head=None) -> set:
    told = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            told[conv].append((turn is not None, turn or 0, role or "", text or ""))
    told = {c: [t[2:] for t in sorted(turns)] for c, turns in told.items()}
    if base:
        told = {c: told.get(base(c), [])[:head(c)] + turns[head(c):] for c, turns in told.items()}
    nodes = defaultdict(list)
    for c, turns in told.items():
        for d in range(len(turns) + 1):
            nodes[tuple(turns[:d])].append(c)
    found = set()
    for start, convs in nodes.items():
        below = [n for n in nodes if n[:len(start)] == start]
        ends = ",".join(str(c) for c in sorted(convs) if len(told[c]) == len(start))
        found.add((min(convs), len(start), min(nodes[start[:-1]]) if start else None, len(convs),
                   sum(len(n) == len(start) + 1 for n in below),
                   sum(not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in below) for n in below),
                   sum((len(nodes[n]) - 1) * len(n[-1][1].split()) for n in below if n),
                   hashlib.sha256(ends.encode()).hexdigest()))
    return found


def _rows(seed: int, convs: int) -> list[tuple]:
    # Made-up turns: few texts, so that conversations share beginnings; some null, some repeated.
    rng = random.Random(seed)
    return [(c - 5, rng.choice([None, t, t, t]), rng.choice(["user", "assistant", None]), rng.choice(["a b", "c", "", None]))
            for c in range(convs) for t in range(rng.choice([1, 2, 3, 6]))]


def test_equals_tree_of_full_texts(spark):
    rows = _rows(1, 40) + [(None, 0, "user", "nobody's")]
    found = prefix_tree.prefix_tree(spark.createDataFrame(rows, SCHEMA).withColumn("depth", F.lit("x")))
    assert {tuple(r) for r in found.collect()} == _expected(rows)


def test_branches_take_heads_of_every_length(spark):
    rows = _rows(2, 60)
    found = prefix_tree.prefix_tree(spark.createDataFrame(rows, SCHEMA), base=F.col("conv_id") - F.col("conv_id") % 7 + 1,
                                    head=F.abs("conv_id") % 5)

    def base(c):
        return c - (abs(c) % 7) * (1 if c >= 0 else -1) + 1

    assert {tuple(r) for r in found.collect()} == _expected(rows, base, lambda c: abs(c) % 5)


def test_fingerprints_continue_across_batches(spark):
    rows = [(c, t, "user", f"turn {t}") for c in (1, 2, 3) for t in range(50)] + [(3, 50, "user", "more")]
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        found = {tuple(r) for r in prefix_tree.prefix_tree(spark.createDataFrame(rows, SCHEMA)).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert found == _expected(rows)


def test_unequal_turns_of_equal_hash_are_noticed(spark):
    turns = spark.createDataFrame([("user", "a", 1, 1), ("user", "b", 1, 1)], "role string, text string, turn_a int, turn_b int")
    nodes = spark.createDataFrame([(1, 1)], "least int, most int")
    assert not prefix_tree._verified(turns, nodes)
    assert not prefix_tree._verified(turns.limit(1), spark.createDataFrame([(1, 2)], "least int, most int"))
    assert prefix_tree._verified(turns.limit(1), nodes)


def test_empty_table(spark):
    assert prefix_tree.prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0
