"""The tree of shared beginnings of conversations, for training on each beginning once.

Conversations may branch off others: they take their first turns from a base
conversation and go on with their own.  They are never put together as text.  The
fingerprint of a sequence of turns is a polynomial of its turns' hashes modulo
2**64, in two lanes.  Fingerprints combine: that of a base's head and that of an
own suffix, moved to its place, give that of the rebuilt conversation.  A node of
the tree is a group of equal fingerprints.

Equality is then verified, not assumed.  All members of a group must come from
the same parent group by equal turns, and the texts that turns with equal hashes
refer to must be equal.  If that ever fails, everything is hashed anew.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.llm.mixing import word_count
from eventflow.llm.storage import saved

_U64 = np.uint64
#: Bases of the two lanes of the fingerprint: odd, so that their powers can be undone.
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
#: Ids written into one piece of a list at most.
_IDS_AT_ONCE = 4096

_PREFIXES = "conv_id long, pos long, turn_a long, turn_b long, sum_a long, sum_b long, n_words long"
_MEMBERS = ("conv_id long, depth long, length long, turn_a long, turn_b long, at_a long, at_b long, "
            "before_a long, before_b long, n_words long")


def _powers(base: int, exponents: np.ndarray) -> np.ndarray:
    """``base`` to each exponent modulo 2**64; exponents may be negative."""
    found, square = np.ones(len(exponents), _U64), np.where(exponents < 0, _U64(pow(base, -1, 1 << 64)), _U64(base))
    left = np.abs(exponents)
    while left.any():
        found = np.where(left & 1, found * square, found)
        square, left = square * square, left >> 1
    return found


def _column(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).to_numpy(zero_copy_only=False)


def _prefix_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the turns of sorted conversations, and fingerprint every beginning of each."""
    last, count, carried = None, 0, (_U64(0), _U64(0))
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = _column(batch, "conv_id")
        firsts = np.flatnonzero(np.r_[last is None or ids[0] != last, ids[1:] != ids[:-1]])
        starts = np.repeat(np.r_[0, firsts], np.diff(np.r_[0, firsts, len(ids)]))
        goes_on = np.arange(len(ids)) < (firsts[0] if len(firsts) else len(ids))
        pos = np.arange(len(ids)) - starts + 1 + np.where(goes_on, count, 0)
        sums = []
        for lane, base in enumerate(_BASES):
            turns = _column(batch, ("turn_a", "turn_b")[lane]).view(_U64)
            total = np.r_[_U64(0), np.cumsum(turns * _powers(base, pos), dtype=_U64)]
            sums.append(total[1:] - total[starts] + np.where(goes_on, carried[lane], _U64(0)))
        last, count, carried = ids[-1], int(pos[-1]), (sums[0][-1], sums[1][-1])
        yield pa.record_batch({"conv_id": batch.column("conv_id"), "pos": pa.array(pos, pa.int64()),
                               "turn_a": batch.column("turn_a"), "turn_b": batch.column("turn_b"),
                               "sum_a": pa.array(sums[0].view(np.int64)), "sum_b": pa.array(sums[1].view(np.int64)),
                               "n_words": batch.column("n_words")})


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Place own turns behind their base's head: fingerprints of the rebuilt conversations up to each turn."""
    for batch in batches:
        pos, skipped, head = (_column(batch, c) for c in ("pos", "skipped", "head"))
        depth = pos - skipped + head
        out = {"conv_id": batch.column("conv_id"), "depth": pa.array(depth, pa.int64()), "length": batch.column("length"),
               "turn_a": batch.column("turn_a"), "turn_b": batch.column("turn_b")}
        for lane, base in zip("ab", _BASES, strict=True):
            total, own_head, base_head, turn = (_column(batch, f"{c}_{lane}").view(_U64)
                                                for c in ("sum", "skipped", "head", "turn"))
            here = base_head + (total - own_head) * _powers(base, head - skipped)
            out[f"at_{lane}"] = pa.array(here.view(np.int64))
            out[f"before_{lane}"] = pa.array((here - turn * _powers(base, depth)).view(np.int64))
        names = [field.split()[0] for field in _MEMBERS.split(", ")]
        yield pa.record_batch(out | {"n_words": batch.column("n_words")}).select(names)


def _numbered(turns: DataFrame, seed: int) -> DataFrame:
    hashed = [F.xxhash64(F.lit(seed + lane), "role", "text").alias(f"turn_{x}") for lane, x in enumerate("ab")]
    rows = turns.withColumns({"n_words": word_count(F.col("text"))}).repartition("conv_id") \
        .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    return saved(rows.select("conv_id", *hashed, "n_words").mapInArrow(_prefix_sums, _PREFIXES), "conversation_prefixes")


def _rebuilt(prefixes: DataFrame, base: Column, head: Column) -> DataFrame:
    """A row for every beginning of every rebuilt conversation, the empty one included."""
    sums = F.struct("pos", "sum_a", "sum_b")
    own = prefixes.withColumn("head", head).groupBy("conv_id").agg(
        F.max("pos").alias("n_own"), F.first("head").alias("head"),
        F.max(F.when(F.col("pos") <= F.col("head"), sums)).alias("skipped"))
    asked = own.withColumn("base", base)
    heads = prefixes.select(F.col("conv_id").alias("base"), *prefixes.columns[1:])
    taken = saved(asked.filter("head > 0").join(heads, "base").filter("pos <= head")
                  .select("conv_id", *prefixes.columns[1:]), "conversation_heads")
    used = taken.groupBy("conv_id").agg(F.max(sums).alias("taken"))
    nothing = F.struct(*[F.lit(0).cast("long").alias(c) for c in ("pos", "sum_a", "sum_b")])
    plans = asked.join(used, "conv_id", "left").select(
        "conv_id", F.coalesce("skipped", nothing).alias("skip"), F.coalesce("taken", nothing).alias("take"),
        F.greatest(F.col("n_own") - F.col("head"), F.lit(0)).alias("n_rest"))
    length = (F.col("take.pos") + F.col("n_rest")).alias("length")
    placed = [F.col("skip.pos").alias("skipped"), F.col("skip.sum_a").alias("skipped_a"),
              F.col("skip.sum_b").alias("skipped_b"), F.col("take.pos").alias("head"),
              F.col("take.sum_a").alias("head_a"), F.col("take.sum_b").alias("head_b")]
    zero = F.lit(0).cast("long")
    rest = prefixes.join(plans, "conv_id").filter("pos > skip.pos").select(*prefixes.columns, length, *placed)
    start = taken.join(plans, "conv_id").select(*prefixes.columns, length, *[zero.alias(c) for c in (
        "skipped", "skipped_a", "skipped_b", "head", "head_a", "head_b")])
    roots = plans.select("conv_id", zero.alias("depth"), length, *[zero.alias(c) for c in (
        "turn_a", "turn_b", "at_a", "at_b", "before_a", "before_b", "n_words")])
    return saved(rest.union(start).mapInArrow(_members, _MEMBERS).union(roots), "conversation_beginnings")


def _verified(turns: DataFrame, nodes: DataFrame) -> bool:
    """Whether equal fingerprints mean equal turns: those of a node's members, and the texts they refer to."""
    if not nodes.filter("least != most").isEmpty():
        return False
    said = F.struct("role", "text")
    return turns.groupBy("turn_a", "turn_b").agg(F.min(said).alias("least"), F.max(said).alias("most")) \
        .filter("least != most").isEmpty()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's list of ids, from its sorted pieces."""
    node, digest = None, None
    for batch in batches:
        done = []
        for top, depth, ids in zip(*(batch.column(c).to_pylist() for c in ("top", "depth", "ids")), strict=True):
            if (top, depth) != node:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (top, depth), hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(ids.encode())
        if done:
            yield pa.record_batch([pa.array(c) for c in zip(*done, strict=True)], ["top", "depth", "ends_sha256"])
    if node:
        yield pa.record_batch([pa.array([x]) for x in (*node, digest.hexdigest())], ["top", "depth", "ends_sha256"])


def _ends(paths: DataFrame) -> DataFrame:
    pieces = paths.filter("depth = length").groupBy("top", "depth", F.floor(F.col("conv_id") / _IDS_AT_ONCE).alias("piece")) \
        .agg(F.concat_ws(",", F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string"))).alias("ids"))
    return pieces.repartition("top", "depth").sortWithinPartitions("top", "depth", "piece") \
        .select("top", "depth", "ids").mapInArrow(_digests, "top long, depth long, ends_sha256 string")


def prefix_tree(conversations: DataFrame, base: Column | None = None, head: Column | None = None) -> DataFrame:
    """The tree of the beginnings that conversations (conv_id, turn, role, text) share.

    A conversation is its turns in order of ``turn`` (nulls first, then by role and
    text); a null role or text is empty.  With ``base`` and ``head``, expressions
    over ``conv_id``, it is rebuilt first: ``head`` turns of the conversation
    ``base`` (all if it has fewer, none if there is no such conversation), then its
    own turns after the first ``head``.

    Each distinct beginning is a node; the root is the empty one.  Returns per node:
    ``conv_id`` (smallest conversation that starts so), ``depth`` (turns),
    ``parent_conv_id`` (null for the root), ``n_convs`` (conversations that start so),
    ``n_children``, ``n_leaves`` (childless nodes at or below it), ``saved_tokens``
    (words that need no second training at or below it: those of each node's last
    turn, once for every further conversation) and ``ends_sha256`` (digest of the
    ids, ascending, of the conversations that end here).

    Rows without a conv_id belong to no conversation and are left out; repeated
    rows are turns like others; other columns don't matter.  An empty table has no
    tree.  One list of ids is digested in one task, as a stream.
    """
    turns = conversations.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    seed = 1
    while True:
        members = _rebuilt(_numbered(turns, seed), F.lit(None).cast("long") if base is None else base,
                           F.lit(0) if head is None else head)
        link = F.struct("turn_a", "turn_b", "before_a", "before_b")
        nodes = saved(members.groupBy("depth", "at_a", "at_b").agg(
            F.min("conv_id").alias("top"), F.count("*").alias("n_convs"), F.max("n_words").alias("node_words"),
            F.count_if(F.col("depth") == F.col("length")).alias("n_ends"), F.min(link).alias("least"),
            F.max(link).alias("most")), "conversation_nodes")
        hashed = [F.xxhash64(F.lit(seed + lane), "role", "text").alias(f"turn_{x}") for lane, x in enumerate("ab")]
        if _verified(turns.select("role", "text", *hashed), nodes):
            break
        seed += 2

    # Every node belongs to its smallest conversation, which passes its values up its own path.
    paths = saved(members.select("conv_id", "depth", "length", "at_a", "at_b")
                  .join(nodes.drop("least", "most"), ["depth", "at_a", "at_b"])
                  .withColumn("own", F.col("top") == F.col("conv_id"))
                  .drop("at_a", "at_b"), "conversation_paths")
    path = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    spared = F.when(F.col("own"), (F.col("n_convs") - 1) * F.col("node_words")).otherwise(0)
    leaf = F.when(F.col("own") & (F.col("n_ends") == F.col("n_convs")), 1).otherwise(0)
    summed = paths.select(
        "top", "depth", "own", "n_convs", F.sum(spared).over(path).alias("spared"), F.sum(leaf).over(path).alias("leaves"),
        F.coalesce(F.lag("own").over(path), F.lit(False)).alias("next_own"), F.lead("top").over(path).alias("parent"))
    tree = summed.groupBy("top", "depth").agg(
        F.max(F.when(F.col("own"), F.col("parent"))).alias("parent_conv_id"), F.max("n_convs").alias("n_convs"),
        F.count_if("next_own").alias("n_children"), F.sum("leaves").alias("n_leaves"),
        F.sum("spared").alias("saved_tokens"))
    return tree.join(_ends(paths), ["top", "depth"], "left").select(
        F.col("top").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
