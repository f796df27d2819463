"""Join documents whose sets of word sequences are alike, and group what is linked.

Two documents are linked when the Jaccard similarity of their sets of distinct
5-word shingles reaches a threshold.  The join loses no link between different
texts and never writes out all pairs of a group of copies:

1. Documents with equal sets become one node of the link graph.
2. Sorted with rare shingles first, the sets of two linked nodes must share a
   shingle among their first ``n - ceil(t * n) + 1``.  Only those go into
   inverted lists.  Rarity is counted over all documents, by hash, so the lists
   stay short however many documents there are.  From a short list, pairs become candidates unless the
   positions in both sets or a comparison of bitmaps of the sets rule a link
   out.  A long list is searched by the bitmaps alone, from node to node, so it
   ties copies together without listing their pairs and leaves unlike nodes apart.
   Connected candidates form a group that no link leaves.
3. In each group a T-occurrence search finds the links: ``overlapping`` merges
   a query's short inverted lists with a heap and probes the long ones by
   binary search (DivideSkip).  Nodes already reached are not searched again,
   so thousands of near copies cost about one search each.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.components import connected_components
from eventflow.llm.storage import numbered, saved, tidy
from eventflow.llm.tokens import mix, shingle_sets, text_blocks

#: Weight of the logarithm in DivideSkip's choice of how many lists to probe.
MU = 0.0085
#: Counters of shingles stop at this value, and are added up in parts of this many.
MOST, PART = 65_535, 1 << 17


def node_of(shingles: np.ndarray) -> int:
    """An id that equal sets of shingles share."""
    return int(mix(np.add.reduce(mix(shingles), keepdims=True)
                   + np.uint64(len(shingles))).view(np.int64)[0])


def _least_overlap(a, b, t: Fraction):
    """The smallest overlap that gives sets of sizes a and b a similarity of t."""
    return -((-t.numerator * (a + b)) // (t.numerator + t.denominator))


def bitmap_of(shingles: np.ndarray) -> bytes:
    """The parity of how many shingles fall on each bit; one to two bits per shingle and up."""
    bits = max(64, 1 << (len(shingles) - 1).bit_length() + 1)
    return np.packbits(np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1,
                       bitorder="little").tobytes()


def may_be_linked(a: bytes, size_a: int, b: bytes, size_b: int, t: Fraction) -> bool:
    """Whether bitmaps allow a similarity of t: two sets differ in at least as many shingles as bits."""
    x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    n = min(len(x), len(y))
    x, y = (np.bitwise_xor.reduce(z.reshape(-1, n), axis=0) for z in (x, y))
    differ = int(np.bitwise_count(x ^ y).sum())
    return differ <= size_a + size_b - 2 * _least_overlap(size_a, size_b, t)


def maybe_links(bits: list[bytes], sizes: np.ndarray, t: Fraction) -> Iterator[tuple[int, int]]:
    """Links (set, seed) that connect all sets which chains of possible links (see ``may_be_linked``) connect.

    Sets already reached are not compared with each other.
    """
    widths = np.array([len(b) // 8 for b in bits])
    place, maps = np.zeros(len(bits), np.int64), {}
    for w in np.unique(widths).tolist():
        own = np.flatnonzero(widths == w)
        place[own] = np.arange(len(own))
        maps[w] = np.frombuffer(b"".join(bits[i] for i in own), np.uint64).reshape(-1, w)

    def near(queries, others, w, v):
        n = min(w, v)
        x, y = (np.bitwise_xor.reduce(maps[m][place[i]].reshape(len(i), -1, n), axis=1)
                for i, m in ((queries, w), (others, v)))
        a, b = sizes[queries][:, None], sizes[others]
        least = _least_overlap(a, b, t)
        differ = np.bitwise_count(x[:, None] ^ y).sum(axis=2, dtype=np.int64)
        return ((least <= np.minimum(a, b)) & (differ <= a + b - 2 * least)).any(axis=0)

    waiting = np.ones(len(bits), bool)
    for seed in range(len(bits)):
        if not waiting[seed]:
            continue
        waiting[seed] = False
        queries = [np.array([seed])]
        while queries:
            some = queries.pop()
            left = np.flatnonzero(waiting)
            left = left[(sizes[left] >= t * int(sizes[some].min())) & (sizes[left] * t <= int(sizes[some].max()))]
            for w in np.unique(widths[some]).tolist():
                asking = some[widths[some] == w]
                for v in np.unique(widths[left]).tolist():
                    others = left[widths[left] == v]
                    step = max(1, (1 << 21) // (len(others) * min(w, v)))
                    for first in range(0, len(asking), step):
                        others = others[waiting[others]]
                        if not len(others):
                            break
                        reached = others[near(asking[first:first + step], others, w, v)]
                        if len(reached):
                            waiting[reached] = False
                            queries.append(reached)
                            yield from ((other, seed) for other in reached.tolist())


def _maybe_linked(t: Fraction):
    def run(table: pa.Table) -> pa.Table:
        nodes = table["node"].to_numpy()
        found = np.array(list(maybe_links(table["bits"].to_pylist(), table["n"].to_numpy(), t)),
                         np.int64).reshape(-1, 2)
        return pa.table({"a": nodes[found[:, 0]], "b": nodes[found[:, 1]]})

    return run


def _allowed(t: Fraction):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("bits_a", "size_a", "bits_b", "size_b")),
                       strict=True)
            yield batch.select(["a", "b"]).filter(pa.array([may_be_linked(*r, t) for r in rows], pa.bool_()))

    return run


def overlapping(query: np.ndarray, tokens: np.ndarray, starts: np.ndarray, owners: np.ndarray,
                sizes: np.ndarray, t: Fraction) -> list[int]:
    """T-occurrence search: the indexed sets similar enough to ``query``.

    List i holds, sorted, the sets with shingle ``tokens[i]``:
    ``owners[starts[i]:starts[i + 1]]``.  A set of fewer than ``t * len(query)``
    shared shingles cannot be similar enough, so the longest lists, fewer than
    that, are left out of the merge, and only sets found often enough in the
    others are looked up in them.
    """
    at = np.minimum(np.searchsorted(tokens, query), len(tokens) - 1)
    at = at[tokens[at] == query]
    least = math.ceil(t * len(query))
    if len(at) < least:
        return []
    lengths = starts[at + 1] - starts[at]
    at = at[np.argsort(lengths, kind="stable")]
    long = min(least - 1, int(least / (MU * math.log2(max(2, lengths.max())) + 1)))
    cut = len(at) - long
    lists = [owners[a:b] for a, b in zip(starts[at].tolist(), starts[at + 1].tolist(), strict=True)]
    merged = heapq.merge(*(x.tolist() for x in lists[:cut]))
    counts = ((owner, sum(1 for _ in same)) for owner, same in groupby(merged))
    found = [(owner, n) for owner, n in counts if n >= least - long]
    if not found:
        return []
    ids = np.array([owner for owner, _ in found])
    shared = np.array([n for _, n in found])
    needed = _least_overlap(len(query), sizes[ids], t)
    for left, probed in zip(range(long, 0, -1), lists[cut:], strict=True):
        alive = shared + left >= needed
        if not alive.all():
            ids, shared, needed = ids[alive], shared[alive], needed[alive]
            if not len(ids):
                return []
        place = np.searchsorted(probed, ids)
        shared = shared + (probed[np.minimum(place, len(probed) - 1)] == ids)
    return ids[shared >= needed].tolist()


def group_links(sets: list[np.ndarray], t: Fraction) -> Iterator[tuple[int, int]]:
    """Links (set, seed) that connect exactly the sets which similarity connects."""
    sizes = np.array([len(s) for s in sets])
    waiting = np.ones(len(sets), bool)
    indexed = left = len(sets)
    index = None
    for seed in range(len(sets)):
        if not waiting[seed]:
            continue
        waiting[seed], left = False, left - 1
        queries = [seed]
        while queries and left:
            if index is None or 2 * left <= indexed:
                members = np.flatnonzero(waiting)
                flat = np.concatenate([sets[i] for i in members])
                order = np.argsort(flat, kind="stable")
                flat = flat[order]
                first = np.flatnonzero(np.r_[True, flat[1:] != flat[:-1]])
                index = (flat[first], np.r_[first, len(flat)],
                         np.repeat(members, sizes[members])[order])
                indexed = left
            for other in overlapping(sets[queries.pop()], *index, sizes, t):
                if waiting[other]:
                    waiting[other], left = False, left - 1
                    queries.append(other)
                    yield other, seed


def _described(length: int, counters: int):
    """Per document its size and node; per task how often shingles occur, counted by hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, pending, total, seen = np.zeros(counters, np.uint16), [], 0, set()

        def count():
            at, n = np.unique((np.concatenate(pending) % np.uint64(counters)).astype(np.uint32),
                              return_counts=True)
            counts[at] = np.minimum(counts[at] + n, MOST)
            pending.clear()

        for batch in batches:
            sizes, nodes, bits = [], [], []
            for _, data, offsets in text_blocks(batch.column("text")):
                for s in shingle_sets(data, offsets, length):
                    sizes.append(len(s))
                    nodes.append(node_of(s) if len(s) else None)
                    bits.append(bitmap_of(s) if len(s) else None)
                    if len(s) and nodes[-1] not in seen:
                        seen.add(nodes[-1])
                        pending.append(s)
                        total += len(s)
                        if total > 2_000_000:
                            count()
                            total, seen = 0, set()
            yield pa.record_batch({"kind": pa.array(np.zeros(len(sizes), np.int32)),
                                   "a": batch.column("doc_id").cast(pa.int64()),
                                   "b": pa.array(sizes, pa.int64()),
                                   "c": pa.array(nodes, pa.int64()),
                                   "bits": pa.array(bits, pa.binary())})
        if pending:
            count()
        for first in range(0, counters, PART) if counts.any() else ():
            packed = pa.compress(counts[first:first + PART].tobytes(), "zstd", asbytes=True)
            yield pa.record_batch({"kind": pa.array([1], pa.int32()), "a": pa.array([first], pa.int64()),
                                   "b": pa.nulls(1, pa.int64()), "c": pa.nulls(1, pa.int64()),
                                   "bits": pa.array([packed], pa.binary())})

    return run


def _added(counters: int):
    """Add up what all tasks counted in one part of the counters."""

    def run(table: pa.Table) -> pa.Table:
        first = table["a"][0].as_py()
        total = np.zeros(min(PART, counters - first), np.int64)
        for packed in table["bits"]:
            total += np.frombuffer(pa.decompress(packed.as_py(), 2 * len(total), "zstd"), np.uint16)
        return pa.table({"a": [first], "bits": pa.array([np.minimum(total, MOST).astype(np.uint16).tobytes()],
                                                        pa.binary())})

    return run


def _postings(length: int, t: Fraction, occurrences, buckets: int):
    """Inverted-list entries of each set's rarest shingles, packed by bucket of shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = occurrences.value
        seen, pending, total = set(), [], 0

        def packed():
            hashes = np.concatenate([p[0] for p in pending])
            sizes = np.array([len(p[0]) for p in pending])
            rest = np.empty((len(hashes), 3), np.int64)
            rest[:, 0] = np.repeat(np.array([p[1] for p in pending], np.int64), sizes)
            rest[:, 1] = np.repeat(np.array([p[2] for p in pending], np.int64), sizes)
            rest[:, 2] = np.arange(len(hashes)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            bucket = (hashes % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
            rows = [(k, order[a:b]) for k, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True)) if b > a]
            return pa.record_batch({
                "bucket": pa.array([k for k, _ in rows], pa.int32()),
                "shingles": pa.array([hashes[o].tobytes() for _, o in rows], pa.binary()),
                "nodes": pa.array([rest[o, 0].tobytes() for _, o in rows], pa.binary()),
                "places": pa.array([rest[o, 1:].astype(np.int32).tobytes() for _, o in rows],
                                   pa.binary())})

        for batch in batches:
            for _, data, offsets in text_blocks(batch.column("text")):
                for s in shingle_sets(data, offsets, length):
                    if not len(s) or (node := node_of(s)) in seen:
                        continue
                    seen.add(node)
                    wanted = len(s) - math.ceil(t * len(s)) + 1
                    often = counts[s % np.uint64(len(counts))]
                    first = s[np.argsort(often, kind="stable")[:wanted]]
                    pending.append((first, node, len(s)))
                    total += len(first)
                if total > 1_000_000:
                    yield packed()
                    pending, total = [], 0
        if pending:
            yield packed()

    return run


def _candidates(t: Fraction, short: int):
    """From the inverted lists of one bucket: pairs of nodes that may be linked, and long lists as they are.

    A long list is given as rows (list, node); its id is the same for all lists of the same nodes.
    """

    def run(table: pa.Table) -> pa.Table:
        read = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
        shingles, nodes = read("shingles", np.uint64), read("nodes", np.int64)
        places = read("places", np.int32).reshape(-1, 2)
        order = np.lexsort((nodes, shingles))
        shingles, nodes, places = shingles[order], nodes[order], places[order]
        new = np.r_[True, (shingles[1:] != shingles[:-1]) | (nodes[1:] != nodes[:-1])][:len(nodes)]
        shingles, nodes, places = shingles[new], nodes[new], places[new].astype(np.int64)
        starts = np.flatnonzero(np.r_[True, shingles[1:] != shingles[:-1]][:len(shingles)])
        lengths = np.diff(np.r_[starts, len(shingles)])
        rest = places[:, 0] - places[:, 1]
        pairs, lists = [np.zeros((0, 2), np.int64)], [np.zeros((0, 2), np.int64)]
        for n in np.unique(lengths[lengths > 1]).tolist():
            rows = starts[lengths == n][:, None] + np.arange(n)
            for gap in range(1, n) if n <= short else ():
                a, b = rows[:, :-gap].ravel(), rows[:, gap:].ravel()
                may = np.minimum(rest[a], rest[b]) >= _least_overlap(places[a, 0], places[b, 0], t)
                pairs.append(np.stack([nodes[a[may]], nodes[b[may]]], 1))
            if n > short:
                ids = np.array([node_of(nodes[row].view(np.uint64)) for row in rows])
                ids, one = np.unique(ids, return_index=True)
                lists.append(np.stack([np.repeat(ids, n), nodes[rows[one]].ravel()], 1))
        found = [np.unique(np.concatenate(pairs), axis=0), np.concatenate(lists)]
        both = np.concatenate(found)
        return pa.table({"a": both[:, 0], "b": both[:, 1],
                         "listed": np.repeat([False, True], [len(x) for x in found])})

    return run


def _linked(length: int, t: Fraction):
    """Search each group of candidates, whose rows arrive together, for its links."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links():
            ids = list(group)
            found = [(ids[a], ids[b]) for a, b in group_links(list(group.values()), t)]
            return pa.record_batch({"a": pa.array([a for a, _ in found], pa.int64()),
                                    "b": pa.array([b for _, b in found], pa.int64())})

        key, group = None, {}
        for batch in batches:
            keys = list(zip(*(batch.column(c).to_pylist() for c in ("component", "left", "right")),
                            strict=True))
            nodes = batch.column("node").to_pylist()
            for first, data, offsets in text_blocks(batch.column("text")):
                for i, s in enumerate(shingle_sets(data, offsets, length), first):
                    if keys[i] != key:
                        if len(group) > 1:
                            yield links()
                        key, group = keys[i], {}
                    if len(s) and node_of(s) == nodes[i]:
                        group[nodes[i]] = s
        if len(group) > 1:
            yield links()

    return run


def _only_likely(texts: DataFrame, members: DataFrame, words: int = 1 << 19) -> DataFrame:
    """The texts whose doc_id may be among ``members``, so that a join shuffles few others.

    A bitmap of hashed ids says which; it has ``words`` rows of 64 bits at most,
    however many members there are, and is therefore broadcast.
    """
    at = F.pmod(F.xxhash64("doc_id"), F.lit(64 * words))
    bits = members.select(at.alias("at")).groupBy(F.expr("at div 64").alias("word")) \
        .agg(F.bit_or(F.expr("shiftleft(1L, int(at % 64))")).alias("bits"))
    return texts.withColumn("at", at).withColumn("word", F.expr("at div 64")) \
        .join(F.broadcast(bits), "word").filter("getbit(bits, int(at % 64)) = 1") \
        .select("doc_id", "text")


def _dealt(rows: DataFrame, members: DataFrame, group: str, most: int) -> DataFrame:
    """Deal the nodes of each group to tasks, which ``group``, ``left`` and ``right`` name.

    ``members`` has each group's nodes with their sizes ``n``.  A group of more than
    ``most`` shingles goes out as pairs of blocks, so that any two nodes still meet.
    """
    blocks = members.groupBy(group).agg(F.ceil(F.sum("n") / most).cast("int").alias("blocks"))
    return rows.join(blocks, group) \
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .filter("blocks = 1 or block != other") \
        .withColumns({"left": F.least("block", "other"), "right": F.greatest("block", "other")})


def similar_documents(docs: DataFrame, threshold: float = 0.75, length: int = 5,
                      frequent: int = 1 << 22, short_list: int = 64,
                      group_shingles: int = 4_000_000) -> DataFrame:
    """Group documents that chains of similar documents connect.

    Reads ``doc_id`` and ``text`` and returns one row per document: doc_id,
    n_shingles (distinct shingles; a text of fewer than ``length`` words is
    one), component_id (the smallest doc_id reachable by links, itself
    included).  A null or blank text has no shingles, links with nothing and
    is its own component.  Repeated rows are repeated in the result.

    To tell rare shingles from frequent ones, their occurrences are added up in
    ``frequent`` counters by hash (8 MB at the default); shingles that share a
    counter change the work, not the result.  A group of candidates with more than ``group_shingles`` shingles
    is searched as pairs of blocks, each in its own task.
    """
    spark = docs.sparkSession
    t = Fraction(threshold).limit_denominator(10_000)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    described = saved(texts.mapInArrow(tidy(_described(length, frequent)), "kind int, a long, b long, c long, bits binary"),
                      "shingle_sets")
    rows = described.filter("kind = 0").selectExpr("a doc_id", "b n_shingles", "c node")
    parts = described.filter("kind = 1").select("a", "bits").groupBy("a") \
        .applyInArrow(_added(frequent), "a long, bits binary").toArrow().sort_by("a")
    counts = np.frombuffer(b"".join(parts["bits"].to_pylist()), np.uint16)
    common = spark.sparkContext.broadcast(counts)

    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    postings = texts.mapInArrow(tidy(_postings(length, t, common, buckets)),
                                "bucket int, shingles binary, nodes binary, places binary")
    found = saved(postings.groupBy("bucket")
                  .applyInArrow(_candidates(t, short_list), "a long, b long, listed boolean")
                  .distinct(), "candidate_pairs")
    common.destroy()
    bitmaps = described.filter("kind = 0 and c is not null").groupBy("c") \
        .agg(F.first("b").alias("size"), F.first("bits").alias("bits"))
    pairs = found.filter("not listed") \
        .join(bitmaps.toDF("a", "size_a", "bits_a"), "a").join(bitmaps.toDF("b", "size_b", "bits_b"), "b") \
        .mapInArrow(tidy(_allowed(t)), "a long, b long")
    listed = found.filter("listed").selectExpr("a list", "b node").join(bitmaps.toDF("node", "n", "bits"), "node")
    tied = _dealt(listed, listed, "list", group_shingles).select("list", "left", "right", "node", "n", "bits") \
        .groupBy("list", "left", "right").applyInArrow(_maybe_linked(t), "a long, b long")
    groups = connected_components(pairs.union(tied))

    one_each = rows.filter("node is not null").groupBy("node") \
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
    members = saved(one_each.join(groups, "node"), "candidate_groups")
    dealt = _dealt(_only_likely(texts, members).join(members, "doc_id"), members, "component", group_shingles)
    links = dealt.select("component", "left", "right", "node", "text").repartition("component", "left", "right") \
        .sortWithinPartitions("component", "left", "right") \
        .mapInArrow(tidy(_linked(length, t)), "a long, b long")
    linked = connected_components(links)

    labelled = saved(rows.join(linked, "node", "left")
                     .select("doc_id", "n_shingles", F.coalesce("component", "node").alias("root")),
                     "linked_documents")
    smallest = labelled.filter("root is not null").groupBy("root") \
        .agg(F.min("doc_id").alias("component_id"))
    return labelled.join(smallest, "root", "left") \
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def without_near_copies(docs: DataFrame, **options) -> DataFrame:
    """Keep one row, one with the smallest doc_id, of each group of similar documents.

    Rows are told apart by a number of their own, so a repeated row goes and a
    row without a doc_id is kept if no other of its group has one.  A null or
    blank text is similar to none and stays.  The rows to drop are written
    first: Spark then knows their size, and broadcasts them while they are few.
    """
    rows = numbered(docs)
    groups = similar_documents(rows.select(F.col("__row").alias("doc_id"), "text"), **options) \
        .select(F.col("doc_id").alias("__row"), F.col("component_id").alias("group"))
    members = saved(rows.select("__row", "doc_id").join(groups, "__row"), "grouped_rows")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__row"))
    kept = members.groupBy("group").agg(first.alias("first")).select("first.__row")
    dropped = saved(members.select("__row").join(kept, "__row", "left_anti"), "near_copies")
    return rows.join(dropped, "__row", "left_anti").select(*docs.columns)
