"""Find test passages inside training documents with a positional inverted index.

Documents are read in blocks.  For each block a task stores where every word
occurs (an inverted index with positions) and looks up phrases of the test
items in it: the posting list of a phrase's rarest word, shifted back by the
word's place in the phrase, is intersected with the shifted lists of the next
rarest words until none is left or the phrase is found.  The index is
partitioned by document, so postings are never shuffled, and a very frequent
word only makes its own block's list longer.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.storage import by_value, numbered, saved, tidy
from eventflow.llm.tokens import ALPHANUMERIC, text_blocks, words

MATCHES = "doc_id long, n_words long, starts array<int>, ends array<int>, items array<string>"


@dataclass
class Phrases:
    """Distinct phrases of one length: word hashes by row, and the items that hold each."""

    words: np.ndarray
    items: list[list[str]]


def phrases_of(item_ids: list, texts: pa.Array, length: int) -> list[Phrases]:
    """Every window of ``length`` words of the items; a shorter item is one window."""
    by_size: dict[int, dict[bytes, tuple[np.ndarray, set]]] = {}
    for first, data, offsets in text_blocks(texts):
        found = words(data, offsets, ALPHANUMERIC)
        for i, (a, b) in enumerate(zip(found.bounds[:-1], found.bounds[1:], strict=True), first):
            size = min(length, b - a)
            for at in range(a, b - size + 1) if size else ():
                window = found.hashes[at:at + size]
                entry = by_size.setdefault(int(size), {}).setdefault(window.tobytes(), (window, set()))
                if item_ids[i] is not None:
                    entry[1].add(str(item_ids[i]))
    return [Phrases(np.array([w for w, _ in group.values()]), [sorted(x) for _, x in group.values()])
            for _, group in sorted(by_size.items())]


class PositionalIndex:
    """Where each word of a run of texts occurs, as one sorted posting list per word."""

    def __init__(self, hashes: np.ndarray, bounds: np.ndarray):
        order = np.argsort(hashes, kind="stable")
        ordered = hashes[order]
        first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][:len(ordered)])
        self.terms, self.starts, self.positions = ordered[first], np.r_[first, len(ordered)], order
        self.term_at = np.empty(len(hashes), np.int64)
        self.term_at[order] = np.repeat(np.arange(len(first)), np.diff(self.starts))
        self.keys = self.term_at[order] * (len(hashes) + 1) + order
        self.text_end = np.repeat(bounds[1:], np.diff(bounds))

    def phrase_starts(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase, first position) of each exact occurrence inside one text."""
        n, none = len(self.text_end), np.zeros(0, np.int64)
        if not n or not len(phrases):
            return none, none
        term = np.minimum(np.searchsorted(self.terms, phrases), len(self.terms) - 1)
        here = np.flatnonzero((self.terms[term] == phrases).all(axis=1))
        term = term[here]
        lengths = self.starts[term + 1] - self.starts[term]
        rarest_first = np.argsort(lengths, axis=1, kind="stable")
        rows = np.arange(len(here))
        lead = rarest_first[:, 0]
        sizes = lengths[rows, lead]
        which = np.repeat(rows, sizes)
        listed = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        starts = self.positions[self.starts[term[which, lead[which]]] + listed] - lead[which]
        fits = (starts >= 0) & (starts < n)
        which, starts = which[fits], starts[fits]
        fits = starts + phrases.shape[1] <= self.text_end[starts]
        which, starts = which[fits], starts[fits]
        for k in range(1, phrases.shape[1]):
            place = rarest_first[which, k]
            wanted = term[which, place] * (n + 1) + starts + place
            at = np.minimum(np.searchsorted(self.keys, wanted), n - 1)
            fits = self.keys[at] == wanted
            which, starts = which[fits], starts[fits]
            if not len(which):
                break
        return here[which], starts

    def near(self, terms: np.ndarray, reach: int) -> np.ndarray:
        """Positions of the rarest term with every other one at most ``reach`` words away in its text."""
        n = len(self.text_end)
        at = np.minimum(np.searchsorted(self.terms, terms), max(0, len(self.terms) - 1))
        if not n or not len(terms) or (self.terms[at] != terms).any():
            return np.zeros(0, np.int64)
        at = at[np.argsort(self.starts[at + 1] - self.starts[at], kind="stable")]
        found = self.positions[self.starts[at[0]]:self.starts[at[0] + 1]]
        for other in at[1:]:
            listed = self.positions[self.starts[other]:self.starts[other + 1]]
            after = np.searchsorted(listed, found)
            close = np.zeros(len(found), bool)
            for neighbour in (after - 1, after):
                inside = (neighbour >= 0) & (neighbour < len(listed))
                p = listed[np.clip(neighbour, 0, len(listed) - 1)]
                close |= inside & (abs(p - found) <= reach) & (self.text_end[p] == self.text_end[found])
            found = found[close]
        return found


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join overlapping and touching spans."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(ends[order]) if len(ends) else ends
    new = np.r_[True, starts[1:] > ends[:-1]][:len(starts)]
    last = np.r_[new[1:], True][:len(starts)]
    return starts[new], ends[last]


def _matches(phrases):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = pickle.loads(phrases.value)
        for batch in batches:
            sizes, begins, stops, items = [], [], [], []
            for _, data, offsets in text_blocks(batch.column("text")):
                found = words(data, offsets, ALPHANUMERIC)
                index = PositionalIndex(found.hashes, found.bounds)
                hits = [(g, *index.phrase_starts(g.words)) for g in groups]
                at = np.concatenate([s for _, _, s in hits] or [np.zeros(0, np.int64)])
                width = np.concatenate([np.full(len(s), g.words.shape[1]) for g, _, s in hits]
                                       or [np.zeros(0, np.int64)])
                names = [g.items[p] for g, which, _ in hits for p in which.tolist()]
                text = np.searchsorted(found.bounds, at, "right") - 1
                order = np.argsort(text, kind="stable")
                cuts = np.searchsorted(text[order], np.arange(len(offsets)))
                sizes += np.diff(found.bounds).tolist()
                for i, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True)):
                    own = order[a:b]
                    s, e = merged(at[own], at[own] + width[own])
                    begins.append(s - found.bounds[i])
                    stops.append(e - found.bounds[i])
                    items.append(sorted({x for j in own.tolist() for x in names[j]}))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").cast(pa.int64()), "n_words": pa.array(sizes, pa.int64()),
                "starts": pa.array(begins, pa.list_(pa.int32())),
                "ends": pa.array(stops, pa.list_(pa.int32())),
                "items": pa.array(items, pa.list_(pa.string()))})

    return run


def _united(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the spans that several passes found in one document."""
    for batch in batches:
        spans = [merged(np.array(s, np.int64), np.array(e, np.int64)) for s, e in
                 zip(batch.column("starts").to_pylist(), batch.column("ends").to_pylist(), strict=True)]
        yield pa.record_batch({
            "doc_id": batch.column("doc_id"), "n_words": batch.column("n_words"),
            "starts": pa.array([s for s, _ in spans], pa.list_(pa.int32())),
            "ends": pa.array([e for _, e in spans], pa.list_(pa.int32())),
            "items": batch.column("items")})


def find_passages(docs: DataFrame, items: DataFrame, length: int = 13,
                  pass_bytes: int = 16 << 20) -> DataFrame:
    """Mark the words of each document that repeat ``length`` consecutive words of a test item.

    Reads ``doc_id`` and ``text`` of documents, ``item_id`` and ``text`` of
    items.  Words are runs of letters, digits and characters beyond ASCII,
    without regard to ASCII case.  An item of fewer words is matched whole; an
    item without words matches nothing.  Returns per document: doc_id, n_words,
    starts and ends (word positions of the covered spans, in order and apart),
    items (ids of the matched items as sorted strings).  A null text has no
    words, and an item without an id still covers words.

    Items travel to the tasks in parts of about ``pass_bytes`` of text.  A set
    of items beyond that takes one pass over the documents for each part, and
    the passes are merged by row, whatever its doc_id.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    items = items.select("item_id", "text").filter("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // pass_bytes + 1
    part = F.pmod(F.xxhash64("text"), F.lit(parts))
    if parts > 1:
        rows = numbered(texts)
        texts = rows.select(F.col("__row").alias("doc_id"), "text")
    passes = []
    for k in range(parts):
        own = items.filter(part == k).toArrow()
        phrases = phrases_of(own["item_id"].to_pylist(), own["text"], length)
        passes.append(texts.mapInArrow(tidy(_matches(by_value(spark, phrases))), MATCHES))
    if parts == 1:
        return passes[0]
    found = passes[0]
    for more in passes[1:]:
        found = found.union(more)
    united = found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), F.flatten(F.collect_list("starts")).alias("starts"),
        F.flatten(F.collect_list("ends")).alias("ends"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")) \
        .mapInArrow(_united, MATCHES)
    return united.withColumnRenamed("doc_id", "__row") \
        .join(rows.select("__row", F.col("doc_id").cast("long")), "__row") \
        .select("doc_id", "n_words", "starts", "ends", "items")


def contamination(docs: DataFrame, items: DataFrame, length: int = 13, share: int = 20) -> DataFrame:
    """How much of each document repeats test items, and whether that contaminates it.

    Returns doc_id, n_words, n_hit (words inside matched passages), n_items,
    items and contaminated: true when at least one word in ``share`` is hit.
    """
    covered = F.aggregate(F.zip_with("ends", "starts", lambda e, s: e - s), F.lit(0).cast("long"),
                          lambda total, n: total + n)
    return find_passages(docs, items, length).select(
        "doc_id", "n_words", covered.alias("n_hit"), F.size("items").cast("long").alias("n_items"), "items") \
        .withColumn("contaminated", (F.col("n_hit") > 0) & (share * F.col("n_hit") >= F.col("n_words")))


def without_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """Drop the documents that test items contaminate, each row by its own text.

    The rows to drop are written first: Spark then knows their size, and
    broadcasts them while they are few.
    """
    rows = numbered(docs)
    found = contamination(rows.select(F.col("__row").alias("doc_id"), "text"), items, **options)
    bad = saved(found.filter("contaminated").select(F.col("doc_id").alias("__row")), "contaminated_rows")
    return rows.join(bad, "__row", "left_anti").select(*docs.columns)
