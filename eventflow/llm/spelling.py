"""Groups of spelling variants: words of a corpus that differ by a single letter.

Two words are near if one inserted, deleted or replaced code point turns one into
the other.  The rarer of two near words is taken for a variant of the other one
when that is at least twice as frequent.

Near words agree everywhere but within a few letters.  Each word is filed once
for every stretch of three letters, under everything outside that stretch, so
that near words meet in a small group.  Inside the groups, padded matrices of
code points are compared a block of pairs at a time: the edit is a single one if
common prefix and common suffix together reach the longer length minus one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventflow.llm.storage import saved

LETTERS = r"[A-Za-zÀ-ÿ]+"
#: Least length and frequency of the words that are compared.
MIN_LENGTH, MIN_COUNT = 5, 3
#: Letters in which the words of a group may differ, rows compared in one task, pairs compared at once.
STRETCH, ROWS_PER_TASK, PAIRS_AT_ONCE = 3, 50_000, 1 << 17

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def words(docs: DataFrame) -> DataFrame:
    """Every run of letters of every whole text (doc_id, word), with only A-Z lower-cased."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("run"))
    lowered = F.when(F.lower("run") == F.col("run"), F.col("run")) \
        .otherwise(F.translate("run", _CAPITALS, _CAPITALS.lower()))
    return runs.select("doc_id", lowered.alias("word"))


def _files(word: Column) -> Column:
    """Hashes of (longer length, stretch, what lies outside the stretch), for each group that ``word`` may meet others in."""
    def outside(longer: Column, at: Column) -> Column:
        after = F.greatest(longer - at - STRETCH, F.lit(0))
        return F.struct(longer.alias("longer"), at.alias("at"), F.xxhash64(
            longer, at, F.substring(word, F.lit(1), at), F.right(word, after)).alias("file"))

    def stretches(longer: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), longer - 1, F.lit(STRETCH)), lambda at: outside(longer, at))

    return F.flatten(F.transform(F.array(F.length(word), F.length(word) + 1), stretches))


def _matrix(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of words by row, padded to the longest, and their lengths."""
    lengths = pc.utf8_length(rows).to_numpy(zero_copy_only=False).astype(np.int64)
    points = np.frombuffer("".join(rows.to_pylist()).encode("utf-32-le"), np.uint32)
    table = np.zeros((len(rows), int(lengths.max(initial=0)) + 1), np.uint32)
    starts = np.cumsum(lengths) - lengths
    table[np.repeat(np.arange(len(rows)), lengths), np.arange(len(points)) - np.repeat(starts, lengths)] = points
    return table, lengths


def _common(table: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Length of the common beginning of rows ``a`` and ``b``, ``most`` at the most."""
    differ = table[a] != table[b]
    return np.minimum(np.where(differ.any(axis=1), differ.argmax(axis=1), table.shape[1]), most)


def _pairs(sizes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Blocks of all pairs (i < j) inside consecutive groups of the given sizes."""
    ends = np.repeat(np.cumsum(sizes), sizes)
    rows = np.arange(len(ends))
    partners = ends - rows - 1
    done = np.cumsum(partners)
    at = 0
    while at < len(rows):
        end = max(at + 1, int(np.searchsorted(done, (done[at - 1] if at else 0) + PAIRS_AT_ONCE, "right")))
        left = np.repeat(rows[at:end], partners[at:end])
        first = np.repeat(np.cumsum(partners[at:end]) - partners[at:end], partners[at:end])
        yield left, left + 1 + np.arange(len(left)) - first
        at = end


def _near(rows: pa.Table) -> pa.Table:
    """Both directions of each near pair among rows (word, n, longer, at, file)."""
    rows = rows.combine_chunks().sort_by("file")
    texts = rows.column("word").combine_chunks()
    texts = texts.chunk(0) if isinstance(texts, pa.ChunkedArray) else texts
    table, lengths = _matrix(texts)
    backwards = np.zeros_like(table)
    owner, place = np.nonzero(np.arange(table.shape[1]) < lengths[:, None])
    backwards[owner, lengths[owner] - 1 - place] = table[owner, place]
    longer, at, file = (rows.column(c).to_numpy() for c in ("longer", "at", "file"))
    cuts = np.flatnonzero(np.r_[True, file[1:] != file[:-1]])
    found = []
    for a, b in _pairs(np.diff(np.r_[cuts, len(file)])):
        # Two words of the shorter length meet again in the groups of their own length.
        ok = (np.maximum(lengths[a], lengths[b]) == longer[a]) & (longer[a] == longer[b])
        a, b = a[ok], b[ok]
        least = np.minimum(lengths[a], lengths[b])
        prefix, suffix = _common(table, a, b, least), _common(backwards, a, b, least)
        # An edit that could be at several letters counts where the words first differ.
        single = (prefix < longer[a]) & (prefix + suffix >= longer[a] - 1) & (prefix // STRETCH * STRETCH == at[a])
        found.append(np.stack([a[single], b[single]]))
    a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    one, other = pa.array(np.r_[a, b]), pa.array(np.r_[b, a])
    n = rows.column("n")
    return pa.table({"word": texts.take(one), "near": texts.take(other), "near_n": n.take(other)})


def near_words(counted: DataFrame) -> DataFrame:
    """All ordered pairs (word, near, near_n) of near words in a table of distinct words (word, n)."""
    filed = saved(counted.select("word", "n", F.explode(_files(F.col("word"))).alias("f"))
                  .select("word", "n", "f.*"), "filed_words")
    tasks = filed.count() // ROWS_PER_TASK + 1
    return filed.groupBy(F.pmod("file", F.lit(tasks))).applyInArrow(_near, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """Follow (word, form) to the last form: each round doubles the length of the way covered."""
    roots = saved(forms.select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = saved(roots.join(ahead, "root", "left")
                       .select("word", F.coalesce("further", "root").alias("root"), "further"), "spelling_roots")
        roots = longer.select("word", "root")
        if longer.filter("further is not null").isEmpty():
            return roots


def variants(found: DataFrame) -> DataFrame:
    """Group the spelling variants among the words of ``found`` (a row per occurrence, column ``word``).

    Compares the distinct words of at least ``MIN_LENGTH`` code points that occur
    at least ``MIN_COUNT`` times.  Returns one row for each: word, ``form`` (its
    most frequent near word, the first in code-point order among equals, if at
    least twice as frequent; else null), ``root`` (the last form reached from the
    word, or itself), ``n``, ``n_near`` (near words) and ``form_n``.  Null words
    are ignored; an empty table gives no rows.
    """
    counted = saved(found.filter(F.length("word") >= MIN_LENGTH).groupBy("word").agg(F.count("*").alias("n"))
                    .filter(F.col("n") >= MIN_COUNT), "counted_words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form")))
    near = near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    formed = -F.col("best.order") >= 2 * F.col("n")
    forms = saved(counted.join(near, "word", "left").select(
        "word", F.when(formed, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(formed, -F.col("best.order")).alias("form_n")), "spelling_forms")
    roots = _roots(forms.filter("form is not null"))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
