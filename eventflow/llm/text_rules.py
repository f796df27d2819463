"""Quality rules for texts: plain counts, and how far a text strays from its language.

Two histograms describe a text: the share of its characters in each character
class, and the share of its words that are each of the commonest words of a
language.  References for both are learned from the corpus itself.  A text whose
histogram lies further from the reference of the nearest language than a limit,
by Jensen-Shannon distance (0: equal, 1: nothing shared), is rejected: shouted
text, symbol soup, tables and word lists.

Short texts have rough histograms, so each comparison asks for a least number of
words.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventflow.llm.storage import by_value, saved
from eventflow.llm.tokens import ALPHANUMERIC, SPACED, mix, sequences, text_blocks, words

#: Least number of words, and highest share of words in repeated three-word windows.
MIN_WORDS, MOST_REPEATED = 50, 0.5
#: Words that a language needs in the corpus to serve as a reference.
MIN_REFERENCE = 1_000
#: Character classes: white space, letters and digits, capitals, sentence marks, other signs.
CLASSES = 5
#: Distances beyond which a text is rejected, and words needed to compare common words.
CHARACTER_LIMIT, WORD_LIMIT, WORDS_TO_COMPARE = 0.13, 0.39, 100

_SPACE, _LETTER, _CAPITAL, _MARK, _SIGN = range(CLASSES)
_CLASS = np.full(256, _SIGN, np.uint8)
_CLASS[[9, 10, 11, 12, 13, 32]] = _SPACE
_CLASS[97:123] = _CLASS[48:58] = _CLASS[128:] = _LETTER
_CLASS[65:91] = _CAPITAL
_CLASS[[ord(c) for c in ".,;:'\"-()?"]] = _MARK
_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True
_IN_LINE = np.ones(256, bool)
_IN_LINE[ord("\n")] = False

_MEASURES = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
             "classes array<double>, language string, word_distance double")


def _between(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set from each bound to the next."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return np.diff(sums[bounds])


def _repeats(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash, whether its owner has it earlier, and whether its owner has it more than once."""
    keys = mix(hashes ^ mix(owners.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    earlier, shared = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    earlier[order[1:][same]] = True
    shared[order[:-1][same]] = True
    return earlier, earlier | shared


def counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The plain counts of each text of a block."""
    found = words(data, offsets, fold_case=False)
    texts = np.arange(len(offsets) - 1)
    n_words = np.diff(found.bounds)
    repeated = np.zeros(len(found.hashes), bool)
    if len(found.hashes) > 2:
        owners = np.repeat(texts, n_words)
        whole = np.flatnonzero(owners[2:] == owners[:-2])
        again = whole[_repeats(sequences(found.hashes, 3)[whole], owners[whole])[1]]
        for step in range(3):
            repeated[again + step] = True
    lines = words(data, offsets, of=_IN_LINE, fold_case=False)
    owners = np.repeat(texts, np.diff(lines.bounds))
    said = np.searchsorted(found.starts, lines.ends) > np.searchsorted(found.starts, lines.starts)
    copies = np.zeros(len(lines.hashes), bool)
    copies[said] = _repeats(lines.hashes[said], owners[said])[0]
    return {"n_words": n_words, "word_chars": _between(SPACED[data] & ((data & 0xC0) != 0x80), offsets),
            "n_symbols": _between(_SYMBOL[data], offsets), "n_dup_lines": _between(copies, lines.bounds),
            "n_repeat_words": _between(repeated, found.bounds)}


def _distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of each row of ``p`` to ``q``, in bits."""
    middle = (p + q) / 2

    def gain(x):
        return np.where(x > 0, x * np.log2(np.where(x > 0, x, 1) / np.where(middle > 0, middle, 1)), 0).sum(axis=-1)

    return np.sqrt(np.clip((gain(p) + gain(q)) / 2, 0, 1))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch.column("lang").dictionary_encode()
        codes = languages.indices.to_numpy(zero_copy_only=False)
        for first, data, offsets in text_blocks(batch.column("text")):
            found = words(data, offsets, ALPHANUMERIC)
            of = np.repeat(codes[first:first + len(offsets) - 1], np.diff(found.bounds))
            for code in np.unique(of):
                distinct, n = np.unique(found.hashes[of == code], return_counts=True)
                yield pa.record_batch({"lang": pa.repeat(languages.dictionary[int(code)], len(n)),
                                       "word": pa.array(distinct.view(np.int64)), "n": pa.array(n, pa.int64())})


def common_words(docs: DataFrame, most: int = 50) -> dict[str, tuple[np.ndarray, np.ndarray]]:
    """The hashes of the ``most`` commonest words of every language, and their shares of all its words.

    Counted over all rows with a text and ``lang``, or over all texts as one language if no row has ``lang``.
    Languages of fewer than ``MIN_REFERENCE`` words are left out.
    """
    rows = docs.filter("text is not null").select(F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"), "text")
    totals = saved(rows.mapInArrow(_word_counts, "lang string, word long, n long").groupBy("lang", "word")
                   .agg(F.sum("n").alias("n")), "word_counts")
    sizes = {r.lang: r.n for r in totals.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    sizes = {lang: n for lang, n in sizes.items() if n >= MIN_REFERENCE and (lang or len(sizes) == 1)}
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    found: dict[str, list] = {lang: [] for lang in sizes}
    for r in totals.filter(F.col("lang").isin([*sizes])).withColumn("rank", rank).filter(F.col("rank") <= most).collect():
        found[r.lang].append((r.word, r.n / sizes[r.lang]))
    return {lang: (np.array([w for w, _ in top], np.int64).view(np.uint64), np.array([s for _, s in top]))
            for lang, top in found.items()}


def _measure(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = pickle.loads(shared.value)
        languages = sorted(common)
        known = np.unique(np.concatenate([common[x][0] for x in languages] or [np.zeros(0, np.uint64)]))
        places = [np.searchsorted(known, common[x][0]) for x in languages]
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column("text")):
                texts, n = np.arange(len(offsets) - 1), len(offsets) - 1
                found = words(data, offsets, ALPHANUMERIC)
                place = np.searchsorted(known, found.hashes)
                hit = np.flatnonzero(known[np.minimum(place, len(known) - 1)] == found.hashes) if len(known) else []
                owners = np.repeat(texts, np.diff(found.bounds))
                table = np.bincount(owners[hit] * len(known) + place[hit], minlength=n * len(known)).reshape(n, -1) \
                    / np.maximum(1, np.diff(found.bounds))[:, None] if len(hit) else np.zeros((n, len(known)))
                far = np.ones((n, len(languages) or 1))
                for i, x in enumerate(languages):
                    own, usual = table[:, places[i]], common[x][1]
                    far[:, i] = _distance(np.c_[own, 1 - own.sum(axis=1)], np.r_[usual, max(0.0, 1 - usual.sum())])
                nearest = far.argmin(axis=1)
                chars = (data & 0xC0) != 0x80
                kinds = np.bincount((np.repeat(texts, np.diff(offsets)) * CLASSES + _CLASS[data])[chars],
                                    minlength=n * CLASSES).reshape(n, CLASSES)
                shares = kinds / np.maximum(1, kinds.sum(axis=1))[:, None]
                columns = {"doc_id": batch.column("doc_id")[first:first + n].cast(pa.int64())}
                columns |= {name: pa.array(x, pa.int64()) for name, x in counts(data, offsets).items()}
                yield pa.record_batch(columns | {
                    "classes": pa.array(list(shares), pa.list_(pa.float64())),
                    "language": pa.array([languages[i] if languages else "" for i in nearest], pa.string()),
                    "word_distance": pa.array(far[texts, nearest], pa.float64(), mask=np.full(n, not languages))})

    return run


def _js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two arrays of shares, in bits."""
    def gain(a: Column, b: Column) -> Column:
        parts = F.zip_with(a, b, lambda x, y: F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0))
        return F.aggregate(parts, F.lit(0.0), lambda total, x: total + x)

    return F.sqrt(F.greatest(F.lit(0.0), (gain(p, q) + gain(q, p)) / 2))


def judged(docs: DataFrame) -> DataFrame:
    """Judge every whole text of ``docs`` (columns doc_id, text and lang) by its counts and histograms.

    Returns one row per row of ``docs``:

    - ``n_words``: runs of characters other than white space; ``word_chars``: their characters;
    - ``n_symbols``: characters of ``#*$%&|<>``;
    - ``n_dup_lines``: lines with a word that equal an earlier line of the text;
    - ``n_repeat_words``: words inside a three-word window that the text has more than once;
    - ``base_failed``: too few words, or too many of them repeated;
    - ``character_distance``, ``word_distance``: distance to the nearest language;
    - ``kept``: neither failed nor too far from every language.

    Without a reference (see ``common_words``) the distances are null and only the counts decide.
    ``lang`` serves only to learn the common words of each language.  The typical
    share of each character class is its median over the texts nearest to that
    language, so a minority of odd texts does not move it.  A null text counts as
    empty and fails; a null doc_id stays null; repeated rows are judged each.
    """
    shared = by_value(docs.sparkSession, common_words(docs))
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    measured = saved(docs.select("doc_id", "text").mapInArrow(_measure(shared), _MEASURES)
                     .withColumn("base_failed", failed), "measured_texts")
    medians = [F.percentile_approx(F.col("classes")[i], 0.5, 1_000) for i in range(CLASSES)]
    usual = saved(measured.filter("not base_failed").groupBy("language").agg(F.array(*medians).alias("usual")),
                  "usual_classes")
    far = (F.col("character_distance") > CHARACTER_LIMIT) \
        | ((F.col("n_words") >= WORDS_TO_COMPARE) & (F.col("word_distance") > WORD_LIMIT))
    return measured.join(usual, "language", "left") \
        .withColumn("character_distance", _js_distance(F.col("classes"), F.col("usual"))) \
        .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(far, F.lit(False))) \
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                "language", "character_distance", "word_distance")
