"""Language identification with averaged subword embeddings.

A text is the average of the embeddings of its subwords (runs of three and four
bytes of letters, hashed into a table), followed by a linear softmax.  Both are
trained together by stochastic gradient descent on a bounded sample of labelled
texts.  Averaging and the softmax's weights are linear, so the finished model is
one table of scores per subword and language, and every byte of a text counts.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventflow.llm.storage import by_value, saved, tidy
from eventflow.llm.tokens import text_blocks

BUCKETS, SIZE = 1 << 15, 16
UNKNOWN = "und"
#: Bytes whose subwords are looked up together.
STRETCH = 1 << 17

_FOLD = np.full(256, 32, np.uint8)
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)
_LETTER = re.compile(r"[^\W\d_]")


@dataclass
class LanguageModel:
    """Scores per subword and language, and the certainty below which a text is rejected."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    least: float


def subwords(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Buckets of the 3- and 4-byte subwords that start at each byte; case and signs do not count."""
    folded = _FOLD[data]
    capital = (folded[1:] >= 0x80) & (folded[1:] <= 0x9E) & (folded[:-1] == 0xC3)
    folded[1:][capital] += 32
    n = len(data)
    code = folded.astype(np.uint32)
    found = []
    for ahead in (1, 2, 3):
        following = np.full(n, 32, np.uint32)
        following[:n - ahead] = folded[ahead:]
        for back in range(1, ahead + 1):
            past = offsets[1:] - back
            following[past[past >= offsets[:-1]]] = 32
        code = code | following << np.uint32(8 * ahead)
        if ahead > 1:
            found.append((code * np.uint32(0x9E3779B1) >> np.uint32(18)) + np.uint32((ahead - 2) * (BUCKETS >> 1)))
    return np.stack(found)


def _stretches(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The subwords of a block by stretches of ``STRETCH`` bytes, and where each text begins and ends in the stretch.

    A stretch is hashed with the byte before and the three after it, so the cuts
    change nothing and a long text needs no more memory than a short one.
    """
    for at in range(0, len(data), STRETCH):
        first = max(0, at - 1)
        part = data[first:at + STRETCH + 3]
        found = subwords(part, np.clip(offsets - first, 0, len(part)))[:, at - first:at - first + STRETCH]
        yield found, np.clip(offsets - at, 0, found.shape[1])


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for _, data, offsets in text_blocks(batch.column("text")):
            for a, b in zip(offsets[:-1], offsets[1:], strict=True):
                total = np.zeros(BUCKETS, np.int64)
                for found, _ in _stretches(data[a:b], np.array([0, b - a])):
                    total += np.bincount(found.ravel(), minlength=BUCKETS)
                rows.append((np.flatnonzero(total), total[total > 0]))
        yield pa.record_batch({"label": batch.column("label"), "key": batch.column("key"),
                               "subwords": pa.array([r[0].astype(np.int32) for r in rows], pa.list_(pa.int32())),
                               "counts": pa.array([r[1].astype(np.float32) for r in rows], pa.list_(pa.float32()))})


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(labels: list[str], ids: list[np.ndarray], counts: list[np.ndarray], epochs: int = 8,
          rate: float = 2.0, rejected: float = 0.001, seed: int = 3) -> LanguageModel:
    """Fit embeddings and softmax on four fifths of the texts, then calibrate on the rest.

    Calibration divides the scores by the temperature that makes the held-back
    labels likeliest, and rejects below the certainty that all but a share of
    ``rejected`` of those texts reach, or below one half if that is lower.
    """
    rng = np.random.default_rng(seed)
    languages = sorted(set(labels))
    y = np.array([languages.index(x) for x in labels], np.int64)
    embeddings = rng.normal(0, 0.1, (BUCKETS, SIZE))
    weights, bias = rng.normal(0, 0.1, (SIZE, len(languages))), np.zeros(len(languages))
    shares = [c / max(1.0, c.sum()) for c in counts]
    order = rng.permutation(len(y))
    held, fit = order[:len(y) // 5], order[len(y) // 5:]
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(fit):
            text = shares[i] @ embeddings[ids[i]]
            wrong = _softmax(text @ weights + bias)
            wrong[y[i]] -= 1
            pull = weights @ wrong
            weights -= step * 0.1 * np.outer(text, wrong)
            bias -= step * 0.01 * wrong
            embeddings[ids[i]] -= step * np.sqrt(shares[i])[:, None] * pull
    table = embeddings @ weights
    raw = np.array([shares[i] @ table[ids[i]] + bias for i in held]).reshape(-1, len(languages))
    heat, least = 1.0, 0.0
    if len(held):
        loss = lambda t: -np.log(_softmax(raw / t)[np.arange(len(held)), y[held]] + 1e-9).mean()
        heat = min(np.geomspace(0.25, 8, 21), key=loss)
        least = min(0.5, float(np.quantile(_softmax(raw / heat).max(axis=1), rejected)))
    return LanguageModel(languages, (table / heat).astype(np.float32), bias / heat, least)


def fit(docs: DataFrame, per_language: int = 500) -> LanguageModel:
    """Train on up to ``per_language`` distinct texts of each ``lang``, those with the lowest hashes.

    So a rare language is learned like a common one, a text with many copies counts
    once, and the bound holds at any size of the table.  Without any row that has
    both ``text`` and ``lang``, every text is of unknown language.
    """
    labelled = docs.filter("text is not null and lang is not null") \
        .select("text", F.col("lang").cast("string").alias("label"), F.xxhash64("text").alias("key"))
    rank = F.row_number().over(Window.partitionBy("label").orderBy("key"))
    chosen = saved(labelled.groupBy("label", "key").count().withColumn("rank", rank)
                   .filter(F.col("rank") <= per_language).select("label", "key"), "language_sample")
    found = labelled.join(F.broadcast(chosen), ["label", "key"]).groupBy("label", "key").agg(F.first("text").alias("text")) \
        .mapInArrow(tidy(_features), "label string, key long, subwords array<int>, counts array<float>").toArrow().to_pandas()
    if found.empty:
        return LanguageModel([UNKNOWN], np.zeros((BUCKETS, 1), np.float32), np.zeros(1), 0.0)
    found = found.sort_values(["key", "label"])
    return train(found["label"].tolist(), found["subwords"].tolist(), found["counts"].tolist())


def _scores(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The summed scores of each text's subwords, and whether it has any of the letters a to z."""
    totals, letters = np.zeros((len(offsets) - 1, table.shape[1])), np.zeros(len(offsets) - 1, np.int64)
    for i, (found, bounds) in enumerate(_stretches(data, offsets)):
        sums = np.zeros((found.shape[1] + 1, table.shape[1]))
        np.cumsum(table[found[0]] + table[found[1]], axis=0, out=sums[1:])
        part = data[i * STRETCH:(i + 1) * STRETCH]
        plain = np.r_[0, np.cumsum((_FOLD[part] >= 97) & (part < 128))]
        totals += sums[bounds[1:]] - sums[bounds[:-1]]
        letters += plain[bounds[1:]] - plain[bounds[:-1]]
    return totals, letters > 0


def _predictions(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = pickle.loads(shared.value)
        for batch in batches:
            texts = batch.column("text")
            best, certainty = [], []
            for first, data, offsets in text_blocks(texts):
                totals, lettered = _scores(data, offsets, model.table)
                sizes = np.diff(offsets)
                chances = _softmax(totals / np.maximum(1, 2 * sizes)[:, None] + model.bias)
                for i in np.flatnonzero(~lettered):
                    lettered[i] = bool(sizes[i]) and bool(_LETTER.search(texts[first + int(i)].as_py()))
                best += [model.languages[k] if ok else UNKNOWN
                         for k, ok in zip(chances.argmax(axis=1), lettered, strict=True)]
                certainty += np.where(lettered, chances.max(axis=1), 0.0).tolist()
            yield pa.record_batch({
                "doc_id": batch.column("doc_id").cast(pa.int64()), "lang_pred": pa.array(best, pa.string()),
                "score": pa.array(certainty, pa.float64()),
                "accepted": pa.array([b != UNKNOWN and c >= model.least for b, c in zip(best, certainty, strict=True)],
                                     pa.bool_())})

    return run


def identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every whole text: doc_id, lang_pred, score (0 to 1), accepted.

    A null text, or one without any letter, is ``und`` with score 0 and is
    rejected, as is a text whose score is below the model's calibrated limit.
    """
    shared = by_value(docs.sparkSession, model)
    return docs.select("doc_id", "text").mapInArrow(
        tidy(_predictions(shared)), "doc_id long, lang_pred string, score double, accepted boolean")


def with_known_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Drop the documents that the model rejects, each row by its own text."""
    predict = tidy(_predictions(by_value(docs.sparkSession, model)))

    @F.arrow_udf("boolean")
    def accepted(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        rows = (pa.record_batch({"doc_id": pa.nulls(len(t), pa.int64()), "text": t}) for t in texts)
        for found in predict(rows):
            yield found.column("accepted")

    return docs.filter(accepted("text"))
