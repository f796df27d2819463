"""Text quality by a vote of the most similar labelled texts.

A text is described by its form, not its topic: counts of three-character
patterns (capital, small letter, digit, space, each punctuation mark) and of
repeated words.  Latent semantic analysis of a bounded labelled sample turns
the weighted counts into short vectors.  Every text is compared with all
labelled vectors by exact cosine products, a block of texts at a time, and the
nearest ones vote with their similarity.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventflow.llm.storage import by_value
from eventflow.llm.tokens import SPACED, text_blocks, words

PATTERNS = 1 << 10

_FORM = np.arange(256, dtype=np.uint32)
_FORM[65:91], _FORM[97:123], _FORM[48:58], _FORM[128:] = 65, 97, 48, 97


@dataclass
class Neighbours:
    """Labelled latent vectors and the projection that makes them."""

    weights: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float


def pattern_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of pattern counts per text; the last column counts words that repeat the one before."""
    rows, n = len(offsets) - 1, len(data)
    counts = np.zeros((rows, PATTERNS), np.float32)
    if not n:
        return counts
    form = np.concatenate([_FORM[data], np.full(2, 32, np.uint32)])
    code = form[:n] | form[1:n + 1] << np.uint32(8) | form[2:] << np.uint32(16)
    bucket = (code * np.uint32(0x9E3779B1) >> np.uint32(8)).astype(np.int64) % (PATTERNS - 1)
    text = np.repeat(np.arange(rows), np.diff(offsets))
    inside = np.arange(n) < np.repeat(offsets[1:], np.diff(offsets)) - 2
    counts += np.bincount((text * PATTERNS + bucket)[inside], minlength=rows * PATTERNS).reshape(rows, PATTERNS)
    found = words(data, offsets, SPACED)
    of = np.repeat(np.arange(rows), np.diff(found.bounds))
    again = (found.hashes[1:] == found.hashes[:-1]) & (of[1:] == of[:-1])
    counts[:, -1] = 4 * np.bincount(of[1:][again], minlength=rows)
    return counts


def _scaled(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    shares = np.sqrt(counts / np.maximum(1, counts.sum(axis=1, keepdims=True))) * weights
    return shares


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(1e-12, np.linalg.norm(x, axis=1, keepdims=True))


def neighbours(counts: np.ndarray, labels: np.ndarray, size: int = 48) -> Neighbours:
    """Latent semantic analysis of labelled pattern counts."""
    prior = float(labels.mean()) if len(labels) else 0.5
    held = (counts > 0).sum(axis=0)
    weights = (np.log((1 + len(counts)) / (1 + held)) + 0.5).astype(np.float32)
    scaled = _scaled(counts, weights)
    _, axes = np.linalg.eigh(scaled.T @ scaled)
    projection = np.ascontiguousarray(axes[:, ::-1][:, :size]).astype(np.float32)
    return Neighbours(weights, projection, _unit(scaled @ projection).astype(np.float32),
                      labels.astype(np.float32), prior)


def vote(counts: np.ndarray, model: Neighbours, nearest: int = 15) -> np.ndarray:
    """Share of label 1 among the nearest labelled texts, weighted by similarity."""
    if not len(model.vectors):
        return np.full(len(counts), model.prior)
    similar = _unit(_scaled(counts, model.weights) @ model.projection) @ model.vectors.T
    k = min(nearest, similar.shape[1])
    at = np.argpartition(similar, similar.shape[1] - k, axis=1)[:, -k:]
    weight = np.maximum(np.take_along_axis(similar, at, axis=1), 0) ** 8
    total = weight.sum(axis=1)
    score = (weight * model.labels[at]).sum(axis=1) / np.maximum(1e-12, total)
    return np.where(counts.any(axis=1) & (total > 0), np.clip(score, 0, 1), model.prior)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [r.tobytes() for _, data, offsets in text_blocks(batch.column("text"))
                for r in pattern_counts(data, offsets)]
        yield pa.record_batch({"label": batch.column("label").cast(pa.int32()), "counts": pa.array(rows, pa.binary())})


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = 6_000) -> Neighbours:
    """Learn from about ``sample`` labelled documents, chosen by a hash of their doc_id.

    ``labels`` has doc_id and the 0/1 column ``label``; rows without a label do
    not count.  Twice the sample is the most that is ever sent to the tasks or
    collected.
    """
    known = labels.filter(F.col(label).isNotNull()).select("doc_id", F.col(label).alias("label"))
    share = min(1.0, sample / max(1, known.count()))
    chosen = known.filter(F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1 << 52)) < int((1 << 52) * share)) \
        .limit(2 * sample)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("label", "text") \
        .limit(2 * sample).mapInArrow(_counted, "label int, counts binary").toArrow().to_pandas()
    counts = np.frombuffer(b"".join(rows["counts"]), np.float32).reshape(-1, PATTERNS)
    order = np.lexsort((rows["label"], counts @ np.arange(PATTERNS)))
    return neighbours(counts[order], rows["label"].to_numpy(np.float32)[order])


def _scores(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = pickle.loads(shared.value)
        for batch in batches:
            found = [np.zeros(0)]
            for _, data, offsets in text_blocks(batch.column("text")):
                for at in range(0, len(offsets) - 1, 1024):
                    part = offsets[at:at + 1025]
                    found.append(vote(pattern_counts(data[part[0]:part[-1]], part - part[0]), model))
            yield pa.record_batch({"doc_id": batch.column("doc_id").cast(pa.int64()),
                                   "score": pa.array(np.concatenate(found), pa.float64())})

    return run


def scored(docs: DataFrame, model: Neighbours) -> DataFrame:
    """Score every whole text: doc_id and score, from 0 to 1, higher where label 1 is likelier.

    A null or empty text gets the share of label 1 among the labelled texts.
    """
    shared = by_value(docs.sparkSession, model)
    return docs.select("doc_id", "text").mapInArrow(_scores(shared), "doc_id long, score double")
