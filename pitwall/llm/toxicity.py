"""Score texts for toxicity with a sparse logistic regression over hashed word n-grams and skip-grams."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm import words

BITS = 20
#: Labelled rows that the model learns from; more make it slower, hardly better.
SAMPLE = 12_000
PASSES = 4

_PAIR, _SKIP = np.uint64(0x9FB21C651E98DF25), np.uint64(0xC2B2AE3D27D4EB4F)


def features(found: words.Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words, pairs of neighbours, and pairs with a word between; and the text of each."""
    row, left, h = found.owner(), found.left(), found.hash
    pair, skip = left[:-1] > 1, left[:-2] > 2
    hashes = [h, words.mix(h[:-1] * _PAIR + h[1:])[pair], words.mix(h[:-2] * _SKIP + h[2:])[skip]]
    return np.concatenate(hashes) >> np.uint64(64 - BITS), np.concatenate([row, row[:-1][pair], row[:-2][skip]])


class FtrlProximal:
    """Logistic regression learnt example by example, with a rate for each coordinate and L1 sparsity."""

    def __init__(self, size: int, alpha: float = 1.0, beta: float = 1.0, l1: float = 6.0, l2: float = 0.1) -> None:
        self.z, self.n = np.zeros(size + 1), np.zeros(size + 1)  # the last is the intercept
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z, n = self.z[at], self.n[at]
        return np.where(np.abs(z) > self.l1, (np.sign(z) * self.l1 - z) / ((self.beta + np.sqrt(n)) / self.alpha + self.l2), 0.0)

    def learn(self, at: np.ndarray, label: int) -> None:
        """One example, whose features `at` are present."""
        at = np.append(at, len(self.z) - 1)
        w = self.weights(at)
        gradient = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
        rate = (np.sqrt(self.n[at] + gradient**2) - np.sqrt(self.n[at])) / self.alpha
        self.z[at] += gradient - rate * w
        self.n[at] += gradient**2


def learn_toxicity(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic", sample: int = SAMPLE) -> np.ndarray:
    """Weights of the present features, the intercept last, from at most `sample` labels of 0 or 1.

    The sample is spread by a hash of the ids and learnt in that order, so
    reruns give the same weights. Without labelled rows all weights are 0.
    """

    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for chunk in words.chunks(batches):
            hashed, row = features(words.split(chunk["text"], words.PLAIN, lower=True))
            present = np.unique(row.astype(np.uint64) << np.uint64(BITS) | hashed)
            cuts = np.searchsorted(present >> np.uint64(BITS), np.arange(1, len(chunk), dtype=np.uint64))
            rows += zip(np.split((present & np.uint64((1 << BITS) - 1)).astype(np.int32), cuts), chunk["label"].to_pylist())
        model = FtrlProximal(1 << BITS)
        for _ in range(PASSES):
            for at, label in rows:
                model.learn(at, label)
        weights = model.weights()
        at = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(weights[at])], ["at", "weight"])

    chosen = labels.where(F.col(label).isin(0, 1)).select(F.col(id).alias("id"), F.col(label).cast("int").alias("label"), F.xxhash64(id).alias("turn"))
    chosen = chosen.orderBy("turn", "id", "label").limit(sample)
    rows = docs.select(F.col(id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")
    rows = rows.repartition(1).sortWithinPartitions("turn", "text", "label")
    learnt = rows.select("text", "label").mapInArrow(fit, "at long, weight double").toPandas()
    weights = np.zeros((1 << BITS) + 1, dtype=np.float32)
    weights[learnt["at"].to_numpy(np.int64)] = learnt["weight"]
    return weights


def score_toxicity(docs: DataFrame, weights: np.ndarray, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The chance, 0 to 1, that each text is toxic: id, score. Null and empty texts get that of a text without features."""
    known = docs.sparkSession.sparkContext.broadcast(weights)  # 4 MB whatever the corpus

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = known.value
        for chunk in words.chunks(batches):
            hashed, row = features(words.split(chunk["text"], words.PLAIN, lower=True))
            counts = weights[hashed]
            at = np.flatnonzero(counts)
            present = np.unique(row[at].astype(np.uint64) << np.uint64(BITS) | hashed[at])
            total = np.bincount((present >> np.uint64(BITS)).astype(np.int64), weights[(present & np.uint64((1 << BITS) - 1)).astype(np.int64)], len(chunk))
            yield pa.RecordBatch.from_arrays([chunk["id"], pa.array(1 / (1 + np.exp(-np.clip(total + weights[-1], -30, 30))))], ["id", "score"])

    kind = docs.schema[id].dataType.simpleString()
    return docs.select(docs[id].alias("id"), docs[text].alias("text")).mapInArrow(score, f"id {kind}, score double").withColumnRenamed("id", id)
