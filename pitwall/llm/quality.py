"""Score documents for quality with two classifiers that teach each other.

One sees what a text consists of, the other how the page is laid out and where
it comes from. Each labels the unlabelled documents that it is sure of for the
other; in the end both are calibrated together on labels kept aside.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm import words

#: Labelled and unlabelled documents to learn from, at most.
LABELLED, UNLABELLED = 8_000, 8_000
ROUNDS = 4
#: Chance from which a classifier is sure of a label.
SURE = 0.98
SOURCES, LANGS = 32, 8

_COLUMNS = ("text", "lang", "source")
_UPPER, _LETTER, _DIGIT, _SYMBOL, _BREAK = (
    np.array([test(b) for b in range(256)], dtype=np.int64)
    for test in (
        lambda b: 65 <= b <= 90,
        lambda b: b >= 128 or chr(b).isalpha(),
        lambda b: 48 <= b <= 57,
        lambda b: chr(b) in "!#$%&*+/<=>@[\\]^_`{|}~",
        lambda b: b == 10,
    )
)


def _views(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Features of content and of layout and origin, a row for each document."""
    found = words.split(rows["text"])
    ends = np.cumsum(pc.fill_null(pc.binary_length(rows["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    size = np.diff(ends, prepend=0)
    per_text = lambda marks, edges: np.diff(np.append(0, np.cumsum(marks))[edges])
    upper, letters, digits, symbols, breaks = (per_text(kind[found.data], np.append(0, ends)) for kind in (_UPPER, _LETTER, _DIGIT, _SYMBOL, _BREAK))
    again = np.append(found.hash[1:] == found.hash[:-1], False)[: len(found.hash)] & (found.left() > 1)
    n = np.maximum(found.counts, 1)
    content = np.column_stack([
        upper / np.maximum(letters, 1), symbols / np.maximum(size, 1), digits / np.maximum(size, 1), per_text(again, found.first) / n,
        np.log1p(letters / n), np.sqrt(symbols / n), np.sqrt(upper / n),
    ])
    layout = np.column_stack([np.log1p(size), np.log1p(breaks), np.log1p(size / (breaks + 1)), np.log1p(found.counts / (breaks + 1))])
    return content, np.hstack([layout, _one_hot(rows["lang"], LANGS), _one_hot(rows["source"], SOURCES)])


def _one_hot(values: pa.Array, size: int) -> np.ndarray:
    """Which of `size` buckets each value falls into."""
    coded = pc.fill_null(values, "").dictionary_encode()
    bucket = np.array([crc32(value.encode()) % size for value in coded.dictionary.to_pylist()], dtype=np.int64)
    return np.eye(size)[bucket[coded.indices.to_numpy()]]


@dataclass
class Logistic:
    """Logistic regression on standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> Logistic:
        mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
        z = np.column_stack([(x - mean) / scale, np.ones(len(x))])
        w = np.zeros(z.shape[1])
        ridge = np.diag(np.append(np.full(x.shape[1], penalty), 1e-3))
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
            step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + ridge, z.T @ (p - y) + ridge @ w)
            w -= step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
        return cls(mean, scale, w)

    def logit(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale @ self.weights[:-1] + self.weights[-1], -30, 30)


@dataclass
class QualityModel:
    content: Logistic
    layout: Logistic
    joint: Logistic

    def score(self, content: np.ndarray, layout: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.joint.logit(np.column_stack([self.content.logit(content), self.layout.logit(layout)]))))


def _co_train(views: tuple[np.ndarray, np.ndarray], y: np.ndarray) -> QualityModel:
    """From features and labels 0, 1 or -1 (none). Every fourth labelled row is kept aside for the calibration."""
    labelled = np.flatnonzero(y >= 0)
    aside, taught = labelled[::4], np.setdiff1d(labelled, labelled[::4])
    pool = np.flatnonzero(y < 0)
    labels = [y.copy(), y.copy()]
    known = [taught, taught]
    for _ in range(ROUNDS):
        models = [Logistic.fit(view[rows], label[rows]) for view, rows, label in zip(views, known, labels)]
        for own, other in ((0, 1), (1, 0)):
            open_ = np.setdiff1d(pool, known[other])
            logit = models[own].logit(views[own][open_])
            sure = np.abs(logit) >= np.log(SURE / (1 - SURE))
            labels[other][open_[sure]] = logit[sure] > 0
            known[other] = np.append(known[other], open_[sure])
    models = [Logistic.fit(view[rows], label[rows]) for view, rows, label in zip(views, known, labels)]
    logits = np.column_stack([m.logit(view[aside]) for m, view in zip(models, views)])
    return QualityModel(*models, Logistic.fit(logits, y[aside]))


def learn_quality(docs: DataFrame, labels: DataFrame, id: str = "doc_id", label: str = "quality") -> QualityModel | None:
    """A model from at most LABELLED labels of 0 or 1 and UNLABELLED other documents, chosen by a hash of their ids.

    None if there are fewer than eight labels, or all are the same.
    """
    given = labels.where(F.col(label).isin(0, 1)).select(F.col(id).alias("id"), F.col(label).cast("int").alias("label"))
    given = given.orderBy(F.xxhash64("id", F.lit(5)), "id", "label").limit(LABELLED)
    others = docs.select(F.col(id).alias("id")).join(labels.select(F.col(id).alias("id")), "id", "left_anti").orderBy(F.xxhash64("id", F.lit(5)), "id").limit(UNLABELLED)
    chosen = given.unionByName(others.withColumn("label", F.lit(-1)))

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in words.chunks(batches):
            content, layout = (pa.array(list(view), pa.list_(pa.float64())) for view in _views(chunk))
            yield pa.RecordBatch.from_arrays([chunk["turn"], chunk["label"], content, layout], ["turn", "label", "content", "layout"])

    described = ((F.col(c) if c in docs.columns else F.lit(None)).cast("string").alias(c) for c in _COLUMNS)
    rows = docs.select(F.col(id).alias("id"), F.xxhash64(F.col(id), F.lit(5)).alias("turn"), *described)
    rows = rows.join(F.broadcast(chosen), "id").select("turn", "label", *_COLUMNS)
    seen = rows.mapInArrow(describe, "turn long, label int, content array<double>, layout array<double>").toPandas().sort_values(["turn", "label"], kind="stable")
    y = seen["label"].to_numpy()
    if (y >= 0).sum() < 8 or len(set(y[y >= 0])) < 2:
        return None
    return _co_train((np.stack(seen["content"]), np.stack(seen["layout"])), y)


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """The rows with quality, the chance (0 to 1) that a document is a good one; a column of that name is replaced.

    Needs a column text, and uses lang and source where there are any. Null and
    empty texts get a score like all others. Without a model all scores are 1.
    """
    docs = docs.drop("quality")
    if model is None:
        return docs.withColumn("quality", F.lit(1.0))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in words.chunks(batches):
            seen = pa.RecordBatch.from_arrays([pc.cast(chunk[c], pa.string()) if c in chunk.schema.names else pa.nulls(len(chunk), pa.string()) for c in _COLUMNS], list(_COLUMNS))
            yield chunk.append_column("quality", pa.array(model.score(*_views(seen))))

    return docs.mapInArrow(score, docs.withColumn("quality", F.lit(0.0)).schema)
