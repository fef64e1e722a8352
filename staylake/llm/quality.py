"""Text quality: logistic regression on hashed word n-grams, learned by following the regularised leader.

A text is described by how often it uses each word, each pair of neighbouring words, each word
shape and each pair of shapes, as shares of their number. A shape is what is left of a word when
runs of small letters, capitals and digits become one sign each: ``Word,`` is ``Aa,`` and
``BUY!!`` is ``A!``. A score is then one sparse dot product with the learned weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.llm.labels import fold, labelled_sample
from staylake.llm.words import hash_words, mix, text_bytes, text_slices
from staylake.session import stored

HASH_BITS = 18
MAX_LABELLED = 8_000
EPOCHS = 3
THRESHOLD = 0.3
# Learning rate and penalties of the online learner.
ALPHA, BETA, L1, L2 = 2.0, 1.0, 0.002, 0.001

_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[ord("a") : ord("z") + 1] = ord("a")
_SHAPE[128:] = ord("a")
_SHAPE[ord("A") : ord("Z") + 1] = ord("A")
_SHAPE[ord("0") : ord("9") + 1] = ord("0")


def _shapes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The texts with every run of equal signs cut to one."""
    signs = _SHAPE[data]
    keep = np.ones(len(signs), dtype=bool)
    keep[1:] = signs[1:] != signs[:-1]
    keep[bounds[:-1][bounds[:-1] < len(signs)]] = True
    return signs[keep], np.concatenate(([0], np.cumsum(keep)))[bounds]


def _families(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Feature numbers of each family for all texts in order, with each text's bounds."""
    raw = text_bytes(texts)
    out = []
    for salt, (data, bounds) in enumerate((raw, _shapes(*raw))):
        words, at = hash_words(data, bounds, fold_case=False)
        pairs = words.copy()
        if len(words):
            # A repeated word gives the same pair whatever the word; a text's first word pairs with nothing.
            pairs[1:] = np.where(words[1:] == words[:-1], np.uint64(1), words[1:] * np.uint64(3) + words[:-1])
            pairs[at[:-1][np.diff(at) > 0]] = 2
        for order, values in enumerate((words, pairs)):
            hashed = mix(values + np.uint64(2 * salt + order + 1)) >> np.uint64(64 - HASH_BITS)
            out.append((hashed.astype(np.int64), at))
    return out


def _weight(z: np.ndarray, n: np.ndarray) -> np.ndarray:
    return np.where(np.abs(z) <= L1, 0.0, (np.sign(z) * L1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))


class Learner:
    """The state of the online learner, which sees one text after another."""

    def __init__(self, z: np.ndarray | None = None, n: np.ndarray | None = None):
        self.z = np.zeros((1 << HASH_BITS) + 1) if z is None else z.copy()
        self.n = np.zeros((1 << HASH_BITS) + 1) if n is None else n.copy()

    def learn(self, texts: pa.Array, labels: np.ndarray) -> None:
        families = _families(texts)
        for i, label in enumerate(labels):
            shares = [(f[at[i] : at[i + 1]], at[i + 1] - at[i]) for f, at in families]
            found = [(np.unique(f, return_counts=True), total) for f, total in shares if total]
            at = np.concatenate([u for (u, _), _ in found] + [[1 << HASH_BITS]]).astype(np.int64)
            x = np.concatenate([c / total for (_, c), total in found] + [[1.0]])
            at, where = np.unique(at, return_inverse=True)
            x = np.bincount(where, x)
            w = _weight(self.z[at], self.n[at])
            g = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
            sigma = (np.sqrt(self.n[at] + g * g) - np.sqrt(self.n[at])) / ALPHA
            self.z[at] += g - sigma * w
            self.n[at] += g * g

    def weights(self) -> np.ndarray:
        """The learned weights, the last being that of a constant. Before any text all are 0."""
        return _weight(self.z, self.n).astype(np.float32)


def quality_scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """The chance that each text is good, 0 to 1."""
    total = np.full(len(texts), float(weights[-1]))
    for features, at in _families(texts):
        sums = np.concatenate(([0.0], np.cumsum(weights[features], dtype=np.float64)))
        total += (sums[at[1:]] - sums[at[:-1]]) / np.maximum(np.diff(at), 1)
    return 1 / (1 + np.exp(-np.clip(total, -35, 35)))


def quality_weights(sample: DataFrame) -> np.ndarray:
    """Learn from ``sample`` (doc_id, text, label), of a bounded number of rows: one task reads them in turn.

    The task holds a part of the texts at a time. Each of the EPOCHS reads them in another order. A row that is repeated counts again.
    """
    sample = stored(sample.select("doc_id", "text", "label"), "quality-sample")
    learner = Learner()
    for epoch in range(EPOCHS):
        z, n = learner.z, learner.n

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            state = Learner(z, n)
            for batch in batches:
                for begin, end in text_slices(batch.column(0)):
                    state.learn(batch.column(0)[begin:end], batch.column(1)[begin:end].to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (state.z, state.n)], names=["z", "n"])

        order = F.xxhash64("doc_id", F.lit(epoch))
        turn = sample.repartition(1).sortWithinPartitions(order, "doc_id", "text", "label").select("text", "label")
        learned = turn.mapInArrow(learn, "z binary, n binary").first()
        learner = Learner(*(np.frombuffer(x) for x in learned)) if learned else learner
    return learner.weights()


def with_quality(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """Per document: doc_id and score. Null and empty texts score as the constant alone does."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in text_slices(batch.column(1)):
                scores = quality_scores(batch.column(1)[begin:end], weights)
                yield pa.RecordBatch.from_arrays([batch.column(0)[begin:end], pa.array(scores)], names=["doc_id", "score"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")


def document_quality(spark, source_dir: str) -> DataFrame:
    """Quality of every document. One fifth of the ids, by hash, are never learned from."""
    root = source_dir.rstrip("/")
    documents = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet").where(fold(F.col("doc_id"), 5) != 0)
    weights = quality_weights(labelled_sample(documents, labels, "quality", MAX_LABELLED))
    return with_quality(documents, weights).select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
