"""Toxicity: gradient-boosted trees over a few dense features of a text, with isotonic calibration.

The features say how much abuse a text holds and how it is used: the density of words from a
lexicon, how near they stand to words for "you", the shares of capitals and of punctuation, and
the rate of words that mix letters with digits or signs, as disguised words do. The lexicon is
learned: it holds words and beginnings of words that toxic texts use and others hardly do. The
trees and the calibration learn from documents of their own, whose features come from a lexicon that was
learned without them, so none of them takes what another has memorised for evidence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylake.llm.labels import fold, labelled_sample
from staylake.llm.words import SEPARATORS, hash_words, text_bytes, text_slices, word_hashes
from staylake.session import stored

MAX_LABELLED = 16_000
MAX_LEXICON = 5_000
THRESHOLD = 0.5
# A term enters the lexicon if so many toxic texts hold it and its share among them is so many times that among others.
LEAST_TEXTS, LEAST_RATIO = 2, 8.0
TREES, DEPTH = 20, 3

STEM_BYTES = (4, 5, None)
NEAR_WORDS = 5
_SIGNS = bytes(i for i in range(33, 127) if not chr(i).isalnum())
_BREAKS = SEPARATORS + _SIGNS
# Words for "you" and "your" in the languages of the corpus.
SECOND_PERSON = (
    "you your yours yourself u ur tu te toi ton ta tes vous votre vos du dich dir dein deine ihr euch "
    "tú ti usted ustedes vosotros vuestro"
).split()
FEATURES = ("terms", "term_share", "distinct_terms", "near_you", "capitals", "punctuation", "exclamation", "disguised")

_KIND = np.zeros(256, dtype=np.uint8)  # 1 small letter or part of a non-ASCII one, 2 capital, 3 digit, 4 sign
_KIND[ord("a") : ord("z") + 1] = 1
_KIND[128:] = 1
_KIND[ord("A") : ord("Z") + 1] = 2
_KIND[ord("0") : ord("9") + 1] = 3
_KIND[list(_SIGNS)] = 4


def _terms(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each word's stems and of the word itself (one row each), and each text's bounds."""
    found = [hash_words(data, bounds, separators=_BREAKS, first_bytes=n) for n in STEM_BYTES]
    # A stem and a word of the same letters are different terms.
    return np.stack([h ^ np.uint64(i) for i, (h, _) in enumerate(found)]), found[0][1]


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in parts of bounded size: the features take a multiple of the text's memory."""
    for batch in batches:
        for begin, end in text_slices(batch.column(0)):
            yield batch.slice(begin, end - begin)


def _sums(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    totals = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return totals[at[1:]] - totals[at[:-1]]


def features(texts: pa.Array, lexicon: np.ndarray) -> np.ndarray:
    """The dense features of each text, one row each, as named in FEATURES. ``lexicon`` is sorted."""
    data, bounds = text_bytes(texts)
    terms, at = _terms(data, bounds)
    hit = np.isin(terms, lexicon).any(axis=0)
    n_words, hits = np.maximum(np.diff(at), 1), _sums(hit, at)

    you = np.flatnonzero(np.isin(terms[-1], np.sort(word_hashes(pa.array(SECOND_PERSON))[0] ^ np.uint64(len(STEM_BYTES) - 1))))
    where = np.flatnonzero(hit)
    near = np.zeros(len(hit), dtype=bool)
    if len(you) and len(where):
        i = np.searchsorted(you, where)
        before, after = you[np.maximum(i - 1, 0)], you[np.minimum(i, len(you) - 1)]
        near[where] = np.minimum(np.abs(where - before), np.abs(after - where)) <= NEAR_WORDS

    text_of = np.searchsorted(at, where, side="right") - 1
    pairs = np.unique(np.stack((text_of.astype(np.uint64), terms[0][where])), axis=1)[0].astype(np.int64)
    distinct = np.bincount(pairs, minlength=len(texts))

    kind = _KIND[data]
    chars = np.maximum(np.diff(bounds), 1)
    # A digit or sign with a letter on both sides disguises a word, except for an apostrophe or hyphen.
    inner = (kind >= 3) & (data != ord("'")) & (data != ord("-"))
    letter = (kind == 1) | (kind == 2)
    inner[1:] &= letter[:-1]
    inner[:-1] &= letter[1:]
    letters = np.maximum(_sums(letter, bounds), 1)
    return np.column_stack(
        (
            np.minimum(hits, 1000), hits / n_words, distinct, _sums(near, at) / n_words,
            _sums(kind == 2, bounds) / letters, _sums(kind == 4, bounds) / chars,
            _sums(data == ord("!"), bounds) / chars, _sums(inner, bounds) / n_words,
        )
    )


def learn_lexicon(sample: DataFrame) -> np.ndarray:
    """Sorted hashes of the terms that mark toxic texts in ``sample`` (text, label)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            terms, at = _terms(*text_bytes(part.column(0)))
            label = part.column(1).to_numpy()
            held = [np.unique(terms[:, a:b]) for a, b in zip(at[:-1], at[1:])]
            toxic = np.repeat(label, [len(h) for h in held])
            found, where = np.unique(np.concatenate([*held, np.zeros(0, np.uint64)]), return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(found.view(np.int64)),
                    pa.array(np.bincount(where, toxic, len(found)).astype(np.int64)),
                    pa.array(np.bincount(where, 1 - toxic, len(found)).astype(np.int64)),
                ],
                names=["term", "toxic", "clean"],
            )

    texts = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    counts = sample.select("text", "label").mapInArrow(count, "term long, toxic long, clean long")
    share = (F.col("toxic") / max(texts.get(1, 0), 1)) / ((F.col("clean") + 0.5) / max(texts.get(0, 0), 1))
    chosen = (
        counts.groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") >= LEAST_TEXTS) & (share >= LEAST_RATIO))
        .orderBy(F.desc(F.col("toxic") * F.log(share)), "term")
        .limit(MAX_LEXICON)
    )
    return np.sort(np.array([r.term for r in chosen.select("term").collect()], np.int64).view(np.uint64))


def with_features(rows: DataFrame, lexicon: np.ndarray, *columns: str) -> DataFrame:
    """``columns`` of ``rows`` (longs) and a vector of the text's features."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _parts(batches):
            values = features(part.column(0), lexicon)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), values.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*part.columns[1:], lists], names=[*columns, "values"])

    kept = [F.col(c).cast("long").alias(c) for c in columns]
    made = rows.select("text", *kept).mapInArrow(run, ", ".join(f"{c} long" for c in columns) + ", values array<double>")
    return made.select(*columns, array_to_vector("values").alias("features"))


def with_toxicity(documents: DataFrame, sample: DataFrame) -> DataFrame:
    """Per document: doc_id and score, the chance that the text is toxic, 0 to 1.

    Learns from ``sample`` (doc_id, text, label). If that lacks one of the two labels, every score is the mean
    label, or 0 without any. Null and empty texts are scored by their features, all 0.
    """
    sample = stored(sample, "toxicity-sample")
    sample = sample.withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(10)))
    even = F.col("part") % 2 == 0
    halves = [
        with_features(sample.where(half), learn_lexicon(sample.where(~half)), "label", "part") for half in (even, ~even)
    ]
    learned = stored(halves[0].union(halves[1]), "toxicity-features")
    trees_from, scale_from = learned.where("part < 7"), learned.where("part >= 7")
    lexicon = learn_lexicon(sample)
    labels = {r.label: r["count"] for r in trees_from.groupBy("label").count().collect()}
    if len(labels) < 2:
        rate = sample.agg(F.coalesce(F.avg("label"), F.lit(0.0))).first()[0]
        return documents.select("doc_id", F.lit(float(rate)).alias("score"))
    trees = GBTClassifier(
        labelCol="label", maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, maxBins=32, minInstancesPerNode=2, seed=1
    ).fit(trees_from)

    def raw(df: DataFrame) -> DataFrame:
        return trees.transform(df).withColumn("chance", vector_to_array("probability")[1]).drop(
            "rawPrediction", "probability", "prediction", "features"
        )

    if scale_from.select("label").distinct().count() < 2:
        return raw(with_features(documents, lexicon, "doc_id")).select("doc_id", F.col("chance").alias("score"))
    scale = IsotonicRegression(labelCol="label", featuresCol="chance").fit(raw(scale_from))
    scored = scale.transform(raw(with_features(documents, lexicon, "doc_id")))
    return scored.select("doc_id", F.col("prediction").alias("score"))


def document_toxicity(spark, source_dir: str) -> DataFrame:
    """Toxicity of every document. One fifth of the ids, by hash, are never learned from."""
    root = source_dir.rstrip("/")
    documents = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet").where(fold(F.col("doc_id"), 5) != 0)
    return with_toxicity(documents, labelled_sample(documents, labels, "toxic", MAX_LABELLED)).select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
