"""Document quality by regularised quadratic discriminant analysis.

Every text becomes a short vector of transformed statistics. Spark sums their first and
second moments per class over all labelled rows; the covariances shrink towards a scaled
identity, and their Cholesky factors score a document by the difference of the classes'
log-densities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.llm import arrays
from ferrule.llm.rows import annotate, remainder
from ferrule.sources.tables import load

SHRINKAGE = 0.2
KEEP_FROM = 0.3

#: What is measured, with its value in ordinary prose. Each share is taken as if PRIOR_WORDS
#: ordinary words came before the text, so a few words alone prove little.
FEATURES = {
    "word_length": 6.5, "distinct_words": 0.9, "repeated_words": 0.01, "upper": 0.03, "marks": 0.03, "symbols": 0.002,
    "stops": 0.15, "lines": 0.01, "short_words": 0.4, "marked_words": 0.005,
}
PRIOR_WORDS = 60

_MARKS, _SYMBOLS = b".,;:'\"?-()", b"!#$%&*+/<=>@[\\]^_`{|}~"
_kind = np.zeros(256, np.uint8)
_kind[65:91] = 1
_kind[list(_MARKS)] = 3
_kind[list(_SYMBOLS)] = 4
_kind[10] = 5


def statistics(texts: arrays.Texts) -> np.ndarray:
    """One row of FEATURES per text; an empty text has the row of no words."""
    n = len(texts.offsets) - 1
    size = np.diff(texts.offsets)
    of_byte = np.repeat(np.arange(n) * 6, size)
    counts = np.bincount(of_byte + _kind[texts.data], minlength=6 * n).reshape(n, 6)
    words = arrays.split(texts)
    total = np.diff(words.first)
    of_word = np.repeat(np.arange(n), total)
    hashes = arrays.word_hashes(texts, words, lower=True)
    length = words.ends - words.starts
    distinct = np.unique(arrays.mix(hashes + of_word.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
    repeats = np.zeros(len(hashes), bool)
    repeats[1:] = (hashes[1:] == hashes[:-1]) & (of_word[1:] == of_word[:-1])
    last = _kind[texts.data[words.ends - 1]]
    per_word = lambda flags: np.bincount(of_word, flags, minlength=n)
    prior_bytes = PRIOR_WORDS * FEATURES["word_length"]
    measured = {
        "word_length": (size, total, PRIOR_WORDS),
        "distinct_words": (np.bincount(of_word[distinct], minlength=n), total, PRIOR_WORDS),
        "repeated_words": (per_word(repeats), total, PRIOR_WORDS),
        "upper": (counts[:, 1], size, prior_bytes),
        "marks": (counts[:, 3], size, prior_bytes),
        "symbols": (counts[:, 4], size, prior_bytes),
        "stops": (per_word(last == 3), total, PRIOR_WORDS),
        "lines": (np.minimum(counts[:, 5], total), total, PRIOR_WORDS),
        "short_words": (per_word(length <= 3), total, PRIOR_WORDS),
        "marked_words": (per_word(last == 4), total, PRIOR_WORDS),
    }
    shares = {name: (count + FEATURES[name] * prior) / (of + prior) for name, (count, of, prior) in measured.items()}
    return np.column_stack([np.log(x) if name == "word_length" else np.log((x + 0.001) / (1.001 - x)) for name, x in shares.items()])


class Discriminant(NamedTuple):
    """Means, inverse Cholesky factors and log-weights of the classes 0 and 1."""

    means: np.ndarray
    factors: np.ndarray
    weights: np.ndarray

    def probability(self, x: np.ndarray) -> np.ndarray:
        """How likely class 1 is, for each row."""
        distance = [(((x - m) @ f.T) ** 2).sum(axis=1) for m, f in zip(self.means, self.factors, strict=True)]
        gap = self.weights[1] - self.weights[0] - 0.5 * (distance[1] - distance[0])
        return 1 / (1 + np.exp(-np.clip(gap, -500, 500)))


def discriminant(counts: np.ndarray, sums: np.ndarray, products: np.ndarray, shrinkage: float = SHRINKAGE) -> Discriminant:
    """From each class's row count, sum of vectors and sum of their outer products. A class
    without rows takes the other's statistics, so its score follows the counts alone."""
    pooled = [a.sum(axis=0) for a in (counts, sums, products)]
    means, factors, weights = [], [], []
    for own in zip(counts, sums, products, strict=True):
        n, total, square = own if own[0] else pooled
        mean = total / max(1, n)
        covariance = square / max(1, n) - np.outer(mean, mean)
        scale = max(np.trace(covariance) / len(mean), 1e-6)
        factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * scale * np.eye(len(mean)))
        means.append(mean)
        factors.append(np.linalg.inv(factor))
        weights.append(np.log(own[0] + 1) - np.log(np.diag(factor)).sum())
    return Discriminant(np.array(means), np.array(factors), np.array(weights))


def fit(docs: DataFrame, labels: DataFrame, shrinkage: float = SHRINKAGE) -> Discriminant:
    """Learn from every document whose ``labels`` row (doc_id, quality) says 0 or 1."""
    names, width = list(FEATURES), len(FEATURES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in arrays.slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c) for c in statistics(texts).T)], names=["doc_id", *names])

    vectors = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, "doc_id long, " + ", ".join(f"{f} double" for f in names))
    known = labels.where(F.col("quality").isin(0, 1)).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("quality"))
    pairs = [(i, j) for i in range(width) for j in range(i + 1)]
    moments = vectors.join(known, "doc_id").groupBy("quality").agg(
        F.count("*"), *(F.sum(f) for f in names), *(F.sum(F.col(names[i]) * F.col(names[j])) for i, j in pairs)
    )
    counts, sums, products = np.zeros(2), np.zeros((2, width)), np.zeros((2, width, width))
    for quality, n, *values in moments.collect():
        counts[quality], sums[quality] = n, values[:width]
        for (i, j), v in zip(pairs, values[width:], strict=True):
            products[quality, i, j] = products[quality, j, i] = v
    return discriminant(counts, sums, products, shrinkage)


def score(docs: DataFrame, model: Discriminant) -> DataFrame:
    """Each row of ``docs`` as the struct ``doc``, with ``score``: how likely it is good (0
    to 1). Null and empty texts get the score of a text without words; repeated rows score
    alike; an empty table stays empty."""
    return annotate(docs, "score double", lambda _, texts: {"score": model.probability(statistics(texts))})


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Score every document with a model that saw only labels outside the held-out fold."""
    docs = load(spark, base, "documents").select("doc_id", "text")
    model = fit(docs, load(spark, base, "labels").where(remainder("doc_id", 5) != 0))
    return score(docs, model).select(
        "doc.doc_id", (remainder("doc.doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted")
    )
