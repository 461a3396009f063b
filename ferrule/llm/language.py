"""Language identification by a small convolutional network over bytes.

Byte embeddings pass through filters of several widths, the strongest response of each
filter in a fixed window is kept, and a softmax layer turns these into languages. A text's
windows are classified in batches and vote with their log-probabilities.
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

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8
EMBEDDING = 6
#: Learn from about so many labelled texts, and from at most four windows of each.
SAMPLE = 2000
WINDOWS_EACH = 4
UNKNOWN = "und"


class Network(NamedTuple):
    """A vector for each byte value, filters over consecutive vectors, and the softmax layer."""

    languages: list[str]
    embedding: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    base: np.ndarray


def windows(texts: arrays.Texts) -> tuple[np.ndarray, np.ndarray]:
    """All windows of the texts, the last of each filled up with zeros, and each one's text."""
    size = np.diff(texts.offsets)
    count = -(-size // WINDOW)
    of = np.repeat(np.arange(len(size)), count)
    first = (np.cumsum(count) - count) * WINDOW
    out = np.zeros(int(count.sum()) * WINDOW, np.uint8)
    out[np.repeat(first - texts.offsets[:-1], size) + np.arange(len(texts.data))] = texts.data
    return out.reshape(-1, WINDOW), of


def pooled(network: Network, x: np.ndarray) -> np.ndarray:
    """The strongest response of every filter in each window. All filters are applied at once, as
    if they were as wide as the widest."""
    width = max(WIDTHS)
    padded = np.zeros((len(x), WINDOW + width - 1), np.uint8)
    padded[:, :WINDOW] = x
    vectors = [part[padded] for part in network.embedding.T]
    spans = np.stack([part[:, j : j + WINDOW] for j in range(width) for part in vectors])
    seen = (network.filters.T @ spans.reshape(width * EMBEDDING, -1)).reshape(-1, len(x), WINDOW)
    best = [seen[k * FILTERS : (k + 1) * FILTERS, :, : WINDOW - w + 1].max(axis=2).T for k, w in enumerate(WIDTHS)]
    return np.maximum(np.concatenate(best, axis=1) + network.bias, 0)


def log_softmax(z: np.ndarray) -> np.ndarray:
    z = z - z.max(axis=1, keepdims=True)
    return z - np.log(np.exp(z).sum(axis=1, keepdims=True))


def train(x: np.ndarray, y: np.ndarray, languages: list[str], epochs: int = 8, batch: int = 128, rate: float = 4e-3) -> Network:
    """Adam on the cross-entropy of labelled windows; the same windows give the same network."""
    rng = np.random.default_rng(7)
    total = FILTERS * len(WIDTHS)
    p = [rng.normal(0, 0.5, (256, EMBEDDING)), *(rng.normal(0, (w * EMBEDDING) ** -0.5, (w * EMBEDDING, FILTERS)) for w in WIDTHS), np.zeros(total), rng.normal(0, total**-0.5, (total, len(languages))), np.zeros(len(languages))]
    p = [a.astype(np.float32) for a in p]
    p[0][0] = 0
    moment, square, t = [np.zeros_like(a) for a in p], [np.zeros_like(a) for a in p], 0
    for _ in range(epochs):
        order = rng.permutation(len(x))
        for at in range(0, len(x), batch):
            chosen = order[at : at + batch]
            xb, n = x[chosen], len(chosen)
            embedded = p[0][xb]
            best, places, patches = [], [], []
            for k, w in enumerate(WIDTHS):
                spans = np.lib.stride_tricks.sliding_window_view(embedded, w, axis=1).transpose(0, 1, 3, 2).reshape(n, WINDOW - w + 1, -1)
                seen = spans @ p[1 + k]
                place = seen.argmax(axis=1)
                best.append(np.take_along_axis(seen, place[:, None], 1)[:, 0])
                places.append(place)
                patches.append(spans[np.arange(n)[:, None], place])
            hidden = np.maximum(np.concatenate(best, axis=1) + p[-3], 0)
            delta = np.exp(log_softmax(hidden @ p[-2] + p[-1]))
            delta[np.arange(n), y[chosen]] -= 1
            delta /= n
            back = (delta @ p[-2].T) * (hidden > 0)
            g = [np.zeros_like(p[0])]
            for k, w in enumerate(WIDTHS):
                own = back[:, k * FILTERS : (k + 1) * FILTERS]
                g.append(np.einsum("nf,nfe->ef", own, patches[k]))
                to = (own[:, :, None] * p[1 + k].T[None]).reshape(-1, EMBEDDING)
                np.add.at(g[0], xb[np.arange(n)[:, None, None], places[k][:, :, None] + np.arange(w)].ravel(), to)
            g[0][0] = 0
            g += [back.sum(axis=0), hidden.T @ delta, delta.sum(axis=0)]
            t += 1
            for a, b, m, s in zip(p, g, moment, square, strict=True):
                m += 0.1 * (b - m)
                s += 0.001 * (b * b - s)
                a -= rate * (m / (1 - 0.9**t)) / (np.sqrt(s / (1 - 0.999**t)) + 1e-8)
    filters = np.zeros((max(WIDTHS) * EMBEDDING, total), np.float32)
    for k, w in enumerate(WIDTHS):
        filters[: w * EMBEDDING, k * FILTERS : (k + 1) * FILTERS] = p[1 + k]
    return Network(languages, p[0], filters, *p[-3:])


def fit(docs: DataFrame, sample: int = SAMPLE) -> Network:
    """Learn from ``docs`` (doc_id, text, lang). About ``sample`` of its labelled texts are
    taken, chosen by a hash of their id; without labelled text every answer is ``und``."""
    known = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")).where("lang is not null and text <> ''")
    share = min(1.0, sample / max(1, known.count()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in arrays.slices(batches, "text"):
            x, of = windows(texts)
            nth = np.arange(len(of)) - np.searchsorted(of, of)
            count = np.bincount(of, minlength=len(batch))[of]
            kept = np.flatnonzero(nth * WINDOWS_EACH // count != (nth - 1) * WINDOWS_EACH // count)
            yield pa.RecordBatch.from_arrays([pa.array([w.tobytes() for w in x[kept]], pa.binary()), batch.column("lang").take(pa.array(of[kept]))], names=["window", "lang"])

    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 53)) < round(share * (1 << 53)))
    rows = chosen.mapInArrow(run, "window binary, lang string").collect()
    rows.sort()
    languages = sorted({r["lang"] for r in rows})
    if not languages:
        total = FILTERS * len(WIDTHS)
        return Network([UNKNOWN], *(np.zeros(shape, np.float32) for shape in ((256, EMBEDDING), (max(WIDTHS) * EMBEDDING, total), total, (total, 1), 1)))
    x = np.frombuffer(b"".join(r["window"] for r in rows), np.uint8).reshape(-1, WINDOW)
    return train(x, np.array([languages.index(r["lang"]) for r in rows]), languages)


def predict(docs: DataFrame, network: Network) -> DataFrame:
    """Each row of ``docs`` as the struct ``doc``, with ``lang_pred`` and ``score``, its
    probability. A text that is null or has no letter gets ``und`` and 0; repeated rows get
    the same answer; an empty table stays empty."""
    letters = np.zeros(256, bool)
    letters[65:91] = letters[97:123] = True
    names = np.array([*network.languages, UNKNOWN], object)

    def find(batch: pa.RecordBatch, texts: arrays.Texts) -> dict:
        votes = np.zeros((len(batch), len(network.languages)))
        x, of = windows(texts)
        for at in range(0, len(x), 64):
            np.add.at(votes, of[at : at + 64], log_softmax(pooled(network, x[at : at + 64]) @ network.weights + network.base))
        running = np.concatenate(([0], np.cumsum(letters[texts.data])))[texts.offsets]
        spoken = np.diff(running) > 0
        for i in np.flatnonzero(~spoken & (np.diff(texts.offsets) > 0)):
            spoken[i] = any(map(str.isalpha, batch.column("text")[int(i)].as_py()))
        best = votes.argmax(axis=1)
        chance = np.exp(log_softmax(votes / np.maximum(1, np.bincount(of, minlength=len(batch)))[:, None]))
        return {"lang_pred": names[np.where(spoken, best, len(names) - 1)].tolist(), "score": np.where(spoken, chance[np.arange(len(best)), best], 0.0)}

    return annotate(docs, "lang_pred string, score double", find)


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predict every document's language with a network that never saw the held-out fold."""
    docs = load(spark, base, "documents")
    network = fit(docs.where(remainder("doc_id", 4) != 2))
    return predict(docs.select("doc_id", "text"), network).select("doc.doc_id", (remainder("doc.doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")
