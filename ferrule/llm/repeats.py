"""Removal of long word sequences that occur more than once in a corpus.

The corpus is a sparse De Bruijn graph. Among the k-mers of every window of words the one of smallest
hash is the window's anchor, a node of the graph; consecutive windows with one
anchor form an edge. Equal windows have equal anchors, so only nodes seen twice matter. A
node whose edges all carry the same words does not branch: its edge is repeated as a
whole and needs no closer look. Where paths branch, the source texts are read again and single
windows compared. Nodes and edges are about a fourteenth of the words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule import storage
from ferrule.llm import arrays
from ferrule.sources.tables import load

WIDTH = 35
ANCHOR = 8
#: A run of windows travels as one long, its first window above these bits and its length in them.
LENGTH_BITS = 31


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :]) if width > span else values


def edges(texts: arrays.Texts, width: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Text number, first window, number of windows, node and edge hash of each edge."""
    words = arrays.split(texts)
    hashes = arrays.word_hashes(texts, words)
    count = np.maximum(0, np.diff(words.first) - width + 1)
    if not count.any():
        return tuple(np.empty(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    at = np.arange(len(hashes) - anchor + 1)
    nodes = arrays.span_hashes(hashes, at, at + anchor)
    keys = (nodes & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    chosen = (window_minima(keys, width - anchor + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    of = np.repeat(np.arange(len(count)), count)
    window = np.arange(len(of)) - (np.cumsum(count) - count)[of] + words.first[:-1][of]
    place = chosen[window]
    first = np.flatnonzero((np.diff(place, prepend=-1) != 0) | (np.diff(of, prepend=-1) != 0))
    long = np.diff(first, append=len(of))
    start = window[first]
    return of[first], start - words.first[:-1][of[first]], long, nodes[place[first]], arrays.span_hashes(hashes, start, start + long + width - 1)


def unpacked(runs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """First window and length of each run."""
    packed = runs.flatten().to_numpy()
    return packed >> LENGTH_BITS, packed & ((1 << LENGTH_BITS) - 1)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def repeated_windows(docs: DataFrame, width: int = WIDTH, anchor: int = ANCHOR) -> DataFrame:
    """(doc_id, runs): the windows of each text whose words also start elsewhere, as packed runs."""
    texts = _texts(docs)

    def graph(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, part in arrays.slices(batches, "text"):
            of, start, long, node, edge = edges(part, width, anchor)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(of)), pa.array(start), pa.array(long), pa.array(arrays.signed(node)), pa.array(arrays.signed(edge))],
                names=["doc_id", "start", "windows", "node", "edge"],
            )

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, part in arrays.slices(batches, "text"):
            words = arrays.split(part)
            hashes = arrays.word_hashes(part, words)
            runs = batch.column("runs")
            of = np.repeat(np.arange(len(batch)), runs.value_lengths().to_numpy())
            start, long = unpacked(runs)
            each = np.repeat(np.arange(len(start)), long)
            place = start[each] + np.arange(len(each)) - (np.cumsum(long) - long)[each]
            begin = words.first[:-1][of[each]] + place
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(of[each])), pa.array(place), pa.array(arrays.signed(arrays.span_hashes(hashes, begin, begin + width)))], names=["doc_id", "start", "window"]
            )

    found = texts.mapInArrow(graph, "doc_id long, start long, windows long, node long, edge long")
    # Grouped tables are written before the join back, so that Spark can split a very common key there.
    nodes = found.groupBy("node").agg(F.count("*").alias("n"), (F.min("edge") == F.max("edge")).alias("whole")).where("n > 1").select("node", "whole")
    nodes = storage.materialize(nodes, docs.sparkSession, "nodes")
    packed = F.shiftleft("start", LENGTH_BITS).bitwiseOR(F.col("windows")).alias("run")
    paths = storage.materialize(found.join(nodes.hint("merge"), "node").select("doc_id", packed, "whole"), docs.sparkSession, "paths")
    run = F.collect_list("run").alias("runs")
    branching = paths.where("not whole").groupBy("doc_id").agg(run)
    windows = texts.join(branching, "doc_id").mapInArrow(compared, "doc_id long, start long, window long")
    windows = storage.materialize(windows, docs.sparkSession, "windows")
    twice = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    twice = storage.materialize(twice, docs.sparkSession, "repeated-windows")
    single = windows.join(twice.hint("merge"), "window").select("doc_id", F.shiftleft("start", LENGTH_BITS).bitwiseOR(F.lit(1)).alias("run"))
    return paths.where("whole").select("doc_id", "run").unionByName(single).groupBy("doc_id").agg(run)


def without_repeats(docs: DataFrame, width: int = WIDTH, anchor: int = ANCHOR) -> DataFrame:
    """``docs`` (doc_id, text) without any word of a window of ``width`` words that also starts
    at another place of the corpus: doc_id, n_words, n_removed, and ``kept``, the
    words left, joined by single spaces.

    All occurrences go, the first too. Words lie between ASCII white space and are compared as they
    are. Null, empty and short texts lose nothing; ids must be unique.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in arrays.slices(batches, "text"):
            words = arrays.split(texts)
            total = np.diff(words.first)
            runs = batch.column("runs")
            lengths = runs.value_lengths().fill_null(0).to_numpy()
            start, long = unpacked(runs)
            begin = words.first[:-1][np.repeat(np.arange(len(batch)), lengths)] + start
            change = np.zeros(len(words.starts) + 1, np.int64)
            np.add.at(change, begin, 1)
            np.add.at(change, begin + long + width - 1, -1)
            keep = np.cumsum(change)[:-1] == 0
            # A kept word goes out with one space after it, the last of a text without.
            size = np.where(keep, words.ends - words.starts + 1, 0)
            to = np.cumsum(size)
            source = np.repeat(words.starts - (to - size), size) + np.arange(to[-1] if len(to) else 0)
            out = np.append(texts.data, np.uint8(32))[source]
            out[to[keep] - 1] = 32
            at = np.concatenate(([0], to))[words.first]
            raw = out.tobytes()
            kept = [raw[a : max(a, b - 1)].decode() for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
            left = np.diff(np.concatenate(([0], np.cumsum(keep)))[words.first])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(total), pa.array(total - left), pa.array(kept, pa.string())], names=["doc_id", "n_words", "n_removed", "kept"])

    return _texts(docs).join(repeated_windows(docs, width, anchor), "doc_id", "left").mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document once passages that occur elsewhere are gone."""
    return without_repeats(load(spark, base, "documents")).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
