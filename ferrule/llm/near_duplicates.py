"""Near-duplicate documents by one-permutation MinHash.

A document is the set of its word shingles. One hash per shingle fills all bins of its
signature, and empty bins borrow from full ones in an order fixed for each bin. Bands of
the signature are buckets; candidates are star-shaped inside the large ones and confirmed on the
full shingle sets. Documents with equal sets are one item from the start.

Many documents may share a template, and with it large buckets, without being similar. Two of
them that are, yet both differ from the centres, are found by their rarest shingles: sets of similarity
s share one of the rarest 1 - s of either, whatever the rest.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule import storage
from ferrule.llm import arrays
from ferrule.llm.linking import SMALL, link
from ferrule.operators.matching import equal_pairs
from ferrule.sources.tables import load

WORDS = 5
SIMILARITY = 0.8
#: Two sets of similarity 0.8 share a band of 5 bins with probability 0.33, and one of 40 bands all but once in 8 million pairs.
BANDS, ROWS = 40, 5
BINS = 256
#: From this many shingles on, a sketch rules a pair out whose estimate lies this far below the limit.
SKETCHED, MARGIN = 100, 0.25

_rng = np.random.default_rng(11)
_LOANS = np.argsort(_rng.random((BINS, BINS)), axis=1)
_ROW_FACTORS = _rng.integers(1, 1 << 62, (BANDS, ROWS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def shingle_sets(texts: arrays.Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct shingles in ascending order, and where each text's
    begin. Fewer words than ``width`` count as one shingle; no words, as none."""
    words = arrays.split(texts)
    hashes = arrays.word_hashes(texts, words, lower=True)
    n = np.diff(words.first)
    count = np.where(n >= width, n - width + 1, np.minimum(n, 1))
    of = np.repeat(np.arange(len(n)), count)
    starts = np.arange(len(of)) - (np.cumsum(count) - count)[of] + words.first[:-1][of]
    shingles = arrays.span_hashes(hashes, starts, starts + np.minimum(n, width)[of])
    sets = [np.unique(s) for s in np.split(shingles, np.cumsum(count)[:-1])]
    return np.concatenate(sets), np.concatenate(([0], np.cumsum([len(s) for s in sets])))


def signatures(sets: np.ndarray, at: np.ndarray) -> np.ndarray:
    """One row of BINS values per non-empty set."""
    n = len(at) - 1
    of = np.repeat(np.arange(n), np.diff(at))
    place = of * BINS + (sets >> np.uint64(56)).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    out = np.full(n * BINS, _EMPTY)
    out[place[first]] = sets[first]
    own = out.reshape(n, BINS)
    out = own.copy()
    rows, bins = np.nonzero(own == _EMPTY)
    for turn in range(BINS):
        if not len(rows):
            break
        loan = own[rows, _LOANS[bins, turn]]
        done = loan != _EMPTY
        out[rows[done], bins[done]] = loan[done]
        rows, bins = rows[~done], bins[~done]
    return out


def bands(signature: np.ndarray) -> np.ndarray:
    used = signature[:, : BANDS * ROWS].reshape(-1, BANDS, ROWS)
    return arrays.mix((arrays.mix(used) * _ROW_FACTORS).sum(axis=2) + np.arange(BANDS, dtype=np.uint64))


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def sketches(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n_shingles, content, bands, sketch): ``content`` is equal for equal sets, and ``sketch`` holds a byte of each bin."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in arrays.slices(batches, "text"):
            sets, at = shingle_sets(texts, width)
            size = np.diff(at)
            keys, sketch = np.zeros((len(batch), BANDS), np.uint64), np.zeros((len(batch), BINS), np.uint8)
            if len(sets):
                signature = signatures(sets, np.concatenate(([0], np.cumsum(size[size > 0]))))
                keys[size > 0], sketch[size > 0] = bands(signature), signature.astype(np.uint8)
            total = np.concatenate(([0], np.cumsum(arrays.mix(sets)))).astype(np.uint64)
            other = np.concatenate(([0], np.cumsum(arrays.mix(sets ^ np.uint64(0x5851F42D4C957F2D))))).astype(np.uint64)
            content = np.column_stack([np.diff(total[at]), np.diff(other[at])]).astype("<u8")
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(size), pa.array([c.tobytes() for c in content], pa.binary()), pa.ListArray.from_arrays(np.arange(len(batch) + 1, dtype=np.int32) * BANDS, arrays.signed(keys.ravel())), pa.array([row.tobytes() for row in sketch], pa.binary())],
                names=["doc_id", "n_shingles", "content", "bands", "sketch"],
            )

    return _texts(docs).mapInArrow(run, "doc_id long, n_shingles long, content binary, bands array<long>, sketch binary")


def _sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """(doc_id, shingles) of the ``wanted`` (doc_id), each set as ascending 64-bit hashes."""

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in arrays.slices(batches, "text"):
            sets, at = shingle_sets(texts, width)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([s.astype("<u8").tobytes() for s in np.split(sets, at[1:-1])], pa.binary())], names=["doc_id", "shingles"])

    return storage.materialize(_texts(docs).join(wanted, "doc_id", "left_semi").mapInArrow(sets_of, "doc_id long, shingles binary"), docs.sparkSession, "shingles")


def _kept(batches: Iterator[pa.RecordBatch], alike: Callable[[np.ndarray, np.ndarray], bool], kind: type) -> Iterator[pa.RecordBatch]:
    """The pairs (a, b) of each batch whose binary columns x and y are ``alike``; read in place, without copies."""

    def values(column: pa.Array) -> list[np.ndarray]:
        offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1]
        return [np.frombuffer(column.buffers()[2], kind, (end - start) // kind().itemsize, start) for start, end in itertools.pairwise(offsets.tolist())]

    for batch in batches:
        found = [alike(x, y) for x, y in zip(values(batch.column("x")), values(batch.column("y")), strict=True)] if len(batch) else []
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(found, pa.bool_()))


def confirmed(docs: DataFrame, marks: DataFrame, width: int, percent: int) -> Callable[[DataFrame], DataFrame]:
    """A test of candidate pairs on full shingle sets: 100 * intersection >= percent * union.

    Sets are fetched only for pairs that their sizes and sketches leave open. ``marks`` are (node, n_shingles, sketch).
    """
    both = lambda pairs, table, value: pairs.join(table.select(F.col("node").alias("a"), F.col(value).alias("x"), F.col("n").alias("n_a")), "a").join(
        table.select(F.col("node").alias("b"), F.col(value).alias("y"), F.col("n").alias("n_b")), "b"
    )
    # Equal bins estimate the similarity to within 0.05 or less, one standard deviation, from SKETCHED shingles on.
    close = lambda x, y: np.count_nonzero(x == y) >= (percent / 100 - MARGIN) * BINS

    def same(x: np.ndarray, y: np.ndarray) -> bool:
        common = len(np.intersect1d(x, y, assume_unique=True))
        return 100 * common >= percent * (len(x) + len(y) - common)

    def confirm(pairs: DataFrame) -> DataFrame:
        spark = docs.sparkSession
        sized = both(pairs, marks.withColumn("n", F.col("n_shingles")), "sketch").where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))
        sized = storage.materialize(sized, spark, "sized-pairs")
        large = F.least("n_a", "n_b") >= SKETCHED
        open_pairs = sized.where(large).select("a", "b", "x", "y").mapInArrow(lambda batches: _kept(batches, close, np.uint8), "a long, b long")
        open_pairs = storage.materialize(open_pairs.unionByName(sized.where(~large).select("a", "b")), spark, "open-pairs")
        sets = _sets(docs, open_pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), width)
        full = both(open_pairs, sets.select(F.col("doc_id").alias("node"), "shingles", F.lit(0).alias("n")), "shingles")
        links = storage.materialize(full.select("a", "b", "x", "y").mapInArrow(lambda batches: _kept(batches, same, np.uint64), "a long, b long"), spark, "links")
        storage.discard(sized, open_pairs, sets)
        return links

    return confirm


def by_rare_shingles(docs: DataFrame, width: int, percent: int) -> Callable[[DataFrame], DataFrame]:
    """Candidate pairs among ``unsettled`` items (node, component) that no centre could join: those of different
    components that share one of their rarest shingles. Two similar sets always do."""

    def pairs(unsettled: DataFrame) -> DataFrame:
        spark = docs.sparkSession
        sets = _sets(docs, unsettled.select(F.col("node").alias("doc_id")), width)

        def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for node, value in zip(batch.column("doc_id"), batch.column("shingles"), strict=True):
                    own = np.frombuffer(value.as_buffer(), np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), node.as_py())), pa.array(own)], names=["node", "shingle"])

        rows = storage.materialize(sets.mapInArrow(spread, "node long, shingle long"), spark, "shingle-rows")
        counts = storage.materialize(rows.groupBy("shingle").agg(F.count("*").alias("n")), spark, "shingle-counts")
        ranked = rows.join(counts.hint("merge"), "shingle").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("s"))
        rarest = F.slice("s", 1, (F.floor((100 - percent) * F.size("s") / 100) + 1).cast("int"))
        keys = ranked.select("node", F.size("s").alias("size"), F.posexplode(rarest).alias("at", "k")).where("k.n > 1").select("node", "size", "at", F.col("k.shingle").alias("bucket"), "k.n")
        keys = storage.materialize(keys.join(unsettled, "node"), spark, "rare-shingles")
        other = lambda rows: rows.select("bucket", F.col("node").alias("other"), F.col("size").alias("size_b"), F.col("component").alias("component_b"), F.col("at").alias("at_b"))
        few, many = keys.where(F.col("n") <= SMALL).drop("n"), keys.where(F.col("n") > SMALL).drop("n")
        near = few.join(other(few), "bucket").unionByName(equal_pairs(many, other(many), "bucket"))
        near = near.where("node < other and component <> component_b").where(100 * F.least("size", "size_b") >= percent * F.greatest("size", "size_b"))
        # Seen from the rarest shingle that two sets share, only those after it can be common too.
        near = near.where((100 + percent) * F.least(F.col("size") - F.col("at"), F.col("size_b") - F.col("at_b")) >= percent * (F.col("size") + F.col("size_b")))
        found = storage.materialize(near.select(F.col("node").alias("a"), F.col("other").alias("b")).distinct(), spark, "pairs")
        storage.discard(sets, rows, counts, keys)
        return found

    return pairs


def groups(docs: DataFrame, width: int = WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text): doc_id, n_shingles, and
    component_id, the smallest id among all documents linked with it, directly or not.

    Texts are compared in lower case (A-Z). A null text or one without words is linked
    with nothing. Ids must be unique; an empty table gives no rows.
    """
    spark = docs.sparkSession
    percent = round(100 * similarity)
    sketched = storage.materialize(sketches(docs, width), spark, "sketches")
    equal = sketched.where("n_shingles > 0").groupBy("content").agg(F.min("doc_id").alias("first"), F.min_by(F.struct("n_shingles", "bands", "sketch"), "doc_id").alias("own"))
    equal = storage.materialize(equal, spark, "distinct-sets")
    members = equal.select(F.explode(F.array_distinct("own.bands")).alias("bucket"), F.col("first").alias("node"))
    marks = equal.select(F.col("first").alias("node"), "own.n_shingles", "own.sketch")
    linked = link(members, confirmed(docs, marks, width, percent), by_rare_shingles(docs, width, percent))
    classes = equal.select("content", "first").join(linked, F.col("first") == F.col("node"), "left").select("content", F.coalesce("component", "first").alias("component"))
    return sketched.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("content")).alias("content")).join(classes, "content", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Group documents that share four fifths of their word pairs and keep one of each group."""
    return groups(load(spark, base, "documents"), width=2).withColumn("kept", F.col("doc_id") == F.col("component_id"))
