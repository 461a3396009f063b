"""Hard negatives: for an anchor and each of its nearest vectors of the same label, vectors of other
labels that are nearly as near.

Blocks of anchors meet blocks of all vectors, and a task passes on only what can still be wanted
of its block: first the nearest of the same label, then, once it is known how near these are, the
nearest others within each one's range of scores. Both go through one secondary sort by anchor,
descending score and id. Reading an anchor's rows in that order, a vector of the same label opens a
range and every other one is emitted to the ranges open for it, so no anchor's rows are ever held.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ferrule import storage

#: Negatives score between these percentages of the positive's score.
RANGE = (30, 90)
POSITIVES, NEGATIVES = 5, 10
#: Components are compared in steps of 1 / SCALE.
SCALE = 256
ROWS, ANCHORS = 4096, 1024

_PAIRS = "anchor_id long, score long, vec_id long, same boolean"


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """``rows`` (vec_id, label, embedding) as blocks of at most ``size`` vectors, each one matrix in order of id."""
    columns = rows.columns

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), size):
                part = batch.slice(at, size)
                part = part.take(pa.array(np.argsort(part.column("vec_id").to_numpy(), kind="stable")))
                vectors = part.column("embedding")
                length = np.diff(vectors.offsets.to_numpy())
                matrix = np.zeros((len(part), int(length.max(initial=0))))
                matrix[np.arange(matrix.shape[1]) < length[:, None]] = vectors.flatten().to_numpy()
                found = {"ids": part.column("vec_id"), "labels": part.column("label")}
                if "least" in columns:
                    found["least"] = part.column("least")
                lists = [pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), column) for column in found.values()]
                yield pa.RecordBatch.from_arrays([*lists, pa.array([matrix.shape[1]], pa.int32()), pa.array([np.floor(SCALE * matrix).tobytes()], pa.binary())], names=[*found, "width", "components"])

    lists = "ids array<long>, labels array<long>" + (", least array<array<long>>" if "least" in columns else "")
    return rows.mapInArrow(build, f"{lists}, width int, components binary")


def _scores(anchors: dict, rows: dict) -> np.ndarray:
    """Exact inner products; components that only one side has count as zero."""
    a, b = (np.frombuffer(side["components"]).reshape(-1, side["width"]) if side["width"] else np.zeros((len(side["ids"]), 0)) for side in (anchors, rows))
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * width >= 1 << 53:
        return a.astype(np.int64) @ b.astype(np.int64).T
    return (a @ b.T).astype(np.int64)


def first(scores: np.ndarray, places: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` of ``places`` with the highest scores, ties by place."""
    if len(places) <= k:
        return places
    own = scores[places]
    least = np.partition(own, -k)[-k]
    above = places[own > least]
    return np.concatenate([above, places[own == least][: k - len(above)]])


def _pairs(anchors: DataFrame, rows: DataFrame, same: bool, keep: int) -> DataFrame:
    """Pairs (anchor_id, score, vec_id, same) that can still be wanted of each block of ``rows``: the nearest of
    the anchor's label, or those of other labels in the range of each score in ``least``."""

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                left, right = (batch.column(side)[i].as_py() for side in ("anchors", "rows"))
                scores = _scores(left, right)
                ids, labels = np.array(right["ids"]), np.array(right["labels"])
                found = []
                for j, (anchor, label) in enumerate(zip(left["ids"], left["labels"], strict=True)):
                    own = scores[j]
                    if same:
                        chosen = first(own, np.flatnonzero((labels == label) & (ids != anchor)), keep)
                    else:
                        others = np.flatnonzero(labels != label)
                        reach = 100 * own[others]
                        ranges = [others[(reach >= RANGE[0] * p) & (reach <= RANGE[1] * p)] for p in set(left["least"][j])]
                        chosen = np.unique(np.concatenate([first(own, places, keep) for places in ranges]))
                    found.append((np.full(len(chosen), anchor), own[chosen], ids[chosen]))
                a, score, b = (np.concatenate(column) for column in zip(*found, strict=True))
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(score), pa.array(b), pa.array(np.full(len(a), same))], names=["anchor_id", "score", "vec_id", "same"])

    side = lambda table, name: table.select(F.struct("*").alias(name))
    # Every block of vectors meets every block of anchors: a fixed query set against all rows.
    return side(rows, "rows").crossJoin(side(anchors, "anchors")).mapInArrow(meet, _PAIRS)


def _in_order(pairs: DataFrame) -> DataFrame:
    """All pairs of an anchor in one partition, nearest first; of equal scores the anchor's label comes first, then the smaller id."""
    return pairs.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), F.desc("same"), "vec_id")


def _nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first POSITIVES rows of each anchor."""
    anchor, count = None, 0
    for batch in batches:
        keep = []
        for own in batch.column("anchor_id").to_pylist():
            anchor, count = own, count + 1 if own == anchor else 1
            keep.append(count <= POSITIVES)
        yield batch.filter(pa.array(keep, pa.bool_()))


def _emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    anchor, opened = None, []
    for batch in batches:
        out = []
        for own, score, vec, same in zip(*[column.to_pylist() for column in batch.columns], strict=True):
            if own != anchor:
                anchor, opened = own, []
            if same:
                opened.append([vec, score, 0])
                continue
            # Scores only fall, so a range that is full or lies above takes nothing more.
            opened = [o for o in opened if o[2] < NEGATIVES and 100 * score >= RANGE[0] * o[1]]
            for o in opened:
                if 100 * score <= RANGE[1] * o[1]:
                    o[2] += 1
                    out.append((own, o[0], o[2], vec, o[1], score))
        columns = zip(*out, strict=True) if out else [[]] * 6
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if n == "rank" else pa.int64()) for n, c in zip(names, columns, strict=True)], names=names)


def mine(vectors: DataFrame, anchor: Column) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows of ``vectors``
    (vec_id, embedding, label) that ``anchor`` selects.

    Scores are inner products of components in whole steps, floor(SCALE * x), and must fit a long. An anchor's
    positives are the POSITIVES nearest others of its label, fewer if there are no more; each gets the nearest
    NEGATIVES vectors of other labels whose score lies within RANGE percent of its own. Ties go to the smaller id.

    Rows take no part if their id, label or vector is null, or a component is null or not finite. Of rows with one
    id, the least by label and components counts. Vectors of unequal length are compared over the components
    that both have. Anchors without positives or negatives, and empty tables, give no rows.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"), F.coalesce(anchor, F.lit(False)).alias("anchor"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(finite & F.col("vec_id").isNotNull() & F.col("label").isNotNull())
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "embedding", "anchor")).alias("row")).select("vec_id", "row.*")
    rows = storage.materialize(rows, spark, "vectors")
    anchors = rows.where("anchor").drop("anchor")
    # Small tables too are cut for all executors, since the work grows with rows times anchors.
    spread = rows.drop("anchor").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "vec_id")
    blocks = storage.materialize(_blocks(spread, ROWS), spark, "vector-blocks")
    asked = storage.materialize(_blocks(anchors, ANCHORS), spark, "anchor-blocks")
    positives = storage.materialize(_in_order(_pairs(asked, blocks, True, POSITIVES)).mapInArrow(_nearest, _PAIRS), spark, "positives")
    known = anchors.join(positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("score").alias("least")), "vec_id")
    asked = storage.materialize(_blocks(known, ANCHORS), spark, "anchor-blocks")
    pairs = positives.unionByName(_pairs(asked, blocks, False, NEGATIVES))
    return _in_order(pairs).mapInArrow(_emit, "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
