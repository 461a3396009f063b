"""Approximate nearest neighbours by a graph of near vectors.

Every distinct vector is a node. Blocks of vectors around shared pivots give each node its first
neighbours; NN-descent then improves them until few change, since neighbours of one node are
often near each other. A query walks the graph greedily: it expands the best nodes found so
far and keeps the best of what it meets. The walk uses vectors rounded to bytes, the
final ranking the original ones.

How well that works depends on the vectors: where lengths differ much, or directions hold no clusters,
the nearest ones lie far apart in the graph. So some queries are also compared with every vector, and while
too few of their nearest are found, all queries look through more and more cells of the space; the last step covers all.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferrule import storage
from ferrule.sources.tables import load

DEGREE = 40
#: First neighbours are sought in blocks of about BLOCK vectors, each vector in OVERLAP of them.
BLOCK = 2500
OVERLAP = 8
#: Nearest leaders whose pivots a vector is compared with.
BEAM = 16
#: The descent ends when a step changes a smaller share of the edges.
SETTLED = 0.001
#: A query expands the best FRONT nodes it knows, HOPS times.
FRONT = 64
HOPS = 3
EDGE = "node long, neighbour long, near float"
#: Share of the nearest vectors that must be found, as measured on SAMPLE queries.
RECALL = 0.95
SAMPLE = 200
#: Cells that a query looks through first; each further step takes WIDER times as many.
PROBES, WIDER = 16, 4
LISTS = "node long, neighbours array<long>, near array<float>"


def _matrix(codes: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(codes.to_pylist()), np.int8).reshape(len(codes), -1).astype(np.float32)


def _best(edges: DataFrame, n: int) -> DataFrame:
    """The n nearest neighbours of each node; ties go to the smaller id."""
    unique = edges.groupBy("node", "neighbour").agg(F.max("near").alias("near"))
    rank = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("near"), "neighbour"))
    return unique.withColumn("rank", rank).where(F.col("rank") <= n).drop("rank")


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose embedding is a direction: no null or non-finite component, not all zero."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    square = F.aggregate(x, F.lit(0.0), lambda a, v: a + v * v)
    fine = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), x.alias("embedding"), F.sqrt(square).alias("norm")).where(fine & (F.col("norm") > 0))


def _codes(largest: float, query: bool):
    """Vectors as bytes. A last component lifts every stored vector to the same length, so that
    near means a large inner product; a query has 0 there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = batch.column("embedding").flatten().to_numpy().reshape(len(batch), -1) / largest
                lift = np.zeros(len(x)) if query else np.sqrt(np.maximum(0, 1 - (x * x).sum(axis=1)))
                x = np.column_stack([x, lift])
                x = np.round(x * 127 / np.maximum(np.abs(x).max(axis=1, keepdims=True), 0.5)) if query else np.round(x * 254).clip(-127, 127)
                yield pa.RecordBatch.from_arrays([batch.column("node"), pa.array([c.tobytes() for c in x.astype(np.int8)], pa.binary())], names=["node", "code"])

    return run


def _cells(pivots: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """A function that finds the OVERLAP nearest of ``pivots`` for each row of a matrix.

    The first pivots also lead groups of the others, and only the pivots of a row's BEAM nearest
    leaders are looked at, so the work per row grows with the root of their number.
    """
    leaders = pivots[: math.ceil(math.sqrt(len(pivots)))]
    led = (2 * pivots @ leaders.T - (leaders * leaders).sum(axis=1)).argmax(axis=1)
    groups = [np.flatnonzero(led == i) for i in range(len(leaders))]
    beam, some = min(BEAM, len(leaders)), min(OVERLAP, len(pivots))

    def run(x: np.ndarray) -> np.ndarray:
        # Products of bytes are whole numbers: the noise decides between equal ones only, so that equal codes spread over their pivots.
        noise = np.random.default_rng(len(x))
        near = np.full((len(x), beam, OVERLAP), -np.inf, np.float32)
        cell = np.full((len(x), beam, OVERLAP), -1)
        first = np.argpartition(-(x @ leaders.T), beam - 1, axis=1)[:, :beam]
        order = np.argsort(first, axis=None, kind="stable")
        for group, at in zip(groups, np.split(order, np.cumsum(np.bincount(first.ravel(), minlength=len(groups)))[:-1]), strict=True):
            if len(group) and len(at):
                found = x[at // beam] @ pivots[group].T
                found += noise.random(found.shape, np.float32) / 2
                best = np.argpartition(-found, min(OVERLAP, len(group)) - 1, axis=1)[:, :OVERLAP]
                near[at // beam, at % beam, : best.shape[1]] = np.take_along_axis(found, best, 1)
                cell[at // beam, at % beam, : best.shape[1]] = group[best]
        near, cell = near.reshape(len(x), -1), cell.reshape(len(x), -1)
        return np.take_along_axis(cell, np.argpartition(-near, some - 1, axis=1)[:, :some], 1)

    return run


def place(points: DataFrame, count: int) -> DataFrame:
    """``points`` with ``cells``, the blocks that each belongs to."""
    chosen = points.orderBy(F.xxhash64("node"), "node").limit(max(1, math.ceil(count * OVERLAP / BLOCK))).collect()
    cells = _cells(_matrix(pa.array([r["code"] for r in chosen], pa.binary()))) if chosen else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                own = cells(_matrix(batch.column("code")))
                lists = pa.ListArray.from_arrays(np.arange(len(own) + 1, dtype=np.int32) * own.shape[1], own.ravel().astype(np.int32))
                yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("code"), lists], names=["node", "code", "cells"])

    return points.mapInArrow(run, "node long, code binary, cells array<int>")


def first_edges(placed: DataFrame) -> DataFrame:
    """Each node's DEGREE nearest among all that share a block with it."""

    def compare(block: pa.Table) -> pa.Table:
        node, x = block.column("node").to_numpy(), _matrix(block.column("code").combine_chunks())
        asks = np.flatnonzero(block.column("asks").to_numpy())
        size = min(DEGREE, len(x) - 1)
        ids, values = [np.zeros(0, np.int64)], [np.zeros(0, np.float32)]
        for at in range(0, len(asks) if size else 0, 512):
            own = asks[at : at + 512]
            near = x[own] @ x.T
            near[np.arange(len(own)), own] = -np.inf
            best = np.argpartition(-near, size - 1, axis=1)[:, :size]
            ids.append(node[best.ravel()])
            values.append(np.take_along_axis(near, best, 1).ravel())
        ends = np.arange(len(asks) + 1, dtype=np.int32) * size
        return pa.table([node[asks], pa.ListArray.from_arrays(ends, np.concatenate(ids)), pa.ListArray.from_arrays(ends, np.concatenate(values))], names=["node", "neighbours", "near"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of = np.repeat(np.arange(len(batch)), batch.column("neighbours").value_lengths().to_numpy())
            ids, near = batch.column("neighbours").flatten().to_numpy(), batch.column("near").flatten().to_numpy()
            order = np.lexsort((ids, -near, of))
            of, ids, near = of[order], ids[order], near[order]
            new = (np.diff(of, prepend=-1) != 0) | (np.diff(ids, prepend=-1) != 0)
            of, ids, near = of[new], ids[new], near[new]
            best = np.arange(len(of)) - np.searchsorted(of, of) < DEGREE
            yield pa.RecordBatch.from_arrays([batch.column("node").take(pa.array(of[best])), pa.array(ids[best]), pa.array(near[best])], names=["node", "neighbour", "near"])

    members = placed.select(F.explode("cells").alias("cell"), "node", "code")
    # The rows of a large block are dealt to several tasks, and each task compares its own with the whole block.
    parts = placed.select(F.explode("cells").alias("cell")).groupBy("cell").agg(F.ceil(F.count("*") / (4 * BLOCK)).alias("parts"))
    blocks = members.join(parts, "cell").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    blocks = blocks.select("cell", "part", "node", "code", (F.pmod(F.xxhash64("node"), "parts") == F.col("part")).cast("int").alias("asks"))
    lists = blocks.groupBy("cell", "part").applyInArrow(compare, "node long, neighbours array<long>, near array<float>")
    return lists.groupBy("node").agg(F.flatten(F.collect_list("neighbours")).alias("neighbours"), F.flatten(F.collect_list("near")).alias("near")).mapInArrow(merge, EDGE)


def descend(edges: DataFrame, placed: DataFrame) -> DataFrame:
    """One step of NN-descent: the neighbours of each node, in either direction, are compared with each other.

    Pairs that share a block, or that met in an earlier step (neither edge is ``fresh``), are known
    already. In the result only the edges found now are fresh.
    """

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for around in batch.column("around"):
                ids, codes, cells, worst, fresh = (around.values.field(i) for i in range(5))
                ids, fresh = ids.to_numpy(), fresh.to_numpy(zero_copy_only=False)
                # A neighbour in both directions is there twice, and fresh if either edge is.
                order = np.lexsort((~fresh, ids))
                first = order[np.diff(ids[order], prepend=-(1 << 63)) != 0]
                ids, fresh, x, worst = ids[first], fresh[first], _matrix(codes)[first], worst.to_numpy()[first]
                cells = cells.flatten().to_numpy().reshape(len(codes), -1)[first]
                near = x @ x.T
                np.fill_diagonal(near, -np.inf)
                a, b = np.nonzero((near > worst[:, None]) & (fresh[:, None] | fresh))
                apart = ~(cells[a][:, :, None] == cells[b][:, None, :]).any(axis=(1, 2))
                out.append((ids[a[apart]], ids[b[apart]], near[a[apart], b[apart]]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out, strict=True)], names=["node", "neighbour", "near"])

    back = edges.select(F.col("neighbour").alias("node"), F.col("node").alias("neighbour"), "near", "fresh")
    rank = F.row_number().over(Window.partitionBy("node").orderBy(F.desc("near"), "neighbour"))
    back = back.withColumn("rank", rank).where(F.col("rank") <= DEGREE).drop("rank")
    both = storage.materialize(edges.unionByName(back).select("node", "neighbour", "fresh"), edges.sparkSession, "around")
    both = both.join(both.where("fresh").select("node").distinct(), "node", "left_semi")
    # A node with fewer than DEGREE neighbours takes any other.
    limits = edges.groupBy("node").agg(F.when(F.count("*") < DEGREE, float("-inf")).otherwise(F.min("near")).cast("float").alias("worst"))
    marked = placed.join(limits, "node").select(F.col("node").alias("neighbour"), "code", "cells", "worst")
    around = both.join(marked, "neighbour").groupBy("node").agg(F.collect_list(F.struct("neighbour", "code", "cells", "worst", "fresh")).alias("around"))
    offers = around.select("around").mapInArrow(meet, EDGE).withColumn("fresh", F.lit(True))
    known = edges.withColumn("fresh", F.lit(False))
    unique = known.unionByName(offers).groupBy("node", "neighbour").agg(F.max("near").alias("near"), F.min("fresh").alias("fresh"))
    return unique.withColumn("rank", rank).where(F.col("rank") <= DEGREE).drop("rank")


def graph(points: DataFrame, count: int) -> DataFrame:
    """(node, neighbour, near): up to DEGREE near nodes of each, improved until few edges change."""
    spark = points.sparkSession
    placed = storage.materialize(place(points, count), spark, "cells")
    edges = storage.materialize(first_edges(placed).withColumn("fresh", F.lit(True)), spark, "graph")
    while edges.where("fresh").count() > SETTLED * DEGREE * count:
        edges = storage.materialize(descend(edges, placed), spark, "graph")
    return edges.drop("fresh")


def walk(edges: DataFrame, points: DataFrame, queries: DataFrame) -> DataFrame:
    """(node, neighbour, near) for each query (node, code): the nearest nodes that a greedy
    search meets when it starts at the query's own place in the graph."""
    spark = edges.sparkSession

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                near = np.einsum("ij,ij->i", _matrix(batch.column("query")), _matrix(batch.column("code")))
                yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("neighbour"), pa.array(near)], names=["node", "neighbour", "near"])

    own = queries.select("node", F.col("code").alias("query"))
    codes = points.select(F.col("node").alias("neighbour"), "code")
    measured = lambda pairs: pairs.join(codes, "neighbour").join(own, "node").select("node", "neighbour", "query", "code").mapInArrow(compare, EDGE)
    links = edges.select(F.col("node").alias("via"), "neighbour")
    itself = queries.select("node", F.col("node").alias("neighbour"))
    pool = storage.materialize(measured(itself.unionByName(edges.join(queries, "node", "left_semi").select("node", "neighbour"))), spark, "walk")
    expanded = itself
    for _ in range(HOPS):
        front = storage.materialize(_best(pool, FRONT).select("node", "neighbour").join(expanded, ["node", "neighbour"], "left_anti"), spark, "front")
        met = front.withColumnRenamed("neighbour", "via").join(links, "via").select("node", "neighbour").distinct()
        met = met.join(pool.select("node", "neighbour"), ["node", "neighbour"], "left_anti")
        pool = storage.materialize(_best(pool.unionByName(measured(met)), 2 * FRONT), spark, "walk")
        expanded = expanded.unionByName(front)
    return pool


def _values(largest: Column) -> Column:
    return F.transform("embedding", lambda v: (v / largest).cast("float"))


def _rows(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def _top(asks: np.ndarray, own: np.ndarray, node: np.ndarray, x: np.ndarray, n: int) -> pa.RecordBatch:
    """The n vectors (node, x) with the largest inner product for each query (own, asks), itself left out."""
    n = min(n, len(node))
    ids, values = [np.zeros(0, np.int64)], [np.zeros(0, np.float32)]
    for at in range(0, len(own) if n else 0, 512):
        near = asks[at : at + 512] @ x.T
        near[own[at : at + 512, None] == node] = -np.inf
        best = np.argpartition(-near, n - 1, axis=1)[:, :n]
        ids.append(node[best.ravel()])
        values.append(np.take_along_axis(near, best, 1).ravel())
    ends = np.arange(len(own) + 1, dtype=np.int32) * n
    lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(c))) for c in (ids, values)]
    return pa.RecordBatch.from_arrays([pa.array(own), *lists], names=["node", "neighbours", "near"])


def _merged(lists: DataFrame, n: int) -> DataFrame:
    """(node, neighbour, near): the n best of all ``lists`` of a node that share no entry."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of = np.repeat(np.arange(len(batch)), batch.column("neighbours").value_lengths().to_numpy())
            ids, near = batch.column("neighbours").flatten().to_numpy(), batch.column("near").flatten().to_numpy()
            order = np.lexsort((ids, -near, of))
            of, ids, near = of[order], ids[order], near[order]
            best = (np.arange(len(of)) - np.searchsorted(of, of) < n) & (near > -np.inf)
            yield pa.RecordBatch.from_arrays([batch.column("node").take(pa.array(of[best])), pa.array(ids[best]), pa.array(near[best])], names=["node", "neighbour", "near"])

    return lists.groupBy("node").agg(F.flatten(F.collect_list("neighbours")).alias("neighbours"), F.flatten(F.collect_list("near")).alias("near")).mapInArrow(merge, EDGE)


def limits(nodes: DataFrame, asking: DataFrame, k: int) -> DataFrame:
    """(node, least, due) for SAMPLE of the queries ``asking`` (node, value): the inner product of the k-th nearest
    of all other ``nodes``, and how many those are."""
    chosen = asking.orderBy(F.xxhash64("node"), "node").limit(SAMPLE).toArrow()
    own, asks = chosen.column("node").to_numpy(), _rows(chosen.column("value")) if len(chosen) else None

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch) and len(own):
                yield _top(asks, own, batch.column("node").to_numpy(), _rows(batch.column("value")), k)

    return _merged(nodes.mapInArrow(compare, LISTS), k).groupBy("node").agg(F.min("near").alias("least"), F.count("*").alias("due"))


class Cells:
    """All ``nodes`` (node, value) by the nearest of some directions, about twice the root of their number."""

    def __init__(self, nodes: DataFrame, count: int) -> None:
        chosen = _rows(nodes.orderBy(F.xxhash64("node", F.lit(1)), "node").limit(2 * math.ceil(math.sqrt(count))).toArrow().column("value"))
        pivots = chosen / np.maximum(np.linalg.norm(chosen, axis=1, keepdims=True), np.float32(1e-30))

        def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if len(batch):
                    x = _rows(batch.column("value"))
                    cell = np.concatenate([(x[at : at + 512] @ pivots.T).argmax(axis=1) for at in range(0, len(x), 512)])
                    yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("value"), pa.array(cell), pa.array(np.linalg.norm(x, axis=1))], names=["node", "value", "cell", "length"])

        self.nodes = storage.materialize(nodes.mapInArrow(put, "node long, value array<float>, cell long, length float"), nodes.sparkSession, "cells")
        lengths = self.nodes.groupBy("cell").agg(F.max("length").alias("length")).toPandas().sort_values("cell")
        self.filled, self.reach = lengths.cell.to_numpy(), pivots[lengths.cell] * lengths.length.to_numpy()[:, None]

    def nearest(self, asking: DataFrame, start: int, end: int, n: int) -> DataFrame:
        """(node, neighbour, near): the n best for each of ``asking`` (node, value) in the cells that come ``start`` to ``end`` for it."""
        filled, reach = self.filled, self.reach

        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, len(batch), 512):
                    part = batch.slice(at, 512)
                    cells = filled[np.argsort(-(_rows(part.column("value")) @ reach.T), axis=1, kind="stable")[:, start:end]]
                    lists = pa.ListArray.from_arrays(np.arange(len(cells) + 1, dtype=np.int32) * cells.shape[1], pa.array(cells.ravel()))
                    yield pa.RecordBatch.from_arrays([part.column("node"), part.column("value"), lists], names=["node", "value", "cells"])

        def compare(held: pa.Table, asks: pa.Table) -> pa.Table:
            if not len(held) or not len(asks):
                return pa.Table.from_batches([], pa.schema([("node", pa.int64()), ("neighbours", pa.list_(pa.int64())), ("near", pa.list_(pa.float32()))]))
            return pa.Table.from_batches([_top(_rows(asks.column("value")), asks.column("node").to_numpy(), held.column("node").to_numpy(), _rows(held.column("value")), n)])

        asks = storage.materialize(asking.mapInArrow(choose, "node long, value array<float>, cells array<long>").select("node", "value", F.explode("cells").alias("cell")), asking.sparkSession, "asks")
        # Both sides of a large cell are dealt to several tasks, and each share of the one meets each of the other.
        shares = lambda rows, name: rows.groupBy("cell").agg(F.ceil(F.count("*") / (4 * BLOCK)).alias(name))
        sizes = storage.materialize(shares(self.nodes, "parts").join(shares(asks, "turns"), "cell"), asking.sparkSession, "cell-sizes")
        each = lambda name: F.explode(F.sequence(F.lit(1).cast("long"), F.col(name)))
        dealt = lambda name: F.pmod(F.xxhash64("node"), name) + 1
        held = self.nodes.join(sizes, "cell").select("cell", dealt("parts").alias("part"), each("turns").alias("turn"), "node", "value")
        asks = asks.join(sizes, "cell").select("cell", each("parts").alias("part"), dealt("turns").alias("turn"), "node", "value")
        key = ["cell", "part", "turn"]
        return _merged(held.groupBy(*key).cogroup(asks.groupBy(*key)).applyInArrow(compare, LISTS), n)


def search(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The k nearest other rows, by inner product, of every row of ``vectors`` (vec_id,
    embedding) for which ``is_query`` holds: query_id, rank from 1, vec_id, score.

    Null, zero and non-finite vectors take no part. Equal vectors are one node of the graph, and each
    of their rows can be an answer. Ties go to the smaller vec_id; a table of one vector gives no rows.
    All vectors must have the same number of components.
    """
    spark = vectors.sparkSession
    rows = storage.materialize(usable(vectors), spark, "vectors")
    distinct = rows.groupBy("embedding").agg(F.min("vec_id").alias("node"))
    distinct = storage.materialize(distinct, spark, "nodes")
    count, largest = distinct.count(), rows.agg(F.max("norm")).first()[0] or 1.0
    members = storage.materialize(rows.join(distinct, "embedding").select("vec_id", "node", is_query.alias("asks")), spark, "members")
    points = storage.materialize(distinct.mapInArrow(_codes(largest, False), "node long, code binary"), spark, "points")
    asking = members.where("asks").select("node").distinct()
    queries = storage.materialize(distinct.join(asking, "node", "left_semi").mapInArrow(_codes(largest, True), "node long, code binary"), spark, "queries")
    dot = F.aggregate(F.zip_with("x", "y", lambda a, b: a * b), F.lit(0.0), lambda a, v: a + v)

    def scored(found: DataFrame) -> DataFrame:
        pairs = found.select("node", "neighbour").join(distinct.select("node", F.col("embedding").alias("x")), "node")
        pairs = pairs.join(distinct.select(F.col("node").alias("neighbour"), F.col("embedding").alias("y")), "neighbour")
        return storage.materialize(pairs.select("node", "neighbour", dot.alias("score")), spark, "scored")

    known = scored(walk(graph(points, count), points, queries))
    nodes = distinct.select("node", _values(F.lit(largest)).alias("value"))
    asking = distinct.join(asking, "node", "left_semi").select("node", _values(F.array_max(F.transform("embedding", F.abs))).alias("value"), F.array_max(F.transform("embedding", F.abs)).alias("unit"))
    asking = storage.materialize(asking, spark, "asking")
    least = storage.materialize(limits(nodes, asking, k).join(asking.select("node", "unit"), "node"), spark, "limits")
    due = least.agg(F.sum("due")).first()[0] or 0
    cells, start, end = None, 0, PROBES
    while due:
        # Scores are compared in single precision, so equal ones may differ a little.
        near = known.where("node <> neighbour").join(F.broadcast(least), "node").where(F.col("score") / F.col("unit") / largest >= F.col("least") - 1e-6 * F.abs("least"))
        hits = near.groupBy("node").agg(F.least(F.count("*"), F.first("due")).alias("hits")).agg(F.sum("hits")).first()[0] or 0
        if hits >= RECALL * due or (cells and start >= len(cells.filled)):
            break
        cells = cells or Cells(nodes, count)
        more = scored(cells.nearest(asking, start, end, 2 * k).join(known, ["node", "neighbour"], "left_anti"))
        known = known.unionByName(more)
        start, end = end, WIDER * end
    # Of equal vectors only the first k + 1 rows can be among the k nearest others.
    first = F.row_number().over(Window.partitionBy("node").orderBy("vec_id"))
    answers = members.select(F.col("node").alias("neighbour"), "vec_id", first.alias("nth")).where(F.col("nth") <= k + 1).drop("nth")
    order = [F.desc("score"), F.col("vec_id")]
    near = known.join(answers, "neighbour").withColumn("nth", F.row_number().over(Window.partitionBy("node").orderBy(*order))).where(F.col("nth") <= k + 1)
    asked = members.where("asks").select(F.col("vec_id").alias("query_id"), "node").join(near.select("node", "vec_id", "score"), "node").where("query_id <> vec_id")
    return asked.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order))).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest rows of every twentieth vector."""
    return search(load(spark, base, "embeddings"), F.col("vec_id") % 20 == 0)
