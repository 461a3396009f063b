"""Packing of tokenised documents into training sequences of fixed capacity.

A document longer than a sequence is cut into full sequences and a rest. How the rests
fit together is a cutting-stock problem: a linear program over the histogram of their
lengths, solved by column generation, gives the best mix of patterns ("one of 1,200 and two
of 420 tokens"). Each task then ranks its own documents by length and fills the patterns
from them, so no token is shuffled. What rounding leaves over is packed best fit first.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule import storage
from ferrule.llm import arrays, tokens
from ferrule.sources.tables import load

CAPACITY = 2048
END = 1
#: Length classes per sequence: a rest is planned at its length rounded up to 1/128 of the capacity.
CLASSES = 128
BLOCK_TOKENS = 8_000_000

PIECES = "doc_id long, start long, length long, doc_tokens long, tokens binary"
PACKED = PIECES + ", sequence_id long, offset long"


def _cut(ranks_file: str, capacity: int, end: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokens.encoder(ranks_file).encode
        for batch, texts in arrays.slices(batches, "text"):
            ids, at = encode(texts)
            rows = []
            for doc, lo, hi in zip(batch.column("doc_id").to_pylist(), at[:-1].tolist(), at[1:].tolist(), strict=True):
                own = np.append(ids[lo:hi], np.uint32(end)).astype("<u4")
                rows += [(doc, s, min(capacity, len(own) - s), len(own), own[s : s + capacity].tobytes()) for s in range(0, len(own), capacity)]
            kinds = [pa.int64()] * 4 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names=["doc_id", "start", "length", "doc_tokens", "tokens"])

    return run


def best_pattern(values: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The multiset of sizes of most value that fits the capacity (unbounded knapsack)."""
    best, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fits = np.flatnonzero(sizes <= room)
        best[room] = best[room - 1]
        if len(fits):
            gain = values[fits] + best[room - sizes[fits]]
            if gain[i := int(gain.argmax())] > best[room] + 1e-12:
                best[room], last[room] = gain[i], fits[i]
    pattern, room = np.zeros(len(sizes), int), capacity
    while room > 0:
        if last[room] < 0:
            room -= 1
        else:
            pattern[last[room]] += 1
            room -= sizes[last[room]]
    return float(best[capacity]), pattern


def plan_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int = CLASSES, tolerance: float = 1e-3, rounds: int = 5000) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one per row, copies of each size) and how often to use each, so that the
    demand is met with the fewest sequences; fractions are allowed. Simplex steps over
    columns that the knapsack prices, until no column gains more than ``tolerance`` of a
    sequence; every step's answer meets the demand."""
    patterns = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / np.diag(patterns))
    use = inverse @ demand
    for _ in range(rounds):
        worth, pattern = best_pattern(inverse.sum(axis=0), sizes, capacity)
        if worth <= 1 + tolerance:
            break
        step = inverse @ pattern
        ratio = np.where(step > 1e-9, use / np.where(step > 1e-9, step, 1), np.inf)
        leaves = int(ratio.argmin())
        patterns[:, leaves] = pattern
        use = use - ratio[leaves] * step
        use[leaves] = ratio[leaves]
        inverse[leaves] /= step[leaves]
        others = np.arange(len(step)) != leaves
        inverse[others] -= np.outer(step[others], inverse[leaves])
    return patterns.T.astype(int), np.maximum(use, 0)


def fill(lengths: np.ndarray, unit: int, capacity: int, sizes: np.ndarray, patterns: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """A sequence number for each piece. ``shares``: uses of each pattern per piece packed."""
    out = np.full(len(lengths), -1)
    full = np.flatnonzero(lengths >= capacity)
    out[full] = np.arange(len(full))
    made = len(full)
    rest = np.flatnonzero(lengths < capacity)
    order = rest[np.argsort(lengths[rest], kind="stable")]
    kind = -(-lengths[order] // unit)
    low, high = np.searchsorted(kind, sizes), np.searchsorted(kind, sizes, "right")
    for pattern, share in zip(patterns, shares * len(rest), strict=True):
        parts = np.flatnonzero(pattern)
        copies = min(int(share), *((high - low)[parts] // pattern[parts])) if len(parts) else 0
        for i in parts if copies else ():
            taken = copies * pattern[i]
            high[i] -= taken
            out[order[high[i] : high[i] + taken]] = made + np.arange(taken) % copies
        made += copies
    left = np.concatenate([order[a:b] for a, b in zip(low, high, strict=True)] or [order])
    ranked = left[np.argsort(-lengths[left], kind="stable")]
    room_for: list[list[int]] = [[] for _ in range(capacity + 1)]
    open_rooms = np.zeros(capacity + 1, bool)
    for i, size in zip(ranked.tolist(), lengths[ranked].tolist(), strict=True):
        room = size + int(open_rooms[size:].argmax())
        if open_rooms[room]:
            sequence = room_for[room].pop()
            open_rooms[room] = bool(room_for[room])
        else:
            sequence, room, made = made, capacity, made + 1
        out[i] = sequence
        room_for[room - size].append(sequence)
        open_rooms[room - size] = room > size
    return out


def _assign(capacity: int, unit: int, sizes: np.ndarray, patterns: np.ndarray, shares: np.ndarray):
    def packed(block: list[pa.RecordBatch], first: int) -> tuple[pa.RecordBatch, int]:
        table = pa.Table.from_batches(block).combine_chunks()
        lengths = table.column("length").to_numpy()
        sequence = fill(lengths, unit, capacity, sizes, patterns, shares)
        order = np.argsort(sequence, kind="stable")
        before = np.cumsum(lengths[order]) - lengths[order]
        start = np.searchsorted(sequence[order], sequence[order])
        offset = np.empty(len(order), np.int64)
        offset[order] = before - before[start]
        table = table.append_column("sequence_id", pa.array(first + sequence)).append_column("offset", pa.array(offset))
        return table, first + int(sequence.max()) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block: list[pa.RecordBatch] = []
        held, first = 0, TaskContext.get().partitionId() << 40
        for batch in batches:
            for at in range(0, len(batch), 1024):
                block.append(part := batch.slice(at, 1024))
                held += part.nbytes // 4
                if held >= BLOCK_TOKENS:
                    table, first = packed(block, first)
                    yield from table.to_batches(1024)
                    block, held = [], 0
        if block:
            yield from packed(block, first)[0].to_batches(1024)

    return run


def pack(docs: DataFrame, ranks_file: str, capacity: int = CAPACITY, end: int = END) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    Returns one row per piece of a document: doc_id, start (tokens of the document before
    it), length, doc_tokens, tokens (little-endian unsigned 32-bit ids), sequence_id, and offset, its place in the
    sequence. Every document ends with the id ``end``; a null or empty text is that id
    alone, and repeated rows are packed each for itself. No rows give no rows.
    """
    spark = docs.sparkSession
    spark_rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = storage.materialize(spark_rows.mapInArrow(_cut(ranks_file, capacity, end), PIECES), spark, "pieces")
    unit = -(-capacity // CLASSES)
    kinds = pieces.where(F.col("length") < capacity).groupBy(F.ceil(F.col("length") / unit).cast("int").alias("size")).count().orderBy("size").collect()
    sizes, demand = np.array([r["size"] for r in kinds], int), np.array([r["count"] for r in kinds], float)
    patterns, use = plan_patterns(sizes, demand, capacity // unit) if len(kinds) else (np.zeros((0, 0), int), np.zeros(0))
    shares = use / max(1, demand.sum())
    return pieces.mapInArrow(_assign(capacity, unit, sizes, patterns, shares), PACKED)


def ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every piece of every document with its place in a sequence and a checksum of its ids."""
    return pack(load(spark, base, "documents"), ranks_path()).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
