"""Search for passages of a benchmark in training texts, tolerant of changed words.

A spaced seed is a mask over consecutive words that ignores some of them. If a passage was
copied with a word changed here and there, some seed still hashes to the same value in both texts.
Seeds of the benchmark are joined with those of the corpus; each hit aligns the two
texts, and the words around it are compared place by place.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule import storage
from ferrule.llm import arrays
from ferrule.sources.tables import load

#: Together these fit every stretch of LEAST_WORDS words of which SAME are equal.
MASKS = ("11110111", "111001111", "1101011011", "11100101011")
#: Items of so many words are shorter than every mask and must be copied exactly.
SHORT = range(5, 8)
#: A leak is a stretch of so many words, or a whole shorter item, of which this share is equal.
LEAST_WORDS = 13
SAME = 0.8
#: Seeds of the benchmark are looked up in blocks of this many (16 MB in every task).
BLOCK = 2_000_000

_FACTORS = np.random.default_rng(5).integers(1, 1 << 62, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_MARKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def normalised(texts: arrays.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words in lower case without marks, and where each text's begin."""
    words = arrays.split(texts, _MARKS)
    return arrays.word_hashes(texts, words, lower=True), words.first


def seeds(hashes: np.ndarray, first: np.ndarray, short: Sequence[int], whole: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, word number and hash of every seed that lies inside one text. All words of a stretch as
    long as a number in ``short`` are a seed as well; if ``whole``, only where they are the whole text."""
    of = np.repeat(np.arange(len(first) - 1), np.diff(first))
    out = []
    for mask in (*MASKS, *("1" * words for words in short)):
        n = max(0, len(hashes) - len(mask) + 1)
        value = np.full(n, int(mask, 2), np.uint64)
        for j in (j for j, c in enumerate(mask) if c == "1"):
            value += hashes[j : j + n] * _FACTORS[j]
        fits = of[:n] == of[len(mask) - 1 :][:n]
        if whole and "0" not in mask:
            fits &= np.diff(first)[of[:n]] == len(mask)
        at = np.flatnonzero(fits)
        out.append((of[at], at - first[of[at]], arrays.mix(value[at])))
    return tuple(map(np.concatenate, zip(*out, strict=True)))


def longest_leak(text: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, float]:
    """Where item and text agree best if item word i lies at text word i + shift: first and
    last word of the text, end exclusive, and the share of equal words; (0, 0, 0.0) if nowhere enough."""
    low, high = max(0, -shift), min(len(item), len(text) - shift)
    need = min(LEAST_WORDS, len(item))
    if high - low < need:
        return 0, 0, 0.0
    same = np.concatenate(([0], np.cumsum(item[low:high] == text[low + shift : high + shift])))
    good = np.flatnonzero(same[need:] - same[:-need] >= SAME * need - 1e-9)
    if not len(good):
        return 0, 0, 0.0
    a, b = int(good[0]), int(good[-1]) + need
    return a + low + shift, b + low + shift, float((same[b] - same[a]) / (b - a))


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Passages of ``benchmark`` (item_id, text) in ``docs`` (doc_id, text): one row per
    document and item, with doc_id, item_id, first_word and end_word of the document's stretch, and same, the share of equal words.

    Case and marks don't count. Items of five to seven words are found where they are copied exactly; still
    shorter ones are ordinary phrases that prove no leak and are never found. Nor is anything in null or
    empty texts. Of rows that share an id each is searched, and the longest passage reported.
    """
    spark = docs.sparkSession
    seeded = "id long, words binary, seeds array<struct<place: long, seed: long>>"

    def listed(known: np.ndarray | None, short: Sequence[int]):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch, texts in arrays.slices(batches, "text"):
                hashes, first = normalised(texts)
                of, place, value = seeds(hashes, first, short, known is None)
                value = arrays.signed(value)
                if known is not None:
                    hit = known[np.minimum(np.searchsorted(known, value), len(known) - 1)] == value
                    of, place, value = of[hit], place[hit], value[hit]
                order = np.argsort(of, kind="stable")
                kept, start = np.unique(of[order], return_index=True)
                found = pa.StructArray.from_arrays([pa.array(place[order]), pa.array(value[order])], names=["place", "seed"])
                words = pa.array([hashes[first[i] : first[i + 1]].astype("<u8").tobytes() for i in kept], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(kept)), words, pa.ListArray.from_arrays(np.append(start, len(order)).astype(np.int32), found)], names=["id", "words", "seeds"])

        return run

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, item, text, words, shifts in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "item_id", "text", "item", "shifts")), strict=True):
                text, words = np.frombuffer(text, np.uint64), np.frombuffer(words, np.uint64)
                a, b, same = max((longest_leak(text, words, s) for s in sorted(shifts)), key=lambda x: (x[1] - x[0], x[2]))
                if b:
                    rows.append((doc, item, a, b, same))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=["doc_id", "item_id", "first_word", "end_word", "same"])

    named = lambda df, name: df.select(F.col(name).cast("long").alias("id"), F.col("text").cast("string").alias("text")).where("id is not null")
    items = storage.materialize(named(benchmark, "item_id").mapInArrow(listed(None, SHORT), seeded), spark, "benchmark-seeds")
    # Rows that share an id are told apart by their words.
    version = F.xxhash64("words")
    tests = items.select(F.col("id").alias("item_id"), version.alias("item_version"), F.explode("seeds").alias("s")).select("item_id", "item_version", "s.seed", F.col("s.place").alias("item_place"))
    # At most one row for each length in SHORT.
    short = sorted(r[0] for r in items.select((F.length("words") / 8).cast("int").alias("n")).where(F.col("n") < len(MASKS[0])).distinct().collect())
    blocks = max(1, -(-tests.count() // BLOCK))
    found = None
    for i in range(blocks):
        own = tests.select("seed").distinct().where(F.pmod(F.xxhash64("seed"), F.lit(blocks)) == i).toArrow().column("seed").to_numpy()
        if len(own):
            part = named(docs, "doc_id").mapInArrow(listed(np.sort(own), short), seeded)
            found = part if found is None else found.unionByName(part)
    if found is None:
        return spark.createDataFrame([], "doc_id long, item_id long, first_word long, end_word long, same double")
    found = storage.materialize(found.where(F.size("seeds") > 0), spark, "seed-hits")
    hits = found.select(F.col("id").alias("doc_id"), version.alias("version"), F.explode("seeds").alias("s")).select("doc_id", "version", "s.place", "s.seed")
    pairs = hits.join(tests, "seed").groupBy("doc_id", "version", "item_id", "item_version").agg(F.collect_set(F.col("place") - F.col("item_place")).alias("shifts"))
    texts = found.select(F.col("id").alias("doc_id"), version.alias("version"), F.col("words").alias("text")).dropDuplicates(["doc_id", "version"])
    whole = items.select(F.col("id").alias("item_id"), version.alias("item_version"), F.col("words").alias("item")).dropDuplicates(["item_id", "item_version"])
    passages = pairs.join(texts, ["doc_id", "version"]).join(whole, ["item_id", "item_version"]).mapInArrow(verify, "doc_id long, item_id long, first_word long, end_word long, same double")
    passage = F.struct((F.col("end_word") - F.col("first_word")).alias("words"), "same", "first_word", "end_word")
    longest = passages.groupBy("doc_id", "item_id").agg(F.max(passage).alias("p"))
    return longest.select("doc_id", "item_id", "p.first_word", "p.end_word", "p.same")


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the place of the passage."""
    return leaks(load(spark, base, "documents"), load(spark, base, "benchmark"))
