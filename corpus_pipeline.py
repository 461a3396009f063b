"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that the one before kept and is written out before the next
begins, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule import storage
from ferrule.llm import decontamination, lines, near_duplicates, packing, quality
from ferrule.sources.tables import load


def keep_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    model = quality.fit(docs, load(spark, base, "labels"))
    return quality.score(docs, model).where(F.col("score") >= quality.KEEP_FROM).select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Take lines that an earlier document holds out of the texts; a document of nothing else goes."""
    rest = lines.without_repeated_lines(docs).where("removed = 0 or trim(kept) <> ''")
    changed = rest.select(F.col("doc").withField("text", F.col("kept")).alias("doc"))
    return changed.select(F.col("doc").withField("n_chars", F.length("doc.text").cast("long")).alias("doc")).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    kept = near_duplicates.groups(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item."""
    leaked = decontamination.leaks(docs, load(spark, base, "benchmark")).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti")


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Pack what is left into token sequences."""
    return packing.pack(docs, packing.ranks_path())


STAGES = [
    ("quality", keep_good),
    ("lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents below ``base``."""
    docs = load(spark, base, "documents")
    for name, stage in STAGES:
        docs = storage.materialize(stage(spark, docs, base), spark, name.replace(" ", "-"))
    return docs
