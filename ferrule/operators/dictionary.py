"""Synonym dictionaries as small dimension tables.

A dictionary row is (facet, term, target, ordinal): ``term`` is the lower-case lookup
key and ``ordinal`` the order of the targets of one term. Lookups are joins against the
dictionary, never Python dictionaries, so a dictionary can be replaced by data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def clean(synonyms: DataFrame) -> DataFrame:
    """Distinct (facet, term, ordinal) entries."""
    return synonyms.select("facet", "term", "target", "ordinal").dropDuplicates(["facet", "term", "ordinal"])


def target_lists(synonyms: DataFrame) -> DataFrame:
    """(facet, term, targets) with targets in ordinal order."""
    return (
        clean(synonyms)
        .groupBy("facet", "term")
        .agg(F.sort_array(F.collect_list(F.struct("ordinal", "target"))).alias("_t"))
        .select("facet", "term", F.col("_t.target").alias("targets"))
    )


def lookup(df: DataFrame, key: Column, lists: DataFrame, facet: str, out: str) -> DataFrame:
    """Left-join the target list of ``facet`` whose term equals ``key`` as column ``out``."""
    side = lists.where(F.col("facet") == facet).select(F.col("term").alias(f"_{out}_term"), F.col("targets").alias(out))
    return df.join(side, key == F.col(f"_{out}_term"), "left").drop(f"_{out}_term")


def overlay(builtin: DataFrame, learned: DataFrame) -> DataFrame:
    """Dictionary with learned entries laid over built-in ones: every (facet, term) the
    learned dictionary defines takes the learned targets only; other built-in terms stay.
    ``origin`` tells which dictionary an entry comes from."""
    b = clean(builtin).withColumn("origin", F.lit("builtin"))
    l_ = clean(learned).withColumn("origin", F.lit("learned"))
    kept = b.join(l_.select("facet", "term").distinct(), ["facet", "term"], "left_anti")
    return kept.unionByName(l_)
