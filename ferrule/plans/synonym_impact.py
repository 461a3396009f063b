"""What a learned dictionary would change in search, entry by entry, before it replaces built-in entries.

The catalogue is reduced to its distinct values with their row counts first, so the cost follows
the vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.functions.text import lookup_key
from ferrule.operators.dictionary import clean
from ferrule.plans.search import prefix_matches
from ferrule.sources.tables import load
from ferrule.storage import materialize

#: Catalogue columns and the request column that each facet stands for.
CATALOG_COLUMNS = {"valve_type": ["valve_type"], "material": ["body_material"], "connection": ["end_connection_inlet", "end_connection_outlet"]}
REQUEST_COLUMNS = {"valve_type": "valve_type", "material": "material", "connection": "end_connection"}


def synonym_impact(learned: DataFrame, builtin: DataFrame, catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """(facet, term, built_in, before, after, gained, lost, requests) for each facet and term of ``learned``.

    ``before`` and ``after`` are the catalogue rows that the term reaches with the built-in and with the learned
    targets; ``gained`` and ``lost`` those that only one of the two reaches. A term without built-in
    targets reaches the types that start with it, or the other values that equal it. ``requests`` ask for the term.
    """
    spark = learned.sparkSession
    facets = lambda d: clean(d).where(F.col("facet").isin(*CATALOG_COLUMNS)).select("facet", "term", F.col("target").alias("value")).distinct()
    new, known = facets(learned), facets(builtin)
    terms = new.select("facet", "term").distinct().join(known.select("facet", "term", F.lit(True).alias("built_in")).distinct(), ["facet", "term"], "left")

    # Rows with the same values in a facet's columns are one unit; a unit is reached through any of its values.
    held = F.explode(F.array(*[F.struct(F.lit(facet).alias("facet"), F.array_sort(F.array_distinct(F.array_compact(F.array(*columns)))).alias("held")) for facet, columns in CATALOG_COLUMNS.items()]))
    units = materialize(catalog.select(held.alias("u")).select("u.*").groupBy("facet", "held").agg(F.count("*").alias("rows")), spark, "catalog-values")
    values = units.select("facet", "held", "rows", F.explode("held").alias("value"))

    other = terms.where("built_in is null").select("facet", "term")
    types = values.where("facet = 'valve_type'").select("value").distinct()
    started = prefix_matches(other.where("facet = 'valve_type'").select(F.col("term").alias("sig"), F.col("term").alias("t")), types)
    old = known.join(terms.select("facet", "term"), ["facet", "term"], "left_semi").unionByName(other.where("facet <> 'valve_type'").withColumn("value", F.col("term")))
    old = old.unionByName(started.select(F.lit("valve_type").alias("facet"), F.col("sig").alias("term"), "value"))

    lists = old.withColumn("is_new", F.lit(False)).unionByName(new.withColumn("is_new", F.lit(True)))
    reached = lists.join(values, ["facet", "value"]).groupBy("facet", "term", "held", "rows").agg(F.max("is_new").alias("after"), F.max(~F.col("is_new")).alias("before"))
    total = lambda where, name: F.sum(F.when(where, F.col("rows")).otherwise(0)).alias(name)
    before, after = F.col("before"), F.col("after")
    changes = reached.groupBy("facet", "term").agg(total(before, "before"), total(after, "after"), total(after & ~before, "gained"), total(before & ~after, "lost"))

    asked = F.explode(F.array(*[F.struct(F.lit(facet).alias("facet"), lookup_key(F.col(column)).alias("term")) for facet, column in REQUEST_COLUMNS.items()]))
    asked = requests.select(asked.alias("a")).select("a.*").groupBy("facet", "term").agg(F.count("*").alias("requests"))
    rows = terms.join(changes, ["facet", "term"], "left").join(asked, ["facet", "term"], "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("before", "after", "gained", "lost", "requests")]
    return rows.select("facet", "term", F.coalesce("built_in", F.lit(False)).alias("built_in"), *counts)


def learned_synonym_impact(spark: SparkSession, base: str) -> DataFrame:
    return synonym_impact(*[load(spark, base, name) for name in ("learned_synonyms", "facet_synonyms", "catalog_specs", "search_requests")])
