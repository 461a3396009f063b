"""Candidates for the search dictionary, learned from what past requests were matched to.

If requests for "ss" were mostly answered with products of stainless steel, "ss" probably means that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.functions import json as J
from ferrule.functions.text import lookup_key
from ferrule.plans.results import is_matched
from ferrule.plans.synonym_impact import CATALOG_COLUMNS, REQUEST_COLUMNS
from ferrule.sources.tables import load

ROW = ["job_id", "row_index"]


def latest_answers(changes: DataFrame) -> DataFrame:
    """(job_id, row_index, matched, product): the result last written for each row of a job. Clearing a job and expiry undo nothing."""
    v = J.parse("payload")
    single = changes.where((F.col("op") == "put_one") & J.as_object(v).isNotNull()).select("job_id", "row_index", "seq", F.lit(0).alias("at"), v.alias("e"))
    lists = changes.where("op = 'put_all'").select("job_id", "seq", F.posexplode(F.try_variant_get(v, "$.results", "array<variant>")).alias("at", "e"))
    lists = lists.select("job_id", F.try_variant_get("e", "$.rowIndex", "int").alias("row_index"), "seq", "at", "e")
    written = single.unionByName(lists).where("row_index is not null")
    answer = F.struct(is_matched(F.col("e")).alias("matched"), F.try_variant_get("e", "$.productId", "bigint").alias("product"))
    return written.groupBy(*ROW).agg(F.max_by(answer, F.struct("seq", "at")).alias("a")).select(*ROW, "a.*")


def learn_synonyms(requests: DataFrame, changes: DataFrame, catalog: DataFrame, synonyms: DataFrame) -> DataFrame:
    """(facet, term, target, requests, share, known): how many requests for a term were answered with a
    product of that value, their share of all answered requests for the term, and whether the dictionary
    says so already. Of requests sent again for one row the last counts."""
    sent = requests.where("row_index is not null").groupBy(*ROW).agg(F.max_by(F.struct(*REQUEST_COLUMNS.values()), F.struct("submitted_at", "request_id")).alias("r"))
    answered = sent.join(latest_answers(changes).where("matched").drop("matched"), ROW)
    values = [F.array_distinct(F.array_compact(F.array(*columns))).alias(facet) for facet, columns in CATALOG_COLUMNS.items()]
    shown = answered.join(catalog.select(F.col("id").alias("product"), F.struct(*values).alias("p")), "product")
    facets = F.array(*[F.struct(F.lit(facet).alias("facet"), lookup_key(F.col(f"r.{column}")).alias("term"), F.col(f"p.{facet}").alias("targets")) for facet, column in REQUEST_COLUMNS.items()])
    asked = shown.select(F.explode(facets).alias("f")).select("f.*").where("term <> ''")
    # Requests that agree in term and values are one row from here on.
    asked = asked.groupBy("facet", "term", "targets").agg(F.count("*").alias("n"))
    totals = asked.groupBy("facet", "term").agg(F.sum("n").alias("total"))
    pairs = asked.select("facet", "term", F.explode("targets").alias("target"), "n").where("target <> ''").groupBy("facet", "term", "target").agg(F.sum("n").alias("requests"))
    known = synonyms.select("facet", "term", "target", F.lit(True).alias("known")).distinct()
    return pairs.join(totals, ["facet", "term"]).join(known, ["facet", "term", "target"], "left").select(
        "facet", "term", "target", "requests", (F.col("requests") / F.col("total")).alias("share"), F.coalesce("known", F.lit(False)).alias("known")
    )


def learned_from_results(spark: SparkSession, base: str) -> DataFrame:
    return learn_synonyms(*[load(spark, base, name) for name in ("search_requests", "result_changes", "catalog_specs", "facet_synonyms")])
