"""Quotes for batch jobs: every row of a job gets one product, from the catalogue or else from the component tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.operators.positions import position_within
from ferrule.plans.profile import search_response_rows
from ferrule.plans.results import MISSING_ROW_INDEX
from ferrule.plans.scored import best_match, component_metadata, scored_search
from ferrule.plans.search import relaxed_search
from ferrule.sources.tables import load
from ferrule.storage import materialize, write_version


def last_sent(requests: DataFrame) -> DataFrame:
    """Of requests sent again for one row of a job the last; those without a row all count."""
    again = requests.where("row_index is not null").groupBy("job_id", "row_index").agg(F.max_by(F.struct(*requests.columns), F.struct("submitted_at", "request_id")).alias("r"))
    return again.select("r.*").unionByName(requests.where("row_index is null"))


def quotes(requests: DataFrame, catalog: DataFrame, synonyms: DataFrame, components: DataFrame) -> DataFrame:
    """(job_id, position, request_id, row_index, source, source_table, id, price), one row per request that counts.

    ``source`` is catalogue, components or none. The component tables are searched only for what the catalogue can't answer.
    """
    spark = requests.sparkSession
    asked = materialize(last_sent(requests), spark, "job-requests")
    # A quote needs the first product only, however many the request wants.
    hits = relaxed_search(spark, asked.withColumn("max_results", F.lit(1)), catalog, synonyms).select("request_id", "id")
    prices = search_response_rows(catalog).select("id", "price")
    first = materialize(hits.join(prices, "id").select("request_id", F.lit("catalogue").alias("source"), F.lit(None).cast("string").alias("source_table"), "id", "price"), spark, "catalogue-quotes")
    rest = asked.join(first, "request_id", "left_anti")
    key = ["source_table", "id"]
    second = best_match(scored_search(rest, components)).select("request_id", *key).join(component_metadata(components).select(*key, "price"), key, "left")
    found = first.unionByName(second.withColumn("source", F.lit("components")))
    rows = asked.select("job_id", "request_id", "row_index").join(found, "request_id", "left")
    order = [F.coalesce("row_index", F.lit(MISSING_ROW_INDEX)).asc(), F.col("request_id").asc()]
    return position_within(rows, "job_id", order, "position").select(
        "job_id", F.col("position").cast("int").alias("position"), "request_id", "row_index", F.coalesce("source", F.lit("none")).alias("source"), *key, "price"
    )


def totals(listed: DataFrame) -> DataFrame:
    """(job_id, total, matched, unmatched) of quoted rows."""
    matched = F.count_if(F.col("source") != "none")
    return listed.groupBy("job_id").agg(F.count("*").alias("total"), matched.alias("matched"), (F.count("*") - matched).alias("unmatched"))


def job_quote_list(spark: SparkSession, base: str) -> DataFrame:
    """Quote all jobs; the lists go to the table ``job_quotes``, their totals to ``job_quote_totals``."""
    listed = quotes(*[load(spark, base, name) for name in ("search_requests", "catalog_specs", "facet_synonyms", "component_specs")])
    written = spark.read.parquet(write_version(listed, spark, "job_quotes"))
    write_version(totals(written), spark, "job_quote_totals")
    return written
