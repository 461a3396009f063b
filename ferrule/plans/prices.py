"""Price history of every product, from all places where its price was seen.

The catalogue keeps only the last price. Earlier ones still stand in the extracted documents and in the
fetched pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferrule.functions import json as J
from ferrule.functions.text import parse_iso_timestamp, strip_ws, try_cast
from ferrule.plans.pages import starting_price
from ferrule.sources.tables import load

HIGHEST = 100_000_000
DAY_S = 86_400


def sightings(catalog: DataFrame, documents: DataFrame, pages: DataFrame) -> DataFrame:
    """(source_url, valid_from, price) wherever a price was seen; repeats are kept."""

    def seen(rows: DataFrame, url: str, time: Column, price: Column) -> DataFrame:
        return rows.select(F.col(url).alias("source_url"), time.alias("valid_from"), try_cast(price, "decimal(38,2)").alias("price"))

    found = (
        seen(catalog, "source_url", F.col("extracted_at"), F.col("starting_price"))
        .unionByName(seen(documents, "source_url", parse_iso_timestamp("extracted_at"), J.get_double(J.parse("price_info"), "$.startingPrice")))
        .unionByName(seen(pages, "url", F.col("fetched_at"), starting_price(F.col("html"))))
    )
    kept = found.where((strip_ws("source_url") != "") & F.col("valid_from").isNotNull() & (F.col("price") > 0) & (F.col("price") < HIGHEST))
    return kept.withColumn("price", F.col("price").cast("decimal(10,2)"))


def _join_equal_neighbours(rows: DataFrame, *keys: str) -> DataFrame:
    """In order of time, rows of equal price that follow each other become one."""
    in_time = Window.partitionBy(*keys).orderBy("valid_from")
    rows = rows.withColumn("starts", ~F.col("price").eqNullSafe(F.lag("price").over(in_time)))
    rows = rows.withColumn("period", F.count_if("starts").over(in_time))
    return rows.groupBy(*keys, "period").agg(F.min("valid_from").alias("valid_from"), F.min("price").alias("price"), F.sum("sightings").alias("sightings")).drop("period")


def price_history(catalog: DataFrame, documents: DataFrame, pages: DataFrame) -> DataFrame:
    """(source_url, valid_from, valid_to, price, change, sightings), one row per period of one price.

    Of several prices at one time the lowest counts. Prices are first joined within each day, so that a
    page fetched very often is spread over tasks and only its price changes meet in one.
    """
    day = F.floor(F.unix_seconds("valid_from") / DAY_S)
    # Sorted out by page and day once, for both the repeats and the neighbours.
    spread = sightings(catalog, documents, pages).withColumn("day", day).repartition("source_url", "day")
    single = spread.groupBy("source_url", "day", "valid_from").agg(F.min("price").alias("price")).withColumn("sightings", F.lit(1).cast("bigint"))
    periods = _join_equal_neighbours(_join_equal_neighbours(single, "source_url", "day"), "source_url")
    in_time = Window.partitionBy("source_url").orderBy("valid_from")
    return periods.select(
        "source_url", "valid_from", F.lead("valid_from").over(in_time).alias("valid_to"), "price", (F.col("price") - F.lag("price").over(in_time)).alias("change"), "sightings"
    )


def product_price_history(spark: SparkSession, base: str) -> DataFrame:
    return price_history(*[load(spark, base, name) for name in ("catalog_specs", "spec_documents", "product_pages")])
