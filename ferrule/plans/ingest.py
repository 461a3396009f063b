"""Whole page ingest: fetched pages to spec records, merged into the catalogue.

Pages are split into elements once; the spec section and its label/value pairs come
from the element table, the price block and spec-sheet link from the page text. A page
whose pairs normalise to a non-empty spec record becomes a spec document and is merged
into the catalogue (newest fetch per URL wins); every other page is quarantined with
the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.plans import catalog as cat
from ferrule.plans import pages as pg
from ferrule.plans.profile import spec_record_normalise
from ferrule.sources.tables import load
from ferrule.storage import materialize, table_root, write_version

RECORD_FIELDS = ("valve_type", "nominal_size", "body_material", "max_pressure", "max_temperature", "connection", "standards")


def product_pages(pages: DataFrame) -> DataFrame:
    return pages.where(F.col("url").contains("/products/"))


def page_records(pages: DataFrame) -> DataFrame:
    """(page_id, url, fetched_at, http_status, record fields..., sheet_url, price block, pairs)
    of every product page; one whose fetch failed has nothing extracted."""
    products = product_pages(pages)
    fetched = products.where("http_status = 200")
    elements = materialize(pg.page_elements(fetched), pages.sparkSession, "page_elements")
    pairs = pg.spec_pairs(elements, pg.spec_sections(elements))
    raw = pairs.groupBy("page_id").agg(F.to_json(F.map_from_entries(F.collect_list(F.struct("key", "value")))).alias("raw_specs"), F.count("*").alias("pairs"))
    records = spec_record_normalise(raw, key="page_id").withColumnRenamed("id", "page_id")
    prices = pg.page_price_block(fetched)
    links = pg.spec_sheet_links(fetched)
    base = products.select("page_id", "url", "fetched_at", "http_status")
    return (
        base.join(raw, "page_id", "left")
        .join(records, "page_id", "left")
        .join(prices, "page_id", "left")
        .join(links, "page_id", "left")
    )


def as_documents(records: DataFrame) -> DataFrame:
    """Spec documents of pages with a non-empty record; the newest fetch of a URL sorts last."""
    has_spec = F.greatest(*[F.col(c).isNotNull() for c in RECORD_FIELDS])
    spec = F.struct(
        F.col("valve_type").alias("valveType"),
        F.struct(F.col("nominal_size").alias("nominalSize")).alias("size"),
        F.struct(F.col("body_material").alias("bodyMaterial"), F.col("specific_grade").alias("specificGrade")).alias("materials"),
        F.struct(F.col("max_pressure").alias("maxOperatingPressure"), F.col("pressure_unit").alias("pressureUnit"), F.col("pressure_class").alias("pressureClass")).alias("pressureRating"),
        F.struct(F.col("max_temperature").alias("maxTemperature"), F.col("temperature_unit").alias("temperatureUnit")).alias("temperatureRating"),
        F.struct(F.col("connection").alias("inlet"), F.col("connection").alias("outlet")).alias("endConnections"),
        F.col("standards").alias("standards"),
    )
    price = F.struct(
        F.col("sku"), F.col("starting_price").alias("startingPrice"), F.col("msrp"), F.col("savings"), F.col("structured_price").alias("structuredPrice")
    )
    return records.where(F.coalesce(has_spec, F.lit(False))).select(
        F.date_format("fetched_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("file_name"),
        F.col("page_id").alias("doc_index"),
        F.col("url").alias("source_url"),
        F.col("sheet_url").alias("spec_sheet_url"),
        F.date_format("fetched_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'").alias("extracted_at"),
        F.to_json(spec).alias("spec"),
        F.col("raw_specs"),
        F.to_json(price).alias("price_info"),
    )


def outcomes(records: DataFrame) -> DataFrame:
    """One row per product page: merged, or why not."""
    fetched = F.coalesce(F.col("http_status") == 200, F.lit(False))
    has_spec = F.coalesce(F.greatest(*[F.col(c).isNotNull() for c in RECORD_FIELDS]), F.lit(False))
    return records.select(
        "page_id",
        "url",
        F.when(~fetched, "fetch_failed").when(has_spec, "merged").when(F.col("pairs").isNull(), "no_spec_pairs").otherwise("empty_spec").alias("outcome"),
        F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"),
        "valve_type",
        "nominal_size",
        "body_material",
        "starting_price",
    )


def ingest(spark: SparkSession, pages: DataFrame, catalog: DataFrame, as_of=None) -> DataFrame:
    """Merge good pages into a new catalogue version, quarantine the rest; per-page outcomes."""
    records = materialize(page_records(pages), spark, "page_records")
    stamp = F.lit(as_of) if as_of is not None else F.lit(pages.agg(F.max("fetched_at")).first()[0])
    docs = as_documents(records)
    write_version(cat.merge(catalog, docs, stamp), spark, "catalog")
    result = outcomes(records)
    result.where(F.col("outcome") != "merged").withColumn("job_ts", stamp).write.mode("append").parquet(
        table_root(spark, "page_quarantine")
    )
    return result


def q_page_ingest(spark: SparkSession, base: str) -> DataFrame:
    return ingest(spark, load(spark, base, "product_pages"), load(spark, base, "catalog_specs"))
