"""Audits of the search data: dictionary against catalogue, sizes, identifiers, request expansion.

They tell a catalogue team what to clean or to add before requests fail on it. Each one
groups its tables to distinct values first, so joins meet vocabularies and not rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule import storage
from ferrule.functions import json as J
from ferrule.functions.text import blank_to_null, remove_quotes, strip_ws, try_cast
from ferrule.operators.json_paths import key_paths
from ferrule.operators.positions import global_position
from ferrule.operators.ranking import latest_per_key, newest_key
from ferrule.plans.search import expand, with_signature
from ferrule.sources.tables import load

#: A whole number, a decimal, a fraction, or a whole number with a fraction.
FRACTION = r"[0-9]+/0*[1-9][0-9]*"
NUMBER = rf"(?:[0-9]+(?:\.[0-9]+)?|(?:[0-9]+[ -])?{FRACTION})"
SIZE = rf"(?i)^(?:(?:DN *)?{NUMBER}|{NUMBER} *(?:in|inch|inches|mm))\z"


def request_expansion(requests: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Per distinct combination of facets as typed, the values search looks for in each."""
    counted = with_signature(requests).groupBy("sig").agg(F.count("*").alias("requests"))
    wide = expand(counted, synonyms).join(counted, "sig")
    asked = lambda facet, value: F.when(F.col(f"sig.{facet}") != "", value)
    values = lambda name: F.array_sort(F.array_distinct(name))
    return wide.select(
        F.col("sig.type").alias("valve_type"),
        F.col("sig.size").alias("size"),
        F.col("sig.material").alias("material"),
        F.col("sig.pressure").alias("pressure_class"),
        F.col("sig.connection").alias("end_connection"),
        "requests",
        asked("type", F.col("t")).alias("expanded_type"),
        asked("type", values("type_targets")).alias("type_values"),
        asked("size", F.col("s")).alias("clean_size"),
        asked("size", values("size_exact")).alias("size_values"),
        asked("material", values("mat_values")).alias("material_values"),
        asked("connection", values("conn_values")).alias("connection_values"),
    )


def dictionary_coverage(catalog: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Catalogue values that no dictionary term leads to, and targets that no product has."""
    columns = {"valve_type": "valve_type", "body_material": "material", "end_connection_inlet": "connection", "end_connection_outlet": "connection"}
    cells = F.array_distinct(F.array(*(F.struct(F.lit(facet).alias("facet"), F.col(c).alias("value")) for c, facet in columns.items())))
    stored = catalog.select(F.inline(cells)).where("value <> ''").groupBy("facet", "value").agg(F.count("*").alias("rows"))
    targets = synonyms.where(F.col("facet").isin(*columns.values()) & (F.col("target") != ""))
    mapped = targets.groupBy("facet", F.col("target").alias("value")).agg(F.count_distinct("term").alias("terms"))
    both = stored.join(mapped, ["facet", "value"], "full").fillna(0, ["rows", "terms"])
    return both.withColumn("status", F.when(F.col("terms") == 0, "unmapped").when(F.col("rows") == 0, "unused").otherwise("covered"))


def _json_text(document: Column, path: str) -> Column:
    """The text at a JSON path; NULL for values of other types."""
    value = F.try_variant_get(document, path, "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(document, path, "string"))


def junk_sizes(catalog: DataFrame) -> DataFrame:
    """Per column that holds a size, the values that are none, with rows and share of the catalogue."""
    raw = J.parse("raw_specs")
    found = {
        "size_nominal": F.col("size_nominal"),
        "spec": _json_text(J.parse("spec"), "$.size.nominalSize"),
        "raw_specs": F.coalesce(_json_text(raw, "$.Size"), _json_text(raw, "$.size")),
    }
    cells = catalog.select(F.inline(F.array(*(F.struct(F.lit(name).alias("column_name"), value.alias("value")) for name, value in found.items()))))
    counts = cells.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(F.count("*").alias("rows"))
    total = catalog.agg(F.count("*").alias("total"))
    junk = counts.where(~strip_ws(remove_quotes("value")).rlike(SIZE))
    return junk.crossJoin(F.broadcast(total)).select("column_name", "value", "rows", (F.col("rows") / F.col("total")).alias("share"))


def inches(size: Column) -> Column:
    """Inches of a size as stored, to four places; NULL for metric sizes and other text."""
    text = F.regexp_replace(strip_ws(remove_quotes(size)), r"(?i) *(?:inches|inch|in)\z", "")
    part = lambda i: try_cast(F.regexp_extract(text, r"^(?:([0-9]+)[ -])?([0-9]+)/([0-9]+)\z", i), "double")
    mixed = F.coalesce(part(1), F.lit(0.0)) + part(2) / part(3)
    return F.round(F.when(text.rlike(rf"^(?:[0-9]+[ -])?{FRACTION}\z"), mixed).when(text.rlike(rf"^{NUMBER}\z"), try_cast(text, "double")), 4)


def size_spellings(catalog: DataFrame) -> DataFrame:
    """Spellings that mean the same number of inches, smallest size first."""
    values = catalog.groupBy("size_nominal").agg(F.count("*").alias("rows")).withColumn("inches", inches(F.col("size_nominal")))
    groups = values.where(F.col("inches").isNotNull()).groupBy("inches").agg(F.array_sort(F.collect_list("size_nominal")).alias("spellings"), F.sum("rows").alias("rows"))
    return global_position(groups, [F.col("inches").asc()]).select("inches", F.col("position").cast("int"), "spellings", "rows")


def identifier_conflicts(probes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Requests with several identifiers, and whether these lead to one product.

    A lookup takes the id, else the SKU. Catalogue rows are counted per SKU, URL and pair
    of both before the joins, so an SKU that very many products share costs one row.
    """
    asked = probes.select("probe_id", F.nullif("id", F.lit(0)).alias("id"), blank_to_null("sku").alias("sku"), blank_to_null("source_url").alias("source_url"))
    asked = asked.where(F.size(F.array_compact(F.array(F.col("id").cast("string"), "sku", "source_url"))) > 1)
    count = lambda name, *keys: catalog.groupBy(*keys).agg(F.count("*").alias(name))
    product = catalog.select("id", F.col("sku").alias("own_sku"), F.col("source_url").alias("own_url"), F.lit(1).cast("long").alias("by_id"))
    found = asked.join(product, "id", "left").join(count("by_sku", "sku"), "sku", "left").join(count("by_url", "source_url"), "source_url", "left")
    found = found.join(count("by_both", "sku", "source_url"), ["sku", "source_url"], "left").fillna(0, ["by_id", "by_sku", "by_url", "by_both"])
    same = lambda wanted, own: F.col(wanted).isNull() | F.coalesce(F.col(wanted) == F.col(own), F.lit(False))
    common = F.when(F.col("id").isNull(), F.col("by_both")).when(same("sku", "own_sku") & same("source_url", "own_url"), F.col("by_id")).otherwise(0)
    unknown = F.greatest(*(F.col(key).isNotNull() & (F.col(n) == 0) for key, n in (("id", "by_id"), ("sku", "by_sku"), ("source_url", "by_url"))))
    return found.select(
        "probe_id",
        F.when(F.col("id").isNotNull(), "id").otherwise("sku").alias("used"),
        F.when(F.col("id").isNotNull(), F.col("by_id")).otherwise(F.col("by_sku")).alias("used_matches"),
        common.alias("common_matches"),
        F.when(common > 0, "agree").when(unknown, "unknown").otherwise("conflict").alias("status"),
    )


def type_exemplars(catalog: DataFrame) -> DataFrame:
    """Per valve type the newest product that has a spec, with the structure of that spec."""
    rows = catalog.where("valve_type is not null").select("valve_type", "id", "source_url", "extracted_at", "spec")
    rows = rows.where(F.size(J.top_keys("spec")) > 0)
    newest = latest_per_key(rows, ["valve_type"], newest_key("extracted_at", "id"), ["id", "source_url", "spec"])
    newest = storage.materialize(newest.select("valve_type", "id", "source_url", "spec"), catalog.sparkSession, "exemplars")
    paths = key_paths(newest, "id", "spec").groupBy("id").agg(F.array_sort(F.collect_set("path")).alias("spec_paths"))
    materials = F.map_keys(F.try_variant_get(J.parse("spec"), "$.materials", "map<string,variant>"))
    return newest.join(paths, "id").select("valve_type", "id", "source_url", "spec_paths", F.coalesce(F.array_sort(materials), F.array().cast("array<string>")).alias("material_keys"))


def q_search_request_expansion(spark: SparkSession, base: str) -> DataFrame:
    return request_expansion(load(spark, base, "search_requests"), load(spark, base, "facet_synonyms"))


def q_dictionary_coverage(spark: SparkSession, base: str) -> DataFrame:
    return dictionary_coverage(load(spark, base, "catalog_specs"), load(spark, base, "facet_synonyms"))


def q_junk_size_report(spark: SparkSession, base: str) -> DataFrame:
    return junk_sizes(load(spark, base, "catalog_specs"))


def q_size_spelling_groups(spark: SparkSession, base: str) -> DataFrame:
    return size_spellings(load(spark, base, "catalog_specs"))


def q_identifier_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return identifier_conflicts(load(spark, base, "identifier_probes"), load(spark, base, "catalog_specs"))


def q_type_exemplars(spark: SparkSession, base: str) -> DataFrame:
    return type_exemplars(load(spark, base, "catalog_specs"))
