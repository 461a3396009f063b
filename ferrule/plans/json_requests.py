"""Search requests that arrive as JSON objects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.functions import json as J
from ferrule.functions.text import first_present, try_cast
from ferrule.plans.search import relaxed_search

#: Names under which clients send each facet; the first that is there and not empty counts.
FACET_NAMES = {
    "valve_type": ("valveType", "valve_type"),
    "size": ("size", "size_nominal"),
    "material": ("material", "body_material"),
    "pressure_class": ("pressureRating", "pressure_class"),
    "end_connection": ("endConnection", "end_connection"),
}


def read_requests(bodies: DataFrame) -> DataFrame:
    """Search requests from ``bodies`` (request_id, body), one JSON object each.

    ``relax_material`` is false where makeMaterialOptional is, and true otherwise. Numbers count as their
    text, other values that are no text as missing. A body that is no JSON object is no request.
    """
    v = J.parse("body")
    facets = [first_present(*[J.get_text(v, f"$.{name}") for name in names]).alias(facet) for facet, names in FACET_NAMES.items()]
    relax = F.coalesce(J.get_text(v, "$.makeMaterialOptional") != "false", F.lit(True))
    return bodies.where(J.is_object("body")).select("request_id", *facets, try_cast(J.get_text(v, "$.maxResults"), "int").alias("max_results"), relax.alias("relax_material"))


def answer_json(spark: SparkSession, bodies: DataFrame, catalog: DataFrame, synonyms: DataFrame) -> DataFrame:
    """(request_id, id, rank, stage): the products found for each request, relaxed where nothing fits in full."""
    return relaxed_search(spark, read_requests(bodies), catalog, synonyms)
