"""Why a component search finds little: how many components each facet of a request removes.

No request meets a component. Components are counted by their values under every set of facets
that is asked about, and a request reads its numbers off these counts: all conditions, each one
alone, and all but one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.operators.matching import substring_matches
from ferrule.plans.scored import component_union, exact_conditions, exact_values, signatures, with_digits
from ferrule.sources.tables import load
from ferrule.storage import materialize

#: Facets by their request column, with the name of their condition.
FACETS = {"size": "size", "material": "material", "seat_material": "seat", "pressure_class": "pressure", "end_connection": "connection", "valve_type": "type"}


def removal_counts(requests: DataFrame, components: DataFrame) -> DataFrame:
    """(request_id, facet, matched, removed, removed_alone), one row per request and facet.

    ``matched`` components meet every condition of the request, ``removed`` fail this facet's, and
    ``removed_alone`` fail it and no other. A facet without a condition removes nothing.
    """
    spark = requests.sparkSession
    names = list(FACETS.values())
    bit = {name: 1 << i for i, name in enumerate(names)}
    reqs = signatures(requests)
    conditions = exact_conditions() | {"type": (F.col("sig.valve_type") != "", F.lower("sig.valve_type"))}
    wanted = F.struct(*[F.when(conditions[n][0], conditions[n][1]).alias(n) for n in names])
    asked = sum((F.when(conditions[n][0], F.lit(bit[n])).otherwise(F.lit(0)) for n in names), F.lit(0))
    sigs = materialize(reqs.select("sig").distinct().select("sig", F.xxhash64("sig").alias("own"), asked.alias("asked"), wanted.alias("wanted")), spark, "signatures")

    comps = with_digits(component_union(components))
    texts = F.array(F.lower("item"), F.lower("component_type"))
    ends = F.array_distinct(F.array(F.lower("connection_type"), F.lower("end_connection"), F.lower("body_style")))
    comps = comps.select(*[v.alias(n) for n, v in exact_values().items()], ends.alias("ends"), F.array_join(texts, "\n", "\r").alias("type"), texts.alias("texts"))
    comps = materialize(comps, spark, "component-values")

    # The type is asked for by part of a text, so it is looked up among the distinct pairs of texts.
    pairs = comps.select("type", F.explode("texts").alias("value")).where("value is not null").distinct()
    types = sigs.where("wanted.type is not null").select(F.col("wanted.type").alias("text")).distinct()
    types = substring_matches(types, "text", "text", pairs.select("value").distinct()).join(pairs, "value").select("text", "type").distinct()

    # Every set of facets that some request asks about: all of its conditions, each one, and all but one.
    one = [F.col("asked").bitwiseAND(F.lit(b)) for b in bit.values()]
    sets = F.array_distinct(F.array("asked", *one, *[F.col("asked").bitwiseXOR(o) for o in one]))
    asked_sets = sigs.select("sig", "wanted", F.explode(sets).alias("mask")).where("mask > 0")
    masks = asked_sets.select("mask").distinct()
    on = {n: F.col("mask").bitwiseAND(F.lit(b)) != 0 for n, b in bit.items()}
    key = [n for n in names if n != "connection"]
    held = comps.select("*", F.explode(F.sequence(F.lit(1), F.lit((1 << len(names)) - 1))).alias("mask")).join(masks, "mask")
    held = held.select("mask", *[F.when(on[n], F.col(n)).otherwise("").alias(n) for n in key], F.explode(F.when(on["connection"], F.col("ends")).otherwise(F.array(F.lit("")))).alias("connection"))
    held = held.groupBy("mask", *names).agg(F.count("*").alias("n"))

    values = asked_sets.select("sig", "mask", "wanted.type", *[F.when(on[n], F.col(f"wanted.{n}")).otherwise("").alias(n) for n in names if n != "type"])
    typed = values.where(on["type"]).withColumnRenamed("type", "text").join(types, "text").drop("text")
    values = values.where(~on["type"]).withColumn("type", F.lit("")).unionByName(typed)
    passed = values.join(held, ["mask", *names]).groupBy("sig", "mask").agg(F.sum("n").alias("n"))
    passed = passed.groupBy("sig").agg(F.map_from_entries(F.collect_list(F.struct("mask", "n"))).alias("passed"))

    rows = reqs.select("request_id", "sig").join(sigs.select("sig", "asked"), "sig").join(passed, "sig", "left").crossJoin(comps.agg(F.count("*").alias("total")))
    count = lambda mask: F.when(mask == 0, F.col("total")).otherwise(F.coalesce(F.try_element_at("passed", mask), F.lit(0)))
    matched = count(F.col("asked"))

    def facet(column: str, own: Column) -> Column:
        without = F.col("asked").bitwiseXOR(own)
        return F.struct(F.lit(column).alias("facet"), matched.alias("matched"), (F.col("total") - count(own)).alias("removed"), (count(without) - matched).alias("removed_alone"))

    return rows.select("request_id", F.inline(F.array(*[facet(column, F.col("asked").bitwiseAND(F.lit(bit[n]))) for column, n in FACETS.items()])))


def scored_search_relaxed(spark: SparkSession, base: str) -> DataFrame:
    return removal_counts(load(spark, base, "search_requests"), load(spark, base, "component_specs"))
