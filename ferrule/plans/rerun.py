"""Which search requests to run again after a batch of spec documents is merged.

Most requests find the same products as before. The catalogue before and after the merge is kept as
one table whose rows say when they hold, so that every signature is matched once for both.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.plans.catalog import winning_documents
from ferrule.plans.search import CHOICES, by_stage, chosen_stage, count_sheets, each_fit, fitting_choices, merge_signatures, number_choices, sheet_kinds, slim_catalog, staged_requests
from ferrule.sources.tables import load
from ferrule.storage import materialize

SIDES = ("before", "after")


def both_catalogues(catalog: DataFrame, documents: DataFrame) -> DataFrame:
    """The products that search reads, of the catalogue ``before`` the merge, ``after`` it, or both times."""
    new = materialize(winning_documents(documents).drop("spec", "raw_specs", "price_info"), catalog.sparkSession, "merged-documents")
    old = catalog.join(new.select("source_url", F.lit(True).alias("replaced")), "source_url", "left")
    old = old.withColumns({"before": F.lit(True), "after": F.col("replaced").isNull()})
    new = new.withColumns({"id": F.lit(0).cast("bigint"), "before": F.lit(False), "after": F.lit(True)})
    return slim_catalog(old, *SIDES).unionByName(slim_catalog(new, *SIDES))


def _tally(before: Column, after: Column) -> list[Column]:
    return [_sheets(before).alias("before"), _sheets(after).alias("after"), _sheets(before & after).alias("both")]


def _sheets(held: Column) -> Column:
    return F.sum(F.when(held, F.col("sheets")).otherwise(F.lit(0)))


def changed_requests(requests: DataFrame, catalog: DataFrame, documents: DataFrame, synonyms: DataFrame) -> DataFrame:
    """(request_id, stage_before, stage_after, found_before, found_after, gained, lost) of the requests that the
    merge makes find other spec sheets, or find them at another stage of the relaxation ladder.

    A sheet found both times is no difference, whatever else changed in its products.
    """
    spark = requests.sparkSession
    products = materialize(both_catalogues(catalog, documents), spark, "products-before-and-after")
    staged, conditions = merge_signatures(spark, staged_requests(requests), products, synonyms)
    conditions, choices = number_choices(spark, conditions)
    # A row stands for all sheets that hold the same products at the same times.
    kinds = materialize(sheet_kinds(fitting_choices(products, choices), *SIDES, facets=CHOICES), spark, "sheet-kinds")
    counts = count_sheets(conditions, kinds, [F.struct(*_tally(F.col("before"), F.col("after"))).alias("n")], *SIDES)

    stages = by_stage(staged).join(counts, "sig").groupBy("request_id").agg(*[F.max(F.when(F.col("stage") == i, F.col("n"))).alias(f"n{i}") for i in range(3)])
    rows = staged.join(stages, "request_id").withColumns({f"stage_{side}": chosen_stage([F.col(f"n{i}.{side}") for i in range(3)]) for side in SIDES})
    at = lambda stage, name: F.get(F.array(*[F.col(f"{name}{i}") for i in range(3)]), stage)
    before, after = F.col("stage_before"), F.col("stage_after")
    rows = rows.select(
        "request_id", "stage_before", "stage_after",
        *[F.coalesce(at(F.col(f"stage_{side}"), "n")[side], F.lit(0)).alias(f"found_{side}") for side in SIDES],
        F.when(before == after, at(before, "n")["both"]).alias("both"),
        F.when(before != after, at(F.least(before, after), "sig")).alias("strict"),
        F.when(before != after, at(F.greatest(before, after), "sig")).alias("relaxed"),
        (before < after).alias("relaxes"),
    )
    rows = materialize(rows.where(~before.eqNullSafe(after) | (F.col("found_before") != F.col("both")) | (F.col("found_after") != F.col("both"))), spark, "changed-requests")

    # Where another stage answers, two conditions are compared. The stricter one finds nothing on one side, so
    # few sheets are listed for it, and only these are tried with the other.
    turn = ["strict", "relaxed", "relaxes"]
    turns = rows.where("strict is not null").select(*turn).distinct().join(conditions.withColumnRenamed("sig", "strict"), "strict")
    turns = materialize(turns.join(conditions.select(F.col("sig").alias("relaxed"), F.struct(*CHOICES).alias("other")), "relaxed"), spark, "changed-stages")
    listed = each_fit(kinds.select("gk", *SIDES, *CHOICES)).join(turns, [*CHOICES]).groupBy(*turn, "other", "gk").agg(*[F.bool_or(side).alias(f"strict_{side}") for side in SIDES])
    fits = functools.reduce(Column.__and__, [F.array_contains(name, F.col(f"other.{name}")) for name in CHOICES])
    met = listed.join(kinds, "gk").groupBy(*turn, "gk", *[f"strict_{side}" for side in SIDES]).agg(F.first("sheets").alias("sheets"), *[F.bool_or(fits & F.col(side)).alias(side) for side in SIDES])
    common = F.when(F.col("relaxes"), F.col("strict_before") & F.col("after")).otherwise(F.col("strict_after") & F.col("before"))
    common = met.groupBy(*turn).agg(_sheets(common).alias("common"))
    both = F.coalesce("both", "common", F.lit(0))
    return rows.join(common, turn, "left").select(
        "request_id", "stage_before", "stage_after", "found_before", "found_after", (F.col("found_after") - both).alias("gained"), (F.col("found_before") - both).alias("lost")
    )


def requests_to_rerun(spark: SparkSession, base: str) -> DataFrame:
    return changed_requests(*[load(spark, base, name) for name in ("search_requests", "catalog_specs", "spec_documents", "facet_synonyms")])
