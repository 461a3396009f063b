"""Trial of submitted extraction templates on the fetched pages, before they are merged.

Each page is matched with the stored templates and with those after the merge, and parsed once
for both. Only counts leave the task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule import schemas
from ferrule.operators.page import Page
from ferrule.plans.rule_hits import RULES, Rule, first_hits
from ferrule.plans.template_review import accepted
from ferrule.plans.templates import best_template, considered_pages
from ferrule.sources.tables import load
from ferrule.storage import materialize

SIDES = ("before", "after")


def merged(templates: DataFrame, submissions: DataFrame) -> DataFrame:
    """The templates after a merge: known ones take the submitted rules only, new ones are active and unused."""
    new = accepted(submissions).withColumnRenamed("template_data", "submitted")
    rows = templates.select("template_id", "template_data", "success_rate", "usage_count", F.coalesce("is_active", F.lit(False)).alias("is_active")).join(new, "template_id", "full")
    return rows.select(
        "template_id", F.coalesce("submitted", "template_data").alias("template_data"), "success_rate",
        F.coalesce("usage_count", F.lit(0)).alias("usage_count"), F.coalesce("is_active", F.lit(True)).alias("is_active"),
    )


def found_fields(page: Page, fields: list[dict], rules: dict[str, Rule]) -> list[str]:
    """Names of the fields that some rule finds; of a repeated name the first field counts."""
    own = list({f["name"]: f for f in reversed(fields) if f and f["name"]}.values())
    return [own[at - 1]["name"] for at, _ in first_hits(page, own, rules)]


def trial(pages: DataFrame, templates: DataFrame, submissions: DataFrame, rules: dict[str, Rule] = RULES) -> DataFrame:
    """(template_id, field, pages_before, found_before, pages_after, found_after) for every field of a stored or merged template.

    ``pages`` are those that the template fits best, ``found`` those of them on which a rule of the field
    fires. A submission can also take pages from other templates. Inactive templates have none.
    """
    spark = pages.sparkSession
    # Written first, so that their small size is known and no page has to move to meet them.
    sets = {"before": templates, "after": materialize(merged(templates, submissions), spark, "merged-templates")}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                page, known = Page(row["html"]), None
                for side in SIDES:
                    if row[side] is None:
                        continue
                    template, fields = row[side], row[f"{side}_fields"] or []
                    if known is None or known[0] != fields:
                        known = fields, found_fields(page, fields, rules)
                    counts[side, template, None] += 1
                    counts.update((side, template, name) for name in known[1])
        columns = list(zip(*((*key, n) for key, n in counts.items()), strict=True)) or [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(),) * 3 + (pa.int64(),), strict=True)], names=["side", "template_id", "field", "n"])

    fields = lambda side: sets[side].select("template_id", F.from_json("template_data", schemas.TEMPLATE)["specFields"].alias("fields"))
    matched = considered_pages(pages)
    for side in SIDES:
        matched = best_template(matched, sets[side], name=side)
    matched = matched.where("before is not null or after is not null").select("html", *[F.col(f"{side}.template_id").alias(side) for side in SIDES])
    for side in SIDES:
        matched = matched.join(fields(side).select(F.col("template_id").alias(side), F.col("fields").alias(f"{side}_fields")), side, "left")
    counts = materialize(matched.mapInArrow(run, "side string, template_id string, field string, n long"), spark, "template-trial")

    total = lambda side: F.coalesce(F.sum(F.when(F.col("side") == side, F.col("n"))), F.lit(0))
    on_pages = counts.where("field is null").groupBy("template_id").agg(*[total(side).alias(f"pages_{side}") for side in SIDES])
    found = counts.where("field is not null").groupBy("template_id", "field").agg(*[total(side).alias(f"found_{side}") for side in SIDES])
    every = fields("before").unionByName(fields("after")).select("template_id", F.explode("fields.name").alias("field")).where("field <> ''").distinct()
    rows = every.join(on_pages, "template_id", "left").join(found, ["template_id", "field"], "left")
    return rows.select("template_id", "field", *[F.coalesce(f"{what}_{side}", F.lit(0)).alias(f"{what}_{side}") for side in SIDES for what in ("pages", "found")])


def template_trial(spark: SparkSession, base: str) -> DataFrame:
    return trial(load(spark, base, "product_pages"), load(spark, base, "extraction_templates"), load(spark, base, "submitted_templates"))
