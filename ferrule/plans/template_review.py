"""Review of submitted extraction templates: what a merge would change in the stored ones, field by field."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.functions import json as J
from ferrule.sources.tables import load
from ferrule.storage import write_version


def set_aside(submissions: DataFrame) -> DataFrame:
    """(submission_id, template_id, reason) of the submissions that hold no template."""
    reason = F.when(J.parse("template_data").isNull(), "not_json").otherwise("not_an_object")
    return submissions.where(~J.is_object("template_data")).select("submission_id", "template_id", reason.alias("reason"))


def _documents(templates: DataFrame) -> DataFrame:
    v = J.parse("template_data")
    return templates.select("template_id", F.try_variant_get(v, "$.specFields", "array<variant>").alias("fields"), F.try_variant_get(v, "$.validation.requiredFields", "array<string>").alias("required"))


def _fields(documents: DataFrame, side: str) -> DataFrame:
    """(template_id, field, side): the first element of each name, as text in which the order of keys is fixed."""
    rows = documents.select("template_id", F.posexplode("fields").alias("at", "element")).withColumn("field", J.get_text(F.col("element"), "$.name"))
    return rows.where("field <> ''").groupBy("template_id", "field").agg(F.min_by(F.to_json("element"), "at").alias(side))


def accepted(submissions: DataFrame) -> DataFrame:
    """(template_id, template_data): of several submissions that hold a template the last counts."""
    return submissions.where(J.is_object("template_data")).groupBy("template_id").agg(F.max_by("template_data", "submission_id").alias("template_data"))


def review(submissions: DataFrame, templates: DataFrame) -> DataFrame:
    """(template_id, field, change, required_before, required_after) for every field of a submitted or its stored template.

    Fields are compared as JSON values: the order of keys doesn't matter, that of rules does.
    """
    last = accepted(submissions)
    new, old = _documents(last), _documents(templates.join(last, "template_id", "left_semi"))
    rows = _fields(old, "stored").join(_fields(new, "submitted"), ["template_id", "field"], "full")
    for side, documents in (("before", old), ("after", new)):
        rows = rows.join(documents.select("template_id", F.col("required").alias(side)), "template_id", "left")
    change = F.when(F.col("stored").isNull(), "added").when(F.col("submitted").isNull(), "removed").when(F.col("stored") == F.col("submitted"), "same").otherwise("changed")
    return rows.select("template_id", "field", change.alias("change"), *[F.coalesce(F.array_contains(s, F.col("field")), F.lit(False)).alias(f"required_{s}") for s in ("before", "after")])


def template_submission_review(spark: SparkSession, base: str) -> DataFrame:
    """The review; submissions set aside go to the table ``submissions_set_aside``."""
    submissions = load(spark, base, "submitted_templates")
    write_version(set_aside(submissions), spark, "submissions_set_aside")
    return review(submissions, load(spark, base, "extraction_templates"))
