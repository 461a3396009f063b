import json

import pytest

from ferrule.plans import template_review
from ferrule.storage import read_latest
from models import as_object, table


def document(text):
    """(first element of each name, required names) of a template's JSON."""
    doc = as_object(text)
    fields = {}
    for element in doc.get("specFields") or []:
        if isinstance(element, dict) and element.get("name"):
            fields.setdefault(element["name"], element)
    return fields, (doc.get("validation") or {}).get("requiredFields") or []


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_review_of_the_submissions(spark, request, folder):
    base = request.getfixturevalue(folder)
    stored = {r["template_id"]: document(r["template_data"]) for r in table(base, "extraction_templates")}
    submissions = sorted(table(base, "submitted_templates"), key=lambda r: r["submission_id"])
    last = {r["template_id"]: document(r["template_data"]) for r in submissions if as_object(r["template_data"]) is not None}
    expected = set()
    for template, (after, required_after) in last.items():
        before, required_before = stored.get(template, ({}, []))
        for name in before.keys() | after.keys():
            change = "added" if name not in before else "removed" if name not in after else "same" if before[name] == after[name] else "changed"
            expected.add((template, name, change, name in required_before, name in required_after))
    assert {tuple(r) for r in template_review.template_submission_review(spark, base).collect()} == expected
    aside = {r["submission_id"] for r in read_latest(spark, "submissions_set_aside").collect()}
    assert aside == {r["submission_id"] for r in submissions if as_object(r["template_data"]) is None} != set()


def test_key_order_is_ignored_and_rule_order_is_not(spark):
    # Made-up templates.
    rules = [{"type": "title"}, {"type": "regex", "pattern": "a"}]
    old = {"specFields": [{"name": "a", "extractionRules": rules}, {"name": "b", "extractionRules": rules}, {"name": ""}, {"name": "a"}]}
    new = {"specFields": [{"extractionRules": rules, "name": "a"}, {"name": "b", "extractionRules": rules[::-1]}], "validation": {"requiredFields": ["b"]}}
    submitted = [(1, "t", json.dumps(old)), (2, "t", json.dumps(new, indent=2)), (3, "t", "{broken"), (4, "u", "[]"), (5, "v", "{}")]
    submissions = spark.createDataFrame(submitted, "submission_id long, template_id string, template_data string")
    found = template_review.review(submissions, spark.createDataFrame([("t", json.dumps(old)), ("w", json.dumps(new))], "template_id string, template_data string"))
    assert {tuple(r) for r in found.collect()} == {("t", "a", "same", False, False), ("t", "b", "changed", False, True)}
    assert {tuple(r) for r in template_review.set_aside(submissions).collect()} == {(3, "t", "not_json"), (4, "u", "not_an_object")}
