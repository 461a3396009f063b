import json

import pytest

from ferrule.plans import template_trial
from ferrule.sources.tables import load


def sides(rows, side):
    return {(r["template_id"], r["field"]): (r[f"pages_{side}"], r[f"found_{side}"]) for r in rows}


def test_submissions_take_pages_and_equal_ones_change_nothing(spark):
    # Made-up templates and pages.
    field = lambda name, pattern: {"name": name, "extractionRules": [{"type": "regex", "pattern": pattern}]}
    document = lambda word, *fields: json.dumps({"pagePatterns": {"titleKeywords": [word], "urlPatterns": ["/p"], "htmlMarkers": ["<p"]}, "specFields": fields})
    general = document("valve", field("size", "size"), field("size", "."), field("", "."))
    special = document("ball valve", field("size", "size"), field("seat", "seat"))
    stored = spark.createDataFrame([("general", general, None, 5, True), ("old", special, 1.0, 9, False)], "template_id string, template_data string, success_rate double, usage_count int, is_active boolean")
    titles = ["valve", "ball valve", "ball valve"]
    pages = spark.createDataFrame([(i, "/p", 200, f"<title>{t}</title><p>{text}") for i, (t, text) in enumerate(zip(titles, ["size", "seat", ""]))], "page_id long, url string, http_status int, html string")
    sent = lambda *rows: spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "submission_id long, template_id string, template_data string")

    same = template_trial.trial(pages, stored, sent(("general", general), ("general", "[broken"))).collect()
    assert sides(same, "before") == sides(same, "after") == {("general", "size"): (3, 1), ("old", "size"): (0, 0), ("old", "seat"): (0, 0)}
    narrower = document("brass", field("colour", "x"))
    changed = template_trial.trial(pages, stored, sent(("general", narrower), ("new", special))).collect()
    assert sides(changed, "before")["general", "size"] == (3, 1)
    assert sides(changed, "after") == {("general", "size"): (0, 0), ("general", "colour"): (0, 0), ("old", "size"): (0, 0), ("old", "seat"): (0, 0), ("new", "size"): (2, 0), ("new", "seat"): (2, 1)}
