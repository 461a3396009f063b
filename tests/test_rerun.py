import json
from datetime import datetime

import pytest

from ferrule.plans import rerun
from ferrule.plans.sql import compose
from oracle import assert_same


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_rerun_equals_two_full_searches(spark, request, folder):
    base = request.getfixturevalue(folder)
    found = rerun.requests_to_rerun(spark, base)
    assert assert_same(found, base, compose("requests_to_rerun")) > 0
    assert found.where("found_after <> found_before + gained - lost").isEmpty()


def test_a_merge_can_change_the_stage(spark):
    # A made-up catalogue of three products, the first of which turns from bronze to brass.
    product = lambda i, sheet, pressure, material, inlet: (i, f"u{i}", sheet, datetime(2026, 3, i), "Ball", "1", material, pressure, inlet, inlet)
    catalog = spark.createDataFrame(
        [product(1, "s1", "150", "Bronze", "NPT"), product(2, "s2", None, "Brass", "Press"), product(3, "s3", "300", "Brass", "NPT")],
        "id long, source_url string, spec_sheet_url string, extracted_at timestamp, valve_type string, size_nominal string, body_material string, pressure_class string, end_connection_inlet string, end_connection_outlet string",
    )
    spec = {"valveType": "Ball", "size": {"nominalSize": "1"}, "materials": {"bodyMaterial": "Brass"}, "pressureRating": {"pressureClass": "150"}, "endConnections": {"inlet": "NPT"}}
    documents = spark.createDataFrame([("f", 1, "u1", "s1", None, json.dumps(spec), None, None)] * 2, "file_name string, doc_index int, source_url string, spec_sheet_url string, extracted_at string, spec string, raw_specs string, price_info string")
    asked = [(1, None, "Bronze", "150", None), (2, None, "Brass", None, "NPT"), (3, None, "Bronze", None, None), (4, "Ball", None, None, None), (5, None, None, "300", None)]
    requests = spark.createDataFrame(asked, "request_id long, valve_type string, material string, pressure_class string, end_connection string").selectExpr("*", "string(null) as size", "int(null) as max_results")
    synonyms = spark.createDataFrame([], "facet string, term string, target string, ordinal int")
    found = rerun.changed_requests(requests, catalog, documents, synonyms).collect()
    # Without its material, request 1 falls back to all of that pressure or none given; request 3 to everything.
    assert {tuple(r) for r in found} == {(1, 0, 2, 1, 2, 1, 0), (2, 0, 0, 1, 2, 1, 0), (3, 0, 2, 1, 3, 2, 0)}
