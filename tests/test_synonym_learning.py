import json
from datetime import datetime

import pytest

from ferrule.plans import synonym_learning
from ferrule.plans.sql import compose
from oracle import assert_same


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_terms_lead_to_the_values_of_their_products(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert assert_same(synonym_learning.learned_from_results(spark, base), base, compose("learned_from_results")) > 0


def test_the_last_result_of_a_row_counts(spark):
    sent = [(1, "a", 1, "SS "), (2, "a", 2, "ss"), (3, "a", 3, "ss"), (4, "a", None, "ss"), (5, "a", 1, "ss"), (6, "b", 1, "ss")]
    requests = spark.createDataFrame([(*r, None, "", datetime(2026, 3, 1)) for r in sent], "request_id long, job_id string, row_index int, material string, valve_type string, end_connection string, submitted_at timestamp")
    result = lambda product, matched=True, **more: {"productId": product, "matched": matched, "bestMatch": None, **more}
    # A made-up feed: row 2 is answered by the later element of a list, row 3 in the end by nothing.
    changes = [(1, "put_one", 1, json.dumps(result(10))), (2, "put_all", None, json.dumps({"results": [result(11, rowIndex=2), result(12, rowIndex=2), result(10, rowIndex=3)]})), (3, "put_one", 3, json.dumps(result(10, False))), (4, "put_one", 1, "{broken"), (5, "clear", None, None)]
    feed = spark.createDataFrame([("a", *c) for c in changes], "job_id string, seq long, op string, row_index int, payload string")
    catalog = spark.createDataFrame([(10, "Ball", "Steel", "NPT", "NPT"), (11, "Ball", "Brass", "NPT", ""), (12, None, None, None, None)], "id long, valve_type string, body_material string, end_connection_inlet string, end_connection_outlet string")
    synonyms = spark.createDataFrame([("material", "ss", "Steel", 0)], "facet string, term string, target string, ordinal int")
    found = synonym_learning.learn_synonyms(requests, feed, catalog, synonyms)
    assert [tuple(r) for r in found.collect()] == [("material", "ss", "Steel", 1, 0.5, True)]
