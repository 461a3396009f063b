import pytest

from ferrule.plans import synonym_impact
from ferrule.plans.sql import compose
from oracle import assert_same


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_impact_equals_a_scan_of_the_catalogue(spark, request, folder):
    base = request.getfixturevalue(folder)
    found = synonym_impact.learned_synonym_impact(spark, base)
    assert assert_same(found, base, compose("learned_synonym_impact")) > 0
    assert found.where("after <> before + gained - lost").isEmpty()


def test_a_row_reached_twice_counts_once(spark):
    entries = lambda *rows: spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "facet string, term string, target string, ordinal int")
    catalog = spark.createDataFrame([("Ball", None, "NPT", "Press"), ("ballast", "Brass", "NPT", "NPT"), (None, "brass", None, "Press")], "valve_type string, body_material string, end_connection_inlet string, end_connection_outlet string")
    requests = spark.createDataFrame([(" BALL ", "Brass", None)], "valve_type string, material string, end_connection string")
    learned = entries(("connection", "thread", "NPT"), ("connection", "thread", "Press"), ("valve_type", "ball", "Ball"), ("material", "brass", "Gold"), ("size", "2", "3"))
    found = synonym_impact.synonym_impact(learned, entries(("connection", "thread", "Press")), catalog, requests)
    assert {tuple(r) for r in found.collect()} == {("connection", "thread", True, 2, 3, 1, 0, 0), ("valve_type", "ball", False, 2, 1, 0, 1, 1), ("material", "brass", False, 1, 0, 0, 1, 1)}
