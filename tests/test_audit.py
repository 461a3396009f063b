import pytest
from oracle import assert_same
from pyspark.sql import functions as F

from ferrule.plans import audit
from ferrule.plans.sql import compose

CATALOG = "id long, source_url string, extracted_at timestamp, valve_type string, size_nominal string, spec string, raw_specs string"


@pytest.mark.parametrize("name", ["dictionary_coverage", "identifier_conflicts"])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_sql(spark, request, name, folder):
    base = request.getfixturevalue(folder)
    assert assert_same(getattr(audit, f"q_{name}")(spark, base), base, compose(name)) > 0


def sizes(spark, *values):
    return spark.createDataFrame([(i, None, None, None, v, None, None) for i, v in enumerate(values)], CATALOG)


def test_size_spellings(spark):
    rows = sizes(spark, '1-1/2"', "1.5 in", "1 1/2", "1.5 in", "2", "2 INCHES", "DN 50", "1/0", None, "", "50 mm", "1/2'")
    got = [tuple(r) for r in audit.size_spellings(rows).orderBy("position").collect()]
    assert got == [(0.5, 1, ["1/2'"], 1), (1.5, 2, ["1 1/2", '1-1/2"', "1.5 in"], 4), (2.0, 3, ["2", "2 INCHES"], 2)]


def test_junk_sizes(spark):
    rows = sizes(spark, "dn 50", ' 2" ', "3 mm", "1/0", "", "Multiple Sizes Available", None)
    nested = F.when(F.col("id") == 0, '{"size": {"nominalSize": "any"}}').when(F.col("id") == 1, '{"size": {"nominalSize": 4}}').otherwise("{broken")
    rows = rows.withColumn("spec", nested).withColumn("raw_specs", F.when(F.col("id") < 2, '{"Size": null, "size": "all"}'))
    got = {(r["column_name"], r["value"]): (r["rows"], round(r["share"], 4)) for r in audit.junk_sizes(rows).collect()}
    one = (1, round(1 / 7, 4))
    assert got == {("size_nominal", "1/0"): one, ("size_nominal", ""): one, ("size_nominal", "Multiple Sizes Available"): one, ("spec", "any"): one, ("raw_specs", "all"): (2, round(2 / 7, 4))}


def test_exemplar_is_the_newest_product_with_a_spec(spark):
    rows = [(1, "a", "Ball", '{"materials": {"seat": "PTFE", "body": "Brass"}, "x": [{"y": 1}]}'), (2, "b", "Ball", "{}"), (3, "c", "Ball", None), (4, "d", "Gate", "{broken"), (5, "e", None, '{"x": 1}')]
    table = spark.createDataFrame([(i, u, None, t, None, s, None) for i, u, t, s in rows], CATALOG)
    got = [tuple(r) for r in audit.type_exemplars(table).collect()]
    assert got == [("Ball", 1, "a", ["materials", "materials.body", "materials.seat", "x", "x.y"], ["body", "seat"])]


def test_request_expansion(spark):
    requests = spark.createDataFrame([("BV", ' 2" ', None, "", "NPT"), ("BV", ' 2" ', "", None, "NPT")], "valve_type string, size string, material string, pressure_class string, end_connection string")
    words = [("abbrev", "bv", "Ball Valve", 1), ("valve_type", "ball valve", "Ball Valve", 2), ("valve_type", "ball valve", "Ball", 1)]
    got = audit.request_expansion(requests, spark.createDataFrame(words, "facet string, term string, target string, ordinal int")).collect()
    assert [tuple(r) for r in got] == [("BV", ' 2" ', "", "", "NPT", 2, "Ball Valve", ["Ball", "Ball Valve"], "2", ['"2"', "2", '2"'], None, ["NPT"])]
