from ferrule.plans import search
from ferrule.plans.sql import compose
from oracle import assert_same


def test_faceted_search_matches_sql(spark, sf01):
    n = assert_same(search.faceted_search_batch(spark, sf01), sf01, compose("faceted_search"))
    assert n > 0


def test_stage_counts_match_sql(spark, sf01):
    assert_same(search.relaxation_stage_counts(spark, sf01), sf01, compose("relaxation_stage_counts"))


def test_relaxed_search_matches_sql(spark, sf01):
    assert_same(search.relaxed_search_batch(spark, sf01), sf01, compose("relaxed_search"))


def test_equal_products_are_joined_once(spark):
    # Made-up products: 50 sheets of one kind, and one sheet with a product of each of two kinds.
    rows = [(i, f"s{i}", i, "Ball Valve", "2", "Brass", "150", None, None) for i in range(50)]
    rows += [(90, "both", 90, "Ball Valve", "2", "Brass", "150", None, None), (91, "both", 91, "Ball Valve", "3", "Brass", None, None, None)]
    columns = "id long, gk string, extracted_at long, valve_type string, size_nominal string, body_material string, pressure_class string, inlet string, outlet string"
    products = spark.createDataFrame(rows, columns)
    kinds = search.sheet_kinds(products).collect()
    assert sorted((r["sheets"], r["size_nominal"]) for r in kinds) == [(1, "2"), (1, "3"), (50, "2")]
    first = search.newest_per_kind(products).where("nth <= 2").collect()
    assert sorted((r["size_nominal"], r["nth"], r["best"]["tie"]) for r in first) == [("2", 1, 90), ("2", 2, 49), ("3", 1, 91)]


def test_a_join_key_needs_only_its_newest_sheets(spark):
    # Made-up products of 30 valve types: who asks for a connection only needs the newest of them, whatever their type.
    rows = [(i, f"s{i}", i, f"Type {i % 30}", "2", "Brass", None, "NPT", None) for i in range(90)]
    columns = "id long, gk string, extracted_at long, valve_type string, size_nominal string, body_material string, pressure_class string, inlet string, outlet string"
    kinds = search.newest_per_kind(spark.createDataFrame(rows, columns))
    listed = search.newest_per_kind(kinds, ["inlet", *search.OPEN_FACETS]).where("nth <= 3").collect()
    assert sorted((r["nth"], r["best"]["tie"]) for r in listed) == [(1, 89), (2, 88), (3, 87)]


def _made_up_search(spark):
    """Made-up products and a dictionary in which 'threaded' stands for two ends."""
    rows = [(1, "u1", "s1", "Ball Valve", "1/2", "Brass", None, "NPT", "Threaded"), (2, "u2", "s2", "Ball Valve", '1/2"', "Brass", "150", "NPT", "NPT"), (3, "u3", "s3", "ball valve", "2", "Bronze", "300", None, "Threaded")]
    rows += [(4, "u4", "s3", "Ball Valve", "1/2", "Brass", "300", "Press", "NPT"), (5, "u5", None, "Ball Valve", "1/2", "Brass", "150", "NPT", "NPT")]
    columns = "id long, source_url string, spec_sheet_url string, valve_type string, size_nominal string, body_material string, pressure_class string, end_connection_inlet string, end_connection_outlet string"
    catalog = spark.createDataFrame(rows, columns).selectExpr("*", "timestamp'2026-03-01' + make_interval(0, 0, 0, int(id)) as extracted_at")
    synonyms = spark.createDataFrame([("connection", "threaded", "Threaded", 0), ("connection", "threaded", "NPT", 1), ("abbrev", "bv", "ball valve", 0), ("size", "0.5", "1/2", 0)], "facet string, term string, target string, ordinal int")
    asked = [(1, "Ball Valve", "1/2", "Threaded", None), (2, "BV", "'1/2'", "threaded ", None), (3, "ball", ' 1/2" ', "THREADED", "150"), (4, "Ball Valve", "1/2", "Unknown", None), (5, None, None, None, "150"), (6, None, None, None, None)]
    requests = spark.createDataFrame(asked, "request_id long, valve_type string, size string, end_connection string, pressure_class string").selectExpr("*", "string(null) as material", "int(null) as max_results")
    return requests, catalog, synonyms


def test_requests_that_mean_the_same_are_one_condition(spark):
    requests, catalog, synonyms = _made_up_search(spark)
    kinds = search.newest_sheets(spark, catalog)
    staged, conditions = search.merge_signatures(spark, search.staged_requests(requests), kinds, synonyms, ("sig0",))
    number = {r["request_id"]: r["sig0"] for r in staged.collect()}
    assert number[1] == number[2] and len(set(number.values())) == 5 == conditions.count()


def test_a_sheet_reached_in_several_ways_counts_once(spark):
    requests, catalog, synonyms = _made_up_search(spark)
    counts = {r["request_id"]: tuple(r)[1:] for r in search.stage_counts(spark, requests, catalog, synonyms).collect()}
    assert counts == {1: (4, 4, 4, 0), 2: (4, 4, 4, 0), 3: (3, 3, 3, 0), 4: (0, 4, 0, 1), 5: (3, 3, 3, 0), 6: (4, 4, 4, 0)}
    found = search.relaxed_search(spark, requests, catalog, synonyms).collect()
    ids = {i: [r["id"] for r in sorted(found, key=lambda r: r["rank"]) if r["request_id"] == i] for i in range(1, 7)}
    assert ids == {1: [5, 4, 2, 1], 2: [5, 4, 2, 1], 3: [5, 2, 1], 4: [5, 4, 2, 1], 5: [5, 2, 1], 6: [5, 4, 2, 1]}


def test_products_are_told_apart_only_by_what_is_asked(spark):
    requests, catalog, synonyms = _made_up_search(spark)
    products = search.slim_catalog(catalog)
    _, conditions = search.merge_signatures(spark, search.staged_requests(requests), products, synonyms)
    _, choices = search.number_choices(spark, conditions)
    fits = {r["id"]: tuple(tuple(r[name]) for name in search.CHOICES) for r in search.fitting_choices(products, choices).collect()}
    # Products 2 and 5 spell their size differently; product 1 has no pressure class and fits any.
    assert fits[2] == fits[5] != fits[3] and len(fits[1][-1]) >= len(fits[2][-1])


def test_searches_look_back_as_far_as_they_need(spark):
    # Made-up products, two to a sheet, of which only the oldest are of bronze.
    columns = ["id", "concat('u', id) as source_url", "concat('s', id div 2) as spec_sheet_url", "timestamp_seconds(id) as extracted_at", "'Ball Valve' as valve_type", "'2' as size_nominal"]
    columns += ["if(id < 10, 'Bronze', 'Brass') as body_material", *[f"string(null) as {c}" for c in ("pressure_class", "end_connection_inlet", "end_connection_outlet")]]
    catalog = spark.range(5000).selectExpr(*columns)
    asked = spark.createDataFrame([(1, "Bronze", 4), (2, "Brass", 3), (3, None, 2)], "request_id long, material string, max_results int")
    asked = asked.selectExpr("*", *[f"string(null) as {c}" for c in ("valve_type", "size", "pressure_class", "end_connection")])
    synonyms = spark.createDataFrame([], "facet string, term string, target string, ordinal int")
    kinds = search.newest_sheets(spark, catalog)
    _, conditions = search.merge_signatures(spark, search.staged_requests(asked), kinds, synonyms)
    conditions, choices = search.number_choices(spark, conditions)
    forms = search.sheet_forms(spark, kinds, choices).collect()
    assert sorted(r["youngest"] for r in forms) == [0, len(search.AGES)]
    found = search.relaxed_search(spark, asked, catalog, synonyms).orderBy("request_id", "rank").collect()
    assert [(r["request_id"], r["id"]) for r in found] == [(1, 9), (1, 7), (1, 5), (1, 3), (2, 4999), (2, 4997), (2, 4995), (3, 4999), (3, 4997)]
