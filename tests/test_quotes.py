import pytest

from ferrule.plans import quotes
from ferrule.plans.sql import compose
from ferrule.sources.tables import load
from ferrule.storage import read_latest
from oracle import assert_same


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_every_row_of_a_job_is_quoted(spark, request, folder):
    base = request.getfixturevalue(folder)
    found = quotes.job_quote_list(spark, base)
    assert assert_same(found, base, compose("job_quote_list")) > 0
    listed = {r["job_id"]: r["count"] for r in found.groupBy("job_id").count().collect()}
    totals = read_latest(spark, "job_quote_totals").collect()
    assert {r["job_id"]: r["total"] for r in totals} == listed and all(r["total"] == r["matched"] + r["unmatched"] for r in totals)
    assert {r["source"] for r in found.select("source").distinct().collect()} >= {"catalogue", "none"}


def test_quotes_search_for_one_product_only(spark, sf001, monkeypatch):
    wanted = []
    search = quotes.relaxed_search
    monkeypatch.setattr(quotes, "relaxed_search", lambda spark, requests, *tables: wanted.append(requests) or search(spark, requests, *tables))
    quotes.quotes(*[load(spark, sf001, name) for name in ("search_requests", "catalog_specs", "facet_synonyms", "component_specs")])
    assert [r["max_results"] for r in wanted[0].select("max_results").distinct().collect()] == [1]
