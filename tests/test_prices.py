from datetime import datetime

import pytest

from ferrule.plans import prices
from ferrule.plans.sql import compose
from oracle import assert_same


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_history_equals_a_scan_of_all_sightings(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert assert_same(prices.product_price_history(spark, base), base, compose("price_history")) > 0


def test_a_price_that_returns_starts_a_new_period(spark):
    day = lambda d, hour=0: datetime(2026, 3, d, hour)
    # Made-up products.
    catalog = spark.createDataFrame([("u", day(5), 9.0), (" ", day(1), 5.0), ("v", None, 5.0), ("w", day(1), 0.0)], "source_url string, extracted_at timestamp, starting_price double")
    documents = spark.createDataFrame([("u", "2026-03-01T00:00:00Z", '{"startingPrice": 9.001}'), ("u", "soon", '{"startingPrice": 1}'), ("u", "2026-03-02T00:00:00Z", "{broken"), ("v", "2026-03-01T00:00:00Z", '{"startingPrice": 1e9}')], "source_url string, extracted_at string, price_info string")
    fetched = [(day(1, 5), "<b>Starting at</b> $9"), (day(2), "Starting At: 9.00"), (day(3), "Starting At $1,008"), (day(3), "Starting At $8"), (day(4), None), (day(5), "Starting At $9"), (day(5), "Starting At $9")]
    pages = spark.createDataFrame([("u", *row) for row in fetched], "url string, fetched_at timestamp, html string")
    rows = prices.price_history(catalog, documents, pages).orderBy("valid_from").collect()
    numbers = lambda r: (r["source_url"], r["valid_from"], r["valid_to"], float(r["price"]), r["change"] and float(r["change"]), r["sightings"])
    assert [numbers(r) for r in rows] == [("u", day(1), day(3), 9, None, 3), ("u", day(3), day(5), 8, -1, 1), ("u", day(5), None, 9, 1, 1)]
