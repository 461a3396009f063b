import pytest
from pyspark.sql import functions as F

from ferrule.operators import matching
from ferrule.plans import removal_counts
from ferrule.plans.sql import compose
from models import as_object, table
from oracle import assert_same

QUERIES = {
    "removal_counts": removal_counts.scored_search_relaxed,
}


@pytest.mark.parametrize("name", sorted(QUERIES))
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_matches_sql(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    assert_same(QUERIES[name](spark, base), base, compose(name))


def test_pairs_of_one_size_are_dealt_to_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(matching, "SHARE", 10)
    monkeypatch.setattr(matching, "TASK_PAIRS", 400)
    left = spark.range(60).selectExpr("id AS a", "if(id < 50, '2', '3') AS size")
    right = spark.range(80).selectExpr("id AS b", "if(id < 70, '2', '4') AS size")
    pairs = matching.equal_pairs(left, right, "size")
    assert sorted((r["a"], r["b"]) for r in pairs.collect()) == [(a, b) for a in range(50) for b in range(70)]
    assert pairs.select(F.spark_partition_id().alias("task")).distinct().count() >= 4
