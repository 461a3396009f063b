"""Groups of similar items from shared buckets.

Items that share a bucket may be similar. Comparing all of them would grow with the square of the bucket's
size, so each item is first compared with the bucket's centre only: edges form stars, and their number stays
below that of the bucket's entries. Links that hold join items into components. What a star can miss is a link
between two items that are both unlike the centre. It matters only where they are still in different
components, and all such pairs are then compared too.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrule import storage
from ferrule.operators.matching import equal_pairs

#: In buckets of at most this many items, what the stars leave open is always compared pair by pair.
SMALL = 8


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), the smallest node reachable.

    Large and small stars alternate: each node hands its larger, then its smaller
    neighbours on to the smallest of them, so paths shorten by halves. The rows never
    outnumber the links, and a node with very many neighbours is only ever aggregated or joined on.
    """
    spark = links.sparkSession
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct()
    edges = storage.materialize(edges, spark, "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u")
        small = small.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(least.select("u", F.col("m").alias("v"))).where("u <> v").distinct()
        new = storage.materialize(small, spark, "edges")
        state = new.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        storage.discard(edges)
        edges = new
        if state == before:
            roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
        before = state


def _pairs(rows: DataFrame) -> DataFrame:
    return rows.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct()


def _across(members: DataFrame) -> DataFrame:
    """All pairs (a, b) of ``members`` (bucket, node, component) that share a bucket but no component."""
    rows = members.select("bucket", F.col("node").alias("a"), F.col("component").alias("component_a"))
    other = members.select("bucket", F.col("node").alias("b"), F.col("component").alias("component_b"))
    return equal_pairs(rows, other, "bucket").where("a < b and component_a <> component_b").select("a", "b")


def link(members: DataFrame, confirm: Callable[[DataFrame], DataFrame], rest: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Components (node, component) of the items that ``confirm`` links.

    ``members`` (bucket, node) lists the buckets, without repeats; ``confirm`` gets candidate pairs (a, b)
    with a < b, each once, and returns those that are similar enough. ``rest`` may replace the comparison of all pairs in
    large buckets: it gets their items (node, component) that are still in several components, and returns every pair that may be similar.
    Items without a link are not in the result.
    """
    spark = members.sparkSession
    shared = members.groupBy("bucket").agg(F.count("*").alias("n"), F.min("node").alias("centre")).where("n > 1")
    # Grouped tables are written before the join back, so that Spark can split a very large bucket there.
    # They grow with the data and compress well, so Spark must not take them for small ones and broadcast them.
    shared = storage.materialize(shared, spark, "shared")
    members = storage.materialize(members.join(shared.hint("merge"), "bucket"), spark, "members")
    storage.discard(shared)
    tested = storage.materialize(_pairs(members.select(F.col("node").alias("a"), F.col("centre").alias("b"))), spark, "pairs")
    links = confirm(tested)
    storage.discard(tested)
    groups = storage.materialize(components(links), spark, "components")
    # All pairs with a centre are known by now.
    placed = members.where("n > 2 and node <> centre").join(groups, "node", "left").select("bucket", "n", "node", F.coalesce("component", "node").alias("component"))
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("bucket")
    unsettled = storage.materialize(placed.join(storage.materialize(mixed, spark, "mixed-buckets").hint("merge"), "bucket"), spark, "unsettled")
    storage.discard(members)
    if unsettled.isEmpty():
        return groups
    if rest:
        large = storage.materialize(unsettled.where(F.col("n") > SMALL).select("node", "component").distinct(), spark, "unsettled-items")
        pairs = _across(unsettled.where(F.col("n") <= SMALL))
        pairs = pairs if large.isEmpty() else pairs.unionByName(rest(large))
    else:
        pairs = _across(unsettled)
    more = confirm(storage.materialize(_pairs(pairs), spark, "pairs"))
    # A component is joined by its members' links to its smallest one.
    return groups if more.isEmpty() else components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))
