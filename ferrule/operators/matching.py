"""Case-insensitive containment ("ILIKE '%p%'") as an equi-join on substring keys.

A containment test between many patterns and many values would be a nested-loop join.
Here each distinct value emits its lower-cased substrings of the lengths that patterns
use, and each pattern is keyed by its longest literal segment (the text between '%' and
'_' wildcards); an equi-join on (length, text) finds every candidate, and patterns with
wildcards keep a residual ILIKE test. Only distinct values are expanded, so the cost
follows the value vocabulary, not the row count.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferrule.functions.text import ilike

#: Rows of one key on either side that meet in one go, and pairs that one task makes.
SHARE = 1000
TASK_PAIRS = 4_000_000


def substring_matches(patterns: DataFrame, key: str, pattern: str, values: DataFrame) -> DataFrame:
    """(key, value) for every value containing the pattern, ignoring case.

    ``patterns`` has columns ``key`` and ``pattern``; ``values`` has a ``value`` column of
    distinct non-NULL strings.
    """
    seg = F.sort_array(
        F.transform(F.split(F.lower(pattern), "[%_]"), lambda x: F.struct(F.length(x).alias("l"), x.alias("x"))),
        asc=False,
    )
    p = patterns.select(
        F.col(key),
        F.col(pattern).alias("_pattern"),
        F.try_element_at(seg, F.lit(1))["x"].alias("_segment"),
        F.lower(pattern).rlike("[%_]").alias("_wild"),
    ).withColumn("_slen", F.length("_segment"))
    lengths = sorted(r[0] for r in p.select("_slen").distinct().collect() if r[0] is not None)
    if not lengths:
        return p.select(key, F.lit(None).cast("string").alias("value")).limit(0)
    v = values.select("value", F.lower("value").alias("_vl"))
    v = v.select("value", "_vl", F.explode(F.array(*[F.lit(n) for n in lengths])).alias("_slen"))
    v = v.where(F.col("_slen") <= F.length("_vl"))
    starts = F.when(F.col("_slen") == 0, F.array(F.lit(1))).otherwise(F.sequence(F.lit(1), F.length("_vl") - F.col("_slen") + 1))
    v = v.select("value", "_vl", "_slen", F.explode(starts).alias("_pos"))
    v = v.select("value", "_slen", F.col("_vl").substr(F.col("_pos"), F.col("_slen")).alias("_sub")).distinct()
    m = p.join(v, (p._slen == v._slen) & (p._segment == v._sub))
    m = m.where(~F.col("_wild") | ilike("value", F.concat(F.lit("%"), F.col("_pattern"), F.lit("%"))))
    return m.select(key, "value").distinct()


def equal_pairs(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """The inner join on ``key``, where few keys may hold nearly all pairs.

    Both sides of a key are dealt into shares of about SHARE rows, each share of the one meets each of the
    other, and the number of tasks follows the number of pairs. Both tables are read twice.
    """
    count = lambda rows, name: rows.groupBy(key).agg(F.count("*").alias(name))
    sizes = count(left, "turns").join(count(right, "parts"), key)
    pairs = sizes.agg(F.sum(F.col("turns").cast("double") * F.col("parts"))).first()[0] or 0
    tasks = math.ceil(pairs / TASK_PAIRS) or 1
    sizes = sizes.select(key, *[F.ceil(F.col(c) / SHARE).alias(c) for c in ("turns", "parts")])
    each = lambda name: F.explode(F.sequence(F.lit(1).cast("long"), F.col(name)))
    dealt = lambda rows, name: F.pmod(F.xxhash64(*rows.columns), name) + 1
    a = left.join(sizes, key).select(*left.columns, dealt(left, "turns").alias("turn"), "parts").select(*left.columns, "turn", each("parts").alias("part"))
    b = right.join(sizes, key).select(*right.columns, dealt(right, "parts").alias("part"), "turns").select(*right.columns, "part", each("turns").alias("turn"))
    on = [key, "turn", "part"]
    return a.repartition(tasks, *on).join(b.repartition(tasks, *on), on).drop("turn", "part")
