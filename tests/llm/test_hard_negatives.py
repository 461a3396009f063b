import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ferrule.llm import hard_negatives


def plain(rows, is_anchor):
    """Every pair compared, for rows of (vec_id, embedding, label)."""
    usable = {}
    for i, vector, label in sorted((r for r in rows if None not in r), key=lambda r: (r[2], r[1]) if None not in r[1] else (0, []), reverse=True):
        if all(x is not None and math.isfinite(x) for x in vector):
            usable[i] = ([math.floor(256 * x) for x in vector], label)
    out = []
    for a in filter(is_anchor, usable):
        near = sorted((-sum(x * y for x, y in zip(usable[a][0], v, strict=False)), i) for i, (v, _) in usable.items() if i != a)
        positives = [(p, -s) for s, p in near if usable[p][1] == usable[a][1]][:5]
        for p, high in positives:
            fit = [(n, -s) for s, n in near if usable[n][1] != usable[a][1] and 30 * high <= -100 * s <= 90 * high][:10]
            out += [(a, p, rank, n, high, score) for rank, (n, score) in enumerate(fit, 1)]
    return sorted(out)


@pytest.mark.parametrize("block", [7, 4096])
def test_negatives_equal_a_comparison_of_all_pairs(spark, block, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS", block)
    monkeypatch.setattr(hard_negatives, "ANCHORS", block)
    # Made-up vectors near three directions, with ties, one that occurs 40 times, and some that take no part.
    chance = np.random.default_rng(1)
    vectors = np.round(chance.normal(size=(3, 6))[chance.integers(0, 3, 300)] + 0.4 * chance.normal(size=(300, 6)), 1)
    vectors[50:90] = vectors[50]
    vectors[200:210] = 0
    rows = [(i, v.tolist(), int(chance.integers(0, 4))) for i, v in enumerate(vectors)]
    rows += [(300, None, 1), (310, [1.0] * 6, None), (320, [None] * 6, 1), (330, [math.nan] * 6, 2), (340, [math.inf] * 6, 2), (350, [1.0, 2.0], 1), (360, [], 1), (None, [1.0] * 6, 1), rows[10], (20, [9.0] * 6, 9)]
    table = spark.createDataFrame([(*r, 0.5) for r in rows], "vec_id long, embedding array<double>, label int, score double").repartition(3)
    found = hard_negatives.mine(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == plain(rows, lambda i: i % 10 == 0)


def test_large_components_and_no_rows(spark):
    big = float(1 << 20)
    table = spark.createDataFrame([(0, [big, 1.0], 1), (1, [big, 3.0], 1), (2, [big / 2, 7.0], 2)], "vec_id long, embedding array<double>, label int")
    exact = [256 * 256 * (big * big + 3), 256 * 256 * (big * big / 2 + 7)]
    assert [tuple(r) for r in hard_negatives.mine(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, *map(int, exact))]
    assert hard_negatives.mine(table, F.lit(False)).count() == 0
    assert hard_negatives.mine(table.where("vec_id > 5"), F.lit(True)).count() == 0
