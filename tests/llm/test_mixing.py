from collections import Counter

import pytest
from pyspark.sql import functions as F

from ferrule.llm import mixing


def shares(sizes):
    """Targets by handing out the excess of full sources again and again."""
    weight = {s: mixing.WEIGHTS[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, (s or "").encode())))}
    out, full, left = dict.fromkeys(sizes, 0.0), set(), float(sum(sizes.values()))
    while left > 1e-9:
        total = sum(weight[s] for s in sizes if s not in full)
        out = {s: v if s in full else v + left * weight[s] / total for s, v in out.items()}
        over = {s for s, v in out.items() if v > 3 * sizes[s] and s not in full}
        left = sum(out[s] - 3 * sizes[s] for s in over)
        out |= {s: 3.0 * sizes[s] for s in over}
        full |= over
    return out


@pytest.mark.parametrize("sizes", [{"a": 100, "b": 5, "c": 900}, {"a": 1, "b": 2, "c": 1000, "é": 3, None: 0, "Z": 70, "z": 4000}, {"only": 17}, {"a": 0, None: 0}])
def test_targets_are_shared_until_no_source_is_over_its_limit(spark, sizes):
    found = mixing.targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"))
    assert {r["source"]: r["target"] for r in found.collect()} == pytest.approx(shares(sizes))


def test_every_index_has_its_own_image(spark):
    numbers = spark.range(500).select(F.explode(F.sequence(F.lit(0), F.col("id"))).alias("i"), (F.col("id") + 1).alias("n"))
    images = numbers.select("n", mixing.shuffled(F.col("i"), F.col("n"), F.col("n")).alias("to")).groupBy("n").agg(F.countDistinct("to").alias("d"), F.min("to").alias("low"), F.max("to").alias("high"))
    assert images.where("d <> n or low <> 0 or high <> n - 1").isEmpty()


def test_mixed_words_come_near_the_targets(spark):
    # Made-up texts of 0 to 400 words; one source holds most of them, and ids repeat.
    rows = [(i // 2, "w " * (i * 37 % 400), ["big", "big", "big", "small", None][i % 5] if i > 9 else f"tiny{i}", "x") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target string")
    documents, mixed = mixing.mix(docs, block=8, shard=100)
    assert mixed.exceptAll(mixing.mix(docs, block=8, shard=100)[1]).isEmpty()
    documents, pieces = documents.toPandas().set_index("row"), mixed.toPandas()
    assert len(documents) == 600 and (pieces.start + pieces.length <= pieces.row.map(documents["size"])).all()
    uses = Counter((p.row, word) for p in pieces.itertuples() for word in range(p.start, p.start + p.length))
    assert max(uses.values()) <= 3
    taken = pieces.groupby("source", dropna=False).length.sum()
    for source, rows_of in documents.groupby("source", dropna=False):
        size, target = rows_of["size"].sum(), rows_of.target.iloc[0]
        assert rows_of.source_size.eq(size).all() and abs(taken.get(source, 0) - target) <= 8
        least = target // size if size else 0
        assert all(uses[row, word] >= least for row, n in rows_of["size"].items() for word in range(n))
    per_shard = pieces.drop_duplicates(["source", "slot"]).groupby("shard").size()
    assert per_shard.between(50, 150).all()


def test_mix_of_odd_texts(shapes, nothing):
    documents, mixed = mixing.mix(shapes.withColumn("source", F.lit(None)))
    assert [r["size"] for r in documents.orderBy("doc_id").collect()] == [0, 0, 0, 1, 1, 1, 9, 9] and mixed.agg(F.sum("length")).first()[0] == 21
    documents, mixed = mixing.mix(nothing.withColumn("source", F.lit("a")))
    assert documents.count() == mixed.count() == 0
