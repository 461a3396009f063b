from pyspark.sql import functions as F

from ferrule.operators.positions import global_position


def test_positions_of_wide_rows_over_many_partitions(spark):
    wide = spark.range(0, 1_000_000, numPartitions=16).select(F.xxhash64("id").alias("key"), F.repeat(F.lit("x"), (F.col("id") % 90).cast("int")).alias("payload"))
    placed = global_position(wide, [F.col("key").asc()])
    ordered = placed.select("position", "key").groupBy(F.floor(F.col("position") / 1000).alias("part")).agg(F.min("key").alias("low"), F.max("key").alias("high"))
    count, distinct, low, high = placed.agg(F.count("*"), F.countDistinct("position"), F.min("position"), F.max("position")).first()
    assert (count, distinct, low, high) == (1_000_000, 1_000_000, 1, 1_000_000)
    parts = ordered.orderBy("part").collect()
    assert all(a["high"] < b["low"] for a, b in zip(parts, parts[1:], strict=False))
