"""Global 1-based positions without a single-task window.

A window without PARTITION BY moves every row into one task. Here the rows are range
sorted across partitions instead. After the sort, ``monotonically_increasing_id`` holds
the partition index in its upper bits and the row's place within the partition in its
lower 33 bits, so each row's position is its place plus the row count of the partitions
before it (a table with one row per partition). Sizes and rows must come from one and the
same sort: planned twice, its partition bounds can differ. The numbered rows are therefore
written once and both read from there.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ferrule.storage import materialize


def global_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add a 1-based position following ``order`` (which must be a total order)."""
    numbered = materialize(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()), df.sparkSession, "positions")
    numbered = numbered.withColumn("_part", F.shiftright("_mid", 33)).withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)))
    sizes = numbered.groupBy("_part").agg(F.count("*").alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    return (
        numbered.join(offsets, "_part")
        .withColumn(name, (F.coalesce("_offset", F.lit(0)) + F.col("_local") + 1))
        .drop("_mid", "_part", "_local", "_offset")
    )


def position_within(df: DataFrame, group: str, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """1-based position inside each value of ``group``: the global position in the order
    (group, *order) minus the position of the group's first row."""
    ranked = global_position(df, [F.col(group).asc(), *order], "_g")
    first = ranked.groupBy(group).agg(F.min("_g").alias("_first"))
    return ranked.join(first, group).withColumn(name, (F.col("_g") - F.col("_first") + 1)).drop("_g", "_first")
