"""Keep-latest deduplication and per-group top-k.

Both are written so that a hot group (one key holding a large share of the rows) is
never collected into a single task before it has been reduced: deduplication is an
aggregate with map-side partial aggregation, and top-k uses a literal row-number bound,
which Spark turns into a partial per-partition limit ahead of the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def newest_key(ts: str, tie: str) -> Column:
    """Sort key that orders newest first with NULL timestamps counted as the newest,
    then the highest tie value; the maximum of this struct is the winner."""
    return F.struct(
        F.col(ts).isNull().alias("ts_null"),
        F.col(ts).alias("ts"),
        F.col(tie).alias("tie"),
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Column, carry: Sequence[str]) -> DataFrame:
    """One row per key: the carried columns of the row with the greatest ``order``."""
    best = F.max_by(F.struct(*[F.col(c) for c in carry]), order).alias("_row")
    return df.groupBy(*keys).agg(best, F.max(order).alias("_order")).select(
        *keys, *[F.col(f"_row.{c}").alias(c) for c in carry if c not in keys], "_order"
    )


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    bound: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Rows ranked 1..bound within each group (``row_number``).

    ``bound`` must be a literal so the optimizer can insert the partial group limit
    before the exchange; callers apply any smaller per-row limit afterwards.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= F.lit(bound))


def clamp_limit(c: Column, default: int, ceiling: int) -> Column:
    """Result count from a request: default when NULL or not positive, at most ceiling."""
    return F.when(c.isNull() | (c <= 0), F.lit(default)).otherwise(F.least(c, F.lit(ceiling)))
