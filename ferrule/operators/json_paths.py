"""Dotted key paths of JSON documents at any depth.

Each round of the loop opens one level of nesting: object members become
``parent.key`` paths, array elements keep the path of their array (arrays are
transparent). The loop ends when no object or array is left, so the depth follows the
data; every round is a narrow (shuffle-free) transformation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_paths(df: DataFrame, row_key: str, text_col: str, max_rounds: int = 64) -> DataFrame:
    """(row_key, path) for every object key path of the JSON text; a path may repeat.

    Rows whose text is not a JSON object give nothing. ``max_rounds`` only guards against
    runaway input: documents nested deeper than that raise an error instead of being cut.
    """
    frontier = df.select(F.col(row_key), F.lit(None).cast("string").alias("path"), F.try_parse_json(text_col).alias("v"))
    frontier = frontier.where(F.try_variant_get("v", "$", "map<string,variant>").isNotNull())
    found = None
    for _ in range(max_rounds):
        members = frontier.select(
            row_key, "path", F.explode(F.try_variant_get("v", "$", "map<string,variant>")).alias("k", "v")
        ).select(
            row_key,
            F.when(F.col("path").isNull(), F.col("k")).otherwise(F.concat_ws(".", "path", "k")).alias("path"),
            "v",
        )
        elements = frontier.select(row_key, "path", F.explode(F.try_variant_get("v", "$", "array<variant>")).alias("v"))
        level_paths = members.select(row_key, "path")
        found = level_paths if found is None else found.unionByName(level_paths)
        nested = members.unionByName(elements).where(
            F.try_variant_get("v", "$", "map<string,variant>").isNotNull()
            | F.try_variant_get("v", "$", "array<variant>").isNotNull()
        )
        if nested.isEmpty():
            return found
        frontier = nested
    raise ValueError(f"JSON nested deeper than {max_rounds} levels")
