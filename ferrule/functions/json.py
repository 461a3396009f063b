"""JSON text helpers built on the VARIANT type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ferrule.functions.text import col


def parse(c: Column | str) -> Column:
    """VARIANT of JSON text; NULL for NULL or malformed text."""
    return F.try_parse_json(col(c))


def as_object(v: Column) -> Column:
    """The top-level object as map<string, variant>; NULL unless the value is an object."""
    return F.try_variant_get(v, "$", "map<string,variant>")


def is_object(c: Column | str) -> Column:
    """True when the text parses as a JSON object."""
    return F.coalesce(as_object(parse(c)).isNotNull(), F.lit(False))


def get_text(v: Column, path: str) -> Column:
    """Scalar at a JSON path as text; numbers become their text, objects and arrays NULL."""
    return F.when(
        F.try_variant_get(v, path, "map<string,variant>").isNull()
        & F.try_variant_get(v, path, "array<variant>").isNull(),
        F.try_variant_get(v, path, "string"),
    )


def get_double(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "double")


def top_keys(c: Column | str) -> Column:
    """Array of the top-level keys of a JSON object, NULL when not an object."""
    return F.map_keys(as_object(parse(c)))
