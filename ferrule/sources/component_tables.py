"""Component tables found by name, united for search.

Every component type has a table of its own. A new one is searchable as soon as it exists, since the
union is planned from the table names that the catalog lists at run time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.plans.scored import component_union
from ferrule.storage import write_version

SUFFIX = "_specs"
#: Tables whose names fit, but which hold products rather than components.
OTHERS = ("valve_specs",)
COLUMNS = {"id": "long", "source_url": "string", "component_type": "string", "metadata": "string", "tech_specs": "string"}


def component_tables(spark: SparkSession, database: str) -> list[str]:
    """Names of the component tables of a database, in order. Temporary views belong to a session, not to the database."""
    names = (t.name for t in spark.catalog.listTables(database) if not t.isTemporary)
    return sorted(name for name in names if name.endswith(SUFFIX) and name not in OTHERS)


def united_components(spark: SparkSession, database: str) -> DataFrame:
    """All rows of all component tables with their ``source_table``. A column that a table lacks is null."""

    def rows(name: str) -> DataFrame:
        table = spark.table(f"`{database}`.`{name}`")
        columns = [(F.col(c) if c in table.columns else F.lit(None)).cast(kind).alias(c) for c, kind in COLUMNS.items()]
        return table.select(F.lit(name).alias("source_table"), *columns)

    empty = spark.createDataFrame([], ", ".join(["source_table string", *(f"{c} {kind}" for c, kind in COLUMNS.items())]))
    return reduce(DataFrame.unionByName, [rows(name) for name in component_tables(spark, database)], empty)


def unite(spark: SparkSession, database: str) -> DataFrame:
    """Write the searchable components of a database as the table ``components``, and list its component
    tables: table_name, position in order of name, rows, and how many of them are searchable."""
    rows = united_components(spark, database)
    united = spark.read.parquet(write_version(component_union(rows), spark, "components"))
    names = spark.createDataFrame([(name, i) for i, name in enumerate(component_tables(spark, database), 1)], "source_table string, position int")
    counts = rows.groupBy("source_table").agg(F.count("*").alias("rows"))
    searchable = united.groupBy("source_table").agg(F.count("*").alias("searchable"))
    listed = names.join(counts, "source_table", "left").join(searchable, "source_table", "left")
    return listed.select(F.col("source_table").alias("table_name"), "position", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("rows", "searchable")])
