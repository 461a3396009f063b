"""Catalogue profiles: value frequencies, column profiles, orders, structure reports.

All profiles read the catalogue once per result. Frequencies of several columns are one
unpivot and one grouped aggregate (partial aggregation before the shuffle), not one
scan per column. Global orders number rows after a distributed sort
(:mod:`ferrule.operators.positions`), never in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.functions import json as J
from ferrule.functions.text import blank_to_null, strip_ws, try_cast
from ferrule.operators.json_paths import key_paths
from ferrule.operators.positions import global_position, position_within
from ferrule.operators.ranking import latest_per_key, newest_key, top_k_per_group
from ferrule.sources.tables import load
from ferrule.storage import write_version

FACET_COLUMNS = (
    "valve_type",
    "size_nominal",
    "body_material",
    "pressure_class",
    "end_connection_inlet",
    "end_connection_outlet",
)
REPORT_TOP_VALUES = 100


def _catalog(spark: SparkSession, base: str) -> DataFrame:
    return load(spark, base, "catalog_specs")


def facet_cells(catalog: DataFrame, columns=FACET_COLUMNS) -> DataFrame:
    """(column_name, value) for every row and column, NULL values included."""
    return catalog.select(*columns).unpivot([], list(columns), "column_name", "value")


def value_counts(catalog: DataFrame, columns=FACET_COLUMNS) -> DataFrame:
    """(column_name, value, rows) including the NULL value of each column."""
    return facet_cells(catalog, columns).groupBy("column_name", "value").agg(F.count("*").alias("rows"))


def value_frequencies(catalog: DataFrame, columns=FACET_COLUMNS) -> DataFrame:
    counts = value_counts(catalog, columns).where(F.col("value").isNotNull())
    return position_within(counts, "column_name", [F.col("rows").desc(), F.col("value").asc()], "rank").select(
        "column_name", "value", "rows", "rank"
    )


def column_profile(catalog: DataFrame, columns=FACET_COLUMNS) -> DataFrame:
    """Exact distinct, total and NULL counts from the same grouped counts."""
    return (
        value_counts(catalog, columns)
        .groupBy("column_name")
        .agg(
            F.count("value").alias("distinct_values"),
            F.sum("rows").alias("total_rows"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("rows"))), F.lit(0)).alias("null_rows"),
        )
        .select("column_name", "distinct_values", F.col("total_rows").cast("bigint"), F.col("null_rows").cast("bigint"))
    )


def approx_column_profile(catalog: DataFrame, columns=FACET_COLUMNS, lg_k: int = 14) -> DataFrame:
    """The column profile in one scan, without shuffling values: distinct values come from
    HyperLogLog sketches with 2^``lg_k`` registers (14: about 0.8 % error). A sketch
    lists its first few hundred values one by one, so small counts are exact. It is fed
    hashes, since it would pass over empty text."""
    stats = catalog.agg(
        F.count("*").alias("total_rows"),
        *[F.hll_sketch_estimate(F.hll_sketch_agg(F.when(F.col(c).isNotNull(), F.xxhash64(c)), F.lit(lg_k))).alias(f"a_{c}") for c in columns],
        *[F.count_if(F.col(c).isNull()).alias(f"n_{c}") for c in columns],
    )
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.coalesce(f"a_{c}", F.lit(0)).alias("distinct_values"), "total_rows", F.col(f"n_{c}").alias("null_rows"))
        for c in columns
    ]
    return stats.select(F.inline(F.array(*rows)))


def connection_frequencies(catalog: DataFrame) -> DataFrame:
    values = catalog.select(F.explode(F.array("end_connection_inlet", "end_connection_outlet")).alias("value"))
    counts = values.where(F.col("value").isNotNull()).groupBy("value").agg(F.count("*").alias("occurrences"))
    return global_position(counts, [F.col("occurrences").desc(), F.col("value").asc()], "rank").select(
        "value", "occurrences", "rank"
    )


def catalog_count(catalog: DataFrame) -> DataFrame:
    return catalog.agg(F.count("*").alias("products"))


def type_counts(catalog: DataFrame) -> DataFrame:
    return catalog.groupBy("valve_type").agg(F.count("*").alias("products"))


def samples_per_type(catalog: DataFrame, n: int = 3) -> DataFrame:
    """Newest n products per type; the literal bound lets Spark pre-limit each partition,
    so a dominant type is reduced before its rows meet in one task."""
    rows = catalog.where(F.col("valve_type").isNotNull()).select("valve_type", "id", "extracted_at")
    ranked = top_k_per_group(
        rows, ["valve_type"], [F.col("extracted_at").desc_nulls_first(), F.col("id").desc()], n, "sample"
    )
    return ranked.select("valve_type", F.col("sample").cast("int"), "id")


def _spec_paths(catalog: DataFrame) -> DataFrame:
    """(id, path) distinct per row, for rows whose spec is a JSON object."""
    return key_paths(catalog.select("id", "spec"), "id", "spec").distinct()


def spec_path_profile(catalog: DataFrame) -> DataFrame:
    parsed = catalog.select("id", "valve_type", J.is_object("spec").alias("ok")).where("ok")
    type_rows = parsed.groupBy("valve_type").agg(F.count("*").alias("type_rows"))
    paths = _spec_paths(catalog).join(parsed.select("id", "valve_type"), "id")
    per_path = paths.groupBy("valve_type", "path").agg(F.count("*").alias("rows"))
    # NULL types form their own group, so join on a NULL-safe key.
    return per_path.join(type_rows, per_path.valve_type.eqNullSafe(type_rows.valve_type)).select(
        per_path.valve_type, "path", "rows", "type_rows"
    )


FLAG_KEYS = (("disc", "discMaterial"), ("stem", "stemMaterial"), ("ball", "ballMaterial"), ("seal", "sealMaterial"))


def subkey_flags_by_type(catalog: DataFrame) -> DataFrame:
    rows = catalog.where(F.col("valve_type").isNotNull()).select("id", "valve_type", "spec")
    materials = F.try_variant_get(J.parse("spec"), "$.materials", "map<string,variant>")
    flags = rows.select(
        "id",
        "valve_type",
        F.coalesce(F.map_contains_key(materials, F.lit("seatMaterial")), F.lit(False)).alias("seat_key"),
        *[F.coalesce(F.map_contains_key(materials, F.lit(k)), F.lit(False)).alias(f"has_{n}") for n, k in FLAG_KEYS],
    )
    seat_paths = _spec_paths(rows).where(F.lower("path").contains("seat")).select("id").distinct().withColumn("seat_path", F.lit(True))
    flags = flags.join(seat_paths, "id", "left").withColumn(
        "has_seat", F.col("seat_key") | F.coalesce("seat_path", F.lit(False))
    )
    names = ["has_seat"] + [f"has_{n}" for n, _ in FLAG_KEYS]
    return flags.groupBy("valve_type").agg(*[F.bool_or(c).alias(c) for c in names])


def type_structure(flags: DataFrame) -> DataFrame:
    names = ["seat", "disc", "stem", "ball", "seal"]
    long = flags.select(
        "valve_type",
        F.explode(
            F.array(
                *[F.struct(F.lit(n).alias("flag"), F.col(f"has_{n}").alias("on")) for n in names],
                F.struct(F.lit("none").alias("flag"), (~F.greatest(*[F.col(f"has_{n}") for n in names])).alias("on")),
            )
        ).alias("x"),
    ).select("valve_type", "x.flag", "x.on")
    listed = long.where("on").groupBy("flag").agg(F.sort_array(F.collect_list("valve_type")).alias("types"))
    all_flags = flags.sparkSession.createDataFrame([(n,) for n in names + ["none"]], "flag string")
    return all_flags.join(listed, "flag", "left").select(
        "flag",
        F.coalesce("types", F.array().cast("array<string>")).alias("types"),
        F.coalesce(F.size("types"), F.lit(0)).cast("bigint").alias("type_count"),
    )


def material_bucket(v: Column) -> Column:
    """Named bucket of a lower-cased material spelling; the first rule that holds wins."""
    c = v.contains
    return (
        F.when(c("stainless") | v.isin("ss", "s.s.") | c("316") | c("304"), "stainless_steel")
        .when(c("carbon") & c("steel"), "carbon_steel")
        .when(c("forged") & c("steel"), "carbon_steel")
        .when(v.isin("cs", "c.s."), "carbon_steel")
        .when(c("brass"), "brass")
        .when(c("bronze"), "bronze")
        .when((c("cast iron") | c("ductile iron")) & ~c("steel"), "cast_iron")
        .when(c("pvc"), "plastic")
        .when(c("aluminum") | c("aluminium"), "aluminum")
    )


def connection_bucket(v: Column) -> Column:
    c = v.contains
    return (
        F.when(c("socket") | c("sw"), "socket_weld")
        .when(c("threaded") | c("npt") | c("thread") | c("screwed"), "threaded")
        .when(c("flange") | c("flg"), "flanged")
        .when(c("butt") | c("bwe"), "butt_weld")
        .when(c("welded"), "welded")
    )


def value_variant_clusters(catalog: DataFrame) -> DataFrame:
    materials = catalog.select(F.lower("body_material").alias("v")).where(F.col("v").isNotNull()).distinct()
    materials = materials.select(F.lit("material").alias("facet"), material_bucket(F.col("v")).alias("bucket"), "v")
    conns = catalog.select(F.explode(F.array("end_connection_inlet", "end_connection_outlet")).alias("v"))
    conns = conns.select(F.lower("v").alias("v")).where(F.col("v").isNotNull()).distinct()
    conns = conns.select(F.lit("connection").alias("facet"), connection_bucket(F.col("v")).alias("bucket"), "v")
    return (
        materials.unionByName(conns)
        .where(F.col("bucket").isNotNull())
        .groupBy("facet", "bucket")
        .agg(F.sort_array(F.collect_list("v")).alias("variants"), F.count("*").alias("variant_count"))
    )


def size_sort_key(v: Column) -> Column:
    """Number for plain numbers, numerator/denominator for simple fractions, else 999."""
    num = F.regexp_extract(v, r"^(\d+)/(\d+)$", 1)
    den = F.regexp_extract(v, r"^(\d+)/(\d+)$", 2)
    return (
        F.when(v.rlike(r"^\d+(\.\d+)?$"), try_cast(v, "double"))
        .when(v.rlike(r"^\d+/\d+$") & (try_cast(den, "double") != 0), try_cast(num, "double") / try_cast(den, "double"))
        .otherwise(F.lit(999.0))
    )


def size_sort_order(catalog: DataFrame) -> DataFrame:
    values = catalog.select(F.col("size_nominal").alias("value")).where(F.col("value").isNotNull()).distinct()
    keyed = values.withColumn("sort_key", size_sort_key(F.col("value")))
    return global_position(keyed, [F.col("sort_key").asc(), F.col("value").asc()]).select("value", "sort_key", "position")


def pressure_class_order(catalog: DataFrame) -> DataFrame:
    values = catalog.select(F.col("pressure_class").alias("value")).where(F.col("value").isNotNull()).distinct()
    keyed = values.withColumn(
        "sort_key",
        F.when(F.col("value").rlike(r"^\d+$"), try_cast("value", "bigint")).otherwise(F.lit(999)).cast("bigint"),
    )
    return global_position(keyed, [F.col("sort_key").asc(), F.col("value").asc()]).select("value", "sort_key", "position")


def spec_field_counts(catalog: DataFrame) -> DataFrame:
    members = J.as_object(J.parse("spec"))
    non_null = F.size(F.map_filter(members, lambda k, v: ~F.is_variant_null(v)))
    return catalog.select("id", F.coalesce(non_null, F.lit(0)).cast("int").alias("fields"))


def catalog_summary_view(catalog: DataFrame) -> DataFrame:
    return catalog.select(
        "id", "source_url", "sku", "valve_type", "size_nominal", "body_material", "pressure_class", "starting_price", "extracted_at"
    )


def search_response_rows(catalog: DataFrame) -> DataFrame:
    """Response records: camel-case names, zero prices as missing, one connection."""

    def price(c: str) -> Column:
        return F.nullif(F.col(c).cast("double"), F.lit(0.0))

    return catalog.select(
        "id",
        F.col("source_url").alias("sourceUrl"),
        F.col("spec_sheet_url").alias("specSheetUrl"),
        "sku",
        F.col("valve_type").alias("valveType"),
        F.col("size_nominal").alias("size"),
        F.col("body_material").alias("material"),
        F.col("pressure_class").alias("pressureClass"),
        F.coalesce(blank_to_null("end_connection_inlet"), F.col("end_connection_outlet")).alias("endConnection"),
        price("starting_price").alias("price"),
        price("msrp").alias("msrp"),
    )


def latest_per_spec_sheet(catalog: DataFrame) -> DataFrame:
    keyed = catalog.select(F.coalesce("spec_sheet_url", "source_url").alias("group_key"), "id", "extracted_at")
    return latest_per_key(keyed, ["group_key"], newest_key("extracted_at", "id"), ["id"]).select("group_key", "id")


def latest_products(catalog: DataFrame, n: int = 10) -> DataFrame:
    """The n newest products (NULL extraction times first); a bounded top-n."""
    from pyspark.sql import Window

    top = catalog.select("id", "source_url", "extracted_at").orderBy(
        F.col("extracted_at").desc_nulls_first(), F.col("id").desc()
    ).limit(n)
    w = Window.orderBy(F.col("extracted_at").desc_nulls_first(), F.col("id").desc())
    return top.select(F.row_number().over(w).cast("int").alias("position"), "id", "source_url", "extracted_at")


def adhoc_catalog_filters(catalog: DataFrame) -> DataFrame:
    """The documented ad-hoc queries, each a tagged id set."""
    queries = {
        "by_type": F.col("valve_type") == "Ball Valve",
        "size_material": (F.col("size_nominal") == "1/2") & (F.col("body_material") == "Brass"),
        "class_800": F.col("pressure_class") == "800",
        "price_range": F.col("starting_price").between(F.lit(100).cast("decimal(10,2)"), F.lit(500).cast("decimal(10,2)")),
        "json_type": J.get_text(J.parse("spec"), "$.valveType") == "Gate Valve",
    }
    tagged = catalog.select(
        "id",
        F.filter(
            F.array(*[F.when(F.coalesce(p, F.lit(False)), F.lit(name)) for name, p in queries.items()]),
            lambda x: x.isNotNull(),
        ).alias("hits"),
    )
    return tagged.select(F.explode("hits").alias("query"), "id")


# ---------------------------------------------------------------------------- labels


def normalise_label(k: Column) -> Column:
    """Normalised spec key of a lower-cased, stripped label."""
    return (
        F.when(k == "item", "valveType")
        .when(k.isin("body material", "material"), "bodyMaterial")
        .when(k == "pressure rating", "pressureRating")
        .when(k == "maximum pressure", "maxPressure")
        .when(k == "temperature rating", "temperatureRating")
        .when(k == "maximum temperature", "maxTemperature")
        .when(k.isin("end connection", "connection"), "endConnection")
        .when(k == "conforms to", "conformsTo")
        .when(k == "standard", "standards")
        .otherwise(F.replace(k, F.lit(" "), F.lit("")))
    )


def spec_key_normalise(catalog: DataFrame) -> DataFrame:
    labels = catalog.select(F.explode(F.array_distinct(J.top_keys("raw_specs"))).alias("label"))
    counts = labels.groupBy("label").agg(F.count("*").alias("rows"))
    return counts.select("label", normalise_label(F.lower(strip_ws("label"))).alias("normalised"), "rows")


def _first_field(members: Column, keys: list[str]) -> Column:
    """Text of the first listed key present with a non-null value; '' becomes NULL."""
    values = [F.try_variant_get(F.try_element_at(members, F.lit(k)), "$", "string") for k in keys]
    return blank_to_null(F.coalesce(*values))


def spec_record_normalise(catalog: DataFrame, key: str = "id", raw: str = "raw_specs") -> DataFrame:
    """Raw label/value records (JSON text) to the nested spec record fields."""
    m = J.as_object(J.parse(raw))
    df = catalog.select(F.col(key).alias("id"), m.alias("m"))
    material = _first_field(F.col("m"), ["Body Material", "body material", "Material"])
    ml = F.lower(material)
    pressure = _first_field(F.col("m"), ["Maximum Pressure", "maximum pressure", "Pressure"])
    temperature = _first_field(F.col("m"), ["Maximum Temperature", "maximum temperature", "Temperature"])
    conn = _first_field(F.col("m"), ["End Connection", "end connection"])
    cl = F.lower(conn)
    standards = _first_field(F.col("m"), ["Standard", "standard"])
    p_re = r"(?i)(\d+(?:\.\d+)?)\s*(psi|bar|kpa|mpa)"
    t_re = r"(?i)(\d+(?:\.\d+)?)\s*°([FC])"
    return df.select(
        "id",
        _first_field(F.col("m"), ["Item", "item"]).alias("valve_type"),
        strip_ws(F.replace(_first_field(F.col("m"), ["Size", "size"]), F.lit('"'), F.lit(""))).alias("nominal_size"),
        F.when(ml.contains("carbon steel") | ml.contains("forged carbon"), "Carbon Steel")
        .when(ml.contains("stainless"), "Stainless Steel")
        .when(ml.contains("forged"), "Forged Steel")
        .otherwise(material)
        .alias("body_material"),
        material.alias("specific_grade"),
        try_cast(F.regexp_extract(pressure, p_re, 1), "double").alias("max_pressure"),
        blank_to_null(F.lower(F.regexp_extract(pressure, p_re, 2))).alias("pressure_unit"),
        blank_to_null(F.regexp_extract(pressure, r"(?i)class (\d+)", 1)).alias("pressure_class"),
        try_cast(F.regexp_extract(temperature, t_re, 1), "double").alias("max_temperature"),
        F.when(F.regexp_extract(temperature, t_re, 2) != "", F.concat(F.lit("°"), F.upper(F.regexp_extract(temperature, t_re, 2)))).alias(
            "temperature_unit"
        ),
        F.when(cl.contains("socket") & cl.contains("weld"), "Socket Welded")
        .when(cl.contains("threaded") | cl.contains("screwed"), "Screwed/Threaded")
        .when(cl.contains("flanged"), "Flanged")
        .when(cl.contains("butt") & cl.contains("weld"), "Butt Welded")
        .otherwise(conn)
        .alias("connection"),
        F.transform(F.split(standards, ","), lambda x: strip_ws(x)).alias("standards"),
    )


# ---------------------------------------------------------------------------- reports


def profile_report(catalog: DataFrame, columns=FACET_COLUMNS, top: int = REPORT_TOP_VALUES) -> DataFrame:
    """Per column the true distinct and NULL counts and its ``top`` most frequent values."""
    freq = value_frequencies(catalog, columns).where(F.col("rank") <= top)
    listing = freq.groupBy("column_name").agg(F.sort_array(F.collect_list(F.struct("rank", "value", "rows"))).alias("l"))
    prof = column_profile(catalog, columns)
    return prof.join(listing, "column_name", "left").select(
        "column_name",
        "distinct_values",
        "null_rows",
        F.coalesce(F.col("l.value"), F.array().cast("array<string>")).alias("top_values"),
        F.coalesce(F.col("l.rows"), F.array().cast("array<bigint>")).alias("top_counts"),
    )


def _written_report(spark: SparkSession, report: DataFrame, name: str) -> DataFrame:
    path = write_version(report.coalesce(1), spark, f"reports/{name}", fmt="json")
    return spark.read.schema(report.schema).json(path)


# ---------------------------------------------------------------------------- queries (spark, base)


def q_value_frequencies(spark: SparkSession, base: str) -> DataFrame:
    return value_frequencies(_catalog(spark, base))


def q_column_profile(spark: SparkSession, base: str) -> DataFrame:
    return column_profile(_catalog(spark, base))


def q_approx_column_profile(spark: SparkSession, base: str) -> DataFrame:
    return approx_column_profile(_catalog(spark, base))


def q_connection_frequencies(spark: SparkSession, base: str) -> DataFrame:
    return connection_frequencies(_catalog(spark, base))


def q_catalog_count(spark: SparkSession, base: str) -> DataFrame:
    return catalog_count(_catalog(spark, base))


def q_type_counts(spark: SparkSession, base: str) -> DataFrame:
    return type_counts(_catalog(spark, base))


def q_samples_per_type(spark: SparkSession, base: str) -> DataFrame:
    return samples_per_type(_catalog(spark, base))


def q_spec_path_profile(spark: SparkSession, base: str) -> DataFrame:
    return spec_path_profile(_catalog(spark, base))


def q_subkey_flags_by_type(spark: SparkSession, base: str) -> DataFrame:
    return subkey_flags_by_type(_catalog(spark, base))


def q_type_structure_report(spark: SparkSession, base: str) -> DataFrame:
    return _written_report(spark, type_structure(subkey_flags_by_type(_catalog(spark, base))), "type_structure")


def q_value_variant_clusters(spark: SparkSession, base: str) -> DataFrame:
    return value_variant_clusters(_catalog(spark, base))


def q_size_sort_order(spark: SparkSession, base: str) -> DataFrame:
    return size_sort_order(_catalog(spark, base))


def q_pressure_class_order(spark: SparkSession, base: str) -> DataFrame:
    return pressure_class_order(_catalog(spark, base))


def q_spec_field_counts(spark: SparkSession, base: str) -> DataFrame:
    return spec_field_counts(_catalog(spark, base))


def q_catalog_summary_view(spark: SparkSession, base: str) -> DataFrame:
    return catalog_summary_view(_catalog(spark, base))


def q_search_response_rows(spark: SparkSession, base: str) -> DataFrame:
    return search_response_rows(_catalog(spark, base))


def q_latest_per_spec_sheet(spark: SparkSession, base: str) -> DataFrame:
    return latest_per_spec_sheet(_catalog(spark, base))


def q_latest_products(spark: SparkSession, base: str) -> DataFrame:
    return latest_products(_catalog(spark, base))


def q_adhoc_catalog_filters(spark: SparkSession, base: str) -> DataFrame:
    return adhoc_catalog_filters(_catalog(spark, base))


def q_spec_key_normalise(spark: SparkSession, base: str) -> DataFrame:
    return spec_key_normalise(_catalog(spark, base))


def q_spec_record_normalise(spark: SparkSession, base: str) -> DataFrame:
    return spec_record_normalise(_catalog(spark, base))


def q_profile_report(spark: SparkSession, base: str) -> DataFrame:
    return _written_report(spark, profile_report(_catalog(spark, base)), "profile")
