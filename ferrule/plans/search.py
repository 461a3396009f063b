"""Batch faceted search over the catalogue, with the relaxation ladder.

A batch of requests is answered in one plan:

1. Requests are reduced to distinct *signatures* (the five facet values as typed, ''
   when absent). Many requests share one signature, and every relaxation stage is just
   another signature, so all stages of all requests are evaluated together.
2. Each signature is expanded once through the synonym dictionary, and each of its facets is
   resolved on the catalogue's distinct values. Signatures that lead to the same values
   ask for the same products, however they are typed: they are one *condition* with a number.
3. No condition is compared with a product. The value lists of the conditions are few, so each
   product is given the numbers of those that it fits, and meets its conditions by these numbers
   alone. Products that fit the same lists are one kind, a *form*.
4. Sheets are counted where they are read: a sheet is in one place with all its products, and only
   its numbers of conditions leave it.
5. To rank, a condition looks at the newest products only, as far back as its requests need. How far that is
   follows from the sheets counted by age. Each request then keeps its own k.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferrule.functions.text import ilike, is_absent, lookup_key, remove_quotes, strip_ws
from ferrule.operators.matching import substring_matches
from ferrule.operators.dictionary import lookup, target_lists
from ferrule.operators.ranking import clamp_limit, newest_key, top_k_per_group
from ferrule.sources.tables import load
from ferrule.storage import materialize

DEFAULT_RESULTS = 100
MAX_RESULTS = 1000
SIG_FIELDS = ("type", "size", "material", "pressure", "connection")
#: The columns of the slim catalogue that facets are compared with.
FACETS = ("valve_type", "size_nominal", "body_material", "pressure_class", "inlet", "outlet")
#: Those in which a product without a value fits whatever is asked.
OPEN_FACETS = ("pressure_class",)
#: The value lists of a condition, and the columns of the slim catalogue that they are compared with.
CHOICES = {"types": ["valve_type"], "sizes": ["size_nominal"], "materials": ["body_material"], "connections": ["inlet", "outlet"], "pressures": ["pressure_class"]}
#: Products are as old as the number of these shares, of all products, that are newer.
AGES = (1 / 4096, 1 / 512, 1 / 64, 1 / 8)
#: Sheets of several products that one task counts.
TASK_SHEETS = 1000
STAGES = ("sig0", "sig1", "sig2")


# --------------------------------------------------------------------------- requests


def with_signature(requests: DataFrame) -> DataFrame:
    """Add ``sig``: the facets as typed, '' where a facet is NULL or ''."""

    def facet(name: str) -> Column:
        return F.when(is_absent(name), F.lit("")).otherwise(F.col(name))

    return requests.withColumn(
        "sig",
        F.struct(
            facet("valve_type").alias("type"),
            facet("size").alias("size"),
            facet("material").alias("material"),
            facet("pressure_class").alias("pressure"),
            facet("end_connection").alias("connection"),
        ),
    )


def without_facet(sig: Column, dropped: str) -> Column:
    """The signature with one facet removed (a relaxation stage)."""
    return F.struct(*[(F.lit("") if f == dropped else sig[f]).alias(f) for f in SIG_FIELDS])


def expand(sigs: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Per distinct signature: the dictionary expansions every facet test needs."""
    lists = target_lists(synonyms)
    s = sigs.select("sig").distinct()
    s = lookup(s, lookup_key(F.col("sig.type")), lists, "abbrev", "_abbrev")
    s = s.withColumn("t", F.coalesce(F.try_element_at("_abbrev", F.lit(1)), F.col("sig.type")))
    s = lookup(s, lookup_key(F.col("t")), lists, "valve_type", "type_targets")
    s = s.withColumn("s", remove_quotes(strip_ws(F.col("sig.size"))))
    s = lookup(s, lookup_key(F.col("s")), lists, "size", "_size")
    s = s.withColumn("n", F.coalesce(F.try_element_at("_size", F.lit(1)), F.col("s")))
    s = s.withColumn(
        "size_exact",
        F.array_distinct(
            F.array(
                "s",
                "n",
                F.concat(F.lit('"'), "s", F.lit('"')),
                F.concat(F.lit('"'), "n", F.lit('"')),
                F.concat("s", F.lit('"')),
                F.concat("n", F.lit('"')),
            )
        ),
    )
    s = lookup(s, lookup_key(F.col("sig.material")), lists, "material", "_mat")
    s = s.withColumn("mat_values", F.coalesce("_mat", F.array(F.col("sig.material"))))
    s = lookup(s, lookup_key(F.col("sig.connection")), lists, "connection", "_conn")
    s = s.withColumn("conn_values", F.coalesce("_conn", F.array(F.col("sig.connection"))))
    return s.drop("_abbrev", "_size", "_mat", "_conn")


# --------------------------------------------------------------------------- catalogue


def slim_catalog(catalog: DataFrame, *more: str) -> DataFrame:
    """The columns the search reads, and ``more``; the group key is the spec sheet, else the page."""
    return catalog.select(
        "id",
        F.coalesce("spec_sheet_url", "source_url").alias("gk"),
        "extracted_at",
        "valve_type",
        "size_nominal",
        "body_material",
        "pressure_class",
        F.col("end_connection_inlet").alias("inlet"),
        F.col("end_connection_outlet").alias("outlet"),
        *more,
    )


def prefix_matches(patterns: DataFrame, values: DataFrame) -> DataFrame:
    """(sig, value) for catalogue values that start with the pattern t, ignoring case.

    The join key is the literal part of the pattern before the first wildcard, matched
    against the prefix of that length of each distinct value; wildcard patterns keep a
    residual ILIKE test.
    """
    p = patterns.select(
        "sig",
        "t",
        F.regexp_extract(F.lower("t"), r"^[^%_]*", 0).alias("lead"),
        F.lower("t").rlike("[%_]").alias("wild"),
    ).withColumn("plen", F.length("lead"))
    v = values.select("value", F.lower("value").alias("vl"))
    v = v.select("value", "vl", F.explode(F.sequence(F.lit(0), F.length("vl"))).alias("plen"))
    v = v.select("value", "plen", F.col("vl").substr(F.lit(1), F.col("plen")).alias("prefix"))
    m = p.join(v, (p.plen == v.plen) & (p.lead == v.prefix))
    m = m.where(~F.col("wild") | ilike("value", F.concat("t", F.lit("%"))))
    return m.select("sig", "value")


def _distinct_values(cat: DataFrame, *columns: str) -> DataFrame:
    return cat.select(F.explode(F.array(*columns)).alias("value")).where(F.col("value").isNotNull()).distinct()


def fitting_values(e: DataFrame, cat: DataFrame) -> DataFrame:
    """(sig, condition): for each expanded signature the catalogue values that fit its facets, as sorted lists; NULL where a facet is not asked."""
    asked = {f: F.col(f"sig.{f}") != F.lit("") for f in SIG_FIELDS}
    types, sizes = _distinct_values(cat, "valve_type"), _distinct_values(cat, "size_nominal")
    named = lambda facet, typed, values: e.where(asked[facet]).select(F.col(typed).alias("typed"), F.explode(values).alias("value"))
    started = e.where(asked["type"] & F.col("type_targets").isNull()).select(F.col("t").alias("sig"), "t").distinct()
    around = substring_matches(e.where(asked["size"]).select("s").distinct(), "s", "s", sizes)
    facets = {
        "types": ("type", "t", named("type", "t", "type_targets").join(types, "value").unionByName(prefix_matches(started, types).withColumnRenamed("sig", "typed"))),
        "sizes": ("size", "s", named("size", "s", "size_exact").join(sizes, "value").unionByName(around.withColumnRenamed("s", "typed"))),
        "materials": ("material", "sig.material", named("material", "sig.material", "mat_values").join(_distinct_values(cat, "body_material"), "value")),
        "connections": ("connection", "sig.connection", named("connection", "sig.connection", "conn_values").join(_distinct_values(cat, "inlet", "outlet"), "value")),
        "pressures": ("pressure", "sig.pressure", named("pressure", "sig.pressure", F.array("sig.pressure")).join(_distinct_values(cat, "pressure_class"), "value")),
    }
    for name, (facet, typed, fits) in facets.items():
        lists = fits.groupBy(F.col("typed").alias(f"_{name}")).agg(F.sort_array(F.collect_set("value")).alias(name))
        e = e.join(lists, F.col(typed) == F.col(f"_{name}"), "left")
        e = e.withColumn(name, F.when(asked[facet], F.coalesce(name, F.array().cast("array<string>"))))
    return e.select("sig", F.struct(*facets).alias("condition"))


def merge_signatures(spark: SparkSession, staged: DataFrame, cat: DataFrame, synonyms: DataFrame, stages: Sequence[str] = STAGES) -> tuple[DataFrame, DataFrame]:
    """The staged requests with the number of a condition for each signature, and the conditions: (sig, value lists).

    Signatures that the same catalogue values fit are one condition.
    """
    staged = materialize(staged, spark, "staged_requests")
    # One row per distinct signature, read once for each facet.
    e = materialize(expand(all_stage_sigs(staged, stages), synonyms), spark, "search_signatures")
    fits = materialize(fitting_values(e, cat), spark, "resolved_signatures")
    # Written at once, so that the numbers stay as they are.
    conditions = materialize(fits.select("condition").distinct().withColumn("number", F.monotonically_increasing_id()), spark, "search_conditions")
    numbers = fits.join(conditions, "condition").select("sig", "number")
    for stage in stages:
        staged = staged.join(numbers.withColumnRenamed("sig", stage), stage).drop(stage).withColumnRenamed("number", stage)
    return materialize(staged, spark, "numbered_requests"), conditions.select(F.col("number").alias("sig"), "condition.*")


def newest_per_kind(cat: DataFrame, kind: Sequence[str] = FACETS) -> DataFrame:
    """The newest product of each spec sheet among those equal in the columns ``kind``, and ``nth``, its place there; MAX_RESULTS at most.

    Products equal in every facet fit the same signatures, so the first n sheets of a signature are among the first n of each kind.
    """
    newest = F.col("best") if "best" in cat.columns else newest_key("extracted_at", "id")
    best = cat.groupBy(*kind, "gk").agg(F.max(newest).alias("best"))
    return top_k_per_group(best, kind, [F.col("best").desc()], MAX_RESULTS, "nth")


def sheet_kinds(cat: DataFrame, *more: str, facets: Iterable[str] = FACETS) -> DataFrame:
    """The catalogue with one spec sheet for all that hold products with the same facets (and columns ``more``), and their number ``sheets``.

    ``gk`` is a new number, to be written before it is read twice; ``alone`` tells that a sheet has one such product.
    """
    held = cat.groupBy("gk").agg(F.sort_array(F.collect_set(F.struct(*facets, *more))).alias("products"))
    kinds = held.groupBy("products").agg(F.count("*").alias("sheets")).withColumn("gk", F.monotonically_increasing_id())
    return kinds.select("gk", "sheets", (F.size("products") == 1).alias("alone"), F.inline("products"))


def number_choices(spark: SparkSession, conditions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The conditions with a number for each value list, 0 where a facet is not asked, and these choices: (facet, values, choice)."""
    lists = conditions.select(F.inline(F.array(*[F.struct(F.lit(name).alias("facet"), F.col(name).alias("values")) for name in CHOICES])))
    number = F.row_number().over(Window.partitionBy("facet").orderBy("values"))
    choices = materialize(lists.where("values is not null").distinct().withColumn("choice", number), spark, "search_choices")
    for name in CHOICES:
        own = choices.where(F.col("facet") == name).select(F.col("values").alias(name), "choice")
        conditions = conditions.join(own, name, "left").withColumn(name, F.coalesce("choice", F.lit(0))).drop("choice")
    return materialize(conditions, spark, "numbered_conditions"), choices


def fitting_choices(cat: DataFrame, choices: DataFrame) -> DataFrame:
    """The slim catalogue with the sorted numbers of the choices that a product fits in place of its facets. All fit 0, which asks for nothing."""
    held = choices.select("facet", "choice", F.explode("values").alias("value")).groupBy("facet", "value").agg(F.collect_set("choice").alias("fits"))
    held = materialize(held, cat.sparkSession, "fitting_choices")
    for name, columns in CHOICES.items():
        fits = F.array(F.lit(0))
        for column in columns:
            cat = cat.join(held.where(F.col("facet") == name).select(F.col("value").alias(column), F.col("fits").alias(f"_{column}")), column, "left")
            fits = F.concat(fits, F.coalesce(f"_{column}", F.array().cast("array<int>")))
            if column in OPEN_FACETS:
                cat = cat.crossJoin(choices.where(F.col("facet") == name).agg(F.coalesce(F.max("choice"), F.lit(0)).alias(f"_all_{column}")))
                fits = F.when(F.col(column).isNull(), F.sequence(F.lit(0), F.col(f"_all_{column}"))).otherwise(fits)
        cat = cat.withColumn(name, F.sort_array(F.array_distinct(fits)))
    return cat.select([c for c in cat.columns if c not in FACETS and not c.startswith("_")])


def each_fit(products: DataFrame) -> DataFrame:
    """The products, once for every set of choices that they fit, with one choice for each facet."""
    for name in CHOICES:
        products = products.select(*[c for c in products.columns if c != name], F.explode(name).alias(name))
    return products


def count_sheets(conditions: DataFrame, kinds: DataFrame, counts: Sequence[Column], *more: str) -> DataFrame:
    """(sig, counts) of the conditions that find anything, from the numbered ``conditions`` and the ``sheet_kinds`` of choices.

    ``counts`` are sums over all sheets found, from their number ``sheets`` and the flags ``more``, which hold if they do for a fitting product.
    """
    several = kinds.where("not alone")
    # Dealt by sheet, its products are told apart in one place.
    several = each_fit(several.repartition(math.ceil(several.count() / TASK_SHEETS) or 1, "gk")).groupBy("gk", *CHOICES)
    several = several.agg(F.first("sheets").alias("sheets"), *[F.bool_or(c).alias(c) for c in more])
    columns = [*CHOICES, "sheets", *more]
    found = each_fit(kinds.where("alone")).select(columns).unionByName(several.select(columns))
    return found.groupBy(*CHOICES).agg(*counts).join(conditions, [*CHOICES]).drop(*CHOICES)


def newest_sheets(spark: SparkSession, catalog: DataFrame) -> DataFrame:
    """The newest spec sheets of each kind of product, each sheet named by a short digest."""
    return materialize(newest_per_kind(slim_catalog(catalog).withColumn("gk", F.unhex(F.md5("gk")))).drop("nth"), spark, "newest_sheets")


def sheet_forms(spark: SparkSession, kinds: DataFrame, choices: DataFrame) -> DataFrame:
    """One row for all products that fit the same choices: (form, choices, newest, youngest, led_0 ...), from the ``newest_sheets``.

    ``newest`` lists their newest sheets with their age, ``youngest`` is the least age. ``led_i`` sheets of age i at most have their
    newest product here, so that no sheet is counted twice.
    """
    cuts = kinds.agg(F.percentile_approx("best.ts", [1 - share for share in AGES], 100_000).alias("cuts"))
    leads = kinds.groupBy("gk").agg(F.max("best").alias("best")).withColumn("leads", F.lit(True))
    age = F.coalesce(F.size(F.filter("cuts", lambda cut: F.col("best.ts") < cut)), F.lit(0))
    products = newest_per_kind(fitting_choices(kinds, choices), [*CHOICES]).join(leads, ["gk", "best"], "left").crossJoin(cuts).withColumn("age", age)
    led = [F.count_if(F.col("leads") & (F.col("age") <= i)).alias(f"led_{i}") for i in range(len(AGES))]
    forms = products.groupBy(*CHOICES).agg(F.collect_list(F.struct("age", "best", "gk")).alias("newest"), F.min("age").alias("youngest"), *led)
    return materialize(forms.withColumn("form", F.monotonically_increasing_id()), spark, "sheet_forms")


def answering_conditions(spark: SparkSession, conditions: DataFrame, forms: DataFrame) -> DataFrame:
    """The numbered conditions that find anything, with the sheets that they find at least, by age."""
    led = [f"led_{i}" for i in range(len(AGES))]
    found = each_fit(forms.select(*CHOICES, *led)).groupBy(*CHOICES).agg(*[F.sum(c).alias(c) for c in led])
    return materialize(found.join(conditions, [*CHOICES]), spark, "answering_conditions")


def rank_sheets(answering: DataFrame, limits: DataFrame, forms: DataFrame) -> DataFrame:
    """(sig, id, rank): the newest spec sheets of each condition in ``limits`` (sig, most), ``most`` of them."""
    # The first age by which enough sheets are found; older products can't be among the first.
    oldest = sum((F.when(F.col(f"led_{i}") < F.col("most"), 1).otherwise(0) for i in range(len(AGES))), F.lit(0))
    wanted = answering.join(limits, "sig").select("sig", "most", oldest.alias("oldest"), *CHOICES)
    met = each_fit(forms.select("form", "youngest", *CHOICES)).join(wanted, [*CHOICES]).where("youngest <= oldest").select("form", "sig", "most", "oldest")
    listed = forms.select("form", F.inline("newest")).groupBy("form", "age").agg(F.sort_array(F.collect_list(F.struct("best", "gk")), asc=False).alias("newest"))
    candidates = met.join(listed, "form").where("age <= oldest").select("sig", "most", F.inline(F.slice("newest", F.lit(1), F.col("most"))))
    # Dealt by condition, its sheets are told apart and ranked in one place.
    candidates = candidates.repartition("sig").groupBy("sig", "gk").agg(F.max("best").alias("best"), F.first("most").alias("most"))
    ranked = top_k_per_group(candidates, ["sig"], [F.col("best").desc()], MAX_RESULTS).where(F.col("rank") <= F.col("most"))
    return ranked.select("sig", F.col("best.tie").alias("id"), "rank")


# --------------------------------------------------------------------------- queries


def staged_requests(requests: DataFrame) -> DataFrame:
    """Requests with the signature of each stage. Where the column ``relax_material`` exists and is false, the material must fit."""
    relax = F.coalesce("relax_material", F.lit(True)) if "relax_material" in requests.columns else F.lit(True)
    r = with_signature(requests).withColumn(
        "k", clamp_limit(F.col("max_results"), DEFAULT_RESULTS, MAX_RESULTS)
    )
    return r.select(
        "request_id",
        "k",
        F.col("sig").alias("sig0"),
        without_facet(F.col("sig"), "connection").alias("sig1"),
        without_facet(F.col("sig"), "material").alias("sig2"),
        (F.col("sig.connection") != "").alias("ask_c"),
        ((F.col("sig.material") != "") & relax).alias("ask_m"),
    )


def all_stage_sigs(staged: DataFrame, stages: Sequence[str] = STAGES) -> DataFrame:
    out = None
    for s in stages:
        part = staged.select(F.col(s).alias("sig"))
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def faceted_search(spark: SparkSession, requests: DataFrame, catalog: DataFrame, synonyms: DataFrame) -> DataFrame:
    """(request_id, id, rank): every facet applied, top k per request."""
    kinds = newest_sheets(spark, catalog)
    staged, conditions = merge_signatures(spark, staged_requests(requests), kinds, synonyms, ("sig0",))
    conditions, choices = number_choices(spark, conditions)
    forms = sheet_forms(spark, kinds, choices)
    limits = staged.groupBy(F.col("sig0").alias("sig")).agg(F.max("k").alias("most"))
    ranked = rank_sheets(answering_conditions(spark, conditions, forms), limits, forms)
    return (
        staged.join(ranked, staged.sig0 == ranked.sig)
        .where(F.col("rank") <= F.col("k"))
        .select("request_id", "id", F.col("rank").cast("int").alias("rank"))
    )


def chosen_stage(found: list[Column]) -> Column:
    """The stage that answers, from the products found at each; NULL if none does."""
    return F.when(found[0] > 0, F.lit(0)).when(F.col("ask_c") & (found[1] > 0), F.lit(1)).when(F.col("ask_m") & (found[2] > 0), F.lit(2)).cast("int")


def by_stage(staged: DataFrame) -> DataFrame:
    """(request_id, stage, sig), one row per request and stage."""
    stages = F.array(*[F.struct(F.lit(i).alias("stage"), F.col(f"sig{i}").alias("sig")) for i in range(3)])
    return staged.select("request_id", F.explode(stages).alias("x")).select("request_id", "x.stage", "x.sig")


def _stage_counts(staged: DataFrame, counts: DataFrame) -> DataFrame:
    """Per request the group count of each stage (one join on the long form) and the
    stage the ladder picks."""
    per_stage = by_stage(staged).join(counts, "sig", "left").groupBy("request_id").agg(
        *[F.max(F.when(F.col("stage") == i, F.col("groups"))).alias(f"stage{i}") for i in range(3)]
    )
    out = staged.join(per_stage, "request_id")
    for i in range(3):
        out = out.withColumn(f"stage{i}", F.coalesce(f"stage{i}", F.lit(0)).cast("bigint"))
    return out.withColumn("chosen_stage", chosen_stage([F.col(f"stage{i}") for i in range(3)]))


def relaxed_search(spark: SparkSession, requests: DataFrame, catalog: DataFrame, synonyms: DataFrame) -> DataFrame:
    """(request_id, id, rank, stage): rows of the first non-empty stage of the ladder
    all facets, then without connection, then without material (not cumulative)."""
    kinds = newest_sheets(spark, catalog)
    staged, conditions = merge_signatures(spark, staged_requests(requests), kinds, synonyms)
    conditions, choices = number_choices(spark, conditions)
    forms = sheet_forms(spark, kinds, choices)
    answering = answering_conditions(spark, conditions, forms)
    # A stage answers if it finds anything at all, and only the stage that answers is ranked.
    chosen = _stage_counts(staged, answering.select("sig", F.lit(1).alias("groups"))).where(F.col("chosen_stage").isNotNull())
    sig = F.get(F.array(*STAGES), F.col("chosen_stage")).alias("sig")
    chosen = materialize(chosen.select("request_id", "k", sig, F.col("chosen_stage").alias("stage")), spark, "chosen_stages")
    ranked = rank_sheets(answering, chosen.groupBy("sig").agg(F.max("k").alias("most")), forms)
    return chosen.join(ranked, "sig").where(F.col("rank") <= F.col("k")).select("request_id", "id", F.col("rank").cast("int").alias("rank"), "stage")


def stage_counts(spark: SparkSession, requests: DataFrame, catalog: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Per request: products found at each relaxation stage, and the stage chosen."""
    products = slim_catalog(catalog)
    staged, conditions = merge_signatures(spark, staged_requests(requests), products, synonyms)
    conditions, choices = number_choices(spark, conditions)
    kinds = materialize(sheet_kinds(fitting_choices(products, choices), facets=CHOICES), spark, "sheet_kinds")
    counts = count_sheets(conditions, kinds, [F.sum("sheets").alias("groups")])
    return _stage_counts(staged, counts).select("request_id", "stage0", "stage1", "stage2", "chosen_stage")


def faceted_search_batch(spark: SparkSession, base: str) -> DataFrame:
    return faceted_search(spark, load(spark, base, "search_requests"), load(spark, base, "catalog_specs"), load(spark, base, "facet_synonyms"))


def relaxed_search_batch(spark: SparkSession, base: str) -> DataFrame:
    return relaxed_search(spark, load(spark, base, "search_requests"), load(spark, base, "catalog_specs"), load(spark, base, "facet_synonyms"))


def relaxation_stage_counts(spark: SparkSession, base: str) -> DataFrame:
    return stage_counts(spark, load(spark, base, "search_requests"), load(spark, base, "catalog_specs"), load(spark, base, "facet_synonyms"))
