"""Search for personal data in texts by notation and by learned context.

Addresses and numbers found by their notation are the seeds. The word before each seed is
a lexical pattern ("phone:", "call"), and so is the word before every other string with
many digits. Patterns and strings form a graph whose scores feed each other: a pattern is as good
as the strings that it introduces, a string as good as its best pattern. Strings of no known
notation that trusted patterns introduce are reported as well. All steps are column
expressions, joins and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule import storage
from ferrule.sources.tables import load

# Guards and possessive quantifiers keep the time linear in long runs of characters; what
# matches is the same as without them.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Six digits or more: groups of digits with single blanks or hyphens between them, or else one word.
GROUPED = r"(?=(?:[\x20()-]{0,3}+[0-9]){6})\(?+[0-9]++\)?+(?:[\x20-]\(?+[0-9]++\)?+)++(?=[.,;:!?]?+(?:\s|\z))"
NUMBERED = rf"(?<!\S)(?:{GROUPED}|(?=(?:[^\s0-9]*+[0-9]){{6}})\S++)"
KINDS = ("email", "ip", "card", "phone")
CONTEXT = "context"

ROUNDS = 3
#: A pattern is trusted from this score on, if it introduces so many different seeds.
TRUST = 0.8
SEEDS = 5
#: Strings that a pattern is assumed to introduce beside those seen, none of them personal.
DOUBT = 1.0

SPAN = "struct<start: bigint, end: bigint, value: string, before: string>"


def locate(text: Column, pattern: str, possible: Column) -> Column:
    """Leftmost non-overlapping matches as (start, end, value, before), places in characters
    and ``before`` the last 40 characters of the text between this match and the one before. ``possible``
    is a cheap test that holds wherever the pattern matches."""
    step = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"), F.split(text, pattern, -1).alias("gap"))
    none = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<{SPAN}>").alias("out"))

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["gap"])
        end = start + F.length(F.coalesce(x["hit"], F.lit("")))
        span = F.struct(start.alias("start"), end.alias("end"), x["hit"].alias("value"), F.right(x["gap"], F.lit(40)).alias("before"))
        return F.struct(end.alias("at"), F.when(x["hit"].isNull(), state["out"]).otherwise(F.array_append(state["out"], span)).cast(f"array<{SPAN}>").alias("out"))

    return F.when(possible, F.aggregate(step, none, add, lambda state: state["out"])).otherwise(F.array().cast(f"array<{SPAN}>"))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def card_number(value: Column) -> Column:
    """16 to 19 digits whose weighted sum ends in 0 (every second digit from the right counts double)."""
    number = F.reverse(digits(value))
    places = F.transform(F.split(number, ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.cast("int") + 1)))
    return F.length(number).between(16, 19) & (F.aggregate(places, F.lit(0), lambda a, b: a + b) % 10 == 0)


def known_spans(text: Column) -> dict[str, Column]:
    """The spans of each kind in KINDS."""
    part = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
    return {
        "email": locate(text, EMAIL, text.contains("@")),
        "ip": F.filter(locate(text, IP, text.rlike(r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]")), lambda s: s["value"].rlike(rf"^{part}(?:\.{part}){{3}}$")),
        "card": F.filter(locate(text, CARD, text.rlike(r"[0-9](?:[\x20-]?[0-9]){15}")), lambda s: card_number(s["value"])),
        "phone": F.filter(locate(text, PHONE, text.contains("+")), lambda s: F.length(digits(s["value"])).between(8, 15)),
    }


def introduced(spans: DataFrame) -> DataFrame:
    """The spans whose pattern is trusted, of ``spans`` (pattern, value, seed)."""
    edges = spans.groupBy("pattern", "value").agg(F.max("seed").alias("seed"))
    strings = edges.select("value", F.col("seed").cast("double").alias("score")).groupBy("value").agg(F.max("score").alias("score"))
    for _ in range(ROUNDS):
        patterns = edges.join(strings, "value").groupBy("pattern").agg(
            (F.sum("score") / (F.count("*") + DOUBT)).alias("trust"), F.sum(F.col("seed").cast("int")).alias("seeds")
        )
        strings = edges.join(patterns, "pattern").groupBy("value").agg(F.max(F.when(F.col("seed"), 1.0).otherwise(F.col("trust"))).alias("score"))
    trusted = patterns.where((F.col("trust") >= TRUST) & (F.col("seeds") >= SEEDS)).select("pattern")
    return spans.where(~F.col("seed")).join(trusted, "pattern")


def scan(docs: DataFrame) -> DataFrame:
    """Personal data of each row of ``docs`` (doc_id, text): an array of (start, end, value,
    before) for each kind, places in characters, and ``context`` for what only its context
    gives away. A null or empty text has none. Ids should be unique: rows that share one also
    share what context finds."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")).select(
        "doc_id", *(spans.alias(kind) for kind, spans in known_spans(F.col("text")).items()), locate(F.col("text"), NUMBERED, F.col("text").rlike("(?:[0-9][^0-9]*+){6}")).alias("numbered")
    )
    found = storage.materialize(found, docs.sparkSession, "personal-data")
    seeds = F.flatten(F.array(*KINDS))
    others = F.filter("numbered", lambda s: ~F.exists(seeds, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    marked = lambda spans, seed: F.transform(spans, lambda s: F.struct(s.alias("span"), F.lit(seed).alias("seed")))
    spans = (
        found.where((F.size(seeds) > 0) | (F.size("numbered") > 0))
        .select("doc_id", F.explode(F.concat(marked(seeds, True), marked(others, False))).alias("s"))
        .select("doc_id", "s.span", "s.span.value", "s.seed", F.lower(F.element_at(F.split(F.rtrim("s.span.before"), r"\s+"), -1)).alias("pattern"))
        .where("pattern <> ''")
    )
    new = introduced(spans).groupBy("doc_id").agg(F.array_sort(F.collect_list("span")).alias(CONTEXT))
    return found.drop("numbered").join(new, "doc_id", "left").withColumn(CONTEXT, F.coalesce(CONTEXT, F.array().cast(f"array<{SPAN}>")))


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Count and locate the personal data in every document."""
    named = lambda kind: F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))
    listed = lambda *kinds: F.array_join(F.concat(*map(named, kinds)), ",")
    return scan(load(spark, base, "documents")).select(
        "doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(listed(*KINDS), 256).alias("base_sha256"), listed(*KINDS, CONTEXT).alias("spans"),
    )
