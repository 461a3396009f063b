"""Mixing of sources to target weights.

Each source's words, document after document, fill blocks of fixed length. An output shard has a
fixed number of slots and draws how many of them each source gets. A source's slots are numbered
through all shards, and a pseudorandom permutation of its block numbers says which block a slot
holds: every block is used once before any is used again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ferrule import storage
from ferrule.sources.tables import load

#: Weights of the sources in order of name, repeating.
WEIGHTS = (5, 2, 1)
#: No source gives more than this many times its words.
REPEATS = 3
BLOCK = 32
SHARD = 1 << 14
#: Documents of one source are laid out in groups of about this many, at the same time.
GROUP = 4096
ROUNDS = 10


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``sizes`` (source, source_size) with ``target``, the words that each source is to give.

    All words are shared out by weight. A source whose share would exceed REPEATS times its size
    stops there, and the rest goes to the others: their common share per weight is the largest that
    any source sees once all sources with less to give per weight are served in full.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
    most = REPEATS * F.col("source_size")
    poorer = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    served = F.coalesce(F.sum("most").over(poorer.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.sum("weight").over(poorer.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    every = Window.partitionBy()
    shared = weighted.withColumn("most", most).withColumn("share", (F.sum("source_size").over(every) - served) / left).withColumn("share", F.max("share").over(every))
    return shared.select("source", "source_size", F.least(F.col("most").cast("double"), F.col("share") * F.col("weight")).alias("target"))


def shuffled(index: Column, size: Column, seed: Column) -> Column:
    """The image of ``index`` under a permutation of 0 .. ``size`` - 1 that depends on ``seed``.

    Each round pairs every number with another one and swaps the two or not, by a hash of the
    larger; that is a permutation for any size, and needs no table of it.
    """

    def swap(number: Column, turn: Column) -> Column:
        other = F.pmod(F.shiftright(F.xxhash64(turn, seed), 1) - number, size)
        return F.when(F.xxhash64(F.greatest(number, other), turn, seed) > 0, other).otherwise(number)

    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), index, swap)


def _blocks(documents: DataFrame, groups: int, block: int) -> DataFrame:
    """(owner, number, source, row, start, length): the words of each document that lie in each block of its source."""
    spark = documents.sparkSession
    before = Window.unboundedPreceding, -1
    grouped = documents.where("size > 0").select("owner", "source", "row", "size", F.pmod(F.xxhash64("row"), F.lit(groups)).alias("group"))
    ahead = grouped.groupBy("owner", "group").agg(F.sum("size").alias("words"))
    ahead = ahead.select("owner", "group", F.sum("words").over(Window.partitionBy("owner").orderBy("group").rowsBetween(*before)).alias("ahead"))
    own = F.sum("size").over(Window.partitionBy("owner", "group").orderBy("row").rowsBetween(*before))
    placed = grouped.withColumn("own", own).join(ahead, ["owner", "group"]).withColumn("at", F.coalesce("own", F.lit(0)) + F.coalesce("ahead", F.lit(0)))
    numbers = F.sequence(F.floor(F.col("at") / block), F.floor((F.col("at") + F.col("size") - 1) / block))
    cut = placed.select("owner", "source", "row", "at", "size", F.explode(numbers).alias("number"))
    start = F.greatest(F.col("number") * block - F.col("at"), F.lit(0))
    end = F.least((F.col("number") + 1) * block - F.col("at"), F.col("size"))
    return cut.select("owner", "number", "source", "row", start.alias("start"), (end - start).alias("length"))


def _slots(sources: DataFrame, slots: int, shard: int) -> DataFrame:
    """(owner, shard, slot): as many slots per source as ``sources`` (owner, slots) says, numbered from 0 for each.

    Every slot of a shard draws a number below the total of all slots, and goes to the source that
    owns it: the counts per shard are multinomial. Over all shards a source keeps the slots that it is due;
    where it drew fewer, the missing ones go to shards chosen by hash.
    """
    spark = sources.sparkSession
    width = slots // (1 << 16) + 1
    owned = sources.where("slots > 0").select("owner", "slots", F.sum("slots").over(Window.orderBy("owner")).alias("end")).withColumn("begin", F.col("end") - F.col("slots"))
    cells = F.sequence(F.floor(F.col("begin") / width), F.floor((F.col("end") - 1) / width))
    cells = owned.select("owner", "begin", "end", F.explode(cells).alias("cell"))
    draws = spark.range(slots).select(F.floor(F.col("id") / shard).alias("shard"), F.pmod(F.xxhash64("id"), F.lit(slots)).alias("draw"))
    drawn = draws.withColumn("cell", F.floor(F.col("draw") / width)).join(cells, "cell").where("draw >= begin and draw < end")
    counts = storage.materialize(drawn.groupBy("owner", "shard").count(), spark, "shard-counts")
    through = F.sum("count").over(Window.partitionBy("owner").orderBy("shard"))
    ranges = counts.select("owner", "shard", (through - F.col("count")).alias("first"), through.alias("next")).join(owned.select("owner", "slots"), "owner")
    # Few rows become very many here, so they are dealt to all executors first.
    kept = ranges.where("first < slots").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "owner", "shard").select("owner", "shard", F.explode(F.sequence("first", F.least("next", "slots") - 1)).alias("slot"))
    short = owned.join(counts.groupBy("owner").agg(F.sum("count").alias("drawn")), "owner", "left").withColumn("drawn", F.coalesce("drawn", F.lit(0))).where("drawn < slots")
    moved = short.select("owner", F.explode(F.sequence("drawn", F.col("slots") - 1)).alias("slot"))
    return kept.unionByName(moved.withColumn("shard", F.pmod(F.xxhash64("owner", "slot"), F.lit((slots - 1) // shard + 1))))


def mix(docs: DataFrame, block: int = BLOCK, shard: int = SHARD) -> tuple[DataFrame, DataFrame]:
    """The documents with their sizes and targets, and the mix.

    Documents are (row, doc_id, source, size, source_size, target), one per row of ``docs`` (doc_id,
    source, text): ``row`` tells rows of the same id apart. The mix is (shard, slot, source, row, start,
    length): words ``start`` .. ``start + length - 1`` of a document, in a slot that its source has in a shard.

    Words stand between ASCII white space. A null text has none, and documents without words are in
    no slot. A null source is a source of its own, the last. No source is used more than REPEATS times in
    full. The same rows in the same files give the same mix; an empty table gives an empty one.
    """
    spark = docs.sparkSession
    words = F.coalesce(F.regexp_count(F.col("text").cast("string"), F.lit(r"[^\x20\x09-\x0D]+")).cast("long"), F.lit(0))
    sized = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("source").cast("string").alias("source"), words.alias("size"))
    sized = storage.materialize(sized, spark, "sizes")
    blocks = F.ceil(F.col("source_size") / block)
    due = F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * blocks)).otherwise(0).cast("long")
    sources = targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    sources = sources.select(F.row_number().over(Window.orderBy("source")).alias("owner"), F.col("source").alias("name"), "source_size", "target", blocks.alias("n_blocks"), due.alias("slots"))
    sources = storage.materialize(sources, spark, "sources")
    slots, n = sources.agg(F.coalesce(F.sum("slots"), F.lit(0))).first()[0], sized.count()
    documents = sized.join(sources.drop("slots", "n_blocks"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    filled = _slots(sources, max(slots, 1), shard).join(sources.select("owner", "n_blocks"), "owner")
    seed = F.xxhash64("owner", F.floor(F.col("slot") / F.col("n_blocks")))
    filled = filled.select("owner", "shard", "slot", shuffled(F.col("slot") % F.col("n_blocks"), F.col("n_blocks"), seed).alias("number"))
    mixed = filled.join(_blocks(documents, n // GROUP + 1, block), ["owner", "number"])
    return documents.drop("owner"), mixed.select("shard", "slot", "source", "row", "start", "length")


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    documents, mixed = mix(load(spark, base, "documents"))
    taken = mixed.groupBy("row").agg(F.sum("length").alias("taken"))
    return documents.join(taken, "row", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
