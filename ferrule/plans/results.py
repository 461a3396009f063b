"""Batch job results rebuilt from their change feed, and the key-value cache state.

Job results. Per job the changes apply in ``seq`` order: ``put_all`` replaces the list,
``clear`` empties it, ``put_one`` replaces the first element with its row index or adds
one. Because the final list is ordered by (row index, writing seq, array position), the
survivors follow from set operations instead of a replay: the last reset bounds the
base list, the newest keyed ``put_one`` per row index replaces the first base element
with that index, and un-keyed ``put_one`` rows are all kept. Everything is grouped by
job and row index, and positions come from a distributed sort, so a job holding a large
share of the feed is never replayed in one task.

Cache. The write log is compacted to the latest entry per key; deleted and expired keys
drop out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.operators.positions import position_within
from ferrule.sources.tables import load
from ferrule.storage import write_version

JOB_TTL_S = 86400
CACHE_TTL_S = 3600
MISSING_ROW_INDEX = 999999


def is_matched(element: Column) -> Column:
    return F.coalesce(F.try_variant_get(element, "$.matched", "boolean"), F.lit(False)) | (
        F.try_variant_get(element, "$.bestMatch", "string").isNotNull()
    )


def latest_received(changes: DataFrame) -> Column:
    return F.lit(changes.agg(F.max("received_at")).first()[0])


def merge_job_results(changes: DataFrame, as_of: Column) -> DataFrame:
    """(job_id, position, row_index, seq, payload, matched) of every live job's list."""
    ch = changes.distinct()  # rows sharing a seq are one change, delivered again
    last = ch.groupBy("job_id").agg(
        F.max_by(F.struct("received_at", "ttl_s"), "seq").alias("last"),
        F.max(F.when(F.col("op").isin("put_all", "clear"), F.col("seq"))).alias("reset_seq"),
    )
    ttl = F.coalesce(F.col("last.ttl_s"), F.lit(JOB_TTL_S))
    live = last.where(~(F.col("last.received_at") + F.make_dt_interval(secs=ttl) < as_of)).select("job_id", "reset_seq")

    after = ch.join(live, "job_id").where(F.col("reset_seq").isNull() | (F.col("seq") > F.col("reset_seq")))
    puts = after.where(F.col("op") == "put_one").select(
        "job_id", "row_index", "seq", F.lit(0).alias("arr_pos"), "payload", is_matched(F.try_parse_json("payload")).alias("matched")
    )
    keyed = puts.where(F.col("row_index").isNotNull())
    newest = keyed.groupBy("job_id", "row_index").agg(F.max_by(F.struct("seq", "arr_pos", "payload", "matched"), "seq").alias("w"))
    newest = newest.select("job_id", "row_index", "w.*")
    unkeyed = puts.where(F.col("row_index").isNull())

    resets = ch.join(live, "job_id").where((F.col("seq") == F.col("reset_seq")) & (F.col("op") == "put_all"))
    elements = resets.select(
        "job_id", "seq", F.posexplode(F.try_variant_get(F.try_parse_json("payload"), "$.results", "array<variant>")).alias("arr_pos", "e")
    ).select(
        "job_id",
        F.try_variant_get("e", "$.rowIndex", "int").alias("row_index"),
        "seq",
        "arr_pos",
        F.to_json("e").alias("payload"),
        is_matched(F.col("e")).alias("matched"),
    )
    # The first base element of each replaced row index gives way to the newest put.
    first_of_index = elements.where(F.col("row_index").isNotNull()).groupBy("job_id", "row_index").agg(F.min("arr_pos").alias("arr_pos"))
    replaced = first_of_index.join(newest.select("job_id", "row_index"), ["job_id", "row_index"], "left_semi")
    base = elements.join(replaced, ["job_id", "row_index", "arr_pos"], "left_anti")

    survivors = base.unionByName(newest).unionByName(unkeyed)
    order = [F.coalesce("row_index", F.lit(MISSING_ROW_INDEX)).asc(), F.col("seq").asc(), F.col("arr_pos").asc()]
    ranked = position_within(survivors, "job_id", order, "position")
    return ranked.select("job_id", "position", "row_index", "seq", "payload", "matched")


def job_summary(results: DataFrame) -> DataFrame:
    return results.groupBy("job_id").agg(
        F.count("*").alias("total"),
        F.count_if("matched").alias("matched"),
        (F.count("*") - F.count_if("matched")).alias("unmatched"),
    )


def read_jobs(results: DataFrame, asked: DataFrame) -> DataFrame:
    """Ordered rows of the asked jobs; unknown or cleared jobs answer one empty row."""
    jobs = asked.select("job_id").distinct()
    found = results.join(jobs, "job_id", "left_semi").select(
        "job_id", "position", "row_index", "seq", "payload", F.lit(True).alias("found")
    )
    empty = jobs.join(results.select("job_id").distinct(), "job_id", "left_anti").select(
        "job_id",
        F.lit(0).alias("position"),
        F.lit(None).cast("int").alias("row_index"),
        F.lit(None).cast("bigint").alias("seq"),
        F.lit(None).cast("string").alias("payload"),
        F.lit(False).alias("found"),
    )
    return found.unionByName(empty)


def cache_state(log: DataFrame, as_of: Column) -> DataFrame:
    """Live entries at ``as_of``: the latest write per key decides (a delete wins a tie,
    then the greater value); a set lives until written_at + ttl (NULL 3600 s, 0 expired)."""
    rows = log.where(F.col("written_at") <= as_of)
    decide = F.struct("written_at", (F.col("op") == "delete").alias("is_delete"), F.col("value"))
    last = rows.groupBy("cache_key").agg(F.max_by(F.struct("op", "value", "ttl_s", "written_at"), decide).alias("d"))
    ttl = F.coalesce(F.col("d.ttl_s"), F.lit(CACHE_TTL_S))
    expires = F.col("d.written_at") + F.make_dt_interval(secs=ttl)
    return last.where((F.col("d.op") == "set") & (expires > as_of)).select(
        "cache_key", F.col("d.value").alias("value"), expires.alias("expires_at")
    )


def keys_with_prefixes(state: DataFrame, prefixes: list[str]) -> DataFrame:
    """(prefix, cache_key) for every live key starting with a prefix (literal, case kept),
    as an equi-join on the key's leading characters."""
    spark = state.sparkSession
    p = spark.createDataFrame([(x, len(x)) for x in prefixes], "prefix string, plen int")
    lengths = sorted({len(x) for x in prefixes})
    keys = state.select("cache_key", F.explode(F.array(*[F.lit(n) for n in lengths])).alias("plen"))
    keys = keys.select("cache_key", "plen", F.col("cache_key").substr(F.lit(1), F.col("plen")).alias("lead"))
    return keys.join(F.broadcast(p), (keys["plen"] == p["plen"]) & (keys["lead"] == p["prefix"])).select("prefix", "cache_key")


def latest_written(log: DataFrame) -> Column:
    return F.lit(log.agg(F.max("written_at")).first()[0])


# ---------------------------------------------------------------------------- queries (spark, base)


def q_job_results_merge(spark: SparkSession, base: str) -> DataFrame:
    changes = load(spark, base, "result_changes")
    merged = merge_job_results(changes, latest_received(changes))
    path = write_version(merged, spark, "job_results")
    return spark.read.parquet(path).select("job_id", "position", "row_index", "seq", "matched")


def q_job_summary(spark: SparkSession, base: str) -> DataFrame:
    changes = load(spark, base, "result_changes")
    return job_summary(merge_job_results(changes, latest_received(changes)))


def q_job_results_read(spark: SparkSession, base: str) -> DataFrame:
    changes = load(spark, base, "result_changes")
    return read_jobs(merge_job_results(changes, latest_received(changes)), load(spark, base, "search_requests"))


def q_cache_state(spark: SparkSession, base: str) -> DataFrame:
    log = load(spark, base, "cache_log")
    return cache_state(log, latest_written(log))


def q_cache_prefix_listing(spark: SparkSession, base: str, prefixes=("cache_", "search:")) -> DataFrame:
    log = load(spark, base, "cache_log")
    return keys_with_prefixes(cache_state(log, latest_written(log)), list(prefixes))

