"""Live cache state kept from the write log read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.plans.results import CACHE_TTL_S, cache_state
from ferrule.streaming.common import LATENESS_S, checkpoint_path, file_stream, latest, previous_version, run_to_end, state_name, write_batch_version

STATE_SCHEMA = "cache_key string, op string, value string, ttl_s int, written_at timestamp"


def compact(rows: DataFrame) -> DataFrame:
    """Latest write per key (a delete wins a tie, then the greater value)."""
    decide = F.struct("written_at", (F.col("op") == "delete").alias("d"), F.col("value"))
    last = rows.groupBy("cache_key").agg(F.max_by(F.struct("op", "value", "ttl_s", "written_at"), decide).alias("r"))
    return last.select("cache_key", "r.op", "r.value", "r.ttl_s", "r.written_at")


def cache_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None, lateness_s: int = LATENESS_S) -> DataFrame:
    """Each micro-batch folds its writes into the per-key state table. Keys that are
    deleted or expired as of the newest write seen keep only a small tombstone (key,
    time, op) without their value, so a late, older write cannot revive them; tombstones
    go once they are older than ``lateness_s``, the longest delay a write may have."""
    name = state_name("cache_state", source)

    def write(batch: DataFrame, batch_id: int) -> None:
        prev = previous_version(spark, name, batch_id)
        current = spark.read.parquet(prev) if prev else spark.createDataFrame([], STATE_SCHEMA)
        state = compact(current.unionByName(batch.select(*current.columns)))
        now = state.agg(F.max("written_at")).first()[0]
        ttl = F.coalesce(F.col("ttl_s"), F.lit(CACHE_TTL_S))
        ends = F.when(F.col("op") == "delete", F.col("written_at")).otherwise(F.col("written_at") + F.make_dt_interval(secs=ttl))
        dead = ends <= F.lit(now)
        state = state.where(~F.coalesce(ends + F.make_dt_interval(secs=F.lit(lateness_s)) < F.lit(now), F.lit(False)))
        state = state.withColumn("value", F.when(dead, F.lit(None)).otherwise(F.col("value")))
        write_batch_version(state, spark, name, batch_id)

    stream = file_stream(spark, source, max_files_per_trigger)
    run_to_end(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_path(spark, "cache_state", source)))
    state = latest(spark, name)
    as_of = F.lit(state.agg(F.max("written_at")).first()[0])
    return cache_state(state, as_of)
