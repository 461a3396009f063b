"""Job result lists maintained from the change feed read as a stream.

Live state holds the changes of jobs within their time to live. An expired job's changes move to an
archive, and come back from there when another change of the job arrives.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.plans.results import JOB_TTL_S, merge_job_results
from ferrule.storage import discard, exists, materialize, table_root
from ferrule.streaming.common import checkpoint_path, file_stream, latest, previous_version, run_to_end, state_name, write_batch_version

#: Folders of each archived batch, by hash of the job.
BUCKETS = 64
CHANGE_SCHEMA = "seq bigint, job_id string, op string, row_index int, payload string, ttl_s int, received_at timestamp"


def compact_changes(changes: DataFrame) -> DataFrame:
    """Only the changes that can still matter: per job the last reset and what follows
    it, the newest keyed put per row index, every un-keyed put, and the job's latest
    change (which decides its expiry). A repeated seq counts once."""
    ch = changes.distinct()  # rows sharing a seq are one change, delivered again
    per_job = ch.groupBy("job_id").agg(
        F.max(F.when(F.col("op").isin("put_all", "clear"), F.col("seq"))).alias("reset_seq"), F.max("seq").alias("last_seq")
    )
    newest = ch.where(F.col("row_index").isNotNull()).groupBy("job_id", "row_index").agg(F.max("seq").alias("newest_key"))
    ch = ch.join(per_job, "job_id").join(newest, ["job_id", "row_index"], "left")
    after = F.col("reset_seq").isNull() | (F.col("seq") >= F.col("reset_seq"))
    newest_key = F.col("newest_key")
    keep = (
        (F.col("seq") == F.col("last_seq"))
        | (after & (F.col("op") != "put_one"))
        | (after & (F.col("op") == "put_one") & F.col("row_index").isNull())
        | (after & (F.col("op") == "put_one") & F.col("row_index").isNotNull() & (F.col("seq") == newest_key))
    )
    return ch.where(keep).select(*[c.split()[0] for c in CHANGE_SCHEMA.split(", ")])


def expired_jobs(changes: DataFrame, now: dt.datetime) -> DataFrame:
    """Jobs whose time to live, counted from their last change, had passed at ``now``."""
    last = changes.groupBy("job_id").agg(F.max_by(F.struct("received_at", "ttl_s"), "seq").alias("last"))
    ttl = F.make_dt_interval(secs=F.coalesce("last.ttl_s", F.lit(JOB_TTL_S)))
    return last.where(F.col("last.received_at") + ttl < F.lit(now)).select("job_id")


def _archive(spark: SparkSession, name: str) -> str:
    return table_root(spark, f"{name}-archive")


def _archived(spark: SparkSession, name: str, batch_id: int, jobs: DataFrame) -> DataFrame:
    """What earlier batches archived of ``jobs``. Only the jobs' own buckets are read."""
    if not exists(spark, _archive(spark, name)):
        return spark.createDataFrame([], CHANGE_SCHEMA)
    rows = spark.read.schema(f"{CHANGE_SCHEMA}, batch long, bucket int").parquet(_archive(spark, name)).where(F.col("batch") < batch_id)
    return rows.join(jobs.withColumn("bucket", _bucket()), ["bucket", "job_id"], "left_semi").drop("batch", "bucket")


def _bucket() -> Column:
    return F.pmod(F.hash("job_id"), F.lit(BUCKETS))


def job_results_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The result lists of all live jobs. Each micro-batch folds its changes, and what the archive holds of
    their jobs, into the live state. A replayed batch rewrites what it wrote, so no change applies twice."""
    name = state_name("job_changes", source)
    clock = f"{name}-clock"

    def write(batch: DataFrame, batch_id: int) -> None:
        prev, before = previous_version(spark, name, batch_id), previous_version(spark, clock, batch_id)
        current = spark.read.parquet(prev) if prev else spark.createDataFrame([], CHANGE_SCHEMA)
        seen = batch.select("received_at").unionByName(spark.read.parquet(before)) if before else batch.select("received_at")
        now = seen.agg(F.max("received_at").alias("received_at")).first()[0]
        back = _archived(spark, name, batch_id, batch.select("job_id").distinct())
        state = materialize(compact_changes(current.unionByName(batch.select(*current.columns)).unionByName(back)), spark, "job-changes")
        gone = materialize(expired_jobs(state, now), spark, "expired-jobs")
        archived = state.join(gone, "job_id", "left_semi").withColumn("bucket", _bucket())
        archived.write.mode("overwrite").partitionBy("bucket").parquet(f"{_archive(spark, name)}/batch={batch_id}")
        write_batch_version(spark.createDataFrame([(now,)], "received_at timestamp"), spark, clock, batch_id)
        write_batch_version(state.join(gone, "job_id", "left_anti"), spark, name, batch_id)
        discard(state, gone)

    stream = file_stream(spark, source, max_files_per_trigger)
    run_to_end(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_path(spark, "job_changes", source)))
    as_of = latest(spark, clock).select("received_at").first()[0]
    return merge_job_results(latest(spark, name), F.lit(as_of)).select("job_id", "position", "row_index", "seq", "matched")
