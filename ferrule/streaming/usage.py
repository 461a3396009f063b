"""Streaming over the template usage log: idempotent append and live statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.streaming.common import (
    checkpoint_path,
    file_stream,
    latest,
    previous_version,
    run_to_end,
    state_name,
    write_batch_version,
)
from ferrule.storage import table_root

LOG_COLUMNS = ("log_id", "template_id", "source_url", "extraction_success", "used_at")


def append_usage(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append arriving usage rows to the log. Each micro-batch writes its own folder
    (overwritten if the batch is replayed) and the checkpoint never hands a committed
    file out twice, so every log_id lands exactly once."""
    name = state_name("usage_log", source)
    root = table_root(spark, name)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.dropDuplicates(["log_id"]).write.mode("overwrite").parquet(f"{root}/batch={batch_id:012d}")

    stream = file_stream(spark, source, max_files_per_trigger)
    run_to_end(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_path(spark, "usage_log", source)))
    return spark.read.parquet(root).select(*LOG_COLUMNS)


STAT_SCHEMA = "template_id string, runs bigint, successes bigint, failures bigint, time_sum bigint, time_n bigint, last_used_at timestamp"


def stats_stream(spark: SparkSession, source: str, templates: DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running per-template statistics. The aggregation state lives in the streaming
    state store (one small row per template, so late rows of any age are counted); each
    micro-batch's updated rows are merged into the statistics table and written back to
    the template table (usage_count, success_rate, last_used_at)."""
    name = state_name("template_stats", source)
    tname = state_name("templates_live", source)
    stream = file_stream(spark, source, max_files_per_trigger)
    agg = stream.groupBy("template_id").agg(
        F.count("*").alias("runs"),
        F.count_if(F.col("extraction_success")).alias("successes"),
        F.count_if(~F.col("extraction_success")).alias("failures"),
        F.sum("extraction_time_ms").cast("bigint").alias("time_sum"),
        F.count("extraction_time_ms").alias("time_n"),
        F.max("used_at").alias("last_used_at"),
    )

    def write(updated: DataFrame, batch_id: int) -> None:
        prev = previous_version(spark, name, batch_id)
        current = spark.read.parquet(prev) if prev else spark.createDataFrame([], STAT_SCHEMA)
        merged = current.join(updated.select("template_id"), "template_id", "left_anti").unionByName(updated.select(*current.columns))
        path = write_batch_version(merged, spark, name, batch_id)
        stats = spark.read.parquet(path)
        live = templates.join(stats, "template_id", "left").select(
            *[c for c in templates.columns if c not in ("usage_count", "success_rate", "last_used_at")],
            F.coalesce(F.col("runs").cast("int"), templates["usage_count"]).alias("usage_count"),
            F.coalesce((F.col("successes") / F.col("runs")).cast("decimal(5,4)"), templates["success_rate"]).alias("success_rate"),
            F.coalesce(stats["last_used_at"], templates["last_used_at"]).alias("last_used_at"),
        )
        write_batch_version(live, spark, tname, batch_id)

    run_to_end(agg.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint_path(spark, "template_stats", source)))
    stats = latest(spark, name)
    return stats.select(
        "template_id",
        "runs",
        "successes",
        "failures",
        F.when(F.col("runs") > 0, F.col("successes") / F.col("runs")).alias("success_rate"),
        F.when(F.col("time_n") > 0, F.col("time_sum") / F.col("time_n")).alias("avg_time_ms"),
        "last_used_at",
    )
