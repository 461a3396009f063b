"""Streaming jobs over the tables of a folder, each run until the input is exhausted.

Every function streams one table's parquet files from ``base``, processes what is
there (a restart resumes from the checkpoint below ``spark.checkpoint.dir``) and
returns the job's resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ferrule.sources.tables import load, table_path
from ferrule.streaming.cache import cache_stream
from ferrule.streaming.job_results import job_results_stream
from ferrule.streaming.pages import ingest_stream
from ferrule.streaming.usage import append_usage, stats_stream


def q_page_ingest_resume(spark: SparkSession, base: str) -> DataFrame:
    return ingest_stream(spark, table_path(base, "product_pages"), load(spark, base, "crawl_ledger"), load(spark, base, "catalog_specs"))


def q_template_stats_stream(spark: SparkSession, base: str) -> DataFrame:
    return stats_stream(spark, table_path(base, "template_usage"), load(spark, base, "extraction_templates"))


def q_template_usage_append(spark: SparkSession, base: str) -> DataFrame:
    return append_usage(spark, table_path(base, "template_usage"))


def q_job_results_stream(spark: SparkSession, base: str) -> DataFrame:
    return job_results_stream(spark, table_path(base, "result_changes"))


def q_cache_state_stream(spark: SparkSession, base: str) -> DataFrame:
    return cache_stream(spark, table_path(base, "cache_log"))
