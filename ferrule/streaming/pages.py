"""Page ingest as a restartable stream over arriving pages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferrule.plans import catalog as cat
from ferrule.plans import ingest
from ferrule.plans.crawl import url_states
from ferrule.storage import exists, materialize, table_root
from ferrule.streaming.common import checkpoint_path, file_stream, previous_version, run_to_end, state_name, write_batch_version

LEDGER_SCHEMA = "url string, status string, attempt int, recorded_at timestamp, error string"


def _ledger_before(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    if not exists(spark, root):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(f"{LEDGER_SCHEMA}, batch long").parquet(root).where(F.col("batch") < batch_id).drop("batch")


def ingest_stream(
    spark: SparkSession,
    source: str,
    ledger: DataFrame,
    base_catalog: DataFrame,
    retry_failed: bool = False,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Each micro-batch skips URLs the ledger marks done (and failed ones unless
    retrying), ingests the rest, merges good records into the catalogue version of the
    batch and appends one ledger row per page (its own folder per batch id)."""
    cat_name = state_name("page_stream_catalog", source)
    ledger_root = table_root(spark, state_name("page_stream_ledger", source))

    def write(batch: DataFrame, batch_id: int) -> None:
        history = ledger.select("url", "status", "attempt", "recorded_at", "error").unionByName(_ledger_before(spark, ledger_root, batch_id))
        states = url_states(history)
        blocked = states.where(F.col("done") | (F.lit(not retry_failed) & F.col("failed"))).select("url")
        todo = ingest.product_pages(batch).join(blocked, "url", "left_anti")
        records = materialize(ingest.page_records(todo), spark, "page_stream_records")
        as_of = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        prev = previous_version(spark, cat_name, batch_id)
        current = spark.read.parquet(prev) if prev else base_catalog
        write_batch_version(cat.merge(current, ingest.as_documents(records), F.lit(as_of)), spark, cat_name, batch_id)
        attempts = history.groupBy("url").agg(F.max("attempt").alias("prior"))
        outcome = ingest.outcomes(records).join(attempts, "url", "left")
        rows = outcome.select(
            "url",
            F.when(F.col("outcome") == "merged", "processed").otherwise("failed").alias("status"),
            (F.coalesce("prior", F.lit(0)) + 1).cast("int").alias("attempt"),
            F.lit(as_of).alias("recorded_at"),
            F.when(F.col("outcome") != "merged", F.col("outcome")).alias("error"),
        )
        rows.write.mode("overwrite").parquet(f"{ledger_root}/batch={batch_id:012d}")

    stream = file_stream(spark, source, max_files_per_trigger)
    run_to_end(stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_path(spark, "page_stream", source)))
    return spark.read.parquet(ledger_root)
