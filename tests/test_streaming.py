"""Streaming jobs equal their batch definitions, across batchings and restarts."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from ferrule.plans import results
from ferrule.streaming.cache import cache_stream
from ferrule.streaming.job_results import job_results_stream
from ferrule.streaming.usage import append_usage


def _split(base, name, parts, order=None):
    """Copy a table into ``parts`` parquet files in a fresh folder (arrival order)."""
    t = pq.read_table(os.path.join(base, f"{name}.parquet"))
    if order:
        t = t.sort_by(order)
    folder = tempfile.mkdtemp(prefix=f"stream-{name}-")
    step = (t.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(t.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_usage_append_exactly_once(spark, sf01):
    src = _split(sf01, "template_usage", 4)
    first = append_usage(spark, src, max_files_per_trigger=1)
    again = append_usage(spark, src, max_files_per_trigger=1)
    expected = spark.read.parquet(f"{sf01}/template_usage.parquet").select(*first.columns)
    assert _rows(again, first.columns) == _rows(expected, first.columns)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_cache_stream_equals_batch(spark, request, folder):
    base = request.getfixturevalue(folder)
    src = _split(base, "cache_log", 3)
    got = cache_stream(spark, src, max_files_per_trigger=1)
    cols = ["cache_key", "value", "expires_at"]
    assert _rows(got, cols) == _rows(results.q_cache_state(spark, base), cols)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_job_stream_equals_batch(spark, request, folder):
    base = request.getfixturevalue(folder)
    src = _split(base, "result_changes", 3)
    got = job_results_stream(spark, src, max_files_per_trigger=1)
    cols = ["job_id", "position", "row_index", "seq", "matched"]
    assert _rows(got, cols) == _rows(results.q_job_results_merge(spark, base), cols)


def test_page_ingest_resume_skips_done_urls(spark, sf01):
    from ferrule.streaming.pages import ingest_stream

    src = _split(sf01, "product_pages", 2)
    ledger = spark.read.parquet(f"{sf01}/crawl_ledger.parquet")
    base_catalog = spark.read.parquet(f"{sf01}/catalog_specs.parquet")
    out = ingest_stream(spark, src, ledger, base_catalog, max_files_per_trigger=1)
    done = {r.url for r in ledger.where("status = 'processed'").select("url").collect()}
    rows = out.collect()
    assert rows and not ({r.url for r in rows} & done)
    again = ingest_stream(spark, src, ledger, base_catalog, max_files_per_trigger=1)
    assert again.count() == len(rows)


def test_an_unreadable_ledger_is_no_empty_ledger(spark, tmp_path):
    from ferrule.streaming.pages import _ledger_before

    assert _ledger_before(spark, str(tmp_path / "none"), 5).count() == 0
    (tmp_path / "ledger" / "batch=1").mkdir(parents=True)
    (tmp_path / "ledger" / "batch=1" / "part-0.parquet").write_text("broken")
    with pytest.raises(Exception, match="part-0"):
        _ledger_before(spark, str(tmp_path / "ledger"), 5).count()
