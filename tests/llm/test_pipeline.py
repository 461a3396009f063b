import numpy as np
import pytest

import corpus_pipeline
from ferrule.llm import decontamination, near_duplicates
from ferrule.sources.tables import load


@pytest.fixture
def tables(spark, sf001, tmp_path):
    """The smallest tables, with documents added for the test: a copy, one with a benchmark passage, and one without text."""
    docs, benchmark = load(spark, sf001, "documents"), load(spark, sf001, "benchmark")
    first = docs.where("length(text) > 800").orderBy("doc_id").first()
    added = [{**first.asDict(), "doc_id": 900_001}, {**first.asDict(), "doc_id": 900_002, "text": f"Before. {benchmark.first()['text']} After."}, {**first.asDict(), "doc_id": 900_003, "text": None}]
    docs.unionByName(spark.createDataFrame(added, docs.schema)).write.parquet(f"{tmp_path}/documents.parquet")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    load(spark, sf001, "labels").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_each_stage_takes_effect(spark, tables):
    docs, kept = load(spark, tables, "documents"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, tables)
        if name != "packing":
            assert docs.columns == columns
            docs = spark.createDataFrame(docs.collect(), docs.schema)
            kept[name] = {r["doc_id"]: r["text"] for r in docs.collect()}
            last = docs
    assert kept["quality"].keys() >= kept["lines"].keys() >= kept["near duplicates"].keys() >= kept["decontamination"].keys()
    # Only lines that are too short to compare are left of the copy.
    assert len(kept["lines"].get(900_001, "")) < 0.2 * len(kept["quality"][900_001]) and 900_002 not in kept["decontamination"]
    assert len(kept["decontamination"]) > 100
    assert near_duplicates.groups(last).where("doc_id <> component_id").isEmpty()
    assert decontamination.leaks(last, load(spark, tables, "benchmark")).isEmpty()
    pieces = docs.toPandas()
    assert set(pieces.doc_id) == kept["decontamination"].keys()
    for _, own in pieces.sort_values("start").groupby("doc_id"):
        assert np.array_equal(own.start, own.length.cumsum() - own.length)
