"""The corpus pipeline: its result over a folder's documents, and going on after a stop."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_a_stopped_run_goes_on(spark, sf_small, scratch, monkeypatch):
    called, broken = [], {"best-fit packing"}

    def watched(name, stage):
        def run(*args):
            called.append(name)
            if name in broken:
                raise RuntimeError("stopped")
            return stage(*args)

        return name, run

    names = [name for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(*s) for s in corpus_pipeline.STAGES])
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, sf_small, scratch)
    assert called == names
    called.clear()
    broken.clear()
    pieces = corpus_pipeline.run(spark, sf_small, scratch)
    assert called == names[-1:]
    assert pieces.count() == corpus_pipeline.run(spark, sf_small, scratch).count() > 0
    assert called == names[-1:]

    documents = spark.read.parquet(f"{sf_small}/documents.parquet")
    assert pieces.join(documents, "doc_id", "left_anti").count() == 0
    # sequences are filled without gaps, up to their capacity
    filled = pieces.groupBy("sequence_id").agg(F.sum("length").alias("sum"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert filled.where("sum <> end or end > 4096").count() == 0
