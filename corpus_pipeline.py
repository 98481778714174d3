"""Turn raw documents into packed training sequences.

Documents pass the quality rules and the quality model, lose their near
copies, are mixed to source weights and packed.  Each stage's result is
written before the next one reads it, so a lost executor repeats one stage at
most, and a stopped job can go on where it stood.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fxtally.config import work_root
from fxtally.llm import mixing, near_copies, packing, quality_model, quality_rules
from fxtally.llm.queries import GOOD, quality_machine, tokenizer_definition
from fxtally.plans.runs import current_run, new_run


def quality_rule_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that break a quality rule."""
    return quality_rules.keep_good(docs)


def quality_model_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality model scores low."""
    return quality_model.keep_high_quality(docs, quality_machine(spark, sf_dir), GOOD)


def near_copy_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.keep_first(docs)


def mixing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put documents in training order, each as often as its source's weight asks."""
    return mixing.mix(docs)


def packing_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every piece of a document its place in a training sequence, in training order."""
    return packing.pack_in_order(docs, tokenizer_definition())


STAGES = [
    ("quality rules", quality_rule_stage),
    ("quality classifier", quality_model_stage),
    ("n-gram Jaccard join", near_copy_stage),
    ("mixing sources to target weights", mixing_stage),
    ("best-fit packing", packing_stage),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed pieces.

    Each stage's result is kept below `folder`, by default a new one in the
    cluster's shared folder.  Give the folder of a run that stopped to go on
    after its last finished stage; one whose run ended returns that result.
    The folder is its owner's to remove.
    """
    folder = folder or f"{work_root(spark)}/corpus/{uuid.uuid4().hex}"
    kept = [current_run(spark, f"{folder}/{number}") for number in range(len(STAGES))]
    done = max((number for number, path in enumerate(kept, 1) if path), default=0)
    docs = spark.read.parquet(kept[done - 1] if done else f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES[done:], done):
        with new_run(spark, f"{folder}/{number}") as path:
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
