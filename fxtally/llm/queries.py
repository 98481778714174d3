"""Reports of the operators over the tables of a folder.

Each takes (spark, folder) and applies one operator, with its production
parameters, to the whole table it is meant for.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxtally.llm import language_model, main_text, mixing, near_copies, neighbours, packing, phrases, quality_model, quality_rules, sharding, token_counts, url_trust
from fxtally.llm.common import read

URL_RULES = (
    url_trust.UrlRule("allow", "org", "/"),
    url_trust.UrlRule("block", "example.org", "/es/"),
    url_trust.UrlRule("block", "example.org", "/en/1"),
    url_trust.UrlRule("allow", "com", "/fr/"),
    url_trust.UrlRule("block", "com", "/de/"),
)
GOOD = 0.7


def tokenizer_definition(folder: str | None = None) -> str:
    """The lower-casing word vocabulary's JSON; the folder defaults to TOKENIZER_DIR."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


def quality_machine(spark: SparkSession, folder: str) -> quality_model.FactorisationMachine:
    """The quality model, learned without the documents held out for tests."""
    labels = read(spark, folder, "labels").where(~quality_model.held_out(F.col("doc_id")))
    return quality_model.fit_quality(read(spark, folder, "documents"), labels)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all vectors."""
    vectors = read(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 4096 tokens."""
    return packing.pack_documents(read(spark, folder, "documents"), tokenizer_definition())


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of each document, and when in training."""
    plan = mixing.mixing_plan(read(spark, folder, "documents"))
    taken = (F.col("size") * F.size("positions")).alias("taken")
    return plan.select("doc_id", "size", "source_size", "target", taken, "positions").orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2048 tokens."""
    return token_counts.count_tokens(read(spark, folder, "documents"), tokenizer_definition())


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document and whether it is good enough to keep."""
    scores = quality_model.score_quality(read(spark, folder, "documents"), quality_machine(spark, folder))
    return scores.select(
        "doc_id", quality_model.held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard, of 40 with nearly equal bytes, and the place of every document."""
    placed = sharding.shard_by_size(read(spark, folder, "documents"), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether to allow or block each page's url, and by which rule."""
    return url_trust.judge_urls(read(spark, folder, "pages"), URL_RULES)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return main_text.extract_main_text(read(spark, folder, "pages"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by 90 % equal runs of three words."""
    return near_copies.near_copies(read(spark, folder, "documents"), words=3, percent=90, rows=6)


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """What the quality rules measure in every document, and their verdict."""
    return quality_rules.judge(read(spark, folder, "documents"))


def language_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words stick together best."""
    return phrases.collocations(read(spark, folder, "documents"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """How likely a language model finds each document; one in ten is held out from its training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scores = language_model.score_texts(read(spark, folder, "documents"), ~held_out)
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
