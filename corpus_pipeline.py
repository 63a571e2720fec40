"""From raw documents to sharded training data, one written table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventide.llm.decontamination import without_items
from eventide.llm.mixing import mix
from eventide.llm.quality import LATEST_POLICY, ledger_entry, passes
from eventide.llm.sharding import assign_shards, shard_keys
from eventide.llm.simhash import keep_one_per_group
from eventide.llm.text import stored
from eventide.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the latest quality policy rejects."""
    return docs.filter(passes(LATEST_POLICY, ledger_entry("text")["failures"]))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_per_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return without_items(docs, read_table(spark, sf_dir, "benchmark"))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources reach their target weights."""
    return mix(docs)


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shard and slot of every document in the mix."""
    return assign_shards(shard_keys(docs)).select("doc_id", "size", "text_crc32", "shard", "slot")


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents of a table folder through all stages.

    Each stage's result is written to shared storage before the next one reads it.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
