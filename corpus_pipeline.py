"""Prepare a training corpus: filter, deduplicate, decontaminate, mix and shard documents.

``run`` applies the stages of STAGES in order. Each stage gets all documents
that its predecessor kept and returns them with the columns of ``documents``;
the last adds the shard. Every stage's result is written to the shared folder
and read back, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise.llm import decontamination, mixing, quality_rules, sharding, simhash
from shelfwise.llm.common import written
from shelfwise.sources.tables import load_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in four bits or fewer."""
    return simhash.keep_one_per_group(docs, width=4, radius=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that neither hold nor paraphrase a benchmark passage."""
    return decontamination.drop_leaking(docs, load_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their share of words."""
    return mixing.take_mix(docs, weights=(5, 2, 1), share=1.5, most=2)


def assign_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their shard of 16; copies of one document share a shard."""
    return sharding.assign_shards(docs, "doc_id", 16)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("sharding", assign_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ``documents`` of ``sf_dir`` after all stages."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
