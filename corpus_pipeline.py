"""From raw documents to shards of training data, in stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame. It is
written as Parquet before the next stage reads it, so a lost executor costs at
most one stage's work.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelsync.llm import decontamination, mixing, near_duplicates, quality_rules, sharding
from reelsync.llm.words import table
from reelsync.sinks.staging import stage_result


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return quality_rules.apply_rules(docs).where("rules.kept").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that hold benchmark text."""
    found = decontamination.find_contamination(docs, table(spark, tables_dir, "benchmark"))
    return decontamination.with_verdict(found).where("NOT contaminated").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or thins out documents to the weights of their sources."""
    return mixing.mix(docs)


def deal_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Deals documents to eight shards that all hold the mixture."""
    return sharding.interleave(docs, 8)


STAGES = [
    ("quality rules", keep_good_text),
    ("near-duplicates", keep_one_of_each),
    ("decontamination", drop_benchmarks),
    ("mixing", mix_sources),
    ("sharding", deal_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``."""
    docs = table(spark, tables_dir, "documents")
    for name, apply in STAGES:
        docs = stage_result(partial(apply, spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
