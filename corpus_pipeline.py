"""Turn raw documents into shards of training text.

Each stage takes the documents that the one before kept, and is written as
Parquet before the next reads it.  The order is cheap before costly: poor
documents go first, then near copies and benchmark passages, and what is left
is mixed and dealt into shards.  Stages that read whole texts in Python limit
the session's Arrow batches by size, unless it has a limit of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm.arrow_text import limit_batches
from tidewater.llm.decontamination import remove_contaminated
from tidewater.llm.mixing import mix_sources
from tidewater.llm.near_dedup import keep_one_of_each_group
from tidewater.llm.quality import keep_good
from tidewater.llm.sharding import assign_shards
from tidewater.session import new_work_dir
from tidewater.sources.tables import read_table

N_SHARDS = 24


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    limit_batches(spark)
    return keep_good(docs, read_table(spark, sf_dir, "labels"))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    limit_batches(spark)
    return keep_one_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a telling share of benchmark passages."""
    limit_batches(spark)
    return remove_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents sampled and repeated so that sources meet their target weights."""
    limit_batches(spark)
    return mix_sources(docs)


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix with the shard of each document."""
    return assign_shards(docs, N_SHARDS)


STAGES = [
    ("quality classifier", quality),
    ("near-duplicate removal", near_dedup),
    ("benchmark decontamination", decontamination),
    ("source mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_work_dir(spark, "corpus-pipeline")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
