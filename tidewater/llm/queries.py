"""The corpus operators applied to the tables of a data folder.

Each function takes (spark, data folder), runs one operator over its whole
table and returns a row for each record: what was decided, with digests in
place of long texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.decontamination import find_passages, is_contaminated
from tidewater.llm.line_dedup import dedup_lines
from tidewater.llm.mixing import count_copies
from tidewater.llm.near_dedup import near_duplicate_groups
from tidewater.llm.neighbours import nearest
from tidewater.llm.passage_dedup import dedup_passages
from tidewater.llm.phrases import mine_phrases
from tidewater.llm.quality import ACCEPT, quality_score, train_quality
from tidewater.llm.sharding import assign_shards, number_within_shards, record_size
from tidewater.llm.url_filter import judge_urls
from tidewater.sources.tables import read_table


def _digest(text: str = "text"):
    return F.sha2(F.col(text).cast("binary"), 256).alias("kept_sha256")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines each document keeps when repeated lines stay only in the first document."""
    kept = dedup_lines(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", _digest())


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words each document keeps when repeated runs of 20 words stay only where they start first."""
    kept = dedup_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", _digest())


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document lies inside benchmark passages, and of which items."""
    found = find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"),
                          columns=["doc_id"])
    items = F.concat_ws(",", F.array_sort(F.transform("matches.items", lambda x: x.cast("string"))))
    return found.select("doc_id", "matches.n_words", "matches.n_hit",
                        F.size("matches.items").cast("long").alias("n_items"),
                        F.sha2(items.cast("binary"), 256).alias("items_sha256"),
                        is_contaminated().alias("contaminated"))


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of each document when 24 shards hold nearly equal bytes."""
    docs = assign_shards(read_table(spark, data_dir, "documents").select("doc_id", "text"), 24)
    small = docs.select("doc_id", record_size().alias("size"), "shard",
                        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return number_within_shards(small).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix with source weights 5, 2, 1 in turn takes of each document."""
    copies = count_copies(read_table(spark, data_dir, "documents"))
    return copies.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document, learnt without the quarter of documents held out for testing."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_quality(docs, read_table(spark, data_dir, "labels").where(~_held_out()))
    return (docs.select("doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"),
                        quality_score(model, spark).alias("score"))
            .withColumn("predicted", (F.col("score") >= ACCEPT).cast("int")))


def _held_out():
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of each document by shingles of four words, and whether it is kept."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"), width=4)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, rule and verdict of each page's URL under the crawl's host rules."""
    return judge_urls(read_table(spark, data_dir, "pages"), block=["net/", "example.com/de/"],
                      allow=["example.net/en/", "org/fr/"])


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"))


def close_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 most closely bound phrases of each language."""
    return mine_phrases(read_table(spark, data_dir, "documents"))
