"""The corpus operators applied to the tables of a data folder, one function of (spark, data_dir) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm import (
    centroids,
    cover_tree,
    decontamination,
    jaccard_join,
    line_dedup,
    packing,
    substring_dedup,
    token_counts,
    toxicity,
    url_filter,
    whitening,
)
from cardwatch.llm.storage import scratch_path
from cardwatch.sources.tables import read_table

TRAINING_ROWS = 3000
TOXIC_FROM = 0.3
LONG_DOCUMENT = 1024
COMMON_LINE = 10
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
             ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def vocabulary(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _held_out() -> F.Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """A model learned from labelled rows outside the held-out quarter."""
    known = labels.where(~_held_out())
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    return toxicity.learn(toxicity.labelled_texts(docs, known, TRAINING_ROWS), prior)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the ids is held out from learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity_model(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score_documents(docs, model).select(
        "doc_id", F.coalesce(_held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def token_counts_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, through a count cache that starts empty."""
    counted = token_counts.count_tokens(read_table(spark, data_dir, "documents"),
                                        vocabulary("byte_bpe_50k.json"), scratch_path(spark, "token-cache"))
    return counted.withColumn("over_limit", F.col("n_tokens") > LONG_DOCUMENT)


def remove_repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occur earlier."""
    return substring_dedup.remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def drop_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the lines that ten or more documents share."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.dedup_lines(docs, COMMON_LINE).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold word windows of which benchmark items."""
    found = decontamination.judge(decontamination.find_items(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        read_table(spark, data_dir, "benchmark")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of the URL rules on every crawled page."""
    rules = spark.createDataFrame(URL_RULES, "rule_host string, rule_path string, verdict string")
    return url_filter.judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens placed in training sequences of 4,096 tokens."""
    return packing.pack(read_table(spark, data_dir, "documents"), vocabulary("word_bpe_49k.json"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to, and its number of direct links."""
    return jaccard_join.near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The component of near-equal vectors that each embedding belongs to."""
    return cover_tree.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of each embedding after five rounds of k-means with 40 centroids."""
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return centroids.cluster_vectors(read_table(spark, data_dir, "embeddings")).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four leading whitened components of each embedding."""
    return whitening.whiten_vectors(read_table(spark, data_dir, "embeddings"))
