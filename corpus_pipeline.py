"""Preparing the documents table for training: filter, deduplicate, decontaminate, pack.

Each stage takes (spark, docs, data_dir) and returns the documents that it
keeps, with the columns it got; the last returns the packed pieces.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm import decontamination, jaccard_join, line_dedup, packing, queries, toxicity
from cardwatch.llm.storage import stored
from cardwatch.sources.tables import read_table


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def any_columns(stage: Stage) -> Stage:
    """The stage with all columns but doc_id and text out of its way, so that no name of theirs can clash."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        names = [c if c in ("doc_id", "text") else f"other_column_{i}" for i, c in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*names), data_dir).toDF(*docs.columns)

    return run_stage


@any_columns
def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score as toxic go."""
    model = queries.toxicity_model(docs, read_table(spark, data_dir, "labels"))
    return toxicity.score_documents(docs, model).where(F.col("score") < queries.TOXIC_FROM).select(*docs.columns)


@any_columns
def drop_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Lines that ten or more documents share go; the documents stay."""
    return line_dedup.dedup_lines(docs, queries.COMMON_LINE).select(*docs.columns)


@any_columns
def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of near copies, the one with the smallest doc_id stays, once; so does one row of each repeated doc_id and text.

    Rows are told apart by a 64-bit hash of doc_id and text, as one doc_id may have several texts.
    Rows without doc_id stay.
    """
    rows = docs.withColumn("_row", F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text")))
    known = stored(rows.where("_row is not null").groupBy("_row").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("times")), "rows")
    classes = jaccard_join.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
    first = (classes.select(F.col("doc_id").alias("_row"), "class_id").join(known, "_row")
             .groupBy("class_id").agg(F.min(F.struct("id", "_row")).alias("first")).select("first._row"))
    kept = rows.join(known.join(first, "_row", "left_anti").select("_row"), "_row", "left_anti")
    if not known.where("times > 1").isEmpty():
        alone = F.when(F.col("_row").isNull(), F.monotonically_increasing_id())
        kept = kept.withColumn("_alone", alone).dropDuplicates(["_row", "_alone"])
    return kept.select(*docs.columns)


@any_columns
def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold benchmark passages go."""
    return decontamination.remove_documents(docs, read_table(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokens of all remaining documents in sequences of 4,096."""
    return packing.pack(docs, queries.vocabulary("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_common_lines),
    ("near duplicates", keep_one_of_each_class),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table, each written before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
