"""Table access shared by the jobs: the stored tables, deduplicated as the jobs need."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.sources.tables import read_table


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payments row, exact repeats included."""
    return read_table(spark, data_dir, "payments")


def distinct_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per row_id: rows sharing a row_id are exact copies of each other."""
    return payments(spark, data_dir).dropDuplicates(["row_id"])


def prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per logged trans_num: rows sharing a trans_num are appended copies."""
    return read_table(spark, data_dir, "prediction_log").dropDuplicates(["trans_num"])


def confirmations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "confirmations")


def drift_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "drift_drops")


def drift_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "drift_baseline")


def payment_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payment_messages")


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests")


def spread(df: DataFrame) -> DataFrame:
    """Spread a table stored in fewer splits than the cluster has cores.

    Parsing-heavy jobs over a small file would otherwise run in one task; a
    table already split finer than the parallelism is left as it is.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
