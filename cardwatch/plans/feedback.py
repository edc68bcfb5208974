"""Feeding confirmed verdicts back: into the prediction table, the training set and quality over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.timefmt import text_day
from cardwatch.operators import metrics, verdicts
from cardwatch.operators.cumulative import reuse
from cardwatch.plans.common import confirmations, payments, prediction_log
from cardwatch.session import work_path
from cardwatch.sources.tables import read_parquet_if_exists
from cardwatch.sources.versions import write_version


MERGED_COLUMNS = ["trans_num", "trans_date_trans_time", "cc_num", "amt", "is_fraud", "prediction",
                  "true_value", "confirmed_at"]


def merge_confirmations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the prediction table with each transaction's latest verdict merged in, and return it."""
    root = work_path(spark, "prediction-table")
    merged = upsert_verdicts(prediction_log(spark, data_dir), confirmations(spark, data_dir),
                             f"{root}/table", f"{root}/unmatched")
    return merged.select(*MERGED_COLUMNS)


def upsert_verdicts(log: DataFrame, confirmations_df: DataFrame, table_path: str, rejects_path: str) -> DataFrame:
    """The prediction table's next version, with true_value and confirmed_at merged in.

    ``log`` may be the table's current version (``sources.versions``), which stays readable
    until the new one is complete.  Running the merge again, or with confirmations in another
    order, gives the same table.  Confirmations of unknown transactions go to ``rejects_path``,
    also a table with versions.
    """
    deduped = log.dropDuplicates(["trans_num"])
    write_version(verdicts.unmatched_confirmations(deduped, confirmations_df), rejects_path)
    return write_version(
        verdicts.attach_verdicts(deduped.drop("true_value", "confirmed_at"), confirmations_df), table_path)


def extend_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append logged transactions with a decided verdict to a training table, and return those rows."""
    return append_confirmed_rows(
        payments(spark, data_dir), prediction_log(spark, data_dir), confirmations(spark, data_dir),
        work_path(spark, "training-table"))


def append_confirmed_rows(payments_df: DataFrame, log: DataFrame, confirmations_df: DataFrame,
                          table_path: str) -> DataFrame:
    """Append confirmed transactions that neither the payments nor the table have; returns the added rows.

    The rows go to ``rows`` under ``table_path``, and their number to ``additions``.
    """
    spark = log.sparkSession
    known = payments_df.select("trans_num")
    earlier = read_parquet_if_exists(spark, f"{table_path}/rows")
    if earlier is not None:
        known = known.unionByName(earlier.select("trans_num"))
    added = reuse(verdicts.confirmed_training_rows(known, log, confirmations_df))
    added.write.mode("append").parquet(f"{table_path}/rows")
    added.agg(F.count("*").alias("added"), F.current_timestamp().alias("added_at")).write.mode(
        "append").parquet(f"{table_path}/additions")
    return added


def accuracy_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily quality of logged predictions against the best known truth."""
    rows = verdicts.best_truth(prediction_log(spark, data_dir), confirmations(spark, data_dir))
    rows = rows.where(F.col("truth").isNotNull() & F.col("prediction").isin(0, 1))
    rows = rows.withColumn("day", text_day(F.col("trans_date_trans_time")))
    truth, guess = F.col("truth"), F.col("prediction")
    daily = rows.groupBy("day").agg(
        *metrics.confusion_aggs(truth, guess), F.count_if("confirmed").alias("confirmed")
    )
    return daily.select(
        "day", "n", "confirmed", "tp", "fp", "fn", "tn",
        metrics.accuracy_expr().alias("accuracy"),
        metrics.precision_expr().alias("precision"),
        metrics.recall_expr().alias("recall"),
    )


_WINNERS = """
w AS (
  SELECT lower(trim(trans_num)) AS k, confirmed_at, true_value,
         row_number() OVER (PARTITION BY lower(trim(trans_num))
                            ORDER BY confirmed_at DESC, true_value DESC NULLS LAST) AS rk
  FROM confirmations),
log AS (SELECT DISTINCT * FROM prediction_log)
"""

MERGE_CONFIRMATIONS_SQL = f"""
WITH {_WINNERS}
SELECT log.trans_num, log.trans_date_trans_time, log.cc_num, log.amt, log.is_fraud, log.prediction,
       w.true_value, w.confirmed_at
FROM log LEFT JOIN w ON w.k = log.trans_num AND w.rk = 1
"""

EXTEND_TRAINING_SET_SQL = f"""
WITH {_WINNERS}
SELECT log.trans_date_trans_time, log.cc_num, log.merchant, log.category, log.amt, log.first, log.last,
       log.gender, log.street, log.city, log.state, log.zip, log.lat, log.long, log.city_pop, log.job,
       log.dob, log.trans_num, log.unix_time, log.merch_lat, log.merch_long, w.true_value AS is_fraud
FROM log JOIN w ON w.k = log.trans_num AND w.rk = 1
WHERE w.true_value IN (0, 1)
  AND log.trans_num NOT IN (SELECT trans_num FROM payments WHERE trans_num IS NOT NULL)
"""

ACCURACY_OVER_TIME_SQL = f"""
WITH {_WINNERS},
t AS (
  SELECT CAST(substr(log.trans_date_trans_time, 1, 10) AS DATE) AS day, log.prediction,
         CASE WHEN w.true_value IN (0, 1) THEN w.true_value ELSE log.is_fraud END AS truth,
         coalesce(w.true_value IN (0, 1), false) AS confirmed
  FROM log LEFT JOIN w ON w.k = log.trans_num AND w.rk = 1),
c AS (
  SELECT day, count(*) AS n, count(*) FILTER (WHERE confirmed) AS confirmed,
         count(*) FILTER (WHERE truth = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE truth = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE truth = 1 AND prediction = 0) AS fn,
         count(*) FILTER (WHERE truth = 0 AND prediction = 0) AS tn
  FROM t WHERE truth IS NOT NULL AND prediction IN (0, 1) GROUP BY day)
SELECT day, n, confirmed, tp, fp, fn, tn,
       (tp + tn) / n::DOUBLE AS accuracy,
       coalesce(tp / nullif(tp + fp, 0)::DOUBLE, 0.0) AS precision,
       coalesce(tp / nullif(tp + fn, 0)::DOUBLE, 0.0) AS recall
FROM c
"""
