"""Quality of logged predictions and of a fixed stand-in scorer.

The prediction log holds each scored stream transaction with the model's
guess (``prediction``) and the label known later (``is_fraud``); appended
copies are counted once.  The ROC queries score labelled payments with the
fixed amount scorer ``a / (a + 180)`` so that the curve's code can be checked
without a trained model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import metrics
from cardwatch.plans.common import distinct_payments, prediction_log


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged predictions counted by (actual, predicted): the confusion heat map's data."""
    return metrics.confusion_matrix(prediction_log(spark, data_dir))


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of logged predictions that match the known label."""
    return metrics.binary_metrics(prediction_log(spark, data_dir)).select("n", "accuracy")


def precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of predicted frauds that are frauds."""
    return metrics.binary_metrics(prediction_log(spark, data_dir)).select("precision")


def recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of frauds that were flagged."""
    return metrics.binary_metrics(prediction_log(spark, data_dir)).select("recall")


def f1_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 of the fraud class."""
    return metrics.binary_metrics(prediction_log(spark, data_dir)).select("f1")


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts with accuracy, precision, recall and F1 in one row."""
    return metrics.binary_metrics(prediction_log(spark, data_dir))


def metrics_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, precision and recall per merchant category as stored."""
    return metrics.binary_metrics(prediction_log(spark, data_dir), group_cols=["category"]).select(
        "category", "n", "tp", "fp", "fn", "tn", "precision", "recall"
    )


def _stand_in_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = distinct_payments(spark, data_dir).select("is_fraud", "amt")
    return rows.withColumn("score", metrics.amount_score(F.col("amt")))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of the stand-in amount scorer on labelled payments."""
    return metrics.roc_curve(_stand_in_scores(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve of the stand-in amount scorer."""
    return metrics.roc_auc(_stand_in_scores(spark, data_dir))


def roc_hull(spark: SparkSession, data_dir: str) -> DataFrame:
    """The points of that curve worth choosing as an alert threshold: the corners of its convex hull."""
    return metrics.roc_hull(_stand_in_scores(spark, data_dir))


_LOG = "(SELECT DISTINCT * FROM prediction_log WHERE is_fraud IN (0, 1) AND prediction IN (0, 1))"

_COUNTS = f"""
SELECT count(*) AS n,
       count(*) FILTER (WHERE is_fraud = 1 AND prediction = 1) AS tp,
       count(*) FILTER (WHERE is_fraud = 0 AND prediction = 1) AS fp,
       count(*) FILTER (WHERE is_fraud = 1 AND prediction = 0) AS fn,
       count(*) FILTER (WHERE is_fraud = 0 AND prediction = 0) AS tn
FROM {_LOG}
"""

CONFUSION_MATRIX_SQL = f"""
WITH c AS ({_COUNTS})
SELECT 0::BIGINT AS actual, 0::BIGINT AS predicted, tn AS n FROM c
UNION ALL SELECT 0, 1, fp FROM c
UNION ALL SELECT 1, 0, fn FROM c
UNION ALL SELECT 1, 1, tp FROM c
"""

BINARY_METRICS_SQL = f"""
WITH c AS ({_COUNTS})
SELECT n, tp, fp, fn, tn,
       (tp + tn) / nullif(n, 0)::DOUBLE AS accuracy,
       coalesce(tp / nullif(tp + fp, 0)::DOUBLE, 0.0) AS precision,
       coalesce(tp / nullif(tp + fn, 0)::DOUBLE, 0.0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0)::DOUBLE, 0.0) AS f1
FROM c
"""

ACCURACY_SQL = f"SELECT n, accuracy FROM ({BINARY_METRICS_SQL})"
PRECISION_SQL = f"SELECT precision FROM ({BINARY_METRICS_SQL})"
RECALL_SQL = f"SELECT recall FROM ({BINARY_METRICS_SQL})"
F1_SCORE_SQL = f"SELECT f1 FROM ({BINARY_METRICS_SQL})"

METRICS_BY_CATEGORY_SQL = f"""
WITH c AS (
  SELECT category, count(*) AS n,
         count(*) FILTER (WHERE is_fraud = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE is_fraud = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE is_fraud = 1 AND prediction = 0) AS fn,
         count(*) FILTER (WHERE is_fraud = 0 AND prediction = 0) AS tn
  FROM {_LOG} GROUP BY category)
SELECT category, n, tp, fp, fn, tn,
       coalesce(tp / nullif(tp + fp, 0)::DOUBLE, 0.0) AS precision,
       coalesce(tp / nullif(tp + fn, 0)::DOUBLE, 0.0) AS recall
FROM c
"""

_SCORED = """
WITH d AS (SELECT DISTINCT * FROM payments WHERE is_fraud IN (0, 1)),
s AS (SELECT greatest(amt, 0.0) / (greatest(amt, 0.0) + 180.0) AS score, is_fraud FROM d),
g AS (SELECT score, count(*) FILTER (WHERE is_fraud = 1) AS pos,
             count(*) FILTER (WHERE is_fraud = 0) AS neg FROM s GROUP BY score),
t AS (SELECT coalesce(sum(pos), 0) AS P, coalesce(sum(neg), 0) AS N FROM g),
c AS (SELECT score, pos, neg,
             row_number() OVER (ORDER BY score DESC) AS point,
             sum(pos) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS cp,
             sum(neg) OVER (ORDER BY score DESC ROWS UNBOUNDED PRECEDING) AS cn
      FROM g)
"""

ROC_CURVE_SQL = f"""{_SCORED}
SELECT 0 AS point, NULL::DOUBLE AS threshold,
       CASE WHEN N > 0 THEN 0.0 END AS fpr, CASE WHEN P > 0 THEN 0.0 END AS tpr FROM t
UNION ALL
SELECT CAST(point AS INTEGER), score, cn / nullif(N, 0)::DOUBLE, cp / nullif(P, 0)::DOUBLE FROM c, t
"""

ROC_AUC_SQL = f"""{_SCORED}
SELECT P AS p, N AS n,
       CASE WHEN P > 0 AND N > 0 THEN
         (SELECT sum(pos * ((N - cn) + neg / 2.0)) FROM c) / (P::DOUBLE * N) END AS auc
FROM t
"""
