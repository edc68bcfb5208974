"""Binary classification metrics as aggregates over (label, prediction or score).

All of them are plain aggregations, so they can be grouped (per category, per
day) and accept any scorer.  The ROC curve and AUC need running totals over
scores; those come from ``cumulative.running_totals`` after grouping by
distinct score, never from a window over the whole table.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.cumulative import reuse, running_totals


def known_outcomes(df: DataFrame, label: str = "is_fraud", prediction: str = "prediction") -> DataFrame:
    """Rows whose truth and guess are both 0 or 1."""
    return df.where(F.col(label).isin(0, 1) & F.col(prediction).isin(0, 1))


def confusion_aggs(label: Column, prediction: Column) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("n"),
        F.count_if((label == 1) & (prediction == 1)).alias("tp"),
        F.count_if((label == 0) & (prediction == 1)).alias("fp"),
        F.count_if((label == 1) & (prediction == 0)).alias("fn"),
        F.count_if((label == 0) & (prediction == 0)).alias("tn"),
    ]


def _ratio_or_zero(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den), F.lit(0.0))


def accuracy_expr() -> Column:
    return F.try_divide((F.col("tp") + F.col("tn")).cast("double"), F.col("n"))


def precision_expr() -> Column:
    return _ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fp"))


def recall_expr() -> Column:
    return _ratio_or_zero(F.col("tp"), F.col("tp") + F.col("fn"))


def f1_expr() -> Column:
    return _ratio_or_zero(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn"))


def confusion_counts(df: DataFrame, label: str = "is_fraud", prediction: str = "prediction",
                     group_cols: Sequence[str] = ()) -> DataFrame:
    rows = known_outcomes(df, label, prediction)
    aggs = confusion_aggs(F.col(label), F.col(prediction))
    return rows.groupBy(*group_cols).agg(*aggs) if group_cols else rows.agg(*aggs)


def confusion_matrix(df: DataFrame, label: str = "is_fraud", prediction: str = "prediction") -> DataFrame:
    """Four rows (actual, predicted, n); empty cells appear with n = 0."""
    counts = confusion_counts(df, label, prediction)
    cells = [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]
    return counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(a).cast("long").alias("actual"),
                        F.lit(p).cast("long").alias("predicted"),
                        F.col(c).alias("n"),
                    )
                    for a, p, c in cells
                ]
            )
        )
    )


def binary_metrics(df: DataFrame, label: str = "is_fraud", prediction: str = "prediction",
                   group_cols: Sequence[str] = ()) -> DataFrame:
    """n, tp, fp, fn, tn, accuracy, precision, recall and f1 for class 1."""
    counts = confusion_counts(df, label, prediction, group_cols)
    return counts.select(
        *group_cols,
        "n", "tp", "fp", "fn", "tn",
        accuracy_expr().alias("accuracy"),
        precision_expr().alias("precision"),
        recall_expr().alias("recall"),
        f1_expr().alias("f1"),
    )


def amount_score(amt: Column, scale: float = 180.0) -> Column:
    """A fixed stand-in scorer: a / (a + scale) with a = max(amount, 0)."""
    a = F.greatest(amt, F.lit(0.0))
    return a / (a + F.lit(scale))


def score_counts(df: DataFrame, label: str, score: str) -> DataFrame:
    """Positives and negatives per distinct score (rows labelled 0 or 1 with a score)."""
    return (
        df.where(F.col(label).isin(0, 1) & F.col(score).isNotNull())
        .groupBy(F.col(score).alias("score"))
        .agg(
            F.count_if(F.col(label) == 1).alias("pos"),
            F.count_if(F.col(label) == 0).alias("neg"),
            F.lit(1).alias("one"),
        )
    )


def roc_curve(df: DataFrame, label: str = "is_fraud", score: str = "score") -> DataFrame:
    """(point, threshold, fpr, tpr): point 0 at the origin, then one per distinct score, highest first."""
    counts = reuse(score_counts(df, label, score))
    totals = counts.agg(
        F.coalesce(F.sum("pos"), F.lit(0)).alias("P"), F.coalesce(F.sum("neg"), F.lit(0)).alias("N")
    )
    p_total = totals.select("P").scalar()
    n_total = totals.select("N").scalar()
    cum = running_totals(counts, [], "score", ["pos", "neg", "one"], descending=True)
    points = cum.select(
        F.col("cum_one").cast("int").alias("point"),
        F.col("score").alias("threshold"),
        F.try_divide(F.col("cum_neg").cast("double"), n_total).alias("fpr"),
        F.try_divide(F.col("cum_pos").cast("double"), p_total).alias("tpr"),
    )
    origin = totals.select(
        F.lit(0).alias("point"),
        F.lit(None).cast("double").alias("threshold"),
        F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"),
        F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"),
    )
    return origin.unionByName(points)


def roc_auc(df: DataFrame, label: str = "is_fraud", score: str = "score") -> DataFrame:
    """p, n and the area under the ROC curve; ties between classes count one half."""
    counts = reuse(score_counts(df, label, score))
    totals = counts.agg(
        F.coalesce(F.sum("pos"), F.lit(0)).alias("P"), F.coalesce(F.sum("neg"), F.lit(0)).alias("N")
    )
    p_total = totals.select("P").scalar()
    n_total = totals.select("N").scalar()
    cum = running_totals(counts, [], "score", ["neg"])
    # each positive beats the negatives strictly below its score and ties half of those level with it
    below = (F.col("cum_neg") - F.col("neg")).cast("double") + F.col("neg") / 2.0
    wins = cum.agg(F.sum(F.col("pos").cast("double") * below).alias("w"))
    return wins.select(
        p_total.alias("p"),
        n_total.alias("n"),
        F.when((p_total > 0) & (n_total > 0), F.col("w") / (p_total.cast("double") * n_total)).alias("auc"),
    )


def _corners(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The corners of the lowest concave line above points that come in curve order.

    Slopes are compared as products of whole counts, so rows on a straight stretch are told exactly.
    """
    kept: list[tuple[int, int, float]] = []
    for batch in batches:
        for genuine, frauds, threshold in zip(
                batch["flagged_genuine"].tolist(), batch["flagged_frauds"].tolist(), batch["threshold"].tolist()):
            while len(kept) > 1:
                (x0, y0, _), (x1, y1, _) = kept[-2:]
                if (frauds - y1) * (x1 - x0) < (y1 - y0) * (genuine - x1):
                    break
                kept.pop()
            kept.append((genuine, frauds, threshold))
    corners = pd.DataFrame(kept, columns=["flagged_genuine", "flagged_frauds", "threshold"])
    yield corners.assign(corner=range(len(corners)))


def roc_hull(df: DataFrame, label: str = "is_fraud", score: str = "score") -> DataFrame:
    """The corners of the ROC curve's convex hull: the thresholds that are best for some cost of a false alarm.

    Each range of the curve is thinned in its own task, and what is left of all ranges once more in a single
    one.  No two stretches of a concave line share a slope, so over P frauds and N
    genuine rows it has only in the order of the cube root of P x N corners, and the last task stays small.
    Without rows of both classes there are no corners.
    """
    counts = reuse(score_counts(df, label, score))
    totals = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    p_total, n_total = totals.select("P").scalar(), totals.select("N").scalar()
    reached = running_totals(counts, [], "score", ["pos", "neg"], descending=True).select(
        F.col("cum_neg").alias("flagged_genuine"), F.col("cum_pos").alias("flagged_frauds"),
        F.col("score").alias("threshold"))
    origin = totals.selectExpr("0L AS flagged_genuine", "0L AS flagged_frauds", "CAST(NULL AS double) AS threshold")
    along = F.col("flagged_genuine") + F.col("flagged_frauds")  # grows from each point to the next
    points = origin.unionByName(reached).where((p_total > 0) & (n_total > 0))
    columns = "flagged_genuine long, flagged_frauds long, threshold double, corner int"
    thinned = points.repartitionByRange(along).sortWithinPartitions(along).mapInPandas(_corners, columns)
    hull = thinned.drop("corner").repartition(1).sortWithinPartitions(along).mapInPandas(_corners, columns)
    return hull.select(
        "corner", F.when(F.col("corner") > 0, F.col("threshold")).alias("threshold"),
        (F.col("flagged_genuine").cast("double") / n_total).alias("fpr"),
        (F.col("flagged_frauds").cast("double") / p_total).alias("tpr"), "flagged_frauds", "flagged_genuine")
