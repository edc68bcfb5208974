from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from cardwatch.operators import metrics
from cardwatch.plans import evaluation as E
from cardwatch.plans import feedback as FB
from oracle import assert_same, duck

CASES = [
    ("confusion_matrix", E.confusion_matrix, E.CONFUSION_MATRIX_SQL),
    ("accuracy", E.accuracy, E.ACCURACY_SQL),
    ("precision", E.precision, E.PRECISION_SQL),
    ("recall", E.recall, E.RECALL_SQL),
    ("f1_score", E.f1_score, E.F1_SCORE_SQL),
    ("binary_metrics", E.binary_metrics, E.BINARY_METRICS_SQL),
    ("metrics_by_category", E.metrics_by_category, E.METRICS_BY_CATEGORY_SQL),
    ("roc_curve", E.roc_curve, E.ROC_CURVE_SQL),
    ("roc_auc", E.roc_auc, E.ROC_AUC_SQL),
    ("merge_confirmations", FB.merge_confirmations, FB.MERGE_CONFIRMATIONS_SQL),
    ("extend_training_set", FB.extend_training_set, FB.EXTEND_TRAINING_SET_SQL),
    ("accuracy_over_time", FB.accuracy_over_time, FB.ACCURACY_OVER_TIME_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, mid_dir, odd_dir, name, query, sql):
    for d in (mid_dir, odd_dir):
        assert_same(query(spark, d), duck(d, sql), rel=1e-9)


def test_auc_equals_pair_count_and_trapezoid(spark):
    rng = np.random.default_rng(7)
    labels = rng.integers(0, 2, 300)
    scores = np.round(rng.random(300), 1)  # coarse scores force ties between classes
    df = spark.createDataFrame(
        [(int(l), float(s)) for l, s in zip(labels, scores)], "is_fraud long, score double"
    )
    auc = metrics.roc_auc(df).collect()[0].auc
    pos, neg = scores[labels == 1], scores[labels == 0]
    brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert auc == pytest.approx(brute, rel=1e-12)
    pts = metrics.roc_curve(df).orderBy("point").toPandas()
    trapezoid = float(np.sum(np.diff(pts.fpr) * (pts.tpr[1:].values + pts.tpr[:-1].values) / 2))
    assert auc == pytest.approx(trapezoid, rel=1e-12)


def _hull_by_slopes(points):
    """From each corner on, the farthest of the steepest ways; fractions keep slopes exact."""
    corners, at = [points[0]], 0
    while at < len(points) - 1:
        x, y = points[at]
        steep = [(Fraction(b - y, a - x) if a > x else float("inf"), i) for i, (a, b) in enumerate(points) if i > at]
        at = max(steep)[1]
        corners.append(points[at])
    return corners


def test_hull_has_the_corners_of_the_curve(spark):
    rng = np.random.default_rng(11)
    for size, digits in ((400, 3), (60, 1), (2, 3)):
        labels = np.append(rng.integers(0, 2, size), [0, 1])
        scores = np.round(rng.random(size + 2) * 0.7 + 0.3 * labels, digits)
        df = spark.createDataFrame([(int(a), float(b)) for a, b in zip(labels, scores)], "is_fraud long, score double")
        reached = [(0, 0)] + [(int(((labels == 0) & (scores >= s)).sum()), int(((labels == 1) & (scores >= s)).sum()))
                              for s in sorted(set(scores), reverse=True)]
        hull = metrics.roc_hull(df).orderBy("corner").collect()
        assert [(r.flagged_genuine, r.flagged_frauds) for r in hull] == _hull_by_slopes(reached)
        assert [r.corner for r in hull] == list(range(len(hull)))
        curve = {(r.threshold, r.fpr, r.tpr) for r in metrics.roc_curve(df).collect()}
        assert {(r.threshold, r.fpr, r.tpr) for r in hull} <= curve
    assert metrics.roc_hull(df.where("is_fraud = 0")).count() == 0


def test_hull_of_payments_falls_in_slope(spark, mid_dir):
    rows = E.roc_hull(spark, mid_dir).orderBy("corner").collect()
    ways = [(b.flagged_genuine - a.flagged_genuine, b.flagged_frauds - a.flagged_frauds) for a, b in zip(rows, rows[1:])]
    assert all(y0 * x1 > y1 * x0 for (x0, y0), (x1, y1) in zip(ways, ways[1:]))
    assert (rows[0].threshold, rows[0].fpr, rows[0].tpr, rows[-1].fpr, rows[-1].tpr) == (None, 0.0, 0.0, 1.0, 1.0)


def test_metrics_with_one_class_and_no_rows(spark):
    df = spark.createDataFrame([(0, 0), (0, 0)], "is_fraud long, prediction long")
    row = metrics.binary_metrics(df).collect()[0]
    assert (row.precision, row.recall, row.f1, row.accuracy) == (0.0, 0.0, 0.0, 1.0)
    empty = spark.createDataFrame([], "is_fraud long, prediction long")
    row = metrics.binary_metrics(empty).collect()[0]
    assert row.n == 0 and row.accuracy is None
    cells = metrics.confusion_matrix(empty).collect()
    assert len(cells) == 4 and all(c.n == 0 for c in cells)
    scored = spark.createDataFrame([(0, 0.3), (0, 0.4)], "is_fraud long, score double")
    auc = metrics.roc_auc(scored).collect()[0]
    assert auc.p == 0 and auc.n == 2 and auc.auc is None
