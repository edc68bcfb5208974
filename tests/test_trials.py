from __future__ import annotations

from cardwatch.operators import forest
from cardwatch.plans import training
from cardwatch.plans.common import payments

MONTHS_SQL = f"""
WITH m AS (SELECT substr(trans_date_trans_time, 1, 7) AS month, count(*) AS n, sum(is_fraud) AS frauds
           FROM ({training.INGEST_PAYMENTS_SQL}) GROUP BY 1),
t AS (SELECT month, sum(n) OVER w AS train_rows, sum(frauds) OVER w AS train_positives, n, frauds FROM m
      WINDOW w AS (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT * FROM t WHERE train_rows > 0 ORDER BY month
"""


def test_search_keeps_the_best_model(spark, mid_dir):
    rows = training.hyperparameter_search(spark, mid_dir, folds=2, grid=((1, 1), (8, 5))).collect()
    best = max(rows, key=lambda r: r.mean_auc)
    assert [r.best for r in rows] == [r is best for r in rows]
    assert forest.load_model(spark, best.model_path)[0].stages[-1].getNumTrees == best.trees
