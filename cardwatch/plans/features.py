"""What the payments of a card tell together: features for fraud models, and shops where card data may leak."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators.history import card_history, purchase_points
from cardwatch.plans.common import distinct_payments
from cardwatch.session import ensure_checkpoint_dir


def card_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each payment, what its card did before it."""
    return card_history(distinct_payments(spark, data_dir))


def common_purchase_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shops whose customers meet fraud within 30 days more often than usual (lift over 1)."""
    ensure_checkpoint_dir(spark)
    return purchase_points(distinct_payments(spark, data_dir))


CARD_HISTORY_FEATURES_SQL = """
WITH p AS (SELECT DISTINCT row_id, cc_num, unix_time, amt, merch_lat, merch_long FROM payments),
h AS (
  SELECT p.row_id, count(e.row_id) AS n_before,
         count(e.row_id) FILTER (WHERE e.unix_time >= p.unix_time - 86400) AS n_24h,
         round(coalesce(sum(e.amt) FILTER (WHERE e.unix_time >= p.unix_time - 86400), 0), 2) AS amt_24h,
         max({'t': e.unix_time, 'id': e.row_id}) FILTER (WHERE e.row_id IS NOT NULL) AS last
  FROM p LEFT JOIN p e ON e.cc_num = p.cc_num AND e.unix_time < p.unix_time
  GROUP BY p.row_id)
SELECT p.row_id, n_before, n_24h, amt_24h, p.unix_time - l.unix_time AS seconds_since_last,
       2 * 6371 * asin(sqrt(sin(radians(p.merch_lat - l.merch_lat) / 2) ** 2
         + cos(radians(l.merch_lat)) * cos(radians(p.merch_lat))
         * sin(radians(p.merch_long - l.merch_long) / 2) ** 2)) AS km_from_last
FROM h JOIN p USING (row_id) LEFT JOIN p l ON l.row_id = h.last.id
"""

COMMON_PURCHASE_POINTS_SQL = """
WITH p AS (SELECT DISTINCT row_id, lower(trim(merchant)) AS merchant, cc_num, unix_time, is_fraud FROM payments),
c AS (
  SELECT v.merchant, v.cc_num, count(f.row_id) > 0 AS hit
  FROM p v LEFT JOIN p f ON f.cc_num = v.cc_num AND f.is_fraud = 1
       AND f.unix_time > v.unix_time AND f.unix_time <= v.unix_time + 2592000
  WHERE v.is_fraud = 0 AND v.merchant <> ''
  GROUP BY v.merchant, v.cc_num),
s AS (SELECT merchant, count(*) AS cards, count(*) FILTER (WHERE hit) AS hit_cards FROM c GROUP BY merchant)
SELECT merchant, cards, hit_cards, hit_cards / cards::DOUBLE AS hit_share,
       hit_cards / cards::DOUBLE / nullif((SELECT sum(hit_cards) / sum(cards)::DOUBLE FROM s), 0) AS lift
FROM s
"""
