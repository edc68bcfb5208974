from __future__ import annotations

from cardwatch.operators.history import card_history, purchase_points
from cardwatch.plans import features
from oracle import assert_same, duck


def test_card_history_matches_sql(spark, mid_dir, odd_dir):
    for d in (mid_dir, odd_dir):
        assert_same(features.card_history_features(spark, d), duck(d, features.CARD_HISTORY_FEATURES_SQL), rel=1e-6)


def test_history_at_the_edges(spark):
    day = 86_400
    rows = [(1, 7, 10, 5.0, 0.0, 0.0), (2, 7, 10, 2.5, 0.0, 90.0), (3, 7, 10 + day, 1.0, 0.0, 0.0),
            (4, 7, 11 + day, None, None, 0.0), (5, None, 11, 1.0, 0.0, 0.0), (6, 7, None, 1.0, 0.0, 0.0),
            (7, 8, 11, 1.0, 0.0, 0.0), (8, 7, 90 * day, 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "row_id long, cc_num long, unix_time long, amt double, merch_lat double, merch_long double")
    got = {r.row_id: tuple(r)[1:] for r in card_history(df).collect()}
    nothing = (0, 0, 0.0, None, None)
    assert [got[i] for i in (1, 2, 5, 6, 7)] == [nothing] * 5
    assert got[3][:4] == (2, 2, 7.5, day) and abs(got[3][4] - 6371 * 3.141592653589793 / 2) < 1e-6
    assert got[4] == (3, 1, 1.0, 1, None)
    assert got[8] == (4, 0, 0.0, 89 * day - 11, None)


def test_purchase_points_match_sql(spark, mid_dir, odd_dir):
    for d in (mid_dir, odd_dir):
        assert_same(features.common_purchase_points(spark, d), duck(d, features.COMMON_PURCHASE_POINTS_SQL))


def test_purchase_points_at_the_edges_of_the_time_limit(spark):
    visits = [("A ", 1, 100, 0), ("a", 2, 100, 0), ("a", 3, 100, 0), ("b", 4, 95, 0), ("b", 4, 5, 0), ("b", 5, 105, 0),
              (None, 6, 100, 0), (" ", 6, 100, 0), ("c", 7, 100, 0)]
    frauds = [("x", 1, 110, 1), (None, 2, 111, 1), ("x", 3, 100, 1), ("x", 4, 16, 1), ("x", 5, 104, 1)]
    df = spark.createDataFrame(visits + frauds, "merchant string, cc_num long, unix_time long, is_fraud long")
    got = {r.merchant: tuple(r)[1:] for r in purchase_points(df, within=10).collect()}
    assert got == {"a": (3, 1, 1 / 3, 1 / 3 / (1 / 6)), "b": (2, 0, 0.0, 0.0), "c": (1, 0, 0.0, 0.0)}
    assert [r.lift for r in purchase_points(df.where("is_fraud = 0"), within=10).collect()] == [None] * 3
