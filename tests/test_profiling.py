from __future__ import annotations

import pytest

from cardwatch.plans import profiling as P
from oracle import assert_same, duck

CASES = [
    ("table_shape", P.table_shape, P.TABLE_SHAPE_SQL, False),
    ("class_balance", P.class_balance, P.CLASS_BALANCE_SQL, False),
    ("class_distribution", P.class_distribution, P.CLASS_DISTRIBUTION_SQL, True),
    ("distinct_ids_by_class", P.distinct_ids_by_class, P.DISTINCT_IDS_BY_CLASS_SQL, False),
    ("null_percentage", P.null_percentage, P.NULL_PERCENTAGE_SQL, False),
    ("describe_numeric", P.describe_numeric, P.DESCRIBE_NUMERIC_SQL, True),
    ("describe_categorical", P.describe_categorical, P.DESCRIBE_CATEGORICAL_SQL, True),
    ("head_rows", P.head_rows, P.HEAD_ROWS_SQL, True),
    ("select_numeric_columns", P.select_numeric_columns, P.SELECT_NUMERIC_COLUMNS_SQL, True),
    ("profile_transactions", P.profile_transactions, P.PROFILE_TRANSACTIONS_SQL, True),
    ("fraud_rate_by_category", P.fraud_rate_by_category, P.FRAUD_RATE_BY_CATEGORY_SQL, False),
    ("card_activity_summary", P.card_activity_summary, P.CARD_ACTIVITY_SUMMARY_SQL, False),
    ("daily_class_balance", P.daily_class_balance, P.DAILY_CLASS_BALANCE_SQL, False),
    ("conflicting_transactions", P.conflicting_transactions, P.CONFLICTING_TRANSACTIONS_SQL, False),
    ("payment_location_grid", P.payment_location_grid, P.PAYMENT_LOCATION_GRID_SQL, False),
]


@pytest.mark.parametrize("name,query,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, mid_dir, odd_dir, name, query, sql, ordered):
    for d in (mid_dir, odd_dir):
        assert_same(query(spark, d), duck(d, sql), ordered=ordered, rel=1e-7)


def test_quartiles_small_case(spark):
    from cardwatch.operators.profile import describe_numeric

    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (8.0,), (None,)], "x double")
    row = describe_numeric(df).collect()[0]
    assert (row.q1, row.median, row.q3) == (1.75, 3.0, 5.0)
    assert row["count"] == 4


def test_empty_column_summary(spark):
    from cardwatch.operators.profile import describe_categorical, describe_numeric

    df = spark.createDataFrame([(None, None), (None, None)], "x double, s string")
    num = describe_numeric(df, ["x"]).collect()[0]
    assert num["count"] == 0 and num.mean is None and num.q1 is None
    cat = describe_categorical(df, ["s"]).collect()[0]
    assert (cat["count"], cat.unique_count, cat.top, cat.freq) == (0, 0, None, None)


def test_approx_quartiles_within_rank_error(spark, mid_dir):
    import math

    exact = duck(mid_dir, P.DESCRIBE_NUMERIC_SQL).set_index("column_name")
    approx = P.describe_numeric_approx(spark, mid_dir).toPandas().set_index("column_name")
    for col in approx.index:
        values = duck(
            mid_dir, f"SELECT CAST({col} AS DOUBLE) AS v FROM payments WHERE {col} IS NOT NULL ORDER BY 1"
        )["v"].tolist()
        n = len(values)
        for p, name in ((0.25, "q1"), (0.5, "median"), (0.75, "q3")):
            got = approx.loc[col, name]
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (col, name, got)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n
        assert approx.loc[col, "count"] == exact.loc[col, "count"]


def test_distinct_count_approx_within_five_percent(spark, mid_dir):
    got = P.distinct_count_approx(spark, mid_dir).toPandas().set_index("column_name")
    for col in got.index:
        exact = duck(mid_dir, f"SELECT count(DISTINCT {col}) AS n FROM payments")["n"][0]
        assert abs(got.loc[col, "approx_distinct"] - exact) <= 0.05 * exact
