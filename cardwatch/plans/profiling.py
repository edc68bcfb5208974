"""Profiling jobs over the payments table.

Each ``*_SQL`` constant states the same result in plain SQL over a view named
``payments``; the tests run it on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.timefmt import text_day
from cardwatch.operators import profile
from cardwatch.plans.common import distinct_payments, payments
from cardwatch.schema import PAYMENT_FIELDS

_NUMERIC = [(i + 1, n) for i, (n, t) in enumerate(PAYMENT_FIELDS) if t.simpleString() in ("bigint", "double")]
_TEXT = [(i + 1, n) for i, (n, t) in enumerate(PAYMENT_FIELDS) if t.simpleString() == "string"]
_DOUBLES = {n for n, t in PAYMENT_FIELDS if t.simpleString() == "double"}


def _sql_value(name: str) -> str:
    if name in _DOUBLES:
        return f"CASE WHEN isnan({name}) THEN NULL ELSE {name} END"
    return f"CAST({name} AS DOUBLE)"


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count (repeats included) and column count of payments."""
    return profile.table_shape(payments(spark, data_dir))


TABLE_SHAPE_SQL = "SELECT count(*) AS n_rows, CAST(23 AS INTEGER) AS n_columns FROM payments"


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud and non-fraud row counts and the fraud rate in percent."""
    return profile.class_balance(payments(spark, data_dir))


CLASS_BALANCE_SQL = """
SELECT count(*) FILTER (WHERE is_fraud = 1) AS n_fraud,
       count(*) FILTER (WHERE is_fraud = 0) AS n_not_fraud,
       100.0 * count(*) FILTER (WHERE is_fraud = 1)
         / nullif(count(*) FILTER (WHERE is_fraud IN (0, 1)), 0) AS fraud_rate_pct
FROM payments
"""


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct row ids per class with their percentage: the class pie chart's data."""
    return profile.class_distribution(payments(spark, data_dir))


CLASS_DISTRIBUTION_SQL = """
WITH c AS (
  SELECT CASE WHEN is_fraud = 1 THEN 'Fraud' ELSE 'Not Fraud' END AS label,
         count(DISTINCT row_id) AS n
  FROM payments WHERE is_fraud IN (0, 1) GROUP BY 1)
SELECT label, n, 100.0 * n / sum(n) OVER () AS pct FROM c ORDER BY n DESC, label
"""


def distinct_ids_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each (class, row id) pair once."""
    return profile.distinct_ids_by_class(payments(spark, data_dir))


DISTINCT_IDS_BY_CLASS_SQL = "SELECT DISTINCT is_fraud, row_id FROM payments WHERE is_fraud IN (0, 1)"


def null_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of missing values per column of payments."""
    return profile.null_percentage(payments(spark, data_dir))


NULL_PERCENTAGE_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{n}' AS column_name, "
    f"100.0 * count(*) FILTER (WHERE {n} IS NULL{f' OR isnan({n})' if n in _DOUBLES else ''}) "
    f"/ count(*) AS null_pct FROM payments"
    for i, (n, _) in enumerate(PAYMENT_FIELDS)
)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of each numeric column."""
    return profile.describe_numeric(payments(spark, data_dir))


_NUMERIC_LONG = "\nUNION ALL\n".join(
    f"SELECT {pos} AS position, '{n}' AS column_name, {_sql_value(n)} AS v FROM payments"
    for pos, n in _NUMERIC
)

DESCRIBE_NUMERIC_SQL = f"""
WITH long AS ({_NUMERIC_LONG})
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
       quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM long GROUP BY position, column_name ORDER BY position
"""


def describe_numeric_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric summary with sketch-based quartiles, for tables too large for exact ones."""
    return profile.describe_numeric_approx(payments(spark, data_dir))


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, distinct count, most frequent value and its frequency per text column."""
    return profile.describe_categorical(payments(spark, data_dir))


_TEXT_LONG = "\nUNION ALL\n".join(
    f"SELECT {pos} AS position, '{n}' AS column_name, {n} AS v FROM payments" for pos, n in _TEXT
)

DESCRIBE_CATEGORICAL_SQL = f"""
WITH long AS ({_TEXT_LONG}),
cols AS (SELECT DISTINCT position, column_name FROM long),
counts AS (SELECT column_name, v, count(*) AS n FROM long WHERE v IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, v) AS rk FROM counts),
stats AS (SELECT column_name, CAST(sum(n) AS BIGINT) AS count, count(*) AS unique_count FROM counts GROUP BY 1)
SELECT c.column_name, coalesce(s.count, 0) AS count, coalesce(s.unique_count, 0) AS unique_count,
       r.v AS top, r.n AS freq
FROM cols c LEFT JOIN stats s USING (column_name)
LEFT JOIN ranked r ON r.column_name = c.column_name AND r.rk = 1
ORDER BY c.position
"""


def distinct_count_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct values per text column (HyperLogLog++, 1 % relative error)."""
    return profile.approx_distinct(payments(spark, data_dir))


def head_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first n payments rows by index."""
    return profile.head_rows(payments(spark, data_dir), n)


HEAD_ROWS_SQL = "SELECT * FROM payments ORDER BY row_id LIMIT 5"


def select_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The numeric columns of payments with their position and type."""
    return profile.numeric_columns(payments(spark, data_dir))


SELECT_NUMERIC_COLUMNS_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS position, column_name, lower(data_type) AS spark_type
FROM information_schema.columns
WHERE table_name = 'payments'
  AND data_type IN ('TINYINT', 'SMALLINT', 'INTEGER', 'BIGINT', 'FLOAT', 'DOUBLE')
ORDER BY ordinal_position
"""


def profile_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column-by-column profile of payments."""
    return profile.column_profile(payments(spark, data_dir))


def profile_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> dict[str, DataFrame]:
    """The profiling job: column profile, class balance and class distribution.

    With ``out_dir`` each result is written there as Parquet.
    """
    df = payments(spark, data_dir)
    results = {
        "column_profile": profile.column_profile(df),
        "class_balance": profile.class_balance(df),
        "class_distribution": profile.class_distribution(df),
    }
    if out_dir:
        for name, result in results.items():
            result.write.mode("overwrite").parquet(f"{out_dir}/{name}")
    return results


_ALL_LONG_NUM = "\nUNION ALL\n".join(
    f"SELECT {pos} AS position, '{n}' AS column_name, {_sql_value(n)} AS v, NULL::VARCHAR AS t, CAST({n} AS VARCHAR) AS x FROM payments"
    for pos, n in _NUMERIC
)
_ALL_LONG_TEXT = "\nUNION ALL\n".join(
    f"SELECT {pos} AS position, '{n}' AS column_name, NULL::DOUBLE AS v, {n} AS t, {n} AS x FROM payments"
    for pos, n in _TEXT
)

PROFILE_TRANSACTIONS_SQL = f"""
WITH long AS ({_ALL_LONG_NUM}
UNION ALL
{_ALL_LONG_TEXT}),
tcounts AS (SELECT column_name, t, count(*) AS n FROM long WHERE t IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, t) AS rk FROM tcounts),
types AS (SELECT column_name,
                 CASE lower(data_type) WHEN 'varchar' THEN 'string' ELSE lower(data_type) END AS spark_type
          FROM information_schema.columns
          WHERE table_name = 'payments')
SELECT CAST(l.position AS INTEGER) AS position, l.column_name, ty.spark_type,
       count(*) AS n_rows,
       count(coalesce(CAST(l.v AS VARCHAR), l.t)) AS non_null,
       100.0 * (count(*) - count(coalesce(CAST(l.v AS VARCHAR), l.t))) / count(*) AS null_pct,
       count(DISTINCT l.x) AS distinct_count,
       avg(l.v) AS mean, stddev_samp(l.v) AS std, min(l.v) AS min,
       quantile_cont(l.v, 0.25) AS q1, quantile_cont(l.v, 0.5) AS median,
       quantile_cont(l.v, 0.75) AS q3, max(l.v) AS max,
       any_value(r.t) AS top, any_value(r.n) AS top_count
FROM long l
JOIN types ty ON ty.column_name = l.column_name
LEFT JOIN ranked r ON r.column_name = l.column_name AND r.rk = 1
GROUP BY l.position, l.column_name, ty.spark_type
ORDER BY position
"""


def fraud_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class balance per merchant category as stored."""
    return profile.rate_by_group(payments(spark, data_dir), "category")


FRAUD_RATE_BY_CATEGORY_SQL = """
SELECT category,
       count(*) FILTER (WHERE is_fraud = 1) AS n_fraud,
       count(*) FILTER (WHERE is_fraud = 0) AS n_not_fraud,
       100.0 * count(*) FILTER (WHERE is_fraud = 1)
         / nullif(count(*) FILTER (WHERE is_fraud IN (0, 1)), 0) AS fraud_rate_pct
FROM payments GROUP BY category
"""


def card_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per card: payments, frauds, total amount, first and last payment time."""
    return profile.card_activity(distinct_payments(spark, data_dir))


CARD_ACTIVITY_SUMMARY_SQL = """
SELECT cc_num, count(*) AS n_payments, count(*) FILTER (WHERE is_fraud = 1) AS n_fraud,
       sum(amt) AS total_amt, min(unix_time) AS first_time, max(unix_time) AS last_time
FROM (SELECT DISTINCT * FROM payments) GROUP BY cc_num
"""


def daily_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud and non-fraud counts and the fraud rate per UTC day."""
    df = payments(spark, data_dir).where(F.col("is_fraud").isin(0, 1))
    return profile.rate_by_group(df.withColumn("day", text_day(F.col("trans_date_trans_time"))), "day")


DAILY_CLASS_BALANCE_SQL = """
SELECT CAST(substr(trans_date_trans_time, 1, 10) AS DATE) AS day,
       count(*) FILTER (WHERE is_fraud = 1) AS n_fraud,
       count(*) FILTER (WHERE is_fraud = 0) AS n_not_fraud,
       100.0 * count(*) FILTER (WHERE is_fraud = 1) / count(*) AS fraud_rate_pct
FROM payments WHERE is_fraud IN (0, 1) GROUP BY 1
"""


def conflicting_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction numbers resent under several row ids, and how many amounts they carry."""
    return profile.conflicting_keys(distinct_payments(spark, data_dir))


CONFLICTING_TRANSACTIONS_SQL = """
SELECT trans_num, count(DISTINCT row_id) AS n_row_ids, count(DISTINCT amt) AS n_amounts,
       min(row_id) AS min_row_id, max(row_id) AS max_row_id
FROM payments GROUP BY trans_num HAVING count(DISTINCT row_id) >= 2
"""


def payment_location_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments, frauds and amount per one-degree cell of merchant location."""
    return profile.location_grid(distinct_payments(spark, data_dir))


PAYMENT_LOCATION_GRID_SQL = """
SELECT CAST(floor(merch_lat) AS INTEGER) AS cell_lat, CAST(floor(merch_long) AS INTEGER) AS cell_long,
       count(*) AS n, count(*) FILTER (WHERE is_fraud = 1) AS n_fraud, sum(amt) AS total_amt
FROM (SELECT DISTINCT * FROM payments)
WHERE merch_lat IS NOT NULL AND merch_long IS NOT NULL
GROUP BY 1, 2
"""
