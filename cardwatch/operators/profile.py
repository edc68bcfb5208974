"""Profiling of a payments table: shape, class balance, per-column summaries.

Every summary is one pass of map-side-combined aggregation; per-value work
goes through ``groupBy(column, value)`` so a hot value collapses before the
shuffle, and quantiles use the range-split running totals of
``cumulative.exact_quantiles`` instead of a single-task ``percentile``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.operators.cumulative import exact_quantiles
from cardwatch.schema import numeric_fields, text_fields

QUARTILES = (0.25, 0.5, 0.75)
QUARTILE_NAMES = ("q1", "median", "q3")


def _is_floating(dtype: T.DataType) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def missing(df: DataFrame, name: str) -> Column:
    """True where a value is null, or NaN for floating columns."""
    c = F.col(name)
    if _is_floating(df.schema[name].dataType):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def as_double_value(df: DataFrame, name: str) -> Column:
    """The column as a double, NaN turned into null."""
    c = F.col(name).cast("double")
    if _is_floating(df.schema[name].dataType):
        return F.when(~F.isnan(c), c)
    return c


def fraud_counts(label: Column) -> list[Column]:
    n_fraud = F.count_if(label == 1)
    n_not = F.count_if(label == 0)
    return [
        n_fraud.alias("n_fraud"),
        n_not.alias("n_not_fraud"),
        (F.try_divide(n_fraud * F.lit(100.0), n_fraud + n_not)).alias("fraud_rate_pct"),
    ]


def table_shape(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n_rows"), F.lit(len(df.columns)).cast("int").alias("n_columns"))


def class_balance(df: DataFrame, label: str = "is_fraud") -> DataFrame:
    """Counts of labels 1 and 0 and the fraud rate; other labels are in neither count."""
    return df.agg(*fraud_counts(F.col(label)))


def class_distribution(df: DataFrame, label: str = "is_fraud", row_id: str = "row_id") -> DataFrame:
    """Distinct ids per class named Fraud / Not Fraud with their share, largest first."""
    per_class = (
        df.where(F.col(label).isin(0, 1))
        .select(label, row_id)
        .distinct()
        .groupBy(label)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    everything = Window.partitionBy()
    return (
        per_class.select(
            F.when(F.col(label) == 1, "Fraud").otherwise("Not Fraud").alias("label"),
            "n",
            (F.col("n") * F.lit(100.0) / F.sum("n").over(everything)).alias("pct"),
        ).orderBy(F.desc("n"), F.asc("label"))
    )


def distinct_ids_by_class(df: DataFrame, label: str = "is_fraud", row_id: str = "row_id") -> DataFrame:
    return df.where(F.col(label).isin(0, 1)).select(label, row_id).distinct()


def null_percentage(df: DataFrame) -> DataFrame:
    """Percent of rows missing (null, or NaN for doubles) per column, in table order."""
    n = F.count(F.lit(1))
    one_row = df.agg(
        n.alias("_n"),
        *[F.count_if(missing(df, c)).alias(f"_m{i}") for i, c in enumerate(df.columns)],
    )
    entries = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(c).alias("column_name"),
            F.try_divide(F.col(f"_m{i}") * F.lit(100.0), F.col("_n")).alias("null_pct"),
        )
        for i, c in enumerate(df.columns)
    ]
    return one_row.select(F.inline(F.array(*entries)))


def _long_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    pairs = [
        F.struct(F.lit(c).alias("column_name"), as_double_value(df, c).alias("value"))
        for c in columns
    ]
    return df.select(F.inline(F.array(*pairs))).where(F.col("value").isNotNull())


def _long_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]
    return df.select(F.inline(F.array(*pairs))).where(F.col("value").isNotNull())


def _column_list(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """A small table of (position, column_name) from the schema, in table order."""
    spark = df.sparkSession
    rows = [(df.columns.index(c) + 1, c) for c in columns]
    return spark.createDataFrame(rows, "position int, column_name string")


def _moments(df: DataFrame, columns: Sequence[str], with_std: bool = True) -> DataFrame:
    aggs = []
    for i, c in enumerate(columns):
        v = as_double_value(df, c)
        aggs += [
            F.count(v).alias(f"_c{i}"),
            F.avg(v).alias(f"_a{i}"),
            F.stddev_samp(v).alias(f"_s{i}"),
            F.min(v).alias(f"_lo{i}"),
            F.max(v).alias(f"_hi{i}"),
        ]
    one_row = df.agg(*aggs)
    entries = []
    for i, c in enumerate(columns):
        fields = [
            F.lit(c).alias("column_name"),
            F.col(f"_c{i}").alias("count"),
            F.col(f"_a{i}").alias("mean"),
        ]
        if with_std:
            fields.append(F.col(f"_s{i}").alias("std"))
        fields += [F.col(f"_lo{i}").alias("min"), F.col(f"_hi{i}").alias("max")]
        entries.append(F.struct(*fields))
    return one_row.select(F.inline(F.array(*entries)))


def value_counts(long: DataFrame) -> DataFrame:
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, exact interpolated quartiles and max per column."""
    columns = list(columns or [f.name for f in numeric_fields(df.schema)])
    moments = _moments(df, columns)
    counts = value_counts(_long_numeric(df, columns))
    quarts = exact_quantiles(counts, ["column_name"], "value", "cnt", QUARTILES, QUARTILE_NAMES)
    return (
        _column_list(df, columns)
        .join(moments, "column_name")
        .join(quarts, "column_name", "left")
        .orderBy("position")
        .select("column_name", "count", "mean", "std", "min", "q1", "median", "q3", "max")
    )


def describe_numeric_approx(df: DataFrame, columns: Sequence[str] | None = None,
                            accuracy: int = 10000) -> DataFrame:
    """As ``describe_numeric`` with mergeable-sketch quartiles (rank error ≤ n / accuracy)."""
    columns = list(columns or [f.name for f in numeric_fields(df.schema)])
    moments = _moments(df, columns, with_std=False)
    sketches = df.agg(
        *[
            F.percentile_approx(as_double_value(df, c), list(QUARTILES), accuracy).alias(f"_q{i}")
            for i, c in enumerate(columns)
        ]
    )
    entries = [
        F.struct(
            F.lit(c).alias("column_name"),
            *[F.col(f"_q{i}")[j].alias(name) for j, name in enumerate(QUARTILE_NAMES)],
        )
        for i, c in enumerate(columns)
    ]
    quarts = sketches.select(F.inline(F.array(*entries)))
    return (
        _column_list(df, columns)
        .join(moments, "column_name")
        .join(quarts, "column_name", "left")
        .orderBy("position")
        .select("column_name", "count", "mean", "min", "q1", "median", "q3", "max")
    )


def _top_values(counts: DataFrame) -> DataFrame:
    """Per column: non-null count, distinct count, most frequent value (ties: smallest)."""
    best = F.min(F.struct((-F.col("cnt")).alias("neg"), F.col("value").alias("value")))
    return counts.groupBy("column_name").agg(
        F.sum("cnt").alias("count"),
        F.count(F.lit(1)).alias("unique_count"),
        best.alias("_best"),
    ).select(
        "column_name",
        "count",
        "unique_count",
        F.col("_best.value").alias("top"),
        (-F.col("_best.neg")).alias("freq"),
    )


def describe_categorical(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """count, distinct count, top value and its frequency per text column."""
    columns = list(columns or [f.name for f in text_fields(df.schema)])
    tops = _top_values(value_counts(_long_text(df, columns)))
    return (
        _column_list(df, columns)
        .join(tops, "column_name", "left")
        .orderBy("position")
        .select(
            "column_name",
            F.coalesce("count", F.lit(0)).cast("long").alias("count"),
            F.coalesce("unique_count", F.lit(0)).cast("long").alias("unique_count"),
            "top",
            F.col("freq").cast("long").alias("freq"),
        )
    )


def approx_distinct(df: DataFrame, columns: Sequence[str] | None = None, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts per text column, one pass."""
    columns = list(columns or [f.name for f in text_fields(df.schema)])
    one_row = df.agg(*[F.approx_count_distinct(c, rsd).alias(f"_d{i}") for i, c in enumerate(columns)])
    entries = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"_d{i}").alias("approx_distinct"))
        for i, c in enumerate(columns)
    ]
    return one_row.select(F.inline(F.array(*entries)))


def head_rows(df: DataFrame, n: int = 5, order_col: str = "row_id") -> DataFrame:
    """The n rows with the smallest index, in index order (a top-n, not a full sort)."""
    return df.orderBy(F.asc(order_col)).limit(n)


def numeric_columns(df: DataFrame) -> DataFrame:
    rows = [
        (df.columns.index(f.name) + 1, f.name, f.dataType.simpleString().lower())
        for f in numeric_fields(df.schema)
    ]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, spark_type string")


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: counts, nulls, distinct values, numeric summary or top text value."""
    columns = df.columns
    numeric = [f.name for f in numeric_fields(df.schema)]
    text = [c for c in columns if c not in numeric]
    spark = df.sparkSession
    listing = spark.createDataFrame(
        [(i + 1, c, df.schema[c].dataType.simpleString().lower()) for i, c in enumerate(columns)],
        "position int, column_name string, spark_type string",
    )
    n_rows = df.agg(F.count(F.lit(1))).scalar()

    num_counts = value_counts(_long_numeric(df, numeric))
    exact = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in numeric]
    # as text, because doubles merge long card numbers
    num_distinct = value_counts(df.select(F.inline(F.array(*exact))).where("value is not null")).groupBy(
        "column_name").agg(F.sum("cnt").alias("non_null"), F.count(F.lit(1)).alias("distinct_count"))
    quarts = exact_quantiles(num_counts, ["column_name"], "value", "cnt", QUARTILES, QUARTILE_NAMES)
    moments = _moments(df, numeric)
    numeric_part = (
        moments.join(num_distinct, "column_name", "left")
        .join(quarts, "column_name", "left")
        .select(
            "column_name", "non_null", "distinct_count", "mean", "std", "min", "q1", "median",
            "q3", "max", F.lit(None).cast("string").alias("top"),
            F.lit(None).cast("long").alias("top_count"),
        )
    )
    text_part = _top_values(value_counts(_long_text(df, text))).select(
        "column_name",
        F.col("count").alias("non_null"),
        F.col("unique_count").alias("distinct_count"),
        *[F.lit(None).cast("double").alias(c) for c in ("mean", "std", "min", "q1", "median", "q3", "max")],
        "top",
        F.col("freq").alias("top_count"),
    )
    stats = numeric_part.unionByName(text_part)
    return (
        listing.join(stats, "column_name", "left")
        .withColumn("n_rows", n_rows)
        .select(
            "position",
            "column_name",
            "spark_type",
            "n_rows",
            F.coalesce("non_null", F.lit(0)).cast("long").alias("non_null"),
            F.try_divide(
                (F.col("n_rows") - F.coalesce("non_null", F.lit(0))) * F.lit(100.0), F.col("n_rows")
            ).alias("null_pct"),
            F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"),
            "mean", "std", "min", "q1", "median", "q3", "max", "top",
            F.col("top_count").cast("long").alias("top_count"),
        )
        .orderBy("position")
    )


def rate_by_group(df: DataFrame, group: str, label: str = "is_fraud") -> DataFrame:
    """Class balance per group value; null is its own group."""
    return df.groupBy(group).agg(*fraud_counts(F.col(label)))


def card_activity(df: DataFrame) -> DataFrame:
    return df.groupBy("cc_num").agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.count_if(F.col("is_fraud") == 1).alias("n_fraud"),
        F.sum("amt").alias("total_amt"),
        F.min("unix_time").alias("first_time"),
        F.max("unix_time").alias("last_time"),
    )


def conflicting_keys(distinct_rows: DataFrame, key: str = "trans_num", row_id: str = "row_id",
                     value: str = "amt") -> DataFrame:
    """Keys carried by several row ids, with how many different values they hold."""
    return (
        distinct_rows.groupBy(key)
        .agg(
            F.count_distinct(row_id).alias("n_row_ids"),
            F.count_distinct(value).alias("n_amounts"),
            F.min(row_id).alias("min_row_id"),
            F.max(row_id).alias("max_row_id"),
        )
        .where(F.col("n_row_ids") >= 2)
    )


def location_grid(df: DataFrame, lat: str = "merch_lat", lon: str = "merch_long") -> DataFrame:
    """Payments, frauds and amount per one-degree cell of location."""
    placed = df.where(
        F.col(lat).isNotNull() & F.col(lon).isNotNull() & ~F.isnan(lat) & ~F.isnan(lon)
    )
    return placed.groupBy(
        F.floor(lat).cast("int").alias("cell_lat"), F.floor(lon).cast("int").alias("cell_long")
    ).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("is_fraud") == 1).alias("n_fraud"),
        F.sum("amt").alias("total_amt"),
    )
