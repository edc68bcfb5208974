"""Column-level reshaping: index column, name case, feature/label split, numeric selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.schema import numeric_fields


def drop_index_column(df: DataFrame) -> DataFrame:
    """Drop the first column, the file's unnamed row index."""
    return df.drop(df.columns[0])


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name; two names becoming equal is an error."""
    lowered = [c.lower() for c in df.columns]
    clashes = sorted({c for c in lowered if lowered.count(c) > 1})
    if clashes:
        raise ValueError(f"column names clash after lower-casing: {clashes}")
    return df.toDF(*lowered)


def feature_label_split(df: DataFrame, label: str, key: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Features without the label, and the label with the key, kept as two aligned projections."""
    keep = [key] if key else []
    return df.drop(label), df.select(*keep, label)


def select_numeric(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """The integer and floating columns, in table order; booleans and text are left out."""
    return df.select(*[f.name for f in numeric_fields(df.schema) if f.name not in exclude])


def filter_by_label(df: DataFrame, label: str, value) -> DataFrame:
    return df.where(F.col(label) == value)


def union_labelled(parts: dict[str, DataFrame], name: str = "label") -> DataFrame:
    """Stack tables tagged with a text constant each, keeping duplicates."""
    tagged = [df.withColumn(name, F.lit(tag)) for tag, df in parts.items()]
    out = tagged[0]
    for t in tagged[1:]:
        out = out.unionByName(t)
    return out
