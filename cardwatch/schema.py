"""Declared schemas and column groups of the payment tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The labelled payments file: its unnamed index column (row_id), 21 attributes
# and the label, in file order.
PAYMENT_FIELDS: list[tuple[str, T.DataType]] = [
    ("row_id", T.LongType()),
    ("trans_date_trans_time", T.StringType()),
    ("cc_num", T.LongType()),
    ("merchant", T.StringType()),
    ("category", T.StringType()),
    ("amt", T.DoubleType()),
    ("first", T.StringType()),
    ("last", T.StringType()),
    ("gender", T.StringType()),
    ("street", T.StringType()),
    ("city", T.StringType()),
    ("state", T.StringType()),
    ("zip", T.LongType()),
    ("lat", T.DoubleType()),
    ("long", T.DoubleType()),
    ("city_pop", T.LongType()),
    ("job", T.StringType()),
    ("dob", T.StringType()),
    ("trans_num", T.StringType()),
    ("unix_time", T.LongType()),
    ("merch_lat", T.DoubleType()),
    ("merch_long", T.DoubleType()),
    ("is_fraud", T.LongType()),
]

PAYMENTS_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in PAYMENT_FIELDS])
PAYMENT_COLUMNS = [n for n, _ in PAYMENT_FIELDS]

# A scored transaction: the payment columns without the index.
TRANSACTION_COLUMNS = PAYMENT_COLUMNS[1:]
TRANSACTION_SCHEMA = T.StructType([f for f in PAYMENTS_SCHEMA.fields if f.name != "row_id"])

PREDICTION_LOG_SCHEMA = T.StructType(
    TRANSACTION_SCHEMA.fields + [T.StructField("prediction", T.LongType(), True)]
)

INDEX_COLUMN = "row_id"
LABEL = "is_fraud"
KEY = "trans_num"

# The nine numeric attributes the model reads, in the model's order.
MODEL_FEATURES = [
    "cc_num",
    "amt",
    "zip",
    "lat",
    "long",
    "city_pop",
    "unix_time",
    "merch_lat",
    "merch_long",
]

# Numeric columns compared by the drift checks: the model features and the label.
DRIFT_COLUMNS = MODEL_FEATURES + [LABEL]

# Column order of a transaction message on the topic, ending in the payment's
# time as epoch milliseconds.
MESSAGE_COLUMNS = [
    "cc_num", "merchant", "category", "amt", "first", "last", "gender", "street",
    "city", "state", "zip", "lat", "long", "city_pop", "job", "dob", "trans_num",
    "merch_lat", "merch_long", "is_fraud", "current_time",
]


def numeric_fields(schema: T.StructType) -> list[T.StructField]:
    """Integer and floating columns in table order; booleans are not numeric."""
    return [f for f in schema.fields if isinstance(f.dataType, T.NumericType)]


def text_fields(schema: T.StructType) -> list[T.StructField]:
    return [f for f in schema.fields if isinstance(f.dataType, T.StringType)]
