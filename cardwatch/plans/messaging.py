"""Topic messages and scoring requests as tables: decode, reject, normalize, encode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators import messages, requests
from cardwatch.plans.common import payment_messages, prediction_log, score_requests, spread


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(payment_messages(spark, data_dir))


def decode_transaction_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed transaction rows of every valid topic message, replays included."""
    return messages.decode(_messages(spark, data_dir)).drop("topic", "msg_partition")


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that cannot be decoded, with the first failing check."""
    return messages.rejects(_messages(spark, data_dir)).select("msg_offset", "reason")


def write_quarantine(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write rejected messages with their raw value to a quarantine table."""
    messages.quarantine(_messages(spark, data_dir)).write.mode("append").parquet(path)


def normalize_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every readable message rewritten as the single-encoded envelope keyed transaction."""
    return messages.normalize(_messages(spark, data_dir))


def encode_prediction_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged scored transaction as an outgoing prediction message."""
    return messages.encode_predictions(prediction_log(spark, data_dir))


def dedupe_stream_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions delivered more than once: first delivery and number of copies."""
    return messages.first_deliveries(messages.decode(_messages(spark, data_dir)))


def request_rows_named(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positional request rows named as the nine model features, with a validity flag."""
    return requests.named_rows(score_requests(spark, data_dir))


