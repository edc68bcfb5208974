"""Token counts of documents through a cache keyed by content and tokenizer version.

Each text is known by the SHA-256 of its content, each tokenizer by the SHA-256
of its vocabulary file.  Counts stored under both digests are joined back;
only distinct texts without a stored count are encoded, and their counts are
appended to the cache.  Content is normalised only where that cannot change a
count: a missing text is the empty text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.encoding import encoder_for, read_vocabulary
from cardwatch.llm.storage import read_if_exists

CACHE_SCHEMA = "tokenizer string, digest binary, n_tokens long"


def _digest(text: F.Column) -> F.Column:
    return F.unhex(F.sha2(text, 256))


def encode_misses(misses: DataFrame, vocabulary_path: str) -> DataFrame:
    """Digest and token count of each row's text (columns ``digest`` and ``text``)."""
    content, version = read_vocabulary(vocabulary_path)
    shipped = misses.sparkSession.sparkContext.broadcast(content)  # one file of a few MB

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(version, shipped.value)
        for batch in batches:
            counts = [encoder.count(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("digest"), pa.array(counts, pa.int64())], ["digest", "n_tokens"])

    return misses.select("digest", "text").mapInArrow(count, "digest binary, n_tokens long")


def count_tokens(docs: DataFrame, vocabulary_path: str, cache_path: str) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8) and ``n_tokens`` of its whole ``text``.

    ``docs`` needs ``doc_id`` and ``text``; its other columns are dropped.  Every row
    comes back, rows with a null or repeated ``doc_id`` too; a null text counts as
    empty and has 0 tokens.  New counts are appended to the Parquet table at
    ``cache_path``, so the next run encodes only texts that it has not met.
    """
    spark = docs.sparkSession
    _, version = read_vocabulary(vocabulary_path)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    keyed = texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                         _digest(F.col("text")).alias("digest"))

    def cached() -> DataFrame:
        found = read_if_exists(spark, cache_path, CACHE_SCHEMA).where(F.col("tokenizer") == version)
        return found.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    first = (keyed.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
             .join(cached(), "digest", "left_anti"))
    same = texts.withColumn("digest", _digest(F.col("text")))
    misses = same.join(first.hint("shuffle_hash"),
                       (same.digest == first.digest) & same.doc_id.eqNullSafe(first.doc_id), "left_semi")
    (encode_misses(misses, vocabulary_path).withColumn("tokenizer", F.lit(version))
     .select("tokenizer", "digest", "n_tokens").write.mode("append").parquet(cache_path))
    return keyed.join(cached(), "digest").select("doc_id", "n_bytes", "n_tokens")
