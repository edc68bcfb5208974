"""Comparing all members of a group in pieces: each pair of blocks is one unit of work."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pair_blocks(members: DataFrame, group: str, ident: str, block_rows: int) -> DataFrame:
    """``members`` with ``unit`` and ``side``, repeated so that any two of a group meet in exactly one unit.

    A group of up to ``block_rows`` is one unit.  A larger one is dealt into blocks; its units are
    pairs of blocks (side 0 against side 1) and single blocks (side 0 alone), none over about
    twice ``block_rows``.
    """
    sizes = members.groupBy(group).agg(F.ceil(F.count("*") / block_rows).cast("int").alias("n_blocks"))
    dealt = (members.join(sizes, group)
             .withColumn("block", F.pmod(F.xxhash64(F.lit(3), ident), F.col("n_blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))))
    low, high = F.least("block", "other"), F.greatest("block", "other")
    return (dealt.withColumn("unit", F.xxhash64(group, low, high))
            .withColumn("side", (F.col("block") > F.col("other")).cast("int"))
            .drop("n_blocks", "block", "other"))
