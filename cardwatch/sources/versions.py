"""Tables that are replaced whole while others read them.

Every version has a folder of its own, and a small log names the current one.
A job that fails on the way leaves the current version as it was, and a new
version may be computed from the one before.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.sources.tables import read_parquet_if_exists


def _newest(spark: SparkSession, root: str) -> tuple[int, str | None]:
    log = read_parquet_if_exists(spark, f"{root}/versions")
    last = None if log is None else log.agg(F.max(F.struct("version", "folder")).alias("last")).first()["last"]
    return (last["version"], last["folder"]) if last else (0, None)


def current_version(spark: SparkSession, root: str) -> DataFrame | None:
    """The table as it was last written, or None before the first version."""
    _, folder = _newest(spark, root)
    return None if folder is None else spark.read.parquet(f"{root}/{folder}")


def write_version(df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as the table's next version, then make it the current one."""
    spark = df.sparkSession
    version, folder = _newest(spark, root)[0] + 1, f"rows-{uuid.uuid4().hex}"
    df.write.parquet(f"{root}/{folder}")
    spark.createDataFrame([(version, folder)], "version long, folder string").coalesce(1).write.mode(
        "append").parquet(f"{root}/versions")
    return spark.read.parquet(f"{root}/{folder}")
