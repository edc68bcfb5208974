"""Reading the stored tables and raw payment files."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.schema import PAYMENTS_SCHEMA
from cardwatch.sources.csv_records import read_csv_in_parts


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder, e.g. ``payments`` or ``drift_drops``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payments")


def read_payments_csv(spark: SparkSession, path: str,
                      schema: T.StructType | None = PAYMENTS_SCHEMA,
                      infer: bool = False) -> DataFrame:
    """Headed payments CSV with quoted fields; a large file is read by many tasks.

    A declared schema is the default; ``infer=True`` samples the text instead,
    which costs an extra pass, reads each file in one task and may guess dates and timestamps.
    """
    if schema is not None and not infer:
        return read_csv_in_parts(spark, path, schema)
    return (
        spark.read.option("header", "true")
        .option("escape", '"')
        .option("multiLine", "true")
        .option("mode", "PERMISSIVE")
        .option("inferSchema", "true")
        .csv(path)
    )


def _path(rows: DataFrame) -> Column:
    """The file that a row comes from, as listings write it: Spark gives it as part of a URL."""
    return F.url_decode(F.replace(rows.metadataColumn("_metadata")["file_path"], F.lit("+"), F.lit("%2B")))


def read_csv_by_name(spark: SparkSession, path: str | Sequence[str], schema: T.StructType,
                     file: str | None = None) -> DataFrame:
    """A headed CSV file whose columns may come in any order and case, with others among them.

    Text is kept as it is; an empty field and a column that the header lacks are null; a whole
    number may be written as 40413.0.  Several files may be read together if they have the same header.  A column
    named ``file`` is added for the file of each row.
    """
    literal = [re.sub(r"([\\*?\[\]{}^,])", r"\\\1", p) for p in ([path] if isinstance(path, str) else path)]  # read as patterns
    rows = (spark.read.option("header", "true").option("escape", '"').option("multiLine", "true")
            .option("mode", "PERMISSIVE").csv(literal))
    there = {name.strip().lower(): f"`{name.replace('`', '``')}`" for name in reversed(rows.columns)}

    def typed(field: T.StructField) -> Column:
        text = F.nullif(F.col(there[field.name]), F.lit("")) if field.name in there else F.lit(None).cast("string")
        if isinstance(field.dataType, T.IntegralType):
            text = text.try_cast("decimal(38,9)")
        return text.try_cast(field.dataType).alias(field.name)

    source = [_path(rows).alias(file)] if file else []
    return rows.select(*source, *map(typed, schema.fields))


def files_by_header(spark: SparkSession, paths: Sequence[str]) -> list[list[str]]:
    """Groups of CSV files that start with the same line; files of blank lines are left out.

    A header that goes on in the next line stands alone.
    """
    literal = [re.sub(r"([\\*?\[\]{}^,])", r"\\\1", p) for p in paths]
    text = spark.read.text(literal)
    lines = text.select("value", _path(text).alias("path"), F.col("_metadata.file_block_start").alias("start"))
    heads = lines.where("start = 0 AND value <> ''").groupBy("path").agg(F.first("value").alias("head"))
    alone = F.length(F.regexp_replace("head", '[^"]', "")) % 2 == 1
    groups = heads.groupBy("head", F.when(alone, F.col("path"))).agg(F.sort_array(F.collect_list("path")).alias("paths"))
    return [row.paths for row in groups.select("paths").collect()]


def read_parquet_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet data at ``path``, or None when nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
