from __future__ import annotations

import csv
import os
import random
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwatch.schema import PAYMENTS_SCHEMA
from cardwatch.sources import jdbc
from cardwatch.sources.tables import read_payments_csv


def test_csv_round_trip_keeps_awkward_text(spark, small_dir, tmp_path):
    rows = spark.read.parquet(os.path.join(small_dir, "payments.parquet")).limit(200)
    # made up for the test: merchant names with quotes, commas, accents and a long tail
    odd = rows.limit(3).withColumn(
        "merchant", F.element_at(F.array(F.lit('Tamlin "Yoris", Ltd'), F.lit("Zaånren, Inc"), F.lit("x" * 400)),
                                 (F.col("row_id") % 3 + 1).cast("int"))
    )
    data = rows.unionByName(odd)
    path = str(tmp_path / "payments_csv")
    (data.write.option("header", "true").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))
    back = read_payments_csv(spark, path, PAYMENTS_SCHEMA)
    assert back.schema == PAYMENTS_SCHEMA
    assert back.exceptAll(data).count() == 0 and data.exceptAll(back).count() == 0


def test_jdbc_append_and_read_back(spark, small_dir):
    url = "jdbc:derby:memory:cardwatch_tests;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    log = spark.read.parquet(os.path.join(small_dir, "prediction_log.parquet")).select(
        "trans_num", "cc_num", "amt", "prediction"
    ).dropDuplicates(["trans_num"])
    jdbc.append_rows(log, url, "prediction", props)
    jdbc.append_rows(log.limit(0), url, "prediction", props)
    back = jdbc.read_rows(spark, url, "prediction", props)
    assert sorted(back.columns) == sorted(c.upper() for c in log.columns) or sorted(back.columns) == sorted(log.columns)
    assert back.count() == log.count()
