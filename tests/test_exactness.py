"""Cases with values known from elsewhere, so that a mistake shared with the SQL would show."""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from cardwatch.operators import prepare
from cardwatch.plans import profiling, training
from cardwatch.schema import MODEL_FEATURES


def test_distinct_cards_are_counted_exactly(spark, small_dir):
    cards = spark.read.parquet(f"{small_dir}/payments.parquet").agg(F.count_distinct("cc_num")).first()[0]
    profile = profiling.profile_transactions(spark, small_dir).where("column_name = 'cc_num'").first()
    assert profile.distinct_count == cards


def test_approximate_neighbours_find_nine_of_ten(spark, mid_dir):
    near = {(r.row_id, r.neighbour_row_id) for r in training.minority_knn(spark, mid_dir).collect()}
    found = {(r.row_id, r.neighbour_row_id) for r in training.minority_knn_approx(spark, mid_dir).collect()}
    assert len(near & found) >= 0.9 * len(near)


@pytest.mark.parametrize("n", [5_000, 50_000])
def test_approximate_neighbours_find_nine_of_ten_of_many(spark, n):
    rows = np.random.default_rng(n).standard_normal((n, 9))
    points = spark.createDataFrame(pd.DataFrame({"row_id": range(n), "_vec": rows.tolist()}))
    found = prepare.approx_neighbours(points).where("row_id % 100 = 0").select("row_id", "neighbour_row_id").collect()
    near = set()
    for i in range(0, n, 100):
        distances = ((rows - rows[i]) ** 2).sum(axis=1)
        distances[i] = np.inf
        near |= {(i, int(j)) for j in np.argpartition(distances, 5)[:5]}
    assert len(near & {tuple(r) for r in found}) >= 0.9 * len(near)


def test_cleaning_keeps_declared_types(spark, small_dir):
    cleaned = training.clean_missing_outliers(spark, small_dir)
    stored = spark.read.parquet(f"{small_dir}/payments.parquet")
    assert all(cleaned.schema[c].dataType == stored.schema[c].dataType for c in MODEL_FEATURES)
    assert cleaned.join(stored, ["row_id", "cc_num"], "left_anti").count() == 0
