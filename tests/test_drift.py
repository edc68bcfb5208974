from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardwatch.operators import drift
from cardwatch.plans import monitoring as M
from oracle import assert_same, data_root, duck

CASES = [
    ("drift_value_counts", M.drift_value_counts, M.DRIFT_VALUE_COUNTS_SQL),
    ("drift_test_selection", M.drift_test_selection, M.DRIFT_TEST_SELECTION_SQL),
    ("drift_ks", M.drift_ks, M.DRIFT_KS_SQL),
    ("drift_wasserstein", M.drift_wasserstein, M.DRIFT_WASSERSTEIN_SQL),
    ("drift_jensen_shannon", M.drift_jensen_shannon, M.DRIFT_JENSEN_SHANNON_SQL),
    ("drift_chi_square", M.drift_chi_square, M.DRIFT_CHI_SQUARE_SQL),
    ("drift_z_test", M.drift_z_test, M.DRIFT_Z_TEST_SQL),
    ("dataset_drift", M.dataset_drift, M.DATASET_DRIFT_SQL),
    ("drift_report", M.drift_report, M.DRIFT_REPORT_SQL),
    ("drift_alerts", M.drift_alerts, M.DRIFT_ALERTS_SQL),
    ("drift_histograms", M.drift_histograms, M.DRIFT_HISTOGRAMS_SQL),
    ("data_stability_check", M.data_stability_check, M.DATA_STABILITY_CHECK_SQL),
    ("latest_drop_file", M.latest_drop_file, M.LATEST_DROP_FILE_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, mid_dir, odd_dir, name, query, sql):
    big = os.path.join(data_root(), "sf0.1")  # its 2,000-row baseline selects the distance tests
    for d in (mid_dir, odd_dir, big):
        assert_same(query(spark, d), duck(d, sql), rel=1e-6)


def _pair(spark, base_values, cur_values):
    base = spark.createDataFrame([(float(v),) for v in base_values], "x double")
    cur = spark.createDataFrame([("f", float(v)) for v in cur_values], "file_path string, x double")
    return drift.column_tests(base, cur, ["x"]).collect()[0]


def test_known_statistics(spark):
    row = _pair(spark, range(1, 7), range(3, 9))
    assert row.ks_stat == pytest.approx(1 / 3)
    assert row.wasserstein == pytest.approx(2.0)
    assert row.normed == pytest.approx(1.171080, rel=1e-6)
    row = _pair(spark, [0] * 50 + [1] * 50, [0] * 10 + [1] * 90)
    assert row.z == pytest.approx(-6.172134, rel=1e-6)
    assert row.z_p == pytest.approx(6.74e-10, rel=1e-3)
    row = _pair(spark, [0] * 50 + [1] * 30 + [2] * 20, [0] * 30 + [1] * 40 + [2] * 30)
    assert row.chi_stat == pytest.approx(16.333333, rel=1e-6)
    assert row.chi_p == pytest.approx(0.000284, rel=1e-2)
    row = _pair(spark, [0] * 5 + [1] * 5, [0] * 9 + [1] * 1)
    assert row.distance == pytest.approx(0.318982, rel=1e-5)


def test_no_drift_against_itself(spark, mid_dir):
    base = spark.read.parquet(os.path.join(mid_dir, "drift_baseline.parquet"))
    cur = base.withColumn("file_path", F.lit("same"))
    tests = drift.column_tests(base, cur).collect()
    assert all(t.ks_stat == 0 and t.wasserstein == 0 and not t.drifted for t in tests)


def test_ks_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    a = np.round(rng.normal(0, 1, 400), 2)
    b = np.round(rng.normal(0.2, 1.1, 300), 2)
    row = _pair(spark, a, b)
    grid = np.union1d(a, b)
    fa = np.searchsorted(np.sort(a), grid, side="right") / len(a)
    fb = np.searchsorted(np.sort(b), grid, side="right") / len(b)
    assert row.ks_stat == pytest.approx(np.max(np.abs(fa - fb)), rel=1e-12)
    w = np.sum(np.abs(fa - fb)[:-1] * np.diff(grid))
    assert row.wasserstein == pytest.approx(w, rel=1e-9)


def test_latest_file_check_runs_once(spark, mid_dir, tmp_path):
    base = spark.read.parquet(os.path.join(mid_dir, "drift_baseline.parquet"))
    drops = spark.read.parquet(os.path.join(mid_dir, "drift_drops.parquet"))
    out = str(tmp_path / "drift")
    first = M.check_latest_file(spark, drops, base, out).collect()
    newest = duck(mid_dir, M.LATEST_DROP_FILE_SQL)["file_path"].iloc[0]
    assert [r.file_path for r in first] == [newest]
    second = M.check_latest_file(spark, drops, base, out).collect()
    assert second and second[0].file_path != newest
    done = {r.file_path for r in spark.read.parquet(out + "/processed").collect()}
    assert done == {newest, second[0].file_path}
