"""Drift monitoring jobs: dropped files against the fixed baseline sample.

The drop table holds the rows of every dropped CSV file with its path and
modification time.  Each query compares every file with the baseline over the
ten numeric columns (the nine model features and the label).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import drift
from cardwatch.plans.common import drift_baseline, drift_drops
from cardwatch.schema import DRIFT_COLUMNS
from cardwatch.sources.tables import read_parquet_if_exists
from cardwatch.session import ensure_checkpoint_dir, work_path

FILE = drift.FILE


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return drift_baseline(spark, data_dir), drift_drops(spark, data_dir)


def _tests(spark: SparkSession, data_dir: str) -> DataFrame:
    baseline, drops = _inputs(spark, data_dir)
    return drift.column_tests(baseline, drops)


def drift_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baseline and current counts per file, column and value."""
    baseline, drops = _inputs(spark, data_dir)
    return drift.aligned_counts(baseline, drops)


def drift_test_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistical test chosen for each file and column."""
    return _tests(spark, data_dir).select(FILE, "column_name", "baseline_rows", "n_distinct", "test")


def drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-sample Kolmogorov–Smirnov statistic and p-value per file and column."""
    return _tests(spark, data_dir).select(FILE, "column_name", "ks_stat", F.col("ks_p").alias("p_value"))


def drift_wasserstein(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wasserstein distance per file and column, also normed by the baseline's spread."""
    return _tests(spark, data_dir).select(FILE, "column_name", "wasserstein", "normed")


def drift_jensen_shannon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jensen–Shannon distance of value shares per file and column."""
    return _tests(spark, data_dir).select(FILE, "column_name", "distance")


def drift_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test for columns with at most five distinct values."""
    return (
        _tests(spark, data_dir)
        .where(F.col("n_distinct") <= drift.FEW_VALUES)
        .select(FILE, "column_name", F.col("chi_stat").alias("stat"), F.col("chi_p").alias("p_value"))
    )


def drift_z_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-proportion z-test for columns with one or two distinct values."""
    return (
        _tests(spark, data_dir)
        .where(F.col("n_distinct") <= 2)
        .select(FILE, "column_name", "z", F.col("z_p").alias("p_value"))
    )


def _verdicts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    baseline, drops = _inputs(spark, data_dir)
    tests = drift.column_tests(baseline, drops)
    return tests, drift.dataset_verdicts(tests, drops.select(FILE).distinct())


def dataset_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dropped file: whether at least half of its tested columns drift at 0.1."""
    return _verdicts(spark, data_dir)[1]


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column report of every drifted file at the default thresholds."""
    tests, verdicts = _verdicts(spark, data_dir)
    return drift.drift_report(tests, verdicts)


def drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alert row per drifted file."""
    return drift.drift_alerts(_verdicts(spark, data_dir)[1])


def drift_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten equal-width bins of baseline and current values per file and column."""
    baseline, drops = _inputs(spark, data_dir)
    return drift.histograms(drift.aligned_counts(baseline, drops))


def data_stability_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null shares and out-of-range share of each file's columns against the baseline."""
    baseline, drops = _inputs(spark, data_dir)
    return drift.stability(baseline, drops)


def latest_drop_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the newest dropped file."""
    return drift.newest_file(drift_drops(spark, data_dir))


def file_sizes(rows: DataFrame) -> DataFrame:
    """Row count and modification time of each file."""
    return rows.groupBy(FILE).agg(F.count(F.lit(1)).alias("n_rows"), F.max("file_mtime").alias("file_mtime"))


def check_files(spark: SparkSession, baseline: drift.BaselineIndex, counts: DataFrame, sizes: DataFrame, out_dir: str,
                batch_id: int | None = None) -> DataFrame:
    """Judge the files in ``sizes`` by their value ``counts``; on drift write their report and an alert.

    Writes ``out_dir``/verdicts, ``out_dir``/reports and ``out_dir``/alerts
    (appending, or replacing one batch's part when ``batch_id`` is given) and
    returns the verdict rows with the file's row count and modification time.
    The per-column tests are checkpointed once so the verdict, report and
    alert do not recompute them.
    """
    ensure_checkpoint_dir(spark)
    tests = drift.tests_of_counts(baseline, counts).checkpoint()
    verdicts = drift.dataset_verdicts(tests, sizes.select(FILE)).join(sizes, FILE).select(
        FILE, "file_mtime", "n_rows", "columns_tested", "columns_drifted", "share_drifted", "dataset_drift"
    ).checkpoint()
    outputs = {
        "reports": drift.drift_report(tests, verdicts),
        "alerts": drift.drift_alerts(verdicts),
        "verdicts": verdicts,
    }
    for name, df in outputs.items():
        if batch_id is None:
            df.write.mode("append").parquet(f"{out_dir}/{name}")
        else:
            df.write.mode("overwrite").parquet(f"{out_dir}/{name}/batch_id={batch_id}")
    return verdicts


def check_latest_file(spark: SparkSession, drops: DataFrame, baseline: DataFrame, out_dir: str) -> DataFrame:
    """The scheduled drift check: newest unprocessed file, verdict, report and alert on drift.

    Files already listed in ``out_dir``/processed are skipped; the checked
    file is added there, so it is checked only once.  No file means no rows.
    """
    processed_path = f"{out_dir}/processed"
    done = read_parquet_if_exists(spark, processed_path)
    if done is not None:
        drops = drops.join(done, FILE, "left_anti")
    newest = drift.newest_file(drops)
    verdicts = check_files(spark, drift.index_baseline(baseline), drift.value_counts(newest), file_sizes(newest), out_dir)
    verdicts.select(FILE).write.mode("append").parquet(processed_path)
    return verdicts


def drift_check_latest_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the newest dropped file against the baseline, writing report and alert on drift."""
    baseline, drops = _inputs(spark, data_dir)
    out_dir = work_path(spark, "drift-check")
    verdicts = check_latest_file(spark, drops, baseline, out_dir)
    return verdicts.select(
        FILE, "n_rows", "columns_tested", "columns_drifted", "share_drifted", "dataset_drift"
    )


# ---------------------------------------------------------------------------
# The same results in plain SQL over views drift_baseline and drift_drops.


def _long(table: str, keep: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT {keep}'{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM {table}" for c in DRIFT_COLUMNS
    )


# Chebyshev fit of erfc(x) = t * exp(-x^2 + P(t)), t = 1 / (1 + x / 2), for x >= 0
# (relative error below 1.2e-7): the polynomial's coefficients, lowest first.
ERFC_COEFFICIENTS = [
    -1.26551223, 1.00002368, 0.37409196, 0.09678418, -0.18628806,
    0.27886807, -1.13520398, 1.48851587, -0.82215223, 0.17087277,
]


def _erfc_sql(x: str) -> str:
    """erfc(x) for x >= 0, good to about 7 digits; the Spark expression is exact to about 14."""

    t = f"(1.0 / (1.0 + ({x}) / 2.0))"
    poly = f"{ERFC_COEFFICIENTS[-1]}"
    for c in reversed(ERFC_COEFFICIENTS[:-1]):
        poly = f"({c} + {t} * {poly})"
    return f"({t} * exp(-({x}) * ({x}) + {poly}))"


DRIFT_BASE_SQL = f"""
WITH b_long AS ({_long('drift_baseline', '')}),
c_long AS ({_long('drift_drops', 'file_path, ')}),
b AS (SELECT column_name, value, count(*) AS bc FROM b_long
      WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY ALL),
c AS (SELECT file_path, column_name, value, count(*) AS cc FROM c_long
      WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY ALL),
files AS (SELECT DISTINCT file_path FROM drift_drops),
fb AS (SELECT f.file_path, b.column_name, b.value, b.bc FROM files f CROSS JOIN b),
counts AS (
  SELECT coalesce(c.file_path, fb.file_path) AS file_path,
         coalesce(c.column_name, fb.column_name) AS column_name,
         coalesce(c.value, fb.value) AS value,
         CAST(coalesce(fb.bc, 0) AS BIGINT) AS baseline_count,
         CAST(coalesce(c.cc, 0) AS BIGINT) AS current_count
  FROM c FULL OUTER JOIN fb
    ON c.file_path = fb.file_path AND c.column_name = fb.column_name AND c.value = fb.value),
sizes AS (SELECT file_path, column_name, sum(baseline_count) AS n, sum(current_count) AS m,
                 count(*) AS n_distinct FROM counts GROUP BY ALL),
cum AS (
  SELECT k.*, s.n, s.m, s.n_distinct,
         sum(k.baseline_count) OVER w AS cb, sum(k.current_count) OVER w AS cc,
         lead(k.value) OVER (PARTITION BY k.file_path, k.column_name ORDER BY k.value) AS next_value
  FROM counts k JOIN sizes s ON s.file_path = k.file_path AND s.column_name = k.column_name
  WINDOW w AS (PARTITION BY k.file_path, k.column_name ORDER BY k.value ROWS UNBOUNDED PRECEDING)),
spread AS (SELECT column_name, stddev_pop(value) AS spread FROM b_long
           WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1),
brows AS (SELECT count(*) AS baseline_rows FROM drift_baseline),
g AS (
  SELECT file_path, column_name, any_value(n) AS n, any_value(m) AS m, any_value(n_distinct) AS n_distinct,
         max(abs(cb / n - cc / m)) AS ks_stat,
         coalesce(sum(CASE WHEN next_value IS NOT NULL THEN abs(cb / n - cc / m) * (next_value - value) END), 0)
           AS wasserstein,
         sum(CASE WHEN baseline_count > 0 THEN (baseline_count / n)
                  * ln((baseline_count / n) / ((baseline_count / n + current_count / m) / 2)) ELSE 0 END) AS klp,
         sum(CASE WHEN current_count > 0 THEN (current_count / m)
                  * ln((current_count / m) / ((baseline_count / n + current_count / m) / 2)) ELSE 0 END) AS klq,
         sum(CASE WHEN baseline_count > 0 THEN (current_count - baseline_count / n * m) ^ 2
                  / (baseline_count / n * m) END) AS chi,
         bool_or(current_count > 0 AND baseline_count = 0) AS unseen,
         arg_max(baseline_count, value) AS top_b, arg_max(current_count, value) AS top_c
  FROM cum WHERE n > 0 AND m > 0 GROUP BY file_path, column_name),
t0 AS (
  SELECT g.*, brows.baseline_rows, spread.spread,
         ks_stat * sqrt(n * m / (n + m)) AS lam,
         (top_b + top_c) / (n + m) AS pooled,
         CASE WHEN unseen THEN NULL ELSE coalesce(chi, 0.0) END AS chi_stat
  FROM g CROSS JOIN brows LEFT JOIN spread ON spread.column_name = g.column_name),
t1 AS (
  SELECT t0.*,
         CASE WHEN baseline_rows <= 1000 THEN
                CASE WHEN n_distinct > 5 THEN 'ks' WHEN n_distinct >= 3 THEN 'chisquare' ELSE 'z' END
              ELSE CASE WHEN n_distinct > 5 THEN 'wasserstein' ELSE 'jensenshannon' END END AS test,
         CASE WHEN lam <= 0 THEN 1.0 ELSE least(1.0, greatest(0.0,
           (SELECT 2 * sum(CASE WHEN k % 2 = 1 THEN 1 ELSE -1 END * exp(-2.0 * k * k * lam * lam))
            FROM range(1, 2001) r(k)))) END AS ks_p,
         wasserstein / greatest(coalesce(spread, 0.0), 0.001) AS normed,
         sqrt(greatest((klp + klq) / 2, 0.0)) AS distance,
         CASE WHEN pooled <= 0 OR pooled >= 1 THEN NULL
              ELSE (top_b / n - top_c / m) / sqrt(pooled * (1 - pooled) * (1.0 / n + 1.0 / m)) END AS z_raw
  FROM t0),
tests AS (
  SELECT t1.*,
         CASE WHEN unseen THEN 0.0
              WHEN chi_stat <= 0 OR n_distinct - 1 <= 0 THEN 1.0
              WHEN n_distinct - 1 = 1 THEN {_erfc_sql('sqrt(chi_stat / 2)')}
              WHEN n_distinct - 1 = 2 THEN exp(-chi_stat / 2)
              WHEN n_distinct - 1 = 3 THEN {_erfc_sql('sqrt(chi_stat / 2)')}
                                           + sqrt(2 * chi_stat / pi()) * exp(-chi_stat / 2)
              WHEN n_distinct - 1 = 4 THEN exp(-chi_stat / 2) * (1 + chi_stat / 2) END AS chi_p,
         coalesce(z_raw, 0.0) AS z,
         CASE WHEN z_raw IS NULL THEN 1.0
              ELSE least(1.0, {_erfc_sql('abs(z_raw) / sqrt(2)')}) END AS z_p
  FROM t1),
scored AS (
  SELECT tests.*,
         CASE test WHEN 'ks' THEN ks_p WHEN 'chisquare' THEN chi_p WHEN 'z' THEN z_p
                   WHEN 'wasserstein' THEN normed ELSE distance END AS score
  FROM tests),
judged AS (
  SELECT scored.*,
         CASE WHEN test = 'ks' THEN score <= 0.1 WHEN test IN ('chisquare', 'z') THEN score < 0.1
              ELSE score >= 0.1 END AS drifted,
         CASE WHEN test IN ('ks', 'chisquare', 'z') THEN 0.05 ELSE 0.1 END AS default_threshold
  FROM scored),
verdicts AS (
  SELECT f.file_path, coalesce(count(j.column_name), 0) AS columns_tested,
         coalesce(count(*) FILTER (WHERE j.drifted), 0) AS columns_drifted,
         count(*) FILTER (WHERE j.drifted) / nullif(count(j.column_name), 0)::DOUBLE AS share_drifted
  FROM files f LEFT JOIN judged j ON j.file_path = f.file_path GROUP BY f.file_path),
verdict AS (SELECT *, coalesce(share_drifted >= 0.5, false) AS dataset_drift FROM verdicts)
"""

DRIFT_VALUE_COUNTS_SQL = DRIFT_BASE_SQL + "SELECT file_path, column_name, value, baseline_count, current_count FROM counts"
DRIFT_TEST_SELECTION_SQL = DRIFT_BASE_SQL + "SELECT file_path, column_name, baseline_rows, n_distinct, test FROM judged"
DRIFT_KS_SQL = DRIFT_BASE_SQL + "SELECT file_path, column_name, ks_stat, ks_p AS p_value FROM judged"
DRIFT_WASSERSTEIN_SQL = DRIFT_BASE_SQL + "SELECT file_path, column_name, wasserstein, normed FROM judged"
DRIFT_JENSEN_SHANNON_SQL = DRIFT_BASE_SQL + "SELECT file_path, column_name, distance FROM judged"
DRIFT_CHI_SQUARE_SQL = DRIFT_BASE_SQL + (
    "SELECT file_path, column_name, chi_stat AS stat, chi_p AS p_value FROM judged WHERE n_distinct <= 5"
)
DRIFT_Z_TEST_SQL = DRIFT_BASE_SQL + "SELECT file_path, column_name, z, z_p AS p_value FROM judged WHERE n_distinct <= 2"
DATASET_DRIFT_SQL = DRIFT_BASE_SQL + (
    "SELECT file_path, columns_tested, columns_drifted, share_drifted, dataset_drift FROM verdict"
)
DRIFT_REPORT_SQL = DRIFT_BASE_SQL + """
SELECT j.file_path, j.column_name, j.test, j.score, j.default_threshold AS threshold,
       CASE WHEN j.test = 'ks' THEN j.score <= j.default_threshold
            WHEN j.test IN ('chisquare', 'z') THEN j.score < j.default_threshold
            ELSE j.score >= j.default_threshold END AS drifted
FROM judged j JOIN verdict v ON v.file_path = j.file_path WHERE v.dataset_drift
"""
DRIFT_ALERTS_SQL = DRIFT_BASE_SQL + """
SELECT file_path, columns_drifted, columns_tested, 'Data Drift Detected' AS subject,
       'Data drift has been detected. Please review the report attached.' AS body
FROM verdict WHERE dataset_drift
"""
DRIFT_HISTOGRAMS_SQL = DRIFT_BASE_SQL + """,
ranges AS (SELECT file_path, column_name, min(value) AS lo, max(value) AS hi FROM counts
           GROUP BY ALL HAVING sum(baseline_count) > 0 AND sum(current_count) > 0),
binned AS (
  SELECT k.file_path, k.column_name,
         CASE WHEN r.hi > r.lo THEN least(floor((k.value - r.lo) / ((r.hi - r.lo) / 10)), 9) ELSE 0 END AS bin,
         sum(k.baseline_count) AS bc, sum(k.current_count) AS cc
  FROM counts k JOIN ranges r ON r.file_path = k.file_path AND r.column_name = k.column_name GROUP BY ALL),
skeleton AS (
  SELECT r.*, b.bin FROM ranges r, range(0, 10) b(bin) WHERE b.bin = 0 OR r.hi > r.lo)
SELECT s.file_path, s.column_name, CAST(s.bin AS INTEGER) AS bin,
       CASE WHEN s.hi > s.lo THEN s.lo + s.bin * ((s.hi - s.lo) / 10) ELSE s.lo END AS lower,
       CASE WHEN s.hi > s.lo THEN s.lo + (s.bin + 1) * ((s.hi - s.lo) / 10) ELSE s.lo END AS upper,
       CAST(coalesce(bn.bc, 0) AS BIGINT) AS baseline_count, CAST(coalesce(bn.cc, 0) AS BIGINT) AS current_count
FROM skeleton s LEFT JOIN binned bn
  ON bn.file_path = s.file_path AND bn.column_name = s.column_name AND bn.bin = s.bin
"""

DATA_STABILITY_CHECK_SQL = f"""
WITH b_long AS ({_long('drift_baseline', '')}),
c_long AS ({_long('drift_drops', 'file_path, ')}),
b AS (
  SELECT column_name,
         count(*) FILTER (WHERE value IS NULL OR isnan(value)) / count(*)::DOUBLE AS baseline_null_share,
         min(value) FILTER (WHERE NOT isnan(value)) AS baseline_min,
         max(value) FILTER (WHERE NOT isnan(value)) AS baseline_max
  FROM b_long GROUP BY 1)
SELECT c.file_path, c.column_name, any_value(b.baseline_null_share) AS baseline_null_share,
       count(*) FILTER (WHERE c.value IS NULL OR isnan(c.value)) / count(*)::DOUBLE AS current_null_share,
       any_value(b.baseline_min) AS baseline_min, any_value(b.baseline_max) AS baseline_max,
       count(*) FILTER (WHERE NOT isnan(c.value) AND (c.value < b.baseline_min OR c.value > b.baseline_max))
         / nullif(count(*) FILTER (WHERE NOT isnan(c.value)), 0)::DOUBLE AS out_of_range_share
FROM c_long c JOIN b ON b.column_name = c.column_name
GROUP BY c.file_path, c.column_name
"""

LATEST_DROP_FILE_SQL = """
SELECT * FROM drift_drops
WHERE file_path = (SELECT file_path FROM drift_drops ORDER BY file_mtime DESC, file_path DESC LIMIT 1)
"""
