"""Distribution drift of dropped files against a fixed baseline sample.

The baseline is counted once.  A file's distinct values are looked up in its running
totals, which are split into value ranges so that no column lands whole in one task
(``cumulative.running_totals``), and one grouped aggregation then yields every statistic:
Kolmogorov–Smirnov, Wasserstein, Jensen–Shannon, chi-square and the two-proportion
z-test.  The test a column gets depends on the baseline size and the column's number of
distinct values.

Only the aligned value counts and the histograms set each baseline value against every file, as they
report them.  They do so by an equi-join on a salt, so the expansion runs in parallel and no
file list passes through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.functions import stats
from cardwatch.operators.cumulative import reuse, running_totals
from cardwatch.schema import DRIFT_COLUMNS

FILE = "file_path"
VERDICT_THRESHOLD = 0.1
# Thresholds the drift report applies per test.
DEFAULT_THRESHOLDS = {"ks": 0.05, "chisquare": 0.05, "z": 0.05, "wasserstein": 0.1, "jensenshannon": 0.1}
SMALL_BASELINE_ROWS = 1000
FEW_VALUES = 5
MIN_SPREAD = 0.001
HISTOGRAM_BINS = 10
ALERT_SUBJECT = "Data Drift Detected"
ALERT_BODY = "Data drift has been detected. Please review the report attached."


def long_values(df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """(keep..., column_name, value) for every non-null, non-NaN value, read as a double."""
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns]
    return (
        df.select(*keep, F.inline(F.array(*pairs)))
        .where(F.col("value").isNotNull() & ~F.isnan("value"))
    )


def aligned_counts(baseline: DataFrame, current: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS) -> DataFrame:
    """(file_path, column_name, value, baseline_count, current_count) for values on either side."""
    salts = int(baseline.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cur = value_counts(current, columns)
    base = (
        long_values(baseline, columns)
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("baseline_count"))
        .withColumn("_salt", F.pmod(F.xxhash64("column_name", "value"), F.lit(salts)))
    )
    fan = current.select(FILE).distinct().select(FILE, F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("_salt"))
    base_per_file = fan.join(base, "_salt").drop("_salt")
    keys = [FILE, "column_name", "value"]
    return cur.join(base_per_file, keys, "full_outer").select(
        *keys,
        F.coalesce("baseline_count", F.lit(0)).cast("long").alias("baseline_count"),
        F.coalesce("current_count", F.lit(0)).cast("long").alias("current_count"),
    )


def _drifted(test: Column, score: Column, threshold: Column) -> Column:
    return (
        F.when(test == "ks", score <= threshold)
        .when(test.isin("chisquare", "z"), score < threshold)
        .otherwise(score >= threshold)
    )


@dataclass(frozen=True)
class BaselineIndex:
    """A baseline sample counted once, in which the values of any number of files are looked up.

    ``counts``: column_name, value, baseline_count, baseline_sum (value times count).
    ``ranks``: the value at each rank of a column's sorted values, and the sum of all up to it.
    ``columns``: one row a column, with its size, sum, highest value and spread.
    """

    rows: int
    counts: DataFrame
    ranks: DataFrame
    columns: DataFrame


def index_baseline(baseline: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS) -> BaselineIndex:
    """Count and sum up ``baseline``; it is a sample, so one row for each of its values is no burden."""
    counts = reuse(
        long_values(baseline, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("baseline_count"))
        .withColumn("baseline_sum", F.col("value") * F.col("baseline_count")))
    totals = running_totals(counts, ["column_name"], "value", ["baseline_count", "baseline_sum"])
    before = F.col("cum_baseline_count") - F.col("baseline_count")
    ranks = totals.select(
        "column_name", F.explode(F.sequence(before + 1, F.col("cum_baseline_count"))).alias("rank"),
        F.col("value").alias("rank_value"), before.alias("_before"),
        (F.col("cum_baseline_sum") - F.col("baseline_sum")).alias("_sum"),
    ).select("column_name", "rank", "rank_value",
             (F.col("_sum") + (F.col("rank") - F.col("_before")) * F.col("rank_value")).alias("rank_sum"))
    spread = long_values(baseline, columns).groupBy("column_name").agg(F.stddev_pop("value").alias("spread"))
    whole = counts.groupBy("column_name").agg(
        F.sum("baseline_count").alias("n"), F.count(F.lit(1)).alias("n_values"), F.sum("baseline_sum").alias("total"),
        F.max(F.struct("value", "baseline_count")).alias("highest")).join(spread, "column_name")
    return BaselineIndex(baseline.count(), counts, reuse(ranks), reuse(whole))


def _looked_up(index: BaselineIndex, values: DataFrame) -> DataFrame:
    """How many baseline values are equal to and at most each of ``values`` (column_name, value), and their sum.

    All files' values are put in order with the baseline's once, however many files hold them.
    """
    asked = values.select("column_name", "value", F.lit(0).cast("long").alias("baseline_count"),
                          F.lit(0.0).alias("baseline_sum"))
    both = index.counts.unionByName(asked).groupBy("column_name", "value").agg(
        F.sum("baseline_count").alias("baseline_count"), F.sum("baseline_sum").alias("baseline_sum"))
    return running_totals(both, ["column_name"], "value", ["baseline_count", "baseline_sum"])


def _area(low: tuple[Column, Column, Column], high: tuple[Column, Column, Column], n: Column) -> Column:
    """The area under the baseline's distribution function between two places (value, count so far, sum so far)."""
    (start, count, total), (end, later_count, later_total) = low, high
    inside = F.when(later_count > count, end * (later_count - count) - (later_total - total)).otherwise(0.0)
    return (end - start) * (count / n) + inside / n


def value_counts(current: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS) -> DataFrame:
    """(file_path, column_name, value, current_count) for the values that each file holds."""
    return long_values(current, columns, [FILE]).groupBy(FILE, "column_name", "value").agg(
        F.count(F.lit(1)).alias("current_count"))


def column_tests(baseline: DataFrame, current: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS) -> DataFrame:
    """:func:`tests_of_counts` for rows that are not counted yet."""
    return tests_of_counts(index_baseline(baseline, columns), value_counts(current, columns))


def tests_of_counts(index: BaselineIndex, current: DataFrame) -> DataFrame:
    """Every statistic of every (file, column) pair with values on both sides; ``current`` is from ``value_counts``.

    Columns: file_path, column_name, n, m, n_distinct, baseline_rows, test,
    ks_stat, ks_p, wasserstein, normed, distance, chi_stat, chi_p, z, z_p,
    score (the chosen test's), drifted (at the verdict threshold 0.1).

    Only a file's own values are walked.  Between two of them its distribution function is flat and the
    baseline's rises, so the largest gap lies at an end and the area between both turns at most
    once, at the baseline value of the file's rank.  Baseline values that a file lacks enter as sums.
    """
    keys = [FILE, "column_name"]
    current = reuse(current)
    sizes = current.groupBy(*keys).agg(F.sum("current_count").alias("m"))
    places = _looked_up(index, current)
    at = F.struct("value", "baseline_count", "cum_baseline_count", "cum_baseline_sum")
    placed = current.join(places, ["column_name", "value"]).select(*keys, at.alias("at"), "current_count")
    walked = (running_totals(placed, keys, "at", ["current_count"], next_col="next").join(sizes, keys)
              .join(F.broadcast(index.columns), "column_name")  # one row a column
              .withColumn("rank", F.expr("(cum_current_count * n + m - 1) div m")).join(index.ranks, ["column_name", "rank"]))
    n, m, here, after = F.col("n"), F.col("m"), F.col("at"), F.col("next")
    count, shared = F.col("current_count"), here["baseline_count"]
    share = F.col("cum_current_count") / m
    gap = F.greatest(F.abs(here["cum_baseline_count"] / n - share),
                     F.abs((here["cum_baseline_count"] - shared) / n - (F.col("cum_current_count") - count) / m))
    start = here["value"], here["cum_baseline_count"], here["cum_baseline_sum"]
    turn = F.col("rank_value"), F.col("rank"), F.col("rank_sum")
    end = (after["value"], after["cum_baseline_count"] - after["baseline_count"],
           after["cum_baseline_sum"] - after["baseline_count"] * after["value"])
    higher = _area(start, end, n) - share * (end[0] - start[0])
    between = (F.when(turn[0] <= start[0], higher).when(turn[0] >= end[0], -higher)
               .otherwise(share * (turn[0] - start[0]) - _area(start, turn, n)
                          + _area(turn, end, n) - share * (end[0] - turn[0])))
    above = F.when(n > start[1], F.col("total") - start[2] - (n - start[1]) * start[0]).otherwise(0.0) / n
    first = (F.col("cum_current_count") == count) & (start[1] > shared)
    below = F.when(first, start[0] * start[1] - start[2]).otherwise(0.0) / n
    p, q = shared / n, count / m
    r = (p + q) / 2.0
    expected = p * m
    sums = walked.groupBy(*keys).agg(
        *[F.first(c).alias(c) for c in ("n", "m", "n_values", "highest", "spread")],
        F.max(gap).alias("ks_stat"),
        F.sum(F.greatest(F.when(after.isNull(), above).otherwise(between), F.lit(0.0)) + below).alias("wasserstein"),
        F.sum(F.when(p > 0, p * F.log(p / r)).otherwise(0.0)).alias("_kl_p"),
        F.sum(q * F.log(q / r)).alias("_kl_q"),
        F.sum(F.when(expected > 0, (count - expected) ** 2 / expected)).alias("_chi"),
        F.sum(shared).alias("_shared"),
        F.count(F.lit(1)).alias("_values"),
        F.count_if(shared > 0).alias("_shared_values"),
        F.max(F.struct(here["value"].alias("value"), shared.alias("baseline_count"), "current_count")).alias("_last"),
    )
    missing = (F.col("n") - F.col("_shared")) / F.col("n")  # share of the baseline whose values the file lacks
    highest = F.struct("highest.value", "highest.baseline_count", F.lit(0).cast("long").alias("current_count"))
    per_group = sums.select(
        *keys, "n", "m", "ks_stat", "wasserstein", "spread", "_kl_q",
        (F.col("n_values") + F.col("_values") - F.col("_shared_values")).alias("n_distinct"),
        (F.col("_kl_p") + missing * F.log(F.lit(2.0))).alias("_kl_p"),
        (F.coalesce("_chi", F.lit(0.0)) + missing * F.col("m")).alias("_chi"),
        (F.col("_values") > F.col("_shared_values")).alias("_unseen"),
        F.greatest("_last", highest).alias("_top"),
    )
    baseline_rows = F.lit(index.rows).cast("long")
    n, m = F.col("n"), F.col("m")
    lam = F.col("ks_stat") * F.sqrt(n * m / (n + m))
    pooled = (F.col("_top.baseline_count") + F.col("_top.current_count")) / (n + m)
    z_raw = (F.col("_top.baseline_count") / n - F.col("_top.current_count") / m) / F.sqrt(
        pooled * (1.0 - pooled) * (1.0 / n + 1.0 / m)
    )
    flat = (pooled <= 0) | (pooled >= 1)
    chi_stat = F.when(~F.col("_unseen"), F.coalesce(F.col("_chi"), F.lit(0.0)))
    test = (
        F.when(baseline_rows <= SMALL_BASELINE_ROWS,
               F.when(F.col("n_distinct") > FEW_VALUES, "ks")
               .when(F.col("n_distinct") >= 3, "chisquare")
               .otherwise("z"))
        .otherwise(F.when(F.col("n_distinct") > FEW_VALUES, "wasserstein").otherwise("jensenshannon"))
    )
    tests = per_group.select(
        FILE,
        "column_name",
        "n",
        "m",
        "n_distinct",
        baseline_rows.alias("baseline_rows"),
        test.alias("test"),
        "ks_stat",
        stats.kolmogorov_q(lam).alias("ks_p"),
        "wasserstein",
        (F.col("wasserstein") / F.greatest(F.coalesce("spread", F.lit(0.0)), F.lit(MIN_SPREAD))).alias("normed"),
        F.sqrt(F.greatest((F.col("_kl_p") + F.col("_kl_q")) / 2.0, F.lit(0.0))).alias("distance"),
        chi_stat.alias("chi_stat"),
        F.when(F.col("_unseen"), F.lit(0.0))
        .otherwise(stats.chi_square_upper(chi_stat, F.col("n_distinct") - 1))
        .alias("chi_p"),
        F.when(flat, F.lit(0.0)).otherwise(z_raw).alias("z"),
        F.when(flat, F.lit(1.0)).otherwise(stats.normal_two_sided(z_raw)).alias("z_p"),
    )
    score = (
        F.when(F.col("test") == "ks", F.col("ks_p"))
        .when(F.col("test") == "chisquare", F.col("chi_p"))
        .when(F.col("test") == "z", F.col("z_p"))
        .when(F.col("test") == "wasserstein", F.col("normed"))
        .otherwise(F.col("distance"))
    )
    return tests.withColumn("score", score).withColumn(
        "drifted", _drifted(F.col("test"), F.col("score"), F.lit(VERDICT_THRESHOLD))
    )


def dataset_verdicts(tests: DataFrame, files: DataFrame, threshold_share: float = 0.5) -> DataFrame:
    """Per file: columns tested and drifted, their share, and the dataset verdict."""
    per_file = tests.groupBy(FILE).agg(
        F.count(F.lit(1)).alias("columns_tested"), F.count_if("drifted").alias("columns_drifted")
    )
    share = F.try_divide(F.col("columns_drifted").cast("double"), F.col("columns_tested"))
    return files.join(per_file, FILE, "left").select(
        FILE,
        F.coalesce("columns_tested", F.lit(0)).cast("long").alias("columns_tested"),
        F.coalesce("columns_drifted", F.lit(0)).cast("long").alias("columns_drifted"),
        share.alias("share_drifted"),
        F.coalesce(share >= threshold_share, F.lit(False)).alias("dataset_drift"),
    )


def default_threshold(test: Column) -> Column:
    expr = None
    for name, value in DEFAULT_THRESHOLDS.items():
        expr = F.when(test == name, F.lit(value)) if expr is None else expr.when(test == name, F.lit(value))
    return expr


def drift_report(tests: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Per-column report of drifted files, judged at each test's default threshold."""
    drifted_files = verdicts.where("dataset_drift").select(FILE)
    threshold = default_threshold(F.col("test"))
    return tests.join(drifted_files, FILE, "left_semi").select(
        FILE, "column_name", "test", "score", threshold.alias("threshold"),
        _drifted(F.col("test"), F.col("score"), threshold).alias("drifted"),
    )


def drift_alerts(verdicts: DataFrame) -> DataFrame:
    """One alert row per drifted file, in place of an alert mail."""
    return verdicts.where("dataset_drift").select(
        FILE, "columns_drifted", "columns_tested",
        F.lit(ALERT_SUBJECT).alias("subject"), F.lit(ALERT_BODY).alias("body"),
    )


def histograms(counts: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Baseline and current counts in equal-width bins over both sides' range, empty bins included."""
    keys = [FILE, "column_name"]
    ranges = counts.groupBy(*keys).agg(
        F.min("value").alias("lo"), F.max("value").alias("hi"),
        F.sum("baseline_count").alias("n"), F.sum("current_count").alias("m"),
    ).where((F.col("n") > 0) & (F.col("m") > 0))
    width = (F.col("hi") - F.col("lo")) / bins
    binned = counts.join(ranges, keys).select(
        *keys,
        F.when(F.col("hi") > F.col("lo"),
               F.least(F.floor((F.col("value") - F.col("lo")) / width), F.lit(bins - 1)))
        .otherwise(F.lit(0)).cast("int").alias("bin"),
        "baseline_count", "current_count",
    ).groupBy(*keys, "bin").agg(
        F.sum("baseline_count").alias("baseline_count"), F.sum("current_count").alias("current_count")
    )
    skeleton = ranges.select(
        *keys, "lo", "hi",
        F.explode(F.sequence(F.lit(0), F.when(F.col("hi") > F.col("lo"), F.lit(bins - 1)).otherwise(F.lit(0))))
        .alias("bin"),
    )
    flat = F.col("hi") <= F.col("lo")
    return skeleton.join(binned, keys + ["bin"], "left").select(
        *keys,
        "bin",
        F.when(flat, F.col("lo")).otherwise(F.col("lo") + F.col("bin") * width).alias("lower"),
        F.when(flat, F.col("lo")).otherwise(F.col("lo") + (F.col("bin") + 1) * width).alias("upper"),
        F.coalesce("baseline_count", F.lit(0)).cast("long").alias("baseline_count"),
        F.coalesce("current_count", F.lit(0)).cast("long").alias("current_count"),
    )


def stability(baseline: DataFrame, current: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS) -> DataFrame:
    """Per (file, column): null shares on both sides, the baseline's range and the share outside it."""
    def with_nulls(df: DataFrame, keep: Sequence[str]) -> DataFrame:
        pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns]
        return df.select(*keep, F.inline(F.array(*pairs)))

    is_missing = F.col("value").isNull() | F.isnan("value")
    base = with_nulls(baseline, []).groupBy("column_name").agg(
        F.try_divide(F.count_if(is_missing).cast("double"), F.count(F.lit(1))).alias("baseline_null_share"),
        F.min(F.when(~is_missing, F.col("value"))).alias("baseline_min"),
        F.max(F.when(~is_missing, F.col("value"))).alias("baseline_max"),
    )
    cur = with_nulls(current, [FILE]).join(F.broadcast(base), "column_name")
    present = ~is_missing
    outside = present & ((F.col("value") < F.col("baseline_min")) | (F.col("value") > F.col("baseline_max")))
    return cur.groupBy(FILE, "column_name").agg(
        F.first("baseline_null_share").alias("baseline_null_share"),
        F.try_divide(F.count_if(is_missing).cast("double"), F.count(F.lit(1))).alias("current_null_share"),
        F.first("baseline_min").alias("baseline_min"),
        F.first("baseline_max").alias("baseline_max"),
        F.try_divide(F.count_if(outside).cast("double"), F.count_if(present)).alias("out_of_range_share"),
    )


def newest_file(drops: DataFrame) -> DataFrame:
    """Rows of the file with the greatest modification time, ties to the greatest path."""
    newest = drops.agg(F.max(F.struct("file_mtime", FILE)).alias("_n")).select(F.col(f"_n.{FILE}")).scalar()
    return drops.where(F.col(FILE) == newest)
