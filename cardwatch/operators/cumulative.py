"""Running totals and exact quantiles that never put a whole group in one task.

A window ``partitionBy(g).orderBy(v)`` sends every row of group ``g`` to one
task; a window with no partition sends the whole table there.  Both break on
large or skewed data.  Here the rows are first dealt out by ranges of (group,
value), as many as their size calls for; the window runs inside each range, and
each range's offset comes from a small table of range totals.  The
inputs are expected to be aggregated already (one row per group and order
value), so a value repeated a billion times is a single row and cannot skew a
range.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def reuse(df: DataFrame) -> DataFrame:
    """Write an aggregated table once to the shared checkpoint folder for several later branches.

    The helpers below read their input three or four times (cut points, ranges,
    range totals); without this each read would rescan and re-shuffle the source.
    """
    from cardwatch.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def _with_group_key(df: DataFrame, group_cols: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if group_cols:
        return df, list(group_cols)
    return df.withColumn("_all", F.lit(0)), ["_all"]


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str],
    next_col: str | None = None,
    descending: bool = False,
) -> DataFrame:
    """Add ``cum_<c>``, the inclusive running sum of each ``c`` in ``sum_cols``.

    ``df`` holds one row per (group, order value) with a non-null order value.
    With ``next_col`` the following order value of the group is added under
    that name (null on the last row).  ``descending`` sums from the largest
    order value down.
    """
    src, groups = _with_group_key(df, group_cols)
    order = F.col(order_col)
    # written once, since the windows and the range totals must see the same ranges
    part = F.spark_partition_id()
    ranged = reuse(src.repartitionByRange(*groups, order_col).withColumn("_rng", -part if descending else part))

    in_range = Window.partitionBy(*groups, "_rng").orderBy(order.desc() if descending else order.asc())
    local = ranged
    for c in sum_cols:
        local = local.withColumn(
            f"_loc_{c}",
            F.sum(c).over(in_range.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
        )
    if next_col:
        local = local.withColumn("_loc_next", F.lead(order).over(in_range))

    first_of_range = F.max(order) if descending else F.min(order)
    totals = ranged.groupBy(*groups, "_rng").agg(
        *[F.sum(c).alias(f"_tot_{c}") for c in sum_cols], first_of_range.alias("_rfirst")
    )
    across = Window.partitionBy(*groups).orderBy("_rng")
    offsets = totals
    for c in sum_cols:
        offsets = offsets.withColumn(
            f"_off_{c}",
            F.coalesce(
                F.sum(f"_tot_{c}").over(across.rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
    offsets = offsets.withColumn("_next_first", F.lead("_rfirst").over(across))
    offsets = offsets.select(
        *[F.col(g).alias(f"_o_{g}") for g in groups],
        F.col("_rng").alias("_o_rng"),
        *[f"_off_{c}" for c in sum_cols],
        "_next_first",
    )
    cond = reduce(
        lambda a, b: a & b,
        [local[g].eqNullSafe(offsets[f"_o_{g}"]) for g in groups] + [local["_rng"] == offsets["_o_rng"]],
    )
    out = local.join(offsets, cond)
    for c in sum_cols:
        out = out.withColumn(f"cum_{c}", F.col(f"_loc_{c}") + F.col(f"_off_{c}"))
    if next_col:
        out = out.withColumn(next_col, F.coalesce(F.col("_loc_next"), F.col("_next_first")))
    drop = ["_rng", "_next_first", "_o_rng", *[f"_o_{g}" for g in groups]]
    drop += [f"_loc_{c}" for c in sum_cols] + [f"_off_{c}" for c in sum_cols]
    if next_col:
        drop.append("_loc_next")
    if not group_cols:
        drop.append("_all")
    return out.drop(*drop)


def exact_quantiles(
    counts: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    count_col: str,
    probs: Sequence[float],
    names: Sequence[str],
) -> DataFrame:
    """Quantiles by linear interpolation at rank p·(n − 1) of the sorted values.

    ``counts`` holds one row per (group, value) with the value's multiplicity.
    Returns one row per group with a column per name; matches pandas'
    ``quantile`` and SQL ``percentile_cont``.
    """
    if not group_cols:
        keyed = counts.withColumn("_all", F.lit(0))
        out = exact_quantiles(keyed, ["_all"], value_col, count_col, probs, names)
        return out.drop("_all")
    counts = reuse(counts)
    cum = running_totals(counts, group_cols, value_col, [count_col])
    sizes = counts.groupBy(*group_cols).agg(F.sum(count_col).alias("_n"))
    ranks = []
    for i, p in enumerate(probs):
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        ranks.append(F.struct(F.lit(2 * i).alias("j"), F.floor(pos).alias("r")))
        ranks.append(F.struct(F.lit(2 * i + 1).alias("j"), F.ceil(pos).alias("r")))
    targets = sizes.select(*group_cols, "_n", F.array(*ranks).alias("_targets"))

    on = list(group_cols)
    hit = cum.join(targets, on=on).select(
        *group_cols,
        F.explode(
            F.filter(
                "_targets",
                lambda t: (t["r"] >= F.col(f"cum_{count_col}") - F.col(count_col))
                & (t["r"] < F.col(f"cum_{count_col}")),
            )
        ).alias("_t"),
        F.col(value_col).cast("double").alias("_v"),
    )
    picked = hit.groupBy(*group_cols).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("_t.j"), F.col("_v")))).alias("_at")
    )
    out = sizes.join(picked, on=on, how="left")
    cols = []
    for i, (p, name) in enumerate(zip(probs, names)):
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        frac = pos - F.floor(pos)
        lo = F.try_element_at("_at", F.lit(2 * i))
        hi = F.try_element_at("_at", F.lit(2 * i + 1))
        cols.append(F.when(F.col("_n") > 0, lo + (hi - lo) * frac).alias(name))
    return out.select(*group_cols, *cols)
