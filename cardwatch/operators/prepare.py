"""Preparing imbalanced training data: signature checks, stratified split, neighbours, SMOTE.

Everything is distributed: the split ranks rows only inside the one hash
bucket per class where the test quota ends, the neighbour search compares
each minority row only with cells of rows that can hold a closer one, and
synthetic rows are made from a minority row that has its neighbours with it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.operators.cumulative import reuse, running_totals
from cardwatch.schema import LABEL, MODEL_FEATURES

TEST_SHARE = 0.2
SPLIT_SEED = 42
SMOTE_SEED = 50
NEIGHBOURS = 5
CELL_ROWS = 8192
DISTANCES = 4_000_000  # held at a time
MEETING = 24
DESCENT_ROUNDS = 12
SETTLED = 0.01  # share of points whose nearest neighbours may still change when the descent ends
FOUND = "_id long, nid long, dist double"


# --------------------------------------------------------------------------- signature

def _bad_value(df: DataFrame, c: str) -> Column:
    col = F.col(c)
    if df.schema[c].dataType.simpleString() in ("double", "float"):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def failed_columns(df: DataFrame, features: Sequence[str] = MODEL_FEATURES, label: str = LABEL) -> Column:
    """Names of the columns that break the model signature, in model order."""
    flags = [F.when(_bad_value(df, c), F.lit(c)) for c in features]
    flags.append(F.when(~F.coalesce(F.col(label).isin(0, 1), F.lit(False)), F.lit(label)))
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def signature_failures(df: DataFrame, key: str = "row_id") -> DataFrame:
    failed = df.select(key, "trans_num", failed_columns(df).alias("failed"))
    return failed.where(F.size("failed") > 0)


def model_rows(df: DataFrame, features: Sequence[str] = MODEL_FEATURES, label: str = LABEL) -> DataFrame:
    """Rows that satisfy the signature: all features present and a 0/1 label."""
    ok = F.coalesce(F.col(label).isin(0, 1), F.lit(False))
    for c in features:
        ok = ok & ~_bad_value(df, c)
    return df.where(ok)


# --------------------------------------------------------------------------- split

def split_order(key: Column, seed: int) -> Column:
    """A seeded, repeatable order of rows: the md5 of 'seed:key' in hex."""
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def stratified_split(df: DataFrame, key: str = "row_id", label: str = LABEL,
                     test_share: float = TEST_SHARE, seed: int = SPLIT_SEED,
                     prefix_chars: int = 4) -> DataFrame:
    """Add ``split`` ('train' or 'test') with exact per-class test quotas.

    The test split has T = ceil(share · m) rows; class c gets floor(T·n_c/m)
    plus one if it is among the classes with the largest remainders (ties to
    the smaller label; a null label is its own class, ordered last).  Within a
    class the rows first in ``split_order`` are chosen, which depends only on
    the seed and the (unique) key.  Rows are counted in buckets by the first
    hex characters of that order, and only the one bucket where the quota ends
    is ranked, to find the class's last test row; all rows are then compared
    with that one.  With four characters a class has at most 65,536 buckets, so the
    table and the window of bucket counts stay small, while the ranked bucket
    holds only such a part of the class.
    """
    order = F.struct(split_order(F.col(key), seed).alias("h"), F.col(key).alias("k"))
    ordered = df.select(F.col(label).alias("_label"), order.alias("_order")).withColumn(
        "_bucket", F.substring("_order.h", 1, prefix_chars))
    buckets = reuse(ordered.groupBy("_label", "_bucket").agg(F.count(F.lit(1)).alias("_cnt")))
    classes = buckets.groupBy("_label").agg(F.sum("_cnt").alias("_n"))
    m = classes.agg(F.sum("_n")).scalar().cast("decimal(38,0)")
    total_test = F.ceil(F.lit(test_share).cast("decimal(38,10)") * m).cast("decimal(38,0)")
    share = F.col("_n").cast("decimal(38,0)") * total_test
    whole = F.floor(share / m)
    # the class table has one row per label, so windows over it are cheap
    by_remainder = Window.orderBy(F.desc("_rest"), F.asc_nulls_last("_label"))
    quotas = (
        classes.withColumn("_base", whole.cast("long"))
        .withColumn("_rest", share - whole * m)
        .withColumn("_left", (total_test - F.sum("_base").over(Window.partitionBy())).cast("long"))
        .withColumn("_quota", F.col("_base") + (F.row_number().over(by_remainder) <= F.col("_left")).cast("long"))
        .select(F.col("_label").alias("_ql"), "_quota")
    )
    # at most 16^prefix_chars buckets per class whatever the data size, so a window per class is bounded
    upto = Window.partitionBy("_label").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = buckets.withColumn("_through", F.sum("_cnt").over(upto))
    rank = F.col("_quota") - F.col("_through") + F.col("_cnt")
    ends = (
        cum.join(F.broadcast(quotas), F.col("_label").eqNullSafe(F.col("_ql")))
        .where(F.col("_through") >= F.col("_quota"))
        .groupBy("_ql").agg(F.min(F.struct("_bucket", rank.alias("rank"))).alias("_end"))
    )
    in_class = Window.partitionBy("_label").orderBy("_order")
    last = reuse(
        ordered.join(F.broadcast(ends), F.col("_label").eqNullSafe(F.col("_ql")) & (F.col("_bucket") == F.col("_end._bucket")))
        .withColumn("_place", F.row_number().over(in_class))
        .where(F.col("_place") == F.col("_end.rank"))
        .select("_label", F.col("_order").alias("_last"))
    )
    return (
        df.join(F.broadcast(last), F.col(label).eqNullSafe(F.col("_label")), "left")  # one row per class
        .withColumn("split", F.when(order <= F.col("_last"), "test").otherwise("train"))
        .drop("_label", "_last")
    )


# --------------------------------------------------------------------------- neighbours

def _rank_by(df: DataFrame, order_col: str, key: str) -> DataFrame:
    """Add ``_rank`` (1 upward) by (order_col, key) without a global window."""
    per_value = df.groupBy(order_col).agg(F.count(F.lit(1)).alias("_c"))
    cum = running_totals(per_value, [], order_col, ["_c"]).select(
        order_col, (F.col("cum__c") - F.col("_c")).alias("_before")
    )
    within = Window.partitionBy(order_col).orderBy(key)
    return df.join(cum, order_col).withColumn("_rank", F.col("_before") + F.row_number().over(within)).drop("_before")


def _distance(a: str, b: str) -> Column:
    diffs = F.zip_with(F.col(a), F.col(b), lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(diffs, F.lit(0.0), lambda acc, v: acc + v))


def _cells(points: DataFrame, dim: int, cell_rows: int) -> DataFrame:
    """Add ``_cell``: points are halved along their widest feature until no cell has over ``cell_rows``.

    Cells are numbered as in a binary tree, the halves of cell c being 2c and 2c + 1.
    """
    points = points.withColumn("_cell", F.lit(1).cast("long"))
    x = [F.col("_vec")[i] for i in range(dim)]
    sides = [F.struct((F.max(c) - F.min(c)).alias("width"), F.lit(i).alias("dim"), F.max(c).alias("high"),
                      F.percentile_approx(c, 0.5).alias("middle")) for i, c in enumerate(x)]
    while True:
        cuts = reuse(points.groupBy("_cell").agg(F.count("*").alias("_n"), F.array(*sides).alias("_sides"))
                     .where(F.col("_n") > cell_rows).select("_cell", F.array_max("_sides").alias("_cut"))
                     .where("_cut.width > 0"))  # equal points stay together
        if cuts.isEmpty():
            return points
        value = F.get("_vec", F.col("_cut.dim"))
        upper = (value > F.col("_cut.middle")) | (value == F.col("_cut.high"))
        half = F.col("_cell") * 2 + upper.cast("long")
        points = reuse(points.join(cuts, "_cell", "left").withColumn(
            "_cell", F.when(F.col("_cut").isNull(), F.col("_cell")).otherwise(half)).drop("_cut"))


def _closest(queries: pd.DataFrame, targets: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k nearest targets of each query, ties to the smaller id."""
    targets = targets.sort_values("_id")
    ids, target_ids = queries["_id"].to_numpy(), targets["_id"].to_numpy()
    if not len(ids) or not len(target_ids):
        return pd.DataFrame({"_id": ids[:0], "nid": ids[:0], "dist": np.zeros(0)})
    a, b = np.stack(queries["_vec"]), np.stack(targets["_vec"])
    found = []
    step = max(1, DISTANCES // len(b))
    for at in range(0, len(a), step):
        some = a[at:at + step]
        distances = np.zeros((len(some), len(b)))
        for i in range(a.shape[1]):
            distances += (some[:, i, None] - b[None, :, i]) ** 2
        distances = np.sqrt(distances)
        distances[ids[at:at + step, None] == target_ids] = np.inf
        limit = np.partition(distances, min(k, len(b)) - 1, axis=1)[:, min(k, len(b)) - 1]
        row, place = np.nonzero((distances <= limit[:, None]) & np.isfinite(distances))
        near = distances[row, place]
        order = np.lexsort((place, near, row))
        row, place, near = row[order], place[order], near[order]
        first = np.arange(len(row)) - np.searchsorted(row, row) < k
        found.append(pd.DataFrame({"_id": ids[at + row[first]], "nid": target_ids[place[first]], "dist": near[first]}))
    return pd.concat(found)


def _gap(dim: int, low: str, high: str, other_low: str, other_high: str) -> Column:
    """Distance between two boxes, given as arrays of their lowest and highest values."""
    sides = [F.greatest(F.lit(0.0), F.col(low)[i] - F.col(other_high)[i], F.col(other_low)[i] - F.col(high)[i])
             for i in range(dim)]
    return F.sqrt(sum((s * s for s in sides), F.lit(0.0)))


def _visits(points: DataFrame, dim: int) -> DataFrame:
    """Pairs (a, b) of different cells where b's box (low, high) is within reach of some point of a."""
    def box(low: list[Column], high: list[Column]) -> list[Column]:
        return [F.array(*map(F.min, low)).alias("low"), F.array(*map(F.max, high)).alias("high")]

    x = [F.col("_vec")[i] for i in range(dim)]
    leaves = reuse(points.groupBy("_cell").agg(*box(x, x), F.max("_reach").alias("reach")))
    up = F.filter(F.transform(F.sequence(F.lit(0), F.lit(62)), lambda i: F.call_function("shiftright", F.col("_cell"), i)),
                  lambda c: c > 0)
    tree = reuse(leaves.select("_cell", "low", "high", F.explode(up).alias("b")).groupBy("b").agg(
        *box([F.col("low")[i] for i in range(dim)], [F.col("high")[i] for i in range(dim)]),
        F.max(F.col("_cell") == F.col("b")).alias("leaf")))
    pairs = leaves.select(F.col("_cell").alias("a"), F.col("low").alias("a_low"), F.col("high").alias("a_high"),
                          "reach", F.lit(1).cast("long").alias("b"))
    found = None
    while True:
        pairs = reuse(pairs.join(tree, "b").where(_gap(dim, "a_low", "a_high", "low", "high") <= F.col("reach")))
        ended = pairs.where("leaf and a <> b").select("a", "b", "low", "high")
        found = ended if found is None else found.unionByName(ended)
        pairs = pairs.where("not leaf").drop("low", "high", "leaf")
        if pairs.isEmpty():
            return found
        pairs = pairs.withColumn("b", F.explode(F.array(F.col("b") * 2, F.col("b") * 2 + 1)))


Search = Callable[[DataFrame, int, int, int], DataFrame]


def _own_cells(points: DataFrame, dim: int, k: int, cell_rows: int) -> tuple[DataFrame, DataFrame]:
    """The points with their cells, and the k nearest neighbours of each within its cell."""
    cells = _cells(points, dim, cell_rows)
    return cells, reuse(cells.groupBy("_cell").applyInPandas(lambda part: _closest(part, part, k), FOUND))


def _by_cells(points: DataFrame, dim: int, k: int, cell_rows: int) -> DataFrame:
    """Pairs (_id, nid, dist) that hold the k nearest neighbours of every point."""
    cells, near = _own_cells(points, dim, k, cell_rows)
    if cells.where("_cell > 1").isEmpty():
        return near
    reach = near.groupBy("_id").agg(F.when(F.count("*") == k, F.max("dist") * (1 + 1e-9)).alias("_reach"))
    reaching = reuse(cells.join(reach, "_id", "left").fillna(float("inf"), ["_reach"]))
    visits = reuse(_visits(reaching, dim))
    visitors = (reaching.join(visits, reaching["_cell"] == visits["a"])
                .where(_gap(dim, "_vec", "_vec", "low", "high") <= F.col("_reach"))
                .select("a", "b", "_id", "_vec", F.lit(True).alias("visits")))
    hosts = reaching.join(visits, reaching["_cell"] == visits["b"]).select(
        "a", "b", "_id", "_vec", F.lit(False).alias("visits"))
    return near.unionByName(visitors.unionByName(hosts).groupBy("a", "b").applyInPandas(
        lambda part: _closest(part[part["visits"]], part[~part["visits"]], k), FOUND))


def _turned(dim: int) -> Column:
    """``_vec`` in axes of another direction, which keeps distances."""
    axes = np.linalg.qr(np.random.default_rng(7).normal(size=(dim, dim)))[0]
    return F.array(*[sum((F.col("_vec")[j] * float(axes[j, i]) for j in range(dim)), F.lit(0.0)) for i in range(dim)])


def _shortest(pairs: DataFrame, size: int) -> DataFrame:
    """(_id, near): up to ``size`` different neighbours of each point, as (dist, nid) in order."""
    return pairs.groupBy("_id").agg(F.slice(F.array_sort(F.collect_set(F.struct("dist", "nid"))), 1, size).alias("near"))


def _meetings(dim: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compares all members that meet at a point; a pair is new to a member if it is shorter than its ``reach``."""

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 500) for b in batches for at in range(0, b.num_rows, 500)):
            lists = batch.column("members")
            sizes = np.diff(lists.offsets.to_numpy())
            members = lists.flatten()
            row = np.repeat(np.arange(len(sizes)), sizes)
            place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            shape = len(sizes), int(sizes.max(initial=1))
            ids, reach = np.full(shape, -1, dtype=np.int64), np.full(shape, -1.0)
            at = np.zeros((*shape, dim))
            ids[row, place] = members.field("_id").to_numpy()
            reach[row, place] = members.field("reach").to_numpy()
            at[row, place] = members.field("_vec").flatten().to_numpy().reshape(-1, dim)
            distance = np.zeros((*shape, shape[1]))
            for i in range(dim):
                distance += (at[:, :, None, i] - at[:, None, :, i]) ** 2
            distance = np.sqrt(distance)
            new = (distance < reach[:, :, None]) & (ids[:, None, :] >= 0) & (ids[:, :, None] != ids[:, None, :])
            row, one, other = np.nonzero(new)
            yield pa.RecordBatch.from_arrays([pa.array(ids[row, one]), pa.array(ids[row, other]),
                                              pa.array(distance[row, one, other])], ["_id", "nid", "dist"])

    return meet


def _by_descent(points: DataFrame, dim: int, k: int, cell_rows: int) -> DataFrame:
    """Pairs (_id, nid, dist) that hold most of the k nearest neighbours, by NN-descent.

    Two cuts into cells in different directions give each point a first list.  Then the neighbours of
    each point, and the points that have it as theirs, are compared with one another, which
    improves their lists, until few change.  A point brings at most ``MEETING`` members together, so its
    share of the work doesn't grow with the number of points.
    """
    size = 2 * k + 2
    cells, near = _own_cells(points, dim, size, cell_rows)
    if cells.where("_cell > 1").isEmpty():
        return near
    turned = _own_cells(points.withColumn("_vec", _turned(dim)), dim, size, cell_rows)[1]
    plain = turned.join(points.select("_id", F.col("_vec").alias("_a")), "_id").join(
        points.select(F.col("_id").alias("nid"), F.col("_vec").alias("_b")), "nid")
    lists = reuse(_shortest(near.unionByName(plain.select("_id", "nid", _distance("_a", "_b").alias("dist"))), size))
    n = points.count()
    for _ in range(DESCENT_ROUNDS):
        pairs = lists.select("_id", F.inline("near"))
        known = lists.join(points, "_id").select(
            "_id", "_vec", F.when(F.size("near") == size, F.element_at("near", -1)["dist"]).otherwise(float("inf")).alias("reach"))
        both = pairs.select(F.col("_id").alias("at"), F.col("nid").alias("_id"), "dist").unionByName(
            pairs.select(F.col("nid").alias("at"), "_id", "dist"))
        members = both.distinct().join(known, "_id").groupBy("at").agg(
            F.slice(F.array_sort(F.collect_list(F.struct("dist", "_id", "reach", "_vec"))), 1, MEETING).alias("members"))
        found = members.select("members").mapInArrow(_meetings(dim), FOUND)
        better = reuse(_shortest(pairs.unionByName(found), size))
        changed = better.join(lists.select("_id", F.col("near").alias("before")), "_id").where(
            F.slice("near", 1, k) != F.slice("before", 1, k)).count()
        lists = better
        if changed <= SETTLED * n:
            break
    return lists.select("_id", F.inline("near")).select("_id", "nid", "dist")


def exact_neighbours(points: DataFrame, key: str = "row_id", vec: str = "_vec", k: int = NEIGHBOURS,
                     cell_rows: int = CELL_ROWS, search: Search = _by_cells) -> DataFrame:
    """The k nearest other points of every point by Euclidean distance.

    ``points`` holds (key, vec) with ``vec`` an array of doubles.  Points are
    cut into cells of at most ``cell_rows``.  Each point is compared with its own
    cell first; after that, only with cells whose bounding box is no farther
    away than its k-th neighbour so far.  Ties go to the smaller neighbour key.
    Of equal points, the k + 1 with the smallest keys stand for all.
    Returns (row_id, rank, neighbour_row_id, distance).
    """
    everyone = reuse(points.select(F.col(key).cast("long").alias("_id"), F.col(vec).alias("_vec")))
    first = everyone.select(F.size("_vec")).head()
    if first is None:
        return points.sparkSession.createDataFrame([], "row_id long, rank int, neighbour_row_id long, distance double")
    place = F.row_number().over(Window.partitionBy("_vec").orderBy("_id"))
    heads = reuse(everyone.withColumn("_place", place).where(F.col("_place") <= k + 1))
    near = search(heads.select("_id", "_vec"), first[0], k, cell_rows)
    rank = F.row_number().over(Window.partitionBy("_id").orderBy("dist", "nid"))
    best = near.withColumn("rank", rank).where(F.col("rank") <= k).select("_id", "rank", "nid", "dist")
    last = heads.where(F.col("_place") == k + 1).select("_vec", F.col("_id").alias("_last"))
    copied = heads.where(F.col("_place") <= k).select("_vec", F.col("_place").alias("rank"), F.col("_id").alias("nid"))
    others = everyone.join(last, "_vec").where(F.col("_id") > F.col("_last")).join(copied, "_vec").select(
        "_id", "rank", "nid", F.lit(0.0).alias("dist"))
    return best.unionByName(others).select(
        F.col("_id").alias("row_id"), "rank", F.col("nid").alias("neighbour_row_id"), F.col("dist").alias("distance"))


def approx_neighbours(points: DataFrame, key: str = "row_id", vec: str = "_vec", k: int = NEIGHBOURS,
                      cell_rows: int = CELL_ROWS) -> DataFrame:
    """Most of the k nearest neighbours of every point, by NN-descent instead of visits to other cells.

    The work for each point stays about the same however many there are.  Up to ``cell_rows`` points the
    result is exact.
    """
    return exact_neighbours(points, key, vec, k, cell_rows, search=_by_descent)


def feature_vector(features: Sequence[str] = MODEL_FEATURES) -> Column:
    return F.array(*[F.col(c).cast("double") for c in features])


# --------------------------------------------------------------------------- oversampling

def _unit(seed: int, n: Column, salt: str) -> Column:
    """A repeatable number in [0, 1) from (seed, n, salt)."""
    h = F.xxhash64(F.lit(seed), n, F.lit(salt))
    return F.pmod(h, F.lit(2**53)).cast("double") / float(2**53)


def smote(scaled: DataFrame, neighbours: DataFrame, n_new: int, key: str = "row_id",
          features: Sequence[str] = MODEL_FEATURES, seed: int = SMOTE_SEED) -> DataFrame:
    """``n_new`` synthetic minority rows, each between a minority row and one of its neighbours.

    The minority rows take turns as base row.  Synthetic row s takes its
    neighbour and gap from hashes of (seed, s), so reruns and retries give the
    same rows.  Only tables of the minority's size are joined.
    """
    spark = scaled.sparkSession
    columns = "synthetic_id long, base_row_id long, neighbour_row_id long, gap double, " + ", ".join(
        f"{c} double" for c in features
    )
    if n_new <= 0:
        return spark.createDataFrame([], columns)
    points = reuse(scaled.select(F.col(key).alias("base_row_id"), F.struct(*features).alias("_base")))
    n_min = points.count()
    if n_min < 2:
        raise ValueError("oversampling needs at least two minority rows")
    near = neighbours.join(points.select(F.col("base_row_id").alias("neighbour_row_id"), F.col("_base").alias("at")),
                           "neighbour_row_id")
    parents = (
        _rank_by(points, "base_row_id", "base_row_id")
        .join(near.groupBy(F.col("row_id").alias("base_row_id"))
              .agg(F.array_sort(F.collect_list(F.struct("rank", "neighbour_row_id", "at"))).alias("_near")), "base_row_id")
        .repartition(spark.sparkContext.defaultParallelism, "_rank")  # few rows make many
    )
    s = F.col("synthetic_id")
    turns = F.when(F.col("_rank") <= n_new, F.sequence(F.col("_rank"), F.lit(n_new).cast("long"), F.lit(n_min).cast("long")))
    pick = F.floor(_unit(seed, s, "neighbour") * F.size("_near")).cast("int")
    return (
        parents.withColumn("synthetic_id", F.explode(turns))
        .select("synthetic_id", "base_row_id", "_base", F.get("_near", pick).alias("_to"), _unit(seed, s, "gap").alias("gap"))
        .select("synthetic_id", "base_row_id", F.col("_to.neighbour_row_id").alias("neighbour_row_id"), "gap",
                *[(F.col(f"_base.{c}") + F.col("gap") * (F.col(f"_to.at.{c}") - F.col(f"_base.{c}"))).alias(c)
                  for c in features])
    )


def class_weights(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Balanced weights n / (classes × n_c) for labels 0 and 1."""
    counts = df.where(F.col(label).isin(0, 1)).groupBy(label).agg(F.count(F.lit(1)).alias("n_rows"))
    n = counts.agg(F.sum("n_rows")).scalar()
    k = counts.agg(F.count(F.lit(1))).scalar()
    return counts.select(label, "n_rows", (n / (k * F.col("n_rows"))).cast("double").alias("weight"))
