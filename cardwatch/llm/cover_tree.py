"""Near-duplicate vectors by dual traversal of cover trees: all pairs above a cosine, and no others.

On unit vectors a cosine threshold is a distance.  A tree's nodes are nested
balls whose radii halve from level to level.  Two nodes whose centres are
farther apart than their radii and that distance cannot hold a pair and are
dropped together; the others are opened, down to small leaves, where cosines
are computed in double precision.

A label with more vectors than one task should hold is cut, level by level, by
the same rule: its balls are rows of a table, pairs of balls are pruned by a
join, and each surviving pair is one unit of work.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.components import connected_components, local_groups
from cardwatch.llm.grouped import map_sorted_groups
from cardwatch.llm.storage import stored

LEAF = 256
UNIT_ROWS = 8192
CHILDREN = 16
MAX_LEVELS = 12
MARGIN = 1e-6


class Node(NamedTuple):
    centre: np.ndarray
    radius: float
    members: np.ndarray


def root_node(points: np.ndarray) -> Node:
    members = np.arange(len(points))
    return _around(points, points[0], members)


def _around(points: np.ndarray, centre: np.ndarray, members: np.ndarray) -> Node:
    return Node(centre, float(np.sqrt(((points[members] - centre) ** 2).sum(axis=1).max())), members)


def children(points: np.ndarray, node: Node) -> list[Node]:
    """Balls of half the radius around members, and one ball with what lies scattered between them.

    A node whose members are all scattered stays whole; opening it would not help.
    """
    left, out, scattered = node.members, [], []
    while len(left):
        centre = points[left[0]]
        near = ((points[left] - centre) ** 2).sum(axis=1) <= (node.radius / 2) ** 2
        if near.sum() > LEAF // 8:
            out.append(_around(points, centre, left[near]))
            left = left[~near]
        else:
            scattered.append(left[0])
            left = left[1:]
            if len(scattered) >= LEAF and not out:
                return []
    if scattered and out:
        out.append(_around(points, points[scattered[0]], np.array(scattered)))
    return out


def near_pairs(points: np.ndarray, first: Node, second: Node, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index arrays (i, j) of all pairs between two nodes with at least this cosine, i = j excluded.

    With ``first`` and ``second`` the same node, each pair comes in both orders.
    """
    reach = np.sqrt(max(0.0, 2 - 2 * cosine)) + MARGIN
    opened: dict[int, list[Node]] = {}
    todo = [(first, second)]
    while todo:
        a, b = todo.pop()
        if np.sqrt(((a.centre - b.centre) ** 2).sum()) > a.radius + b.radius + reach:
            continue
        larger = a if len(a.members) >= len(b.members) else b
        if len(larger.members) > LEAF and larger.radius > reach / 2:
            if id(larger) not in opened:
                opened[id(larger)] = children(points, larger)
            if parts := opened[id(larger)]:
                if a is b:
                    todo += [(x, y) for x in parts for y in parts]
                else:
                    todo += [(x, b) if larger is a else (a, x) for x in parts]
                continue
        for start in range(0, len(a.members), 1024):
            rows = a.members[start:start + 1024]
            i, j = np.nonzero(points[rows] @ points[b.members].T >= cosine)
            i, j = rows[i], b.members[j]
            yield i[i != j], j[i != j]


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(axis=1))[:, None]


def _links(rows: pa.Table, bounds: np.ndarray, cosine: float) -> pa.Table:
    """Per vector: how many others it is linked with in its unit, and one vector of its group."""
    rep, copies, side = (rows.column(c).to_numpy() for c in ("rep", "copies", "side"))
    data = rows.column("embedding").to_pylist()
    found = [np.zeros((3, 0), dtype=np.int64)]
    for first, last in zip(bounds[:-1], bounds[1:]):
        if last - first < 2:
            continue
        points = _unit(np.array(data[first:last], dtype=np.float64))
        here, weight = side[first:last], copies[first:last]
        links, groups = np.zeros(last - first, dtype=np.int64), np.arange(last - first)
        parts = [_around(points, points[m[0]], m) for s in (0, 1) if len(m := np.flatnonzero(here == s))]
        if not here.any():
            jobs = [(parts[0], parts[0])]
        elif len(parts) == 2:
            jobs = [(parts[0], parts[1])]
        else:
            continue  # the other ball of this pair lost all its vectors to no one: nothing to compare
        for a, b in jobs:
            for i, j in near_pairs(points, a, b, cosine):
                links += np.bincount(i, weights=weight[j], minlength=len(links)).astype(np.int64)
                if a is not b:
                    links += np.bincount(j, weights=weight[i], minlength=len(links)).astype(np.int64)
                groups = local_groups(len(groups), i, j, groups)
        at = np.flatnonzero(links)
        found.append(np.array([rep[first:last][at], links[at], rep[first:last][groups[at]]]))
    return pa.table(dict(zip(["rep", "links", "linked_to"], np.concatenate(found, axis=1))))


def _nearest(points: DataFrame) -> DataFrame:
    """Each point of a large ball moves to the nearest of its ball's new centres."""

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            balls, distances = [], []
            for vector, centres, ball in zip(*(batch.column(c).to_pylist() for c in ("embedding", "centres", "ball"))):
                away = np.sqrt(((_unit(np.array(centres)) - _unit(np.array([vector], dtype=np.float64))) ** 2).sum(axis=1))
                nearest = int(away.argmin())
                balls.append(hash((ball, nearest)))
                distances.append((float(away[nearest]), nearest))
            names = ["rep", "copies", "embedding", "digest"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(balls, pa.int64()), batch.column("ball"),
                 pa.array([d for d, _ in distances], pa.float64()),
                 pa.array([batch.column("centres")[i][n].as_py() for i, (_, n) in enumerate(distances)],
                          pa.list_(pa.float64()))],
                [*names, "ball", "parent", "away", "centre"])

    return points.mapInArrow(move, "rep long, copies long, embedding array<double>, digest long, ball long, "
                                   "parent long, away double, centre array<double>")


def _distance(a: str, b: str) -> F.Column:
    def norm(v: F.Column) -> F.Column:
        return F.sqrt(F.aggregate(v, F.lit(0.0), lambda s, x: s + x * x))

    dot = F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    return F.sqrt(F.greatest(F.lit(0.0), 2 - 2 * dot / (norm(F.col(a)) * norm(F.col(b)))))


def work_units(points: DataFrame, cosine: float, unit_rows: int) -> DataFrame:
    """``points`` with ``unit`` and ``side``: any two within reach of each other meet in one unit."""
    reach = float(np.sqrt(max(0.0, 2 - 2 * cosine)) + MARGIN)
    pairs = points.select(F.col("ball").alias("x"), F.col("ball").alias("y")).distinct()
    for _ in range(MAX_LEVELS):
        large = points.groupBy("ball").count().where(F.col("count") > unit_rows).select("ball")
        if not large.head(1):
            break
        chosen = (points.join(large, "ball").groupBy("ball", F.pmod("digest", F.lit(CHILDREN)).alias("slot"))
                  .agg(F.min_by("embedding", "digest").alias("centre"))
                  .groupBy("ball").agg(F.collect_list("centre").alias("centres")))  # CHILDREN at most
        moved = stored(_nearest(points.join(chosen, "ball")), "balls")
        balls = moved.groupBy("ball").agg(F.first("parent").alias("parent"), F.max("away").alias("radius"),
                                          F.first("centre").alias("centre"))
        kept = points.join(large, "ball", "left_anti")
        down = stored(balls.unionByName(pairs.select(F.col("x").alias("ball")).distinct()
                      .join(large, "ball", "left_anti").select(
                          "ball", F.col("ball").alias("parent"), F.lit(2.0).alias("radius"),
                          F.lit(None).cast("array<double>").alias("centre"))), "ball-tree")
        a, b = (down.select(*(F.col(c).alias(f"{c}_{s}") for c in down.columns)) for s in "ab")
        pairs = stored(
            pairs.join(a, F.col("x") == F.col("parent_a")).join(b, F.col("y") == F.col("parent_b"))
            .where((F.col("x") != F.col("y")) | (F.col("ball_a") <= F.col("ball_b")))
            .where(F.coalesce(_distance("centre_a", "centre_b") <= F.col("radius_a") + F.col("radius_b") + reach,
                              F.lit(True)))
            .select(F.col("ball_a").alias("x"), F.col("ball_b").alias("y")), "ball-pairs")
        points = stored(kept.unionByName(moved.select(*kept.columns)), "points")
    sides = (pairs.select(F.col("x").alias("ball"), F.xxhash64("x", "y").alias("unit"), F.lit(0).alias("side"))
             .unionByName(pairs.where("x <> y").select(
                 F.col("y").alias("ball"), F.xxhash64("x", "y").alias("unit"), F.lit(1).alias("side"))))
    return points.join(sides, "ball")


def near_duplicate_vectors(vectors: DataFrame, cosine: float = 0.98, unit_rows: int = UNIT_ROWS) -> DataFrame:
    """vec_id, n_links, component_id and kept for each row of ``vectors`` (vec_id, embedding, label).

    Vectors of one label and length are linked if their cosine, in double precision, is at least
    ``cosine``.  A row without id or label, or whose vector is null, zero, or holds a null or
    non-finite component, is linked with nothing.  Rows with equal vectors are linked.
    """
    good = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0), F.lit(False)))
    vector = F.col("embedding").cast("array<double>")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("embedding"),
                          F.xxhash64("label", F.size("embedding")).alias("ball"), good.alias("good"))
    keyed = rows.where("good").select("vec_id", "ball", F.xxhash64("embedding").alias("digest"),
                                      F.xxhash64(F.lit(1), "embedding").alias("digest2"), "embedding")
    key = ["ball", "digest", "digest2"]
    distinct = stored(keyed.groupBy(*key).agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies"),
                                              F.first("embedding").alias("embedding")), "vectors")
    units = work_units(distinct.drop("digest2"), cosine, unit_rows)
    links = stored(map_sorted_groups(
        units.select("unit", "side", "rep", "copies", "embedding"), "unit",
        lambda table, bounds: _links(table, bounds, cosine), "rep long, links long, linked_to long"), "vector-links")
    roots = connected_components(links.select(F.col("rep").alias("a"), F.col("linked_to").alias("b")))
    judged = (distinct.drop("embedding").join(links.groupBy("rep").agg(F.sum("links").alias("links")), "rep", "left")
              .join(roots.withColumnRenamed("node", "rep"), "rep", "left")
              .select(*key, F.coalesce("root", "rep").alias("component_id"),
                      (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    found = keyed.drop("embedding").join(judged, key).select("vec_id", "n_links", "component_id")
    rest = rows.where("not good").select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                         F.col("vec_id").alias("component_id"))
    return found.unionByName(rest).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
