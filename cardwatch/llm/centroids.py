"""K-means on whole numbers, with the nearest centroid found by a progressive Walsh-Hadamard search.

The transform keeps distances (times its size) and is exact on whole numbers.  Squared differences
of coefficients are added up from coarse to fine.  After the first few, the leading centroid's whole
distance is known; every centroid whose partial sum is already larger is out.  What is left is
summed over all coefficients, so the result is that of a full comparison.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.storage import stored
from cardwatch.llm.vectors import added_up, as_matrix, is_complete, whole_numbers

ROWS_AT_ONCE = 2048
FIRST_COEFFICIENTS = 8


def walsh(vectors: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard coefficients of each row, those with fewer changes of sign first."""
    size = 1 << max(0, vectors.shape[1] - 1).bit_length()
    out = np.zeros((len(vectors) + 1, size), dtype=np.int64)
    out[:-1, :vectors.shape[1]] = vectors
    half = 1
    while half < size:
        pairs = out.reshape(len(out), -1, 2, half)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(out.shape)
        half *= 2
    return out[:-1, _by_sign_changes(size)]


def _by_sign_changes(size: int) -> np.ndarray:
    """Coefficient numbers in order of the changes of sign in their patterns."""
    number = np.arange(size)
    shared = number[:, None] & number[None, :]
    odd = np.zeros_like(shared)
    while shared.any():
        odd ^= shared & 1
        shared = shared >> 1
    return np.argsort((odd[:, 1:] != odd[:, :-1]).sum(axis=1), kind="stable")


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid (the smaller of equals) and the squared distance to it."""
    middle = walsh(centroids)
    size = middle.shape[1]
    found, distance = np.zeros(len(vectors), dtype=np.int32), np.zeros(len(vectors), dtype=np.int64)
    for at in range(0, len(vectors), ROWS_AT_ONCE):
        mine = walsh(vectors[at:at + ROWS_AT_ONCE])
        end = min(FIRST_COEFFICIENTS, size)
        coarse = np.square(mine[:, None, :end] - middle[None, :, :end]).sum(axis=2)
        limit = np.square(mine - middle[coarse.argmin(axis=1)]).sum(axis=1)
        row, centroid = np.nonzero(coarse <= limit[:, None])
        total = coarse[row, centroid]
        while end < size:
            start, end = end, min(2 * end, size)
            total += np.square(mine[row, start:end] - middle[centroid, start:end]).sum(axis=1)
            open_ = total <= limit[row]
            row, centroid, total = row[open_], centroid[open_], total[open_]
        best = np.minimum.reduceat(total, np.searchsorted(row, np.arange(len(mine))))
        wins = np.flatnonzero(total == best[row])
        wins = wins[np.unique(row[wins], return_index=True)[1]]
        found[at:at + len(mine)], distance[at:at + len(mine)] = centroid[wins], best // size
    return found, distance


def _members(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """A row for each centroid: how many vectors are nearest to it, then their sums."""
    total = np.zeros((len(centroids), x.shape[1] + 1), dtype=np.int64)
    cluster = nearest(x, centroids)[0]
    order = np.argsort(cluster, kind="stable")
    present, first = np.unique(cluster[order], return_index=True)
    total[present, 0] = np.diff(np.append(first, len(x)))
    total[present, 1:] = np.add.reduceat(x[order], first, axis=0)
    return total


def fit(points: DataFrame, k: int, rounds: int, seed: int) -> np.ndarray:
    """Centroids after ``rounds`` of assigning ``points`` (vec_id, x) and averaging, as whole numbers.

    They start as the ``k`` points of smallest hash of seed and vec_id (those without vec_id last).
    """
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = points.orderBy(drawn.asc_nulls_last(), "x").limit(k).select("x").collect()
    centroids = np.array([r.x for r in first], dtype=np.int64)
    for _ in range(rounds if first else 0):
        members = added_up(points, np.zeros((len(centroids), centroids.shape[1] + 1), dtype=np.int64),
                           partial(_members, centroids=centroids))
        present = members[:, 0] > 0
        centroids[present] = members[present, 1:] // members[present, :1]
    return centroids


def cluster_vectors(vectors: DataFrame, size: int = 64, k: int = 40, rounds: int = 5, seed: int = 2) -> DataFrame:
    """vec_id, cluster, distance, cluster_inertia, inertia and ``centroid`` for the complete vectors of ``size``.

    Components are counted in steps of 1/256 and may reach 65,536 either way, so that all sums are
    exact.  Vectors that are null, of another size, or hold null or non-finite components are left out.
    Each row counts, repeated ones too; with fewer than ``k`` rows each starts a cluster.
    """
    spark = vectors.sparkSession
    points = stored(vectors.where((F.size("embedding") == size) & is_complete("embedding"))
                    .select("vec_id", whole_numbers("embedding").alias("x")), "whole-vectors")
    centroids = fit(points, k, rounds, seed)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance = nearest(as_matrix(batch.column("x")), centroids)
                yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(cluster), pa.array(distance)],
                                                 ["vec_id", "cluster", "distance"])

    kind = points.schema["vec_id"].dataType.simpleString()
    assigned = stored(points.mapInArrow(assign, f"vec_id {kind}, cluster int, distance long"), "clusters")
    inertia = assigned.groupBy("cluster").agg(F.sum("distance")).collect()
    whole = sum(r[1] for r in inertia)
    report = spark.createDataFrame([(r[0], r[1], whole, centroids[r[0]].tolist()) for r in inertia],
                                   "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(report), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")

