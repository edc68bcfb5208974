"""Clusters and whitening of vectors against direct computation; all vectors are made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from cardwatch.llm import centroids, whitening
from cardwatch.llm.eigen import leading_pairs
from cardwatch.llm.queries import cluster_embeddings, whiten_embeddings

SCHEMA = "vec_id long, embedding array<double>, cluster string"
ODD = [(900, None, "x"), (901, [None] + [1.0] * 7, "x"), (902, [float("nan")] * 8, "x"), (903, [float("inf")] * 8, None)]


def made_up_vectors(n: int, size: int = 8) -> list[list[float]]:
    chance = np.random.default_rng(5)
    rows = chance.normal(size=(n, size)) * np.linspace(1, 3, size) + chance.integers(0, 3, (n, 1))
    return np.vstack([rows, rows[:n // 3], np.repeat(rows[:1], n // 3, axis=0)]).tolist()


def brute_clusters(x: np.ndarray, ids: list[int], k: int, rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    order = sorted(range(len(x)), key=lambda i: (hashlib.sha256(f"2:{ids[i]}".encode()).hexdigest(), x[i].tolist()))
    centre = x[order[:k]].copy()
    for left in range(rounds, -1, -1):
        distance = np.square(x[:, None] - centre[None]).sum(axis=2)
        cluster = distance.argmin(axis=1)
        for c in set(cluster.tolist()) if left else ():
            centre[c] = x[cluster == c].sum(axis=0) // (cluster == c).sum()
    return cluster, distance.min(axis=1), centre


@pytest.mark.parametrize("size", [1, 8, 64])
def test_progressive_search_finds_the_nearest_centroid(size):
    chance = np.random.default_rng(size)
    x, centre = chance.integers(-300, 300, (3000, size)), chance.integers(-300, 300, (41, size))
    centre[7] = centre[3]
    distance = np.square(x[:, None] - centre[None]).sum(axis=2)
    cluster, found = centroids.nearest(x, centre)
    assert (cluster == distance.argmin(axis=1)).all() and (found == distance.min(axis=1)).all()


def test_clusters_equal_plain_k_means(spark):
    vectors = made_up_vectors(120)
    rows = [(i, v, "x") for i, v in enumerate(vectors)] + ODD + [(904, [1.0] * 7, "x")]
    got = centroids.cluster_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), size=8, k=7, rounds=3)
    x = np.floor(256 * np.array(vectors)).astype(np.int64)
    cluster, distance, centre = brute_clusters(x, list(range(len(x))), 7, 3)
    found = {r.vec_id: r for r in got.collect()}
    assert sorted(found) == list(range(len(x)))
    for i, r in found.items():
        assert (r.cluster, r.distance, r.centroid) == (cluster[i], distance[i], centre[cluster[i]].tolist())
        assert r.cluster_inertia == distance[cluster == r.cluster].sum() and r.inertia == distance.sum()
    assert centroids.cluster_vectors(spark.createDataFrame(ODD, SCHEMA), size=8).count() == 0


def test_every_embedding_has_its_cluster(spark, small_dir):
    table = spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()
    x = np.floor(256 * np.array([r.embedding for r in table], dtype=np.float64)).astype(np.int64)
    cluster, distance, centre = brute_clusters(x, [r.vec_id for r in table], 40, 5)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centre]
    got = {(r.vec_id, r.cluster, r.distance, r.centroid_sha256) for r in cluster_embeddings(spark, small_dir).collect()}
    assert got == {(r.vec_id, c, d, digest[c]) for r, c, d in zip(table, cluster, distance)}


@pytest.mark.parametrize("spectrum", [np.linspace(9, 1, 60), np.r_[np.full(5, 3.0), np.zeros(55)], [4.0, 4.0, 1.0], [2.0]])
def test_leading_pairs_reach_double_precision(spectrum):
    basis = np.linalg.qr(np.random.default_rng(1).normal(size=(len(spectrum),) * 2))[0]
    matrix = basis * spectrum @ basis.T
    values, axes = leading_pairs(lambda block: matrix @ block, len(spectrum), 4)
    assert np.allclose(values, spectrum[:4], atol=1e-12)
    assert np.abs(matrix @ axes - axes * values).max() < 1e-12
    assert np.allclose(axes.T @ axes, np.eye(len(values)), atol=1e-13)


def test_whitened_vectors_have_unit_covariance(spark):
    vectors = made_up_vectors(90)
    rows = [(i, v, "x") for i, v in enumerate(vectors)] + ODD + [(905, [1.0, 2.0], "x")]
    got = whitening.whiten_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4), 3).collect()
    x = np.floor(256 * np.array([*vectors, [1, 2, 0, 0, 0, 0, 0, 0]])).astype(np.int64)
    fitted = np.unique(x, axis=0)
    n, total = len(fitted), fitted.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fitted.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    want = (x - total / n) @ axes / np.sqrt(values)
    found = {(r.vec_id, r.component): r for r in got}
    assert len(found) == len(got) == 3 * len(x)
    for c in range(3):
        mine = [found[i if i < len(vectors) else 905, c + 1] for i in range(len(x))]
        sign = np.sign(mine[0].whitened * want[0, c])
        assert np.allclose([r.whitened * sign for r in mine], want[:, c], atol=1e-9)
        assert [r.deviation for r in mine] == np.square(n * x - total).sum(axis=1).tolist()
        assert np.isclose(mine[0].explained, values[c] / values.sum()) and mine[0].n == n and mine[0].identity_error < 1e-9


def test_whitening_without_variance(spark):
    same = [(i, [1.0, 2.0], "x") for i in range(3)]
    for rows in (ODD, same, [(1, [], "x")]):
        assert whitening.whiten_vectors(spark.createDataFrame(rows, SCHEMA)).count() == 0
    line = [(i, [float(i), 0.0], "x") for i in range(5)]
    assert {r.component for r in whitening.whiten_vectors(spark.createDataFrame(line, SCHEMA)).collect()} == {1}


def test_deviations_beyond_a_long_are_null():
    x = np.array([[3, 4], [0, 0]])
    assert whitening.deviations(x, 2, np.array([0, 0])) == [100, 0]
    assert whitening.deviations(x, 2**40, np.array([0, 0])) == [None, 0]


def test_every_embedding_is_whitened(spark, small_dir):
    got = whiten_embeddings(spark, small_dir).toPandas()
    table = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert table.shape == (spark.read.parquet(f"{small_dir}/embeddings.parquet").count(), 4)
    assert np.allclose(np.cov(table.T, bias=True), np.eye(4), atol=1e-9)
