from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from cardwatch.operators import forest, trees
from cardwatch.operators.trees import PROBABILITY, ForestModel


def test_forest_learns_from_weighted_rows_and_answers_the_same_when_reloaded(spark, tmp_path):
    values = np.random.default_rng(3).random((6000, 3))
    # made up for the test: the label depends on two features together, and in a corner on the weights alone
    label = (values[:, 0] > 0.5) ^ (values[:, 1] > 0.5)
    corner = (values[:, :2] < 0.25).all(axis=1)
    label[corner] = np.arange(corner.sum()) % 2 == 0
    rows = spark.createDataFrame(pd.DataFrame(values, columns=["a", "b", "c"]).assign(
        is_fraud=label.astype(int), weight=np.where(corner & label, 9.0, 1.0))).repartition(5)
    model = forest.fit_forest(rows, trees=30, max_depth=6, features=["a", "b", "c"])
    asked = spark.createDataFrame([(0.4, 0.9, 0.5), (0.9, 0.4, 0.5), (0.9, 0.9, 0.5), (0.4, 0.4, 0.5), (0.1, 0.1, 0.5)],
                                  "a double, b double, c double")
    got = [r[PROBABILITY] for r in model.transform(asked).collect()]
    assert min(got[:2]) > 0.9 and max(got[2:4]) < 0.1 and got[4] == pytest.approx(0.9, abs=0.06)
    assert model.getNumTrees == 30 and model.featureImportances[2] < 0.2
    model.save(str(tmp_path / "forest"))
    assert [r[PROBABILITY] for r in ForestModel.load(str(tmp_path / "forest")).transform(asked).collect()] == got


def _checkered(spark):
    values = np.random.default_rng(4).random((6000, 3))  # made up for the test
    label = (values[:, 0] > 0.5) ^ (values[:, 1] > 0.5)
    return spark.createDataFrame(pd.DataFrame(values, columns=["a", "b", "c"]).assign(
        is_fraud=label.astype(int), weight=1.0)).repartition(5)


def test_nodes_split_over_all_blocks_and_nodes_finished_by_one_task_make_one_forest(spark, monkeypatch):
    monkeypatch.setattr(trees, "SMALL", 1000)  # rows; the root and some levels below it have more
    model = forest.fit_forest(_checkered(spark), trees=20, max_depth=8, features=["a", "b", "c"])
    asked = spark.createDataFrame([(0.4, 0.9, 0.5), (0.9, 0.4, 0.5), (0.9, 0.9, 0.5), (0.4, 0.4, 0.5)], "a double, b double, c double")
    got = [r[PROBABILITY] for r in model.transform(asked).collect()]
    assert min(got[:2]) > 0.9 and max(got[2:]) < 0.1
    for _, _, left, _, _ in model.trees:
        inner = left != np.arange(len(left))
        assert sorted([0, *left[inner], *left[inner] + 1]) == list(range(len(left)))  # each node hangs on one other


def test_deeper_trees_take_no_more_jobs_once_nodes_are_small(spark):
    rows = _checkered(spark)
    jobs = []
    for depth in (2, 9):
        spark.sparkContext.setJobGroup(f"depth {depth}", "a forest")
        forest.fit_forest(rows, trees=5, max_depth=depth, features=["a", "b", "c"])
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"depth {depth}")))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[0] == jobs[1]


def test_a_tree_is_the_same_however_its_rows_are_gathered_and_summed(monkeypatch):
    random = np.random.default_rng(5)
    binned, times = random.integers(0, 16, (5000, 4), np.uint8), random.integers(1, 4, 3000).astype(float)  # made up for the test
    label = ((binned[:, 0] > 7) ^ (binned[:, 1] > 4) ^ (random.random(5000) < 0.1)).astype(np.uint8)
    codes, rows = trees._coded(binned, label, 16), np.sort(random.choice(5000, 3000, replace=False))
    grown = []
    for some, sparse in ((65_536, 10**9), (100, 2)):  # all at once where they lie; in pieces and brought together
        monkeypatch.setattr(trees, "ROWS_AT_ONCE", some)
        monkeypatch.setattr(trees, "SPARSE", sparse)
        grown.append(trees._grown(codes, rows, times, 7, 16, np.random.default_rng(6)))
    for name in trees.GROWN:
        assert (getattr(grown[0], name) == getattr(grown[1], name)).all()
    assert len(grown[0].left) > 30 and grown[0].weights[0].sum() == times.sum()
