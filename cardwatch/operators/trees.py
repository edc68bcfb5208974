"""A random forest that grows all its trees together.

Every feature is cut into bins once, and the rows are kept as blocks of bytes.  If a task can hold them all, it gets a
copy and grows some of the trees.  Of a larger table, a node with many rows is split by a pass over all blocks: tasks add up the class weights in each bin of the large nodes, one tree after the
other, so that the sums of a tree stay in the processor's cache.  The sums of a tree then meet in one task, which picks
the best split of each node.  Once a node has few enough rows for a task, they are brought together, and
everything below it is grown there.  Only the trees themselves reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.operators.cumulative import reuse

PROBABILITY = "_forest_probability"
BLOCKS_A_TASK = 200  # a block is an Arrow batch, by default of 10,000 rows
ROWS_AT_ONCE = 65_536
SMALL = 20_000_000  # rows; of fewer, every task that grows trees gets a copy
SMALL_NODE = 0.1  # of so many rows; a smaller node of a larger table is finished by one task
SPARSE = 8  # rows are brought together when a node has only one of so many
TASK_ROWS = 10_000_000  # that a task gets for all its small nodes
LEAF = 255  # no bin lies above it
NODES = ("tree int, feature array<int>, threshold array<double>, left array<int>, probability array<double>, "
         "gain array<double>")
GROWN = {"gain": np.float64, "feature": np.int64, "cut": np.uint8, "left": np.int64, "weights": np.float64}
Batches = Iterator[pa.RecordBatch]


@dataclass
class Tree:
    """Nodes of a growing tree; a right child follows the left one, and a leaf has itself as left child."""

    gain: np.ndarray  # what the splits by each feature gained
    feature: np.ndarray
    cut: np.ndarray  # rows in bins above it go right
    left: np.ndarray
    weights: np.ndarray  # of both classes
    open: np.ndarray  # nodes that may still split
    choice: np.ndarray  # the features by which each of them may
    small: np.ndarray  # nodes that tasks finish
    levels: np.ndarray  # how deep each of them may grow

    @classmethod
    def root(cls, features: int) -> Tree:
        one = np.zeros(1, np.int64)
        return cls(np.zeros(features), one, np.array([LEAF], np.uint8), one, np.zeros((1, 2)), one, one[:, None],
                   one[:0], one[:0])

    def choose(self, random: np.random.Generator) -> None:
        """Draw the features by which each open node may split."""
        features = len(self.gain)
        order = random.random((len(self.open), features)).argsort(axis=1)
        self.choice = order[:, :int(np.ceil(np.sqrt(features)))]

    def grow(self, best: np.ndarray, last: bool) -> None:
        """Split open nodes as ``best`` says: gain, feature, bin, both weights, both weights on the left."""
        self.weights[self.open] = best[:, 3:5]
        splits = best[:, 0] > 1e-12 * best[:, 3:5].sum(axis=1)
        nodes, best = self.open[splits], best[splits]
        new = np.arange(len(self.left), len(self.left) + 2 * len(nodes))
        below = np.stack([best[:, 5:7], best[:, 3:5] - best[:, 5:7]], axis=1).reshape(-1, 2)
        np.add.at(self.gain, best[:, 1].astype(int), best[:, 0])
        self.feature = np.append(self.feature, np.zeros_like(new))
        self.cut = np.append(self.cut, np.full(len(new), LEAF, np.uint8))
        self.left = np.append(self.left, new)
        self.feature[nodes], self.cut[nodes], self.left[nodes] = best[:, 1], best[:, 2], new[::2]
        self.weights = np.concatenate([self.weights, below])
        self.open = new[:0] if last else new[below.min(axis=1) > 0]

    def set_aside(self, share: float, levels: int) -> None:
        """Leave open nodes with at most ``share`` of the weight to tasks, which may add ``levels`` levels."""
        small = self.weights[self.open].sum(axis=1) <= share * self.weights[0].sum()
        self.small = np.append(self.small, self.open[small])
        self.levels = np.append(self.levels, np.full(small.sum(), levels))
        self.open = self.open[~small]

    def graft(self, node: int, below: dict[str, np.ndarray]) -> None:
        """Put a tree, given by its arrays in ``GROWN``, in the place of a leaf."""
        place = np.append(node, np.arange(len(self.left), len(self.left) + len(below["left"]) - 1))
        self.gain = self.gain + below["gain"]
        for name, new in (("feature", below["feature"]), ("cut", below["cut"]), ("left", place[below["left"]]),
                          ("weights", below["weights"].reshape(-1, 2))):
            grown = np.concatenate([getattr(self, name), new[1:]])
            grown[node] = new[0]
            setattr(self, name, grown)


def _binned(cuts: list[np.ndarray]) -> Callable[[Batches], Batches]:
    """A block from each batch of the features, the label and the weight."""

    def run(batches: Batches) -> Batches:
        for batch in batches:
            *features, label, weight = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            bins = np.stack([np.searchsorted(c, x) for c, x in zip(cuts, features)], axis=1)
            parts = bins.astype(np.uint8), label.astype(np.uint8), weight.astype(np.float64)
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in parts], ["bins", "label", "weight"])

    return run


def _times_drawn() -> np.ndarray:
    """How often a bootstrap sample has a row (Poisson with mean 1), for each 16-bit random number."""
    shares = np.exp(-1) / np.cumprod([1, 1, 2, 3, 4, 5, 6, 7])
    return np.searchsorted(np.cumsum(shares), (np.arange(65536) + 0.5) / 65536).astype(np.uint8)


def _drawn(batches: Batches, trees: list[Tree], nodes: Callable[[Tree], np.ndarray], depth: int, seed: int) -> Iterator[tuple]:
    """A task's rows in each tree's bootstrap sample that lie in its ``nodes``, some at a time.

    Yields the tree's number, whether these are its last rows, their place among the nodes, bins, start in the bins,
    label, and weight times how often they were drawn.
    """
    blocks = [block for batch in batches for block in batch.to_pylist()]
    if not blocks:
        return
    binned, label, weight = (np.frombuffer(b"".join(b[c] for b in blocks), kind) for c, kind in (
        ("bins", np.uint8), ("label", np.uint8), ("weight", np.float64)))
    drawn = _times_drawn()
    for number, tree in enumerate(trees):
        wanted = nodes(tree)
        if not len(wanted):
            continue
        place = np.full(len(tree.left), -1)
        place[wanted] = np.arange(len(wanted))
        random = np.random.default_rng([seed, number, blocks[0]["block"]])
        times = drawn.take(np.frombuffer(random.bytes(2 * len(label)), np.uint16))
        for at in range(0, len(label), ROWS_AT_ONCE):
            rows = at + np.flatnonzero(times[at:at + ROWS_AT_ONCE])
            start, node = rows * len(tree.gain), np.zeros(len(rows), np.int64)
            for _ in range(depth):
                node = tree.left.take(node) + (binned.take(start + tree.feature.take(node)) > tree.cut.take(node))
            node = place.take(node)
            still = np.flatnonzero(node >= 0)
            if len(still) < len(node):
                rows, start, node = rows.take(still), start.take(still), node.take(still)
            yield (number, at + ROWS_AT_ONCE >= len(label), node, binned, start, label.take(rows),
                   times.take(rows) * weight.take(rows))


def _sums(trees: list[Tree], depth: int, bins: int, seed: int) -> Callable[[Batches], Batches]:
    """(tree, cells, sums): a task's class weights by open node, chosen feature and bin, where they are not 0."""

    def run(batches: Batches) -> Batches:
        sums, cells, weights = None, [], []
        for number, last, node, binned, start, label, weight in _drawn(batches, trees, lambda t: t.open, depth, seed):
            choices = trees[number].choice
            if sums is None:
                sums = np.zeros(choices.size * bins * 2)
            first = node * (2 * bins * choices.shape[1]) + label
            for i, choice in enumerate(choices.T.copy()):
                cells.append(first + 2 * (i * bins + binned.take(start + choice.take(node)).astype(np.int64)))
            weights += [weight] * choices.shape[1]
            if last or sum(map(len, cells)) >= len(sums):
                sums += np.bincount(np.concatenate(cells), np.concatenate(weights), len(sums))
                cells, weights = [], []
            if last:
                filled = np.flatnonzero(sums)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number], pa.int32()), pa.array([filled.tobytes()], pa.binary()),
                     pa.array([sums[filled].tobytes()], pa.binary())], ["tree", "cells", "sums"])
                sums = None

    return run


def _impurity(weights: np.ndarray) -> np.ndarray:
    """Gini impurity times weight."""
    one, other = weights[..., 0], weights[..., 1]
    return 2 * one * other / np.maximum(one + other, 1e-300)


def _best(sums: np.ndarray, choice: np.ndarray) -> np.ndarray:
    """The rows that :meth:`Tree.grow` takes, from class weights by node, chosen feature and bin."""
    left = sums.cumsum(axis=2)
    whole = left[:, :1, -1:]
    right = whole - left
    gains = _impurity(whole) - _impurity(left) - _impurity(right)
    gains[(left[..., 0] + left[..., 1] <= 0) | (right[..., 0] + right[..., 1] <= 0)] = -1
    best = gains.reshape(len(choice), -1).argmax(axis=1)
    node, place, cut = np.arange(len(choice)), best // sums.shape[2], best % sums.shape[2]
    return np.column_stack([gains[node, place, cut], choice[node, place], cut, whole[:, 0, 0], left[node, place, cut]])


def _best_splits(choices: list[np.ndarray], bins: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The best splits of a tree's open nodes from all its sums."""

    def run(parts: pd.DataFrame) -> pd.DataFrame:
        number = int(parts["tree"].iloc[0])
        choice = choices[number]
        sums = np.zeros(choice.size * bins * 2)
        for cells, amounts in zip(parts["cells"], parts["sums"]):
            sums[np.frombuffer(cells, np.int64)] += np.frombuffer(amounts)
        return pd.DataFrame({"tree": [number], "best": [_best(sums.reshape(*choice.shape, bins, 2), choice).tobytes()]})

    return run


def _small_nodes(trees: list[Tree], depth: int, seed: int) -> Callable[[Batches], Batches]:
    """(tree, node, levels, bins, label, weight): a task's rows in the small nodes."""

    def run(batches: Batches) -> Batches:
        for number, _, node, binned, start, label, weight in _drawn(batches, trees, lambda t: t.small, depth, seed):
            tree = trees[number]
            features = len(tree.gain)
            order = np.argsort(node.astype(np.min_scalar_type(len(tree.small))), kind="stable")
            ends = np.cumsum(np.bincount(node, minlength=len(tree.small)))
            bins = binned.reshape(-1, features)[start.take(order) // features]
            label, weight = label.take(order), weight.take(order).astype(np.float32)
            parts = [(number, tree.small[i], tree.levels[i], *(x[begin:end].tobytes() for x in (bins, label, weight)))
                     for i, (begin, end) in enumerate(zip(np.append(0, ends), ends)) if begin < end]
            if parts:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*parts), (
                        pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary()))],
                    ["tree", "node", "levels", "bins", "label", "weight"])

    return run


def _coded(binned: np.ndarray, label: np.ndarray, bins: int) -> list[np.ndarray]:
    """Bin and label in one number, for each feature."""
    kind = np.min_scalar_type(2 * bins - 1)
    return [2 * column.astype(kind) + label for column in binned.T]


def _grown(codes: list[np.ndarray], rows: np.ndarray, weight: np.ndarray, levels: int, bins: int,
           random: np.random.Generator) -> Tree:
    """A tree on some ``rows`` of the coded features, each of a certain weight.

    Rows are taken by their places, not by masks, and summed up some at a time, so that they stay in the processor's cache.
    """
    tree = Tree.root(len(codes))
    nodes = [(codes, rows, weight)]  # what each open node has
    for level in range(levels):
        tree.choose(random)
        sums = np.zeros((*tree.choice.shape, 2 * bins))
        for place, (codes, rows, weight) in enumerate(nodes):
            chosen = [codes[feature] for feature in tree.choice[place]]
            for at in range(0, len(rows), ROWS_AT_ONCE):
                some, weights = rows[at:at + ROWS_AT_ONCE], weight[at:at + ROWS_AT_ONCE]
                for i, code in enumerate(chosen):
                    sums[place, i] += np.bincount(code.take(some), weights, 2 * bins)
        before = tree.open
        tree.grow(_best(sums.reshape(*tree.choice.shape, bins, 2), tree.choice), level == levels - 1)
        still = set(tree.open.tolist())
        below = {}
        for place, parent in enumerate(before.tolist()):
            (codes, rows, weight), nodes[place] = nodes[place], None
            left = int(tree.left[parent])
            if left not in still and left + 1 not in still:
                continue
            right = codes[tree.feature[parent]].take(rows) > 2 * int(tree.cut[parent]) + 1
            for child, side in ((left, ~right), (left + 1, right)):
                if child in still:
                    mine = np.flatnonzero(side)
                    below[child] = _gathered(codes, rows.take(mine), weight.take(mine))
        if not below:
            break
        nodes = [below[n] for n in tree.open.tolist()]
    return tree


def _gathered(codes: list[np.ndarray], rows: np.ndarray, weight: np.ndarray) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The same rows, brought together once they lie far apart."""
    if SPARSE * len(rows) > len(codes[0]):
        return codes, rows, weight
    return [code.take(rows) for code in codes], np.arange(len(rows)), weight


def _finish(features: int, bins: int, seed: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Grows what lies below a small node, whose rows are all there."""

    def run(parts: pd.DataFrame) -> pd.DataFrame:
        number, node, levels = (int(parts[c].iloc[0]) for c in ("tree", "node", "levels"))
        binned, label, weight = (np.frombuffer(b"".join(parts[c]), kind) for c, kind in (
            ("bins", np.uint8), ("label", np.uint8), ("weight", np.float32)))
        tree = _grown(_coded(binned.reshape(-1, features), label, bins), np.arange(len(label)), weight.astype(np.float64),
                      levels, bins, np.random.default_rng([seed, number, node]))
        return pd.DataFrame([(number, node, *(getattr(tree, name).tobytes() for name in GROWN))],
                            columns=["tree", "node", *GROWN])

    return run


def _whole_trees(trees: int, tasks: int, features: int, levels: int, bins: int, seed: int) -> Callable[[Batches], Batches]:
    """Grows every ``tasks``-th tree in a task that has all blocks; gives the same columns as :func:`_finish`."""

    def run(batches: Batches) -> Batches:
        blocks = []
        for block in (block for batch in batches for block in batch.to_pylist()):
            binned, label, weight = (np.frombuffer(block[c], kind) for c, kind in (
                ("bins", np.uint8), ("label", np.uint8), ("weight", np.float64)))
            blocks.append((block["place"], block["block"], block["task"],
                           _coded(binned.reshape(-1, features), label, bins), weight.astype(np.float32)))
        if not blocks:
            return
        blocks.sort(key=lambda b: b[0])
        task = blocks[0][2]
        parts = {}  # of the table of blocks: the number of its first block, and how many rows it has
        for place, block, *_, weight in blocks:
            parts.setdefault(place >> 33, [block, 0])[1] += len(weight)
        codes = [np.concatenate(column) for column in zip(*[b[3] for b in blocks])]
        weight = np.concatenate([b[4] for b in blocks])
        del blocks
        drawn = _times_drawn()
        for number in range(task, trees, tasks):
            times = np.concatenate([
                drawn.take(np.frombuffer(np.random.default_rng([seed, number, block]).bytes(2 * rows), np.uint16))
                for block, rows in parts.values()])
            rows = np.flatnonzero(times)
            tree = _grown(codes, rows, (times.take(rows) * weight.take(rows)).astype(np.float64), levels, bins,
                          np.random.default_rng([seed, number, 0]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([number], pa.int32()), pa.array([0], pa.int64()),
                 *(pa.array([getattr(tree, name).tobytes()], pa.binary()) for name in GROWN)], ["tree", "node", *GROWN])

    return run


def grow_forest(rows: DataFrame, features: Sequence[str], label: str, weight: str, trees: int, seed: int,
                max_depth: int, max_bins: int) -> ForestModel:
    """Gini trees on bootstrap samples of ``rows``, each node choosing among a square root of the features.

    ``label`` is 0 or 1, and no feature may be missing.  Features are cut at ``max_bins`` - 1
    of their quantiles; there may be 256 bins.
    """
    spark = rows.sparkSession
    rows = rows.select(*[F.col(c).cast("double").alias(c) for c in features], label, F.col(weight).cast("double"))
    steps = [i / (max_bins - 1) for i in range(max_bins - 1)]
    quantiles = rows.agg(*[F.percentile_approx(c, steps).alias(c) for c in features]).first()
    cuts = [np.unique(quantiles[c]) for c in features]
    blocks = reuse(rows.mapInArrow(_binned(cuts), "bins binary, label binary, weight binary")
                   .withColumn("block", F.monotonically_increasing_id()))
    size = blocks.agg(F.count("*").alias("blocks"), F.sum(F.length("label")).alias("rows")).first()
    cores = spark.sparkContext.defaultParallelism
    blocks = reuse(blocks.repartition(max(cores, -(-size.blocks // BLOCKS_A_TASK))))
    grown = [Tree.root(len(features)) for _ in range(trees)]
    result = "tree int, node long, " + ", ".join(f"{c} binary" for c in GROWN)
    if size.rows <= SMALL:
        tasks = min(trees, 2 * cores)
        copies = blocks.withColumn("place", F.monotonically_increasing_id()).withColumn(
            "task", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))))
        whole = copies.repartitionById(tasks, "task").mapInArrow(
            _whole_trees(trees, tasks, len(features), max_depth, max_bins, seed), result)
        return _forest(features, grown, whole, cuts)
    random = np.random.default_rng(seed)
    depth = 0
    while depth < max_depth:
        for tree in grown:
            tree.set_aside(SMALL_NODE * SMALL / size.rows, max_depth - depth)
            tree.choose(random)
        if not any(len(tree.open) for tree in grown):
            break
        found = blocks.mapInArrow(_sums(grown, depth, max_bins, seed), "tree int, cells binary, sums binary")
        best = found.repartition(cores, "tree").groupBy("tree").applyInPandas(
            _best_splits([tree.choice for tree in grown], max_bins), "tree int, best binary").collect()  # one row a tree
        depth += 1
        for row in best:
            grown[row.tree].grow(np.frombuffer(row.best).reshape(-1, 7), depth == max_depth)
    parts = blocks.mapInArrow(_small_nodes(grown, depth, seed),
                              "tree int, node long, levels int, bins binary, label binary, weight binary")
    tasks = max(4 * cores, -(-size.rows * trees // TASK_ROWS))
    below = parts.repartition(tasks, "tree", "node").groupBy("tree", "node").applyInPandas(
        _finish(len(features), max_bins, seed), result)
    return _forest(features, grown, below, cuts)


def _forest(features: Sequence[str], grown: list[Tree], below: DataFrame, cuts: list[np.ndarray]) -> ForestModel:
    """The model from trees and what tasks have grown below their nodes."""
    for row in below.collect():  # the trees
        grown[row.tree].graft(row.node, {name: np.frombuffer(row[name], kind) for name, kind in GROWN.items()})
    return ForestModel(features, [_finished(tree, cuts) for tree in grown])


def _finished(tree: Tree, cuts: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """feature, threshold, left child and probability of label 1 of each node, and the gain by each feature."""
    inner = tree.cut != LEAF
    threshold = np.full(len(inner), np.inf)
    threshold[inner] = [cuts[f][c] for f, c in zip(tree.feature[inner], tree.cut[inner])]
    total = tree.weights.sum(axis=1)
    probability = np.where(total > 0, tree.weights[:, 1] / np.where(total > 0, total, 1), 0.5)
    return tree.feature, threshold, tree.left, probability, tree.gain


def _probability(trees: list[tuple[np.ndarray, ...]]) -> Callable[..., pd.Series]:
    """The mean over all trees of the share of label 1 in a row's leaf."""

    def run(*columns: pd.Series) -> pd.Series:
        values = np.column_stack(columns).astype(np.float64)
        flat, start = values.ravel(), np.arange(len(values)) * values.shape[1]
        total = np.zeros(len(values))
        for feature, threshold, left, probability, _ in trees:
            node = np.zeros(len(values), np.int64)
            while True:
                below = left.take(node) + (flat.take(start + feature.take(node)) > threshold.take(node))
                if np.array_equal(below, node):
                    break
                node = below
            total += probability.take(node)
        return pd.Series(total / len(trees))

    return run


class ForestModel(Model, HasInputCols, MLWritable, MLReadable):
    """Adds the probability of label 1 as ``_forest_probability``."""

    def __init__(self, features: Sequence[str] = (), trees: list[tuple[np.ndarray, ...]] | None = None):
        super().__init__()
        self._set(inputCols=list(features))
        self.trees = trees or []

    @property
    def getNumTrees(self) -> int:
        return len(self.trees)

    @property
    def totalNumNodes(self) -> int:
        return sum(len(left) for _, _, left, _, _ in self.trees)

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's share of what the splits gained, every tree counting the same."""
        gains = np.array([gain / max(gain.sum(), 1e-300) for *_, gain in self.trees]).sum(axis=0)
        return Vectors.dense(gains / max(gains.sum(), 1e-300))

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(PROBABILITY, F.pandas_udf(_probability(self.trees), "double")(*self.getInputCols()))

    def write(self) -> MLWriter:
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ForestReader(cls)


class _ForestWriter(DefaultParamsWriter):
    """The trees as a table beside the parameters."""

    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        rows = [(number, *(part.tolist() for part in tree)) for number, tree in enumerate(self.instance.trees)]
        self.sparkSession.createDataFrame(rows, NODES).coalesce(1).write.parquet(f"{path}/trees")


class _ForestReader(DefaultParamsReader):
    def load(self, path: str) -> ForestModel:
        model = super().load(path)
        rows = self.sparkSession.read.schema(NODES).parquet(f"{path}/trees").orderBy("tree").collect()
        kinds = np.int64, np.float64, np.int64, np.float64, np.float64
        model.trees = [tuple(np.array(part, kind) for part, kind in zip(row[1:], kinds)) for row in rows]
        return model
