"""Gradient-boosted trees for a two-class label, grown from histograms on Spark.

Features are cut once into at most ``BINS`` ranges of about equal row counts, one byte a
value, and kept in memory as blocks of rows. Every level of a tree is one Spark
job: each task sums gradients per node, feature and range, and only these
sums reach the driver, which picks the splits. Leaves take a Newton step on the log loss.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel, keyword_only
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diamondcast.plans.blocks import BLOCK_ROWS, blocks, columns_of
from diamondcast.session import delete_checkpoint

BINS = 64
# Values that describe one feature's distribution in one partition.
MARKS = 512
# Trees after which the rows' margins are kept anew; until then, every job adds the values of the trees since.
KEPT_TREES = 10
# Trees between checkpoints of the rows' state, a multiple of KEPT_TREES.
CHECKPOINT_TREES = 100
# Added to a node's summed second derivatives; also the least such sum in a child.
PENALTY, LEAST_WEIGHT = 1.0, 1.0


def _edges(data: DataFrame) -> list[np.ndarray]:
    """Upper ends of each column's ranges, from evenly spaced values of every partition's sorted rows."""

    def marks(batches):
        for x in columns_of(batches, BLOCK_ROWS):
            at = np.linspace(0, x.shape[1] - 1, min(MARKS, x.shape[1])).round().astype(int)
            found = np.sort(np.nan_to_num(x, nan=-np.inf), axis=1)[:, at]
            yield pa.RecordBatch.from_pydict({"n": [x.shape[1]], "values": [found.tobytes()]})

    found = data.mapInArrow(marks, "n long, values binary").collect()
    values = [np.frombuffer(r["values"]).reshape(len(data.columns), -1) for r in found]
    weights = np.concatenate([np.full(v.shape[1], r["n"] / v.shape[1]) for r, v in zip(found, values, strict=True)])
    out = []
    for column in np.concatenate(values, axis=1):
        order = np.argsort(column, kind="stable")
        share = np.cumsum(weights[order])
        cuts = np.searchsorted(share, share[-1] * np.arange(1, BINS) / BINS).clip(max=len(share) - 1)
        distinct = np.unique(column)
        out.append(distinct[:-1] if len(distinct) <= BINS else np.unique(column[order][cuts]))
    return out


def nodes(x: np.ndarray, feature: np.ndarray, threshold: np.ndarray, depth: int) -> np.ndarray:
    """Number within its level of the node that each row reaches after ``depth`` splits."""
    # Comparing whole columns once per split is far quicker than looking up every row's own split.
    node, threshold = np.zeros(x.shape[1], np.min_scalar_type(2**depth)), threshold.tolist()
    for level in range(depth):
        first, right = 2**level - 1, np.zeros(x.shape[1], bool)
        for k in range(2**level):
            right |= (node == k) & (x[feature[first + k]] > threshold[first + k])
        node = 2 * node + right
    return node


def _slopes(state: tuple, tree: int, seed: int, sampling: float) -> tuple[np.ndarray, np.ndarray]:
    """First and second derivatives of the loss for the rows drawn for a tree, 0 for the others."""
    number, _, label, margin = state
    drawn = np.random.default_rng([seed, tree, *number]).random(len(margin), np.float32) < sampling
    p = 1 / (1 + np.exp(-margin.astype(np.float64)))
    return drawn * (label - p), drawn * p * (1 - p)


def _sums(state: tuple, slopes: tuple, used: np.ndarray, feature: np.ndarray, threshold: np.ndarray,
          side: np.ndarray | None) -> np.ndarray:
    """Summed derivatives by node, used feature and range.

    ``side`` names one child of every node of the last level, whose rows are summed; None stands for all rows.
    Features are summed two at a time, by the ranges of both, which takes half the passes over the rows.
    """
    bins, n, start, rows = state[1], 1, np.intp(0), None
    if side is not None:
        n = len(side)
        node = nodes(bins, feature, threshold, n.bit_length())
        node, right = node >> 1, node & 1
        rows = np.flatnonzero((slopes[1] > 0) & (right == side.astype(np.uint8).take(node)))
        start, slopes = node.take(rows).astype(np.intp) * BINS**2, [s.take(rows) for s in slopes]
    out = np.empty((2, n, len(used) + len(used) % 2, BINS))
    for i in range(0, len(used), 2):
        a, b = (bins[f] if rows is None else bins[f].take(rows) for f in (used[i], used[min(i + 1, len(used) - 1)]))
        at = start + (a.astype(np.uint16) * BINS + b)
        for k, s in enumerate(slopes):
            found = np.bincount(at, s, n * BINS**2).reshape(n, BINS, BINS)
            out[k, :, i], out[k, :, i + 1] = found.sum(axis=2), found.sum(axis=1)
    return out[:, :, :len(used)]


def _splits(sums: np.ndarray, used: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best feature and range of every node, and both children's summed derivatives.

    ``sums`` is indexed by derivative, node, feature and range. A node that no split improves
    sends all of its rows to the left.
    """
    left = np.cumsum(sums, axis=3)
    whole = left[..., -1:]
    right = whole - left

    def worth(s):
        return s[0] ** 2 / (s[1] + PENALTY)

    gain = worth(left) + worth(right) - worth(whole)
    gain[(left[1] < LEAST_WEIGHT) | (right[1] < LEAST_WEIGHT)] = 0
    flat = gain.reshape(gain.shape[0], -1)
    best = flat.argmax(axis=1)
    best[flat.max(axis=1) <= 1e-9] = BINS - 1
    f, b = np.divmod(best, BINS)
    n = np.arange(len(best))
    children = np.stack([left[:, n, f, b], right[:, n, f, b]], axis=2).reshape(2, -1)
    return used[f], b, children


def fit(data: DataFrame, features: list[str], label: str, trees: int, depth: int, rate: float, row_share: float,
        feature_share: float, seed: int) -> BoostedTreesModel:
    """Boosted trees over all rows of ``data``, each from a drawn share of the rows and features.

    The same rows in the same partitions and order give the same model.
    """
    edges = _edges(data.select(*features))

    def convert(x):
        found = [np.searchsorted(e, np.nan_to_num(v, nan=-np.inf)) for e, v in zip(edges, x, strict=False)]
        return np.stack([*found, x[-1]]).astype(np.uint8)

    share = data.agg(F.avg(label)).first()[0]
    share = min(max(share, 1e-6), 1 - 1e-6)
    start = float(np.log(share / (1 - share)))

    def begin(part, found):
        for i, x in enumerate(found):
            yield (part, i), x[:-1], x[-1], np.full(x.shape[1], start, np.float32)

    state = blocks(data.select(*features, label), convert).mapPartitionsWithIndex(begin)
    state.persist(StorageLevel.MEMORY_AND_DISK)
    inner, draw = 2**depth - 1, np.random.default_rng(seed)
    grown: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    stored = None
    for tree in range(trees):
        used = np.sort(draw.permutation(len(features))[:max(1, int(feature_share * len(features)))])
        feature, cut = np.zeros(inner, np.intp), np.full(inner, BINS - 1)
        before, since = state, grown[tree - tree % KEPT_TREES:]
        if grown and not since:
            state = before.map(_step(grown[-KEPT_TREES:], depth)).persist(StorageLevel.MEMORY_AND_DISK)
            if tree % CHECKPOINT_TREES == 0:
                state.checkpoint()
        side = sums = None
        for level in range(depth):
            # Only each node's lighter child is summed; the other one has the rest of its parent's sums.
            run = _level(_step(since, depth), tree, seed, row_share, used, feature.copy(), cut.copy(), side)
            found = sum(state.mapPartitions(run).collect())
            if side is None:
                sums = found
            else:
                n, whole = np.arange(len(side)) * 2, sums
                sums = np.empty((2, 2 * len(side), *whole.shape[2:]))
                sums[:, n + side], sums[:, n + 1 - side] = found, whole - found
            f, b, children = _splits(sums, used)
            side = children[1].reshape(-1, 2).argmin(axis=1)
            at = slice(2**level - 1, 2 ** (level + 1) - 1)
            feature[at], cut[at] = f, b
            if level == 0 and before is not state:
                before.unpersist()
                if state.isCheckpointed():
                    delete_checkpoint(stored)
                    stored = state
        grown.append((feature, cut, rate * children[0] / (children[1] + PENALTY)))
    state.unpersist()
    delete_checkpoint(stored)
    ends = [np.append(e, np.full(BINS - len(e), np.inf)) for e in edges]
    return BoostedTreesModel(
        inputCols=features, depth=depth, start=start, splitFeatures=[int(f) for g in grown for f in g[0]],
        splitValues=[float(ends[f][b]) for g in grown for f, b in zip(g[0], g[1], strict=True)],
        leafValues=[float(v) for g in grown for v in g[2]])


def _step(trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]], depth: int) -> Callable[[tuple], tuple]:
    """Adds finished trees' values to the rows' margins."""

    def run(state):
        number, bins, label, margin = state
        for feature, cut, value in trees:
            margin = margin + value.astype(np.float32)[nodes(bins, feature, cut, depth)]
        return number, bins, label, margin

    return run


def _level(step, tree, seed, row_share, used, feature, cut, side) -> Callable[[Iterable[tuple]], Iterator[np.ndarray]]:
    def run(states):
        total = None
        for state in map(step, states):
            found = _sums(state, _slopes(state, tree, seed, row_share), used, feature, cut, side)
            total = found if total is None else total + found
        if total is not None:
            yield total

    return run


class BoostedTreesModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted trees; adds ``probability``, a vector of both labels' chances."""

    inputCols = Param(Params._dummy(), "inputCols", "feature columns", TypeConverters.toListString)
    depth = Param(Params._dummy(), "depth", "splits on the way to a leaf", TypeConverters.toInt)
    start = Param(Params._dummy(), "start", "log odds before the first tree", TypeConverters.toFloat)
    splitFeatures = Param(Params._dummy(), "splitFeatures", "feature number of every split", TypeConverters.toListInt)
    splitValues = Param(Params._dummy(), "splitValues", "largest value that goes left", TypeConverters.toListFloat)
    leafValues = Param(Params._dummy(), "leafValues", "what every leaf adds to the log odds", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, *, inputCols=None, depth=None, start=None, splitFeatures=None, splitValues=None,
                 leafValues=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        depth, start = self.getOrDefault("depth"), self.getOrDefault("start")
        feature = np.array(self.getOrDefault("splitFeatures")).reshape(-1, 2**depth - 1)
        threshold = np.array([float(v) for v in self.getOrDefault("splitValues")]).reshape(feature.shape)
        value = np.array(self.getOrDefault("leafValues")).reshape(-1, 2**depth)

        @F.pandas_udf("double")
        def chance(parts: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
            for columns in parts:
                x = np.stack([c.to_numpy(np.float64) for c in columns])
                margin = np.full(x.shape[1], start)
                for f, t, v in zip(feature, threshold, value, strict=True):
                    margin += v[nodes(x, f, t, depth)]
                yield pd.Series(1 / (1 + np.exp(-margin)))

        p = chance(*[F.col(c).cast("double") for c in self.getOrDefault("inputCols")])
        return dataset.withColumn("_p", p).withColumn(
            "probability", array_to_vector(F.array(1 - F.col("_p"), F.col("_p")))).drop("_p")
