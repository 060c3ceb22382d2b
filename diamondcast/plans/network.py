"""Weights of a feed-forward network for a two-class label, fitted on Spark.

Every evaluation of the loss is one Spark job: tasks run their blocks of rows
through the network, and only the summed loss and gradient reach the driver, where
L-BFGS takes the next step. Weights have the layout of Spark's
``MultilayerPerceptronClassifier``: sigmoid hidden layers and a softmax output.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame

from diamondcast.plans.blocks import blocks

# Rows that pass through the network together, few enough to stay in the processor's cache.
STRIP = 4_096


def _layers(weights: np.ndarray, sizes: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Matrix (inputs x outputs) and offsets of every layer, as views of ``weights``."""
    at = 0
    for n, m in zip(sizes, sizes[1:], strict=False):
        yield weights[at:at + n * m].reshape(n, m), weights[at + n * m:at + n * m + m]
        at += n * m + m


def loss_and_slope(x: np.ndarray, label: np.ndarray, weights: np.ndarray, sizes: list[int]) -> np.ndarray:
    """Summed log loss of some rows, followed by its gradient in the order of ``weights``."""
    layers, outputs = list(_layers(weights, sizes)), [x]
    for w, b in layers[:-1]:
        outputs.append(1 / (1 + np.exp(-(outputs[-1] @ w + b))))
    w, b = layers[-1]
    z = outputs[-1] @ w + b
    z -= z.max(axis=1, keepdims=True)
    p = np.exp(z)
    p /= p.sum(axis=1, keepdims=True)
    rows = np.arange(len(x))
    loss = -np.log(np.maximum(p[rows, label], 1e-30)).sum(dtype=np.float64)
    delta, slopes = p, []
    delta[rows, label] -= 1
    for i in range(len(layers) - 1, -1, -1):
        slopes += [delta.sum(axis=0), (outputs[i].T @ delta).ravel()]
        if i:
            delta = (delta @ layers[i][0].T) * outputs[i] * (1 - outputs[i])
    return np.concatenate([[loss], *reversed(slopes)]).astype(np.float64)


def minimized(f: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray, iterations: int, memory: int = 10,
              tolerance: float = 1e-6) -> np.ndarray:
    """Where L-BFGS gets from ``x`` in some iterations; ``f`` gives the value and gradient at a point.

    It ends early when ten iterations together improve the value by less than ``tolerance`` of it.
    """
    value, slope = f(x)
    values = [value]
    known: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(iterations):
        step, shares = -slope, []
        for s, y in reversed(known):
            shares.append((s @ step) / (s @ y))
            step = step - shares[-1] * y
        if known:
            s, y = known[-1]
            step = step * (s @ y) / (y @ y)
        else:
            step = step / max(1.0, float(np.linalg.norm(slope)))
        for (s, y), share in zip(known, reversed(shares), strict=True):
            step = step + (share - (y @ step) / (s @ y)) * s
        descent, size = slope @ step, 1.0
        while True:
            there = x + size * step
            new, new_slope = f(there)
            if new <= value + 1e-4 * size * descent:
                break
            size /= 2
            if size < 1e-6:
                return x
        s, y = there - x, new_slope - slope
        if s @ y > 1e-12 * (y @ y):
            known = [*known, (s, y)][-memory:]
        x, value, slope = there, new, new_slope
        values.append(value)
        if len(values) > 10 and values[-11] - value <= tolerance * abs(value):
            break
    return x


def fit_weights(data: DataFrame, features: list[str], label: str, scaling: list[tuple[float, float]], sizes: list[int],
                iterations: int, seed: int) -> np.ndarray:
    """Fitted weights over all rows of ``data``; ``scaling`` holds each feature's mean and deviation."""
    mean, deviation = (np.array(v)[:, None] for v in zip(*scaling, strict=True))

    def convert(x):
        return np.concatenate([(x[:-1] - mean) / deviation, x[-1:]]).T.astype(np.float32).reshape(1, -1)

    width = len(features) + 1
    rows = blocks(data.select(*features, label), convert).map(lambda v: v.reshape(-1, width)).persist(
        StorageLevel.MEMORY_AND_DISK)
    n = rows.map(len).sum()

    def evaluate(weights):
        w = weights.astype(np.float32)

        def run(found):
            total = np.zeros(len(w) + 1)
            for x in found:
                for i in range(0, len(x), STRIP):
                    strip = x[i:i + STRIP]
                    total += loss_and_slope(strip[:, :-1], strip[:, -1].astype(np.intp), w, sizes)
            yield total

        total = sum(rows.mapPartitions(run).collect()) / n
        return float(total[0]), total[1:]

    first, draw = np.zeros(sum(i * o + o for i, o in zip(sizes, sizes[1:], strict=False))), np.random.default_rng(seed)
    for w, _ in _layers(first, sizes):
        # The usual range for sigmoid units, within which signals keep their size from layer to layer.
        w[:] = draw.uniform(-4, 4, w.shape) * np.sqrt(6 / sum(w.shape))
    try:
        return minimized(evaluate, first, iterations)
    finally:
        rows.unpersist()
