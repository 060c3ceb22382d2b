"""Logistic regression over hashed presence features, trained by FTRL-proximal.

Every coordinate has its own learning rate, and the L1 term keeps weights at 0
until the evidence for them is strong enough, so a model is a short list of
weights that can be sent to every task.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondcast.llm import samples
from diamondcast.llm import textvec as V

# Hashed features have this many possible indexes; the last is the bias.
DIMENSIONS = 1 << 20


class Settings(NamedTuple):
    """Learning rate ``alpha / (beta + sqrt(sum of squared gradients))``, penalties, passes.

    Features of fewer than ``min_texts`` training texts are left out.
    """

    alpha: float = 0.1
    beta: float = 1.0
    l1: float = 0.5
    l2: float = 1.0
    epochs: int = 3
    min_texts: int = 3


# Hashes of the features of each text, as words with their bounds.
Features = Callable[[V.Texts], list[V.Words]]


def present(features: list[V.Words]) -> tuple[np.ndarray, np.ndarray]:
    """Text number and index of every distinct feature, in order of texts."""
    keys = []
    for found in features:
        text = np.repeat(np.arange(len(found.bounds) - 1), np.diff(found.bounds))
        keys.append(text * DIMENSIONS + (found.hashes % np.uint64(DIMENSIONS - 1)).astype(np.int64))
    keys = np.unique(np.concatenate(keys))
    return keys // DIMENSIONS, keys % DIMENSIONS


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(rows: list[np.ndarray], labels: np.ndarray, settings: Settings) -> np.ndarray:
    """Weights after passes over (feature indexes, label) rows in the given order."""
    z, n = np.zeros(DIMENSIONS), np.zeros(DIMENSIONS)
    texts = np.bincount(np.concatenate([np.zeros(0, np.int64), *rows]), minlength=DIMENSIONS)
    rows = [np.append(row[texts[row] >= settings.min_texts], DIMENSIONS - 1) for row in rows]

    def weights(i):
        active = np.sign(z[i]) * np.maximum(np.abs(z[i]) - settings.l1, 0)
        return -active / ((settings.beta + np.sqrt(n[i])) / settings.alpha + settings.l2)

    for _ in range(settings.epochs):
        for i, label in zip(rows, labels, strict=True):
            w = weights(i)
            gradient = sigmoid(w.sum()) - label
            rate = (np.sqrt(n[i] + gradient**2) - np.sqrt(n[i])) / settings.alpha
            z[i] += gradient - rate * w
            n[i] += gradient**2
    return weights(np.arange(DIMENSIONS))


def train(labelled: DataFrame, features: Features, settings: Settings) -> bytes:
    """Model from a bounded sample of (doc_id, text, label) rows; labels are 0 and 1."""

    def extract(batches):
        for batch in batches:
            for texts in V.slices(batch.column(1)):
                part = batch.slice(texts.first, len(texts.offsets) - 1)
                text, index = present(features(texts))
                bounds = np.searchsorted(text, np.arange(len(part) + 1))
                rows = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(index, pa.int32()))
                yield pa.record_batch({"doc_id": part.column(0), "label": part.column(2), "features": rows})

    def learn(part: pa.Table) -> bytes:
        part = part.sort_by("doc_id")
        order = np.random.default_rng(7).permutation(len(part))
        rows = [np.asarray(r.values) for r in part["features"]]
        weights = fit([rows[i] for i in order], part["label"].to_numpy()[order], settings)
        index = np.flatnonzero(weights)
        out = io.BytesIO()
        np.savez(out, index=index, weight=weights[index])
        return out.getvalue()

    rows = labelled.mapInArrow(extract, "doc_id long, label int, features array<int>")
    return samples.train(rows, learn)


def score(spark: SparkSession, model: bytes, features: Features, text: Column) -> Column:
    """Probability of label 1 for a text column."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = np.zeros(DIMENSIONS)
        if shared.value:
            saved = np.load(io.BytesIO(shared.value))
            weights[saved["index"]] = saved["weight"]
        for column in columns:
            totals = [np.zeros(0)]
            for texts in V.slices(column):
                text, index = present(features(texts))
                totals.append(np.bincount(text, weights[index], len(texts.offsets) - 1))
            yield pa.array(sigmoid(np.concatenate(totals) + weights[-1]))

    return run(text)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, id_col: str, text_col: str,
                    limit: int) -> DataFrame:
    """Bounded sample of labelled documents: (doc_id, text, label)."""
    chosen = samples.bounded_sample(
        labels.where(F.col(label).isin(0, 1)).select(F.col(id_col).cast("long").alias("doc_id"),
                                                     F.col(label).cast("int").alias("label")).distinct(),
        "doc_id", limit)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")  # limit bounds it
