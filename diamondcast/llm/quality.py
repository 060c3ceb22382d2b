"""Quality classifier: logistic regression over hashed word n-grams.

Words are runs of letters and digits, or runs of other signs, so debris around
words is a feature of its own. One more feature says how many word pairs repeat. Weights are trained with follow-the-regularised-
leader updates on a bounded sample, and a text's score is a sparse dot product
over all its n-grams.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diamondcast.llm import ftrl
from diamondcast.llm import textvec as V

SETTINGS = ftrl.Settings(alpha=0.5, l1=1.0, l2=0.1, epochs=3)
# Score from which a text is good enough to keep.
THRESHOLD = 0.5
# Labelled rows that the model learns from at most.
TRAIN_ROWS = 8000


def _features(texts: V.Texts) -> list[V.Words]:
    same = np.arange(256, dtype=np.uint8)
    same[list(V.SPACES)] = 0
    kinds = np.full(256, 2, np.uint8)
    kinds[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = 1
    found = V.words(texts, same, kinds)
    pairs = V.ngrams(found, 2)
    return [found, pairs, _repetition(pairs)]


def _repetition(pairs: V.Words) -> V.Words:
    """One feature per text for the share of its word pairs that repeat others, in tenths."""
    n = len(pairs.bounds) - 1
    text = np.repeat(np.arange(n, dtype=np.uint64), np.diff(pairs.bounds))
    distinct = np.unique((text << np.uint64(40)) | (pairs.hashes >> np.uint64(24))) >> np.uint64(40)
    share = 1 - np.bincount(distinct.astype(np.int64), minlength=n) / np.maximum(np.diff(pairs.bounds), 1)
    return V.Words(V.mix((10 * share.clip(0, 0.99)).astype(np.uint64) + np.uint64(1)), np.arange(n + 1))


def train_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label: str = "quality", limit: int = TRAIN_ROWS) -> bytes:
    """Model from labels of 0 and 1; other labels and rows without a document are ignored."""
    sample = ftrl.labelled_sample(docs, labels, label, id_col, text_col, limit)
    return ftrl.train(sample, _features, SETTINGS)


def score_quality(docs: DataFrame, model: bytes, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """The rows with the probability of good quality in ``score_col``, their other columns unchanged.

    Null and empty texts get the score of a text without words, and a model
    trained on no rows gives 0.5. Repeated rows stay.
    """
    return docs.withColumn(score_col, ftrl.score(docs.sparkSession, model, _features, F.col(text_col)))
