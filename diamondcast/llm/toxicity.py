"""Toxicity classifier: sparse logistic regression over words, n-grams and skip-grams.

FTRL-proximal training gives each feature its own learning rate, and its L1 term
leaves only the few that mark toxic texts, so the weights are small enough to send
to every task. A feature counts once per text and fully, however long the text is.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diamondcast.llm import ftrl
from diamondcast.llm import textvec as V

SETTINGS = ftrl.Settings(alpha=1.0, l1=3.0, l2=0.01, epochs=4)
# Labelled rows that the model learns from at most.
TRAIN_ROWS = 16_000
# Score from which a text counts as toxic.
THRESHOLD = 0.3


def _features(texts: V.Texts) -> list[V.Words]:
    # Only letters make words, in lower case, so punctuation can't hide one.
    letters = np.zeros(256, np.uint8)
    letters[97:123] = np.arange(97, 123)
    letters[65:91] = np.arange(97, 123)
    letters[128:] = np.arange(128, 256)
    found = V.words(texts, letters)
    return [found, V.ngrams(found, 2), V.ngrams(found, 2, skip=1)]


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label: str = "toxic", limit: int = TRAIN_ROWS) -> bytes:
    """Model from labels of 0 and 1; other labels and rows without a document are ignored."""
    sample = ftrl.labelled_sample(docs, labels, label, id_col, text_col, limit)
    return ftrl.train(sample, _features, SETTINGS)


def score_toxicity(docs: DataFrame, model: bytes, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """The rows with the probability of toxicity in ``score_col``, their other columns unchanged.

    Null and empty texts get the score of a text without words, and a model
    trained on no rows gives 0.5. Repeated rows stay.
    """
    return docs.withColumn(score_col, ftrl.score(docs.sparkSession, model, _features, F.col(text_col)))
