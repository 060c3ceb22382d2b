"""Language identification with a string kernel.

Two texts are as similar as the share of short letter sequences that both have:
the kernel counts common n-grams of several lengths, each once per text. A few
landmark texts span an approximate feature space of this kernel (the Nyström
method), in which one ridge regression per language separates it from the rest.
Texts are scored by matrix products of whole batches.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diamondcast.llm import samples
from diamondcast.llm import textvec as V

# Lengths of the n-grams in bytes, and the number of hashed n-grams told apart.
LENGTHS = (2, 3, 4)
GRAMS = 1 << 13
LANDMARKS = 300
RIDGE = 0.1
# Labelled rows that the model learns from at most, and texts in one matrix product.
TRAIN_ROWS = 4000
BATCH_TEXTS = 128
UNKNOWN = "und"

_MULTIPLIERS = np.random.default_rng(22).integers(1, 1 << 31, size=8, dtype=np.uint32) | np.uint32(1)


def _letters() -> np.ndarray:
    """A-Z in lower case, all other ASCII signs but letters as a space."""
    table = np.full(256, 32, np.uint8)
    table[97:123] = table[65:91] = np.arange(97, 123)
    table[128:] = np.arange(128, 256)
    return table


def presence(texts: V.Texts) -> Iterator[tuple[int, np.ndarray]]:
    """(first text, matrix) blocks of which n-grams each text has, as 0 and 1."""
    data, offsets = _letters()[texts.data], texts.offsets
    for first in range(0, len(offsets) - 1, BATCH_TEXTS):
        bounds = offsets[first : first + BATCH_TEXTS + 1]
        part = data[bounds[0] : bounds[-1]].astype(np.uint32)
        found = np.zeros((len(bounds) - 1) * GRAMS, np.float32)
        row = np.repeat(np.arange(len(bounds) - 1) * GRAMS, np.diff(bounds))
        for n in LENGTHS:
            count = max(0, len(part) - n + 1)
            code = np.full(count, n, np.uint32)
            for k in range(n):
                code += part[k : k + count] * _MULTIPLIERS[k]
            code ^= code >> np.uint32(15)
            code *= _MULTIPLIERS[7]
            index = row[:count] + (code >> np.uint32(32 - GRAMS.bit_length() + 1))
            found[index[row[:count] == row[n - 1 : n - 1 + count]]] = 1
        yield first, found.reshape(-1, GRAMS)


def _normal(matrix: np.ndarray) -> np.ndarray:
    """Rows with a length of 1, so that a text's kernel with itself is 1."""
    return matrix / np.sqrt(np.maximum(matrix.sum(1, keepdims=True), 1))


def _fit(part: pa.Table) -> bytes:
    part = part.sort_by("doc_id")
    order = np.random.default_rng(7).permutation(len(part))
    bits = np.frombuffer(b"".join(part["grams"].to_pylist()), np.uint8).reshape(len(part), -1)[order]
    rows = _normal(np.unpackbits(bits, axis=1).astype(np.float32))
    languages, target = np.unique(np.array(part["lang"].to_pylist())[order], return_inverse=True)
    landmarks = rows[:LANDMARKS]
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(np.float64))
    keep = values > 1e-6
    root = vectors[:, keep] / np.sqrt(values[keep])
    space = rows @ landmarks.T @ root
    wanted = np.where(target[:, None] == np.arange(len(languages)), 1.0, -1.0)
    middle = wanted.mean(0)
    solved = np.linalg.solve(space.T @ space + RIDGE * np.eye(space.shape[1]), space.T @ (wanted - middle))
    out = io.BytesIO()
    # The landmark kernel is linear in a text's n-grams, so its product with the solution is kept.
    np.savez(out, weights=(landmarks.T @ root @ solved).astype(np.float32), middle=middle, languages=languages)
    return out.getvalue()


def train_language(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                   limit: int = TRAIN_ROWS) -> bytes:
    """Model from a bounded sample of the rows with a text and a language."""
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(lang_col).alias("lang"))
    chosen = F.broadcast(samples.bounded_sample(labelled.distinct(), "doc_id", limit))  # limit bounds it
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def extract(batches):
        for batch in batches:
            for texts in V.slices(batch.column(1)):
                for first, found in presence(texts):
                    part = batch.slice(texts.first + first, len(found))
                    bits = np.packbits(found.astype(bool), axis=1)
                    yield pa.record_batch({"doc_id": part.column(0), "lang": part.column(2),
                                           "grams": pa.array([b.tobytes() for b in bits], pa.binary())})

    rows = texts.join(chosen, "doc_id").select("doc_id", "text", "lang")
    return samples.train(rows.mapInArrow(extract, "doc_id long, lang string, grams binary"), _fit)


def predict_language(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Language of every whole text: (doc_id, lang_pred, score).

    The score is the winning regression's value mapped to 0 to 1. Texts that are
    null or have no letter, and all texts under a model trained on no rows, get
    ``und`` and 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        saved = np.load(io.BytesIO(shared.value)) if shared.value else None
        if saved is not None:
            weights, middle, languages = saved["weights"], saved["middle"], saved["languages"]
        letters = np.zeros(256, np.int64)
        letters[[*range(65, 91), *range(97, 123)]] = 1
        for batch in batches:
            for texts in V.slices(batch.column(1)):
                plain = np.concatenate([[0], np.cumsum(letters[texts.data])])[texts.offsets]
                for first, found in presence(texts):
                    part = batch.slice(texts.first + first, len(found))
                    known = np.diff(plain[first : first + len(found) + 1]) > 0
                    for i in np.flatnonzero(~known):
                        known[i] = any(c.isalpha() for c in part.column(1)[int(i)].as_py() or "")
                    if saved is None:
                        lang, score = np.full(len(found), UNKNOWN), np.zeros(len(found))
                    else:
                        value = _normal(found) @ weights + middle
                        lang = np.where(known, languages[value.argmax(1)], UNKNOWN)
                        score = np.where(known, np.clip((value.max(1) + 1) / 2, 0, 1), 0.0)
                    yield pa.record_batch({"doc_id": part.column(0), "lang_pred": pa.array(lang.tolist(), pa.string()),
                                           "score": pa.array(score, pa.float64())})

    chosen = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return chosen.mapInArrow(run, "doc_id long, lang_pred string, score double")
