"""Token counts of whole texts under a SentencePiece model.

Texts are encoded in batches of about equal bytes, however many rows these are,
and only the number of tokens leaves a task. A long text is cut into parts that
are encoded one after the other. Cuts lie at single spaces behind a word: where no
piece of the vocabulary goes on behind such a space, no merge can cross it, and the
space that the model puts before each text stands in for the one cut out.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diamondcast.llm import textvec as V

MODEL_FILE = "piece_bpe_32k.model"
# Tokens that a training sequence holds.
TOKEN_LIMIT = 4096
# Bytes of text encoded at once, and characters from which a text is cut.
BATCH_BYTES = 1 << 20
PART_CHARS = 1 << 18

# How the model writes a space.
SPACE = "▁"
_CUT = re.compile(f"(?<=[^ {SPACE}]) (?=.)", re.S)


def read_model(path: str) -> bytes:
    """A model file's content, from its path or the folder that holds it."""
    if os.path.isdir(path):
        path = os.path.join(path, MODEL_FILE)
    with open(path, "rb") as f:
        return f.read()


def allows_cuts(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Whether texts can be cut at spaces: white space is kept, one space goes before, no piece has one inside."""
    if model.normalize("a  b\t ") != f"{SPACE}a{SPACE * 2}b\t{SPACE}":
        return False
    return not any(re.search(f"[^{SPACE}]{SPACE}", model.id_to_piece(i)) for i in range(len(model)))


def parts(text: str, chars: int = PART_CHARS) -> Iterator[str]:
    """Cut a text at the first safe space after every ``chars`` characters; without one it stays whole."""
    start = 0
    while cut := _CUT.search(text, start + chars):
        yield text[start : cut.start()]
        start = cut.end()
    yield text[start:]


def count_tokens(docs: DataFrame, model: bytes, token_limit: int = TOKEN_LIMIT, id_col: str = "doc_id",
                 text_col: str = "text", part_chars: int = PART_CHARS) -> DataFrame:
    """Size of every whole text: (doc_id, n_bytes, n_tokens, over_limit).

    Begin and end marks are not added, and strings that look like special tokens
    are ordinary text. Null and empty texts have no tokens. Very long texts are
    counted in full. Repeated rows stay, and an empty table gives none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        encoder = sentencepiece.SentencePieceProcessor(model_proto=shared.value)
        longest = part_chars if allows_cuts(encoder) else float("inf")
        for batch in batches:
            for texts in V.slices(batch.column(1), BATCH_BYTES):
                part = batch.slice(texts.first, len(texts.offsets) - 1)
                counts = np.zeros(len(part), np.int64)
                whole = []
                for i, text in enumerate(part.column(1).to_pylist()):
                    if len(text or "") > longest:
                        counts[i] = sum(len(encoder.encode(p, num_threads=1)) for p in parts(text, part_chars))
                        text = ""
                    whole.append(text or "")
                counts += np.fromiter(map(len, encoder.encode(whole, num_threads=1)), np.int64, len(whole))
                yield pa.record_batch({"doc_id": part.column(0), "n_bytes": np.diff(texts.offsets), "n_tokens": counts})

    found = docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long")
    return found.withColumn("over_limit", F.col("n_tokens") > token_limit)
