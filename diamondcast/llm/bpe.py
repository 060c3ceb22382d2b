"""Byte-level BPE: encode texts to token ids and decode the ids back to bytes.

Texts are cut into words by a split pattern. The distinct words of a batch are
encoded together in DuckDB: one row per word and token position, joined with
the table of mergeable pairs. A recursive query contracts, in every word, the
leftmost pair of lowest rank until no word has a mergeable pair left. Decoding
joins the ids with the vocabulary and concatenates the bytes in position order.

Each task works on its own rows and keeps the codes of the words it has met in
a cache of bounded size, so memory does not grow with the partition and a lost
task is simply run again.

Texts are encoded whole, however long they or their words are. A step of the
query goes over a whole word, so a long word is encoded in overlapping windows.
Where two windows have the same token in the same place, the first one's tokens
before it and the second one's after it are those of the whole word: tokens next
to each other then always stem from one encoding, and that is what makes a
sequence of tokens the right one. If two windows share none, wider ones are taken.

Null and empty texts have no tokens and decode to no bytes. Lone surrogates
cannot occur in Spark strings, so every text has a UTF-8 form and the round
trip is exact.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diamondcast.llm import textvec as V

# Split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"

# Bytes of text encoded at once, tokens decoded at once, words whose codes a task remembers.
ENCODE_BYTES = 1 << 19
DECODE_TOKENS = 100_000
CACHE_WORDS = 150_000
# New words in one encoding query.
QUERY_WORDS = 10_000
# Words with more letters are encoded in windows that start so many bytes apart and are twice as wide. Tokens of one
# repeated letter have up to 64 bytes, so there, too, the windows' tokens fall on the same places.
LONG_WORD = 256
WINDOW_STEP = 64

# Tables: start (word, pos, token, next) has a row per byte, next being the
# following token; pairs (a, b, rank) has every pair of tokens that may merge.
# A step finds each word's best pair, and the row after it, whose token goes.
ENCODE_SQL = """
WITH RECURSIVE step AS (
  SELECT word, pos, token, next, pos + 1 AS after, true AS live FROM start
  UNION ALL (
    WITH best AS (
      SELECT s.word, min(p.rank * 16777216 + s.pos) AS code, arg_min(s.after, p.rank * 16777216 + s.pos) AS gone
      FROM step s JOIN pairs p ON p.a = s.token AND p.b = s.next
      WHERE live GROUP BY s.word
    ), found AS (
      SELECT b.word, b.code % 16777216 AS left_pos, (b.code // 16777216)::INTEGER AS merged, b.gone, g.next, g.after
      FROM best b JOIN step g ON g.word = b.word AND g.pos = b.gone
    )
    SELECT r.word, r.pos,
           CASE WHEN r.pos = f.left_pos THEN f.merged ELSE r.token END,
           CASE WHEN r.pos = f.left_pos THEN f.next WHEN r.after = f.left_pos THEN f.merged ELSE r.next END,
           CASE WHEN r.pos = f.left_pos THEN f.after ELSE r.after END,
           f.word IS NOT NULL
    FROM step r LEFT JOIN found f ON r.word = f.word
    WHERE r.live AND f.gone IS DISTINCT FROM r.pos
  )
)
SELECT word, list(token ORDER BY pos) AS ids FROM step WHERE NOT live GROUP BY word ORDER BY word
"""

DECODE_SQL = """
SELECT text, list(v.piece ORDER BY pos) AS pieces FROM tokens t JOIN vocabulary v ON v.token = t.token
GROUP BY text ORDER BY text
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids, from a rank file or the folder that holds it."""
    if os.path.isdir(path):
        path = os.path.join(path, RANKS_FILE)
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


class Codec:
    """Encodes and decodes with DuckDB tables of one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.con = duckdb.connect(config={"threads": 1, "memory_limit": "400MB", "temp_directory": ""})
        merges = [
            (ranks[token[:k]], ranks[token[k:]], rank)
            for token, rank in ranks.items() for k in range(1, len(token))
            if token[:k] in ranks and token[k:] in ranks
        ]
        a, b, rank = zip(*merges, strict=True) if merges else ((), (), ())
        self._load("pairs", a=pa.array(a, pa.int32()), b=pa.array(b, pa.int32()), rank=pa.array(rank, pa.int64()))
        self._load("vocabulary", token=pa.array(ranks.values(), pa.int32()), piece=pa.array(ranks, pa.binary()))
        self.bytes = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
        self.sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes[list(ranks.values())] = [len(token) for token in ranks]
        self.cache: dict[str, bytes] = {}

    def _load(self, name: str, **columns: pa.Array) -> None:
        self.con.register("given", pa.table(columns))
        self.con.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
        self.con.unregister("given")

    def codes(self, raw: list[bytes]) -> list[bytes]:
        """Little-endian 32-bit ids of some words."""
        sizes = np.array([len(w) for w in raw])
        ends = np.cumsum(sizes)
        token = self.bytes[np.frombuffer(b"".join(raw), np.uint8)]
        following = np.append(token[1:], -1)
        following[ends - 1] = -1
        self.con.register("start", pa.table({
            "word": np.repeat(np.arange(len(raw), dtype=np.int32), sizes),
            "pos": (np.arange(len(token)) - np.repeat(ends - sizes, sizes)).astype(np.int32),
            "token": token, "next": following,
        }))
        ids = self.con.sql(ENCODE_SQL).to_arrow_table()["ids"].combine_chunks()
        flat = np.asarray(ids.values).astype("<u4").tobytes()
        bounds = (4 * np.asarray(ids.offsets)).tolist()
        return [flat[i:j] for i, j in zip(bounds, bounds[1:], strict=False)]

    def long_code(self, raw: bytes, step: int = WINDOW_STEP) -> bytes:
        """Ids of a long word, put together from windows."""
        starts = range(0, max(len(raw) - step, 1), step)
        found = []
        for i in range(0, len(starts), QUERY_WORDS // 10):
            found += self.codes([raw[s : s + 2 * step] for s in starts[i : i + QUERY_WORDS // 10]])
        done, last = [], None
        for start, packed in zip(starts, found, strict=True):
            ids = np.frombuffer(packed, "<u4").astype(np.int64)
            # A token and its place in the word as one number.
            placed = (start + np.cumsum(self.sizes[ids]) - self.sizes[ids]) << 32 | ids
            if last is not None:
                _, before, after = np.intersect1d(last, placed, assume_unique=True, return_indices=True)
                if not len(before):
                    return self.long_code(raw, 2 * step)
                done.append(last[: before[0]])
                placed = placed[after[0] :]
            last = placed
        return (np.concatenate([*done, last]) & 0xFFFFFFFF).astype("<u4").tobytes()

    def learn(self, words: set[str]) -> None:
        """Put the codes of new words into the cache."""
        short = sorted(w for w in words if len(w) <= LONG_WORD)
        for i in range(0, len(short), QUERY_WORDS):
            part = short[i : i + QUERY_WORDS]
            self.cache.update(zip(part, self.codes([w.encode() for w in part]), strict=True))
        self.cache.update((w, self.long_code(w.encode())) for w in words if len(w) > LONG_WORD)

    def encode(self, texts: list[str], pattern: regex.Pattern) -> list[bytes]:
        """Packed ids of some texts."""
        if len(self.cache) > CACHE_WORDS:
            self.cache.clear()
        split = [pattern.findall(t) for t in texts]
        self.learn(set().union(*split).difference(self.cache))
        return [b"".join(map(self.cache.__getitem__, words)) for words in split]

    def decode(self, packed: list[bytes]) -> list[bytes]:
        """Bytes that some packed id sequences stand for."""
        sizes = np.array([len(p) // 4 for p in packed])
        self.con.register("tokens", pa.table({
            "text": np.repeat(np.arange(len(packed), dtype=np.int32), sizes),
            "pos": np.arange(sizes.sum(), dtype=np.int32),
            "token": np.frombuffer(b"".join(packed), "<u4").astype(np.int32),
        }))
        found = self.con.sql(DECODE_SQL).to_arrow_table()
        # The pieces lie one after the other in memory, so a text is one stretch of it.
        lists = found["pieces"].combine_chunks()
        pieces = lists.values.cast(pa.large_binary())
        ends = np.concatenate([[0], np.cumsum(pc.binary_length(pieces).to_numpy())])
        data = pieces.buffers()[2]
        bounds = ends[np.asarray(lists.offsets)].tolist()
        out = [b""] * len(packed)
        for text, start, end in zip(found["text"].to_pylist(), bounds, bounds[1:], strict=False):
            out[text] = data[start:end].to_pybytes()
        return out


def _runs(sizes: list[int], limit: int) -> Iterator[tuple[int, int]]:
    """Cut items into runs of at most ``limit`` in size, or one item."""
    start = total = 0
    for i, size in enumerate(sizes):
        if i > start and total + size > limit:
            yield start, i
            start, total = i, 0
        total += size
    if sizes:
        yield start, len(sizes)


def _encoded(batches: Iterator[pa.RecordBatch], codec: Codec, pattern: str) -> Iterator[pa.RecordBatch]:
    """(doc_id, text) batches as (doc_id, ids)."""
    split = regex.compile(pattern)
    for batch in batches:
        for texts in V.slices(batch.column(1), ENCODE_BYTES):
            part = batch.slice(texts.first, len(texts.offsets) - 1)
            ids = codec.encode([t or "" for t in part.column(1).to_pylist()], split)
            yield pa.record_batch({"doc_id": part.column(0), "ids": pa.array(ids, pa.binary())})


def _decoded(batches: Iterator[pa.RecordBatch], codec: Codec) -> Iterator[pa.RecordBatch]:
    """(doc_id, ids) batches with the bytes that the ids stand for."""
    for batch in batches:
        packed = [p or b"" for p in batch.column(1).to_pylist()]
        for i, j in _runs([len(p) // 4 for p in packed], DECODE_TOKENS):
            decoded = pa.array(codec.decode(packed[i:j]), pa.binary())
            part = batch.slice(i, j - i)
            yield pa.record_batch({"doc_id": part.column(0), "ids": part.column(1), "decoded": decoded})


def encode(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text",
           pattern: str = PATTERN) -> DataFrame:
    """Token ids of every whole text: (doc_id, ids), ids packed as little-endian 32-bit integers."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches):
        yield from _encoded(batches, Codec(shared.value), pattern)

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(run, "doc_id long, ids binary")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Adds ``decoded``, the bytes of the text, to packed ids: (doc_id, ids, decoded)."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches):
        yield from _decoded(batches, Codec(shared.value))

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, decoded binary")


def round_trip(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Ids with digests of them and of what they decode to: (doc_id, n_tokens, ids_sha256, decoded_sha256, ids).

    A task encodes and decodes its rows in one Python process, with one copy of the vocabulary.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches):
        codec = Codec(shared.value)
        yield from _decoded(_encoded(batches, codec, PATTERN), codec)
        # The process goes on to other tasks; what the codec held goes back to the machine.
        del codec
        pa.default_memory_pool().release_unused()

    both = docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(
        run, "doc_id long, ids binary, decoded binary")
    return both.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"), "ids",
    )
