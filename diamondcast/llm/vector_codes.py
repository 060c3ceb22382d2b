"""Compress vectors to short codes: product quantisation with ball k-means.

Vectors are cut into parts, and every part position has a codebook of entries. A
vector's code names the nearest entry of each part. Codebooks are fitted in rounds:
assign all parts, then move every entry to the mean of its parts.

An assignment starts from the entry that each part had before. The parts of an
entry lie in a ball around it. Only entries within twice the ball's radius are its
neighbours and can be nearer to any of these parts. A part that lies nearer to its
entry than half the way to the closest neighbour is in the stable core and keeps
its entry without another comparison. The others lie in rings around it, and a
part is compared only with the neighbours that its ring admits.

Components are whole numbers, so distances, ties and means are exact and don't
depend on how rows are spread. The rounds are few, and tasks repeat the earlier
ones from the vectors instead of storing codes between them: behind the first
round most parts lie in stable cores. Between rounds only sums of each entry's parts
are collected, as many numbers as the codebooks have.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diamondcast.session import new_work_dir

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
# Labels whose totals are sent to every task; beyond it the join shuffles.
BROADCAST_LABELS = 1_000_000


def part_bounds(width: int, parts: int) -> list[tuple[int, int]]:
    """Start and end of every part; they differ by at most one component in length."""
    cuts = [width * p // parts for p in range(parts + 1)]
    return list(zip(cuts, cuts[1:], strict=False))


def nearest(x: np.ndarray, own: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of every row of ``x`` and the squared distance; ties go to the lower entry.

    ``own`` is the entry around which a row is searched; any entry gives the right
    result, a near one gives it sooner.
    """
    gaps = ((entries[:, None] - entries) ** 2).sum(2)
    np.fill_diagonal(gaps, -1)  # an entry comes first among its equals
    order = gaps.argsort(1, kind="stable")
    gaps = np.take_along_axis(gaps, order, 1)
    away = ((x - entries[own]) ** 2).sum(1)
    radius = np.zeros(len(entries), np.int64)
    np.maximum.at(radius, own, away)
    neighbours = (gaps <= 4 * radius[:, None]).sum(1)
    code, best = own.copy(), away.copy()
    rows = np.arange(len(x))
    for ring in range(1, neighbours.max(initial=0)):
        # Half the way to this neighbour, squared: what lies nearer can't change to it or to those behind it.
        rows = rows[gaps[own[rows], ring] <= 4 * away[rows]]
        other = order[own[rows], ring]
        distance = ((x[rows] - entries[other]) ** 2).sum(1)
        closer = (distance < best[rows]) | ((distance == best[rows]) & (other < code[rows]))
        code[rows[closer]], best[rows[closer]] = other[closer], distance[closer]
    return code, best


def assign(x: np.ndarray, codebooks: list[np.ndarray], parts: int) -> tuple[np.ndarray, np.ndarray]:
    """Codes (row, part) under the last codebooks, by way of all before, and each row's error."""
    codes = np.zeros((len(x), parts), np.int64)
    error = np.zeros(len(x), np.int64)
    for p, (lo, hi) in enumerate(part_bounds(x.shape[1], parts)):
        for entries in codebooks:
            codes[:, p], distance = nearest(x[:, lo:hi], codes[:, p], entries[:, lo:hi])
        error += distance
    return codes, error


def _components(column: pa.Array, width: int) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * SCALE).astype(np.int64).reshape(-1, width)


def _means(vectors: DataFrame, codebooks: list[np.ndarray], parts: int) -> np.ndarray:
    """The last codebooks with every entry moved to the floored mean of its parts."""
    last = codebooks[-1]
    width = last.shape[1]

    def add(batches):
        sums, counts = np.zeros_like(last), np.zeros_like(last)
        for batch in batches:
            x = _components(batch.column(0), width)
            codes, _ = assign(x, codebooks, parts)
            for p, (lo, hi) in enumerate(part_bounds(width, parts)):
                np.add.at(sums[:, lo:hi], codes[:, p], x[:, lo:hi])
                counts[:, lo:hi] += np.bincount(codes[:, p], minlength=len(last))[:, None]
        entry, component = np.nonzero(counts)
        yield pa.record_batch({"entry": entry, "component": component, "total": sums[entry, component],
                               "n": counts[entry, component]})

    rows = vectors.mapInArrow(add, "entry long, component long, total long, n long")
    moved = last.copy()
    for r in rows.groupBy("entry", "component").agg(F.sum("total"), F.sum("n")).collect():
        moved[r[0], r[1]] = r[2] // r[3]
    return moved


def codebook_digest(codebook: np.ndarray, parts: int) -> str:
    """SHA-256 of the components as decimal text by part, entry and position."""
    ordered = [codebook[:, lo:hi].reshape(-1) for lo, hi in part_bounds(codebook.shape[1], parts)]
    return hashlib.sha256(",".join(map(str, np.concatenate(ordered).tolist())).encode()).hexdigest()


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
             id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Code and error of every vector: (vec_id, code, error, label_error, codebooks_sha256).

    A component x becomes floor(4096 x). ``code`` has two hex digits for each part,
    ``error`` is the squared distance to the entries it names, and ``label_error``
    the sum of errors over vectors of the same label, those without one together.
    Codebooks start as the vectors of the smallest ids.

    Left out are vectors that are null or empty or hold a null or non-finite
    component, and those whose length isn't that of the smallest id's vector. With
    fewer vectors than entries, codebooks are that much smaller. Repeated rows stay
    and count each. An empty table gives an empty table.
    """
    spark = vectors.sparkSession
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    kept = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"),
                          F.col(label_col).alias("label")).where((F.size("vector") > 0) & finite)
    by_id = [F.col("vec_id").asc_nulls_last(), F.col("vector")]
    first = kept.orderBy(*by_id).select("vector").first()
    if first is None:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    width = len(first[0])
    kept = kept.where(F.size("vector") == width)
    seeds = np.array([r[0] for r in kept.orderBy(*by_id).limit(entries).select("vector").collect()], np.float64)
    codebooks = [np.floor(seeds * SCALE).astype(np.int64)]
    for _ in range(rounds):
        codebooks.append(_means(kept.select("vector"), codebooks, parts))

    def encode(batches):
        for batch in batches:
            codes, error = assign(_components(batch.column(1), width), codebooks, parts)
            digits = codes.astype(np.uint8).tobytes().hex()
            text = [digits[i : i + 2 * parts] for i in range(0, len(digits), 2 * parts)]
            yield pa.record_batch({"vec_id": batch.column(0), "label": batch.column(2), "code": pa.array(text, pa.string()),
                                   "error": error})

    kind = {f.name: f.dataType.simpleString() for f in kept.schema}
    path = new_work_dir(spark, "vector-codes")
    kept.mapInArrow(encode, f"vec_id {kind['vec_id']}, label {kind['label']}, code string, error long").write.parquet(path)
    coded = spark.read.parquet(path)
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    if totals.count() <= BROADCAST_LABELS:
        totals = F.broadcast(totals)
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error",
        F.lit(codebook_digest(codebooks[-1], parts)).alias("codebooks_sha256"))
