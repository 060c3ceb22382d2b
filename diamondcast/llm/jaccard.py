"""Similarity join of documents in the metric space of the Jaccard distance.

A document is the set of its distinct word shingles; two documents link when
their Jaccard distance is at most a radius. The join is exact:

1. Every document enters the regions of its rarest shingles. Linked documents
   share a known number of these, so every link lies inside a region, and
   documents that share fewer with all others are done.
2. Each region elects a pivot document, and all its members' distances to the
   pivot are computed. Members within the radius link to the pivot, which also
   connects them with each other.
3. By the triangle inequality two linked members differ by at most the radius
   in their distance to the pivot. So the other members fall into rings of that
   width around the pivot, and each ring takes in the next one. Rings that are
   too large elect pivots again.
4. A ring that fits a task is split between two far members, the border doubled,
   until few are left to compare. Rings that don't shrink are joined in blocks.

Equal sets count as one member, and members that are connected already are not
compared again, so a group of copies costs its size, not its square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondcast.llm import textvec as V
from diamondcast.llm.components import components
from diamondcast.session import new_work_dir

WORDS = 5
# Links need 100 * intersection >= SIMILARITY * union.
SIMILARITY = 80
# Counters of the shingle frequency sketch; collisions change only the order.
SKETCH = 1 << 20
_BLOCK = 1 << 12
# Shingles that one task may hold of a ring, and rounds of new pivots before blocks.
TASK_SHINGLES = 2_000_000
ROUNDS = 4
# Rows of keys that may be sent to every task; beyond it joins shuffle.
BROADCAST_ROWS = 2_000_000


def shingle_sets(column: pa.Array, n: int = WORDS) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of every text.

    A text with fewer than ``n`` words has its whole word sequence as one
    shingle; one without words, or null, has none.
    """
    table = V.lower_table()
    for texts in V.slices(column):
        found = V.words(texts, table)
        grams = V.ngrams(found, n)
        for i in range(len(texts.offsets) - 1):
            lo, hi = grams.bounds[i], grams.bounds[i + 1]
            if lo < hi:
                yield np.unique(grams.hashes[lo:hi])
            else:
                own = found.hashes[found.bounds[i] : found.bounds[i + 1]]
                whole = V.Words(own, np.array([0, len(own)]))
                yield V.ngrams(whole, len(own)).hashes if len(own) else own


def _bucket(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(44)).astype(np.int64)


def shingle_levels(docs: DataFrame, text_col: str, n: int) -> np.ndarray:
    """How common shingles are, on a logarithmic scale, for each sketch counter.

    Every task counts its documents' shingles in a vector of fixed length; the
    vectors are added up block by block, and one byte per counter comes back.
    """

    def count(batches):
        total = np.zeros(SKETCH, np.int64)
        for batch in batches:
            held: list[np.ndarray] = []
            size = 0
            for s in shingle_sets(batch.column(0), n):
                held.append(_bucket(s))
                size += len(s)
                if size > SKETCH:
                    total += np.bincount(np.concatenate(held), minlength=SKETCH)
                    held, size = [], 0
            if held:
                total += np.bincount(np.concatenate(held), minlength=SKETCH)
        if total.any():
            counts = total.astype(np.uint32).reshape(-1, _BLOCK)
            yield pa.record_batch({
                "block": pa.array(range(len(counts)), pa.int32()),
                "counts": pa.array([c.tobytes() for c in counts], pa.binary()),
            })

    def add(parts: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(c, np.uint32).astype(np.float64) for c in parts["counts"].to_pylist())
        level = np.round(8 * np.log2(1 + total)).clip(0, 255).astype(np.uint8)
        return pa.table({"block": parts["block"][:1], "levels": pa.array([level.tobytes()], pa.binary())})

    blocks = docs.select(text_col).mapInArrow(count, "block int, counts binary")
    levels = np.zeros((SKETCH // _BLOCK, _BLOCK), np.uint8)
    for row in blocks.groupBy("block").applyInArrow(add, "block int, levels binary").collect():
        levels[row["block"]] = np.frombuffer(row["levels"], np.uint8)
    return levels.reshape(-1)


def _least_shared(size: int):
    """Rare shingles that a set shares with any set it links with."""
    return 1 + size // 20


def rare_shingles(s: np.ndarray, levels: np.ndarray, similarity: int) -> np.ndarray:
    """The rarest shingles of a set, enough to share ``_least_shared`` with any linked set.

    A linked set holds at least ``similarity`` percent of the shingles, so it
    misses no more than the rest of them.
    """
    missed = len(s) - -(-similarity * len(s) // 100)
    order = np.lexsort((s, levels[_bucket(s)]))
    return s[order[: missed + _least_shared(len(s))]]


def _row_key(id_col: str, text_col: str):
    """Key of a row's id and text, as ids can be null or name several texts."""
    return F.xxhash64(F.col(id_col).cast("long"), F.col(text_col)).alias("row_key")


def _sets(docs: DataFrame, id_col: str, text_col: str, n: int, similarity: int) -> DataFrame:
    """(doc_id, row_key, n_shingles, set_key, rare): a set's size, fingerprint and rarest shingles."""
    levels = docs.sparkSession.sparkContext.broadcast(shingle_levels(docs, text_col, n))

    def describe(batches):
        for batch in batches:
            sizes, keys, rare = [], [], []
            for s in shingle_sets(batch.column(1), n):
                sizes.append(len(s))
                keys.append(int(V.mix(s * np.uint64(len(s) * 2 + 1)).sum(dtype=np.uint64).view(np.int64)))
                rare.append(rare_shingles(s, levels.value, similarity).view(np.int64) if len(s) else s.view(np.int64))
            bounds = np.cumsum([0, *map(len, rare)])
            flat = np.concatenate([np.zeros(0, np.int64), *rare])
            yield pa.record_batch({
                "doc_id": batch.column(0).cast(pa.int64()), "row_key": batch.column(2), "n_shingles": pa.array(sizes, pa.int64()),
                "set_key": pa.array(keys, pa.int64()),
                "rare": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat)),
            })

    chosen = docs.select(F.col(id_col).cast("long"), F.col(text_col), _row_key(id_col, text_col))
    return chosen.mapInArrow(describe, "doc_id long, row_key long, n_shingles long, set_key long, rare array<long>")


def _full_sets(docs: DataFrame, wanted: DataFrame, id_col: str, text_col: str, n: int) -> DataFrame:
    """(set_key, shingles) for the wanted (row_key, set_key) rows; a repeated row can give its set again."""

    def read(batches):
        seen: set[int] = set()
        for batch in batches:
            new = [not (k in seen or seen.add(k)) for k in batch.column(0).to_pylist()]
            if not any(new):
                continue
            if not all(new):
                batch = batch.filter(pa.array(new))
            sets = list(shingle_sets(batch.column(1), n))
            bounds = np.cumsum([0, *map(len, sets)])
            flat = np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)
            yield pa.record_batch({
                "set_key": batch.column(0),
                "shingles": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat)),
            })

    texts = docs.select(_row_key(id_col, text_col), F.col(text_col).alias("text"))
    found = texts.join(_sent(wanted), "row_key").select("set_key", "text")
    return found.mapInArrow(read, "set_key long, shingles array<long>")


def _once(sets: DataFrame, path: str) -> DataFrame:
    """Every set once; tables without repeated rows are passed on as they are."""
    repeated = sets.groupBy("set_key").count().where("count > 1").select("set_key")
    if repeated.isEmpty():
        return sets
    repeated = _stored(repeated, f"{path}/repeated")
    single = sets.join(_sent(repeated), "set_key", "left_anti")
    return _stored(single.union(sets.join(_sent(repeated), "set_key").dropDuplicates(["set_key"])), f"{path}/once")


# ---------------------------------------------------------------- inside one task


class _Region:
    """Members of a ring and the links that connect them."""

    def __init__(self, keys: list[int], sets: list[np.ndarray], linked: list[bool], similarity: int):
        self.keys, self.sets, self.similarity = keys, sets, similarity
        self.group = np.arange(len(keys))
        self.links: list[tuple[int, int]] = []
        first = next((i for i, x in enumerate(linked) if x), 0)
        self.group[np.array(linked, bool)] = first

    def overlaps(self, pivot: int, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Intersection and union sizes of the pivot with other members."""
        sets = [self.sets[i] for i in others]
        sizes = np.array([len(s) for s in sets])
        flat, own = np.concatenate(sets), self.sets[pivot]
        at = np.minimum(np.searchsorted(own, flat), len(own) - 1)
        shared = np.add.reduceat((own[at] == flat).astype(np.int64), np.cumsum(sizes) - sizes)
        return shared, sizes + len(own) - shared

    def compare(self, pivot: int, others: np.ndarray) -> np.ndarray:
        """Link the pivot with the others in reach; return all their distances."""
        shared, union = self.overlaps(pivot, others)
        for i in others[100 * shared >= self.similarity * union]:
            if self.group[i] != self.group[pivot]:
                self.links.append((self.keys[pivot], self.keys[i]))
                self.group[self.group == self.group[i]] = self.group[pivot]
        return 1 - shared / union

    def join(self, members: np.ndarray, leaf: int = 24) -> None:
        """Connect all linked members: split between two far pivots, then join both sides."""
        todo = [members]
        while todo:
            members = todo.pop()
            if len(np.unique(self.group[members])) < 2:
                continue
            if len(members) > leaf:
                first = self.compare(members[0], members)
                second = self.compare(members[int(first.argmax())], members)
                border = 2 * (1 - self.similarity / 100) + 1e-9
                sides = [members[first <= second + border], members[second <= first + border]]
                if max(map(len, sides)) <= 0.8 * len(members):
                    todo += sides
                    continue
            for k, i in enumerate(members[:-1]):
                rest = members[k + 1 :]
                rest = rest[self.group[rest] != self.group[i]]
                if len(rest):
                    self.compare(i, rest)


def _join_ring(similarity: int):
    def join(part: pa.Table) -> pa.Table:
        keys, linked = part["set_key"].to_pylist(), part["linked"].to_pylist()
        sets = [np.asarray(s.values).view(np.uint64) for s in part["shingles"]]
        region = _Region(keys, sets, linked, similarity)
        region.join(np.arange(len(keys)))
        a, b = zip(*region.links, strict=True) if region.links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return join


# ---------------------------------------------------------------- across tasks


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _sent(keys: DataFrame) -> DataFrame:
    """Send a table of keys to all tasks if it is small enough."""
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys


def _regions(described: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Members (region, set_key) of all regions that can hold links, and one row of each member."""
    postings = described.select("set_key", F.explode("rare").alias("region"))
    regions = _stored(postings.groupBy("region").agg(
        F.min("set_key").alias("low"), F.max("set_key").alias("high"), F.count("*").alias("rows"),
    ).where("low != high"), f"{path}/regions")
    couples = regions.where("rows = 2").select("region", F.explode(F.array("low", "high")).alias("set_key"))
    crowds = postings.join(_sent(regions.where("rows > 2").select("region")), "region").select("region", "set_key")
    members = _stored(couples.union(crowds.distinct()), f"{path}/members")
    sets = described.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("row_key").alias("row_key"), F.first("n_shingles").alias("size"))
    enough = members.groupBy("set_key").count().join(sets, "set_key").where("count >= 1 + floor(size / 20)")
    wanted = _stored(enough.select("set_key", "row_key"), f"{path}/wanted")
    return members.join(_sent(wanted.select("set_key")), "set_key"), wanted


def _pivot_round(members: DataFrame, sets: DataFrame, similarity: int, path: str) -> DataFrame:
    """Distance of every region member to its region's pivot.

    ``members`` has (region, set_key). Regions that elect the same pivot become
    one. Returns (pivot, set_key, size, ring, linked), the pivot itself left out.
    """
    pivots = members.groupBy("region").agg(F.min("set_key").alias("pivot"), F.max("set_key").alias("other"))
    pairs = _stored(members.join(pivots.where("pivot != other"), "region").where("set_key != pivot").select(
        "pivot", "set_key").distinct(), path)
    centres = pairs.select(F.col("pivot").alias("set_key")).distinct()
    own = sets.join(_sent(centres), "set_key").select(
        F.col("set_key").alias("pivot"), F.col("shingles").alias("pivot_shingles"))
    both = sets.join(_sent(pairs), "set_key").join(own, "pivot")
    shared = F.size(F.array_intersect("shingles", "pivot_shingles"))
    sized = both.select("pivot", "set_key", F.size("shingles").alias("size"), shared.alias("shared"),
                        (F.size("shingles") + F.size("pivot_shingles")).alias("total"))
    union = F.col("total") - F.col("shared")
    width = 100 - similarity
    ring = F.floor(100 * (union - F.col("shared")) / (width * union)).cast("int") if width else F.lit(0)
    return sized.select("pivot", "set_key", "size", ring.alias("ring"),
                        (100 * F.col("shared") >= similarity * union).alias("linked"))


def _rings(distances: DataFrame) -> DataFrame:
    """Each ring with the next one around it, where links can still be missing.

    Members linked to the pivot are connected, so a ring counts only if it has
    another member besides them.
    """
    cells = distances.select("*", F.explode(F.array_distinct(F.array(
        F.col("ring"), F.greatest(F.col("ring") - 1, F.lit(0))))).alias("cell"))
    region = F.xxhash64("pivot", "cell")
    cells = cells.select(region.alias("region"), "set_key", "size", "linked")
    open_cells = cells.groupBy("region").agg(
        F.count("*").alias("members"), F.sum("size").alias("shingles"), F.min("linked").alias("closed"))
    return cells.join(open_cells.where("members > 1 AND NOT closed").drop("closed"), "region")


def _in_blocks(rings: DataFrame, task_shingles: int) -> DataFrame:
    """Deal large rings out as all pairs of blocks, each pair small enough for a task."""
    blocks = F.ceil(2 * F.col("shingles") / task_shingles).cast("int")
    blocks = F.when(F.col("shingles") <= task_shingles, 1).otherwise(blocks)
    dealt = rings.withColumn("blocks", blocks).withColumn("own", F.pmod(F.xxhash64("set_key"), F.col("blocks")))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with")
    dealt = dealt.select("region", "set_key", "linked", "own", other)
    return dealt.select("region", F.least("own", "with").alias("i"), F.greatest("own", "with").alias("j"),
                        "set_key", "linked")


def similar_sets(members: DataFrame, sets: DataFrame, path: str, similarity: int = SIMILARITY,
                 task_shingles: int = TASK_SHINGLES, rounds: int = ROUNDS) -> DataFrame:
    """Links (a, b) that connect all sets within reach inside the given regions."""
    links, small = [], []
    for level in range(rounds):
        distances = _stored(_pivot_round(members, sets, similarity, f"{path}/pairs-{level}"),
                            f"{path}/distances-{level}")
        links.append(distances.where("linked").select(F.col("pivot").alias("a"), F.col("set_key").alias("b")))
        rings = _stored(_rings(distances), f"{path}/rings-{level}")
        small.append(rings.where(F.col("shingles") <= task_shingles))
        members = rings.where(F.col("shingles") > task_shingles)
        if members.isEmpty():
            break
    else:
        small.append(members)
    rings = small[0]
    for more in small[1:]:
        rings = rings.unionByName(more)
    dealt = sets.join(_sent(_in_blocks(rings, task_shingles)), "set_key")
    found = dealt.groupBy("region", "i", "j").applyInArrow(_join_ring(similarity), "a long, b long")
    for more in links:
        found = found.union(more)
    return found


def link_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = WORDS,
                   similarity: int = SIMILARITY, task_shingles: int = TASK_SHINGLES) -> DataFrame:
    """Component of every document under the Jaccard link: (doc_id, n_shingles, component_id).

    ``component_id`` is the smallest id reachable by links, the document's own
    included. Null texts and texts without words have no shingles and link with
    nothing. Rows that repeat an id and text get the same result each. Shingles
    and sets are told apart by 64-bit hashes.
    """
    spark: SparkSession = docs.sparkSession
    path = new_work_dir(spark, "jaccard")
    described = _stored(_sets(docs, id_col, text_col, n, similarity), f"{path}/sets")
    members, wanted = _regions(described, path)
    sets = _once(_stored(_full_sets(docs, wanted, id_col, text_col, n), f"{path}/shingles"), path)
    links = _stored(similar_sets(members, sets, path, similarity, task_shingles), f"{path}/links")
    roots = components(links).select(F.col("key").alias("set_key"), "root")
    placed = described.select("doc_id", "n_shingles", "set_key").join(roots, "set_key", "left").withColumn(
        "root", F.coalesce("root", "set_key"))
    least = placed.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("least"))
    component = F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id"))
    return placed.join(least, "root", "left").select("doc_id", "n_shingles", component.alias("component_id"))
