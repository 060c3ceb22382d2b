"""Even sharding of documents by longest-processing-time scheduling.

Equal texts stay together as one group. Groups go, largest first, to the shard
with the least bytes so far, kept in a heap. Only groups above a small share of
the whole are scheduled one by one, and their number is bounded by that share;
all others are hashed into a fixed number of bundles that are scheduled like
groups. So the schedule has a bounded size for any number of documents.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from diamondcast.session import new_work_dir

# A group of over 1/GRAIN of a shard's even share is scheduled on its own.
GRAIN = 1000
BUNDLES = 8192
# Rows numbered by one task.
BLOCK_ROWS = 200_000


def schedule(items: list[tuple[tuple[int, int], int]], shards: int) -> dict[tuple[int, int], int]:
    """Shard of every (key, size) item, largest first to the least-loaded shard; ties by key."""
    heap = [(0, s) for s in range(shards)]
    placed = {}
    for key, size in sorted(items, key=lambda x: (-x[1], x[0])):
        load, shard = heapq.heappop(heap)
        placed[key] = shard
        heapq.heappush(heap, (load + size, shard))
    return placed


def assign_shards(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Shard and place of every row: (doc_id, size, text_crc32, law, shard, slot, grown_shard).

    ``size`` is the UTF-8 length of the text plus 1; null counts as an empty
    text. Shards hold nearly equal bytes as far as groups of equal texts, which
    are never split, allow. ``slot`` numbers the rows of a shard from 0 without
    gaps, in blocks of ids. An empty table gives an empty table.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "shards")
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("group"),
    ).write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows").withColumn("bundle", F.pmod("group", F.lit(BUNDLES)))

    total, count = rows.agg(F.sum("size"), F.count("*")).first()
    limit = (total or 0) / (shards * GRAIN)
    groups = rows.groupBy("group", "bundle").agg(F.sum("size").alias("size"))
    large = groups.where(F.col("size") > limit).select("group", "size").collect()  # under shards * GRAIN rows
    small = groups.where(F.col("size") <= limit).groupBy("bundle").agg(F.sum("size").alias("size")).collect()
    placed = schedule([((0, r[0]), r[1]) for r in large] + [((1, r[0]), r[1]) for r in small], shards)

    def table(kind: int, name: str) -> DataFrame:
        found = [(key, shard) for (k, key), shard in placed.items() if k == kind]
        return F.broadcast(spark.createDataFrame(found, f"{name} long, {name}_shard int"))

    placed_rows = rows.join(table(0, "group"), "group", "left").join(table(1, "bundle"), "bundle", "left")
    blocks = 1 + count // BLOCK_ROWS
    dealt = placed_rows.select(
        "doc_id", "size", "text_crc32", F.coalesce("group_shard", "bundle_shard").alias("shard"),
        F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"),
    )
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "block").agg(F.count("*").alias("n")).select(
        "shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32")) - 1
    return dealt.withColumn("place", place).join(starts, ["shard", "block"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("start") + F.col("place")).alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )
