"""Exact deduplication through an extendible-hash index on shared files.

Every text has a 64-bit key. The index deals keys out to buckets by their
leading bits: the directory starts with one bucket and doubles, splitting each
bucket that holds more keys than its capacity. The entries are written to the
shared work folder in key order, so each task that owns a range of keys reads
only its part. Keys that several documents share form chains, and texts are
compared in full before two documents count as equal.

Everything runs as DataFrame operations. Copies are counted where they are read,
before any shuffle, so a text that fills a third of the table stays cheap.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diamondcast.llm.tables import sent
from diamondcast.session import new_work_dir

# Most keys in a bucket that isn't split further, and leading bits that the directory can use.
BUCKET_KEYS = 1 << 20
DIRECTORY_BITS = 16


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only."""
    # lower() does the same, and faster, where a text has no other letters.
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def directory(keys: DataFrame, capacity: int = BUCKET_KEYS, bits: int = DIRECTORY_BITS) -> DataFrame:
    """Bucket of every slot: (slot, bucket), for keys in a long column ``key``.

    A slot is the first ``bits`` bits of a key. Its bucket is the shortest
    prefix under which at most ``capacity`` keys lie, written as the first slot
    that it covers. There are at most 2^bits slots, whatever the input.
    """
    slots = keys.groupBy(F.shiftrightunsigned("key", 64 - bits).cast("int").alias("slot")).agg(
        F.count("*").alias("n"))
    levels = slots.select("slot", "n", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth")).withColumn(
        "first", F.expr(f"slot - pmod(slot, CAST(pow(2, {bits} - depth) AS INT))"))
    size = levels.groupBy("depth", "first").agg(F.sum("n").alias("keys"))
    fits = levels.join(size, ["depth", "first"]).where((F.col("keys") <= capacity) | (F.col("depth") == bits))
    return fits.groupBy("slot").agg(F.min_by("first", "depth").alias("bucket"))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     capacity: int = BUCKET_KEYS) -> DataFrame:
    """The group of equal texts of every row: (doc_id, keep_id, group_size, kept, text_sha256).

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty. The largest id of a group stays. Rows that repeat an id get the same
    result each, and each counts in ``group_size``. An empty table gives none.
    """
    path = new_work_dir(docs.sparkSession, "exact")
    text = lower_ascii(F.coalesce(F.col(text_col), F.lit("")))
    read = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
    entries = read.select("doc_id", F.xxhash64("text").alias("key"), F.sha2("text", 256).alias("text_sha256"))
    entries.write.parquet(f"{path}/entries")
    entries = docs.sparkSession.read.parquet(f"{path}/entries")

    slots = F.broadcast(directory(entries.select("key").distinct(), capacity))
    slot = F.shiftrightunsigned("key", 64 - DIRECTORY_BITS).cast("int")
    placed = entries.withColumn("slot", slot).join(slots, "slot").drop("slot")
    placed.repartitionByRange("bucket", "key", "doc_id").sortWithinPartitions("bucket", "key").write.parquet(
        f"{path}/index")
    index = docs.sparkSession.read.parquet(f"{path}/index")

    chains = index.groupBy("bucket", "key").agg(F.count("*").alias("entries"), F.max("doc_id").alias("last"))
    chains.where("entries > 1").select("key").write.parquet(f"{path}/shared")
    shared = sent(docs.sparkSession.read.parquet(f"{path}/shared"))
    # The texts of a chain, each once, with the rows that have it.
    texts = read.withColumn("key", F.xxhash64("text")).join(shared, "key").groupBy("key", "text").agg(
        F.count("*").alias("group_size"), F.max("doc_id").alias("keep_id"))
    equal = texts.select("key", F.sha2("text", 256).alias("text_sha256"), "group_size", "keep_id")
    found = index.join(equal, ["key", "text_sha256"], "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256",
    )
