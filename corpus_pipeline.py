"""Turn a raw document collection into tokens for training, stage by stage.

Each stage takes the documents that its predecessor kept; its result is written
as Parquet under the shared work folder and read again by the next one.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondcast.llm import bpe, decontamination, exact, jaccard, quality
from diamondcast.llm.tables import free_name, sent
from diamondcast.session import new_work_dir, passing_work


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    score = free_name(docs, "_quality")
    return quality.score_quality(docs, model, score_col=score).where(F.col(score) >= quality.THRESHOLD).drop(score)


def _with_keys(docs: DataFrame, key: str) -> DataFrame:
    """The rows with a key of their own, as ids can be null or name several rows.

    The key is the number of the row's file and the place in it, so it is the same
    whenever the documents are read. Documents that no file holds are stored first.
    """
    spark = docs.sparkSession
    if not docs.inputFiles():
        path = new_work_dir(spark, "documents")
        docs.write.parquet(path)
        docs = spark.read.parquet(path)
    file, number = free_name(docs, "_file"), free_name(docs, "_number")
    names = sorted(r[0] for r in docs.select("_metadata.file_path").distinct().collect())  # Spark lists them, too
    files = spark.createDataFrame(list(enumerate(names)), f"{number} long, {file} string")
    placed = docs.select("*", F.col("_metadata.file_path").alias(file), F.col("_metadata.row_index").alias(key))
    return placed.join(F.broadcast(files), file).withColumn(key, F.shiftleft(number, 40) + F.col(key)).drop(file, number)


def _without(docs: DataFrame, key: str, find_dropped: Callable[[], DataFrame]) -> DataFrame:
    """The rows whose key isn't among those found. What finding them took is removed afterwards."""
    spark = docs.sparkSession
    path = new_work_dir(spark, "dropped")
    with passing_work(spark):
        find_dropped().write.parquet(path)
    return docs.join(sent(spark.read.parquet(path)), key, "left_anti").drop(key)


def _all_but_first(docs: DataFrame, key: str, groups: DataFrame, first: Column) -> DataFrame:
    """Keys of all rows but one of each group: the one that ``first`` finds; ``groups`` has (key, group)."""
    path = new_work_dir(docs.sparkSession, "groups")
    docs.select(key, "doc_id").join(groups, key).write.parquet(path)
    members = docs.sparkSession.read.parquet(path)
    kept = members.groupBy("group").agg(first.alias("best")).select(f"best.{key}")
    return members.join(kept, key, "left_anti").select(key)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of equal texts, the one with the largest id."""
    key = free_name(docs, "_row")
    keyed = _with_keys(docs, key)

    def copies():
        found = exact.duplicate_groups(keyed, id_col=key).where("group_size > 1")
        groups = found.select(F.col("doc_id").alias(key), F.col("keep_id").alias("group"))
        return _all_but_first(keyed, key, groups, F.max(F.struct("doc_id", key)))

    return _without(keyed, key, copies)


def distinct_contents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate component, the one with the smallest id."""
    key = free_name(docs, "_row")
    keyed = _with_keys(docs, key)

    def copies():
        linked = jaccard.link_documents(keyed, id_col=key)
        groups = linked.select(F.col("doc_id").alias(key), F.col("component_id").alias("group"))
        # A row without an id stays only if no other does.
        return _all_but_first(keyed, key, groups, F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", key)))

    return _without(keyed, key, copies)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    key = free_name(docs, "_row")
    keyed = _with_keys(docs, key)
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(keyed, key, lambda: decontamination.contaminated(keyed, items, id_col=key).select(
        F.col("doc_id").alias(key)).distinct())


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents and decode the ids again, so that readers can check them."""
    return bpe.round_trip(docs, bpe.read_ranks(os.environ["TOKENIZER_DIR"]))


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", distinct_texts),
    ("n-gram Jaccard join", distinct_contents),
    ("benchmark decontamination", without_benchmark),
    ("byte-level BPE", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    path = new_work_dir(spark, "pipeline")
    for k, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, sf_dir)
        if k < len(STAGES) - 1:
            docs.write.parquet(f"{path}/{k}")
            docs = spark.read.parquet(f"{path}/{k}")
    return docs
