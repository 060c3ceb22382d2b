"""The operators applied to whole tables: each takes a session and the folder of the tables.

``TOKENIZER_DIR`` names the folder of tokenizer files where no other is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diamondcast.llm import (
    bpe, decontamination, exact, jaccard, language, quality, shards, token_counts, toxicity, urls, vector_codes, wrappers,
)
from diamondcast.llm.samples import id_bucket


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return jaccard.link_documents(_table(spark, data_dir, "documents"))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return wrappers.extract_articles(_table(spark, data_dir, "pages"))


def token_round_trip(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the decoded text."""
    ranks = bpe.read_ranks(tokenizer or os.environ["TOKENIZER_DIR"])
    return bpe.round_trip(_table(spark, data_dir, "documents"), ranks).drop("ids")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the ids is held out from training."""
    docs = _table(spark, data_dir, "documents")
    held_out = id_bucket("doc_id", 4) == 2
    model = language.train_language(docs.where(~held_out))
    return language.predict_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of nearly equal bytes."""
    return shards.assign_shards(_table(spark, data_dir, "documents"), 8)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The row that stays for every document among equal texts."""
    return exact.duplicate_groups(_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block verdict on every page's URL."""
    rules = spark.createDataFrame(urls.RULES, "rule string, verdict string")
    return urls.judge_urls(_table(spark, data_dir, "pages"), rules)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a third of the ids is held out from training."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = id_bucket("doc_id", 3) == 1
    model = quality.train_quality(docs, labels.where(~held_out))
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the ids is held out from training."""
    docs, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    held_out = id_bucket("doc_id", 4) == 2
    model = toxicity.train_toxicity(docs, labels.where(~held_out))
    flagged = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", flagged.alias("predicted"))


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark."""
    return decontamination.contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Short code of every embedding, with its error and that of its label."""
    return vector_codes.compress(_table(spark, data_dir, "embeddings"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is too long for a training sequence."""
    model = token_counts.read_model(tokenizer or os.environ["TOKENIZER_DIR"])
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), model)
