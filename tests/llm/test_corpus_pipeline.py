"""Stages of the corpus pipeline on rows whose ids are null or repeated."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

TEXT = " ".join(f"word{i}" for i in range(60))
NEAR = TEXT.replace("word0 ", "other ")
OTHER = " ".join(f"else{i}" for i in range(60))


@pytest.mark.parametrize("stage,copy", [("distinct_texts", TEXT), ("distinct_contents", NEAR)])
def test_copies_go_whatever_their_ids(spark, stage, copy):
    keep_one = getattr(corpus_pipeline, stage)

    def left(rows):
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        return sorted(map(tuple, keep_one(spark, docs, "").collect()), key=repr)

    assert left([(1, TEXT), (1, TEXT), (1, OTHER)]) == [(1, OTHER), (1, TEXT)]
    assert left([(None, TEXT), (None, copy), (None, OTHER), (7, TEXT)]) == [(7, TEXT), (None, OTHER)]
    best = (3, TEXT) if stage == "distinct_texts" else (2, copy)
    assert left([(3, TEXT), (2, copy), (2, OTHER)]) == sorted([best, (2, OTHER)], key=repr)


def test_only_the_rows_with_a_passage_go(spark, tmp_path):
    spark.createDataFrame([(1, TEXT)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame([(None, TEXT), (1, TEXT), (1, OTHER), (None, OTHER)], "doc_id long, text string")
    found = corpus_pipeline.without_benchmark(spark, docs, str(tmp_path)).collect()
    assert sorted(map(tuple, found), key=repr) == [(1, OTHER), (None, OTHER)]


def test_all_stages_over_odd_tables(spark, tmp_path):
    """Made-up documents with clashing column names, null and repeated ids; then none at all."""
    rows = [(1, TEXT, 1), (1, TEXT, 2), (2, NEAR, 3), (None, OTHER, 4), (3, None, 5), (4, "", 6), (5, "passage " + TEXT[::-1], 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _row int").withColumn("_quality", F.lit("x"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, TEXT[::-1])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for k, table in enumerate((docs, docs.limit(0))):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            result = stage(spark, table, str(tmp_path))
            assert result.columns == docs.columns, name
            result.write.parquet(f"{tmp_path}/{k}-{name}")
            table = spark.read.parquet(f"{tmp_path}/{k}-{name}")
        assert sorted((r["doc_id"] or 0, r["_row"]) for r in table.collect()) == [[(0, 4), (1, 2), (4, 6)], []][k]
        encoded = corpus_pipeline.STAGES[-1][1](spark, table, str(tmp_path))
        assert encoded.where("n_tokens > 0").count() == [2, 0][k]
