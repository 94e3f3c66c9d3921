"""The corpus pipeline keeps the columns of its input and ends in token ids."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F


def test_pipeline_on_odd_rows(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    start = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, odd)
        assert after.dtypes == start.dtypes
        docs = after.checkpoint()
        assert 0 < docs.count() <= start.count()
    assert docs.filter(F.trim("text") == "").isEmpty()
    assert corpus_pipeline.STAGES[-1][1](spark, docs, odd).filter("n_tokens < 2").isEmpty()


def test_one_row_stays_of_repeated_and_equal_rows(spark):
    text = "some words that every one of these rows has in common with the others"
    docs = spark.createDataFrame([(3, text, 1), (3, text, 2), (5, text, 3), (7, "other words stay here as nothing else has them", 4), (None, "x", 5)], "doc_id long, text string, n_chars long")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.n_chars for r in kept.collect()) == [1, 4, 5]
