"""Prepare a document corpus for training: five stages from raw documents to token ids.

``run`` applies the stages to ``documents`` in turn. Each stage's result is written under the
shared checkpoint folder and read again as the next one's input, so a stage that fails
can be repeated alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyload.llm.common import read, written
from tidyload.llm.decontamination import leaked_passages
from tidyload.llm.language import fit_languages, keep_known_languages
from tidyload.llm.passages import remove_repeated_passages
from tidyload.llm.sentencepiece import decode, encode, read_model
from tidyload.llm.shingle_join import link_near_duplicates


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language the model cannot tell."""
    return keep_known_languages(docs, fit_languages(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group that shares four fifths of its five-word shingles.

    Of rows that repeat a ``doc_id``, the one with the smallest text stays, then with the smallest other columns.
    """
    repeated = written(docs.filter("doc_id is not null").groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated-ids")
    if not repeated.isEmpty():
        rest = [c for c in docs.columns if c not in ("doc_id", "text")]
        first = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id").agg(F.min(F.struct("text", *rest)).alias("row")).select("doc_id", "row.*")
        docs = written(docs.join(repeated, "doc_id", "left_anti").select(docs.columns).unionByName(first.select(docs.columns)), "single-ids")
    return _without(docs, link_near_duplicates(docs).filter("component_id <> doc_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; drop documents of which nothing is left."""
    cut = remove_repeated_passages(docs).filter((F.size("removed") == 0) | (F.trim("text") != ""))
    return cut.withColumn("n_chars", F.when(F.size("removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return _without(docs, leaked_passages(docs, read(spark, sf_dir, "benchmark")))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, their number, and the text they decode to."""
    model = read_model()
    return decode(encode(docs, model), model, into="text").select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), "ids", "text")


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
