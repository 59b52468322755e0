"""From raw documents to training sequences: a pipeline of five stages.

Each stage takes ``(spark, docs, location)`` and returns a DataFrame, which is written before the next one
reads it, so a lost executor repeats one stage at most. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.llm import contamination, minhash, packing, suffixes, toxicity
from wardflow.llm.common import read_table, tokenizer_file
from wardflow.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that the toxicity classifier accepts."""
    return toxicity.without_toxic(docs, read_table(spark, location, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return minhash.without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents without the passages of 200 bytes or more that occur more than once."""
    return suffixes.without_repeated(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return contamination.without_items(docs, read_table(spark, location, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Where each piece of each document goes in sequences of 2048 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """Apply all stages to the documents at ``location``."""
    docs = read_table(spark, location, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, location).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
