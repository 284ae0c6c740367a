"""From raw documents to encoded training text, stage by stage.

Each stage gets what the stage before has kept, and its result is written and read again before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstar.llm.benchmark_leaks import without_leaks
from tillstar.llm.line_duplicates import without_repeated_lines
from tillstar.llm.near_duplicates import one_of_each
from tillstar.llm.quality import good_documents
from tillstar.llm.stored import stored
from tillstar.llm.trie_encoding import round_trip


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, trained on the folder's labels, doesn't reject."""
    return good_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that earlier ones have."""
    return without_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the folder's benchmark."""
    return without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encoding(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token counts and digests of the encoded and decoded texts."""
    return round_trip(docs)


STAGES = [
    ("quality", quality),
    ("lines", lines),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("encoding", encoding),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "stage")
    return docs
