"""From raw documents to training windows: four stages, each working on all that the one before kept.

``run`` writes every stage's result as Parquet to the session's checkpoint folder and reads it back for the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import quality, queries, simhash
from quarry.session import scratch_path
from quarry.tables import read


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose id isn't among ``rejected``; those without an id stay."""
    return docs.join(rejected.select(F.col("doc_id").alias("_rejected")).distinct(), F.col("doc_id") == F.col("_rejected"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    scored = queries.scored_toxicity(docs, read(spark, root, "documents"), read(spark, root, "labels"))
    return _without(docs, scored.filter("predicted = 1"))


def drop_poor(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return _without(docs, quality.judge(docs, read(spark, root, "labels")).filter("NOT kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs, shingle=3, max_bits=3)


def pack_windows(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The remaining documents in windows of 2048 tokens."""
    return queries.packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("near-duplicates", drop_near_duplicates),
    ("packing", pack_windows),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages in turn over the documents of a folder; returns the last one's result."""
    folder, docs = scratch_path(spark, "corpus"), read(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
