"""Distinct authors and keywords over any range of runs, from one small stored summary per run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import vocab
from quarry.functions.text import py_strip
from quarry.operators.ordering import ordered_positions
from quarry.operators.studies import author_name

PRECISION = 14              # 2^14 registers: counts err by 0.8% (one standard deviation), small ones hardly ever
COUNTED = ["authors", "keywords"]
SCHEMA = "run_id bigint, authors binary, keywords binary"


def stored_summaries(spark: SparkSession, path: str) -> DataFrame:
    """``run_id`` and the HyperLogLog sketches of its ``authors`` and ``keywords``; empty before the first run is added."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], SCHEMA)
    return spark.read.schema(SCHEMA).parquet(path)


def add_runs(person_role: DataFrame, keywords: DataFrame, path: str) -> None:
    """Add a summary for every run that has none under ``path`` yet. Stored ones stay as they are, so add a run when it is complete."""
    author = F.when(F.col("role") == vocab.AUTHOR_ROLE, author_name(F.col("name")))
    rows = person_role.select("run_id", F.nullif(author, F.lit("")).alias("authors")).unionByName(
        keywords.select("run_id", F.nullif(F.lower(py_strip(F.col("keyword"))), F.lit("")).alias("keywords")), allowMissingColumns=True)
    new = rows.join(stored_summaries(rows.sparkSession, path).select("run_id"), "run_id", "left_anti")
    new.groupBy("run_id").agg(*[F.hll_sketch_agg(c, PRECISION).alias(c) for c in COUNTED]).write.mode("append").parquet(path)


def distinct_between(summaries: DataFrame, first: int, last: int) -> DataFrame:
    """One row: distinct ``authors`` and ``keywords`` of all runs from ``first`` to ``last``; NULL without any."""
    return summaries.filter(F.col("run_id").between(first, last)).agg(
        *[F.hll_sketch_estimate(F.hll_union_agg(c)).alias(c) for c in COUNTED])


def distinct_so_far(summaries: DataFrame) -> DataFrame:
    """Per run its distinct ``authors`` and ``keywords``, and those of this and all earlier runs (``..._so_far``).

    Runs are merged in blocks of 1, 2, 4 ... neighbours. The runs up to any one are made up of a block for each bit of their number, so no run
    needs more than a few merges and none are merged one after the other.
    """
    numbered = ordered_positions(summaries, ["run_id"])
    levels = max(1, numbered.count().bit_length())
    level = F.explode(F.sequence(F.lit(0), F.lit(levels - 1))).alias("level")
    blocks = numbered.select("position", *COUNTED, level).groupBy("level", F.expr("shiftright(position - 1, level)").alias("block")).agg(
        *[F.hll_union_agg(c).alias(c) for c in COUNTED])
    needed = numbered.select("run_id", "position", level).filter("getbit(position, level) = 1").select(
        "run_id", "level", F.expr("shiftright(position, level) - 1").alias("block"))
    so_far = needed.join(blocks, ["level", "block"]).groupBy("run_id").agg(
        *[F.hll_sketch_estimate(F.hll_union_agg(c)).alias(f"{c}_so_far") for c in COUNTED])
    return summaries.select("run_id", *[F.hll_sketch_estimate(c).alias(c) for c in COUNTED]).join(so_far, "run_id")
