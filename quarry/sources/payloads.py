"""Scan of a folder tree of held payloads (``source/folder/name``), for skip decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import vocab


def payload_tree_scan(spark: SparkSession, root: str) -> DataFrame:
    """Path (relative to ``root``), source, length and first 500 bytes of every held file.

    Spark's binary file reader skips empty files and names starting with ``_``
    or ``.``; such payloads look absent and are fetched again, which costs a
    download but loses nothing. Large trees are better kept as a payload table
    (see :func:`quarry.sources.sinks.payload_sink`), whose heads can be read
    without reading whole files.
    """
    base = root.rstrip("/")
    df = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(base)
    rel = F.regexp_replace(F.col("path"), r"^.*?" + base.replace(".", r"\.") + "/", "")
    return df.select(
        F.substring_index(rel, "/", 1).alias("source"), rel.alias("path"),
        F.col("length").alias("length"),
        F.substring(F.col("content"), 1, vocab.SNIFF_BYTES).alias("head"),
        F.col("modificationTime").alias("stored_at"))
