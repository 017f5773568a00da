"""Catalog sinks: append a run to the stored catalog, export CSV, keep payload bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import vocab
from quarry.tables import COLUMNS, SCHEMAS

# Children first, projects last: a reader that keys on the runs present in
# projects never sees a run whose children are still being written.
APPEND_ORDER = ["files", "keywords", "person_role", "licenses", "projects"]


def catalog_append(tables: dict[str, DataFrame], target: str) -> None:
    """Append one batch of the five catalog tables under ``target``, partitioned by ``run_id``.

    Tables are created by the first append; a rerun appends again (no deduplication).
    """
    for name in APPEND_ORDER:
        df = tables[name].select(*COLUMNS[name])
        df.write.mode("append").partitionBy("run_id").parquet(f"{target.rstrip('/')}/{name}")


def read_catalog(spark: SparkSession, target: str, name: str, run_id=None) -> DataFrame:
    """Read one stored catalog table, optionally only one run (a partition read)."""
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{target.rstrip('/')}/{name}")
    if run_id is not None:
        df = df.filter(F.col("run_id") == run_id)
    return df.select(*COLUMNS[name])


CSV_OPTIONS = {
    "header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"', "emptyValue": '""',
    "nullValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "quoteAll": "false", "lineSep": "\n",
}


def _export_frame(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        if f.name == "run_id":
            continue
        c = F.col(f.name)
        if f.dataType.typeName() == "timestamp":
            c = F.date_format(F.to_utc_timestamp(c, F.current_timezone()), "yyyy-MM-dd HH:mm:ss")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def csv_export(tables: dict[str, DataFrame], out_dir: str) -> dict[str, int]:
    """Write each non-empty table as ``<table>_export`` CSV ordered by id; return rows written.

    The global sort range-partitions the rows, so part files are written in id
    order. Empty tables write nothing and report 0.
    """
    written = {}
    for name, df in tables.items():
        if df.isEmpty():
            written[name] = 0
            continue
        frame = _export_frame(df.orderBy("id"))
        frame.write.mode("errorifexists").options(**CSV_OPTIONS).csv(f"{out_dir.rstrip('/')}/{name}_export")
        written[name] = df.count()
    return written


def payload_sink(outcomes: DataFrame, target: str) -> None:
    """Keep the bytes of succeeded downloads under their storage path; failures store nothing.

    ``outcomes`` carries ``status``, ``path``, ``file_id``, ``run_id``, ``source``, ``received_bytes``
    and ``content``. ``length`` is the payload's own, and ``complete`` says whether ``content`` has
    all of it. Rows are keyed by path and file id, partitioned by source.
    """
    size = F.length("content").cast("bigint")
    length = F.coalesce(F.col("received_bytes"), size)
    ok = outcomes.filter(F.col("status") == vocab.SUCCEEDED).select(
        "source", "path", "file_id", "run_id", length.alias("length"), (size == length).alias("complete"), "content")
    ok.write.mode("append").partitionBy("source").parquet(target)


PAYLOAD_SCHEMA = "path string, file_id bigint, run_id bigint, length bigint, complete boolean, content binary, source string"
