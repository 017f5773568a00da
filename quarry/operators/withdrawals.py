"""Studies that their repository has deleted since they were harvested: out of the catalog, and what is still held of them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry import vocab
from quarry.functions.identifiers import study_number
from quarry.operators.catalog import study_number_extract
from quarry.operators.downloads import catalog_paths
from quarry.operators.requests import request_outcome
from quarry.sources.responses import oai_parsed, parse_oai


def withdrawn_studies(responses: DataFrame) -> DataFrame:
    """``study_number`` and ``run_id`` of studies whose records are all marked deleted in the latest run that lists them.

    Studies are read from each page before requests are settled, so page bodies never move.
    """
    x = parse_oai(F.col("body"))
    listed = F.transform(x["ListRecords"]["record"], lambda r: F.struct(
        study_number(r["header"]["identifier"]).alias("study_number"), r["header"]["_status"].eqNullSafe(F.lit("deleted")).alias("deleted")))
    usable = F.when(oai_parsed(x, F.col("body")) & x["error"].isNull(), listed)
    settled = request_outcome(responses.filter(F.col("kind") == "oai"), with_body=False, extra={"listed": usable})
    records = settled.filter("ok").select("run_id", F.explode("listed").alias("r")).select("run_id", "r.*").filter("study_number <> ''")
    runs = records.groupBy("study_number", "run_id").agg(F.bool_and("deleted").alias("deleted"))
    latest = runs.groupBy("study_number").agg(F.max(F.struct("run_id", "deleted")).alias("last"))
    return latest.filter("last.deleted").select("study_number", "last.run_id")


def withdraw_studies(responses: DataFrame, tables: dict[str, DataFrame], repositories: DataFrame, stored: DataFrame, out: str) -> DataFrame:
    """Take withdrawn studies out of the catalog ``tables``; returns each of their projects with its ``files`` and held ``payloads``.

    Writes under ``out`` every table without them and, as ``payloads_to_delete``, the held paths that no remaining file has. The input stays as it is.
    """
    spark = responses.sparkSession
    projects = tables["projects"]
    numbers = projects.filter(F.lower("download_repository_folder") == vocab.OAI_SOURCE.lower()).select("id", "download_project_folder", "project_url", "doi")
    study_number_extract(numbers).join(withdrawn_studies(responses), "study_number").select(
        F.col("id").alias("project_id"), "study_number", "run_id").write.parquet(f"{out}/withdrawn")
    gone = spark.read.parquet(f"{out}/withdrawn")
    ids = gone.select("project_id")
    for name, rows in tables.items():
        rows.join(ids.withColumnRenamed("project_id", "id") if name == "projects" else ids, "id" if name == "projects" else "project_id",
                  "left_anti").write.parquet(f"{out}/{name}")
    held = stored.select("path").distinct()
    theirs = catalog_paths(tables["files"].join(ids, "project_id", "left_semi"), projects, repositories).select("project_id", "path").distinct().join(
        held, "path", "left_semi")
    remaining = catalog_paths(spark.read.parquet(f"{out}/files"), projects, repositories).select("path")
    theirs.select("path").distinct().join(remaining, "path", "left_anti").write.parquet(f"{out}/payloads_to_delete")
    files = tables["files"].join(ids, "project_id", "left_semi").groupBy("project_id").agg(F.count("*").alias("files"))
    payloads = theirs.groupBy("project_id").agg(F.count("*").alias("payloads"))
    return gone.join(files, "project_id", "left").join(payloads, "project_id", "left").fillna(0, ["files", "payloads"])
