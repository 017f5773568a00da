"""Loading a harvest into the stored catalog, and the downloads of its files.

Projects are numbered once, in arrival order, and keep the URL of their file listing. Their child rows
and file records carry the project's id from there on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry import vocab
from quarry.functions.files import storage_path
from quarry.functions.licence import normalize_license
from quarry.functions.text import split_strip
from quarry.operators.downloads import valid_held_paths
from quarry.operators.fetches import FILE, settled_fetches
from quarry.plans import harvest as H
from quarry.sources import sinks as SK
from quarry.tables import SCHEMAS

FILE_SOURCES_SCHEMA = "id bigint, project_id bigint, file_url string, referrer string, run_id bigint"


def load_harvest(responses: DataFrame, repositories: DataFrame, stored: dict[str, DataFrame], target: str,
                 adapters: list[H.SourceAdapter] | None = None) -> DataFrame:
    """Append every landed run to the catalog under ``target`` and report what each new project brought.

    Ids of all five tables continue after those of ``stored``, whose rows stay as they are. Each file's URL and
    referrer are kept in ``file_sources`` beside the catalog, under the id of its files row. Projects are written last.
    """
    harvest, spark = H.numbered_harvest(responses, repositories, stored["projects"], adapters), responses.sparkSession
    records, tables = harvest.located, H.catalog_tables(harvest, repositories, stored, H.run_times(responses))
    files = H.numbered_files(harvest, stored)
    files.select("id", "project_id", "file_url", "referrer", "run_id").write.mode("append").parquet(f"{target}/file_sources")
    tables["files"] = files
    SK.catalog_append(tables, target)
    counts = spark.read.schema(SCHEMAS["files"]).parquet(f"{target}/files").join(harvest.projects.select("project_id"), "project_id", "left_semi")
    counts = counts.groupBy("project_id").agg(F.count(F.lit(1)).alias("files"))
    licence = normalize_license(F.col("license"))
    listing = F.col("listing_url") if "listing_url" in records.columns else F.lit(None).cast("string")
    return records.join(counts, "project_id", "left").select(
        F.col("project_id").alias("id"), "run_id", "source", F.when(F.col("doi") != "", F.col("doi")).alias("doi"),
        F.col("source_url").alias("project_url"), F.when(licence != "", licence).alias("license"),
        F.size(split_strip(F.col("keywords"))).cast("bigint").alias("keywords"),
        F.size(split_strip(F.col("authors"))).cast("bigint").alias("persons"),
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"), listing.alias("listing_url"))


def harvest_downloads(responses: DataFrame, repositories: DataFrame, stored_projects: DataFrame, held: DataFrame,
                      fetches: DataFrame, target: str) -> DataFrame:
    """Every file of every harvested project with what its download came to.

    Under ``target``, ``payloads`` gets the whole body of each successful download with its path, and ``queue`` the
    files that a resumed run has still to fetch, with URL and referrer.
    """
    spark = responses.sparkSession
    files = H.numbered_harvest(responses, repositories, stored_projects).files
    folder = F.coalesce("folder", F.col("project_id").cast("string"))
    files = files.withColumn("path", storage_path(F.col("source"), folder, F.col("file_name")))
    on_disk = valid_held_paths(held).withColumn("_held", F.lit(True))
    tried = settled_fetches(fetches).select(*FILE, F.col("status").alias("_fetched"), F.col("attempt").alias("_attempt"), "bytes")
    known = files.join(on_disk, "path", "left").join(tried, FILE, "left")
    status = (F.when(F.col("file_url") == "", vocab.FAILED_LOGIN).when(F.col("_held"), vocab.SUCCEEDED)
              .otherwise(F.coalesce("_fetched", "status")))
    fetched = (F.col("file_url") != "") & F.col("_held").isNull() & F.col("_attempt").isNotNull()
    waiting = (F.col("file_url") != "") & F.col("_held").isNull() & (
        F.col("_fetched").isNull() | (F.col("_fetched") == vocab.FAILED_SERVER))
    known.select("project_id", "file_pos", "run_id", "source", "file_name", "file_url", "referrer", "path", status.alias("status"),
                 F.when(fetched, F.col("bytes")).alias("bytes"), F.when(fetched, F.col("_attempt")).alias("attempt"),
                 waiting.alias("waiting")).write.parquet(f"{target}/results")
    results = spark.read.parquet(f"{target}/results")

    won = results.filter("attempt IS NOT NULL").select("project_id", "file_pos", "source", "path", *FILE, "attempt")
    wanted = fetches.join(won.select(*FILE, "attempt").distinct(), [*FILE, "attempt"], "left_semi")
    bodies = wanted.groupBy(*FILE, "attempt").agg(F.first("body").alias("content"))       # landed copies are equal
    won.join(bodies, [*FILE, "attempt"]).select(
        "source", "path", "project_id", "file_pos", "run_id", F.length("content").cast("bigint").alias("length"), "content").write.partitionBy(
            "source").parquet(f"{target}/payloads")
    results.filter("waiting").select("project_id", "file_pos", "run_id", "source", "file_name", "file_url", "referrer", "path").write.parquet(
        f"{target}/queue")
    return results.drop("attempt", "waiting")
