"""Landed and catalog tables: names, column lists and readers.

Tables are Parquet, one folder or file per table under a root, named
``<root>/<table>.parquet``. Readers select the declared columns so that scans
prune everything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

COLUMNS = {
    "responses": ["run_id", "source", "kind", "url", "keyword", "keyword_rank", "page", "attempt",
                  "http_status", "fetched_at", "landed_at", "body"],
    "projects": ["id", "query_string", "repository_id", "repository_url", "project_url", "version",
                 "title", "description", "language", "doi", "upload_date", "download_date",
                 "download_repository_folder", "download_project_folder", "download_version_folder",
                 "download_method", "run_id"],
    "files": ["id", "project_id", "file_name", "file_type", "status", "run_id"],
    "keywords": ["id", "project_id", "keyword", "run_id"],
    "person_role": ["id", "project_id", "name", "role", "run_id"],
    "licenses": ["id", "project_id", "license", "run_id"],
    "repositories": ["repository_id", "name", "url"],
    "download_attempts": ["file_id", "run_id", "source", "file_name", "file_url", "method", "attempt",
                          "http_status", "final_url", "content_type", "content_length", "retry_after",
                          "received_bytes", "head", "fetched_at"],
    "file_responses": ["run_id", "source", "file_url", "file_name", "referrer", "attempt", "http_status", "final_url",
                       "content_type", "content_length", "body", "fetched_at"],
    "stored_payloads": ["source", "path", "file_id", "length", "head", "stored_at"],
    "status_updates": ["file_id", "seq", "status", "updated_at"],
}

# Types of the catalog tables, for stored tables that may hold no rows yet.
SCHEMAS = {
    "projects": "id bigint, query_string string, repository_id int, repository_url string, project_url string, version string, "
                "title string, description string, language string, doi string, upload_date string, download_date timestamp, "
                "download_repository_folder string, download_project_folder string, download_version_folder string, "
                "download_method string, run_id bigint",
    "files": "id bigint, project_id bigint, file_name string, file_type string, status string, run_id bigint",
    "keywords": "id bigint, project_id bigint, keyword string, run_id bigint",
    "person_role": "id bigint, project_id bigint, name string, role string, run_id bigint",
    "licenses": "id bigint, project_id bigint, license string, run_id bigint",
}

# Columns that identify one landed response attempt; rows equal in these are copies.
RESPONSE_KEY = ["run_id", "source", "kind", "url", "keyword", "page", "attempt"]
# Columns that identify one metadata request (its attempts share them).
REQUEST_KEY = ["run_id", "source", "kind", "url", "keyword", "page"]
# Columns that identify one download attempt; rows equal in these are copies.
ATTEMPT_KEY = ["file_id", "run_id", "attempt"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table under ``root`` with its declared columns."""
    df = spark.read.parquet(table_path(root, name))
    cols = COLUMNS.get(name)
    return df.select(*cols) if cols else df


class Tables:
    """Lazy accessor for the tables under one root: ``Tables(spark, root).files``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read(self.spark, self.root, name)
