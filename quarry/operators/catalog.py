"""Catalog jobs: records to the five catalog tables, ids, lookups, merges and integrity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry import vocab
from quarry.functions.identifiers import first_study_number
from quarry.functions.licence import normalize_license
from quarry.functions.text import split_strip
from quarry.operators.ordering import ordered_positions


def _text(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(""))


def repository_lookup(df: DataFrame, repositories: DataFrame, source_col: str = "source") -> DataFrame:
    """Add ``repository_id`` and ``repository_url`` for each row's source name (upper-case match).

    Unknown sources get ``0`` and ``''``.
    """
    repos = repositories.select(F.upper("name").alias("_rkey"), F.col("repository_id").alias("_rid"),
                                F.col("url").alias("_rurl")).dropDuplicates(["_rkey"])
    j = df.join(repos, F.upper(F.col(source_col)) == F.col("_rkey"), "left")
    return (j.withColumn("repository_id", F.coalesce(F.col("_rid"), F.lit(0)).cast("int"))
            .withColumn("repository_url", F.coalesce(F.col("_rurl"), F.lit("")))
            .drop("_rkey", "_rid", "_rurl"))


def surrogate_ids(rows: DataFrame, order_cols: list[str], projects: DataFrame | None = None,
                  name: str = "id") -> DataFrame:
    """Dense ids in arrival order, continuing after the catalog's largest id (0 when empty)."""
    start = F.lit(0).cast("bigint") if projects is None else \
        F.coalesce(projects.agg(F.max("id")).scalar(), F.lit(0)).cast("bigint")
    pos = ordered_positions(rows, order_cols, "_pos")
    return pos.withColumn(name, start + F.col("_pos")).drop("_pos")


def project_rows(records: DataFrame, repositories: DataFrame, run_ts: Column) -> DataFrame:
    """Records (with an ``id``) as the sixteen catalog project columns.

    An empty DOI becomes NULL; other missing text is ``''``. The project folder
    is the study number, else the DOI after its last ``/``.
    """
    r = repository_lookup(records, repositories)
    doi = _text("doi")
    folder = F.coalesce(F.when(_text("study_number") != "", _text("study_number")),
                        F.when(doi != "", F.substring_index(doi, "/", -1)), F.lit(""))
    return r.select(
        F.col("id").cast("bigint").alias("id"),
        _text("query_string").alias("query_string"),
        "repository_id", "repository_url",
        _text("source_url").alias("project_url"),
        F.lit("").alias("version"),
        _text("project_title").alias("title"),
        _text("project_description").alias("description"),
        _text("language").alias("language"),
        F.when(doi != "", doi).alias("doi"),
        _text("publication_date").alias("upload_date"),
        run_ts.cast("timestamp").alias("download_date"),
        F.lower(_text("source")).alias("download_repository_folder"),
        folder.alias("download_project_folder"),
        F.lit("").alias("download_version_folder"),
        F.lit(vocab.DEFAULT_DOWNLOAD_METHOD).alias("download_method"),
        "run_id",
    )


def _split_rows(records: DataFrame, key: list[str], col: str, pos_name: str, out_name: str) -> DataFrame:
    return records.select(*key, F.posexplode(split_strip(F.col(col))).alias(pos_name, out_name))


def keyword_rows(records: DataFrame, key: list[str]) -> DataFrame:
    """Keywords split on ``;``, stripped, blanks dropped; order and repeats kept."""
    return _split_rows(records, key, "keywords", "kw_pos", "keyword")


def person_rows(records: DataFrame, key: list[str]) -> DataFrame:
    """Authors split on ``;`` into ordered person rows with role AUTHOR."""
    return _split_rows(records, key, "authors", "person_pos", "name").withColumn(
        "role", F.lit(vocab.AUTHOR_ROLE))


def license_rows(records: DataFrame, key: list[str]) -> DataFrame:
    """One normalised licence per record whose licence is not NULL or ``''``."""
    return records.filter(F.col("license") != "").select(
        *key, normalize_license(F.col("license")).alias("license"))


def file_rows(file_records: DataFrame, key: list[str]) -> DataFrame:
    """Listed file records with catalog defaults for a missing name, type and status."""
    return file_records.select(
        *key, _text("file_name").alias("file_name"), _text("file_type").alias("file_type"),
        F.coalesce(F.col("status"), F.lit(vocab.FAILED_SERVER)).alias("status"))


def source_union(json_records: DataFrame, oai_records: DataFrame) -> DataFrame:
    """Bag union of both sources' records, JSON source first; no cross-source deduplication."""
    a = json_records.withColumn("source_rank", F.lit(0))
    b = oai_records.withColumn("source_rank", F.lit(1))
    return a.unionByName(b, allowMissingColumns=True)


def study_number_extract(projects: DataFrame) -> DataFrame:
    """Study number of each project from its folder, else URL, else DOI."""
    return projects.select("id", first_study_number(
        F.col("download_project_folder"), F.col("project_url"), F.col("doi")).alias("study_number"))


def natural_key(projects: DataFrame) -> DataFrame:
    """Add the re-harvest key: the DOI when non-empty, else the project URL."""
    return projects.withColumn("natural_key", F.coalesce(
        F.when(F.col("doi") != "", F.col("doi")), F.col("project_url")))


def catalog_current_view(projects: DataFrame) -> DataFrame:
    """One row per (repository, natural key): the latest run's row, with how many rows share the key."""
    p = natural_key(projects)
    g = p.groupBy("repository_id", "natural_key").agg(
        F.max_by(F.struct("id", "run_id", "title"), F.struct("run_id", "id")).alias("w"),
        F.count(F.lit(1)).alias("versions"))
    return g.select(F.col("w.id").alias("id"), "repository_id", "natural_key",
                    F.col("w.run_id").alias("run_id"), F.col("w.title").alias("title"), "versions")


def run_diff(projects: DataFrame, run_a=None, run_b=None) -> DataFrame:
    """Keys added in ``run_b`` or removed since ``run_a`` (default: the two latest runs)."""
    p = natural_key(projects)
    runs = projects.select("run_id").distinct()
    if run_b is None:
        b = runs.agg(F.max("run_id")).scalar()
    else:
        b = F.lit(run_b)
    if run_a is None:
        a = runs.filter(F.col("run_id") < runs.agg(F.max("run_id")).scalar()).agg(F.max("run_id")).scalar()
    else:
        a = F.lit(run_a)
    sides = p.select("repository_id", "natural_key", "id",
                     F.when(F.col("run_id") == a, "a").when(F.col("run_id") == b, "b").alias("side"))
    sides = sides.filter(F.col("side").isNotNull())
    g = sides.groupBy("repository_id", "natural_key").agg(
        F.bool_or(F.col("side") == "a").alias("in_a"), F.bool_or(F.col("side") == "b").alias("in_b"),
        F.min("id").alias("id"))
    return g.filter(F.col("in_a") != F.col("in_b")).select(
        "repository_id", "natural_key",
        F.when(F.col("in_b"), "added").otherwise("removed").alias("change"), "id")


REQUIRED_COLUMNS = {
    "projects": ["id", "repository_id", "repository_url"],
    "files": ["id", "project_id", "file_name"],
    "keywords": ["id", "project_id", "keyword"],
    "person_role": ["id", "project_id", "name", "role"],
    "licenses": ["id", "project_id", "license"],
}


def integrity_check(tables: dict[str, DataFrame]) -> DataFrame:
    """Orphan child rows, duplicate ids and NULLs in required columns, one row per violation."""
    projects = tables["projects"]
    parts = []
    # not made distinct: two plain sides let Spark split a project that has most of the rows
    ids = projects.select(F.col("id").alias("project_id")).filter(F.col("project_id").isNotNull())
    for name in ["files", "keywords", "person_role", "licenses"]:
        orphans = tables[name].join(ids, "project_id", "left_anti")
        parts.append(orphans.select(F.lit(name).alias("table_name"), F.lit("orphan").alias("check"),
                                    F.col("id").alias("row_id"), F.lit(None).cast("string").alias("column")))
    for name, df in tables.items():
        dup = df.filter(F.col("id").isNotNull()).groupBy("id").count().filter(F.col("count") > 1)
        parts.append(dup.select(F.lit(name).alias("table_name"), F.lit("duplicate_id").alias("check"),
                                F.col("id").alias("row_id"), F.lit(None).cast("string").alias("column")))
        req = REQUIRED_COLUMNS[name]
        nulls = df.select("id", F.explode(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in req]))
                          .alias("column")).filter(F.col("column").isNotNull())
        parts.append(nulls.select(F.lit(name).alias("table_name"), F.lit("null").alias("check"),
                                  F.col("id").alias("row_id"), "column"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB dialect) over the catalog tables as views.

REPOSITORY_OF_PROJECTS_SQL = """
SELECT p.id, coalesce(r.repository_id, 0) AS repository_id, coalesce(r.url, '') AS repository_url
FROM projects p LEFT JOIN repositories r ON upper(r.name) = upper(p.download_repository_folder)
"""

STUDY_NUMBERS_SQL = """
SELECT id, upper(coalesce(
  nullif(regexp_extract(coalesce(download_project_folder, ''), '(?i)FSD\\d+'), ''),
  nullif(regexp_extract(coalesce(project_url, ''), '(?i)FSD\\d+'), ''),
  nullif(regexp_extract(coalesce(doi, ''), '(?i)FSD\\d+'), ''), '')) AS study_number
FROM projects
"""

CURRENT_PROJECTS_SQL = """
WITH k AS (SELECT *, coalesce(nullif(doi, ''), project_url) AS natural_key FROM projects),
r AS (SELECT *, row_number() OVER (PARTITION BY repository_id, natural_key ORDER BY run_id DESC, id DESC) AS rn,
             count(*) OVER (PARTITION BY repository_id, natural_key) AS versions FROM k)
SELECT id, repository_id, natural_key, run_id, title, versions FROM r WHERE rn = 1
"""

RUN_CHANGES_SQL = """
WITH runs AS (SELECT DISTINCT run_id FROM projects),
b AS (SELECT max(run_id) AS b FROM runs),
a AS (SELECT max(run_id) AS a FROM runs WHERE run_id < (SELECT b FROM b)),
k AS (SELECT repository_id, coalesce(nullif(doi, ''), project_url) AS natural_key, id, run_id FROM projects),
s AS (SELECT repository_id, natural_key,
             bool_or(run_id = (SELECT a FROM a)) AS in_a, bool_or(run_id = (SELECT b FROM b)) AS in_b,
             min(id) FILTER (WHERE run_id = (SELECT a FROM a) OR run_id = (SELECT b FROM b)) AS id
      FROM k GROUP BY 1, 2)
SELECT repository_id, natural_key, CASE WHEN in_b THEN 'added' ELSE 'removed' END AS change, id
FROM s WHERE coalesce(in_a, false) <> coalesce(in_b, false)
"""

INTEGRITY_VIOLATIONS_SQL = """
SELECT 'files' AS table_name, 'orphan' AS "check", id AS row_id, NULL::VARCHAR AS "column" FROM files
  WHERE project_id IS NULL OR project_id NOT IN (SELECT id FROM projects WHERE id IS NOT NULL)
UNION ALL SELECT 'keywords', 'orphan', id, NULL FROM keywords
  WHERE project_id IS NULL OR project_id NOT IN (SELECT id FROM projects WHERE id IS NOT NULL)
UNION ALL SELECT 'person_role', 'orphan', id, NULL FROM person_role
  WHERE project_id IS NULL OR project_id NOT IN (SELECT id FROM projects WHERE id IS NOT NULL)
UNION ALL SELECT 'licenses', 'orphan', id, NULL FROM licenses
  WHERE project_id IS NULL OR project_id NOT IN (SELECT id FROM projects WHERE id IS NOT NULL)
UNION ALL SELECT 'projects', 'duplicate_id', id, NULL FROM projects WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'files', 'duplicate_id', id, NULL FROM files WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'keywords', 'duplicate_id', id, NULL FROM keywords WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'person_role', 'duplicate_id', id, NULL FROM person_role WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'licenses', 'duplicate_id', id, NULL FROM licenses WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'projects', 'null', id, c FROM (
  SELECT id, unnest([CASE WHEN id IS NULL THEN 'id' END, CASE WHEN repository_id IS NULL THEN 'repository_id' END,
                     CASE WHEN repository_url IS NULL THEN 'repository_url' END]) AS c FROM projects) WHERE c IS NOT NULL
UNION ALL SELECT 'files', 'null', id, c FROM (
  SELECT id, unnest([CASE WHEN id IS NULL THEN 'id' END, CASE WHEN project_id IS NULL THEN 'project_id' END,
                     CASE WHEN file_name IS NULL THEN 'file_name' END]) AS c FROM files) WHERE c IS NOT NULL
UNION ALL SELECT 'keywords', 'null', id, c FROM (
  SELECT id, unnest([CASE WHEN id IS NULL THEN 'id' END, CASE WHEN project_id IS NULL THEN 'project_id' END,
                     CASE WHEN keyword IS NULL THEN 'keyword' END]) AS c FROM keywords) WHERE c IS NOT NULL
UNION ALL SELECT 'person_role', 'null', id, c FROM (
  SELECT id, unnest([CASE WHEN id IS NULL THEN 'id' END, CASE WHEN project_id IS NULL THEN 'project_id' END,
                     CASE WHEN name IS NULL THEN 'name' END, CASE WHEN role IS NULL THEN 'role' END]) AS c
  FROM person_role) WHERE c IS NOT NULL
UNION ALL SELECT 'licenses', 'null', id, c FROM (
  SELECT id, unnest([CASE WHEN id IS NULL THEN 'id' END, CASE WHEN project_id IS NULL THEN 'project_id' END,
                     CASE WHEN license IS NULL THEN 'license' END]) AS c FROM licenses) WHERE c IS NOT NULL
"""
