"""Catalog upkeep: superseded projects, version histories, release decisions and lost or unclaimed payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry import vocab
from quarry.functions.licence import is_open_license
from quarry.functions.payloads import is_html, last_segment
from quarry.operators.catalog import CURRENT_PROJECTS_SQL, catalog_current_view, natural_key
from quarry.operators.downloads import FILE_PATHS_SQL, VALID_HELD_SQL, catalog_paths, valid_held_paths

KEPT, SUPERSEDED, ORPHANED = "kept", "superseded", "orphaned"


def project_standing(projects: DataFrame) -> DataFrame:
    """``project_id`` and ``standing``: kept if the current view keeps the row, else superseded."""
    current = catalog_current_view(projects).select("id", F.lit(KEPT).alias("_kept"))
    return projects.select("id").join(current, "id", "left").select(
        F.col("id").alias("project_id"), F.coalesce("_kept", F.lit(SUPERSEDED)).alias("standing"))


def catalog_standing(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All catalog tables with the ``standing`` of every row; child rows take their project's, or are orphaned."""
    standing = project_standing(tables["projects"])
    out = {"projects": tables["projects"].join(standing.withColumnRenamed("project_id", "id"), "id")}
    for name in tables:
        if name != "projects":
            out[name] = tables[name].join(standing, "project_id", "left").fillna(ORPHANED, "standing")
    return out


def project_version_history(projects: DataFrame, licenses: DataFrame) -> DataFrame:
    """Each project row's version number within its study, the following version, and what changed since the one before.

    A study has one row for each run that found it, so a window over a study is short. Long texts are
    compared by their digests, which keeps them out of the shuffle.
    """
    names = licenses.groupBy("project_id").agg(F.sort_array(F.collect_set("license")).alias("license"))
    rows = natural_key(projects).select(
        "id", "repository_id", "natural_key", "run_id", F.sha2("title", 256).alias("title"),
        F.sha2("description", 256).alias("description"), "language", "upload_date")
    rows = rows.join(names, F.col("id") == F.col("project_id"), "left").withColumn(
        "license", F.coalesce("license", F.array().cast("array<string>")))
    study = Window.partitionBy("repository_id", "natural_key").orderBy("run_id", "id")
    rows = rows.withColumn("version_no", F.row_number().over(study)).withColumn("next_id", F.lead("id").over(study))
    parts = ["title", "description", "language", "upload_date", "license"]
    rows = rows.withColumns({f"_{c}": F.lag(c).over(study) for c in parts})
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_{c}")), F.lit(c)) for c in parts]))
    return rows.select("id", "repository_id", "natural_key", "run_id", "version_no", "next_id",
                       F.when(F.col("version_no") > 1, changed).otherwise(F.array().cast("array<string>")).alias("changed"))


def archive_release(files: DataFrame, projects: DataFrame, licenses: DataFrame, repositories: DataFrame,
                    stored: DataFrame) -> DataFrame:
    """Every catalog file with the first reason against its release, or ``release`` with its storage path.

    ``licenses`` of a released file are its project's, for the manifest.
    """
    texts = licenses.groupBy("project_id").agg(
        F.bool_or(is_open_license(F.col("license"))).alias("_open"), F.sort_array(F.collect_set("license")).alias("licenses"))
    facts = project_standing(projects).join(texts, "project_id", "left")
    placed = catalog_paths(files, projects, repositories, how="left").select("id", "project_id", "status", "path")
    held = valid_held_paths(stored).select(F.col("path").alias("_held"))
    judged = placed.join(facts, "project_id", "left").join(held, F.col("path") == F.col("_held"), "left")
    decision = (F.when(F.col("standing").isNull(), "no_project")
                .when(F.col("standing") == SUPERSEDED, "superseded")
                .when(~F.coalesce("_open", F.lit(False)), "closed_license")
                .when(~F.col("status").eqNullSafe(F.lit(vocab.SUCCEEDED)), "not_downloaded")
                .when(F.col("_held").isNull(), "not_held")
                .otherwise("release"))
    judged = judged.withColumn("decision", decision)
    released = F.col("decision") == "release"
    return judged.select(F.col("id").alias("file_id"), "project_id", "decision", F.when(released, F.col("path")).alias("path"),
                         F.when(released, F.col("licenses")).alias("licenses"))


def storage_reconcile(files: DataFrame, projects: DataFrame, repositories: DataFrame, stored: DataFrame) -> DataFrame:
    """Disagreements of catalog and storage: missing payloads, unrecorded ones, and paths that no file claims."""
    valid = (F.col("length") > 0) & ~is_html(F.col("head"), last_segment(F.col("path")))
    held = stored.groupBy("path").agg(F.bool_or(valid).alias("valid"))
    claimed = catalog_paths(files, projects, repositories).select(F.col("id").alias("file_id"), "status", "path")
    both = claimed.join(held, "path", "full")
    valid, done = F.coalesce("valid", F.lit(False)), F.col("status").eqNullSafe(F.lit(vocab.SUCCEEDED))
    problem = F.when(F.col("file_id").isNull(), "unclaimed").when(done & ~valid, "missing").when(~done & valid, "unrecorded")
    return both.select(problem.alias("problem"), "path", "file_id", "status").filter("problem IS NOT NULL")


# Reference SQL (DuckDB dialect) over the catalog tables and held payloads as views.

_STANDING = f"""SELECT id AS project_id, id IN (SELECT id FROM ({CURRENT_PROJECTS_SQL})) AS kept FROM projects"""

COMPACTED_CATALOG_SQL = f"""
WITH s AS ({_STANDING}),
r AS (SELECT 'projects' AS t, id AS project_id FROM projects UNION ALL SELECT 'files', project_id FROM files
      UNION ALL SELECT 'keywords', project_id FROM keywords UNION ALL SELECT 'person_role', project_id FROM person_role
      UNION ALL SELECT 'licenses', project_id FROM licenses),
n AS (SELECT unnest(['projects', 'files', 'keywords', 'person_role', 'licenses']) AS table_name)
SELECT table_name, count(r.t) AS rows_before, count(*) FILTER (WHERE kept) AS kept,
       count(*) FILTER (WHERE NOT kept) AS superseded, count(*) FILTER (WHERE r.t IS NOT NULL AND kept IS NULL) AS orphaned
FROM n LEFT JOIN r ON r.t = n.table_name LEFT JOIN s ON s.project_id = r.project_id GROUP BY table_name
"""

VERSION_HISTORY_SQL = """
WITH k AS (SELECT *, coalesce(nullif(doi, ''), project_url) AS natural_key,
                  coalesce((SELECT list_sort(list(DISTINCT license)) FROM licenses l WHERE l.project_id = p.id), []) AS license
           FROM projects p),
v AS (SELECT *, row_number() OVER w AS n, lead(id) OVER w AS next_id, lag(title) OVER w AS t, lag(description) OVER w AS d,
             lag(language) OVER w AS l, lag(upload_date) OVER w AS u, lag(license) OVER w AS c
      FROM k WINDOW w AS (PARTITION BY repository_id, natural_key ORDER BY run_id, id))
SELECT id, repository_id, natural_key, run_id, CAST(n AS INTEGER) AS version_no, next_id,
       CASE WHEN n = 1 THEN [] ELSE list_filter([
         CASE WHEN title IS DISTINCT FROM t THEN 'title' END, CASE WHEN description IS DISTINCT FROM d THEN 'description' END,
         CASE WHEN language IS DISTINCT FROM l THEN 'language' END, CASE WHEN upload_date IS DISTINCT FROM u THEN 'upload_date' END,
         CASE WHEN license IS DISTINCT FROM c THEN 'license' END], lambda x: x IS NOT NULL) END AS changed
FROM v
"""

_OPEN = " OR ".join(f"contains(lower(license), '{m}')" for m in vocab.OPEN_LICENSE_MARKERS)

RELEASE_DECISIONS_SQL = f"""
WITH s AS ({_STANDING}), p AS ({FILE_PATHS_SQL}), h AS ({VALID_HELD_SQL}),
o AS (SELECT DISTINCT project_id FROM licenses WHERE {_OPEN}),
d AS (SELECT f.id AS file_id, f.project_id, p.path,
             CASE WHEN s.project_id IS NULL THEN 'no_project' WHEN NOT s.kept THEN 'superseded'
                  WHEN o.project_id IS NULL THEN 'closed_license' WHEN f.status IS DISTINCT FROM 'SUCCEEDED' THEN 'not_downloaded'
                  WHEN h.path IS NULL THEN 'not_held' ELSE 'release' END AS decision
      FROM files f LEFT JOIN s ON s.project_id = f.project_id LEFT JOIN o ON o.project_id = f.project_id
      LEFT JOIN p ON p.file_id = f.id LEFT JOIN h ON h.path = p.path)
SELECT file_id, project_id, decision, CASE WHEN decision = 'release' THEN path END AS path FROM d
"""

STORAGE_DIFFERENCES_SQL = f"""
WITH p AS ({FILE_PATHS_SQL}), h AS ({VALID_HELD_SQL}),
f AS (SELECT f.id AS file_id, f.status, p.path, h.path IS NOT NULL AS held
      FROM files f JOIN p ON p.file_id = f.id LEFT JOIN h ON h.path = p.path)
SELECT 'missing' AS problem, path, file_id, status FROM f WHERE status = 'SUCCEEDED' AND NOT held
UNION ALL SELECT 'unrecorded', path, file_id, status FROM f WHERE status IS DISTINCT FROM 'SUCCEEDED' AND held
UNION ALL SELECT DISTINCT 'unclaimed', path, NULL::BIGINT, NULL::VARCHAR FROM stored_payloads WHERE path NOT IN (SELECT path FROM p)
"""
