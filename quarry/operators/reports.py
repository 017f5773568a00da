"""Catalog and download reports: totals, counts per dimension and audits.

Every report is a partial-then-final aggregate; none needs more than one
shuffle per distinct-count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry import vocab
from quarry.functions.files import file_class, file_class_flags, file_type
from quarry.functions.identifiers import url_host
from quarry.functions.licence import is_open_license, normalize_license
from quarry.functions.payloads import bad_zip, is_html, last_segment
from quarry.functions.text import py_strip


def catalog_stats(projects: DataFrame, files: DataFrame, keywords: DataFrame,
                  person_role: DataFrame, licenses: DataFrame) -> DataFrame:
    """One row of catalog totals, with file counts per status from a single pass over files."""
    s = F.col("status")
    fs = files.agg(
        F.count(F.lit(1)).alias("total_files"),
        F.count_if(s == vocab.SUCCEEDED).alias("succeeded"),
        F.count_if(s == vocab.FAILED_SERVER).alias("failed_server"),
        F.count_if(s == vocab.FAILED_LOGIN).alias("failed_login"),
        F.count_if(s == vocab.FAILED_LARGE).alias("failed_large"))
    n = lambda df: df.agg(F.count(F.lit(1))).scalar()
    return fs.select(
        n(projects).alias("total_projects"), "total_files", "succeeded", "failed_server", "failed_login",
        "failed_large", n(keywords).alias("total_keywords"), n(person_role).alias("total_persons"),
        n(licenses).alias("total_licenses"))


def projects_by_repository(projects: DataFrame) -> DataFrame:
    return projects.groupBy("repository_url").agg(F.count(F.lit(1)).alias("projects"))


def duplicate_doi_report(projects: DataFrame) -> DataFrame:
    p = projects.filter(F.col("doi").isNotNull() & (F.col("doi") != ""))
    g = p.groupBy("doi").agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("run_id").alias("runs"),
                             F.min("id").alias("first_id"))
    return g.filter(F.col("rows") > 1)


def projects_without_files(projects: DataFrame, files: DataFrame) -> DataFrame:
    has = files.select(F.col("project_id").alias("id")).distinct()
    return projects.join(has, "id", "left_anti").select("id", "repository_id", "doi", "project_url", "run_id")


def file_classify(files: DataFrame) -> DataFrame:
    t = file_type(F.col("file_name"))
    q, p, a = file_class_flags(t)
    return files.select("id", t.alias("file_type"), q.alias("is_qda"), p.alias("is_primary"),
                        a.alias("is_additional"))


def file_type_counts(files: DataFrame) -> DataFrame:
    t = file_type(F.col("file_name"))
    c = files.withColumn("ft", t)
    g = c.groupBy("ft").agg(F.count(F.lit(1)).alias("files"),
                            F.count_if(F.col("status") == vocab.SUCCEEDED).alias("succeeded"),
                            F.countDistinct("project_id").alias("projects"))
    return g.select(F.col("ft").alias("file_type"), file_class(F.col("ft")).alias("file_class"),
                    "files", "succeeded", "projects")


def qda_project_inventory(projects: DataFrame, files: DataFrame) -> DataFrame:
    """Per project with files: files per class, downloaded QDA files and the QDA types present.

    Files are aggregated per project before the join, so a project holding a
    large share of all files is reduced map-side instead of joined row by row.
    """
    t = file_type(F.col("file_name"))
    q, p, _ = file_class_flags(t)
    f = files.select("project_id", t.alias("ft"), q.alias("q"), p.alias("p"), "status")
    g = f.groupBy("project_id").agg(
        F.count_if(F.col("q")).alias("qda_files"), F.count_if(F.col("p")).alias("primary_files"),
        F.count_if(~F.col("q") & ~F.col("p")).alias("other_files"),
        F.count_if(F.col("q") & (F.col("status") == vocab.SUCCEEDED)).alias("qda_succeeded"),
        F.array_sort(F.collect_set(F.when(F.col("q"), F.col("ft")))).alias("qda_types"))
    pr = projects.select(F.col("id").alias("project_id"), "repository_id")
    return g.join(pr, "project_id").select("project_id", "repository_id", "qda_files", "primary_files",
                                          "other_files", "qda_succeeded", "qda_types")


def license_counts(licenses: DataFrame, projects: DataFrame) -> DataFrame:
    ids = projects.select(F.col("id").alias("project_id")).distinct()
    l = licenses.join(ids, "project_id", "left_semi").withColumn("norm", normalize_license(F.col("license")))
    return l.groupBy(F.col("norm").alias("license")).agg(
        F.countDistinct("project_id").alias("projects"), F.count(F.lit(1)).alias("rows"))


def keyword_counts(keywords: DataFrame) -> DataFrame:
    k = keywords.withColumn("kw", F.lower(py_strip(F.col("keyword")))).filter(F.col("kw") != "")
    return k.groupBy(F.col("kw").alias("keyword")).agg(
        F.countDistinct("project_id").alias("projects"), F.count(F.lit(1)).alias("rows"))


def author_counts(person_role: DataFrame) -> DataFrame:
    name = F.regexp_replace(F.col("name"), r"(?U)^[\s,]+|[\s,]+\z", "")
    a = person_role.filter(F.col("role") == vocab.AUTHOR_ROLE).withColumn("n", name).filter(F.col("n") != "")
    return a.groupBy(F.col("n").alias("name")).agg(F.countDistinct("project_id").alias("projects"))


def open_access_share(projects: DataFrame, licenses: DataFrame, markers: list[str] | None = None) -> DataFrame:
    open_ids = licenses.filter(is_open_license(F.col("license"), markers)).select(
        F.col("project_id").alias("id"), F.lit(True).alias("_open")).dropDuplicates(["id"])
    j = projects.select("id", "repository_id").join(open_ids, "id", "left")
    g = j.groupBy("repository_id").agg(F.count(F.lit(1)).alias("projects"),
                                       F.count_if(F.coalesce(F.col("_open"), F.lit(False))).alias("open_projects"))
    return g.withColumn("share", (F.col("open_projects") / F.col("projects")).cast("double"))


def download_status_by_source(outcomes: DataFrame) -> DataFrame:
    """Outcomes per source and status, with their share of the source's outcomes."""
    g = outcomes.groupBy("source", "status").agg(F.count(F.lit(1)).alias("files"))
    tot = outcomes.groupBy("source").agg(F.count(F.lit(1)).alias("_all"))
    return g.join(tot, "source").select("source", "status", "files",
                                        (F.col("files") / F.col("_all")).cast("double").alias("share"))


def login_wall_report(verdicts: DataFrame) -> DataFrame:
    v = verdicts.filter(F.col("verdict") == vocab.FAILED_LOGIN).withColumn("host", url_host(F.col("final_url")))
    return v.groupBy("source", "host").agg(F.count(F.lit(1)).alias("attempts"),
                                           F.countDistinct("file_id").alias("files"))


def oversized_files(verdicts: DataFrame, outcomes: DataFrame, limit: int = vocab.MAX_FILE_BYTES) -> DataFrame:
    big = (F.coalesce(F.col("content_length") > limit, F.lit(False))
           | F.coalesce(F.col("received_bytes") > limit, F.lit(False)))
    g = verdicts.groupBy("file_id", "run_id").agg(
        F.bool_or(big).alias("big"), F.max("content_length").alias("max_declared"),
        F.max("received_bytes").alias("max_received"))
    return g.filter("big").join(outcomes.select("file_id", "run_id", "status"), ["file_id", "run_id"], "left") \
        .select("file_id", "run_id", "max_declared", "max_received", "status")


def storage_usage(stored: DataFrame) -> DataFrame:
    d = stored.select("source", "path", "file_id", "length").dropDuplicates(["path", "file_id"])
    per_path = d.groupBy("source", "path").agg(F.max("length").alias("length"))
    folder = F.try_element_at(F.split(F.col("path"), "/", -1), F.lit(2))
    return per_path.withColumn("folder", F.coalesce(folder, F.lit(""))).groupBy("source", "folder").agg(
        F.count(F.lit(1)).alias("payloads"), F.sum("length").cast("bigint").alias("bytes"))


def stored_payload_audit(stored: DataFrame) -> DataFrame:
    """Held payloads that are login pages, broken archives, empty, or share a path with another file."""
    d = stored.dropDuplicates(["path", "file_id"])
    name = last_segment(F.col("path"))
    flags = d.select("path", "file_id", is_html(F.col("head"), name).alias("is_html"),
                     bad_zip(F.col("head"), name).alias("bad_zip"), (F.col("length") == 0).alias("empty"))
    shared = d.groupBy("path").agg(F.countDistinct("file_id").alias("_n")).filter(F.col("_n") > 1) \
        .select("path", F.lit(True).alias("shared_path"))
    j = flags.join(shared, "path", "left").withColumn("shared_path", F.coalesce("shared_path", F.lit(False)))
    return j.filter(F.col("is_html") | F.col("bad_zip") | F.col("empty") | F.col("shared_path")).select(
        "path", "file_id", "is_html", "bad_zip", "empty", "shared_path")


def harvest_summary(json_records: DataFrame, json_files: DataFrame, oai_records: DataFrame,
                    oai_files: DataFrame) -> DataFrame:
    """Per run and source: projects kept, files listed and open (class A) studies."""
    jp = json_records.groupBy("run_id").agg(F.count(F.lit(1)).alias("projects"),
                                           F.lit(0).cast("bigint").alias("open_studies"))
    jf = json_files.groupBy("run_id").agg(F.count(F.lit(1)).alias("files"))
    op = oai_records.groupBy("run_id").agg(F.count(F.lit(1)).alias("projects"),
                                          F.count_if(F.col("access_class") == "A").alias("open_studies"))
    of = oai_files.groupBy("run_id").agg(F.count(F.lit(1)).alias("files"))
    a = jp.join(jf, "run_id", "full").withColumn("source", F.lit(vocab.JSON_SOURCE))
    b = op.join(of, "run_id", "full").withColumn("source", F.lit(vocab.OAI_SOURCE))
    return a.unionByName(b).select(
        "run_id", "source", F.coalesce("projects", F.lit(0)).cast("bigint").alias("projects"),
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        F.coalesce("open_studies", F.lit(0)).cast("bigint").alias("open_studies"))


# Reference SQL (DuckDB dialect) over the catalog tables as views, stating what
# the reports above return. Tests compare each report with its statement.

CATALOG_STATS_SQL = """
SELECT (SELECT count(*) FROM projects) AS total_projects,
       (SELECT count(*) FROM files) AS total_files,
       (SELECT count(*) FROM files WHERE status = 'SUCCEEDED') AS succeeded,
       (SELECT count(*) FROM files WHERE status = 'FAILED_SERVER_UNRESPONSIVE') AS failed_server,
       (SELECT count(*) FROM files WHERE status = 'FAILED_LOGIN_REQUIRED') AS failed_login,
       (SELECT count(*) FROM files WHERE status = 'FAILED_TOO_LARGE') AS failed_large,
       (SELECT count(*) FROM keywords) AS total_keywords,
       (SELECT count(*) FROM person_role) AS total_persons,
       (SELECT count(*) FROM licenses) AS total_licenses
"""

PROJECTS_PER_REPOSITORY_SQL = """
SELECT repository_url, count(*) AS projects FROM projects GROUP BY repository_url
"""

DUPLICATE_DOIS_SQL = """
SELECT doi, count(*) AS rows, count(DISTINCT run_id) AS runs, min(id) AS first_id
FROM projects WHERE doi IS NOT NULL AND doi <> '' GROUP BY doi HAVING count(*) > 1
"""

PROJECTS_WITHOUT_FILES_SQL = """
SELECT id, repository_id, doi, project_url, run_id FROM projects p
WHERE NOT EXISTS (SELECT 1 FROM files f WHERE f.project_id = p.id)
"""

_FILE_TYPE = "CASE WHEN contains(coalesce(file_name, ''), '.') THEN lower(string_split(file_name, '.')[-1]) ELSE '' END"
_QDA_LIST = "('qdpx','qdc','mqda','mqbac','mqtc','mqex','mqmtr','mx24','mx24bac','mc24','mex24','mx22','mex22','mx20','mx18','mx12','mx11','mx5','mx4','mx3','mx2','m2k','loa','sea','mtr','mod','nvp','nvpx','atlasproj','hpr7','ppj','pprj','qlt','f4p','qpd')"
_PRIMARY_LIST = "('pdf','txt','rtf','docx','doc','odt','mp3','mp4','wav','m4a','jpg','jpeg','png','tiff','xlsx','xls','csv')"

FILE_CLASSES_SQL = f"""
WITH t AS (SELECT id, {_FILE_TYPE} AS file_type FROM files)
SELECT id, file_type, file_type IN {_QDA_LIST} AS is_qda,
       file_type NOT IN {_QDA_LIST} AND file_type IN {_PRIMARY_LIST} AS is_primary,
       file_type NOT IN {_QDA_LIST} AND file_type NOT IN {_PRIMARY_LIST} AS is_additional
FROM t
"""

FILE_TYPE_COUNTS_SQL = f"""
WITH t AS (SELECT *, {_FILE_TYPE} AS ft FROM files)
SELECT ft AS file_type,
       CASE WHEN ft IN {_QDA_LIST} THEN 'qda' WHEN ft IN {_PRIMARY_LIST} THEN 'primary' ELSE 'additional' END
         AS file_class,
       count(*) AS files, count(*) FILTER (WHERE status = 'SUCCEEDED') AS succeeded,
       count(DISTINCT project_id) AS projects
FROM t GROUP BY ft
"""

QDA_INVENTORY_SQL = f"""
WITH t AS (SELECT f.*, {_FILE_TYPE} AS ft FROM files f),
c AS (SELECT *, ft IN {_QDA_LIST} AS q, ft NOT IN {_QDA_LIST} AND ft IN {_PRIMARY_LIST} AS p FROM t)
SELECT c.project_id, pr.repository_id,
       count(*) FILTER (WHERE q) AS qda_files, count(*) FILTER (WHERE p) AS primary_files,
       count(*) FILTER (WHERE NOT q AND NOT p) AS other_files,
       count(*) FILTER (WHERE q AND status = 'SUCCEEDED') AS qda_succeeded,
       coalesce(list_sort(list_distinct(list(ft) FILTER (WHERE q))), []) AS qda_types
FROM c JOIN projects pr ON pr.id = c.project_id GROUP BY c.project_id, pr.repository_id
"""

# Unicode white space as Python's str.strip sees it, for DuckDB's regular expressions.
_WS_SQL = r"[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]"

KEYWORD_COUNTS_SQL = f"""
WITH k AS (SELECT lower(regexp_replace(keyword, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g')) AS kw, project_id FROM keywords)
SELECT kw AS keyword, count(DISTINCT project_id) AS projects, count(*) AS rows FROM k WHERE kw <> '' GROUP BY kw
"""

AUTHOR_COUNTS_SQL = f"""
WITH a AS (SELECT regexp_replace(name, '^({_WS_SQL}|,)+|({_WS_SQL}|,)+$', '', 'g') AS n, project_id
           FROM person_role WHERE role = 'AUTHOR')
SELECT n AS name, count(DISTINCT project_id) AS projects FROM a WHERE n <> '' GROUP BY n
"""

_OPEN_SQL = ("regexp_matches(lower(coalesce({c}, '')), "
             "'cc0|cc by|cc-by|creative commons|public domain|open data commons|odc|pddl|odbl|mit|apache|gpl')")

OPEN_ACCESS_SHARE_SQL = f"""
WITH o AS (SELECT DISTINCT project_id FROM licenses WHERE {_OPEN_SQL.format(c='license')})
SELECT repository_id, count(*) AS projects, count(o.project_id) AS open_projects,
       count(o.project_id) / count(*) AS share
FROM projects p LEFT JOIN o ON o.project_id = p.id GROUP BY repository_id
"""

_NORM_SQL = """CASE
  WHEN s LIKE '%cc0%' OR s LIKE '%public domain%' THEN 'CC0'
  WHEN s LIKE '%cc by-nc-nd%' THEN 'CC BY-NC-ND' || v
  WHEN s LIKE '%cc by-nc-sa%' THEN 'CC BY-NC-SA' || v
  WHEN s LIKE '%cc by-nc%' THEN 'CC BY-NC' || v
  WHEN s LIKE '%cc by-nd%' THEN 'CC BY-ND' || v
  WHEN s LIKE '%cc by-sa%' THEN 'CC BY-SA' || v
  WHEN s LIKE '%cc by%' OR s LIKE '%cc-by%' THEN 'CC BY' || v
  WHEN s LIKE '%odbl%' THEN 'ODbL'
  WHEN s LIKE '%odc-by%' THEN 'ODC-By'
  WHEN s LIKE '%pddl%' THEN 'PDDL'
  ELSE raw END"""

LICENSE_COUNTS_SQL = f"""
WITH l AS (SELECT license AS raw, project_id,
                  lower(regexp_replace(license, '^{_WS_SQL}+|{_WS_SQL}+$', '', 'g')) AS s FROM licenses
           WHERE project_id IN (SELECT id FROM projects)),
v AS (SELECT *, CASE WHEN regexp_matches(s, '\\d+\\.\\d+') THEN ' ' || regexp_extract(s, '\\d+\\.\\d+') ELSE '' END AS v
      FROM l)
SELECT {_NORM_SQL} AS license, count(DISTINCT project_id) AS projects, count(*) AS rows FROM v GROUP BY 1
"""
