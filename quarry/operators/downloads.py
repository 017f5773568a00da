"""Download jobs: verdicts of attempts, outcomes per file, waits, queues and status merges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry import vocab
from quarry.functions.files import storage_path as path_expr
from quarry.functions.payloads import bad_zip, is_html, last_segment
from quarry.functions.text import parse_int
from quarry.tables import ATTEMPT_KEY

L = vocab.MAX_FILE_BYTES


def distinct_attempts(attempts: DataFrame) -> DataFrame:
    """Download attempts with landed copies dropped (copies share file, run and attempt)."""
    return attempts.dropDuplicates(ATTEMPT_KEY)


def verdict_expr(limit: int = L) -> Column:
    """The status an attempt earns, or RETRY; the first matching rule wins.

    GET and POST share most rules; GET also treats a login-like final URL as a
    login wall, lets a non-FSD ``.html`` file through the content-type test, and
    for FSD sniffs the body before the declared size.
    """
    status = F.col("http_status")
    u = F.lower(F.coalesce(F.col("final_url"), F.lit("")))
    t = F.lower(F.coalesce(F.col("content_type"), F.lit("")))
    name = F.coalesce(F.col("file_name"), F.lit(""))
    d_large = F.coalesce(F.col("content_length") > limit, F.lit(False))
    r_large = F.coalesce(F.col("received_bytes") > limit, F.lit(False))
    html = is_html(F.col("head"), F.col("file_name"))
    zip_bad = bad_zip(F.col("head"), F.col("file_name"))
    is_fsd = F.col("source") == vocab.OAI_SOURCE
    html_type = t.contains("text/html")
    html_named = name.endswith(".html") | name.endswith(".htm")
    login_url = u.contains("login") | u.contains("signin") | u.contains("auth")
    LOGIN, LARGE, SERVER = vocab.FAILED_LOGIN, vocab.FAILED_LARGE, vocab.FAILED_SERVER
    get = (F.when(status.isNull(), vocab.RETRY)
           .when(login_url, LOGIN)
           .when(status.isin(401, 403), LOGIN)
           .when(status == 404, SERVER)
           .when(status >= 400, vocab.RETRY)
           .when(html_type & ~(~is_fsd & html_named), LOGIN)
           .when(is_fsd & html, LOGIN)
           .when(d_large, LARGE)
           .when(html, LOGIN)
           .when(r_large, LARGE)
           .when(zip_bad, LOGIN)
           .otherwise(vocab.SUCCEEDED))
    post = (F.when(status.isNull(), vocab.RETRY)
            .when(status.isin(401, 403), LOGIN)
            .when(status == 404, SERVER)
            .when(status >= 400, vocab.RETRY)
            .when(html_type, LOGIN)
            .when(d_large, LARGE)
            .when(r_large, LARGE)
            .when(html, LOGIN)
            .when(zip_bad, LOGIN)
            .otherwise(vocab.SUCCEEDED))
    return F.when(F.upper(F.col("method")) == "POST", post).otherwise(get)


def attempt_verdict(attempts: DataFrame) -> DataFrame:
    """Every distinct attempt with its verdict column added."""
    return distinct_attempts(attempts).withColumn("verdict", verdict_expr())


def wait_expr() -> Column:
    """Seconds to wait after a retryable attempt ``n``.

    GET: 429 waits ``Retry-After + 5`` when that is a non-zero integer, else
    ``min(30n, 300)``; 503 waits ``15n``; other failures 0. POST waits ``2n``.
    """
    n = F.col("attempt").cast("bigint")
    ra = parse_int(F.col("retry_after"))
    get = (F.when(F.col("http_status") == 429,
                  F.when(ra.isNotNull() & (ra != 0), ra + 5).otherwise(F.least(30 * n, F.lit(300))))
           .when(F.col("http_status") == 503, 15 * n)
           .otherwise(F.lit(0)))
    return F.when(F.upper(F.col("method")) == "POST", 2 * n).otherwise(get).cast("bigint")


def retry_backoff(verdicts: DataFrame) -> DataFrame:
    return verdicts.filter(F.col("verdict") == vocab.RETRY).withColumn("wait_seconds", wait_expr())


def verdicts_only(attempts: DataFrame) -> DataFrame:
    """What settles a download, without the bodies' first bytes. Copies of an attempt stay: they can't change an outcome."""
    return attempts.select("file_id", "run_id", "attempt", "source", "file_url", verdict_expr().alias("verdict"))


def download_outcome(verdicts: DataFrame) -> DataFrame:
    """Per file and run, the verdict of the lowest attempt that is not RETRY.

    All-RETRY files, and files listed without a URL, are FAILED_SERVER_UNRESPONSIVE; ``never_url`` marks
    those whose attempts all lack one.
    Only attempts 1..3 count. One partial aggregate per file and run.
    """
    v = verdicts.filter(F.col("attempt").between(1, vocab.MAX_ATTEMPTS))
    decided = F.when(F.col("verdict") != vocab.RETRY, F.struct("attempt", "verdict"))
    g = v.groupBy("file_id", "run_id").agg(
        F.min(decided).alias("d"), F.max("attempt").alias("last_attempt"),
        F.bool_or(F.coalesce(F.col("file_url"), F.lit("")) == "").alias("no_url"),
        F.bool_and(F.coalesce(F.col("file_url"), F.lit("")) == "").alias("never_url"),
        F.min_by("source", "attempt").alias("source"))
    has = F.col("d").isNotNull() & ~F.col("no_url")
    return g.select(
        "file_id", "run_id",
        F.when(has, F.col("d.verdict")).otherwise(F.lit(vocab.FAILED_SERVER)).alias("status"),
        F.when(has, F.col("d.attempt")).otherwise(F.col("last_attempt")).cast("int").alias("attempts_used"),
        "source", "never_url")


def retry_queue(verdicts: DataFrame) -> DataFrame:
    """Files whose highest attempt was retryable, undecided before, with attempts left."""
    g = verdicts.groupBy("file_id", "run_id").agg(
        F.max_by(F.struct("attempt", "verdict", "http_status", "method", "retry_after", "fetched_at"),
                 "attempt").alias("last"),
        F.min(F.when(F.col("verdict") != vocab.RETRY, F.col("attempt"))).alias("first_decided"))
    last = g.select("file_id", "run_id", "first_decided", "last.*")
    q = last.filter((F.col("verdict") == vocab.RETRY) & F.col("first_decided").isNull()
                    & (F.col("attempt") < vocab.MAX_ATTEMPTS))
    w = wait_expr()
    return q.select("file_id", "run_id", (F.col("attempt") + 1).cast("int").alias("next_attempt"),
                    w.alias("wait_seconds"),
                    (F.col("fetched_at") + F.make_interval(secs=w)).alias("retry_at"))


def payload_sniff(stored: DataFrame, attempts: DataFrame) -> DataFrame:
    """HTML and broken-ZIP flags of held payloads and fetched heads."""
    s = stored.filter(F.col("head").isNotNull()).select(
        F.lit("stored").alias("origin"), "file_id", F.col("path"), F.lit(0).alias("attempt"),
        last_segment(F.col("path")).alias("_name"), "head")
    a = attempts.filter(F.col("head").isNotNull()).select(
        F.lit("attempt").alias("origin"), "file_id", F.lit("").alias("path"), "attempt",
        F.col("file_name").alias("_name"), "head")
    both = s.unionByName(a).dropDuplicates(["origin", "file_id", "path", "attempt"])
    return both.select("origin", "file_id", "path", F.col("attempt").cast("int").alias("attempt"),
                       is_html(F.col("head"), F.col("_name")).alias("is_html"),
                       bad_zip(F.col("head"), F.col("_name")).alias("bad_zip"))


def stored_payload_scan(stored: DataFrame) -> DataFrame:
    """Held payloads: path, length, first 500 bytes and an empty flag, one row per path and file."""
    d = stored.dropDuplicates(["path", "file_id"])
    return d.select("source", "path", "file_id", "length",
                    F.substring(F.col("head"), 1, vocab.SNIFF_BYTES).alias("head500"),
                    (F.col("length") == 0).alias("empty"))


def catalog_paths(files: DataFrame, projects: DataFrame, repositories: DataFrame, how: str = "inner") -> DataFrame:
    """Storage path of every file whose project exists and whose repository is known; a left join keeps all others without one.

    Joins files to projects on the project id (adaptive execution splits a hot
    project's partition) and to the repositories dictionary.
    """
    p = projects.select(F.col("id").alias("project_id"), "repository_id", "download_project_folder")
    r = repositories.select("repository_id", F.col("name").alias("source_name"))
    j = files.join(p.join(r, "repository_id"), "project_id", how)
    folder = F.when(F.coalesce(F.col("download_project_folder"), F.lit("")) != "",
                    F.col("download_project_folder")).otherwise(F.col("project_id").cast("string"))
    path = path_expr(F.col("source_name"), folder, F.col("file_name"))
    return j.withColumn("path", F.when(F.col("source_name").isNotNull(), path))


def pending_files(files: DataFrame, projects: DataFrame) -> DataFrame:
    """Files still to download (status set and not final), with their project's location fields."""
    f = files.filter(F.col("status").isNotNull() & ~F.col("status").isin(vocab.FINAL_STATUSES))
    p = projects.select(F.col("id").alias("project_id"), "repository_url", "download_repository_folder",
                        "download_project_folder", "project_url")
    return f.join(p, "project_id").select(
        "id", "file_name", "file_type", "status", "project_id", "repository_url",
        "download_repository_folder", "download_project_folder", "project_url")


def valid_held_paths(stored: DataFrame) -> DataFrame:
    """Paths holding a non-empty payload that is not an HTML page (any file id on the path counts)."""
    ok = stored.filter((F.col("length") > 0) & ~is_html(F.col("head"), last_segment(F.col("path"))))
    return ok.select("path").distinct()


def already_stored_skip(pending: DataFrame, paths: DataFrame, stored: DataFrame) -> DataFrame:
    """Pending files marked SUCCEEDED when their path already holds a valid payload, else QUEUED."""
    p = pending.select(F.col("id").alias("file_id")).join(
        paths.select(F.col("id").alias("file_id"), "path"), "file_id", "left")
    held = valid_held_paths(stored).withColumn("_held", F.lit(True))
    j = p.join(held, "path", "left")
    return j.select("file_id", "path", F.when(F.coalesce(F.col("_held"), F.lit(False)), vocab.SUCCEEDED)
                    .otherwise(vocab.QUEUED).alias("status"))


def latest_status(updates: DataFrame) -> DataFrame:
    """The highest-sequence status per file id (copies share their sequence)."""
    return updates.groupBy("file_id").agg(F.max_by("status", "seq").alias("new_status"),
                                          F.max("seq").alias("seq"))


def file_status_merge(files: DataFrame, updates: DataFrame) -> DataFrame:
    """Files with each status replaced by its latest update; unknown ids are ignored."""
    u = latest_status(updates).select(F.col("file_id").alias("id"), "new_status",
                                      F.lit(True).alias("_matched"))
    j = files.join(u, "id", "left")
    return j.select("id", "project_id", "file_name", "file_type",
                    F.when(F.col("_matched"), F.col("new_status")).otherwise(F.col("status")).alias("status"),
                    "run_id")


def download_queue(file_records: DataFrame) -> DataFrame:
    """Files with a URL are queued with their path; files without one are login-required."""
    has_url = F.coalesce(F.col("file_url"), F.lit("")) != ""
    return file_records.withColumn("queued", has_url).withColumn(
        "status", F.when(has_url, F.col("status")).otherwise(F.lit(vocab.FAILED_LOGIN)))


# Reference SQL (DuckDB dialect) over the landed download tables as views.
# Heads are read as text with non-printable bytes escaped, which keeps every
# ASCII marker the sniffing rules look for.

_HEAD = "coalesce(head, ''::BLOB)::VARCHAR"
_IS_HTML = ("(contains(lower({h}), '<html') OR contains(lower({h}), '<!doctype') "
            "OR (coalesce({n}, '') LIKE '%.xml' AND NOT starts_with({h}, '<')))")
_BAD_ZIP = "(coalesce({n}, '') LIKE '%.zip' AND NOT starts_with({h}, 'PK'))"

ATTEMPT_VERDICTS_SQL = f"""
WITH a AS (SELECT DISTINCT ON (file_id, run_id, attempt) * FROM download_attempts),
f AS (SELECT *, lower(coalesce(final_url, '')) AS u, lower(coalesce(content_type, '')) AS t,
             coalesce(content_length > 524288000, false) AS d_large,
             coalesce(received_bytes > 524288000, false) AS r_large,
             {_IS_HTML.format(h=_HEAD, n='file_name')} AS html,
             {_BAD_ZIP.format(h=_HEAD, n='file_name')} AS zip_bad FROM a)
SELECT file_id, run_id, attempt, CASE WHEN upper(method) = 'POST' THEN
  CASE WHEN http_status IS NULL THEN 'RETRY'
       WHEN http_status IN (401, 403) THEN 'FAILED_LOGIN_REQUIRED'
       WHEN http_status = 404 THEN 'FAILED_SERVER_UNRESPONSIVE'
       WHEN http_status >= 400 THEN 'RETRY'
       WHEN contains(t, 'text/html') THEN 'FAILED_LOGIN_REQUIRED'
       WHEN d_large THEN 'FAILED_TOO_LARGE'
       WHEN r_large THEN 'FAILED_TOO_LARGE'
       WHEN html THEN 'FAILED_LOGIN_REQUIRED'
       WHEN zip_bad THEN 'FAILED_LOGIN_REQUIRED'
       ELSE 'SUCCEEDED' END
ELSE
  CASE WHEN http_status IS NULL THEN 'RETRY'
       WHEN contains(u, 'login') OR contains(u, 'signin') OR contains(u, 'auth') THEN 'FAILED_LOGIN_REQUIRED'
       WHEN http_status IN (401, 403) THEN 'FAILED_LOGIN_REQUIRED'
       WHEN http_status = 404 THEN 'FAILED_SERVER_UNRESPONSIVE'
       WHEN http_status >= 400 THEN 'RETRY'
       WHEN contains(t, 'text/html') AND NOT (source <> 'FSD' AND (file_name LIKE '%.html' OR file_name LIKE '%.htm'))
         THEN 'FAILED_LOGIN_REQUIRED'
       WHEN source = 'FSD' AND html THEN 'FAILED_LOGIN_REQUIRED'
       WHEN d_large THEN 'FAILED_TOO_LARGE'
       WHEN html THEN 'FAILED_LOGIN_REQUIRED'
       WHEN r_large THEN 'FAILED_TOO_LARGE'
       WHEN zip_bad THEN 'FAILED_LOGIN_REQUIRED'
       ELSE 'SUCCEEDED' END
END AS verdict, method, http_status, retry_after, fetched_at, file_url, source, final_url,
content_length, received_bytes FROM f
"""

_WAIT = """CASE WHEN upper(method) = 'POST' THEN 2 * attempt
  WHEN http_status = 429 THEN CASE WHEN regexp_matches(trim(coalesce(retry_after, '')), '^[+-]?[0-9]+$')
                                    AND CAST(trim(retry_after) AS BIGINT) <> 0
                               THEN CAST(trim(retry_after) AS BIGINT) + 5 ELSE least(30 * attempt, 300) END
  WHEN http_status = 503 THEN 15 * attempt ELSE 0 END"""

RETRY_WAITS_SQL = f"""
WITH v AS ({ATTEMPT_VERDICTS_SQL})
SELECT file_id, run_id, attempt, CAST({_WAIT} AS BIGINT) AS wait_seconds FROM v WHERE verdict = 'RETRY'
"""

DOWNLOAD_OUTCOMES_SQL = f"""
WITH v AS ({ATTEMPT_VERDICTS_SQL}),
g AS (SELECT file_id, run_id, min(attempt) FILTER (WHERE verdict <> 'RETRY') AS d, max(attempt) AS last_attempt,
             bool_or(coalesce(file_url, '') = '') AS no_url, arg_min(source, attempt) AS source
      FROM v WHERE attempt BETWEEN 1 AND 3 GROUP BY 1, 2)
SELECT g.file_id, g.run_id,
       CASE WHEN d IS NOT NULL AND NOT no_url THEN v.verdict ELSE 'FAILED_SERVER_UNRESPONSIVE' END AS status,
       CAST(CASE WHEN d IS NOT NULL AND NOT no_url THEN d ELSE last_attempt END AS INTEGER) AS attempts_used,
       g.source
FROM g LEFT JOIN v ON v.file_id = g.file_id AND v.run_id = g.run_id AND v.attempt = g.d
"""

RETRY_QUEUE_SQL = f"""
WITH v AS ({ATTEMPT_VERDICTS_SQL}),
l AS (SELECT *, row_number() OVER (PARTITION BY file_id, run_id ORDER BY attempt DESC) AS rn,
             count(*) FILTER (WHERE verdict <> 'RETRY') OVER (PARTITION BY file_id, run_id) AS decided FROM v)
SELECT file_id, run_id, CAST(attempt + 1 AS INTEGER) AS next_attempt, CAST({_WAIT} AS BIGINT) AS wait_seconds,
       fetched_at + to_seconds(CAST({_WAIT} AS BIGINT)) AS retry_at
FROM l WHERE rn = 1 AND verdict = 'RETRY' AND decided = 0 AND attempt < 3
"""

STATUS_BY_SOURCE_SQL = f"""
WITH o AS ({DOWNLOAD_OUTCOMES_SQL})
SELECT source, status, count(*) AS files,
       count(*) / sum(count(*)) OVER (PARTITION BY source) AS share FROM o GROUP BY source, status
"""

LOGIN_WALLS_SQL = f"""
WITH v AS ({ATTEMPT_VERDICTS_SQL})
SELECT source, coalesce(regexp_extract(lower(coalesce(final_url, '')), '^.*?://([^/?]*)', 1), '') AS host,
       count(*) AS attempts, count(DISTINCT file_id) AS files
FROM v WHERE verdict = 'FAILED_LOGIN_REQUIRED' GROUP BY 1, 2
"""

OVERSIZED_FILES_SQL = f"""
WITH v AS ({ATTEMPT_VERDICTS_SQL}), o AS ({DOWNLOAD_OUTCOMES_SQL}),
g AS (SELECT file_id, run_id, max(content_length) AS max_declared, max(received_bytes) AS max_received,
             bool_or(coalesce(content_length > 524288000, false) OR coalesce(received_bytes > 524288000, false)) AS big
      FROM v GROUP BY 1, 2)
SELECT g.file_id, g.run_id, max_declared, max_received, o.status FROM g
LEFT JOIN o ON o.file_id = g.file_id AND o.run_id = g.run_id WHERE big
"""

PAYLOAD_FLAGS_SQL = f"""
WITH s AS (SELECT DISTINCT ON (file_id, path) 'stored' AS origin, file_id, path, 0 AS attempt,
                  string_split(path, '/')[-1] AS name, head FROM stored_payloads WHERE head IS NOT NULL),
a AS (SELECT DISTINCT ON (file_id, run_id, attempt) 'attempt' AS origin, file_id, '' AS path, attempt,
             file_name AS name, head FROM download_attempts WHERE head IS NOT NULL),
b AS (SELECT DISTINCT ON (origin, file_id, path, attempt) * FROM (SELECT * FROM s UNION ALL SELECT * FROM a))
SELECT origin, file_id, path, CAST(attempt AS INTEGER) AS attempt,
       {_IS_HTML.format(h="head::VARCHAR", n='name')} AS is_html,
       {_BAD_ZIP.format(h="head::VARCHAR", n='name')} AS bad_zip FROM b
"""

STORED_PAYLOADS_SQL = """
SELECT DISTINCT ON (path, file_id) source, path, file_id, length, head AS head500, length = 0 AS empty
FROM stored_payloads
"""

STORAGE_USAGE_SQL = """
WITH d AS (SELECT DISTINCT ON (path, file_id) * FROM stored_payloads),
p AS (SELECT source, path, max(length) AS length FROM d GROUP BY source, path)
SELECT source, coalesce(string_split(path, '/')[2], '') AS folder, count(*) AS payloads,
       CAST(sum(length) AS BIGINT) AS bytes FROM p GROUP BY 1, 2
"""

PAYLOAD_PROBLEMS_SQL = f"""
WITH d AS (SELECT DISTINCT ON (path, file_id) *, string_split(path, '/')[-1] AS name FROM stored_payloads),
sh AS (SELECT path FROM d GROUP BY path HAVING count(DISTINCT file_id) > 1),
f AS (SELECT path, file_id, {_IS_HTML.format(h=_HEAD, n='name')} AS is_html,
             {_BAD_ZIP.format(h=_HEAD, n='name')} AS bad_zip, length = 0 AS empty,
             path IN (SELECT path FROM sh) AS shared_path FROM d)
SELECT * FROM f WHERE is_html OR bad_zip OR empty OR shared_path
"""

PENDING_FILES_SQL = """
SELECT f.id, f.file_name, f.file_type, f.status, f.project_id, p.repository_url, p.download_repository_folder,
       p.download_project_folder, p.project_url
FROM files f JOIN projects p ON p.id = f.project_id
WHERE f.status IS NOT NULL AND f.status NOT IN ('SUCCEEDED', 'FAILED_LOGIN_REQUIRED', 'FAILED_TOO_LARGE')
"""

MERGED_FILE_STATUS_SQL = """
WITH u AS (SELECT file_id, arg_max({'s': status}, seq).s AS status FROM status_updates GROUP BY file_id)
SELECT f.id, f.project_id, f.file_name, f.file_type,
       CASE WHEN u.file_id IS NOT NULL THEN u.status ELSE f.status END AS status, f.run_id
FROM files f LEFT JOIN u ON u.file_id = f.id
"""

_SEG = """(CASE WHEN x IN ('.', '..') THEN '_' ELSE x END)"""


def _safe_sql(c: str) -> str:
    s = f"regexp_replace(coalesce({c}, ''), '[^A-Za-z0-9._ ()\\-]', '_', 'g')"
    cut = (f"(CASE WHEN contains({s}, '.') THEN left(left({s}, length({s}) - length(string_split({s}, '.')[-1]) - 1), 95)"
           f" || '.' || string_split({s}, '.')[-1] ELSE left({s}, 100) END)")
    return f"(CASE WHEN {cut} IN ('.', '..') THEN '_' ELSE {cut} END)"


FILE_PATHS_SQL = f"""
SELECT f.id AS file_id,
       {_safe_sql('r.name')} || '/' ||
       {_safe_sql("CASE WHEN coalesce(p.download_project_folder, '') <> '' THEN p.download_project_folder ELSE CAST(p.id AS VARCHAR) END")}
       || '/' || (CASE WHEN {_safe_sql('f.file_name')} = '' THEN 'file' ELSE {_safe_sql('f.file_name')} END) AS path
FROM files f JOIN projects p ON p.id = f.project_id JOIN repositories r ON r.repository_id = p.repository_id
"""

PROJECT_MANIFEST_SQL = f"""
WITH p AS ({FILE_PATHS_SQL})
SELECT f.project_id, f.id, CAST(row_number() OVER (PARTITION BY f.project_id ORDER BY f.id) AS INTEGER) AS file_rank,
       f.file_name, f.file_type, f.status, p.path
FROM files f JOIN p ON p.file_id = f.id
"""

VALID_HELD_SQL = f"""SELECT DISTINCT path FROM stored_payloads
  WHERE length > 0 AND NOT {_IS_HTML.format(h=_HEAD, n="string_split(path, '/')[-1]")}"""

HELD_OR_QUEUED_SQL = f"""
WITH pend AS ({PENDING_FILES_SQL}), p AS ({FILE_PATHS_SQL}), h AS ({VALID_HELD_SQL})
SELECT pend.id AS file_id, p.path,
       CASE WHEN p.path IN (SELECT path FROM h) THEN 'SUCCEEDED' ELSE 'QUEUED' END AS status
FROM pend LEFT JOIN p ON p.file_id = pend.id
"""

RESUME_QUEUE_SQL = f"""
WITH m AS ({MERGED_FILE_STATUS_SQL}),
pend AS (SELECT m.* FROM m JOIN projects pr ON pr.id = m.project_id
         WHERE m.status IS NOT NULL AND m.status NOT IN ('SUCCEEDED', 'FAILED_LOGIN_REQUIRED', 'FAILED_TOO_LARGE')),
p AS ({FILE_PATHS_SQL}), h AS ({VALID_HELD_SQL})
SELECT pend.id, pend.project_id, pend.status, p.path FROM pend LEFT JOIN p ON p.file_id = pend.id
WHERE p.path IS NULL OR p.path NOT IN (SELECT path FROM h)
"""

DOWNLOADED_FILES_SQL = f"""
WITH o AS ({DOWNLOAD_OUTCOMES_SQL}), s AS ({HELD_OR_QUEUED_SQL}),
a AS (SELECT file_id, bool_and(coalesce(file_url, '') = '') AS never_url FROM download_attempts GROUP BY file_id),
l AS (SELECT file_id, arg_max(status, run_id) AS status FROM o GROUP BY file_id)
SELECT f.id, f.project_id, f.file_name, f.file_type, f.run_id,
       CASE WHEN s.file_id IS NULL THEN f.status WHEN a.never_url THEN 'FAILED_LOGIN_REQUIRED'
            WHEN s.status = 'SUCCEEDED' THEN 'SUCCEEDED' ELSE coalesce(l.status, f.status) END AS status
FROM files f LEFT JOIN s ON s.file_id = f.id LEFT JOIN a ON a.file_id = f.id LEFT JOIN l ON l.file_id = f.id
"""
