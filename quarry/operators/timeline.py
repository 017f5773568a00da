"""What held at a moment: file statuses when downloads were tried, and hosts that were down."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry import vocab
from quarry.functions.identifiers import url_host
from quarry.operators.ordering import running_max
from quarry.tables import ATTEMPT_KEY, RESPONSE_KEY

OUTAGE_GAP = "INTERVAL 10 MINUTES"


def status_as_of(attempts: DataFrame, updates: DataFrame, files: DataFrame) -> DataFrame:
    """Every distinct download attempt with its file's status at that time, and whether the file still had to be fetched.

    Of the updates up to that time, that of the attempt included, the highest sequence counts. Without one the status is that
    of the catalog, NULL where it lacks the file.
    """
    tried = attempts.groupBy(*ATTEMPT_KEY).agg(F.min("fetched_at").alias("at")).withColumn("tried", F.lit(True))
    changes = updates.select("file_id", F.col("updated_at").alias("at"), F.struct("seq", "status").alias("change"))
    events = tried.unionByName(changes, allowMissingColumns=True).withColumn("tried", F.coalesce("tried", F.lit(False)))
    known = running_max(events, ["file_id"], "at", ["tried"], {"last": F.col("change")}).filter("tried")
    listed = files.select(F.col("id").alias("file_id"), F.col("status").alias("_listed")).dropDuplicates(["file_id"])
    status = F.when(F.col("last").isNotNull(), F.col("last.status")).otherwise(F.col("_listed"))
    return known.join(listed, "file_id", "left").select(
        *ATTEMPT_KEY, F.col("last.seq").alias("seq"), status.alias("status"),
        F.coalesce(~status.isin(vocab.FINAL_STATUSES), F.lit(False)).alias("needed"))


def requests_of_hosts(responses: DataFrame, attempts: DataFrame, fetches: DataFrame) -> DataFrame:
    """``host``, ``at`` and ``failed`` of every metadata request and download; landed copies count once."""
    def told(rows: DataFrame, url: str, key: list[str]) -> DataFrame:
        status = F.col("http_status")
        failed = status.isNull() | (status == 429) | (status >= 500)
        return rows.select(*key, "fetched_at", url_host(F.col(url)).alias("host"), failed.alias("failed")).distinct().select(
            "host", F.col("fetched_at").alias("at"), "failed")
    return (told(responses, "url", RESPONSE_KEY).unionByName(told(attempts, "file_url", ATTEMPT_KEY))
            .unionByName(told(fetches, "file_url", ["run_id", "file_url", "file_name", "attempt"])).filter("host <> ''"))


def host_outages(requests: DataFrame, gap: str = OUTAGE_GAP) -> DataFrame:
    """Periods in which a host (``host``, ``at``, ``failed``) kept failing: at least two failures, no more than ``gap`` apart.

    A request that works ends an outage, unless it falls on the very time of a failure. Failures at one time belong together.
    """
    moments = requests.groupBy("host", "at").agg(F.count_if("failed").alias("failures"), F.bool_or(~F.col("failed")).alias("works"))
    at = F.col("at")
    seen = running_max(moments, ["host"], "at", [], {"failed_at": F.when(F.col("failures") > 0, at), "worked_at": F.when(F.col("works"), at)},
                       inclusive=False).filter("failures > 0")
    goes_on = (F.col("failed_at") >= at - F.expr(gap)) & F.coalesce(F.col("worked_at") <= F.col("failed_at"), F.lit(True))
    opened = running_max(seen, ["host"], "at", [], {"started_at": F.when(~F.coalesce(goes_on, F.lit(False)), at)})
    return opened.groupBy("host", "started_at").agg(F.max("at").alias("ended_at"), F.sum("failures").alias("failures")).filter("failures > 1")


# Reference SQL (DuckDB dialect) over the tables as views.

STATUS_AT_ATTEMPTS_SQL = """
WITH a AS (SELECT DISTINCT file_id, run_id, attempt, fetched_at FROM download_attempts),
u AS (SELECT a.file_id, a.run_id, a.attempt, max(u.seq) AS seq, arg_max({'s': u.status}, u.seq) AS last
      FROM a JOIN status_updates u ON u.file_id = a.file_id AND u.updated_at <= a.fetched_at GROUP BY 1, 2, 3),
s AS (SELECT a.file_id, a.run_id, a.attempt, u.seq, CASE WHEN u.seq IS NULL THEN f.status ELSE u.last.s END AS status
      FROM a LEFT JOIN u USING (file_id, run_id, attempt) LEFT JOIN (SELECT DISTINCT id, status FROM files) f ON f.id = a.file_id)
SELECT *, coalesce(status NOT IN ('SUCCEEDED', 'FAILED_LOGIN_REQUIRED', 'FAILED_TOO_LARGE'), false) AS needed FROM s
"""

HOST_OUTAGES_SQL = """
WITH r AS (
  SELECT url, fetched_at AS t, http_status AS s FROM (SELECT DISTINCT run_id, source, kind, url, keyword, page, attempt, fetched_at, http_status FROM responses)
  UNION ALL SELECT file_url, fetched_at, http_status FROM (SELECT DISTINCT file_id, run_id, attempt, file_url, fetched_at, http_status FROM download_attempts)
  UNION ALL SELECT file_url, fetched_at, http_status FROM (SELECT DISTINCT run_id, file_url, file_name, attempt, fetched_at, http_status FROM file_responses)),
h AS (SELECT regexp_extract(lower(coalesce(url, '')), '^.*?://([^/?]*)', 1) AS host, t, s IS NULL OR s = 429 OR s >= 500 AS failed FROM r),
f AS (SELECT *, lag(t) OVER (PARTITION BY host ORDER BY t) AS p FROM h WHERE failed AND host <> ''),
o AS (SELECT *, p IS NULL OR t - p > INTERVAL 10 MINUTE OR EXISTS (
        SELECT 1 FROM h WHERE h.host = f.host AND NOT h.failed AND h.t > f.p AND h.t < f.t) AS opens FROM f),
g AS (SELECT *, sum(opens::INT) OVER (PARTITION BY host ORDER BY t, opens DESC ROWS UNBOUNDED PRECEDING) AS outage FROM o)
SELECT host, min(t) AS started_at, max(t) AS ended_at, count(*) AS failures FROM g GROUP BY host, outage HAVING count(*) > 1
"""
