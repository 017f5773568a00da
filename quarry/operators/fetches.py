"""Fetches of listed files, settled per run from attempts that carry whole bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry import vocab
from quarry.operators.downloads import ATTEMPT_VERDICTS_SQL, verdict_expr

FILE = ["run_id", "file_url", "file_name"]


def with_digest(fetches: DataFrame) -> DataFrame:
    """Adds ``head``, ``received_bytes``, ``method`` and the body's ``sha256``: what judging a download needs, without moving the body."""
    body = F.coalesce("body", F.expr("X''"))
    return (fetches.withColumn("head", F.substring(body, 1, vocab.SNIFF_BYTES)).withColumn("received_bytes", F.length(body).cast("bigint"))
            .withColumn("method", F.lit("GET")).withColumn("sha256", F.sha2(body, 256)))


def settled_fetches(fetches: DataFrame) -> DataFrame:
    """Per run and file: its ``status``, and of a success the deciding ``attempt``, ``sha256`` and ``bytes`` of the body.

    The first attempt that isn't to be retried decides. Bodies are digested before the shuffle and never move;
    landed copies of an attempt can't change the result.
    """
    judged = with_digest(fetches.filter(F.col("attempt").between(1, vocab.MAX_ATTEMPTS))).select(
        *FILE, "attempt", verdict_expr().alias("verdict"), "sha256", F.col("received_bytes").alias("bytes"))
    decided = F.when(F.col("verdict") != vocab.RETRY, F.struct("attempt", "verdict", "sha256", "bytes"))
    first = judged.groupBy(*FILE).agg(F.min(decided).alias("d"))
    won = (F.col("d.verdict") == vocab.SUCCEEDED) & (F.col("file_url") != "")
    status = F.when(F.col("file_url") != "", F.col("d.verdict"))
    return first.select(*FILE, F.coalesce(status, F.lit(vocab.FAILED_SERVER)).alias("status"),
                        *[F.when(won, F.col(f"d.{c}")).alias(c) for c in ("attempt", "sha256", "bytes")])


def succeeded_bodies(fetches: DataFrame) -> DataFrame:
    """``sha256`` and ``body`` of every attempt that got a content, copies included."""
    return with_digest(fetches).filter((verdict_expr() == vocab.SUCCEEDED) & (F.col("received_bytes") > 0)).select("sha256", "body")


def latest_contents(fetches: DataFrame) -> DataFrame:
    """``sha256`` and ``bytes`` of every downloaded file, from the latest run that got it.

    A file is a URL (``file_url``) with a name (``file_name``). Empty contents are left out.
    """
    got = settled_fetches(fetches).filter(F.col("status") == vocab.SUCCEEDED)
    latest = got.groupBy("file_url", "file_name").agg(F.max_by(F.struct("sha256", "bytes"), "run_id").alias("c"))
    return latest.select("file_url", "file_name", "c.*").filter("bytes > 0")


def duplicate_content_report(fetches: DataFrame) -> DataFrame:
    """Contents that at least two downloaded files share, with the bytes that the extra ones waste."""
    same = latest_contents(fetches).groupBy("sha256", "bytes").agg(
        F.count(F.lit(1)).alias("files"), F.sort_array(F.collect_set("file_name")).alias("names"))
    return same.filter("files > 1").withColumn("wasted_bytes", F.col("bytes") * (F.col("files") - 1))


# Reference SQL (DuckDB dialect) over the view file_responses.

DUPLICATE_CONTENTS_SQL = f"""
WITH download_attempts AS (
  SELECT DISTINCT dense_rank() OVER (ORDER BY file_url, file_name) AS file_id, run_id, source, file_name, file_url, 'GET' AS method,
         attempt, http_status, final_url, content_type, content_length, NULL::VARCHAR AS retry_after,
         octet_length(coalesce(body, ''::BLOB)) AS received_bytes,
         unhex(left(hex(coalesce(body, ''::BLOB)), 1000)) AS head, fetched_at FROM file_responses),
v AS ({ATTEMPT_VERDICTS_SQL}),
d AS (SELECT file_id, run_id, arg_min(verdict, attempt) AS verdict, min(attempt) AS attempt
      FROM v WHERE verdict <> 'RETRY' AND attempt BETWEEN 1 AND 3 AND file_url <> '' GROUP BY 1, 2),
l AS (SELECT file_id, max(run_id) AS run_id, arg_max(attempt, run_id) AS attempt FROM d WHERE verdict = 'SUCCEEDED' GROUP BY 1),
c AS (SELECT DISTINCT l.file_id, r.file_name, sha256(r.body) AS sha256, octet_length(r.body) AS bytes
      FROM l JOIN download_attempts a USING (file_id, run_id, attempt)
      JOIN file_responses r ON r.file_url = a.file_url AND r.file_name = a.file_name AND r.run_id = a.run_id AND r.attempt = a.attempt)
SELECT sha256, bytes, count(*) AS files, list_sort(list(DISTINCT file_name)) AS names, bytes * (count(*) - 1) AS wasted_bytes
FROM c WHERE bytes > 0 GROUP BY sha256, bytes HAVING count(*) > 1
"""
