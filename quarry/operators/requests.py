"""Metadata request jobs: settle each request from its attempts, validate landed rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry import vocab
from quarry.sources.responses import json_object_body, oai_parsed, parse_oai
from quarry.tables import REQUEST_KEY, RESPONSE_KEY


def request_outcome(responses: DataFrame, with_body: bool = True,
                    extra: dict[str, Column] | None = None) -> DataFrame:
    """Per request, the attempt that settles it: the first success or a terminal 404/410.

    ``extra`` columns are computed on each attempt before the shuffle (for
    example a flag parsed from the body) and returned for the deciding attempt,
    so callers can avoid moving bodies at all with ``with_body=False``. Copies of
    an attempt need no separate pass: they share the attempt number and values.
    """
    extra = extra or {}
    df = responses.filter(F.col("attempt").between(1, vocab.MAX_ATTEMPTS))
    status = F.col("http_status")
    ok = status < 400
    decisive = ok | status.isin(404, 410)
    fields = [F.col("attempt"), status.alias("http_status")]
    if with_body:
        fields.append(F.when(ok, F.col("body")).alias("body"))
    fields += [c.alias(n) for n, c in extra.items()]
    g = df.groupBy(*REQUEST_KEY).agg(
        F.min("keyword_rank").alias("keyword_rank"),
        F.min_by(F.struct(*fields), F.when(decisive, F.col("attempt"))).alias("d"))
    d_ok = F.coalesce(F.col("d.http_status") < 400, F.lit(False))
    cols = [*REQUEST_KEY, "keyword_rank", F.col("d.attempt").alias("decided_attempt"),
            F.col("d.http_status").alias("http_status"), d_ok.alias("ok")]
    if with_body:
        cols.append(F.when(d_ok, F.col("d.body")).alias("body"))
    cols += [F.col(f"d.{n}").alias(n) for n in extra]
    return g.select(*cols)


def response_verdict() -> Column:
    """Validation verdict of one landed row, computed from the row alone."""
    status, kind, body = F.col("http_status"), F.col("kind"), F.col("body")
    json_bad = kind.isin(vocab.JSON_KINDS) & ~F.coalesce(json_object_body(body), F.lit(False))
    xml_bad = (kind == "oai") & ~oai_parsed(parse_oai(body), body)
    return (F.when(status.isNull(), "transport_error")
            .when(status >= 400, "http_error")
            .when(~F.coalesce(kind.isin(vocab.RESPONSE_KINDS), F.lit(False)), "unknown_kind")
            .when(json_bad | xml_bad, "unparseable")
            .otherwise("ok"))


def late_landing(hours: int = 1) -> Column:
    return F.col("landed_at") > F.col("fetched_at") + F.expr(f"INTERVAL {hours} HOURS")


def response_validation(responses: DataFrame) -> DataFrame:
    """One row per distinct landed row: how many copies landed, its verdict and lateness.

    The verdict is computed on every row before grouping, so bodies never enter
    the shuffle; copies share their verdict.
    """
    v = responses.select(*RESPONSE_KEY, response_verdict().alias("verdict"),
                         late_landing().alias("late"))
    return v.groupBy(*RESPONSE_KEY).agg(
        F.count(F.lit(1)).alias("copies"), F.first("verdict").alias("verdict"),
        F.first("late").alias("late"))


def validated_rows(responses: DataFrame) -> DataFrame:
    """Distinct landed rows with their body, copies and verdict, for quarantine and hand-off."""
    v = responses.withColumn("verdict", response_verdict()).withColumn("late", late_landing())
    others = [c for c in responses.columns if c not in RESPONSE_KEY]
    return v.groupBy(*RESPONSE_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.first(c).alias(c) for c in others + ["verdict", "late"]])


def request_error_summary(responses: DataFrame) -> DataFrame:
    """Distinct landed attempts per source, kind and HTTP status, with the requests they belong to."""
    d = responses.select(*RESPONSE_KEY, "http_status").dropDuplicates(RESPONSE_KEY)
    return d.groupBy("source", "kind", "http_status").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.countDistinct(F.struct("run_id", "url", "keyword", "page")).alias("requests"))


# Reference SQL (DuckDB dialect) over the landed responses as a view.

SETTLED_REQUESTS_SQL = """
WITH a AS (SELECT * FROM responses WHERE attempt BETWEEN 1 AND 3),
d AS (SELECT run_id, source, kind, url, keyword, page,
             min(attempt) FILTER (WHERE http_status < 400 OR http_status IN (404, 410)) AS decided_attempt
      FROM a GROUP BY ALL)
SELECT d.run_id, d.source, d.kind, d.url, d.keyword, d.page, d.decided_attempt, x.http_status,
       coalesce(x.http_status < 400, false) AS ok, CASE WHEN x.http_status < 400 THEN x.body END AS body
FROM d LEFT JOIN (SELECT DISTINCT ON (run_id, source, kind, url, keyword, page, attempt) * FROM a) x
  ON x.run_id = d.run_id AND x.source = d.source AND x.kind = d.kind AND x.url = d.url
 AND x.keyword IS NOT DISTINCT FROM d.keyword AND x.page IS NOT DISTINCT FROM d.page
 AND x.attempt = d.decided_attempt
"""

REQUEST_ERRORS_SQL = """
WITH d AS (SELECT DISTINCT ON (run_id, source, kind, url, keyword, page, attempt) * FROM responses)
SELECT source, kind, http_status, count(*) AS attempts,
       count(DISTINCT (run_id, url, keyword, page)) AS requests FROM d GROUP BY source, kind, http_status
"""
