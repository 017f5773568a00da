"""Rows of landed responses and download attempts, made up for the tests."""

from datetime import datetime, timezone

RESPONSE_SCHEMA = ("run_id bigint, source string, kind string, url string, keyword string, keyword_rank int, "
                   "page int, attempt int, http_status int, fetched_at timestamp, landed_at timestamp, body string")
ATTEMPT_SCHEMA = ("file_id bigint, run_id bigint, source string, file_name string, file_url string, method string, "
                  "attempt int, http_status int, final_url string, content_type string, content_length bigint, "
                  "retry_after string, received_bytes bigint, head binary, fetched_at timestamp")
FETCH_SCHEMA = ("run_id bigint, source string, file_url string, file_name string, referrer string, attempt int, http_status int, "
                "final_url string, content_type string, content_length bigint, body binary, fetched_at timestamp")
T0 = datetime(2025, 1, 6, 0, 0, tzinfo=timezone.utc)


def response(kind, url, body, run_id=1, source="Dryad", keyword=None, keyword_rank=0, page=None, attempt=1,
             status=200):
    return (run_id, source, kind, url, keyword, keyword_rank, page, attempt, status, T0, T0, body)


def responses_df(spark, rows):
    return spark.createDataFrame(rows, RESPONSE_SCHEMA)


def attempt(file_id=1, name="a.zip", status=200, head=b"PK..", source="Dryad", method="GET", n=1,
            final_url="https://files.example/a", ctype="application/zip", declared=None, received=10,
            retry_after=None, url="https://files.example/a", run_id=1):
    return (file_id, run_id, source, name, url, method, n, status, final_url, ctype, declared, retry_after,
            received, bytearray(head) if head is not None else None, T0)


def attempts_df(spark, rows):
    return spark.createDataFrame(rows, ATTEMPT_SCHEMA)
