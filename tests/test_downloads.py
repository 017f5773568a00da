"""Download log: verdicts, waits, outcomes and retry queue."""

import pytest

from landed_rows import attempt, attempts_df
from quarry.operators import downloads as DL

L = 524_288_000
HTML = b"<!DOCTYPE html><html><body>Please log in</body></html>"


def verdict_of(spark, row):
    return DL.attempt_verdict(attempts_df(spark, [row])).first().verdict


@pytest.mark.parametrize("row,want", [
    (attempt(name="a.zip", head=b"PK\x03\x04", received=L), "SUCCEEDED"),
    (attempt(name="a.zip", head=b"PK\x03\x04", received=L + 1), "FAILED_TOO_LARGE"),
    (attempt(name="a.zip", head=b"junk"), "FAILED_LOGIN_REQUIRED"),
    (attempt(name="a.ZIP", head=b"junk"), "SUCCEEDED"),
    (attempt(name="a.txt", head=b"", received=0), "SUCCEEDED"),
    (attempt(name="a.xml", head=b"", received=0), "FAILED_LOGIN_REQUIRED"),
    (attempt(name="a.xml", head=b"\xef\xbb\xbf<?xml"), "FAILED_LOGIN_REQUIRED"),
    (attempt(name="a.bin", head=HTML, ctype="application/octet-stream", declared=L + 1), "FAILED_TOO_LARGE"),
    (attempt(name="a.bin", head=HTML, ctype="application/octet-stream", declared=L + 1, source="FSD"),
     "FAILED_LOGIN_REQUIRED"),
    (attempt(status=404, final_url="https://x.example/data/authors.csv"), "FAILED_LOGIN_REQUIRED"),
    (attempt(status=404, final_url="https://x.example/data/authors.csv", method="POST"),
     "FAILED_SERVER_UNRESPONSIVE"),
    (attempt(status=None), "RETRY"),
    (attempt(status=410), "RETRY"),
    (attempt(status=403), "FAILED_LOGIN_REQUIRED"),
    (attempt(name="page.html", ctype="text/html", head=b"plain"), "SUCCEEDED"),
    (attempt(name="page.html", ctype="text/html", head=b"plain", source="FSD"), "FAILED_LOGIN_REQUIRED"),
    (attempt(name="page.html", ctype="text/html", head=HTML), "FAILED_LOGIN_REQUIRED"),
])
def test_verdict_rules(spark, row, want):
    assert verdict_of(spark, row) == want


def test_retry_then_success_with_waits(spark):
    rows = [attempt(n=1, status=429, retry_after="10"), attempt(n=2, status=503),
            attempt(n=3, head=b"PK\x03\x04"), attempt(n=3, head=b"PK\x03\x04")]  # last one landed twice
    v = DL.attempt_verdict(attempts_df(spark, rows))
    waits = sorted((x.attempt, x.wait_seconds) for x in DL.retry_backoff(v).collect())
    assert waits == [(1, 15), (2, 30)]
    out = DL.download_outcome(v).first()
    assert (out.status, out.attempts_used) == ("SUCCEEDED", 3)


def test_three_failures_then_success_is_unresponsive(spark):
    rows = [attempt(n=k, status=500) for k in (1, 2, 3)] + [attempt(n=4, head=b"PK")]
    out = DL.download_outcome(DL.attempt_verdict(attempts_df(spark, rows))).first()
    assert (out.status, out.attempts_used) == ("FAILED_SERVER_UNRESPONSIVE", 3)


def test_empty_url_is_unresponsive(spark):
    out = DL.download_outcome(DL.attempt_verdict(attempts_df(spark, [attempt(url="", head=b"PK")]))).first()
    assert out.status == "FAILED_SERVER_UNRESPONSIVE"


@pytest.mark.parametrize("ra,n,want", [("0", 1, 30), ("", 2, 60), (None, 3, 90), ("Wed, 21 Oct 2015 07:28:00 GMT", 20, 300),
                                       (" 7 ", 1, 12)])
def test_429_waits(spark, ra, n, want):
    v = DL.attempt_verdict(attempts_df(spark, [attempt(n=n, status=429, retry_after=ra)]))
    assert DL.retry_backoff(v).first().wait_seconds == want


def test_post_waits_and_retry_queue(spark):
    rows = [attempt(file_id=1, n=1, status=500, method="POST"), attempt(file_id=2, n=1, status=503),
            attempt(file_id=2, n=2, status=503), attempt(file_id=3, n=3, status=500),
            attempt(file_id=4, n=1, head=b"PK"), attempt(file_id=4, n=2, status=500)]
    v = DL.attempt_verdict(attempts_df(spark, rows))
    q = {x.file_id: x for x in DL.retry_queue(v).collect()}
    assert sorted(q) == [1, 2]
    assert (q[1].next_attempt, q[1].wait_seconds) == (2, 2)
    assert (q[2].next_attempt, q[2].wait_seconds) == (3, 30)
    assert (q[2].retry_at - rows[2][-1].replace(tzinfo=None)).total_seconds() == 30
