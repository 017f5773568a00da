"""Request settling and landed-row validation on hand-built rows, odd ones included."""

from datetime import timedelta

from landed_rows import T0, response, responses_df
from quarry.operators.requests import request_error_summary, request_outcome, response_validation


def test_request_outcome_rules(spark):
    u = "https://api.example/v"
    rows = [response("version", u + "1", "x", status=429, attempt=1),
            response("version", u + "1", "gone", status=404, attempt=2),
            response("version", u + "1", "{}", status=200, attempt=3),
            response("version", u + "2", "e", status=500, attempt=1),
            response("version", u + "2", "e", status=None, attempt=2),
            response("version", u + "2", "e", status=503, attempt=3),
            response("version", u + "2", "{}", status=200, attempt=4),  # beyond three attempts: ignored
            response("version", u + "3", "{}", status=200, attempt=1),
            response("version", u + "3", "{}", status=200, attempt=1),  # landed twice
            response("search", u + "4", "{}", keyword=None, page=None, status=302, attempt=2)]
    got = {r.url: r for r in request_outcome(responses_df(spark, rows)).collect()}
    assert (got[u + "1"].decided_attempt, got[u + "1"].ok, got[u + "1"].body) == (2, False, None)
    assert (got[u + "2"].decided_attempt, got[u + "2"].ok, got[u + "2"].body) == (None, False, None)
    assert (got[u + "3"].decided_attempt, got[u + "3"].ok, got[u + "3"].body) == (1, True, "{}")
    assert (got[u + "4"].decided_attempt, got[u + "4"].ok) == (2, True)


def test_response_validation_verdicts_and_copies(spark):
    u = "https://api.example/"
    late = list(response("files", u + "late", '{"a": 1}'))
    late[10] = T0 + timedelta(days=3)
    rows = [response("files", u + "ok", '{"_embedded": {}}'),
            response("files", u + "ok", '{"_embedded": {}}'),
            response("files", u + "trunc", '{"_embedded": {'),
            response("files", u + "html", "<html><body>Service temporarily unavailable</body></html>"),
            response("oai", u + "oai", "<OAI-PMH><ListRecords>", source="FSD", page=1),
            response("catalogue", u + "cat", "<p>not xml at all", source="FSD", page=0),
            response("thumbnail", u + "kind", "{}"),
            response("files", u + "err", None, status=None),
            response("files", u + "500", "oops", status=500),
            tuple(late)]
    got = {r.url: r for r in response_validation(responses_df(spark, rows)).collect()}
    assert (got[u + "ok"].verdict, got[u + "ok"].copies) == ("ok", 2)
    assert got[u + "trunc"].verdict == "unparseable"
    assert got[u + "html"].verdict == "unparseable"
    assert got[u + "oai"].verdict == "unparseable"
    assert got[u + "cat"].verdict == "ok"
    assert got[u + "kind"].verdict == "unknown_kind"
    assert got[u + "err"].verdict == "transport_error"
    assert got[u + "500"].verdict == "http_error"
    assert got[u + "late"].late is True and got[u + "ok"].late is False
    summary = {(r.kind, r.http_status): r for r in request_error_summary(responses_df(spark, rows)).collect()}
    assert summary[("files", 200)].attempts == 4 and summary[("files", None)].requests == 1
