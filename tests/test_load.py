"""Loading a harvest into the catalog, its downloads, and settling fetches that carry whole bodies."""

import hashlib
import os

from landed_rows import T0
from pyspark.sql import functions as F

from quarry import vocab
from quarry.operators.fetches import duplicate_content_report, settled_fetches
from quarry.plans import load
from quarry.sources.sinks import read_catalog
from quarry.tables import Tables

FETCH_SCHEMA = ("run_id bigint, source string, file_url string, file_name string, referrer string, attempt int, http_status int, "
                "final_url string, content_type string, content_length bigint, body binary, fetched_at timestamp")


def fetch(url="https://files.example/1", name="a.txt", body=b"text", run_id=1, attempt=1, status=200, ctype="text/plain"):
    return (run_id, "Dryad", url, name, "", attempt, status, url, ctype, None, body and bytearray(body), T0)


def test_first_decided_attempt_settles_a_fetch(spark):
    rows = [fetch(status=503, body=None), fetch(attempt=2), fetch(attempt=2), fetch(attempt=3, body=b"later"),
            fetch(name="b.txt", status=None, body=None), fetch(name="c.txt", body=b"<html>sign in"), fetch(url="", name="d.txt")]
    got = {r.file_name: r for r in settled_fetches(spark.createDataFrame(rows, FETCH_SCHEMA)).collect()}
    assert (got["a.txt"].attempt, got["a.txt"].bytes) == (2, 4)
    assert [got[n].status for n in ("a.txt", "b.txt", "c.txt", "d.txt")] == [
        vocab.SUCCEEDED, vocab.FAILED_SERVER, vocab.FAILED_LOGIN, vocab.FAILED_SERVER]
    assert got["c.txt"].bytes is None


def test_same_bytes_under_other_names_are_reported_once(spark):
    rows = [fetch(name="a.txt"), fetch(name="b.txt"), fetch(name="b.txt", run_id=2, body=b"new"), fetch(url="u", name="a.txt"),
            fetch(name="e.txt", body=b""), fetch(name="f.txt", body=b"")]
    out = duplicate_content_report(spark.createDataFrame(rows, FETCH_SCHEMA)).collect()
    assert [(r.sha256, r.files, r.names, r.wasted_bytes) for r in out] == [(hashlib.sha256(b"text").hexdigest(), 2, ["a.txt"], 4)]


def test_load_appends_numbered_rows_with_file_sources(spark, data_dir, tmp_path):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    stored = {n: getattr(t, n) for n in vocab.CATALOG_TABLES}
    report = load.load_harvest(t.responses, t.repositories, stored, str(tmp_path)).toPandas()
    for name in vocab.CATALOG_TABLES:
        ids = sorted(r.id for r in read_catalog(spark, str(tmp_path), name).select("id").collect())
        first = stored[name].agg(F.max("id")).first()[0] + 1
        assert ids == list(range(first, first + len(ids))), name
    files = read_catalog(spark, str(tmp_path), "files")
    sources = spark.read.schema(load.FILE_SOURCES_SCHEMA).parquet(f"{tmp_path}/file_sources")
    assert files.join(sources, ["id", "project_id"]).count() == files.count() == report["files"].sum()
    assert read_catalog(spark, str(tmp_path), "keywords").count() == report["keywords"].sum()
    assert read_catalog(spark, str(tmp_path), "person_role").count() == report["persons"].sum()
    ordered = report.sort_values("id")
    assert list(zip(ordered.run_id, ordered.source)) == sorted(zip(report.run_id, report.source))


def test_downloads_store_whole_bodies_and_queue_the_rest(spark, data_dir, tmp_path):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    out = load.harvest_downloads(t.responses, t.repositories, t.projects, t.stored_payloads, t.file_responses, str(tmp_path)).toPandas()
    assert not out.duplicated(["project_id", "file_pos"]).any()
    kept = spark.read.parquet(f"{tmp_path}/payloads").toPandas()
    sizes = {(r.project_id, r.file_pos): r.bytes for r in out.itertuples() if r.bytes == r.bytes}
    assert {(r.project_id, r.file_pos): len(r.content) for r in kept.itertuples()} == sizes and sizes
    queue = spark.read.parquet(f"{tmp_path}/queue").toPandas()
    assert (queue.file_url != "").all()
    status = {(r.project_id, r.file_pos): r.status for r in out.itertuples()}
    assert vocab.SUCCEEDED not in {status[k] for k in zip(queue.project_id, queue.file_pos)}
