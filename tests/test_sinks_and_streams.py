"""Round trips of the catalog sinks, and streaming jobs equal to their batch versions."""

import csv
import glob
import os
import tempfile

from pyspark.sql import functions as F

from quarry import vocab
from quarry.operators import downloads as DL
from quarry.plans import harvest as H
from quarry.sources import sinks as SK
from quarry.tables import Tables
from quarry.testing import rows_of


def tables(spark, root):
    t = Tables(spark, root)
    return {n: getattr(t, n) for n in vocab.CATALOG_TABLES}


def test_catalog_append_round_trip_and_rerun(spark, data_dir):
    src = tables(spark, os.path.join(data_dir, "sf0.001"))
    target = tempfile.mkdtemp(prefix="quarry-append-")
    SK.catalog_append(src, target)
    for n, df in src.items():
        back = SK.read_catalog(spark, target, n)
        assert back.dtypes == df.dtypes
        assert rows_of(back.toPandas()) == rows_of(df.toPandas())
    SK.catalog_append(src, target)
    assert SK.read_catalog(spark, target, "files").count() == 2 * src["files"].count()
    run = src["projects"].agg(F.min("run_id")).first()[0]
    assert SK.read_catalog(spark, target, "projects", run).count() == 2 * src["projects"].filter(
        F.col("run_id") == run).count()


def test_csv_export_round_trip(spark, data_dir):
    src = tables(spark, os.path.join(data_dir, "sf0.001"))
    src["licenses"] = src["licenses"].limit(0)
    out = tempfile.mkdtemp(prefix="quarry-csv-")
    written = SK.csv_export(src, out)
    assert written["licenses"] == 0 and not os.path.exists(f"{out}/licenses_export")
    parts = sorted(glob.glob(f"{out}/projects_export/part-*.csv"))
    rows = []
    for p in parts:
        with open(p, newline="", encoding="utf-8") as fh:
            r = list(csv.reader(fh))
            header, body = r[0], r[1:]
            rows += body
    assert header == [c for c in src["projects"].columns if c != "run_id"]
    ids = [int(r[0]) for r in rows]
    assert ids == sorted(ids) and len(ids) == src["projects"].count() == written["projects"]
    want = {r.id: r for r in src["projects"].collect()}
    for r in rows:
        w = want[int(r[0])]
        assert r[header.index("title")] == w.title
        assert r[header.index("doi")] == ("" if w.doi is None else w.doi)
        assert r[header.index("download_date")] == w.download_date.strftime("%Y-%m-%d %H:%M:%S")


def test_payload_sink_keeps_only_successes(spark, data_dir):
    from landed_rows import attempt, attempts_df
    rows = [attempt(file_id=1, head=b"PK\x03\x04"), attempt(file_id=2, status=404)]
    v = DL.attempt_verdict(attempts_df(spark, rows))
    o = DL.download_outcome(v).join(v.select("file_id", "run_id", F.col("head").alias("content"), "received_bytes"),
                                    ["file_id", "run_id"]).withColumn("path", F.concat_ws("/", "source", "file_id"))
    out = tempfile.mkdtemp(prefix="quarry-sink-") + "/payloads"
    SK.payload_sink(o, out)
    back = spark.read.parquet(out).collect()
    assert [(r.file_id, bytes(r.content), r.length, r.complete) for r in back] == [(1, b"PK\x03\x04", 10, False)]


def test_payload_tree_scan(spark):
    from quarry.sources.payloads import payload_tree_scan
    root = tempfile.mkdtemp(prefix="quarry-tree-")
    os.makedirs(f"{root}/Dryad/repo.1")
    with open(f"{root}/Dryad/repo.1/a.zip", "wb") as fh:
        fh.write(b"PK" + b"x" * 1000)
    with open(f"{root}/Dryad/repo.1/login.pdf", "wb") as fh:
        fh.write(b"<html>sign in</html>")
    got = {r.path: r for r in payload_tree_scan(spark, root).collect()}
    assert set(got) == {"Dryad/repo.1/a.zip", "Dryad/repo.1/login.pdf"}
    assert got["Dryad/repo.1/a.zip"].length == 1002 and len(got["Dryad/repo.1/a.zip"].head) == 500
    assert got["Dryad/repo.1/login.pdf"].source == "Dryad"


def test_download_step_writes_payloads_and_snapshot(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    t = Tables(spark, root)
    out = tempfile.mkdtemp(prefix="quarry-dl-") + "/step"
    res = H.run_download_step(t.download_attempts, t.files, t.projects, t.repositories, t.stored_payloads, out)
    res = res.cache()
    assert res.count() == DL.pending_files(t.files, t.projects).count()
    payloads = spark.read.parquet(f"{out}/payloads")
    new_ok = res.filter((F.col("status") == "SUCCEEDED") & ~F.col("already_held"))
    assert payloads.select("file_id").distinct().count() <= new_ok.count()
    assert payloads.join(res.filter(F.col("status") != "SUCCEEDED"), "file_id", "left_semi").count() == 0
    snap = spark.read.parquet(f"{out}/files")
    assert snap.count() == t.files.count()
    before = t.files.select("id", F.col("status").alias("before"))
    merged = snap.join(res.select(F.col("file_id").alias("id"), F.col("status").alias("s")), "id").join(before, "id")
    untried = F.col("s") == "QUEUED"     # neither held nor attempted: the catalog status stays
    assert merged.filter(untried).count() > 0
    assert merged.filter(~F.col("status").eqNullSafe(F.when(untried, F.col("before")).otherwise(F.col("s")))).count() == 0


def test_empty_catalog_tables_can_be_appended_and_read(spark):
    from quarry.tables import SCHEMAS
    target = tempfile.mkdtemp(prefix="quarry-empty-")
    SK.catalog_append({n: spark.createDataFrame([], s) for n, s in SCHEMAS.items()}, target)
    assert all(SK.read_catalog(spark, target, n).count() == 0 for n in SCHEMAS)


def test_one_table_can_be_exported(spark, data_dir):
    out = tempfile.mkdtemp(prefix="quarry-csv-")
    projects = Tables(spark, os.path.join(data_dir, "sf0.001")).projects
    assert SK.csv_export({"projects": projects}, out) == {"projects": projects.count()}
    assert os.listdir(out) == ["projects_export"]
