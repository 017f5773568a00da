"""Whole-harvest properties: dense ids after the stored catalog, referential integrity, status totals."""

import os

from pyspark.sql import functions as F

from quarry import vocab
from quarry.operators.catalog import integrity_check
from quarry.operators.reports import catalog_stats
from quarry.plans import harvest as H
from quarry.tables import Tables


def test_harvest_catalog_properties(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    stored = {n: getattr(t, n) for n in vocab.CATALOG_TABLES}
    tabs = H.harvest_catalog(t.responses, t.repositories, stored)
    for name in vocab.CATALOG_TABLES:
        df = tabs[name].cache()
        n = df.count()
        base = stored[name].agg(F.max("id")).first()[0] or 0
        lo, hi, distinct = df.agg(F.min("id"), F.max("id"), F.countDistinct("id")).first()
        if n:
            assert (lo, hi, distinct) == (base + 1, base + n, n), name
    assert integrity_check({n: tabs[n] for n in vocab.CATALOG_TABLES}).count() == 0
    s = catalog_stats(*[tabs[n] for n in vocab.CATALOG_TABLES]).first()
    assert s.succeeded + s.failed_server + s.failed_login + s.failed_large == s.total_files
    sources = {r.download_repository_folder for r in tabs["projects"].select("download_repository_folder").distinct().collect()}
    assert sources <= {"dryad", "fsd"}


def test_metadata_only_and_json_only(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    tabs = H.harvest_catalog(t.responses, t.repositories, None, sources=(vocab.JSON_SOURCE,), download=False)
    p = tabs["projects"]
    assert p.filter(F.col("repository_id") != 2).count() == 0
    assert p.agg(F.min("id")).first()[0] in (None, 1)
    assert tabs["files"].filter(F.col("status") != vocab.FAILED_SERVER).count() == 0


def test_harvest_with_download_log(spark, data_dir):
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    tabs = H.harvest_catalog(t.responses, t.repositories, None, attempts=t.download_attempts)
    files = tabs["files"].cache()
    outcome = H.download_outcomes(t.download_attempts).groupBy("file_id").agg(
        F.max_by("status", "run_id").alias("o"))
    j = files.join(outcome, files["id"] == outcome["file_id"])
    assert j.count() > 0
    assert j.filter(F.col("status") != F.col("o")).count() == 0
    untouched = files.join(outcome, files["id"] == outcome["file_id"], "left_anti")
    assert untouched.filter(~F.col("status").isin(vocab.FAILED_SERVER, vocab.FAILED_LOGIN)).count() == 0


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    from quarry.operators import dryad as D
    from quarry.operators.pages import settle_pages
    from quarry.testing import rows_of
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    cols = ["run_id", "keyword_rank", "page", "pos", "query_string", "doi", "source_url"]

    def dedup(responses):
        settled = settle_pages(responses, with_body=True)
        return D.first_seen_dedup(D.harvested_records(settled, t.repositories)).select(*cols)

    base = rows_of(dedup(t.responses).toPandas())
    shuffled = t.responses.repartition(7, F.rand(seed=3)).sortWithinPartitions(F.rand(seed=5))
    assert rows_of(dedup(shuffled).toPandas()) == base
    assert rows_of(dedup(t.responses.coalesce(1)).toPandas()) == base


def test_dedup_is_idempotent(spark, data_dir):
    from quarry.operators import dryad as D
    from quarry.operators.pages import settle_pages
    from quarry.testing import rows_of
    t = Tables(spark, os.path.join(data_dir, "sf0.001"))
    recs = D.harvested_records(settle_pages(t.responses, with_body=True), t.repositories)
    once = D.first_seen_dedup(recs)
    twice = D.first_seen_dedup(once.drop("dedup_key", "query_string"))
    cols = ["run_id", "keyword_rank", "page", "pos", "doi", "source_url"]
    assert rows_of(twice.select(*cols).toPandas()) == rows_of(once.select(*cols).toPandas())
