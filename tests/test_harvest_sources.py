"""What a harvest delivers, on a handful of landed pages made up for the test, and with a repository of its own."""

import json

import pytest
from landed_rows import response, responses_df
from pyspark.sql import functions as F

from quarry import vocab
from quarry.operators.downloads import download_queue
from quarry.plans import harvest as H
from quarry.plans import load
from quarry.sources.sinks import read_catalog
from quarry.tables import SCHEMAS

API = "https://repo.example/api/v2"


@pytest.fixture(scope="module")
def landed(spark):
    def dataset(n, licence="CC0"):
        return {"identifier": f"doi:10.1/{n}", "title": f"Talks {n}", "license": licence, "authors": [{"firstName": "Ann", "lastName": "Lee"}],
                "keywords": ["care", "work"], "_links": {"stash:files": {"href": f"/api/v2/versions/{n}/files"}}}
    def listing(n, files):
        links = [{"path": name, "_links": {"stash:download": {"href": href}} if href else {}} for name, href in files]
        return response("files", f"{API}/versions/{n}/files", json.dumps({"_embedded": {"stash:files": links}}))
    record = ("<record><header><identifier>oai:x:FSD{0}</identifier></header><metadata><dc><title>Study {0}</title><creator>Ray, Bo</creator>"
              "<identifier>FSD{0}</identifier><rights>free</rights></dc></metadata></record>")
    search = json.dumps({"_embedded": {"stash:datasets": [dataset(1), dataset(2), dataset(3, "closed")]}})
    catalogue = '<a href="/catalogue/FSD1234?study_language=en">x</a> Showing 1 / 1'
    return responses_df(spark, [
        response("search", f"{API}/search?q=qdpx&page=1", search, keyword="qdpx", page=1),
        listing(1, [("b.txt", "/api/v2/files/1/download"), ("a.qdpx", None)]), listing(2, []),
        response("oai", "https://oai.example/?verb=ListRecords", "<OAI-PMH><ListRecords>" + record.format(1234) + record.format(77) + "</ListRecords></OAI-PMH>",
                 source="FSD", page=1),
        response("catalogue", "https://oai.example/catalogue?page=0", catalogue, source="FSD", page=0)])


@pytest.fixture(scope="module")
def repositories(spark):
    return spark.createDataFrame([(2, "Dryad", "https://repo.example"), (11, "FSD", "https://oai.example")], "repository_id int, name string, url string")


@pytest.fixture(scope="module")
def stored(spark):
    return {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()}


def test_both_sources_bring_all_five_tables(spark, landed, repositories, stored, tmp_path):
    report = load.load_harvest(landed, repositories, stored, str(tmp_path)).orderBy("id").collect()
    assert [(r.source, r.keywords, r.persons, r.files) for r in report] == [("Dryad", 2, 1, 2), ("Dryad", 2, 1, 0), ("FSD", 0, 1, 1), ("FSD", 0, 1, 1)]
    assert [r.listing_url for r in report] == [f"{API}/versions/1/files", f"{API}/versions/2/files", None, None]
    files = read_catalog(spark, str(tmp_path), "files").orderBy("id").collect()
    assert [(f.id, f.project_id, f.file_name) for f in files] == [(1, 1, "b.txt"), (2, 1, "a.qdpx"), (3, 3, "FSD1234.zip"), (4, 4, "FSD77.zip")]
    projects = read_catalog(spark, str(tmp_path), "projects").orderBy("id").collect()
    assert [(p.title, p.repository_id, p.download_repository_folder) for p in projects] == [
        ("Talks 1", 2, "dryad"), ("Talks 2", 2, "dryad"), ("Study 1234", 11, "fsd"), ("Study 77", 11, "fsd")]
    licences = read_catalog(spark, str(tmp_path), "licenses").orderBy("id").collect()
    assert [x.project_id for x in licences] == [1, 2, 3, 4] and licences[0].license == "CC0"


def test_files_of_both_sources_are_queued(landed, repositories):
    queue = download_queue(H.numbered_harvest(landed, repositories).files).orderBy("project_id", "file_pos").collect()
    assert [(f.source, f.folder, f.file_name, f.queued) for f in queue] == [
        ("Dryad", "1", "b.txt", True), ("Dryad", "1", "a.qdpx", False), ("FSD", "FSD1234", "FSD1234.zip", True), ("FSD", "FSD77", "FSD77.zip", False)]
    assert queue[0].file_url == f"{API}/files/1/download" and queue[3].status == vocab.FAILED_LOGIN


def test_another_repository_joins_a_harvest(spark, landed, repositories, stored, tmp_path):
    """Its pages list one study a line: title, then the URL of its archive."""
    def records(settled, _):
        lines = settled.filter("kind = 'list' AND ok").select("run_id", "url", "page", F.posexplode(F.split("body", "\n")).alias("pos", "line"))
        blank = {c: F.lit("") for c in ("project_description", "language", "authors", "keywords", "license", "publication_date", "study_number", "query_string")}
        return lines.withColumns(blank | {
            "source": F.lit("Third"), "source_rank": F.lit(2), "keyword_rank": F.lit(0), "project_title": F.split_part("line", F.lit("|"), F.lit(1)),
            "source_url": F.split_part("line", F.lit("|"), F.lit(2)), "doi": F.lit("")})

    def files(rows, *_):
        return rows.select("project_id", "run_id", "source", F.lit(0).alias("file_pos"), F.lit("all.zip").alias("file_name"), F.col("source_url").alias("file_url"),
                           F.lit("zip").alias("file_type"), F.lit(vocab.FAILED_SERVER).alias("status"), F.lit("x").alias("folder"), F.lit("").alias("referrer"))

    third = H.SourceAdapter("Third", ("list",), records, files)
    pages = landed.unionByName(responses_df(spark, [response("list", "https://third.example", "One|https://third.example/1\nTwo|", source="Third", page=1)]))
    report = load.load_harvest(pages, repositories, stored, str(tmp_path), [H.json_adapter(), third]).orderBy("id").collect()
    assert [(r.id, r.source, r.project_url, r.files) for r in report[2:]] == [(3, "Third", "https://third.example/1", 1), (4, "Third", "", 1)]
    assert [f.status for f in read_catalog(spark, str(tmp_path), "files").orderBy("id").collect()[2:]] == [vocab.FAILED_SERVER, vocab.FAILED_LOGIN]
