"""JSON repository: search pages, normalisation, page cutoff, ordered deduplication, listings."""

import json

from pyspark.sql import functions as F

from landed_rows import response, responses_df
from quarry.operators import dryad as D
from quarry.operators.pages import settle_pages
from quarry.sources.responses import file_listing_scan, landed_items, search_page_scan

DRYAD = "https://datadryad.example"
API = DRYAD + "/api/v2"

# Invented datasets shaped like the repository's search API output.
OPEN_ITEM = {"identifier": "doi:10.5061/x.1", "title": "Nurse interviews", "abstract": "",
             "description": "Twelve talks", "license": "https://spdx.org/licenses/CC0-1.0.html",
             "publicationDate": "2021-03-04",
             "authors": [{"firstName": "Ann", "lastName": "Lee"}, {"firstName": "Bo"}],
             "keywords": ["care", "work; life"], "fieldOfScience": "Sociology",
             "_links": {"self": {"href": "/api/v2/datasets/1"}, "stash:version": {"href": "/api/v2/versions/7"}}}
CLOSED_ITEM = {"identifier": "doi:10.5061/x.2", "title": "Closed", "license": {"name": "All rights reserved"}}


def page(items):
    return json.dumps({"_embedded": {"stash:datasets": items}})


def item(doi, lic="CC0"):
    return {"identifier": doi, "title": doi, "license": lic}


def search(term, rank, pg, items, status=200, attempt=1, run_id=1, body=None):
    return response("search", f"{API}/search?q={term}&page={pg}", page(items) if body is None else body,
                    run_id=run_id, keyword=term, keyword_rank=rank, page=pg, attempt=attempt, status=status)


def repos(spark):
    return spark.createDataFrame([(2, "Dryad", DRYAD), (11, "FSD", "https://www.fsd.example")],
                                 "repository_id int, name string, url string")


def test_search_page_normalises_open_dataset(spark):
    r = responses_df(spark, [search("qdpx", 0, 1, [OPEN_ITEM, CLOSED_ITEM])])
    items = search_page_scan(r)
    assert items.count() == 2
    rec = D.dataset_normalize(D.open_license_filter(items), D.dryad_base_url(repos(spark))).collect()
    assert len(rec) == 1
    x = rec[0]
    assert x.doi == "doi:10.5061/x.1"
    assert x.project_description == "Twelve talks"
    assert x.source_url == DRYAD + "/api/v2/datasets/1"
    assert x.authors == "Lee, Ann; Bo"
    assert x.keywords == "care; work; life"
    assert x.subject_area == "Sociology"
    assert x.license == "https://spdx.org/licenses/CC0-1.0.html"
    assert x.license_url == x.license


def test_bad_bodies_yield_no_items(spark):
    rows = [search("a", 0, 1, [], body='{"_embedded": {"stash:datasets": [{"a": 1}'),  # truncated
            search("a", 0, 2, [], body="<html>Service temporarily unavailable</html>"),
            search("a", 0, 3, [], body='[{"a": 1}]'),
            search("a", 0, 4, [OPEN_ITEM], status=503),
            search("a", 0, 5, [])]
    assert search_page_scan(responses_df(spark, rows)).count() == 0


def test_union_typed_fields(spark):
    items = [{"license": {"uri": "", "name": "CC BY"}, "keywords": ["a", 1, None, True], "fieldOfScience": 12},
             {"license": "x", "keywords": "a; b", "fieldOfScience": ["s", "t"]},
             {"license": None, "keywords": None},
             {"authors": [{"lastName": None, "firstName": "A"}, "junk", {"lastName": "B,", "firstName": " "}]},
             {"authors": "not a list"}]
    r = responses_df(spark, [search("a", 0, 1, items)])
    got = {x.pos: x for x in D.json_field_coerce(search_page_scan(r)).collect()}
    assert (got[0].license, got[0].keywords, got[0].subject_area) == ("CC BY", "a; 1; true", "12")
    assert (got[1].license, got[1].keywords, got[1].subject_area) == ("x", "a; b", "s; t")
    assert (got[2].license, got[2].keywords, got[2].subject_area) == ("", "", "")
    authors = {x.pos: x.authors for x in D.author_format(search_page_scan(r)).collect()}
    assert authors[3] == "A; B"
    assert authors[4] == ""


def test_cutoff_stops_at_closed_page_not_at_duplicates(spark):
    rows = [search("t", 0, 1, [item("d1")]),
            search("t", 0, 2, [item("d1")]),                       # only duplicates: still read
            search("t", 0, 3, [item("d2", "All rights reserved")]),  # only closed licences: ends the term
            search("t", 0, 4, [item("d3")]),
            search("u", 1, 1, [item("d4")], status=500),
            search("u", 1, 1, [item("d4")], attempt=2),             # retried, then read
            search("u", 1, 3, [item("d5")])]                        # page 2 missing: ends the term
    cut = D.search_page_cutoff(responses_df(spark, rows), max_pages=50)
    assert sorted((x.keyword, x.page) for x in cut.collect()) == [("t", 1), ("t", 2), ("u", 1)]
    capped = D.search_page_cutoff(responses_df(spark, rows), max_pages=1)
    assert sorted((x.keyword, x.page) for x in capped.collect()) == [("t", 1), ("u", 1)]


def test_text_behind_a_page_ends_its_term(spark):
    body = page([item("d1")])
    rows = [search("t", 0, 1, [], body=body + "\n "), search("t", 0, 2, [], body=body + " junk"), search("t", 0, 3, [], body=body),
            search("u", 1, 1, [], body=body + body), search("v", 2, 1, [], body="[" + body + "]")]
    assert [(x.keyword, x.page) for x in D.search_page_cutoff(responses_df(spark, rows), max_pages=50).collect()] == [("t", 1)]


def test_first_seen_dedup_keeps_earliest_term_and_empty_keys(spark):
    rows = [search("t0", 0, 1, [item("x0"), item("x1"), item("x2")]),
            search("t0", 0, 2, [item("x3"), item("dup")]),
            search("t0", 0, 3, [item("dup")]),
            search("t1", 1, 1, [item("dup"), {"title": "no key", "license": "CC0"},
                                {"title": "no key", "license": "CC0"}]),
            search("t0", 0, 1, [item("dup")], run_id=2)]
    settled = settle_pages(responses_df(spark, rows), with_body=True)
    recs = D.harvested_records(settled, repos(spark))
    out = D.first_seen_dedup(recs).collect()
    dup = [x for x in out if x.doi == "dup" and x.run_id == 1]
    assert len(dup) == 1 and dup[0].query_string == "t0" and dup[0].page == 2
    assert len([x for x in out if x.doi == "" and x.source_url == ""]) == 2
    assert len([x for x in out if x.run_id == 2]) == 1


def test_listing_routes_and_file_records(spark):
    ds = dict(OPEN_ITEM)
    listing = json.dumps({"_embedded": {"stash:files": [
        {"path": "Study.QDPX", "_links": {"self": {"href": "/api/v2/files/9"},
                                          "stash:download": {"href": "/api/v2/files/9/download"}}},
        {"path": "", "name": "notes.txt"},
        {"path": ""}]}})
    rows = [search("t", 0, 1, [ds]),
            response("version", f"{API}/versions/7", json.dumps({"_links": {"stash:files": {"href": "/api/v2/versions/7/files"}}})),
            response("files", f"{API}/versions/7/files", listing)]
    r = responses_df(spark, rows)
    settled = settle_pages(r, with_body=True)
    recs = D.first_seen_dedup(D.harvested_records(settled, repos(spark)))
    route = D.file_listing_resolve(recs, settled, F.lit(DRYAD)).collect()
    assert [(x.route, x.listing_url) for x in route] == [(2, f"{API}/versions/7/files")]
    files = sorted(D.listed_files(recs, settled, F.lit(DRYAD)).collect(), key=lambda x: x.file_pos)
    assert [(f.file_name, f.file_type, f.file_url) for f in files] == [
        ("Study.QDPX", "qdpx", f"{API}/files/9/download"), ("notes.txt", "txt", "")]
    scan = file_listing_scan(r, F.lit(DRYAD)).collect()
    assert {x.status for x in scan} == {"FAILED_SERVER_UNRESPONSIVE"}


def test_number_and_boolean_keywords_keep_their_text(spark):
    items = [{"identifier": f"doi:{i}", "license": "CC0", "keywords": k} for i, k in enumerate([12, True, ["a", None, 3], {"x": 1}])]
    page = json.dumps({"_embedded": {"stash:datasets": items}})
    rows = responses_df(spark, [response("search", "u", page, keyword="k", page=1)])
    out = D.dataset_normalize(D.open_license_filter(landed_items(rows)), F.lit("https://repo.example"))
    assert [r.keywords for r in out.orderBy("pos").collect()] == ["12", "true", "a; 3", ""]


def test_filters_do_not_parse_documents_again(spark):
    settled = settle_pages(responses_df(spark, [search("t", 0, 1, [OPEN_ITEM, CLOSED_ITEM])]), with_body=True).checkpoint()
    records = D.first_seen_dedup(D.harvested_records(settled, repos(spark)))
    listed = file_listing_scan(None, F.lit(DRYAD), settled.withColumn("attempt", F.col("decided_attempt")))
    for df in (records, listed):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert not [line for line in plan.splitlines() if "Filter" in line and ("from_json" in line or "variant_get" in line)]
