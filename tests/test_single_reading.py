"""Landed documents are parsed once per step, and only those that a harvest can use. All bodies are made up for the tests."""

import json

from landed_rows import response, responses_df
from pyspark.sql import functions as F

from quarry.functions.text import py_strip
from quarry.operators.ordering import ordered_positions
from quarry.operators.pages import with_page_flags
from quarry.plans import harvest as H
from quarry.sources.responses import file_listing_elements, oai_parsed, oai_records_of, one_root_element, parse_oai

REPOSITORIES = "repository_id int, name string, url string"


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def search(page):
    item = {"identifier": f"doi:10.1/{page}", "title": "t", "license": "CC0"}
    return response("search", f"u{page}", json.dumps({"_embedded": {"stash:datasets": [item]}}), keyword="k", page=page)


def test_an_oai_page_is_parsed_once_for_its_facts_and_once_for_its_records(spark):
    pages = responses_df(spark, [response("oai", "u", "<OAI-PMH></OAI-PMH>", page=1)])
    assert optimized(with_page_flags(pages).select("token")).count("from_xml(StructField(error") == 1
    assert optimized(oai_records_of(pages)).count("from_xml(StructField(error") == 1


def test_a_json_page_is_parsed_once_for_its_items(spark):
    settled = responses_df(spark, [search(1)])
    assert optimized(H.D.search_items_of(settled)).count("from_json(") == 1


def test_an_xml_body_counts_as_parsed_only_with_nothing_behind_its_root(spark):
    bodies = ["<a></a>", "<a/>", "<?xml version='1.0'?>\n<a b=\"c>d\"><e/></a> \n", "<!--c--><a></a>", "<a>1</a >", "<a x='1'/> j </a>",
              "<a></a><a></a>", "<a></a>x", "<a x='1'/><a></a>", "<a><b></a>", "", "  ", None]
    body = F.col("body")
    strictly = parse_oai(body)["_corrupt_record"].isNull() & one_root_element(body)
    found = spark.createDataFrame([(b,) for b in bodies], "body string").select(
        "body", oai_parsed(parse_oai(body), body).alias("parsed"), F.coalesce(strictly, F.lit(False)).alias("strictly")).collect()
    assert [r.parsed for r in found] == [r.strictly for r in found] == [True] * 5 + [False] * 8


def test_search_pages_past_the_limit_are_not_settled(spark):
    landed = responses_df(spark, [search(1), search(2), search(3)])
    repositories = spark.createDataFrame([(1, "Dryad", "https://datadryad.example")], REPOSITORIES)
    harvest = H.numbered_harvest(landed, repositories, adapters=[H.json_adapter(max_pages=2)])
    assert sorted(r.page for r in harvest.settled.collect()) == [1, 2]
    assert sorted(r.doi for r in harvest.projects.collect()) == ["doi:10.1/1", "doi:10.1/2"]


def test_projects_need_no_file_listings(spark, monkeypatch):
    def looked_up(*_):
        raise AssertionError("listings were looked up")

    monkeypatch.setattr(H, "with_listings", looked_up)
    repositories = spark.createDataFrame([(1, "Dryad", "https://datadryad.example")], REPOSITORIES)
    tables = H.harvest_catalog(responses_df(spark, [search(1)]), repositories, sources=("Dryad",))
    assert [r.doi for r in tables["projects"].collect()] == ["doi:10.1/1"]


def test_numbered_rows_are_read_without_the_columns_that_are_not_asked_for(spark):
    numbered = ordered_positions(spark.createDataFrame([(2, "long"), (1, "text")], "a int, description string"), ["a"])
    assert sorted((r.a, r.position, r.description) for r in numbered.collect()) == [(1, 1, "text"), (2, 2, "long")]
    read = numbered.select("a", "position")._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in read and "description" not in read


def test_items_are_not_copied_whole_out_of_their_page(spark):
    pages = responses_df(spark, [search(1)])
    settled = pages.withColumns({"ok": F.lit(True), "usable": F.lit(True), "decided_attempt": F.col("attempt")})
    for read in (with_page_flags(pages).select("usable"), H.D.settled_search_items(settled), file_listing_elements(pages, F.lit("https://datadryad.example"))):
        assert "ArrayType(VariantType,true), false" not in optimized(read)


def test_text_is_stripped_at_its_ends_without_a_search_through_it(spark):
    blank = "".join(c for c in map(chr, range(0x3001)) if c.isspace())
    texts = [blank + "a" + blank + "b" + blank, blank, "", "\u200ba\u180e", "a", None]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", py_strip(F.col("t")).alias("s"))
    assert [r.s for r in found.collect()] == [t and t.strip() for t in texts]
    assert "regexp_replace" not in optimized(found)
