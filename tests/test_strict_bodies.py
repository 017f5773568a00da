"""Bodies count as JSON or XML only as a whole."""

import json

import pytest
from landed_rows import response, responses_df

from quarry.operators.reports import storage_usage
from quarry.sources import responses as SR

PAGE = '{"_embedded": {"stash:datasets": %s}}'
RECORDS = "<OAI-PMH><ListRecords><record><header/></record></ListRecords></OAI-PMH>"


def test_items_are_json_text(spark):
    body = PAGE % '["abc", null, {"a": 1}, "{}"]'
    rows = SR.search_page_scan(responses_df(spark, [response("search", "u", body, page=1)])).orderBy("pos").collect()
    assert [json.loads(r.item) for r in rows] == ["abc", None, {"a": 1}, "{}"]


@pytest.mark.parametrize("body", [PAGE % "[1]" + " junk", PAGE % "[1]" + PAGE % "[1]", "[1]", "", "{", None, PAGE % "[1]" + ","])
def test_text_besides_one_object_is_no_page(spark, body):
    assert SR.search_page_scan(responses_df(spark, [response("search", "u", body, page=1)])).collect() == []


@pytest.mark.parametrize("body, parsed", [
    (RECORDS, True), ('<?xml version="1.0"?>\n' + RECORDS + "\n", True), (RECORDS + "junk", False), (RECORDS * 2, False),
    (RECORDS[:-5], False), ("", False), (None, False)])
def test_one_root_element_makes_a_page(spark, body, parsed):
    row = SR.oai_page_audit(responses_df(spark, [response("oai", "u", body, source="FSD", page=1)])).first()
    assert (row.parsed, row.records) == (parsed, int(parsed))


def test_payload_path_without_a_folder(spark):
    held = spark.createDataFrame([("FSD", "loose", 1, 5)], "source string, path string, file_id bigint, length bigint")
    assert [tuple(r) for r in storage_usage(held).collect()] == [("FSD", "", 1, 5)]
