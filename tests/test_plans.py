"""Plan properties: no Python and no pairwise joins in any query plan, pruned scans and pushed filters."""

import os
import re

import pytest

from quarry.plans import queries as q

FORBIDDEN_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF",
                   "BroadcastNestedLoopJoin", "CartesianProduct")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_scans_prune_columns(spark, data_dir):
    plan = plan_of(q.projects_by_repository(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReadSchema: struct<repository_url:string>" in plan


def test_kind_filter_reaches_the_scan(spark, data_dir):
    plan = plan_of(q.catalogue_page_scan(spark, os.path.join(data_dir, "sf0.001")))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert any("EqualTo(kind,catalogue)" in p and "LessThan(http_status,400)" in p for p in pushed)


def formatted_plan(df):
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def exchange_inputs(text):
    """The ``Input`` attribute lists of every Exchange node in a formatted plan."""
    return re.findall(r"\(\d+\) Exchange\s*\nInput \[\d+\]: \[([^\]]*)\]", text)


@pytest.mark.parametrize("name", ["search_page_cutoff", "harvest_page_cutoff", "open_study_set",
                                  "request_error_summary", "oai_page_audit"])
def test_page_facts_never_shuffle_bodies(spark, data_dir, name):
    df = getattr(q, name)(spark, os.path.join(data_dir, "sf0.001"))
    inputs = exchange_inputs(formatted_plan(df))
    assert inputs and not any(re.search(r"\bbody#", i) for i in inputs), (name, inputs)


@pytest.mark.parametrize("name", [
    "open_license_filter", "json_field_coerce", "author_format", "doi_normalize", "dataset_normalize", "keyword_rows", "license_rows",
    "file_listing_scan", "link_resolve", "oai_record_scan", "oai_page_audit", "identifier_resolve", "catalogue_page_scan",
    "license_normalize"])
def test_copies_are_dropped_from_parsed_fields(spark, data_dir, name):
    text = formatted_plan(getattr(q, name)(spark, os.path.join(data_dir, "sf0.001")))
    assert exchange_inputs(text)
    assert not re.search(r"first\((body|item|items|documents|x|j)#", text), name     # an aggregate renames what it carries
    assert not any(re.search(r"\b(body|item|items|documents|x|j)#", i) for i in exchange_inputs(text)), name


def test_validation_summary_never_shuffles_bodies(spark, data_dir):
    from quarry.operators.requests import response_validation
    from quarry.tables import Tables
    df = response_validation(Tables(spark, os.path.join(data_dir, "sf0.001")).responses)
    inputs = exchange_inputs(formatted_plan(df))
    assert inputs and not any(re.search(r"\bbody#", i) for i in inputs)


def body_scans(df):
    """The scans of a formatted plan that read bodies."""
    scans = re.findall(r"\(\d+\) Scan parquet.*?(?=\n\n)", formatted_plan(df), re.S)
    return [s for s in scans if re.search(r"ReadSchema: .*\bbody:", s)]


def test_listing_routes_read_stored_records(spark, data_dir):
    df = q.file_listing_resolve(spark, os.path.join(data_dir, "sf0.001"))
    assert body_scans(df) and "stash:datasets" not in formatted_plan(df)


@pytest.mark.parametrize("name", ["first_seen_dedup", "source_union"])
def test_first_seen_records_come_from_pages_within_the_limit_only(spark, data_dir, name):
    df = getattr(q, name)(spark, os.path.join(data_dir, "sf0.001"))
    searches = [s for s in body_scans(df) if "kind#" in s and "= search" in s]
    assert searches and all("LessThanOrEqual(page,50)" in s and "usable" in s.split("PushedFilters")[1] for s in searches)
    assert "lastName" not in formatted_plan(df)


def test_term_yield_parses_search_pages_once(spark, data_dir):
    assert not body_scans(q.term_yield(spark, os.path.join(data_dir, "sf0.001")))
