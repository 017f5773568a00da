"""Parsing and harvest queries equal their plain-Python versions on the small table sets."""

import os

import pandas as pd
import pytest

import bruteforce as B
from quarry.plans import queries as q
from quarry.testing import rows_of

CASES = {
    "dataset_normalize": B.dataset_normalize,
    "keyword_rows": B.keyword_rows,
    "search_page_cutoff": B.search_page_cutoff,
    "first_seen_dedup": B.first_seen_dedup,
    "surrogate_ids": B.surrogate_ids,
    "oai_record_scan": B.oai_records,
    "oai_page_audit": B.oai_page_audit,
    "dublin_core_flatten": B.dublin_core_flatten,
    "identifier_resolve": B.identifier_resolve,
    "harvest_page_cutoff": B.harvest_page_cutoff,
    "open_study_set": B.open_study_set,
    "access_class_enrich": B.access_class_enrich,
    "oai_token_chain": B.oai_token_chain,
    "link_resolve": lambda root: [{k: r[k] for k in ["run_id", "url", "attempt", "file_pos", "file_url"]}
                                  for r in B.listing_elements(root)],
    "file_listing_scan": lambda root: [r for r in B.listing_elements(root) if r["file_name"]],
    "response_validation": B.response_validation,
    "open_license_filter": lambda root: [{"run_id": i["run_id"], "url": i["url"], "attempt": i["attempt"],
                                          "pos": i["pos"], "license": B.licence(i["obj"])}
                                         for i in B.search_items(root) if B.is_open(B.licence(i["obj"]))],
    "json_field_coerce": lambda root: [{"run_id": i["run_id"], "url": i["url"], "attempt": i["attempt"],
                                        "pos": i["pos"], "license": B.licence(i["obj"]),
                                        "keywords": B.list_text(B.get(i["obj"], "keywords")),
                                        "subject_area": B.list_text(B.get(i["obj"], "fieldOfScience"))}
                                       for i in B.search_items(root)],
    "person_rows": B.person_rows,
    "author_format": B.author_format,
    "doi_normalize": B.doi_normalize,
    "file_rows": B.file_rows,
    "study_file_rows": B.study_file_rows,
    "license_normalize": B.license_normalize,
    "term_yield": B.term_yield,
    "file_listing_resolve": B.file_listing_resolve,
    "source_union": B.source_union,
    "harvest_summary": B.harvest_summary,
    "license_rows": lambda root: [{"run_id": r["run_id"], "url": r["url"], "attempt": r["attempt"], "pos": r["pos"],
                                   "license": B.norm_licence(r["license"])}
                                  for r in B.dataset_normalize(root) if r["license"]],
}


def roots(data_dir):
    out = [os.path.join(data_dir, "sf0.001")]
    odd = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(data_dir, "odd")):
        odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


def compare(spark, name, root):
    df = getattr(q, name)(spark, root)
    cols = df.columns
    want = pd.DataFrame([{c: r.get(c) for c in cols} for r in CASES[name](root)], columns=cols)
    got, exp = rows_of(df.toPandas()), rows_of(want)
    return got, exp


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_plain_python(spark, data_dir, name):
    for root in roots(data_dir):
        got, exp = compare(spark, name, root)
        assert got == exp, (name, root, [r for r in got if r not in exp][:3], [r for r in exp if r not in got][:3])
