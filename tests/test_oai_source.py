"""OAI repository: Dublin Core records, identifiers, page chains, open studies and study files."""

from landed_rows import response, responses_df
from quarry.operators import oai as O
from quarry.operators.pages import settle_pages
from quarry.sources.responses import catalogue_page_scan, oai_page_audit, oai_record_scan

OAI_URL = "https://services.fsd.example/v0/oai?verb=ListRecords&metadataPrefix=oai_dc"
# An invented OAI-PMH page: one live record, one deleted record and a resumption token.
PAGE = """<OAI-PMH xmlns="http://www.openarchives.org/OAI/2.0/"><ListRecords>
  <record><header><identifier>oai:example:FSD0001</identifier></header><metadata>
    <oai_dc:dc xmlns:oai_dc="http://www.openarchives.org/OAI/2.0/oai_dc/" xmlns:dc="http://purl.org/dc/elements/1.1/">
      <dc:title xml:lang="fi">Arki</dc:title><dc:title xml:lang="en"> Daily life </dc:title>
      <dc:creator>Virta, Aino</dc:creator><dc:subject>family</dc:subject><dc:subject/>
      <dc:description>One.</dc:description><dc:description>Two.</dc:description>
      <dc:date>2019</dc:date><dc:date>2020-01-01</dc:date><dc:language>fi</dc:language>
      <dc:identifier>https://doi.org/10.1/a</dc:identifier><dc:identifier>https://doi.org/10.1/b</dc:identifier>
    </oai_dc:dc></metadata></record>
  <record><header status="deleted"><identifier>oai:example:FSD0002</identifier></header></record>
  <resumptionToken completeListSize="3">t1</resumptionToken>
</ListRecords></OAI-PMH>"""
ERROR_PAGE = '<OAI-PMH xmlns="http://www.openarchives.org/OAI/2.0/"><error code="badVerb">Illegal</error></OAI-PMH>'
CATALOGUE = ('<p>Showing 2 / 2</p><a href="/catalogue/fsd0001?lang=en">a</a> '
             '<a href="/catalogue/FSD0001?tab=x">b</a> <a href="/catalogue/FSD0009">c</a>')


def oai(url, body, page, status=200, attempt=1):
    return response("oai", url, body, source="FSD", page=page, status=status, attempt=attempt)


def test_oai_page_records_and_audit(spark):
    rows = [oai(OAI_URL, PAGE, 1), oai(OAI_URL + "&x=err", ERROR_PAGE, 2), oai(OAI_URL + "&x=cut", PAGE[:300], 3)]
    r = responses_df(spark, rows)
    recs = oai_record_scan(r).collect()
    assert len(recs) == 1
    flat = O.dublin_core_flatten(oai_record_scan(r)).first()
    assert flat.project_title == "Arki; Daily life"
    assert flat.project_description == "One. Two."
    assert flat.publication_date == "2019"
    assert flat.keywords == "family" and flat.license == "Unknown"
    ids = O.identifier_resolve(oai_record_scan(r)).first()
    assert (ids.doi, ids.study_number) == ("10.1/b", "FSD0001")
    assert ids.source_url == "https://services.fsd.example/catalogue/FSD0001?lang=en"
    audit = {a.page: a for a in oai_page_audit(r).collect()}
    assert (audit[1].token, audit[1].list_size, audit[1].records, audit[1].parsed) == ("t1", 3, 2, True)
    assert (audit[2].error_code, audit[2].token, audit[2].records) == ("badVerb", None, 0)
    assert (audit[3].parsed, audit[3].token) == (False, None)


def test_catalogue_scan_and_open_set(spark):
    cat = response("catalogue", "https://services.fsd.example/catalogue/index?page=0", CATALOGUE,
                   source="FSD", page=0)
    r = responses_df(spark, [cat])
    row = catalogue_page_scan(r).first()
    assert (row.studies, row.shown, row.total) == (["FSD0001", "FSD0001"], 2, 2)
    settled = settle_pages(r)
    assert [(x.study_number, x.rank) for x in O.open_study_set(settled).collect()] == [("FSD0001", 0)]


def test_fallback_open_studies(spark):
    cat = response("catalogue", "https://services.fsd.example/catalogue/index?page=0", "<p>nothing</p>",
                   source="FSD", page=0)
    got = sorted((x.study_number, x.rank) for x in O.open_study_set(settle_pages(responses_df(spark, [cat]))).collect())
    assert got == [("FSD3847", 1), ("FSD3892", 0)]


def test_chain_cutoff_and_token_chain(spark):
    p2 = PAGE.replace("<resumptionToken completeListSize=\"3\">t1</resumptionToken>",
                      "<resumptionToken>t2</resumptionToken>")
    p3 = PAGE.replace("<resumptionToken completeListSize=\"3\">t1</resumptionToken>", "")
    rows = [oai(OAI_URL, PAGE, 1),
            oai("https://services.fsd.example/v0/oai?verb=ListRecords&resumptionToken=t1", p2, 2),
            oai("https://services.fsd.example/v0/oai?verb=ListRecords&resumptionToken=t2", p3, 3),
            oai("https://services.fsd.example/v0/oai?verb=ListRecords&resumptionToken=t9", PAGE, 4)]
    settled = settle_pages(responses_df(spark, rows))
    cut = sorted((x.page, x.is_last) for x in O.harvest_page_cutoff(settled).collect())
    assert cut == [(1, False), (2, False), (3, True)]
    chain = sorted((x.hop, x.page) for x in O.oai_token_chain(settled).collect())
    assert chain == [(0, 1), (1, 2), (2, 3)]


def test_access_class_and_study_files(spark):
    cat = response("catalogue", "https://services.fsd.example/catalogue/index?page=0", CATALOGUE,
                   source="FSD", page=0)
    r = responses_df(spark, [oai(OAI_URL, PAGE, 1), cat])
    recs = O.oai_records(oai_record_scan(r))
    opened = O.open_study_set(settle_pages(r))
    e = O.access_class_enrich(recs, opened).first()
    assert (e.access_class, e.license, e.query_string) == ("A", "CC BY 4.0", "oai-pmh:data_kind:Qualitative")
    f = O.study_file_rows(recs, opened).first()
    assert (f.file_name, f.file_type, f.status) == ("FSD0001.zip", "zip", "FAILED_LOGIN_REQUIRED")
    assert f.file_url == "https://services.fsd.example/catalogue/download?lang=en&study_language=en"


def _token_page(token):
    tok = f"<resumptionToken>{token}</resumptionToken>" if token else ""
    return f'<OAI-PMH xmlns="http://www.openarchives.org/OAI/2.0/"><ListRecords>{tok}</ListRecords></OAI-PMH>'


def test_token_chain_long_and_cyclic(spark):
    base = "https://services.fsd.example/v0/oai?verb=ListRecords"
    rows = [oai(base, _token_page("t1"), 1)]
    for i in range(1, 20):                      # pages 2..20, page 20 ends the list
        rows.append(oai(f"{base}&resumptionToken=t{i}", _token_page(f"t{i + 1}" if i < 19 else ""), i + 1))
    got = sorted((x.hop, x.page) for x in O.oai_token_chain(settle_pages(responses_df(spark, rows))).collect())
    assert got == [(h, h + 1) for h in range(20)]
    # a cycle: the fourth page's token leads back to the second page; the walk stops at the revisit
    cyc = [oai(base, _token_page("a"), 1, ), oai(f"{base}&resumptionToken=a", _token_page("b"), 2),
           oai(f"{base}&resumptionToken=b", _token_page("c"), 3),
           oai(f"{base}&resumptionToken=c", _token_page("a"), 4),
           oai(f"{base}&resumptionToken=z", _token_page(""), 5)]
    got = sorted((x.hop, x.page) for x in O.oai_token_chain(settle_pages(responses_df(spark, cyc))).collect())
    assert got == [(0, 1), (1, 2), (2, 3), (3, 4)]
