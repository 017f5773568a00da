"""Scans of landed metadata responses.

Each scan filters the response kind and status first (pushed into the Parquet
scan) and parses the body with Spark's JSON and XML readers. Landed copies of an
attempt are dropped from the parsed rows, so only the fields that a caller uses
are shuffled, never the bodies. Term and page are part of a request's URL: run,
URL and attempt tell the attempts of one kind apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.identifiers import absolute_url
from quarry.functions.text import ascii_digits, py_strip
from quarry.functions.files import file_type
from quarry import vocab

PAGE_KEY = ["run_id", "url", "attempt"]
ITEM_KEY = [*PAGE_KEY, "pos"]
FILE_ITEM_SCHEMA = f"struct<path: string, name: string, _links: struct<{', '.join(f'`{n}`: struct<href: string>' for n in vocab.FILE_LINK_NAMES)}>>"

DC_ELEMENTS = ["title", "creator", "subject", "description", "date", "language", "identifier", "rights"]
_DC_FIELDS = ", ".join(f"{n}: array<string>" for n in DC_ELEMENTS)
OAI_PAGE_SCHEMA = (
    "struct<error: struct<_VALUE: string, _code: string>, "
    "ListRecords: struct<record: array<struct<header: struct<identifier: string, _status: string>, "
    f"metadata: struct<dc: struct<{_DC_FIELDS}>>>>, "
    "resumptionToken: struct<_VALUE: string, _completeListSize: string>>, "
    "_corrupt_record: string>"
)
XML_OPTIONS = {"ignoreNamespace": "true", "ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE"}


def ok_status(c=None):
    s = F.col("http_status") if c is None else c
    return (s >= 200) & (s < 400)


def succeeded(responses: DataFrame, kind: str) -> DataFrame:
    """Landed rows of one kind with a body to read, copies included."""
    return responses.filter((F.col("kind") == kind) & ok_status())


def computed_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns`` in such a way that later filters and joins read their values.

    Spark moves a filter below the projection that makes its columns and repeats their expressions there, so that a document would
    be parsed again for every mention. Filters don't move below a generator: here one that gives a single row.
    """
    made = rows.withColumns(columns)
    return made.select(*[c for c in made.columns if c not in columns], F.inline(F.array(F.struct(*columns))))


def read_once(value, use):
    """``use(value)``, where ``value`` is worked out once, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), 0)


def json_documents(body):
    """The JSON values that a body holds one after the other, as VARIANT; NULL when it isn't JSON.

    Read as the inside of an array, so that text behind the first value isn't passed over.
    """
    return F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<variant>")


def one_object(documents, body):
    """True when ``body``, with its ``documents``, is a single JSON object."""
    return F.coalesce((F.size(documents) == 1) & F.ltrim(body, F.lit(" \t\r\n")).startswith("{"), F.lit(False))


def embedded_items(pages: DataFrame, name: str, position: str, item_type: str = "variant") -> DataFrame:
    """One row per element of the array at ``_embedded[name]`` of bodies that are a JSON object: its ``position`` and ``item``; ``body`` is dropped.

    Callers that need only some fields name them in ``item_type``, so that the others aren't copied out of the page.
    """
    items = read_once(json_documents(F.col("body")), lambda documents: F.when(
        one_object(documents, F.col("body")), F.try_variant_get(F.get(documents, 0), f'$._embedded["{name}"]', f"array<{item_type}>")))
    return computed_once(pages, items=items).select(*[c for c in pages.columns if c != "body"], F.posexplode("items").alias(position, "item"))


def json_object_body(body):
    """True when the body is a JSON object and nothing else."""
    return one_object(json_documents(body), body)


def one_root_element(body):
    """True when a body is one XML element with nothing but a declaration before it and nothing behind."""
    inside = F.regexp_replace(body, r"^\s*<\?xml[^>]*\?>|<!DOCTYPE[^>]*>", "")
    x = F.from_xml(F.concat(F.lit("<all>"), inside, F.lit("</all>")),
                   "struct<xs_any: array<string>, _VALUE: string, _corrupt_record: string>", XML_OPTIONS)
    return F.coalesce((F.size(x["xs_any"]) == 1) & (F.coalesce(py_strip(x["_VALUE"]), F.lit("")) == "")
                      & x["_corrupt_record"].isNull(), F.lit(False))


def root_spans_text(body):
    """True when a well-formed XML text plainly holds nothing behind its first element: that one's end tag occurs once, at the very end.

    False says nothing: :func:`one_root_element` then reads the text.
    """
    tag = r"""^\s*(?:<\?xml[^>]*\?>\s*)?<([A-Za-z_][\w:.-]*)(?:\s+[\w:.-]+\s*=\s*(?:"[^"<]*"|'[^'<]*'))*\s*>"""
    end = F.concat(F.lit("</"), F.regexp_extract(F.substring(body, 1, 2000), tag, 1))
    text = F.rtrim(body, F.lit(" \t\r\n"))
    spans = read_once(F.struct(end.alias("end"), text.alias("text")), lambda s: (s["end"] != "</") & s["text"].endswith(
        F.concat(s["end"], F.lit(">"))) & (F.position(s["end"], s["text"]) == F.length(s["text"]) - F.length(s["end"])))
    return F.coalesce(spans, F.lit(False))


def parse_oai(body):
    return F.from_xml(body, OAI_PAGE_SCHEMA, XML_OPTIONS)


def oai_parsed(x, body):
    """Well-formed XML: a body of one root element that the XML reader did not mark corrupt."""
    return (body.isNotNull() & x.isNotNull() & x["_corrupt_record"].isNull()
            & (root_spans_text(body) | one_root_element(body)))


def search_items_of(pages: DataFrame, item_type: str = "variant") -> DataFrame:
    """Explode search page bodies (with run, url, term, page and attempt) into one row per item, read as ``item_type``."""
    return embedded_items(pages.select("run_id", "url", "keyword", "keyword_rank", "page", "attempt", "body"), "stash:datasets", "pos", item_type)


def landed_items(responses: DataFrame) -> DataFrame:
    """Items of :func:`search_page_scan` before copies are dropped.

    For callers that read a few fields of each item and drop copies of those (``ITEM_KEY``) afterwards.
    """
    return search_items_of(succeeded(responses, "search"))


def search_page_scan(responses: DataFrame) -> DataFrame:
    """One row per item of ``_embedded["stash:datasets"]`` of successful search pages.

    ``item`` is the element as JSON text. A body that is not a JSON object, or
    that has no dataset array, yields nothing.
    """
    return landed_items(responses).withColumn("item", F.to_json("item")).dropDuplicates(ITEM_KEY)


def file_listing_elements(responses: DataFrame, dryad_url, pages: DataFrame | None = None) -> DataFrame:
    """Every element of ``_embedded["stash:files"]`` of successful listings, with its resolved URL.

    ``pages`` (run, url, attempt, body), free of copies, replaces the landed listings when given.
    """
    src = succeeded(responses, "files") if pages is None else pages
    el = embedded_items(src.select("run_id", "url", "attempt", "body"), "stash:files", "file_pos", FILE_ITEM_SCHEMA)
    hrefs = [F.col("item._links")[n]["href"] for n in vocab.FILE_LINK_NAMES]
    href = F.coalesce(*[F.when(h != "", h) for h in hrefs])
    name = F.coalesce(F.when(F.col("item.path") != "", F.col("item.path")),
                      F.when(F.col("item.name") != "", F.col("item.name")))
    found = el.withColumn("href", href).select(
        "run_id", "url", "attempt", "file_pos", name.alias("file_name"), absolute_url(F.col("href"), dryad_url).alias("file_url"))
    return found.dropDuplicates([*PAGE_KEY, "file_pos"]) if pages is None else found


def link_resolve(responses: DataFrame, dryad_url) -> DataFrame:
    """Download URL of every listed element (nameless ones included)."""
    return file_listing_elements(responses, dryad_url).select(
        "run_id", "url", "attempt", "file_pos", "file_url")


def file_listing_scan(responses: DataFrame, dryad_url, pages: DataFrame | None = None) -> DataFrame:
    """File records of successful listings: named elements with URL, type and default status."""
    el = file_listing_elements(responses, dryad_url, pages).filter(F.col("file_name").isNotNull())
    return el.select("run_id", "url", "attempt", "file_pos", "file_name", "file_url",
                     file_type(F.col("file_name")).alias("file_type"),
                     F.lit(vocab.FAILED_SERVER).alias("status"))


def oai_record_scan(responses: DataFrame) -> DataFrame:
    """One row per live Dublin Core record of well-formed, error-free OAI-PMH pages."""
    return oai_records_of(succeeded(responses, "oai")).dropDuplicates(ITEM_KEY)


def oai_records_of(pages: DataFrame) -> DataFrame:
    """Live Dublin Core records of OAI page bodies (with run, url, attempt and page)."""
    records = read_once(parse_oai(F.col("body")), lambda x: F.when(
        oai_parsed(x, F.col("body")) & x["error"].isNull(), x["ListRecords"]["record"]))
    pages = computed_once(pages.select("run_id", "url", "attempt", "page", "body"), records=records)
    rec = pages.select("run_id", "url", "attempt", "page", F.posexplode("records").alias("pos", "r"))
    live = (F.col("r.header").isNotNull() & F.col("r.metadata").isNotNull()
            & F.col("r.metadata.dc").isNotNull()
            & (F.coalesce(F.col("r.header._status"), F.lit("")) != "deleted"))
    return rec.filter(live).select(
        "run_id", "url", "attempt", "page", "pos",
        F.col("r.header.identifier").alias("header_id"),
        *[F.coalesce(F.col(f"r.metadata.dc.{n}"), F.array().cast("array<string>")).alias(n)
          for n in DC_ELEMENTS])


def oai_page_audit(responses: DataFrame) -> DataFrame:
    """One row per landed OAI-PMH page: parse state, protocol error, token and declared size."""
    pages = responses.filter(F.col("kind") == "oai")
    x = parse_oai(F.col("body"))
    pages = pages.select("run_id", "url", "attempt", "page", "http_status", "body", x.alias("x"))
    parsed = oai_parsed(F.col("x"), F.col("body"))
    token = py_strip(F.col("x.ListRecords.resumptionToken._VALUE"))
    size = ascii_digits(py_strip(F.col("x.ListRecords.resumptionToken._completeListSize")))
    return pages.select(
        "run_id", "url", "attempt", "page", "http_status",
        parsed.alias("parsed"),
        F.when(parsed, F.col("x.error._code")).alias("error_code"),
        F.when(parsed & (token != ""), token).alias("token"),
        F.when(parsed & size.rlike(r"^[+-]?[0-9]+$"), size.try_cast("bigint")).alias("list_size"),
        F.when(parsed, F.coalesce(F.size("x.ListRecords.record"), F.lit(0))).otherwise(0)
        .cast("int").alias("records")).dropDuplicates(PAGE_KEY)


SHOWING_PATTERN = r"(?U)Showing\s+(\d+)\s*/\s*(\d+)"
CATALOGUE_LINK_PATTERN = r"(?iU)/catalogue/(FSD\d+)\?"


def catalogue_counts(body):
    """``(shown, total)`` of the first 'Showing n / m' marker, NULL when absent."""
    has = F.coalesce(body, F.lit("")).rlike(SHOWING_PATTERN)
    shown = ascii_digits(F.regexp_extract(body, SHOWING_PATTERN, 1)).try_cast("bigint")
    total = ascii_digits(F.regexp_extract(body, SHOWING_PATTERN, 2)).try_cast("bigint")
    return F.when(has, shown), F.when(has, total)


def catalogue_page_scan(responses: DataFrame) -> DataFrame:
    """Open study numbers and 'Showing n / m' counts of successful catalogue pages."""
    pages = succeeded(responses, "catalogue")
    shown, total = catalogue_counts(F.col("body"))
    studies = F.transform(
        F.regexp_extract_all(F.coalesce(F.col("body"), F.lit("")), F.lit(CATALOGUE_LINK_PATTERN), 1),
        lambda s: F.upper(s))
    return pages.select("run_id", "url", "attempt", "page", studies.alias("studies"),
                        shown.alias("shown"), total.alias("total")).dropDuplicates(PAGE_KEY)


# Reference SQL (DuckDB dialect) over the landed responses as a view.

CATALOGUE_PAGES_SQL = """
WITH p AS (SELECT DISTINCT ON (run_id, source, kind, url, keyword, page, attempt) * FROM responses
           WHERE kind = 'catalogue' AND http_status BETWEEN 200 AND 399)
SELECT run_id, url, attempt, page,
       list_transform(regexp_extract_all(coalesce(body, ''), '(?i)/catalogue/(FSD\\d+)\\?', 1), lambda x: upper(x))
         AS studies,
       CAST(nullif(regexp_extract(body, 'Showing\\s+(\\d+)\\s*/\\s*(\\d+)', 1), '') AS BIGINT) AS shown,
       CAST(nullif(regexp_extract(body, 'Showing\\s+(\\d+)\\s*/\\s*(\\d+)', 2), '') AS BIGINT) AS total
FROM p
"""

SEARCH_ITEMS_SQL = """
WITH p AS (SELECT DISTINCT ON (run_id, source, kind, url, keyword, page, attempt) * FROM responses
           WHERE kind = 'search' AND http_status BETWEEN 200 AND 399 AND json_valid(body)
             AND json_type(body) = 'OBJECT'
             AND json_type(json_extract(body, '$._embedded."stash:datasets"')) = 'ARRAY'),
i AS (SELECT run_id, url, keyword, keyword_rank, page, attempt,
             unnest(range(CAST(json_array_length(json_extract(body, '$._embedded."stash:datasets"')) AS BIGINT)))
               AS pos, body FROM p)
SELECT run_id, url, keyword, keyword_rank, page, attempt, CAST(pos AS INTEGER) AS pos,
       json_extract(body, '$._embedded."stash:datasets"[' || pos || ']')::VARCHAR AS item FROM i
"""
