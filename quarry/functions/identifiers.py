"""Identifier expressions: DOIs, percent-encoding, study numbers, links and hosts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DOI_URL_PREFIX = "https://doi.org/"
_DOI_PREFIXES = r"^(https://doi\.org/|http://doi\.org/)"
STUDY_PATTERN = r"(?iU)FSD\d+"


def doi_parts(identifier: Column) -> tuple[Column, Column]:
    """``(doi, doi_url)`` of a dataset identifier.

    A value not starting with ``http`` is the DOI, with URL ``https://doi.org/<doi>``;
    otherwise the value is the URL and the DOI drops a leading doi.org prefix.
    """
    i = F.coalesce(identifier, F.lit(""))
    is_url = i.startswith("http")
    doi = F.when(is_url, F.regexp_replace(i, _DOI_PREFIXES, "")).otherwise(i)
    doi_url = F.when(is_url | (i == ""), i).otherwise(F.concat(F.lit(DOI_URL_PREFIX), i))
    return doi, doi_url


def strip_doi_prefix(c: Column) -> Column:
    return F.regexp_replace(c, _DOI_PREFIXES, "")


def percent_encode(c: Column) -> Column:
    """Percent-encode UTF-8 bytes outside ``A-Za-z0-9_.-~`` (upper-case hex), as API paths need."""
    enc = F.url_encode(c)
    enc = F.replace(enc, F.lit("+"), F.lit("%20"))
    enc = F.replace(enc, F.lit("*"), F.lit("%2A"))
    return F.replace(enc, F.lit("%7E"), F.lit("~"))


def study_number(c: Column) -> Column:
    """First case-insensitive ``FSD`` + digits match, upper-cased; ``''`` when none."""
    return F.upper(F.regexp_extract(F.coalesce(c, F.lit("")), f"({STUDY_PATTERN})", 1))


def first_study_number(*cols: Column) -> Column:
    """The study number of the first column that has one, else ``''``."""
    found = [F.when(study_number(c) != "", study_number(c)) for c in cols]
    return F.coalesce(*found, F.lit(""))


def absolute_url(href: Column, base: Column) -> Column:
    """``href`` when it starts with ``http``, else ``base + href``; ``''`` for no link."""
    h = F.coalesce(href, F.lit(""))
    return F.when(h == "", F.lit("")).when(h.startswith("http"), h).otherwise(F.concat(base, h))


def url_host(c: Column) -> Column:
    """Lower-cased host of a URL: text between ``://`` and the next ``/`` or ``?``."""
    return F.regexp_extract(F.lower(F.coalesce(c, F.lit(""))), r"^.*?://([^/?]*)", 1)


def query_param(url: Column, name: str) -> Column:
    """The URL-decoded value of a query parameter, NULL when absent."""
    raw = F.regexp_extract(url, rf"[?&]{name}=([^&#]*)", 1)
    has = url.rlike(rf"[?&]{name}=")
    return F.when(has, F.try_url_decode(raw))
