"""Settled requests with the per-page facts the harvest decides on.

A harvest settles every metadata request once (first success or terminal
404/410 among its attempts) and reads four facts from the deciding body: whether
a search page holds an open dataset, whether a catalogue or OAI page is the last
of its chain, the OAI resumption token, and the open study numbers a catalogue
page links to. The facts can be computed before the shuffle, so that no body
moves (``with_body=False``), or after it, on the settled bodies that later steps
also parse (``with_body=True``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.jsonvals import license_text
from quarry.functions.licence import is_open_license
from quarry.functions.text import py_strip
from quarry.operators.requests import request_outcome
from quarry.session import scratch_path
from quarry.sources.responses import (CATALOGUE_LINK_PATTERN, catalogue_counts, json_documents,
                                      oai_parsed, one_object, parse_oai, read_once)

FLAG_NAMES = ["usable", "is_last", "token", "studies"]


def page_has_open_item(documents: Column, markers: list[str] | None = None) -> Column:
    """True when the body, with its parsed ``documents``, is one JSON object, with nothing behind it, that lists a dataset under an open licence."""
    items = F.try_variant_get(F.get(documents, 0), '$._embedded["stash:datasets"]', "array<struct<license: variant>>")
    is_open = F.exists(items, lambda x: is_open_license(license_text(x["license"]), markers))
    return one_object(documents, F.col("body")) & F.coalesce(is_open, F.lit(False))


def oai_token() -> Column:
    def stated(x):
        token = py_strip(x["ListRecords"]["resumptionToken"]["_VALUE"])
        return F.when(oai_parsed(x, F.col("body")) & (token != ""), token)

    return read_once(parse_oai(F.col("body")), stated)


def catalogue_is_last() -> Column:
    shown, total = catalogue_counts(F.col("body"))
    return shown.isNull() | (shown >= total)


def catalogue_studies() -> Column:
    found = F.regexp_extract_all(F.coalesce(F.col("body"), F.lit("")), F.lit(CATALOGUE_LINK_PATTERN), 1)
    return F.transform(found, F.upper)


def with_page_flags(df: DataFrame, markers: list[str] | None = None) -> DataFrame:
    """Add the page facts as columns over ``kind`` and ``body``; NULL for kinds they do not apply to.

    The OAI token is parsed once; whether an OAI page is the last one reads it.
    """
    kind = F.col("kind")
    usable = read_once(json_documents(F.col("body")), lambda documents: page_has_open_item(documents, markers))
    return (df.withColumn("token", F.when(kind == "oai", oai_token())).withColumn("usable", F.when(kind == "search", usable))
            .withColumn("is_last", F.when(kind == "catalogue", catalogue_is_last())
                        .when(kind == "oai", F.col("token").isNull()))
            .withColumn("studies", F.when(kind == "catalogue", catalogue_studies())))


def settle_pages(responses: DataFrame, with_body: bool = False,
                 markers: list[str] | None = None) -> DataFrame:
    """Settled requests with the page facts of their deciding attempt."""
    if not with_body:
        flagged = with_page_flags(responses, markers)
        return request_outcome(flagged, with_body=False, extra={n: F.col(n) for n in FLAG_NAMES})
    settled = with_page_flags(request_outcome(responses), markers)
    return settled.select(*[c for c in settled.columns if c not in FLAG_NAMES],
                          *[F.when(F.col("ok"), F.col(n)).alias(n) for n in FLAG_NAMES])


def settled_table(responses: DataFrame, markers: list[str] | None = None) -> DataFrame:
    """Settled requests with bodies and page facts, written as Parquet by kind to the shared checkpoint folder.

    This is the one shuffle of landed bodies that a harvest needs. Every later
    step reads only its kind and columns of the written table, and lost
    executors do not replay the settling.
    """
    spark = responses.sparkSession
    path = scratch_path(spark, "settled")
    settled = settle_pages(responses, with_body=True, markers=markers)
    settled.write.partitionBy("kind").parquet(path)
    return spark.read.schema(settled.schema).parquet(path)
