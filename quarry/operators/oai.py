"""OAI-PMH harvest with open-catalogue marking.

OAI pages are parsed into Dublin Core records; identifiers resolve to DOI,
landing URL and study number; the open catalogue's HTML pages give the set of
open studies, which marks records as access class A. Page chains are cut at
their last page, and resumption tokens can be followed hop by hop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry import vocab
from quarry.functions.identifiers import query_param, strip_doi_prefix, study_number
from quarry.functions.text import py_strip, strip_join
from quarry.operators.ordering import contiguous_pages, ordered_positions
from quarry.session import checkpoint_root

RECORD_KEY = ["run_id", "url", "attempt", "pos"]


def flat_columns() -> list[Column]:
    """Record text fields from repeated Dublin Core elements (values stripped, blanks dropped)."""
    rights = strip_join(F.col("rights"), " | ")
    return [
        F.lit(vocab.OAI_SOURCE).alias("source"),
        strip_join(F.col("title"), "; ").alias("project_title"),
        strip_join(F.col("creator"), "; ").alias("authors"),
        strip_join(F.col("subject"), "; ").alias("keywords"),
        strip_join(F.col("subject"), "; ").alias("subject_area"),
        strip_join(F.col("language"), "; ").alias("language"),
        strip_join(F.col("description"), " ").alias("project_description"),
        F.when(rights != "", rights).otherwise(F.lit("Unknown")).alias("license"),
        F.coalesce(F.try_element_at(F.filter(F.transform(F.col("date"), py_strip), lambda x: x != ""),
                                    F.lit(1)), F.lit("")).alias("publication_date"),
    ]


def dublin_core_flatten(records: DataFrame) -> DataFrame:
    """Repeated Dublin Core elements joined into record text fields."""
    return records.select(*RECORD_KEY, *flat_columns())


def _identifier_parts(host_marker: str) -> list[Column]:
    ids = F.filter(F.transform(F.coalesce(F.col("identifier"), F.array().cast("array<string>")), py_strip),
                   lambda x: x != "")
    dois = F.filter(ids, lambda x: x.contains("doi.org"))
    doi = F.coalesce(strip_doi_prefix(F.try_element_at(dois, F.lit(-1))), F.lit(""))
    links = F.filter(ids, lambda x: ~x.contains("doi.org") & x.startswith("http"))
    home = F.filter(links, lambda x: x.contains(host_marker))
    found = F.filter(F.transform(ids, study_number), lambda s: s != "")
    study = F.coalesce(F.try_element_at(found, F.lit(1)),
                       F.when(study_number(F.col("header_id")) != "", study_number(F.col("header_id"))),
                       F.lit(""))
    return [doi.alias("doi"), study.alias("study_number"), links.alias("_links"), home.alias("_home")]


def _landing(services_base: str) -> Column:
    return F.coalesce(
        F.try_element_at(F.col("_home"), F.lit(-1)), F.try_element_at(F.col("_links"), F.lit(1)),
        F.when(F.col("study_number") != "",
               F.concat(F.lit(f"{services_base}/catalogue/"), F.col("study_number"), F.lit("?lang=en"))),
        F.lit("")).alias("source_url")


def identifier_resolve(records: DataFrame, host_marker: str = vocab.OAI_HOST_MARKER,
                       services_base: str = vocab.OAI_SERVICES_BASE) -> DataFrame:
    """DOI (last doi.org identifier), landing URL and study number of each record."""
    resolved = records.select(*RECORD_KEY, *_identifier_parts(host_marker))
    return resolved.select(*RECORD_KEY, "doi", _landing(services_base), "study_number")


def harvest_page_cutoff(settled: DataFrame) -> DataFrame:
    """Per run, the catalogue (from page 0) and OAI (from page 1) pages read, up to each chain's last page.

    ``settled`` holds settled requests with page facts (:func:`settle_pages`).
    A page that is absent or failed ends its chain unkept; the first kept page
    flagged last ends it kept.
    """
    pages = (settled.filter(F.col("kind").isin("catalogue", "oai") & F.col("ok"))
             .groupBy("run_id", "kind", "page").agg(F.bool_or("is_last").alias("is_last")))
    start = F.when(F.col("kind") == "catalogue", F.lit(0)).otherwise(F.lit(1))
    chain = contiguous_pages(pages, ["run_id", "kind"], start=start)
    last = chain.filter("is_last").groupBy("run_id", "kind").agg(F.min("page").alias("_last"))
    out = chain.join(last, ["run_id", "kind"], "left").filter(
        F.col("_last").isNull() | (F.col("page") <= F.col("_last")))
    return out.select("run_id", "kind", "page", "is_last")


def open_study_set(settled: DataFrame, fallback: list[str] | None = None) -> DataFrame:
    """Per run, distinct open study numbers from the catalogue pages read, ranked by first appearance.

    Runs with catalogue requests whose pages list none get the fallback list.
    """
    fallback = fallback or vocab.FALLBACK_OPEN_STUDIES
    kept = harvest_page_cutoff(settled).filter(F.col("kind") == "catalogue").select("run_id", "page")
    cat = settled.filter(F.col("kind") == "catalogue")
    links = cat.filter("ok").select("run_id", "page", "studies").join(kept, ["run_id", "page"], "left_semi")
    seen = links.select("run_id", "page", F.posexplode("studies").alias("idx", "study_number"))
    first = seen.groupBy("run_id", "study_number").agg(F.min(F.struct("page", "idx")).alias("f")) \
        .select("run_id", "study_number", F.col("f.page").alias("page"), F.col("f.idx").alias("idx"))
    ranked = ordered_positions(first, ["run_id", "page", "idx"], "gpos")
    run_start = ranked.groupBy("run_id").agg(F.min("gpos").alias("_start"))
    found = ranked.join(run_start, "run_id").select(
        "run_id", "study_number", (F.col("gpos") - F.col("_start")).cast("int").alias("rank"))
    runs = cat.select("run_id").distinct()
    empty = runs.join(found.select("run_id").distinct(), "run_id", "left_anti")
    fb = F.explode(F.arrays_zip(F.array(*[F.lit(x) for x in fallback]),
                                F.sequence(F.lit(0), F.lit(len(fallback) - 1))))
    fill = empty.select("run_id", fb.alias("z")).select(
        "run_id", F.col("z")["0"].alias("study_number"), F.col("z")["1"].cast("int").alias("rank"))
    return found.unionByName(fill)


def oai_records(records: DataFrame, host_marker: str = vocab.OAI_HOST_MARKER,
                services_base: str = vocab.OAI_SERVICES_BASE) -> DataFrame:
    """OAI records with their text fields and resolved identifiers (one row per record, no join)."""
    parts = records.select(*RECORD_KEY, "page", "header_id", *flat_columns(), *_identifier_parts(host_marker))
    return parts.select(*[c for c in parts.columns if c not in ("_links", "_home")], _landing(services_base))


def access_class_enrich(records: DataFrame, open_studies: DataFrame) -> DataFrame:
    """Class A with the open licence for records of open studies; class B for all others."""
    o = open_studies.select("run_id", "study_number", F.lit(True).alias("_open"))
    j = records.join(o, ["run_id", "study_number"], "left")
    is_open = F.coalesce(F.col("_open"), F.lit(False))
    out = (j.withColumn("access_class", F.when(is_open, "A").otherwise("B"))
           .withColumn("license", F.when(is_open, F.lit(vocab.OPEN_CLASS_LICENSE)).otherwise(F.col("license")))
           .withColumn("license_url", F.when(is_open, F.lit(vocab.OPEN_CLASS_LICENSE_URL)).otherwise(F.lit("")))
           .withColumn("query_string", F.lit(vocab.OAI_QUERY_STRING)))
    return out.drop("_open")


def study_file_rows(records: DataFrame, open_studies: DataFrame | None,
                    services_base: str = vocab.OAI_SERVICES_BASE, carry: list[str] | None = None) -> DataFrame:
    """One ZIP file record per study; open studies get the download and referrer URLs. Columns named in ``carry`` are kept.

    With ``open_studies`` the study is looked up in the run's open set; without
    it the records must already carry their ``access_class`` (class A is open).
    """
    study = F.when(F.col("study_number") != "", F.col("study_number")).otherwise(study_number(F.col("source_url")))
    r = records.withColumn("study", study).filter(F.col("study") != "")
    if open_studies is None:
        j = r.withColumn("_open", F.col("access_class") == "A")
    else:
        o = open_studies.select("run_id", F.col("study_number").alias("study"), F.lit(True).alias("_open"))
        j = r.join(o, ["run_id", "study"], "left")
    is_open = F.coalesce(F.col("_open"), F.lit(False))
    url = F.lit(f"{services_base}/catalogue/download?lang=en&study_language=en")
    ref = F.concat(F.lit(f"{services_base}/catalogue/"), F.col("study"),
                   F.lit("?tab=download&lang=en&study_language=en"))
    return j.select(
        *RECORD_KEY, *(carry or []), F.col("study").alias("study_number"),
        F.concat(F.col("study"), F.lit(".zip")).alias("file_name"), F.lit("zip").alias("file_type"),
        F.lit(vocab.FAILED_LOGIN).alias("status"),
        F.when(is_open, url).otherwise(F.lit("")).alias("file_url"),
        F.when(is_open, ref).otherwise(F.lit("")).alias("file_url_referrer"))


def oai_token_chain(settled: DataFrame) -> DataFrame:
    """Follow resumption tokens from each run's first OAI request; one row per request reached.

    The start of a run is its request without a ``resumptionToken`` parameter
    and with the lowest page. A request whose deciding attempt is ok leads to
    the request of the same run whose decoded ``resumptionToken`` equals its
    token. The walk is found by pointer doubling: round ``k`` holds every
    request's successor ``2**k`` hops ahead, and the reached set grows from hops
    ``0..2**k-1`` to ``0..2**(k+1)-1`` by one join, so a chain of ``L`` pages
    takes about ``log2(L)`` rounds. A request's hop is its first visit; the
    walk ends when a round reaches nothing new (chain end or a cycle).
    """
    checkpoint_root(settled.sparkSession)
    nodes = settled.filter(F.col("kind") == "oai").select(
        "run_id", "url", "page", F.when(F.col("ok"), F.col("token")).alias("token"),
        query_param(F.col("url"), "resumptionToken").alias("in_token"))
    nodes = nodes.checkpoint(eager=True)
    starts = nodes.filter(F.col("in_token").isNull()).groupBy("run_id").agg(
        F.min_by("url", F.struct("page", "url")).alias("url"))
    targets = (nodes.filter(F.col("in_token").isNotNull()).groupBy("run_id", "in_token")
               .agg(F.min_by("url", F.struct("page", "url")).alias("next_url"))
               .withColumnRenamed("in_token", "token"))
    jump = (nodes.filter(F.col("token").isNotNull()).select("run_id", "url", "token")
            .join(targets, ["run_id", "token"]).select("run_id", "url", "next_url")).checkpoint(eager=True)
    reached = starts.withColumn("hop", F.lit(0).cast("bigint")).checkpoint(eager=True)
    size, step = reached.count(), 1
    while True:
        ahead = reached.join(jump, ["run_id", "url"]).select(
            "run_id", F.col("next_url").alias("url"), (F.col("hop") + step).alias("hop"))
        grown = reached.unionByName(ahead).groupBy("run_id", "url").agg(F.min("hop").alias("hop")) \
            .checkpoint(eager=True)
        new_size = grown.count()
        reached = grown
        if new_size == size:
            break
        size, step = new_size, step * 2
        near = jump.select("run_id", "url", F.col("next_url").alias("mid"))
        far = jump.select("run_id", F.col("url").alias("mid"), F.col("next_url").alias("far"))
        jump = (near.join(far, ["run_id", "mid"])
                .select("run_id", "url", F.col("far").alias("next_url"))).checkpoint(eager=True)
    out = reached.join(nodes.select("run_id", "url", "page", "token"), ["run_id", "url"])
    return out.select("run_id", "url", "page", F.col("hop").cast("int").alias("hop"), "token")
