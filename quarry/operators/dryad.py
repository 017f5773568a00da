"""Keyword-search harvest of the JSON repository.

Search pages are parsed into dataset items, filtered by open licence,
normalised into project records, cut at the first unusable page of each term
and deduplicated in arrival order. Link documents resolve each dataset's file
listing through four ranked routes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry import vocab
from quarry.functions.identifiers import absolute_url, doi_parts, percent_encode
from quarry.functions.jsonvals import author_list, license_text, list_or_scalar_text, vfield, vkind, vtext
from quarry.functions.licence import is_open_license
from quarry.operators.ordering import bounded_page_runs
from quarry.operators.pages import settle_pages, settled_table
from quarry.session import checkpoint_root
from quarry.sources.responses import computed_once, file_listing_scan, search_items_of

ITEM_SCHEMA = (
    "struct<identifier: variant, title: string, abstract: string, description: string, "
    "license: variant, publicationDate: string, lastModificationDate: string, authors: variant, "
    "keywords: variant, fieldOfScience: variant, _links: variant>"
)
ITEM_KEY = ["run_id", "url", "attempt", "pos"]
FOUND_COLUMNS = [*ITEM_KEY, "keyword", "keyword_rank", "page", "doi", "source_url"]      # what tells which record was seen first


def dryad_base_url(repositories: DataFrame, name: str = vocab.JSON_SOURCE) -> Column:
    """The JSON repository's base URL from the repositories dictionary, as a scalar subquery."""
    return repositories.filter(F.col("name") == name).agg(F.max("url")).scalar()


def parse_items(items: DataFrame) -> DataFrame:
    """Read each item's fields once into a struct (column ``j``); fields whose type differs from item to item are variants."""
    if items.schema["item"].dataType.typeName() == "struct":
        return items.withColumnRenamed("item", "j")
    item = F.parse_json("item") if items.schema["item"].dataType.typeName() == "string" else F.col("item")
    return computed_once(items, j=F.try_variant_get(item, "$", ITEM_SCHEMA)).drop("item")


def item_license() -> Column:
    return license_text(F.col("j.license"))


def open_license_filter(items: DataFrame, markers: list[str] | None = None) -> DataFrame:
    """Items whose licence contains an open marker, with the derived licence text."""
    p = computed_once(parse_items(items), license=item_license())
    return p.filter(is_open_license(F.col("license"), markers))


def json_field_coerce(items: DataFrame) -> DataFrame:
    """Union-typed fields resolved to text: licence, keywords and subject area."""
    p = parse_items(items)
    return p.select(*ITEM_KEY, item_license().alias("license"),
                    list_or_scalar_text(F.col("j.keywords")).alias("keywords"),
                    list_or_scalar_text(F.col("j.fieldOfScience")).alias("subject_area"))


def author_format(items: DataFrame) -> DataFrame:
    p = parse_items(items)
    return p.select(*ITEM_KEY, author_list(F.col("j.authors")).alias("authors"))


def doi_normalize(items: DataFrame) -> DataFrame:
    """Distinct string identifiers split into DOI, DOI URL and percent-encoded DOI."""
    p = parse_items(items)
    ident = F.when(vkind(F.col("j.identifier")) == "string", vtext(F.col("j.identifier")))
    ids = p.select(ident.alias("identifier")).filter(F.col("identifier") != "").distinct()
    doi, doi_url = doi_parts(F.col("identifier"))
    return ids.select("identifier", doi.alias("doi"), doi_url.alias("doi_url"),
                      percent_encode(doi).alias("doi_encoded"))


def _first_text(*texts: Column) -> Column:
    return F.coalesce(*[F.when(t != "", t) for t in texts], F.lit(""))


def dataset_normalize(open_items: DataFrame, dryad_url: Column) -> DataFrame:
    """Open items (from :func:`open_license_filter`) as project records.

    Keeps the item key, its term and page alongside the record fields.
    """
    j = F.col("j")
    open_items = open_items.withColumns({"identifier": F.coalesce(vtext(j["identifier"]), F.lit("")), "self_href": vfield(j["_links"], "$.self.href")})
    doi, doi_url = doi_parts(F.col("identifier"))
    self_url = absolute_url(F.col("self_href"), dryad_url)
    lic = F.col("license")
    return open_items.select(
        *ITEM_KEY, "keyword", "keyword_rank", "page",
        F.lit(vocab.JSON_SOURCE).alias("source"),
        doi.alias("doi"),
        F.when(self_url != "", self_url).otherwise(doi_url).alias("source_url"),
        F.coalesce(j["title"], F.lit("")).alias("project_title"),
        _first_text(j["abstract"], j["description"]).alias("project_description"),
        _first_text(j["publicationDate"], j["lastModificationDate"]).alias("publication_date"),
        author_list(j["authors"]).alias("authors"),
        list_or_scalar_text(j["keywords"]).alias("keywords"),
        list_or_scalar_text(j["fieldOfScience"]).alias("subject_area"),
        lic.alias("license"),
        F.when(lic.startswith("http"), lic).otherwise(F.lit("")).alias("license_url"),
        F.lit("").alias("language"),
        F.lit("").alias("study_number"),
        F.lit("").alias("access_class"),
        vfield(j["_links"], '$["stash:files"].href').alias("files_href"),
        vfield(j["_links"], '$["stash:version"].href').alias("version_href"),
    )


def within_page_limit(max_pages: int = vocab.MAX_SEARCH_PAGES) -> Column:
    """True for landed rows that a harvest may read: search pages up to the limit, and all other kinds."""
    return (F.col("kind") != "search") | F.col("page").between(1, max_pages)


def search_cutoff_of(settled: DataFrame, max_pages: int = vocab.MAX_SEARCH_PAGES) -> DataFrame:
    """Kept search pages from settled requests carrying the ``usable`` page fact."""
    usable = settled.filter((F.col("kind") == "search") & F.col("ok") & F.col("usable"))
    kept = bounded_page_runs(usable, ["run_id", "keyword"], start=1, max_page=max_pages,
                             carry={"keyword_rank": F.min("keyword_rank")})
    return kept.select("run_id", "keyword", "keyword_rank", "page")


def search_page_cutoff(responses: DataFrame, max_pages: int = vocab.MAX_SEARCH_PAGES,
                       markers: list[str] | None = None) -> DataFrame:
    """Per run and term, pages 1..k read before the first missing, failed or licence-empty page.

    Usability is decided on each attempt before the shuffle, so page bodies
    never move; only (run, term, page, flag) rows are grouped.
    """

    settled = settle_pages(responses.filter(F.col("kind") == "search"), with_body=False, markers=markers)
    return search_cutoff_of(settled, max_pages)


def settled_search_items(settled: DataFrame, max_pages: int = vocab.MAX_SEARCH_PAGES) -> DataFrame:
    """Items of the deciding attempt of each search page that :func:`search_cutoff_of` may keep; others aren't parsed."""
    pages = settled.filter((F.col("kind") == "search") & F.col("ok") & F.col("usable") & F.col("page").between(1, max_pages))
    return search_items_of(pages.withColumn("attempt", F.col("decided_attempt")), ITEM_SCHEMA)


def harvested_records(settled: DataFrame, repositories: DataFrame,
                      max_pages: int = vocab.MAX_SEARCH_PAGES,
                      markers: list[str] | None = None) -> DataFrame:
    """Normalised open records on the pages the harvest reads (before deduplication).

    ``settled`` is the output of :func:`quarry.operators.pages.settle_pages` with bodies.
    """
    kept = search_cutoff_of(settled, max_pages).select("run_id", "keyword", "page")
    records = dataset_normalize(open_license_filter(settled_search_items(settled, max_pages), markers), dryad_base_url(repositories))
    records = computed_once(records, page=F.col("page"))        # keeps the join above the parsing: it moves records, not page bodies
    return records.join(kept, ["run_id", "keyword", "page"], "left_semi")


def first_seen_dedup(records: DataFrame) -> DataFrame:
    """Keep the first record per run and key (DOI, else source URL) in (term, page, position) order.

    Records with an empty key are all kept: they are grouped with their equals only, as often as these occur. The winner is
    picked by ``min_by`` over a partial (map-side) aggregate, so a key found on
    very many pages never gathers its rows in one task.
    """
    key = F.coalesce(F.when(F.col("doi") != "", F.col("doi")),
                     F.when(F.col("source_url") != "", F.col("source_url")), F.lit(""))
    r = records.withColumn("dedup_key", key)
    order = F.struct("keyword_rank", "page", "pos", "url", "attempt")
    no_key = F.col("dedup_key") == ""
    cols = [c for c in r.columns if c not in ("run_id", "dedup_key")]
    firsts = (r.groupBy("run_id", "dedup_key", F.when(no_key, F.struct(*cols)).alias("itself"))
              .agg(F.min_by(F.struct(*cols), order).alias("w"), F.count(F.lit(1)).cast("int").alias("n")))
    out = firsts.select("run_id", "dedup_key", F.inline(F.array_repeat("w", F.when(no_key, F.col("n")).otherwise(1))))
    return out.withColumn("query_string", F.col("keyword"))


def term_yield(responses: DataFrame, repositories: DataFrame,
               max_pages: int = vocab.MAX_SEARCH_PAGES) -> DataFrame:
    """Per run and term: pages read, open hits on them and projects first found by the term."""

    terms = (responses.filter(F.col("kind") == "search")
             .groupBy("run_id", "keyword").agg(F.min("keyword_rank").alias("keyword_rank")))
    settled = settled_table(responses.filter((F.col("kind") == "search") & within_page_limit(max_pages)))
    pages = search_cutoff_of(settled, max_pages)
    pages_read = pages.groupBy("run_id", "keyword").agg(F.count(F.lit(1)).alias("pages_read"))
    checkpoint_root(responses.sparkSession)
    recs = harvested_records(settled, repositories, max_pages).select(*FOUND_COLUMNS).checkpoint()      # read for both counts
    hits = recs.groupBy("run_id", "keyword").agg(F.count(F.lit(1)).alias("open_hits"))
    new = (first_seen_dedup(recs).groupBy("run_id", F.col("query_string").alias("keyword"))
           .agg(F.count(F.lit(1)).alias("new_projects")))
    out = terms.join(pages_read, ["run_id", "keyword"], "left").join(hits, ["run_id", "keyword"], "left") \
        .join(new, ["run_id", "keyword"], "left")
    return out.select("run_id", "keyword", "keyword_rank",
                      F.coalesce("pages_read", F.lit(0)).cast("bigint").alias("pages_read"),
                      F.coalesce("open_hits", F.lit(0)).cast("bigint").alias("open_hits"),
                      F.coalesce("new_projects", F.lit(0)).cast("bigint").alias("new_projects"))


def file_listing_resolve(records: DataFrame, settled: DataFrame, dryad_url: Column) -> DataFrame:
    """Each record's file listing URL through four ranked routes; the first whose last request succeeded wins.

    Routes: 1 the dataset's ``stash:files`` link; 2 its ``stash:version`` link,
    then that document's ``stash:files`` link; 3 the DOI's version list, then
    the ``stash:files`` link of its first version; 4 the DOI's files endpoint.
    Every lookup is an equi-join of URLs against settled requests of the run; the records are read once for all routes.
    Records without a DOI have no listing. ``settled`` holds settled requests with bodies.
    """
    ok = settled.filter(F.col("ok") & F.col("kind").isin("version", "versions", "files"))
    files_ok = ok.filter(F.col("kind") == "files").select("run_id", F.col("url").alias("listing_url"))
    href = F.when(F.col("kind") == "version", F.get_json_object("body", "$._links['stash:files'].href")).otherwise(
        F.get_json_object("body", "$._embedded['stash:versions'][0]._links['stash:files'].href"))
    documents = computed_once(ok.filter(F.col("kind") != "files").select("run_id", "kind", F.col("url").alias("first_url"), "body"), href=href)
    documents = documents.select("run_id", "kind", "first_url", absolute_url(F.col("href"), dryad_url).alias("next_url"))

    dataset = F.concat(dryad_url, F.lit("/api/v2/datasets/"), percent_encode(F.col("doi")))
    routes = [("files", absolute_url(F.col("files_href"), dryad_url)), ("version", absolute_url(F.col("version_href"), dryad_url)),
              ("versions", F.concat(dataset, F.lit("/versions"))), ("files", F.concat(dataset, F.lit("/files")))]
    tried = records.filter(F.col("doi") != "").select(*ITEM_KEY, F.inline(F.array(*[
        F.struct(F.lit(n).alias("route"), F.lit(kind).alias("kind"), url.alias("first_url")) for n, (kind, url) in enumerate(routes, 1)])))
    listed = tried.join(documents, ["run_id", "kind", "first_url"], "left").select(
        *ITEM_KEY, "route", F.when(F.col("kind") == "files", F.col("first_url")).otherwise(F.col("next_url")).alias("listing_url"))
    found = listed.filter(F.col("listing_url") != "").join(files_ok, ["run_id", "listing_url"], "left_semi")
    return (found.groupBy(*ITEM_KEY).agg(F.min_by(F.struct("route", "listing_url"), F.col("route")).alias("b"))
            .select(*ITEM_KEY, F.col("b.route").alias("route"), F.col("b.listing_url").alias("listing_url")))


def listed_files(records: DataFrame, settled: DataFrame, dryad_url: Column) -> DataFrame:
    """File records of each record's resolved listing (the deciding attempt of the listing request)."""
    listing = file_listing_resolve(records, settled, dryad_url)
    pages = settled.filter((F.col("kind") == "files") & F.col("ok")).withColumn("attempt", F.col("decided_attempt"))
    scan = file_listing_scan(None, dryad_url, pages).withColumnRenamed("url", "listing_url") \
        .withColumnRenamed("attempt", "listing_attempt")
    return listing.join(scan, ["run_id", "listing_url"]).select(
        "run_id", "url", "attempt", "pos", "listing_url", "file_pos", "file_name", "file_url",
        "file_type", "status")
