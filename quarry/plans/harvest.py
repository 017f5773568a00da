"""Whole harvest and download jobs, composed from the operators.

A run's insert time is a parameter of the catalog rows; by default it is the
latest fetch time landed for that run, so reruns over the same landed rows give
the same catalog.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry import vocab
from quarry.operators import catalog as C
from quarry.operators import downloads as DL
from quarry.operators import dryad as D
from quarry.operators import oai as O
from quarry.operators.pages import settled_table
from quarry.sources import sinks as SK
from quarry.sources.responses import ITEM_KEY, file_listing_scan, oai_records_of
from quarry.tables import COLUMNS

PROJECT_ORDER = ["run_id", "source_rank", "keyword_rank", "page", "pos"]


def run_times(responses: DataFrame) -> DataFrame:
    """Per run, the insert time recorded on its catalog rows: its latest landed fetch."""
    return responses.groupBy("run_id").agg(F.max("fetched_at").alias("run_ts"))


def settle(responses: DataFrame) -> DataFrame:
    """Settle every request once and keep the result as a stored table.

    This is the harvest's one shuffle of landed responses: each request keeps
    only its deciding attempt's body and page facts. Every later step (search
    pages, items, link documents, listings, OAI pages, catalogue pages) reads
    this table, so lineage is cut here and lost executors do not replay it.
    """
    return settled_table(responses)


def json_harvest_records(settled: DataFrame, repositories: DataFrame,
                         max_pages: int = vocab.MAX_SEARCH_PAGES) -> DataFrame:
    """Deduplicated JSON-source project records of every run, in arrival order."""
    return D.first_seen_dedup(D.harvested_records(settled, repositories, max_pages)).withColumn("source_rank", F.lit(0))


def with_listings(records: DataFrame, settled: DataFrame, repositories: DataFrame) -> DataFrame:
    """Add the URL of each record's file listing. Every route reads the records, so they should come from a stored table."""
    listings = D.file_listing_resolve(records, settled, D.dryad_base_url(repositories)).select(*ITEM_KEY, "listing_url").checkpoint()
    return records.join(listings, ITEM_KEY, "left")


def oai_harvest_records(settled: DataFrame) -> DataFrame:
    """OAI records on the pages the harvest reads, marked with access class and licence."""
    kept = O.harvest_page_cutoff(settled).filter(F.col("kind") == "oai").select("run_id", "page")
    pages = settled.filter((F.col("kind") == "oai") & F.col("ok")).withColumn("attempt", F.col("decided_attempt"))
    recs = oai_records_of(pages).join(kept, ["run_id", "page"], "left_semi")
    full = O.oai_records(recs)
    enriched = O.access_class_enrich(full, O.open_study_set(settled))
    return enriched.withColumn("source_rank", F.lit(1)).withColumn("keyword_rank", F.lit(0)) \
        .withColumn("keyword", F.lit(None).cast("string"))


def json_files(records: DataFrame, settled: DataFrame, repositories: DataFrame) -> DataFrame:
    """The files on each record's listing; their folder is the DOI after its last ``/``."""
    pages = settled.filter((F.col("kind") == "files") & F.col("ok")).withColumn("attempt", F.col("decided_attempt"))
    listed = file_listing_scan(None, D.dryad_base_url(repositories), pages).select(
        "run_id", F.col("url").alias("listing_url"), "file_pos", "file_name", "file_url", "file_type", "status")
    owners = records.filter("listing_url IS NOT NULL").select(
        "project_id", "run_id", "source", "listing_url", F.when(F.col("doi") != "", F.substring_index("doi", "/", -1)).alias("folder"))
    return owners.join(listed, ["run_id", "listing_url"]).drop("listing_url").withColumn("referrer", F.lit(""))


def oai_files(records: DataFrame, settled: DataFrame, repositories: DataFrame) -> DataFrame:
    """One archive for each study, with a URL and the page to visit first where the study is open."""
    return O.study_file_rows(records, None, carry=["project_id", "source"]).select(
        "project_id", "run_id", "source", F.lit(0).alias("file_pos"), "file_name", "file_url", "file_type", "status",
        F.col("study_number").alias("folder"), F.col("file_url_referrer").alias("referrer"))


@dataclass(frozen=True)
class SourceAdapter:
    """One repository's part of a harvest: which response kinds it reads and its transforms.

    ``records(settled, repositories)`` turns settled requests into project
    records carrying ``source, run_id, source_rank, keyword_rank, page, pos``
    and the record fields. When they have their ``project_id``, ``locate`` may add to them where their files
    are listed, and ``files`` (both with the same three arguments) lists the files as ``project_id, run_id, source,
    file_pos, file_name, file_url, file_type, status, folder, referrer``. Any repository can be
    added to a harvest by writing these DataFrame transforms. ``reads`` tells which landed rows of its kinds it can use at all,
    so that the others aren't settled.
    """
    name: str
    kinds: tuple[str, ...]
    records: Callable[[DataFrame, DataFrame], DataFrame]
    files: Callable[[DataFrame, DataFrame, DataFrame], DataFrame]
    locate: Callable[[DataFrame, DataFrame, DataFrame], DataFrame] = lambda records, settled, repositories: records
    reads: Callable[[], Column] = lambda: F.lit(True)


def json_adapter(max_pages: int = vocab.MAX_SEARCH_PAGES) -> SourceAdapter:
    return SourceAdapter(vocab.JSON_SOURCE, tuple(vocab.JSON_KINDS),
                         lambda settled, repos: json_harvest_records(settled, repos, max_pages), json_files, with_listings,
                         partial(D.within_page_limit, max_pages))


def oai_adapter() -> SourceAdapter:
    return SourceAdapter(vocab.OAI_SOURCE, ("oai", "catalogue"), lambda settled, repos: oai_harvest_records(settled), oai_files)


union = partial(DataFrame.unionByName, allowMissingColumns=True)


@dataclass(frozen=True)
class NumberedHarvest:
    """``projects``: records of all sources with their ``project_id``; ``located``: the same with where their files are listed; ``files``.

    Files are only looked up when they are first asked for.
    """
    projects: DataFrame
    settled: DataFrame
    repositories: DataFrame
    adapters: list[SourceAdapter]

    @cached_property
    def _located(self) -> list[DataFrame]:
        return [a.locate(self.projects.filter(F.col("source") == a.name), self.settled, self.repositories) for a in self.adapters]

    @cached_property
    def located(self) -> DataFrame:
        return reduce(union, self._located)

    @cached_property
    def files(self) -> DataFrame:
        listed = reduce(union, [a.files(r, self.settled, self.repositories) for a, r in zip(self.adapters, self._located)])
        return listed.withColumn("file_url", F.coalesce("file_url", F.lit("")))


def numbered_harvest(responses: DataFrame, repositories: DataFrame, stored_projects: DataFrame | None = None,
                     adapters: list[SourceAdapter] | None = None) -> NumberedHarvest:
    """Records of every landed run, numbered after the stored projects, with the files that each of them lists.

    Numbering stores the records, so child rows and file records are made from there, not from the responses again.
    """
    adapters = adapters or [json_adapter(), oai_adapter()]
    settled = settle(responses.filter(reduce(Column.__or__, [F.col("kind").isin(*a.kinds) & a.reads() for a in adapters])))
    records = reduce(union, [a.records(settled, repositories) for a in adapters])
    numbered = C.surrogate_ids(records, PROJECT_ORDER, stored_projects, "project_id")
    return NumberedHarvest(numbered, settled, repositories, adapters)


class CatalogTables(dict):
    """The five catalog tables, each planned (and its ids numbered) only when first asked for."""

    def __init__(self, builders):
        super().__init__()
        self._builders = builders

    def __missing__(self, name):
        df = self._builders[name]()
        self[name] = df
        return df

    def keys(self):
        return self._builders.keys()

    def __iter__(self):
        return iter(self._builders)

    def __len__(self):
        return len(self._builders)

    def items(self):
        return [(n, self[n]) for n in self._builders]


def child_ids(rows: DataFrame, position: str, stored: dict[str, DataFrame], table: str) -> DataFrame:
    """Number the child rows of projects in the order of their parent and position, after the stored rows."""
    return C.surrogate_ids(rows, ["project_id", position], stored.get(table))


def numbered_files(harvest: NumberedHarvest, stored: dict[str, DataFrame], download: bool = True) -> DataFrame:
    """Catalog rows of the files, with URL and referrer. With ``download``, a file without a URL needs a login."""
    files = DL.download_queue(harvest.files) if download else harvest.files
    return child_ids(C.file_rows(files, ["project_id", "run_id", "file_pos", "file_url", "referrer"]), "file_pos", stored, "files")


def catalog_tables(harvest: NumberedHarvest, repositories: DataFrame, stored: dict[str, DataFrame], times: DataFrame,
                   download: bool = True) -> CatalogTables:
    """The five catalog tables of a harvest; ids continue after those of ``stored``."""
    records, key = harvest.projects, ["project_id", "run_id"]
    return CatalogTables({
        "projects": lambda: C.project_rows(records.withColumnRenamed("project_id", "id").join(times, "run_id", "left"), repositories, F.col("run_ts")),
        "files": lambda: numbered_files(harvest, stored, download).select("id", *COLUMNS["files"][1:]),
        "keywords": lambda: child_ids(C.keyword_rows(records, key), "kw_pos", stored, "keywords").select(*COLUMNS["keywords"]),
        "person_role": lambda: child_ids(C.person_rows(records, key), "person_pos", stored, "person_role").select(*COLUMNS["person_role"]),
        "licenses": lambda: child_ids(C.license_rows(records, key), "license", stored, "licenses").select(*COLUMNS["licenses"]),
    })


def harvest_catalog(responses: DataFrame, repositories: DataFrame, catalog: DataFrame | dict | None = None,
                    sources: tuple[str, ...] = (vocab.JSON_SOURCE, vocab.OAI_SOURCE),
                    max_pages: int = vocab.MAX_SEARCH_PAGES, download: bool = True,
                    adapters: list[SourceAdapter] | None = None,
                    attempts: DataFrame | None = None) -> dict[str, DataFrame]:
    """Landed responses to the five catalog tables, sources in adapter order (JSON source first).

    ``catalog`` is the stored catalog (a dict of its tables, or its projects
    table alone) whose ids the new rows continue. With ``download`` the listed files are queued (no URL: login required).
    With ``attempts`` (the download log of the new files' ids) each file takes
    the outcome of its attempts; without it the harvest is metadata-only. A
    project whose listing failed is kept with no files.
    """
    adapters = adapters or [a for a in (json_adapter(max_pages), oai_adapter()) if a.name in sources]
    stored = catalog if isinstance(catalog, dict) else {"projects": catalog} if catalog is not None else {}
    harvest = numbered_harvest(responses, repositories, stored.get("projects"), adapters)
    tables = catalog_tables(harvest, repositories, stored, run_times(responses), download)
    return tables if attempts is None else with_download_outcomes(tables, attempts)


def with_download_outcomes(tables, attempts: DataFrame):
    """The catalog tables with each file's status replaced by its download outcome (latest run)."""
    outcome = download_outcomes(attempts).groupBy("file_id").agg(
        F.max_by("status", "run_id").alias("new_status")).withColumnRenamed("file_id", "id")
    base = tables._builders if isinstance(tables, CatalogTables) else {n: (lambda d=d: d) for n, d in tables.items()}
    builders = dict(base)
    builders["files"] = lambda: base["files"]().join(outcome, "id", "left").withColumn(
        "status", F.coalesce(F.col("new_status"), F.col("status"))).drop("new_status")
    return CatalogTables(builders)


def download_outcomes(attempts: DataFrame) -> DataFrame:
    """Verdict of every distinct attempt, settled per file and run."""
    return DL.download_outcome(DL.verdicts_only(attempts))


def download_files(attempts: DataFrame, files: DataFrame, projects: DataFrame, repositories: DataFrame,
                   stored: DataFrame) -> DataFrame:
    """Whole download step of the queued catalog files.

    Pending files listed without any URL need a login; those held as a valid payload
    are SUCCEEDED without a fetch; the rest take the outcome of their attempts
    (latest run); files without attempts stay queued. Returns one row per pending file with its new status,
    path, deciding attempt and the head bytes of a succeeded attempt.
    """
    pending = DL.pending_files(files, projects)
    paths = DL.catalog_paths(files, projects, repositories).select("id", "path")
    skip = DL.already_stored_skip(pending, paths, stored)
    verdicts = DL.attempt_verdict(attempts)
    outcomes = DL.download_outcome(verdicts)
    heads = verdicts.filter(F.col("verdict") == vocab.SUCCEEDED).select(
        "file_id", "run_id", F.col("attempt").alias("attempts_used"), F.col("head").alias("content"), "received_bytes")
    out = (outcomes.join(heads, ["file_id", "run_id", "attempts_used"], "left")
           .groupBy("file_id").agg(F.max_by(F.struct("status", "attempts_used", "run_id", "source", "content", "received_bytes"),
                                            "run_id").alias("o"), F.bool_and("never_url").alias("never_url")))
    j = skip.join(out, "file_id", "left")
    never_url = F.coalesce("never_url", F.lit(False))
    held = (F.col("status") == vocab.SUCCEEDED) & ~never_url
    status = F.when(never_url, F.lit(vocab.FAILED_LOGIN)).when(held, F.lit(vocab.SUCCEEDED)).when(F.col("o").isNotNull(), F.col("o.status")) \
        .otherwise(F.col("status"))
    return j.select("file_id", "path", status.alias("status"), F.col("o.attempts_used").alias("attempts_used"),
                    held.alias("already_held"), F.col("o.run_id").alias("run_id"), F.col("o.source").alias("source"),
                    F.when(~held, F.col("o.content")).alias("content"), F.col("o.received_bytes").alias("received_bytes"))


def run_download_step(attempts: DataFrame, files: DataFrame, projects: DataFrame, repositories: DataFrame,
                      stored: DataFrame, out_root: str) -> DataFrame:
    """Run the download step and keep its results under ``out_root``.

    Writes the per-file results, stores the bytes of newly succeeded files
    (``payloads``) and writes a new files snapshot with the statuses merged
    (``files``); the input tables are never written over.
    """
    spark = files.sparkSession
    step = download_files(attempts, files, projects, repositories, stored)
    step.write.parquet(f"{out_root}/results")
    results = spark.read.parquet(f"{out_root}/results")
    fetched = results.filter(~F.col("already_held") & F.col("content").isNotNull())
    SK.payload_sink(fetched.withColumn("source", F.coalesce("source", F.lit(""))), f"{out_root}/payloads")
    settled = results.filter(F.col("already_held") | F.col("attempts_used").isNotNull())   # others keep their status
    updates = settled.select(F.col("file_id"), F.lit(0).cast("bigint").alias("seq"), "status")
    DL.file_status_merge(files, updates).write.parquet(f"{out_root}/files")
    return results.drop("content", "received_bytes")
