"""Named queries over a folder of landed and catalog tables.

Each function takes ``(spark, root)``, reads the tables it needs from
``<root>/<table>.parquet`` and returns a DataFrame with the documented columns.
Jobs that must leave something behind (snapshots, quarantine, exports) write it
under a fresh folder of the session's checkpoint root.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry import vocab
from quarry.operators import archives as AR
from quarry.operators import catalog as C
from quarry.operators import downloads as DL
from quarry.operators import dryad as D
from quarry.operators import oai as O
from quarry.operators import reports as RP
from quarry.operators import requests as RQ
from quarry.operators import fetches as FE
from quarry.operators import networks as N
from quarry.operators import parts as PA
from quarry.operators import studies as ST
from quarry.operators import summaries as SU
from quarry.operators import timeline as TL
from quarry.operators import upkeep as U
from quarry.operators import withdrawals as W
from quarry.operators.pages import settle_pages
from quarry.plans import harvest as H
from quarry.plans import load as LD
from quarry.functions.files import storage_path as path_of
from quarry.functions.licence import normalize_license
from quarry.session import scratch_path
from quarry.sources import responses as SR
from quarry.sources import sinks as SK
from quarry.sources.responses import ITEM_KEY
from quarry.tables import Tables


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def _cast(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast to ``name type, ...`` so every query returns its documented columns."""
    cols = []
    for part in schema.split(","):
        name, typ = part.strip().split(" ", 1)
        cols.append(F.col(name).cast(typ).alias(name))
    return df.select(*cols)


# ---------------------------------------------------------------- scans

def search_page_scan(spark, root):
    return _cast(SR.search_page_scan(_t(spark, root).responses),
                 "run_id bigint, url string, keyword string, keyword_rank int, page int, attempt int, "
                 "pos int, item string")


def oai_record_scan(spark, root):
    return SR.oai_record_scan(_t(spark, root).responses)


def oai_page_audit(spark, root):
    return _cast(SR.oai_page_audit(_t(spark, root).responses),
                 "run_id bigint, url string, attempt int, page int, http_status int, parsed boolean, "
                 "error_code string, token string, list_size bigint, records int")


def file_listing_scan(spark, root):
    t = _t(spark, root)
    return _cast(SR.file_listing_scan(t.responses, D.dryad_base_url(t.repositories)),
                 "run_id bigint, url string, attempt int, file_pos int, file_name string, file_url string, "
                 "file_type string, status string")


def link_resolve(spark, root):
    t = _t(spark, root)
    return _cast(SR.link_resolve(t.responses, D.dryad_base_url(t.repositories)),
                 "run_id bigint, url string, attempt int, file_pos int, file_url string")


def catalogue_page_scan(spark, root):
    return _cast(SR.catalogue_page_scan(_t(spark, root).responses),
                 "run_id bigint, url string, attempt int, page int, studies array<string>, shown bigint, "
                 "total bigint")


def stored_payload_scan(spark, root):
    return DL.stored_payload_scan(_t(spark, root).stored_payloads)


# ---------------------------------------------------------------- requests

def request_outcome(spark, root):
    return _cast(RQ.request_outcome(_t(spark, root).responses),
                 "run_id bigint, source string, kind string, url string, keyword string, page int, "
                 "decided_attempt int, http_status int, ok boolean, body string")


def response_validation(spark, root):
    """Validation summary; invalid rows are written to a quarantine table, valid ones to a hand-off table."""
    t = _t(spark, root)
    rows = RQ.validated_rows(t.responses)
    out = scratch_path(spark, "response_validation")
    rows.write.partitionBy("verdict").parquet(out)
    stored = spark.read.schema(rows.schema).parquet(out)
    return _cast(stored, "run_id bigint, source string, kind string, url string, keyword string, page int, "
                         "attempt int, copies bigint, verdict string, late boolean")


def request_error_summary(spark, root):
    return _cast(RQ.request_error_summary(_t(spark, root).responses),
                 "source string, kind string, http_status int, attempts bigint, requests bigint")


# ---------------------------------------------------------------- JSON source

def _items(spark, root):
    return SR.landed_items(_t(spark, root).responses)


def open_license_filter(spark, root):
    return _cast(D.open_license_filter(_items(spark, root)).dropDuplicates(ITEM_KEY),
                 "run_id bigint, url string, attempt int, pos int, license string")


def json_field_coerce(spark, root):
    return _cast(D.json_field_coerce(_items(spark, root)).dropDuplicates(ITEM_KEY),
                 "run_id bigint, url string, attempt int, pos int, license string, keywords string, "
                 "subject_area string")


def author_format(spark, root):
    return _cast(D.author_format(_items(spark, root)).dropDuplicates(ITEM_KEY),
                 "run_id bigint, url string, attempt int, pos int, authors string")


def doi_normalize(spark, root):
    return D.doi_normalize(_items(spark, root))


def _normalized(spark, root):
    t = _t(spark, root)
    return D.dataset_normalize(D.open_license_filter(SR.landed_items(t.responses)),
                               D.dryad_base_url(t.repositories)).dropDuplicates(ITEM_KEY)


def dataset_normalize(spark, root):
    return _cast(_normalized(spark, root),
                 "run_id bigint, url string, attempt int, pos int, doi string, source_url string, "
                 "project_title string, project_description string, publication_date string, authors string, "
                 "keywords string, subject_area string, license string, license_url string")


def keyword_rows(spark, root):
    return _cast(C.keyword_rows(_normalized(spark, root), ITEM_KEY),
                 "run_id bigint, url string, attempt int, pos int, kw_pos int, keyword string")


def person_rows(spark, root):
    return _cast(C.person_rows(_normalized(spark, root), ITEM_KEY),
                 "run_id bigint, url string, attempt int, pos int, person_pos int, name string, role string")


def license_rows(spark, root):
    return _cast(C.license_rows(_normalized(spark, root), ITEM_KEY),
                 "run_id bigint, url string, attempt int, pos int, license string")


def file_rows(spark, root):
    t = _t(spark, root)
    scan = SR.file_listing_scan(t.responses, D.dryad_base_url(t.repositories))
    return _cast(C.file_rows(scan, ["run_id", "url", "attempt", "file_pos"]),
                 "run_id bigint, url string, attempt int, file_pos int, file_name string, file_type string, "
                 "status string")


def search_page_cutoff(spark, root, max_pages: int = vocab.MAX_SEARCH_PAGES):
    return _cast(D.search_page_cutoff(_t(spark, root).responses, max_pages),
                 "run_id bigint, keyword string, keyword_rank int, page int")


def _settled(spark, root, kinds, with_body=True):
    r = _t(spark, root).responses
    return settle_pages(r.filter(F.col("kind").isin(kinds)), with_body=with_body)


def _first_seen(spark, root):
    t = _t(spark, root)
    settled = H.settle(t.responses.filter((F.col("kind") == "search") & D.within_page_limit()))
    return D.first_seen_dedup(D.harvested_records(settled, t.repositories).select(*D.FOUND_COLUMNS))


def first_seen_dedup(spark, root):
    return _cast(_first_seen(spark, root),
                 "run_id bigint, keyword_rank int, page int, pos int, query_string string, doi string, "
                 "source_url string")


def surrogate_ids(spark, root):
    t = _t(spark, root)
    ids = C.surrogate_ids(_first_seen(spark, root), ["run_id", "keyword_rank", "page", "pos"], t.projects)
    return _cast(ids, "run_id bigint, keyword_rank int, page int, pos int, id bigint")


def term_yield(spark, root):
    t = _t(spark, root)
    return D.term_yield(t.responses, t.repositories)


def _listed_records(settled, repositories):
    """First-seen records with the links to their file listings, stored: the routes read them from there, not from the search pages."""
    found = D.harvested_records(settled, repositories).select(*D.FOUND_COLUMNS, "files_href", "version_href")
    return D.first_seen_dedup(found).select(*ITEM_KEY, "doi", "files_href", "version_href").checkpoint()


def file_listing_resolve(spark, root):
    t = _t(spark, root)
    settled = H.settle(t.responses.filter(F.col("kind").isin(vocab.JSON_KINDS) & D.within_page_limit()))
    return D.file_listing_resolve(_listed_records(settled, t.repositories), settled, D.dryad_base_url(t.repositories))


def download_queue(spark, root):
    """Listed files of every harvested project of both sources: queued with their storage path, or login-required."""
    t = _t(spark, root)
    q = DL.download_queue(H.numbered_harvest(t.responses, t.repositories).files)
    path = F.when(F.col("queued"), path_of(F.col("source"), F.coalesce("folder", F.col("project_id").cast("string")), F.col("file_name")))
    return q.select("source", "run_id", "project_id", "file_pos", "file_name", "file_url", "referrer", "file_type", "status", "queued",
                    path.alias("path"))


def _loaded(spark, root, name, adapters=None):
    """Load landed runs into a catalog of five tables; one row per new project with what it brought."""
    t = _t(spark, root)
    out = LD.load_harvest(t.responses, t.repositories, _stored_catalog(t), scratch_path(spark, name), adapters)
    return _cast(out, "id bigint, run_id bigint, source string, doi string, project_url string, license string, "
                      "keywords bigint, persons bigint, files bigint, listing_url string")


def dryad_keyword_harvest(spark, root):
    """JSON-source harvest of every run into a catalog of five tables, and what each new project brought."""
    return _loaded(spark, root, "dryad_keyword_harvest", [H.json_adapter()])


# ---------------------------------------------------------------- OAI source

def _oai_records(spark, root):
    return SR.oai_record_scan(_t(spark, root).responses)


def dublin_core_flatten(spark, root):
    return _cast(O.dublin_core_flatten(_oai_records(spark, root)),
                 "run_id bigint, url string, attempt int, pos int, source string, project_title string, "
                 "authors string, keywords string, subject_area string, language string, "
                 "project_description string, license string, publication_date string")


def identifier_resolve(spark, root):
    return _cast(O.identifier_resolve(_oai_records(spark, root)),
                 "run_id bigint, url string, attempt int, pos int, doi string, source_url string, "
                 "study_number string")


def harvest_page_cutoff(spark, root):
    return _cast(O.harvest_page_cutoff(_settled(spark, root, ["catalogue", "oai"], False)),
                 "run_id bigint, kind string, page int, is_last boolean")


def open_study_set(spark, root):
    return _cast(O.open_study_set(_settled(spark, root, ["catalogue"], False)),
                 "run_id bigint, study_number string, rank int")


def access_class_enrich(spark, root):
    t = _t(spark, root)
    recs = O.oai_records(SR.oai_record_scan(t.responses))
    out = O.access_class_enrich(recs, O.open_study_set(_settled(spark, root, ["catalogue"], False)))
    return _cast(out, "run_id bigint, url string, attempt int, pos int, study_number string, "
                      "access_class string, license string, license_url string, query_string string")


def study_file_rows(spark, root):
    t = _t(spark, root)
    recs = O.identifier_resolve(SR.oai_record_scan(t.responses))
    return _cast(O.study_file_rows(recs, O.open_study_set(_settled(spark, root, ["catalogue"], False))),
                 "run_id bigint, url string, attempt int, pos int, study_number string, file_name string, "
                 "file_type string, status string, file_url string, file_url_referrer string")


def oai_token_chain(spark, root):
    return _cast(O.oai_token_chain(_settled(spark, root, ["oai"], False)),
                 "run_id bigint, url string, page int, hop int, token string")


def fsd_oai_harvest(spark, root):
    """OAI-source harvest of every run into a catalog of five tables, licences and study files included, and what each new project brought."""
    return _loaded(spark, root, "fsd_oai_harvest", [H.oai_adapter()]).drop("listing_url")


def source_union(spark, root):
    t = _t(spark, root)
    j = _first_seen(spark, root).select(
        F.lit(vocab.JSON_SOURCE).alias("source"), F.lit(0).alias("source_rank"), "run_id", "url", "pos",
        F.lit("").alias("study_number"), "doi")
    recs = O.oai_records(SR.oai_record_scan(t.responses))
    o = O.access_class_enrich(recs, O.open_study_set(_settled(spark, root, ["catalogue"], False))).select(
        "source", "run_id", "url", "pos", "study_number", "doi")
    return _cast(C.source_union(j.drop("source_rank"), o),
                 "source string, source_rank int, run_id bigint, url string, pos int, study_number string, "
                 "doi string")


def _stored_catalog(t):
    return {n: getattr(t, n) for n in vocab.CATALOG_TABLES}


def harvest_catalog(spark, root):
    """Harvest both sources into a stored catalog of five tables; returns the rows that each run brought per table."""
    t = _t(spark, root)
    target = scratch_path(spark, "harvest_catalog")
    SK.catalog_append(H.harvest_catalog(t.responses, t.repositories, _stored_catalog(t)), target)
    stored = [SK.read_catalog(spark, target, n).groupBy("run_id").agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(n).alias("table_name"), "run_id", "rows") for n in vocab.CATALOG_TABLES]
    return reduce(DataFrame.unionByName, stored)


def harvest_load(spark, root):
    """Load every landed run into a catalog of five tables; one row per new project with what it brought."""
    return _loaded(spark, root, "harvest_load")


def harvest_downloads(spark, root):
    """Every file of every harvested project with its download's result; bodies and the queue of the rest are stored."""
    t = _t(spark, root)
    out = LD.harvest_downloads(t.responses, t.repositories, t.projects, t.stored_payloads, t.file_responses,
                               scratch_path(spark, "harvest_downloads"))
    return _cast(out, "project_id bigint, file_pos int, run_id bigint, source string, file_name string, file_url string, "
                      "referrer string, path string, status string, bytes bigint")


def harvest_files(spark, root):
    """The files table of the whole harvest: ids after the stored files, parent project ids, queued statuses."""
    t = _t(spark, root)
    return _cast(H.harvest_catalog(t.responses, t.repositories, _stored_catalog(t))["files"],
                 "id bigint, project_id bigint, file_name string, file_type string, status string, run_id bigint")


def listing_route_summary(spark, root):
    """Per run, how many deduplicated JSON datasets found their file listing by each route, or none."""
    t = _t(spark, root)
    settled = H.settle(t.responses.filter(F.col("kind").isin(vocab.JSON_KINDS) & D.within_page_limit()))
    recs = _listed_records(settled, t.repositories)
    routes = D.file_listing_resolve(recs, settled, D.dryad_base_url(t.repositories))
    key = ["run_id", "url", "attempt", "pos"]
    j = recs.select(*key).join(routes.select(*key, "route"), key, "left")
    label = F.when(F.col("route").isNull(), F.lit("none")).otherwise(F.col("route").cast("string"))
    return _cast(j.groupBy("run_id", label.alias("route")).agg(F.count(F.lit(1)).alias("datasets")),
                 "run_id bigint, route string, datasets bigint")


def harvest_summary(spark, root):
    t = _t(spark, root)
    harvest = H.numbered_harvest(t.responses, t.repositories)
    of = [F.col("source") == s for s in (vocab.JSON_SOURCE, vocab.OAI_SOURCE)]
    return RP.harvest_summary(*[rows.filter(source) for source in of for rows in (harvest.projects, harvest.files)])


def project_rows(spark, root):
    t = _t(spark, root)
    return H.harvest_catalog(t.responses, t.repositories, _stored_catalog(t))["projects"]


# ---------------------------------------------------------------- catalog

def repository_lookup(spark, root):
    t = _t(spark, root)
    p = t.projects.select("id", F.col("download_repository_folder").alias("_src"))
    return _cast(C.repository_lookup(p, t.repositories, "_src"), "id bigint, repository_id int, repository_url string")


def study_number_extract(spark, root):
    return C.study_number_extract(_t(spark, root).projects)


def integrity_check(spark, root):
    t = _t(spark, root)
    return C.integrity_check({n: getattr(t, n) for n in vocab.CATALOG_TABLES})


def catalog_current_view(spark, root):
    """Current view of re-harvested projects, written as a new snapshot and read back."""
    view = C.catalog_current_view(_t(spark, root).projects)
    out = scratch_path(spark, "catalog_current_view")
    view.write.parquet(out)
    return _cast(spark.read.parquet(out), "id bigint, repository_id int, natural_key string, run_id bigint, "
                                          "title string, versions bigint")


def catalog_compact(spark, root):
    """Part the catalog into kept rows and those of superseded or missing projects; counts per table.

    Every table is written anew as ``<table>/standing=<kept, superseded or orphaned>``; the input stays as it is.
    """
    t, out, counts = _t(spark, root), scratch_path(spark, "catalog_compact"), []
    for name, rows in U.catalog_standing(_stored_catalog(t)).items():
        rows.write.partitionBy("standing").parquet(f"{out}/{name}")
        stored = spark.read.schema(rows.schema).parquet(f"{out}/{name}")
        counts.append(stored.agg(F.count(F.lit(1)).alias("rows_before"), *[
            F.count_if(F.col("standing") == s).alias(s) for s in (U.KEPT, U.SUPERSEDED, U.ORPHANED)])
            .select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, counts)


def project_version_history(spark, root):
    t = _t(spark, root)
    return U.project_version_history(t.projects, t.licenses)


def archive_release(spark, root):
    """Release decision of every catalog file; the manifest of released files is written with licences and paths."""
    t, out = _t(spark, root), scratch_path(spark, "archive_release")
    decided = U.archive_release(t.files, t.projects, t.licenses, t.repositories, t.stored_payloads)
    decided.write.partitionBy("decision").parquet(out)          # decision=release is the manifest
    return spark.read.schema(decided.schema).parquet(out).select("file_id", "project_id", "decision", "path")


def storage_reconcile(spark, root):
    t = _t(spark, root)
    return U.storage_reconcile(t.files, t.projects, t.repositories, t.stored_payloads)


def run_diff(spark, root):
    return _cast(C.run_diff(_t(spark, root).projects),
                 "repository_id int, natural_key string, change string, id bigint")


def catalog_stats(spark, root):
    t = _t(spark, root)
    return _cast(RP.catalog_stats(t.projects, t.files, t.keywords, t.person_role, t.licenses),
                 "total_projects bigint, total_files bigint, succeeded bigint, failed_server bigint, "
                 "failed_login bigint, failed_large bigint, total_keywords bigint, total_persons bigint, "
                 "total_licenses bigint")


def projects_by_repository(spark, root):
    return _cast(RP.projects_by_repository(_t(spark, root).projects), "repository_url string, projects bigint")


def duplicate_doi_report(spark, root):
    return _cast(RP.duplicate_doi_report(_t(spark, root).projects), "doi string, rows bigint, runs bigint, first_id bigint")


def projects_without_files(spark, root):
    t = _t(spark, root)
    return RP.projects_without_files(t.projects, t.files)


def file_classify(spark, root):
    return RP.file_classify(_t(spark, root).files)


def file_type_counts(spark, root):
    return _cast(RP.file_type_counts(_t(spark, root).files),
                 "file_type string, file_class string, files bigint, succeeded bigint, projects bigint")


def qda_project_inventory(spark, root):
    t = _t(spark, root)
    return _cast(RP.qda_project_inventory(t.projects, t.files),
                 "project_id bigint, repository_id int, qda_files bigint, primary_files bigint, "
                 "other_files bigint, qda_succeeded bigint, qda_types array<string>")


def license_counts(spark, root):
    t = _t(spark, root)
    return _cast(RP.license_counts(t.licenses, t.projects), "license string, projects bigint, rows bigint")


def keyword_counts(spark, root):
    return _cast(RP.keyword_counts(_t(spark, root).keywords), "keyword string, projects bigint, rows bigint")


def author_counts(spark, root):
    return _cast(RP.author_counts(_t(spark, root).person_role), "name string, projects bigint")


def open_access_share(spark, root):
    t = _t(spark, root)
    return _cast(RP.open_access_share(t.projects, t.licenses),
                 "repository_id int, projects bigint, open_projects bigint, share double")


def license_normalize(spark, root):
    """Canonical names of every distinct licence text of the catalog and of the search items."""
    t = _t(spark, root)
    a = t.licenses.select(F.col("license").alias("license_raw"))
    items = D.parse_items(SR.landed_items(t.responses)).select(D.item_license().alias("license_raw"))
    texts = a.unionByName(items).filter(F.col("license_raw").isNotNull()).distinct()
    return texts.select("license_raw", normalize_license(F.col("license_raw")).alias("license_norm"))


# ---------------------------------------------------------------- downloads

def attempt_verdict(spark, root):
    return _cast(DL.attempt_verdict(_t(spark, root).download_attempts),
                 "file_id bigint, run_id bigint, attempt int, verdict string")


def retry_backoff(spark, root):
    v = DL.attempt_verdict(_t(spark, root).download_attempts)
    return _cast(DL.retry_backoff(v), "file_id bigint, run_id bigint, attempt int, wait_seconds bigint")


def download_outcome(spark, root):
    return _cast(H.download_outcomes(_t(spark, root).download_attempts),
                 "file_id bigint, run_id bigint, status string, attempts_used int")


def retry_queue(spark, root):
    v = DL.attempt_verdict(_t(spark, root).download_attempts)
    return _cast(DL.retry_queue(v), "file_id bigint, run_id bigint, next_attempt int, wait_seconds bigint, "
                                    "retry_at timestamp")


def download_status_by_source(spark, root):
    o = H.download_outcomes(_t(spark, root).download_attempts)
    return _cast(RP.download_status_by_source(o), "source string, status string, files bigint, share double")


def login_wall_report(spark, root):
    v = DL.attempt_verdict(_t(spark, root).download_attempts)
    return _cast(RP.login_wall_report(v), "source string, host string, attempts bigint, files bigint")


def oversized_files(spark, root):
    v = DL.attempt_verdict(_t(spark, root).download_attempts)
    return _cast(RP.oversized_files(v, DL.download_outcome(v)),
                 "file_id bigint, run_id bigint, max_declared bigint, max_received bigint, status string")


def payload_sniff(spark, root):
    t = _t(spark, root)
    return DL.payload_sniff(t.stored_payloads, t.download_attempts)


def storage_path(spark, root):
    t = _t(spark, root)
    return DL.catalog_paths(t.files, t.projects, t.repositories).select(F.col("id").alias("file_id"), "path")


def project_file_manifest(spark, root):
    """Ordered manifest of each project's files, ranked by their place in the order of projects and file ids."""
    t = _t(spark, root)
    p = DL.catalog_paths(t.files, t.projects, t.repositories)
    ranked = C.surrogate_ids(p, ["project_id", "id"], None, "_g")
    first = ranked.groupBy("project_id").agg(F.min("_g").alias("_f"))
    out = ranked.join(first, "project_id").withColumn("file_rank", (F.col("_g") - F.col("_f") + 1).cast("int"))
    return out.select("project_id", "id", "file_rank", "file_name", "file_type", "status", "path")


def pending_files(spark, root):
    t = _t(spark, root)
    return DL.pending_files(t.files, t.projects)


def already_stored_skip(spark, root):
    t = _t(spark, root)
    pending = DL.pending_files(t.files, t.projects)
    paths = DL.catalog_paths(t.files, t.projects, t.repositories).select("id", "path")
    return DL.already_stored_skip(pending, paths, t.stored_payloads)


def file_status_merge(spark, root):
    """Files with their latest logged status, written as a new files snapshot and read back."""
    t = _t(spark, root)
    merged = DL.file_status_merge(t.files, t.status_updates)
    out = scratch_path(spark, "file_status_merge")
    merged.write.parquet(out)
    return _cast(spark.read.parquet(out), "id bigint, project_id bigint, file_name string, file_type string, "
                                          "status string, run_id bigint")


def resume_pending_downloads(spark, root):
    """Files still to fetch after a stopped run; the queue and a held-files status snapshot are written."""
    t = _t(spark, root)
    merged = DL.file_status_merge(t.files, t.status_updates)
    pending = DL.pending_files(merged, t.projects)
    paths = DL.catalog_paths(merged, t.projects, t.repositories).select("id", "path")
    skip = DL.already_stored_skip(pending, paths, t.stored_payloads)
    out = scratch_path(spark, "resume_pending_downloads")
    skip.write.partitionBy("status").parquet(out)
    stored = spark.read.schema(skip.schema).parquet(out)
    held = stored.filter(F.col("status") == vocab.SUCCEEDED)
    queue = stored.filter(F.col("status") == vocab.QUEUED)
    snapshot = merged.join(held.select(F.col("file_id").alias("id"), F.lit(True).alias("_held")), "id", "left") \
        .withColumn("status", F.when(F.col("_held"), F.lit(vocab.SUCCEEDED)).otherwise(F.col("status"))).drop("_held")
    snapshot.write.parquet(out + "_files")
    cur = merged.select(F.col("id").alias("file_id"), "project_id", F.col("status").alias("cur"))
    return _cast(queue.join(cur, "file_id").select(F.col("file_id").alias("id"), "project_id",
                                                   F.col("cur").alias("status"), "path"),
                 "id bigint, project_id bigint, status string, path string")


def storage_usage(spark, root):
    return RP.storage_usage(_t(spark, root).stored_payloads)


def stored_payload_audit(spark, root):
    return RP.stored_payload_audit(_t(spark, root).stored_payloads)


def download_files(spark, root):
    """The download step of every pending file: results, stored payloads and a merged files snapshot."""
    t = _t(spark, root)
    return H.run_download_step(t.download_attempts, t.files, t.projects, t.repositories, t.stored_payloads,
                               scratch_path(spark, "download_files"))


def download_files_snapshot(spark, root):
    """The files table after the download step, read from the snapshot that the step writes."""
    t, out = _t(spark, root), scratch_path(spark, "download_files_snapshot")
    H.run_download_step(t.download_attempts, t.files, t.projects, t.repositories, t.stored_payloads, out)
    return spark.read.parquet(f"{out}/files").select("id", "project_id", "file_name", "file_type", "status", "run_id")


def duplicate_content_report(spark, root):
    return _cast(FE.duplicate_content_report(_t(spark, root).file_responses),
                 "sha256 string, bytes bigint, files bigint, names array<string>, wasted_bytes bigint")


def payload_sink(spark, root):
    """Store the held bytes of succeeded attempts under their storage path; returns what was stored.

    Files that the catalog can't place (no project or repository) have no path and aren't stored.
    """
    t = _t(spark, root)
    v = DL.attempt_verdict(t.download_attempts)
    o = DL.download_outcome(v)
    heads = v.filter(F.col("verdict") == vocab.SUCCEEDED).select("file_id", "run_id", "attempt",
                                                                  F.col("head").alias("content"), "received_bytes")
    ok = o.filter(F.col("status") == vocab.SUCCEEDED).join(
        heads.withColumnRenamed("attempt", "attempts_used"), ["file_id", "run_id", "attempts_used"])
    paths = DL.catalog_paths(t.files, t.projects, t.repositories).select(F.col("id").alias("file_id"), "path")
    ok = ok.join(paths, "file_id")
    out = scratch_path(spark, "payload_sink")
    SK.payload_sink(ok, out)
    return spark.read.schema(SK.PAYLOAD_SCHEMA).parquet(out)


# ---------------------------------------------------------------- sinks

def catalog_append(spark, root):
    """Append the catalog tables once to an empty target and report the rows read back per table."""
    t = _t(spark, root)
    tables = {n: getattr(t, n) for n in vocab.CATALOG_TABLES}
    target = scratch_path(spark, "catalog_append")
    SK.catalog_append(tables, target)
    rows = [(n, SK.read_catalog(spark, target, n).count()) for n in vocab.CATALOG_TABLES]
    return spark.createDataFrame(rows, "table_name string, rows bigint")


def csv_export(spark, root):
    """Export the five tables as CSV under a fresh folder and report rows written per table."""
    t = _t(spark, root)
    tables = {n: getattr(t, n) for n in vocab.CATALOG_TABLES}
    written = SK.csv_export(tables, scratch_path(spark, "csv_export"))
    return spark.createDataFrame(list(written.items()), "table_name string, rows bigint")


# ---------------------------------------------------------------- streams

def _stream_paths(spark, name):
    base = scratch_path(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def harvested_projects_by_repository(spark, root):
    """Projects per repository of a fresh harvest of both sources: landed pages to catalog to report."""
    t = _t(spark, root)
    tabs = H.harvest_catalog(t.responses, t.repositories, _stored_catalog(t))
    return _cast(RP.projects_by_repository(tabs["projects"]), "repository_url string, projects bigint")


# ---------------------------------------------------------------- studies and times

def cross_source_match(spark, root):
    """Studies that two repositories hold, found by their titles."""
    t = _t(spark, root)
    return _cast(ST.cross_source_match(t.projects, t.person_role, t.repositories),
                 "id_a bigint, id_b bigint, similarity double, shared_authors bigint")


def project_search(spark, root):
    """The ten best studies of the catalog for every search term of the harvest."""
    t = _t(spark, root)
    return _cast(ST.project_search(t.projects, t.keywords, t.responses.select(F.col("keyword").alias("query"))),
                 "query string, rank int, project_id bigint, score double")


def status_as_of(spark, root):
    """Each file's status at the moment of every download attempt."""
    t = _t(spark, root)
    return _cast(TL.status_as_of(t.download_attempts, t.status_updates, t.files),
                 "file_id bigint, run_id bigint, attempt int, seq bigint, status string, needed boolean")


def host_outages(spark, root):
    """Periods in which a host kept failing, over metadata requests and downloads."""
    t = _t(spark, root)
    requests = TL.requests_of_hosts(t.responses, t.download_attempts, t.file_responses)
    return _cast(TL.host_outages(requests), "host string, started_at timestamp, ended_at timestamp, failures bigint")


# ---------------------------------------------------------------- networks, summaries and payload parts

def keyword_sets(spark, root):
    """Themes that are studied together: sets of keywords that many current studies share."""
    t = _t(spark, root)
    return _cast(N.keyword_sets(t.keywords, t.projects), "keywords array<string>, studies bigint, lift double")


def author_rank(spark, root):
    """Authors by how central they are among the studies they wrote together."""
    t = _t(spark, root)
    return _cast(N.author_rank(t.person_role, t.projects), "name string, rank double")


def catalog_sketches(spark, root):
    """Distinct authors and keywords per run and up to it, from stored summaries of single runs."""
    t, path = _t(spark, root), scratch_path(spark, "catalog_sketches")
    SU.add_runs(t.person_role, t.keywords, path)
    return _cast(SU.distinct_so_far(SU.stored_summaries(spark, path)),
                 "run_id bigint, authors bigint, keywords bigint, authors_so_far bigint, keywords_so_far bigint")


def shared_payload_parts(spark, root):
    """The parts of all downloaded contents, each stored once, and how many contents have them."""
    return _cast(PA.store_parts(_t(spark, root).file_responses, scratch_path(spark, "shared_payload_parts")),
                 "sha256 string, part_no int, start bigint, bytes bigint, part_sha256 string, contents bigint")


def archive_unpack(spark, root):
    """The members of all downloaded archives, unpacked."""
    return _cast(AR.archive_unpack(_t(spark, root).file_responses, scratch_path(spark, "archive_unpack")),
                 "file_url string, file_name string, member_pos int, member_name string, bytes bigint, sha256 string, file_type string, file_class string")


def withdraw_studies(spark, root):
    """Studies that the OAI repository has deleted, taken out of the catalog."""
    t = _t(spark, root)
    return _cast(W.withdraw_studies(t.responses, _stored_catalog(t), t.repositories, t.stored_payloads, scratch_path(spark, "withdraw_studies")),
                 "project_id bigint, study_number string, run_id bigint, files bigint, payloads bigint")
