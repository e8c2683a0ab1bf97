"""Resumable end-to-end pipeline from captured result pages to the published catalogue."""

import logging
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from placemill.plans import catalogue
from placemill.plans.downloads import collector_walks, store_collected_pages
from placemill.plans.listing import numbered_links, store_url_lists
from placemill.settings import DEFAULT_LIMITS, DEFAULT_SITE, Site, WalkLimits
from placemill.sources.scratch import staging_scope
from placemill.sources.store import Commit, get_job_store
from placemill.sources.tables import check_schemas, fingerprint_tables, read_table

log = logging.getLogger(__name__)


def crawl_to_catalogue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    site: Site = DEFAULT_SITE,
    limits: WalkLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Collect the links, store the pages and build the catalogue, resuming if interrupted.

    Each stage is one commit, tagged with a fingerprint of the settings and inputs used by it and
    all earlier stages. A restart skips stages whose fingerprint matches and fully reruns the rest.
    """
    tables = "crawls", "listing_pages", "fetch_log"
    check_schemas(spark, data_dir, *tables)
    table_fingerprints = fingerprint_tables(spark, data_dir, *tables)
    store = get_job_store(spark, out_dir, "crawl_to_catalogue")

    def collect_links(commit: Commit) -> None:
        store_url_lists(commit, collector_walks(spark, data_dir, site, limits))

    def store_pages(commit: Commit) -> None:
        links = numbered_links(store.read("walked_pages"))
        store_collected_pages(
            commit, links, read_table(spark, data_dir, "fetch_log"), site
        )

    def build_table(commit: Commit) -> None:
        parsed, report = catalogue.stage_with_report(
            catalogue.parse_numbered_files(store.read("page_files"), site),
            catalogue.catalogue_defaults(site),
            *catalogue.CATALOGUE_MEASURES,
        )
        catalogue.store_table(commit, "catalogue", parsed)
        commit.report |= report

    stages = [
        (collect_links, ["crawls", "listing_pages"]),
        (store_pages, ["fetch_log"]),
        (build_table, []),
    ]
    fingerprint = sha256(repr((site, limits)).encode())
    finished_stages: dict[str, str] = {}
    for run_stage, input_tables in stages:
        for name in input_tables:
            fingerprint.update(table_fingerprints[name].encode())
        finished_stages[run_stage.__name__] = fingerprint.hexdigest()
        if finished_stages.items() <= store.report.get("finished_stages", {}).items():
            log.info("stage %s is already finished", run_stage.__name__)
            continue
        with staging_scope(spark), store.commit() as commit:
            run_stage(commit)
            commit.report["finished_stages"] = dict(finished_stages)
    return store.read("catalogue")
