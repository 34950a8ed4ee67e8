"""Entry points that run each raw crawl job against a data directory with default parameters.

Jobs that write tables use `out_dir` (a scratch directory by default) and return the written data.
"""

from pyspark.sql import DataFrame, SparkSession

from tilltune.plans.crawls import (
    archive,
    assembly,
    census,
    chains,
    etl,
    faults,
    health,
    pages,
    refresh,
)
from tilltune.plans.playlists.documents import flatten_documents, item_count
from tilltune.plans.playlists.records import union_record_tables
from tilltune.sources.scratch import materialize, resolve_output_folder
from tilltune.sources.store import open_store
from tilltune.sources.tables import DataFolder


def playlist_etl(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the default category's six tables as gzip CSV and return their union."""
    data = DataFolder(spark, data_dir)
    return union_record_tables(
        etl.playlist_etl(
            data.crawl_runs, data.responses, resolve_output_folder(spark, out_dir)
        )
    )


def playlist_etl_all_categories(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load all categories and return the row counts per category and table."""
    data = DataFolder(spark, data_dir)
    return etl.load_categories(
        data.crawl_runs, data.responses, resolve_output_folder(spark, out_dir)
    )


def crawl_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fault types that prevent each crawl from being loaded."""
    return faults.crawl_faults(_find_faults(DataFolder(spark, data_dir)))


def crawl_fault_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fault with its request and the outcome of that request's last attempt."""
    data = DataFolder(spark, data_dir)
    return faults.explain_faults(materialize(_find_faults(data)), data.responses)


def playlist_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the default category's listing entries with their complete playlists as nested records."""
    return assembly.extract_playlists(
        DataFolder(spark, data_dir).responses, resolve_output_folder(spark, out_dir)
    )


def crawl_archive_additions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the archive additions from valid raw crawls and return the new documents with their item counts."""
    data = DataFolder(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    _, new_docs = archive.write_archive_additions(
        data.crawl_runs, data.responses, data.listings, data.documents, folder
    )
    return (
        flatten_documents(new_docs).withColumn("item_count", item_count()).drop("items")
    )


def listing_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one numbered row per listing entry."""
    listing_pages = pages.scan_category_pages(DataFolder(spark, data_dir).responses)
    return assembly.listing_entries(materialize(listing_pages))


def stitch_item_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each playlist's items across all its pages, in order."""
    playlist_pages = pages.scan_playlist_pages(
        DataFolder(spark, data_dir).responses, pages.ITEM_TITLES_SCHEMA
    )
    return assembly.stitch_item_pages(materialize(playlist_pages))


def missing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cursors whose target page is missing."""
    return chains.find_missing_pages(
        materialize(pages.scan_page_metadata(DataFolder(spark, data_dir).responses))
    )


def page_chain_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where the pagination chain of each listing and playlist ends."""
    return chains.traverse_page_chains(
        materialize(pages.scan_page_metadata(DataFolder(spark, data_dir).responses))
    )


def error_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed responses with their error messages."""
    return health.error_responses(DataFolder(spark, data_dir).responses)


def request_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each failed request succeeded on retry and how long recovery took."""
    return health.request_retry_outcomes(DataFolder(spark, data_dir).responses)


def retry_work_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests to retry for incomplete crawls, with their earliest retry times."""
    data = DataFolder(spark, data_dir)
    return health.retry_work_list(materialize(_find_faults(data)), data.responses)


def throttling_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fraction of throttled calls by request rate."""
    return health.throttling_by_load(DataFolder(spark, data_dir).responses)


def rate_limit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each crawl's compliance with the per-endpoint rate limit."""
    return health.rate_limit_audit(DataFolder(spark, data_dir).responses)


def response_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field in the raw response bodies, reporting its types and first occurrence."""
    return census.profile_response_fields(DataFolder(spark, data_dir).responses)


def playlists_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify listed playlists as new, unchanged or needing a refetch."""
    data = DataFolder(spark, data_dir)
    return refresh.playlists_to_refetch(data.responses, data.documents)


def playlist_tracks_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the latest crawls into the archived playlists and return the resulting items."""
    data = DataFolder(spark, data_dir)
    store = open_store(spark, out_dir)
    refresh.seed_playlists(store, data.documents)
    refresh.merge_fetches(store, data.responses)
    return store.read("tracks")


def _find_faults(data: DataFolder) -> DataFrame:
    stored = pages.store_pages(
        data.responses, pages.ENTRY_IDS_SCHEMA, pages.ITEM_VERSIONS_SCHEMA
    )
    return faults.find_faults(data.crawl_runs, stored.pages)
