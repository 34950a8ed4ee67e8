"""The individual steps from raw responses to listings and playlists, each as a query over a data folder.

Use these to inspect the intermediate rows at each parsing stage when debugging a crawl.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tilltune.functions import strict_json
from tilltune.plans.crawls import assembly, chains, pages
from tilltune.sources import schemas
from tilltune.sources.tables import DataFolder

_METADATA_COLUMNS = (
    "crawl_id",
    "resource_id",
    "page_offset",
    "response_id",
    "size",
    "next",
)


def json_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the follower count from each raw `playlist` endpoint response; null if absent."""
    responses = DataFolder(spark, data_dir).responses.filter(
        pages.from_endpoint(pages.PLAYLIST)
    )
    followers = strict_json.json_extract(
        col("body"), f"STRUCT<followers: {schemas.FOLLOWERS}>", "followers", "total"
    )
    return responses.select("response_id", "resource_id", followers.alias("followers"))


def scan_category_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing pages of the default category."""
    responses = DataFolder(spark, data_dir).responses
    return pages.scan_category_pages(responses, assembly.DEFAULT_CATEGORY).select(
        *_METADATA_COLUMNS
    )


def scan_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of every playlist, with its snapshot id and follower count."""
    responses = DataFolder(spark, data_dir).responses.filter(
        pages.from_endpoint(pages.PLAYLIST)
    )
    return pages.scan_pages(responses, item=pages.ITEM_MINIMAL_SCHEMA).select(
        *_METADATA_COLUMNS, "snapshot_id", "followers"
    )


def scan_item_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the continuation pages of every playlist."""
    responses = DataFolder(spark, data_dir).responses.filter(
        pages.from_endpoint(pages.ITEMS)
    )
    return pages.scan_page_metadata(responses).select(*_METADATA_COLUMNS)


def filter_has_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages that have a `next` URL."""
    page_metadata = pages.scan_page_metadata(DataFolder(spark, data_dir).responses)
    return chains.filter_has_next(page_metadata).select("endpoint", *_METADATA_COLUMNS)


def page_cursor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the offset and limit from each page's `next` URL; null if either cannot be parsed."""
    page_metadata = pages.scan_page_metadata(DataFolder(spark, data_dir).responses)
    cursors = chains.filter_has_next(page_metadata).select(
        "response_id", "next", "cursor.*"
    )
    return cursors.toDF("response_id", "next", "next_offset", "next_limit")


def concat_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of all listing pages, each with its page offset and index within the page."""
    listing = pages.scan_category_pages(
        DataFolder(spark, data_dir).responses, entry=pages.ENTRY_IDS_SCHEMA
    )
    return assembly.concat_pages(listing).select(
        "crawl_id",
        "resource_id",
        "page_offset",
        "entry_index",
        col("entry.id").alias("playlist_id"),
    )


def join_playlist_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each listing entry to the snapshot id and follower count fetched in the same crawl."""
    details = scan_playlists(spark, data_dir).filter(col("page_offset") == 0)
    details = details.select(
        "crawl_id", col("resource_id").alias("playlist_id"), "snapshot_id", "followers"
    )
    return assembly.join_playlist_details(concat_pages(spark, data_dir), details)
