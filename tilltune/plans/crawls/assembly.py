"""Assemble paginated responses into complete listings and playlists.

Positions are assigned without collecting a list into one row: each page gets a start offset and is
then exploded in place. Only `assemble_documents` collects a whole playlist, as its output is nested.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    flatten,
    posexplode,
    shiftright,
    sort_array,
    struct,
    when,
)

from tilltune.operators.joins import semi_join, keyed_join, anti_join
from tilltune.operators.windows import SlicedWindow
from tilltune.plans.crawls.chains import is_first_page
from tilltune.plans.crawls.pages import (
    CATEGORY,
    ITEMS,
    PLAYLIST,
    from_endpoint,
    scan_category_pages,
    scan_playlist_pages,
)
from tilltune.plans.playlists.documents import item_count, explode_items, item_values
from tilltune.sources.tables import write_parquet

DEFAULT_CATEGORY = "latin"
FETCH_KEY = ("crawl_id", "playlist_id")
LISTING_ORDER = ("resource_id", "page_offset", "entry_index")


def concat_pages(pages: DataFrame) -> DataFrame:
    """Explode listing pages into one row per entry, with the page's columns, `entry_index` and the `entry` struct."""
    listing = pages.filter(from_endpoint(CATEGORY))
    return listing.select(
        "*", posexplode("entries").alias("entry_index", "entry")
    ).drop("entries")


def listing_entries(pages: DataFrame) -> DataFrame:
    """Return every listed playlist with its consecutive 0-based `position` in its crawl's listing."""
    listing = with_first_position(
        pages.filter(from_endpoint(CATEGORY)), ["crawl_id", "resource_id"]
    )
    return concat_pages(listing).select(
        "crawl_id",
        col("resource_id").alias("category_id"),
        (col("first_position") + col("entry_index")).alias("position"),
        col("entry.id").alias("playlist_id"),
        "entry.name",
        "entry.description",
        "entry.snapshot_id",
        col("entry.tracks.total").alias("total_tracks"),
    )


def select_item_pages(pages: DataFrame) -> DataFrame:
    """Return each playlist's non-empty pages, or its first page if it has no items, keyed by `playlist_id`."""
    playlist_pages = _filter_playlist_pages(pages)
    non_empty = playlist_pages.filter(col("size") > 0)
    return non_empty.union(
        anti_join(
            playlist_pages.filter(is_first_page() & (col("size") == 0)),
            non_empty,
            FETCH_KEY,
        )
    )


def first_playlist_pages(pages: DataFrame) -> DataFrame:
    """Return the first page of each playlist, keyed by `playlist_id`."""
    return _filter_playlist_pages(pages).filter(is_first_page())


def stitch_item_pages(pages: DataFrame) -> DataFrame:
    """Return each playlist's items across all pages with a 0-based `position`, or one row of nulls if it is empty.

    Later pages are included even if no cursor points to them, but only if the first page was ingested.
    """
    item_pages = with_first_position(
        semi_join(select_item_pages(pages), first_playlist_pages(pages), FETCH_KEY),
        FETCH_KEY,
    )
    return explode_items(
        item_pages, "added_at", "track_id", "name", "popularity"
    ).select(
        *FETCH_KEY,
        (col("first_position") + col("item_index")).alias("position"),
        "added_at",
        "track_id",
        col("name").alias("track_name"),
        "popularity",
    )


def assemble_documents(pages: DataFrame) -> DataFrame:
    """Return `fetched_at`, `snapshot_id`, `followers` and all `items` per crawl and playlist with a first page."""
    sorted_pages = sort_array(collect_list(struct(page_order(), "items")))
    return (
        _filter_playlist_pages(pages)
        .groupBy(*FETCH_KEY)
        .agg(
            F.max(when(is_first_page(), col("fetched_at"))).alias("fetched_at"),
            F.max("snapshot_id").alias("snapshot_id"),
            F.max("followers").alias("followers"),
            flatten(sorted_pages["items"]).alias("items"),
        )
        .dropna(subset="fetched_at")
    )


def join_playlist_details(entries: DataFrame, details: DataFrame) -> DataFrame:
    """Join listing entries to playlist details from the same crawl. Duplicate entries are preserved."""
    return keyed_join(entries, details, FETCH_KEY)


def extract_playlists(
    responses: DataFrame, out_dir: str, category_id: str = DEFAULT_CATEGORY
) -> DataFrame:
    """Write a category's `listing` and its complete `playlists` as nested Parquet tables.

    Returns one row per entry whose playlist was fetched, read back from those tables. Only the
    responses for listed playlists are parsed. Crawls are not validated.
    """
    entries = concat_pages(scan_category_pages(responses, category_id)).select(
        "crawl_id",
        "page_offset",
        "entry_index",
        col("entry.id").alias("playlist_id"),
        "entry",
    )
    listing = write_parquet(entries, f"{out_dir}/listing")
    listed_playlists = listing.withColumnRenamed("playlist_id", "resource_id")
    pages = scan_playlist_pages(
        semi_join(responses, listed_playlists, ["crawl_id", "resource_id"])
    )
    playlists = write_parquet(assemble_documents(pages), f"{out_dir}/playlists")
    summaries = playlists.select(
        *FETCH_KEY,
        "followers",
        item_count().alias("item_count"),
        array_join(item_values("track_id"), ",").alias("track_ids"),
    )
    return join_playlist_details(listing.drop("entry"), summaries)


def page_order() -> Column:
    """Return the page sort key: a playlist's initial page comes first, then all others by offset."""
    return (
        when(from_endpoint(PLAYLIST), -(2**32))
        .otherwise(col("page_offset"))
        .alias("page_order")
    )


def with_first_position(pages: DataFrame, list_key: Sequence[str]) -> DataFrame:
    """Add `first_position`, the number of elements on the preceding pages of the same list.

    Offsets are distinct 32-bit integers, so slicing on the upper 16 bits caps both pages per slice
    and slices per list at about 65,536, regardless of list length.
    """
    window = SlicedWindow(list_key, ["page_order"])
    sliced = window.cut_at(
        pages.select("*", page_order()), shiftright("page_order", 16)
    )
    summed = window.with_columns(sliced, first_position=col("size"))
    return window.finish(summed).withColumn(
        "first_position", col("first_position") - col("size")
    )


def _filter_playlist_pages(pages: DataFrame) -> DataFrame:
    is_playlist_page = from_endpoint(ITEMS) | (
        from_endpoint(PLAYLIST) & is_first_page()
    )
    return pages.filter(is_playlist_page).withColumnRenamed(
        "resource_id", "playlist_id"
    )
