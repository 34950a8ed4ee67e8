"""Pagination checks that link each page to the next by joining on its cursor."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, struct, when

from tilltune.operators.graph import follow_links
from tilltune.operators.joins import keyed_join, anti_join
from tilltune.plans.crawls.pages import (
    CATEGORY,
    ITEMS,
    PLAYLIST,
    REQUEST_KEY,
    from_endpoint,
)
from tilltune.sources.scratch import materialize

_FETCH_KEY = ("crawl_id", "resource_id")
_NEXT_REQUEST_KEY = ("crawl_id", "wanted_endpoint", "resource_id", "wanted_offset")
_CHAIN_KEY = (*_FETCH_KEY, "wanted_endpoint")


def filter_has_next(pages: DataFrame) -> DataFrame:
    """Return the pages that have a `next` URL."""
    return pages.filter(col("next").isNotNull())


def with_next_request(pages: DataFrame) -> DataFrame:
    """Add `wanted_endpoint`, `wanted_offset` and `wanted_limit` for the request each cursor points to.

    The offset and limit are null unless the cursor is valid, meaning it parses and points forward.
    """
    is_valid_cursor = col("cursor.offset") > col("page_offset")
    return pages.withColumns(
        {
            "wanted_endpoint": when(from_endpoint(CATEGORY), CATEGORY).otherwise(ITEMS),
            "wanted_offset": when(is_valid_cursor, col("cursor.offset")),
            "wanted_limit": when(is_valid_cursor, col("cursor.limit")),
        }
    )


def find_missing_pages(pages: DataFrame) -> DataFrame:
    """Return the refetch list: one row per page whose cursor is invalid or points to a missing page."""
    fetched_keys = pages.select(*REQUEST_KEY).toDF(*_NEXT_REQUEST_KEY)
    return (
        with_next_request(filter_has_next(pages))
        .join(fetched_keys, list(_NEXT_REQUEST_KEY), "left_anti")
        .select(
            "response_id",
            *_FETCH_KEY,
            "wanted_endpoint",
            "wanted_offset",
            "wanted_limit"
        )
    )


def find_orphan_pages(pages: DataFrame) -> DataFrame:
    """Return the pages that no valid cursor points to, excluding first pages."""
    referenced_keys = (
        with_next_request(filter_has_next(pages))
        .select(*_NEXT_REQUEST_KEY)
        .toDF(*REQUEST_KEY)
    )
    return anti_join(pages.filter(~is_first_page()), referenced_keys, REQUEST_KEY)


def is_first_page() -> Column:
    """Return a predicate matching the first page of a listing or playlist."""
    return from_endpoint(CATEGORY, PLAYLIST) & (col("page_offset") == 0)


def playlist_completion(pages: DataFrame) -> DataFrame:
    """Count the pages and items fetched so far per crawl and playlist, and flag complete playlists."""
    pages = pages.filter(from_endpoint(PLAYLIST, ITEMS))
    dangling_cursors = find_missing_pages(pages).select(
        "response_id", lit(True).alias("dangles")
    )
    return (
        pages.join(dangling_cursors, "response_id", "left")
        .groupBy("crawl_id", col("resource_id").alias("playlist_id"))
        .agg(
            count("*").alias("pages"),
            F.sum("size").alias("item_count"),
            F.max("fetched_at").alias("last_fetched_at"),
            (bool_or(is_first_page()) & (count("dangles") == 0)).alias("is_complete"),
        )
    )


def traverse_page_chains(pages: DataFrame) -> DataFrame:
    """Follow the cursors from each first page, including backward ones, and report where and why each chain ends.

    The `outcome` is 'complete', 'bad_cursor', 'missing' or 'loop'.
    """
    # A cursor cannot point to a negative offset or to the `playlist` endpoint.
    is_reachable = is_first_page() | (
        ~from_endpoint(PLAYLIST) & (col("page_offset") >= 0)
    )
    pages = with_next_request(pages.filter(is_reachable))
    last_page = F.max(struct("step", "page_offset", "next", "cursor")).alias("last")
    chains = (
        _visited_pages(pages)
        .groupBy(*_CHAIN_KEY)
        .agg(count("*").alias("pages"), F.sum("size").alias("item_count"), last_page)
        .withColumn("wanted_offset", col("last.cursor.offset"))
    )
    fetched_keys = pages.select(*REQUEST_KEY, lit(True)).toDF(
        *_NEXT_REQUEST_KEY, "has_landed"
    )
    outcome = (
        when(col("last.next").isNull(), "complete")
        .when(col("last.cursor").isNull(), "bad_cursor")
        .when(col("has_landed"), "loop")
        .otherwise("missing")
    )
    return chains.join(fetched_keys, list(_NEXT_REQUEST_KEY), "left").select(
        "crawl_id",
        when(col("wanted_endpoint") == CATEGORY, CATEGORY)
        .otherwise(PLAYLIST)
        .alias("endpoint"),
        "resource_id",
        outcome.alias("outcome"),
        "pages",
        "item_count",
        col("last.page_offset").alias("last_offset"),
    )


def _visited_pages(pages: DataFrame) -> DataFrame:
    """Return the pages visited in each chain. Sort by `step` (nulls first), then `page_offset`, for traversal order.

    Before a chain's first orphan page, every page is referenced by one at a lower offset. Each page has
    only one cursor, so the traversal must visit them all in order. This resolves nearly all chains without
    iteration. Only chains that then jump to or past the first orphan are traversed iteratively.
    """
    first_orphans = (
        find_orphan_pages(pages)
        .groupBy(*_CHAIN_KEY)
        .agg(F.min("page_offset").alias("first_stray"))
    )
    pages = keyed_join(
        pages, materialize(first_orphans), _CHAIN_KEY, "left"
    ).withColumns(
        {
            "node": struct(*_CHAIN_KEY, col("page_offset").alias("offset")),
            "target": struct(*_CHAIN_KEY, "cursor.offset"),
        }
    )
    is_sequential = is_first_page() | coalesce(
        col("page_offset") < col("first_stray"), lit(True)
    )
    head = pages.filter(is_sequential)
    tail = materialize(pages.filter(~is_sequential))
    start_nodes = head.filter(col("cursor.offset") >= col("first_stray")).select(
        col("target").alias("node")
    )
    return head.unionByName(
        tail.join(follow_links(tail, start_nodes), "node"), allowMissingColumns=True
    )
