"""Completeness and consistency checks that a crawl must pass before it is loaded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    inline,
    lit,
    struct,
    transform,
    when,
)

from tilltune.operators.joins import semi_join, keyed_join
from tilltune.operators.keys import latest_per_key
from tilltune.plans.crawls.chains import is_first_page, with_next_request
from tilltune.plans.crawls.pages import (
    CATEGORY,
    ITEMS,
    PLAYLIST,
    REQUEST_KEY,
    from_endpoint,
    validate_responses,
)
from tilltune.plans.playlists.documents import TRACK_ATTRIBUTES, explode_items

# Faults that can be resolved by refetching.
MISSING_DATA_FAULTS = ("no_listing", "missing_page", "missing_playlist")


def find_faults(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Return one row per validation fault. `pages` is scanned repeatedly, so it should be materialized.

    `endpoint`, `resource_id` and `page_offset` identify the request whose page is missing or invalid.
    `response_id` is the page where the fault was detected, and `track_id` is the conflicting track.

    - `no_listing`: the first page of the category's listing is missing.
    - `missing_page`: a cursor points to a missing page, or is invalid, in which case the offset is null.
    - `stray_page`: no valid cursor points to this continuation page.
    - `null_entry`: this listing page has an entry without an id.
    - `missing_playlist`: a listed playlist was not fetched.
    - `track_conflict`: this page is the first to contain one of a track's conflicting versions.
    """
    return semi_join(
        _find_completeness_faults(runs, pages).unionByName(
            _find_track_conflicts(pages)
        ),
        runs,
        ["crawl_id"],
    ).distinct()


def crawl_faults(faults: DataFrame) -> DataFrame:
    """Return the distinct fault types per crawl from the output of `find_faults`."""
    return faults.select("crawl_id", "fault").distinct()


def explain_faults(faults: DataFrame, responses: DataFrame) -> DataFrame:
    """Enrich each `find_faults` row with the id and verdict of the latest response to its request.

    This distinguishes requests with no response from those with a failed or malformed one.
    """
    attempts = validate_responses(semi_join(responses, faults, REQUEST_KEY)).select(
        *REQUEST_KEY,
        col("response_id").alias("last_attempt_id"),
        col("verdict").alias("last_verdict")
    )
    return keyed_join(
        faults,
        latest_per_key(attempts, REQUEST_KEY, ["last_attempt_id"]),
        REQUEST_KEY,
        "left",
    )


def _find_completeness_faults(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Find all completeness faults with one anti join of required keys against available keys.

    Runs, cursors and listing entries each require a page, and a continuation page requires a cursor.
    Invalid cursors and entries get a null offset or key, so they never match.
    """
    current_request = _request_struct(*REQUEST_KEY[1:])
    next_request = _request_struct("wanted_endpoint", "resource_id", "wanted_offset")

    def require(fault: str, request: Column, key: Column) -> Column:
        return struct(
            lit(fault).alias("fault"), request.alias("request"), key.alias("key")
        )

    def page_key(request: Column) -> Column:
        return request.withField("is_cursor", lit(False))

    def cursor_key(request: Column) -> Column:
        return request.withField("is_cursor", lit(True))

    def require_playlist(playlist_id: Column) -> Column:
        playlist_request = _request_struct(lit(PLAYLIST), playlist_id, lit(0))
        null_entry = require("null_entry", current_request, lit(None))
        return when(playlist_id.isNull(), null_entry).otherwise(
            require("missing_playlist", playlist_request, page_key(playlist_request))
        )

    listing_request = _request_struct(lit(CATEGORY), "category_id", lit(0))
    page_requirements = array(
        when(
            col("next").isNotNull(),
            require("missing_page", next_request, page_key(next_request)),
        ),
        when(
            ~is_first_page(),
            require("stray_page", current_request, cursor_key(current_request)),
        ),
    )
    entry_requirements = transform(
        coalesce(array_distinct("entries.id"), array()), require_playlist
    )
    pages = with_next_request(pages)
    requirements = (
        pages.select(
            "crawl_id",
            "response_id",
            inline(concat(page_requirements, entry_requirements)),
        )
        .dropna(subset="fault")
        .unionByName(
            runs.select(
                "crawl_id",
                inline(
                    array(
                        require(
                            "no_listing", listing_request, page_key(listing_request)
                        )
                    )
                ),
            ),
            True,
        )
    )
    # A playlist counts as fetched regardless of its page offset.
    fetched_request = current_request.withField(
        "page_offset", when(from_endpoint(PLAYLIST), 0).otherwise(col("page_offset"))
    )
    available_keys = pages.select(
        "crawl_id",
        explode(array(page_key(fetched_request), cursor_key(next_request))).alias(
            "key"
        ),
    )
    unmatched = requirements.join(
        available_keys.filter(col("key.page_offset").isNotNull()),
        ["crawl_id", "key"],
        "left_anti",
    )
    return unmatched.select(
        "crawl_id",
        "fault",
        "request.*",
        "response_id",
        lit(None).cast("string").alias("track_id"),
    )


def _find_track_conflicts(pages: DataFrame) -> DataFrame:
    """Find tracks with conflicting attributes within a crawl.

    An empty first page counts as a null track, since it would be loaded as one.
    """
    item_pages = pages.filter(
        from_endpoint(PLAYLIST) | (from_endpoint(ITEMS) & (col("size") > 0))
    )
    track_key = ["crawl_id", "track_id"]
    versions = (
        explode_items(item_pages, "track_id", *TRACK_ATTRIBUTES)
        .groupBy(*track_key, *TRACK_ATTRIBUTES)
        .agg(F.min("response_id").alias("response_id"))
    )
    # Count `response_id` instead of rows so both uses of `versions` share one shuffle.
    conflicting = (
        versions.groupBy(*track_key)
        .agg(count("response_id").alias("versions"))
        .filter(col("versions") > 1)
    )
    return (
        keyed_join(versions, conflicting, track_key)
        .select("response_id", "track_id", lit("track_conflict").alias("fault"))
        .join(pages.select("response_id", *REQUEST_KEY), "response_id")
    )


def _request_struct(*cols: Column | str) -> Column:
    """Build a request struct from an endpoint, a resource id and a page offset."""
    return struct(*cols).cast(
        "struct<endpoint: string, resource_id: string, page_offset: int>"
    )
