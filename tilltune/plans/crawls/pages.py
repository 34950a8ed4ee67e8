"""Decode and deduplicate raw API responses into pages.

A crawl requests the pages of a category's listing (`category`), each listed playlist with its first
items (`playlist`), and its remaining items (`items`). A request may have several responses. Its
page is the latest valid one: status 200 and a well-formed JSON body that contains the list.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    inline,
    isnull,
    monotonically_increasing_id,
    struct,
    when,
)

from tilltune.functions.strict_json import is_json, json_extract
from tilltune.functions.text import page_cursor
from tilltune.operators.joins import keyed_join
from tilltune.operators.keys import latest_per_key
from tilltune.sources import schemas
from tilltune.sources.scratch import materialize

CATEGORY = "category"
PLAYLIST = "playlist"
ITEMS = "items"
OK, THROTTLED = 200, 429
REQUEST_KEY = ("crawl_id", "endpoint", "resource_id", "page_offset")

# Pruned element schemas for jobs that need only some fields of an entry or item.
ENTRY_IDS_SCHEMA = "STRUCT<id: STRING, snapshot_id: STRING>"
ITEM_IDS_SCHEMA = "STRUCT<added_at: STRING, track: STRUCT<id: STRING>>"
ITEM_MINIMAL_SCHEMA = "STRUCT<added_at: STRING>"
ITEM_TITLES_SCHEMA = (
    "STRUCT<added_at: STRING, track: STRUCT<id: STRING, name: STRING, popularity: INT>>"
)
ITEM_VERSIONS_SCHEMA = """STRUCT<track: STRUCT<
    id: STRING, name: STRING, popularity: INT, uri: STRING, album: STRUCT<album_type: STRING>
>>"""

_METADATA_COLUMNS = (
    *REQUEST_KEY,
    "response_id",
    "fetched_at",
    "size",
    "next",
    "cursor",
)
_CONTENT_COLUMNS = ("snapshot_id", "followers", "entries", "items")


@dataclass(frozen=True)
class StoredPages:
    """Valid responses (`answers`), materialized without a shuffle, and the `answer_id`s of the few `superseded` ones."""

    answers: DataFrame
    superseded: DataFrame

    @property
    def pages(self) -> DataFrame:
        """The same rows as `scan_pages`, each with its `answer_id`."""
        return self.answers.join(self.superseded, "answer_id", "left_anti")


def from_endpoint(*endpoints: str) -> Column:
    """Return a predicate matching responses or pages from any of the given endpoints."""
    return col("endpoint").isin(*endpoints)


def has_failed() -> Column:
    """Return a predicate matching responses that timed out or have an error status."""
    return ~col("status").eqNullSafe(OK)


def decode_responses(
    responses: DataFrame, entry: str = schemas.ENTRY, item: str = schemas.ITEM
) -> DataFrame:
    """Parse each body with its endpoint's schema, and add the parsed fields and a validation `verdict`.

    `entries` holds a listing's entries and `items` a playlist's items; `size` is the length of either. `next`
    is the next page's URL and `cursor` its offset and limit. `snapshot_id` and `followers` come
    from the `playlist` endpoint. A response is valid if its verdict is 'ok'.
    """
    parsed_bodies, derived_cols = _build_decode_columns(entry, item)
    # Use a generator to block predicate pushdown. With a projection, each filter would parse the body again.
    return responses.select("*", inline(array(parsed_bodies))).select(
        *responses.columns, *derived_cols
    )


def latest_pages(
    decoded: DataFrame, columns: Sequence[str] = (*_METADATA_COLUMNS, *_CONTENT_COLUMNS)
) -> DataFrame:
    """Return the valid response with the highest id for each request, without the raw body."""
    return latest_per_key(
        decoded.dropna(subset="size").select(*columns), REQUEST_KEY, ["response_id"]
    )


def scan_pages(
    responses: DataFrame, entry: str = schemas.ENTRY, item: str = schemas.ITEM
) -> DataFrame:
    """Return the pages of all three endpoints, with the columns described in `decode_responses`."""
    return latest_pages(
        decode_responses(responses.filter(col("status") == OK), entry, item)
    )


def store_pages(
    responses: DataFrame, entry: str = schemas.ENTRY, item: str = schemas.ITEM
) -> StoredPages:
    """Materialize the rows of `scan_pages` for reuse. Deduplication uses only ids, so no arrays are sorted or shuffled."""
    valid_responses = decode_responses(
        responses.filter(col("status") == OK), entry, item
    ).dropna(subset="size")
    # Duplicates of a response need distinct surrogate keys. These are nondeterministic, but stable once materialized.
    stored_responses = materialize(
        valid_responses.select(
            *_METADATA_COLUMNS,
            *_CONTENT_COLUMNS,
            monotonically_increasing_id().alias("answer_id"),
        )
    )
    latest_id = F.max(struct("response_id", "answer_id"))["answer_id"].alias("latest")
    duplicate_requests = (
        stored_responses.groupBy(*REQUEST_KEY)
        .agg(latest_id, count("*").alias("answers"))
        .filter(col("answers") > 1)
    )
    superseded = keyed_join(stored_responses, duplicate_requests, REQUEST_KEY).filter(
        col("answer_id") != col("latest")
    )
    return StoredPages(stored_responses, materialize(superseded.select("answer_id")))


def scan_page_metadata(responses: DataFrame) -> DataFrame:
    """Return page metadata, including size and cursor, without the page contents."""
    return latest_pages(
        validate_responses(responses.filter(col("status") == OK)), _METADATA_COLUMNS
    )


def validate_responses(responses: DataFrame) -> DataFrame:
    """Run `decode_responses` with minimal schemas, for jobs that need only the verdict, size or cursor."""
    return decode_responses(responses, ENTRY_IDS_SCHEMA, ITEM_MINIMAL_SCHEMA)


def scan_category_pages(
    responses: DataFrame, category_id: str | None = None, entry: str = schemas.ENTRY
) -> DataFrame:
    """Return the listing pages of one category, or of all categories by default."""
    listing_responses = responses.filter(from_endpoint(CATEGORY))
    if category_id is not None:
        listing_responses = listing_responses.filter(col("resource_id") == category_id)
    return scan_pages(listing_responses, entry=entry)


def scan_playlist_pages(responses: DataFrame, item: str = schemas.ITEM) -> DataFrame:
    """Return the first and continuation pages of all playlists."""
    return scan_pages(responses.filter(from_endpoint(PLAYLIST, ITEMS)), item=item)


@cache
def _build_decode_columns(entry: str, item: str) -> tuple[Column, tuple[Column, ...]]:
    """Build a struct with one parsed-body field per endpoint, and the columns derived from those fields."""
    endpoint_schemas = {
        CATEGORY: schemas.build_category_schema(entry),
        PLAYLIST: schemas.build_playlist_schema(item),
        ITEMS: schemas.build_page_schema(item),
    }
    body, failed = col("body"), has_failed()
    parsed_bodies = [
        when(from_endpoint(endpoint) & ~failed, json_extract(body, schema)).alias(
            f"_{endpoint}"
        )
        for endpoint, schema in endpoint_schemas.items()
    ]
    entries = col("_category.playlists.items")
    items = coalesce("_playlist.tracks.items", "_items.items")
    size = coalesce(array_size(entries), array_size(items))
    next_url = coalesce(
        "_category.playlists.next", "_playlist.tracks.next", "_items.next"
    )
    verdict = (
        when(size.isNotNull(), "ok")
        .when(isnull("status"), "no_answer")
        .when(failed, "http_error")
        .when(is_json(body), "no_items")
        .otherwise("bad_json")
    )
    return struct(*parsed_bodies), (
        verdict.alias("verdict"),
        size.alias("size"),
        next_url.alias("next"),
        page_cursor(next_url).alias("cursor"),
        col("_playlist.snapshot_id").alias("snapshot_id"),
        col("_playlist.followers.total").alias("followers"),
        entries.alias("entries"),
        items.alias("items"),
    )
