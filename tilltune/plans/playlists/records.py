"""Normalize playlists into six flat tables.

The same builders handle decoded documents and raw crawl pages. `item_lists` has one row per array of
items, with `playlist_id` and `items`. Every table starts with `group_cols`, which scope deduplication
and row numbering. Passing `order`, the sort columns of `item_lists`, adds a `row_index`.

Null items, tracks and artists are preserved as rows of nulls. The two bridge tables keep duplicates.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tilltune.functions.text import strip_newlines
from tilltune.operators.reports import union_tables
from tilltune.plans.playlists.documents import (
    TRACK_ATTRIBUTES,
    explode_credits,
    first_credit_per_artist,
    explode_items,
    explode_credits_with_index,
    explode_items_with_index,
)

PER_CRAWL = ("crawl_id",)

# Table-specific columns, which follow `group_cols` and the optional `row_index`.
RECORD_SCHEMAS = {
    "category_playlist_records": (
        "id STRING, description STRING, name STRING, snapshot_id STRING, "
        "tracks_url STRING, total_tracks BIGINT"
    ),
    "playlist_records": "id STRING, followers BIGINT",
    "tracks_records": "id STRING, album_type STRING, name STRING, popularity INT, uri STRING",
    "playlist_track_id_records": "playlist_id STRING, playlist_added_at STRING, track_id STRING",
    "track_artist_id_records": "artist_id STRING, track_id STRING",
    "artists_records": "id STRING, name STRING",
}
_UNION_COLUMNS = """
    table_name crawl_id id name description snapshot_id tracks_url total_tracks followers
    playlist_id playlist_added_at track_id artist_id album_type popularity uri
""".split()


def category_playlist_records(
    entries: DataFrame, group_cols: Sequence[str] = PER_CRAWL
) -> DataFrame:
    """Return one row per listing entry, without line feeds in the description. The total is copied, not counted."""
    return entries.select(
        *group_cols,
        "id",
        strip_newlines("description").alias("description"),
        "name",
        "snapshot_id",
        col("tracks.href").alias("tracks_url"),
        col("tracks.total").alias("total_tracks"),
    )


def playlist_records(
    fetches: DataFrame, group_cols: Sequence[str] = PER_CRAWL
) -> DataFrame:
    """Return one row per playlist fetch, with its follower count."""
    return fetches.select(*group_cols, col("playlist_id").alias("id"), "followers")


def tracks_records(
    item_lists: DataFrame, group_cols: Sequence[str] = PER_CRAWL
) -> DataFrame:
    """Return the distinct tracks. An id with conflicting attributes yields several rows, which key checks detect."""
    tracks = explode_items(item_lists, "track_id", *TRACK_ATTRIBUTES)
    return tracks.select(
        *group_cols, col("track_id").alias("id"), *TRACK_ATTRIBUTES
    ).distinct()


def playlist_track_id_records(
    item_lists: DataFrame,
    group_cols: Sequence[str] = PER_CRAWL,
    order: Sequence[str] = (),
) -> DataFrame:
    """Build the playlist-track bridge table: one row per item, with its unparsed `added_at` timestamp."""
    fields = ("added_at", "track_id")
    columns = ["playlist_id", col("added_at").alias("playlist_added_at"), "track_id"]
    if order:
        return explode_items_with_index(item_lists, group_cols, order, *fields).select(
            *group_cols, "row_index", *columns
        )
    return explode_items(item_lists, *fields).select(*group_cols, *columns)


def track_artist_id_records(
    item_lists: DataFrame,
    group_cols: Sequence[str] = PER_CRAWL,
    order: Sequence[str] = (),
) -> DataFrame:
    """Build the track-artist bridge table: one row per item and credited artist."""
    if order:
        return explode_credits_with_index(item_lists, group_cols, order).select(
            *group_cols, "row_index", "artist_id", "track_id"
        )
    return explode_credits(item_lists).select(*group_cols, "artist_id", "track_id")


def artists_records(
    item_lists: DataFrame,
    group_cols: Sequence[str] = PER_CRAWL,
    order: Sequence[str] = (),
) -> DataFrame:
    """Return the distinct artist (id, name) pairs. `row_index` comes from the first credit, so it has gaps."""
    artist_cols = [col("artist_id").alias("id"), col("artist_name").alias("name")]
    if order:
        return first_credit_per_artist(item_lists, group_cols, order).select(
            *group_cols, "row_index", *artist_cols
        )
    return explode_credits(item_lists).select(*group_cols, *artist_cols).distinct()


def union_record_tables(tables: Mapping[str, DataFrame], *extra_cols: str) -> DataFrame:
    """Union the six tables, tagged by `table_name`, keeping all their columns plus `extra_cols`."""
    return union_tables(
        {name: tables[name] for name in RECORD_SCHEMAS}, "table_name"
    ).select(*_UNION_COLUMNS, *extra_cols)


def build_record_tables(
    entries: DataFrame,
    fetches: DataFrame,
    item_lists: DataFrame,
    group_cols: Sequence[str] = PER_CRAWL,
    order: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Build all six tables, keyed by table name."""
    return {
        "category_playlist_records": category_playlist_records(entries, group_cols),
        "playlist_records": playlist_records(fetches, group_cols),
        "tracks_records": tracks_records(item_lists, group_cols),
        "playlist_track_id_records": playlist_track_id_records(
            item_lists, group_cols, order
        ),
        "track_artist_id_records": track_artist_id_records(
            item_lists, group_cols, order
        ),
        "artists_records": artists_records(item_lists, group_cols, order),
    }
