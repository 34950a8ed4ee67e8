"""Unnesting playlist documents into items and artist credits.

`docs` is a table with one nested document per fetch of a playlist. `lists` is any table with an
`items` array, such as `flat_documents` or the pages of a crawl.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    arrays_zip,
    coalesce,
    col,
    exists,
    flatten,
    greatest,
    isnotnull,
    lit,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from tilltune.functions.arrays import distinct_non_null, length
from tilltune.operators.joins import keyed_join
from tilltune.operators.keys import latest_per_key
from tilltune.operators.nested import explode_array
from tilltune.operators.windows import add_start_offsets
from tilltune.sources.scratch import materialize, release

FETCH_ORDER = ("fetched_at", "doc_id")
TRACK_ATTRIBUTES = ("album_type", "name", "popularity", "uri")

# The flat name of each field of an item, and its path inside the item.
_ITEM_FIELDS = {
    "added_at": "added_at",
    "track_id": "track.id",
    "album_type": "track.album.album_type",
    "name": "track.name",
    "popularity": "track.popularity",
    "uri": "track.uri",
    "artists": "track.artists",
}


def item_values(field: str) -> Column:
    """One field of all the row's items, as an array. Parquet then reads only that field."""
    return col(f"items.{_ITEM_FIELDS[field]}")


def item_count() -> Column:
    """The number of the row's items, nulls included, taken from their narrowest field."""
    return length(item_values("popularity"))


def flatten_documents(docs: DataFrame) -> DataFrame:
    """The documents with plain `playlist_id`, `followers` and `items` columns."""
    return docs.select(
        "doc_id",
        "crawl_id",
        "fetched_at",
        col("id").alias("playlist_id"),
        "snapshot_id",
        col("followers.total").alias("followers"),
        col("tracks.items").alias("items"),
    )


def latest_documents(docs: DataFrame) -> DataFrame:
    """Each playlist's last fetch, as in `flat_documents`. It is chosen without reading any items."""
    newest = latest_per_key(docs.select("id", *FETCH_ORDER), ["id"], FETCH_ORDER)
    return flatten_documents(docs).join(newest, "doc_id", "left_semi")


def latest_track_sets(docs: DataFrame) -> DataFrame:
    """Each playlist's `followers` and distinct `track_ids` in its last fetch, if it holds any track."""
    track_ids = item_values("track_id")
    playlists = latest_documents(docs).select(
        "playlist_id", "followers", track_ids.alias("track_ids")
    )
    return playlists.filter(exists("track_ids", isnotnull)).withColumn(
        "track_ids", distinct_non_null("track_ids")
    )


def explode_items(lists: DataFrame, *fields: str) -> DataFrame:
    """One row per item, with its list's columns, its `item_index` and the named fields.

    A list without items gives one row in which those are null.
    """
    items = arrays_zip(*(item_values(field).alias(field) for field in fields))
    parent_columns = [name for name in lists.columns if name != "items"]
    return explode_array(lists, items, "item_index", "item").select(
        *parent_columns, "item_index", "item.*"
    )


def explode_credits(lists: DataFrame) -> DataFrame:
    """One row per item and artist, with `track_id`, `artist_index`, `artist_id` and `artist_name`.

    An item without artists gives one row in which the last three are null.
    """
    credits = explode_array(
        explode_items(lists, "track_id", "artists"), "artists", "artist_index", "artist"
    )
    return _with_artist_columns(credits.drop("artists"))


def explode_items_with_index(
    lists: DataFrame, per: Sequence[str], order: Sequence[str], *fields: str
) -> DataFrame:
    """`item_rows` with a `row_index` from 0 within each `per` group, by the lists' unique `order`."""
    rows = explode_items(_with_start_index(lists, per, order, item_count()), *fields)
    return rows.withColumn(
        "row_index", col("first_index") + coalesce("item_index", lit(0))
    )


def explode_credits_with_index(
    lists: DataFrame, per: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """The rows of `credit_rows` with a `row_index` like that of `numbered_item_rows`."""

    def credits_of(track_id: Column, artists: Column) -> Column:
        track = track_id.alias("id")
        return transform(
            _pad_empty_array(artists),
            lambda artist: struct(track, artist.alias("artist")),
        )

    credits = flatten(
        zip_with(item_values("track_id"), item_values("artists"), credits_of)
    )
    rows = explode_array(
        _with_start_index(lists, per, order, _credit_count()),
        credits,
        "place",
        "credit",
    )
    row_index = (col("first_index") + coalesce("place", lit(0))).alias("row_index")
    return _with_artist_columns(
        rows.select(
            *per, row_index, col("credit.id").alias("track_id"), "credit.artist"
        )
    )


def first_credit_per_artist(
    lists: DataFrame, per: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Each distinct `artist_id` and `artist_name` with its lowest `row_index` in `numbered_credit_rows`.

    Credits are reduced to each artist's first before anything is shuffled, and only those are numbered.
    """
    credits = explode_array(
        lists,
        flatten(transform(item_values("artists"), _pad_empty_array)),
        "place",
        "artist",
    )
    first = F.min(struct(*order, coalesce("place", lit(0)).alias("place"))).alias(
        "first"
    )
    return (
        _with_artist_columns(credits)
        .groupBy(*per, "artist_id", "artist_name")
        .agg(first)
        .select("*", "first.*")
        .transform(
            keyed_join,
            _compute_start_indexes(lists, per, order, _credit_count()),
            [*per, *order],
        )
        .select(
            *per,
            (col("first_index") + col("place")).alias("row_index"),
            "artist_id",
            "artist_name",
        )
    )


def items_normalized(docs: DataFrame) -> DataFrame:
    """One flat row per item of every document, numbered through the whole table."""
    items = explode_items_with_index(
        flatten_documents(docs), [], ["doc_id"], *_ITEM_FIELDS
    )
    return items.select(
        "row_index",
        "doc_id",
        "playlist_id",
        "added_at",
        "track_id",
        *(
            col(name).alias(f"track_{name}")
            for name in ("name", "popularity", "uri", "album_type")
        ),
        array_size("artists").alias("artist_count"),
    )


def artists_normalized(docs: DataFrame) -> DataFrame:
    """One flat row per artist credit of every document, with the keys of its item and playlist."""
    return explode_credits(flatten_documents(docs)).select(
        "doc_id",
        "item_index",
        "artist_index",
        "playlist_id",
        "track_id",
        "artist_id",
        "artist_name",
    )


def _pad_empty_array(artists: Column) -> Column:
    return when(array_size(artists) > 0, artists).otherwise(array(lit(None)))


def _credit_count() -> Column:
    return aggregate(
        item_values("artists"),
        lit(0),
        lambda so_far, artists: so_far + greatest(size(artists), lit(1)),
    )


def _compute_start_indexes(
    lists: DataFrame, per: Sequence[str], order: Sequence[str], count: Column
) -> DataFrame:
    """The number of each list's first row. Only the lists' sizes are sorted, not their items."""
    # Sorting samples its input first, which would read all items a second time if the sizes were not stored.
    sizes = materialize(
        lists.select(*per, *order, greatest(count, lit(1)).alias("rows"))
    )
    indexes = add_start_offsets(sizes, order, col("rows"), "first_index", per).drop(
        "rows"
    )
    release(sizes)
    return indexes


def _with_start_index(
    lists: DataFrame, per: Sequence[str], order: Sequence[str], count: Column
) -> DataFrame:
    # Once stored, the offsets are known to be the small side; while they fit a broadcast, no item moves.
    return lists.join(
        materialize(_compute_start_indexes(lists, per, order, count)), [*per, *order]
    )


def _with_artist_columns(credits: DataFrame) -> DataFrame:
    columns = {"artist_id": col("artist.id"), "artist_name": col("artist.name")}
    return credits.withColumns(columns).drop("artist")
