"""Incremental refresh of stored playlists. A playlist's snapshot id changes with every edit, so
playlists with an unchanged id do not need to be refetched or rewritten.

The store holds `tracks` (one row per item) and `playlists` (each playlist's current snapshot).
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tilltune.operators.joins import keyed_join, anti_join
from tilltune.operators.keys import latest_per_key
from tilltune.plans.crawls.assembly import FETCH_KEY, concat_pages, with_first_position
from tilltune.plans.crawls.chains import find_missing_pages
from tilltune.plans.crawls.pages import (
    ENTRY_IDS_SCHEMA,
    ITEM_IDS_SCHEMA,
    ITEMS,
    PLAYLIST,
    from_endpoint,
    scan_category_pages,
    scan_playlist_pages,
)
from tilltune.plans.playlists.documents import (
    FETCH_ORDER,
    latest_documents,
    flatten_documents,
    explode_items,
)
from tilltune.sources.scratch import materialize
from tilltune.sources.store import TableStore

_RESPONSE_ORDER = ("fetched_at", "response_id")


def playlists_to_refetch(responses: DataFrame, docs: DataFrame) -> DataFrame:
    """Return each listed playlist's listed and stored snapshot ids and its `action`: new, skip or refetch."""
    entries = concat_pages(
        scan_category_pages(responses, entry=ENTRY_IDS_SCHEMA)
    ).select(
        col("entry.id").alias("playlist_id"),
        col("entry.snapshot_id").alias("listed_snapshot_id"),
        *_RESPONSE_ORDER,
        "entry_index",
    )
    latest_entries = latest_per_key(
        entries.dropna(subset="playlist_id"),
        ["playlist_id"],
        [*_RESPONSE_ORDER, "entry_index"],
    )
    fetches = flatten_documents(docs).select(
        "playlist_id", col("snapshot_id").alias("stored_snapshot_id"), *FETCH_ORDER
    )
    action = (
        when(col("doc_id").isNull(), "new")
        .when(col("listed_snapshot_id") == col("stored_snapshot_id"), "skip")
        .otherwise("refetch")
    )
    return latest_entries.join(
        latest_per_key(fetches, ["playlist_id"], FETCH_ORDER), "playlist_id", "left"
    ).select(
        "playlist_id",
        "listed_snapshot_id",
        "stored_snapshot_id",
        action.alias("action"),
    )


def seed_playlists(store: TableStore, docs: DataFrame) -> None:
    """Initialize the stored tables from each playlist's latest document, unless they already exist."""
    if "playlists" in store.current():
        return
    latest_docs = latest_documents(docs)
    null_fetch = lit(None).cast(
        "struct<fetched_at: timestamp_ntz, response_id: bigint>"
    )
    with store.revise() as tables:
        tables.overwrite(
            "tracks",
            _track_rows(latest_docs.withColumn("first_position", lit(0)), "stored"),
        )
        tables.overwrite(
            "playlists",
            latest_docs.select("playlist_id", "snapshot_id", null_fetch.alias("fetch")),
        )


def merge_fetches(store: TableStore, responses: DataFrame) -> None:
    """Upsert each playlist whose latest complete fetch has a different snapshot id from the stored one.

    A null snapshot id counts as changed. Fetches no newer than the last merged fetch are ignored.
    """
    pages = materialize(scan_playlist_pages(responses, ITEM_IDS_SCHEMA))
    with store.revise() as tables:
        stored = tables.read("playlists").toDF(
            "playlist_id", "stored_snapshot_id", "stored_fetch"
        )
        fetches = materialize(
            _latest_complete_fetches(pages)
            .join(stored, "playlist_id", "left")
            .filter(col("stored_fetch").isNull() | (col("fetch") > col("stored_fetch")))
        )
        changed = fetches.filter(
            coalesce(col("snapshot_id") != col("stored_snapshot_id"), lit(True))
        )
        changed_pages = keyed_join(
            pages.withColumnRenamed("resource_id", "playlist_id").drop("snapshot_id"),
            changed,
            FETCH_KEY,
        )
        changed_pages = changed_pages.filter(
            from_endpoint(ITEMS) | (col("response_id") == col("fetch.response_id"))
        )
        tables.remove("tracks", changed.select("playlist_id"))
        tables.append(
            "tracks",
            _track_rows(with_first_position(changed_pages, FETCH_KEY), "fetched"),
        )
        tables.upsert(
            "playlists",
            fetches.select("playlist_id", "snapshot_id", "fetch"),
            ["playlist_id"],
        )


def _latest_complete_fetches(pages: DataFrame) -> DataFrame:
    """Return each playlist's latest `playlist` response whose pagination chain has no missing pages."""
    missing_next = pages.join(find_missing_pages(pages), "response_id", "left_semi")
    first_pages = pages.filter(from_endpoint(PLAYLIST)).join(
        missing_next, "response_id", "left_anti"
    )
    complete = anti_join(
        first_pages,
        missing_next.filter(from_endpoint(ITEMS)),
        ["crawl_id", "resource_id"],
    )
    fetches = complete.select(
        col("resource_id").alias("playlist_id"),
        struct(*_RESPONSE_ORDER).alias("fetch"),
        "crawl_id",
        "snapshot_id",
    )
    return latest_per_key(fetches, ["playlist_id"], ["fetch"])


def _track_rows(item_lists: DataFrame, origin: str) -> DataFrame:
    items = explode_items(item_lists, "added_at", "track_id").dropna(
        subset="item_index"
    )
    return items.select(
        "playlist_id",
        (col("first_position") + col("item_index")).cast("long").alias("position"),
        "snapshot_id",
        col("added_at").alias("playlist_added_at"),
        "track_id",
        lit(origin).alias("origin"),
    )
