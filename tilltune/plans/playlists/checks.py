"""Key and completeness checks for the playlist archive, and the validated track export."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, equal_null, when

from tilltune.operators.joins import keyed_join
from tilltune.operators.keys import latest_per_key, find_duplicate_keys
from tilltune.operators.reports import union_tables, aggregate_checks
from tilltune.plans.playlists.documents import (
    TRACK_ATTRIBUTES,
    flatten_documents,
    item_count,
    explode_items,
)
from tilltune.plans.playlists.records import build_record_tables, tracks_records
from tilltune.sources.csv_tables import sink_csv_gzip
from tilltune.sources.scratch import materialize

log = logging.getLogger(__name__)

# Each table's primary key within a crawl.
RECORD_KEYS = {
    "category_playlist_records": ("id",),
    "playlist_records": ("id",),
    "tracks_records": ("id",),
    "playlist_track_id_records": ("playlist_id", "track_id"),
    "track_artist_id_records": ("artist_id", "track_id"),
    "artists_records": ("id",),
}


def export_checked_tracks(docs: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Write `tracks_records` for crawls with unique track ids, and list the rest in `refused_crawls`."""
    tracks = materialize(tracks_records(flatten_documents(docs)))
    duplicate_keys = find_duplicate_keys(tracks, ["crawl_id", "id"])
    rejected_crawls = materialize(
        duplicate_keys.groupBy("crawl_id").agg(F.count("*").alias("conflicting_ids"))
    )
    if count := rejected_crawls.count():
        log.warning(
            "refused %d crawls with conflicting tracks; see %s/refused_crawls",
            count,
            out_dir,
        )
    valid_tracks = tracks.join(rejected_crawls, "crawl_id", "left_anti")
    return sink_csv_gzip(
        {"tracks_records": valid_tracks, "refused_crawls": rejected_crawls}, out_dir
    )


def track_key_conflicts(docs: DataFrame) -> DataFrame:
    """Return the conflicting versions of each track id that fails the uniqueness check within a crawl.

    `versions` counts the id's distinct versions and `occurrences` counts the items with this version.
    Ids and attributes are compared with null-safe equality.
    """
    key = ["crawl_id", "track_id"]
    tracks = explode_items(flatten_documents(docs), "track_id", *TRACK_ATTRIBUTES)
    duplicate_keys = find_duplicate_keys(
        tracks.select(*key, *TRACK_ATTRIBUTES).distinct(), key
    )
    # Conflicts are rare. Materializing exposes their size, so the second scan can join them without a shuffle.
    conflicts = materialize(duplicate_keys.withColumnRenamed("copies", "versions"))
    return (
        keyed_join(tracks, conflicts, key)
        .groupBy(*key, *TRACK_ATTRIBUTES, "versions")
        .agg(F.count("*").alias("occurrences"))
    )


def playlist_table_checks(listings: DataFrame, docs: DataFrame) -> DataFrame:
    """Check the six tables for null and duplicate keys, and the listings for unfetched playlists."""
    playlists = flatten_documents(docs)
    tables = build_record_tables(listings, playlists, playlists)
    results = {
        name: _key_checks(tables[name], key) for name, key in RECORD_KEYS.items()
    }
    results["category_playlist_records"] = results["category_playlist_records"].union(
        _fetch_check(listings, docs)
    )
    return union_tables(results, "table_name")


def listing_document_mismatches(listings: DataFrame, docs: DataFrame) -> DataFrame:
    """Return listing entries that have no document in the same crawl or differ from the latest one."""
    join_keys = ["crawl_id", "playlist_id"]
    fetches = flatten_documents(docs).select(
        *join_keys,
        "doc_id",
        col("snapshot_id").alias("fetched_snapshot"),
        item_count().alias("fetched_tracks"),
    )
    entries = listings.dropna(subset="id").select(
        "entry_id",
        "crawl_id",
        col("id").alias("playlist_id"),
        "snapshot_id",
        col("tracks.total").alias("listed_tracks"),
    )
    mismatch_reason = (
        when(col("doc_id").isNull(), "no_document")
        .when(~equal_null("snapshot_id", "fetched_snapshot"), "snapshot_differs")
        .when(~equal_null("listed_tracks", "fetched_tracks"), "total_differs")
    )
    return (
        keyed_join(
            entries, latest_per_key(fetches, join_keys, ["doc_id"]), join_keys, "left"
        )
        .select(
            "entry_id",
            *join_keys,
            "listed_tracks",
            "fetched_tracks",
            mismatch_reason.alias("problem"),
        )
        .dropna(subset="problem")
    )


def _key_checks(table: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    has_null = reduce(lambda a, b: a | b, (col(name).isNull() for name in key_cols))
    row_count = col("count")
    return aggregate_checks(
        table.groupBy("crawl_id", *key_cols).count(),
        null_key=(F.sum(row_count), F.sum(when(has_null, row_count))),
        repeated_key=(F.sum(row_count), count_if(~has_null & (row_count > 1))),
    )


def _fetch_check(listings: DataFrame, docs: DataFrame) -> DataFrame:
    listed = listings.groupBy("crawl_id", "id").agg(F.count("*").alias("entries"))
    fetched = docs.groupBy("crawl_id", "id").agg(F.count("*").alias("documents"))
    unfetched_count = when(
        col("id").isNotNull() & col("documents").isNull(), col("entries")
    )
    return aggregate_checks(
        listed.join(fetched, ["crawl_id", "id"], "left"),
        not_fetched=(F.sum("entries"), F.sum(unfetched_count)),
    )
