"""Streaming jobs that maintain playlist tables and crawler health metrics from responses and listing entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tilltune.operators.joins import semi_join
from tilltune.operators.keys import latest_per_key
from tilltune.plans.crawls import chains, health, pages
from tilltune.plans.playlists.documents import explode_items
from tilltune.sources.scratch import cached
from tilltune.sources.store import Revision
from tilltune.streaming.runner import StreamJob, flag_new_keys

_SNAPSHOT_KEY = ("playlist_id", "snapshot_id")
_LISTING_ORDER = ("last_listed_at", "entry_id")


def playlist_tracks_job(response_stream: DataFrame) -> StreamJob:
    """Maintain one row per item of every playlist page. A newer response for a page replaces its rows.

    Invalid responses from any endpoint are written to the `quarantine` table with their `verdict`.
    """

    def apply_batch(revision: Revision, responses: DataFrame) -> None:
        decoded_df = pages.decode_responses(
            responses, pages.ENTRY_IDS_SCHEMA, pages.ITEM_IDS_SCHEMA
        )
        is_invalid = col("verdict") != "ok"
        with cached(
            decoded_df.withColumn("body", when(is_invalid, col("body")))
        ) as classified_df:
            invalid_df = (
                classified_df.filter(is_invalid)
                .select(*responses.columns, "verdict")
                .distinct()
            )
            revision.upsert("quarantine", invalid_df, ["response_id"])
            playlist_responses = classified_df.filter(
                pages.from_endpoint(pages.PLAYLIST, pages.ITEMS)
            )
            _replace_pages(revision, pages.latest_pages(playlist_responses))

    return StreamJob(response_stream, apply_batch, "playlist_tracks")


def playlist_completion_job(response_stream: DataFrame) -> StreamJob:
    """Track the pages and items ingested per crawl and playlist, and whether the playlist is complete."""

    def apply_batch(revision: Revision, changed_pages: DataFrame) -> None:
        revision.upsert("pages", changed_pages, pages.REQUEST_KEY)
        affected_pages = revision.lookup(
            "pages", changed_pages, ["crawl_id", "resource_id"]
        )
        revision.upsert(
            "completion",
            chains.playlist_completion(affected_pages),
            ["crawl_id", "playlist_id"],
        )

    page_metadata = pages.scan_page_metadata(
        response_stream.filter(pages.from_endpoint(pages.PLAYLIST, pages.ITEMS))
    )
    return StreamJob(page_metadata, apply_batch, "completion", is_stateful=True)


def error_rates_job(response_stream: DataFrame) -> StreamJob:
    """Maintain failure and throttling metrics per endpoint and one-hour sliding window, deduplicating responses."""

    def apply_batch(revision: Revision, sightings: DataFrame) -> None:
        batch_rates = health.hourly_error_rates(sightings.filter("is_new"))
        revision.upsert(
            "error_rates",
            batch_rates,
            ["window_start", "endpoint"],
            health.add_error_rates,
        )

    responses = flag_new_keys(
        response_stream, ["response_id", "endpoint", "status", "fetched_at"]
    )
    return StreamJob(responses, apply_batch, "error_rates", is_stateful=True)


def snapshot_store_job(listing_stream: DataFrame) -> StreamJob:
    """Maintain each playlist's latest listed snapshot id. An older, late-arriving entry never replaces it.

    Whenever a playlist is new or its snapshot id changes, it is appended to the `to_reload` table with
    the store's `revision` number, which consumers can use as a read offset.
    Playlist ids are random, so each batch appends its entries instead of rewriting the stored ones.
    """

    def apply_batch(revision: Revision, entries: DataFrame) -> None:
        stored_df = revision.read("snapshots", like=entries)
        appended_df = revision.accumulate(
            "snapshots", _deduplicate_snapshots(entries), _deduplicate_snapshots
        )
        history_df = semi_join(stored_df, appended_df, ["playlist_id"])
        before_df = _get_latest_snapshots(history_df)
        after_df = _get_latest_snapshots(history_df.unionByName(appended_df))
        changed_df = after_df.join(before_df, list(_SNAPSHOT_KEY), "left_anti")
        revision.accumulate(
            "to_reload",
            changed_df.select(*_SNAPSHOT_KEY, lit(revision.number).alias("revision")),
        )

    snapshot_stream = listing_stream.dropna(subset=["id", "snapshot_id"]).select(
        col("id").alias("playlist_id"),
        "snapshot_id",
        col("fetched_at").alias("snapshot_since"),
        col("fetched_at").alias("last_listed_at"),
        "entry_id",
    )
    return StreamJob(
        snapshot_stream, apply_batch, "snapshots", view=_get_latest_snapshots
    )


def _replace_pages(revision: Revision, incoming_pages: DataFrame) -> None:
    """Upsert pages that are new or newer than the stored version, replacing the items of superseded pages."""
    versions = incoming_pages.select(*pages.REQUEST_KEY, "response_id")
    stored_df = revision.lookup("pages", versions, pages.REQUEST_KEY).withColumnRenamed(
        "response_id", "stored_id"
    )
    is_newer = col("stored_id").isNull() | (col("response_id") > col("stored_id"))
    with cached(
        incoming_pages.join(stored_df, list(pages.REQUEST_KEY), "left").filter(is_newer)
    ) as newer_pages:
        superseded_keys = newer_pages.select(
            "crawl_id", col("stored_id").alias("response_id")
        ).dropna()
        revision.remove("playlist_tracks", superseded_keys)
        items = explode_items(
            newer_pages.filter(col("size") > 0), "added_at", "track_id"
        ).select(
            "response_id",
            (col("page_offset").cast("long") + col("item_index")).alias("position"),
            "crawl_id",
            col("resource_id").alias("playlist_id"),
            col("added_at").alias("playlist_added_at"),
            "track_id",
        )
        revision.append("playlist_tracks", items)
        revision.upsert(
            "pages", newer_pages.select(*versions.columns), pages.REQUEST_KEY
        )


def _deduplicate_snapshots(sightings: DataFrame) -> DataFrame:
    first_seen_at = F.min("snapshot_since").alias("snapshot_since")
    return latest_per_key(sightings, _SNAPSHOT_KEY, _LISTING_ORDER, first_seen_at)


def _get_latest_snapshots(sightings: DataFrame) -> DataFrame:
    count = F.count("*").alias("snapshots")
    return latest_per_key(
        _deduplicate_snapshots(sightings), ["playlist_id"], _LISTING_ORDER, count
    ).drop("entry_id")
