"""Incremental load for crawls that skip playlists with an unchanged snapshot.

`refresh.playlists_to_refetch` tells the crawler which playlists it can skip. This load reads those
from the stored documents and produces the same items and credits as a full refetch.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from tilltune.operators.joins import keyed_join
from tilltune.operators.keys import latest_per_key
from tilltune.operators.reports import union_tables
from tilltune.plans.crawls.assembly import FETCH_KEY, concat_pages
from tilltune.plans.crawls.etl import (
    FAULT_REPORT,
    CheckedCrawls,
    report_faults,
    filter_responses_by_runs,
)
from tilltune.plans.crawls.faults import find_faults
from tilltune.plans.crawls.pages import ITEMS, PLAYLIST, from_endpoint, store_pages
from tilltune.plans.playlists.documents import (
    FETCH_ORDER,
    TRACK_ATTRIBUTES,
    latest_documents,
    explode_items,
    item_values,
)
from tilltune.plans.playlists.records import build_record_tables
from tilltune.sources.csv_tables import sink_csv_gzip
from tilltune.sources.scratch import materialize, release


def load_incrementally(
    runs: DataFrame,
    responses: DataFrame,
    docs: DataFrame,
    out_dir: str,
    categories: Sequence[str] | None = None,
) -> dict[str, DataFrame]:
    """Load the given categories (all by default), overwriting existing output, and return the written tables.

    A playlist's latest document is reused if it has an item list and its snapshot id matches all of the
    crawl's entries for that playlist. Any pages fetched for it are then ignored. Every other playlist must
    have been fetched, or the crawl is rejected. `playlist_records` includes each playlist's `origin`.
    """
    if categories is not None:
        runs = runs.filter(col("category_id").isin(list(categories)))
    stored = store_pages(filter_responses_by_runs(runs, responses))
    latest_docs = latest_documents(docs).drop("crawl_id")
    reusable_keys = materialize(_find_reusable_playlists(stored.pages, latest_docs))

    skippable_requests = reusable_keys.select(
        "crawl_id",
        lit(PLAYLIST).alias("endpoint"),
        col("playlist_id").alias("resource_id"),
    )
    ignored_responses = stored.answers.filter(from_endpoint(PLAYLIST, ITEMS)).join(
        skippable_requests, ["crawl_id", "resource_id"]
    )
    excluded_ids = materialize(
        stored.superseded.union(ignored_responses.select("answer_id"))
    )
    pages = stored.answers.join(excluded_ids, "answer_id", "left_anti")
    faults = report_faults(
        keyed_join(
            find_faults(runs, pages),
            skippable_requests,
            skippable_requests.columns,
            "left_anti",
        )
    )

    with CheckedCrawls(runs, stored, pages, faults) as crawls:
        fetched_headers, fetched_lists = crawls.fetched_lists()
        reused_entries = crawls.entries().join(reusable_keys, list(FETCH_KEY))
        reused_docs = materialize(
            keyed_join(reused_entries, latest_docs.drop("snapshot_id"), ["playlist_id"])
        )
        headers = union_tables(
            {"fetched": fetched_headers, "stored": reused_docs.select("*", "entry.*")},
            "origin",
        )
        item_lists = union_tables(
            {"fetched": fetched_lists, "stored": reused_docs}, "origin"
        )
        tables = build_record_tables(headers, headers, item_lists) | {
            "playlist_records": headers.select("crawl_id", "id", "followers", "origin"),
            "tracks_records": _latest_track_versions(item_lists),
            FAULT_REPORT: faults,
        }
        written = sink_csv_gzip(tables, out_dir)
    release(reusable_keys, excluded_ids, reused_docs)
    return written


def _find_reusable_playlists(pages: DataFrame, latest_docs: DataFrame) -> DataFrame:
    """Return the `crawl_id` and `playlist_id` of each listed playlist whose latest document can be reused."""
    snapshot_id = col("entry.snapshot_id")
    is_consistent = (count(snapshot_id) == count("*")) & (
        F.min(snapshot_id) == F.max(snapshot_id)
    )
    listed_snapshots = (
        concat_pages(pages)
        .groupBy("crawl_id", col("entry.id").alias("playlist_id"))
        .agg(when(is_consistent, F.min(snapshot_id)).alias("snapshot_id"))
        .dropna()
    )
    docs_with_items = latest_docs.filter(item_values("popularity").isNotNull())
    return keyed_join(
        listed_snapshots, docs_with_items, ["playlist_id", "snapshot_id"], "left_semi"
    ).select(*FETCH_KEY)


def _latest_track_versions(item_lists: DataFrame) -> DataFrame:
    """Deduplicate tracks per crawl, preferring fetched versions because stored popularity may be stale."""
    order_cols = ["is_fetched", *FETCH_ORDER, "item_index"]
    tracks = explode_items(item_lists, "track_id", *TRACK_ATTRIBUTES).withColumn(
        "is_fetched", col("origin") == "fetched"
    )
    versions = tracks.select(
        "crawl_id", col("track_id").alias("id"), *TRACK_ATTRIBUTES, *order_cols
    )
    return latest_per_key(versions, ["crawl_id", "id"], order_cols).drop(*order_cols)
