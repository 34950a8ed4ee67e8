"""Compute the change history of tracks, playlists and categories across crawls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    explode,
    lit,
    stack,
    when,
)

from tilltune.functions.arrays import distinct_non_null
from tilltune.functions.dates import date_bucket
from tilltune.functions.numbers import float_ratio, null_to_zero
from tilltune.operators.joins import keyed_join
from tilltune.operators.keys import latest_per_key
from tilltune.operators.windows import SlicedWindow, lag_previous
from tilltune.plans.playlists.documents import (
    FETCH_ORDER,
    flatten_documents,
    explode_items,
    item_values,
)


def track_popularity_history(docs: DataFrame) -> DataFrame:
    """Return each track's latest popularity per day and the change since the previous day with a value."""
    observations = explode_items(
        flatten_documents(docs), "track_id", "popularity"
    ).select(
        "track_id",
        date_bucket("fetched_at", "day").alias("fetch_date"),
        *FETCH_ORDER,
        "item_index",
        "popularity",
    )
    daily_popularity = latest_per_key(
        observations.dropna(), ["track_id", "fetch_date"], [*FETCH_ORDER, "item_index"]
    )
    prev_values = {
        name: lag_previous(name, ["track_id"], "fetch_date")
        for name in ("popularity", "fetch_date")
    }
    return daily_popularity.select(
        "track_id",
        "fetch_date",
        "popularity",
        (col("popularity") - prev_values["popularity"]).alias("popularity_change"),
        datediff("fetch_date", prev_values["fetch_date"]).alias("days_since"),
    )


def playlist_follower_growth(docs: DataFrame) -> DataFrame:
    """Return each playlist's latest follower count per week and the growth since the previous week with a value."""
    follower_counts = flatten_documents(docs).select(
        "playlist_id",
        date_bucket("fetched_at", "week").alias("fetch_week"),
        *FETCH_ORDER,
        "followers",
    )
    prev_followers = lag_previous("followers", ["playlist_id"], "fetch_week")
    return latest_per_key(
        follower_counts.dropna(), ["playlist_id", "fetch_week"], FETCH_ORDER
    ).select(
        "playlist_id",
        "fetch_week",
        "followers",
        (col("followers") - prev_followers).alias("follower_change"),
        float_ratio("followers", prev_followers).alias("growth_rate"),
    )


def category_playlist_history(listings: DataFrame) -> DataFrame:
    """Count each category's weekly crawls and playlists, and playlists added or dropped since its last crawled week."""
    week_keys = ["category_id", "fetch_week"]
    entries = listings.withColumn("fetch_week", date_bucket("fetched_at", "week"))
    weekly_crawls = (
        entries.groupBy(*week_keys)
        .agg(count_distinct("crawl_id").alias("crawls"))
        .withColumn(
            "previous_week", lag_previous("fetch_week", ["category_id"], "fetch_week")
        )
    )
    counts_by_last_listed = (
        entries.select(*week_keys, "id")
        .dropna()
        .distinct()
        .withColumn(
            "last_listed",
            lag_previous("fetch_week", ["category_id", "id"], "fetch_week"),
        )
        .groupBy(*week_keys, "last_listed")
        .count()
    )
    retained_count = when(col("last_listed") == col("previous_week"), col("count"))
    prev_playlist_count = lag_previous("playlists", ["category_id"], "fetch_week")
    return (
        weekly_crawls.join(counts_by_last_listed, week_keys, "left")
        .groupBy(*week_keys, "crawls")
        .agg(
            null_to_zero(F.sum("count")).alias("playlists"),
            null_to_zero(F.sum(retained_count)).alias("stayed"),
        )
        .withColumns(
            {
                "added": when(
                    prev_playlist_count.isNotNull(), col("playlists") - col("stayed")
                ),
                "dropped": prev_playlist_count - col("stayed"),
            }
        )
        .drop("stayed")
    )


def playlist_track_intervals(docs: DataFrame) -> DataFrame:
    """Return one row per membership interval: a maximal run of consecutive playlist fetches containing a track.

    Fetches with null items carry no membership information and are skipped. Each fetch is diffed
    against the previous one, so only added or removed tracks are exploded into rows.
    """
    fetches = flatten_documents(docs).select(
        "playlist_id",
        *FETCH_ORDER,
        distinct_non_null(item_values("track_id")).alias("track_ids"),
    )
    playlist_window = SlicedWindow(["playlist_id"], FETCH_ORDER)
    fetches = playlist_window.cut(fetches.dropna())
    fetch_counts = fetches.groupBy("playlist_id").agg(count("*").alias("fetches"))
    fetches = playlist_window.with_columns(
        fetches, previous=["track_ids"], number=lit(1)
    )

    prev_track_ids = coalesce("previous.track_ids", array())
    added = array_except("track_ids", prev_track_ids)
    removed = array_except(prev_track_ids, "track_ids")
    changes = fetches.select(
        "playlist_id",
        *FETCH_ORDER,
        "number",
        stack(lit(2), lit(True), added, lit(False), removed).alias("came", "moved"),
    )
    track_window = SlicedWindow(["playlist_id", "track_id"], ["number"])
    changes = track_window.cut(
        changes.withColumn("track_id", explode("moved")).drop("moved")
    )
    intervals = track_window.with_columns(
        changes, following=["number", "fetched_at"]
    ).filter("came")
    return keyed_join(intervals, fetch_counts, ["playlist_id"]).select(
        "playlist_id",
        "track_id",
        col("doc_id").alias("first_doc_id"),
        col("fetched_at").alias("seen_from"),
        col("following.fetched_at").alias("gone_at"),
        (coalesce("following.number", col("fetches") + 1) - col("number")).alias(
            "documents"
        ),
    )
