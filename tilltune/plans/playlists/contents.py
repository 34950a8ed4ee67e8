"""Aggregate current playlist contents by playlist, category and month added."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    asc,
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    explode_outer,
    flatten,
    mode,
    sort_array,
    struct,
    transform,
)

from tilltune.functions.arrays import (
    array_mean,
    distinct_non_null,
    length,
    sorted_median,
)
from tilltune.functions.dates import date_bucket
from tilltune.functions.numbers import float_ratio, null_to_zero
from tilltune.functions.text import written_date
from tilltune.operators.joins import keyed_join
from tilltune.operators.nested import explode_pairs
from tilltune.operators.ranking import top_k_per_group
from tilltune.operators.sets import count_combinations
from tilltune.plans.playlists.documents import (
    latest_documents,
    latest_track_sets,
    explode_items,
    item_values,
)
from tilltune.sources.scratch import materialize


def playlist_profiles(docs: DataFrame) -> DataFrame:
    """Return each playlist's item, track and artist counts, popularity statistics and most frequent artist."""
    item_arrays = latest_documents(docs).select(
        "playlist_id",
        "followers",
        *(
            item_values(field).alias(field)
            for field in ("track_id", "popularity", "artists")
        ),
    )
    artists_per_item = transform(
        array_compact("artists"), lambda artists: distinct_non_null(artists["id"])
    )
    playlists = item_arrays.withColumns(
        {
            "credited": flatten(artists_per_item),
            "popularities": sort_array(array_compact("popularity")),
        }
    )
    metrics = {
        "item_count": length("track_id"),
        "track_count": length(distinct_non_null("track_id")),
        "artist_count": length(array_distinct("credited")),
        "avg_popularity": array_mean(col("popularities")),
        "median_popularity": sorted_median(col("popularities")),
    }
    return (
        playlists.withColumns(metrics)
        .withColumn("artist_id", explode_outer("credited"))
        .groupBy("playlist_id", "followers", *metrics)
        .agg(mode("artist_id", deterministic=True).alias("top_artist_id"))
    )


def track_additions_by_month(docs: DataFrame) -> DataFrame:
    """Aggregate current playlist tracks by month added and album type. Unparseable timestamps yield a null month."""
    items = explode_items(
        latest_documents(docs), "track_id", "added_at", "album_type", "popularity"
    )
    month = date_bucket(written_date("added_at"), "month").alias("added_month")
    return (
        items.dropna(subset="track_id")
        .groupBy(month, "album_type")
        .agg(
            count("*").alias("additions"),
            count_distinct("playlist_id").alias("playlists"),
            avg("popularity").alias("avg_popularity"),
        )
    )


def top_tracks_per_category(
    listings: DataFrame, docs: DataFrame, k: int = 20
) -> DataFrame:
    """Return the top `k` tracks per category by playlist count, breaking ties by highest follower total."""
    tracks = (
        _category_tracks(listings, docs)
        .groupBy("category_id", "track_id")
        .agg(
            count("*").alias("playlists"),
            F.sum(null_to_zero("followers")).alias("followers"),
        )
    )
    order_by = [desc("playlists"), desc("followers"), asc("track_id")]
    top_tracks = top_k_per_group(tracks, ["category_id"], order_by, k, "chart_rank")
    return top_tracks.select(
        "category_id", "chart_rank", "track_id", "playlists", "followers"
    )


def category_track_overlap(listings: DataFrame, docs: DataFrame) -> DataFrame:
    """Return shared and exclusive track counts and the Jaccard index for each pair of non-empty categories.

    Tracks are pre-aggregated by the set of categories they belong to, so the cost of later steps
    depends only on the categories.
    """
    combinations = materialize(
        count_combinations(_category_tracks(listings, docs), "track_id", "category_id")
    )
    overlaps = (
        explode_pairs(combinations, "members", "category_a", "category_b")
        .groupBy("category_a", "category_b")
        .agg(F.sum("count").alias("shared_tracks"))
    )
    category_sizes = (
        combinations.select(explode("members").alias("category"), "count")
        .groupBy("category")
        .agg(F.sum("count").alias("tracks"))
    )
    categories = category_sizes.agg(
        sort_array(collect_list(struct("category", "tracks"))).alias("categories")
    )
    pairs = explode_pairs(categories, "categories", "a", "b").withColumns(
        {"category_a": col("a.category"), "category_b": col("b.category")}
    )
    shared_count = null_to_zero("shared_tracks")
    return pairs.join(overlaps, ["category_a", "category_b"], "left").select(
        "category_a",
        "category_b",
        shared_count.alias("shared_tracks"),
        (col("a.tracks") - shared_count).alias("only_a"),
        (col("b.tracks") - shared_count).alias("only_b"),
        float_ratio(
            shared_count, col("a.tracks") + col("b.tracks") - shared_count
        ).alias("similarity"),
    )


def _category_tracks(listings: DataFrame, docs: DataFrame) -> DataFrame:
    """Return one row per (category, playlist, current track), for every playlist ever listed in the category."""
    category_playlists = listings.select(
        "category_id", col("id").alias("playlist_id")
    ).distinct()
    playlists = keyed_join(category_playlists, latest_track_sets(docs), ["playlist_id"])
    return playlists.select(
        "category_id", "followers", explode("track_ids").alias("track_id")
    )
