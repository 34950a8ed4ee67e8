"""Artist reach, name variants, and the collaboration graph built from shared track credits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    explode_outer,
    lit,
    sort_array,
    struct,
    when,
)

from tilltune.functions.arrays import distinct_non_null
from tilltune.functions.dates import epoch_micros
from tilltune.functions.numbers import null_to_zero
from tilltune.operators import graph
from tilltune.operators.joins import keyed_join
from tilltune.operators.nested import explode_pairs
from tilltune.plans.playlists.documents import (
    explode_credits,
    latest_documents,
    flatten_documents,
    explode_items,
)
from tilltune.sources.scratch import materialize


def artist_reach(docs: DataFrame) -> DataFrame:
    """Count distinct tracks, lead tracks and playlists, and sum followers, per artist in current playlists."""
    # Grouping sets produce one row per (artist, track) and one per (artist, playlist) in a single pass.
    deduped_credits = (
        explode_credits(latest_documents(docs))
        .dropna(subset="artist_id")
        .groupingSets(
            [["artist_id", "track_id"], ["artist_id", "playlist_id"]],
            "artist_id",
            "track_id",
            "playlist_id",
        )
        .agg(
            F.min("artist_index").alias("best_place"),
            F.max("followers").alias("followers"),
        )
    )
    return deduped_credits.groupBy("artist_id").agg(
        count("track_id").alias("tracks"),
        count(when(col("best_place") == 0, col("track_id"))).alias("lead_tracks"),
        count("playlist_id").alias("playlists"),
        null_to_zero(
            F.sum(when(col("playlist_id").isNotNull(), col("followers")))
        ).alias("followers"),
    )


def artist_name_variants(docs: DataFrame) -> DataFrame:
    """List variants for artists with multiple names, preferring the most credited, then the last seen."""
    variants = (
        explode_credits(flatten_documents(docs))
        .dropna(subset=["artist_id", "artist_name"])
        .groupBy("artist_id", col("artist_name").alias("name"))
        .agg(count("*").alias("credits"), F.max("fetched_at").alias("last_seen_at"))
    )
    sort_key = struct(-col("credits"), -epoch_micros(col("last_seen_at")), "name")
    preferred_names = (
        variants.groupBy("artist_id")
        .agg(count("*").alias("names"), F.min(sort_key)["name"].alias("preferred"))
        .filter(col("names") > 1)
    )
    is_preferred = (col("name") == col("preferred")).alias("is_preferred")
    return keyed_join(variants, preferred_names, ["artist_id"]).select(
        *variants.columns, is_preferred
    )


def artist_collaborations(docs: DataFrame) -> DataFrame:
    """Return each pair of co-credited artists with their distinct track and playlist counts."""
    lineups = (
        _multi_artist_items(docs)
        .groupingSets(
            [["lineup", "track_id"], ["lineup", "playlist_id"]],
            "lineup",
            "track_id",
            "playlist_id",
        )
        .agg(F.min("fetched_at").alias("fetched_at"))
    )
    return (
        explode_pairs(lineups, "lineup", "artist_a", "artist_b")
        .groupBy("artist_a", "artist_b", "track_id", "playlist_id")
        .agg(F.min("fetched_at").alias("fetched_at"))
        .groupBy("artist_a", "artist_b")
        .agg(
            count("track_id").alias("tracks"),
            count("playlist_id").alias("playlists"),
            F.min("fetched_at").alias("first_seen_at"),
        )
    )


def build_artist_edges(docs: DataFrame) -> DataFrame:
    """Build the edge list: artists `a` < `b`, with `weight` as the number of tracks crediting both."""
    lineups = _multi_artist_items(docs).select("track_id", "lineup").distinct()
    pairs = explode_pairs(lineups, "lineup", "a", "b")
    return pairs.groupBy("a", "b").agg(count_distinct("track_id").alias("weight"))


def artist_components(docs: DataFrame) -> DataFrame:
    """Assign every credited artist to a connected component. Isolated artists form singleton components."""
    # Star edges from each lineup's minimum artist ID give the same connectivity as all pairs.
    star_edges = _multi_artist_items(docs).select(
        array_min("lineup").alias("a"), explode_outer("lineup").alias("b")
    )
    edges = materialize(star_edges.filter(col("a") != col("b")).distinct())
    components = graph.add_group_summary(materialize(graph.connected_components(edges)))
    nodes = (
        explode_credits(flatten_documents(docs))
        .select(col("artist_id").alias("node"))
        .dropna()
        .distinct()
    )
    return nodes.join(components, "node", "left").select(
        col("node").alias("artist_id"),
        coalesce("first_member", "node").alias("component_id"),
        coalesce("size", lit(1)).alias("component_size"),
    )


def artist_pagerank(
    docs: DataFrame, num_iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return the collaborator count and weighted PageRank score for each non-isolated artist."""
    edges = materialize(build_artist_edges(docs))
    scored = graph.compute_degrees(edges).join(
        graph.pagerank(edges, num_iterations, damping), "node"
    )
    return scored.select("node", "degree", "score").toDF(
        "artist_id", "collaborators", "score"
    )


def artist_communities(docs: DataFrame) -> DataFrame:
    """Assign each non-isolated artist to a community: a connected group that mostly collaborates internally."""
    edges = materialize(build_artist_edges(docs))
    members = graph.compute_degrees(edges).join(
        graph.add_group_summary(materialize(graph.detect_communities(edges))), "node"
    )
    return members.select("node", "degree", "first_member", "size").toDF(
        "artist_id", "collaborators", "community_id", "community_size"
    )


def _multi_artist_items(docs: DataFrame) -> DataFrame:
    """Return items with a track ID and multiple artists, adding the sorted distinct artist IDs as `lineup`."""
    return (
        explode_items(flatten_documents(docs), "track_id", "artists")
        .filter(col("track_id").isNotNull() & (array_size("artists") > 1))
        .withColumn("lineup", sort_array(distinct_non_null("artists.id")))
    )
