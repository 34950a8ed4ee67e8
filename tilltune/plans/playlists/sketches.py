"""Approximate aggregations over the full archive, using sketches to avoid shuffling items or credits."""

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_if,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
)

from tilltune.functions.dates import date_bucket
from tilltune.functions.numbers import null_to_zero
from tilltune.functions.sketches import distinct_sketch
from tilltune.plans.playlists.documents import (
    explode_credits,
    flatten_documents,
    item_values,
)

# Per-task sketches are first merged into this many groups, so that no single task has to merge them all.
_MERGE_GROUPS = 256


def approx_category_reach(listings: DataFrame, docs: DataFrame) -> DataFrame:
    """Count documents and estimate distinct tracks, artists and cumulative tracks per category and week."""
    categories = listings.select(
        "crawl_id", col("id").alias("playlist_id"), "category_id"
    ).distinct()
    credits = explode_credits(
        flatten_documents(docs).join(categories, ["crawl_id", "playlist_id"])
    )
    is_first_document_row = (null_to_zero("item_index") == 0) & (
        null_to_zero("artist_index") == 0
    )
    weekly_sketches = credits.groupBy(
        "category_id", date_bucket("fetched_at", "week").alias("fetch_week")
    ).agg(
        count_if(is_first_document_row).alias("documents"),
        distinct_sketch("track_id").alias("tracks"),
        distinct_sketch("artist_id").alias("artists"),
    )
    cumulative_sketch = hll_union_agg("tracks").over(
        Window.partitionBy("category_id").orderBy("fetch_week")
    )
    return weekly_sketches.select(
        "category_id",
        "fetch_week",
        "documents",
        hll_sketch_estimate("tracks").alias("approx_tracks"),
        hll_sketch_estimate("artists").alias("approx_artists"),
        hll_sketch_estimate(cumulative_sketch).alias("approx_tracks_to_date"),
    )


def approx_frequent_artists(docs: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return all artists with at least `min_share` of all credits, and none with less than half that share.

    A frequent-items sketch has a maximum error of 3.5 / sketch_size of all credits. The sketch is sized
    to keep that below a fifth of `min_share`, and the cutoff is midway between the two bounds.
    """
    sketch_size = lit(ceil(3.5 * 5 / min_share))
    top_k = lit(ceil(2 / min_share))
    credits = (
        flatten_documents(docs)
        .select(explode(item_values("artists")).alias("artists"))
        .select(explode("artists.id").alias("artist_id"))
        .dropna()
    )
    partial_sketches = (
        credits.withColumn("group", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("group")
        .agg(
            call_function(
                "approx_top_k_accumulate", col("artist_id"), sketch_size
            ).alias("sketch"),
            count("*").alias("credits"),
        )
    )
    # Group by a constant so that empty input yields no rows instead of an empty sketch.
    merged = partial_sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", col("sketch"), sketch_size).alias(
            "sketch"
        ),
        F.sum("credits").alias("total_credits"),
    )
    top_artists = inline(call_function("approx_top_k_estimate", col("sketch"), top_k))
    estimates = merged.select(
        top_artists.alias("artist_id", "approx_credits"), "total_credits"
    )
    return estimates.filter(
        col("approx_credits") >= 0.75 * min_share * col("total_credits")
    )
