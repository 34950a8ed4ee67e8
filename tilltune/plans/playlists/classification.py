"""Predict the category of new playlists from their words, tracks and artists.

The model is multinomial naive Bayes. Its vocabulary grows with the track catalog, so it is stored
as a table and applied with a join; MLlib's implementation would hold it in a single in-memory matrix.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    explode,
    flatten,
    inline,
    lit,
    log,
    log1p,
    struct,
    xxhash64,
)

from tilltune.functions.dates import local_time
from tilltune.functions.text import words
from tilltune.operators.joins import keyed_join
from tilltune.plans.playlists.documents import flatten_documents, item_values
from tilltune.sources.scratch import materialize

TRAINING_END = date(2023, 5, 22)

_SMOOTHING = 0.3


def playlist_category_prediction(
    listings: DataFrame, docs: DataFrame, cutoff: date = TRAINING_END
) -> DataFrame:
    """Return `predicted_category` and `actual_category` for each playlist first listed on or after `cutoff`.

    Each playlist is labeled with the category of its first listing. Earlier playlists form the training set.
    """
    first_entry = F.min(struct("fetched_at", "entry_id", "category_id")).alias("first")
    playlists = materialize(
        listings.dropna(subset="id")
        .groupBy(col("id").alias("playlist_id"))
        .agg(first_entry)
        .select(
            "playlist_id",
            col("first.category_id").alias("category"),
            "first.fetched_at",
        )
    )
    is_training = col("fetched_at") < local_time(cutoff)
    features = materialize(playlist_features(listings, docs))
    test_set = playlists.filter(~is_training).select(
        "playlist_id", col("category").alias("actual_category")
    )
    return predict_categories(playlists.filter(is_training), test_set, features)


def playlist_features(listings: DataFrame, docs: DataFrame) -> DataFrame:
    """Return distinct (`playlist_id`, `feature`) rows, hashing each word, track and artist a playlist has ever had."""

    def hash_features(df: DataFrame, feature_type: str, values: Column) -> DataFrame:
        exploded = df.select("playlist_id", explode(values).alias("value")).dropna()
        return exploded.select(
            "playlist_id", xxhash64(lit(feature_type), "value").alias("feature")
        )

    entries = listings.withColumnRenamed("id", "playlist_id")
    playlists = flatten_documents(docs)
    return (
        hash_features(entries, "word", words(concat_ws(" ", "name", "description")))
        .union(hash_features(playlists, "track", item_values("track_id")))
        .union(
            hash_features(
                playlists,
                "artist",
                flatten(array_compact(item_values("artists")))["id"],
            )
        )
        .distinct()
    )


def predict_categories(
    training_set: DataFrame, test_set: DataFrame, features: DataFrame
) -> DataFrame:
    """Train on the `category` labels in `training_set` and add `predicted_category` to `test_set`.

    A playlist that shares no features with the training set falls back to the most frequent training category.
    """
    feature_counts = materialize(
        features.join(training_set, "playlist_id")
        .groupBy("feature", "category")
        .count()
    )
    vocab_size = feature_counts.agg(count_distinct("feature")).scalar()
    category_sizes = training_set.groupBy("category").agg(count("*").alias("playlists"))
    token_counts = feature_counts.groupBy("category").agg(
        F.sum("count").alias("tokens")
    )
    category_stats = materialize(category_sizes.join(token_counts, "category"))

    # Each in-vocabulary feature adds `unseen_penalty` to a category's negative log-likelihood.
    # Features observed in that category during training offset the penalty by their `gain`.
    model = feature_counts.groupBy("feature").agg(
        collect_list(
            struct("category", log1p(col("count") / _SMOOTHING).alias("gain"))
        ).alias("gains")
    )
    known_features = keyed_join(
        features.join(test_set, "playlist_id", "left_semi"), model, ["feature"]
    )
    doc_lengths = known_features.groupBy("playlist_id").agg(count("*").alias("length"))
    gains = (
        known_features.select("playlist_id", inline("gains"))
        .groupBy("playlist_id", "category")
        .sum("gain")
    )
    unseen_penalty = log(col("tokens") / _SMOOTHING + vocab_size)
    cost = col("length") * unseen_penalty - col("sum(gain)") - log("playlists")
    predictions = (
        gains.join(doc_lengths, "playlist_id")
        .join(category_stats, "category")
        .withColumn("cost", F.round(cost, 6))
        .groupBy("playlist_id")
        .agg(F.min(struct("cost", "category"))["category"].alias("predicted_category"))
    )
    majority_category = category_sizes.agg(
        F.min(struct(-col("playlists"), "category"))["category"]
    ).scalar()
    scored = test_set.join(predictions, "playlist_id", "left")
    return scored.withColumn(
        "predicted_category", coalesce("predicted_category", majority_category)
    )
