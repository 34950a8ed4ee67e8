"""Near-duplicate playlist detection and frequent itemset mining over tracks."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col

from tilltune.operators.sets import find_frequent_itemsets, find_similar_sets
from tilltune.plans.playlists.documents import latest_track_sets


def similar_playlists(
    docs: DataFrame, threshold: Fraction = Fraction(4, 5), min_tracks: int = 5
) -> DataFrame:
    """Return all playlist pairs whose latest track sets have a Jaccard similarity of at least `threshold`."""
    track_sets = _track_sets(docs).filter(array_size("members") >= min_tracks)
    return find_similar_sets(track_sets, threshold).toDF(
        "playlist_a", "playlist_b", "shared_tracks", "similarity"
    )


def frequent_track_sets(
    docs: DataFrame, min_playlists: int = 5, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Return itemsets of one to three tracks that meet `min_playlists` and `min_support` among non-empty playlists."""
    itemsets = find_frequent_itemsets(_track_sets(docs), min_playlists, min_support)
    return itemsets.toDF("track_a", "track_b", "track_c", "playlists", "support")


def _track_sets(docs: DataFrame) -> DataFrame:
    return latest_track_sets(docs).select(
        col("playlist_id").alias("id"), col("track_ids").alias("members")
    )
