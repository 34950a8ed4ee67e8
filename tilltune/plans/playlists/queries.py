"""Entry points that run the playlist archive jobs on a data directory with default parameters.

Jobs that persist tables write them to `out_dir` (a scratch directory by default) and return the written data.
"""

from pyspark.sql import DataFrame, SparkSession

from tilltune.operators.batches import BACKFILL_BATCHES, split_into_batches
from tilltune.plans.playlists import (
    artists,
    catalog,
    checks,
    classification,
    contents,
    documents,
    history,
    recommendations,
    records,
    similarity,
    sketches,
)
from tilltune.sources.csv_tables import sink_csv_gzip
from tilltune.sources.scratch import resolve_output_folder
from tilltune.sources.store import open_store
from tilltune.sources.tables import DataFolder

_DOCUMENT_ORDER = ("doc_id",)


def items_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flattened, indexed row per document item."""
    return documents.items_normalized(DataFolder(spark, data_dir).documents)


def artists_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flattened row per artist credit in each document."""
    return documents.artists_normalized(DataFolder(spark, data_dir).documents)


def category_playlist_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the listed playlists as gzip CSV."""
    table = records.category_playlist_records(DataFolder(spark, data_dir).listings)
    return _export("category_playlist_records", table, out_dir)


def playlist_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each fetched playlist's follower count as gzip CSV."""
    return _export(
        "playlist_records",
        records.playlist_records(_read_flat_documents(spark, data_dir)),
        out_dir,
    )


def tracks_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export distinct tracks as gzip CSV for each crawl that passes the key uniqueness check."""
    docs = DataFolder(spark, data_dir).documents
    return checks.export_checked_tracks(docs, resolve_output_folder(spark, out_dir))[
        "tracks_records"
    ]


def playlist_track_id_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the indexed playlist-to-track bridge table as gzip CSV."""
    table = records.playlist_track_id_records(
        _read_flat_documents(spark, data_dir), order=_DOCUMENT_ORDER
    )
    return _export("playlist_track_id_records", table, out_dir)


def track_artist_id_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the indexed track-to-artist bridge table as gzip CSV."""
    table = records.track_artist_id_records(
        _read_flat_documents(spark, data_dir), order=_DOCUMENT_ORDER
    )
    return _export("track_artist_id_records", table, out_dir)


def artists_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each crawl's distinct artists, with the row index of their first credit, as gzip CSV."""
    table = records.artists_records(
        _read_flat_documents(spark, data_dir), order=_DOCUMENT_ORDER
    )
    return _export("artists_records", table, out_dir)


def playlist_table_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the six tables for null keys, duplicate keys and unfetched playlists."""
    data = DataFolder(spark, data_dir)
    return checks.playlist_table_checks(data.listings, data.documents)


def track_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find conflicting versions of the same track id within a crawl."""
    return checks.track_key_conflicts(DataFolder(spark, data_dir).documents)


def listing_document_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listing entries with a missing or mismatched document."""
    data = DataFolder(spark, data_dir)
    return checks.listing_document_mismatches(data.listings, data.documents)


def track_catalog_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill the track catalog by upserting the full archive in batches, and return the result."""
    store = open_store(spark, out_dir)
    for batch in split_into_batches(
        DataFolder(spark, data_dir).documents, "doc_id", BACKFILL_BATCHES
    ):
        catalog.upsert_tracks(store, batch)
    return catalog.read_stored_tracks(store)


def track_popularity_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each track's popularity history by crawl date."""
    return history.track_popularity_history(DataFolder(spark, data_dir).documents)


def playlist_follower_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each playlist's week-over-week follower growth."""
    return history.playlist_follower_growth(DataFolder(spark, data_dir).documents)


def category_playlist_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, added and dropped playlists per category and week."""
    return history.category_playlist_history(DataFolder(spark, data_dir).listings)


def playlist_track_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals during which each track was in each playlist."""
    return history.playlist_track_intervals(DataFolder(spark, data_dir).documents)


def playlist_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each playlist's current item, track and artist counts, popularity statistics and top artist."""
    return contents.playlist_profiles(DataFolder(spark, data_dir).documents)


def track_additions_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate current playlist tracks by month added and album type."""
    return contents.track_additions_by_month(DataFolder(spark, data_dir).documents)


def top_tracks_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 tracks per category."""
    data = DataFolder(spark, data_dir)
    return contents.top_tracks_per_category(data.listings, data.documents)


def category_track_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tracks shared by each pair of categories."""
    data = DataFolder(spark, data_dir)
    return contents.category_track_overlap(data.listings, data.documents)


def similar_playlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of playlists with near-duplicate track sets."""
    return similarity.similar_playlists(DataFolder(spark, data_dir).documents)


def frequent_track_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of one to three tracks across playlists."""
    return similarity.frequent_track_sets(DataFolder(spark, data_dir).documents)


def artist_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each artist's tracks, playlists and playlist followers."""
    return artists.artist_reach(DataFolder(spark, data_dir).documents)


def artist_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name variants and preferred name of each artist with multiple names."""
    return artists.artist_name_variants(DataFolder(spark, data_dir).documents)


def artist_collaborations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of artists who are credited together."""
    return artists.artist_collaborations(DataFolder(spark, data_dir).documents)


def artist_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the artist collaboration graph."""
    return artists.artist_components(DataFolder(spark, data_dir).documents)


def artist_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each artist's PageRank in the collaboration graph."""
    return artists.artist_pagerank(DataFolder(spark, data_dir).documents)


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the artist collaboration graph."""
    return artists.artist_communities(DataFolder(spark, data_dir).documents)


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct track and artist counts per category and week."""
    data = DataFolder(spark, data_dir)
    return sketches.approx_category_reach(data.listings, data.documents)


def approx_frequent_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters: artists with a significant share of all credits."""
    return sketches.approx_frequent_artists(DataFolder(spark, data_dir).documents)


def playlist_track_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten recommended tracks per playlist, along with a held-out track."""
    return recommendations.playlist_track_recommendations(
        DataFolder(spark, data_dir).documents
    )


def playlist_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual category of each newly listed playlist."""
    data = DataFolder(spark, data_dir)
    return classification.playlist_category_prediction(data.listings, data.documents)


def _read_flat_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.flatten_documents(DataFolder(spark, data_dir).documents)


def _export(name: str, table: DataFrame, out_dir: str | None) -> DataFrame:
    return sink_csv_gzip(
        {name: table}, resolve_output_folder(table.sparkSession, out_dir)
    )[name]
