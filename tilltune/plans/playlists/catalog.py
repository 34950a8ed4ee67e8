"""Maintain an incrementally updated catalog of all observed tracks.

Track ids are random, so even a small batch overlaps every stored file. Each batch therefore only appends
its own deduplicated rows, and a track's rows are merged on read or during compaction.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tilltune.operators.keys import latest_per_key
from tilltune.plans.playlists.documents import (
    TRACK_ATTRIBUTES,
    flatten_documents,
    explode_items,
)
from tilltune.sources.store import TableStore

# Stored with each track so that later batches can determine which observation is newer.
_OBSERVATION_ORDER = ("last_seen_at", "doc_id", "item_index")


def upsert_tracks(store: TableStore, docs: DataFrame) -> None:
    """Upsert a batch's tracks, keeping the latest observation. Idempotent and independent of batch order."""
    tracks = explode_items(
        flatten_documents(docs), "track_id", *TRACK_ATTRIBUTES
    ).dropna(subset="track_id")
    observations = tracks.select(
        "track_id",
        *TRACK_ATTRIBUTES,
        col("fetched_at").alias("first_seen_at"),
        col("fetched_at").alias("last_seen_at"),
        "doc_id",
        "item_index",
    )
    with store.revise() as tables:
        tables.accumulate(
            "tracks", _merge_observations(observations), _merge_observations
        )


def read_stored_tracks(store: TableStore) -> DataFrame:
    """Return each track's latest attributes with its first-seen and last-seen timestamps."""
    return _merge_observations(store.read("tracks")).drop("doc_id", "item_index")


def _merge_observations(sightings: DataFrame) -> DataFrame:
    first_seen = F.min("first_seen_at").alias("first_seen_at")
    return latest_per_key(sightings, ["track_id"], _OBSERVATION_ORDER, first_seen)
