"""Individual steps that normalize nested playlists into flat tables, each as a query over a data folder.

Use these to inspect intermediate results when debugging an exported table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tilltune.functions import text
from tilltune.operators import keys, nested, windows
from tilltune.plans.playlists.documents import (
    flatten_documents,
    explode_items,
    item_values,
)
from tilltune.sources import csv_tables
from tilltune.sources.scratch import resolve_output_folder
from tilltune.sources.tables import DataFolder


def flatten_struct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested structs of the listing entries into columns."""
    return nested.flatten_struct(DataFolder(spark, data_dir).listings)


def strip_newlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each entry's description as exported, with line feeds removed."""
    description = text.strip_newlines("description").alias("description")
    return DataFolder(spark, data_dir).listings.select("entry_id", description)


def row_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each listing entry a global row index, ordered by `entry_id`."""
    entries = DataFolder(spark, data_dir).listings.select("entry_id", "id")
    return windows.add_row_index(entries, ["entry_id"], "row_index")


def explode_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each document's track ids with their positions. A document without items yields one row of nulls."""
    item_lists = flatten_documents(DataFolder(spark, data_dir).documents)
    tracks = nested.explode_array(
        item_lists, item_values("track_id"), "item_index", "track_id"
    )
    return tracks.select("doc_id", "item_index", "track_id")


def carry_parent_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item with the crawl and playlist ids of its parent document."""
    items = explode_items(
        flatten_documents(DataFolder(spark, data_dir).documents), "added_at", "track_id"
    )
    return items.select("crawl_id", "playlist_id", "added_at", "track_id")


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate listings by playlist and snapshot, keeping the first entry."""
    return keys.dedup_keep_first(
        DataFolder(spark, data_dir).listings, ["id", "snapshot_id"], "entry_id"
    )


def assert_unique_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document ids after validating that they are unique, which item numbering requires."""
    docs = DataFolder(spark, data_dir).documents.select(
        "doc_id", "crawl_id", col("id").alias("playlist_id")
    )
    return keys.assert_unique_key(docs, ["doc_id"])


def sink_csv_gzip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the flattened listing entries to gzip CSV and read them back, preserving line breaks."""
    tables = {"listings": flatten_struct(spark, data_dir)}
    return csv_tables.sink_csv_gzip(tables, resolve_output_folder(spark, out_dir))[
        "listings"
    ]
