"""Read listing entries from JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession

from tilltune.operators.nested import conform_to_schema, flatten_struct
from tilltune.sources.tables import scan_json_records

FLAT_ENTRY_SCHEMA = """
    entry_id BIGINT, id STRING, name STRING, description STRING, snapshot_id STRING, tracks_href STRING,
    tracks_total BIGINT
"""


def read_flat_listing_records(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read one flattened row per record. The output schema is fixed, even if a field is missing from every record."""
    return conform_to_schema(
        flatten_struct(scan_json_records(spark, path, schema)), FLAT_ENTRY_SCHEMA
    )
