"""Raw ingestion: store every response unmodified so that downstream tables can be rebuilt at any time."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length

from tilltune.functions.dates import date_bucket
from tilltune.operators.joins import prefilter_by_range
from tilltune.plans.crawls.pages import validate_responses
from tilltune.sources import schemas
from tilltune.sources.files import exists
from tilltune.sources.scratch import materialize
from tilltune.sources.tables import scan_json_records

RAW = "raw_responses"
QUARANTINE = "quarantined_responses"

_STORED_SCHEMA = f"{schemas.RESPONSES}, verdict STRING, fetch_date DATE, load_id STRING"
_PARTITION_COLUMNS = {RAW: ("fetch_date", "endpoint"), QUARANTINE: ("fetch_date",)}


def load_delivery(spark: SparkSession, delivery_path: str, warehouse: str) -> None:
    """Read a delivery of JSON Lines files and ingest it with `load_responses`."""
    load_responses(
        scan_json_records(spark, delivery_path, schemas.RESPONSES), warehouse
    )


def load_responses(responses: DataFrame, warehouse: str) -> None:
    """Append valid responses to the raw table and invalid ones to the quarantine table.

    Response ids already in the target table are skipped, checking only the delivery's date range.
    The load is therefore idempotent: deliveries may overlap, and an interrupted load can be rerun.
    """
    spark = responses.sparkSession
    responses = responses.dropDuplicates(["response_id"])
    fetch_date = date_bucket("fetched_at", "day").alias("fetch_date")
    validated = materialize(
        validate_responses(responses).select(*responses.columns, "verdict", fetch_date)
    )
    is_valid = col("verdict") == "ok"
    for table, df in (
        (RAW, validated.filter(is_valid)),
        (QUARANTINE, validated.filter(~is_valid)),
    ):
        if exists(spark, f"{warehouse}/{table}"):
            existing = prefilter_by_range(
                read_stored_responses(spark, warehouse, table), df, "fetch_date"
            )
            df = df.join(existing, "response_id", "left_anti")
        _append(df, f"{warehouse}/{table}", _PARTITION_COLUMNS[table])


def read_stored_responses(
    spark: SparkSession, warehouse: str, table: str = RAW
) -> DataFrame:
    """Read the raw or quarantine table. The result can be passed to any job that takes responses."""
    return spark.read.schema(_STORED_SCHEMA).parquet(f"{warehouse}/{table}")


def read_response_inventory(spark: SparkSession, warehouse: str) -> DataFrame:
    """Return all raw and quarantined responses with their body size and validation verdict."""
    stored = read_stored_responses(spark, warehouse).unionByName(
        read_stored_responses(spark, warehouse, QUARANTINE)
    )
    body_bytes = octet_length("body").cast("long").alias("body_bytes")
    return stored.select(
        "response_id", "crawl_id", "endpoint", "fetch_date", body_bytes, "verdict"
    )


def _append(df: DataFrame, path: str, partition_columns: Sequence[str]) -> None:
    """Append rows via dynamic overwrite of a new `load_id` subpartition, leaving existing data intact.

    Append mode would share its staging directory with earlier jobs and commit files left by a killed one.
    """
    writer = df.withColumn("load_id", lit(uuid4().hex)).write.partitionBy(
        *partition_columns, "load_id"
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
