"""Batch and streaming readers for the input tables, and writers for Parquet results."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tilltune.sources.files import is_file
from tilltune.sources.schemas import TABLES

_JSON_SUFFIXES = (".json", ".jsonl", ".json.gz", ".jsonl.gz")

# Maximum files per micro-batch, which limits how much of a backlog is reprocessed after a restart.
FILES_PER_BATCH = 4000


def scan_table(spark: SparkSession, source: str, schema: str) -> DataFrame:
    """Read a catalog table or a path with the declared column types.

    `source` is treated as a path if it has a slash or a file suffix. Files and folders named *.json or
    *.jsonl are read as JSON Lines, all others as Parquet.
    """
    if "/" in source or source.endswith((".parquet", *_JSON_SUFFIXES)):
        return spark.read.schema(schema).load(
            source, _infer_file_format(source), mode="FAILFAST"
        )
    df = spark.table(source)
    existing_columns = {name.lower() for name in df.columns}
    declared_fields = [
        field for field in StructType.fromDDL(schema) if field.name in existing_columns
    ]
    return df.select(
        *(
            col(field.name).cast(field.dataType).alias(field.name)
            for field in declared_fields
        )
    )


def scan_json_records(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read JSON Lines, inferring the schema from all records unless one is given.

    A malformed line fails the job instead of producing a row of nulls.
    """
    return spark.read.json(path, schema=schema, mode="FAILFAST")


def scan_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read the files that arrive at `path` as a stream, oldest first."""
    reader = spark.readStream.schema(schema).format(_infer_file_format(path))
    reader = reader.options(mode="FAILFAST", maxFilesPerTrigger=files_per_batch)
    # The file source rejects a path to a single file, but accepts a glob pattern that matches it.
    parent, slash, name = path.rstrip("/").rpartition("/")
    return reader.load(f"{parent}{slash}{{{name}}}" if is_file(spark, path) else path)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at `path` and return it, read back from storage."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_bucketed(
    df: DataFrame, table_name: str, bucket_key: str, num_buckets: int
) -> None:
    """Create a catalog table bucketed by `bucket_key`, with one sorted file per bucket.

    Tables with the same bucket key and bucket count join without a shuffle. A bucketed join cannot
    split a hot key, so use this for keys that are known to be evenly distributed.
    """
    df.repartition(num_buckets, bucket_key).write.bucketBy(
        num_buckets, bucket_key
    ).sortBy(bucket_key).saveAsTable(table_name)


@dataclass(frozen=True)
class DataFolder:
    """A folder that stores each input table as `<name>.parquet`, either a single file or a folder of files."""

    spark: SparkSession
    path: str

    def table(self, name: str) -> DataFrame:
        """Read an input table with its declared schema."""
        return scan_table(self.spark, f"{self.path}/{name}.parquet", TABLES[name])

    def stream(self, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Read an input table as a file stream."""
        return scan_stream(
            self.spark, f"{self.path}/{name}.parquet", TABLES[name], files_per_batch
        )

    @property
    def orders(self) -> DataFrame:
        """One row per order."""
        return self.table("shop_orders")

    @property
    def items(self) -> DataFrame:
        """One row per unit sold."""
        return self.table("order_items")

    @property
    def products(self) -> DataFrame:
        """One row per product."""
        return self.table("products")

    @property
    def order_updates(self) -> DataFrame:
        """The change data capture (CDC) feed for orders."""
        return self.table("order_updates")

    @property
    def crawl_runs(self) -> DataFrame:
        """One row per raw crawl."""
        return self.table("crawl_runs")

    @property
    def responses(self) -> DataFrame:
        """Unprocessed API responses from the raw crawls."""
        return self.table("api_responses")

    @property
    def listings(self) -> DataFrame:
        """One row per listing entry of an archived crawl."""
        return self.table("playlist_listings")

    @property
    def documents(self) -> DataFrame:
        """One nested row per playlist fetched in an archived crawl."""
        return self.table("playlist_docs")


def _infer_file_format(path: str) -> str:
    return "json" if path.rstrip("/").endswith(_JSON_SUFFIXES) else "parquet"
