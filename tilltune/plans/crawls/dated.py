"""Resumable load of daily snapshots of the six playlist tables.

Each table is partitioned by `run_date=<day>`, and every row includes its crawl's `started_at`. Once
all tables for a day are written, the marker file `finished/<day>` records how many crawls were loaded.
Readers and restarts rely only on these markers, so a partially written day is ignored and later overwritten.
"""

from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.types import StructType

from tilltune.functions.dates import date_bucket
from tilltune.plans.crawls.etl import check_crawls, count_table_rows
from tilltune.plans.playlists.records import RECORD_SCHEMAS
from tilltune.sources.csv_tables import scan_csv_gzip, sink_csv_partitions
from tilltune.sources.files import list_names, publish_text, read_text


def load_daily_snapshots(
    runs: DataFrame,
    responses: DataFrame,
    out_dir: str,
    until: date = date.max,
    days_per_step: int = 31,
) -> list[date]:
    """Write snapshots for all pending crawl days up to and including `until`, and return those days.

    Completed days are never reprocessed, so `until` should be the last day whose crawls have all
    landed. An interruption loses at most one batch of `days_per_step` days.
    """
    spark = runs.sparkSession
    runs = runs.withColumn("run_date", date_bucket("started_at", "day"))
    crawl_days = {run.run_date for run in runs.select("run_date").distinct().collect()}
    pending_days = sorted(
        day
        for day in crawl_days.difference(list_completed_days(spark, out_dir))
        if day <= until
    )
    for batch in batched(pending_days, days_per_step):
        with check_crawls(
            runs.filter(col("run_date").isin(*batch)), responses
        ) as crawls:
            tables = crawls.tables(["crawl_id", "started_at", "run_date"])
            sink_csv_partitions(
                tables, out_dir, "run_date", [day.isoformat() for day in batch]
            )
        crawl_counts = dict(crawls.sound_runs.groupBy("run_date").count().collect())
        for day in batch:
            publish_text(
                spark, f"{out_dir}/finished/{day}", str(crawl_counts.get(day, 0))
            )
    return pending_days


def list_completed_days(spark: SparkSession, out_dir: str) -> list[date]:
    """List the days that have a completion marker."""
    return [
        date.fromisoformat(name) for name in list_names(spark, f"{out_dir}/finished")
    ]


def read_daily_snapshots(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """Read the six tables for all completed days."""
    days = list_completed_days(spark, out_dir)
    tables = {}
    for name, columns in RECORD_SCHEMAS.items():
        schema = StructType.fromDDL(
            f"crawl_id BIGINT, started_at TIMESTAMP_NTZ, {columns}, run_date DATE"
        )
        if days:
            tables[name] = scan_csv_gzip(spark, f"{out_dir}/{name}", schema).filter(
                col("run_date").isin(days)
            )
        else:
            tables[name] = spark.createDataFrame([], schema)
    return tables


def read_snapshot_row_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return the `row_count` per `table_name` for each completed `run_date` with at least one loaded crawl."""
    days = [
        day
        for day in list_completed_days(spark, out_dir)
        if int(read_text(spark, f"{out_dir}/finished/{day}"))
    ]
    loaded_dates = spark.range(1).select(
        explode(lit(days).cast("array<date>")).alias("run_date")
    )
    return count_table_rows(
        read_daily_snapshots(spark, out_dir), loaded_dates, "run_date"
    )
