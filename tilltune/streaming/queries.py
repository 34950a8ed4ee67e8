"""Entry points that run each streaming job over all available files in a data folder.

Each returns its result table. Given the `out_dir` of an earlier run, it resumes from that checkpoint
and reads only the files that have arrived since.
"""

from pyspark.sql import DataFrame, SparkSession

from tilltune.sources.scratch import release
from tilltune.sources.store import open_store
from tilltune.sources.tables import DataFolder
from tilltune.streaming import crawls, marketplace, order_match


def stream_active_sellers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count sellers and active sellers per day, week and month from the stream of order items."""
    data = DataFolder(spark, data_dir)
    job = marketplace.active_sellers_job(data.orders, data.stream("order_items"))
    return job.catch_up(open_store(spark, out_dir))


def stream_category_gmv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute weekly units, sales and GMV per category from the stream of order items."""
    data = DataFolder(spark, data_dir)
    job = marketplace.category_gmv_job(
        data.orders, data.stream("order_items"), data.products
    )
    return job.catch_up(open_store(spark, out_dir))


def stream_order_status_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count orders per purchase month and status from the stream of order changes."""
    data = DataFolder(spark, data_dir)
    job = marketplace.order_status_counts_job(data.orders, data.stream("order_updates"))
    return job.catch_up(open_store(spark, out_dir))


def stream_order_item_match(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return every order item, matched to its order if the two were loaded within a day of each other."""
    data = DataFolder(spark, data_dir)
    store = open_store(spark, out_dir)
    backlog = order_match.list_backlog_files(data.orders, data.items)
    job = order_match.order_item_match_job(
        data.stream("shop_orders"), data.stream("order_items"), backlog=backlog
    )
    job.catch_up(store)
    release(backlog)
    return order_match.read_all_item_matches(store)


def stream_playlist_tracks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract the items of every playlist page from the stream of responses."""
    job = crawls.playlist_tracks_job(
        DataFolder(spark, data_dir).stream("api_responses")
    )
    return job.catch_up(open_store(spark, out_dir))


def stream_playlist_completion(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report which playlists have been fully ingested from the stream of responses."""
    job = crawls.playlist_completion_job(
        DataFolder(spark, data_dir).stream("api_responses")
    )
    return job.catch_up(open_store(spark, out_dir))


def stream_response_error_rates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute failure and throttling metrics per endpoint and one-hour sliding window from the response stream."""
    job = crawls.error_rates_job(DataFolder(spark, data_dir).stream("api_responses"))
    return job.catch_up(open_store(spark, out_dir))


def stream_snapshot_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each playlist's latest snapshot id from the stream of listing entries."""
    job = crawls.snapshot_store_job(
        DataFolder(spark, data_dir).stream("playlist_listings")
    )
    return job.catch_up(open_store(spark, out_dir))
