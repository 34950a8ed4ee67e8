"""Match the stream of order items to the stream of orders.

Spark's stream-stream join would drop late items, process all items of one order in a single task,
and never emit the items still pending when the streams end. Instead, both streams feed one batch
join, whose state is two small tables: pending items, and orders that may still be matched. Both
retain rows for roughly the tolerance window, unless files with older rows are known to be still
unread.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from tilltune.functions.dates import local_time
from tilltune.plans.marketplace.sales import select_order_columns
from tilltune.sources.scratch import cached, materialize
from tilltune.sources.store import Revision, TableStore
from tilltune.streaming.runner import StreamJob

MATCHES_TABLE = "item_matches"

_ITEM_COLUMNS = ("order_id", "order_item_id", "seller_id", "price", "loaded_at")
_ORDER_COLUMNS = ("order_id", "placed_at", "order_status", "order_loaded_at")
_LOAD_TIME_COLUMNS = ("order_loaded_at", "loaded_at")


def order_item_match_job(
    order_stream: DataFrame,
    item_stream: DataFrame,
    tolerance: timedelta = timedelta(hours=24),
    allowed_lateness: timedelta = timedelta(0),
    backlog: DataFrame | None = None,
) -> StreamJob:
    """Append each item once, flagged as `matched` if its order was loaded within `tolerance` before or after it.

    The files in `backlog`, from `list_backlog_files`, may arrive in any order: no row expires while an unread
    one could match it. Otherwise, each stream must arrive in `loaded_at` order, within `allowed_lateness`.
    A row that arrives later than that can miss its match, but no item is ever dropped.
    """
    combined_stream = _union_orders_and_items(
        order_stream, item_stream, *([] if backlog is None else [_file_path_column()])
    )

    def has_expired(time_column: str, watermark: datetime | None) -> Column:
        return (
            col(time_column) < local_time(watermark - tolerance - allowed_lateness)
            if watermark
            else lit(False)
        )

    def apply_batch(revision: Revision, batch_df: DataFrame) -> None:
        with cached(batch_df):
            match_batch(revision, batch_df)

    def match_batch(revision: Revision, batch_df: DataFrame) -> None:
        orders = _union_with_stored(
            revision,
            "recent_orders",
            batch_df.filter(isnotnull("order_loaded_at")).select(*_ORDER_COLUMNS),
        )
        items = _union_with_stored(
            revision,
            "waiting_items",
            batch_df.filter(isnotnull("loaded_at")).select(*_ITEM_COLUMNS),
        )
        load_times = _union_with_stored(
            revision, "clocks", batch_df.select(*_LOAD_TIME_COLUMNS)
        )
        watermarks = revision.overwrite(
            "clocks",
            load_times.agg(*(F.max(name).alias(name) for name in _LOAD_TIME_COLUMNS)),
        )
        if backlog is not None:
            processed_files = revision.overwrite(
                "read_files",
                _union_with_stored(
                    revision, "read_files", batch_df.select("file")
                ).distinct(),
            )
            unread_load_times = backlog.join(
                processed_files, "file", "left_anti"
            ).select(*_LOAD_TIME_COLUMNS)
            watermarks = watermarks.union(unread_load_times).agg(
                *map(F.min, _LOAD_TIME_COLUMNS)
            )
        order_watermark, item_watermark = watermarks.first()

        joined_df = items.join(orders, "order_id", "left")
        is_resolved = col("order_loaded_at").isNotNull() | has_expired(
            "loaded_at", order_watermark
        )
        is_within_tolerance = (
            F.abs(col("order_loaded_at") - col("loaded_at")) <= tolerance
        )
        is_matched = coalesce(is_within_tolerance, lit(False)).alias("matched")
        order_columns = [
            when(is_within_tolerance, col(name)).alias(name)
            for name in ("placed_at", "order_status")
        ]
        revision.accumulate(
            MATCHES_TABLE,
            joined_df.filter(is_resolved).select(
                *_ITEM_COLUMNS, is_matched, *order_columns
            ),
        )
        revision.overwrite(
            "waiting_items", joined_df.filter(~is_resolved).select(*_ITEM_COLUMNS)
        )
        revision.overwrite(
            "recent_orders",
            orders.filter(~has_expired("order_loaded_at", item_watermark)),
        )

    return StreamJob(combined_stream, apply_batch, MATCHES_TABLE)


def list_backlog_files(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return each `file` currently in the two tables, with its earliest load time."""
    min_load_times = (F.min(name).alias(name) for name in _LOAD_TIME_COLUMNS)
    return materialize(
        _union_orders_and_items(orders, items, _file_path_column())
        .groupBy("file")
        .agg(*min_load_times)
    )


def read_all_item_matches(store: TableStore) -> DataFrame:
    """Return the output so far plus pending items marked as unmatched, as if both streams ended now."""
    revision = store.current()
    pending_items = revision.read("waiting_items").withColumn("matched", lit(False))
    return revision.read(MATCHES_TABLE).unionByName(
        pending_items, allowMissingColumns=True
    )


def _union_orders_and_items(
    orders: DataFrame, items: DataFrame, *extra_columns: Column
) -> DataFrame:
    order_times = select_order_columns(
        orders, col("loaded_at").alias("order_loaded_at"), *extra_columns
    )
    return items.select(*_ITEM_COLUMNS, *extra_columns).unionByName(
        order_times, allowMissingColumns=True
    )


def _file_path_column() -> Column:
    return col("_metadata.file_path").alias("file")


def _union_with_stored(revision: Revision, table_name: str, df: DataFrame) -> DataFrame:
    return df.unionByName(revision.read(table_name, like=df))
