"""Keeping the table of daily orders per seller current while orders and items are being loaded.

The store holds three tables, which each step changes together:

- `waiting`: (order, seller) pairs whose items have been loaded, but not yet their order;
- `counted`: pairs that are in the result, so that a further unit does not count them again;
- `seller_days`: the result.

Its progress is the latest `loaded_at` taken in from each source table. The tables may be delivered at
different paces, and the rows of one instant in several deliveries, so that instant is read again.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, when

from tilltune.functions.dates import date_bucket, epoch_micros, local_time
from tilltune.operators.batches import compute_batch_upper_bounds
from tilltune.operators.joins import keyed_join, prefilter_by_range
from tilltune.operators.reports import union_tables
from tilltune.plans.marketplace.definitions import Scope
from tilltune.plans.marketplace.sales import PURCHASE_TIME, is_in_scope
from tilltune.sources.scratch import materialize, release
from tilltune.sources.store import TableStore

SELLER_DAYS = "seller_days"

_ORDER_SELLER_KEY = ("order_id", "seller_id")
_SELLER_DAY_KEY = ("placed_date", "seller_id")


def load_seller_days_increment(
    store: TableStore,
    orders: DataFrame,
    items: DataFrame,
    until: datetime,
    scope: Scope = Scope(),
) -> None:
    """Take in the rows loaded since the last step, up to and including `until`.

    `orders` and `items` are the source tables as far as they have been delivered, each in the order of
    its `loaded_at`. A step that has been taken before changes no result.
    """
    since = get_watermarks(store)
    has_arrived = col("loaded_at") <= local_time(until)
    latest = (
        _pending_rows(orders, items, since)
        .filter(has_arrived)
        .groupBy("source")
        .agg(F.max("loaded_at"))
    )
    reached = since | dict(latest.collect())
    new_items = items.filter(has_arrived & _loaded_since(since.get("items"))).select(
        *_ORDER_SELLER_KEY, "loaded_at"
    )
    arrived_orders = orders.filter(has_arrived).select(
        "order_id",
        when(is_in_scope(scope), date_bucket(PURCHASE_TIME, "day")).alias(
            "placed_date"
        ),
        col("loaded_at").alias("order_loaded_at"),
    )

    with store.revise() as tables:
        pending = tables.read("waiting", like=new_items).unionByName(new_items)
        pending = materialize(
            pending.groupBy(*_ORDER_SELLER_KEY).agg(
                F.min("loaded_at").alias("loaded_at")
            )
        )
        # Being an inner join, this can broadcast a small batch and leave the orders where they are.
        complete_at = greatest("loaded_at", "order_loaded_at").alias("complete_at")
        matched = materialize(
            pending.join(arrived_orders, "order_id").select(
                *_ORDER_SELLER_KEY, "placed_date", complete_at
            )
        )
        tables.overwrite(
            "waiting", keyed_join(pending, matched, _ORDER_SELLER_KEY, "left_anti")
        )

        pairs = matched.dropna(subset="placed_date")
        if "counted" in tables:
            pairs = keyed_join(
                pairs,
                prefilter_by_range(tables.read("counted"), pairs, "placed_date"),
                _ORDER_SELLER_KEY,
                "left_anti",
            )
        additions = tables.accumulate("counted", pairs).withColumn(
            "orders_received", lit(1)
        )
        tables.upsert(
            SELLER_DAYS,
            _aggregate_seller_days(additions),
            _SELLER_DAY_KEY,
            _aggregate_seller_days,
        )
        tables.progress = {source: time.isoformat() for source, time in reached.items()}
    release(pending, matched)


def backfill_seller_days(
    store: TableStore,
    orders: DataFrame,
    items: DataFrame,
    steps: int = 1,
    scope: Scope = Scope(),
) -> DataFrame:
    """Take in everything that is outstanding, in equally long steps of time, and return the stored table."""
    ends = compute_batch_upper_bounds(
        _pending_rows(orders, items, get_watermarks(store)),
        epoch_micros(col("loaded_at")),
        steps,
    )
    # Without any rows, one empty step makes sure that the tables exist.
    for until in [
        datetime(1970, 1, 1) + timedelta(microseconds=end) for end in ends
    ] or [datetime.min]:
        load_seller_days_increment(store, orders, items, until, scope)
    return store.read(SELLER_DAYS)


def get_watermarks(store: TableStore) -> dict[str, datetime]:
    """The latest `loaded_at` taken in from the 'orders' and from the 'items', if any."""
    return {
        source: datetime.fromisoformat(time)
        for source, time in (store.current().progress or {}).items()
    }


def _pending_rows(
    orders: DataFrame, items: DataFrame, since: dict[str, datetime]
) -> DataFrame:
    """The `source` and `loaded_at` of the rows that may not have been taken in yet."""
    sources = {"orders": orders, "items": items}
    times = {
        source: rows.filter(_loaded_since(since.get(source))).select("loaded_at")
        for source, rows in sources.items()
    }
    return union_tables(times, "source")


def _loaded_since(cursor: datetime | None) -> Column:
    return col("loaded_at") >= local_time(cursor) if cursor else lit(True)


def _aggregate_seller_days(rows: DataFrame) -> DataFrame:
    """One row per seller and day. Days stay together in the files, so a late row rewrites few of them."""
    return (
        rows.groupBy(*_SELLER_DAY_KEY)
        .agg(
            F.sum("orders_received").alias("orders_received"),
            F.max("complete_at").alias("complete_at"),
        )
        .hint("rebalance", "placed_date")
    )
