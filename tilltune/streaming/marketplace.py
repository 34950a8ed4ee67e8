"""Streaming jobs that maintain marketplace metrics. Each reuses the definitions of its batch report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tilltune.functions.dates import date_bucket
from tilltune.functions.numbers import sum_money
from tilltune.operators.joins import keyed_join
from tilltune.plans.marketplace import activity, changes, gmv, sales
from tilltune.plans.marketplace.definitions import Scope, Thresholds
from tilltune.sources.store import Revision
from tilltune.streaming.runner import StreamJob, flag_new_keys

# The date comes first so that lookups can skip files for other dates.
_PERIOD_KEY = ("period_start", "grain")
_STATUS_GROUP_KEY = ("placed_month", "order_status")


def active_sellers_job(
    orders: DataFrame,
    item_stream: DataFrame,
    scope: Scope = Scope(),
    thresholds: Thresholds = Thresholds(),
) -> StreamJob:
    """Maintain `sellers` and `num_active_sellers` per day, week and month as items arrive.

    Streaming state deduplicates (order, seller) pairs, so a pair whose items span batches is counted once.
    An order must be in `orders` by the time its first item arrives. Each batch appends per-seller order
    counts, and increments the period counts for sellers that first appear or reach the threshold.
    """
    seller_period_key = [*_PERIOD_KEY, "seller_id"]

    def sum_order_counts(counts: DataFrame) -> DataFrame:
        summed_df = counts.groupBy(*seller_period_key).agg(
            F.sum("orders_received").alias("orders_received")
        )
        return summed_df.repartitionByRange(*seller_period_key).sortWithinPartitions(
            *seller_period_key
        )

    def sum_seller_counts(counts: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("sellers", "num_active_sellers"))
        return counts.groupBy("grain", "period_start").agg(*sums)

    def apply_batch(revision: Revision, batch_df: DataFrame) -> None:
        new_pairs = sales.join_items_orders(
            batch_df.filter("is_new"), sales.orders_in_scope(orders, scope)
        )
        order_deltas = revision.accumulate(
            "seller_periods",
            sum_order_counts(activity.seller_period_orders(new_pairs)),
            sum_order_counts,
        )
        stored_df = revision.lookup("seller_periods", order_deltas, seller_period_key)
        totals = stored_df.groupBy(*seller_period_key).agg(
            F.sum("orders_received").alias("after")
        )
        previous_count = col("after") - col("orders_received")
        threshold = thresholds.for_grain()
        is_newly_active = (col("after") >= threshold) & (
            (previous_count == 0) | (previous_count < threshold)
        )
        seller_deltas = keyed_join(order_deltas, totals, seller_period_key).withColumns(
            {
                "sellers": (previous_count == 0).cast("long"),
                "num_active_sellers": is_newly_active.cast("long"),
            }
        )
        revision.upsert(
            "active_sellers",
            sum_seller_counts(seller_deltas),
            _PERIOD_KEY,
            sum_seller_counts,
        )

    pair_stream = flag_new_keys(item_stream, ["order_id", "seller_id"])
    return StreamJob(pair_stream, apply_batch, "active_sellers", is_stateful=True)


def category_gmv_job(
    orders: DataFrame,
    item_stream: DataFrame,
    products: DataFrame,
    scope: Scope = Scope(),
) -> StreamJob:
    """Maintain weekly units, sales and GMV per category. A late-arriving sale also updates all later weeks.

    The table has one row per category and week regardless of sales volume, so each batch overwrites it.
    """

    def apply_batch(revision: Revision, items: DataFrame) -> None:
        sales_df = sales.category_sales(orders, items, products, scope)
        batch_totals = gmv.weekly_totals(
            sales_df, gmv.BY_CATEGORY, count("*").alias("num_sold")
        )
        merged_totals = (
            batch_totals.unionByName(
                revision.read("category_gmv", like=batch_totals).drop("gmv")
            )
            .groupBy("placed_week", "product_category")
            .agg(
                F.sum("num_sold").alias("num_sold"),
                sum_money("total_price").alias("total_price"),
            )
        )
        revision.overwrite("category_gmv", gmv.with_gmv(merged_totals))

    return StreamJob(
        item_stream.select("order_id", "product_id", "price"),
        apply_batch,
        "category_gmv",
    )


def order_status_counts_job(orders: DataFrame, update_stream: DataFrame) -> StreamJob:
    """Maintain order counts per purchase month and status as changes arrive.

    `orders` is the initial snapshot and must not change for the lifetime of the job. Only changed orders are
    stored. Each batch decrements the counts of its orders' old groups and increments those of the new ones.
    """

    def apply_batch(revision: Revision, updates: DataFrame) -> None:
        new_states = changes.deciding_states(changes.changed_states(updates))
        old_states = revision.lookup("changed_orders", new_states, ["order_id"])
        new_states = revision.upsert(
            "changed_orders", new_states, ["order_id"], changes.deciding_states
        )

        before_df = changes.apply_states(
            orders.join(new_states, "order_id", "left_semi"), old_states
        )
        after_df = changes.deciding_states(old_states.unionByName(new_states)).filter(
            ~col("is_deleted")
        )
        old_counts = (
            revision.read("status_counts")
            if "status_counts" in revision
            else _to_order_count_deltas(orders, 1)
        )
        new_counts = (
            old_counts.union(_to_order_count_deltas(before_df, -1))
            .union(_to_order_count_deltas(after_df, 1))
            .groupBy(*_STATUS_GROUP_KEY)
            .agg(F.sum("order_count").alias("order_count"))
        )
        revision.overwrite("status_counts", new_counts.filter(col("order_count") > 0))

    return StreamJob(update_stream, apply_batch, "status_counts")


def _to_order_count_deltas(orders: DataFrame, delta: int) -> DataFrame:
    month = date_bucket(sales.PURCHASE_TIME, "month").alias("placed_month")
    return orders.select(month, "order_status", lit(delta).alias("order_count"))
