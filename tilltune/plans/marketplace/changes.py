"""Change data capture (CDC) for orders, handling late, duplicate and out-of-order changes.

Each change carries the order's full new state. The latest change by event time wins, regardless of
arrival order, and always overrides the orders table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, explode, lit, struct, when

from tilltune.functions.dates import date_bucket
from tilltune.functions.numbers import MONEY, null_to_zero
from tilltune.operators.joins import semi_join, anti_join
from tilltune.operators.keys import latest_per_key
from tilltune.operators.windows import SlicedWindow
from tilltune.plans.marketplace.definitions import Scope
from tilltune.plans.marketplace.sales import (
    PURCHASE_TIME,
    join_items_products,
    orders_in_scope,
)
from tilltune.sources.scratch import materialize
from tilltune.sources.store import TableStore

_ORDER_STATE_COLUMNS = ("order_id", PURCHASE_TIME, "order_status")
_CHANGE_ORDER = ("changed_at", "update_id")


def initial_states(orders: DataFrame) -> DataFrame:
    """Convert orders to initial states, with null `changed_at` and `update_id` to sort before any change."""
    return orders.select(
        *_ORDER_STATE_COLUMNS,
        lit(False).alias("is_deleted"),
        lit(None).cast("timestamp_ntz").alias("changed_at"),
        lit(None).cast("long").alias("update_id"),
    )


def changed_states(updates: DataFrame) -> DataFrame:
    """Return the order state after each change."""
    is_deleted = (col("change_type") == "delete").alias("is_deleted")
    return updates.select(*_ORDER_STATE_COLUMNS, is_deleted, *_CHANGE_ORDER)


def deciding_states(states: DataFrame) -> DataFrame:
    """Return each order's latest state. Tombstones are kept so that an older change cannot undo a delete."""
    return latest_per_key(states, ["order_id"], _CHANGE_ORDER)


def apply_states(orders: DataFrame, latest_states: DataFrame) -> DataFrame:
    """Apply the latest states and return the id, purchase time and status of the non-deleted orders."""
    unchanged = orders.join(latest_states, "order_id", "left_anti")
    return unchanged.select(*_ORDER_STATE_COLUMNS).union(
        latest_states.filter(~col("is_deleted")).select(*_ORDER_STATE_COLUMNS)
    )


def seed_orders(store: TableStore, orders: DataFrame) -> None:
    """Initialize the stored orders table, unless it already exists."""
    if "orders" in store.current():
        return
    with store.revise() as tables:
        tables.overwrite("orders", initial_states(orders))


def merge_order_changes(store: TableStore, updates: DataFrame) -> None:
    """Upsert one batch of changes into the stored orders. Batches may arrive out of order or be replayed."""
    with store.revise() as tables:
        tables.upsert(
            "orders",
            deciding_states(changed_states(updates)),
            ["order_id"],
            deciding_states,
        )


def read_stored_orders(store: TableStore) -> DataFrame:
    """Read the non-deleted stored orders; `changed_at` is null for orders that never changed."""
    return (
        store.read("orders")
        .filter(~col("is_deleted"))
        .select(*_ORDER_STATE_COLUMNS, "changed_at")
    )


def order_status_history(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per order and status interval, numbered by `version` from 1.

    `valid_from` is null for a version that comes from the orders table, and `valid_to` is null for the
    current version. Only changed orders are sorted, in slices, since changes may be skewed to one order.
    """
    state_columns = ["order_status", "is_deleted"]
    changes = changed_states(updates).withColumn(
        "order_status", when(~col("is_deleted"), col("order_status"))
    )
    events = initial_states(semi_join(orders, updates, ["order_id"])).drop(
        PURCHASE_TIME
    )
    events = events.unionByName(changes.drop(PURCHASE_TIME).distinct())

    window = SlicedWindow(["order_id"], _CHANGE_ORDER)
    events = window.with_columns(window.cut(events), previous=state_columns)
    transitions = materialize(
        events.filter(~struct(*state_columns).eqNullSafe(col("previous"))).drop(
            "previous"
        )
    )
    transitions = window.with_columns(
        transitions, following=["changed_at"], version=lit(1)
    )
    changed = transitions.select(
        "order_id",
        col("version").cast("int"),
        *state_columns,
        col("changed_at").alias("valid_from"),
        col("following.changed_at").alias("valid_to"),
    )
    unchanged = initial_states(anti_join(orders, updates, ["order_id"]))
    unchanged = unchanged.select("order_id", lit(1).alias("version"), *state_columns)
    return changed.unionByName(unchanged, allowMissingColumns=True)


def gmv_restatement(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    updates: DataFrame,
    scope: Scope = Scope(),
) -> DataFrame:
    """Return units and GMV per month and category, before and after applying the pending changes.

    Each order's month is computed for both states first, so that the items are joined only once.
    """
    restated = apply_states(orders, deciding_states(changed_states(updates)))
    months = _order_months(orders, scope, "before").join(
        _order_months(restated, scope, "after"), "order_id", "full"
    )
    totals_by_side = (
        join_items_products(items.join(months, "order_id"), products)
        .groupBy("before", "after", "product_category")
        .agg(count("*").alias("units"), F.sum("price").alias("amount"))
        .select(
            "*", explode(create_map(lit("before"), "before", lit("after"), "after"))
        )
        .withColumnsRenamed({"key": "side", "value": "placed_month"})
        .dropna(subset="placed_month")
    )

    def sum_measure(side: str, measure: str) -> Column:
        return null_to_zero(F.sum(when(col("side") == side, col(measure))))

    return totals_by_side.groupBy("placed_month", "product_category").agg(
        sum_measure("before", "units").alias("units_before"),
        sum_measure("after", "units").alias("units_after"),
        sum_measure("before", "amount").cast(MONEY).alias("gmv_before"),
        sum_measure("after", "amount").cast(MONEY).alias("gmv_after"),
        (sum_measure("after", "amount") - sum_measure("before", "amount"))
        .cast(MONEY)
        .alias("gmv_change"),
    )


def _order_months(orders: DataFrame, scope: Scope, alias: str) -> DataFrame:
    return orders_in_scope(orders, scope).select(
        "order_id", date_bucket(PURCHASE_TIME, "month").alias(alias)
    )
