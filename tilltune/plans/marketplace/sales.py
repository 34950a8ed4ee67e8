"""The two base tables for all reports: order-seller pairs and unit-level sales."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tilltune.functions.dates import in_year
from tilltune.plans.marketplace.definitions import Scope

PURCHASE_TIME = "order_purchase_timestamp"


def select_order_columns(orders: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select the order columns used by reports plus `extra_cols`, aliasing the purchase time as `placed_at`."""
    return orders.select(
        "order_id", col(PURCHASE_TIME).alias("placed_at"), "order_status", *extra_cols
    )


def has_status(status: str) -> Column:
    """Return a predicate for an exact order status match (case- and whitespace-sensitive)."""
    return col("order_status") == status


def is_in_scope(scope: Scope) -> Column:
    """Return a predicate matching orders with the scope's purchase year and status."""
    return in_year(PURCHASE_TIME, scope.year) & has_status(scope.status)


def orders_in_scope(orders: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Filter orders by the scope's year and status. Both predicates are pushed down to the Parquet scan."""
    return orders.filter(is_in_scope(scope))


def join_items_orders(
    items: DataFrame, orders: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the order's `placed_at` and `order_status` to each item."""
    return items.join(select_order_columns(orders), "order_id", how)


def join_items_products(items: DataFrame, products: DataFrame) -> DataFrame:
    """Add `product_category` to each item; null for a null or unknown product.

    The products table grows over time, so there is no broadcast hint. Spark broadcasts it while
    it is small, and otherwise splits the skewed partitions caused by best-selling products.
    """
    categories = products.select(
        "product_id", col("product_category_name").alias("product_category")
    )
    return items.join(categories, "product_id", "left")


def order_seller_pairs(items: DataFrame) -> DataFrame:
    """Return the distinct (`order_id`, `seller_id`) pairs in `items`."""
    return items.select("order_id", "seller_id").distinct()


def seller_orders(
    orders: DataFrame, items: DataFrame, scope: Scope = Scope()
) -> DataFrame:
    """Return one row per in-scope order and seller: `order_id`, `seller_id`, `placed_at`.

    Activity is measured in orders, not units, and a null seller counts as one seller. Items are
    deduplicated to pairs before the join, so even a very large order contributes one row per seller.
    """
    return join_items_orders(
        order_seller_pairs(items), orders_in_scope(orders, scope)
    ).drop("order_status")


def unit_sales(
    orders: DataFrame, items: DataFrame, scope: Scope = Scope()
) -> DataFrame:
    """Return one row per in-scope unit sold, with its order's time and status. Duplicates are kept."""
    return join_items_orders(items, orders_in_scope(orders, scope))


def category_sales(
    orders: DataFrame, items: DataFrame, products: DataFrame, scope: Scope = Scope()
) -> DataFrame:
    """Return `unit_sales` enriched with `product_category`."""
    return join_items_products(unit_sales(orders, items, scope), products)
