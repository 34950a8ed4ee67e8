"""Category, seller and product rankings, and market basket analysis.

`sales` is the output of `sales.category_sales`; the product ranking also accepts `sales.unit_sales`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    desc,
    explode,
    first,
    grouping,
    lit,
)

from tilltune.functions.dates import date_bucket
from tilltune.functions.numbers import MONEY, float_ratio, sum_money, null_to_zero
from tilltune.operators.nested import explode_pairs
from tilltune.operators.ranking import top_k_per_group
from tilltune.operators.sets import count_combinations
from tilltune.operators.windows import SlicedWindow
from tilltune.sources.scratch import materialize


def top_categories_by_month(sales: DataFrame, k: int = 3) -> DataFrame:
    """Return each month's top `k` categories by units sold. Null is one category and sorts last in ties."""
    month = date_bucket("placed_at", "month").alias("placed_month")
    unit_counts = sales.groupBy(month, "product_category").agg(
        count("*").alias("num_sold")
    )
    order_cols = [desc("num_sold"), asc_nulls_last("product_category")]
    ranked = top_k_per_group(unit_counts, ["placed_month"], order_cols, k, "sales_rank")
    return ranked.select("placed_month", "sales_rank", "product_category", "num_sold")


def top_sellers_per_category(sales: DataFrame, k: int = 3) -> DataFrame:
    """Return the top `k` non-null sellers by sales per category and month, with their share of the total."""
    group_cols = ["product_category", "placed_month"]
    totals = (
        sales.withColumn("placed_month", date_bucket("placed_at", "month"))
        .groupingSets(
            [group_cols, [*group_cols, "seller_id"]], *group_cols, "seller_id"
        )
        .agg(
            sum_money(null_to_zero("price")).alias("total_price"),
            count("*").alias("num_sold"),
            (grouping("seller_id") == 1).alias("is_market"),
        )
        .filter(col("is_market") | col("seller_id").isNotNull())
    )
    # Sort the subtotal row first so the top-k filter keeps it, avoiding a second pass.
    order_cols = [desc("is_market"), desc("total_price"), asc("seller_id")]
    group_total = first("total_price").over(
        Window.partitionBy(*group_cols).orderBy("place")
    )
    return (
        top_k_per_group(totals, group_cols, order_cols, k + 1, "place")
        .withColumn("gmv_share", float_ratio("total_price", group_total))
        .withColumn("seller_rank", col("place") - 1)
        .filter(~col("is_market"))
        .select(
            *group_cols,
            "seller_rank",
            "seller_id",
            "total_price",
            "num_sold",
            "gmv_share"
        )
    )


def product_gmv_pareto(sales: DataFrame) -> DataFrame:
    """Rank all sold products by descending sales and compute their cumulative share of the total."""
    product_totals = (
        sales.filter(col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(sum_money(null_to_zero("price")).alias("total_price"))
    )
    window = SlicedWindow(partition=[], order=["falling_price", "product_id"])
    sliced = window.cut(product_totals.withColumn("falling_price", -col("total_price")))
    grand_total = sliced.agg(F.sum("total_price")).scalar()
    return window.with_columns(
        sliced, gmv_rank=lit(1), cumulative=col("total_price")
    ).select(
        "product_id",
        "total_price",
        "gmv_rank",
        col("cumulative").cast(MONEY).alias("cumulative_price"),
        float_ratio("cumulative", grand_total).alias("cumulative_share"),
    )


def category_basket_pairs(sales: DataFrame) -> DataFrame:
    """Return joint and individual order counts and lift for each pair of co-occurring categories.

    Orders are pre-aggregated by category set. Pairs are generated once per distinct set, so their
    number scales with the category combinations rather than the order count.
    """
    baskets = materialize(count_combinations(sales, "order_id", "product_category"))
    category_counts = (
        baskets.select(explode("members").alias("category"), "count")
        .groupBy("category")
        .sum("count")
    )
    pair_counts = (
        explode_pairs(baskets, "members", "category_a", "category_b")
        .groupBy("category_a", "category_b")
        .agg(F.sum("count").alias("orders_both"))
    )
    total_baskets = baskets.agg(F.sum("count")).scalar()
    lift_denominator = col("orders_a").cast("double") * col("orders_b")
    return (
        pair_counts.join(category_counts.toDF("category_a", "orders_a"), "category_a")
        .join(category_counts.toDF("category_b", "orders_b"), "category_b")
        .select("category_a", "category_b", "orders_both", "orders_a", "orders_b")
        .withColumn(
            "lift", col("orders_both").cast("double") * total_baskets / lift_denominator
        )
    )
