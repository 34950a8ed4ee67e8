"""Year-to-date gross merchandise value (GMV) by week.

`sales` is the result of `sales.category_sales`. It is pre-aggregated by week, so every window
partition has at most 54 rows.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline_outer,
    map_from_entries,
    struct,
    when,
)

from tilltune.functions.dates import date_bucket, in_month, period_starts
from tilltune.functions.numbers import MONEY, float_ratio, sum_money, null_to_zero
from tilltune.operators.ranking import top_k
from tilltune.operators.windows import lag_previous, running_sum
from tilltune.plans.marketplace.definitions import Scope
from tilltune.plans.marketplace.sales import category_sales

RANKING_MONTH = date(2017, 11, 1)
TOP_CATEGORIES = 3
BY_CATEGORY = ("product_category",)


def weekly_totals(
    sales: DataFrame, by: Sequence[str] = BY_CATEGORY, *extra_aggs: Column
) -> DataFrame:
    """Compute `total_price` and any `extra_aggs` per group and `placed_week` with sales."""
    week = date_bucket("placed_at", "week").alias("placed_week")
    return sales.groupBy(*by, week).agg(
        sum_money("price").alias("total_price"), *extra_aggs
    )


def with_gmv(weeks: DataFrame, by: Sequence[str] = BY_CATEGORY) -> DataFrame:
    """Add `gmv`, the running sum of `total_price` per group; null until the first non-null price."""
    return weeks.withColumn("gmv", running_sum("total_price", by, "placed_week"))


def with_growth_rate(weeks: DataFrame, by: Sequence[str] = BY_CATEGORY) -> DataFrame:
    """Add `gmv_growth_rate`, the plain ratio of `gmv` to that of the group's previous row."""
    return weeks.withColumn(
        "gmv_growth_rate", float_ratio("gmv", lag_previous("gmv", by, "placed_week"))
    )


def top_categories(
    sales: DataFrame, month: date = RANKING_MONTH, k: int = TOP_CATEGORIES
) -> DataFrame:
    """Return the top `k` categories by units sold (`num_sold`) in `month`. Null is ranked as a category."""
    grouped_sales = sales.filter(in_month("placed_at", month)).groupBy(
        "product_category"
    )
    return top_k(
        grouped_sales.agg(count("*").alias("num_sold")),
        "num_sold",
        k,
        "product_category",
    )


def join_top_k(categories: DataFrame, weeks: DataFrame) -> DataFrame:
    """Left join `categories` to their weekly totals. A null category never matches and yields one null row."""
    return categories.select("product_category").join(weeks, "product_category", "left")


def cumulative_gmv(sales: DataFrame, categories: DataFrame) -> DataFrame:
    """Return weekly `total_price` and `gmv` for any given selection of `categories`."""
    weeks = with_gmv(join_top_k(categories, weekly_totals(sales)))
    return weeks.select("placed_week", "product_category", "total_price", "gmv")


def top_category_weekly_totals(
    sales: DataFrame, month: date = RANKING_MONTH, k: int = TOP_CATEGORIES
) -> DataFrame:
    """Return the weekly totals of `top_categories`, like `join_top_k` but in a single pass over the sales.

    Categories are ranked from their weekly totals, which are collected into an array and exploded afterwards.
    """
    weeks = weekly_totals(
        sales, BY_CATEGORY, count_if(in_month("placed_at", month)).alias("num_sold")
    )
    week_struct = when(
        col("product_category").isNotNull(), struct("placed_week", "total_price")
    )
    categories = weeks.groupBy("product_category").agg(
        F.sum("num_sold").alias("num_sold"), collect_list(week_struct).alias("weeks")
    )
    top_ranked = top_k(
        categories.filter(col("num_sold") > 0), "num_sold", k, "product_category"
    )
    return top_ranked.select("product_category", inline_outer("weeks"))


def gmv_growth_report(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    scope: Scope = Scope(),
    month: date = RANKING_MONTH,
    k: int = TOP_CATEGORIES,
) -> DataFrame:
    """Report the full year's weekly GMV and growth for the top `k` categories by units sold in `month`.

    A ranking month outside the year returns no rows, so that a forgotten parameter gets noticed.
    """
    return (
        top_category_weekly_totals(
            category_sales(orders, items, products, scope), month, k
        )
        .transform(with_gmv)
        .transform(with_growth_rate)
        .select("placed_week", "product_category", "gmv", "gmv_growth_rate")
        .orderBy(asc_nulls_last("placed_week"), asc_nulls_last("product_category"))
    )


def gmv_growth_all_weeks(sales: DataFrame, year: int = Scope.year) -> DataFrame:
    """Return GMV and growth per non-null category for every week of the year, zero-filling missing sales."""
    weeks = weekly_totals(sales.filter(col("product_category").isNotNull()))
    totals_by_week = map_from_entries(
        collect_list(struct("placed_week", "total_price"))
    )
    total = null_to_zero(col("by_week")[col("placed_week")]).cast(MONEY)
    return (
        weeks.groupBy("product_category")
        .agg(totals_by_week.alias("by_week"))
        .withColumn("placed_week", explode(period_starts(year, "week")))
        .select("placed_week", "product_category", total.alias("total_price"))
        .transform(with_gmv)
        .transform(with_growth_rate)
    )


def seller_cumulative_gmv(sales: DataFrame) -> DataFrame:
    """Return GMV and growth per seller, category and week with sales. Null keys form their own groups."""
    by = ["seller_id", "product_category"]
    return with_growth_rate(with_gmv(weekly_totals(sales, by), by), by)
