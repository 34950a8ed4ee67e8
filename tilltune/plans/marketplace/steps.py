"""Intermediate steps of the two marketplace reports, each exposed as a query over a data folder.

Use these to inspect the rows at each stage when debugging a report.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, avg, col, count, desc, year

from tilltune.functions import dates
from tilltune.operators import ranking, windows
from tilltune.plans.marketplace import activity, gmv, queries, sales
from tilltune.plans.marketplace.definitions import ACTIVITY_GRAINS, Scope, Thresholds
from tilltune.sources.scratch import materialize
from tilltune.sources.tables import DataFolder


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order items with their declared schema."""
    return DataFolder(spark, data_dir).items


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and rename the order columns used by the reports."""
    return sales.select_order_columns(DataFolder(spark, data_dir).orders)


def filter_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter orders to the reporting year."""
    return DataFolder(spark, data_dir).orders.filter(
        dates.in_year(sales.PURCHASE_TIME, Scope.year)
    )


def filter_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to delivered orders."""
    return DataFolder(spark, data_dir).orders.filter(sales.has_status(Scope.status))


def filter_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter sales to the month used to rank categories."""
    return queries.category_sales(spark, data_dir).filter(
        dates.in_month("placed_at", gmv.RANKING_MONTH)
    )


def date_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket each order's purchase time by day, week and month."""
    buckets = [
        dates.date_bucket("placed_at", grain).alias(f"placed_{grain}")
        for grain in ACTIVITY_GRAINS
    ]
    return project_rename(spark, data_dir).select("order_id", *buckets)


def extract_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each order's purchase year."""
    return project_rename(spark, data_dir).select(
        "order_id", year("placed_at").alias("placed_year")
    )


def join_items_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join items to orders. Purchase time and status are null for unmatched items."""
    data = DataFolder(spark, data_dir)
    return sales.join_items_orders(data.items, data.orders, "left")


def join_items_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join items to products. The category is null for unmatched items."""
    data = DataFolder(spark, data_dir)
    return sales.join_items_products(data.items, data.products)


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (order, seller) pairs before any order filters are applied."""
    return sales.order_seller_pairs(DataFolder(spark, data_dir).items)


def count_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per seller and day."""
    return activity.seller_daily_orders(queries.seller_orders(spark, data_dir))


def threshold_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per seller and week, and flag counts that meet the weekly threshold."""
    return activity.seller_period_orders(
        queries.seller_orders(spark, data_dir), Thresholds(), ["week"]
    )


def sum_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active sellers for each week with orders, including weeks where the count is 0."""
    by_week = threshold_flag(spark, data_dir).groupBy("period_start")
    return by_week.agg(F.sum("is_active_seller").alias("num_active_sellers"))


def max_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak active seller count per month and grain."""
    grouped = queries.active_sellers_by_period(spark, data_dir).groupBy(
        "placed_month", "grain"
    )
    return grouped.agg(F.max("num_active_sellers").alias("peak_active_sellers"))


def avg_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average active seller count and number of periods per month and grain."""
    grouped = queries.active_sellers_by_period(spark, data_dir).groupBy(
        "placed_month", "grain"
    )
    return grouped.agg(
        count("*").alias("periods"),
        avg("num_active_sellers").alias("avg_active_sellers"),
    )


def join_period_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the monthly, weekly and daily stats on month. Averaging first keeps the joins one-to-one."""
    averages = materialize(avg_by_group(spark, data_dir))

    def select_grain(grain: str, *col_names: str) -> DataFrame:
        return (
            averages.filter(col("grain") == grain)
            .drop("grain")
            .toDF("placed_month", *col_names)
        )

    return (
        select_grain("month", "months", "monthly")
        .select(
            "placed_month", col("monthly").cast("long").alias("monthly_active_sellers")
        )
        .join(
            select_grain("week", "weeks", "avg_weekly_active_sellers"),
            "placed_month",
            "left",
        )
        .join(
            select_grain("day", "days", "avg_daily_active_sellers"),
            "placed_month",
            "left",
        )
    )


def sort_desc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the in-scope (order, seller) pairs by purchase time, descending."""
    return queries.seller_orders(spark, data_dir).orderBy(desc("placed_at"))


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sellers by in-scope order count."""
    by_seller = queries.seller_orders(spark, data_dir).groupBy("seller_id")
    return ranking.top_k(
        by_seller.agg(count("*").alias("orders_received")),
        "orders_received",
        10,
        "seller_id",
    )


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the GMV report's top three categories with their units sold in the ranking month."""
    return gmv.top_categories(queries.category_sales(spark, data_dir))


def sum_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum sales per category and week."""
    return gmv.weekly_totals(queries.category_sales(spark, data_dir))


def join_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly sales for the top three categories."""
    return gmv.top_category_weekly_totals(queries.category_sales(spark, data_dir))


def running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly sales and cumulative GMV for every category."""
    return gmv.with_gmv(sum_by_group(spark, data_dir))


def cumulative_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly sales and cumulative GMV for the top three categories."""
    return gmv.with_gmv(join_top_k(spark, data_dir)).select(
        "placed_week", "product_category", "total_price", "gmv"
    )


def lag_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's GMV with the lagged week and GMV used to compute growth."""
    lag_cols = {
        f"previous_{name}": windows.lag_previous(name, gmv.BY_CATEGORY, "placed_week")
        for name in ("placed_week", "gmv")
    }
    return running_sum(spark, data_dir).withColumns(lag_cols)


def float_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return GMV and growth rate for every category."""
    return gmv.with_growth_rate(running_sum(spark, data_dir))


def sort_multi_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort category GMV in report order: by week, then category, nulls last."""
    order_cols = [asc_nulls_last("placed_week"), asc_nulls_last("product_category")]
    return running_sum(spark, data_dir).orderBy(*order_cols)
