"""Marketplace job entry points. Each reads from a data folder and runs with its default parameters.

`scope` filters orders by year and status, and any month named by a job refers to that year.
Jobs that persist tables write to `out_dir` (a scratch folder by default) and return the stored data.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tilltune.operators.batches import BACKFILL_BATCHES, split_into_batches
from tilltune.plans.marketplace import (
    activity,
    changes,
    forecast,
    gmv,
    incremental,
    lifecycle,
    prediction,
    quality,
    rankings,
    sales,
    segments,
    sketches,
)
from tilltune.plans.marketplace.definitions import Scope
from tilltune.sources.scratch import resolve_output_folder
from tilltune.sources.store import open_store
from tilltune.sources.tables import DataFolder, write_parquet


def active_sellers_report(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return monthly active seller counts with the weekly and daily averages."""
    data = DataFolder(spark, data_dir)
    return activity.active_sellers_report(data.orders, data.items, scope)


def gmv_growth_report(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return weekly GMV and growth for the top three categories by units sold in November."""
    data = DataFolder(spark, data_dir)
    ranking_month = gmv.RANKING_MONTH.replace(year=scope.year)
    return gmv.gmv_growth_report(
        data.orders, data.items, data.products, scope, ranking_month
    )


def seller_orders(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return the distinct (order, seller) pairs for delivered orders."""
    data = DataFolder(spark, data_dir)
    return sales.seller_orders(data.orders, data.items, scope)


def category_sales(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return every delivered unit with its purchase time and category."""
    return _sales(spark, data_dir, scope).select(
        "order_item_id",
        "order_id",
        "product_id",
        "price",
        "placed_at",
        "order_status",
        "product_category",
    )


def seller_period_orders(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return each seller's order count and active flag per day, week and month."""
    return activity.seller_period_orders(seller_orders(spark, data_dir, scope))


def active_sellers_by_period(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return daily, weekly and monthly active seller counts."""
    return activity.active_sellers_by_period(seller_orders(spark, data_dir, scope))


def active_sellers_by_category(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return the monthly active seller report for each product category."""
    return activity.active_sellers_by_category(_sales(spark, data_dir, scope))


def rolling_active_sellers(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Count active sellers over trailing 1-, 7- and 30-day windows for each day."""
    return activity.rolling_active_sellers(
        seller_orders(spark, data_dir, scope), scope.year
    )


def activity_threshold_sweep(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Count active sellers at each candidate activity threshold."""
    return activity.activity_threshold_sweep(seller_orders(spark, data_dir, scope))


def seller_activation_times(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return the order with which each seller reached the weekly or monthly activity threshold."""
    return lifecycle.seller_activation_times(seller_orders(spark, data_dir, scope))


def seller_activity_transitions(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Count new, retained, reactivated and churned sellers per month."""
    return lifecycle.seller_activity_transitions(
        seller_orders(spark, data_dir, scope), scope.year
    )


def seller_active_streaks(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return each seller's streaks of consecutive active weeks."""
    return lifecycle.seller_active_streaks(seller_orders(spark, data_dir, scope))


def seller_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly seller retention, with cohorts defined by starting month."""
    data = DataFolder(spark, data_dir)
    return lifecycle.seller_cohort_retention(data.orders, data.items)


def gmv_growth_all_weeks(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return weekly GMV and growth for all categories, including weeks without sales."""
    return gmv.gmv_growth_all_weeks(_sales(spark, data_dir, scope), scope.year)


def seller_cumulative_gmv(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return weekly GMV and growth per seller and category."""
    return gmv.seller_cumulative_gmv(_sales(spark, data_dir, scope))


def top_categories_by_month(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return the top three categories by units sold for each month."""
    return rankings.top_categories_by_month(_sales(spark, data_dir, scope))


def top_sellers_per_category(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return the top three sellers per category and month, with their share of sales."""
    return rankings.top_sellers_per_category(_sales(spark, data_dir, scope))


def product_gmv_pareto(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Rank products by sales and compute their cumulative share."""
    data = DataFolder(spark, data_dir)
    return rankings.product_gmv_pareto(sales.unit_sales(data.orders, data.items, scope))


def category_basket_pairs(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return co-occurrence counts and lift for category pairs bought in the same order."""
    return rankings.category_basket_pairs(_sales(spark, data_dir, scope))


def marketplace_source_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values, unmatched rows and duplicate keys in the three source tables."""
    data = DataFolder(spark, data_dir)
    return quality.marketplace_source_checks(data.orders, data.items, data.products)


def order_items_clean_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate order items and load each into the clean or quarantine partition."""
    data = DataFolder(spark, data_dir)
    return quality.order_items_clean_load(
        data.orders, data.items, resolve_output_folder(spark, out_dir)
    )


def orders_change_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the full change feed into the stored orders in batches and return the result."""
    data = DataFolder(spark, data_dir)
    store = open_store(spark, out_dir)
    changes.seed_orders(store, data.orders)
    for batch in split_into_batches(data.order_updates, "update_id", BACKFILL_BATCHES):
        changes.merge_order_changes(store, batch)
    return changes.read_stored_orders(store)


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's status history with validity intervals."""
    data = DataFolder(spark, data_dir)
    return changes.order_status_history(data.orders, data.order_updates)


def gmv_restatement(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Compute the impact of pending order changes on monthly units and sales."""
    data = DataFolder(spark, data_dir)
    return changes.gmv_restatement(
        data.orders, data.items, data.products, data.order_updates, scope
    )


def seller_days_incremental(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scope: Scope = Scope(),
) -> DataFrame:
    """Backfill daily order counts per seller incrementally, processing rows in load order."""
    data = DataFolder(spark, data_dir)
    store = open_store(spark, out_dir)
    return incremental.backfill_seller_days(
        store, data.orders, data.items, BACKFILL_BATCHES, scope
    )


def approx_period_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    scope: Scope = Scope(),
) -> DataFrame:
    """Estimate distinct orders, sellers and products per period from stored daily sketches."""
    data = DataFolder(spark, data_dir)
    daily_sketches = sketches.build_daily_sketches(
        sales.unit_sales(data.orders, data.items, scope)
    )
    stored_sketches = write_parquet(
        daily_sketches, f"{resolve_output_folder(spark, out_dir)}/daily_summaries"
    )
    return sketches.approx_period_counts(stored_sketches)


def approx_price_quantiles(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Estimate the p50, p90 and p99 prices per category and month."""
    return sketches.approx_price_quantiles(_sales(spark, data_dir, scope))


def seller_activity_prediction(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return each seller's predicted probability of being active in December, with the actual outcome."""
    target_month = prediction.TARGET_MONTH.replace(year=scope.year)
    predictions = prediction.seller_activity_prediction(
        seller_orders(spark, data_dir, scope), target_month
    )
    return predictions.withColumnsRenamed(
        {"last_month_orders": "november_orders", "is_active": "active_in_december"}
    )


def category_gmv_forecast(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return forecast and actual sales per category for four weeks of October."""
    start_date = date.fromisocalendar(
        scope.year, forecast.FORECAST_START.isocalendar().week, 1
    )
    return forecast.category_gmv_forecast(_sales(spark, data_dir, scope), start_date)


def seller_segments(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Cluster sellers into five segments by order volume, selling frequency and average price."""
    data = DataFolder(spark, data_dir)
    return segments.seller_segments(
        segments.seller_measures(data.orders, data.items, scope)
    )


def _sales(spark: SparkSession, data_dir: str, scope: Scope) -> DataFrame:
    data = DataFolder(spark, data_dir)
    return sales.category_sales(data.orders, data.items, data.products, scope)
