"""Daily, weekly and monthly active seller counts.

`order_sellers` is the result of `sales.seller_orders`. It is pre-aggregated to one row per seller
and day, which limits even the largest seller to 366 rows. Where present, the `by` argument lists
additional grouping columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    date_add,
    desc,
    explode,
    inline,
    lit,
    struct,
    when,
)

from tilltune.functions.dates import date_bucket, period_starts, explode_periods
from tilltune.functions.numbers import float_ratio, null_to_zero, threshold_flag
from tilltune.operators.windows import running_sum
from tilltune.plans.marketplace.definitions import ACTIVITY_GRAINS, Scope, Thresholds
from tilltune.plans.marketplace.sales import seller_orders


def seller_daily_orders(order_sellers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count each seller's `orders_received` per `placed_date`."""
    day = date_bucket("placed_at", "day").alias("placed_date")
    return order_sellers.groupBy(*by, day, "seller_id").agg(
        count("*").alias("orders_received")
    )


def seller_period_orders(
    order_sellers: DataFrame,
    thresholds: Thresholds = Thresholds(),
    grains: Sequence[str] = ACTIVITY_GRAINS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each seller's `orders_received` and `is_active_seller` flag per grain and period with orders."""
    # Roll up multiple grains from daily counts so that the orders are read and shuffled only once.
    if len(grains) > 1:
        counts = seller_daily_orders(order_sellers, by)
    else:
        counts = order_sellers.withColumns(
            {"placed_date": col("placed_at"), "orders_received": lit(1)}
        )
    return (
        counts.select(
            *by, explode_periods("placed_date", grains), "seller_id", "orders_received"
        )
        .groupBy(*by, "grain", "period_start", "seller_id")
        .agg(F.sum("orders_received").alias("orders_received"))
        .withColumn(
            "is_active_seller",
            threshold_flag(col("orders_received"), thresholds.for_grain()),
        )
    )


def active_sellers_by_period(
    order_sellers: DataFrame,
    thresholds: Thresholds = Thresholds(),
    by: Sequence[str] = (),
) -> DataFrame:
    """Return `num_active_sellers` per grain and period with orders, including zero counts.

    `placed_month` is the month in which the period starts, so a week is assigned to its Monday's month.
    """
    month = date_bucket("period_start", "month").alias("placed_month")
    return (
        seller_period_orders(order_sellers, thresholds, by=by)
        .groupBy(*by, "grain", "period_start", month)
        .agg(F.sum("is_active_seller").alias("num_active_sellers"))
    )


def monthly_activity(period_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pivot the three grains of `active_sellers_by_period` into one row per month with orders.

    Averages cover only days and weeks with orders. The weekly average is null if no such week starts
    in the month, and weeks that start in a month without orders are excluded.
    """
    active_by_grain = {
        grain: when(col("grain") == grain, col("num_active_sellers"))
        for grain in ACTIVITY_GRAINS
    }
    return (
        period_counts.groupBy(*by, "placed_month")
        .agg(
            F.max(active_by_grain["month"]).alias("monthly_active_sellers"),
            avg(active_by_grain["week"]).alias("avg_weekly_active_sellers"),
            avg(active_by_grain["day"]).alias("avg_daily_active_sellers"),
        )
        .filter(col("monthly_active_sellers").isNotNull())
    )


def active_sellers_report(
    orders: DataFrame,
    items: DataFrame,
    scope: Scope = Scope(),
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Report monthly, average weekly and average daily active sellers per month, newest first."""
    period_counts = active_sellers_by_period(
        seller_orders(orders, items, scope), thresholds
    )
    return monthly_activity(period_counts).orderBy(desc("placed_month"))


def active_sellers_by_category(
    sales: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Build the monthly report for each category in `sales.category_sales`, including the null category."""
    by = ["product_category"]
    order_sellers = sales.select(*by, "order_id", "seller_id", "placed_at").distinct()
    return monthly_activity(active_sellers_by_period(order_sellers, thresholds, by), by)


def rolling_active_sellers(
    order_sellers: DataFrame,
    year: int = Scope.year,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Count active sellers over trailing 1-, 7- and 30-day windows for every day of the year.

    A seller's state can change only when a day's orders enter or leave a window. The job therefore
    computes those deltas and takes their running sum over the calendar, instead of exploding each
    day into thirty windows.
    """
    window_thresholds = {
        1: thresholds.daily,
        7: thresholds.weekly,
        30: thresholds.monthly,
    }
    window_events = [
        struct(
            lit(window_days).alias("span"),
            lit(threshold).alias("minimum"),
            date_add("placed_date", offset_days).alias("day"),
            (sign * col("orders_received")).alias("step"),
        )
        for window_days, threshold in window_thresholds.items()
        for offset_days, sign in ((0, 1), (window_days, -1))
    ]
    running_window = (
        Window.partitionBy("seller_id", "span")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    order_count = col("level")
    threshold = col("minimum")
    changes = (
        seller_daily_orders(order_sellers)
        .repartition("seller_id")
        .select("seller_id", inline(array(*window_events)))
        .withColumn("level", F.sum("step").over(running_window))
        .withColumn(
            "change",
            threshold_flag(order_count, threshold)
            - threshold_flag(order_count - col("step"), threshold),
        )
        .filter(F.year("day") == year)
    )
    calendar = order_sellers.sparkSession.range(1).select(
        explode(period_starts(year, "day")).alias("day")
    )
    deltas = {
        f"active_{days}d": when(col("span") == days, col("change"))
        for days in window_thresholds
    }
    return (
        changes.unionByName(calendar, allowMissingColumns=True)
        .groupBy(col("day").alias("placed_date"))
        .agg(
            *(null_to_zero(F.sum(delta)).alias(name) for name, delta in deltas.items())
        )
        .withColumns(
            {
                name: running_sum(name, [F.year("placed_date")], "placed_date")
                for name in deltas
            }
        )
    )


def activity_threshold_sweep(order_sellers: DataFrame) -> DataFrame:
    """Count the sellers that would be active in each period with each observed order count as the threshold."""
    period_key = ["grain", "period_start"]
    histogram = (
        seller_period_orders(order_sellers)
        .groupBy(*period_key, col("orders_received").alias("min_orders"))
        .agg(count("*").alias("sellers_at"))
    )
    total_sellers = F.sum("sellers_at").over(Window.partitionBy(*period_key))
    active_count = running_sum("sellers_at", period_key, desc("min_orders"))
    return histogram.withColumns(
        {
            "active_sellers": active_count,
            "active_share": float_ratio(active_count, total_sellers),
        }
    )
