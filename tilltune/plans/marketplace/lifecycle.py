"""Seller lifecycle metrics: activation, retention and churn.

`order_sellers` is the result of `sales.seller_orders`. Per-seller windows run over weekly or monthly
aggregates, never over individual orders.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    explode,
    expr,
    inline,
    map_from_entries,
    months_between,
    sequence,
    struct,
)

from tilltune.functions.dates import date_bucket, period_starts, explode_periods
from tilltune.functions.numbers import float_ratio, null_to_zero
from tilltune.operators.joins import keyed_join
from tilltune.operators.ranking import top_k_per_group
from tilltune.operators.windows import lag_previous
from tilltune.plans.marketplace.activity import seller_period_orders
from tilltune.plans.marketplace.definitions import Scope, Thresholds
from tilltune.plans.marketplace.sales import has_status, join_items_orders


def seller_activation_times(
    order_sellers: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return the order that reached the activity threshold for each seller and active week or month."""
    grains = ["week", "month"]
    key_columns = ["grain", "period_start", "seller_id"]
    first_orders = top_k_per_group(
        order_sellers.select("*", explode_periods("placed_at", grains)),
        key_columns,
        ["placed_at", "order_id"],
        max(thresholds.weekly, thresholds.monthly),
        "nth",
    )
    activations = first_orders.filter(col("nth") == thresholds.for_grain())
    return keyed_join(
        activations,
        seller_period_orders(order_sellers, thresholds, grains),
        key_columns,
    ).select(
        *key_columns,
        "order_id",
        col("placed_at").alias("activated_at"),
        "orders_received"
    )


def seller_activity_transitions(
    order_sellers: DataFrame,
    year: int = Scope.year,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Count active sellers (split into new, retained and returned) and lapsed sellers for all twelve months."""
    month = col("placed_month")
    last_active = col("last_active")
    active_months = _active_periods(order_sellers, thresholds, "month").select(
        col("period_start").alias("placed_month"),
        "is_active_seller",
        lag_previous("period_start", ["seller_id"], "period_start").alias(
            "last_active"
        ),
    )
    calendar = order_sellers.sparkSession.range(1).select(
        explode(period_starts(year, "month")).alias("placed_month")
    )
    previous_active_count = null_to_zero(
        lag_previous("active_sellers", [F.year(month)], month)
    )
    return (
        active_months.unionByName(calendar, allowMissingColumns=True)
        .groupBy(month)
        .agg(
            count("is_active_seller").alias("active_sellers"),
            (count("is_active_seller") - count(last_active)).alias("newly_active"),
            count_if(last_active == add_months(month, -1)).alias("retained"),
            count_if(last_active < add_months(month, -1)).alias("returned"),
        )
        .withColumn("lapsed", previous_active_count - col("retained"))
    )


def seller_active_streaks(
    order_sellers: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return each seller's streaks of consecutive active weeks, with their length and order count."""
    # Gaps and islands: subtracting the row number in weeks gives the same date throughout a streak.
    row_number = F.row_number().over(
        Window.partitionBy("seller_id").orderBy("period_start")
    )
    return (
        _active_periods(order_sellers, thresholds, "week")
        .withColumn("run", date_sub("period_start", 7 * row_number))
        .groupBy("seller_id", "run")
        .agg(
            F.min("period_start").alias("first_week"),
            F.max("period_start").alias("last_week"),
            count("*").alias("weeks"),
            F.sum("orders_received").alias("orders_received"),
        )
        .drop("run")
    )


def seller_cohort_retention(
    orders: DataFrame, items: DataFrame, status: str = Scope.status
) -> DataFrame:
    """Compute monthly seller retention by cohort (month of first sale). Covers all years."""
    sales = join_items_orders(items, orders.filter(has_status(status))).dropna(
        subset=["seller_id", "placed_at"]
    )
    cohort_counts = (
        sales.select("seller_id", date_bucket("placed_at", "month").alias("month"))
        .distinct()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("seller_id"))
        )
        .groupBy("cohort_month", "month")
        .count()
    )
    cohorts = cohort_counts.groupBy("cohort_month").agg(
        map_from_entries(collect_list(struct("month", "count"))).alias("selling_in"),
        F.max("month").alias("last_month"),
    )
    # The number of months bounds this matrix, so it is safe to aggregate into one row to find the latest month.
    matrix = cohorts.agg(
        collect_list(struct("cohort_month", "selling_in")).alias("cohorts"),
        F.max("last_month").alias("last_month"),
    )
    months = sequence("cohort_month", "last_month", expr("INTERVAL 1 MONTH"))
    cohort_size = col("selling_in")[col("cohort_month")]
    seller_count = null_to_zero(col("selling_in")[col("month")])
    return (
        matrix.select(inline("cohorts"), "last_month")
        .withColumn("month", explode(months))
        .select(
            "cohort_month",
            months_between("month", "cohort_month").cast("int").alias("months_since"),
            cohort_size.alias("cohort_size"),
            seller_count.alias("selling"),
            float_ratio(seller_count, cohort_size).alias("retention"),
        )
    )


def _active_periods(
    order_sellers: DataFrame, thresholds: Thresholds, grain: str
) -> DataFrame:
    return seller_period_orders(order_sellers, thresholds, [grain]).filter(
        col("is_active_seller") == 1
    )
