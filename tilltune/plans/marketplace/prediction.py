"""Predict which sellers will be active in the coming month.

Each earlier seller-month is a training example: the features are the seller's order counts before the month,
and the label is whether they reached the monthly threshold. A logistic regression is fitted on these alone.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    date_sub,
    explode,
    lit,
    log1p,
    when,
)

from tilltune.functions.numbers import null_to_zero
from tilltune.plans.marketplace.activity import seller_daily_orders
from tilltune.plans.marketplace.definitions import Thresholds
from tilltune.sources.scratch import materialize

TARGET_MONTH = date(2017, 12, 1)

# The features are a seller's log-transformed order counts over each of these lookback windows.
_LOOKBACK_DAYS = (7, 14, 30, 90)


def seller_activity_prediction(
    order_sellers: DataFrame,
    month: date = TARGET_MONTH,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Predict the `probability` of being active in `month` for each non-null seller with an earlier order.

    The result also includes `last_month_orders` and the label `is_active`. Purchases in or after `month`
    affect only the label.
    """
    month = month.replace(day=1)
    examples = materialize(
        _build_monthly_examples(order_sellers, month, thresholds.monthly)
    )
    features = array(*(log1p(f"orders_{days}d") for days in _LOOKBACK_DAYS))
    examples = examples.withColumns(
        {"features": array_to_vector(features), "label": col("is_active").cast("int")}
    )
    training_set = examples.filter(col("month") < month)
    scoring_set = examples.filter(col("month") == month)

    total_count, positive_count = training_set.agg(
        count("*"), count_if("is_active")
    ).first()
    if 0 < positive_count < total_count:
        model = LogisticRegression(regParam=1e-3, tol=1e-5).fit(training_set)
        scored = model.transform(scoring_set).withColumn(
            "probability", vector_to_array(col("probability"))[1]
        )
    else:
        # With fewer than two classes to train on, fall back to a heuristic that gives 0.5 at the threshold.
        odds = F.pow(col("last_month_orders") / thresholds.monthly, 4)
        scored = scoring_set.withColumn("probability", odds / (1 + odds))
    return scored.select("seller_id", "last_month_orders", "is_active", "probability")


def _build_monthly_examples(
    order_sellers: DataFrame, last_month: date, threshold: int
) -> DataFrame:
    """Build one example per seller and month after their first order, up to and including `last_month`."""
    daily_orders = seller_daily_orders(
        order_sellers.filter(col("seller_id").isNotNull())
    )
    months = [
        last_month.replace(month=month_number)
        for month_number in range(1, last_month.month + 1)
    ]
    day, month = col("placed_date"), col("month")

    def count_orders_between(start: Column, end: Column) -> Column:
        return null_to_zero(
            F.sum(when((day >= start) & (day < end), col("orders_received")))
        )

    return (
        daily_orders.repartition("seller_id")
        .withColumn("month", explode(lit(months)))
        .groupBy("seller_id", "month")
        .agg(
            *(
                count_orders_between(date_sub(month, days), month).alias(
                    f"orders_{days}d"
                )
                for days in _LOOKBACK_DAYS
            ),
            count_orders_between(add_months(month, -1), month).alias(
                "last_month_orders"
            ),
            (count_orders_between(month, add_months(month, 1)) >= threshold).alias(
                "is_active"
            ),
            F.min(day).alias("first_day"),
        )
        .filter(col("first_day") < month)
    )
