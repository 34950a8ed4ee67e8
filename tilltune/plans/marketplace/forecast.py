"""Weekly sales forecasts per category.

Weekly sales are too noisy to fit a trend per category, but not for the market as a whole. The
forecast is therefore top-down: the category's recent market share times the market's trend line.
"""

from collections.abc import Iterable
from datetime import date, timedelta
from itertools import accumulate, combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    greatest,
    lit,
    sequence,
    try_divide,
)

from tilltune.functions.dates import local_time
from tilltune.functions.numbers import MONEY, null_to_zero
from tilltune.plans.marketplace.gmv import weekly_totals
from tilltune.sources.scratch import materialize

FORECAST_START = date(2017, 10, 2)

# Half-lives, in weeks, of the exponential decay weights. Estimating a slope needs more history than a level.
_LEVEL_HALF_LIFE, _SLOPE_HALF_LIFE = 4, 13


def category_gmv_forecast(
    sales: DataFrame,
    start: date = FORECAST_START,
    horizon: int = 4,
    trend_weight: float = 0.5,
) -> DataFrame:
    """Return `forecast_price` and `actual_price` for `horizon` weeks from `start`, which must be a Monday.

    Every non-null category with a sale before `start` gets a forecast, fitted only on sales before `start`.
    Growth is bursty, so the trend line is weighted by `trend_weight` and blended with a flat baseline.
    """
    if start.weekday() != 0:
        raise ValueError(f"the forecast must start on a Monday, not on {start}")
    end = start + timedelta(weeks=horizon)
    categorized_sales = sales.filter(
        col("product_category").isNotNull() & (col("placed_at") < local_time(end))
    )
    week_offset = (datediff("placed_week", lit(start)) / 7).cast("int")
    weekly_sales = materialize(
        weekly_totals(categorized_sales).withColumn("week", week_offset)
    )
    history = weekly_sales.filter(col("week") < 0).withColumn(
        "amount", null_to_zero("total_price").cast("double")
    )

    recency_weight = F.pow(lit(2), col("week") / _LEVEL_HALF_LIFE)
    weights = history.groupBy("product_category").agg(
        F.sum(col("amount") * recency_weight).alias("weight")
    )
    share = null_to_zero(try_divide("weight", weights.agg(F.sum("weight")).scalar()))
    level, slope = _market_trend(history, trend_weight)
    forecasts = weights.select(
        "product_category",
        share.alias("share"),
        explode(sequence(lit(0), lit(horizon - 1))).alias("week"),
    )
    forecast = greatest(col("share") * (level + slope * col("week")), lit(0.0))
    return forecasts.join(weekly_sales, ["product_category", "week"], "left").select(
        "product_category",
        date_add(lit(start), 7 * col("week")).alias("placed_week"),
        null_to_zero("total_price").cast(MONEY).alias("actual_price"),
        F.round(forecast, 2).alias("forecast_price"),
    )


def _market_trend(history: DataFrame, trend_weight: float) -> tuple[float, float]:
    """Fit the market's trend line and return its level at week 0 and its slope per week.

    Both are estimated with medians (the Theil-Sen estimator) for robustness to sales events and price
    outliers. The fit uses all weekly totals, weighted by recency.
    """
    totals = {
        week: float(amount or 0)
        for week, amount in history.groupBy("week").sum("total_price").collect()
    }
    series = [
        (week, totals.get(week, 0.0)) for week in range(min(totals, default=0), 0)
    ]
    slope = _weighted_median(
        ((y2 - y1) / (x2 - x1), (x2 - x1) * 2 ** ((x1 + x2) / _SLOPE_HALF_LIFE))
        for (x1, y1), (x2, y2) in combinations(series, 2)
    )
    flat_level, trend_level = (
        _weighted_median(
            (amount - line_slope * week, 2 ** (week / _LEVEL_HALF_LIFE))
            for week, amount in series
        )
        for line_slope in (0, slope)
    )
    return flat_level + trend_weight * (trend_level - flat_level), trend_weight * slope


def _weighted_median(weighted_values: Iterable[tuple[float, float]]) -> float:
    """Return the lowest value whose cumulative weight reaches half the total, or 0 for empty input."""
    ordered = sorted(weighted_values)
    cum_weights = list(accumulate(weight for _, weight in ordered))
    return next(
        (
            value
            for (value, _), weight in zip(ordered, cum_weights, strict=True)
            if 2 * weight >= cum_weights[-1]
        ),
        0.0,
    )
