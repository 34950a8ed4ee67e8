"""Approximate distinct counts and price quantiles using bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
)

from tilltune.functions.dates import GRAINS, date_bucket, explode_periods
from tilltune.functions.sketches import distinct_sketch

_COUNTED_IDS = {"orders": "order_id", "sellers": "seller_id", "products": "product_id"}
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# This KLL sketch size keeps the rank error within about 0.1% of the group size.
_QUANTILE_SKETCH_SIZE = 2400


def build_daily_sketches(sales: DataFrame) -> DataFrame:
    """Return `num_sold` and mergeable HLL sketches of order, seller and product IDs per `placed_date`."""
    return sales.groupBy(date_bucket("placed_at", "day").alias("placed_date")).agg(
        count("*").alias("num_sold"),
        *(distinct_sketch(column).alias(name) for name, column in _COUNTED_IDS.items()),
    )


def approx_period_counts(daily_sketches: DataFrame) -> DataFrame:
    """Roll up `build_daily_sketches` output to units and estimated distinct IDs per day, week, month and year."""
    return (
        daily_sketches.select("*", explode_periods("placed_date", GRAINS))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("num_sold").alias("num_sold"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
                for name in _COUNTED_IDS
            ),
        )
    )


def approx_price_quantiles(sales: DataFrame) -> DataFrame:
    """Return the count, min, max and approximate p50, p90 and p99 of prices per category and month.

    The sketch stores integer cents rather than doubles, so each estimate is an exact observed price.
    """
    price_cents = (col("price") * 100).cast("long")
    quantiles = {
        name: kll_sketch_get_quantile_bigint("cents", lit(rank)).cast("decimal(20,0)")
        / 100
        for name, rank in _QUANTILES.items()
    }
    return (
        sales.filter(col("price").isNotNull())
        .groupBy(
            "product_category", date_bucket("placed_at", "month").alias("placed_month")
        )
        .agg(
            count("*").alias("priced_units"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            kll_sketch_agg_bigint(price_cents, _QUANTILE_SKETCH_SIZE).alias("cents"),
        )
        .withColumns(
            {name: price.cast("decimal(18,2)") for name, price in quantiles.items()}
        )
        .drop("cents")
    )
