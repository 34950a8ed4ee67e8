"""K-means clustering of sellers by order volume, selling frequency and average price.

Centroids are initialized from equal-sized volume tiers, the baseline segmentation without a model.
No iteration can increase the sum of squared errors (SSE), so the result is no worse than that baseline
and needs no random seed. MLlib's k-means does not accept initial centroids, hence the custom loop.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    count_distinct,
    floor,
    lit,
    log1p,
    stddev_pop,
    struct,
    var_pop,
    when,
)

from tilltune.functions.dates import date_bucket
from tilltune.functions.numbers import float_ratio, null_to_zero
from tilltune.operators.windows import add_row_index
from tilltune.plans.marketplace.definitions import Scope
from tilltune.plans.marketplace.sales import join_items_orders, orders_in_scope
from tilltune.sources.scratch import materialize

_MEASURES = ("orders_received", "selling_weeks", "avg_price")
_DIMENSIONS = range(len(_MEASURES))
# Convergence tolerance: stop once an iteration reduces the SSE by no more than this fraction.
_MIN_GAIN = 0.005

Centroids = dict[int, list[float]]


def seller_measures(
    orders: DataFrame, items: DataFrame, scope: Scope = Scope()
) -> DataFrame:
    """Compute distinct orders, distinct selling weeks and mean positive price per non-null seller."""
    positive_price = when(col("price") > 0, col("price"))
    order_seller_totals = (
        items.dropna(subset="seller_id")
        .groupBy("order_id", "seller_id")
        .agg(
            F.sum(positive_price).alias("amount"), count(positive_price).alias("units")
        )
    )
    return (
        join_items_orders(order_seller_totals, orders_in_scope(orders, scope))
        .groupBy("seller_id")
        .agg(
            count("*").alias("orders_received"),
            count_distinct(date_bucket("placed_at", "week")).alias("selling_weeks"),
            null_to_zero(float_ratio(F.sum("amount"), F.sum("units"))).alias(
                "avg_price"
            ),
        )
    )


def seller_segments(measures: DataFrame, num_segments: int = 5) -> DataFrame:
    """Add a zero-based cluster label, `segment`, to the output of `seller_measures`."""
    sellers = materialize(measures)
    num_sellers, features = _count_and_standardize(sellers)
    if num_sellers == 0:
        return sellers.withColumn("segment", lit(0))
    sellers = sellers.withColumn("point", features)

    ranked = add_row_index(sellers, ["orders_received", "seller_id"], "place")
    centroids, sse = _compute_centroids(
        ranked, _assign_tier(col("place"), num_sellers, num_segments)
    )
    while True:
        previous_sse = sse
        centroids, sse = _compute_centroids(sellers, _nearest_centroid(centroids))
        if sse >= previous_sse * (1 - _MIN_GAIN):
            break
    return sellers.select(
        "seller_id", *_MEASURES, _nearest_centroid(centroids).alias("segment")
    )


def _count_and_standardize(sellers: DataFrame) -> tuple[int, Column]:
    """Return the seller count and an array of log-transformed features scaled to mean 0 and variance 1."""
    log_features = [log1p(measure) for measure in _MEASURES]
    num_sellers, means, stddevs = sellers.agg(
        count("*"),
        array(*(avg(feature) for feature in log_features)),
        array(
            *(
                when(F.min(feature) < F.max(feature), stddev_pop(feature))
                for feature in log_features
            )
        ),
    ).first()
    scaled_features = [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, mean, stddev in zip(log_features, means, stddevs, strict=True)
    ]
    return num_sellers, array(*scaled_features)


def _assign_tier(index: Column, num_rows: int, num_tiers: int) -> Column:
    """Bucket zero-based row indexes into equal-sized tiers, spreading any remainder over the first tiers."""
    size, remainder = divmod(num_rows, num_tiers)
    tier = when(index < remainder * (size + 1), index / (size + 1)).otherwise(
        (index - remainder) / max(size, 1)
    )
    return floor(tier).cast("int")


def _compute_centroids(sellers: DataFrame, segment: Column) -> tuple[Centroids, float]:
    """Return each segment's centroid and the total within-cluster sum of squared errors."""
    features = [col("point")[dim] for dim in _DIMENSIONS]
    rows = (
        sellers.groupBy(segment.alias("segment"))
        .agg(
            array(*(avg(feature) for feature in features)).alias("centre"),
            (count("*") * sum(var_pop(feature) for feature in features)).alias("error"),
        )
        .collect()
    )
    return {row.segment: row.centre for row in rows}, sum(row.error for row in rows)


def _nearest_centroid(centroids: Centroids) -> Column:
    candidates = [
        struct(
            sum((col("point")[dim] - centroid[dim]) ** 2 for dim in _DIMENSIONS).alias(
                "distance"
            ),
            lit(segment).alias("segment"),
        )
        for segment, centroid in centroids.items()
    ]
    return array_min(array(*candidates))["segment"]
