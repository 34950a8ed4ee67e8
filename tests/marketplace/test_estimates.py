"""Sketches stay within their error bounds, and models outperform simple baselines on held-out data."""

from bisect import bisect_left, bisect_right
from datetime import date, timedelta
from decimal import Decimal

import numpy as np

from tests.builders import order, product, order_item
from tests.comparison import assert_close_counts, assert_rows_equal, fetch_sql_rows
from tilltune.plans.marketplace import (
    forecast,
    prediction,
    queries,
    sales,
    segments,
    sketches,
)
from tilltune.sources.tables import DataFolder


def build_sales(table, purchases):
    """Build a DataFrame with one sale in category 'a' for each (day, price) pair."""
    orders_df = table(
        "shop_orders", [order(str(day), str(day)) for day, _ in purchases]
    )
    items_df = table(
        "order_items", [order_item(str(day), price=price) for day, price in purchases]
    )
    return sales.category_sales(
        orders_df, items_df, table("products", [product("pa", "a")])
    )


def compute_roc_auc(scores, labels):
    return (np.sign(scores[labels, None] - scores[None, ~labels]).mean() + 1) / 2


def test_approx_period_counts_are_within_error_bounds(spark, data_dir):
    exact_sql = """
        SELECT grain, date_trunc(grain, placed_at)::DATE, count(*), count(DISTINCT order_id),
               count(DISTINCT seller_id), count(DISTINCT product_id)
        FROM delivered_sales, unnest(['day', 'week', 'month', 'year']) AS grains(grain) GROUP BY 1, 2
    """
    estimates = sorted(queries.approx_period_counts(spark, data_dir).collect())
    for actual, expected in zip(
        estimates, sorted(fetch_sql_rows(exact_sql, data_dir)), strict=True
    ):
        assert actual[:3] == expected[:3]
        assert_close_counts(actual[3:], expected[3:])


def test_approx_price_quantiles_are_within_error_bounds(spark, data_dir):
    exact_sql = """
        SELECT product_category, placed_month, list(price ORDER BY price)
        FROM delivered_sales WHERE price IS NOT NULL GROUP BY ALL
    """
    prices_by_group = {
        (category, month): prices
        for category, month, prices in fetch_sql_rows(exact_sql, data_dir)
    }
    for row in queries.approx_price_quantiles(spark, data_dir).collect():
        prices = prices_by_group.pop(row[:2])
        assert row[2:5] == (len(prices), prices[0], prices[-1])
        for rank, estimate in zip((0.5, 0.9, 0.99), row[5:], strict=True):
            assert estimate in prices
            assert bisect_left(prices, estimate) <= (rank + 0.005) * len(prices)
            assert bisect_right(prices, estimate) >= (rank - 0.005) * len(prices)
    assert not prices_by_group


def test_quantiles_preserve_decimal_precision(table):
    price = Decimal("9999999999999999.99")
    assert (
        sketches.approx_price_quantiles(
            build_sales(table, [("2017-05-01", price)])
        ).first()[3:]
        == (price,) * 5
    )


def test_activity_prediction_meets_baselines_without_data_leakage(spark, large_dir):
    reference_sql = """
        SELECT seller_id, count(*) FILTER (month(placed_at) = 11), count(*) FILTER (month(placed_at) = 12) >= 25
        FROM delivered_pairs WHERE seller_id IS NOT NULL GROUP BY 1 HAVING month(min(placed_at)) < 12
    """
    rows = queries.seller_activity_prediction(spark, large_dir).collect()
    assert_rows_equal(
        [row[:3] for row in rows], fetch_sql_rows(reference_sql, large_dir)
    )
    _, november_orders, labels, probabilities = map(np.array, zip(*rows, strict=True))
    assert (
        compute_roc_auc(probabilities, labels)
        >= compute_roc_auc(november_orders, labels) - 0.02
    )
    assert np.mean((probabilities - labels) ** 2) < labels.var()

    history_df = queries.seller_orders(spark, large_dir).filter("month(placed_at) < 12")
    without_holdout_df = prediction.seller_activity_prediction(history_df).select(
        "seller_id", "probability"
    )
    assert_rows_equal(
        without_holdout_df, [(row.seller_id, row.probability) for row in rows]
    )


def test_activity_prediction_handles_empty_training_set(table):
    (row,) = prediction.seller_activity_prediction(
        build_sales(table, [("2017-11-05", 1)])
    ).collect()
    assert row[:3] == ("s1", 1, False) and 0 <= row.probability < 0.1


def test_forecast_beats_trailing_mean_without_data_leakage(spark, large_dir):
    reference_sql = """
        SELECT product_category, monday, coalesce(sum(price) FILTER (placed_week = monday), 0),
               coalesce(sum(price) FILTER (placed_week BETWEEN '2017-08-07' AND '2017-09-25'), 0) / 8
        FROM delivered_sales, (SELECT DATE '2017-10-02' + 7 * range::INT AS monday FROM range(4))
        WHERE product_category IS NOT NULL GROUP BY 1, 2 HAVING min(placed_at) < '2017-10-02'
    """
    expected = fetch_sql_rows(reference_sql, large_dir)
    rows = queries.category_gmv_forecast(spark, large_dir).collect()
    assert_rows_equal([row[:3] for row in rows], [row[:3] for row in expected])
    error, baseline_error = (
        sum(abs(float(row[2]) - row[3]) for row in result)
        for result in (rows, expected)
    )
    assert error < baseline_error

    without_holdout_df = forecast.category_gmv_forecast(
        queries.category_sales(spark, large_dir).filter("placed_at < '2017-10-02'")
    )
    assert_rows_equal(
        without_holdout_df.drop("actual_price"),
        [(*row[:2], row.forecast_price) for row in rows],
    )


def test_forecast_follows_downward_trend_despite_outlier_and_clips_at_zero(table):
    history = {
        forecast.FORECAST_START - timedelta(weeks=lag): 20 + 10 * lag
        for lag in range(1, 13)
    }
    history[date(2017, 9, 18)] = 1_000_000
    # The weeks at 30, 50, 60 and 70 carry just over half the recency weight, so the no-trend level (weighted median) is 70.
    for trend_weight, expected in ((1, [20, 10, 0, 0]), (0.5, [45, 40, 35, 30])):
        forecast_df = forecast.category_gmv_forecast(
            build_sales(table, history.items()), trend_weight=trend_weight
        )
        assert [
            row.forecast_price for row in forecast_df.orderBy("placed_week").collect()
        ] == expected


def test_segment_inertia_does_not_exceed_volume_tier_baseline(spark, data_dir):
    reference_sql = """
        SELECT seller_id, count(DISTINCT order_id), count(DISTINCT placed_week),
               coalesce(avg(price) FILTER (price > 0), 0)
        FROM delivered_sales WHERE seller_id IS NOT NULL GROUP BY 1
    """
    rows = sorted(
        queries.seller_segments(spark, data_dir).collect(),
        key=lambda row: (row[1], row[0]),
    )
    assert_rows_equal(
        [row[:4] for row in rows], fetch_sql_rows(reference_sql, data_dir)
    )
    log_features = np.log1p([row[1:4] for row in rows])
    labels = np.array([row.segment for row in rows])
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)

    def compute_inertia(clusters):
        return sum(
            ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
        )

    assert set(labels) <= set(range(5))
    assert (
        compute_inertia(points[labels == segment] for segment in set(labels))
        <= compute_inertia(np.array_split(points, 5)) + 1e-9
    )


def test_sellers_with_identical_features_share_a_segment(spark):
    schema = (
        "seller_id STRING, orders_received LONG, selling_weeks LONG, avg_price DOUBLE"
    )
    features_df = spark.createDataFrame(
        [(f"s{i}", 3, 2, 0.1) for i in range(7)], schema
    )
    assert (
        segments.seller_segments(features_df).select("segment").distinct().count() == 1
    )


def test_models_return_valid_predictions_on_edge_case_data(spark, awkward_dir):
    seller_count = (
        DataFolder(spark, awkward_dir)
        .items.select("seller_id")
        .dropna()
        .distinct()
        .count()
    )
    probabilities = [
        row.probability
        for row in queries.seller_activity_prediction(spark, awkward_dir).collect()
    ]
    assert len(probabilities) == seller_count and all(
        0 <= probability <= 1 for probability in probabilities
    )
    amounts = [
        row.forecast_price
        for row in queries.category_gmv_forecast(spark, awkward_dir).collect()
    ]
    assert amounts and all(0 <= amount < np.inf for amount in amounts)
