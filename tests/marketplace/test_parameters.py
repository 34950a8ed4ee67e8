"""The seller and GMV reports match a pure Python reference for any year, status, thresholds, month and k."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import fmean

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_rows_equal
from tilltune.plans.marketplace.activity import active_sellers_report
from tilltune.plans.marketplace.definitions import Scope, Thresholds
from tilltune.plans.marketplace.gmv import gmv_growth_report
from tilltune.sources.tables import DataFolder

HYPOTHESIS_SETTINGS = settings(
    max_examples=10, deadline=None, database=None, derandomize=True
)
SCOPES = st.builds(
    Scope,
    st.sampled_from([2017, 2017, 2016, 2018]),
    st.sampled_from(["delivered", "canceled", ""]),
)
PARTITIONS = st.integers(1, 6)


def get_sold_items(tables, scope):
    """Return an (item, purchase date) pair for each order item in scope."""
    purchase_dates = {
        order["order_id"]: placed_at.date()
        for order in tables["shop_orders"]
        if (placed_at := order["order_purchase_timestamp"])
        and (placed_at.year, order["order_status"]) == (scope.year, scope.status)
    }
    return [
        (item, purchase_dates[item["order_id"]])
        for item in tables["order_items"]
        if item["order_id"] in purchase_dates
    ]


def monday(day):
    return day - timedelta(day.weekday())


def first_of_month(day):
    return day.replace(day=1)


@HYPOTHESIS_SETTINGS
@given(
    scope=SCOPES,
    thresholds=st.builds(Thresholds, *[st.integers(1, 9)] * 3),
    partitions=PARTITIONS,
)
def test_seller_report_matches_reference(
    spark, awkward_rows, awkward_dir, scope, thresholds, partitions
):
    seller_orders = {
        (item["order_id"], item["seller_id"], day)
        for item, day in get_sold_items(awkward_rows, scope)
    }

    def mean_active_per_month(truncate_date, min_orders):
        active_by_period = Counter()
        counts_by_month = defaultdict(list)
        for (period, _), order_count in Counter(
            (truncate_date(day), seller) for _, seller, day in seller_orders
        ).items():
            active_by_period[period] += order_count >= min_orders
        for period, seller_count in active_by_period.items():
            counts_by_month[first_of_month(period)].append(seller_count)
        return {month: fmean(counts) for month, counts in counts_by_month.items()}

    daily = mean_active_per_month(lambda day: day, thresholds.daily)
    weekly = mean_active_per_month(monday, thresholds.weekly)
    monthly = mean_active_per_month(first_of_month, thresholds.monthly)
    data = DataFolder(spark, awkward_dir)
    report_df = active_sellers_report(
        data.orders, data.items.repartition(partitions), scope, thresholds
    )
    assert_rows_equal(
        report_df,
        [(month, monthly[month], weekly.get(month), daily[month]) for month in monthly],
    )


@HYPOTHESIS_SETTINGS
@given(
    scope=SCOPES,
    month=st.sampled_from([1, 4, 10, 12]),
    k=st.integers(1, 9),
    partitions=PARTITIONS,
)
def test_gmv_report_matches_reference(
    spark, awkward_rows, awkward_dir, scope, month, k, partitions
):
    category_by_product = {
        product["product_id"]: product["product_category_name"]
        for product in awkward_rows["products"]
    }
    sales = [
        (category_by_product.get(item["product_id"]), day, item["price"])
        for item, day in get_sold_items(awkward_rows, scope)
    ]
    units_sold = Counter(category for category, day, _ in sales if day.month == month)
    top_categories = sorted(
        units_sold,
        key=lambda category: (-units_sold[category], category is None, category),
    )[:k]

    expected = [(None,) * 4] * (None in top_categories)
    for category in set(top_categories) - {None}:
        category_sales, previous_gmv = [
            (monday(day), price) for name, day, price in sales if name == category
        ], None
        for week in sorted({week for week, _ in category_sales}):
            prices = [
                price
                for sale_week, price in category_sales
                if sale_week <= week and price is not None
            ]
            gmv = sum(prices) if prices else None
            expected.append(
                (
                    week,
                    category,
                    gmv,
                    float(gmv / previous_gmv) if previous_gmv else None,
                )
            )
            previous_gmv = gmv

    data = DataFolder(spark, awkward_dir)
    sources = data.orders, data.items.repartition(partitions), data.products
    assert_rows_equal(
        gmv_growth_report(*sources, scope, date(scope.year, month, 1), k), expected
    )
