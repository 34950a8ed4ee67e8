"""The seller and GMV reports match hand-calculated results, including row order."""

from datetime import date

import pytest

from tests.builders import order, order_item
from tests.comparison import assert_rows_equal
from tests.marketplace.shop import SHOP_TABLES
from tilltune.plans.marketplace import activity, gmv, queries, sales
from tilltune.plans.marketplace.definitions import Scope, Thresholds


@pytest.fixture
def shop(table):
    return [table(name, rows) for name, rows in SHOP_TABLES.items()]


def test_seller_report_assigns_weeks_to_months_by_week_start(shop):
    orders_df, items_df, _ = shop
    expected = [
        (date(2017, 11, 1), 0, 0.0, 1.5),
        (date(2017, 2, 1), 0, None, 1.0),
        (date(2017, 1, 1), 1, 1.0, 4 / 3),
    ]
    for input_df in (items_df, items_df.union(items_df).repartition(5)):
        assert (
            activity.active_sellers_report(
                orders_df, input_df, thresholds=Thresholds(1, 2, 3)
            ).collect()
            == expected
        )


def test_default_thresholds_are_inclusive_and_null_seller_is_counted(table):
    sellers = [
        seller
        for seller, count in (("s4", 4), ("s5", 5), ("s24", 24), (None, 25))
        for _ in range(count)
    ]
    orders_df = table(
        "shop_orders", [order(f"o{i}", "2017-03-06") for i in range(len(sellers))]
    )
    items_df = table(
        "order_items",
        [order_item(f"o{i}", seller=seller) for i, seller in enumerate(sellers)],
    )
    assert activity.active_sellers_report(orders_df, items_df).collect() == [
        (date(2017, 3, 1), 1, 3.0, 4.0)
    ]


def test_rejects_threshold_below_one():
    with pytest.raises(ValueError, match="at least 1"):
        Thresholds(weekly=0)


def test_rolling_counts_use_custom_year_and_thresholds(shop):
    seller_orders_df = sales.seller_orders(*shop[:2], Scope(year=2016))
    rolling_df = activity.rolling_active_sellers(
        seller_orders_df, 2016, Thresholds(1, 1, 2)
    )
    assert rolling_df.count() == 366
    assert_rows_equal(
        rolling_df.filter("active_7d > 0"), [(date(2016, 12, 31), 1, 1, 0)]
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_gmv_report_ranks_by_units_and_returns_one_null_row_for_null_category(
    shop, configure, ansi
):
    configure("spark.sql.ansi.enabled", ansi)
    assert gmv.gmv_growth_report(*shop).collect() == [
        (date(2016, 12, 26), "a", 10, None),
        (date(2017, 1, 2), "a", 30, 3.0),
        (date(2017, 1, 2), "b", 5, None),
        (date(2017, 1, 30), "b", 10, 2.0),
        (date(2017, 11, 6), "a", 60, 2.0),
        (date(2017, 11, 20), "a", 75, 1.25),
        (date(2017, 11, 20), "b", 20, 2.0),
        (None, None, None, None),
    ]


def test_gmv_report_is_empty_when_ranking_month_is_out_of_scope(shop):
    assert gmv.gmv_growth_report(*shop, Scope(year=2016)).collect() == []


def test_ties_break_by_name_and_growth_from_zero_or_null_is_null(table, shop):
    prices = {"2017-10-30": None, "2017-11-06": 0, "2017-11-13": 8, "2017-12-04": None}
    orders_df = table("shop_orders", [order(day, day) for day in prices])
    items = [
        order_item(day, product=product_id, price=price)
        for day, price in prices.items()
        for product_id in ("pc", "pb", "pn")
    ]
    report_df = gmv.gmv_growth_report(
        orders_df, table("order_items", items), shop[2], k=1
    )
    assert [row[1:] for row in report_df.collect()] == [
        ("b", None, None),
        ("b", 0, None),
        ("b", 8, None),
        ("b", 8, 1.0),
    ]


def test_gmv_for_preselected_categories_matches_single_pass(spark, awkward_dir):
    sales_df = queries.category_sales(spark, awkward_dir)
    gmv_df = gmv.cumulative_gmv(sales_df, gmv.top_categories(sales_df, k=5))
    assert_rows_equal(
        gmv_df,
        gmv.with_gmv(gmv.top_category_weekly_totals(sales_df, k=5))
        .select(gmv_df.columns)
        .collect(),
    )
