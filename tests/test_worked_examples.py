"""Job tests on small inputs with hand-computed expected results."""

from datetime import date, timedelta

import pytest

from tests import builders as build
from tests.builders import at
from tests.comparison import assert_rows_equal
from tilltune.registry import QUERIES


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on the given tables."""
    return lambda name, **tables: QUERIES[name](
        spark, build.write_input_tables(tmp_path, tables)
    )


def after_crawl_start(seconds):
    return build.CRAWL_START + timedelta(seconds=seconds)


def build_order_bursts(*sales):
    """Build the order and item tables with `count` orders for each (seller, day, count)."""
    orders = [
        (f"{seller} {day} {n}", seller, day)
        for seller, day, count in sales
        for n in range(count)
    ]
    return {
        "shop_orders": [build.order(order_id, day) for order_id, _, day in orders],
        "order_items": [
            build.order_item(order_id, seller=seller) for order_id, seller, _ in orders
        ],
    }


def test_retry_queue_covers_missing_pages_and_invalid_cursors(run):
    listing = build.page_body(
        "category",
        [build.playlist_entry(name) for name in ("cut", "garbled", "throttled")],
    )
    responses = [
        build.response(1, "category", "latin", 0, listing),
        build.response(
            2,
            "playlist",
            "cut",
            0,
            build.page_body("playlist", [None], build.cursor(1)),
        ),
        build.response(
            3,
            "playlist",
            "garbled",
            0,
            build.page_body("playlist", [None], "https://api.example/more"),
        ),
        build.response(4, "playlist", "throttled", 0, None, status=500),
        build.response(5, "playlist", "throttled", 0, None, status=429, retry_after=30),
    ]
    assert_rows_equal(
        run(
            "retry_work_list",
            crawl_runs=[build.run(1), build.run(2, "pop")],
            api_responses=responses,
        ),
        [
            (1, "items", "cut", 1, 0, None),
            (1, "playlist", "garbled", 0, 1, after_crawl_start(3 + 1)),
            (1, "playlist", "throttled", 0, 2, after_crawl_start(5 + 30)),
            (2, "category", "pop", 0, 0, None),
        ],
    )


def test_track_conflict_reports_one_page_per_version(run):
    popularities = {"A": 1, "B": 2, "C": 3, "D": 2}
    playlists = {
        name: [build.item("t1", popularity=value), build.item("t2")]
        for name, value in popularities.items()
    }
    responses = build.crawl_responses(
        1, [build.playlist_entry(name) for name in playlists], playlists
    )
    faults = run(
        "crawl_fault_details", crawl_runs=[build.run(1)], api_responses=responses
    )
    assert_rows_equal(
        faults.select("fault", "resource_id", "track_id"),
        [("track_conflict", name, "t1") for name in "ABC"],
    )


def test_throttling_by_load(run):
    responses = [
        build.response(n, "items", "L1", n, None, status=429 if n > 12 else 200)
        for n in range(1, 15)
    ]
    response_after_pause = build.response(60, "items", "L1", 0, None)
    result = run(
        "throttling_by_load",
        api_responses=[*responses, response_after_pause, responses[0]],
    )
    assert_rows_equal(result, [("items", 10, 11, 0, 0.0), ("items", 20, 4, 2, 0.5)])


def test_request_retry_outcomes(run):
    attempts = [
        (1, "L1", 429),
        (3, "L1", 500),
        (10, "L1", 200),
        (4, "L2", None),
        (5, "L3", 200),
    ]
    responses = [
        build.response(n, "items", name, 0, None, status=code, retry_after=5)
        for n, name, code in attempts
    ]
    result = run("request_retry_outcomes", api_responses=responses).drop(
        "crawl_id", "endpoint", "page_offset"
    )
    assert_rows_equal(result, [("L1", 3, 2, 9000, 1), ("L2", 1, 1, None, 0)])


def test_playlists_to_refetch(run):
    snapshots = {"same": "v2", "edited": "v3", "unknown": None, "new": "v1"}
    listing = build.crawl_responses(
        1,
        [
            build.playlist_entry(name, snapshot_id=value)
            for name, value in snapshots.items()
        ],
        {},
    )
    stored_snapshots = [
        ("same", "v1"),
        ("same", "v2"),
        ("edited", "v2"),
        ("unknown", None),
    ]
    docs = [
        build.playlist_document(n, name, [], snapshot_id=value)
        for n, (name, value) in enumerate(stored_snapshots)
    ]
    actions = run(
        "playlists_to_refetch", api_responses=listing, playlist_docs=docs
    ).select("playlist_id", "action")
    assert_rows_equal(
        actions,
        [
            ("same", "skip"),
            ("edited", "refetch"),
            ("unknown", "refetch"),
            ("new", "new"),
        ],
    )


def test_order_status_history(run):
    updates = [
        build.order_update(1, "o1", "delete", "2017-01-04"),
        build.order_update(2, "o1", "update", "2017-01-03", status="delivered"),
        build.order_update(3, "o1", "update", "2017-01-02", status="delivered"),
    ]
    orders = [build.order("o1", None, "shipped"), build.order("o2", None, "canceled")]
    assert_rows_equal(
        run("order_status_history", shop_orders=orders, order_updates=updates),
        [
            ("o1", 1, "shipped", False, None, at("2017-01-02")),
            ("o1", 2, "delivered", False, at("2017-01-02"), at("2017-01-04")),
            ("o1", 3, None, True, at("2017-01-04"), None),
            ("o2", 1, "canceled", False, None, None),
        ],
    )


def test_gmv_restatement(run):
    result = run(
        "gmv_restatement",
        shop_orders=[
            build.order(order_id, "2017-01-31")
            for order_id in ("moved", "deleted", "kept")
        ],
        order_items=[
            build.order_item("moved", price=1),
            build.order_item("deleted", price=20),
            build.order_item("kept", price=300),
        ],
        products=[build.product("pa", "a")],
        order_updates=[
            build.order_update(
                1, "moved", "update", "2017-03-01", "2017-02-01", "delivered"
            ),
            build.order_update(2, "deleted", "delete", "2017-03-01"),
        ],
    )
    assert_rows_equal(
        result,
        [
            (date(2017, 1, 1), "a", 3, 1, 321, 300, -21),
            (date(2017, 2, 1), "a", 0, 1, 0, 1, 1),
        ],
    )


def test_seller_activity_transitions(run):
    monthly_sales = [
        ("s1", "2017-01-05", 25),
        ("s1", "2017-02-05", 25),
        ("s2", "2017-01-05", 25),
        ("s2", "2017-02-05", 24),
    ]
    result = run(
        "seller_activity_transitions",
        **build_order_bursts(*monthly_sales, ("s2", "2017-03-05", 25)),
    )
    expected = [
        (2, 2, 0, 0, 0),
        (1, 0, 1, 0, 1),
        (1, 0, 0, 1, 1),
        (0, 0, 0, 0, 1),
        *[(0, 0, 0, 0, 0)] * 8,
    ]
    assert_rows_equal(
        result,
        [(date(2017, month, 1), *counts) for month, counts in enumerate(expected, 1)],
    )


def test_seller_active_streaks(run):
    weekly_sales = [
        ("s1", "2017-01-08", 5),
        ("s1", "2017-01-09", 6),
        ("s1", "2017-01-16", 4),
        ("s1", "2017-01-23", 5),
    ]
    assert_rows_equal(
        run("seller_active_streaks", **build_order_bursts(*weekly_sales)),
        [
            ("s1", date(2017, 1, 2), date(2017, 1, 9), 2, 11),
            ("s1", date(2017, 1, 23), date(2017, 1, 23), 1, 5),
        ],
    )


def test_playlist_track_intervals(run):
    fetches = ["ab", None, "a", "ab"]
    docs = [
        build.playlist_document(n, "L1", track_ids and [*map(build.item, track_ids)])
        for n, track_ids in enumerate(fetches)
    ]
    intervals = run("playlist_track_intervals", playlist_docs=docs).drop(
        "playlist_id", "seen_from"
    )
    assert_rows_equal(
        intervals,
        [("a", 0, None, 3), ("b", 0, docs[2]["fetched_at"], 1), ("b", 3, None, 1)],
    )


def test_category_playlist_history(run):
    crawls = [("2023-05-01", "AB"), ("2023-05-07", "BC"), ("2023-05-15", "CD")]
    listings = [
        build.listing_row(
            10 * crawl_id + n, name, crawl_id=crawl_id, fetched_at=at(day)
        )
        for crawl_id, (day, names) in enumerate(crawls)
        for n, name in enumerate(names)
    ]
    assert_rows_equal(
        run("category_playlist_history", playlist_listings=listings),
        [
            ("latin", date(2023, 5, 1), 2, 3, None, None),
            ("latin", date(2023, 5, 15), 1, 2, 1, 2),
        ],
    )


def test_playlist_table_checks(run):
    listings = [
        build.listing_row(n, name)
        for n, name in enumerate(["L1", "L1", "unfetched", None])
    ]
    docs = [
        build.playlist_document(1, "L1", [build.item("t1", "a1"), build.item("t2")])
    ]
    assert_rows_equal(
        run(
            "playlist_table_checks", playlist_listings=listings, playlist_docs=docs
        ).filter("failures > 0"),
        [
            *(
                ("category_playlist_records", check, 4, 1)
                for check in ("null_key", "repeated_key", "not_fetched")
            ),
            ("track_artist_id_records", "null_key", 2, 1),
            ("artists_records", "null_key", 2, 1),
        ],
    )


def test_sort_desc_orders_by_placed_at_descending(run):
    days = [f"2017-03-{day:02d}" for day in (3, 9, 1, 7, 2, 8, 4, 6, 5)]
    rows = run(
        "sort_desc", **build_order_bursts(*(("s1", day, 1) for day in days))
    ).collect()
    assert [row.placed_at.day for row in rows] == list(range(9, 0, -1))


def test_sort_multi_key_orders_by_week_then_category_with_nulls_last(run):
    orders = [
        build.order(day, day) for day in ("2017-01-09", "2017-01-02", "2017-01-16")
    ]
    items = [
        build.order_item(row["order_id"], product=product)
        for row in orders
        for product in (None, "pb", "pa")
    ]
    products = [build.product("pa", "a"), build.product("pb", "b")]
    rows = run(
        "sort_multi_key", shop_orders=orders, order_items=items, products=products
    ).collect()
    expected = [(day, category) for day in (2, 9, 16) for category in ("a", "b", None)]
    assert [(row.placed_week.day, row.product_category) for row in rows] == expected
