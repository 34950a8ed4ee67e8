"""Marketplace loads produce correct tables regardless of input batching, replays or interruptions."""

from datetime import timedelta
from random import Random

import pytest

from tests.builders import at, order_update, order, order_item
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.stops import fail_before_publish
from tilltune.plain_sql import plain_sql
from tilltune.plans.marketplace import changes, incremental, quality, queries
from tilltune.sources.store import open_store
from tilltune.sources.tables import DataFolder


def test_cdc_merge_is_order_independent_and_idempotent(
    spark, table, awkward_rows, awkward_dir
):
    updates = Random(1).sample(
        awkward_rows["order_updates"], len(awkward_rows["order_updates"])
    )
    store = open_store(spark)
    for start in (2, 0, 1, 2):
        changes.seed_orders(store, DataFolder(spark, awkward_dir).orders)
        changes.merge_order_changes(store, table("order_updates", updates[start::3]))
    assert_matches_sql(
        changes.read_stored_orders(store),
        plain_sql(queries.orders_change_merge),
        awkward_dir,
    )


def test_delete_is_invisible_until_committed_and_supersedes_older_updates(spark, table):
    store = open_store(spark)
    delete_df = table("order_updates", [order_update(1, "o1", "delete", "2017-03-02")])
    changes.seed_orders(store, table("shop_orders", [order("o1", "2017-01-01")]))
    with fail_before_publish():
        changes.merge_order_changes(store, delete_df)
    assert_rows_equal(
        changes.read_stored_orders(store), [("o1", at("2017-01-01"), "delivered", None)]
    )
    changes.merge_order_changes(store, delete_df)
    changes.merge_order_changes(
        store, table("order_updates", [order_update(2, "o1", "update", "2017-03-01")])
    )
    assert_rows_equal(changes.read_stored_orders(store), [])


def test_seller_days_load_handles_failures_and_replays(
    spark, awkward_rows, awkward_dir
):
    data = DataFolder(spark, awkward_dir)
    store = open_store(spark)
    first_loaded_at = min(row["loaded_at"] for row in awkward_rows["order_items"])

    def load_increment(days):
        incremental.load_seller_days_increment(
            store, data.orders, data.items, first_loaded_at + timedelta(days)
        )

    load_increment(1)
    with fail_before_publish():
        load_increment(4)
    for days in (3, 3, 2):
        load_increment(days)
    load_times = [row["loaded_at"] for row in awkward_rows["order_items"]]
    assert incremental.get_watermarks(store)["items"] == max(
        ts for ts in load_times if ts <= first_loaded_at + timedelta(3)
    )
    seller_days_df = incremental.backfill_seller_days(store, data.orders, data.items)
    assert_matches_sql(
        seller_days_df, plain_sql(queries.seller_days_incremental), awkward_dir
    )


@pytest.mark.parametrize(
    "deliveries", [[(7, 3), (10, 4), (10, 10)], [(0, 6), (2, 10), (10, 10)]]
)
def test_seller_days_match_full_refresh_when_either_source_lags(
    spark, table, awkward_rows, awkward_dir, deliveries
):
    def build_source_snapshot(name, tenths):
        rows = sorted(awkward_rows[name], key=lambda row: row["loaded_at"])
        return table(name, rows[: len(rows) * tenths // 10])

    store = open_store(spark)
    for order_tenths, item_tenths in deliveries:
        sources = build_source_snapshot(
            "shop_orders", order_tenths
        ), build_source_snapshot("order_items", item_tenths)
        seller_days_df = incremental.backfill_seller_days(store, *sources)
    assert_matches_sql(
        seller_days_df, plain_sql(queries.seller_days_incremental), awkward_dir
    )


def test_rows_with_same_load_timestamp_can_arrive_in_separate_batches(spark, table):
    store = open_store(spark)
    orders_df = table(
        "shop_orders", [order("o1", "2017-01-01"), order("o2", "2017-01-01")]
    )
    for items in (
        [order_item("o1")],
        [order_item("o1"), order_item("o1", 2), order_item("o2")],
    ):
        seller_days_df = incremental.backfill_seller_days(
            store, orders_df, table("order_items", items)
        )
    assert_rows_equal(
        seller_days_df.select("seller_id", "orders_received"), [("s1", 2)]
    )


def test_buffers_items_for_late_arriving_orders_without_rewriting_other_days(
    spark, table
):
    orders = [
        order("o1", "2017-01-01", loaded="2017-02-01"),
        order("o2", "2017-01-02", loaded="2017-02-02"),
    ]
    items = [
        order_item("o1", loaded="2017-02-01"),
        order_item("o2", loaded="2017-02-01"),
        order_item("o2", 2, loaded="2017-02-03"),
    ]
    store = open_store(spark)
    sources = (table("shop_orders", orders), table("order_items", items))
    incremental.load_seller_days_increment(store, *sources, at("2017-02-01"))
    assert_rows_equal(store.read("waiting").select("order_id"), [("o2",)])
    initial_files = store.current().files[incremental.SELLER_DAYS]
    seller_days_df = incremental.backfill_seller_days(store, *sources, steps=2)
    assert_rows_equal(
        seller_days_df.select("orders_received", "complete_at"),
        [(1, at("2017-02-01")), (1, at("2017-02-02"))],
    )
    assert set(initial_files) < set(store.current().files[incremental.SELLER_DAYS])


def test_clean_load_rerun_overwrites_clean_and_quarantine_tables(
    spark, table, tmp_path
):
    orders_df = table("shop_orders", [order("o1", None)])
    quality.order_items_clean_load(
        orders_df,
        table("order_items", [order_item("o1"), order_item("o2")]),
        str(tmp_path),
    )
    quarantine_df = spark.read.parquet(f"{tmp_path}/order_items/zone=quarantine")
    assert_rows_equal(quarantine_df.select("order_id", "verdict"), [("o2", "no_order")])
    stored_df = quality.order_items_clean_load(
        orders_df, table("order_items", [order_item("o1", price=0)]), str(tmp_path)
    )
    assert_rows_equal(
        stored_df.select("order_id", "price", "verdict"), [("o1", 0, "ok")]
    )
