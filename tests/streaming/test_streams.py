"""Test that streaming results match batch results regardless of batch boundaries, arrival order and failures."""

from datetime import timedelta
from functools import partialmethod
from random import Random

import pyarrow.parquet as pq
import pytest

from tests import builders as build
from tests.comparison import assert_matches_sql, assert_rows_equal, fetch_sql_rows
from tests.stops import fail_after_publish, fail_before_publish
from tilltune.plain_sql import plain_sql
from tilltune.sources import schemas
from tilltune.sources.store import open_store
from tilltune.sources.tables import DataFolder, scan_stream
from tilltune.streaming import crawls, queries

STREAMED_TABLES = {
    queries.stream_active_sellers: "order_items",
    queries.stream_category_gmv: "order_items",
    queries.stream_order_status_counts: "order_updates",
    queries.stream_playlist_tracks: "api_responses",
    queries.stream_playlist_completion: "api_responses",
    queries.stream_response_error_rates: "api_responses",
    queries.stream_snapshot_store: "playlist_listings",
}


@pytest.fixture
def land(spark, tmp_path):
    """Return a function that appends one Parquet file to an input table under `tmp_path`."""

    def write(table_name, rows):
        table_dir = tmp_path / f"{table_name}.parquet"
        table_dir.mkdir(exist_ok=True)
        pq.write_table(
            build.to_arrow_table(table_name, rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )

    return write


@pytest.mark.parametrize("query", STREAMED_TABLES)
def test_stream_matches_sql_despite_out_of_order_data_and_failures(
    spark, land, awkward_rows, tmp_path, query
):
    source_table = STREAMED_TABLES[query]
    query_args = (spark, str(tmp_path), f"{tmp_path}/store")
    rows = Random(7).sample(awkward_rows[source_table], len(awkward_rows[source_table]))
    land("shop_orders", awkward_rows["shop_orders"])
    land("products", awkward_rows["products"])

    land(source_table, rows[0::3])
    with fail_after_publish():
        query(*query_args)
    land(source_table, rows[1::3])
    with fail_before_publish():
        query(*query_args)
    land(source_table, rows[2::3])
    assert_matches_sql(query(*query_args), plain_sql(query), str(tmp_path))
    assert open_store(spark, query_args[2]).current().number == 3


@pytest.mark.parametrize("query", [*STREAMED_TABLES, queries.stream_order_item_match])
def test_stream_returns_result_for_empty_source(spark, land, tmp_path, query):
    for table_name in schemas.TABLES:
        (tmp_path / f"{table_name}.parquet").mkdir()
    bootstraps_from_orders = query is queries.stream_order_status_counts
    if bootstraps_from_orders:
        land("shop_orders", [build.order("o1", None)])
    assert_rows_equal(
        query(spark, str(tmp_path), f"{tmp_path}/store"),
        [(None, "delivered", 1)] * bootstraps_from_orders,
    )
    if bootstraps_from_orders:
        land(
            "order_updates",
            [build.order_update(1, "o1", "update", "2017-01-01", status="returned")],
        )
        assert_rows_equal(
            query(spark, str(tmp_path), f"{tmp_path}/store"), [(None, "returned", 1)]
        )


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, land, tmp_path
):
    land("api_responses", [build.response(1, "items", "L1", 0, None)])
    queries.stream_response_error_rates(spark, str(tmp_path), f"{tmp_path}/store")
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "store/checkpoint/offsets/0").read_text()
    )
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_joins_items_to_orders_across_batches_and_evicts_expired_state(
    spark, land, awkward_rows, tmp_path
):
    query = queries.stream_order_item_match
    query_args = (spark, str(tmp_path), f"{tmp_path}/store")

    def land_slice(table_name, start_decile, end_decile):
        rows = sorted(awkward_rows[table_name], key=lambda row: row["loaded_at"])
        land(
            table_name,
            rows[len(rows) * start_decile // 10 : len(rows) * end_decile // 10],
        )

    land_slice("shop_orders", 0, 1)
    land_slice("order_items", 0, 4)
    with fail_after_publish():
        query(*query_args)
    land_slice("shop_orders", 1, 8)
    land_slice("order_items", 4, 6)
    with fail_before_publish():
        query(*query_args)
    land_slice("shop_orders", 8, 10)
    land_slice("order_items", 6, 10)
    assert_matches_sql(query(*query_args), plain_sql(query), str(tmp_path))

    store = open_store(spark, query_args[2])
    retention_cutoff = max(
        row["loaded_at"] for row in awkward_rows["shop_orders"]
    ) - timedelta(hours=24)
    for state_table, timestamp_col in (
        ("recent_orders", "order_loaded_at"),
        ("waiting_items", "loaded_at"),
    ):
        assert (
            min(row[timestamp_col] for row in store.read(state_table).collect())
            == retention_cutoff
        )


def test_joins_backlog_across_batches_with_out_of_order_files(
    spark, land, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        DataFolder, "stream", partialmethod(DataFolder.stream, files_per_batch=1)
    )
    query = queries.stream_order_item_match
    query_args = (spark, str(tmp_path), f"{tmp_path}/store")

    def make_row(month):
        return {"order_id": f"o{month}", "loaded_at": build.at(f"2017-0{month}-01")}

    for order_month, item_month in ((2, 1), (3, 3), (1, 2)):
        land("shop_orders", [make_row(order_month)])
        land("order_items", [make_row(item_month) | {"order_item_id": 1}])
    with fail_after_publish():
        query(*query_args)
    assert_rows_equal(
        query(*query_args).select("order_id", "matched"),
        [("o1", True), ("o2", True), ("o3", True)],
    )

    store = open_store(spark, query_args[2])
    assert store.current().number == 3
    assert_rows_equal(store.read("recent_orders").select("order_id"), [("o3",)])


def test_invalid_responses_are_quarantined_once(spark, land, awkward_rows, tmp_path):
    for _ in range(2):
        land("api_responses", awkward_rows["api_responses"])
    stream_df = scan_stream(
        spark, f"{tmp_path}/api_responses.parquet", schemas.RESPONSES, files_per_batch=1
    )
    store = open_store(spark)
    crawls.playlist_tracks_job(stream_df).catch_up(store)
    expected = fetch_sql_rows(
        "SELECT response_id, body, verdict FROM judged_responses WHERE verdict <> 'ok'",
        str(tmp_path),
    )
    assert_rows_equal(
        store.read("quarantine").select("response_id", "body", "verdict"), expected
    )
    assert store.current().number == 2


def test_only_new_and_changed_snapshots_are_emitted_for_reloading(
    spark, land, tmp_path
):
    batches = [
        [(10, "same", "v1"), (11, "changed", "v1"), (12, "late", "v2")],
        [
            (20, "same", "v1"),
            (21, "changed", "v2"),
            (1, "late", "v1"),
            (22, "new", "v1"),
            (23, "new", None),
        ],
    ]
    for batch in batches:
        land(
            "playlist_listings",
            [build.listing_row(*entry[:2], snapshot_id=entry[2]) for entry in batch],
        )
        queries.stream_snapshot_store(spark, str(tmp_path), f"{tmp_path}/store")
    emitted_df = (
        open_store(spark, f"{tmp_path}/store").read("to_reload").filter("revision > 1")
    )
    assert_rows_equal(emitted_df, [("changed", "v2", 2), ("new", "v1", 2)])
