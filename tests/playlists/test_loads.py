from random import Random

from tests import builders as build
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.stops import fail_before_publish
from tilltune.plain_sql import plain_sql
from tilltune.plans.playlists import catalog, checks, queries
from tilltune.sources.store import open_store


def test_catalog_upsert_handles_out_of_order_failed_and_replayed_batches(
    spark, table, awkward_rows, awkward_dir
):
    docs = Random(1).sample(
        awkward_rows["playlist_docs"], len(awkward_rows["playlist_docs"])
    )
    store = open_store(spark)
    batches = [table("playlist_docs", docs[start::3]) for start in range(3)]
    catalog.upsert_tracks(store, batches[2])
    with fail_before_publish():
        catalog.upsert_tracks(store, batches[0])
    for batch_df in batches:
        catalog.upsert_tracks(store, batch_df)
    assert_matches_sql(
        catalog.read_stored_tracks(store),
        plain_sql(queries.track_catalog_upsert),
        awkward_dir,
    )


def test_small_upserts_are_compacted_without_rewriting_base_files(
    spark, table, monkeypatch
):
    monkeypatch.setattr("tilltune.sources.store.UNMERGED_WRITES", 3)
    store = open_store(spark)
    initial_items = [build.item(f"t{i**3}") for i in range(3000)]
    catalog.upsert_tracks(
        store, table("playlist_docs", [build.playlist_document(0, "L1", initial_items)])
    )
    base_files = set(store.current().files["tracks"])
    for i in range(1, 5):
        updated_items = [build.item("t8", popularity=i)]
        catalog.upsert_tracks(
            store,
            table("playlist_docs", [build.playlist_document(i, "L1", updated_items)]),
        )
    files = set(store.current().files["tracks"])
    assert base_files < files and len({file.split("/")[0] for file in files}) < 5
    assert_rows_equal(
        catalog.read_stored_tracks(store).groupBy("popularity").count(),
        [(50, 2999), (4, 1)],
    )


def test_crawl_with_conflicting_tracks_is_rejected_and_logged(table, tmp_path, caplog):
    crawls = {
        1: [build.item("t1"), build.item("t1"), None],
        2: [build.item("t1", name=""), build.item("t1", name=None), build.item("t2")],
        3: [build.item(None), None],
    }
    docs = [
        build.playlist_document(crawl_id, "L1", items, crawl_id=crawl_id)
        for crawl_id, items in crawls.items()
    ]
    exported = checks.export_checked_tracks(table("playlist_docs", docs), str(tmp_path))
    assert_rows_equal(
        exported["tracks_records"].select("crawl_id", "id"), [(1, "t1"), (1, None)]
    )
    assert_rows_equal(exported["refused_crawls"], [(2, 1), (3, 1)])
    assert "refused 2 crawls" in caplog.text
