"""Test that the raw table and stored playlists tolerate duplicate input, stale input and interrupted loads."""

import json
import shutil

from tests import builders as build
from tests.comparison import assert_rows_equal, fetch_sql_rows
from tests.stops import fail_before_publish
from tilltune.plans.crawls import archive, raw_load, refresh
from tilltune.sources.store import open_store


def test_overlapping_deliveries_are_deduplicated_and_stored_unchanged(
    spark, awkward_rows, awkward_dir, tmp_path
):
    lines = [json.dumps(row, default=str) for row in awkward_rows["api_responses"]]
    one_third = len(lines) // 3
    warehouse = str(tmp_path / "warehouse")
    (tmp_path / "early.jsonl").write_text("\n".join(lines[:-one_third]))
    (tmp_path / "late.jsonl").write_text("\n".join(lines[one_third:]))
    for delivery in ("late", "early", "late"):
        raw_load.load_delivery(spark, f"{tmp_path}/{delivery}.jsonl", warehouse)

    columns = ["response_id", "endpoint", "fetched_at", "status", "body", "verdict"]
    for name, condition in (
        (raw_load.RAW, "verdict = 'ok'"),
        (raw_load.QUARANTINE, "verdict <> 'ok'"),
    ):
        expected = fetch_sql_rows(
            f"SELECT {', '.join(columns)} FROM judged_responses WHERE {condition}",
            awkward_dir,
        )
        assert_rows_equal(
            raw_load.read_stored_responses(spark, warehouse, name).select(*columns),
            expected,
        )
    assert (
        tmp_path
        / "warehouse"
        / raw_load.RAW
        / "fetch_date=2023-06-26"
        / "endpoint=items"
    ).is_dir()


def test_ignores_uncommitted_task_output_from_killed_load(spark, tmp_path):
    delivery = tmp_path / "delivery.jsonl"
    delivery.write_text(json.dumps(build.crawl_responses(1, [], {})[0], default=str))
    raw_load.load_delivery(spark, str(delivery), f"{tmp_path}/elsewhere")
    # Hadoop stages a completed task's output here until the job commits.
    task_output_dir = (
        tmp_path
        / "warehouse"
        / raw_load.RAW
        / "_temporary"
        / "0"
        / "task_1_0001_m_000000"
    )
    shutil.copytree(tmp_path / "elsewhere" / raw_load.RAW, task_output_dir)
    raw_load.load_delivery(spark, str(delivery), f"{tmp_path}/warehouse")
    assert raw_load.read_stored_responses(spark, f"{tmp_path}/warehouse").count() == 1


def test_merge_upserts_only_complete_changed_and_newer_fetches(spark, table):
    store = open_store(spark)
    new_items = [build.item("new"), None, build.item("newer")]
    snapshots = {"same": "v1", "changed": "v0", "emptied": "v0", "cut": "v0"}
    docs = [
        build.playlist_document(
            doc_id, playlist_id, [build.item("old")] * 4, snapshot_id=snapshot_id
        )
        for doc_id, (playlist_id, snapshot_id) in enumerate(snapshots.items())
    ]
    crawl = build.crawl_responses(
        2, [], dict.fromkeys([*snapshots, "added"], new_items) | {"emptied": []}
    )
    new_responses = table(
        "api_responses",
        [
            row
            for row in crawl
            if (row["resource_id"], row["page_offset"]) != ("cut", 2)
        ],
    )
    stale_response = build.response(
        1, "playlist", "same", 0, build.page_body("playlist", [], snapshot_id="v0")
    )

    refresh.seed_playlists(store, table("playlist_docs", docs))
    with fail_before_publish():
        refresh.merge_fetches(store, new_responses)
    assert_rows_equal(store.read("tracks").select("track_id"), [("old",)] * 16)
    for responses in (
        new_responses,
        new_responses,
        table("api_responses", [stale_response]),
    ):
        refresh.merge_fetches(store, responses)
    assert_rows_equal(
        store.read("tracks").groupBy("playlist_id", "origin").count(),
        [
            ("same", "stored", 4),
            ("cut", "stored", 4),
            ("changed", "fetched", 3),
            ("added", "fetched", 3),
        ],
    )


def test_archive_additions_match_archive_schema_and_are_idempotent(table, tmp_path):
    items = [build.item("t1", "a1"), None, build.item("t2")]
    sources = table("crawl_runs", [build.run(2)]), table(
        "api_responses",
        build.crawl_responses(2, [build.playlist_entry("L")], {"L": items}),
    )
    listings = table("playlist_listings", [build.listing_row(5, "L")])
    docs = table("playlist_docs", [build.playlist_document(9, "L", [])])

    new_listings, new_docs = archive.write_archive_additions(
        *sources, listings, docs, f"{tmp_path}/first"
    )
    assert (new_listings.dtypes, new_docs.dtypes) == (listings.dtypes, docs.dtypes)
    assert_rows_equal(
        new_listings.select("entry_id", "category_id", "id"), [(10, "latin", "L")]
    )
    assert [row.asDict(recursive=True)["tracks"] for row in new_docs.collect()] == [
        {"items": items}
    ]
    rerun_additions = archive.write_archive_additions(
        *sources,
        listings.union(new_listings),
        docs.union(new_docs),
        f"{tmp_path}/second",
    )
    assert all(df.isEmpty() for df in rerun_additions)
