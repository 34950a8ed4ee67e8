"""Test that an incremental crawl may skip only unchanged playlists."""

from tests import builders as build
from tests.comparison import assert_rows_equal
from tilltune.plans.crawls import raw_load
from tilltune.plans.crawls.incremental import load_incrementally

UNCHANGED_ITEMS = [
    build.item("t1", "a1", "a2", added_at="first"),
    build.item("t2", "a2", popularity=1),
    None,
]
EDITED_ITEMS = [build.item("t2", "a2", popularity=2)]
ENTRIES = [
    build.playlist_entry("unchanged"),
    build.playlist_entry("edited", snapshot_id="v2"),
]
DOCS = [
    build.playlist_document(1, "unchanged", UNCHANGED_ITEMS),
    build.playlist_document(2, "edited", []),
    build.playlist_document(3, "bare", None),
]


def test_incremental_crawl_matches_full_crawl_across_date_boundary(
    spark, table, tmp_path
):
    full_crawl = build.crawl_responses(
        1, ENTRIES, {"unchanged": UNCHANGED_ITEMS, "edited": EDITED_ITEMS}
    )
    incremental_crawl = build.crawl_responses(2, ENTRIES, {"edited": EDITED_ITEMS})
    incremental_crawl[-1]["fetched_at"] = build.at("2023-06-28")
    raw_load.load_responses(
        table("api_responses", full_crawl + incremental_crawl), f"{tmp_path}/raw"
    )
    runs = table("crawl_runs", [build.run(1), build.run(2), build.run(3, "pop")])
    raw_responses = raw_load.read_stored_responses(spark, f"{tmp_path}/raw")
    docs = table("playlist_docs", DOCS)
    tables = load_incrementally(
        runs, raw_responses, docs, f"{tmp_path}/tables", categories=["latin"]
    )
    tables["tracks_records"] = tables["tracks_records"].select(
        "crawl_id", "id", "popularity"
    )
    expected = {
        "playlist_records": [("unchanged", 0, "stored"), ("edited", 1, "fetched")],
        "playlist_track_id_records": [
            *[
                ("unchanged", "first", "t1"),
                ("unchanged", None, "t2"),
                ("unchanged", None, None),
            ],
            ("edited", None, "t2"),
        ],
        "track_artist_id_records": [
            ("a1", "t1"),
            ("a2", "t1"),
            ("a2", "t2"),
            ("a2", "t2"),
            (None, None),
        ],
        "tracks_records": [("t1", 50), ("t2", 2), (None, None)],
        "crawl_faults": [],
    }
    for name, rows in expected.items():
        assert_rows_equal(
            tables[name], [(crawl_id, *row) for crawl_id in (1, 2) for row in rows]
        )


def test_skipped_playlist_without_reusable_snapshot_is_reported_missing(
    table, tmp_path
):
    listings = {
        1: ENTRIES,
        2: [build.playlist_entry("new")],
        3: [build.playlist_entry("bare")],
        4: [
            build.playlist_entry("unchanged"),
            build.playlist_entry("unchanged", snapshot_id=None),
        ],
    }
    responses = [
        response
        for crawl_id, entries in listings.items()
        for response in build.crawl_responses(crawl_id, entries, {})
    ]
    sources = table("crawl_runs", map(build.run, listings)), table(
        "api_responses", responses
    )
    tables = load_incrementally(*sources, table("playlist_docs", DOCS), str(tmp_path))
    faults = tables["crawl_faults"].select("crawl_id", "fault", "resource_id")
    missing_playlists = enumerate(["edited", "new", "bare", "unchanged"], 1)
    assert_rows_equal(
        faults,
        [
            (crawl_id, "missing_playlist", playlist_id)
            for crawl_id, playlist_id in missing_playlists
        ],
    )
    assert tables["category_playlist_records"].collect() == []
