"""Test the playlist ETL loads against hand-computed expected tables."""

from datetime import date
from unittest.mock import patch

import pytest

from tests import builders as build
from tests.comparison import assert_rows_equal
from tilltune.plans.crawls import dated, etl
from tilltune.plans.playlists.records import RECORD_SCHEMAS
from tilltune.sources.csv_tables import sink_csv_partitions

ENTRIES = [
    build.playlist_entry("L1", 3, description="one\ntwo"),
    build.playlist_entry("L2", 2, description='say "hola",\r\n niño'),
    build.playlist_entry("L3", 0, name=""),
]
PLAYLISTS = {
    "L1": [
        build.item("t1", "a1", "a2", added_at="first"),
        build.item("t2", "a2", "a3", added_at="second"),
        build.item("t1", "a1", "a2", added_at="third"),
    ],
    "L2": [
        build.item("t3", added_at="fourth", popularity=0),
        {"added_at": "fifth", "track": None},
    ],
    "L3": [],
}
EXPECTED = {
    "category_playlist_records": [
        ("L1", "onetwo", "List", "v1", "https://api.example/L1", 3),
        ("L2", 'say "hola",\r niño', "List", "v1", "https://api.example/L2", 2),
        ("L3", None, None, "v1", "https://api.example/L3", 0),
    ],
    "playlist_records": [("L1", 3), ("L2", 2), ("L3", 0)],
    "tracks_records": [
        ("t1", "album", "Track t1", 50, "track:t1"),
        ("t2", "album", "Track t2", 50, "track:t2"),
        ("t3", "album", "Track t3", 0, "track:t3"),
        (None, None, None, None, None),
    ],
    "playlist_track_id_records": [
        (0, "L1", "first", "t1"),
        (1, "L1", "second", "t2"),
        (2, "L1", "third", "t1"),
        (3, "L2", "fourth", "t3"),
        (4, "L2", "fifth", None),
        (5, "L3", None, None),
    ],
    "track_artist_id_records": [
        *[
            (0, "a1", "t1"),
            (1, "a2", "t1"),
            (2, "a2", "t2"),
            (3, "a3", "t2"),
            (4, "a1", "t1"),
            (5, "a2", "t1"),
        ],
        *[(6, None, "t3"), (7, None, None), (8, None, None)],
    ],
    "artists_records": [
        (0, "a1", "Artist a1"),
        (1, "a2", "Artist a2"),
        (3, "a3", "Artist a3"),
        (6, None, None),
    ],
}


def filter_by_crawl(rows, crawl_id):
    return [row[1:] for row in rows if row.crawl_id == crawl_id]


def build_small_crawl(crawl_id, category_id="latin", **track_attributes):
    return build.crawl_responses(
        crawl_id,
        [build.playlist_entry("L1")],
        {"L1": [build.item("t1", "a1", **track_attributes)]},
        category_id,
    )


def drop_responses(responses, endpoint, resource_id, offset):
    request_key = {
        "endpoint": endpoint,
        "resource_id": resource_id,
        "page_offset": offset,
    }
    return [row for row in responses if not request_key.items() <= row.items()]


@pytest.fixture(scope="module")
def loaded(table, tmp_path_factory):
    """Run the ETL once over several variants of the same crawl and collect the output tables."""
    renamed_artist_item = build.item("t9", artists=[{"id": "a2", "name": "Other"}])
    crawls = [
        build.crawl_responses(1, ENTRIES, PLAYLISTS, page_size=1),
        build.crawl_responses(2, ENTRIES, PLAYLISTS, page_size=2) * 2,
        build.crawl_responses(
            3, ENTRIES, PLAYLISTS | {"unlisted": [build.item("t7")]}, page_size=50
        ),
        build.crawl_responses(
            4, [*ENTRIES, ENTRIES[1]], PLAYLISTS | {"L3": [renamed_artist_item]}
        ),
        build.crawl_responses(
            5, ENTRIES, PLAYLISTS | {"L3": [build.item("t1", popularity=51)]}
        ),
        drop_responses(
            build.crawl_responses(6, ENTRIES, PLAYLISTS, page_size=1), "items", "L1", 1
        ),
        drop_responses(
            build.crawl_responses(7, ENTRIES, PLAYLISTS), "playlist", "L2", 0
        ),
        drop_responses(
            build.crawl_responses(8, ENTRIES, PLAYLISTS, page_size=50),
            "category",
            "latin",
            0,
        ),
        build.crawl_responses(9, [*ENTRIES, None], PLAYLISTS),
        build_small_crawl(10, "Latin"),
    ]
    runs = table("crawl_runs", [*map(build.run, range(1, 10)), build.run(10, "Latin")])
    responses = table("api_responses", [row for crawl in crawls for row in crawl])
    output_tables = etl.playlist_etl(
        runs, responses, str(tmp_path_factory.mktemp("etl")), with_index=True
    )
    return {name: df.collect() for name, df in output_tables.items()}


@pytest.mark.parametrize("name", EXPECTED)
def test_output_is_unaffected_by_page_size_duplicates_and_unlisted_playlists(
    loaded, name
):
    for crawl_id in (1, 2, 3):
        assert_rows_equal(filter_by_crawl(loaded[name], crawl_id), EXPECTED[name])


def test_preserves_duplicate_listings_and_conflicting_artist_names(loaded):
    items = sorted(filter_by_crawl(loaded["playlist_track_id_records"], 4))
    assert [item[1] for item in items] == [
        "L1",
        "L1",
        "L1",
        "L2",
        "L2",
        "L3",
        "L2",
        "L2",
    ]
    assert filter_by_crawl(loaded["playlist_records"], 4).count(("L2", 2)) == 2
    assert (
        sum(
            artist[1] == "a2"
            for artist in filter_by_crawl(loaded["artists_records"], 4)
        )
        == 2
    )


def test_faulty_crawls_are_reported_with_their_requests_and_not_loaded(loaded):
    assert {row.crawl_id for name in RECORD_SCHEMAS for row in loaded[name]} == {
        1,
        2,
        3,
        4,
    }
    assert_rows_equal(
        [(*fault[:5], fault.track_id) for fault in loaded[etl.FAULT_REPORT]],
        [
            (5, "track_conflict", "playlist", "L1", 0, "t1"),
            (5, "track_conflict", "playlist", "L3", 0, "t1"),
            (6, "missing_page", "items", "L1", 1, None),
            (6, "stray_page", "items", "L1", 2, None),
            (7, "missing_playlist", "playlist", "L2", 0, None),
            (8, "no_listing", "category", "latin", 0, None),
            (9, "null_entry", "category", "latin", 2, None),
        ],
    )


def test_rerun_overwrites_only_selected_category_partitions(spark, table, tmp_path):
    categories = {1: "latin", 2: "latin", 3: "pop", 4: "../rock"}
    runs = table("crawl_runs", [build.run(*run) for run in categories.items()])
    initial_responses = [
        row
        for run in categories.items()
        for row in build_small_crawl(*run, popularity=run[0])
    ]
    counts = etl.load_categories(
        runs, table("api_responses", initial_responses), tmp_path.as_uri()
    )
    latin_counts = {
        row.table_name: row[2:]
        for row in counts.collect()
        if row.category_id == "latin"
    }
    assert latin_counts == dict.fromkeys(RECORD_SCHEMAS, (2, 2)) | {
        "artists_records": (2, 1)
    }

    rerun_responses = table("api_responses", build_small_crawl(1, popularity=99))
    etl.load_categories(runs, rerun_responses, tmp_path.as_uri(), ["latin", "pop"])
    tracks = spark.read.csv(f"{tmp_path}/tracks_records", header=True)
    assert_rows_equal(
        tracks.select("category_id", "popularity"), [("latin", "99"), ("../rock", "4")]
    )
    assert (tmp_path / "tracks_records" / "category=latin").is_dir()


def test_daily_snapshot_load_resumes_after_partial_write(spark, table, tmp_path):
    run_rows = [
        build.run(1, day=0),
        build.run(2, day=1),
        build.run(3, day=1),
        build.run(4, day=2),
    ]
    responses = table(
        "api_responses",
        [row for crawl_id in (1, 2, 3) for row in build_small_crawl(crawl_id)],
    )
    load_args = (table("crawl_runs", run_rows), responses, str(tmp_path))
    days = [date(2023, 6, d) for d in (26, 27, 28)]

    def fail_on_second_day(tables, out_dir, column, values):
        if values == ["2023-06-26"]:
            return sink_csv_partitions(tables, out_dir, column, values)
        sink_csv_partitions(dict(list(tables.items())[:3]), out_dir, column, values)
        raise InterruptedError

    with patch.object(dated, "sink_csv_partitions", fail_on_second_day), pytest.raises(
        InterruptedError
    ):
        dated.load_daily_snapshots(*load_args, days_per_step=1)
    first_day_files = set(tmp_path.glob("*/run_date=2023-06-26/*"))
    assert (
        dated.read_daily_snapshots(spark, str(tmp_path))["playlist_records"].count()
        == 1
    )

    assert dated.load_daily_snapshots(*load_args) == days[1:]
    assert dated.load_daily_snapshots(*load_args) == []
    assert set(tmp_path.glob("*/run_date=2023-06-26/*")) == first_day_files
    expected = [
        (day, name, count)
        for day, count in ((days[0], 1), (days[1], 2))
        for name in RECORD_SCHEMAS
    ]
    assert_rows_equal(dated.read_snapshot_row_counts(spark, str(tmp_path)), expected)
    artists = dated.read_daily_snapshots(spark, str(tmp_path))["artists_records"].drop(
        "run_date"
    )
    assert_rows_equal(
        artists,
        [
            (run["crawl_id"], run["started_at"], "a1", "Artist a1")
            for run in run_rows[:3]
        ],
    )
