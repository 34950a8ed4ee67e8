"""The audit detects data quality issues in output tables. The test files are deliberately corrupted."""

import gzip

from tests.comparison import assert_rows_equal
from tests.shuffles import record_shuffles
from tilltune.plans.playlists import audit
from tilltune.plans.playlists.audit import audit_tables

TABLES = {
    "category_playlist_records": "crawl_id,id\n1,L1\n1,L1\n2,L1\n",
    "playlist_records": "crawl_id,id,followers\n1,L1,5\n",
    "tracks_records": 'name,id,crawl_id\n"two\nlines",t1,1\nx,,1\ny,,1\n',
    "artists_records": "crawl_id,row_index,id\n1,0,a1\n",
    "playlist_track_id_records": "crawl_id,playlist_id,track_id\n1,L1,t1\n1,L1,T1\n1,L1,T1\n1,L1,\n",
    "track_artist_id_records": "crawl_id,artist_id,track_id\n1,a1,t1\n1,t1,t1\n",
}


def write(base_dir, files):
    for name, content in files.items():
        (base_dir / name).mkdir(parents=True)
        (base_dir / name / "0.csv.gz").write_bytes(
            gzip.compress(content.encode()) if type(content) is str else content
        )
    return {path: path.read_bytes() for path in base_dir.glob("*/*")}


def test_reports_duplicate_ids_and_orphaned_foreign_keys(spark, tmp_path):
    original_files = write(tmp_path / "tables", TABLES)
    reports = audit_tables(spark, f"{tmp_path}/tables", f"{tmp_path}/reports")
    assert_rows_equal(
        reports["failing_ids"],
        [
            (1, "category_playlist_records", "id", "unique", "L1", 2),
            (2, "category_playlist_records", "id", "exists", "L1", 1),
            (1, "playlist_track_id_records", "track_id", "exists", "T1", 2),
            (1, "track_artist_id_records", "artist_id", "exists", "t1", 1),
        ],
    )
    results = reports["audit_results"].collect()
    assert (
        len(results) == 18
        and (1, "playlist_track_id_records", "track_id", "exists", 4, 1, 2, 1)
        in results
    )
    assert reports["table_problems"].collect() == []
    assert original_files == {
        path: path.read_bytes() for path in tmp_path.glob("tables/*/*")
    }


def test_reports_invalid_tables_and_audits_remaining_tables(spark, tmp_path):
    corrupt_tables = {
        "tracks_records": gzip.compress(
            TABLES["tracks_records"].encode() + b"z,t2,1\n" * 99
        )[:-12],
        "artists_records": "crawl_id,name\n1,x\n",
        "track_artist_id_records": TABLES["track_artist_id_records"] + "1,a1\n",
    }
    write(
        tmp_path / "tables",
        {
            name: content
            for name, content in (TABLES | corrupt_tables).items()
            if name != "playlist_records"
        },
    )
    reports = audit_tables(spark, f"{tmp_path}/tables", f"{tmp_path}/reports")
    assert_rows_equal(
        reports["table_problems"].select("table_name", "problem"),
        [
            *[("playlist_records", "absent"), ("artists_records", "missing_column")],
            *[
                ("tracks_records", "unreadable"),
                ("track_artist_id_records", "unreadable"),
            ],
        ],
    )
    assert_rows_equal(
        reports["audit_results"].select("check_name", "failures"),
        [("unique", 2), ("unique", 0)],
    )


def test_reports_only_table_problems_when_no_table_is_valid(spark, tmp_path):
    write(tmp_path / "tables", {"playlist_records": "crawl_id,id\nfirst,L1\n"})
    reports = audit_tables(spark, f"{tmp_path}/tables", f"{tmp_path}/reports")
    assert_rows_equal(
        reports["table_problems"].select("problem"),
        [("unreadable",)] + [("absent",)] * 5,
    )
    assert reports["audit_results"].collect() == reports["failing_ids"].collect() == []


def test_valid_ids_are_shuffled_only_once(spark, tmp_path, monkeypatch):
    id_count = 1000
    csv_rows = "".join(f"1,{i},{i},{i},{i}\n" for i in range(id_count))
    write(
        tmp_path / "tables",
        dict.fromkeys(
            TABLES, f"crawl_id,id,playlist_id,track_id,artist_id\n{csv_rows}"
        ),
    )
    shuffle_record_counts = record_shuffles(monkeypatch, audit)
    results_df = audit_tables(spark, f"{tmp_path}/tables", f"{tmp_path}/reports")[
        "audit_results"
    ]
    assert_rows_equal(
        results_df.select("row_count", "null_rows", "failures", "failing_ids"),
        [(id_count, 0, 0, 0)] * 9,
    )
    # The audit checks eight columns.
    assert 0 < sum(shuffle_record_counts) <= 8 * id_count
