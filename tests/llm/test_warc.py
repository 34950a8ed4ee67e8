"""WARC archives round-trip correctly and the capture index is globally sorted. All pages are synthetic."""

import gzip
import hashlib
import heapq
from datetime import datetime, timedelta
from itertools import accumulate, repeat

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    write_corpus_tables,
    create_df,
    with_conflicting_columns,
)
from tilltune.llm import queries
from tilltune.llm.capture_index import (
    add_capture_history,
    capture_index,
    merge_runs,
    url_key,
)
from tilltune.llm.warc import read_warc, write_warc

PAGES_SCHEMA = "page_id long, url string, html string, fetched timestamp_ntz"
RECORD = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Target-URI:\r\n  urn:a\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"


def test_duplicates_of_at_least_100_bytes_become_revisits_of_min_page_id(
    spark, tmp_path
):
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    cases = [
        *(
            (9, at_threshold, 3),
            (3, at_threshold, None),
            (3, at_threshold, None),
            (10, at_threshold, 3),
            (None, at_threshold, 3),
        ),
        *(
            (1, below_threshold, None),
            (2, below_threshold, None),
            (4, None, None),
            (5, "", None),
            (None, "y" * 200, None),
        ),
    ]
    corpus_dir = write_corpus_tables(
        tmp_path, pages=[(page_id, None, html) for page_id, html, _ in cases]
    )
    payloads = [
        (page_id, (html or "").encode(), original_id)
        for page_id, html, original_id in cases
    ]
    expected = [
        (
            page_id,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
            "revisit" if original_id else "response",
            original_id,
        )
        for page_id, payload, original_id in payloads
    ]
    assert_rows_equal(
        [row[:5] for row in queries.archived_pages(spark, corpus_dir).collect()],
        expected,
    )


def test_payloads_round_trip_with_one_gzip_member_per_record(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, f"\r\n\r\n{RECORD.decode()}"]
    pages_df = create_df(
        spark,
        [
            (n, "http://a.example/x\r\nWARC-Type: y", text)
            for n, text in enumerate(texts)
        ],
        PAGES_SCHEMA,
    )
    large_page_df = pages_df.limit(1).withColumns(
        {"page_id": lit(len(texts)), "html": F.repeat(lit("z"), 1 << 24)}
    )
    write_warc(
        with_conflicting_columns(
            large_page_df.union(pages_df).coalesce(1), "payload", "date"
        ),
        f"{tmp_path}/out",
    )
    records = sorted(read_warc(spark, f"{tmp_path}/out").collect())
    assert [bytes(record.payload).decode() for record in records] == [
        *(text or "" for text in texts),
        "z" * (1 << 24),
    ]
    for record in records:
        member = (tmp_path / "out" / record.archive).read_bytes()[record.offset :][
            : record.length
        ]
        assert gzip.decompress(member).startswith(
            b"WARC/1.1\r\nWARC-Type: response\r\n"
        )
        assert record.url == "http://a.example/x%20%20WARC-Type:%20y"


def test_hot_url_capture_history_spans_multiple_shards(spark, tmp_path):
    def make_page(n):
        url = f"https://site{n % 50}.example/" if n % 3 else "http://www.Hot.example"
        return (
            n,
            url,
            f"version {n // 100}",
            datetime(2017, 10, 15) + timedelta(milliseconds=250 * n),
        )

    write_warc(
        create_df(spark, map(make_page, range(600)), PAGES_SCHEMA).repartition(5),
        f"{tmp_path}/out",
        col("fetched"),
    )
    index_df = capture_index(read_warc(spark, f"{tmp_path}/out"), captures_per_shard=32)
    entries = add_capture_history(index_df).orderBy("shard", "slot").collect()
    keys = [(entry.url_key, entry.fetched_at) for entry in entries]
    assert keys == sorted(keys) and len(keys) == 600
    assert all(entry.fetched_at == make_page(entry.page_id)[3] for entry in entries)
    hot_entries = [entry for entry in entries if entry.url_key == "example,hot)/"]
    assert [entry.visit for entry in hot_entries] == list(range(1, 201)) and len(
        {entry.shard for entry in hot_entries}
    ) > 3
    assert [entry.page_id for entry in hot_entries if entry.changed] == [
        102,
        201,
        300,
        402,
        501,
    ]


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "HTTPS://me@WWW.Example.org:443/A/?b=2&a=1#top": "org,example)/a?a=1&b=2",
        "http://blog.example.org:8080": "org,example,blog:8080)/",
        "no url": "no%20url)/",
        None: ")/",
    }
    urls_df = create_df(spark, [(url,) for url in expected_keys], "url string")
    assert_rows_equal(urls_df.select("url", url_key(col("url"))), expected_keys.items())


def test_reads_uncompressed_third_party_archives(spark, tmp_path):
    (tmp_path / "other.warc").write_bytes(RECORD * 2)
    records_df = read_warc(spark, str(tmp_path)).select(
        "record_type", "url", "payload", "offset"
    )
    assert_rows_equal(
        records_df,
        [("resource", "urn:a", b"hi", offset) for offset in (0, len(RECORD))],
    )


def test_reads_archives_exceeding_batch_and_partition_size_with_embedded_record_markers(
    spark, tmp_path, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    configure("spark.sql.files.maxPartitionBytes", "4096")
    payloads = [
        (gzip.compress(RECORD) + RECORD + bytes(range(256))) * (n % 4)
        for n in range(1200)
    ]
    raw_records = [
        b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n" % (len(payload), payload)
        for payload in payloads
    ]
    archives = {
        "a b.warc": raw_records,
        "a b.warc.gz": [
            gzip.compress(record, compresslevel=0) for record in raw_records
        ],
    }
    expected = []
    for name, records in archives.items():
        (tmp_path / name).write_bytes(b"".join(records))
        lengths = [len(record) for record in records]
        expected += zip(repeat(name), accumulate(lengths, initial=0), lengths, payloads)
    assert_rows_equal(
        read_warc(spark, str(tmp_path)).select(
            "archive", "offset", "length", "payload"
        ),
        expected,
    )


# Synthetic archives, deliberately corrupted for this test.
@pytest.mark.parametrize(
    "content", [RECORD + b"WARC/", b"junk" + RECORD], ids=["bare mark", "junk"]
)
def test_unexpected_bytes_in_uncompressed_archive_raise_error(spark, tmp_path, content):
    (tmp_path / "broken.warc").write_bytes(content)
    with pytest.raises(Exception, match=r"CorruptArchiveError: broken\.warc"):
        read_warc(spark, str(tmp_path)).collect()


# Synthetic archives, deliberately corrupted for this test.
@pytest.mark.parametrize(
    "content",
    [gzip.compress(RECORD)[:-3], gzip.compress(RECORD[:-5])],
    ids=["member", "record"],
)
def test_truncated_archive_error_includes_filename(spark, tmp_path, content):
    (tmp_path / "broken.warc.gz").write_bytes(content)
    with pytest.raises(Exception, match=r"CorruptArchiveError: broken\.warc\.gz"):
        read_warc(spark, str(tmp_path)).collect()


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=12))
def test_merge_runs_matches_heapq_merge(runs):
    assert list(merge_runs(runs)) == list(heapq.merge(*runs))


def test_empty_table(spark, tmp_path):
    assert queries.archived_pages(spark, write_corpus_tables(tmp_path)).collect() == []
