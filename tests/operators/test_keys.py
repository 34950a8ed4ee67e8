import pytest
from pyspark.sql.functions import count

from tests.comparison import assert_rows_equal
from tilltune.operators.batches import split_into_batches
from tilltune.operators.joins import semi_join, anti_join, prefilter_by_range
from tilltune.operators.keys import DuplicateKeyError, assert_unique_key, latest_per_key


@pytest.fixture
def rows(spark):
    values = [
        ("a", 1, "old"),
        ("a", 2, None),
        (None, None, "unordered"),
        (None, 5, "new"),
        ("b", 9, "only"),
    ]
    return spark.createDataFrame(values, "key STRING, version INT, value STRING")


def test_latest_per_key_returns_entire_row_including_nulls(rows):
    latest_df = latest_per_key(rows, ["key"], ["version"], count("*").alias("copies"))
    assert_rows_equal(
        latest_df, [("a", 2, None, 2), (None, 5, "new", 2), ("b", 9, "only", 1)]
    )


def test_assert_unique_key_treats_nulls_as_equal(rows):
    assert assert_unique_key(rows, ["key", "version"]) is rows
    with pytest.raises(DuplicateKeyError, match="'key': None"):
        assert_unique_key(rows.filter("key IS DISTINCT FROM 'a'"), ["key"])


def test_semi_and_anti_joins_are_null_safe_and_do_not_duplicate_rows(rows):
    null_keys_df = rows.filter("key IS NULL")
    assert_rows_equal(
        semi_join(rows, null_keys_df, ["key"]).select("value"),
        [("unordered",), ("new",)],
    )
    assert anti_join(rows, null_keys_df, ["key"]).count() == 3


def test_prefilter_by_range_keeps_all_potential_matches(rows):
    filtered_df = prefilter_by_range(rows, rows.filter("version IN (2, 5)"), "version")
    assert_rows_equal(filtered_df.select("version"), [(2,), (5,), (None,)])


@pytest.mark.parametrize("ids", [[], [7], [1, 2], [-(2**63), 0, 0, 5, 2**63 - 1]])
def test_batches_contain_each_row_exactly_once(spark, ids):
    batches = split_into_batches(
        spark.createDataFrame([(row_id,) for row_id in ids], "id BIGINT"), "id", 3
    )
    assert [
        row_id for batch_df in batches for (row_id,) in sorted(batch_df.collect())
    ] == ids
