from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql.functions import col, shiftright

from tests.comparison import assert_rows_equal
from tilltune.operators.windows import SlicedWindow, add_row_index

WINDOW = SlicedWindow(["key"], ["at"])


@pytest.fixture
def events(spark, configure):
    configure("spark.sql.shuffle.partitions", "8")
    rng = Random(0)
    rows = [
        (rng.choice(["hot"] * 6 + [None, None, "a", str(i)]), i**3, i % 7 - 3)
        for i in range(-99, 300)
    ]
    return spark.createDataFrame(
        rng.sample(rows, len(rows)), "key STRING, at BIGINT, value INT"
    )


def compute_expected_windows(rows):
    for _, group_rows in groupby(
        sorted(rows, key=lambda row: (row.key or "", row.at)), lambda row: row.key
    ):
        group = list(group_rows)
        padded_times = [None, *(row.at for row in group), None]
        running_totals = accumulate(row.value for row in group)
        yield from zip(
            padded_times[1:-1],
            padded_times[:-2],
            padded_times[2:],
            running_totals,
            strict=True,
        )


@pytest.mark.parametrize(
    "cut", [WINDOW.cut, lambda df: WINDOW.cut_at(df, shiftright("at", 18))]
)
@pytest.mark.parametrize("condition", ["true", "at NOT BETWEEN 0 AND 10000000"])
def test_sliced_window_matches_standard_window(events, cut, condition):
    sliced_df = cut(events).filter(condition)
    actual_df = WINDOW.with_columns(
        sliced_df, previous=["at"], following=["at"], total=col("value")
    )
    expected = compute_expected_windows(events.filter(condition).collect())
    assert_rows_equal(
        actual_df.select("at", "previous.at", "following.at", "total"), expected
    )


def test_hot_key_is_split_across_multiple_slices(events):
    slice_sizes = WINDOW.cut(events).groupBy("_slice").count().collect()
    assert (
        max(size for _, size in slice_sizes) < events.filter("key = 'hot'").count() / 3
    )


def test_add_row_index_assigns_global_row_numbers(events):
    indexed_df = add_row_index(events, ["at"], "number")
    assert indexed_df.columns == [*events.columns, "number"]
    assert_rows_equal(
        indexed_df.select("number", "at"),
        enumerate(sorted(row.at for row in events.collect())),
    )
