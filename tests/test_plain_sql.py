"""Test that every exact query matches the schema and rows of its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql
from tilltune.plain_sql import plain_sql
from tilltune.registry import QUERIES

NON_EXACT_QUERIES = {
    *(
        "approx_category_reach",
        "approx_frequent_artists",
        "approx_period_counts",
        "approx_price_quantiles",
    ),
    *(
        "artist_communities",
        "category_gmv_forecast",
        "seller_activity_prediction",
        "seller_segments",
    ),
    *("playlist_category_prediction", "playlist_track_recommendations"),
}


def pytest_generate_tests(metafunc):
    if "data" in metafunc.fixturenames:
        metafunc.parametrize("data", metafunc.config.getoption("data").split(","))


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, awkward_dir, empty_dir):
    """Run the selected comparisons concurrently, since a single small query leaves most cores idle."""
    synthetic_dirs = {"awkward": awkward_dir, "empty": empty_dir}

    def compare(name, data):
        input_dir = synthetic_dirs.get(data, str(data_root / data))
        assert_matches_sql(
            QUERIES[name](spark, input_dir), plain_sql(QUERIES[name]), input_dir
        )

    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(NON_EXACT_QUERIES))
def test_non_exact_queries_return_no_rows_for_empty_input(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
