"""Test that scratch tables are deleted once they are no longer needed, and no earlier."""

import pytest

from tilltune.operators.graph import detect_communities
from tilltune.sources.scratch import materialize, releases_scratch


@pytest.fixture
def tables(tmp_path, monkeypatch):
    """Redirect scratch tables to `tmp_path` and return a function that counts those remaining."""
    monkeypatch.setattr(
        "tilltune.sources.scratch._shared_folder", lambda spark: str(tmp_path)
    )
    return lambda: len(list(tmp_path.iterdir()))


def test_nested_calls_keep_only_outermost_result_and_clean_up_on_failure(spark, tables):
    @releases_scratch
    def double_rows(depth, column="id"):
        df = double_rows(depth - 1) if depth else materialize(spark.range(1))
        return materialize(df.union(df).select(column))

    assert (double_rows(2).count(), tables()) == (8, 1)
    with pytest.raises(Exception, match="UNRESOLVED_COLUMN"):
        double_rows(1, "absent")
    assert tables() == 1


def test_community_detection_cleans_up_intermediate_tables(spark, tables):
    edges_df = spark.range(40).selectExpr(
        "id AS a", "id + 1 AS b", "1 + id % 2 AS weight"
    )
    assert (detect_communities(edges_df).count(), tables()) == (41, 1)
