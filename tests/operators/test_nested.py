import pytest

from tests.comparison import assert_rows_equal
from tilltune.operators.nested import (
    conform_to_schema,
    explode_array,
    explode_pairs,
    flatten_struct,
)


def test_flatten_expands_nested_structs_and_preserves_arrays(spark):
    schema = "`a.b` INT, track STRUCT<album: STRUCT<`ty``pe`: STRING>, artists: ARRAY<STRUCT<id: STRING>>>"
    flat_df = flatten_struct(
        spark.createDataFrame([(1, (("single",), [("x",)])), (2, None)], schema), "."
    )
    assert flat_df.columns == ["a.b", "track.album.ty`pe", "track.artists"]
    assert_rows_equal(flat_df, [(1, "single", [("x",)]), (2, None, None)])
    assert_rows_equal(
        conform_to_schema(flat_df, "absent DATE, `a.b` STRING"),
        [(None, "1"), (None, "2")],
    )


def test_flatten_rejects_column_name_collisions(spark):
    with pytest.raises(ValueError, match="a_b"):
        flatten_struct(spark.createDataFrame([], "a_b INT, a STRUCT<b: INT>"))


def test_explode_array_keeps_rows_with_empty_or_null_arrays(spark):
    arrays_df = spark.createDataFrame(
        [(1, ["x", None, "z"]), (2, []), (3, None)], "id INT, values ARRAY<STRING>"
    )
    assert_rows_equal(
        explode_array(arrays_df, "values", "place", "value").drop("values"),
        [(1, 0, "x"), (1, 1, None), (1, 2, "z"), (2, None, None), (3, None, None)],
    )
    assert_rows_equal(
        explode_pairs(arrays_df, "values", "a", "b"),
        [(1, "x", None), (1, "x", "z"), (1, None, "z")],
    )
