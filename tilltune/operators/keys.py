"""Deduplication by key and uniqueness checks.

These use aggregations instead of windows, so duplicates are reduced map-side before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct


class DuplicateKeyError(ValueError):
    """Raised when a key that must be unique occurs in multiple rows."""


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the row with the highest `order_by` values for each key. Nulls sort lowest.

    `extra_aggs` are aliased aggregates over all of a key's rows; they replace columns of the same name.
    """
    value_cols = [name for name in df.columns if name not in (*key, *order_by)]
    grouped = df.groupBy(*key).agg(
        F.max(struct(*order_by, *value_cols)).alias("_latest"), *extra_aggs
    )
    original_cols = [
        name if name in grouped.columns else f"_latest.{name}" for name in df.columns
    ]
    extra_cols = [
        name for name in grouped.columns if name not in (*df.columns, "_latest")
    ]
    return grouped.select(*original_cols, *extra_cols)


def dedup_keep_first(
    df: DataFrame, columns: Sequence[str], position_col: str
) -> DataFrame:
    """Return the distinct combinations of `columns`, each with the position of its first occurrence."""
    return df.groupBy(*columns).agg(F.min(position_col).alias(position_col))


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count in `copies`. Null keys are treated as equal."""
    return df.groupBy(*key).agg(count("*").alias("copies")).filter(col("copies") > 1)


def assert_unique_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return `df` if `key` is unique, otherwise raise `DuplicateKeyError` with an example."""
    duplicate = find_duplicate_keys(df, key).first()
    if duplicate is not None:
        raise DuplicateKeyError(
            f"({', '.join(key)}) is not unique, for example {duplicate.asDict()}"
        )
    return df
