"""Split a backlog into consecutive batches so that a long backfill commits incrementally."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

BACKFILL_BATCHES = 3


def compute_batch_upper_bounds(
    df: DataFrame, batch_key: Column, num_batches: int
) -> list[int]:
    """Return the upper bounds of `num_batches` equal-width ranges over an integer key, or [] for empty input."""
    min_key, max_key = df.agg(F.min(batch_key), F.max(batch_key)).first()
    if max_key is None:
        return []
    return [
        min_key + (max_key - min_key) * i // num_batches
        for i in range(1, num_batches + 1)
    ]


def split_into_batches(
    df: DataFrame, batch_key: str, num_batches: int
) -> list[DataFrame]:
    """Split rows into consecutive ranges of a non-null integer column. Empty input returns a single batch."""
    column = col(batch_key)
    upper_bounds = compute_batch_upper_bounds(df, column, num_batches)
    if not upper_bounds:
        return [df]
    remaining_batches = [
        df.filter((column > start) & (column <= end))
        for start, end in pairwise(upper_bounds)
    ]
    return [df.filter(column <= upper_bounds[0]), *remaining_batches]
