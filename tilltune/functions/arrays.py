"""Expressions for array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    get,
    lit,
    shiftright,
    transform,
    try_divide,
)


def distinct_non_null(ids: Column | str) -> Column:
    """Return the distinct non-null elements in order of first occurrence."""
    return array_distinct(array_compact(ids))


def length(values: Column | str) -> Column:
    """Return the array size as a bigint, or 0 for a null array."""
    return coalesce(array_size(values), lit(0)).cast("long")


def array_mean(values: Column) -> Column:
    """Return the mean of an integer array that contains no nulls, or null if it is empty."""
    total = aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)
    return try_divide(total, array_size(values))


def sorted_median(values: Column) -> Column:
    """Return the median of a sorted array that contains no nulls, or null if it is empty."""
    size = array_size(values)
    lower = get(values, shiftright(size - 1, 1))
    upper = get(values, shiftright(size, 1))
    return (lower.cast("double") + upper) / 2


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating an expensive `value` once even if `func` references it repeatedly."""
    return transform(array(value), func)[0]
