"""Expressions for monetary sums, ratios and flags."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

MONEY = "decimal(38,2)"


def sum_money(amount: Column | str) -> Column:
    """Return an exact sum independent of row order, or null if there are no non-null amounts."""
    return F.sum(amount).cast(MONEY)


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def float_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is 0 or either operand is null."""
    return try_divide(_as_double(numerator), _as_double(denominator))


def threshold_flag(count: Column, threshold: Column | int) -> Column:
    """Return 1 if `count` is at least `threshold`, otherwise 0."""
    return when(count >= threshold, 1).otherwise(0)


def _as_double(value: Column | str) -> Column:
    return (col(value) if isinstance(value, str) else value).cast("double")
