"""Date expressions for TIMESTAMP_NTZ columns, independent of the session time zone."""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lit,
    sequence,
    struct,
    to_date,
    trunc,
)

GRAINS = ("day", "week", "month", "year")
MICROS_PER_SECOND = 1_000_000


def local_time(value: date | datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. `F.lit` would interpret the value in the system time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def date_bucket(timestamp: Column | str, grain: str) -> Column:
    """Truncate `timestamp` to the start date of its day, week (Monday), month or year."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")
    day = to_date(timestamp)
    return day if grain == "day" else trunc(day, grain)


def explode_periods(timestamp: Column | str, grains: Iterable[str]) -> Column:
    """Explode `timestamp` into one (grain, period_start) row per grain."""
    periods = [
        struct(
            lit(grain).alias("grain"),
            date_bucket(timestamp, grain).alias("period_start"),
        )
        for grain in grains
    ]
    return inline(array(*periods))


def period_starts(year: int, grain: str) -> Column:
    """Return an array of the start dates of all periods that overlap `year`."""
    first_start = date_bucket(lit(date(year, 1, 1)), grain)
    return sequence(first_start, lit(date(year, 12, 31)), expr(f"INTERVAL 1 {grain}"))


def in_year(timestamp_col: str, year: int) -> Column:
    """Check whether the timestamp is in `year`, using a range to allow Parquet predicate pushdown."""
    return _in_range(timestamp_col, date(year, 1, 1), date(year + 1, 1, 1))


def in_month(timestamp_col: str, month: date) -> Column:
    """Check whether the timestamp is in the calendar month of `month`, using a range predicate."""
    next_month = date(month.year + month.month // 12, month.month % 12 + 1, 1)
    return _in_range(timestamp_col, month.replace(day=1), next_month)


def epoch_micros(timestamp: Column) -> Column:
    """Return microseconds since 1970-01-01, ignoring daylight saving time."""
    seconds = (timestamp - local_time(date(1970, 1, 1))).cast("decimal(18,6)")
    return (seconds * MICROS_PER_SECOND).cast("long")


def _in_range(timestamp_col: str, start: date, end: date) -> Column:
    return (col(timestamp_col) >= local_time(start)) & (
        col(timestamp_col) < local_time(end)
    )
