"""Null-safe equi-joins that allow skewed keys to be split across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, IntegralType


def keyed_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named columns with null-safe equality, keeping the left side's key columns.

    Also use this when an aggregation on the join key directly precedes or follows the join. A plain
    join would reuse the aggregation's shuffle, and adaptive query execution (AQE) only splits skewed
    keys in joins with their own shuffles. Null-safe equality partitions differently, which forces them.
    """
    right_aliases = {name: f"_right_{name}" for name in key}
    condition = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def semi_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of `left` whose key occurs at least once in `right`."""
    return keyed_join(left, right.select(*key).distinct(), key, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of `left` whose key does not occur in `right`."""
    return keyed_join(left, right.select(*key).distinct(), key, "left_anti")


def prefilter_by_range(left: DataFrame, right: DataFrame, column: str) -> DataFrame:
    """Filter `left` to the min/max range of `column` in `right` before a join, keeping nulls.

    Ids and dates increase over time, so the Parquet reader can use statistics to skip old files.
    Other column types have no such ordering, so for those `left` is returned unchanged.
    """
    if not isinstance(left.schema[column].dataType, IntegralType | DateType):
        return left
    min_value, max_value = right.agg(F.min(column), F.max(column)).first()
    return left.filter(col(column).between(min_value, max_value) | col(column).isNull())
