"""Helpers for combining multiple results into one report table."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline_outer, lit, struct

from tilltune.functions.numbers import null_to_zero


def union_tables(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union tables by column name, recording each table's name in `label_col`. Missing columns are null."""
    labelled = (
        df.select(lit(name).alias(label_col), "*") for name, df in tables.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )


def aggregate_checks(df: DataFrame, **checks: tuple[Column, Column]) -> DataFrame:
    """Evaluate all (`row_count`, `failures`) aggregates in one pass, returning one row per `check_name`."""
    results = [
        struct(
            lit(name).alias("check_name"),
            null_to_zero(row_count).alias("row_count"),
            null_to_zero(failures).alias("failures"),
        )
        for name, (row_count, failures) in checks.items()
    ]
    return df.agg(array(*results).alias("results")).select(inline_outer("results"))
