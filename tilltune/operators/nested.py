"""Helpers for flattening nested columns."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    explode,
    lit,
    posexplode,
    posexplode_outer,
)
from pyspark.sql.types import DataType, StructType


def flatten_struct(rows: DataFrame, separator: str = "_") -> DataFrame:
    """Recursively flatten structs into leaf columns named by their path. Arrays are left unchanged."""

    def iter_leaf_columns(
        column: Column, name: str, data_type: DataType
    ) -> Iterator[tuple[str, Column]]:
        if isinstance(data_type, StructType):
            for field in data_type:
                yield from iter_leaf_columns(
                    column[field.name], f"{name}{separator}{field.name}", field.dataType
                )
        else:
            yield name, column

    columns: dict[str, Column] = {}
    for root_field in rows.schema:
        for name, column in iter_leaf_columns(
            _quoted_column(root_field.name), root_field.name, root_field.dataType
        ):
            if name in columns:
                raise ValueError(
                    f"two paths flatten to {name!r}; choose another separator"
                )
            columns[name] = column.alias(name)
    return rows.select(*columns.values())


def conform_to_schema(rows: DataFrame, schema: str) -> DataFrame:
    """Select and cast columns to match a DDL schema exactly, filling missing columns with null."""
    existing_cols = set(rows.columns)
    columns = [
        (_quoted_column(field.name) if field.name in existing_cols else lit(None))
        .cast(field.dataType)
        .alias(field.name)
        for field in StructType.fromDDL(schema)
    ]
    return rows.select(*columns)


def explode_array(
    rows: DataFrame, array: Column | str, index_col: str, element_col: str
) -> DataFrame:
    """Explode an array into one row per element, with the parent's columns and a 0-based index.

    A null or empty array yields one row with both new columns null, so no parent row is dropped.
    """
    return rows.select("*", posexplode_outer(array).alias(index_col, element_col))


def explode_pairs(rows: DataFrame, array: str, first: str, second: str) -> DataFrame:
    """Explode a short array into one row per pair of elements, where `first` precedes `second`.

    Use this when the pairs themselves are the output. Deduplicate identical arrays beforehand.
    """
    exploded = rows.select("*", posexplode(array).alias("_place", first))
    remaining_elements = F.slice(array, col("_place") + 2, array_size(array))
    return exploded.select("*", explode(remaining_elements).alias(second)).drop(
        array, "_place"
    )


def _quoted_column(name: str) -> Column:
    """Reference a top-level column by name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")
