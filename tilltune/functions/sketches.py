"""Mergeable sketches for approximate aggregation."""

from pyspark.sql import Column
from pyspark.sql.functions import col, hll_sketch_agg, when, xxhash64

# 2^14 registers take 16 KB and give a standard error of 0.8%.
_LOG_REGISTERS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch.

    Values are hashed first because the sketch would skip an empty string.
    """
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), _LOG_REGISTERS
    )
