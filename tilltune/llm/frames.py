"""Column expressions and DataFrame transformations shared by corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    sha2,
    substring,
    unhex,
    xxhash64,
)

# Broadcasting this many rows of ids and digests takes tens of megabytes.
BROADCAST_ROWS = 500_000


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def text_digest() -> Column:
    """Return the first 16 bytes of the text's SHA-256 hash, for equality comparisons."""
    return unhex(substring(sha2(text_or_empty(), 256), 1, 32))


def seeded_sample_key(seed: int) -> Column:
    """Hash the seed, document id and text to a pseudorandom bigint that is deterministic across retries."""
    return xxhash64(lit(seed), "doc_id", text_or_empty())


def sample_key_upper_bound(sample_size: int, row_count: Column) -> Column:
    """Return a key threshold that keeps about twice `sample_size` rows, and at least `sample_size` with high probability."""
    return (
        least((2 * sample_size + 100) / greatest(row_count, lit(1)), lit(1.0)) - 0.5
    ) * 2.0**64


def take_bottom_k_sample(
    materialized_df: DataFrame, sample_key: Column, sample_size: int
) -> DataFrame:
    """Return the `sample_size` rows with the lowest `sample_key`. A prefilter bounds the sort regardless of table size."""
    return (
        materialized_df.filter(
            sample_key
            <= sample_key_upper_bound(sample_size, lit(materialized_df.count()))
        )
        .orderBy(sample_key)
        .limit(sample_size)
    )


def nest_columns(rows: DataFrame, **temp_cols: Column) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions with `temp_cols`."""
    return rows.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in temp_cols.items()),
    )


def unnest_columns(nested_df: DataFrame, *output_cols: str) -> DataFrame:
    """Unnest the `row` struct and append `output_cols`, which replace input columns of the same name."""
    passthrough_cols = [
        name
        for name in nested_df.schema["row"].dataType.names
        if name.lower() not in output_cols
    ]
    return nested_df.select(
        *(col("row")[name].alias(name) for name in passthrough_cols), *output_cols
    )


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns, evaluating it once even if a filter references it."""
    expanded_df = nest_columns(rows, fields=struct).select(
        "row", inline(array("fields"))
    )
    return unnest_columns(expanded_df, *expanded_df.columns[1:])


def repartition_for_compute(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition for CPU-intensive work, with an explicit partition count to prevent AQE coalescing."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *partition_cols
    )


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table of up to `BROADCAST_ROWS` rows; larger ones use shuffle joins."""
    return (
        broadcast(materialized_df)
        if materialized_df.count() <= BROADCAST_ROWS
        else materialized_df
    )


def get_consistent_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one 0/1 `label` per `doc_id`, dropping nulls, non-binary values and ids with conflicting labels."""
    valid_labels = labels.filter(col("doc_id").isNotNull() & col(label_col).isin(0, 1))
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min(label_col).alias("label"), F.max(label_col).alias("highest")
    )
    return label_ranges.filter(col("label") == col("highest")).select(
        "doc_id", col("label").cast("int")
    )
