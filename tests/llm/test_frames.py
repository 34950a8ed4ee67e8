"""Tests for the DataFrame helpers shared by the corpus operators."""

import pytest
from pyspark.sql.functions import col, xxhash64

from tilltune.llm.frames import take_bottom_k_sample


@pytest.mark.parametrize(
    ("available", "wanted"), [(0, 5), (3, 5), (20_000, 1), (20_000, 300)]
)
def test_bottom_k_sample_matches_full_sort(spark, available, wanted):
    df = spark.range(available).select(xxhash64("id").alias("draw"))
    assert (
        take_bottom_k_sample(df, col("draw"), wanted).collect()
        == sorted(df.collect())[:wanted]
    )
