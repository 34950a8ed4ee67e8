"""Global and per-group top-k selection. Each task keeps only its local top k before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, desc, row_number


def top_k(df: DataFrame, metric_col: str, k: int, tie_break_col: str) -> DataFrame:
    """Return the `k` rows with the largest metric, breaking ties by `tie_break_col` ascending, nulls last."""
    return df.orderBy(desc(metric_col), asc_nulls_last(tie_break_col)).limit(k)


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `k` rows of each group by `order_by`, numbered from 1 in `rank_col`.

    Spark applies the limit on the map side up to `spark.sql.optimizer.windowGroupLimitThreshold`.
    """
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    return df.withColumn(rank_col, row_number().over(window)).filter(col(rank_col) <= k)
