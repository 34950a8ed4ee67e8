"""Running sums and lag/lead, for short series and for groups of any size.

A Spark window sorts each group in a single task. That is fine for a short series, such as one row
per week, which is what `running_sum` and `lag_previous` are for. When a group can hold much or all
of a table, `SlicedWindow` splits it into contiguous slices, processes each slice independently, and
carries one summary row from each slice to the next.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from tilltune.functions.numbers import null_to_zero
from tilltune.sources.scratch import materialize

_GROUP, _SLICE = "_group", "_slice"


def running_sum(
    value: Column | str, partition: Sequence[Column | str], order: Column | str
) -> Column:
    """Return the cumulative sum of `value` over a short series, including the current row."""
    return F.sum(value).over(Window.partitionBy(*partition).orderBy(order))


def lag_previous(
    value: Column | str, partition: Sequence[Column | str], order: Column | str
) -> Column:
    """Return the previous row's value in a short series, or null for the first row."""
    return lag(value).over(Window.partitionBy(*partition).orderBy(order))


@dataclass(frozen=True)
class SlicedWindow:
    """A window grouped by `partition` and sorted by `order`, which must be unique within a group.

    Call `cut` or `cut_at`, then `with_columns`, then `finish`. The slices stay valid if rows are
    filtered out, so they can be reused across multiple `with_columns` calls.
    """

    partition: Sequence[str]
    order: Sequence[str]

    def cut(self, rows: DataFrame) -> DataFrame:
        """Range-partition the rows into slices of roughly equal size, regardless of value distribution.

        The range boundaries are sampled, so the result is materialized: all downstream steps and
        retried tasks must see the same slices.
        """
        partitioned = rows.repartitionByRange(*self.partition, *self.order)
        return self.cut_at(
            materialize(partitioned.withColumn(_SLICE, spark_partition_id())),
            col(_SLICE),
        )

    def cut_at(self, rows: DataFrame, number: Column) -> DataFrame:
        """Assign slices by `number`, which must be non-decreasing in sort order. This needs no extra pass."""
        return rows.withColumns({_GROUP: struct(*self.partition), _SLICE: number})

    def with_columns(
        self,
        sliced: DataFrame,
        previous: Sequence[str] = (),
        following: Sequence[str] = (),
        **sums: Column,
    ) -> DataFrame:
        """Add `previous` (lag) and `following` (lead) structs, plus a running sum for each of `sums`.

        The structs hold the given columns of the adjacent rows and are null at group boundaries.
        Summed values must be non-null, and each sum includes the current row.
        """
        within_slice = Window.partitionBy(_GROUP, _SLICE).orderBy(*self.order)
        across_slices = Window.partitionBy(_GROUP).orderBy(_SLICE)
        frame_start = Window.unboundedPreceding
        slice_aggs = []
        carry_cols = []
        output_cols = {}
        for name, value in sums.items():
            slice_aggs.append(F.sum(value).alias(name))
            carry_cols.append(
                F.sum(name).over(across_slices.rowsBetween(frame_start, -1)).alias(name)
            )
            output_cols[name] = F.sum(value).over(
                within_slice.rowsBetween(frame_start, 0)
            ) + null_to_zero(f"_carry.{name}")
        offset_specs = [
            ("previous", previous, lag, max_by),
            ("following", following, lead, min_by),
        ]
        for name, columns, offset_fn, boundary_agg in offset_specs:
            if columns:
                slice_aggs.append(
                    boundary_agg(struct(*columns), struct(*self.order)).alias(name)
                )
                carry_cols.append(offset_fn(name).over(across_slices).alias(name))
                output_cols[name] = coalesce(
                    offset_fn(struct(*columns)).over(within_slice), f"_carry.{name}"
                )

        # Only groups that span multiple slices need carry-over values, so this table is small.
        spans_slices = count("*").over(Window.partitionBy(_GROUP)) > 1
        carry_over = (
            sliced.groupBy(_GROUP, _SLICE)
            .agg(*slice_aggs)
            .select(
                _GROUP, _SLICE, when(spans_slices, struct(*carry_cols)).alias("_carry")
            )
            .dropna(subset="_carry")
        )
        return (
            sliced.join(carry_over, [_GROUP, _SLICE], "left")
            .withColumns(output_cols)
            .drop("_carry")
        )

    @staticmethod
    def finish(sliced: DataFrame) -> DataFrame:
        """Drop the internal group and slice columns."""
        return sliced.drop(_GROUP, _SLICE)


def add_row_index(
    rows: DataFrame, order: Sequence[str], name: str, partition: Sequence[str] = ()
) -> DataFrame:
    """Add a consecutive 0-based row index, globally or within each group."""
    return add_start_offsets(rows, order, lit(1), name, partition)


def add_start_offsets(
    rows: DataFrame,
    order: Sequence[str],
    size: Column,
    name: str,
    partition: Sequence[str] = (),
) -> DataFrame:
    """Add the offset of each row's first element: the sum of `size` over all preceding rows."""
    window = SlicedWindow(partition, order)
    summed = window.with_columns(window.cut(rows), **{name: size})
    return window.finish(summed).withColumn(name, col(name) - size)
