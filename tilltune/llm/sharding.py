"""Assign groups of rows to size-balanced shards using Karmarkar-Karp differencing.

The algorithm is sequential, so groups are hashed into buckets (cells) of bounded size. The cell with
the largest groups is assigned first. Every other cell is then seeded with its share of the resulting
imbalance, as an extra partial partition, so that together they compensate for it.
"""

import heapq
import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from tilltune.llm.frames import (
    repartition_for_compute,
    text_digest,
    unnest_columns,
    text_or_empty,
    nest_columns,
)
from tilltune.llm.tasks import prepare_executors
from tilltune.operators.joins import keyed_join
from tilltune.operators.windows import add_row_index
from tilltune.sources.scratch import materialize, releases_scratch

GROUPS_PER_CELL = 50_000


def stored_size() -> Column:
    """Return the size of the text in UTF-8 bytes, plus one for the trailing separator."""
    return octet_length(text_or_empty()).cast("long") + 1


def assign_shards(
    df: DataFrame,
    group: Column,
    size: Column,
    shards: int,
    groups_per_cell: int = GROUPS_PER_CELL,
) -> DataFrame:
    """Add a zero-based `shard` per `group` and a contiguous, zero-based row index `slot` within each shard.

    Null group keys form one group, and null sizes count as 0. Slots are ordered by group, then `doc_id`;
    duplicate rows get separate slots. A group larger than the average shard gets its own shard, and with
    fewer groups than shards some shards stay empty. The result is independent of input partitioning.
    """
    keyed = nest_columns(df, group=group, size=size, doc_id=col("doc_id"))
    sharded = keyed_join(
        keyed, _build_shard_plan(keyed, shards, groups_per_cell), ["group"]
    )
    return unnest_columns(
        add_row_index(sharded, ["group", "doc_id"], "slot", ["shard"]), "shard", "slot"
    )


def write_shards(docs: DataFrame, folder: str, shards: int) -> None:
    """Write documents to a new folder as Parquet partitioned by `shard`, keeping identical texts in one shard."""
    keyed = nest_columns(docs, group=text_digest(), size=stored_size())
    sharded = keyed_join(
        keyed, _build_shard_plan(keyed, shards, GROUPS_PER_CELL), ["group"]
    )
    unnest_columns(sharded, "shard").write.partitionBy("shard").parquet(folder)


def difference(sizes: Sequence[int], initial_loads: Sequence[float]) -> np.ndarray:
    """Return the shard assigned to each size, given that shard i starts with `initial_loads[i]`.

    Each size starts as its own partial partition. The two with the largest spread are merged, pairing
    the largest subset of one with the smallest of the other, until one remains. A partition lists its
    non-empty subsets as (sum, representative member) tuples in descending order.
    """
    shards = len(initial_loads)

    def make_heap_entry(subsets: list[tuple[float, int]]) -> tuple[float, list]:
        subsets.sort(reverse=True)
        return (subsets[-1][0] if len(subsets) == shards else 0) - subsets[0][
            0
        ], subsets

    # Members 0 to shards - 1 are the shards themselves. Each subset is represented by its lowest member.
    heap = [
        make_heap_entry([(load, shard) for shard, load in enumerate(initial_loads)])
    ]
    heap += [
        make_heap_entry([(size, member)]) for member, size in enumerate(sizes, shards)
    ]
    heapq.heapify(heap)
    parents = list(range(shards + len(sizes)))
    while len(heap) > 1:
        (_, left), (_, right) = heapq.heappop(heap), heapq.heappop(heap)
        overlap = max(len(left) + len(right) - shards, 0)
        subsets = left[: len(left) - overlap] + right[: len(right) - overlap]
        for (left_load, left_root), (right_load, right_root) in zip(
            left[len(left) - overlap :], reversed(right), strict=False
        ):
            parents[max(left_root, right_root)] = min(left_root, right_root)
            subsets.append((left_load + right_load, min(left_root, right_root)))
        heapq.heappush(heap, make_heap_entry(subsets))
    for member, parent in enumerate(parents):
        parents[member] = parents[parent]
    return np.array(parents[shards:], np.int32)


@releases_scratch
def _build_shard_plan(keyed: DataFrame, shards: int, groups_per_cell: int) -> DataFrame:
    """Return the mapping from `group` to `shard`."""
    if shards < 1:
        raise ValueError("there must be at least one shard")
    prepare_executors(keyed.sparkSession)
    groups = materialize(
        keyed.groupBy("group").agg(coalesce(F.sum("size"), lit(0)).alias("size"))
    )
    num_groups, total_size = groups.agg(
        count("*"), coalesce(F.sum("size"), lit(0))
    ).first()

    # Fewer than n groups can each exceed 1/n of the total size, so the large groups fit in one cell.
    is_large = col("size") > total_size // groups_per_cell
    large_groups = materialize(
        _difference_cells(groups.filter(is_large), 1, np.full(shards, 1 / shards))
    )
    loads = np.zeros(shards)
    for shard, load in large_groups.groupBy("shard").sum("size").collect():
        loads[shard] = load
    small_groups = _difference_cells(
        groups.filter(~is_large),
        math.ceil(num_groups / groups_per_cell),
        _remaining_shard_shares(loads, total_size),
    )
    return materialize(large_groups.unionByName(small_groups).drop("size"))


def _remaining_shard_shares(loads: np.ndarray, total_size: int) -> np.ndarray:
    """Return the fraction of the remaining bytes each shard should receive to best balance the final loads."""
    remaining_size = total_size - loads.sum()
    target_load = (
        (remaining_size + np.cumsum(np.sort(loads))) / np.arange(1, len(loads) + 1)
    ).min()
    return np.maximum(target_load - loads, 0) / max(remaining_size, 1)


def _difference_cells(
    groups: DataFrame, num_cells: int, shares: np.ndarray
) -> DataFrame:
    def assign_cell_shards(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by([("size", "descending"), ("draw", "ascending")])
        sizes = cell["size"].to_pylist()
        shard_ids = difference(sizes, ((shares.max() - shares) * sum(sizes)).tolist())
        return cell.select(["group", "size"]).append_column(
            "shard", pa.array(shard_ids)
        )

    bucketed = groups.withColumn("draw", xxhash64("group")).withColumn(
        "cell", pmod("draw", lit(max(num_cells, 1)))
    )
    schema = groups.withColumn("shard", lit(None).cast("int")).schema
    return (
        repartition_for_compute(bucketed, "cell")
        .groupBy("cell")
        .applyInArrow(assign_cell_shards, schema)
    )
