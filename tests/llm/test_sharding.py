"""Tests that Karmarkar-Karp sharding balances bytes, colocates each group and assigns contiguous slots."""

import random
import zlib
from collections import Counter

import numpy as np
from pyspark.sql.functions import col

from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    write_corpus_tables,
    create_df,
    with_conflicting_columns,
)
from tilltune.llm import queries
from tilltune.llm.sharding import assign_shards, difference, write_shards


def test_differencing_matches_known_results():
    # Greedily assigning the largest item to the least-loaded shard would give [13, 17] and [9, 11, 12].
    for sizes, expected_loads in (
        ([8, 7, 6, 5, 4], [14, 16]),
        ([5, 5, 5, 4, 4, 3, 3, 3], [9, 11, 12]),
    ):
        assert (
            sorted(np.bincount(difference(sizes, [0] * len(expected_loads)), sizes))
            == expected_loads
        )
    assert difference([4, 3, 3], [0, 10]).tolist() == [0, 0, 0]


def test_isolates_hot_key_and_balances_other_shards_with_many_cells(spark):
    rng = random.Random(1)
    rows = [
        (n, None if n % 3 == 0 else n // 2, int(rng.lognormvariate(5, 1)))
        for n in range(9000)
    ]
    df = with_conflicting_columns(
        create_df(spark, [*rows, (-1, 1, None)], "doc_id long, key long, bytes long"),
        "group",
        "shard",
    )
    sharded_rows = assign_shards(
        df, col("key"), col("bytes"), shards=8, groups_per_cell=300
    ).collect()
    assignments = {(row.key, row.shard) for row in sharded_rows}
    loads = Counter()
    for row in sharded_rows:
        loads[row.shard] += row.bytes or 0
    assert len(sharded_rows) == 9001 and len(assignments) == len(dict(assignments))
    assert loads.pop(dict(assignments)[None]) == sum(
        size for _, key, size in rows if key is None
    )
    assert len(loads) == 7 and max(loads.values()) < 1.002 * min(loads.values())


def test_assigns_contiguous_slots_to_edge_case_rows(spark, tmp_path):
    rows = [*EDGE_CASE_ROWS, *((n, "é" * (n % 40)) for n in range(200))]
    sharded_rows = queries.balanced_shards(
        spark, write_corpus_tables(tmp_path, documents=rows)
    ).collect()
    encoded_rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert_rows_equal(
        [row[:4] for row in sharded_rows],
        [(n, len(raw) + 1, zlib.crc32(raw), "bytes") for n, raw in encoded_rows],
    )
    rows_per_shard = Counter(row.shard for row in sharded_rows)
    assert_rows_equal(
        [row[4:6] for row in sharded_rows],
        [(shard, slot) for shard in range(16) for slot in range(rows_per_shard[shard])],
    )
    assert len({(row.text_crc32, row.shard) for row in sharded_rows}) == len(
        {row.text_crc32 for row in sharded_rows}
    )


def test_write_shards_preserves_all_rows(spark, tmp_path):
    write_shards(create_df(spark, EDGE_CASE_ROWS), f"{tmp_path}/shards", 3)
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/shards").drop("shard"), EDGE_CASE_ROWS
    )
    assert len(list(tmp_path.glob("shards/shard=*"))) == 3


def test_empty_table(spark, tmp_path):
    assert queries.balanced_shards(spark, write_corpus_tables(tmp_path)).collect() == []
