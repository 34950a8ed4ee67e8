"""Tests that top-k search matches brute-force scoring of all pairs."""

import math
import random

import duckdb
import pytest

from tests.comparison import assert_rows_equal
from tests.llm.corpora import write_corpus_tables, create_df, with_conflicting_columns
from tilltune.llm import queries
from tilltune.llm.search import exact_top_k
from tilltune.plain_sql import plain_sql

SPARSE_SCHEMA = "id long, terms array<int>, weights array<long>"
EDGE_CASE_VECTORS = [
    *(
        (0, [0.5, -0.25]),
        (1, [0.5, -0.25]),
        (1, [0.5, -0.25]),
        (2, [-1e-9, 1e-9]),
        (3, []),
        (4, [1.0, 1.0, 1.0]),
    ),
    *(
        (100, None),
        (200, [None, 1.0]),
        (300, [math.nan, 1.0]),
        (5, [-math.inf, 1.0]),
        (None, [9.0, 9.0]),
    ),
    *((-100, [0.0, 0.0]), (400, [1e6, -1e6]), (6, [1e6 + 0.001, 3.0])),
]


@pytest.mark.parametrize(
    "vectors", [None, EDGE_CASE_VECTORS, []], ids=["sf0.01", "odd", "empty"]
)
def test_nearest_vectors_matches_reference_sql(spark, data_root, tmp_path, vectors):
    corpus_dir = (
        data_root / "sf0.01"
        if vectors is None
        else write_corpus_tables(tmp_path, embeddings=vectors)
    )
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(plain_sql(queries.nearest_vectors)).fetchall()
    assert_rows_equal(queries.nearest_vectors(spark, str(corpus_dir)), expected)


def test_top_k_handles_ties_and_zero_scores_across_shards_and_blocks(spark):
    rng = random.Random(1)
    vectors = {
        n: {term: rng.randint(-2, 2) for term in rng.sample(range(30), n % 5)}
        for n in range(150)
    }
    rows = [(n, list(vector), list(vector.values())) for n, vector in vectors.items()]
    expected = []
    for query_id in range(20):
        scores = {
            n: sum(w * vectors[n].get(term, 0) for term, w in vectors[query_id].items())
            for n in vectors
        }
        top_ids = sorted(
            (n for n in vectors if n != query_id), key=lambda n: (-scores[n], n)
        )[:4]
        expected += [
            (query_id, rank, n, scores[n]) for rank, n in enumerate(top_ids, 1)
        ]
    malformed = [(900, [1, 2], [5]), (901, [1], [None]), (902, None, None)]
    candidates = with_conflicting_columns(
        create_df(spark, rows + malformed, SPARSE_SCHEMA), "key", "score"
    )
    actual = exact_top_k(
        create_df(spark, rows[:20] * 2, SPARSE_SCHEMA),
        candidates,
        k=4,
        shard_rows=25,
        block_rows=6,
    )
    assert_rows_equal(actual, expected)
