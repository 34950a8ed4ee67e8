"""Exact top-k inner-product search by exhaustive term-at-a-time accumulation.

Candidates are hash-partitioned into shards and queries into blocks, both of bounded size. One call per
(block, shard) pair builds an inverted index of the shard, accumulates each query's weighted postings
in a dense score array and selects the top k with a partial sort. The per-shard results are then merged.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from tilltune.llm import ragged
from tilltune.llm.frames import repartition_for_compute
from tilltune.llm.tasks import prepare_executors
from tilltune.operators.ranking import top_k_per_group
from tilltune.sources.scratch import materialize


def quantize_vectors(
    df: DataFrame, id_column: str, vector_column: str, scale: int
) -> DataFrame:
    """Convert dense vectors to sparse rows (`id`, `terms`, `weights`), quantising each component x to floor(scale * x).

    Vectors that are null or contain a null or non-finite component are dropped.
    """
    vectors = df.select(
        col(id_column).alias("id"),
        col(vector_column).cast("array<double>").alias("dense"),
    )
    finite_vectors = vectors.filter(forall("dense", lambda x: F.abs(x) < math.inf))
    quantized = finite_vectors.withColumn(
        "dense", transform("dense", lambda x: floor(x * scale))
    )
    terms = array_compact(
        transform("dense", lambda weight, term: when(weight != 0, term))
    )
    return quantized.select(
        "id", terms.alias("terms"), array_remove("dense", 0).alias("weights")
    )


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_rows: int = 16_384,
    block_rows: int = 8_192,
) -> DataFrame:
    """Return the top `k` candidates for each query as `query_id`, 1-based `rank`, `id` and `score`.

    Both inputs are sparse rows: a bigint `id` and equal-length integer arrays `terms` and `weights`. The
    score is the inner product, exact as long as it fits in a bigint. All candidates are ranked except those
    with the query's own id, scoring 0 if they share no terms with it. Ties go to the smaller id.

    Rows containing nulls or arrays of unequal length are dropped, and other columns are
    ignored. Duplicate candidates each get their own rank. Identical queries are deduplicated, and different
    queries that share an id each get their own result list.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    prepare_executors(queries.sparkSession)
    queries = materialize(_prepare_sparse_rows(queries).distinct())
    candidates = materialize(_prepare_sparse_rows(candidates))
    num_shards = math.ceil(candidates.count() / shard_rows) or 1
    num_blocks = math.ceil(queries.count() / block_rows) or 1
    replicated_queries = queries.withColumns(
        {
            "block": _hash_partition_id(num_blocks),
            "shard": _explode_partition_ids(num_shards),
            "asks": lit(True),
        }
    )
    replicated_candidates = candidates.withColumns(
        {
            "block": _explode_partition_ids(num_blocks),
            "shard": _hash_partition_id(num_shards),
            "asks": lit(False),
        }
    )
    shard_top_k = (
        repartition_for_compute(
            replicated_queries.unionByName(replicated_candidates), "block", "shard"
        )
        .groupBy("block", "shard")
        .applyInArrow(
            lambda cell: _search_cell(cell, k),
            "query_id long, key long, id long, score long",
        )
    )
    merged = top_k_per_group(
        shard_top_k, ["query_id", "key"], [desc("score"), "id"], k, "rank"
    )
    return merged.select("query_id", "rank", "id", "score")


def _prepare_sparse_rows(df: DataFrame) -> DataFrame:
    has_no_nulls = partial(forall, f=isnotnull)
    is_valid = (
        col("id").isNotNull()
        & has_no_nulls("terms")
        & has_no_nulls("weights")
        & (size("terms") == size("weights"))
    )
    array_columns = (col(name).cast("array<long>") for name in ("terms", "weights"))
    valid_df = df.filter(is_valid).select(col("id").cast("long"), *array_columns)
    return valid_df.withColumn("key", xxhash64("id", "terms", "weights"))


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod("key", lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(num_partitions - 1)))


def _search_cell(cell: pa.Table, k: int) -> pa.Table:
    is_query = cell["asks"].to_numpy()
    shard = cell.filter(~is_query).sort_by("id")
    ids = shard["id"].to_numpy()
    postings = _build_inverted_index(shard)
    results = [np.empty((4, 0), np.int64)]
    for query in cell.filter(is_query).to_pylist():
        scores = np.zeros(len(ids), np.int64)
        for term, weight in zip(query["terms"], query["weights"], strict=True):
            if term in postings:
                row_indices, weights = postings[term]
                np.add.at(scores, row_indices, weight * weights)
        eligible_indices = np.flatnonzero(ids != query["id"])
        top_indices = eligible_indices[_top_k_indices(scores[eligible_indices], k)]
        results.append(
            np.stack(
                np.broadcast_arrays(
                    query["id"], query["key"], ids[top_indices], scores[top_indices]
                )
            )
        )
    return pa.table(list(np.hstack(results)), names=["query_id", "key", "id", "score"])


def _build_inverted_index(shard: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each term to its posting list: the indices of the rows that contain it and their weights."""
    (terms, lengths), (weights, _) = ragged.from_list_array(
        shard["terms"]
    ), ragged.from_list_array(shard["weights"])
    order = np.argsort(terms, kind="stable")
    unique_terms, starts = np.unique(terms[order], return_index=True)
    postings = zip(
        np.split(ragged.parent_indices(lengths)[order], starts)[1:],
        np.split(weights[order], starts)[1:],
        strict=True,
    )
    return dict(zip(unique_terms.tolist(), postings, strict=True))


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` highest scores, unordered. Ties go to the lower index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    cutoff = np.partition(scores, -k)[-k]
    above_cutoff = np.flatnonzero(scores > cutoff)
    return np.concatenate(
        (above_cutoff, np.flatnonzero(scores == cutoff)[: k - len(above_cutoff)])
    )
