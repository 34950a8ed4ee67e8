"""Jaccard similarity self-join on word shingles, with Bayesian pruning and exact verification.

Identical texts are deduplicated first. Texts that share a MinHash band form an LSH bucket, which is
split into blocks of bounded size. Each pair of blocks is a tile, so skewed buckets spread across tasks.
Tiles are processed in batches called cells, in two passes. The first uses only signatures to find the
texts in candidate pairs. The second fetches just those texts and computes the exact similarity.
For clustering, pairs never leave their tile: it emits only per-text link counts and a spanning forest.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    substring,
    xxhash64,
)

from tilltune.llm import minhash, ragged
from tilltune.llm.frames import (
    broadcast_if_small,
    repartition_for_compute,
    text_digest,
    unnest_columns,
    nest_columns,
)
from tilltune.llm.words import map_texts, iter_text_chunks
from tilltune.operators.graph import connected_components
from tilltune.operators.joins import keyed_join
from tilltune.sources.scratch import materialize, releases_scratch

# Below this similarity, more than one pair in 10,000 would share no LSH band and be missed.
_MIN_THRESHOLD = 0.71
_ROW_KEY = ["doc_id", "digest"]
_TILE_KEY = ["band", "bucket", "low", "high"]
# Target cell size, in rows or in shingles. Each UDF call processes one cell of complete tiles.
_CELL_MEMBERS, _CELL_SHINGLES = 50_000, 1_000_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two texts are linked if their sets of `words`-word shingles have a Jaccard similarity of at least
    `threshold`. A pair is pruned without verification once its probability of reaching the threshold
    falls below `tolerance`. The block sizes limit memory per task and do not affect the result.
    """

    words: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-7
    block_texts: int = 768
    block_shingles: int = 400_000

    def __post_init__(self) -> None:
        if not _MIN_THRESHOLD <= self.threshold <= 1:
            raise ValueError(
                f"the threshold must be from {_MIN_THRESHOLD} to 1, not {self.threshold}"
            )


@releases_scratch
def similarity_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id`, `class_id` and `n_links` for each input row.

    A cluster is a connected component of linked rows, and `class_id` is its minimum ID. `n_links` counts
    a row's links to other rows. Text is lowercased and split on ASCII whitespace. A text shorter than
    the shingle width gets one shingle of all its words, so null, empty and blank texts all match.
    Duplicate rows are linked to each other. Rows with null IDs are clustered but ignored when choosing
    `class_id`. Other columns are ignored.
    """
    row_digests, texts = _compute_text_signatures(docs, similarity)
    clusters = _cluster_texts(docs, texts, similarity).drop("doc_id")
    return materialize(
        keyed_join(row_digests, clusters, ["digest"]).select(
            "doc_id", "class_id", "n_links"
        )
    )


@releases_scratch
def similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each similar pair of distinct texts once, as their minimum IDs `a` <= `b` and exact `jaccard`."""
    _, texts = _compute_text_signatures(docs, similarity)
    return materialize(
        _verify_candidates(
            docs,
            texts,
            similarity,
            _list_similar_pairs,
            "a long, b long, jaccard double",
        )
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one unmodified row with the minimum ID from each `similarity_classes` cluster."""
    keyed_docs = nest_columns(docs, doc_id=col("doc_id"), digest=text_digest())
    representatives = _select_representatives(docs, similarity)
    unique_rows, duplicate_rows = (
        keyed_join(
            keyed_docs,
            broadcast_if_small(representatives.filter(condition)),
            _ROW_KEY,
            "left_semi",
        )
        for condition in (col("count") == 1, col("count") > 1)
    )
    return unnest_columns(
        unique_rows.unionByName(duplicate_rows.dropDuplicates(_ROW_KEY))
    )


@releases_scratch
def _select_representatives(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the `doc_id` and `digest` of each cluster's representative, and the `count` of rows with that key."""
    row_digests, texts = _compute_text_signatures(docs, similarity)
    min_key = F.min(struct(col("doc_id").isNull(), *_ROW_KEY)).alias("first")
    representatives = (
        _cluster_texts(docs, texts, similarity)
        .groupBy("label")
        .agg(min_key)
        .select("first.doc_id", "first.digest")
    )
    return materialize(
        keyed_join(row_digests.groupBy(*_ROW_KEY).count(), representatives, _ROW_KEY)
    )


def _compute_text_signatures(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each row's `digest`, and per digest the minimum `doc_id`, `copies`, `shingles` and `signature`."""

    def compute_sketches(texts: list[str]) -> dict:
        hashes, offsets = minhash.hash_shingles(texts, similarity.words)
        signatures = minhash.compute_signatures(hashes, offsets)
        return {
            "shingles": np.diff(offsets),
            "signature": [signature.tobytes() for signature in signatures],
        }

    sketch = map_texts(compute_sketches, "shingles long, signature binary").alias(
        "sketch"
    )
    rows = materialize(
        docs.select(col("doc_id").cast("long"), text_digest().alias("digest"), sketch)
    )
    agg_exprs = [
        F.min("doc_id").alias("doc_id"),
        count("*").alias("copies"),
        first("sketch").alias("sketch"),
    ]
    texts = (
        rows.groupBy("digest")
        .agg(*agg_exprs)
        .select("digest", "doc_id", "copies", "sketch.*")
    )
    return rows.drop("sketch"), materialize(texts)


def _cluster_texts(
    docs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each text's `digest` and `doc_id`, its cluster's `label` and `class_id`, and `n_links` per copy."""
    edges = materialize(
        _verify_candidates(
            docs,
            texts,
            similarity,
            _summarize_similar_pairs,
            "a binary, b binary, links long",
        )
    )
    components = connected_components(
        materialize(edges.filter(col("a") != col("b")).select("a", "b").distinct())
    )
    link_counts = edges.groupBy(col("b").alias("node")).agg(
        F.sum("links").alias("links")
    )
    linked_texts = link_counts.join(components, "node").withColumnRenamed(
        "node", "digest"
    )
    label = coalesce("label", "digest")
    n_links = col("copies") - 1 + coalesce("links", lit(0))
    members = materialize(
        texts.join(linked_texts, "digest", "left").select(
            "digest", "doc_id", label.alias("label"), n_links.alias("n_links")
        )
    )
    return keyed_join(
        members,
        members.groupBy("label").agg(F.min("doc_id").alias("class_id")),
        ["label"],
    )


def _assign_tiles(
    texts: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, int]:
    """Return one row per text and assigned tile, including the text's `block`, and the total row count."""
    width = minhash.BAND_BYTES
    bands = [
        substring("signature", band * width + 1, width) for band in range(minhash.BANDS)
    ]
    banded = texts.select(
        "*", posexplode(array(*map(xxhash64, bands))).alias("band", "bucket")
    )
    size = count("*")
    n_blocks = ceil(
        greatest(
            size / similarity.block_texts, F.sum("shingles") / similarity.block_shingles
        )
    )
    bucket_sizes = banded.groupBy("band", "bucket").agg(
        size.alias("size"), least(n_blocks, size).alias("blocks")
    )
    candidate_buckets = materialize(bucket_sizes.filter(col("size") > 1))
    tiles = (
        banded.select("digest", "band", "bucket")
        .join(broadcast_if_small(candidate_buckets), ["band", "bucket"])
        .join(texts, "digest")
        .withColumn("block", pmod(xxhash64("digest"), "blocks"))
        .withColumn("other", explode(sequence(lit(0), col("blocks") - 1)))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
    )
    return tiles.select(*_TILE_KEY, "block", *texts.columns), _sum_column(
        candidate_buckets, col("size") * col("blocks")
    )


def _verify_candidates(
    docs: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    verify_fn: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    """Prune candidates by signature, fetch the remaining texts and apply `verify_fn` to each cell."""

    def apply_per_cell(
        tiles: DataFrame,
        n_cells: float,
        cell_fn: Callable[..., pa.Table],
        output_schema: str,
    ) -> DataFrame:
        min_cells = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        with_cells = tiles.withColumn(
            "cell", pmod(xxhash64(*_TILE_KEY), lit(max(math.ceil(n_cells), min_cells)))
        )
        sort_keys = [(name, "ascending") for name in (*_TILE_KEY, "block")]
        grouped = repartition_for_compute(with_cells, "cell").groupBy("cell")
        return grouped.applyInArrow(
            lambda cell: cell_fn(
                cell.drop_columns("cell").sort_by(sort_keys), similarity
            ),
            output_schema,
        )

    tiles, n_rows = _assign_tiles(texts, similarity)
    candidates = materialize(
        apply_per_cell(
            tiles, n_rows / _CELL_MEMBERS, _filter_paired_rows, tiles.schema.toDDL()
        )
    )
    candidate_keys = broadcast_if_small(
        materialize(candidates.select(*_ROW_KEY).distinct())
    )
    candidate_docs = keyed_join(
        docs.select("doc_id", text_digest().alias("digest"), "text"),
        candidate_keys,
        _ROW_KEY,
        "left_semi",
    )
    with_texts = candidates.join(
        candidate_docs.select("digest", "text").dropDuplicates(["digest"]), "digest"
    )
    return apply_per_cell(
        with_texts,
        _sum_column(candidates, col("shingles")) / _CELL_SHINGLES,
        verify_fn,
        schema,
    )


def _sum_column(df: DataFrame, column: Column) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def _tile_offsets(cell: pa.Table) -> np.ndarray:
    keys = np.stack([cell[name].to_numpy() for name in _TILE_KEY])
    return np.flatnonzero(np.concatenate(([True], np.diff(keys).any(axis=0), [True])))


def _find_candidate_pairs(
    cell: pa.Table, similarity: SimilarityConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Return batches of row index pairs that pass pruning.

    Rows are paired across a tile's two blocks, or within the block if the tile has only one.
    """
    offsets = _tile_offsets(cell)
    low, high, block = (cell[name].to_numpy() for name in ("low", "high", "block"))
    tile_ends = np.repeat(offsets[1:], np.diff(offsets))
    high_starts = tile_ends - np.repeat(
        ragged.segment_sums(block == high, offsets, np.int64), np.diff(offsets)
    )
    candidate_starts = np.select(
        [low == high, block == low], [np.arange(len(cell)) + 1, high_starts], tile_ends
    )
    signatures = np.frombuffer(
        b"".join(cell["signature"].to_pylist()), np.uint16
    ).reshape(len(cell), -1)
    min_matches = minhash.minimum_matches(similarity.threshold, similarity.tolerance)
    return minhash.prune_candidate_pairs(
        signatures,
        cell["band"].to_numpy(),
        candidate_starts,
        tile_ends - candidate_starts,
        min_matches,
    )


def _filter_paired_rows(cell: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    is_paired = np.zeros(len(cell), bool)
    for left, right in _find_candidate_pairs(cell, similarity):
        is_paired[left] = is_paired[right] = True
    return cell.filter(is_paired)


def _find_similar_pairs(
    cell: pa.Table, similarity: SimilarityConfig
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of candidate pairs that meet the threshold, with their exact Jaccard similarity."""
    shingle_sets = []
    for _, texts in iter_text_chunks(cell["text"].combine_chunks()):
        hashes, shingle_offsets = minhash.hash_shingles(texts, similarity.words)
        shingle_sets += [
            np.unique_counts(text_hashes).values
            for text_hashes in np.split(hashes, shingle_offsets[1:-1])
        ]
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    tile_offsets = _tile_offsets(cell)
    start = stop = 0
    for left, right in _find_candidate_pairs(cell, similarity):
        intersection_sizes = np.zeros(len(left))
        cursor = 0
        while cursor < len(left):
            if left[cursor] >= stop:
                start, stop = tile_offsets[
                    np.searchsorted(tile_offsets, left[cursor], "right") - 1 :
                ][:2]
                overlaps = minhash.compute_intersection_sizes(shingle_sets[start:stop])
            tile_pairs = slice(cursor, np.searchsorted(left, stop))
            intersection_sizes[tile_pairs], cursor = (
                overlaps[left[tile_pairs] - start, right[tile_pairs] - start],
                tile_pairs.stop,
            )
        jaccard = intersection_sizes / (sizes[left] + sizes[right] - intersection_sizes)
        is_similar = jaccard >= similarity.threshold
        yield left[is_similar], right[is_similar], jaccard[is_similar]


def _list_similar_pairs(cell: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    left, right, jaccard = map(
        np.concatenate, zip(*_find_similar_pairs(cell, similarity), strict=True)
    )
    ids = cell["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
    left, right = np.where(ids[left] <= ids[right], (left, right), (right, left))
    return pa.table(
        {
            "a": cell["doc_id"].take(left),
            "b": cell["doc_id"].take(right),
            "jaccard": jaccard,
        }
    )


def _summarize_similar_pairs(cell: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return, per tile, each linked text `b`, its union-find root `a` and its count of linked rows `links`."""
    copies = cell["copies"].to_numpy()
    link_counts = np.zeros(len(cell), np.int64)
    roots = np.arange(len(cell))
    for left, right, _ in _find_similar_pairs(cell, similarity):
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        while (roots_differ := roots[left] != roots[right]).any():
            left = roots[left[roots_differ]]
            right = roots[right[roots_differ]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots != roots[roots]).any():
                roots = roots[roots]
    return pa.table(
        {"a": cell["digest"].take(roots), "b": cell["digest"], "links": link_counts}
    ).filter(link_counts > 0)
