"""Tests that the similarity join exactly matches a brute-force all-pairs comparison."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_df,
    generate_text,
    split_words,
    with_conflicting_columns,
)
from tilltune.llm import minhash
from tilltune.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    similar_pairs,
    similarity_classes,
)


def apply_random_edits(text, num_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def build_corpus():
    unique_words = [f"w{n}" for n in range(400)]
    texts = [
        apply_random_edits(
            generate_text(200, seed=base_seed), n % 6, seed=100 * base_seed + n
        )
        for base_seed in (2, 3)
        for n in range(30)
    ]
    texts += [
        f"{generate_text(120, seed=4)} {generate_text(25, seed=n)}"
        for n in range(10, 30)
    ]
    sliding_windows = [
        " ".join(unique_words[start : start + 104]) for start in range(0, 100, 10)
    ]
    at_and_below_threshold = [
        " ".join(unique_words[300:stop]) for stop in (354, 344, 335)
    ]
    return [
        *enumerate(
            [*texts, *sliding_windows, *at_and_below_threshold, texts[0].upper(), "ONE"]
        ),
        *EDGE_CASE_ROWS,
    ]


def brute_force_pairs(rows):
    def extract_shingles(text):
        words = split_words((text or "").lower())
        return {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        }

    pairs = itertools.combinations(
        enumerate(extract_shingles(text) for _, text in rows), 2
    )
    similarities = (
        (i, j, len(a & b) / (len(a) + len(b) - len(a & b))) for (i, a), (j, b) in pairs
    )
    return [pair for pair in similarities if pair[2] >= 0.8]


def brute_force_clusters(rows):
    clusters = [{n} for n in range(len(rows))]
    degrees = Counter()
    for i, j, _ in brute_force_pairs(rows):
        degrees.update((i, j))
        merged = clusters[i] | clusters[j]
        for member in merged:
            clusters[member] = merged
    cluster_ids = [
        min((rows[n][0] for n in cluster if rows[n][0] is not None), default=None)
        for cluster in clusters
    ]
    return [(doc_id, cluster_ids[n], degrees[n]) for n, (doc_id, _) in enumerate(rows)]


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(block_texts=4, block_shingles=500)],
)
def test_clusters_and_degrees_match_brute_force_regardless_of_block_size(
    spark, similarity
):
    docs = with_conflicting_columns(
        create_df(spark, build_corpus()), "digest", "class_id", "label"
    )
    assert_rows_equal(
        similarity_classes(docs, similarity), brute_force_clusters(build_corpus())
    )


def test_similar_pairs_lists_each_distinct_text_pair_once_with_exact_jaccard(spark):
    first_id_by_text = {}
    for doc_id, text in build_corpus():
        first_id_by_text.setdefault(text or "", doc_id)
    distinct_rows = [(doc_id, text) for text, doc_id in first_id_by_text.items()]
    expected = [
        (*sorted((distinct_rows[i][0], distinct_rows[j][0])), jaccard)
        for i, j, jaccard in brute_force_pairs(distinct_rows)
    ]
    assert 0.8 in [jaccard for _, _, jaccard in expected]
    assert_rows_equal(
        similar_pairs(
            create_df(spark, build_corpus()), SimilarityConfig(block_texts=7)
        ),
        expected,
    )


def test_deduplication_keeps_one_unchanged_row_per_cluster(spark):
    rows = [
        *build_corpus(),
        (500, "twice the very same row"),
        (500, "twice the very same row"),
        (None, "without any id"),
    ]
    docs = with_conflicting_columns(create_df(spark, rows), "digest", "first")
    deduplicated_df = drop_near_duplicates(docs)
    actual = [(row.doc_id, row.text) for row in deduplicated_df.collect()]
    assert deduplicated_df.columns == docs.columns and set(actual) <= set(rows)
    assert Counter(doc_id for doc_id, _ in actual) == Counter(
        {cluster_id for _, cluster_id, _ in brute_force_clusters(rows)}
    )


def test_empty_table(spark):
    assert similarity_classes(create_df(spark, [])).collect() == []


def test_rejects_threshold_too_low_for_lsh_bands():
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(threshold=0.5)


def test_posterior_matches_beta_tail_probability():
    similarity = np.linspace(0, 1, 200_001)
    density = similarity**20 * (1 - similarity) ** 12
    tail = density[similarity >= 0.8].sum() / density.sum()
    assert minhash.probability_above_threshold(20, 32, 0.8) == pytest.approx(
        tail, rel=1e-3
    )


def test_pruning_drops_partial_overlap_and_keeps_near_duplicate():
    text = generate_text(300, seed=5)
    signatures = minhash.compute_signatures(
        *minhash.hash_shingles(
            [
                text,
                apply_random_edits(text, 3, 1),
                f"{text} {generate_text(700, seed=6)}",
            ],
            5,
        )
    )
    min_matches = minhash.minimum_matches(0.8, SimilarityConfig.tolerance)
    [(left, right)] = minhash.prune_candidate_pairs(
        signatures, np.zeros(3), np.array([1, 2, 3]), np.array([2, 1, 0]), min_matches
    )
    assert (left.tolist(), right.tolist()) == ([0], [1])
