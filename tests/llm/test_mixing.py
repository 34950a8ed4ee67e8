"""Tests for source mixing that compare targets and sample sizes with hand-computed values."""

from collections import Counter

import pytest

from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    write_corpus_tables,
    create_df,
    split_words,
    with_conflicting_columns,
)
from tilltune.llm import queries
from tilltune.llm.mixing import Budget, count_copies, mix_sources

DOCS = "doc_id long, text string, source string"
WEIGHTS = "source string, weight double"


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark, tmp_path):
    # Weights are assigned in code point order: Z 5, a 2, b 1, é 5 and null 2. The budget per unit weight rises
    # from 2800/15 to 2500/5, which also pushes source a over its cap, and then to 1900/3.
    sizes = {"Z": 100, "a": 200, "b": 1500, None: 1000}
    sources = [source for source, size in sizes.items() for _ in range(size // 10)]
    rows = [(n, "w " * 10, None, source) for n, source in enumerate(sources)] + [
        (-1, None, None, "é")
    ]
    mixed_rows = queries.source_mixture(
        spark, write_corpus_tables(tmp_path, documents=rows)
    ).collect()
    expected_targets = [
        ("Z", 100, 300.0),
        ("a", 200, 600.0),
        ("b", 1500, 1900 / 3),
        ("é", 0, 0.0),
        (None, 1000, 3800 / 3),
    ]
    assert_rows_equal(
        {(row.source, row.source_size, row.target) for row in mixed_rows},
        expected_targets,
    )
    assert Counter((row.source, row.taken) for row in mixed_rows) == {
        **{("Z", 30): 10, ("a", 30): 20, ("é", 0): 1},
        **{("b", 10): 63, ("b", 0): 87, (None, 20): 27, (None, 10): 73},
    }


def test_edge_case_sizes_match_word_counts_and_sample_depends_only_on_seed(spark):
    rows = [(*row, "odd") for row in EDGE_CASE_ROWS] + [
        (n, "w " * (n % 9), "plain") for n in range(200)
    ]
    weights = create_df(spark, [("odd", 100.0), ("plain", 1.0)], WEIGHTS)

    def collect_copy_counts(input_rows, seed):
        counts_df = count_copies(
            with_conflicting_columns(
                create_df(spark, input_rows, DOCS), "size", "draw"
            ),
            weights,
            seed=seed,
        )
        return Counter(counts_df.select("doc_id", "size", "copies").collect())

    baseline = collect_copy_counts(rows, 1)
    assert_rows_equal(
        [row[:2] for row in baseline.elements()],
        [(row[0], len(split_words(row[1]))) for row in rows],
    )
    assert (
        baseline == collect_copy_counts(rows[::-1], 1) != collect_copy_counts(rows, 2)
    )


def test_infeasible_budget_is_capped_and_unweighted_sources_are_excluded(spark):
    docs = with_conflicting_columns(
        create_df(spark, [(1, "a b", "in"), (1, "a b", "in"), (2, "c", "out")], DOCS),
        "copies",
        "epoch",
    )
    mixed_df = mix_sources(
        docs,
        create_df(spark, [("in", 1.0), ("absent", 9.0)], WEIGHTS),
        Budget(share=10, max_epochs=2),
    )
    assert_rows_equal(mixed_df, [docs.first()] * 4)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_corpus_without_words_has_zero_targets(spark, tmp_path, rows):
    mixed_df = queries.source_mixture(
        spark, write_corpus_tables(tmp_path, documents=rows)
    )
    assert_rows_equal(
        mixed_df.select("doc_id", "target", "taken"),
        [(doc_id, 0.0, 0) for doc_id, _ in rows],
    )
