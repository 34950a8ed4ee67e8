"""Tests for rule statistics against a Python reference, and for the isolation forest against held-out labels."""

import random
from collections import Counter

import numpy as np
from pyspark.sql.functions import avg, col

from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    write_corpus_tables,
    create_df,
    generate_text,
    split_words,
    with_conflicting_columns,
)
from tilltune.llm import queries
from tilltune.llm.corpus import read_table
from tilltune.llm.isolation_forest import IsolationForest
from tilltune.llm.quality import (
    DEFAULT_THRESHOLD,
    drop_low_quality,
    fit_quality,
    score_quality,
    materialize_statistics,
)


def brute_force_statistics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    symbols = sum(character in "#*$%&|<>" for character in text or "")
    repeated_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    fails_rules = len(words) < 50 or 2 * repeated_words > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        symbols,
        repeated_lines,
        repeated_words,
        fails_rules,
    )


def test_statistics_match_brute_force_on_unlabelled_edge_cases(spark, tmp_path):
    rng = random.Random(1)
    unique_words = [f"w{n}" for n in range(50)]
    texts = ["".join(rng.choices("aab#<é  \n\n\r ", k=length)) for length in range(300)]
    boundary_cases = [
        unique_words[:49],
        unique_words,
        unique_words[:45] + unique_words[:15],
        unique_words[:44] + unique_words[:15],
    ]
    rows = [*enumerate([*texts, *map(" ".join, boundary_cases)]), *EDGE_CASE_ROWS]
    scored_rows = queries.document_quality(
        spark, write_corpus_tables(tmp_path, documents=rows)
    ).collect()
    assert_rows_equal(
        [row[:7] for row in scored_rows], [brute_force_statistics(*row) for row in rows]
    )
    assert not any(row.kept and row.base_failed for row in scored_rows) and any(
        row.kept for row in scored_rows
    )


def test_separates_low_and_high_quality_held_out_documents(spark, large_dir):
    statistics = materialize_statistics(read_table(spark, large_dir, "documents"))
    labels = read_table(spark, large_dir, "labels")
    is_held_out = col("doc_id") % 2 == 0
    scored_df = score_quality(
        statistics, fit_quality(statistics, labels.filter(~is_held_out))
    )
    eval_df = scored_df.filter(is_held_out & ~col("base_failed")).join(labels, "doc_id")
    retention_rates = dict(
        eval_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] > 0.995 and retention_rates[0] < 0.02


def test_threshold_is_fitted_to_labels_and_retained_rows_are_unchanged(spark):
    clean_rows = [(n, generate_text(100, seed=n)) for n in range(80)]
    uppercase_rows = [(n, generate_text(100, seed=n).upper()) for n in range(80, 90)]
    labels = [
        *((n, int(n < 80)) for n in range(85)),
        (85, None),
        (None, 1),
        (86, 0),
        (86, 1),
        (0, 1),
    ]
    docs = with_conflicting_columns(
        create_df(spark, [*clean_rows, clean_rows[0], *uppercase_rows, (None, None)]),
        "kept",
        "n_words",
        "anomaly",
    )
    model = fit_quality(
        materialize_statistics(docs),
        create_df(spark, labels, "doc_id long, quality int"),
    )
    assert model.threshold != DEFAULT_THRESHOLD
    assert_rows_equal(
        drop_low_quality(docs, model), docs.filter("doc_id < 80").collect()
    )


def test_anomaly_score_increases_with_distance_from_training_data():
    forest = IsolationForest.grow(
        np.random.default_rng(1).normal(size=(500, 2)),
        trees=50,
        rows_per_tree=128,
        seed=1,
    )
    scores = forest.anomaly(np.array([[0, 0], [2, 2], [5, 5], [50, 50]]))
    assert scores[0] < 0.5 and (np.diff(scores) > 0).all() and scores[-1] < 1


def test_keeps_documents_when_too_few_to_fit_isolation_forest(spark, tmp_path):
    for rows in ([], [(1, generate_text(60, seed=1))]):
        scored_df = queries.document_quality(
            spark, write_corpus_tables(tmp_path, documents=rows)
        )
        assert_rows_equal(
            scored_df.select("doc_id", "kept"), [(doc_id, True) for doc_id, _ in rows]
        )
