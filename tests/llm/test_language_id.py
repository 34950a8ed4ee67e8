"""Tests for forward-backward against brute force, and for language ID on held-out and code-switched text."""

import itertools
import zlib

import numpy as np
import pytest

from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    write_corpus_tables,
    create_df,
    generate_text,
    with_conflicting_columns,
)
from tilltune.llm import queries
from tilltune.llm.corpus import read_table
from tilltune.llm.crf import forward_backward
from tilltune.llm.language_id import fit_languages, identify_languages

TRAINING_ROWS = [
    (n, generate_text(80, n, language), language)
    for n, language in enumerate([*SYLLABLES] * 20)
]


def test_posteriors_and_transition_counts_match_brute_force():
    rng = np.random.default_rng(1)
    lengths = np.array([2, 0, 5, 1, 5, 3])
    emissions = rng.normal(0, 2, (lengths.sum(), 3))
    transitions = rng.normal(0, 2, (3, 3))
    expected_posteriors = np.zeros_like(emissions)
    expected_counts = np.zeros_like(transitions)
    for positions in np.split(np.arange(len(emissions)), np.cumsum(lengths)[:-1]):
        paths = np.array(list(itertools.product(range(3), repeat=len(positions))), int)
        weights = np.exp(
            [
                emissions[positions, path].sum()
                + transitions[path[:-1], path[1:]].sum()
                for path in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum(), strict=True):
            expected_posteriors[positions, path] += probability
            np.add.at(expected_counts, (path[:-1], path[1:]), probability)
    posteriors, transition_counts = forward_backward(emissions, lengths, transitions)
    assert posteriors == pytest.approx(
        expected_posteriors
    ) and transition_counts == pytest.approx(expected_counts)


def test_held_out_accuracy(spark, data_root):
    corpus_dir = str(data_root / "sf0.01")
    rows = (
        queries.document_languages(spark, corpus_dir)
        .join(read_table(spark, corpus_dir, "documents"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.99


def test_detects_spans_in_code_switched_text_with_dominant_language_last(spark):
    model = fit_languages(
        create_df(spark, TRAINING_ROWS, "doc_id long, text string, lang string")
    )
    segments = [
        generate_text(300, 100, "aa"),
        generate_text(100, 101, "cc"),
        generate_text(600, 102, "bb"),
    ]
    prediction = identify_languages(
        with_conflicting_columns(
            create_df(spark, [(1, ". ".join(segments))]), "score", "lang"
        ),
        model,
    ).first()
    spans = [
        (prediction.text[span.start : span.end], span.lang) for span in prediction.spans
    ]
    assert spans == list(zip(segments, ["aa", "cc", "bb"], strict=True))
    assert (prediction.lang_pred, prediction.score, prediction.lang) == (
        "bb",
        pytest.approx(0.6, abs=0.01),
        "mine",
    )
    assert (model.transitions.argmax(axis=1) == np.arange(3)).all()


def test_handles_edge_cases_and_excludes_held_out_labels_from_training(spark, tmp_path):
    relabelled = [
        (n, text, "zz" if zlib.crc32(b"%d" % n) % 4 == 2 else lang)
        for n, text, lang in TRAINING_ROWS
    ]
    rows = [*relabelled, *EDGE_CASE_ROWS, (2000, "́", "aa"), (2001, None, "aa")]
    predictions = queries.document_languages(
        spark, write_corpus_tables(tmp_path, documents=rows)
    ).collect()
    expected = [
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text, *_ in rows
    ]
    assert_rows_equal(
        [(row.doc_id, row.lang_pred == "und") for row in predictions], expected
    )
    assert {row.lang_pred for row in predictions} == {*SYLLABLES, "und"} and all(
        0 <= row.score <= 1 for row in predictions
    )


def test_raises_when_max_languages_is_exceeded(spark):
    with pytest.raises(ValueError, match="3 languages"):
        fit_languages(
            create_df(spark, TRAINING_ROWS, "doc_id long, text string, lang string"),
            max_languages=2,
        )


@pytest.mark.parametrize("rows", [[], [(1, "no label")]])
def test_language_is_undetermined_without_training_data(spark, tmp_path, rows):
    predictions_df = queries.document_languages(
        spark, write_corpus_tables(tmp_path, documents=rows)
    )
    assert_rows_equal(
        predictions_df.select("lang_pred", "score"), [("und", 0.0)] * len(rows)
    )
