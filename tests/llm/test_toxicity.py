"""Tests for Kneser-Ney probabilities and toxicity scoring on held-out documents. All toxic terms are synthetic."""

import random
import zlib

import numpy as np
import pytest

from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    write_corpus_tables,
    create_df,
    generate_text,
    with_conflicting_columns,
)
from tilltune.llm import queries
from tilltune.llm.corpus import read_table
from tilltune.llm.kneser_ney import TOKEN_BITS, KneserNey, ngrams
from tilltune.llm.toxicity import drop_toxic, fit_toxicity


def generate_text_with_terms(seed, *terms):
    words = generate_text(100, seed).split()
    rng = random.Random(seed)
    for term in terms * 2:
        words.insert(rng.randrange(len(words)), term)
    return " ".join(words)


def test_kneser_ney_probabilities_sum_to_one_and_match_hand_computed_value():
    trigrams, counts = np.unique(
        ngrams(np.array([1, 2, 1, 2]), np.array([2, 2])), return_counts=True
    )
    model = KneserNey.estimate(trigrams, counts, np.full(4, 0.25))
    for first, second in ((0, 0), (0, 1), (1, 2), (3, 1), (3, 3)):
        history = (first << TOKEN_BITS | second) << TOKEN_BITS
        assert model.probabilities(history + np.arange(4)).sum() == pytest.approx(1)
    # Tokens 1 and 2 each have a continuation count of one, and the trigram (0, 1, 2) occurs twice.
    unigram_prob = 0.25 / 2 + 0.75 * 0.25
    bigram_prob = 0.25 + 0.75 * unigram_prob
    assert model.probabilities(np.array([1 << TOKEN_BITS | 2])) == pytest.approx(
        [1.25 / 2 + 0.75 / 2 * bigram_prob]
    )


def test_held_out_precision_and_recall(spark, large_dir):
    scored_df = queries.document_toxicity(spark, large_dir).filter("held_out")
    eval_rows = (
        scored_df.join(read_table(spark, large_dir, "labels"), "doc_id")
        .select("toxic", "predicted")
        .collect()
    )
    toxic, predicted = np.array(eval_rows, bool).T
    assert predicted[toxic].mean() > 0.9 and toxic[predicted].mean() > 0.97


def test_drops_unseen_inflections_and_toxic_bigrams_but_keeps_duplicated_passage(spark):
    term_groups = [
        ("Grobnik!",),
        ("eat mud",),
        ("eat", "mud"),
        ("mud", "eat"),
        ("eat", "mud"),
        ("mud", "eat"),
    ]
    examples = [
        (generate_text_with_terms(n, *term_groups[n % 6]), int(n % 6 < 2))
        for n in range(300)
    ]
    examples += [(generate_text_with_terms(999, "grobnik"), 1)] * 200
    labels = [
        *((n, label) for n, (_, label) in enumerate(examples)),
        (None, 1),
        (2, None),
        (3, 1),
    ]
    training_df = create_df(spark, enumerate(text for text, _ in examples))
    model = fit_toxicity(
        training_df, create_df(spark, labels, "doc_id long, toxic int")
    )
    toxic_texts = [
        generate_text_with_terms(500, "grobnikish"),
        generate_text_with_terms(501, "eat mud"),
        "grobnik " * 500,
        "GROBNIK",
    ]
    clean_rows = [
        (1, generate_text_with_terms(502, "eat", "mud")),
        (2, generate_text(100, 999)),
        *EDGE_CASE_ROWS,
    ]
    docs = with_conflicting_columns(
        create_df(spark, [*((-1, text) for text in toxic_texts), *clean_rows]),
        "score",
        "evidence",
    )
    assert_rows_equal(
        drop_toxic(docs, model), docs.filter("doc_id IS DISTINCT FROM -1").collect()
    )


def test_learns_toxic_phrase_from_distinct_texts_without_overfitting_near_duplicates(
    spark,
):
    # The toxic terms are synthetic. The prefix that precedes them is equally frequent in non-toxic texts.
    prefix = "you are"
    toxic_phrase = "you are grobnik zlorp vextch"
    examples = [
        (
            generate_text_with_terms(n, prefix if n % 3 else toxic_phrase),
            int(n % 3 == 0),
        )
        for n in range(180)
    ]
    examples += [
        (f"{generate_text_with_terms(999, toxic_phrase)} {n}", 1) for n in range(40)
    ]
    labels = create_df(
        spark, enumerate(label for _, label in examples), "doc_id long, toxic int"
    )
    model = fit_toxicity(
        create_df(spark, enumerate(text for text, _ in examples)), labels
    )
    scores = model.judge(
        [
            generate_text_with_terms(500, toxic_phrase),
            generate_text_with_terms(501, prefix),
            generate_text(100, 999),
        ]
    )["score"]
    assert scores[0] > 0.7 and scores[1:].max() < 0.1


def test_multi_pass_fit_matches_single_pass_and_oversized_model_raises(
    spark, monkeypatch
):
    toxic_terms = ("grobnik", "zlorp", "vextch", "quagg", "mulkor", "drazzle")
    docs = create_df(
        spark,
        [
            (n, generate_text_with_terms(n, *toxic_terms[: 6 * (n % 2)]))
            for n in range(80)
        ],
    )
    labels = create_df(spark, [(n, n % 2) for n in range(80)], "doc_id long, toxic int")
    multi_pass_model = fit_toxicity(docs, labels, tested_at_once=150)
    single_pass_model = fit_toxicity(docs, labels)
    assert (
        multi_pass_model.telling.tolist() == single_pass_model.telling.tolist()
        and multi_pass_model.curve == single_pass_model.curve
    )
    assert (multi_pass_model.judge(list(toxic_terms))["score"] > 0.7).all()
    monkeypatch.setattr("tilltune.llm.toxicity.MAX_NGRAMS", 10)
    with pytest.raises(ValueError, match="lower docs_per_class"):
        fit_toxicity(docs, labels)


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_scores_preserve_class_prior_after_downsampling(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr("tilltune.llm.toxicity.BROADCAST_ROWS", broadcast_rows)
    # The toxic term is synthetic. Only half of the 80 texts that contain it are labelled toxic.
    texts = [generate_text_with_terms(n, *["grobnik"] * (n < 80)) for n in range(440)]
    labels = create_df(
        spark, [(n, int(n < 40)) for n in range(440)], "doc_id long, toxic int"
    )
    scores = fit_toxicity(
        create_df(spark, enumerate(texts)), labels, docs_per_class=40
    ).judge(texts)["score"]
    assert scores.mean() == pytest.approx(40 / 440, abs=0.01)
    assert scores[:80].mean() == pytest.approx(0.5, abs=0.05)


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    rows = [
        *(
            (n, generate_text_with_terms(n, *["grobnik"] * (n % 4 == 0)))
            for n in range(120)
        ),
        *EDGE_CASE_ROWS,
    ]

    def collect_scores(flip_held_out):
        labels = [
            (n, 1, int(n % 4 == 0) ^ (flip_held_out and zlib.crc32(b"%d" % n) % 3 == 1))
            for n in range(120)
        ]
        return queries.document_toxicity(
            spark, write_corpus_tables(tmp_path, documents=rows, labels=labels)
        ).collect()

    baseline = collect_scores(flip_held_out=False)
    assert_rows_equal(collect_scores(flip_held_out=True), baseline)
    assert len(baseline) == len(rows) and all(0 <= row.score <= 1 for row in baseline)
    assert {row.doc_id for row in baseline if row.predicted} == set(range(0, 120, 4))


@pytest.mark.parametrize(
    ("rows", "labels"), [([], []), (EDGE_CASE_ROWS, [(1003, 1, 1), (1011, 1, 1)])]
)
def test_predicts_non_toxic_when_training_class_is_missing(
    spark, tmp_path, rows, labels
):
    scored_df = queries.document_toxicity(
        spark, write_corpus_tables(tmp_path, documents=rows, labels=labels)
    )
    assert [row.predicted for row in scored_df.collect()] == [0] * len(rows)
