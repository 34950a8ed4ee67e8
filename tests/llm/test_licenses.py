"""Tests that the rare-word index finds every license match that a brute-force scan finds."""

import random
import re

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
from tilltune.llm.license_templates import (
    NAME_TEMPLATES,
    NOTICE_TEMPLATES,
    LicenseTemplate,
)
from tilltune.llm.licenses import scan_licenses


def brute_force_licenses(doc_id, text):
    words = re.findall(
        "[0-9a-z\x80-\U0010ffff]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    phrases = [
        (template.text.lower().split(), template.label) for template in NAME_TEMPLATES
    ]
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in phrases
        if words[start : start + len(phrase)] == phrase
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_finds_all_license_name_occurrences(spark, tmp_path):
    rng = random.Random(1)
    parts = [
        "GNU general",
        "public License",
        "Apache",
        "MIT",
        "license",
        "CC",
        "by",
        "mİt",
        "ccé",
        "x",
    ]
    texts = [
        "".join(part + rng.choice(" -\n_ ") for part in rng.choices(parts, k=n % 30))
        for n in range(300)
    ]
    texts += [
        "cc by " * 20_000,
        generate_text(30_000, seed=1) + " mit license",
        "cc by",
    ]
    rows = [
        *enumerate(texts),
        *EDGE_CASE_ROWS,
        (7, "mit license"),
        (7, "mit license"),
        (None, "by cc by"),
    ]
    actual = queries.document_licenses(
        spark, write_corpus_tables(tmp_path, documents=rows)
    ).collect()
    assert_rows_equal(
        [row[:6] for row in actual], [brute_force_licenses(*row) for row in rows]
    )
    for row in actual:
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert row.score == bool(row.n_base)


def test_reworded_notice_matches_unless_key_phrase_changes(spark):
    mit_text = next(notice.text for notice in NOTICE_TEMPLATES if notice.label == "mit")
    variants = [
        mit_text.replace("obtaining", "getting"),
        mit_text.replace("free of", "at a"),
        mit_text.removeprefix("Permission is"),
    ]
    variants.append("free of charge without restriction")
    docs = create_df(
        spark,
        enumerate(
            [
                *variants,
                *(f"three words first {notice.text}" for notice in NOTICE_TEMPLATES),
            ]
        ),
    )
    scanned_df = scan_licenses(
        with_conflicting_columns(docs, "words", "matches", "score")
    )
    reworded, negated, truncated, phrases_only, *verbatim = (
        row.matches for row in sorted(scanned_df.collect())
    )
    assert [match.label for match in reworded] == ["mit"] and 0.9 < reworded[
        0
    ].score < 1
    assert negated == phrases_only == [] and [match.start for match in truncated] == [
        -2
    ]
    for notice, matches in zip(NOTICE_TEMPLATES, verbatim, strict=True):
        assert (3, notice.label, 1) in [
            (match.start, match.label, match.score) for match in matches
        ]


def test_plan_has_no_python_operators_and_empty_input_returns_no_rows(
    spark, tmp_path, capsys
):
    scanned_df = queries.document_licenses(spark, write_corpus_tables(tmp_path))
    scanned_df.explain()
    assert not re.search("Python|Arrow|Pandas|ExistingRDD", capsys.readouterr().out)
    assert scanned_df.collect() == []


def test_rejects_key_phrase_missing_from_template(spark):
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(
            create_df(spark, []),
            [LicenseTemplate("own", "use it freely", ("not at all",))],
        )
