"""Each stage removes what was planted for it and nothing else. The insult is made up for the test."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpora import (
    write_corpus_tables,
    generate_text,
    with_conflicting_columns,
)
from tilltune.llm.corpus import read_table
from tilltune.sources.scratch import materialize


def test_each_stage_outputs_expected_documents(spark, tmp_path):
    clean = {n: generate_text(200, seed=n) for n in range(120)}
    low_quality = {
        n: generate_text(200, seed=n).replace(" ", "### ") for n in range(200, 210)
    } | {210: None, 211: "", 212: "short"}
    toxic = {
        n: " grobnik ".join(generate_text(40, seed=5 * n + part) for part in range(5))
        for n in range(300, 320)
    }
    duplicates = {400: clean[0], 401: clean[1] + " ther"}
    rows = [
        (n, text, None, [None, "a", "b"][n % 3])
        for n, text in (clean | low_quality | toxic | duplicates).items()
    ]
    labels = [
        (n, int(n not in low_quality), int(n in toxic)) for n, *_ in rows if n % 2
    ]
    corpus_dir = write_corpus_tables(
        tmp_path, documents=[*rows, rows[5]], labels=labels
    )

    docs = with_conflicting_columns(
        read_table(spark, corpus_dir, "documents"),
        "score",
        "kept",
        "digest",
        "copies",
        "ids",
    )
    input_columns, ids_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == input_columns
        docs = materialize(stage(spark, docs, corpus_dir))
        ids_by_stage[name] = Counter(
            row.doc_id for row in docs.select("doc_id").collect()
        )
    assert ids_by_stage["quality"] == Counter([*clean, *toxic, *duplicates, 5])
    assert ids_by_stage["toxicity"] == Counter([*clean, *duplicates, 5])
    assert ids_by_stage["near_duplicates"] == Counter(clean.keys())
    assert Counter(n % 3 for n in ids_by_stage["mixing"].elements()) == {
        1: 75,
        2: 30,
        0: 15,
    }
    assert (
        ids_by_stage["tokens"] == ids_by_stage["mixing"]
        and docs.filter("NOT round_trip OR n_tokens < 200").isEmpty()
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus_tables(tmp_path)).collect() == []
