"""Tests that the lattice tokenizer's IDs match the sentencepiece library and decode to the original text."""

import os
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    create_df,
    generate_text,
    with_conflicting_columns,
)
from tilltune.llm.lattice import find_best_paths
from tilltune.llm.piece_model import PieceModel
from tilltune.llm.sentence_pieces import tokenize_and_verify, decode, encode


@pytest.fixture(scope="module")
def bpe():
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def build_unigram_model(model_type=TrainerSpec.UNIGRAM):
    """Return a serialized model with a small synthetic vocabulary, random scores and no byte fallback."""
    rng, proto = random.Random(1), ModelProto()
    proto.trainer_spec.model_type = model_type
    proto.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    pieces = {
        rng.choice(["", "▁"]) + "".join(rng.choices("abcd", k=rng.randint(1, 4)))
        for _ in range(200)
    }
    for piece in sorted(pieces | set("▁abcd")):
        proto.pieces.add(piece=piece, score=-rng.uniform(2, 12))
    return proto.SerializeToString()


def assert_ids_match_sentencepiece(encoded_df, serialized_model, expected_count):
    reference = SentencePieceProcessor(model_proto=serialized_model)
    rows = encoded_df.collect()
    assert len(rows) == expected_count
    for row in rows:
        assert row.ids == (
            None if row.text is None else reference.encode(row.text)
        ), row.text[:200]


@pytest.mark.parametrize("broadcast_words", [0, 300, 1_000_000])
def test_bpe_ids_match_sentencepiece_regardless_of_broadcast_size(
    spark, bpe, broadcast_words
):
    rng = random.Random(2)
    pieces = [piece.piece for piece in ModelProto.FromString(bpe).pieces]
    texts = [" " * length + "a" + "=" * length + "a" * length for length in range(70)]
    texts += ["".join(rng.choices(pieces, k=40)).replace("▁", " ") for _ in range(100)]
    texts += [
        "".join(rng.choices("aaeinrst", k=length))
        for length in (*range(60), 255, 256, 257)
    ]
    texts += [
        generate_text(200, seed, language)
        for seed, language in enumerate(["aa", "bb", "cc"])
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    docs = with_conflicting_columns(create_df(spark, rows), "ids", "word", "block")
    encoded_df = encode(docs, PieceModel(bpe), broadcast_words)
    assert set(encoded_df.columns) == {*docs.columns, "round_trip"}
    assert_ids_match_sentencepiece(encoded_df, bpe, len(rows))


def test_unigram_ids_match_sentencepiece_up_to_ties(spark):
    rng = random.Random(3)
    serialized_model = build_unigram_model()
    reference = SentencePieceProcessor(model_proto=serialized_model)
    texts = ["".join(rng.choices("aabbccdd ?", k=length)) for length in range(150)]
    for row in encode(
        create_df(spark, enumerate(texts)), PieceModel(serialized_model), 50
    ).collect():
        # Different orderings of the same pieces tie, and floating-point rounding decides which sentencepiece picks.
        assert sorted(row.ids) == sorted(reference.encode(row.text))
        assert reference.decode(row.ids) == reference.decode(reference.encode(row.text))


def test_round_trip_is_lossless_except_for_whitespace_marker(spark, bpe):
    tokenized_rows = tokenize_and_verify(
        create_df(spark, [*EDGE_CASE_ROWS, (1, "a▁b")]), PieceModel(bpe)
    ).collect()
    assert len(tokenized_rows) == len(EDGE_CASE_ROWS) + 1
    assert [row.doc_id for row in tokenized_rows if not row.round_trip] == [1]
    assert all(row.n_tokens == len(row.ids or []) for row in tokenized_rows)


def test_decode_handles_control_tokens_invalid_utf8_and_unknown_ids(spark, bpe):
    id_sequences = [
        None,
        [],
        [1, 272, 2],
        [3 + 0xC3, 3 + 0xA9],
        [3 + 0xC3],
        [272, None],
        [272, 32_000],
    ]
    ids_df = create_df(spark, enumerate(id_sequences), "n long, ids array<int>")
    decoded_df = ids_df.select("n", decode(col("ids"), PieceModel(bpe)))
    assert [text for _, text in sorted(decoded_df.collect())] == [
        None,
        "",
        "the",
        "é",
        "�",
        "the ⁇ ",
        "the ⁇ ",
    ]


def test_lattice_adds_no_shuffle_for_prepartitioned_words(spark, bpe):
    words_df = create_df(
        spark, [(1, "▁there")], "task int, word string"
    ).repartitionById(3, "task")
    plan = (
        find_best_paths(words_df, PieceModel(bpe))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        plan.count("+- Exchange") == 1
        and "BroadcastHashJoin" in plan
        and "Python" not in plan
    )


def test_empty_table(spark, bpe):
    assert tokenize_and_verify(create_df(spark, []), PieceModel(bpe)).collect() == []


def test_rejects_unsupported_model_type():
    with pytest.raises(ValueError, match="BPE and unigram"):
        PieceModel(build_unigram_model(TrainerSpec.WORD))
