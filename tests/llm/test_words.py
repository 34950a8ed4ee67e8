"""Vectorized word tokenization matches a pure Python reference implementation."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import split_words
from tilltune.llm.words import VISIBLE, Characters, iter_text_chunks


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text(st.sampled_from("ab \n\0é🙂") | st.characters(codec="utf-8")),
        max_size=5,
    )
)
def test_hash_equality_matches_word_equality(texts):
    words = Characters.of(texts).words(VISIBLE)
    expected = [word for text in texts for word in split_words(text)]
    vocabulary, word_ids = words.distinct()
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert vocabulary.strings().to_pylist() == list(dict.fromkeys(expected))
    assert vocabulary.strings().take(word_ids).to_pylist() == expected


def test_word_hash_avoids_polynomial_hash_collisions():
    thue_morse = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    complement = re.sub(".", lambda match: "ba"["ab".index(match[0])], thue_morse)
    assert Characters.of([thue_morse, complement, thue_morse]).words(
        VISIBLE
    ).distinct()[1].tolist() == [0, 1, 0]


def test_chunking_preserves_text_boundaries_and_replaces_invalid_utf8():
    # The third value is deliberately invalid UTF-8.
    column = pa.array([b"abc", None, b"\xff", b"long" * 9, b"z"]).view(pa.string())
    assert [texts for _, texts in iter_text_chunks(column, 8)] == [
        ["abc", "", "�"],
        ["long" * 9],
        ["z"],
    ]
