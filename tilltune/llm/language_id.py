"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its prefixes, suffixes, character n-grams and the set of languages whose lexicon
of frequent words contains it. Each document has only one label, so the model is trained on synthetic
code-switched text spliced from the documents. Forward-backward then computes per-word posteriors,
which determine a document's language spans and primary language.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    xxhash64,
)

from tilltune.llm import ragged
from tilltune.llm.crf import forward_backward
from tilltune.llm.frames import (
    sample_key_upper_bound,
    seeded_sample_key,
    with_struct_fields,
)
from tilltune.llm.words import LETTER, MARK, Characters, Words, map_texts, window_hashes
from tilltune.operators.ranking import top_k_per_group
from tilltune.sources.scratch import materialize, releases_scratch

UNDETERMINED = "und"
_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>"
_FEATURE_BITS = 18
_HEATS = 32
_AFFIX_LETTERS = (2, 3, 4)
_NGRAM_LETTERS = (1, 2, 3)
_LONGEST_RUN = 40
_RUNS_PER_CHAIN = 4
_RUNS_PER_STEP = 256
_EPOCHS, _MIN_STEPS, _LEARNING_RATE = 2, 50, 0.15
# Sequences are processed in lockstep, so a larger chunk size than usual amortizes the cost of the longest text.
_CHUNK_BYTES = 3 << 20


@dataclass(frozen=True)
class LanguageModel:
    """CRF weights for hashed features and transitions, plus the hash and feature of each lexicon word."""

    languages: tuple[str, ...]
    lexicon: np.ndarray
    lexicon_features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per feature type, the row indices into `weights` in word order and the feature count per word."""
        ones = np.ones(len(words.starts), np.int64)
        feature_groups = [
            (
                np.append(self.lexicon_features, np.uint64(0))[
                    ragged.find_indices(self.lexicon, words.hashes)
                ],
                ones,
            )
        ]
        for length in _AFFIX_LETTERS:
            prefixes = replace(words, lengths=np.minimum(words.lengths, length))
            suffixes = replace(
                prefixes, starts=words.starts + words.lengths - prefixes.lengths
            )
            feature_groups += [(prefixes.hashes, ones), (suffixes.hashes, ones)]
        codes = words.codes().astype(np.uint64)
        starts = ragged.lengths_to_offsets(words.lengths)[:-1]
        for length in _NGRAM_LETTERS:
            counts = np.maximum(words.lengths - length + 1, 0)
            feature_groups.append(
                (
                    window_hashes(codes, length)[ragged.concat_ranges(starts, counts)],
                    counts,
                )
            )
        for group_index, (hashes, counts) in enumerate(feature_groups):
            yield (hashes.view(np.int64) + group_index) & (
                len(self.weights) - 1
            ), counts

    def emissions(self, words: Words) -> np.ndarray:
        """Return each word's log potential for each language."""
        feature_groups = self.features(words)
        return sum(
            ragged.segment_sums(
                self.weights.take(rows, axis=0), ragged.lengths_to_offsets(counts)
            )
            for rows, counts in feature_groups
        )

    def label(self, texts: list[str]) -> dict[str, np.ndarray | pa.Array]:
        """Predict the columns that `identify_languages` adds for a batch of texts."""
        words = _tokenize(texts)
        unique_words, inverse_indices = words.distinct()
        posteriors, _ = forward_backward(
            self.emissions(unique_words)[inverse_indices],
            words.counts,
            self.transitions,
        )
        mean_posteriors = (
            ragged.segment_sums(posteriors, words.offsets)
            / np.maximum(words.counts, 1)[:, None]
        )
        language_names = np.array([*self.languages, UNDETERMINED], object)
        has_letter = np.logical_or.reduceat(
            (words.characters.classes & LETTER) > 0, words.characters.offsets[:-1]
        )
        return {
            "lang_pred": language_names[
                np.where(has_letter, mean_posteriors.argmax(axis=1), -1)
            ],
            "score": np.minimum(mean_posteriors.max(axis=1), 1) * has_letter,
            "spans": _build_spans(words, posteriors.argmax(axis=1), language_names),
        }


@releases_scratch
def fit_languages(
    docs: DataFrame,
    docs_per_language: int = 1000,
    passage_characters: int = 600,
    lexicon_words: int = 1000,
    max_languages: int = 256,
    seed: int = 0,
) -> LanguageModel | None:
    """Fit a model on rows with a `lang` and at least one letter in `text`. Return None if there are none.

    The lexicon holds the top `lexicon_words` words per language, counted over the full text of all such
    rows. The weights are fitted on a seeded sample keyed by `doc_id` and text: one passage of
    `passage_characters` characters from each of up to `docs_per_language` documents per language. The
    model is broadcast and takes about 1 MB per language, so more than `max_languages` distinct labels
    raise a `ValueError`.
    """
    labelled_docs = docs.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    doc_counts = materialize(labelled_docs.groupBy("lang").count())
    if (n_languages := doc_counts.count()) > max_languages:
        raise ValueError(
            f"the labels name {n_languages} languages, but max_languages is {max_languages}"
        )
    passages = _sample_passages(
        labelled_docs, doc_counts, docs_per_language, passage_characters, seed
    )
    if not passages:
        return None
    languages = tuple(sorted({lang for lang, _ in passages}))
    weights = np.zeros((1 << _FEATURE_BITS, len(languages)), np.float32)
    model = LanguageModel(
        languages,
        *_build_lexicon(labelled_docs, lexicon_words),
        weights,
        np.zeros((len(languages),) * 2),
    )
    _train(model, passages, np.random.default_rng(seed))
    return model


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add each full text's primary language `lang_pred`, its expected fraction of words `score`, and `spans`.

    A span is a run of words in one `lang`, covering code points [`start`, `end`). Ties go to the language
    whose name sorts first. Null texts and texts without letters are labelled `und` with score 0, as are
    all texts if `model` is None.
    """
    if model is None:
        return with_struct_fields(
            docs,
            struct(lit(UNDETERMINED), lit(0.0), array()).cast(
                f"struct<{_RESULT_SCHEMA}>"
            ),
        )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_struct_fields(
        docs,
        map_texts(
            lambda texts: broadcast_model.value.label(texts),
            _RESULT_SCHEMA,
            _CHUNK_BYTES,
        ),
    )


def _tokenize(texts: list[str]) -> Words:
    return Characters.of(texts).lowered().words(LETTER | MARK)


def _sample_passages(
    labelled_docs: DataFrame,
    doc_counts: DataFrame,
    sample_size: int,
    passage_length: int,
    seed: int,
) -> list[tuple[str, str]]:
    """Return (language, random passage) for the `sample_size` documents per language with the lowest sample keys.

    Keys far above the expected cutoff are filtered out first, so the ranking cost does not grow with the corpus.
    """
    bounds = doc_counts.select(
        "lang", sample_key_upper_bound(sample_size, col("count")).alias("highest")
    )
    start = (
        pmod("draw", greatest(F.length("text") - passage_length + 1, lit(1))).cast(
            "int"
        )
        + 1
    )
    candidates = (
        labelled_docs.select("lang", "text", seeded_sample_key(seed).alias("draw"))
        .join(broadcast(bounds), "lang")
        .filter(col("draw") <= col("highest"))
        .select(
            "lang", substring("text", start, passage_length).alias("passage"), "draw"
        )
    )
    return sorted(
        top_k_per_group(candidates, ["lang"], ["draw"], sample_size, "rank")
        .select("lang", "passage")
        .collect()
    )


def _build_lexicon(
    labelled_docs: DataFrame, words_per_language: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of each language's most frequent words, and a hash of each word's language set."""
    word = explode(regexp_extract_all("text", lit(r"[\p{L}\p{Mn}\p{Mc}]+"), 0))
    cased_counts = (
        labelled_docs.select("lang", word.alias("word")).groupBy("lang", "word").count()
    )
    word_counts = cased_counts.groupBy("lang", lower("word").alias("word")).agg(
        F.sum("count").alias("count")
    )
    # Use a salted, two-stage top-k so that no single task receives the top words of every partition.
    top_words = word_counts.withColumn("heat", spark_partition_id() % _HEATS)
    for group_cols in (["lang", "heat"], ["lang"]):
        top_words = top_k_per_group(
            top_words, group_cols, [desc("count"), "word"], words_per_language, "rank"
        )
    entries = (
        top_words.groupBy("word")
        .agg(xxhash64(sort_array(collect_list("lang"))).alias("feature"))
        .toArrow()
    )
    hashes = Characters.of(entries["word"].to_pylist()).whole().hashes
    return (
        np.sort(hashes),
        entries["feature"].to_numpy().view(np.uint64)[np.argsort(hashes)],
    )


def _train(
    model: LanguageModel, passages: list[tuple[str, str]], rng: np.random.Generator
) -> None:
    """Train the model in place with AdaGrad, maximizing the conditional likelihood of spliced sequences."""
    words = _tokenize([passage for _, passage in passages])
    labels = np.repeat(
        [model.languages.index(lang) for lang, _ in passages], words.counts
    )
    passage_ends = np.repeat(words.offsets[1:], words.counts)
    accumulators = [
        np.full_like(model.weights, 1e-2),
        np.full_like(model.transitions, 1e-2),
    ]
    words_per_step = _RUNS_PER_STEP * _LONGEST_RUN // 2
    for _ in range(
        max(_EPOCHS * len(labels) // words_per_step, _MIN_STEPS) if len(labels) else 0
    ):
        run_starts = rng.integers(len(labels), size=_RUNS_PER_STEP)
        run_lengths = np.minimum(
            rng.integers(1, _LONGEST_RUN + 1, _RUNS_PER_STEP),
            passage_ends[run_starts] - run_starts,
        )
        batch_indices = ragged.concat_ranges(run_starts, run_lengths)
        sequence_lengths = run_lengths.reshape(-1, _RUNS_PER_CHAIN).sum(axis=1)
        gradients = _compute_gradients(
            model, words.select(batch_indices), labels[batch_indices], sequence_lengths
        )
        for params, gradient, accumulator in zip(
            (model.weights, model.transitions), gradients, accumulators, strict=True
        ):
            accumulator += gradient**2
            params += _LEARNING_RATE * gradient / np.sqrt(accumulator)


def _compute_gradients(
    model: LanguageModel, words: Words, labels: np.ndarray, sequence_lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-likelihood gradients (observed minus expected counts) for features and transitions."""
    posteriors, expected_transitions = forward_backward(
        model.emissions(words), sequence_lengths, model.transitions
    )
    one_hot = np.eye(len(model.languages))[labels]
    residuals = (one_hot - posteriors).astype(np.float32)
    weight_gradient = np.zeros_like(model.weights)
    for (rows, counts), language in itertools.product(
        model.features(words), range(len(model.languages))
    ):
        np.add.at(
            weight_gradient[:, language],
            rows,
            np.repeat(residuals[:, language], counts),
        )
    transition_starts = ragged.concat_ranges(
        ragged.lengths_to_offsets(sequence_lengths)[:-1], sequence_lengths - 1
    )
    return (
        weight_gradient,
        one_hot[transition_starts].T @ one_hot[transition_starts + 1]
        - expected_transitions,
    )


def _build_spans(
    words: Words, labels: np.ndarray, language_names: np.ndarray
) -> pa.Array:
    run_keys = ragged.parent_indices(words.counts) * len(language_names) + labels
    first_indices = np.flatnonzero(np.diff(run_keys, prepend=-1))
    last_indices = np.flatnonzero(np.diff(run_keys, append=-1))
    starts = words.starts - np.repeat(words.characters.offsets[:-1], words.counts)
    fields = (
        starts[first_indices],
        (starts + words.lengths)[last_indices],
        pa.array(language_names[labels[first_indices]], pa.string()),
    )
    spans = pa.StructArray.from_arrays(fields, ["start", "end", "lang"])
    return ragged.to_list_array(spans, np.searchsorted(first_indices, words.offsets))
