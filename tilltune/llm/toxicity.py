"""Toxicity classification using two Kneser-Ney trigram models, trained on toxic and non-toxic text.

A text's `evidence` is its per-word log-likelihood ratio. Both models back off to the same pooled
counts, so a term unseen in one class still has a small non-zero probability in that class.

A few percent of the words can make a text toxic, and that signal would be lost among random differences
in the classes' other words or language mix. The vocabulary is therefore limited to terms that are
significantly more frequent in toxic text, matched in order: a word's stem, the word itself, then its
bigram with the previous word. All other words map to one out-of-vocabulary (OOV) token, within which
both classes are assumed to have the same word distribution.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from tilltune.llm import ragged
from tilltune.llm.frames import (
    BROADCAST_ROWS,
    get_consistent_labels,
    take_bottom_k_sample,
    unnest_columns,
    with_struct_fields,
    nest_columns,
)
from tilltune.llm.jaccard import drop_near_duplicates
from tilltune.llm.kneser_ney import TOKEN_BITS, KneserNey, ngram_suffixes, ngrams
from tilltune.llm.tasks import prepare_executors
from tilltune.llm.words import (
    DIGIT,
    LETTER,
    MARK,
    Characters,
    Words,
    map_texts,
    splitmix64,
    iter_text_chunks,
)
from tilltune.sources.scratch import materialize, releases_scratch

THRESHOLD = 0.7
# Limits set by the token ID range and safe broadcast size. Larger models are rejected, never pruned.
MAX_TERMS = (1 << TOKEN_BITS) - 1
MAX_NGRAMS = 4_000_000
_STEM_LETTERS = 5
_MIN_USES = 3
_MIN_RATE_RATIO = 4
# Weight of the uncalibrated evidence in the score. Breaks ties where the calibration curve is flat.
_TILT = 0.01
_COUNT_CHUNK_BYTES = 1 << 21


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted toxic term hashes (`telling`), both language models, and the evidence calibration `curve`."""

    telling: np.ndarray
    ordinary: KneserNey
    toxic: KneserNey
    curve: tuple[tuple[float, float], ...] = ((0.0, 0.0),)

    def judge(self, texts: list[str]) -> dict[str, np.ndarray]:
        """Return the `evidence` and `score` of each text."""
        token_ngrams, counts = _build_token_ngrams(texts, self.telling)
        encoded = pa.array(token_ngrams).dictionary_encode()
        distinct_ngrams = encoded.dictionary.to_numpy()
        log_ratios = np.log(self.toxic.probabilities(distinct_ngrams)) - np.log(
            self.ordinary.probabilities(distinct_ngrams)
        )
        evidence = ragged.segment_sums(
            log_ratios[encoded.indices.to_numpy()], ragged.lengths_to_offsets(counts)
        ) / np.maximum(counts, 1)
        calibrated = np.interp(evidence, *np.transpose(self.curve))
        uncalibrated = (1 + np.tanh(evidence)) / 2
        return {
            "evidence": evidence,
            "score": (calibrated + _TILT * (uncalibrated - calibrated)) * (counts > 0),
        }


class _CalibrationStep(NamedTuple):
    lowest: float
    highest: float
    toxic: int
    documents: int


@releases_scratch
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    docs_per_class: int = 100_000,
    tested_at_once: int = 1_000_000,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a toxicity model on the texts labelled 0 or 1 in `labels.toxic`.

    Each language model is fitted on a seeded sample of at most `docs_per_class` IDs. Calibration
    uses all labelled texts, because the sample does not preserve class proportions.

    Null labels, null IDs and IDs with conflicting labels are ignored. If a class has no examples, or no
    term discriminates between the classes, the model classifies nothing as toxic.

    All n-grams in the sample are counted. A term is tested if it follows three distinct words in toxic
    text, or occurs in three toxic texts that are not near-duplicates. Each pass tests about
    `tested_at_once` terms, which bounds memory without affecting the result. Raises `ValueError` if the
    sample yields more than `MAX_TERMS` toxic terms or `MAX_NGRAMS` n-grams.
    """
    prepare_executors(docs.sparkSession)
    consistent_labels = materialize(get_consistent_labels(labels, "toxic"))
    sample_key = xxhash64(lit(seed), "doc_id")
    non_toxic, toxic = (
        take_bottom_k_sample(
            consistent_labels.filter(col("label") == label), sample_key, docs_per_class
        )
        for label in (0, 1)
    )
    sample = materialize(
        docs.select("doc_id", "text").join(broadcast(non_toxic.union(toxic)), "doc_id")
    )

    toxic_terms = _select_toxic_terms(sample, tested_at_once)
    _check_size(len(toxic_terms), MAX_TERMS, "telling expressions")
    ngram_counts = materialize(
        _count_values_by_label(
            sample, lambda texts: _build_token_ngrams(texts, toxic_terms)[0]
        )
    )
    _check_size(ngram_counts.count(), MAX_NGRAMS, "n-grams")
    counts_table = ngram_counts.toArrow().sort_by("value")
    label, ngram, count = (
        counts_table[name].to_numpy() for name in ("label", "value", "count")
    )
    pooled_counts = (
        np.bincount(ngram_suffixes(ngram, 1), count, len(toxic_terms) + 1) + 1
    )
    models = (
        KneserNey.estimate(
            ngram[label == class_label],
            count[label == class_label],
            pooled_counts / pooled_counts.sum(),
        )
        for class_label in (0, 1)
    )
    model = ToxicityModel(toxic_terms, *models)
    return (
        _calibrate_model(model, docs, consistent_labels) if len(toxic_terms) else model
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `evidence` and a `score` in [0, 1], computed over the full text. Nulls and texts without words score 0."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_struct_fields(
        docs,
        map_texts(
            lambda texts: broadcast_model.value.judge(texts),
            "evidence double, score double",
        ),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, with their columns unchanged."""
    return unnest_columns(
        score_toxicity(nest_columns(docs, text=col("text")), model).filter(
            col("score") < threshold
        )
    )


def _check_size(size: int, limit: int, description: str) -> None:
    if size > limit:
        raise ValueError(
            f"the sample gives {size} {description}, but a model holds {limit}; lower docs_per_class"
        )


def _tokenize(texts: list[str]) -> Words:
    return Characters.of(texts).lowered().words(LETTER | MARK | DIGIT)


def _lag_values(values: np.ndarray, words: Words) -> np.ndarray:
    """Return the previous word's value for each word, or 0 at the start of a text."""
    shifted = np.roll(values, 1)
    shifted[words.offsets[:-1][words.counts > 0]] = 0
    return shifted


def _hash_terms(words: Words) -> np.ndarray:
    """Return three rows of hashes: each word, its stem, and its bigram with the previous word."""
    distinct_words, inverse_indices = words.distinct()
    stems = replace(
        distinct_words, lengths=np.minimum(distinct_words.lengths, _STEM_LETTERS)
    )
    bigrams = splitmix64(_lag_values(words.hashes, words)) + words.hashes
    return np.stack(
        (words.hashes, splitmix64(stems.hashes)[inverse_indices], bigrams)
    ).view(np.int64)


def _build_token_ngrams(
    texts: list[str], toxic_terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token n-grams and the n-gram count per text. The OOV token is 0."""
    words = _tokenize(texts)
    word_idx, stem_idx, bigram_idx = (
        ragged.find_indices(toxic_terms, hashes) for hashes in _hash_terms(words)
    )
    unigram_idx = np.where(stem_idx >= 0, stem_idx, word_idx)
    term_idx = np.where(
        (unigram_idx >= 0) | _lag_values(unigram_idx >= 0, words),
        unigram_idx,
        bigram_idx,
    )
    return ngrams(term_idx + 1, words.counts), words.counts


def _count_values_by_label(
    sample: DataFrame, extract_values: Callable[[list[str]], np.ndarray]
) -> DataFrame:
    """Extract integer values from the texts and return their `count` per `label` and `value`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in (0, 1):
                for _, texts in iter_text_chunks(
                    batch["text"].filter(batch["label"].to_numpy() == label),
                    _COUNT_CHUNK_BYTES,
                ):
                    values, counts = np.unique(
                        extract_values(texts), return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "label": np.full(len(values), label),
                            "value": values,
                            "count": counts,
                        }
                    )

    partial_counts = sample.select("label", "text").mapInArrow(
        count_partition, "label long, value long, count long"
    )
    return partial_counts.groupBy("label", "value").agg(F.sum("count").alias("count"))


def _extract_term_contexts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in iter_text_chunks(batch["text"]):
            words = _tokenize(texts)
            previous_hashes = _lag_values(words.hashes.astype(np.int16), words)
            contexts = np.concatenate(
                (previous_hashes, previous_hashes, _lag_values(previous_hashes, words))
            )
            yield pa.record_batch(
                {"expression": _hash_terms(words).ravel(), "context": contexts}
            )


def _distinct_terms_per_text(texts: list[str]) -> np.ndarray:
    words = _tokenize(texts)
    return np.concatenate(
        [
            np.unique(text_terms)
            for text_terms in np.split(_hash_terms(words), words.offsets[1:-1], axis=1)
        ]
    )


def _select_toxic_terms(sample: DataFrame, terms_per_pass: int) -> np.ndarray:
    """Return the sorted hashes of terms that are far more frequent in toxic text, using a likelihood-ratio test.

    A term's toxic count is the greater of its Kneser-Ney continuation count (distinct preceding words)
    and its document frequency, which covers terms that only occur in a fixed sentence. Exact and near
    duplicates count as one text, so harmless words in a heavily duplicated text are not marked toxic.
    """
    toxic_docs = sample.filter(col("label") == 1)
    term_contexts = toxic_docs.select("text").mapInArrow(
        _extract_term_contexts, "expression long, context short"
    )
    context_counts = term_contexts.distinct().groupBy("expression").count()
    doc_frequencies = _count_values_by_label(
        drop_near_duplicates(toxic_docs), _distinct_terms_per_text
    ).select(col("value").alias("expression"), "count")
    term_counts = (
        context_counts.union(doc_frequencies)
        .groupBy("expression")
        .agg(F.max("count").alias("count"))
    )
    candidates = materialize(term_counts.filter(col("count") >= _MIN_USES))
    num_candidates = candidates.count()
    # Correct for multiple testing: allow about one false positive regardless of the number of candidates.
    threshold = math.log(num_candidates + 1)
    num_passes = math.ceil(num_candidates / terms_per_pass)
    buckets = (
        candidates.filter(pmod("expression", lit(num_passes)) == pass_idx)
        for pass_idx in range(num_passes)
    )
    return np.sort(
        np.concatenate(
            [
                np.empty(0, np.int64),
                *(
                    _filter_significant_terms(sample, bucket, threshold)
                    for bucket in buckets
                ),
            ]
        )
    )


def _filter_significant_terms(
    sample: DataFrame, candidates: DataFrame, threshold: float
) -> np.ndarray:
    """Return candidates that pass the log-likelihood ratio and rate ratio thresholds, scanning the sample once."""
    table = candidates.toArrow().sort_by("expression")
    terms = table["expression"].to_numpy()
    toxic_counts = table["count"].to_numpy()
    term_counts = _count_values_by_label(
        sample,
        lambda texts: ragged.find_indices(
            terms, np.sort(_hash_terms(_tokenize(texts)), axis=None)
        ),
    )
    label, term_idx, count = (
        column.to_numpy() for column in term_counts.toArrow().columns
    )
    occurrences = np.zeros((2, len(terms) + 1))
    occurrences[label, term_idx] = count
    non_toxic_counts = occurrences[0, :-1]
    class_totals = occurrences.sum(axis=1)
    if not class_totals.all():
        return terms[:0]
    observed = np.stack((non_toxic_counts, toxic_counts))
    expected = np.outer(
        class_totals / class_totals.sum(), non_toxic_counts + toxic_counts
    )
    log_likelihood_ratio = (observed * np.log(np.maximum(observed, 1) / expected)).sum(
        axis=0
    )
    return terms[
        (log_likelihood_ratio > threshold)
        & (
            toxic_counts / class_totals[1]
            >= _MIN_RATE_RATIO * non_toxic_counts / class_totals[0]
        )
    ]


def _calibrate_model(
    model: ToxicityModel, docs: DataFrame, consistent_labels: DataFrame
) -> ToxicityModel:
    """Calibrate evidence to the fraction of toxic documents by isotonic regression (pool adjacent violators).

    Evidence is long-tailed, so a few mislabelled texts would skew a logistic fit; the isotonic fit is robust to them.
    """
    texts = docs.select("doc_id", "text")
    # If the labels are too large to broadcast, join after scoring to avoid shuffling the text.
    if consistent_labels.count() <= BROADCAST_ROWS:
        scored = score_toxicity(
            texts.join(broadcast(consistent_labels), "doc_id"), model
        )
    else:
        scored = score_toxicity(texts, model).join(consistent_labels, "doc_id")
    binned = scored.groupBy(F.round("evidence", 3)).agg(F.sum("label"), F.count("*"))
    steps: list[_CalibrationStep] = []
    for evidence, toxic_count, doc_count in sorted(binned.collect()):
        step = _CalibrationStep(evidence, evidence, toxic_count, doc_count)
        while (
            steps
            and steps[-1].toxic * step.documents >= step.toxic * steps[-1].documents
        ):
            previous = steps.pop()
            step = _CalibrationStep(
                previous.lowest,
                evidence,
                previous.toxic + step.toxic,
                previous.documents + step.documents,
            )
        steps.append(step)
    curve = [
        (edge, step.toxic / step.documents)
        for step in steps
        for edge in (step.lowest, step.highest)
    ]
    return replace(model, curve=tuple(curve))
