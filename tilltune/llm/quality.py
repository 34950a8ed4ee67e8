"""Quality filtering: text statistics, two hard rules, and an isolation forest for anomalies the rules miss.

The forest is trained on a bounded sample of good documents. Its threshold is chosen to minimise
classification errors on the labelled documents. Texts are processed in place and never shuffled.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, floor, lit, struct, xxhash64

from tilltune.llm import ragged
from tilltune.llm.frames import (
    get_consistent_labels,
    take_bottom_k_sample,
    unnest_columns,
    with_struct_fields,
    nest_columns,
)
from tilltune.llm.isolation_forest import IsolationForest
from tilltune.llm.words import (
    DIGIT,
    LETTER,
    MARK,
    UPPER,
    VISIBLE,
    Characters,
    Words,
    map_texts,
    window_hashes,
)
from tilltune.sources.scratch import materialize, releases_scratch

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "#*$%&|<>"
STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_letters",
    "n_capitals",
    "n_digits",
    "n_plain_words",
)
# Anomaly score at or above which a document is rejected when no threshold can be tuned from labels.
DEFAULT_THRESHOLD = 0.75
_STATISTICS_SCHEMA = ", ".join(f"{name} long" for name in STATISTICS)
_REPEAT_WINDOW = 3
_SCORE_BINS = 1000
_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class QualityModel:
    """An isolation forest (None if there was too little training data) and its rejection threshold."""

    forest: IsolationForest | None
    threshold: float = DEFAULT_THRESHOLD

    def anomaly(self, counts: Mapping) -> np.ndarray:
        """Return each document's anomaly score from the `STATISTICS` columns, or 0 if there is no forest."""
        features = _compute_ratio_features(counts)
        batches = np.array_split(features, len(features) // _ROWS_PER_BATCH + 1)
        return (
            np.concatenate([self.forest.anomaly(batch) for batch in batches])
            if self.forest
            else np.zeros(len(features))
        )


def add_quality_statistics(docs: DataFrame) -> DataFrame:
    """Add the `STATISTICS` columns, computed over each full text. All are 0 for a null or empty text.

    Words are split on ASCII whitespace, and `word_chars` counts their code points. `n_dup_lines` counts
    non-blank lines that duplicate an earlier line, `n_repeat_words` counts words in any repeated
    trigram, and `n_plain_words` counts words that contain only letters.
    """
    return with_struct_fields(docs, map_texts(_compute_statistics, _STATISTICS_SCHEMA))


def materialize_statistics(docs: DataFrame) -> DataFrame:
    """Materialise `doc_id` and the `add_quality_statistics` columns so that the texts are read only once."""
    return materialize(add_quality_statistics(docs).select("doc_id", *STATISTICS))


@releases_scratch
def fit_quality(
    statistics: DataFrame,
    labels: DataFrame,
    trees: int = 200,
    rows_per_tree: int = 256,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on the output of `materialize_statistics` and the `quality` column of `labels` (1 is good).

    The forest is trained on a seeded sample of at most `trees * rows_per_tree` good documents that pass
    the hard rules. With fewer than two, it falls back to any passing documents and the default threshold.
    """
    passing = statistics.select("doc_id", *STATISTICS).filter(~_fails_rules())
    labelled = materialize(
        passing.join(get_consistent_labels(labels, "quality"), "doc_id")
    )

    def fit_forest(df: DataFrame) -> IsolationForest | None:
        sample = take_bottom_k_sample(
            df, xxhash64(lit(seed), "doc_id", *STATISTICS), trees * rows_per_tree
        )
        features = _compute_ratio_features(sample.toArrow())
        return (
            IsolationForest.grow(features, trees, rows_per_tree, seed)
            if len(features) > 1
            else None
        )

    forest = fit_forest(labelled.filter(col("label") == 1))
    return (
        QualityModel(forest, _find_best_threshold(labelled, forest))
        if forest
        else QualityModel(fit_forest(passing))
    )


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Add `base_failed` (fails a hard rule), the `anomaly` score, and `kept` (passes both the rules and the model)."""
    scored = statistics.withColumns(
        {"base_failed": _fails_rules(), "anomaly": _anomaly_score(model)}
    )
    return scored.withColumn("kept", _passes_quality_filter(model))


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the rows that pass the rules and the model, unchanged. Null and empty texts are dropped as too short."""

    def count_and_score(texts: list[str]) -> dict:
        counts = _compute_statistics(texts)
        return counts | {"anomaly": model.anomaly(counts)}

    scored = with_struct_fields(
        nest_columns(docs, text=col("text")),
        map_texts(count_and_score, f"{_STATISTICS_SCHEMA}, anomaly double"),
    )
    return unnest_columns(scored.filter(_passes_quality_filter(model)))


def _fails_rules() -> Column:
    return (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )


def _passes_quality_filter(model: QualityModel) -> Column:
    return ~_fails_rules() & (col("anomaly") < model.threshold)


def _compute_ratio_features(counts: Mapping) -> np.ndarray:
    """Build the feature matrix. All features are ratios, so length alone does not make a document an outlier."""
    columns = {name: np.asarray(counts[name]) for name in STATISTICS}
    columns["punctuation"] = (
        columns["word_chars"] - columns["n_letters"] - columns["n_digits"]
    )
    ratios = {
        "n_words": (
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "n_plain_words",
        ),
        "word_chars": ("n_symbols", "n_capitals", "n_digits", "punctuation"),
    }
    return np.stack(
        [
            columns[numerator] / np.maximum(columns[denominator], 1)
            for denominator in ratios
            for numerator in ratios[denominator]
        ],
        axis=1,
    )


def _anomaly_score(model: QualityModel) -> Column:
    @arrow_udf("double")
    def score_batch(counts: pa.Array) -> pa.Array:
        return pa.array(model.anomaly(pa.RecordBatch.from_struct_array(counts)))

    return score_batch(struct(*STATISTICS))


def _find_best_threshold(labelled: DataFrame, forest: IsolationForest) -> float:
    """Return the threshold with the fewest errors on a score histogram of all labelled rows. Ties take the middle one."""
    histogram = np.zeros((2, _SCORE_BINS + 1), np.int64)
    binned = labelled.select(
        "label", floor(_anomaly_score(QualityModel(forest)) * _SCORE_BINS).alias("bin")
    )
    for label, bin_index, count in binned.groupBy("label", "bin").count().collect():
        histogram[label, bin_index] = count
    cumulative_bad = ragged.lengths_to_offsets(histogram[0])
    cumulative_good = ragged.lengths_to_offsets(histogram[1])
    errors = cumulative_bad + cumulative_good[-1] - cumulative_good
    best_bins = np.flatnonzero(errors == errors.min())
    return float(best_bins[len(best_bins) // 2] / _SCORE_BINS)


def _compute_statistics(texts: list[str]) -> dict[str, np.ndarray | list[int]]:
    characters = Characters.of(texts)
    words = characters.words(VISIBLE)
    char_classes = characters.classes

    def count_per_document(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), characters.offsets))

    word_chars = ragged.segment_sums(words.lengths, words.offsets)
    is_non_letter = (char_classes & (VISIBLE | LETTER | MARK)) == VISIBLE
    is_alphabetic = np.ones(len(words.starts), bool)
    is_alphabetic[
        np.searchsorted(words.starts, np.flatnonzero(is_non_letter), "right") - 1
    ] = False
    return {
        "n_words": words.counts,
        "word_chars": word_chars,
        "n_symbols": count_per_document(
            np.isin(
                characters.codes,
                np.array(list(SYMBOLS.encode()), np.uint32),
                kind="sort",
            )
        ),
        "n_dup_lines": [_count_duplicate_lines(text) for text in texts],
        "n_repeat_words": _count_repeated_words(words),
        "n_letters": word_chars - count_per_document(is_non_letter),
        "n_capitals": count_per_document((char_classes & UPPER) > 0),
        "n_digits": count_per_document((char_classes & DIGIT) > 0),
        "n_plain_words": ragged.segment_sums(is_alphabetic, words.offsets, np.int64),
    }


def _count_duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    ngram_counts = np.maximum(words.counts - _REPEAT_WINDOW + 1, 0)
    ngram_starts = ragged.concat_ranges(words.offsets[:-1], ngram_counts)
    keys = window_hashes(words.hashes, _REPEAT_WINDOW)[
        ngram_starts
    ] + ragged.parent_indices(ngram_counts).astype(np.uint64)
    ngram_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
    repeated_starts = ngram_starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    in_repeated_ngram = np.zeros(len(words.starts), bool)
    in_repeated_ngram[repeated_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return ragged.segment_sums(in_repeated_ngram, words.offsets, np.int64)
