"""Word shingling, MinHash signatures and Bayesian pruning of candidate pairs.

Pruning uses BayesLSH-Lite (Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for
Fast Similarity Search", 2012) with a uniform prior.
"""

import math
from collections.abc import Iterator
from functools import cache

import numpy as np

from tilltune.llm import ragged
from tilltune.llm.words import VISIBLE, Characters, splitmix64, window_hashes

# A signature has 128 16-bit values, four per 8-byte band. LSH misses about 1 in 20 million pairs at similarity 0.8.
HASHES, BANDS, BAND_BYTES = 128, 32, 8
_STEPS = 8
_PAIRS_PER_BATCH = 1 << 17
_MATRIX_CELLS = 1 << 22


def hash_shingles(texts: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all lowercased `width`-word shingles and the per-text offsets into them.

    A text with fewer than `width` words produces a single shingle.
    """
    words = Characters.of(texts).lowered().words(VISIBLE)
    offsets = ragged.lengths_to_offsets(words.counts + width)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[ragged.concat_ranges(offsets[:-1], words.counts)] = words.hashes
    counts = np.maximum(words.counts - width + 1, 1)
    return window_hashes(padded, width)[
        ragged.concat_ranges(offsets[:-1], counts)
    ], ragged.lengths_to_offsets(counts)


def compute_signatures(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute each set's MinHash signature: the low bits of its minimum under each of `HASHES` permutations."""
    elements = hashes.astype(np.uint32) | np.uint32(1)
    multipliers = splitmix64(np.arange(HASHES)).astype(np.uint32) | np.uint32(1)
    min_hashes = [
        np.minimum.reduceat(elements * multiplier, offsets[:-1])
        for multiplier in multipliers
    ]
    return (np.stack(min_hashes, axis=1) >> 1).astype(np.uint16)


def probability_above_threshold(
    n_matches: int, n_compared: int, threshold: float
) -> float:
    """Return the posterior probability that the similarity is at least `threshold` (a beta distribution tail)."""
    trials = n_compared + 1
    return sum(
        math.comb(trials, k) * threshold**k * (1 - threshold) ** (trials - k)
        for k in range(n_matches + 1)
    )


@cache
def minimum_matches(threshold: float, tolerance: float) -> list[int]:
    """Return the minimum number of matching hashes a pair needs at each comparison step to avoid being pruned."""
    return [
        next(
            (
                m
                for m in range(n_compared)
                if probability_above_threshold(m, n_compared, threshold) >= tolerance
            ),
            n_compared,
        )
        for n_compared in range(HASHES // _STEPS, HASHES + 1, HASHES // _STEPS)
    ]


def prune_candidate_pairs(
    signatures: np.ndarray,
    bands: np.ndarray,
    candidate_starts: np.ndarray,
    candidate_counts: np.ndarray,
    min_matches: list[int],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row index pairs that pass pruning.

    Row i is compared with the `candidate_counts[i]` rows starting at `candidate_starts[i]`, which collided
    with it in band `bands[i]`. Pairs that also collide in an earlier band are skipped to avoid duplicates.
    """
    signature_chunks = [
        np.ascontiguousarray(chunk) for chunk in np.split(signatures, _STEPS, axis=1)
    ]
    for rows in ragged.chunk_by_size(candidate_counts, _PAIRS_PER_BATCH):
        left = ragged.parent_indices(candidate_counts[rows]) + rows.start
        right = ragged.concat_ranges(candidate_starts[rows], candidate_counts[rows])
        matches = np.zeros(len(left), np.uint8)
        for values, step_bands, required_matches in zip(
            signature_chunks,
            np.split(np.arange(BANDS), _STEPS),
            min_matches,
            strict=True,
        ):
            matches_per_band = np.bitwise_count(
                (values.take(left, axis=0) == values.take(right, axis=0)).view(
                    np.uint32
                )
            )
            collision_bands = bands[left]
            keep_mask = np.ones(len(left), bool)
            for band, band_matches in zip(step_bands, matches_per_band.T, strict=True):
                matches += band_matches
                keep_mask &= (band_matches < HASHES // BANDS) | (
                    band >= collision_bands
                )
            keep_mask &= matches >= required_matches
            left = left[keep_mask]
            right = right[keep_mask]
            matches = matches[keep_mask]
        yield left, right


def compute_intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute exact pairwise intersection sizes as an incidence matrix product. Only off-diagonal entries are valid."""
    elements = np.concatenate(sets)
    rows = ragged.parent_indices(np.array([len(shingle_set) for shingle_set in sets]))
    order = np.argsort(elements)
    frequencies = np.unique_counts(elements).counts
    rows = rows[order][np.repeat(frequencies > 1, frequencies)]
    frequencies = frequencies[frequencies > 1]
    offsets = ragged.lengths_to_offsets(frequencies)
    chunk_size = max(_MATRIX_CELLS // len(sets), 1)
    intersection_sizes = np.zeros((len(sets), len(sets)), np.int32)
    for start in range(0, len(frequencies), chunk_size):
        chunk_frequencies = frequencies[start : start + chunk_size]
        incidence = np.zeros((len(sets), len(chunk_frequencies)), np.float32)
        incidence[
            rows[offsets[start] : offsets[start + len(chunk_frequencies)]],
            ragged.parent_indices(chunk_frequencies),
        ] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int32)
    return intersection_sizes
