"""An interpolated Kneser-Ney language model over token IDs.

Each n-gram is packed into one integer, using `TOKEN_BITS` bits per token with the last token in the lowest bits.
"""

from dataclasses import dataclass

import numpy as np

from tilltune.llm import ragged

ORDER = 3
TOKEN_BITS = 20
_DISCOUNT = 0.75


def ngrams(tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the packed n-gram ending at each token. Each sequence is left-padded with token 0."""
    offsets = ragged.lengths_to_offsets(lengths + ORDER - 1)
    padded = np.zeros(offsets[-1], np.int64)
    positions = ragged.concat_ranges(offsets[:-1] + ORDER - 1, lengths)
    padded[positions] = tokens
    return sum(padded[positions - lag] << (lag * TOKEN_BITS) for lag in range(ORDER))


def ngram_suffixes(grams: np.ndarray, length: int) -> np.ndarray:
    """Return the last `length` tokens of each packed n-gram."""
    return grams & ((1 << (length * TOKEN_BITS)) - 1)


@dataclass(frozen=True)
class _NgramTable:
    """Discounted probabilities of the observed n-grams of one order, and the backoff weight of each history."""

    grams: np.ndarray
    probabilities: np.ndarray
    histories: np.ndarray
    leftovers: np.ndarray


@dataclass(frozen=True)
class KneserNey:
    """One n-gram table per order, starting with unigrams, and the `base` distribution that unigrams back off to."""

    orders: tuple[_NgramTable, ...]
    base: np.ndarray

    @classmethod
    def estimate(
        cls, grams: np.ndarray, counts: np.ndarray, base: np.ndarray
    ) -> "KneserNey":
        """Estimate the model from sorted, distinct n-grams. Lower orders use continuation counts."""
        tables = []
        for length in range(ORDER, 0, -1):
            histories, history_indices, n_successors = np.unique(
                grams >> TOKEN_BITS, return_inverse=True, return_counts=True
            )
            totals = np.bincount(history_indices, counts)
            discounted_probs = (counts - _DISCOUNT) / totals[history_indices]
            tables.append(
                _NgramTable(
                    grams,
                    discounted_probs,
                    histories,
                    _DISCOUNT * n_successors / totals,
                )
            )
            grams, counts = np.unique(
                ngram_suffixes(grams, length - 1), return_counts=True
            )
        return cls(tuple(reversed(tables)), base)

    def probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Return the conditional probability of each n-gram's last token given its history."""
        probs = self.base[ngram_suffixes(grams, 1)]
        for length, table in enumerate(self.orders, 1):
            suffixes = ngram_suffixes(grams, length)
            backoff_weights = np.append(table.leftovers, 1)[
                ragged.find_indices(table.histories, suffixes >> TOKEN_BITS)
            ]
            probs = (
                np.append(table.probabilities, 0)[
                    ragged.find_indices(table.grams, suffixes)
                ]
                + backoff_weights * probs
            )
        return probs
