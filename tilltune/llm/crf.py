"""Batched forward-backward algorithm for linear-chain CRFs."""

import itertools

import numpy as np

from tilltune.llm import ragged


def forward_backward(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-position label posteriors and expected transition counts.

    `emissions` has a row of log potentials for each position of each sequence, and `transitions` one
    for each previous label. Rows are packed in time-major order, longest sequence first, so that one
    matrix multiplication advances all sequences by one step.
    """
    length_order = np.argsort(-lengths, kind="stable")
    batch_sizes = np.searchsorted(
        -lengths[length_order], -np.arange(lengths.max(initial=0))
    )
    row_indices = ragged.lengths_to_offsets(lengths)[length_order][
        ragged.concat_ranges(0, batch_sizes)
    ] + ragged.parent_indices(batch_sizes)
    bounds = itertools.pairwise(
        itertools.pairwise(ragged.lengths_to_offsets(batch_sizes).tolist())
    )
    steps = [
        (slice(prev_start, prev_start + stop - start), slice(start, stop))
        for (prev_start, _), (start, stop) in bounds
    ]

    transition_potentials = np.exp(transitions - transitions.max())
    ones = np.ones((len(transitions), 1))
    potentials = np.exp(emissions - emissions.max(axis=1, keepdims=True))[
        row_indices
    ].astype(np.float64)
    forward = potentials / (potentials @ ones)
    for previous, current in steps:
        forward_message = forward[previous] @ transition_potentials
        potentials[current] /= (forward_message * potentials[current]) @ ones
        np.multiply(forward_message, potentials[current], out=forward[current])

    backward = np.ones_like(forward)
    transition_stats = np.zeros_like(transition_potentials)
    for previous, current in reversed(steps):
        backward_message = potentials[current] * backward[current]
        backward[previous] = backward_message @ transition_potentials.T
        transition_stats += forward[previous].T @ backward_message

    posteriors = np.empty_like(forward)
    posteriors[row_indices] = forward * backward
    return posteriors, transition_stats * transition_potentials
