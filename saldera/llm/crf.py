"""Inference in a linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001)."""

from typing import NamedTuple

import numpy as np

from saldera.llm.arrays import lengths_to_offsets, invert_permutation, concat_ranges


class Posterior(NamedTuple):
    """Posterior label statistics for a batch of sequences."""

    marginals: np.ndarray
    """Marginal probability of each label for each element."""
    transitions: np.ndarray
    """Expected transition count for each ordered pair of labels."""
    log_partition: float
    """Log partition function, summed over all sequences."""


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> Posterior:
    """Compute the exact posterior for concatenated sequences from per-element label ``scores``.

    Sequences are processed as one batch, packed in time-major order with the longest first, so the active sequences at
    each step form a contiguous slice. Messages are rescaled at every step to prevent underflow at any sequence length.
    """
    steps = concat_ranges(0, lengths)
    sizes = np.bincount(steps)
    offsets = lengths_to_offsets(sizes)
    packed_idx = offsets[steps] + np.repeat(
        invert_permutation(np.argsort(-lengths, kind="stable")), lengths
    )
    step_slices = [
        slice(start, start + size)
        for start, size in zip(offsets.tolist(), sizes.tolist(), strict=False)
    ]

    max_scores = scores.max(axis=1, keepdims=True)
    exp_transitions = np.exp(transitions)
    emissions = np.empty(scores.shape)
    emissions[packed_idx] = np.exp(scores - max_scores)
    forward = emissions.copy()
    scales = np.empty((len(scores), 1))
    ones = np.ones((len(exp_transitions), 1))
    prev_alpha = None
    for step in step_slices:
        alpha = forward[step]
        if prev_alpha is not None:
            alpha *= prev_alpha[: len(alpha)].dot(exp_transitions)
        alpha /= np.dot(alpha, ones, out=scales[step])
        prev_alpha = alpha

    emissions /= scales
    backward = np.ones(scores.shape)
    for step, prev_step in zip(step_slices[:0:-1], step_slices[-2::-1], strict=True):
        weighted_beta = emissions[step]
        weighted_beta *= backward[step]
        np.dot(
            weighted_beta,
            exp_transitions.T,
            out=backward[prev_step.start : prev_step.start + len(weighted_beta)],
        )

    successors = np.flatnonzero(steps)
    expected_counts = exp_transitions * (
        forward[packed_idx[successors - 1]].T @ emissions[packed_idx[successors]]
    )
    forward *= backward
    return Posterior(
        forward[packed_idx],
        expected_counts,
        float(np.log(scales).sum() + max_scores.sum(dtype=np.float64)),
    )
