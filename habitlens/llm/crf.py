"""A linear-chain conditional random field over categorical token features (Lafferty, McCallum and Pereira, 2001).

Sequences are concatenated into flat arrays and processed as a batch, one timestep at a time.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)

_FORBIDDEN_SCORE = -1e4


class SequenceBatch(NamedTuple):
    """A batch of token sequences. Each sequence has an implicit ``OUTSIDE`` token before and after it."""

    features: list[np.ndarray]
    may_continue: np.ndarray
    offsets: np.ndarray


class Crf(NamedTuple):
    """CRF parameters: a (value, tag) weight matrix per feature, and a tag transition matrix."""

    weights: list[np.ndarray]
    transitions: np.ndarray

    def emissions(self, chain: SequenceBatch) -> np.ndarray:
        """Return emission scores per token and tag. ``INSIDE`` is allowed only where ``may_continue`` is true."""
        scores = np.zeros((len(chain.may_continue), len(TAGS)), np.float32)
        for feature_weights, values in zip(self.weights, chain.features):
            scores += feature_weights.take(values, axis=0)
        scores[~chain.may_continue, INSIDE] = _FORBIDDEN_SCORE
        return scores

    def decode(self, chain: SequenceBatch) -> np.ndarray:
        """Return the most likely tags for all sequences.

        If a token's ``OUTSIDE`` score leads by more than any adjacent transitions could offset, it is ``OUTSIDE`` on
        every optimal path. Pruning these tokens splits the sequences into short segments for Viterbi decoding.
        """
        scores = self.emissions(chain)
        transitions = self.transitions
        gain = (
            transitions[:, :, None]
            + transitions
            - (transitions[:, OUTSIDE, None, None] + transitions[OUTSIDE])
        )
        max_gain = np.array(
            [gain[:, :, :INSIDE].max(axis=(0, 2)), gain.max(axis=(0, 2))], np.float32
        )
        upper_bounds = scores + max_gain.take(
            np.roll(chain.may_continue, -1).view(np.uint8), axis=0
        )
        candidates = np.flatnonzero(
            np.maximum(upper_bounds[:, BEGIN], upper_bounds[:, INSIDE])
            >= scores[:, OUTSIDE]
        )

        starts = np.flatnonzero(
            (np.diff(candidates, prepend=-2) > 1) | np.isin(candidates, chain.offsets)
        )
        tags = np.full(len(scores), OUTSIDE, np.uint8)
        tags[candidates] = viterbi(
            scores[candidates], transitions, np.append(starts, len(candidates))
        )
        return tags


def _indices_by_timestep(offsets: np.ndarray) -> list[np.ndarray]:
    """Group token indices by timestep: the first token of every sequence, then the second, and so on."""
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths, kind="stable")
    starts = offsets[longest_first]
    n_active = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=1))
    )
    return [starts[:n] + timestep for timestep, n in enumerate(n_active)]


def viterbi(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the highest-scoring tag path for each sequence. Sequences must be non-empty."""
    first, *remaining = _indices_by_timestep(offsets)
    best_scores = scores.astype(float)
    backpointers = np.zeros(scores.shape, np.uint8)
    best_scores[first] += transitions[OUTSIDE]
    for indices in remaining:
        path_scores = best_scores[indices - 1, :, None] + transitions
        backpointers[indices] = path_scores.argmax(axis=1)
        best_scores[indices] += path_scores.max(axis=1)

    tags = np.zeros(len(scores), np.uint8)
    last_indices = offsets[1:] - 1
    tags[last_indices] = (best_scores[last_indices] + transitions[:, OUTSIDE]).argmax(
        axis=1
    )
    for indices in reversed(remaining):
        tags[indices - 1] = backpointers[indices, tags[indices]]
    return tags


def fit_crf(
    chain: SequenceBatch,
    tags: np.ndarray,
    cardinalities: Sequence[int],
    n_steps: int = 60,
    l2_penalty: float = 0.1,
) -> Crf:
    """Maximise the L2-regularised likelihood of ``tags`` with AdaGrad. Feature i is below ``cardinalities[i]``."""
    offsets = np.unique(chain.offsets)
    timestep_indices = _indices_by_timestep(offsets)
    last_indices = offsets[1:] - 1
    previous_tags = np.roll(tags, 1)
    previous_tags[offsets[:-1]] = OUTSIDE
    observed_tags = np.eye(len(TAGS))[tags]
    observed_trans = np.zeros((len(TAGS), len(TAGS)))
    np.add.at(observed_trans, (previous_tags, tags), 1)
    np.add.at(observed_trans, (tags[last_indices], OUTSIDE), 1)

    crf = Crf(
        [np.zeros((n, len(TAGS)), np.float32) for n in cardinalities],
        np.zeros_like(observed_trans),
    )
    params = [*crf.weights, crf.transitions]
    sq_grad_sums = [np.ones(param.shape) for param in params]
    # Initialise from the tag frequencies so that large early gradients do not shrink all later AdaGrad updates.
    crf.weights[0][:] = np.log(observed_tags.sum(axis=0) + 1) - np.log(len(tags) + 1)
    for _ in range(n_steps):
        expected_tags, expected_trans = _forward_backward(
            crf.emissions(chain), crf.transitions, timestep_indices, last_indices
        )
        residuals = np.ascontiguousarray((observed_tags - expected_tags).T)
        grads = [
            np.column_stack(
                [np.bincount(values, residual, n) for residual in residuals]
            )
            for values, n in zip(chain.features, cardinalities)
        ]
        for param, sq_grad_sum, grad in zip(
            params, sq_grad_sums, [*grads, observed_trans - expected_trans]
        ):
            grad = grad - l2_penalty * param
            sq_grad_sum += grad**2
            param += 0.5 * grad / np.sqrt(sq_grad_sum)
    return crf


def _forward_backward(
    scores: np.ndarray,
    transitions: np.ndarray,
    timestep_indices: list[np.ndarray],
    last_indices: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-token tag marginals and expected transition counts, using the forward-backward algorithm."""
    emit = np.exp((scores - scores.max(axis=1, keepdims=True)).astype(float))
    trans = np.exp(transitions)
    prev_forward = np.zeros_like(emit)
    forward = np.empty_like(emit)
    backward = np.empty_like(emit)
    prev_forward[timestep_indices[0], OUTSIDE] = 1
    for timestep, indices in enumerate(timestep_indices):
        if timestep:
            prev_forward[indices] = forward[indices - 1]
        forward[indices] = _normalise_rows(
            prev_forward[indices] @ trans * emit[indices]
        )
    backward[last_indices] = trans[:, OUTSIDE]
    for indices in reversed(timestep_indices[1:]):
        backward[indices - 1] = _normalise_rows(
            (emit[indices] * backward[indices]) @ trans.T
        )

    weighted_backward = emit * backward
    joint = prev_forward @ trans * weighted_backward
    normaliser = joint.sum(axis=1, keepdims=True)
    transition_counts = prev_forward.T @ (weighted_backward / normaliser) * trans
    transition_counts[:, OUTSIDE] += (
        joint[last_indices] / normaliser[last_indices]
    ).sum(axis=0)
    return joint / normaliser, transition_counts


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
