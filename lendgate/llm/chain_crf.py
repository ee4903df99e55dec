"""A linear-chain conditional random field (CRF) with binary labels and indicator features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import repeat
from typing import NamedTuple

import numpy as np

TRAINING_STEPS = 80
L2_PENALTY = 1.0


class ChainItem(NamedTuple):
    """One position in a chain, with its features and whether it is tied to the previous position."""

    features: Sequence[str]
    is_tied: bool


@dataclass(frozen=True)
class ChainModel:
    """Feature weights for the True label, and scores indexed as ``transitions[is_tied][prev_label][label]``."""

    weights: Mapping[str, float] = field(repr=False)
    transitions: Sequence[Sequence[Sequence[float]]]

    def decode(self, chain: Sequence[ChainItem]) -> list[bool]:
        """Return the most probable label sequence using the Viterbi algorithm. Ties resolve to False."""
        score_0, score_1, backpointers = 0.0, -np.inf, []
        for features, is_tied in chain:
            (trans_00, trans_01), (trans_10, trans_11) = self.transitions[is_tied]
            emission = sum(map(self.weights.get, features, repeat(0.0)))
            backpointers.append(
                (
                    score_1 + trans_10 > score_0 + trans_00,
                    score_1 + trans_11 > score_0 + trans_01,
                )
            )
            score_0, score_1 = (
                max(score_0 + trans_00, score_1 + trans_10),
                max(score_0 + trans_01, score_1 + trans_11) + emission,
            )
        labels = [score_1 > score_0]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[-2::-1]


def fit_chain_model(
    examples: Sequence[tuple[Sequence[ChainItem], Sequence[bool]]],
) -> ChainModel:
    """Maximise the L2-regularised conditional log-likelihood of labelled chains using Rprop."""
    items = [item for chain, _ in examples for item in chain]
    vocabulary = sorted({name for item in items for name in item.features})
    feature_to_id = {name: index for index, name in enumerate(vocabulary)}
    feature_ids = np.array(
        [feature_to_id[name] for item in items for name in item.features], np.int64
    )
    item_indices = np.repeat(
        np.arange(len(items)), [len(item.features) for item in items]
    )
    tie_flags = np.array([item.is_tied for item in items], np.int64)
    labels = np.array(
        [label for _, chain_labels in examples for label in chain_labels], np.int64
    )
    prev_labels = np.array(
        [
            label
            for _, chain_labels in examples
            for label in [False, *chain_labels][:-1]
        ],
        np.int64,
    )

    lengths = np.array([len(chain) for chain, _ in examples], np.int64)
    starts = np.cumsum(lengths) - lengths
    rows_by_position = [
        starts[lengths > position] + position
        for position in range(lengths.max(initial=0))
    ]
    observed_pairs = np.eye(4)[2 * prev_labels + labels].reshape(-1, 2, 2)

    params = np.zeros(len(feature_to_id) + 8)
    weights = params[:-8]
    transitions = params[-8:].reshape(2, 2, 2)
    step_sizes = np.full_like(params, 0.1)
    prev_grad = np.zeros_like(params)
    for _ in range(TRAINING_STEPS):
        emissions = np.bincount(item_indices, weights[feature_ids], len(items))
        residuals = observed_pairs - _pair_marginals(
            transitions[tie_flags] + emissions[:, None, None] * [0, 1], rows_by_position
        )
        feature_grad = np.bincount(
            feature_ids,
            residuals[:, :, 1].sum(axis=1)[item_indices],
            len(feature_to_id),
        )
        transition_grads = [
            residuals[tie_flags == flag].sum(axis=0).ravel() for flag in (0, 1)
        ]
        grad = np.concatenate([feature_grad, *transition_grads]) - L2_PENALTY * params
        same_sign = grad * prev_grad > 0
        sign_changed = grad * prev_grad < 0
        step_sizes = np.minimum(
            step_sizes * np.select([same_sign, sign_changed], [1.2, 0.5], 1), 1
        )
        prev_grad = np.where(sign_changed, 0, grad)
        params += np.sign(prev_grad) * step_sizes
    return ChainModel(dict(zip(feature_to_id, weights.tolist())), transitions.tolist())


def _pair_marginals(
    scores: np.ndarray, rows_by_position: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute pairwise label marginals for each item and its predecessor using forward-backward.

    ``rows_by_position[t]`` indexes the items at position ``t``, so each step is vectorised across chains.
    """
    factors = np.exp(scores - scores.max(axis=(1, 2), keepdims=True))
    forward = np.tile([1.0, 0.0], (len(scores), 1))
    backward = np.ones((len(scores), 2))
    for rows in rows_by_position[1:]:
        alpha = np.einsum("ia,iab->ib", forward[rows - 1], factors[rows - 1])
        forward[rows] = alpha / alpha.sum(axis=1, keepdims=True)
    for rows in reversed(rows_by_position[1:]):
        beta = np.einsum("iab,ib->ia", factors[rows], backward[rows])
        backward[rows - 1] = beta / beta.sum(axis=1, keepdims=True)
    joint = forward[:, :, None] * factors * backward[:, None, :]
    return joint / joint.sum(axis=(1, 2), keepdims=True)
