"""A linear-chain conditional random field (CRF) for BIO span tagging (Lafferty et al., 2001).

Each token is represented by one feature id per feature template. The ids index the rows of a weight matrix with
one column per tag.
"""

from dataclasses import dataclass

import numpy as np

from tillworks.llm import arrays
from tillworks.llm.optimize import minimize

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)


@dataclass(frozen=True)
class Crf:
    """A CRF with emission weights ``weights[feature, tag]`` and transition scores ``transitions[tag, next_tag]``."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: list[np.ndarray], gap_mask: np.ndarray) -> np.ndarray:
        """Return the most likely tags for concatenated sequences.

        Tokens in ``gap_mask`` and positions beyond either end are ``OUTSIDE``. Nearly all tokens are provably
        ``OUTSIDE`` and split the chain into independent segments, so Viterbi only runs on the segments between them.
        """
        tags = np.zeros(len(gap_mask), np.uint8)
        for start, end in zip(
            *arrays.find_runs(self._doubtful(features) & ~gap_mask, [0])
        ):
            tags[start:end] = self.viterbi(
                sum(self.weights[ids[start:end]] for ids in features)
            )
        return tags

    def viterbi(self, emissions: np.ndarray) -> list[int]:
        """Return the most likely tags for a segment with ``OUTSIDE`` tokens on both sides."""
        scores = self.transitions[OUTSIDE] + emissions[0]
        backpointers = []
        for emission in emissions[1:]:
            candidate_scores = scores[:, None] + self.transitions
            backpointers.append(candidate_scores.argmax(axis=0))
            scores = candidate_scores.max(axis=0) + emission
        path = [(scores + self.transitions[:, OUTSIDE]).argmax()]
        for prev_tags in reversed(backpointers):
            path.append(prev_tags[path[-1]])
        return path[::-1]

    def _doubtful(self, features: list[np.ndarray]) -> np.ndarray:
        """Return a mask of tokens in any segment whose upper-bound span score exceeds its all-``OUTSIDE`` score."""
        deltas = self.transitions - self.transitions[OUTSIDE, OUTSIDE]
        stay = deltas[BEGIN:, BEGIN:].max()
        enter = deltas[OUTSIDE, BEGIN:].max()
        leave = deltas[BEGIN:, OUTSIDE].max()
        margins = self.weights[:, BEGIN:].max(axis=1) - self.weights[:, OUTSIDE]
        gains = np.concatenate(
            [[0], np.cumsum(sum(margins.take(ids) for ids in features) + stay)]
        )
        max_span_gain = (
            np.maximum.accumulate(gains[::-1])[-2::-1]
            - np.minimum.accumulate(gains)[:-1]
        )
        return max_span_gain + enter + leave - stay > 0


def fit_crf(
    features: np.ndarray, tags: np.ndarray, num_features: int, l2_penalty: float = 0.1
) -> Crf:
    """Maximise the L2-penalised likelihood of ``tags[step, sequence]`` given ``features[template, step, sequence]``."""
    unique_ids, features = np.unique(features, return_inverse=True)
    one_hot = np.eye(len(TAGS))[tags]
    observed_counts = np.einsum("tni,tnj->ij", one_hot[:-1], one_hot[1:])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, transitions = np.split(
            params.reshape(-1, len(TAGS)), [len(unique_ids)]
        )
        emissions = sum(weights.take(ids, axis=0) for ids in features)
        log_normaliser, marginals, expected_counts = forward_backward(
            emissions, transitions
        )
        errors = (marginals - one_hot).reshape(-1, len(TAGS)).T.copy()
        weight_grads = [
            sum(np.bincount(ids.ravel(), error, len(unique_ids)) for ids in features)
            for error in errors
        ]
        gradient = np.vstack(
            [np.column_stack(weight_grads), expected_counts - observed_counts]
        ).ravel()
        loss = (
            log_normaliser
            - (emissions * one_hot).sum()
            - (transitions * observed_counts).sum()
        )
        return loss + l2_penalty / 2 * (params @ params), gradient + l2_penalty * params

    solution = minimize(
        objective, (len(unique_ids) + len(TAGS)) * len(TAGS), tolerance=1e-3
    ).reshape(-1, len(TAGS))
    weights = np.zeros((num_features, len(TAGS)))
    weights[unique_ids] = solution[: len(unique_ids)]
    return Crf(weights, solution[len(unique_ids) :])


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the summed log normaliser, tag marginals and expected transition counts.

    ``emissions`` is indexed by ``[step, sequence, tag]``.
    """
    max_emissions = emissions.max(axis=2, keepdims=True)
    potentials = np.exp(emissions - max_emissions)
    exp_transitions = np.exp(transitions)
    forward = potentials.copy()
    backward = np.ones_like(potentials)
    scales = np.empty_like(max_emissions)
    for step in range(len(emissions)):
        if step:
            forward[step] *= forward[step - 1] @ exp_transitions
        scales[step] = forward[step].sum(axis=1, keepdims=True)
        forward[step] /= scales[step]
    expected_counts = np.zeros_like(exp_transitions)
    for step in range(len(emissions) - 1, 0, -1):
        message = potentials[step] * backward[step] / scales[step]
        expected_counts += forward[step - 1].T @ message * exp_transitions
        backward[step - 1] = message @ exp_transitions.T
    return (
        np.log(scales).sum() + max_emissions.sum(),
        forward * backward,
        expected_counts,
    )
