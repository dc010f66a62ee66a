"""A binary linear-chain conditional random field (CRF), vectorised over a batch of sequences.

Sequences are concatenated into a feature matrix with one row per item, and ``lengths`` defines their boundaries.
"""

from dataclasses import dataclass

import numpy as np

from aerostrata.llm.batches import lengths_to_offsets


@dataclass(frozen=True)
class LinearChainCrf:
    """Binary CRF: ``weights`` score label 1 against label 0, and ``transitions[a, b]`` scores label b after label a."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the most probable labels of each sequence using Viterbi decoding. Ties resolve to label 0."""
        best_scores = self._scores(features)
        timesteps = _indices_by_timestep(lengths)
        backpointers = np.zeros(best_scores.shape, np.int64)
        for indices in timesteps:
            path_scores = best_scores[indices - 1, :, None] + self.transitions
            backpointers[indices] = path_scores.argmax(axis=1)
            best_scores[indices] += path_scores.max(axis=1)
        labels = best_scores.argmax(axis=1)
        for indices in reversed(timesteps):
            labels[indices - 1] = backpointers[indices, labels[indices]]
        return labels

    def expectations(
        self, features: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each item's marginal for label 1 and the expected transition counts, using forward-backward."""
        scores = self._scores(features)
        timesteps = _indices_by_timestep(lengths)
        emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
        exp_transitions = np.exp(self.transitions)
        forward = emissions.copy()
        backward = np.ones_like(emissions)
        counts = np.zeros((2, 2))
        for indices in timesteps:
            forward[indices] = _normalise(
                forward[indices - 1] @ exp_transitions * emissions[indices]
            )
        for indices in reversed(timesteps):
            prev_forward = forward[indices - 1]
            weighted_backward = emissions[indices] * backward[indices]
            prev_backward = weighted_backward @ exp_transitions.T
            counts += (
                (
                    prev_forward
                    / (prev_forward * prev_backward).sum(axis=1, keepdims=True)
                ).T
                @ weighted_backward
                * exp_transitions
            )
            backward[indices - 1] = _normalise(prev_backward)
        return _normalise(forward * backward)[:, 1], counts

    def _scores(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.zeros(len(features)), features @ self.weights])


def _normalise(potentials: np.ndarray) -> np.ndarray:
    return potentials / (potentials[:, :1] + potentials[:, 1:])


def _indices_by_timestep(lengths: np.ndarray) -> list[np.ndarray]:
    """Return the row indices of all sequences grouped by timestep, starting from the second item."""
    order = np.argsort(-lengths, kind="stable")
    starts = lengths_to_offsets(lengths)[order]
    active_counts = np.searchsorted(
        -lengths[order], -np.arange(1, lengths.max(initial=0))
    )
    return [starts[:count] + step for step, count in enumerate(active_counts, 1)]


def fit_crf(
    features: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
    penalty: float = 2e-4,
    tolerance: float = 1e-4,
) -> LinearChainCrf:
    """Fit a CRF by maximising the mean conditional log-likelihood minus an L2 ``penalty``.

    The first feature must be the constant 1. The objective is strictly concave. Accelerated gradient ascent
    restarts with a smaller step whenever it overshoots, and stops once no gradient component exceeds ``tolerance``
    in magnitude. Empty input returns a model that always predicts 0.
    """
    if not len(labels):
        return LinearChainCrf(np.zeros(features.shape[1]), np.zeros((2, 2)))
    mean = np.append(0, features[:, 1:].mean(axis=0))
    scale = np.append(1, features[:, 1:].std(axis=0) + 0.05)
    standardised = (features - mean) / scale
    next_indices = np.concatenate(
        [np.empty(0, np.int64), *_indices_by_timestep(lengths)]
    )
    observed = np.bincount(
        2 * labels[next_indices - 1] + labels[next_indices], minlength=4
    )

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        marginals, expected = LinearChainCrf(
            params[4:], params[:4].reshape(2, 2)
        ).expectations(standardised, lengths)
        return (
            np.append(observed - expected.ravel(), (labels - marginals) @ standardised)
            / len(labels)
            - penalty * params
        )

    params, velocity, step_size = (
        np.zeros(4 + len(scale)),
        np.zeros(4 + len(scale)),
        1.0,
    )
    while np.abs(gradient := compute_gradient(params + velocity)).max() > tolerance:
        if gradient @ velocity < 0:
            velocity = np.zeros_like(velocity)
            step_size = step_size * 0.9
            continue
        velocity = velocity + step_size * gradient
        params, velocity = params + velocity, 0.95 * velocity
    params += velocity
    weights = params[4:] / scale
    weights[0] -= weights @ mean
    return LinearChainCrf(weights, params[:4].reshape(2, 2))
