"""A linear-chain conditional random field with binary labels: bad (0) and good (1).

Sequences are processed in batches: their items are concatenated, and ``lengths`` gives the length of each sequence.
With two labels, each forward-backward message is a single log-odds value.
"""

from dataclasses import dataclass

import numpy as np

from tillscope.llm.texts import start_offsets

_LABELS = np.array([0.0, 1.0])


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF defined by feature weights (log-odds of good) and transition scores indexed by [from label, to label]."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the marginal probability that each item is good, given its full sequence."""
        emissions, forward, backward = self._messages(features, lengths)
        return _sigmoid(emissions + forward + backward)

    def gradient(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Return the log-likelihood gradient (observed minus expected counts) for the weights, then the transitions."""
        emissions, forward, backward = self._messages(features, lengths)
        curr_idx = np.delete(
            np.arange(len(emissions)), start_offsets(lengths)[lengths > 0]
        )
        prev_idx = curr_idx - 1
        scores = (
            (emissions + forward)[prev_idx, None, None] * _LABELS[:, None]
            + self.transitions
            + (emissions + backward)[curr_idx, None, None] * _LABELS
        ).reshape(-1, 4)
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        expected = (exp_scores / exp_scores.sum(axis=1, keepdims=True)).sum(axis=0)
        observed = np.bincount(2 * labels[prev_idx] + labels[curr_idx], minlength=4)
        return np.concatenate(
            [
                (labels - _sigmoid(emissions + forward + backward)) @ features,
                observed - expected,
            ]
        )

    def _messages(
        self, features: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        emissions = features @ self.weights
        return (
            emissions,
            _forward_pass(emissions, lengths, self.transitions),
            _forward_pass(emissions[::-1], lengths[::-1], self.transitions.T)[::-1],
        )


def fit_crf(
    features: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
    l2_penalty: float = 0.01,
    n_iterations: int = 100,
) -> LinearChainCRF:
    """Fit a CRF with Rprop, maximising the log-likelihood minus ``l2_penalty`` / 2 times the squared parameter norm."""
    parameters = np.zeros(features.shape[1] + 4)
    step_sizes = np.full_like(parameters, 0.1)
    prev_gradient = np.zeros_like(parameters)
    for _ in range(n_iterations):
        gradient = (
            _model_from_parameters(parameters).gradient(features, lengths, labels)
            - l2_penalty * parameters
        )
        sign_agreement = gradient * prev_gradient
        step_sizes *= np.select(
            [sign_agreement > 0, sign_agreement < 0], [1.2, 0.5], 1.0
        )
        prev_gradient = np.where(sign_agreement < 0, 0.0, gradient)
        parameters = parameters + np.sign(prev_gradient) * step_sizes
    return _model_from_parameters(parameters)


def _model_from_parameters(parameters: np.ndarray) -> LinearChainCRF:
    return LinearChainCRF(parameters[:-4], parameters[-4:].reshape(2, 2))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _forward_pass(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Compute each item's forward message as log-odds, vectorised across all sequences."""
    messages = np.zeros(len(emissions))
    positions = start_offsets(lengths)
    remaining = lengths - 1
    while (active := remaining > 0).any():
        positions = positions[active] + 1
        remaining = remaining[active] - 1
        prev_log_odds = emissions[positions - 1] + messages[positions - 1]
        bad_score, good_score = np.logaddexp(
            transitions[0, :, None], prev_log_odds + transitions[1, :, None]
        )
        messages[positions] = good_score - bad_score
    return messages
