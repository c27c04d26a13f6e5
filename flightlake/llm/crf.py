"""A linear-chain conditional random field that tags each token as inside or outside a span.

There are two tags, and sequence boundaries are treated as outside. A tag sequence's log score is
the sum of its inside tokens' feature weights plus one transition weight per pair of adjacent inside
tokens (Lafferty, McCallum and Pereira, "Conditional Random Fields", 2001). Sequences are
concatenated for batch processing: ``same_sequence`` is false at the first token of each.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import isqrt

import numpy as np

FEATURE_BITS = 22

# Prevents overflow when multiplying odds. At this limit, probabilities are 0 or 1 to 13 digits.
_MAX_LOG_ODDS = 30.0
_INITIAL_BIAS = -8.0


@dataclass
class ChainCrf:
    """A CRF with hashed feature weights, an inside bias and an inside-inside transition weight."""

    weights: np.ndarray
    bias: float = _INITIAL_BIAS
    transition: float = 0.0

    @classmethod
    def untrained(cls) -> ChainCrf:
        """Create an untrained model that predicts outside for every token."""
        return cls(np.zeros(1 << FEATURE_BITS, np.float32))

    def marginals(
        self, features: np.ndarray, same_sequence: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute inside probabilities for each token and adjacent pair using forward-backward.

        ``features`` has one column of feature indices per token.
        """
        scores = self.weights.take(features).sum(axis=0, dtype=np.float64) + self.bias
        odds = np.exp(np.clip(scores, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
        transitions = np.exp(self.transition * np.append(same_sequence, False))
        forward = _forward_filter_odds(odds, transitions[:-1])
        backward = _forward_filter_odds(odds[::-1], transitions[:0:-1])[::-1]
        inside = forward * backward / odds
        both_inside = forward[:-1] * transitions[1:-1] * backward[1:]
        return inside / (1 + inside), both_inside / (
            1 + forward[:-1] + backward[1:] + both_inside
        )

    def fit(
        self,
        features: np.ndarray,
        same_sequence: np.ndarray,
        tags: np.ndarray,
        *,
        epochs: int = 4,
        steps_per_epoch: int = 40,
        chunk_size: int = 32,
        learning_rate: float = 1.0,
    ) -> None:
        """Maximize the tags' conditional likelihood with AdaGrad on shuffled chunks of tokens."""
        rng = np.random.default_rng(0)
        grad_sq_sum = np.full(len(self.weights), 0.1, np.float32)
        shared_grad_sq_sum = np.ones(2)
        chunk_starts = np.arange(0, len(tags), chunk_size)
        for _ in range(epochs):
            for starts in np.array_split(
                rng.permutation(chunk_starts), steps_per_epoch
            ):
                tokens = (starts[:, None] + np.arange(chunk_size)).ravel()
                tokens = tokens[tokens < len(tags)]
                has_prev = same_sequence[tokens] & (tokens % chunk_size > 0)
                targets = tags[tokens]
                token_probs, pair_probs = self.marginals(features[:, tokens], has_prev)
                errors = targets - token_probs

                active, inverse = np.unique(
                    features[:, tokens].ravel(), return_inverse=True
                )
                grad = np.bincount(inverse, np.tile(errors, len(features)))
                grad_sq_sum[active] += grad**2
                self.weights[active] += (
                    learning_rate * grad / np.sqrt(grad_sq_sum[active])
                )

                pair_errors = ((targets[:-1] & targets[1:]) - pair_probs) @ has_prev[1:]
                shared_grad = np.array([errors.sum(), pair_errors])
                shared_grad_sq_sum += shared_grad**2
                updates = learning_rate / 10 * shared_grad / np.sqrt(shared_grad_sq_sum)
                self.bias, self.transition = (
                    self.bias + updates[0],
                    self.transition + updates[1],
                )


def _forward_filter_odds(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Compute the odds that each token is inside, given the tokens up to and including it.

    The recurrence is linear in the two tags' weights, so it runs as a blocked scan: compute each
    block's transfer matrix, propagate the odds across blocks, then rerun all blocks in one
    vectorized pass from their initial odds.
    """
    num_tokens = len(odds)
    block_size = isqrt(len(odds)) // 4 + 1
    odds, transitions = (
        np.append(values, np.ones(-num_tokens % block_size))
        .reshape(-1, block_size)
        .T.copy()
        for values in (odds, transitions)
    )
    outside, inside = np.eye(2)[:, :, None] * np.ones(odds.shape[1])
    for step in range(block_size):
        outside, inside = outside + inside, odds[step] * (
            outside + transitions[step] * inside
        )
        outside, inside = outside / outside[0], inside / outside[0]

    init_odds = [0.0]
    for out_out, in_out, out_in, in_in in np.vstack([outside, inside]).T.tolist():
        init_odds.append(
            (out_in + in_in * init_odds[-1]) / (out_out + in_out * init_odds[-1])
        )

    forward = np.array(init_odds[:-1])
    for step in range(block_size):
        forward = odds[step] = (
            odds[step] * (1 + transitions[step] * forward) / (1 + forward)
        )
    return odds.T.ravel()[:num_tokens]
