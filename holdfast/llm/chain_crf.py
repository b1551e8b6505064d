"""A linear-chain conditional random field that tags each word as inside or outside a span.

With two tags, the transition matrix reduces to a single weight, ``coupling``, which rewards two
consecutive tagged words. Forward and backward messages are then scalar odds, so a million words
from many texts can be processed as one chain, with zero coupling at text boundaries.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import cycle, islice

import numpy as np

from holdfast.llm.words import Words

# Byte lengths of the word prefixes used as features, to recognise unseen forms of a known stem.
STEM_BYTES = (4, 5, 6, 8)

_NUM_HASH_BUCKETS = 2**20
_MAX_LOG_ODDS = 30
_LEARNING_RATE = 0.6
# Damps a feature's first updates, so that features seen only once or twice keep small weights.
_INITIAL_ACCUMULATOR = 1.0


@dataclass
class ChainCrf:
    """A linear-chain CRF over hashed features: a word, its stems, and the adjacent words."""

    weights: np.ndarray = field(
        default_factory=lambda: np.zeros(_NUM_HASH_BUCKETS, dtype=np.float32)
    )
    bias: float = -9.0
    coupling: float = 0.0

    @classmethod
    def fit(cls, batches: Sequence[tuple[Words, np.ndarray]], steps: int) -> ChainCrf:
        """Maximise the likelihood of each batch's tags with ``steps`` AdaGrad updates."""
        model = cls()
        grad_sq_sum = np.full(_NUM_HASH_BUCKETS, _INITIAL_ACCUMULATOR, dtype=np.float32)
        coupling_grad_sq_sum = _INITIAL_ACCUMULATOR
        for words, tags in islice(cycle(batches), steps):
            feature_ids = _hash_features(words)
            has_previous = _has_previous_word(words)
            word_probs, pair_probs = model._forward_backward(feature_ids, has_previous)
            # Nearly all words are already predicted correctly and would not change any weight.
            error_indices = np.flatnonzero(np.abs(tags - word_probs) > 1e-3)
            active_ids, inverse = np.unique(
                feature_ids[:, error_indices], return_inverse=True
            )
            gradient = np.bincount(
                inverse.ravel(),
                np.tile((tags - word_probs)[error_indices], len(feature_ids)),
            )
            grad_sq_sum[active_ids] += gradient**2
            model.weights[active_ids] += (
                _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum[active_ids])
            )
            coupling_grad = float(
                np.sum(((tags[:-1] & tags[1:]) - pair_probs) * has_previous[1:])
            )
            coupling_grad_sq_sum += coupling_grad**2
            model.coupling += (
                _LEARNING_RATE * coupling_grad / math.sqrt(coupling_grad_sq_sum)
            )
        return model

    def marginals(self, words: Words) -> np.ndarray:
        """Return the marginal probability that each word is tagged."""
        return self._forward_backward(_hash_features(words), _has_previous_word(words))[
            0
        ]

    def _forward_backward(
        self, feature_ids: np.ndarray, has_previous: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        log_odds = self.bias + self.weights[feature_ids].sum(axis=0, dtype=np.float64)
        return forward_backward(log_odds, self.coupling * has_previous)


def forward_backward(
    log_odds: np.ndarray, couplings: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probabilities that each word, and each adjacent pair, is tagged.

    The score of a tag sequence sums the ``log_odds`` of its tagged words and the ``couplings`` of
    those that follow a tagged word. The first coupling must be 0.
    """
    odds = np.exp(np.clip(log_odds, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    transitions = np.exp(couplings)
    forward = odds * _forward_messages(odds, transitions)
    backward_messages = _forward_messages(odds[::-1], np.roll(transitions, -1)[::-1])[
        ::-1
    ]
    word_odds = forward * backward_messages
    backward = odds * backward_messages
    pair_scores = forward[:-1] * transitions[1:] * backward[1:]
    return word_odds / (1 + word_odds), pair_scores / (
        1 + forward[:-1] + backward[1:] + pair_scores
    )


def _forward_messages(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return the factor by which all preceding words multiply each word's odds.

    The chain is split into blocks, and the scan is vectorised across them. The first pass computes
    each block's mapping from incoming to outgoing odds. Composing these mappings gives the actual
    incoming odds, from which the second pass starts.
    """
    block_size = math.isqrt(len(odds) // 64) + 1
    block_odds, block_transitions = (
        np.pad(values, (0, -len(odds) % block_size), constant_values=1)
        .reshape(-1, block_size)
        .T.copy()
        for values in (odds, transitions)
    )
    untagged, tagged = np.repeat(np.eye(2)[:, :, None], block_odds.shape[1], axis=2)
    for step in range(block_size):
        untagged, tagged = untagged + tagged, block_odds[step] * (
            untagged + block_transitions[step] * tagged
        )
        scale = 1 / untagged[0]
        untagged = untagged * scale
        tagged = tagged * scale
    incoming = [0.0]
    for denom, denom_slope, numer, numer_slope in np.concatenate(
        [untagged, tagged]
    ).T.tolist():
        incoming.append(
            (numer + numer_slope * incoming[-1]) / (denom + denom_slope * incoming[-1])
        )
    prev_odds = np.array(incoming[:-1])
    messages = np.empty_like(block_odds)
    for step in range(block_size):
        messages[step] = (1 + block_transitions[step] * prev_odds) / (1 + prev_odds)
        prev_odds = block_odds[step] * messages[step]
    return messages.T.ravel()[: len(odds)]


def _has_previous_word(words: Words) -> np.ndarray:
    """Return a mask that is false for the first word of each text."""
    has_previous = np.ones(len(words.starts) + 1, dtype=bool)
    has_previous[words.bounds] = False
    return has_previous[:-1]


def _hash_features(words: Words) -> np.ndarray:
    """Return each word's indices into the weight vector, with one row per feature type."""
    word_hashes = words.hashes()
    has_previous = _has_previous_word(words)
    neighbours = (
        np.roll(word_hashes, 1) * has_previous,
        np.roll(word_hashes * has_previous, -1),
    )
    features = (word_hashes, *map(words.hashes, STEM_BYTES), *neighbours)
    # Each feature type uses different hash bits, so a word gets a separate weight as a neighbour.
    return np.array(
        [
            (hashes >> 6 * row) & (_NUM_HASH_BUCKETS - 1)
            for row, hashes in enumerate(features)
        ],
        np.int32,
    )
