"""Vectorized search for each word's best class reassignment, holding all other words fixed.

A class bigram model's log likelihood is a sum of ``x log x`` terms over its counts. Adding ``d`` to a count changes
its term by ``d (1 + log x)`` plus a remainder between 0 and ``d * d / x``. The linear term and the remainder bound
are matrix products over all words and classes, and together they prune nearly every move. Exact gains are computed
only for the remaining candidates, and the best move is never pruned.
"""

import numpy as np

from wickline.llm.vocabulary import FIRST_LEARNED
from wickline.workspace import register_pickle_by_value

register_pickle_by_value(__name__)


def x_log_x(counts: np.ndarray) -> np.ndarray:
    """Compute ``x * log(x)`` for each count, returning 0 for zero counts."""
    return counts * np.log(np.maximum(counts, 1))


def x_log_x_delta(counts: np.ndarray, delta: np.ndarray | float) -> np.ndarray:
    """Return the change in ``x_log_x`` when ``delta`` is added to the counts."""
    return x_log_x(counts + delta) - x_log_x(counts)


def class_contexts(
    bigrams: np.ndarray, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    """Build per-word context counts for ``MoveFinder`` from a square matrix of bigram counts."""
    self_loops = bigrams.diagonal()
    one_hot = np.eye(n_classes + 1)[classes]
    contexts = np.stack([bigrams @ one_hot, bigrams.T @ one_hot], axis=1)
    contexts[np.arange(len(classes)), :, classes] -= self_loops[:, None]
    contexts[:, :, -1] = self_loops[:, None]
    return contexts


class MoveFinder:
    """Finds the best class reassignments given ``pairs``, the matrix of class bigram counts.

    A word's ``contexts`` are two rows of per-class counts: its successors and its predecessors. Self-loops (a word
    following itself) are counted in a separate last column, because moving the word changes both sides of the bigram.
    """

    def __init__(self, pairs: np.ndarray):
        self._pairs = pairs
        self._sizes = pairs.sum(axis=1)
        self._rounding = 1e-9 + 1e-13 * x_log_x(pairs.sum())
        # Clamp to 1/e, where the derivative of x log x is 0, so that the bounds also hold for zero counts.
        counts = np.maximum(pairs, 1 / np.e)
        sizes = np.maximum(self._sizes, 1 / np.e)
        self._slopes = _by_context(np.log(counts))
        self._slopes[: len(pairs) + 1] -= 2 * np.log(sizes)
        # Three of a word's counts contribute to the same diagonal cell, and (a + b + c)^2 <= 3 (a^2 + b^2 + c^2).
        self._bends = _by_context((1 + 2 * np.eye(len(pairs))) / counts)
        self._size_bends = 2 / sizes

    def best(
        self, source: np.ndarray, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the words that gain by leaving their ``source`` class, with their best target classes and gains.

        Ties are broken by the lowest class ID.
        """
        word_idx, target = self._contenders(source, contexts)
        gains = self._exact_gains(source[word_idx], target, contexts[word_idx])
        max_gains = np.zeros(len(source))
        np.maximum.at(max_gains, word_idx, gains)
        best_moves = np.flatnonzero(
            (max_gains[word_idx] > self._rounding)
            & (gains >= max_gains[word_idx] - self._rounding / 2)
        )
        words_to_move, first_idx = np.unique(word_idx[best_moves], return_index=True)
        return words_to_move, target[best_moves[first_idx]], max_gains[words_to_move]

    def _contenders(
        self, source: np.ndarray, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate moves whose upper bound is at least 0 and at least the word's best lower bound."""
        counts = contexts.reshape(len(source), -1)
        source_idx = (np.arange(len(source)), source)
        n_tokens = np.maximum(contexts[:, 0].sum(axis=1, keepdims=True), 1)
        estimate = counts @ self._slopes
        remainder = counts**2 @ self._bends
        estimate -= estimate[source_idx][:, None]
        estimate[source_idx] = estimate[:, :FIRST_LEARNED] = -np.inf
        lower = estimate - n_tokens**2 * (
            self._size_bends + self._size_bends[source, None]
        )
        # For an increasing count, the remainder is at most d log(1 + d / 2x). Jensen's inequality bounds their sum.
        upper = (
            estimate
            + 2 * n_tokens * np.log(1 + remainder / (4 * n_tokens))
            + remainder[source_idx][:, None]
        )
        threshold = lower.max(axis=1, initial=0, keepdims=True) - self._rounding
        return np.divmod(np.flatnonzero(upper >= threshold), len(self._pairs))

    def _exact_gains(
        self, source: np.ndarray, target: np.ndarray, contexts: np.ndarray
    ) -> np.ndarray:
        """Compute each move's exact change in log likelihood, starting with the four source/target cells."""
        pairs, moves = self._pairs, np.arange(len(source))
        n_tokens = contexts[:, 0].sum(axis=1)
        self_loops = contexts[:, 0, -1]
        (to_source, from_source), (to_target, from_target) = (
            contexts[moves, :, source].T,
            contexts[moves, :, target].T,
        )
        gains = (
            x_log_x_delta(pairs[target, target], to_target + from_target + self_loops)
            + x_log_x_delta(
                pairs[source, source], -to_source - from_source - self_loops
            )
            + x_log_x_delta(pairs[target, source], to_source - from_target)
            + x_log_x_delta(pairs[source, target], from_source - to_target)
            - 2
            * (
                x_log_x_delta(self._sizes[target], n_tokens)
                + x_log_x_delta(self._sizes[source], -n_tokens)
            )
        )
        for side, totals in enumerate((pairs, pairs.T)):
            needs_update = contexts[:, side, :-1] > 0
            needs_update[moves, source] = needs_update[moves, target] = False
            move_idx, context_class = np.divmod(
                np.flatnonzero(needs_update), len(pairs)
            )
            counts = contexts[move_idx, side, context_class]
            deltas = x_log_x_delta(
                totals[target[move_idx], context_class], counts
            ) + x_log_x_delta(totals[source[move_idx], context_class], -counts)
            gains += np.bincount(move_idx, deltas, len(source))
        return gains


def _by_context(matrix: np.ndarray) -> np.ndarray:
    """Rearrange a class bigram matrix to have one row per flattened context entry and one column per word class."""
    return np.vstack([matrix.T, matrix.diagonal(), matrix, np.zeros(len(matrix))])
