"""Tests comparing the bounded search for class moves with brute-force likelihood evaluation."""

import numpy as np
import pytest

from wickline.llm.class_moves import MoveFinder, class_contexts
from wickline.llm.vocabulary import FIRST_LEARNED
from wickline.llm.word_classes import exchange

N_WORDS, N_CLASSES = 30, 9


def bigram_counts(rng: np.random.Generator) -> np.ndarray:
    """Generate bigram counts from Zipf-distributed words, a repeated passage and a run of a single word."""
    passage = np.tile(rng.integers(N_WORDS, size=4), rng.integers(1, 300))
    tokens = np.concatenate(
        [
            rng.zipf(1.3, 10 ** rng.integers(1, 5)) % N_WORDS,
            passage,
            [7] * rng.integers(1, 50),
        ]
    )
    bigrams = np.zeros((N_WORDS, N_WORDS))
    np.add.at(bigrams, (tokens, np.roll(tokens, -1)), 1)
    return bigrams


def class_bigram_counts(bigrams: np.ndarray, classes: np.ndarray) -> np.ndarray:
    return np.eye(N_CLASSES)[classes].T @ bigrams @ np.eye(N_CLASSES)[classes]


def log_likelihood(bigrams: np.ndarray, classes: np.ndarray) -> float:
    class_bigrams = class_bigram_counts(bigrams, classes)
    pair_counts, class_counts = (
        counts[counts > 0] for counts in (class_bigrams, class_bigrams.sum(axis=0))
    )
    return pair_counts @ np.log(pair_counts) - 2 * class_counts @ np.log(class_counts)


@pytest.mark.parametrize("seed", range(60))
def test_bounds_never_prune_best_move(seed):
    rng = np.random.default_rng(seed)
    bigrams = bigram_counts(rng)
    classes = rng.integers(rng.integers(2, N_CLASSES + 1), size=N_WORDS)
    gains = np.zeros((N_WORDS, N_CLASSES))
    baseline = log_likelihood(bigrams, classes)
    for word in range(N_WORDS):
        for target in range(FIRST_LEARNED, N_CLASSES):
            gains[word, target] = (
                log_likelihood(
                    bigrams, np.where(np.arange(N_WORDS) == word, target, classes)
                )
                - baseline
            )

    finder = MoveFinder(class_bigram_counts(bigrams, classes))
    words_to_move, target_classes, predicted_gains = finder.best(
        classes, class_contexts(bigrams, classes, N_CLASSES)
    )
    assert words_to_move.tolist() == np.flatnonzero(gains.max(axis=1) > 1e-7).tolist()
    assert predicted_gains == pytest.approx(gains[words_to_move].max(axis=1), abs=1e-7)
    assert predicted_gains == pytest.approx(
        gains[words_to_move, target_classes], abs=1e-7
    )


def test_warm_start_exchange_reassigns_only_words_and_improves_likelihood():
    rng = np.random.default_rng(1)
    bigrams = bigram_counts(rng)
    initial_classes = rng.integers(FIRST_LEARNED, N_CLASSES, N_WORDS - N_CLASSES)
    classes, class_bigrams = exchange(bigrams, N_CLASSES, initial_classes)
    assert classes[:N_CLASSES].tolist() == list(range(N_CLASSES))
    assert np.array_equal(class_bigrams, class_bigram_counts(bigrams, classes))
    assert log_likelihood(bigrams, classes) > log_likelihood(
        bigrams, np.concatenate([np.arange(N_CLASSES), initial_classes])
    )
