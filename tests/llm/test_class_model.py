"""Tests for the class-based language model, using reference formulas and held-out text."""

import math
import random
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    ODD_ROWS,
    ascii_lower,
    documents,
    with_conflicting_columns,
    words,
)
from wickline.llm.class_model import Settings, score_texts
from wickline.llm.vocabulary import BOUNDARY, FIRST_LEARNED, RARE
from wickline.llm.word_classes import cluster_words, exchange

SETTINGS = Settings(n_classes=5, core_words=45, broadcast_words=10)
PARTS_OF_SPEECH = ("Article", "noun", "verb")
END = ""


def generate_sentences(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        f"{pos}{int(21 ** rng.random())}"
        for _ in range(count)
        for pos in PARTS_OF_SPEECH
    )


ROWS = [
    *((seed, generate_sentences(seed, 20)) for seed in range(100)),
    (101, generate_sentences(0, 20_000)),
    (110, "unseen"),
    *ODD_ROWS,
]
ROWS += [(111, "x" * 500), (120, f"{'x' * 500} {'x' * 501}")]


def is_training_doc(doc_id: int | None) -> bool:
    return doc_id is not None and doc_id % 10 != 0


@pytest.fixture(scope="module")
def classes(spark) -> dict[str, int]:
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    train_df = documents(
        session,
        [(doc_id, text or "") for doc_id, text in ROWS if is_training_doc(doc_id)],
    )
    lexicon = cluster_words(
        train_df, SETTINGS.n_classes, SETTINGS.core_words, SETTINGS.min_count
    )
    return {row.word: row.word_class for row in lexicon.collect()}


def reference_scores(classes: dict[str, int]) -> list[tuple]:
    tokenised_docs = [
        (doc_id, [*words(ascii_lower(text)), END]) for doc_id, text in ROWS
    ]
    train_docs = [
        tokens for doc_id, tokens in tokenised_docs if is_training_doc(doc_id)
    ]
    counts = Counter(token for tokens in train_docs for token in tokens)
    total = counts.total()
    word_to_class = dict.fromkeys(counts, RARE) | classes | {END: BOUNDARY}
    bigrams = Counter(
        pair
        for tokens in train_docs
        for pair in pairwise([BOUNDARY, *map(word_to_class.get, tokens)])
    )
    class_counts = Counter()
    smoothed_counts = Counter({RARE: 0.1})
    for word, count in counts.items():
        class_counts[word_to_class[word]] += count
        smoothed_counts[word_to_class[word]] += count + 0.1

    def bigram_probability(prev_token: str, token: str) -> float:
        prev_class = word_to_class.get(prev_token, RARE)
        token_class = word_to_class.get(token, RARE)
        prior = (
            SETTINGS.n_classes * smoothed_counts[token_class] / smoothed_counts.total()
        )
        transition = (bigrams[prev_class, token_class] + prior) / (
            class_counts[prev_class] + SETTINGS.n_classes
        )
        return transition * (counts[token] + 0.1) / smoothed_counts[token_class]

    assert sum(
        bigram_probability("noun1", token) for token in [*counts, "unknown"]
    ) == pytest.approx(1)
    return [
        (
            *(
                doc_id,
                is_training_doc(doc_id),
                len(tokens),
                sum(token in counts for token in tokens),
            ),
            sum(
                math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
                for token in tokens
            ),
            sum(
                math.log10(bigram_probability(*pair))
                for pair in pairwise([END, *tokens])
            ),
            total,
        )
        for doc_id, tokens in tokenised_docs
    ]


def test_frequent_and_infrequent_words_cluster_by_part_of_speech(classes):
    classes_by_pos = [
        {classes[f"{pos.lower()}{index}"] for index in range(1, 21)}
        for pos in PARTS_OF_SPEECH
    ]
    assert sorted(map(sorted, classes_by_pos)) == [[2], [3], [4]]
    assert classes["twice"] == RARE


def test_words_without_core_neighbours_cluster_by_part_of_speech(spark):
    def make_text(context: str, target: str, target_index: int) -> str:
        return " ".join(
            f"{pos}_{target if i == target_index else context}"
            for i, pos in enumerate(PARTS_OF_SPEECH * 3)
        )

    texts = [make_text("core", "near", index) for index in (3, 4, 5)] * 100
    texts += [make_text("near", "far", index) for index in (3, 4, 5)] * 6
    word_to_class = {
        row.word: row.word_class
        for row in cluster_words(documents(spark, enumerate(texts)), 5, 3, 5).collect()
    }
    classes_by_pos = [
        {word_to_class[f"{pos.lower()}_{kind}"] for kind in ("core", "near", "far")}
        for pos in PARTS_OF_SPEECH
    ]
    assert sorted(map(sorted, classes_by_pos)) == [[2], [3], [4]]


def test_clustering_converges_near_local_optimum(spark):
    tokens = np.random.default_rng(0).zipf(1.3, 1500) % 30
    lexicon = cluster_words(
        documents(spark, [(0, " ".join(map(str, tokens)))]), 6, 4, 1
    ).collect()
    word_to_class = {int(row.word): row.word_class for row in lexicon}

    def log_likelihood(assignments: dict[int, int]) -> float:
        sequence = [BOUNDARY, *map(assignments.get, tokens), BOUNDARY]
        bigram_term, unigram_term = (
            sum(n * math.log(n) for n in Counter(ngrams).values())
            for ngrams in (pairwise(sequence), sequence[1:])
        )
        return bigram_term - 2 * unigram_term

    best_scores = [
        max(
            log_likelihood(word_to_class | {word: target})
            for target in range(FIRST_LEARNED, 6)
        )
        for word in word_to_class
    ]
    assert sum(
        max(score - log_likelihood(word_to_class), 0) for score in best_scores
    ) < 1e-3 * len(tokens)


@pytest.mark.parametrize(
    "bounds",
    [{"broadcast_words": 10}, {"broadcast_words": 1000}, {"broadcast_hashes": 0}],
)
def test_scores_match_reference_for_each_lookup_strategy(spark, classes, bounds):
    docs = with_conflicting_columns(
        documents(spark, ROWS), "learned", "score", "word", "row"
    )
    scored = score_texts(
        docs, F.col("doc_id") % 10 != 0, replace(SETTINGS, **bounds)
    ).collect()
    assert_same_rows([row[:-1] for row in scored], reference_scores(classes))
    held_out = [row for row in scored if not row.learned and row.n_tokens > 50]
    assert held_out and all(
        row.perplexity < 0.5 * 10 ** (-row.unigram_score / row.n_tokens)
        for row in held_out
    )


def test_broadcast_limit_is_respected_without_changing_classes(spark, monkeypatch):
    tokens = (np.random.default_rng(1).zipf(1.3, (20, 100)) % 50).astype(str)
    docs = documents(spark, enumerate(map(" ".join, tokens)))
    expected = cluster_words(docs, 5, 8, 5).collect()
    assert sum(row.word_class != RARE for row in expected) > 40

    original_broadcast = SparkContext.broadcast
    sizes = []
    monkeypatch.setattr(
        SparkContext,
        "broadcast",
        lambda *args: sizes.append(args[1].size) or original_broadcast(*args),
    )
    assert_same_rows(
        cluster_words(docs, 5, 8, 5, broadcast_hashes=4).collect(), expected
    )
    assert max(sizes) <= FIRST_LEARNED + 8 + 4


def test_exchange_reaches_local_optimum():
    tokens = np.random.default_rng(0).zipf(1.3, 3000) % 25
    bigrams = np.zeros((25, 25))
    np.add.at(bigrams, (tokens, np.roll(tokens, -1)), 1)

    def log_likelihood(assignments: np.ndarray) -> float:
        counts = np.eye(6)[assignments].T @ bigrams @ np.eye(6)[assignments]
        return sum(n * math.log(n) for n in counts.ravel() if n) - 2 * sum(
            n * math.log(n) for n in counts.sum(0) if n
        )

    word_classes, _ = exchange(bigrams, 6)
    for word in range(FIRST_LEARNED, 25):
        for target in range(FIRST_LEARNED, 6):
            assert (
                log_likelihood(np.where(np.arange(25) == word, target, word_classes))
                <= log_likelihood(word_classes) + 1e-6
            )


@pytest.mark.parametrize("rows", [[], [(1, "two words"), (2, None)]])
def test_all_tokens_are_unknown_with_empty_training_set(spark, rows):
    scored = sorted(score_texts(documents(spark, rows), F.lit(False)).collect())
    assert [
        (row.n_known, row.train_tokens, round(row.unigram_score, 9)) for row in scored
    ] == [(0, 0, 0)] * len(rows)
    assert all(-math.inf < row.score < 0 for row in scored)
