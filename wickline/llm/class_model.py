"""Text scoring with a class-based bigram model (Brown et al., 1992).

    P(word | previous word) = P(class | previous class) * P(word | class)

Each text is tokenized into ASCII-lowercased words followed by an end-of-text token. Emission probabilities use
additive smoothing, with one extra entry for all out-of-vocabulary words. Transitions back off to the class priors.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.batches import (
    as_binary,
    as_lists,
    concat_bytes,
    lengths,
    offsets,
    slices,
)
from wickline.llm.columns import null_to_empty
from wickline.llm.vocabulary import BOUNDARY, RARE, count_at_rank, tokenize_batches
from wickline.llm.word_classes import (
    BROADCAST_HASHES,
    cluster_words,
    to_sparse_cells,
    sum_matrices,
)
from wickline.operators.rows import aggregate, derive
from wickline.workspace import checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)

_TEXT_STATS_SCHEMA = (
    "doc_id long, learned boolean, classes binary, n_known long, log_counts double"
)
_SCORE_SCHEMA = "doc_id long, learned boolean, n_tokens long, n_known long, unigram_score double, score double"


@dataclass(frozen=True)
class Settings:
    """Model hyperparameters and broadcast limits for words (scoring) and word hashes (clustering).

    Words beyond the limits are resolved with a join, so the limits affect only the lookup strategy, never the scores.
    """

    n_classes: int = 64
    core_words: int = 1024
    min_count: int = 5
    smoothing: float = 0.1
    broadcast_words: int = 1 << 18
    broadcast_hashes: int = BROADCAST_HASHES


def score_texts(
    docs: DataFrame, train_filter: Column, settings: Settings = Settings()
) -> DataFrame:
    """Train on the documents matching ``train_filter``, then score every document.

    Returns ``doc_id``, ``learned`` (whether the document is in the training set), ``n_tokens``, ``n_known`` (tokens
    seen in training), ``train_tokens`` (training set size), ``score`` (log10 probability), ``perplexity``, and a
    baseline ``unigram_score`` with the same smoothing. A null or empty text has only the end-of-text token. If the
    training set is empty, all tokens are unknown and the unigram score is 0.
    """
    is_train = F.coalesce(train_filter, F.lit(False))
    df = docs.select(
        F.col("doc_id").cast("long"),
        is_train.alias("learned"),
        null_to_empty("text").alias("text"),
    )
    train_df = df.filter("learned").select("text")
    lexicon = cluster_words(
        train_df,
        settings.n_classes,
        settings.core_words,
        settings.min_count,
        settings.broadcast_hashes,
    )
    encoded_df = checkpoint(_encode_word_classes(df, lexicon, settings))

    count_fn = partial(_count_transitions, n_classes=settings.n_classes)
    counts_df = (
        encoded_df.filter("learned")
        .select("classes")
        .mapInArrow(count_fn, "cell long, n long")
    )
    transitions = sum_matrices(counts_df, settings.n_classes, settings.n_classes)
    words_per_class = np.zeros(settings.n_classes)
    for word_class, size in lexicon.groupBy("word_class").count().collect():
        words_per_class[word_class] = size

    score_fn = partial(
        _score,
        transitions=transitions,
        words=words_per_class,
        smoothing=settings.smoothing,
    )
    scored_df = encoded_df.mapInArrow(score_fn, _SCORE_SCHEMA)
    return derive(
        scored_df,
        train_tokens=f"{int(transitions.sum())}L",
        perplexity="power(10, -score / n_tokens)",
    )


def _encode_word_classes(
    df: DataFrame, lexicon: DataFrame, settings: Settings
) -> DataFrame:
    """Encode each text as one class ID byte per word, with its known-word count and sum of smoothed log counts.

    A bounded set of frequent words is resolved map-side from a broadcast table. The rest are joined with the
    lexicon, which keeps the result exact while avoiding skew from hot join keys.
    """
    frequent = lexicon.filter(
        F.col("n") > count_at_rank(lexicon, settings.broadcast_words)
    ).toArrow()
    frequent_bc = df.sparkSession.sparkContext.broadcast(frequent)
    lookup_fn = partial(
        _look_up_frequent, frequent=frequent_bc, smoothing=settings.smoothing
    )
    partial_df = df.mapInArrow(
        lookup_fn, f"{_TEXT_STATS_SCHEMA}, others string, places array<int>"
    )
    partial_df = checkpoint(derive(partial_df, row="monotonically_increasing_id()"))

    misses_df = partial_df.filter("others != ''").selectExpr(
        "row", "posexplode(split(others, ' ')) AS (number, word)"
    )
    matched_df = aggregate(
        misses_df.join(lexicon, "word"),
        ["row"],
        found="collect_list(struct(number, n, word_class))",
    )
    merge_fn = partial(_merge_infrequent_words, smoothing=settings.smoothing)
    return (
        partial_df.drop("others")
        .join(matched_df, "row", "left")
        .mapInArrow(merge_fn, _TEXT_STATS_SCHEMA)
    )


def _look_up_frequent(
    batches: Iterator[pa.RecordBatch], frequent: Broadcast, smoothing: float
) -> Iterator[pa.RecordBatch]:
    """Look up words in the broadcast table. Treat misses as unknown for now, and emit them with their positions."""
    for batch, words in tokenize_batches(batches):
        entries = frequent.value.take(
            pc.index_in(words.vocabulary, frequent.value["word"].combine_chunks())
        )
        counts = entries["n"].fill_null(0).to_numpy()
        classes = (
            entries["word_class"]
            .fill_null(RARE)
            .to_numpy()
            .astype(np.uint8)[words.codes]
        )
        n_words = np.bincount(words.rows, minlength=len(batch))
        misses = np.flatnonzero((counts == 0)[words.codes])
        n_misses = np.bincount(words.rows[misses], minlength=len(batch))
        log_counts = np.bincount(
            words.rows, np.log10(counts + smoothing)[words.codes], len(batch)
        )
        stats = {
            "classes": as_binary(classes, n_words),
            "n_known": n_words - n_misses,
            "log_counts": log_counts.astype(np.float64),
            "others": pc.binary_join(
                as_lists(words.vocabulary.take(words.codes[misses]), n_misses), " "
            ),
            "places": as_lists(
                (misses - offsets(n_words)[words.rows[misses]]).astype(np.int32),
                n_misses,
            ),
        }
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "learned": batch["learned"]} | stats
        )


def _merge_infrequent_words(
    batches: Iterator[pa.RecordBatch], smoothing: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_idx = np.repeat(np.arange(len(batch)), lengths(batch["found"]))
        miss_idx, counts, word_class = (
            field.to_numpy() for field in batch["found"].flatten().flatten()
        )
        flat_idx = offsets(lengths(batch["places"]))[row_idx] + miss_idx
        classes = concat_bytes(batch["classes"]).copy()
        n_words = lengths(batch["classes"])
        classes[
            offsets(n_words)[row_idx] + batch["places"].flatten().to_numpy()[flat_idx]
        ] = word_class
        # Sum in document order so that floating-point rounding does not depend on shuffle order.
        deltas = np.log10(counts[np.argsort(flat_idx)] / smoothing + 1)
        stats = {
            "classes": as_binary(classes, n_words),
            "n_known": batch["n_known"].to_numpy() + lengths(batch["found"]),
            "log_counts": batch["log_counts"].to_numpy()
            + np.bincount(row_idx, deltas, len(batch)),
        }
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "learned": batch["learned"]} | stats
        )


def _transition_indices(classes: pa.Array, n_classes: int) -> np.ndarray:
    """Return the flat (previous class, class) matrix index of each token, including end-of-text tokens."""
    class_ids = np.insert(
        concat_bytes(classes), offsets(lengths(classes))[1:], BOUNDARY
    ).astype(np.int32)
    return np.roll(class_ids, 1) * n_classes + class_ids


def _count_transitions(
    batches: Iterator[pa.RecordBatch], n_classes: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(n_classes * n_classes, np.int64)
    for batch in batches:
        for row_slice in slices(lengths(batch["classes"])):
            counts += np.bincount(
                _transition_indices(batch["classes"][row_slice], n_classes),
                minlength=len(counts),
            )
    yield to_sparse_cells(counts)


def _score(
    batches: Iterator[pa.RecordBatch],
    transitions: np.ndarray,
    words: np.ndarray,
    smoothing: float,
) -> Iterator[pa.RecordBatch]:
    """Compute unigram and class bigram scores, which differ only in the normalizer and the transition probability."""
    class_counts = transitions.sum(axis=0)
    n_docs = int(transitions[:, BOUNDARY].sum())
    smoothed = class_counts + smoothing * words
    smoothed[[BOUNDARY, RARE]] += smoothing
    probs = (transitions + len(smoothed) * smoothed / smoothed.sum()) / (
        class_counts[:, None] + len(smoothed)
    )
    log_factors = np.log10(
        np.divide(probs, smoothed, out=np.ones_like(probs), where=smoothed > 0)
    ).ravel()
    log_total = np.log10(
        class_counts.sum() + smoothing * (words.sum() + (n_docs > 0) + 1)
    )
    for batch in batches:
        for row_slice in slices(lengths(batch["classes"])):
            chunk = batch[row_slice]
            n_tokens = lengths(chunk["classes"]) + 1
            log_counts = chunk["log_counts"].to_numpy() + np.log10(n_docs + smoothing)
            log_factor_sums = np.add.reduceat(
                log_factors[_transition_indices(chunk["classes"], len(smoothed))],
                offsets(n_tokens)[:-1],
            )
            scores = {
                "n_tokens": n_tokens,
                "n_known": chunk["n_known"].to_numpy() + (n_docs > 0),
                "unigram_score": log_counts - n_tokens * log_total,
                "score": log_counts + log_factor_sums,
            }
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "learned": chunk["learned"]} | scores
            )
