"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal (McMahan, 2013).

Each text yields two token sequences: lower-cased words and word shapes (``Hello,`` becomes ``Aa,``, and a word that
repeats the previous one gets a special shape). Shapes let the model detect low-quality text made of unseen words.
N-grams from both sequences are hashed into buckets. A bucket's value is the square root of its relative frequency.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.batches import (
    as_lists,
    hash_strings,
    splitmix64_finalize,
    sliced_udf,
    split_words,
)
from wickline.llm.columns import null_to_empty, restore_columns, stash_columns
from wickline.operators.rows import aggregate, derive
from wickline.workspace import checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)

THRESHOLD = 0.3
MAX_EXAMPLES = 50_000
EXAMPLES_PER_TASK = 4096

# (pattern, symbol) pairs that collapse runs of upper-case letters, other letters and digits into a word shape.
_WORD_SHAPE_RULES = (
    (r"\p{Lu}+", "A"),
    (r"[\p{Ll}\p{Lo}\p{M}]+", "a"),
    (r"\p{N}+", "0"),
)
_REPEATED_WORD_HASH = np.uint64(1)
_SLICE_BYTES = 1 << 20
_STATE_BLOCKS = 16
_STATE_DELTA_SCHEMA = "block long, task long, changes array<float>"


@dataclass(frozen=True)
class ClassifierConfig:
    """Feature hashing and FTRL hyperparameters. The learning rate is ``alpha / (beta + sqrt(squared gradients))``."""

    longest_ngram: int = 2
    bucket_bits: int = 18
    alpha: float = 4.0
    beta: float = 1.0
    l1: float = 0.05
    l2: float = 0.02
    epochs: int = 3

    @property
    def buckets(self) -> int:
        """The number of hashed features, which is also the index of the intercept."""
        return 1 << self.bucket_bits


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier with one weight per hash bucket, followed by the intercept."""

    weights: np.ndarray
    settings: ClassifierConfig


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    settings: ClassifierConfig = ClassifierConfig(),
    max_examples: int = MAX_EXAMPLES,
    examples_per_task: int = EXAMPLES_PER_TASK,
) -> QualityModel:
    """Train a classifier on the texts in ``docs``. ``labels`` must have a ``doc_id`` and a ``label`` of 0 or 1.

    At most ``max_examples`` labelled ids are sampled by hash. In each epoch, every task runs FTRL over its own
    partition, starting from the broadcast state, and Spark averages the results. The model does not depend on
    how the input is partitioned.

    Null labels and ids are skipped. For duplicate ids, labels are averaged and the first text in sort order is
    used. With no training examples, all weights are 0 and every text scores 0.5.
    """
    valid_labels = labels.select("doc_id", "label").dropna()
    sampled_labels = derive(
        aggregate(valid_labels, ["doc_id"], label="avg(label)"), draw="xxhash64(doc_id)"
    )
    sampled_labels = sampled_labels.orderBy("draw", "doc_id").limit(max_examples)
    texts = docs.select("doc_id", null_to_empty("text").alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    texts = aggregate(texts, ["doc_id", "draw", "label"], text="min(text)")
    n_tasks = math.ceil(texts.count() / examples_per_task)
    if not n_tasks:
        return QualityModel(np.zeros(settings.buckets + 1), settings)
    partitioned = texts.repartitionById(
        n_tasks, F.pmod("draw", F.lit(n_tasks)).cast("int")
    )
    vectorise_udf = sliced_udf(
        lambda: partial(_to_sparse_vectors, settings=settings),
        "buckets array<int>, values array<float>",
        _SLICE_BYTES,
    )
    examples = checkpoint(
        partitioned.sortWithinPartitions("draw", "doc_id").select(
            "label", vectorise_udf("text").alias("x")
        )
    )

    state = np.zeros((2, settings.buckets + 1))
    for _ in range(settings.epochs):
        broadcast_state = docs.sparkSession.sparkContext.broadcast(state)
        run_epoch = partial(_run_epoch, start=broadcast_state, settings=settings)
        mean_deltas = (
            examples.mapInArrow(run_epoch, _STATE_DELTA_SCHEMA)
            .groupBy("block")
            .applyInArrow(_average_deltas, _STATE_DELTA_SCHEMA)
            .toArrow()
        )
        state = state + pc.list_flatten(
            mean_deltas.sort_by("block")["changes"]
        ).to_numpy().reshape(state.shape)
        broadcast_state.destroy()
    return QualityModel(_compute_ftrl_weights(*state, settings), settings)


def with_quality_score(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a quality ``score`` from 0 to 1 and a ``predicted`` label that is 1 if the score is at least ``threshold``.

    Scoring uses a sparse dot product with the weights, so a null or empty text is scored by the intercept alone.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    settings = model.settings
    score_udf = sliced_udf(
        lambda: partial(
            _score_texts, weights=broadcast_weights.value, settings=settings
        ),
        "double",
        _SLICE_BYTES,
    )
    scored = docs.withColumn("score", score_udf(null_to_empty("text")))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows whose text scores at least ``threshold``, preserving the input columns."""
    return restore_columns(
        with_quality_score(stash_columns(docs, "text"), model, threshold).filter(
            "predicted = 1"
        ),
        docs,
    )


def _extract_features(
    texts: pa.Array, settings: ClassifierConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row, bucket and value of every non-zero feature, ordered by row. The intercept's value is 1."""
    words = split_words(texts)
    shapes = words.vocabulary
    for pattern, symbol in _WORD_SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    shapes = shapes.dictionary_encode()
    word_hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.codes]
    shape_hashes = ~hash_strings(shapes.dictionary)[shapes.indices.to_numpy()][
        words.codes
    ]
    shape_hashes[1:][
        (word_hashes[1:] == word_hashes[:-1]) & (words.rows[1:] == words.rows[:-1])
    ] = _REPEATED_WORD_HASH

    n_features = settings.buckets + 1
    flat_indices = [np.arange(len(texts)) * n_features + settings.buckets]
    for tokens in (word_hashes, shape_hashes):
        ngrams = tokens
        for length in range(1, settings.longest_ngram + 1):
            rows = words.rows[: len(ngrams)]
            in_same_text = rows == words.rows[length - 1 :]
            flat_indices.append(
                (rows * n_features + (ngrams.view(np.int64) & (settings.buckets - 1)))[
                    in_same_text
                ]
            )
            ngrams = splitmix64_finalize(ngrams[:-1]) + tokens[length:]
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    rows, buckets = np.divmod(flat_indices, n_features)
    values = np.sqrt(counts / np.maximum(np.bincount(rows, counts) - 1, 1)[rows])
    return rows, buckets, np.where(buckets == settings.buckets, 1.0, values)


def _to_sparse_vectors(texts: pa.Array, settings: ClassifierConfig) -> pa.StructArray:
    rows, buckets, values = _extract_features(texts, settings)
    fields = [
        as_lists(entries, np.bincount(rows))
        for entries in (buckets.astype(np.int32), values.astype(np.float32))
    ]
    return pa.StructArray.from_arrays(fields, ["buckets", "values"])


def _score_texts(
    texts: pa.Array, weights: np.ndarray, settings: ClassifierConfig
) -> pa.Array:
    rows, buckets, values = _extract_features(texts, settings)
    return pa.array(_sigmoid(np.bincount(rows, weights[buckets] * values)))


def _run_epoch(
    batches: Iterator[pa.RecordBatch], start: Broadcast, settings: ClassifierConfig
) -> Iterator[pa.RecordBatch]:
    """Update the FTRL accumulators for each example in a partition and yield their deltas as dense blocks."""
    z, n = start.value.copy()
    for batch in batches:
        buckets, values = (
            field.to_numpy(zero_copy_only=False) for field in batch["x"].flatten()
        )
        for label, indices, x in zip(batch["label"].to_numpy(), buckets, values):
            prev_n = n[indices]
            weights = _compute_ftrl_weights(z[indices], prev_n, settings)
            gradient = (_sigmoid(weights @ x) - label) * x
            z[indices] += (
                gradient
                - weights
                * (np.sqrt(prev_n + gradient**2) - np.sqrt(prev_n))
                / settings.alpha
            )
            n[indices] = prev_n + gradient**2
    deltas = np.array_split(
        (np.stack([z, n]) - start.value).astype(np.float32).ravel(), _STATE_BLOCKS
    )
    partition_ids = np.full(_STATE_BLOCKS, TaskContext.get().partitionId())
    yield pa.record_batch(
        {"block": np.arange(_STATE_BLOCKS), "task": partition_ids, "changes": deltas}
    )


def _average_deltas(block: pa.Table) -> pa.Table:
    """Average one block's deltas across tasks, in a fixed order so that completion order cannot affect the model."""
    deltas = (
        pc.list_flatten(block.sort_by("task")["changes"])
        .to_numpy()
        .reshape(len(block), -1)
    )
    return block[:1].set_column(2, "changes", pa.array([deltas.mean(axis=0)]))


def _compute_ftrl_weights(
    z: np.ndarray, n: np.ndarray, settings: ClassifierConfig
) -> np.ndarray:
    """Compute the weights that minimise the cumulative regularised loss. A weight is exactly 0 if ``|z| <= l1``."""
    soft_thresholded = np.clip(z, -settings.l1, settings.l1) - z
    return soft_thresholded / (
        (settings.beta + np.sqrt(n)) / settings.alpha + settings.l2
    )


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
