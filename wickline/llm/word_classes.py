"""Cluster words into classes from corpus-wide bigram counts using the exchange algorithm (Kneser and Ney, 1993).

The objective is the likelihood of a class bigram model. The most frequent words are first clustered sequentially on
a count matrix of bounded size. In each later iteration, the executors find the best move for every word. Moves that
help individually can hurt in combination, especially those with the highest gain. The highest-gain words therefore
get their own slots in the matrix and move sequentially, after the others have moved in parallel.

The bigrams stay on the executors. Hashes and classes are broadcast for a bounded number of frequent words; the
classes of all other words are stored in a DataFrame.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import count, pairwise
from math import prod
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.bigram_blocks import (
    count_bigrams,
    get_forward_bigrams,
    read_blocks,
    split_keys,
    with_tail_classes,
)
from wickline.llm.class_moves import MoveFinder, class_contexts, x_log_x_delta, x_log_x
from wickline.llm.vocabulary import (
    FIRST_LEARNED,
    RARE,
    WordIdLayout,
    Vocabulary,
    count_words,
    lookup_head_ids,
    build_vocabulary,
)
from wickline.operators.rows import aggregate, derive
from wickline.workspace import checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)

# At nine bytes per word, the broadcasts total 19 MB.
BROADCAST_HASHES = 1 << 21
_MAX_SWEEPS = 20
# Converged when the total estimated log-likelihood gain per token drops to this value (0.1% of perplexity).
_CONVERGENCE_TOLERANCE = 1e-3
_WORDS_PER_BATCH = 256
# How many of the four hash buckets move in parallel; fewer are tried if the likelihood does not improve. After the
# first iterations some words are always held back, since neighbours that move together can oscillate indefinitely.
_MOVE_BUCKET_LIMITS = (4, 3, 1, 0)
_UNRESTRICTED_SWEEPS = 2
_MOVES_SCHEMA = "number int, wanted short, gain double"


class _ClassAssignment(NamedTuple):
    """``head`` classes by word id, ``tail`` rows with ``word_class``, and the resulting blocks and class bigrams."""

    head: np.ndarray
    tail: DataFrame | None
    blocks: DataFrame
    pairs: np.ndarray


class _ProposedMoves(NamedTuple):
    """Proposed target classes (``wanted``) and their total estimated gain, with each move evaluated independently.

    Each move has a ``number`` (word id), ``hash``, ``word_class``, ``gain`` and ``lot`` (hash bucket). ``head``
    contains only words with a proposed move, while ``tail`` contains all tail words.
    """

    head: pa.Table
    tail: DataFrame | None
    promised: float

    def strongest(self, limit: int) -> pa.Table:
        """Return up to ``limit`` moves with the highest gain."""
        moves = self.head
        if self.tail is not None:
            tail_moves = (
                self.tail.filter(F.isnotnull("wanted"))
                .orderBy(F.desc("gain"), "hash")
                .limit(limit)
            )
            moves = pa.concat_tables(
                [
                    moves,
                    tail_moves.select(moves.column_names).toArrow().cast(moves.schema),
                ]
            )
        return moves.sort_by([("gain", "descending"), ("hash", "ascending")])[:limit]

    def head_after(self, head: np.ndarray, bucket_limit: int) -> np.ndarray:
        """Return the ``head`` classes after applying the moves in buckets below ``bucket_limit``."""
        updated = head.astype(np.int32)
        moves = self.head.filter(self.head["lot"].to_numpy() < bucket_limit)
        updated[moves["number"].to_numpy()] = moves["wanted"].to_numpy()
        return updated

    def tail_after(self, bucket_limit: int) -> DataFrame | None:
        """Return the tail, if any, after applying the moves in buckets below ``bucket_limit``."""
        if self.tail is None:
            return None
        new_class = F.when(F.col("lot") < bucket_limit, F.col("wanted"))
        return self.tail.withColumn(
            "word_class", F.coalesce(new_class, "word_class")
        ).drop("lot", "wanted", "gain")


def sum_matrices(cells: DataFrame, *shape: int) -> np.ndarray:
    """Sum ``n`` by flat ``cell`` index and return the totals as a dense array of the given shape."""
    summed = aggregate(cells, ["cell"], n="sum(n)").toArrow()
    totals = np.zeros(prod(shape))
    totals[summed["cell"].to_numpy()] = summed["n"].to_numpy()
    return totals.reshape(shape)


def to_sparse_cells(counts: np.ndarray) -> pa.RecordBatch:
    """Convert one task's counts to sparse rows for ``sum_matrices``."""
    cells = np.flatnonzero(counts)
    return pa.record_batch({"cell": cells, "n": counts[cells]})


def cluster_words(
    texts: DataFrame,
    n_classes: int,
    core_words: int,
    min_count: int,
    broadcast_hashes: int = BROADCAST_HASHES,
) -> DataFrame:
    """Return each ``word`` in the texts with its count ``n`` and ``word_class``, backed by checkpoints.

    Words that occur fewer than ``min_count`` times stay in the rare class to avoid overfitting to their neighbours.
    At most ``broadcast_hashes`` words are collected or broadcast. This limit affects performance but not the result.
    """
    if not FIRST_LEARNED < n_classes <= 256:
        raise ValueError("n_classes must be from 3 to 256")
    counts = count_words(texts)
    vocabulary = build_vocabulary(
        counts,
        min_count,
        max(n_classes + 1, FIRST_LEARNED + core_words),
        broadcast_hashes,
    )
    bigrams = count_bigrams(texts, vocabulary)
    core_rows = (
        counts.filter(F.col("n") >= min_count)
        .orderBy(F.desc("n"), "word")
        .limit(core_words)
        .collect()
    )
    initial = _cluster_core_words(
        bigrams, vocabulary, [row.word for row in core_rows], n_classes
    )
    refined = _refine_classes(bigrams, vocabulary, initial)

    classes = texts.sparkSession.sparkContext.broadcast(refined.head)
    label_fn = partial(
        _label_words,
        hashes=vocabulary.hashes,
        numbering=vocabulary.numbering,
        classes=classes,
    )
    lexicon = checkpoint(
        vocabulary.head.mapInArrow(label_fn, "word string, n long, word_class int")
    )
    if refined.tail is not None:
        lexicon = lexicon.union(refined.tail.select(*lexicon.columns))
    return lexicon.union(
        counts.filter(F.col("n") < min_count).withColumn("word_class", F.lit(RARE))
    )


def exchange(
    bigrams: np.ndarray, n_classes: int, start: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily move each word to its maximum-likelihood class; return the classes and class bigram counts.

    The trailing rows and columns of ``bigrams`` are words, with initial classes given by ``start``. Each earlier row
    and column aggregates the remaining words of one class. If ``start`` is None, everything after the reserved
    classes is a word, and initial classes are assigned round-robin.
    """
    if start is None:
        start = FIRST_LEARNED + np.arange(len(bigrams) - FIRST_LEARNED) % (
            n_classes - FIRST_LEARNED
        )
    first_word = len(bigrams) - len(start)
    classes = np.concatenate([np.arange(first_word), start])
    one_hot = np.eye(n_classes)[classes]
    pairs = one_hot.T @ bigrams @ one_hot
    for _ in range(_MAX_SWEEPS if len(start) else 0):
        prev_classes = classes.copy()
        contexts = class_contexts(bigrams, classes, n_classes)
        for word in (
            first_word
            + MoveFinder(pairs).best(classes[first_word:], contexts[first_word:])[0]
        ):
            current_class = classes[word]
            self_loops = bigrams[word, word]
            outgoing, incoming = (
                np.bincount(classes, counts, n_classes)
                for counts in (bigrams[word], bigrams[:, word])
            )
            outgoing[current_class] -= self_loops
            incoming[current_class] -= self_loops
            _add_word(pairs, current_class, -outgoing, -incoming, -self_loops)
            gains = _likelihood_gains(pairs, outgoing, incoming, self_loops)
            best = FIRST_LEARNED + gains[FIRST_LEARNED:].argmax()
            classes[word] = (
                current_class
                if np.isclose(gains[best], gains[current_class], rtol=1e-10)
                else best
            )
            _add_word(pairs, classes[word], outgoing, incoming, self_loops)
        if np.array_equal(classes, prev_classes):
            break
    return classes.astype(np.uint8), pairs


def _add_word(
    pairs: np.ndarray,
    word_class: int,
    outgoing: np.ndarray,
    incoming: np.ndarray,
    self_loops: float,
) -> None:
    pairs[word_class] += outgoing
    pairs[:, word_class] += incoming
    pairs[word_class, word_class] += self_loops


def _likelihood_gains(
    pairs: np.ndarray, outgoing: np.ndarray, incoming: np.ndarray, self_loops: float
) -> np.ndarray:
    """Return the log-likelihood gain from adding a word with these bigram counts to each class."""
    diag = pairs.diagonal()
    sizes = pairs.sum(axis=1) + incoming
    rows = x_log_x_delta(pairs, outgoing).sum(axis=1) - x_log_x_delta(diag, outgoing)
    cols = x_log_x_delta(pairs.T, incoming).sum(axis=1) - x_log_x_delta(diag, incoming)
    return (
        rows
        + cols
        + x_log_x_delta(diag, outgoing + incoming + self_loops)
        - 2 * x_log_x_delta(sizes, outgoing.sum() + self_loops)
    )


def _log_likelihood(pairs: np.ndarray) -> float:
    return x_log_x(pairs).sum() - 2 * x_log_x(pairs.sum(axis=1)).sum()


def _cluster_core_words(
    bigrams: DataFrame, vocabulary: Vocabulary, words: list[str], n_classes: int
) -> _ClassAssignment:
    """Cluster the core ``words``, counting bigrams with one slot per core word and all other words treated as rare."""
    width = FIRST_LEARNED + len(words)
    tail = vocabulary.tail
    word_ids = lookup_head_ids(
        pa.array(words, pa.string()),
        vocabulary.hashes.value,
        vocabulary.numbering,
        RARE,
    )
    slots = np.full(vocabulary.numbering.tail, RARE, np.min_scalar_type(width))
    slots[word_ids] = np.arange(FIRST_LEARNED, width)
    if tail is not None:
        slots_df = bigrams.sparkSession.createDataFrame(
            enumerate(words, FIRST_LEARNED), "word_class int, word string"
        )
        tail = tail.join(F.broadcast(slots_df), "word", "left").fillna(
            RARE, "word_class"
        )
    return _run_exchange(
        bigrams,
        vocabulary.numbering,
        slots,
        tail,
        width,
        partial(exchange, n_classes=n_classes),
    )


def _refine_classes(
    bigrams: DataFrame, vocabulary: Vocabulary, current: _ClassAssignment
) -> _ClassAssignment:
    """Repeatedly propose and apply each word's best move until convergence."""
    for iteration in count():
        moves = _propose_moves(current, vocabulary, iteration)
        if moves.promised <= _CONVERGENCE_TOLERANCE * current.pairs.sum():
            break
        bucket_limits = (
            _MOVE_BUCKET_LIMITS
            if iteration < _UNRESTRICTED_SWEEPS
            else _MOVE_BUCKET_LIMITS[1:]
        )
        trials = (
            _apply_moves(bigrams, vocabulary.numbering, current, moves, limit)
            for limit in bucket_limits
        )
        improved = next(
            (
                trial
                for trial in trials
                if _log_likelihood(trial.pairs) > _log_likelihood(current.pairs)
            ),
            None,
        )
        if improved is None:
            break
        current = improved
    return current


def _apply_moves(
    bigrams: DataFrame,
    numbering: WordIdLayout,
    current: _ClassAssignment,
    moves: _ProposedMoves,
    bucket_limit: int,
) -> _ClassAssignment:
    """Apply moves in buckets below ``bucket_limit`` in parallel, then the top moves from any bucket sequentially."""
    n_classes = len(current.pairs)
    top_moves = moves.strongest(numbering.head - n_classes)
    width = n_classes + len(top_moves)
    slots = moves.head_after(current.head, bucket_limit)
    tail = moves.tail_after(bucket_limit)
    word_ids = top_moves["number"].to_numpy()
    top_slots = np.arange(n_classes, width, dtype=np.int32)
    slots[word_ids[word_ids < numbering.tail]] = top_slots[word_ids < numbering.tail]
    if tail is not None:
        slots_df = bigrams.sparkSession.createDataFrame(
            pa.table({"number": word_ids, "place": top_slots})
        )
        tail = derive(
            tail.join(F.broadcast(slots_df), "number", "left"),
            word_class="coalesce(place, word_class)",
        )
        tail = tail.drop("place")
    # Move words out of the rare class together; otherwise the last one would keep it as a singleton class.
    source, target, buckets = (
        top_moves[column].to_numpy() for column in ("word_class", "wanted", "lot")
    )
    cluster_fn = partial(
        exchange,
        n_classes=n_classes,
        start=np.where((source == RARE) & (buckets < bucket_limit), target, source),
    )
    return _run_exchange(bigrams, numbering, slots, tail, width, cluster_fn)


def _run_exchange(
    bigrams: DataFrame,
    numbering: WordIdLayout,
    places: np.ndarray,
    tail: DataFrame | None,
    width: int,
    cluster_fn: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
) -> _ClassAssignment:
    """Count bigrams between matrix slots, cluster the slots, and assign each word the class of its slot.

    ``places`` maps head word ids to slots, and ``tail`` stores its slots in the ``word_class`` column.
    """
    places[:width] = np.arange(width)
    blocks = bigrams if tail is None else with_tail_classes(bigrams, tail, numbering)
    slots_broadcast = blocks.sparkSession.sparkContext.broadcast(places)
    cells = blocks.mapInArrow(
        partial(_count_slot_bigrams, places=slots_broadcast, width=width),
        "cell long, n long",
    )
    classes, pairs = cluster_fn(sum_matrices(cells, width, width))
    slots_broadcast.destroy()
    if tail is not None:
        tail = derive(
            tail, word_class=f"array({', '.join(map(str, classes))})[word_class]"
        )
    return _ClassAssignment(classes[places], tail, blocks, pairs)


def _propose_moves(
    current: _ClassAssignment, vocabulary: Vocabulary, iteration: int
) -> _ProposedMoves:
    """Find each word's best class with all other words held fixed. Only head moves are collected to the driver.

    A word's bucket (``lot``) is two bits of its hash. Each ``iteration`` uses different bits so that every word gets
    a chance to move. Buckets do not depend on the head/tail split.
    """
    numbering = vocabulary.numbering
    tail = current.tail
    shift = 2 * iteration % 64
    head_broadcast = current.blocks.sparkSession.sparkContext.broadcast(current.head)
    choose_fn = partial(
        _choose_classes,
        head=head_broadcast,
        pairs=current.pairs,
        first_word=numbering.head,
    )
    is_head = F.col("block") < numbering.n_blocks
    head_moves = (
        current.blocks.filter(is_head).mapInArrow(choose_fn, _MOVES_SCHEMA).toArrow()
    )
    word_ids, targets, gains = (column.to_numpy() for column in head_moves.columns)
    hashes = vocabulary.hashes.value[word_ids - numbering.head].view(np.int64)
    total_gain = gains.sum()
    if tail is not None:
        tail = checkpoint(
            tail.join(
                current.blocks.filter(~is_head).mapInArrow(choose_fn, _MOVES_SCHEMA),
                "number",
                "left",
            )
        )
        total_gain += tail.agg(F.sum("gain")).first()[0] or 0
        tail = derive(tail, lot=f"shiftright(hash, {shift}) & 3")
    head_broadcast.destroy()
    columns = {
        "number": word_ids,
        "hash": hashes,
        "word_class": current.head[word_ids],
        "lot": hashes >> shift & 3,
    }
    return _ProposedMoves(
        pa.table(columns | {"wanted": targets, "gain": gains}), tail, total_gain
    )


def _label_words(
    batches: Iterator[pa.RecordBatch],
    hashes: Broadcast,
    numbering: WordIdLayout,
    classes: Broadcast,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        word_classes = classes.value[
            lookup_head_ids(batch["word"], hashes.value, numbering, RARE)
        ]
        yield batch.append_column("word_class", pa.array(word_classes.astype(np.int32)))


def _count_slot_bigrams(
    batches: Iterator[pa.RecordBatch], places: Broadcast, width: int
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(width * width, np.int64)
    for block in read_blocks(batches):
        first, second, counts = get_forward_bigrams(block.keys, block.counts)
        cells = block.classes(first, places.value).astype(
            np.int64
        ) * width + block.classes(second, places.value)
        np.add.at(totals, cells, counts)
    yield to_sparse_cells(totals)


def _choose_classes(
    batches: Iterator[pa.RecordBatch],
    head: Broadcast,
    pairs: np.ndarray,
    first_word: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the id, target class and gain of each word that has a better class. Ties go to the lower class id."""
    finder, n_classes = MoveFinder(pairs), len(pairs)
    for block in read_blocks(batches):
        min_id, max_id = split_keys(block.keys[[0, -1]])[0]
        batch_starts = range(max(min_id, first_word), max_id + 1, _WORDS_PER_BATCH)
        moves = []
        for start, end in pairwise([*batch_starts, batch_starts.stop]):
            current_classes = block.classes(np.arange(start, end), head.value)
            offsets, targets, gains = finder.best(
                current_classes, block.contexts(start, end, head.value, n_classes)
            )
            moves.append(
                ((start + offsets).astype(np.int32), targets.astype(np.int16), gains)
            )
        if moves:
            yield pa.record_batch(
                list(map(np.concatenate, zip(*moves))), ["number", "wanted", "gain"]
            )
