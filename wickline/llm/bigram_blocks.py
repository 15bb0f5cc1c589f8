"""Corpus word bigram counts, packed into blocks of consecutive word IDs that stay on the executors.

Each bigram is indexed by both of its words, so a block contains all the counts needed to assign its words to classes.
A task gets the classes of head words from a broadcast and those of its own tail words from a join. To resolve tail
neighbours, each tail word's counts are aggregated by class and shuffled to its neighbours' blocks. This bounds the
neighbours of a very frequent word by the head size plus the number of classes, regardless of vocabulary size.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.batches import TokenizedTexts
from wickline.llm.vocabulary import (
    BLOCK_TOKENS,
    BOUNDARY,
    NUMBER_BITS,
    RARE,
    WordIdLayout,
    Vocabulary,
    lookup_head_ids,
    tokenize_batches,
)
from wickline.operators.rows import aggregate, derive
from wickline.workspace import checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)

# Key layout, from high to low bits: indexed word ID, direction bit (set if the neighbour comes first), neighbour ID.
_WORD_SHIFT = NUMBER_BITS + 1
_BEFORE = 1 << NUMBER_BITS
_BLOCK_SCHEMA = "block long, size long, bigrams binary"

Counts = tuple[np.ndarray, np.ndarray]


class Block(NamedTuple):
    """Sorted ``keys`` and their ``counts``. Tail blocks also store word classes in ``own``, from ID ``first`` on."""

    keys: np.ndarray
    counts: np.ndarray
    first: int = 0
    own: np.ndarray | None = None

    def classes(self, word_ids: np.ndarray, head: np.ndarray) -> np.ndarray:
        """Look up classes for word IDs occurring in this block. ``head`` maps all IDs below the tail to classes."""
        if self.own is not None:
            word_ids = np.where(
                word_ids < self.first,
                word_ids,
                self.own.take(word_ids - self.first, mode="clip"),
            )
        return head.take(word_ids)

    def contexts(
        self, start_id: int, end_id: int, head: np.ndarray, n_classes: int
    ) -> np.ndarray:
        """Count the classes following and preceding each word in an ID range. Self-bigrams use an extra class."""
        key_range = slice(
            *np.searchsorted(
                self.keys, [start_id << _WORD_SHIFT, end_id << _WORD_SHIFT]
            )
        )
        keys = self.keys[key_range]
        neighbour_ids = keys & _BEFORE - 1
        neighbour_classes = self.classes(neighbour_ids, head).astype(np.int16)
        neighbour_classes[neighbour_ids == keys >> _WORD_SHIFT] = n_classes
        bins = ((keys >> NUMBER_BITS) - 2 * start_id) * (
            n_classes + 1
        ) + neighbour_classes
        return np.bincount(
            bins, self.counts[key_range], (end_id - start_id) * 2 * (n_classes + 1)
        ).reshape(end_id - start_id, 2, -1)


def count_bigrams(texts_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return checkpointed bigram counts, one row per ``block``. Out-of-vocabulary words count as the rare class."""
    lookup_kwargs = {"hashes": vocabulary.hashes, "numbering": vocabulary.numbering}
    partials_df = texts_df.mapInArrow(
        partial(_count_head_bigrams, **lookup_kwargs), _BLOCK_SCHEMA
    )
    if vocabulary.tail is not None:
        schema = (
            "first long, first_word string, second long, second_word string, n long"
        )
        partials_df = partials_df.union(
            _join_word_ids(
                texts_df.mapInArrow(
                    partial(_emit_unresolved_bigrams, **lookup_kwargs), schema
                ),
                vocabulary,
            )
        )
    return checkpoint(_merge_blocks(partials_df, vocabulary.numbering)).coalesce(
        vocabulary.numbering.n_blocks
    )


def with_tail_classes(
    blocks_df: DataFrame, tail_df: DataFrame, numbering: WordIdLayout
) -> DataFrame:
    """Replace each tail neighbour with its ``word_class`` from ``tail_df`` and return the checkpointed blocks."""
    sorted_classes_expr = (
        "sort_array(collect_list(struct(number, word_class))).word_class"
    )
    classes_df = aggregate(
        tail_df, ["block"], first="min(number)", classes=sorted_classes_expr
    )
    propagated_df = blocks_df.join(classes_df, "block").mapInArrow(
        partial(_propagate_tail_classes, numbering=numbering), _BLOCK_SCHEMA
    )
    merged_df = _merge_blocks(
        blocks_df.filter(F.col("block") < numbering.n_blocks).union(propagated_df),
        numbering,
    )
    return checkpoint(merged_df.join(classes_df, "block", "left"))


def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """Deserialize the rows from ``count_bigrams`` or ``with_tail_classes``, one block at a time."""
    for batch in batches:
        for row, (_, keys, counts) in enumerate(_unpack_blocks([batch])):
            if "first" in batch.column_names and batch["first"][row].is_valid:
                yield Block(
                    keys,
                    counts,
                    batch["first"][row].as_py(),
                    batch["classes"][row].values.to_numpy(),
                )
            else:
                yield Block(keys, counts)


def split_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode each key into the indexed word ID, whether the neighbour precedes it, and the neighbour ID."""
    return keys >> _WORD_SHIFT, keys & _BEFORE > 0, keys & _BEFORE - 1


def get_forward_bigrams(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first word ID, second word ID and count of each bigram indexed by its first word."""
    forward = np.flatnonzero(keys & _BEFORE == 0)
    return keys[forward] >> _WORD_SHIFT, keys[forward] & _BEFORE - 1, counts[forward]


def _count_bigram_keys(word_ids: np.ndarray, words: TokenizedTexts) -> Counts:
    """Return sorted bigram keys and counts for tokenized texts, given an ID for each word in their vocabulary."""
    token_ids = word_ids[words.codes]
    is_text_start = np.diff(words.rows, prepend=-1) != 0
    prev_ids = np.roll(token_ids, 1)
    next_ids = np.roll(token_ids, -1)
    prev_ids[is_text_start] = next_ids[np.roll(is_text_start, -1)] = BOUNDARY
    prefixes = token_ids << _WORD_SHIFT
    start_keys = BOUNDARY << _WORD_SHIFT | token_ids[is_text_start]
    return np.unique(
        np.concatenate(
            [start_keys, prefixes | next_ids, prefixes | _BEFORE | prev_ids]
        ),
        return_counts=True,
    )


def _count_head_bigrams(
    batches: Iterator[pa.RecordBatch], hashes: Broadcast, numbering: WordIdLayout
) -> Iterator[pa.RecordBatch]:
    """Count the bigrams that need no join. Without a tail this covers all bigrams, as unknown words must be rare."""
    has_tail = numbering.end > numbering.tail
    for _, words in tokenize_batches(batches):
        vocab_ids = lookup_head_ids(
            words.vocabulary,
            hashes.value,
            numbering,
            numbering.tail if has_tail else RARE,
        )
        keys, counts = _count_bigram_keys(vocab_ids, words)
        if has_tail:
            word_ids, _, neighbour_ids = split_keys(keys)
            is_resolved = np.maximum(word_ids, neighbour_ids) < numbering.tail
            keys = keys[is_resolved]
            counts = counts[is_resolved]
        yield from _split_into_blocks(keys, counts, numbering)


def _emit_unresolved_bigrams(
    batches: Iterator[pa.RecordBatch], hashes: Broadcast, numbering: WordIdLayout
) -> Iterator[pa.RecordBatch]:
    """Yield bigrams containing a non-head word, emitted as a string with ``RARE`` as its placeholder ID."""
    for _, words in tokenize_batches(batches):
        temp_ids = numbering.tail + np.arange(len(words.vocabulary))
        vocab_ids = lookup_head_ids(words.vocabulary, hashes.value, numbering, temp_ids)
        first_ids, second_ids, counts = get_forward_bigrams(
            *_count_bigram_keys(vocab_ids, words)
        )
        needs_join = np.maximum(first_ids, second_ids) >= numbering.tail
        columns = {}
        for side, word_ids in (
            ("first", first_ids[needs_join]),
            ("second", second_ids[needs_join]),
        ):
            is_resolved = word_ids < numbering.tail
            columns[side] = np.where(is_resolved, word_ids, RARE)
            columns[f"{side}_word"] = words.vocabulary.take(
                pa.array(word_ids - numbering.tail, mask=is_resolved)
            )
        yield pa.record_batch(columns | {"n": counts[needs_join]})


def _join_word_ids(bigrams_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Join bigrams to tail IDs and return partial blocks. Frequent words are in the head, so no join key is hot."""
    numbering = vocabulary.numbering
    for side, other_side in (("first", "second"), ("second", "first")):
        # If this side is resolved, key on the other word to avoid skew. The leading space prevents a match.
        keyed_df = derive(
            bigrams_df, word=f"coalesce({side}_word, concat(' ', {other_side}_word))"
        )
        joined_df = keyed_df.join(
            vocabulary.tail.select("word", "number"), "word", "left"
        )
        bigrams_df = derive(joined_df, **{side: f"coalesce(number, {side})"}).drop(
            "word", "number"
        )
    stack_expr = (
        f"stack(2, first, 0L, second, second, {_BEFORE}L, first) AS (word, side, other)"
    )
    indexed_df = bigrams_df.selectExpr(stack_expr, "n").filter(
        f"word >= {numbering.tail} OR other < {numbering.tail}"
    )
    counts_df = aggregate(
        derive(indexed_df, key=f"shiftleft(word, {_WORD_SHIFT}) | side | other"),
        ["key"],
        n="sum(n)",
    )
    return counts_df.orderBy("key").mapInArrow(
        partial(_pack_sorted, numbering=numbering), _BLOCK_SCHEMA
    )


def _pack_sorted(
    batches: Iterator[pa.RecordBatch], numbering: WordIdLayout
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from _split_into_blocks(
            batch["key"].to_numpy(), batch["n"].to_numpy(), numbering
        )


def _propagate_tail_classes(
    batches: Iterator[pa.RecordBatch], numbering: WordIdLayout
) -> Iterator[pa.RecordBatch]:
    """Yield the bigrams each tail block retains, plus per-class counts for its neighbours' blocks."""
    for keys, counts, start_id, tail_classes in read_blocks(batches):
        word_ids, _, neighbour_ids = split_keys(keys)
        is_outgoing = neighbour_ids != word_ids
        is_retained = (neighbour_ids == word_ids) | (neighbour_ids < numbering.tail)
        outgoing_keys = (
            neighbour_ids << _WORD_SHIFT
            | ~keys & _BEFORE
            | tail_classes[word_ids - start_id]
        )
        yield from _split_into_blocks(
            *_sum_counts_by_key(
                [
                    (keys[is_retained], counts[is_retained]),
                    (outgoing_keys[is_outgoing], counts[is_outgoing]),
                ]
            ),
            numbering,
        )


def _merge_blocks(partials_df: DataFrame, numbering: WordIdLayout) -> DataFrame:
    partitioned_df = partials_df.repartitionById(
        numbering.n_blocks, F.col("block").cast("int")
    ).sortWithinPartitions("block")
    return partitioned_df.mapInArrow(_merge_partial_blocks, _BLOCK_SCHEMA)


def _merge_partial_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge rows sorted by block into one row per block, summing incrementally as frequent words have many rows."""
    for block_id, partials in groupby(_unpack_blocks(batches), key=lambda row: row[0]):
        buffer, n_pending = [], 0
        for _, keys, counts in partials:
            buffer.append((keys, counts))
            n_pending += len(keys)
            if n_pending > max(BLOCK_TOKENS, len(buffer[0][0])):
                buffer = [_sum_counts_by_key(buffer)]
                n_pending = 0
        yield _pack_block(block_id, *_sum_counts_by_key(buffer))


def _sum_counts_by_key(partial_counts: list[Counts]) -> Counts:
    keys, counts = map(np.concatenate, zip(*partial_counts))
    order = np.argsort(keys, kind="stable")
    starts = _run_starts(keys[order])
    return keys[order[starts]], np.add.reduceat(counts[order], starts)


def _split_into_blocks(
    keys: np.ndarray, counts: np.ndarray, numbering: WordIdLayout
) -> Iterator[pa.RecordBatch]:
    """Split sorted keys and their counts by block, yielding one row per non-empty block."""
    word_starts = _run_starts(keys >> _WORD_SHIFT)
    block_ids = numbering.blocks(keys[word_starts] >> _WORD_SHIFT)
    block_starts = _run_starts(block_ids)
    for block_id, (start, end) in zip(
        block_ids[block_starts], pairwise([*word_starts[block_starts], len(keys)])
    ):
        yield _pack_block(block_id, keys[start:end], counts[start:end])


def _pack_block(block_id: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """Serialize sorted keys and their counts into one row. Delta encoding and byte shuffling improve compression."""
    byte_planes = (
        np.concatenate([np.diff(keys, prepend=0), counts])
        .view(np.uint8)
        .reshape(-1, 8)
        .T
    )
    compressed = pa.compress(
        np.ascontiguousarray(byte_planes).ravel(), "zstd", asbytes=True
    )
    return pa.record_batch(
        {"block": [block_id], "size": [byte_planes.size], "bigrams": [compressed]}
    )


def _unpack_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in batches:
        for block_id, size, compressed in zip(
            batch["block"], batch["size"], batch["bigrams"]
        ):
            byte_planes = np.frombuffer(
                pa.decompress(compressed.as_buffer(), size.as_py(), "zstd"), np.uint8
            ).reshape(8, -1)
            deltas, counts = np.stack(byte_planes, axis=1).view(np.int64).reshape(2, -1)
            yield block_id.as_py(), deltas.cumsum(), counts


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(sorted_values, prepend=-1))
