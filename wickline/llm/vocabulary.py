"""Count the words of a corpus and assign word ids without collecting the full vocabulary to the driver.

Ids fall into three ranges. The lowest are reserved for word classes. Next is the head: a bounded number of frequent
words, which tasks look up in a broadcast variable. The remaining words form the tail, which stays in a DataFrame.
"""

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.batches import (
    TokenizedTexts,
    hash_strings,
    lengths,
    slices,
    split_words,
)
from wickline.operators.numbering import number_rows
from wickline.operators.rows import aggregate, derive
from wickline.workspace import checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)

# Two classes are reserved: one marks the start and end of every text, and one holds rare and unknown words.
BOUNDARY, RARE, FIRST_LEARNED = 0, 1, 2
NUMBER_BITS = 31
BLOCK_TOKENS = 1 << 21
_MAX_WORD_LENGTH = 64
_SLICE_BYTES = 8 << 20


class WordIdLayout(NamedTuple):
    """Word id ranges: the first ``head`` and ``tail`` ids and the exclusive ``end``, with ``n_blocks`` per range."""

    head: int
    tail: int
    end: int
    n_blocks: int

    @property
    def tail_block_words(self) -> int:
        """The number of tail words per block."""
        return (self.end - self.tail) // self.n_blocks + 1

    def blocks(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the block index of each word id. The mapping is monotonically non-decreasing."""
        tail_blocks = self.n_blocks + (word_ids - self.tail) // self.tail_block_words
        return np.where(
            word_ids < self.tail,
            word_ids // (self.tail // self.n_blocks + 1),
            tail_blocks,
        )


class Vocabulary(NamedTuple):
    """Words and their ids. Ids of ``head`` words follow from their position in the sorted ``hashes``.

    ``tail`` rows also have ``hash``, ``number`` and ``block`` columns. ``tail`` is None if all words fit in the head.
    """

    numbering: WordIdLayout
    hashes: Broadcast
    head: DataFrame
    tail: DataFrame | None


def tokenize_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, TokenizedTexts]]:
    """Yield batch slices along with the tokens of their ASCII-lowercased ``text``.

    Very long words are replaced by a tab plus their SHA-256 digest, which bounds the memory used per word.
    """
    for batch in batches:
        for chunk in slices(lengths(batch["text"]), _SLICE_BYTES):
            vocabulary, codes, rows = split_words(pc.ascii_lower(batch["text"][chunk]))
            is_long = pa.array(lengths(vocabulary) > _MAX_WORD_LENGTH)
            digests = [
                f"\t{sha256(word.encode()).hexdigest()}"
                for word in vocabulary.filter(is_long).to_pylist()
            ]
            normalized = pc.replace_with_mask(
                vocabulary, is_long, pa.array(digests, vocabulary.type)
            )
            yield batch[chunk], TokenizedTexts(normalized, codes, rows)


def count_words(texts: DataFrame) -> DataFrame:
    """Return a checkpointed DataFrame of each ``word`` in the texts and its count ``n``."""
    return checkpoint(
        aggregate(
            texts.mapInArrow(_count_in_slices, "word string, n long"),
            ["word"],
            n="sum(n)",
        )
    )


def count_at_rank(counts: DataFrame, rank: int) -> int:
    """Return the lowest count that is exceeded by at most ``rank`` words."""
    histogram = (
        aggregate(counts, ["n"], words="count(*)").orderBy(F.desc("n")).limit(rank + 1)
    )
    frequencies, n_words = (column.to_numpy() for column in histogram.toArrow().columns)
    return int(frequencies[np.cumsum(n_words) > rank].max(initial=0))


def build_vocabulary(
    counts: DataFrame, min_count: int, first_id: int, max_head_words: int
) -> Vocabulary:
    """Assign ids to words that occur at least ``min_count`` times, with at most ``max_head_words`` in the head."""
    sc = counts.sparkSession.sparkContext
    words = counts.filter(F.col("n") >= min_count)
    n_tokens, n_words = counts.agg(
        F.sum("n"), F.count_if(F.col("n") >= min_count)
    ).first()
    has_tail = n_words > max_head_words
    is_head = F.col("n") > (count_at_rank(words, max_head_words) if has_tail else 0)
    hashed = (
        words.filter(is_head)
        .mapInArrow(_add_hashes, "word string, n long, hash long")
        .select("hash")
        .toArrow()
    )
    hashes = np.unique(hashed["hash"].to_numpy().view(np.uint64))

    first_tail_id = first_id + len(hashes)
    n_blocks = max((n_tokens or 0) // BLOCK_TOKENS, sc.defaultParallelism)
    numbering = WordIdLayout(
        first_id, first_tail_id, first_tail_id + n_words - len(hashed), n_blocks
    )
    if numbering.end >> NUMBER_BITS:
        raise ValueError(
            f"{n_words} words are too many to number; ask for a higher min_count"
        )
    tail = _assign_tail_ids(words.filter(~is_head), numbering) if has_tail else None
    return Vocabulary(numbering, sc.broadcast(hashes), words.filter(is_head), tail)


def lookup_head_ids(
    words: pa.Array,
    hashes: np.ndarray,
    numbering: WordIdLayout,
    default: np.ndarray | int,
) -> np.ndarray:
    """Return the id of each word, or ``default`` for words that are not in the head."""
    word_hashes = hash_strings(words)
    indices = np.searchsorted(hashes, word_hashes)
    is_known = indices < len(hashes)
    is_known[is_known] = hashes[indices[is_known]] == word_hashes[is_known]
    return np.where(is_known, numbering.head + indices, default)


def _assign_tail_ids(words: DataFrame, numbering: WordIdLayout) -> DataFrame:
    indexed = number_rows(words, [], ["word"], "place")
    hashed = indexed.mapInArrow(
        _add_hashes, "word string, n long, place long, hash long"
    )
    block_expr = f"{numbering.n_blocks} + place DIV {numbering.tail_block_words}"
    return checkpoint(
        derive(hashed, number=f"{numbering.tail} + place", block=block_expr).drop(
            "place"
        )
    )


def _count_in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, tokens in tokenize_batches(batches):
        yield pa.record_batch(
            {"word": tokens.vocabulary, "n": np.bincount(tokens.codes)}
        )


def _add_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column(
            "hash", pa.array(hash_strings(batch["word"]).view(np.int64))
        )
