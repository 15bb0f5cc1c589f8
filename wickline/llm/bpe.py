"""Byte-level BPE encoding and decoding, implemented as SQL that each Spark task runs in its own DuckDB instance.

Texts are split into words, and each word missing from the task's cache is exploded into one row per byte. A recursive
query joins those rows to the merge table and merges pairs until no merge applies. Decoding is an ordered aggregation.
Nothing is shuffled, and only the vocabulary is broadcast.
"""

import base64
import os
import re
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import count, islice
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.llm.batches import (
    as_binary,
    as_lists,
    lengths,
    offsets,
    concat_ranges,
    sliced_udf,
    slices,
)
from wickline.llm.columns import null_to_empty, restore_columns, stash_columns
from wickline.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

# Pre-tokenization regex used by the published 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# Code points that are unassigned in Unicode 16.0, which tiktoken follows, but are letters or digits in later versions.
_NEWER_CHARACTERS = (
    "[\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd-\ua7f1\uab6c-\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010eee\U00011b0a\U00011db0-\U00011df1\U0001246f"
    "\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff"
    "\U00018cd6-\U00018cda\U00018d09-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6\U0001df1f-\U0001df24"
    "\U0001df2b-\U0001dfff\U0001e6c0-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead"
    "\U000323b0-\U00033479\U0003d000-\U0003fc3f]"
)

_MERGE_WORDS, _MERGE_LONG_WORDS, _DECODE_TOKENS = (
    (Path(__file__).parent / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    for name in ("merge_words", "merge_long_words", "decode_tokens")
)
_REMEMBERED_WORDS = 400_000
_ROWS_PER_QUERY = 1 << 18


def load_ranks(path: str | None = None) -> dict[bytes, int]:
    """Load a rank file with one base64 token and id per line. Defaults to the 50k file in ``$TOKENIZER_DIR``."""
    lines = (
        Path(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS))
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank)
        for token, rank in (line.split() for line in lines if line)
    }


def encode(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode each document's text into a ``token_ids`` column. Null or empty text produces an empty array.

    Each match of ``pattern`` is encoded independently, and there are no special tokens. ``ranks`` must come from
    BPE training, so that a token ranks after the two it is merged from. Letter and digit classes follow Unicode 16.0.
    Words of any length are encoded correctly, but each is merged in a single task: a 100 KB word takes seconds.
    """
    return docs.withColumn(
        "token_ids",
        _codec_udf(docs, ranks, pattern, Codec.encode, "array<int>")(
            null_to_empty("text")
        ),
    )


def decode(df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column, which is null for null input or any unknown id."""
    return df.withColumn(
        "decoded",
        _codec_udf(df, ranks, SPLIT_PATTERN, Codec.decode, "binary")("token_ids"),
    )


def round_trip(
    docs: DataFrame, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Run ``encode`` and ``decode`` in one pass. ``packed_ids`` holds the ids as little-endian 32-bit integers."""
    output_types = {
        "token_ids": "array<int>",
        "packed_ids": "binary",
        "decoded": "binary",
    }
    round_trip_udf = _codec_udf(
        docs,
        ranks,
        pattern,
        Codec.round_trip,
        ", ".join(map(" ".join, output_types.items())),
    )
    result_df = stash_columns(
        docs, round_trip_udf(null_to_empty("text")).alias("coded")
    )
    return restore_columns(
        result_df, docs, **{name: F.col("coded")[name] for name in output_types}
    )


def build_codec_tables(ranks: Mapping[bytes, int]) -> tuple[pa.Table, pa.Table]:
    """Build the vocabulary and merge tables.

    The merge table lists every token pair that concatenates to another token, with that token's id as the rank.
    """
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a token for each of the 256 bytes"
        )
    merges = [
        (ranks[token[:split_at]], ranks[token[split_at:]], rank)
        for token, rank in ranks.items()
        for split_at in range(1, len(token))
        if token[:split_at] in ranks and token[split_at:] in ranks
    ]
    vocabulary = pa.table(
        {"token": pa.array(ranks.values(), pa.int32()), "bytes": list(ranks)}
    )
    return vocabulary, pa.table(
        list(np.array(merges, np.int32).reshape(-1, 3).T),
        ["token", "following", "rank"],
    )


def word_splitter(pattern: str) -> Callable[[str], list[str]]:
    """Return a function that finds all matches of ``pattern``, with letters and digits pinned to Unicode 16.0."""
    pinned_pattern = re.sub(
        r"\\p\{[LN]\}",
        lambda category: f"[{category[0]}--{_NEWER_CHARACTERS}]",
        pattern,
    )
    # Character class subtraction is slow, so use it only for texts that contain a newer character.
    default_re = regex.compile(pattern)
    pinned_re = regex.compile(pinned_pattern, regex.V1)
    newer_char_re = re.compile(rf"[^\0-\xff](?<={_NEWER_CHARACTERS})")
    return lambda text: (
        default_re if text.isascii() or not newer_char_re.search(text) else pinned_re
    ).findall(text)


class Codec:
    """Per-task BPE codec backed by an in-memory DuckDB database and a bounded cache of encoded words."""

    def __init__(
        self, vocabulary: pa.Table, merges: pa.Table, pattern: str = SPLIT_PATTERN
    ):
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._database.from_arrow(vocabulary).select(
            "token, hex(bytes) AS digits"
        ).create("vocabulary")
        self._database.from_arrow(merges).create("merges")
        self._ranks = dict(
            zip(vocabulary["bytes"].to_numpy(), vocabulary["token"].to_numpy().tolist())
        )
        self._byte_tokens = np.array(
            [self._ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._longest_token = max(map(len, self._ranks))
        self._split = word_splitter(pattern)
        self._forget_words()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        if len(self._codes) > _REMEMBERED_WORDS:
            self._forget_words()
        word_lists = map(self._split, texts.to_numpy(zero_copy_only=False))
        codes = [
            np.fromiter(map(self._codes.__getitem__, words), np.int32, len(words))
            for words in word_lists
        ]
        new_words = [
            word.encode() for word in islice(self._codes, len(self._encoded), None)
        ]
        self._encoded = pa.concat_arrays([self._encoded, self._encode_words(new_words)])
        words = self._encoded.take(np.concatenate(codes))
        return pa.ListArray.from_arrays(
            words.offsets.take(offsets(list(map(len, codes)))), words.values
        )

    def decode(self, token_ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        chunks = []
        for row_slice in slices(lengths(token_ids), _ROWS_PER_QUERY):
            id_lists = token_ids[row_slice]
            text_ids = np.arange(len(id_lists), dtype=np.int32)
            parents = np.repeat(text_ids, lengths(id_lists))
            columns = {
                "text": parents,
                "place": np.arange(len(parents), dtype=np.int32),
                "token": id_lists.flatten(),
            }
            result = self._query(_DECODE_TOKENS, "text_tokens", pa.table(columns))
            decoded = (
                result["decoded"]
                .combine_chunks()
                .take(pc.index_in(text_ids, result["text"].combine_chunks()))
            )
            chunks.append(
                pc.if_else(
                    pc.equal(pc.list_value_length(id_lists), 0),
                    b"",
                    decoded.cast(pa.binary()),
                )
            )
        return pa.concat_arrays(chunks)

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's token ids, packed ids and decoded bytes."""
        token_ids = self.encode(texts)
        packed = as_binary(
            token_ids.flatten().to_numpy().astype("<u4"), lengths(token_ids)
        )
        fields = {
            "token_ids": token_ids,
            "packed_ids": packed,
            "decoded": self.decode(token_ids),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))

    def _forget_words(self) -> None:
        self._codes = defaultdict(count().__next__)
        self._encoded = pa.array([], pa.list_(pa.int32()))

    def _encode_words(self, words: Sequence[bytes]) -> pa.ListArray:
        """Encode each word, skipping the merge query for words that are already a single token."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        ranks = np.fromiter(
            (self._ranks.get(word, -1) for word in words), np.int32, len(words)
        )
        is_long = sizes > self._longest_token
        index_chunks = [np.flatnonzero(ranks >= 0)]
        token_chunks = [ranks[ranks >= 0]]
        for indices, sql, params in (
            (np.flatnonzero((ranks < 0) & ~is_long), _MERGE_WORDS, {}),
            (
                np.flatnonzero(is_long),
                _MERGE_LONG_WORDS,
                {"reach": self._longest_token},
            ),
        ):
            for word_slice in slices(sizes[indices], _ROWS_PER_QUERY):
                result = self._query(
                    sql,
                    "word_bytes",
                    self._byte_rows(words, indices[word_slice], sizes),
                    **params,
                )
                index_chunks.append(result["word"].to_numpy())
                token_chunks.append(result["token"].to_numpy())
        word_indices = np.concatenate(index_chunks)
        ordered_tokens = np.concatenate(token_chunks)[
            np.argsort(word_indices, kind="stable")
        ]
        return as_lists(ordered_tokens, np.bincount(word_indices, minlength=len(words)))

    def _byte_rows(
        self, words: Sequence[bytes], chosen: np.ndarray, sizes: np.ndarray
    ) -> pa.Table:
        tokens = self._byte_tokens[
            np.frombuffer(b"".join(words[index] for index in chosen.tolist()), np.uint8)
        ]
        positions = concat_ranges(np.zeros_like(chosen), sizes[chosen]).astype(np.int32)
        next_tokens = np.roll(np.where(positions > 0, tokens, -1), -1)
        word_indices = np.repeat(chosen, sizes[chosen]).astype(np.int32)
        return pa.table(
            {
                "word": word_indices,
                "place": positions,
                "token": tokens,
                "following": next_tokens,
            }
        )

    def _query(self, sql: str, name: str, table: pa.Table, **params: int) -> pa.Table:
        self._database.register(name, table)
        return self._database.sql(sql, params=params or None).to_arrow_table()


def _codec_udf(
    df: DataFrame,
    ranks: Mapping[bytes, int],
    pattern: str,
    method: Callable,
    return_type: str,
) -> Callable[[Column], Column]:
    broadcast_tables = df.sparkSession.sparkContext.broadcast(build_codec_tables(ranks))
    return sliced_udf(
        lambda: partial(method, Codec(*broadcast_tables.value, pattern)), return_type
    )
