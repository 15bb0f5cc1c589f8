"""Array helpers for tasks, which work through their Arrow batches in slices of bounded size."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from wickline.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

SLICE_BYTES = 2 << 20


class TokenizedTexts(NamedTuple):
    """The words of some texts in reading order: each one's index in ``vocabulary``, and the text it is from."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Cut texts at ASCII white space."""
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten()
    filled = pc.not_equal(words, "")
    encoded = words.filter(filled).dictionary_encode()
    rows = pc.list_parent_indices(lists).filter(filled)
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), rows.to_numpy()
    )


def lengths(values: pa.Array) -> np.ndarray:
    """The bytes in each string or the elements in each list. Null has none."""
    measure = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return measure(values).fill_null(0).to_numpy().astype(np.int64)


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these sizes start, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    return np.repeat(starts - offsets(sizes)[:-1], sizes) + np.arange(sizes.sum())


def as_lists(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Consecutive runs of the values as lists."""
    return pa.ListArray.from_arrays(pa.array(offsets(sizes), pa.int32()), values)


def as_matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Lists of numbers as the rows of a matrix, padded with zeros."""
    values = lists.flatten().to_numpy()
    matrix = np.zeros((len(lists), width), values.dtype)
    matrix[np.arange(width) < lengths(lists)[:, None]] = values
    return matrix


def as_binary(values: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Consecutive runs of the values as the bytes that they have in memory."""
    ends = pa.array(offsets(sizes) * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(sizes),
        [None, ends.buffers()[1], pa.py_buffer(values.tobytes())],
    )


def concat_bytes(values: pa.Array) -> np.ndarray:
    """The bytes of all binary values, one after the other."""
    return np.frombuffer(b"".join(values.to_numpy(zero_copy_only=False)), np.uint8)


def slices(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Runs of rows whose sizes add up to no more than ``limit`` and one further row. No row is ever cut."""
    firsts = np.flatnonzero(np.diff(offsets(sizes)[:-1] // limit, prepend=-1))
    return (
        slice(start, stop) for start, stop in pairwise([*firsts.tolist(), len(sizes)])
    )


def sliced_udf(
    prepare: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
    limit: int = SLICE_BYTES,
) -> Callable[[Column], Column]:
    """An Arrow UDF on strings or lists. Each task calls ``prepare`` once, and its result on slice after slice."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = None
        for batch in batches:
            function = function or prepare()
            for part in slices(lengths(batch), limit):
                yield function(batch[part])

    return F.arrow_udf(apply, return_type)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """The unsigned XXH64 of each string."""
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh64_intdigest, encoded), np.uint64, len(encoded))


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values mixed so that similar ones look independent, by SplitMix64's last step."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
