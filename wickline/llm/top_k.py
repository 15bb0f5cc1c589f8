"""Exact top-k inner product search using the No Random Access (NRA) algorithm (Fagin, Lotem and Naor, 2001).

Vectors are partitioned into shards and queries into blocks, both of bounded size. Each task sorts one shard along
every dimension and scans the sorted lists for one block of queries. Spark then merges the per-shard top-k results.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wickline.llm.batches import lengths, slices
from wickline.operators.rows import derive
from wickline.workspace import checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)

SHARD_SIZE = 16_384
BLOCK_SIZE = 16_384
# High-dimensional vectors use smaller shards and blocks, so task memory does not grow with dimensionality.
_COMPONENTS_PER_SIDE = 1 << 22
# Fractions of the sorted lists scanned before each bounds check. Sparse data terminates early and dense data late.
_SHARES_READ = (1 / 16, 3 / 4, 15 / 16, 63 / 64, 1)
_BOUNDS_AT_ONCE = 1 << 20
_LONG = np.iinfo(np.int64)


def quantise(vector: Column | str, scale: int = 1024) -> Column:
    """Quantise each component x to floor(scale * x). Return null if any component is null, infinite or NaN."""
    is_finite = F.forall(
        vector, lambda component: F.abs(component.cast("double")) < math.inf
    )
    return F.when(
        is_finite,
        F.transform(
            vector, lambda component: F.floor(component.cast("double") * scale)
        ),
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    shard_size: int = SHARD_SIZE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. Rows where either is null are dropped, and other columns
    are ignored. Ties are broken by the smaller id. A query never matches rows with its own id. Duplicate vectors can
    occupy several ranks, and duplicate queries each get their own results. Short vectors are zero-padded. A score
    that overflows a long is ranked by its exact value and clamped to the long range in the output.
    """
    queries = _with_row_ids(queries)
    vectors = _with_row_ids(vectors)
    n_blocks, n_shards = _count_tiles(queries, vectors, block_size, shard_size)
    blocks = derive(
        queries,
        shard=f"explode(sequence(0L, {n_shards - 1}))",
        block=f"pmod(xxhash64(row), {n_blocks})",
    )
    shards = derive(
        vectors,
        shard=f"pmod(xxhash64(row), {n_shards})",
        block=f"explode(sequence(0L, {n_blocks - 1}))",
    )
    tiles = blocks.groupBy("shard", "block").cogroup(shards.groupBy("shard", "block"))
    candidates = tiles.applyInArrow(
        lambda block, shard: _search_tile(block, shard, k),
        "row long, query_id long, vec_id long, score long, exact binary",
    )
    rank = F.row_number().over(
        Window.partitionBy("row").orderBy(F.desc("score"), F.desc("exact"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class ValueBounds(NamedTuple):
    """Bounds at the current scan depth: each component of each row lies between ``least`` and ``least + gaps``."""

    least: np.ndarray
    gaps: np.ndarray

    def bounds(
        self, queries: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower and upper score bounds for every (query, row) pair."""
        gaps = self.gaps[rows].T
        lower = queries @ self.least[rows].T + np.minimum(queries, 0) @ gaps
        return lower, lower + np.abs(queries) @ gaps


def read_sorted_lists(vectors: np.ndarray) -> Iterator[ValueBounds]:
    """Sort the rows along every dimension and yield value bounds at increasing scan depths.

    Positive weights need the top of a list and negative weights the bottom, so lists are scanned from both ends.
    An unseen value is bounded by the last value read from each end. The final bounds are exact.
    """
    order = np.argsort(vectors, axis=0)
    values = np.take_along_axis(vectors, order, axis=0)
    n_rows = len(order)
    known = np.zeros_like(values)
    seen = np.zeros(order.shape, bool)
    prev_depth = 0
    for depth in sorted(
        {math.ceil(fraction * n_rows / 2) for fraction in _SHARES_READ}
    ):
        for segment in (
            slice(prev_depth, depth),
            slice(n_rows - depth, n_rows - prev_depth),
        ):
            np.put_along_axis(known, order[segment], values[segment], axis=0)
            np.put_along_axis(seen, order[segment], True, axis=0)
        lower = values[depth - 1]
        upper = values[n_rows - depth]
        prev_depth = depth
        yield ValueBounds(
            np.where(seen, known, lower), np.where(seen, 0, upper - lower)
        )


def find_top_k_rows(
    bounds_by_depth: Iterable[ValueBounds],
    queries: np.ndarray,
    query_ids: np.ndarray,
    row_ids: np.ndarray,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (query indices, row indices) for each query's top ``k`` rows, excluding rows with the query's own id.

    A row remains a candidate while its upper bound is at least the query's k-th highest lower bound. It is pruned
    once it is not a candidate for any query in the group. A query finishes when at most ``k`` candidates remain or
    all candidate scores are exact. Ties are broken by row order.
    """
    groups = slices(np.full(len(queries), len(row_ids)), _BOUNDS_AT_ONCE)
    searches = [
        (np.arange(group.start, group.stop), np.arange(len(row_ids), dtype=np.int32))
        for group in groups
    ]
    for value_bounds in bounds_by_depth:
        pending = []
        for active, rows in searches:
            eligible = query_ids[active, None] != row_ids[rows]
            effective_k = min(k, len(rows))
            lower, upper = value_bounds.bounds(queries[active], rows)
            threshold = np.partition(
                np.where(eligible, lower, -np.inf), -effective_k, axis=1
            )[:, [-effective_k]]
            is_candidate = eligible & (upper >= threshold)
            done = (is_candidate.sum(axis=1) <= k) | ~(
                is_candidate & (upper > lower)
            ).any(axis=1)

            above = is_candidate[done] & (lower[done] > threshold[done])
            tied = is_candidate[done] & ~above
            query, row = np.nonzero(
                above
                | tied & (tied.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True))
            )
            yield active[done][query], rows[row]
            if not done.all():
                pending.append((active[~done], rows[is_candidate[~done].any(axis=0)]))
        if not (searches := pending):
            return


def _count_tiles(
    queries: DataFrame, vectors: DataFrame, block_size: int, shard_size: int
) -> tuple[int, int]:
    """Return the block and shard counts needed to bound task memory and use every core."""
    stat_exprs = ("count(*) AS n", "max(size(vector)) AS width")
    query_stats = queries.selectExpr(*stat_exprs).first()
    vector_stats = vectors.selectExpr(*stat_exprs).first()
    max_rows = math.ceil(
        _COMPONENTS_PER_SIDE / max(query_stats.width or 1, vector_stats.width or 1)
    )
    n_blocks = max(math.ceil(query_stats.n / min(block_size, max_rows)), 1)
    n_cores = vectors.sparkSession.sparkContext.defaultParallelism
    return n_blocks, max(
        math.ceil(vector_stats.n / min(shard_size, max_rows)),
        math.ceil(n_cores / n_blocks),
    )


def _with_row_ids(df: DataFrame) -> DataFrame:
    """Give each valid row a unique id so duplicates partition evenly. Checkpoint so ids survive executor loss."""
    valid_df = df.selectExpr(
        "CAST(vec_id AS long) AS vec_id", "CAST(vector AS array<long>) AS vector"
    )
    valid_df = valid_df.filter(
        "vec_id IS NOT NULL AND forall(vector, component -> component IS NOT NULL)"
    )
    return checkpoint(derive(valid_df, row="monotonically_increasing_id()"))


def _search_tile(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    results = [np.empty((4, 0), np.int64)]
    sort_keys = []
    if len(block) and len(shard):
        shard = shard.sort_by("vec_id")
        row_ids = block["row"].to_numpy()
        query_ids = block["vec_id"].to_numpy()
        vec_ids = shard["vec_id"].to_numpy()
        queries, vectors = _to_exact_matrices(
            block["vector"].combine_chunks(), shard["vector"].combine_chunks()
        )
        for query_idx, vector_idx in find_top_k_rows(
            read_sorted_lists(vectors), queries, query_ids, vec_ids, k
        ):
            scores = (queries[query_idx] * vectors[vector_idx]).sum(axis=1)
            clamped_scores = np.clip(scores, _LONG.min, _LONG.max).astype(np.int64)
            results.append(
                np.stack(
                    [
                        row_ids[query_idx],
                        query_ids[query_idx],
                        vec_ids[vector_idx],
                        clamped_scores,
                    ]
                )
            )
            sort_keys += (
                map(_overflow_sort_key, scores)
                if scores.dtype == object
                else [None] * len(scores)
            )
    columns = [*np.hstack(results), pa.array(sort_keys, pa.binary())]
    return pa.table(columns, names=["row", "query_id", "vec_id", "score", "exact"])


def _to_exact_matrices(*arrays: pa.ListArray) -> list[np.ndarray]:
    """Zero-pad vectors into equal-width matrices, using float64 if all bounds stay exact and Python ints otherwise."""
    width = max(1, *(int(lengths(array).max()) for array in arrays))
    matrices = [np.zeros((len(array), width), np.int64) for array in arrays]
    for matrix, array in zip(matrices, arrays):
        matrix[np.arange(width) < lengths(array)[:, None]] = array.flatten().to_numpy()
    max_abs_score = width * math.prod(
        max(int(matrix.max()), -int(matrix.min()), 1) for matrix in matrices
    )
    return [
        matrix.astype(np.float64 if 3 * max_abs_score <= 1 << 53 else object)
        for matrix in matrices
    ]


def _overflow_sort_key(score: int) -> bytes | None:
    """Return an order-preserving binary key for a score at or beyond the limits of a long, otherwise None."""
    return (
        None
        if _LONG.min < score < _LONG.max
        else (score + (1 << 191)).to_bytes(24, "big")
    )
