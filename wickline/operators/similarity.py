"""Approximate nearest-neighbour search over chart shapes.

Shapes and queries are shuffled to the cells of a ``ShapeIndex``, and each cell is searched with one matrix
multiplication. A query probes only its few nearest cells, regardless of the number of shapes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from wickline.operators.rows import aggregate, derive
from wickline.operators.shape_index import (
    COMMON_CELL,
    ShapeIndex,
    as_matrix,
    distance_scores,
)
from wickline.operators.shapes import with_shape
from wickline.operators.timeline import BY_SYMBOL
from wickline.workspace import checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)

_SAMPLES_PER_SHARD = 100
_MAX_SHARDS = 500_000
_MATCHES_SCHEMA = "symbol string, match_symbol string, match_day int, distance double"


def find_similar_windows(
    bars: DataFrame,
    top_k: int = 5,
    effort: float = 4,
    cell_size: int = 3000,
    shard_size: int = 50_000,
) -> DataFrame:
    """Find the nearest neighbours of each symbol's latest shape among earlier shapes of other symbols.

    Distances are exact, and a symbol gets fewer than ``top_k`` matches only if no more candidates exist. The
    search is approximate: neighbours in unprobed cells are missed. A higher ``effort`` improves recall.
    """
    dated_bars = derive(
        bars,
        day="unix_date(trade_date)",
        is_latest=f"lead(trade_date) {BY_SYMBOL.over} IS NULL",
    )
    hashed_shapes = derive(
        with_shape(dated_bars),
        draw="xxhash64(symbol, day)",
        shape_no=f"row_number() {BY_SYMBOL.over}",
    )
    shapes = checkpoint(
        hashed_shapes.select("symbol", "day", "shape", "draw", "is_latest", "shape_no")
    )
    if shapes.isEmpty():
        matches = bars.sparkSession.createDataFrame([], _MATCHES_SCHEMA)
    else:
        index = ShapeIndex.build(shapes, cell_size, effort)
        assignments = index.place(shapes).unionByName(
            _fallback_candidates(shapes, top_k)
        )
        shards = _shard_cells(
            assignments, _find_skewed_cells(shapes, index, shard_size)
        )
        matches = shards.applyInArrow(
            lambda shard: _search_shard(shard, top_k), _MATCHES_SCHEMA
        )

    distance_window = (
        "OVER (PARTITION BY symbol ORDER BY distance, match_symbol, match_day)"
    )
    top_matches = derive(matches, match_rank=f"dense_rank() {distance_window}").filter(
        f"match_rank <= {top_k}"
    )
    return top_matches.selectExpr(
        "symbol",
        "match_rank",
        "match_symbol",
        "date_from_unix_date(match_day) AS match_date",
        "distance",
    ).distinct()


def _fallback_candidates(shapes: DataFrame, top_k: int) -> DataFrame:
    """Return the candidates for ``COMMON_CELL``, which every query searches.

    The oldest ``2 * top_k`` shapes, capped at ``top_k`` per symbol, include every query's oldest candidates.
    A query therefore gets its full number of matches even if its probed cells contain no earlier shapes.
    """
    oldest = (
        shapes.filter(f"shape_no <= {top_k}").orderBy("day", "symbol").limit(2 * top_k)
    )
    return oldest.selectExpr(
        "symbol", "day", "shape", "draw", f"{COMMON_CELL}L AS cell", "false AS is_query"
    )


def _find_skewed_cells(
    shapes: DataFrame, index: ShapeIndex, shard_size: int
) -> DataFrame:
    """Estimate from a sample how many salt buckets each skewed cell needs for its candidates and its queries.

    The shard size grows for very large inputs, which keeps the result small enough to broadcast.
    """
    shard_size = max(shard_size, index.shape_count // _MAX_SHARDS)
    sample_weight = max(shard_size // _SAMPLES_PER_SHARD, 1)
    bucket_counts = aggregate(
        index.place(shapes.sample(1 / sample_weight, seed=0)),
        ["cell"],
        candidate_parts=f"count_if(NOT is_query) * {sample_weight} DIV {shard_size} + 1",
        query_parts=f"count_if(is_query) * {sample_weight} DIV {shard_size} + 1",
    )
    return bucket_counts.filter("candidate_parts > 1 OR query_parts > 1")


def _shard_cells(assignments: DataFrame, skewed_cells: DataFrame) -> GroupedData:
    """Group rows into shards by cell, salting skewed cells into one shard per candidate and query bucket pair."""

    def build_salt_expr(count_column: str, is_salted_side: str) -> str:
        return f"explode(IF({is_salted_side}, array(pmod(draw, {count_column})), sequence(0, {count_column} - 1)))"

    with_bucket_counts = assignments.join(
        F.broadcast(skewed_cells), "cell", "left"
    ).fillna(1, ["candidate_parts", "query_parts"])
    with_candidate_salt = derive(
        with_bucket_counts,
        candidate_part=build_salt_expr("candidate_parts", "NOT is_query"),
    )
    salted = derive(
        with_candidate_salt, query_part=build_salt_expr("query_parts", "is_query")
    )
    return salted.groupBy("cell", "candidate_part", "query_part")


def _search_shard(shard: pa.Table, top_k: int) -> pa.Table:
    """Find each query's nearest neighbours among the earlier shapes of other symbols in one shard."""
    points = as_matrix(shard["shape"].combine_chunks())
    days = shard["day"].to_numpy()
    symbol_ids = shard["symbol"].combine_chunks().dictionary_encode().indices.to_numpy()
    is_query = shard["is_query"].to_numpy()
    all_queries = np.flatnonzero(is_query)
    candidates = np.flatnonzero(~is_query)

    pairs = [np.empty((2, 0), dtype=np.int64)]
    k = min(top_k, len(candidates))
    for chunk, scores in distance_scores(points[all_queries], points[candidates]):
        queries = all_queries[chunk, None]
        scores[
            (days[candidates] >= days[queries])
            | (symbol_ids[candidates] == symbol_ids[queries])
        ] = np.inf
        nearest = np.argpartition(scores, k - 1, axis=1)[:, :k]
        is_valid = np.isfinite(np.take_along_axis(scores, nearest, axis=1))
        pairs.append(
            np.stack(
                [
                    np.broadcast_to(queries, nearest.shape)[is_valid],
                    candidates[nearest][is_valid],
                ]
            )
        )
    query_indices, match_indices = np.concatenate(pairs, axis=1)
    return pa.table(
        {
            "symbol": shard["symbol"].take(query_indices),
            "match_symbol": shard["symbol"].take(match_indices),
            "match_day": days[match_indices],
            "distance": np.linalg.norm(
                points[query_indices] - points[match_indices], axis=1
            ),
        }
    )
