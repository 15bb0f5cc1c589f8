"""Cluster symbols by the correlation of their daily returns.

Symbols are partitioned into blocks by start date. Each task correlates a pair of blocks (a tile) by matrix
multiplication, and receives only those symbols of the earlier block that traded long enough to overlap the later
one. Pairs are never materialized as rows: a task returns one row per linked symbol, regardless of its link count.

Every link must be found, and pairs can only be pruned by date range, so a history is replicated once per block
that it overlaps. To limit shuffle size, each history is packed into two arrays and blocks are large; a task
processes them in chunks.
"""

import math
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.operators.components import connected_components
from wickline.operators.joins import look_up
from wickline.operators.rows import aggregate, derive
from wickline.operators.timeline import BY_SYMBOL
from wickline.workspace import checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)

_DAYS_PER_CHUNK = 2048
_CHUNKS_PER_BLOCK = 8
# A variance below this fraction of the raw second moment is unreliable due to catastrophic cancellation.
_VARIANCE_TOLERANCE = 1e-4


def comovement_clusters(
    bars: DataFrame,
    min_correlation: float = 0.4,
    min_days: int = 60,
    block_size: int = 8000,
) -> DataFrame:
    """Return each symbol's ``link_count``, and the smallest symbol and size of its cluster (connected component).

    Two symbols are linked if their return correlation reaches ``min_correlation`` over at least ``min_days`` common days.
    """
    prev_close = f"lag(close_price) {BY_SYMBOL.over}"
    returns = derive(
        bars, change=f"double(close_price - {prev_close}) / double({prev_close})"
    )
    sorted_returns_sql = "sort_array(collect_list(IF(change IS NULL, NULL, struct(unix_date(trade_date) AS day, change))))"
    returns_by_symbol = aggregate(returns, ["symbol"], returns=sorted_returns_sql)
    histories = checkpoint(
        returns_by_symbol.selectExpr(
            "symbol", "returns.day AS days", "returns.change AS changes"
        )
    )
    chunk_size = math.ceil(block_size / _CHUNKS_PER_BLOCK)

    tiles = _replicate_to_tiles(histories, min_days, block_size)
    edges = checkpoint(
        tiles.groupBy("tile").applyInArrow(
            lambda tile: _cluster_tile(tile, min_correlation, min_days, chunk_size),
            "node string, other string, links bigint",
        )
    )

    roots = connected_components(edges).withColumnRenamed("node", "symbol")
    link_counts = aggregate(edges, ["node"], links="sum(links)").withColumnRenamed(
        "node", "symbol"
    )
    non_root_counts = aggregate(
        roots, ["root"], followers="count(*)"
    ).withColumnRenamed("root", "cluster_symbol")
    joined = (
        histories.select("symbol")
        .join(roots, "symbol", "left")
        .join(link_counts, "symbol", "left")
    )
    clustered = derive(joined, cluster_symbol="coalesce(root, symbol)")
    return look_up(
        clustered, non_root_counts, ["cluster_symbol"], spread_by="symbol"
    ).selectExpr(
        "symbol",
        "cluster_symbol",
        "coalesce(followers, 0) + 1 AS cluster_size",
        "coalesce(links, 0) AS link_count",
    )


def _replicate_to_tiles(
    histories: DataFrame, min_days: int, block_size: int
) -> DataFrame:
    """Replicate each history to every ``tile`` that pairs its ``block`` with a candidate ``partner`` block."""
    spans = derive(
        histories.filter(f"size(days) >= {min_days}"),
        start="get(days, 0)",
        last_useful_start=f"get(days, size(days) - {min_days})",
    )
    boundary_days = spans.selectExpr(
        "stack(2, start, 1, last_useful_start, 0) AS (day, starting)"
    )
    # At most one row per calendar day: small enough for a single-partition window and a broadcast join.
    running_totals = derive(
        aggregate(boundary_days, ["day"], starting="sum(starting)"),
        started="sum(starting) OVER (ORDER BY day)",
    )
    start_counts = running_totals.selectExpr("day AS start", "starting", "started")
    last_partners = running_totals.selectExpr(
        "day AS last_useful_start", f"(started - 1) DIV {block_size} AS last_partner"
    )
    paired = derive(
        spans.join(F.broadcast(start_counts), "start").join(
            F.broadcast(last_partners), "last_useful_start"
        ),
        block=f"(started - 1 - pmod(xxhash64(symbol), starting)) DIV {block_size}",
        partner="explode(sequence(0, last_partner))",
    )
    tile_sql = "sort_array(array(block, partner)) AS tile"
    return paired.selectExpr("symbol", "days", "changes", "block", "partner", tile_sql)


class _Returns:
    """The returns of one chunk of symbols, as flat arrays."""

    def __init__(self, chunk: pa.Table):
        self._chunk, self.symbols = chunk, len(chunk)
        self.owner = pc.list_parent_indices(chunk["days"]).to_numpy()
        self.day = pc.list_flatten(chunk["days"]).to_numpy()
        self.change = pc.list_flatten(chunk["changes"]).to_numpy()

    def matrices(self, days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Build a zero-filled symbol-by-day matrix of returns and its 0/1 presence mask. ``days`` must be sorted."""
        in_days = np.isin(self.day, days)
        indices = self.owner[in_days], np.searchsorted(days, self.day[in_days])
        values, mask = np.zeros((2, self.symbols, len(days)))
        values[indices], mask[indices] = self.change[in_days], 1
        return values, mask

    def only(self, symbol_indices: np.ndarray) -> "_Returns":
        """Select the returns of the symbols at the given indices."""
        return _Returns(self._chunk.take(symbol_indices))

    def of_symbol(self, symbol_index: int) -> tuple[np.ndarray, np.ndarray]:
        """Get the days and returns of one symbol."""
        start, end = np.searchsorted(self.owner, [symbol_index, symbol_index + 1])
        return self.day[start:end], self.change[start:end]


def _cluster_tile(
    tile: pa.Table, min_correlation: float, min_days: int, chunk_size: int
) -> pa.Table:
    """Return each linked symbol's link count and component root within one pair of blocks."""
    block = tile["block"].to_numpy()
    partner = tile["partner"].to_numpy()
    sides = (np.flatnonzero(block <= partner), np.flatnonzero(block >= partner))
    left_chunks, right_chunks = (
        [side[start : start + chunk_size] for start in range(0, len(side), chunk_size)]
        for side in sides
    )
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    for left, right in (
        combinations_with_replacement(left_chunks, 2)
        if block[0] == partner[0]
        else product(left_chunks, right_chunks)
    ):
        is_link = (
            _pairwise_correlations(
                _Returns(tile.take(left)), _Returns(tile.take(right)), min_days
            )
            >= min_correlation
        )
        rows, columns = np.nonzero(np.triu(is_link, 1) if left is right else is_link)
        link_counts += np.bincount(
            np.concatenate([left[rows], right[columns]]), minlength=len(tile)
        )
        roots = _merge_components(roots, left[rows], right[columns])

    linked = np.flatnonzero(link_counts)
    symbols = tile["symbol"]
    return pa.table(
        {
            "node": symbols.take(linked),
            "other": symbols.take(roots[linked]),
            "links": link_counts[linked],
        }
    )


def _pairwise_correlations(
    left: _Returns, right: _Returns, min_days: int
) -> np.ndarray:
    """Compute each pair's Pearson correlation over its common days, or NaN for too few days or constant returns."""
    days = np.intersect1d(pc.unique(left.day), pc.unique(right.day))
    count, sum_x, sum_y, sum_xx, sum_yy, sum_xy = sums = np.zeros(
        (6, left.symbols, right.symbols)
    )
    for start in range(0, len(days), _DAYS_PER_CHUNK):
        x, has_x = left.matrices(days[start : start + _DAYS_PER_CHUNK])
        y, has_y = right.matrices(days[start : start + _DAYS_PER_CHUNK])
        factors = (
            (has_x, has_y),
            (x, has_y),
            (has_x, y),
            (x * x, has_y),
            (has_x, y * y),
            (x, y),
        )
        for total, (left_factor, right_factor) in zip(sums, factors):
            total += left_factor @ right_factor.T

    with np.errstate(divide="ignore", invalid="ignore"):
        sum_sq_dev_x = sum_xx - sum_x**2 / count
        sum_sq_dev_y = sum_yy - sum_y**2 / count
        correlations = (sum_xy - sum_x * sum_y / count) / np.sqrt(
            sum_sq_dev_x * sum_sq_dev_y
        )
    comparable = (count >= min_days) & (sum_xx > 0) & (sum_yy > 0)
    unstable = (sum_sq_dev_x < _VARIANCE_TOLERANCE * sum_xx) | (
        sum_sq_dev_y < _VARIANCE_TOLERANCE * sum_yy
    )
    for row in np.flatnonzero((comparable & unstable).any(axis=1)):
        columns = np.flatnonzero(comparable[row] & unstable[row])
        symbol_days, symbol_returns = left.of_symbol(row)
        correlations[row, columns] = _stable_correlations(
            symbol_returns, *right.only(columns).matrices(symbol_days)
        )
    return np.where(comparable, correlations, np.nan)


def _stable_correlations(x: np.ndarray, ys: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Correlate one symbol with others using centred values. Returns equal up to rounding error count as constant."""
    aligned = np.where(mask > 0, np.stack(np.broadcast_arrays(x, ys)), np.nan)
    value_range = np.nanmax(aligned, axis=2) - np.nanmin(aligned, axis=2)
    has_variance = (
        value_range > 4 * np.spacing(np.nanmax(np.abs(aligned), axis=2))
    ).all(axis=0)
    centred = np.nan_to_num(aligned - np.nanmean(aligned, axis=2, keepdims=True))
    return centred.prod(axis=0).sum(axis=1) / np.where(
        has_variance, np.linalg.norm(centred, axis=2).prod(axis=0), np.nan
    )


def _merge_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge components along the given edges (union-find) and return the smallest node in each node's component."""
    while np.any(roots[src] != roots[dst]):
        src_roots, dst_roots = roots[src], roots[dst]
        np.minimum.at(
            roots, np.maximum(src_roots, dst_roots), np.minimum(src_roots, dst_roots)
        )
        while np.any(roots != roots[roots]):
            roots = roots[roots]
    return roots
