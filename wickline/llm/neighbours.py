"""Approximate nearest neighbour search by cosine similarity, using one robust-pruned graph per shard.

Rows are hash-partitioned into shards of bounded size, so even heavily duplicated vectors are distributed evenly. Each
indexing task builds one shard's graph. Each search task runs one block of queries against one graph and rescores the
beam search candidates exactly. Spark then merges the per-shard top-k results. The index is a plain table that can be
saved and reused.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from wickline.llm.batches import as_lists, as_matrix, lengths, concat_ranges
from wickline.llm.columns import is_finite
from wickline.llm.pruned_graph import (
    NO_EDGE,
    POINT_BATCH_SIZE,
    GraphConfig,
    beam_search,
    build_graph,
)
from wickline.operators.rows import derive
from wickline.workspace import checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)

SHARD_SIZE = 16_384
BLOCK_SIZE = 65_536
MIN_SHARDS = 8
SEARCH_BEAM_WIDTH = 128
# High-dimensional vectors use smaller shards and blocks, so that task memory does not grow with the dimension.
_COMPONENTS_PER_SIDE = 1 << 22
_SEARCH_RESULT_SCHEMA = pa.schema(
    {
        "query": pa.int64(),
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)


def build_index(
    vectors: DataFrame,
    config: GraphConfig = GraphConfig(),
    shard_size: int = SHARD_SIZE,
    min_shards: int = MIN_SHARDS,
) -> DataFrame:
    """Return each ``vec_id`` and ``vector`` with its ``shard``, its ``node`` in that shard's graph and its ``edges``.

    Identical vectors share a node, whose edges are stored on the row with the smallest id. Duplicate rows are dropped,
    as are rows with a null id and vectors that are null, empty or zero, or contain a null or non-finite component.
    An empty table produces an empty index, and other columns are ignored. The index is deterministic.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    n_shards = max(_count_partitions(valid_vectors, shard_size), min_shards)
    sharded = derive(
        valid_vectors.distinct(), shard=f"pmod(hash(vec_id, vector), {n_shards})"
    )
    schema = "vec_id long, vector array<double>, shard int, node int, edges array<int>"
    return checkpoint(
        _repartition_by_group(sharded, "shard", n_shards).applyInArrow(
            lambda rows: _index_shard(rows, config), schema
        )
    )


def nearest_neighbours(
    queries: DataFrame,
    index: DataFrame,
    k: int = 5,
    beam: int = SEARCH_BEAM_WIDTH,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return up to ``k`` nearest neighbours per query as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    The score is the double-precision cosine similarity of the original vectors, and ties go to the smaller id. A wider
    ``beam`` improves recall. Rows with the query's own id are excluded, and shorter vectors are zero-padded.
    Queries are filtered and deduplicated as in ``build_index``; different vectors with the same id are each searched.
    """
    valid_queries = _filter_valid_vectors(queries)
    n_blocks = max(_count_partitions(valid_queries, block_size), 1)
    n_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    keyed = derive(valid_queries.distinct(), query="xxhash64(vec_id, vector)")
    first_tile = f"int(pmod(query, {n_blocks})) * {n_shards}"
    tiled_queries = derive(
        keyed, tile=f"explode(sequence({first_tile}, {first_tile} + {n_shards - 1}))"
    )
    tiled_index = derive(
        index, tile=f"explode(sequence(shard, {n_blocks * n_shards - 1}, {n_shards}))"
    )

    group_by_tile = partial(
        _repartition_by_group, number="tile", count=n_blocks * n_shards
    )
    shard_top_k = (
        group_by_tile(tiled_queries)
        .cogroup(group_by_tile(tiled_index))
        .applyInArrow(
            lambda block, shard: _search_shard(block, shard, k, max(beam, k + 1)),
            "query long, query_id long, vec_id long, score double",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query", "query_id").orderBy(F.desc("score"), "vec_id")
    )
    return shard_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    typed = rows.selectExpr(
        "CAST(vec_id AS long) AS vec_id", "CAST(vector AS array<double>) AS vector"
    )
    return typed.filter(
        F.isnotnull("vec_id")
        & is_finite("vector")
        & F.exists("vector", lambda value: value != 0)
    )


def _count_partitions(rows: DataFrame, max_rows: int) -> int:
    count, dim = rows.selectExpr("count(*)", "coalesce(max(size(vector)), 1)").first()
    return math.ceil(count / min(max_rows, math.ceil(_COMPONENTS_PER_SIDE / dim)))


def _repartition_by_group(rows: DataFrame, number: str, count: int) -> GroupedData:
    """Give each group its own task. Groups are small but compute-heavy, and Spark would otherwise coalesce them."""
    return rows.repartitionById(count, number).groupBy(number)


def _index_shard(rows: pa.Table, config: GraphConfig) -> pa.Table:
    rows = rows.sort_by("vec_id")
    vectors = rows["vector"].combine_chunks()
    matrix = _rescale_vectors(as_matrix(vectors, lengths(vectors).max()))
    unique_vectors, first_indices, inverse_indices = np.unique(
        matrix, axis=0, return_index=True, return_inverse=True
    )
    points = _l2_normalize(unique_vectors)

    # Put the most central point first, since it is the search entry point. The rest follow in random order.
    priority = np.random.default_rng(0).random(len(points))
    priority[np.argmax(points @ points.mean(axis=0))] = -1
    order = np.argsort(priority)
    edges = build_graph(points[order], config)
    nodes = np.argsort(order)[inverse_indices].astype(np.int32)

    is_first = np.isin(np.arange(len(rows)), first_indices)
    adjacency_lists = as_lists(
        edges[nodes[is_first]].ravel(), is_first * edges.shape[1]
    )
    return rows.append_column("node", pa.array(nodes)).append_column(
        "edges", adjacency_lists
    )


def _search_shard(block: pa.Table, shard: pa.Table, k: int, beam: int) -> pa.Table:
    if not len(block) or not len(shard):
        return _SEARCH_RESULT_SCHEMA.empty_table()
    shard = shard.sort_by([("node", "ascending"), ("vec_id", "ascending")])
    _, node_offsets, rows_per_node = np.unique(
        shard["node"], return_index=True, return_counts=True
    )
    vector_arrays = block["vector"].combine_chunks(), shard[
        "vector"
    ].combine_chunks().take(node_offsets)
    dim = max(lengths(array).max() for array in vector_arrays)
    queries, vectors = (
        _rescale_vectors(as_matrix(array, dim)) for array in vector_arrays
    )
    points = _l2_normalize(vectors)
    edges = shard["edges"].combine_chunks().flatten().to_numpy()
    keys = block["query"].to_numpy()
    query_ids = block["vec_id"].to_numpy()
    vec_ids = shard["vec_id"].to_numpy()

    def search_batch(query_indices: np.ndarray) -> pa.RecordBatch:
        beams, _ = beam_search(
            points,
            edges.reshape(len(points), -1),
            _l2_normalize(queries[query_indices]),
            beam,
        )
        query, beam_position = np.nonzero(beams != NO_EDGE)
        query, node = query_indices[query], beams[query, beam_position]
        # Duplicates tie and are ordered by id, so only the first k can rank, plus one in case the query is among them.
        n_candidates = np.minimum(rows_per_node[node], k + 1)
        score = np.repeat(
            _cosine_similarities(queries[query], vectors[node]), n_candidates
        )
        query = np.repeat(query, n_candidates)
        vec_id = vec_ids[concat_ranges(node_offsets[node], n_candidates)]
        order = np.lexsort((vec_id, -score, query))
        order = order[vec_id[order] != query_ids[query[order]]]
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query[order], query[order]) < k
        ]
        return pa.record_batch(
            [keys[query[top_k]], query_ids[query[top_k]], vec_id[top_k], score[top_k]],
            schema=_SEARCH_RESULT_SCHEMA,
        )

    batches = np.array_split(
        np.arange(len(block)), math.ceil(len(block) / POINT_BATCH_SIZE)
    )
    return pa.Table.from_batches(list(map(search_batch, batches)))


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to avoid overflow and underflow when squaring. Cosines are preserved exactly."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * right).sum(axis=1) / (
        np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
    )
