"""Distribute exact block quotas across shards using a tree of multivariate hypergeometric draws.

The root covers every source's quota and all shards. Each node samples blocks from its quotas without replacement to
fill the left half of its shards, and assigns the remainder to the right half. The shards get the same distribution
as from a random shuffle of all blocks, but only counts are moved (Sanders et al., 2018).
"""

import math

from pyspark.sql import DataFrame

from wickline.operators.rows import aggregate, derive
from wickline.workspace import checkpoint

# A node stores all its sources in one row, so above this limit the sources are split across several trees.
SOURCES_PER_TREE = 256
_LEVELS_PER_STAGE = 8

# Hypergeometric sample: how many of `urn.wanted` draws from `urn.blocks` fall in one source's `quota.blocks`. Each
# outcome's probability is derived from the previous one, and one outcome is picked by weighted reservoir sampling.
# Outcomes over eight standard deviations from the mean are skipped, as they are negligible at double precision.
_MEAN = "(double(urn.wanted) * quota.blocks / urn.blocks)"
_SEARCH_RADIUS = f"(8 + 8 * sqrt({_MEAN} * (1 - quota.blocks / urn.blocks) * (1 - urn.wanted / urn.blocks)))"
_UNIFORM = "shiftrightunsigned(xxhash64(seed, low, high, quota.origin, hits), 11) / power(2, 53)"
_HYPERGEOMETRIC = f"""
    aggregate(
        sequence(
            greatest(0L, urn.wanted + quota.blocks - urn.blocks, floor({_MEAN} - {_SEARCH_RADIUS})),
            least(urn.wanted, quota.blocks, ceil({_MEAN} + {_SEARCH_RADIUS}))),
        named_struct('mass', 1D, 'earlier', 0D, 'hits', 0L),
        (walk, hits) -> named_struct(
            'mass', walk.mass * (quota.blocks - hits) * (urn.wanted - hits)
                / (hits + 1) / (urn.blocks - quota.blocks - urn.wanted + hits + 1),
            'earlier', walk.earlier + walk.mass,
            'hits', IF({_UNIFORM} * (walk.earlier + walk.mass) < walk.mass, hits, walk.hits)),
        walk -> named_struct(
            'blocks', urn.blocks - quota.blocks,
            'wanted', urn.wanted - walk.hits,
            'drawn', concat(urn.drawn, array(walk.hits))))
"""
# The multivariate sample takes one hypergeometric draw per source, each conditioned on the previous draws.
_SAMPLED_COUNTS = f"""
    aggregate(
        quotas,
        named_struct(
            'blocks', total * high DIV shards - total * low DIV shards,
            'wanted', total * middle DIV shards - total * low DIV shards,
            'drawn', CAST(array() AS array<long>)),
        (urn, quota) -> {_HYPERGEOMETRIC},
        urn -> urn.drawn)
"""
_CHILDREN = """
    stack(2,
        low, middle, zip_with(quotas, drawn, (quota, hits) ->
            named_struct('origin', quota.origin, 'first', quota.first, 'blocks', hits)),
        middle, high, zip_with(quotas, drawn, (quota, hits) ->
            named_struct('origin', quota.origin, 'first', quota.first + hits, 'blocks', quota.blocks - hits))
    ) AS (low, high, quotas)
"""


def assign_blocks_to_shards(
    quotas: DataFrame,
    shards: int,
    seed: int = 0,
    sources_per_tree: int = SOURCES_PER_TREE,
) -> DataFrame:
    """Expand each ``origin`` and its ``blocks`` count into one row per zero-based ``block`` with its ``shard``.

    Every block is assigned to exactly one shard, and shard sizes differ by at most one block per tree.
    ``quotas`` is read twice, so it should be checkpointed.
    """
    n_trees = max(math.ceil(quotas.count() / sources_per_tree), 1)
    roots = aggregate(
        derive(quotas.filter("blocks > 0"), tree=f"pmod(xxhash64(origin), {n_trees})"),
        ["tree"],
        total="sum(blocks)",
        quotas="sort_array(collect_list(struct(origin, 0L AS first, CAST(blocks AS long) AS blocks)))",
    )
    nodes = derive(
        roots, seed=f"{seed}L", shards=f"{shards}L", low="0L", high=f"{shards}L"
    )
    for level in range((shards - 1).bit_length()):
        if level and level % _LEVELS_PER_STAGE == 0:
            nodes = checkpoint(
                nodes.repartition(
                    quotas.sparkSession.sparkContext.defaultParallelism, "tree", "low"
                )
            )
        nodes = derive(
            derive(nodes, middle="(low + high + 1) DIV 2"),
            drawn=f"explode(array({_SAMPLED_COUNTS}))",
        )
        nodes = nodes.selectExpr("tree", "total", "seed", "shards", _CHILDREN)
        nodes = derive(
            nodes, quotas="filter(quotas, quota -> quota.blocks > 0)"
        ).filter("size(quotas) > 0")
    # Offset each tree's starting shard so that remainder blocks do not accumulate in the same shards.
    leaves = nodes.selectExpr("(low + tree) % shards AS shard", "inline(quotas)")
    return leaves.selectExpr(
        "origin", "explode(sequence(first, first + blocks - 1)) AS block", "shard"
    )
