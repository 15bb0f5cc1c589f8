"""Mix sources to target weights, in shards that are each representative of the whole mix. No Python UDFs are used.

Each source gets a target word count. Its documents are shuffled with a seed and sampled in that order, over several
epochs if needed, until the target is met. The samples are split into disjoint blocks, a splitting tree assigns the
blocks to shards, and each shard is shuffled independently. Text data is moved only once the plan is complete.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.columns import (
    WORD,
    null_to_empty,
    restore_columns,
    row_key,
    stash_columns,
)
from wickline.llm.splitting_tree import assign_blocks_to_shards
from wickline.operators.joins import look_up
from wickline.operators.numbering import number_rows
from wickline.operators.rows import aggregate, derive, last_per_key
from wickline.workspace import checkpoint

BUDGET_RATIO = 1.5
MAX_EPOCHS = 2
BLOCK_DOCS = 16
SHARD_WORDS = 1 << 22
# Each source's shuffled order is split into this many buckets (``stripe``), so that no task sorts a whole source.
_NUM_BUCKETS = 4096
_REPEATS_PER_TASK = 1 << 16


class MixPlan(NamedTuple):
    """A mix plan: ``documents`` has a row per document with its source's stats, ``draws`` a row per sampled copy."""

    documents: DataFrame
    draws: DataFrame


def repeating_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with null last."""
    sources = checkpoint(
        docs.selectExpr("source IS NULL AS unnamed", "source").distinct()
    )
    weight = F.lit(list(map(float, cycle)))[(F.col("place") % len(cycle)).cast("int")]
    return number_rows(sources, [], ["unnamed", "source"], "place").select(
        "source", weight.alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = BUDGET_RATIO,
    max_epochs: int = MAX_EPOCHS,
    block_docs: int = BLOCK_DOCS,
    shard_words: int = SHARD_WORDS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix with a budget of ``share`` times the total word count, split by the ``weight`` of each ``source``.

    Each source is capped at ``max_epochs`` epochs, and any shortfall is redistributed among the others.
    Documents are never split, and a source misses its target by at most half a document. The plan depends only on
    the rows and the ``seed``. Null is treated as a regular source, and a source with no weight or no words
    contributes nothing. A null text has no words, and duplicate rows are counted separately.
    """
    doc_sizes = checkpoint(_compute_sizes_and_shuffle_keys(docs, seed))
    buckets = checkpoint(
        aggregate(doc_sizes, ["origin", "stripe"], docs="count(*)", words="sum(size)")
    )
    sources = aggregate(
        buckets, ["origin"], source_docs="sum(docs)", source_size="sum(words)"
    )
    source_weights = aggregate(
        weights.selectExpr("struct(source) AS origin", "weight"),
        ["origin"],
        weight="max(weight)",
    )
    sources = checkpoint(
        derive(
            sources.join(source_weights, "origin", "left"),
            weight="greatest(double(weight), 0D)",
        )
    )
    words_per_weight, total_words = _solve_water_filling(sources, share, max_epochs)
    sources = derive(
        sources,
        target=f"least({words_per_weight!r}D * weight, double({max_epochs} * source_size))",
    )

    documents = checkpoint(
        _rank_shuffled_documents(doc_sizes, buckets.join(sources, "origin"))
    )
    samples = checkpoint(
        derive(_sample_copies(documents), block=f"draw DIV {block_docs}")
    )
    block_counts = checkpoint(aggregate(samples, ["origin"], blocks="max(block) + 1"))
    blocks = assign_blocks_to_shards(
        block_counts, max(math.ceil(total_words / shard_words), 1), seed
    )
    sharded = samples.join(blocks.hint("merge"), ["origin", "block"])
    return MixPlan(documents, derive(sharded, place=f"xxhash64({seed}L, origin, draw)"))


def count_sampled_words(plan: MixPlan) -> DataFrame:
    """Return the number of words sampled from each document as ``taken``.

    Rows also have the ``doc_id``, ``size``, ``source`` and ``shards``, and the source's ``source_size`` and ``target``.
    """
    doc_shards = aggregate(
        plan.draws, ["origin", "rank"], shards="sort_array(collect_list(shard))"
    )
    joined = derive(
        plan.documents.join(doc_shards, ["origin", "rank"], "left"),
        shards="coalesce(shards, array())",
    )
    return joined.selectExpr(
        "key.doc_id",
        "size",
        "source_size",
        "target",
        "size * size(shards) AS taken",
        "origin.source",
        "shards",
    )


def materialize_mix(
    docs: DataFrame, plan: MixPlan, shard_column: str | None = None
) -> DataFrame:
    """Return one row of ``docs`` per sampled copy, with each shard shuffled and in a single partition."""
    copies = aggregate(plan.draws, ["key", "shard"], places="collect_list(place)")
    shards = (
        stash_columns(docs, row_key())
        .dropDuplicates(["key"])
        .join(copies, "key")
        .drop("key")
        .repartition("shard")
    )
    rows = (
        shards.withColumn("place", F.explode("places"))
        .drop("places")
        .sortWithinPartitions("shard", "place")
    )
    return restore_columns(
        rows, docs, **({shard_column: F.col("shard")} if shard_column else {})
    )


def _compute_sizes_and_shuffle_keys(docs: DataFrame, seed: int) -> DataFrame:
    """Compute each row's word count and shuffle key (``lot``). Duplicates are numbered so their shuffle keys differ."""
    word_count = F.regexp_count(null_to_empty("text"), F.lit(WORD)).cast("long")
    rows = docs.select(
        row_key(), F.struct("source").alias("origin"), word_count.alias("size")
    )
    row_counts = aggregate(rows, ["key", "origin", "size"], repeats="count(*)")
    chunks = derive(
        row_counts, run=f"explode(sequence(1L, repeats, {_REPEATS_PER_TASK}L))"
    ).repartition("key", "run")
    rows = derive(
        chunks,
        occurrence=f"explode(sequence(run, least(run + {_REPEATS_PER_TASK - 1}, repeats)))",
    )
    rows = rows.selectExpr(
        "key",
        "origin",
        "size",
        f"xxhash64({seed}L, key.doc_id, key.text_hash, occurrence) AS lot",
    )
    return derive(rows, stripe=f"pmod(lot, {_NUM_BUCKETS})")


def _solve_water_filling(
    sources: DataFrame, share: float, max_epochs: int
) -> tuple[float, float]:
    """Return the words per unit of weight at which the capped targets exhaust the budget, and the targets' sum."""
    words_per_weight, prev_n_capped = 0.0, None
    while True:
        cap = F.col("source_size") * max_epochs
        is_capped = F.col("weight") * words_per_weight >= cap
        totals = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * share,
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        )
        n_capped, budget, capped_words, uncapped_weight = (
            total or 0 for total in totals.first()
        )
        if n_capped == prev_n_capped or not uncapped_weight:
            return words_per_weight, capped_words + words_per_weight * uncapped_weight
        words_per_weight = max(
            words_per_weight, (budget - capped_words) / uncapped_weight
        )
        prev_n_capped = n_capped


def _compute_bucket_offsets(buckets: DataFrame) -> DataFrame:
    """Replace each bucket's ``docs`` and ``words`` with their exclusive prefix sums within the source."""
    source_window = "OVER (PARTITION BY origin ORDER BY stripe)"
    return derive(
        buckets,
        docs=f"sum(docs) {source_window} - docs",
        words=f"sum(words) {source_window} - words",
    )


def _rank_shuffled_documents(doc_sizes: DataFrame, buckets: DataFrame) -> DataFrame:
    """Compute each document's ``rank`` in its source's shuffled order and the inclusive cumulative word count."""
    bucket_window = (
        "OVER (PARTITION BY origin, stripe ORDER BY lot, key ROWS UNBOUNDED PRECEDING)"
    )
    return doc_sizes.join(
        _compute_bucket_offsets(buckets), ["origin", "stripe"]
    ).selectExpr(
        *("key", "origin", "stripe", "size", "source_docs", "source_size", "target"),
        f"docs + count(*) {bucket_window} - 1 AS rank",
        f"words + sum(size) {bucket_window} AS words_so_far",
    )


def _sample_copies(documents: DataFrame) -> DataFrame:
    """Return the sampled copies, numbered per source: full epochs, a partial epoch, then a greedy fill."""
    rows = derive(
        documents, epochs="coalesce(floor(try_divide(target, source_size)), 0)"
    )
    rows = derive(rows, rest="target - epochs * source_size")
    copies = derive(rows, epoch="explode(sequence(0L, epochs))")
    copies = copies.filter("epoch < epochs OR rest > 0 AND words_so_far <= rest")

    first_over_budget = rows.filter(
        "words_so_far > rest AND words_so_far - size < rest"
    )
    cutoffs = derive(
        first_over_budget,
        missing="rest - (words_so_far - size)",
        draw="epochs * source_docs + rank",
    )
    prefix = copies.selectExpr(
        "origin", "rank", "key", "epoch * source_docs + rank AS draw"
    )
    return prefix.union(_fill_remaining_budget(documents, checkpoint(cutoffs)))


def _fill_remaining_budget(documents: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Greedily sample, in rank order, documents after each source's cutoff that fit its remaining budget (``missing``).

    Each pass drops the documents that no longer fit and takes a prefix of the rest. If the cutoff document alone
    would get closer to the target than all of those combined, it is sampled instead.
    """
    columns = ["origin", "rank", "key", "draw"]
    budgets = cutoffs.selectExpr(
        "origin", "rank AS last_rank", "missing", "draw AS next_draw"
    )
    candidates = documents
    samples = cutoffs.select(columns).limit(0)
    while True:
        candidates = look_up(
            candidates.select("origin", "stripe", "rank", "key", "size"),
            budgets,
            ["origin"],
            spread_by="rank",
        )
        candidates = checkpoint(
            candidates.filter("rank > last_rank AND size BETWEEN 1 AND round(missing)")
        )
        if candidates.isEmpty():
            break
        selected = checkpoint(_take_prefix_within_budget(candidates))
        samples = samples.union(selected.select(columns))
        budget_history = budgets.union(
            selected.selectExpr("origin", "rank", "missing - filled", "draw + 1")
        )
        budgets = checkpoint(last_per_key(budget_history, ["origin"], "last_rank"))

    overshoots = cutoffs.selectExpr(*columns, "size - missing AS excess").join(
        budgets, "origin"
    )
    replacements = checkpoint(overshoots.filter("excess < abs(missing)"))
    greedy_samples = look_up(
        samples, replacements.select("origin", "excess"), ["origin"], spread_by="rank"
    ).filter("excess IS NULL")
    return greedy_samples.select(columns).union(replacements.select(columns))


def _take_prefix_within_budget(candidates: DataFrame) -> DataFrame:
    """Return each source's longest prefix within budget, with ``draw`` numbers and cumulative words (``filled``)."""
    buckets = aggregate(
        candidates, ["origin", "stripe"], docs="count(*)", words="sum(size)"
    )
    bucket_window = (
        "OVER (PARTITION BY origin, stripe ORDER BY rank ROWS UNBOUNDED PRECEDING)"
    )
    rows = candidates.join(_compute_bucket_offsets(buckets), ["origin", "stripe"])
    rows = derive(
        rows,
        draw=f"next_draw + docs + count(*) {bucket_window} - 1",
        filled=f"words + sum(size) {bucket_window}",
    )
    return rows.filter("filled <= round(missing)")
