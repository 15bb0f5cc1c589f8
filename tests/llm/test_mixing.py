"""Tests for data mixing: per-source targets, sampling and shard assignment."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.corpus import ODD_ROWS, documents, with_conflicting_columns, words
from wickline.llm import mixing
from wickline.llm.splitting_tree import assign_blocks_to_shards


def sample_rows() -> list[tuple]:
    rng = random.Random(0)
    sources = ["hot"] * 8 + ["B", "B", "B", "a", "a", "é", "z", "z", "z", None]
    rows = [
        (doc_id, "w " * rng.randint(1, 60), rng.choice(sources))
        for doc_id in range(900)
    ]
    edge_cases = [(*row, "a") for row in ODD_ROWS]
    return [
        *rows,
        *edge_cases,
        (901, "long " * 9000, "z"),
        (902, None, "wordless"),
        *[(903, "w w w", "hot")] * 400,
    ]


def reference_targets(sizes: Counter) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    capped = {}
    while True:
        uncapped = [source for source in sources if source not in capped]
        scale = (1.5 * sizes.total() - sum(capped.values())) / sum(
            map(weights.get, uncapped)
        )
        over_cap = {
            source: 2.0 * sizes[source]
            for source in uncapped
            if scale * weights[source] > 2 * sizes[source]
        }
        if not over_cap:
            return capped | {source: scale * weights[source] for source in uncapped}
        capped |= over_cap


def build_mix_plan(docs, **options) -> mixing.MixPlan:
    return mixing.plan_mix(docs, mixing.repeating_weights(docs, (5, 2, 1)), **options)


@pytest.fixture(scope="module")
def docs(spark):
    return with_conflicting_columns(
        documents(spark, sample_rows(), "source string"),
        "key",
        "size",
        "shard",
        "origin",
        "weight",
    )


@pytest.fixture(scope="module")
def mix(docs) -> mixing.MixPlan:
    return build_mix_plan(docs, block_docs=4, shard_words=8000)


def test_sampled_words_per_source_are_close_to_capped_target(mix):
    rows, sizes = sample_rows(), Counter()
    for _, text, source in rows:
        sizes[source] += len(words(text))
    targets = reference_targets(sizes)
    report = mixing.count_sampled_words(mix).collect()
    expected = [
        (doc_id, len(words(text)), sizes[source], targets[source])
        for doc_id, text, source in rows
    ]
    assert_same_rows([row[:4] for row in report], expected)
    assert all(row.taken in (0, row.size, 2 * row.size) for row in report)
    assert (
        0
        < sum(target == 2 * sizes[source] for source, target in targets.items())
        < len(targets)
    )
    for source, target in targets.items():
        source_rows = [row for row in report if row.source == source]
        assert abs(sum(row.taken for row in source_rows) - target) <= (
            4500 if source == "z" else 2
        )


def test_skips_oversized_document_and_fills_target_from_later_documents(spark):
    sizes = [20_000, *(1 + i % 5 for i in range(3000))]
    rows = [
        (doc_id, "w " * size, source)
        for source in "abcdef"
        for doc_id, size in enumerate(sizes, ord(source))
    ]
    mix = build_mix_plan(documents(spark, rows, "source string"), share=0.1)
    ranked = mix.documents.orderBy("rank").collect()
    draws = mix.draws.orderBy("draw").collect()
    top_up_counts = []
    for source in "abcdef":
        source_rows = [row for row in ranked if row.origin.source == source]
        remaining_words, expected = source_rows[0].target, []
        for row in source_rows:
            if row.size <= remaining_words + 0.5:
                remaining_words -= row.size
                expected.append(row.rank)
        assert [
            (row.draw, row.rank) for row in draws if row.origin.source == source
        ] == list(enumerate(expected))
        top_up_counts.append(sum(draw != rank for draw, rank in enumerate(expected)))
    assert max(top_up_counts) > 300


def test_materialized_mix_matches_plan_with_balanced_shuffled_shards(docs, mix):
    mixed = mixing.materialize_mix(docs, mix, shard_column="shard")
    rows = mixed.collect()
    assert mixed.columns == docs.columns
    expected = Counter(
        (row.doc_id, shard)
        for row in mixing.count_sampled_words(mix).collect()
        for shard in row.shards
    )
    assert Counter((row.doc_id, row.shard) for row in rows) == expected
    sizes = Counter(row.shard for row in rows)
    assert len(sizes) > 4 and max(sizes.values()) - min(sizes.values()) < 16
    assert (
        sum(row.source != next_row.source for row, next_row in zip(rows, rows[1:]))
        > len(rows) / 3
    )


def test_plan_is_independent_of_partitioning_and_extra_columns(spark, mix):
    reordered = documents(spark, sample_rows()[::-1], "source string").repartition(5)
    rebuilt_mix = build_mix_plan(reordered, block_docs=4, shard_words=8000)
    assert_same_rows(
        mixing.count_sampled_words(rebuilt_mix).collect(),
        mixing.count_sampled_words(mix).collect(),
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_mix_is_empty_when_input_has_no_words(spark, rows):
    docs = documents(spark, rows, "source string")
    assert mixing.materialize_mix(docs, build_mix_plan(docs)).collect() == []


def test_block_assignment_follows_hypergeometric_distribution(spark):
    quotas = {"a": 4000, "b": 5000, "c": 1000}
    quotas_df = spark.createDataFrame(
        list(quotas.items()), "origin string, blocks long"
    )
    actual = assign_blocks_to_shards(quotas_df, shards=1000).collect()
    assert sorted(row[:2] for row in actual) == [
        (origin, block) for origin, n in quotas.items() for block in range(n)
    ]
    assert Counter(row.shard for row in actual) == dict.fromkeys(range(1000), 10)
    for origin, n in quotas.items():
        per_shard = Counter(row.shard for row in actual if row.origin == origin)
        observed = Counter(per_shard[shard] for shard in range(1000))
        for hits in range(11):
            expected = (
                1000
                * math.comb(n, hits)
                * math.comb(10_000 - n, 10 - hits)
                / math.comb(10_000, 10)
            )
            assert abs(observed[hits] - expected) < 4 * math.sqrt(expected) + 2


def test_shards_stay_balanced_when_sources_span_multiple_trees(spark):
    quotas = spark.range(200).select(
        F.col("id").alias("origin"), (F.col("id") % 4).alias("blocks")
    )
    actual = assign_blocks_to_shards(quotas, shards=7, sources_per_tree=50).collect()
    assert len({row[:2] for row in actual}) == len(actual) == 300
    sizes = Counter(row.shard for row in actual).values()
    assert max(sizes) - min(sizes) <= 4
