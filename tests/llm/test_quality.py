"""Tests for the quality classifier, evaluated on held-out labels. The low-quality texts are synthetic."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import ODD_ROWS, documents, prose, with_conflicting_columns
from wickline.llm import quality
from wickline.llm.queries import quality_scores
from wickline.llm.recipe import train_quality_model

TEXT_CORRUPTIONS = (
    lambda word: f"{word} |",
    lambda word: f"{word.upper()}!!",
    lambda word: f"{word} {word} {word} {word}",
)


def labelled_examples(ids: range) -> list[tuple[int, str, int]]:
    """Generate (doc_id, text, label) rows, corrupting every third text in one of three ways."""

    def generate_text(doc_id: int) -> str:
        clean = prose(doc_id, 80)
        return (
            clean
            if doc_id % 3
            else " ".join(
                map(random.Random(doc_id).choice(TEXT_CORRUPTIONS), clean.split())
            )
        )

    return [(doc_id, generate_text(doc_id), int(doc_id % 3 > 0)) for doc_id in ids]


@pytest.fixture(scope="module")
def training(spark):
    edge_cases = [(*row, label) for row, label in zip(ODD_ROWS, [1, 0, None] * 3)]
    return with_conflicting_columns(
        documents(spark, labelled_examples(range(300)) + edge_cases, "label int"),
        "draw",
        "x",
    )


@pytest.fixture(scope="module")
def model(training) -> quality.QualityModel:
    return quality.train_classifier(training, training, examples_per_task=100)


def test_predicts_held_out_labels_on_sample_data(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    labelled = quality_scores(spark, data_dir).join(labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in labelled
    )
    for label, min_recall in ((0, 0.7), (1, 0.97)):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in labelled
                    if row.held_out and row.quality == label
                ]
            )
            >= min_recall
        )


def test_training_and_scoring_match_per_coordinate_ftrl_reference(spark):
    rows = labelled_examples(range(60))
    config = quality.ClassifierConfig(bucket_bits=10, epochs=2)
    docs = documents(spark, rows, "label int")
    id_hashes = dict(docs.selectExpr("doc_id", "xxhash64(doc_id)").collect())

    def featurise(text: str) -> dict[int, float]:
        return dict(
            zip(
                *(
                    column.tolist()
                    for column in quality._extract_features(pa.array([text]), config)[
                        1:
                    ]
                )
            )
        )

    def weight(z: float, n: float) -> float:
        denominator = (config.beta + math.sqrt(n)) / config.alpha + config.l2
        return (
            0
            if abs(z) <= config.l1
            else -(z - math.copysign(config.l1, z)) / denominator
        )

    def predict_proba(text: str, sums: list) -> float:
        return 1 / (
            1
            + math.exp(
                -sum(
                    weight(*sums[bucket]) * value
                    for bucket, value in featurise(text).items()
                )
            )
        )

    def train_epoch(sums: list, task: int) -> list:
        sums = list(sums)
        for _, text, label in sorted(
            (id_hashes[row[0]], *row[1:])
            for row in rows
            if id_hashes[row[0]] % 2 == task
        ):
            error = predict_proba(text, sums) - label
            for bucket, value in featurise(text).items():
                (z, n), gradient = sums[bucket], error * value
                sigma = (math.sqrt(n + gradient**2) - math.sqrt(n)) / config.alpha
                sums[bucket] = z + gradient - sigma * weight(z, n), n + gradient**2
        return sums

    state = [(0.0, 0.0)] * (config.buckets + 1)
    for _ in range(config.epochs):
        state = np.mean(
            [train_epoch(state, task) for task in range(2)], axis=0
        ).tolist()
    fitted = quality.train_classifier(docs, docs, config, examples_per_task=30)
    np.testing.assert_allclose(
        fitted.weights, [weight(*sums) for sums in state], atol=1e-5
    )
    for row in quality.with_quality_score(docs, fitted).collect():
        assert row.score == pytest.approx(predict_proba(row.text, state), abs=1e-5)


def test_filter_drops_unseen_low_quality_documents_and_preserves_schema(spark, model):
    unseen = labelled_examples(range(1000, 1090))
    docs = with_conflicting_columns(
        documents(spark, unseen, "label int"), "score", "predicted", "document"
    )
    filtered = quality.filter_by_quality(docs, model)
    assert filtered.dtypes == docs.dtypes
    assert sorted(row.doc_id for row in filtered.collect()) == [
        doc_id for doc_id, _, label in unseen if label
    ]


def test_scores_use_full_text_and_are_independent_of_batching(spark, model):
    clean = prose(1, 20_000)
    rows = [
        *ODD_ROWS,
        (1, clean),
        (2, " ".join([clean, *map(TEXT_CORRUPTIONS[1], prose(2, 400_000).split())])),
    ]
    docs = documents(spark, rows)
    coalesced = quality.with_quality_score(docs.coalesce(1), model).collect()
    shuffled = {
        row.text: row.score
        for row in quality.with_quality_score(docs.repartition(4), model).collect()
    }
    assert len(coalesced) == len(rows)
    assert all(
        0 <= row.score == shuffled[row.text] <= 1
        and row.predicted == (row.score >= 0.3)
        for row in coalesced
    )
    assert shuffled[None] == shuffled[""]
    assert [row.predicted for row in coalesced[-2:]] == [1, 0]


def test_model_is_sparse_and_independent_of_partitioning(training, model):
    retrained = quality.train_classifier(
        training.repartition(7), training.repartition(3), examples_per_task=100
    )
    assert np.array_equal(retrained.weights, model.weights)
    assert 0 < np.count_nonzero(model.weights) < 2000


def test_training_excludes_held_out_labels(spark, tmp_path):
    rows = [
        row
        for row in labelled_examples(range(100))
        if zlib.crc32(str(row[0]).encode()) % 5 == 0
    ]
    docs = documents(spark, rows, "quality int")
    docs.write.parquet(f"{tmp_path}/labels.parquet")
    unfitted = train_quality_model(spark, docs, str(tmp_path))
    assert {
        row.score for row in quality.with_quality_score(docs, unfitted).collect()
    } == {0.5}
