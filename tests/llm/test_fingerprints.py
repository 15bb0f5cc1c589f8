"""Tests that weighted MinHash collision rates approximate generalised Jaccard similarity."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import ODD_ROWS, documents, prose, with_conflicting_columns, words
from wickline.llm.fingerprints import (
    SAMPLES,
    as_hex,
    signature_similarity,
    signature,
    with_signatures,
)


def generalised_jaccard(left: str, right: str) -> float:
    left_counts = Counter(words(left.lower()))
    right_counts = Counter(words(right.lower()))
    return (left_counts & right_counts).total() / (left_counts | right_counts).total()


def test_collision_rate_approximates_generalised_jaccard_similarity(spark):
    pairs = [
        ("a " * 9 + "b", "a " + "b " * 9),
        ("a " * 100, "A " * 73),
        ("a", "a a"),
        ("a b c", "d e f"),
        (prose(0, 300), prose(0, 200) + " " + prose(1, 100)),
        (prose(2, 500), prose(3, 500)),
    ]
    pairs_df = spark.createDataFrame(pairs, "one string, other string").coalesce(1)
    signatures_df = pairs_df.select(
        *(signature(name, samples=4096).alias(name) for name in pairs_df.columns)
    )
    for pair, (rate,) in zip(
        pairs,
        signatures_df.select(signature_similarity("one", "other")).collect(),
        strict=True,
    ):
        assert rate == pytest.approx(generalised_jaccard(*pair), abs=0.025)


def test_signature_depends_only_on_full_document_text(spark):
    long_text = prose(5, 400_000)
    rows = [
        *ODD_ROWS,
        (1, long_text),
        (2, long_text + " ending" * 400_000),
        (3, "twice   SAID"),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "signature")
    signature_by_text = {
        row.text: row.signature for row in with_signatures(docs.coalesce(1)).collect()
    }
    repartitioned_rows = (
        with_signatures(docs.repartition(5))
        .select("text", "signature", as_hex("signature"))
        .collect()
    )
    assert len(repartitioned_rows) == len(rows)
    for text, samples, hex_signature in repartitioned_rows:
        assert samples == signature_by_text[text]
        assert hex_signature == "".join(
            f"{sample & 0xFFFFFFFF:08x}" for sample in samples
        )
    assert signature_by_text[None] == signature_by_text[""] == [0] * SAMPLES
    assert signature_by_text["Said Twice"] == signature_by_text["twice   SAID"]
    assert signature_by_text[long_text] != signature_by_text[rows[-2][1]]


def test_handles_empty_input_and_empty_text(spark):
    assert with_signatures(documents(spark, [])).collect() == []
    assert spark.range(1).select(signature(F.lit(""))).first()[0] == [0] * SAMPLES
