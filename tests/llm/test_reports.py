"""Tests for the built-in reports: derived columns and empty input handling."""

import hashlib
import math
import struct
import zlib
from collections import Counter

import pytest
import tiktoken

from tests.comparing import assert_same_rows
from tests.llm.corpus import ODD_ROWS, ascii_lower, documents, prose, words
from tests.llm.test_simhash import ALL_BITS, reference_fingerprint
from wickline.llm import bpe, queries
from wickline.workspace import run_concurrently

ROWS = [
    *((doc_id, prose(doc_id % 20, 30)) for doc_id in range(24)),
    *ODD_ROWS[:3],
    ODD_ROWS[-1],
]


def write_tables(spark, folder, rows) -> str:
    docs = documents(spark, [(*row, "ab"[row[0] % 2]) for row in rows], "source string")
    docs.write.parquet(f"{folder}/documents.parquet")
    docs.selectExpr("doc_id", "1 AS quality").write.parquet(f"{folder}/labels.parquet")
    docs.selectExpr("doc_id AS vec_id", "array(1F) AS embedding").write.parquet(
        f"{folder}/embeddings.parquet"
    )
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    return write_tables(spark, tmp_path_factory.mktemp("reports"), ROWS)


def test_fingerprints_are_formatted_as_unsigned_16_digit_hex(spark, folder):
    hashes = {
        doc_id: f"{reference_fingerprint(text) & ALL_BITS:016x}"
        for doc_id, text in ROWS
    }
    expected = [
        (doc_id, fp, min(other for other in hashes if hashes[other] == fp))
        for doc_id, fp in hashes.items()
    ]
    report = queries.near_duplicates(spark, folder).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert_same_rows(report.collect(), expected)


def test_mix_caps_high_weight_source_and_redistributes_remainder(spark, folder):
    sizes = [
        sum(len(words(text)) for doc_id, text in ROWS if doc_id % 2 == parity)
        for parity in range(2)
    ]
    targets = [2.0 * sizes[0], 1.5 * sum(sizes) - 2 * sizes[0]]
    report = queries.mix_report(spark, folder).collect()
    expected = [
        (doc_id, len(words(text)), sizes[doc_id % 2], targets[doc_id % 2])
        for doc_id, text in ROWS
    ]
    assert_same_rows([row[:4] for row in report], expected)
    sampled_words = [
        sum(row.taken for row in report if row.doc_id % 2 == parity)
        for parity in range(2)
    ]
    assert sampled_words == pytest.approx(targets, abs=15)


def test_token_digests_match_tiktoken_ids_and_original_text(spark, folder):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=bpe.SPLIT_PATTERN,
        mergeable_ranks=bpe.load_ranks(),
        special_tokens={},
    )

    def compute_digests(text: str) -> tuple:
        ids = encoding.encode_ordinary(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    expected = [(doc_id, *compute_digests(text or "")) for doc_id, text in ROWS]
    assert_same_rows(queries.token_round_trip(spark, folder).collect(), expected)


def test_language_model_training_excludes_held_out_split(spark, folder):
    tokens = {doc_id: [*words(ascii_lower(text)), ""] for doc_id, text in ROWS}
    held_out = {
        doc_id for doc_id in tokens if zlib.crc32(str(doc_id).encode()) % 10 == 0
    }
    counts = Counter(
        token for doc_id in tokens.keys() - held_out for token in tokens[doc_id]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (
            *(
                doc_id,
                doc_id in held_out,
                len(doc_tokens),
                sum(token in counts for token in doc_tokens),
                counts.total(),
            ),
            sum(
                math.log10((counts[token] + 0.1) / smoothed_total)
                for token in doc_tokens
            ),
        )
        for doc_id, doc_tokens in tokens.items()
    ]
    assert held_out
    assert_same_rows(
        [row[:6] for row in queries.language_model_scores(spark, folder).collect()],
        expected,
    )


def test_empty_tables_give_empty_reports(spark, tmp_path):
    input_dir = write_tables(spark, tmp_path, [])
    reports = (
        queries.near_duplicates,
        queries.mix_report,
        queries.licence_report,
        queries.personal_data_report,
        queries.token_round_trip,
        queries.language_model_scores,
        queries.nearest_embeddings,
        queries.quality_scores,
        queries.similar_embeddings,
    )
    results = run_concurrently(
        spark,
        *(
            lambda report=report: report(spark, input_dir).collect()
            for report in reports
        ),
    )
    assert results == [[]] * len(reports)
