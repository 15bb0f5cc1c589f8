"""Tests for Merkle manifests, compared against a pure-Python reference implementation."""

import hashlib
import re
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.corpus import ODD_ROWS, documents, prose, with_conflicting_columns
from wickline.llm.merkle import TreeConfig, audit, build_manifest, proof_digest, verify

METADATA_SCHEMA = "source string, lang string, n_chars long"
LANGUAGES = ["en", "en", "en", "de", None, "", "ｚ", "\U0001f600"]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    doc_id, text, source, lang, n_chars = row
    fields = (doc_id, source, lang, n_chars, text)
    return sha256(
        "".join(
            "-" if field is None else f"{len(str(field).encode())}:{field}"
            for field in fields
        )
    )


def reference_tree(
    nodes: list[str], fanout: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the Merkle root and an inclusion proof for each input node."""
    proofs, positions = [[] for _ in nodes], range(len(nodes))
    while len(nodes) > 1:
        groups = [
            nodes[start : start + fanout] for start in range(0, len(nodes), fanout)
        ]
        for proof, position in zip(proofs, positions):
            group, offset = groups[position // fanout], position % fanout
            proof.append(("".join(group[:offset]), "".join(group[offset + 1 :])))
        nodes, positions = [sha256("".join(group)) for group in groups], [
            position // fanout for position in positions
        ]
    return nodes[0], proofs


def reference_manifest(rows: list[tuple], fanout: int = 2) -> list[tuple]:
    def language_key(row: tuple) -> tuple:
        return row[3] is not None, (row[3] or "").encode()

    ordered = sorted(
        rows,
        key=lambda row: (
            language_key(row),
            row[0] is not None,
            row[0] or 0,
            leaf_of(row),
        ),
    )
    groups = [list(group) for _, group in groupby(ordered, language_key)]
    trees = [reference_tree(list(map(leaf_of, group)), fanout) for group in groups]
    root, subroot_proofs = reference_tree([subroot for subroot, _ in trees], fanout)
    return [
        (row[0], leaf_of(row), proof + subroot_proof, subroot, root)
        for group, (subroot, proofs), subroot_proof in zip(
            groups, trees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    ]


def generate_documents(count: int, languages=LANGUAGES) -> list[tuple]:
    return [
        (n * 7 % 1009 - 50, prose(n, n % 9), "web", languages[n % len(languages)], n)
        for n in range(count)
    ]


@pytest.mark.parametrize(
    "shape", [TreeConfig(), TreeConfig(2, 1), TreeConfig(2, 2), TreeConfig(3, 2)]
)
def test_manifest_matches_reference_for_any_block_size(spark, shape):
    edge_cases = [(*row, None, "en", None) for row in ODD_ROWS] + [
        (1, "long " * 200_000, "-", "alone", -1)
    ]
    size_cases = [
        (n, "", "", f"{size} leaves", 0)
        for size in (2, 3, 4, 5, 8, 9, 16, 17)
        for n in range(size)
    ]
    rows = (
        generate_documents(700 if shape == TreeConfig() else 70)
        + edge_cases
        + size_cases
    )
    docs = with_conflicting_columns(
        documents(spark, rows, METADATA_SCHEMA),
        "tree",
        "node",
        "item",
        "leaf",
        "root",
        "proof",
        "place",
    )
    actual = verify(build_manifest(docs, shape=shape)).collect()
    assert_same_rows(
        [row[:5] for row in actual], reference_manifest(rows, shape.fanout)
    )
    assert all(row.verified and row.folded_root == row.root for row in actual)


def test_single_leaf_is_root_and_empty_input_gives_empty_manifest(spark):
    rows = generate_documents(1)
    manifest = build_manifest(documents(spark, rows, METADATA_SCHEMA))
    leaf = leaf_of(rows[0])
    assert_same_rows(
        manifest.withColumn("digest", proof_digest()).collect(),
        [(-50, leaf, [], leaf, leaf, sha256(""))],
    )
    empty = build_manifest(documents(spark, [], METADATA_SCHEMA))
    assert empty.isEmpty() and empty.dtypes == manifest.dtypes


def test_handles_duplicate_rows_without_python_udfs_or_single_partition(spark, capsys):
    rows = generate_documents(1) * 3000
    manifest = build_manifest(
        documents(spark, rows, METADATA_SCHEMA), shape=TreeConfig(2, 4)
    )
    assert_same_rows(manifest.collect(), reference_manifest(rows))
    manifest.explain()
    assert not re.search("Python|Arrow|SinglePartition", capsys.readouterr().out)


def test_audit_detects_altered_added_duplicated_and_missing_documents(spark, tmp_path):
    rows = generate_documents(40) + generate_documents(1)
    build_manifest(documents(spark, rows, METADATA_SCHEMA)).write.parquet(
        str(tmp_path / "manifest")
    )
    manifest = spark.read.parquet(str(tmp_path / "manifest"))
    root = reference_manifest(rows)[0][-1]

    def get_audit_failures(
        audited_rows: list[tuple], manifest_df=manifest
    ) -> list[tuple]:
        report = audit(
            documents(spark, audited_rows, METADATA_SCHEMA), manifest_df, root
        )
        return sorted(
            map(
                tuple,
                report.filter("status != 'intact'")
                .select("doc_id", "status")
                .collect(),
            )
        )

    assert get_audit_failures(rows) == []
    altered = (rows[1][0], "another text", *rows[1][2:])
    added = (5000, "new", "web", "en", 3)
    assert get_audit_failures([rows[0], altered, *rows[3:], rows[3], added]) == [
        (rows[1][0], "missing"),
        (rows[1][0], "unproven"),
        (rows[2][0], "missing"),
        (rows[3][0], "unproven"),
        (5000, "unproven"),
    ]
    forged = manifest.replace(leaf_of(rows[1]), leaf_of(altered), "leaf").union(
        manifest.filter(F.col("doc_id") > 0)
    )
    assert get_audit_failures([rows[0], altered, *rows[2:]], forged) == [
        (rows[1][0], "unproven")
    ]


def test_rejects_fanout_below_two(spark):
    with pytest.raises(ValueError, match="at least two children"):
        build_manifest(
            documents(spark, [], METADATA_SCHEMA), shape=TreeConfig(fanout=1)
        )
