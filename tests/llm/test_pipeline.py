"""End-to-end tests for the corpus pipeline. The email address in the edge-case rows is synthetic."""

import hashlib
import re
from collections import Counter
from unittest import mock

import pytest

import corpus_pipeline
from tests.llm.corpus import ODD_ROWS, documents, prose, with_conflicting_columns, words
from wickline.llm import queries
from wickline.sources.partitions import open_table

COLUMNS = "lang string, source string, n_chars long"


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs the pipeline on a directory and collects each stage's output."""

    def run_pipeline(input_dir: str) -> list[list]:
        result = corpus_pipeline.run(spark, input_dir, f"{tmp_path}/stages")
        stage_dfs = [
            open_table(spark, f"{tmp_path}/stages/{name}")
            for name, _ in corpus_pipeline.STAGES[:-1]
        ]
        assert all(
            df.dtypes == spark.read.parquet(f"{input_dir}/documents.parquet").dtypes
            for df in stage_dfs
        )
        return [df.collect() for df in (*stage_dfs, result)]

    return run_pipeline


def assert_tokenised(tokenised: list, mixed: list) -> None:
    expected = Counter(
        (row.doc_id, hashlib.sha256((row.text or "").encode()).hexdigest())
        for row in mixed
    )
    assert Counter((row.doc_id, row.decoded_sha256) for row in tokenised) == expected


def test_each_stage_transforms_sample_data(spark, run, data_dir):
    filtered, deduplicated, cleaned, mixed, tokenised = run(data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").collect()
    confusion = Counter(
        (row.quality, row.doc_id in {doc.doc_id for doc in filtered}) for row in labels
    )
    assert (
        confusion[1, True] > 30 * confusion[1, False]
        and confusion[0, False] > 3 * confusion[0, True]
    )

    assert set(deduplicated) < set(filtered) and len(
        {row.text for row in deduplicated}
    ) == len(deduplicated)

    assert sorted(row.doc_id for row in cleaned) == sorted(
        row.doc_id for row in deduplicated
    )
    assert 0 < len(set(cleaned) - set(deduplicated)) < 0.1 * len(deduplicated)
    assert all("@" not in row.text and row.n_chars == len(row.text) for row in cleaned)

    assert set(mixed) <= set(cleaned) and max(Counter(mixed).values()) == 2
    words_before, words_after = (
        sum(len(words(row.text)) for row in rows) for rows in (cleaned, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.01)
    assert_tokenised(tokenised, mixed)


@pytest.mark.parametrize(
    "rows", [[], [*ODD_ROWS, (1, "write to a@b.example"), (2, prose(0, 100_000))]]
)
def test_handles_edge_case_rows_and_empty_input(spark, run, tmp_path, rows):
    docs = documents(spark, [(*row, None, None, None) for row in rows], COLUMNS)
    conflicting_df = with_conflicting_columns(
        docs, "score", "key", "document", "original", "spans", "shard", "token_ids"
    )
    conflicting_df.write.parquet(f"{tmp_path}/documents.parquet")
    docs.selectExpr("doc_id", "1 AS quality").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    filtered, deduplicated, cleaned, mixed, tokenised = run(str(tmp_path))
    assert len(filtered) == len(rows)
    assert (
        len(cleaned)
        == len(deduplicated)
        == len({tuple(words(text)) for _, text in rows})
    )
    assert bool(mixed) == bool(rows)
    assert_tokenised(tokenised, mixed)


def test_interrupted_run_resumes_at_first_incomplete_stage(
    spark, data_dir, output, monkeypatch
):
    first = mock.Mock(
        side_effect=lambda _spark, docs, _input_dir: docs.where("doc_id < 3")
    )
    second = mock.Mock(side_effect=[InterruptedError, spark.range(1)])
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first), ("second", second)]
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, data_dir, output)
    assert corpus_pipeline.run(spark, data_dir, output).count() == 1
    assert first.call_count == 1 and second.call_args.args[1].count() == 3


@pytest.mark.parametrize(
    "query", [queries.mix_report, queries.licence_report, queries.personal_data_report]
)
def test_query_plans_have_no_python_udfs_or_cross_joins(
    spark, data_dir, query, capsys, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls, "checkpoint", lambda df: df.explain() or checkpoint(df)
    )
    query(spark, data_dir).explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )
