"""Tests for versioned outputs, partitioned tables and the shared checkpoint directory."""

import re
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from wickline.sources.outputs import VersionedOutput, append_to_table, replace_table
from wickline.sources.partitions import Partitioned, open_output, open_table, upsert_by
from wickline.sources.storage import Storage
from wickline.workspace import CHECKPOINT_DIR_KEY, new_scratch_path, get_shared_folder


def pairs(spark, *rows):
    return spark.sql(f"SELECT * FROM VALUES {', '.join(map(str, rows))} AS pairs(k, v)")


def create_dated_df(spark, *rows):
    """Create a key-value DataFrame with a trade_date in month `k // 10`. Keys below 10 get a null date."""
    return pairs(spark, *rows).selectExpr(
        "*", "make_date(2024, nullif(int(k DIV 10), 0), 15) AS trade_date"
    )


def collect_sorted_pairs(df) -> list[tuple]:
    return sorted(map(tuple, df.select("k", "v").collect()))


def test_replace_table_supersedes_previous_version_without_deleting_it(spark, output):
    previous_df = replace_table(pairs(spark, (1, "a")), output)
    replace_table(pairs(spark, (2, "b")), output)
    assert collect_sorted_pairs(open_table(spark, output)) == [(2, "b")]
    assert collect_sorted_pairs(
        spark.read.parquet(VersionedOutput(spark, output).current_folder())
    ) == [(2, "b")]
    assert collect_sorted_pairs(previous_df) == [(1, "a")]
    assert VersionedOutput(spark, output).superseded_folders() == [
        f"{output}/v000001-full"
    ]


def test_append_is_idempotent_per_token(spark, output):
    for token in ("one", "two", "one"):
        append_to_table(pairs(spark, (1, token)), output, token)
    assert collect_sorted_pairs(
        append_to_table(pairs(spark, (1, "again")), output, "two")
    ) == [(1, "two")]
    assert collect_sorted_pairs(open_table(spark, output)) == [(1, "one"), (1, "two")]


def test_upserts_and_deletes_rewrite_only_affected_partitions(spark, output):
    table = Partitioned(spark, output)
    v1 = table.create(
        create_dated_df(
            spark, (1, "undated"), (11, "a"), (21, "b"), (22, "c"), (31, "d")
        )
    )
    v2 = table.update(
        create_dated_df(spark, (2, "undated"), (21, "B"), (41, "e")), upsert_by(["k"])
    )
    v3 = table.update(
        create_dated_df(spark, (31, "")),
        lambda target_df, deletes_df: target_df.join(deletes_df, "k", "left_anti"),
    )
    table.update(
        create_dated_df(spark, (21, "BB"), (41, "E"), (2, "U")),
        upsert_by(["k"]),
        "once",
    )
    table.update(create_dated_df(spark, (11, "twice")), upsert_by(["k"]), "once")

    current_df = open_table(spark, output)
    assert collect_sorted_pairs(current_df) == [
        (1, "undated"),
        (2, "U"),
        (11, "a"),
        (21, "BB"),
        (22, "c"),
        (41, "E"),
    ]
    assert collect_sorted_pairs(
        spark.read.parquet(*current_df.inputFiles())
    ) == collect_sorted_pairs(current_df)
    assert [
        Path(file).parent.name for file in current_df.inputFiles() if v1.name in file
    ] == ["month=2024-01-01"]
    assert collect_sorted_pairs(table.read(v1).filter("k > 20")) == [
        (21, "b"),
        (22, "c"),
        (31, "d"),
    ]
    assert open_output(spark, output).superseded_folders() == [v2.folder, v3.folder]


def test_spark_discovers_and_prunes_month_partitions(spark, tmp_path, capsys):
    table = Partitioned(spark, f"{tmp_path}/a table, named freely")
    table.create(create_dated_df(spark, (11, "a"), (21, "b")))
    table.update(create_dated_df(spark, (22, "c"), (31, "d")))
    for file in tmp_path.glob("*/*/month=2024-0[13]-01/*.parquet"):
        file.write_text("spoiled for the test")
    february_df = open_table(spark, table.path).filter("month = '2024-02-01'")
    assert {(row.v, row.month) for row in february_df.collect()} == {
        ("b", date(2024, 2, 1)),
        ("c", date(2024, 2, 1)),
    }
    february_df.explain("formatted")
    plan = capsys.readouterr().out
    assert re.search(
        r"PartitionFilters: .*month#\d+ = 2024-02-01", plan
    ) and not re.search("Join|Aggregate", plan)


def test_empty_table_preserves_schema(spark, output):
    Partitioned(spark, output).update(create_dated_df(spark, (11, "a")).limit(0))
    assert open_table(spark, output).isEmpty() and open_table(spark, output).columns[
        :2
    ] == ["k", "v"]


@pytest.mark.parametrize("is_partitioned", [False, True])
def test_failed_write_leaves_table_unchanged(spark, output, is_partitioned):
    def write(df, token=None) -> None:
        if is_partitioned:
            Partitioned(spark, output).update(df, upsert_by(["k"]), token)
        else:
            replace_table(df, output, token)

    write(create_dated_df(spark, (11, "a")))
    failing_df = spark.range(2).selectExpr(
        "11 AS k", "IF(id = 1, raise_error('stopped'), 'x') AS v"
    )
    with pytest.raises(PySparkException, match="stopped"):
        write(failing_df.selectExpr("*", "DATE '2024-01-15' AS trade_date"), "retry")
    assert collect_sorted_pairs(open_table(spark, output)) == [(11, "a")]
    write(create_dated_df(spark, (11, "b")), "retry")
    assert collect_sorted_pairs(open_table(spark, output)) == [(11, "b")]


def test_directory_listing_preserves_special_characters(spark, tmp_path):
    names = sorted(["a,b", ",", "{c}", "d e%20", "f,file:"])
    for name in names:
        (tmp_path / name).mkdir()
    assert Storage(spark).children(f"{tmp_path}/") == names
    assert Storage(spark).children(f"{tmp_path}/,") == []


def test_version_without_commit_marker_is_never_current(spark, output):
    versioned_output = VersionedOutput(spark, output)
    with pytest.raises(InterruptedError), versioned_output.writing() as version:
        Path(version.folder).mkdir(parents=True)
        raise InterruptedError
    assert versioned_output.is_versioned() and not versioned_output.exists()
    with pytest.raises(FileNotFoundError):
        versioned_output.current_folder()


def test_rejects_path_traversal_in_token(spark, output):
    with pytest.raises(ValueError):
        append_to_table(pairs(spark, (1, "a")), output, "../elsewhere")


def test_scratch_paths_are_under_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark, "work").startswith(
        spark.conf.get(CHECKPOINT_DIR_KEY) + "/work-"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
