"""Test export, incremental append and roll-up (compaction) of CSV histories. All file corruption is simulated."""

import gzip
import re
from datetime import datetime
from itertools import groupby
from pathlib import Path
from unittest import mock

import pytest

from tests.builders import (
    QUIET_CANDLE,
    bar_rows,
    day,
    create_dataframe,
    with_row_ids,
    read_folder_texts,
)
from tests.comparing import assert_same_rows
from wickline.plans import csv_histories
from wickline.plans.csv_histories import (
    append_to_histories,
    export_histories,
    roll_up_histories,
)
from wickline.plans.labelling import label_histories
from wickline.schemas import BAR_COLUMNS
from wickline.sources.histories import read_histories, scan_histories
from wickline.sources.outputs import VersionedOutput
from wickline.sources.storage import Storage
from wickline.workspace import new_session_with_conf

HEADER = "Symbol,Series,Date,Open,High,Low,Close,Volume\n"


def create_bars_df(spark, *keys: tuple[str, int]):
    rows = [
        row
        for symbol, day_offset in keys
        for row in bar_rows(symbol, [QUIET_CANDLE], day_offset)
    ]
    return create_dataframe(
        spark, "bar_history", with_row_ids(rows, "row_id")
    ).coalesce(1)


def expected_csv(*keys: tuple[str, int]) -> str:
    return HEADER + "".join(
        f"{symbol},EQ,{day(n):%d-%m-%Y},100.0,103.0,99.0,102.0,1000\n"
        for symbol, n in keys
    )


def read_current_parts(spark, histories_path: str) -> dict[str, list[str]]:
    """Return the contents of the current version's part files, grouped by symbol key and sorted by file name."""
    files = sorted(
        read_folder_texts(
            VersionedOutput(spark, histories_path).current_folder()
        ).items()
    )
    files_by_key = groupby(
        files, lambda file: file[0].removeprefix("symbol_key=").partition("/")[0]
    )
    return {
        symbol_key: [text for _, text in parts] for symbol_key, parts in files_by_key
    }


@pytest.fixture
def histories(tmp_path) -> str:
    return str(tmp_path / "histories")


def test_daily_appends_keep_one_part_per_month_with_constant_storage_calls(
    spark, histories
):
    call_counts = []
    for day_offset in range(60):
        with mock.patch.object(
            Storage, "_locate", autospec=True, side_effect=Storage._locate
        ) as locate_spy:
            append_to_histories(
                create_bars_df(
                    spark, ("A", day_offset), *[("A", day_offset - 1)][:day_offset]
                ),
                histories,
            )
        call_counts.append(locate_spy.call_count)
    months = range(31), range(31, 60)
    assert read_current_parts(spark, histories) == {
        "a": [expected_csv(*(("A", n) for n in month)) for month in months]
    }
    assert len(list(Path(histories).rglob("*.csv"))) == 2
    assert call_counts[-1] == call_counts[1]


def test_append_interrupted_before_index_update_creates_no_duplicates_on_retry(
    spark, histories, output
):
    append_to_histories(create_bars_df(spark, ("A", 0), ("B", 0)), histories)
    original_write = csv_histories.write_named_parts
    batch_df = create_bars_df(spark, ("A", 1), ("B", 1))

    def fail_after_partial_write(bars_df, *args):
        original_write(bars_df.filter("symbol = 'A'"), *args)
        raise InterruptedError

    with mock.patch.object(
        csv_histories, "write_named_parts", fail_after_partial_write
    ), pytest.raises(InterruptedError):
        append_to_histories(batch_df, histories)
    roll_up_histories(spark, histories, output)
    append_to_histories(batch_df, histories)
    expected = {
        "a": [expected_csv(("A", 0), ("A", 1))],
        "b": [expected_csv(("B", 1)), expected_csv(("B", 0))],
    }
    assert read_current_parts(spark, histories) == expected


def test_roll_up_compacts_to_one_sorted_file_and_allows_further_appends(
    spark, histories, output
):
    initial_df = create_bars_df(
        spark, ("a", 40), ("A", 40), ("A", 70), ("A", 3), ("B", 5)
    )
    append_to_histories(initial_df, histories)
    report_df = roll_up_histories(spark, histories, output).select(
        "symbol_key", "parts", "bars", "status"
    )
    assert_same_rows(
        report_df.collect(), [("a", 3, 4, "rolled up"), ("b", 1, 1, "rolled up")]
    )
    compacted_csv = expected_csv(("A", 3), ("A", 40), ("a", 40), ("A", 70))
    assert read_current_parts(spark, histories) == {
        "a": [compacted_csv],
        "b": [expected_csv(("B", 5))],
    }

    append_to_histories(initial_df.union(create_bars_df(spark, ("A", 41))), histories)
    append_to_histories(initial_df.union(create_bars_df(spark, ("A", 39))), histories)
    assert read_current_parts(spark, histories)["a"] == [
        expected_csv(("A", 39), ("A", 41)),
        compacted_csv,
    ]
    for _ in range(2):
        roll_up_histories(spark, histories, output)
        full_csv = expected_csv(
            ("A", 3), ("A", 39), ("A", 40), ("a", 40), ("A", 41), ("A", 70)
        )
        assert read_current_parts(spark, histories) == {
            "a": [full_csv],
            "b": [expected_csv(("B", 5))],
        }


def test_roll_up_leaves_data_unchanged_on_interruption_or_row_count_mismatch(
    spark, histories, output
):
    append_to_histories(create_bars_df(spark, ("A", 0), ("A", 31), ("B", 0)), histories)
    parts_before = read_current_parts(spark, histories)
    original_write = csv_histories.write_histories

    def write_one_history(bars_df, folder):
        original_write(bars_df.filter("symbol = 'A'"), folder)

    def fail_after_partial_write(bars_df, folder):
        write_one_history(bars_df, folder)
        raise InterruptedError("stopped")

    for faulty_write, message in (
        (fail_after_partial_write, "stopped"),
        (write_one_history, "holds 2 bars instead of 3"),
    ):
        with mock.patch.object(
            csv_histories, "write_histories", faulty_write
        ), pytest.raises(Exception, match=message):
            roll_up_histories(spark, histories, output)
        assert read_current_parts(spark, histories) == parts_before
    roll_up_histories(spark, histories, output)
    assert read_current_parts(spark, histories) == {
        "a": [expected_csv(("A", 0), ("A", 31))],
        "b": [expected_csv(("B", 0))],
    }


def test_roll_up_reports_and_skips_histories_with_corrupt_parts(
    spark, histories, output
):
    corruptions = {
        "cut": lambda text: text[:-12],
        "wide": lambda text: text.replace("1000\n", "1000,more\n"),
        "typo": lambda text: text.replace("1000\n", "1oo0\n"),
        "swapped": lambda text: text.replace("High,Low", "Low,High"),
    }
    keys = [
        (symbol, day_offset)
        for symbol in (*corruptions, "sound")
        for day_offset in (0, 31)
    ]
    folder = append_to_histories(create_bars_df(spark, *keys), histories)
    for symbol, corrupt in corruptions.items():
        part_file = Path(folder, f"symbol_key={symbol}/2024-02.v1.csv")
        part_file.write_text(corrupt(part_file.read_text()))
    parts_before = read_current_parts(spark, histories)

    problems = {
        row.symbol_key: row.problem
        for row in roll_up_histories(spark, histories, output).collect()
    }
    assert problems == {
        **dict.fromkeys(corruptions, "2024-02.v1.csv has 1 damaged lines"),
        "swapped": "2024-02.v1.csv has 0 headers",
        "sound": None,
    }
    assert read_current_parts(spark, histories) == parts_before | {
        "sound": [expected_csv(("sound", 0), ("sound", 31))]
    }


def test_append_roll_up_and_labelling_handle_edge_case_values(spark, histories, output):
    symbols = [
        "",
        " pad ",
        "a=b",
        "#c",
        'd"e,f',
        "g\nh",
        "i\rj",
        "\u2028k%0A",
        "l\\",
        "m\x00n",
        "Symbol",
        "../é",
    ]
    rows = [
        bar_rows(
            symbol,
            [("0.0001", "99999999999999.9999", 1, 1)],
            first_day=-60_000 * (n % 2),
        )[0]
        | {"series": [None, "", symbol][n % 3], "volume": [None, -7, 2**63 - 1][n % 3]}
        for n, symbol in enumerate(symbols)
    ]
    bars_df = create_dataframe(spark, "bar_history", rows).select(*BAR_COLUMNS)
    append_to_histories(bars_df, histories)
    assert roll_up_histories(spark, histories, output).filter(
        "status = 'rolled up'"
    ).count() == len(symbols)
    folder = VersionedOutput(spark, histories).current_folder()
    assert_same_rows(
        read_histories(spark, folder).drop("symbol_key").collect(), bars_df.collect()
    )
    assert len(read_folder_texts(label_histories(spark, folder, output))) == len(
        symbols
    )


def test_export_splits_skewed_symbol_across_tasks_into_ordered_parts(
    spark, histories, capsys
):
    keys = [("BUSY", day_offset) for day_offset in [*range(60, 0, -1), *[30] * 240]] + [
        ("CALM", 0)
    ]
    no_coalesce_spark = new_session_with_conf(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    folder = export_histories(
        create_bars_df(no_coalesce_spark, *keys).repartition(2),
        histories,
        "row_id",
        rows_per_file=25,
    )
    parts = [
        text.removeprefix(HEADER).splitlines()
        for text in read_current_parts(spark, histories)["busy"]
    ]
    dates = [
        datetime.strptime(line.split(",")[2], "%d-%m-%Y")
        for part in parts
        for line in part
    ]
    assert max(map(len, parts)) == 25 and len(dates) == 300 and dates == sorted(dates)
    assert (
        len(
            {
                part_file.name.split("-")[1]
                for part_file in Path(folder).glob("symbol_key=busy/*")
            }
        )
        == 8
    )

    filtered_df = spark.read.csv(folder, header=True).filter("symbol_key = 'calm'")
    assert [(row.Symbol, row.Date) for row in filtered_df.collect()] == [
        ("CALM", "01-01-2024")
    ]
    filtered_df.explain("formatted")
    assert re.search("PartitionFilters: .*symbol_key", capsys.readouterr().out)
    export_histories(create_bars_df(spark, ("CALM", 0)), histories, "row_id")
    assert read_current_parts(spark, histories) == {"calm": [expected_csv(("CALM", 0))]}


def test_small_files_are_listed_and_read_by_few_tasks_with_default_config(
    spark, tmp_path
):
    cores = spark.sparkContext.defaultParallelism
    keys = [(f"s{i}", 31 * month) for i in range(40 * cores) for month in range(3)]
    for symbol, day_offset in keys:
        (tmp_path / f"symbol_key={symbol}").mkdir(exist_ok=True)
        (tmp_path / f"symbol_key={symbol}/{day_offset}.csv").write_text(
            expected_csv((symbol, day_offset))
        )
    default_spark = new_session_with_conf(
        spark, "spark.sql.files.openCostInBytes", "4m"
    )
    default_spark.conf.unset("spark.sql.sources.parallelPartitionDiscovery.parallelism")
    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())

    bars_df = read_histories(default_spark, str(tmp_path))
    assert bars_df.sparkSession is default_spark
    assert_same_rows(
        bars_df.select("symbol", "trade_date").collect(),
        [(symbol, day(n)) for symbol, n in keys],
    )
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    assert (
        max(
            tracker.getStageInfo(stage_id).numTasks
            for job in jobs
            for stage_id in job.stageIds
        )
        <= 2 * cores
    )


def test_whole_file_and_csv_readers_return_same_rows(spark, tmp_path):
    symbols = [
        "A",
        "",
        '""',
        '"b,""c"',
        '"open',
        " d ",
        "#e",
        "f\rg",
        "h\uffffi",
        '"j,\uffff"',
        "\ufeffk",
        "\x00l",
    ]
    base_csv = expected_csv(*((symbol, 0) for symbol in symbols))
    variants = [
        base_csv,
        f"\ufeff{base_csv}",
        base_csv.replace("\n", "\r\n"),
        f"\n \t\n{base_csv}\r\n,\n",
        base_csv[:-12],
        "",
        "\n",
    ]
    partition_dir = tmp_path / "symbol_key=a"
    partition_dir.mkdir()
    for i, text in enumerate(variants):
        (partition_dir / f"{i}.csv").write_bytes(text.encode())
    (partition_dir / "bytes.csv").write_bytes(
        expected_csv(("\xe9", 0)).encode("latin-1")
    )
    (partition_dir / "packed.csv.gz").write_bytes(gzip.compress(base_csv.encode()))

    whole_file_rows, mixed_rows, csv_rows = (
        scan_histories(spark, str(tmp_path), limit).collect()
        for limit in (1 << 20, 200, 0)
    )
    assert_same_rows(whole_file_rows, csv_rows)
    assert_same_rows(mixed_rows, csv_rows)
    assert {"0.csv", "1.csv", "packed.csv.gz"} <= {
        row.part for row in whole_file_rows if row.symbol == "h\uffffi"
    }


def test_roll_up_reads_each_valid_part_only_once(spark, histories, output):
    folder = append_to_histories(
        create_bars_df(spark, ("A", 0), ("A", 31), ("B=C", 0)), histories
    )
    original_write = csv_histories.write_histories

    def corrupt_parts_and_write(bars_df, target):
        for part_file in Path(folder).glob("*/*.csv"):
            part_file.write_text("spoiled for the test")
        original_write(bars_df, target)

    with mock.patch.object(csv_histories, "write_histories", corrupt_parts_and_write):
        roll_up_histories(spark, histories, output)
    assert read_current_parts(spark, histories) == {
        "a": [expected_csv(("A", 0), ("A", 31))],
        "b%3Dc": [expected_csv(("B=C", 0))],
    }


def test_write_histories_is_idempotent(spark, histories):
    bars_df = csv_histories.with_symbol_key(
        create_bars_df(spark, ("A", 0), ("A", 1), ("B", 0))
    )
    for _ in range(2):
        csv_histories.write_histories(bars_df, histories)
    assert sorted(read_folder_texts(histories).values()) == [
        expected_csv(("A", 0), ("A", 1)),
        expected_csv(("B", 0)),
    ]
