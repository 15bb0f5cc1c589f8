"""Tests for the daily file ingestion jobs. The error page and malformed values are synthetic."""

import io
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest

from tests.builders import (
    day,
    exchange_text,
    create_dataframe,
    with_row_ids,
    quote_row,
    quotes,
    read_folder_texts,
    write_folder,
)
from tests.comparing import assert_same_rows
from tests.stopping import stopped_at
from wickline.operators.calendar import DateRange
from wickline.operators.cleaning import clean_quotes
from wickline.plans import csv_histories, ingest
from wickline.plans.download import download_daily_files, fetch_file
from wickline.plans.labelling import label_table
from wickline.schemas import EXCHANGE_COLUMNS
from wickline.sources.named_files import Folder
from wickline.sources.outputs import VersionedOutput
from wickline.sources.partitions import open_table

HEADER = "Symbol,Series,Date,Open,High,Low,Close,Volume\n"
PRICES = "100.0,103.0,99.0,102.0,1000\n"


def read_history_texts(spark, output: str) -> dict[str, str]:
    return read_folder_texts(
        VersionedOutput(spark, f"{output}/histories").current_folder()
    )


@pytest.fixture
def landing(tmp_path) -> str:
    """Create a landing folder for January 1-9. Day offset 2 has no file, and offset 5 is a Saturday."""
    rows_by_day = {
        0: [
            quote_row("ALPHA", day(0)),
            quote_row("B&C", day(0)),
            quote_row("ALPHA", day(0), series=" BE"),
        ],
        1: [
            quote_row("Alpha", day(1)),
            quote_row("ALPHA", day(0), (1, 1, 1, 1)),
            quote_row("B&C", day(1), low_price="-"),
        ],
        5: [quote_row("ALPHA", day(5))],
        7: [quote_row("ALPHA", day(7))],
        8: [quote_row("ALPHA", day(8))],
    }
    text_by_day = {
        offset: exchange_text(rows, EXCHANGE_COLUMNS[:: -1 if offset else 1])
        for offset, rows in rows_by_day.items()
    }
    text_by_day[3] = "<html>The archive is busy</html>"
    files = {
        f"sec_bhavdata_full_{day(offset):%d%m%Y}.csv": text
        for offset, text in text_by_day.items()
    }
    return write_folder(tmp_path / "landing", files)


def test_ingest_writes_per_symbol_histories_and_reports(spark, landing, output, caplog):
    caplog.set_level("INFO", "wickline")
    ingest.ingest_daily_files(spark, "01012024", "09012024", landing, output)
    assert all(
        message in caplog.text
        for message in ("days not loaded: 3", "unreadable files: 1", "rejected rows: 1")
    )
    assert read_history_texts(spark, output) == {
        "symbol_key=alpha/2024-01.v1.csv": (
            f"{HEADER}ALPHA,EQ,01-01-2024,{PRICES}Alpha,EQ,02-01-2024,{PRICES}ALPHA,EQ,08-01-2024,{PRICES}"
        ),
        "symbol_key=b&c/2024-01.v1.csv": f"{HEADER}B&C,EQ,01-01-2024,{PRICES}",
    }
    statuses = [
        row.status for row in sorted(open_table(spark, f"{output}/days").collect())
    ]
    assert statuses == [
        "loaded",
        "loaded",
        "missing",
        "unreadable",
        "missing",
        "weekend",
        "weekend",
        "loaded",
    ]
    rejected_df = open_table(spark, f"{output}/rejected_lines").drop("line")
    assert_same_rows(
        rejected_df.collect(), [("sec_bhavdata_full_02012024.csv", 4, "bad_low")]
    )


def test_interrupted_or_repeated_ingest_creates_no_duplicates(spark, landing, output):
    args = (spark, "01012024", "03012024", landing, output)
    with stopped_at("histories_index"):
        ingest.ingest_daily_files(*args)
    original_write = csv_histories.write_named_parts

    def write_then_fail(bars_df, *write_args):
        original_write(bars_df.filter("symbol = 'B&C'"), *write_args)
        raise InterruptedError

    with mock.patch.object(
        csv_histories, "write_named_parts", write_then_fail
    ), pytest.raises(InterruptedError):
        ingest.ingest_daily_files(*args)
    expected = {
        "symbol_key=alpha/2024-01.v1.csv": f"{HEADER}ALPHA,EQ,01-01-2024,{PRICES}Alpha,EQ,02-01-2024,{PRICES}",
        "symbol_key=b&c/2024-01.v1.csv": f"{HEADER}B&C,EQ,01-01-2024,{PRICES}",
    }
    for _ in range(2):
        assert ingest.ingest_daily_files(*args).count() == 3
        assert read_history_texts(spark, output) == expected


def test_daily_load_skips_unaffected_months_and_symbols(spark, tmp_path, output):
    keys_by_day = {
        0: [("A", 0)],
        31: [("A", 31), ("B", 31)],
        32: [("A", 31), ("B", 31), ("A", 32)],
    }
    files = {
        f"sec_bhavdata_full_{day(file_day):%d%m%Y}.csv": exchange_text(
            quote_row(symbol, day(n)) for symbol, n in keys
        )
        for file_day, keys in keys_by_day.items()
    }
    landing = write_folder(tmp_path / "landing", files)
    folder = ingest.load_daily_files(spark, "01012024", "02022024", landing, output)
    (january_index_file,) = Path(output).glob(
        "histories_index/*/*/month=2024-01-01/*.parquet"
    )
    for file in [january_index_file, *Path(folder).glob("*/*.csv")]:
        file.write_text("spoiled for the test")
    assert read_folder_texts(
        ingest.load_daily_files(spark, "02022024", "03022024", landing, output)
    ) == {
        "symbol_key=a/2024-01.v1.csv": "spoiled for the test",
        "symbol_key=a/2024-02.v1.csv": f"{HEADER}A,EQ,01-02-2024,{PRICES}A,EQ,02-02-2024,{PRICES}",
        "symbol_key=b/2024-02.v1.csv": "spoiled for the test",
    }


def test_download_skips_weekends_and_continues_after_missing_file(
    spark, landing, output
):
    attempts = download_daily_files(
        spark, "01012024", "09012024", Path(landing).as_uri(), output
    ).collect()
    assert {row.file_date for row in attempts if row.problem} == {day(2), day(4)}
    source_files = read_folder_texts(landing)
    expected_names = [
        f"sec_bhavdata_full_{day(offset):%d%m%Y}.csv" for offset in (0, 1, 3, 7)
    ]
    assert read_folder_texts(f"{output}/landing") == {
        name: source_files[name] for name in expected_names
    }


def test_failed_or_truncated_download_preserves_existing_file(tmp_path, monkeypatch):
    folder = Folder(write_folder(tmp_path, {"day.csv": "earlier"}))
    http_error = HTTPError("", 503, "busy", {}, None)
    truncated_response = addinfourl(io.BytesIO(b"half"), {"Content-Length": "8"}, "")
    monkeypatch.setattr(
        "wickline.plans.download.urlopen",
        mock.Mock(side_effect=[http_error, truncated_response]),
    )
    errors = [
        fetch_file("https://archive.example", "day.csv", folder) for _ in range(2)
    ]
    assert errors == ["status 503", "the response broke off after 4 bytes"]
    assert read_folder_texts(str(tmp_path)) == {"day.csv": "earlier"}


def test_date_range_parsing_and_validation(spark):
    assert DateRange.parse("28022024", "29022024", inclusive=True) == DateRange(
        date(2024, 2, 28), date(2024, 3, 1)
    )
    assert DateRange.parse("08012024", "01012024").days(spark, "day").isEmpty()
    for invalid_date in ("31022024", "2024-01-01", "01011899"):
        with pytest.raises(ValueError):
            DateRange.parse(invalid_date, "01012025")


def test_ingest_downloads_reports_status_and_overwrites_bars_on_rerun(spark, output):
    csv_text = exchange_text([quote_row("ALPHA", day(0)), quote_row(None, day(0))])
    attempt = {
        "board": "east",
        "file_name": "sec_bhavdata_full_01012024.csv",
        "fetched_at": datetime(2024, 1, 1),
    }
    responses = [(503, csv_text), (200, "<html>busy</html>"), (200, csv_text)]
    rows = [
        {**attempt, "http_status": status, "file_text": text}
        for status, text in responses
    ]
    downloads_df = create_dataframe(
        spark, "daily_downloads", with_row_ids(rows, "download_id")
    )
    for _ in range(2):
        ingest.ingest_downloads(downloads_df, "01012024", "02012024", output)

    def collect_output(table: str, column: str):
        return (
            open_table(spark, f"{output}/{table}")
            .select("download_id", column)
            .collect()
        )

    assert_same_rows(collect_output("bars", "symbol"), [(2, "ALPHA")])
    assert_same_rows(
        collect_output("downloads", "status"),
        [(0, "failed"), (1, "unreadable"), (2, "loaded")],
    )
    assert_same_rows(collect_output("rejected_lines", "reason"), [(2, "no_symbol")])


def test_every_input_row_is_accepted_or_rejected(spark, output):
    rows = [
        quote_row("A", day(0), series="BE", ttl_trd_qnty="-"),
        quote_row("B", day(0), date1=" 31-Feb-2024"),
    ]
    accepted_df, rejected_df = ingest.separate_quotes(quotes(spark, rows), output)
    assert_same_rows(
        accepted_df.select("quote_id", "trade_date", "volume").collect(),
        [(0, day(0), None)],
    )
    (row,) = rejected_df.collect()
    assert row.asDict() == {
        **rows[1],
        "quote_id": 1,
        "reason": "bad_date",
        "raw_value": " 31-Feb-2024",
    }


def test_clean_quotes_accepts_spark_csv_reader_output(spark, landing):
    raw_df = spark.read.csv(f"{landing}/sec_bhavdata_full_01012024.csv", header=True)
    assert " SERIES" in raw_df.columns
    assert_same_rows(
        clean_quotes(raw_df).select("symbol", "close_price").collect(),
        [("ALPHA", 102), ("B&C", 102)],
    )


def test_bars_built_from_trades_can_be_labelled(spark, output):
    timestamps = [datetime(2024, 1, day_of_month, 10) for day_of_month in range(1, 13)]
    trade = {"symbol": "A", "price": Decimal(5), "quantity": 1}
    trades = [
        {**trade, "traded_at": timestamp, "received_at": timestamp}
        for timestamp in timestamps
    ]
    bars_df = ingest.ingest_trades(
        create_dataframe(spark, "trade_prints", with_row_ids(trades, "trade_id")),
        output,
    )
    assert label_table(bars_df, output).filter("patterns = array('Doji')").count() == 2
