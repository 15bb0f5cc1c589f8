"""Builders for small test inputs. All symbols and prices in the tests are synthetic."""

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from wickline.schemas import EXCHANGE_COLUMNS, PRICE_COLUMNS, PRICE_TYPE, TABLE_SCHEMAS

FIRST_DAY = date(2024, 1, 1)
QUIET_CANDLE = (100, 103, 99, 102)
WARM_UP = [QUIET_CANDLE] * 12
DOJI_CANDLE = (101, 103, 99, 101.1)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    PRICE_TYPE: pa.decimal128(18, 4),
}


def day(number: int) -> date:
    """Return the date ``number`` days after ``FIRST_DAY``."""
    return FIRST_DAY + timedelta(days=number)


def arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the given market table's schema. Missing columns are null."""
    schema = pa.schema(
        {
            name: _ARROW_TYPES[data_type]
            for name, data_type in TABLE_SCHEMAS[table].items()
        }
    )
    return pa.Table.from_pylist(list(rows), schema)


def create_dataframe(
    spark: SparkSession, table: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with the given market table's schema."""
    return spark.createDataFrame(
        arrow_table(table, rows), ", ".join(map(" ".join, TABLE_SCHEMAS[table].items()))
    )


def write_parquet(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write rows to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(table, rows), path)


def with_row_ids(rows: Iterable[Mapping], id_column: str, start: int = 0) -> list[dict]:
    """Return the rows with sequential ids in ``id_column``."""
    return [{**row, id_column: row_id} for row_id, row in enumerate(rows, start)]


def bar_rows(
    symbol: str, candles: Iterable[Sequence], first_day: int = 0, step: int = 1
) -> list[dict]:
    """Build one bar history row per (open, high, low, close) candle, spaced ``step`` days apart."""
    return [
        {
            "symbol": symbol,
            "series": "EQ",
            "trade_date": day(first_day + index * step),
            **{name: Decimal(str(price)) for name, price in zip(PRICE_COLUMNS, candle)},
            "volume": 1000,
        }
        for index, candle in enumerate(candles)
    ]


def bars(
    spark: SparkSession, candles_by_symbol: Mapping[str, Iterable[Sequence]]
) -> DataFrame:
    """Create a ``bar_history`` DataFrame from each symbol's candles."""
    rows = [
        row
        for symbol, candles in candles_by_symbol.items()
        for row in bar_rows(symbol, candles)
    ]
    return create_dataframe(spark, "bar_history", with_row_ids(rows, "row_id"))


def random_candles(
    seed: int, count: int, level: int = 200
) -> list[tuple[int, int, int, int]]:
    """Generate an integer random walk with gaps and frequent ties, so bars often fall on a detector's threshold."""
    rng, candles = random.Random(seed), []
    for _ in range(count):
        open_price = max(level + rng.choice([0, 0, 0, 1, -1, 6, -6]), 20)
        level = open_price + rng.choice([0, 0, 1, -1, 2, -2, 6, -6, 9, -9])
        shadows = rng.choices([0, 0, 1, 3, 8], k=2)
        candles.append(
            (
                open_price,
                max(open_price, level) + shadows[0],
                min(open_price, level) - shadows[1],
                level,
            )
        )
    return candles


def quote_row(
    symbol: str | None, trade_date: date, candle: Sequence = QUIET_CANDLE, **overrides
) -> dict:
    """Build a raw exchange row that landed at 18:00 on its trade date. ``overrides`` can replace any column."""
    return {
        **dict.fromkeys(EXCHANGE_COLUMNS, " -"),
        "source_file": f"sec_bhavdata_full_{trade_date:%d%m%Y}.csv",
        "landed_at": datetime(trade_date.year, trade_date.month, trade_date.day, 18),
        "symbol": symbol,
        "series": " EQ",
        "date1": f" {trade_date:%d-%b-%Y}",
        **{name: f" {price}" for name, price in zip(PRICE_COLUMNS, candle)},
        "ttl_trd_qnty": " 1000",
        **overrides,
    }


def quotes(
    spark: SparkSession, rows: Iterable[Mapping], first_id: int = 0
) -> DataFrame:
    """Create a ``daily_quotes`` DataFrame from raw exchange rows given in arrival order."""
    return create_dataframe(
        spark, "daily_quotes", with_row_ids(rows, "quote_id", first_id)
    )


def exchange_text(
    rows: Iterable[Mapping], columns: Sequence[str] = EXCHANGE_COLUMNS
) -> str:
    """Format raw exchange rows as the contents of a daily CSV file."""
    lines = [
        ", ".join(columns).upper(),
        *(",".join(row[name] or "" for name in columns) for row in rows),
    ]
    return "\n".join(lines) + "\n"


def bar_file_text(symbol: str, candles: Iterable[Sequence]) -> str:
    """Return the CSV contents of a per-symbol bar file."""
    lines = [
        f"{symbol},EQ,{day(n):%d-%m-%Y},{','.join(map(str, candle))},1000"
        for n, candle in enumerate(candles)
    ]
    return "\n".join(["Symbol,Series,Date,Open,High,Low,Close,Volume", *lines, ""])


def labelled_file_text(
    symbol: str, candles: Iterable[Sequence], labels: Mapping[int, str]
) -> str:
    """Return the CSV contents of a labelled file. ``labels`` maps bar index to label text."""
    lines = ["Symbol,Series,Date,Open,High,Low,Close,Volume,Patterns"]
    for index, candle in enumerate(candles):
        label = labels.get(index, "[]").replace('"', '""')
        lines.append(
            f'{symbol},EQ,{day(index)},{",".join(map(str, candle))},1000,"{label}"'
        )
    return "\n".join([*lines, ""])


def write_folder(folder: Path, texts: Mapping[str, str]) -> str:
    """Write each text to its relative path under ``folder``, without newline translation."""
    for path, text in texts.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_bytes(text.encode())
    return str(folder)


def read_folder_texts(folder: str) -> dict[str, str]:
    """Return file contents by relative path, skipping ``_SUCCESS`` markers and their checksums."""
    files = (
        path
        for path in Path(folder).rglob("*")
        if path.is_file() and "_SUCCESS" not in path.name
    )
    return {
        str(path.relative_to(folder)): path.read_text(encoding="utf-8")
        for path in files
    }
