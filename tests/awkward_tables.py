"""Generators for a small dataset of schema-valid edge-case rows.

All data is synthetic, and much of the text is intentionally corrupted.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

from tests.builders import (
    bar_file_text,
    bar_rows,
    day,
    exchange_text,
    labelled_file_text,
    with_row_ids,
    quote_row,
    random_candles,
    write_parquet,
)
from wickline.schemas import EXCHANGE_COLUMNS, PRICE_COLUMNS, TABLE_SCHEMAS

LARGEST_PRICE = Decimal("99999999999999.9999")
SYMBOLS = [
    "ALPHA",
    "alpha",
    "B&C",
    'Q"T,X',
    "../UP",
    "_HID",
    "\u00c9TOILE",
    "\U0001f56f",
    "L" * 300,
    "a b+c%20:d",
]
LABELS = [
    *["[]"] * 12,
    '["Doji"]',
    '["Doji", "SpinningTop", "Doji"]',
    '["Hammer", "ShootingStar", "Engulfing"]',
    '["Marubozu"]',
    ' [ "PiercingLine" ,"DarkCloudCover" ] ',
    '["InvertedHammer", 100, null, ["Doji"], {"a": "Doji"}, true]',
    '["doji", "Doji ", "", "Two Words", "a\\"b,\\"c", "\\u00c9"]',
    '["Doji"] trailing',
    '["Doji"]]',
    "['Doji']",
    '["Doji", "Ham',
    '"Doji"',
    '{"Doji": ["Doji"]}',
    "null",
    "",
]
BAD_NUMBERS = [
    None,
    "",
    " ",
    "-",
    "0",
    "0.0000",
    "-5",
    "+5",
    "1e3",
    "1,000",
    ".5",
    "5.",
    "1.23456",
    "NaN",
    "\u0661",
]
ODD_NUMBERS = [
    "\u00a0007.5\t",
    "\u20031\u3000",
    str(LARGEST_PRICE),
    "0.0001",
    "1" * 15,
    "12\r",
    "1 2",
]
ODD_DATES = [
    None,
    "31-Feb-2024",
    "1-jAN-2024",
    "\t2-JAN-2024\u00a0",
    "01-Jan-1899",
    "31-Dec-2199",
    "1-January-2024",
]
PATHS = [
    "plain.csv",
    "deep/er/plain.csv",
    "_under.csv",
    ".dot/inside.csv",
    "a b/c+d%20e&f.CSV",
    "no_extension",
    "k=v/[x]{y}*?.csv",
    "time 10:30.csv",
    "\u00e9toile#1.csv.bak",
]


def write_edge_case_tables(output_dir: Path) -> str:
    """Write all nine tables with edge-case rows."""
    rng = random.Random(7)

    def make_labelled_text(seed: int) -> str:
        return labelled_file_text(
            "S/M", random_candles(seed, 30), dict(enumerate(rng.choices(LABELS, k=30)))
        )

    tables = {
        "bar_history": _bar_history_rows(rng),
        "tagged_bars": _tagged_rows(rng),
        "daily_quotes": with_row_ids(_quote_rows(rng), "quote_id", -5),
        "daily_downloads": _downloads(rng),
        "ingest_requests": _requests(),
        "symbol_files": _files(
            rng, lambda seed: bar_file_text("SYM", random_candles(seed, 40))
        ),
        "labelled_files": _files(rng, make_labelled_text),
        "trade_prints": _trades(rng),
        "corporate_actions": _actions(rng),
    }
    for table, rows in tables.items():
        write_parquet(
            output_dir / f"{table}.parquet", table, rng.sample(rows, len(rows))
        )
    return str(output_dir)


def write_empty_tables(output_dir: Path) -> str:
    """Write all nine tables without any rows."""
    for table in TABLE_SCHEMAS:
        write_parquet(output_dir / f"{table}.parquet", table, [])
    return str(output_dir)


def _bar_history_rows(rng: random.Random) -> list[dict]:
    rows = []
    for seed, symbol in enumerate([*SYMBOLS, "", " PAD "]):
        rows += bar_rows(
            symbol,
            random_candles(seed // 2, rng.choice([1, 12, 90, 90])),
            first_day=-70,
        )
    rows += bar_rows("FLAT", [(5, 5, 5, 5)] * 90, first_day=-70)
    rows += bar_rows("OLD", random_candles(99, 45), first_day=-22_000, step=97)
    rows += bar_rows("DEAR", random_candles(98, 45, level=10**14 - 1000))
    for row in rng.sample(rows, 60):
        rows.append(
            {
                **row,
                "close_price": row["close_price"] + rng.choice([0, Decimal("0.005")]),
            }
        )
    for row in rng.sample(rows, 40):
        row[rng.choice(PRICE_COLUMNS)] = rng.choice(
            [None, Decimal(0), Decimal(-1), Decimal("150.005")]
        )
    for row in rng.sample(rows, 300):
        row["volume"] = rng.choice([None, 0, -7, 900, 5000, 2**40])
    for row in rng.sample(rows, 10):
        row["trade_date"] = None
    for _ in range(80):
        rows.insert(rng.randrange(len(rows)), rows.pop(rng.randrange(len(rows))))
    return with_row_ids(rows, "row_id", -100)


def _tagged_rows(rng: random.Random) -> list[dict]:
    rows = [
        {
            **row,
            "patterns": rng.choice([*LABELS, None]),
            "pattern_image": rng.choice([None, None, "", " old,\n.png"]),
        }
        for row in _bar_history_rows(rng)
    ]
    for row in rng.sample(rows, 20):
        row[rng.choice(["symbol", "series"])] = None
    return rows


def _quote_rows(rng: random.Random) -> list[dict]:
    rows = []
    for seed, symbol in enumerate(SYMBOLS):
        for day_offset, candle in enumerate(random_candles(50 + seed, 40), -6):
            series = rng.choice([" EQ"] * 12 + ["EQ\u00a0", "eq", " BE", None, " "])
            rows.append(
                quote_row(
                    symbol,
                    day(day_offset),
                    candle,
                    series=series,
                    prev_close=f" {candle[0]}.00",
                )
            )
    for row in rng.sample(rows, 70):
        other = rng.choice(rows)
        overrides = {
            name: other[name]
            for name in (
                "source_file",
                "landed_at",
                rng.choice(["high_price", "last_price"]),
            )
        }
        rows.append({**row, **overrides, "symbol": f"\t{row['symbol']} "})
    edge_values_by_column = {
        **dict.fromkeys([*PRICE_COLUMNS, "prev_close"], BAD_NUMBERS + ODD_NUMBERS),
        "ttl_trd_qnty": [*BAD_NUMBERS, "3000000000", "1" * 18, "1" * 19],
        "date1": ODD_DATES,
        "symbol": [None, "", "\u00a0 "],
        "source_file": [
            "",
            "../x",
            "a/sec_bhavdata_full_02012024.csv",
            "sec_bhavdata_full_31022024.csv",
        ],
        "deliv_per": ['"', "a,b", "x\ny"],
    }
    for name, values in edge_values_by_column.items():
        for value in values:
            rng.choice(rows)[name] = value
    return rng.sample(rows, len(rows))


def _corrupt_text(rng: random.Random, text: str) -> str:
    header, *lines = text.splitlines()
    for corrupt_line in (
        lambda line: line + ",extra",
        lambda line: line.partition(",")[2],
        lambda line: '"' + line,
        lambda line: '"a"b,' + line.partition(",")[2],
        lambda line: '" x,""y"" ",' + line.partition(",")[2],
        lambda line: ' "q",' + line.partition(",")[2],
        lambda line: "," + line.partition(",")[2],
        lambda line: line.replace("2024", "24"),
        lambda line: line.replace("1000", "1000.0"),
        lambda line: "",
        lambda line: " ",
    ):
        lines.insert(rng.randrange(len(lines)), corrupt_line(rng.choice(lines)))
    first_column, _, other_columns = header.partition(",")
    header = rng.choice(
        [header, header.lower(), f'" {first_column}",{other_columns.upper()}\u00a0']
    )
    newline = rng.choice(["\n", "\r\n"])
    return (
        rng.choice(["", "\ufeff", "\ufeff" + newline])
        + newline.join([header, *lines])
        + rng.choice(["", newline])
    )


def _invalid_file_texts(text: str) -> list[str | None]:
    header = text.splitlines()[0]
    return [
        None,
        "",
        "\n\r\n",
        "\ufeff",
        header,
        f"{header}\nnonsense",
        "<html>busy</html>",
        text.replace("O", "0", 9),
    ]


def _files(rng: random.Random, make_text) -> list[dict]:
    texts = {
        path: _corrupt_text(rng, make_text(seed)) for seed, path in enumerate(PATHS)
    }
    texts |= {
        f"unusable/{index}.csv": text
        for index, text in enumerate(_invalid_file_texts(make_text(0)))
    }
    header, *lines = make_text(20).splitlines()
    texts["two_closes.csv"] = "\n".join(
        [f"{header},Close", *(f"{line},1" for line in lines)]
    )
    texts["no_symbol.csv"] = "\n".join(
        line.partition(",")[2] for line in [header, *lines]
    )
    return [{"file_path": path, "file_text": text} for path, text in texts.items()]


def _downloads(rng: random.Random) -> list[dict]:
    def make_daily_csv(offset: int) -> str:
        rows = [
            quote_row(symbol, day(offset), random_candles(rng.randrange(99), 1)[0])
            for symbol in "ABCDa"
        ]
        return exchange_text(rows, ("symbol", *rng.sample(EXCHANGE_COLUMNS[1:], 14)))

    attempts = [
        (offset, _corrupt_text(rng, make_daily_csv(offset)))
        for offset in rng.choices(range(-2, 8), k=30)
    ]
    attempts += list(enumerate(_invalid_file_texts(make_daily_csv(0)), 5))
    rows = [
        {
            "board": rng.choice(["east", "East"]),
            "file_name": f"sec_bhavdata_full_{day(offset):%d%m%Y}.csv",
            "fetched_at": datetime(2024, 2, 1),
            "http_status": rng.choice([200] * 8 + [404, None]),
            "file_text": text,
        }
        for offset, text in attempts
    ]
    return with_row_ids(rows, "download_id")


def _requests() -> list[dict]:
    texts = [
        None,
        "",
        "01012024",
        "06012024",
        "28022024",
        "31022024",
        " 01012024",
        "1012024",
        "01012024\n",
        "01011899",
    ]
    pairs = [(start, end) for start in texts for end in texts] + [
        ("30122199", "31122199"),
        ("31122199", "01012200"),
    ]
    return with_row_ids(
        ({"start_text": start, "end_text": end} for start, end in pairs), "request_id"
    )


def _trades(rng: random.Random) -> list[dict]:
    rows = []
    for trade_id in rng.sample(range(5000), 900):
        # Timestamps span the US spring DST transition, which skips an hour.
        traded_at = datetime(2024, 3, 9, 23) + timedelta(minutes=5 * rng.randrange(60))
        rows.append(
            {
                "trade_id": trade_id,
                "symbol": rng.choice(["BUSY"] * 6 + SYMBOLS[:3]),
                "traded_at": traded_at,
                "received_at": traded_at
                + timedelta(seconds=rng.choice([-5, 0, 1, 900, 1500, 1501, 200_000])),
                "price": rng.choice([None, Decimal(0), *map(Decimal, range(95, 125))]),
                "quantity": rng.choice([None, 0, -3, 2**35, *range(1, 30)]),
            }
        )
    return rows + rng.choices(rows, k=200)


def _actions(rng: random.Random) -> list[dict]:
    symbols = [*SYMBOLS[:6], "NEW", "", None]
    rows = [
        {
            "symbol": rng.choice(symbols[:-1]),
            "action_type": rng.choice(
                ["SPLIT", "RENAME", "RENAME", "DIVIDEND", "split"]
            ),
            "effective_date": rng.choice([None, *map(day, range(-80, 40, 6))]),
            "new_symbol": rng.choice(symbols),
            "old_shares": rng.choice([None, 0, -1, 1, 1, 1, 2, 3]),
            "new_shares": rng.choice([None, 1, 2, 3, 3, 7]),
        }
        for _ in range(140)
    ]
    return with_row_ids(rows, "action_id")
