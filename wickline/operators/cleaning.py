"""Parse raw string columns into typed bars, with a rejection reason for every invalid row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.functions import dates
from wickline.functions.cells import WHITE_SPACE, trim_to_null, parse_count, parse_price
from wickline.operators.rows import with_pushdown_barrier
from wickline.schemas import EXCHANGE_COLUMNS, PRICE_COLUMNS

EQUITY_SERIES = "EQ"

# Exchange columns to drop or rename when mapping to the bar schema.
UNUSED_CELLS = (
    "prev_close",
    "last_price",
    "avg_price",
    "turnover_lacs",
    "no_of_trades",
    "deliv_qty",
    "deliv_per",
)
BAR_COLUMN_RENAMES = {"date1": "trade_date", "ttl_trd_qnty": "volume"}

# Rejection reason for a missing value in each required column. The first applicable reason is reported.
REJECTION_REASONS = {
    "symbol": "no_symbol",
    "trade_date": "bad_date",
    "open_price": "bad_open",
    "high_price": "bad_high",
    "low_price": "bad_low",
    "close_price": "bad_close",
}


def strip_headers(rows: DataFrame) -> DataFrame:
    """Strip leading and trailing whitespace from every column name."""
    return _rename_columns(rows, [name.strip(WHITE_SPACE) for name in rows.columns])


def normalize_header_case(rows: DataFrame) -> DataFrame:
    """Convert every column name to lowercase."""
    return _rename_columns(rows, [name.lower() for name in rows.columns])


def _rename_columns(rows: DataFrame, names: list[str]) -> DataFrame:
    return rows if names == rows.columns else rows.toDF(*names)


def trim_strings(rows: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Trim the given columns (all string columns by default), converting blank values to null."""
    if columns is None:
        columns = [name for name, data_type in rows.dtypes if data_type == "string"]
    return rows.withColumns({name: trim_to_null(f"`{name}`") for name in columns})


def filter_series(rows: DataFrame, series: str | None = EQUITY_SERIES) -> DataFrame:
    """Filter to the given series, or to any non-null series if ``series`` is ``None``."""
    return rows.filter(
        F.col("series").isNotNull() if series is None else F.col("series") == series
    )


def drop_unused_columns(rows: DataFrame) -> DataFrame:
    """Drop exchange columns that are not in the bar schema. Unknown columns are preserved."""
    return rows.drop(*UNUSED_CELLS)


def rename_columns(rows: DataFrame) -> DataFrame:
    """Rename exchange columns to match the bar schema."""
    return rows.withColumnsRenamed(BAR_COLUMN_RENAMES)


def parse_prices(rows: DataFrame) -> DataFrame:
    """Parse the four price columns as numbers. Invalid prices become null."""
    return rows.withColumns({name: parse_price(name) for name in PRICE_COLUMNS})


def parse_bar_cells(rows: DataFrame, date_format: dates.DateFormat) -> DataFrame:
    """Trim the eight string columns of a bar and parse them into their target types."""
    with_prices = parse_prices(trim_strings(rows, ["symbol", "series"]))
    return with_prices.withColumns(
        {
            "trade_date": date_format.parse_cell("trade_date"),
            "volume": parse_count("volume"),
        }
    )


def rejection_cases(require_symbol: bool = True) -> str:
    """Build the SQL ``WHEN`` branches that map a parsed row's first missing value to a rejection reason."""
    required_columns = (
        name for name in REJECTION_REASONS if require_symbol or name != "symbol"
    )
    return " ".join(
        f"WHEN {name} IS NULL THEN '{REJECTION_REASONS[name]}'"
        for name in required_columns
    )


def validate_quotes(quotes: DataFrame) -> DataFrame:
    """Parse and validate raw exchange rows, batch or streaming, without dropping any.

    Each row gets the bar columns. Invalid rows also get a ``reason`` and keep their original values in
    ``raw``. Columns outside the exchange schema, such as ``quote_id``, pass through.
    """
    normalized = quotes.transform(strip_headers).transform(normalize_header_case)
    with_raw = normalized.withColumn(
        "raw", F.expr(f"struct({', '.join(EXCHANGE_COLUMNS)})")
    )
    parsed = parse_bar_cells(
        with_raw.transform(drop_unused_columns).transform(rename_columns),
        dates.EXCHANGE,
    )
    validated = with_pushdown_barrier(
        parsed, "reason", F.expr(f"CASE {rejection_cases()} END")
    )
    return validated.withColumn("raw", F.expr("IF(reason IS NULL, NULL, raw)"))


def accepted_quotes(validated: DataFrame) -> DataFrame:
    """Return the valid rows from ``validate_quotes``, regardless of series."""
    return validated.filter("reason IS NULL").drop("raw", "reason")


def rejected_quotes(validated: DataFrame) -> DataFrame:
    """Return the invalid rows with their raw columns, the ``reason`` and the offending value as ``raw_value``."""
    source_names = {target: source for source, target in BAR_COLUMN_RENAMES.items()}
    raw_value_cases = " ".join(
        f"WHEN '{reason}' THEN raw.{source_names.get(name, name)}"
        for name, reason in REJECTION_REASONS.items()
    )
    passthrough_columns = validated.drop(
        *EXCHANGE_COLUMNS, *source_names, "raw"
    ).columns
    rejected = validated.filter("reason IS NOT NULL")
    return rejected.selectExpr(
        *passthrough_columns, f"CASE reason {raw_value_cases} END AS raw_value", "raw.*"
    )


def clean_quotes(quotes: DataFrame, series: str | None = EQUITY_SERIES) -> DataFrame:
    """Return the valid rows of one series (every series if ``None``) as typed bars, without deduplicating."""
    return filter_series(accepted_quotes(validate_quotes(quotes)), series)
