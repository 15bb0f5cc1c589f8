"""Column names and schemas of the input tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

PRICE_TYPE = "decimal(18,4)"
PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
BAR_KEY = ("symbol", "trade_date")
BAR_VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")
BAR_COLUMNS = ("symbol", "series", "trade_date", *BAR_VALUE_COLUMNS)

# The 15 columns of the exchange's daily file, in file order.
EXCHANGE_COLUMNS = (
    "symbol",
    "series",
    "date1",
    "prev_close",
    "open_price",
    "high_price",
    "low_price",
    "last_price",
    "close_price",
    "avg_price",
    "ttl_trd_qnty",
    "turnover_lacs",
    "no_of_trades",
    "deliv_qty",
    "deliv_per",
)

BAR_SCHEMA: Schema = {
    "symbol": "string",
    "series": "string",
    "trade_date": "date",
    **dict.fromkeys(PRICE_COLUMNS, PRICE_TYPE),
    "volume": "bigint",
}
TEXT_FILE_SCHEMA: Schema = {"file_path": "string", "file_text": "string"}

TABLE_SCHEMAS: Mapping[str, Schema] = {
    "daily_quotes": {
        "quote_id": "bigint",
        "source_file": "string",
        "landed_at": "timestamp_ntz",
        **dict.fromkeys(EXCHANGE_COLUMNS, "string"),
    },
    "daily_downloads": {
        "download_id": "bigint",
        "board": "string",
        "file_name": "string",
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        "file_text": "string",
    },
    "ingest_requests": {
        "request_id": "bigint",
        "start_text": "string",
        "end_text": "string",
    },
    "bar_history": {"row_id": "bigint", **BAR_SCHEMA},
    "tagged_bars": {
        "row_id": "bigint",
        **BAR_SCHEMA,
        "patterns": "string",
        "pattern_image": "string",
    },
    "symbol_files": TEXT_FILE_SCHEMA,
    "labelled_files": TEXT_FILE_SCHEMA,
    "trade_prints": {
        "trade_id": "bigint",
        "symbol": "string",
        "traded_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "price": PRICE_TYPE,
        "quantity": "bigint",
    },
    "corporate_actions": {
        "action_id": "bigint",
        "symbol": "string",
        "action_type": "string",
        "effective_date": "date",
        "new_symbol": "string",
        "old_shares": "int",
        "new_shares": "int",
    },
}


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong data type."""


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def require_schema(df: DataFrame, table: str) -> DataFrame:
    """Validate ``df`` against the table's schema and select its columns, or raise ``SchemaError`` with all mismatches."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{name} must be {data_type} but is {actual_types.get(name, 'missing')}"
        for name, data_type in TABLE_SCHEMAS[table].items()
        if actual_types.get(name) != data_type
    ]
    if mismatches:
        raise SchemaError(f"not a {table} table: {'; '.join(mismatches)}")
    return df.select(*TABLE_SCHEMAS[table])
