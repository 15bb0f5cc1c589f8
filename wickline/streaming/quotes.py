"""Streaming jobs that ingest, snapshot and monitor raw exchange quotes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wickline.functions.paths import base_name
from wickline.operators.cleaning import (
    EQUITY_SERIES,
    clean_quotes,
    validate_quotes,
    rejected_quotes,
)
from wickline.operators.csv_scan import EXCHANGE_FILE
from wickline.operators.joins import look_up
from wickline.operators.rows import aggregate, derive, first_per_key, last_per_key
from wickline.operators.timeline import BY_LISTING
from wickline.plans.reporting import write_report
from wickline.schemas import BAR_KEY, BAR_VALUE_COLUMNS, TABLE_SCHEMAS, to_ddl
from wickline.sources.csv_files import scan_folder
from wickline.sources.outputs import VersionedOutput, append_to_table, replace_table
from wickline.sources.partitions import open_table
from wickline.streaming.landing import LandingZone
from wickline.workspace import new_session_with_conf

_ROWS = "rows"


def start_ingest(
    spark: SparkSession, landing: LandingZone, output: str
) -> StreamingQuery:
    """Ingest cleaned quotes into the history and quarantine invalid rows with a rejection reason.

    History and quarantine are partitions of one Parquet sink, ``output/rows``, so each row is parsed once and both
    are committed atomically. Batches are append-only, so their cost does not grow with the history.
    ``read_history`` deduplicates bars on read, and ``read_rejected`` returns the quarantined rows.
    """
    return landing.append(
        _route_rows(validate_quotes(landing.read(spark, "daily_quotes"))),
        output,
        _ROWS,
        "kept_in",
    )


def start_file_ingest(
    spark: SparkSession, landing: LandingZone, output: str
) -> StreamingQuery:
    """Clean and ingest raw exchange CSV files into the history as they arrive; see ``start_ingest``.

    ``quote_id`` is derived from the file's modification time and the line number. Invalid lines and the headers
    of unreadable files are quarantined. A redelivered file must use a new path. Spark's file source skips
    empty and hidden files, so these are reported in ``output/passed_over`` on each start.
    """

    def process_batch(files: DataFrame, token: str) -> None:
        # A stream cannot propagate a file's header to its later splits, so use the batch directory scanner.
        # This collects only the paths the driver selected for the batch, at most ``files_per_batch`` of them.
        in_batch = F.col("file_path").isin([file.file_path for file in files.collect()])
        scanned_df = scan_folder(spark, landing.folder, EXCHANGE_FILE, chosen=in_batch)
        lines = derive(
            look_up(
                scanned_df.filter("verdict != 'file' OR problem IS NOT NULL"),
                files,
                ["file_path"],
                spread_by="line_no",
            ),
            quote_id="shiftleft(unix_seconds(modified_at), 30) + line_no",
            reason="coalesce(problem, nullif(verdict, 'valid'))",
            line="IF(verdict = 'valid', NULL, line)",
        )
        validated_df = lines.withColumn("source_file", base_name("file_path")).drop(
            "verdict", "problem"
        )
        append_to_table(_route_rows(validated_df), f"{output}/{_ROWS}", token)

    write_report(
        landing.passed_over(spark), f"{output}/passed_over", "files passed over"
    )
    return landing.start(landing.read_names(spark), output, process_batch)


def read_history(spark: SparkSession, output: str) -> DataFrame:
    """Read either ingest job's history, deduplicated by symbol and date to keep the earliest quote."""
    bars = _read_ingested(spark, output, "history").select(
        *BAR_KEY, *BAR_VALUE_COLUMNS, "quote_id", "source_file"
    )
    return first_per_key(bars, BAR_KEY, "quote_id")


def read_rejected(spark: SparkSession, output: str) -> DataFrame:
    """Read either ingest job's quarantined rows, each with its ``reason`` and its raw fields or source ``line``."""
    df = _read_ingested(spark, output, "quarantine")
    return (
        rejected_quotes(df)
        if "raw" in df.columns
        else df.select("file_path", "line_no", "reason", "line")
    )


def _route_rows(validated_df: DataFrame) -> DataFrame:
    """Route invalid rows to quarantine and valid equity rows to history via ``kept_in``, dropping the rest."""
    filtered_df = validated_df.filter(
        f"reason IS NOT NULL OR series = '{EQUITY_SERIES}'"
    )
    return derive(filtered_df, kept_in="IF(reason IS NULL, 'history', 'quarantine')")


def _read_ingested(spark: SparkSession, output: str, destination: str) -> DataFrame:
    path = f"{output}/{_ROWS}"
    if VersionedOutput(spark, path).is_versioned():
        df = open_table(spark, path)
    else:
        # An empty sink has no files to infer the schema from.
        empty_quotes = spark.createDataFrame([], to_ddl(TABLE_SCHEMAS["daily_quotes"]))
        df = spark.read.schema(
            _route_rows(validate_quotes(empty_quotes)).schema
        ).parquet(path)
    return df.filter(F.col("kept_in") == destination).drop("kept_in")


def start_snapshot(
    spark: SparkSession, landing: LandingZone, output: str
) -> StreamingQuery:
    """Maintain the latest two bars per listing in ``output/snapshot``.

    Older bars cannot affect the result, so no other state is needed. Most listings trade every day,
    so each batch rewrites the whole snapshot.
    """
    snapshot = VersionedOutput(spark, f"{output}/snapshot")

    def process_batch(quotes: DataFrame, token: str) -> None:
        if snapshot.exists():
            quotes = quotes.unionByName(
                spark.read.schema(quotes.schema).parquet(snapshot.current_folder())
            )
        bars = last_per_key(quotes, BY_LISTING.bar_key, "quote_id")
        latest_bars = derive(
            bars, recency=f"row_number() {BY_LISTING.over_future}"
        ).filter("recency <= 2")
        replace_table(latest_bars, snapshot.path, token)

    valid_quotes = clean_quotes(landing.read(spark, "daily_quotes"), series=None)
    return landing.start(
        valid_quotes.select(*BY_LISTING.bar_key, "quote_id", *BAR_VALUE_COLUMNS),
        output,
        process_batch,
    )


def read_snapshot(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest bar per symbol and series from ``start_snapshot``, with the prior bar's date and close."""
    bars = derive(
        open_table(spark, f"{output}/snapshot"),
        prior_date=f"lag(trade_date) {BY_LISTING.over}",
        prior_close=f"lag(close_price) {BY_LISTING.over}",
    )
    return bars.filter("recency = 1").select(
        *BY_LISTING.bar_key, *BAR_VALUE_COLUMNS, "prior_date", "prior_close"
    )


def start_monitor(
    spark: SparkSession, landing: LandingZone, output: str, state_partitions: int = 4
) -> StreamingQuery:
    """Maintain counts of files, invalid rows and late rows per arrival date in ``output/monitor``.

    Streaming does not support distinct counts, so the state store holds one row per date and file, and each batch
    rolls those up to daily totals.
    """
    # Use few shuffle partitions: the state is small, and each state partition writes files on every batch.
    spark = new_session_with_conf(
        spark, "spark.sql.shuffle.partitions", state_partitions
    )
    quotes_with_delay = derive(
        validate_quotes(landing.read(spark, "daily_quotes")),
        landed_date="date(landed_at)",
        delay="IF(reason IS NULL, date_diff(date(landed_at), trade_date), NULL)",
    )
    file_metrics = aggregate(
        quotes_with_delay,
        ["landed_date", "source_file"],
        row_count="count(*)",
        invalid_rows="count(reason)",
        late_rows="count_if(delay > 0)",
        max_delay_days="max(delay)",
    )

    def process_batch(batch_df: DataFrame, _token: str) -> None:
        daily_metrics = aggregate(
            batch_df,
            ["landed_date"],
            row_count="sum(row_count)",
            file_count="count(*)",
            invalid_rows="sum(invalid_rows)",
            late_rows="sum(late_rows)",
            max_delay_days="max(max_delay_days)",
        )
        # Omit the token: a retried batch must run again to commit its state. Rewriting the same totals is idempotent.
        replace_table(daily_metrics, f"{output}/monitor")

    return landing.start(file_metrics, output, process_batch, mode="complete")


def read_monitor(spark: SparkSession, output: str) -> DataFrame:
    """Read the metrics written by ``start_monitor``, one row per arrival date."""
    return open_table(spark, f"{output}/monitor")
