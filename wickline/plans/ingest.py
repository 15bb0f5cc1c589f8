"""Jobs that ingest the exchange's daily files as bars."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.dates import daily_file_date
from wickline.functions.paths import base_name
from wickline.operators.audits import (
    DOWNLOAD_KEY,
    classify_days,
    classify_downloads,
    scan_downloads,
)
from wickline.operators.calendar import DateRange
from wickline.operators.cleaning import (
    EQUITY_SERIES,
    accepted_quotes,
    filter_series,
    validate_quotes,
    rejected_quotes,
)
from wickline.operators.csv_scan import (
    EXCHANGE_FILE,
    summarize_file_headers,
    rejected_lines,
    valid_lines,
)
from wickline.operators.rows import aggregate, first_per_key
from wickline.operators.trades import clean_trades, daily_bars
from wickline.plans.csv_histories import append_to_histories
from wickline.plans.reporting import quarantine, run_with_scan_reports, write_report
from wickline.schemas import BAR_COLUMNS, BAR_KEY
from wickline.sources.csv_files import scan_folder
from wickline.sources.histories import read_histories
from wickline.sources.outputs import replace_table
from wickline.workspace import cached, run_concurrently


def ingest_daily_files(
    spark: SparkSession, start: str, end: str, landing: str, output: str
) -> DataFrame:
    """Run ``load_daily_files`` and read back all histories."""
    return read_histories(spark, load_daily_files(spark, start, end, landing, output))


def load_daily_files(
    spark: SparkSession, start: str, end: str, landing: str, output: str
) -> str:
    """Append equity bars from a date range's daily files to per-symbol CSV histories in ``output/histories``.

    ``start`` and ``end`` are DDMMYYYY; the end date and weekends are excluded. Bars are deduplicated, keeping the
    first row to arrive. Each history is a folder with one part file per month. Existing bars are skipped, only
    the months being loaded are touched, and reruns and restarts are idempotent. ``output/days`` reports the days
    with a missing or unreadable file. Returns the path of the current histories folder.
    """
    date_range = DateRange.parse(start, end)
    not_loaded = "status IN ('missing', 'unreadable')"

    def load_bars(scan: DataFrame) -> str:
        folder, _ = run_concurrently(
            spark,
            lambda: append_to_histories(
                _deduplicate_equity_bars(scan), f"{output}/histories"
            ),
            lambda: write_report(
                _build_day_report(scan, date_range),
                f"{output}/days",
                "days not loaded",
                not_loaded,
            ),
        )
        return folder

    return run_with_scan_reports(
        scan_daily_files(spark, landing, date_range), output, load_bars
    )


def scan_daily_files(
    spark: SparkSession, landing: str, date_range: DateRange
) -> DataFrame:
    """Recursively scan the files for a range's trading days. Spark prunes other files by name without opening them."""
    return scan_folder(
        spark,
        landing,
        EXCHANGE_FILE,
        chosen=date_range.has_trading_file(F.col("file_name")),
    )


def ingest_downloads(
    downloads: DataFrame, start: str, end: str, output: str
) -> DataFrame:
    """Overwrite ``output/bars`` with the equity bars from a date range's downloaded files.

    Bars are deduplicated by board, symbol and date, keeping the first line of the earliest download. Every
    download is listed in ``output/downloads``, and invalid lines are quarantined in ``output/rejected_lines``.
    """
    in_range = downloads.filter(
        DateRange.parse(start, end).has_trading_file(F.col("file_name"))
    )
    with cached(scan_downloads(in_range)) as scan:
        deduplicated = first_per_key(
            filter_series(valid_lines(scan)),
            ["board", *BAR_KEY],
            "struct(download_id, line_no)",
        )
        bars, *_ = run_concurrently(
            downloads.sparkSession,
            lambda: replace_table(
                deduplicated.select("board", *BAR_COLUMNS, "download_id"),
                f"{output}/bars",
            ),
            lambda: write_report(
                classify_downloads(scan),
                f"{output}/downloads",
                "bad downloads",
                "status != 'loaded'",
            ),
            lambda: quarantine(
                rejected_lines(scan, DOWNLOAD_KEY), f"{output}/rejected_lines"
            ),
        )
    return bars


def ingest_trades(prints: DataFrame, output: str) -> DataFrame:
    """Aggregate individual trades into daily bars and overwrite ``output/bars``.

    The table has the full bar schema, so the labelling job can read it.
    """
    bars = daily_bars(clean_trades(prints.drop("received_at")))
    return replace_table(
        bars.withColumn("series", F.lit(EQUITY_SERIES)), f"{output}/bars"
    )


def separate_quotes(quotes: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Write valid exchange rows to ``output/accepted`` with typed columns, and the rest to ``output/rejected``."""
    validated = validate_quotes(quotes)
    accepted, rejected = run_concurrently(
        quotes.sparkSession,
        lambda: replace_table(accepted_quotes(validated), f"{output}/accepted"),
        lambda: replace_table(
            rejected_quotes(validated).hint("rebalance"), f"{output}/rejected"
        ),
    )
    return accepted, rejected


def _deduplicate_equity_bars(scan: DataFrame) -> DataFrame:
    """Keep the first equity bar to arrive per symbol and date. Files without ``QUOTE_ID`` are ordered by file date."""
    lines = filter_series(valid_lines(scan))
    arrival_order = F.struct(
        F.col("quote_id").try_cast("bigint").alias("quote_id"),
        F.when(F.isnull("quote_id"), daily_file_date(base_name("file_path"))).alias(
            "file_date"
        ),
        "file_path",
        "line_no",
    )
    return first_per_key(
        lines.select(*BAR_COLUMNS, arrival_order.alias("arrival")), BAR_KEY, "arrival"
    ).drop("arrival")


def _build_day_report(scan: DataFrame, date_range: DateRange) -> DataFrame:
    files = summarize_file_headers(scan).withColumn(
        "file_date", daily_file_date(base_name("file_path"))
    )
    counts = aggregate(
        files, ["file_date"], row_count="sum(data_lines)", valid_rows="sum(valid_lines)"
    )
    return classify_days(counts, date_range)
