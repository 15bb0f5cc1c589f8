"""Jobs that label bars with their candlestick patterns, in a table or in a folder of files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.functions.paths import CSV_EXTENSION
from wickline.operators.bars import (
    as_history,
    decode_patterns,
    clean_bars_sorted,
    find_invalid_rows,
)
from wickline.operators.cleaning import (
    accepted_quotes,
    filter_series,
    validate_quotes,
    rejected_quotes,
)
from wickline.operators.csv_scan import (
    BAR_FILE,
    LABELLED_FILE,
    scanned_files,
    valid_lines,
)
from wickline.operators.detectors import DEFAULT_REGISTRY, Registry
from wickline.operators.patterns import with_labels
from wickline.operators.point_in_time import label_versions
from wickline.operators.timeline import BY_FILE
from wickline.plans.reporting import file_bars, quarantine, run_with_scan_reports
from wickline.schemas import BAR_COLUMNS, require_schema
from wickline.sources.csv_files import bar_line, scan_folder, write_lines
from wickline.sources.histories import HISTORY_KEY_COLUMN
from wickline.sources.outputs import VersionedOutput, replace_table
from wickline.workspace import cached, run_concurrently


def label_table(
    rows: DataFrame, output: str, registry: Registry = DEFAULT_REGISTRY
) -> DataFrame:
    """Label every bar of a stored history and overwrite ``output/labelled`` with the result.

    Rows with a missing date or invalid price are quarantined in ``output/rejected``. Returns the written table.
    """
    history = as_history(rows)
    labelled = with_labels(clean_bars_sorted(history), registry=registry).select(
        *BAR_COLUMNS, "patterns"
    )
    result, _ = run_concurrently(
        rows.sparkSession,
        lambda: replace_table(labelled, f"{output}/labelled"),
        lambda: quarantine(find_invalid_rows(history), f"{output}/rejected"),
    )
    return result


def label_as_known(
    quotes: DataFrame, output: str, registry: Registry = DEFAULT_REGISTRY
) -> DataFrame:
    """Write every version of each equity bar's signals, with its validity period, to ``output/versions``.

    Point-in-time reads cannot see a correction before it arrived, which avoids look-ahead bias. Invalid rows are
    quarantined in ``output/rejected``. A rerun overwrites both tables. Returns the written versions table.
    """
    with cached(validate_quotes(require_schema(quotes, "daily_quotes"))) as validated:
        equity_quotes = filter_series(accepted_quotes(validated))
        versions, _ = run_concurrently(
            quotes.sparkSession,
            lambda: replace_table(
                label_versions(equity_quotes, registry), f"{output}/versions"
            ),
            lambda: quarantine(rejected_quotes(validated), f"{output}/rejected"),
        )
    return versions


def label_folder(
    spark: SparkSession, folder: str, output: str, registry: Registry = DEFAULT_REGISTRY
) -> str:
    """Write a labelled CSV file for every readable bar file in a folder, preserving relative paths.

    Each file is a separate history. A rerun overwrites ``output/labelled``. Returns the folder of the new files.
    """
    return _label_series(spark, folder, output, registry, F.col("file_path"))


def label_histories(
    spark: SparkSession, folder: str, output: str, registry: Registry = DEFAULT_REGISTRY
) -> str:
    """Write a labelled CSV file for every history produced by an ingest or export job.

    All part files in ``symbol_key=name/`` form one series and are written to ``name.csv``. See ``label_folder``.
    """
    series_path = F.regexp_replace(
        "file_path", rf"\A(?:{HISTORY_KEY_COLUMN}=)?(.*)/[^/]*\z", "$1.csv"
    )
    return _label_series(spark, folder, output, registry, series_path)


def _label_series(
    spark: SparkSession,
    folder: str,
    output: str,
    registry: Registry,
    series_path: Column,
) -> str:
    def label_and_write(scan: DataFrame) -> str:
        series = scan.withColumn("file_path", series_path)
        labelled = with_labels(file_bars(series), BY_FILE, registry)
        readable_files = scanned_files(series).filter("problem IS NULL")
        return write_labelled_files(labelled, f"{output}/labelled", also=readable_files)

    return run_with_scan_reports(
        scan_folder(spark, folder, BAR_FILE), output, label_and_write
    )


def write_labelled_files(
    labelled: DataFrame, output: str, also: DataFrame | None = None
) -> str:
    """Write labelled bars as one CSV file per ``file_path``, and return their folder.

    Every path in ``also`` is written too, as a header-only file if it has no bars.
    """
    lines = labelled.select(
        "file_path", "trade_date", "symbol", bar_line(LABELLED_FILE).alias("content")
    )
    if also is not None:
        lines = lines.unionByName(also.select("file_path"), allowMissingColumns=True)
    with VersionedOutput(labelled.sparkSession, output).writing() as version:
        write_lines(lines, version.folder, LABELLED_FILE, ["trade_date", "symbol"])
    return version.folder


def import_labelled_folder(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Write the valid lines of a folder's labelled ``.csv`` files to the typed table ``output/bars``."""

    def load_bars(scan: DataFrame) -> DataFrame:
        bars = decode_patterns(valid_lines(scan)).select(
            "file_path", *BAR_COLUMNS, "patterns"
        )
        return replace_table(bars, f"{output}/bars")

    return run_with_scan_reports(
        scan_folder(spark, folder, LABELLED_FILE, CSV_EXTENSION), output, load_bars
    )
