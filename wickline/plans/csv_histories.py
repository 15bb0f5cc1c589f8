"""Jobs that export, append to and compact per-symbol CSV histories.

The histories are a versioned output. The current version contains each bar exactly once, so any CSV reader can use it
directly. Incremental loads append to that version. An export or compaction (roll-up) writes a new version and leaves
the previous one to the retention policy.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.operators.joins import look_up
from wickline.operators.rows import aggregate, derive
from wickline.plans.reporting import write_report
from wickline.schemas import BAR_COLUMNS, BAR_KEY
from wickline.sources.histories import (
    HISTORY_KEY_COLUMN,
    copy_histories,
    scan_histories,
    with_symbol_key,
    write_histories,
    write_named_parts,
)
from wickline.sources.outputs import SUCCESS_MARKER, VersionedOutput, Version
from wickline.sources.partitions import MONTH_PARTITION, Partitioned
from wickline.sources.storage import Storage
from wickline.workspace import cached, checkpoint


def export_histories(
    rows: DataFrame, output: str, row_id: str = "quote_id", rows_per_file: int = 250_000
) -> str:
    """Export bars, including duplicates, as one date-ordered CSV history per lower-cased symbol.

    A global sort spreads a skewed symbol across many tasks. Regardless of size, each history is a directory of
    sequentially numbered part files with at most ``rows_per_file`` rows each.
    A rerun replaces the export. Returns the export directory.
    """
    keyed_bars = checkpoint(with_symbol_key(rows.select(*BAR_COLUMNS, row_id)))
    with VersionedOutput(rows.sparkSession, output).writing() as version:
        write_histories(
            keyed_bars.orderBy(HISTORY_KEY_COLUMN, "trade_date", row_id),
            version.folder,
            rows_per_file,
        )
    return version.folder


def append_to_histories(bars: DataFrame, histories: str) -> str:
    """Append the bars missing from the histories, and return the current version's directory.

    Expects one bar per symbol and date. Regardless of the number of loads, a history gets one part file per month,
    such as ``2024-01.v1.csv``. A load rewrites only the files that gain a bar, reading their existing bars from a
    sidecar Parquet index pruned to the load's months. The load is committed to the index only after all its files
    are written. Files are always overwritten in full, so a failure or rerun cannot create duplicates.
    """
    spark = bars.sparkSession
    output = VersionedOutput(bars.sparkSession, histories)
    if not output.exists():
        with output.writing():
            pass
    current_version = output.current()
    # The version suffix prevents a load from overwriting files written by an export or compaction.
    month_part = F.concat(
        F.date_format("trade_date", "yyyy-MM"), F.lit(f".v{current_version.number}.csv")
    )

    index = Partitioned(spark, f"{output.path}_index/{current_version.name}")
    if not index.exists() and Storage(spark).children(current_version.folder) != [
        SUCCESS_MARKER
    ]:
        scanned_bars = scan_histories(spark, current_version.folder).filter(
            "kind = 'bar'"
        )
        index.create(
            scanned_bars.select(
                *BAR_COLUMNS, (F.col("part") == month_part).alias("in_month_part")
            )
        )
    incoming_bars = derive(bars.select(*BAR_COLUMNS), in_month_part="true")
    indexed_bars = (
        index.read_periods(MONTH_PARTITION.of(incoming_bars))
        if index.exists()
        else incoming_bars.limit(0)
    )

    def write_parts(
        _index: Partitioned, added_bars: DataFrame, _version: Version
    ) -> None:
        existing, new = (
            with_symbol_key(df).withColumn("part", month_part)
            for df in (indexed_bars, added_bars)
        )
        bars_to_rewrite = existing.filter("in_month_part").join(
            new, [HISTORY_KEY_COLUMN, "part"], "left_semi"
        )
        write_named_parts(
            bars_to_rewrite.unionByName(new), current_version.folder, F.col("part")
        )

    missing_bars = incoming_bars.join(indexed_bars, list(BAR_KEY), "left_anti")
    Partitioned(spark, index.path, also=write_parts).update(missing_bars)
    return current_version.folder


def roll_up_histories(spark: SparkSession, histories: str, output: str) -> DataFrame:
    """Compact each history's part files into a single file, ordered by date and then by symbol.

    A history with a corrupt part file is copied unchanged. The result is a new version of ``histories``, committed
    only once it is complete and its bar count matches the previous version, so a failed run changes nothing. The next
    load scans it once to build the index. Writes each history's ``parts``, ``bars``, ``status`` and any ``problem``
    to ``output/roll_up``, and returns that report.
    """
    dataset = VersionedOutput(spark, histories)
    source_dir = dataset.current_folder()
    with cached(
        scan_histories(spark, source_dir), eager=False
    ) as lines, dataset.writing() as version:
        report = checkpoint(_check_histories(lines))
        failed = report.filter("status = 'failed'").select(HISTORY_KEY_COLUMN, "status")
        valid_bars = look_up(
            lines.filter("kind = 'bar'"),
            failed,
            [HISTORY_KEY_COLUMN],
            spread_by="trade_date",
        ).filter("status IS NULL")
        sorted_bars = valid_bars.repartition(HISTORY_KEY_COLUMN).sortWithinPartitions(
            HISTORY_KEY_COLUMN, "trade_date", *BAR_COLUMNS
        )
        write_histories(sorted_bars, version.folder)
        expected_count, failure_count = report.selectExpr(
            "coalesce(sum(bars), 0)", "count(problem)"
        ).first()
        if failure_count:
            copy_histories(failed, source_dir, version.folder)
        if (
            actual_count := scan_histories(spark, version.folder)
            .filter("kind = 'bar'")
            .count()
        ) != expected_count:
            raise RuntimeError(
                f"{version.folder} holds {actual_count} bars instead of {expected_count}; did a load run meanwhile?"
            )
    return write_report(
        report, f"{output}/roll_up", "histories not rolled up", "status = 'failed'"
    )


def _check_histories(lines: DataFrame) -> DataFrame:
    count_exprs = {
        f"{kind}_lines": f"count_if(kind = '{kind}')"
        for kind in ("bar", "header", "damaged")
    }
    problem_expr = """
        part || CASE WHEN header_lines != 1 THEN ' has ' || header_lines || ' headers'
                     WHEN damaged_lines > 0 THEN ' has ' || damaged_lines || ' damaged lines' END
    """
    part_stats = aggregate(lines, [HISTORY_KEY_COLUMN, "part"], **count_exprs)
    history_stats = aggregate(
        part_stats,
        [HISTORY_KEY_COLUMN],
        parts="count(*)",
        bars="sum(bar_lines)",
        problem=f"min({problem_expr})",
    )
    return derive(history_stats, status="IF(problem IS NULL, 'rolled up', 'failed')")
