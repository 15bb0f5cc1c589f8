"""CSV histories: a folder such as ``symbol_key=alpha`` for each lower-cased symbol, of parts that each have a header.

This is the layout of Spark's partitioned writer, so Spark's own CSV reader reads all histories, or prunes to some.
Values are written exactly as they are, and no cell spans lines.
"""

import uuid

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from wickline.functions.cells import lower_case
from wickline.functions.csv_text import escape_line_feeds, restore_line_feeds
from wickline.functions.paths import safe_file_name
from wickline.operators.csv_scan import BAR_FILE
from wickline.operators.rows import derive, with_pushdown_barrier
from wickline.schemas import BAR_COLUMNS, BAR_VALUE_COLUMNS, BAR_SCHEMA, PRICE_COLUMNS
from wickline.sources.csv_files import LARGE_TEXT_BYTES, bar_cells, write_lines
from wickline.sources.named_files import write_files
from wickline.sources.storage import NO_CHECKSUM_OPTIONS, escape_glob
from wickline.workspace import new_session_with_conf

HISTORY_KEY_COLUMN = "symbol_key"

_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    **NO_CHECKSUM_OPTIONS,
}
_PARSED_COLUMNS = (*BAR_COLUMNS, "misshapen")
# Matches fields that need no CSV quoting or escaping.
_UNQUOTED_FIELD_PATTERN = r"\A[A-Za-z0-9&._-]++\z"
# Estimated cost of opening a part file, in bytes read. By default, Spark would launch a task for every 32 files.
_OPEN_COST_BYTES = 2 << 10
_BYTES_PER_TASK = 16 << 20
# ``from_csv`` treats this character as a line separator.
_LINE_END = "\uffff"


def with_symbol_key(bars: DataFrame) -> DataFrame:
    """Add the ``symbol_key`` partition column. Symbols that differ only in case share a key."""
    return bars.withColumn(HISTORY_KEY_COLUMN, safe_file_name(lower_case("symbol")))


def write_histories(ordered: DataFrame, folder: str, rows_per_file: int = 0) -> None:
    """Write one part file per task and history, splitting further if ``rows_per_file`` is set.

    The input must be sorted by ``symbol_key`` within partitions. Tasks commit their own files, because Spark's
    partitioned writer moves each history's directory on the driver and, on a local disk, spawns a process for
    every file and directory it creates.
    """
    # The lower 33 bits of this ID are the row index within the partition.
    file_index_sql = (
        f"monotonically_increasing_id() % {1 << 33} DIV {rows_per_file}"
        if rows_per_file > 0
        else "0"
    )
    part = F.expr(
        f"'part-' || lpad(spark_partition_id(), 8, '0') || '-' || lpad({file_index_sql}, 10, '0') || '.csv'"
    )
    lines = ordered.select(
        _part_path(part).alias("file_path"), _format_csv_line().alias("content")
    )
    write_files(lines, folder, header=BAR_FILE.header_line + "\n")


def write_named_parts(bars: DataFrame, folder: str, part: Column) -> None:
    """Write each history's bars in date order to the files named by ``part``, overwriting any that exist."""
    lines = with_symbol_key(bars).withColumns(
        {"file_path": _part_path(part), "content": _format_csv_line()}
    )
    write_lines(lines, folder, BAR_FILE, ["trade_date", "symbol"])


def copy_histories(symbol_keys: DataFrame, source: str, target: str) -> None:
    """Copy all part files for the given ``symbol_key`` values, byte for byte."""
    part_files = _read_part_files(symbol_keys.sparkSession, source).join(
        symbol_keys, HISTORY_KEY_COLUMN, "left_semi"
    )
    write_files(
        part_files.selectExpr("substring_index(path, '/', -2) AS file_path", "content"),
        target,
    )


def scan_histories(
    spark: SparkSession, folder: str, max_whole_file_bytes: int = LARGE_TEXT_BYTES
) -> DataFrame:
    """Parse each line into a typed row, with its source file name (``part``) and input ``split``.

    ``kind`` is ``bar``, ``header``, or ``damaged`` for lines this library could not have written. Files larger than
    ``max_whole_file_bytes`` are split across tasks.
    """
    typed_df = _read_raw_fields(spark, folder, max_whole_file_bytes).select(
        HISTORY_KEY_COLUMN,
        "part",
        "split",
        *(restore_line_feeds(F.col(name)).alias(name) for name in ("symbol", "series")),
        F.try_to_date("trade_date", BAR_FILE.date_form.read_pattern).alias(
            "trade_date"
        ),
        *(
            F.col(name).try_cast(BAR_SCHEMA[name]).alias(name)
            for name in BAR_VALUE_COLUMNS
        ),
        (F.concat_ws(",", *BAR_COLUMNS) == BAR_FILE.header_line).alias("is_header"),
        F.isnull("volume").alias("lacks_volume"),
        "misshapen",
    )
    has_required_values = " AND ".join(
        f"{name} IS NOT NULL" for name in ("symbol", "trade_date", *PRICE_COLUMNS)
    )
    kind_sql = f"""
        CASE WHEN misshapen IS NOT NULL THEN 'damaged' WHEN is_header THEN 'header'
             WHEN {has_required_values} AND (volume IS NOT NULL OR lacks_volume) THEN 'bar' ELSE 'damaged' END
    """
    return with_pushdown_barrier(typed_df, "kind", F.expr(kind_sql)).drop(
        "is_header", "lacks_volume", "misshapen"
    )


def read_histories(
    spark: SparkSession, folder: str, numbered: bool = False
) -> DataFrame:
    """Read the bars of all histories, with the lowercase symbol as ``symbol_key``.

    If ``numbered`` is true, add ``line_number``, the 1-based position among the data lines of each part file.
    """
    bars = scan_histories(spark, folder).filter("kind = 'bar'")
    extra_columns = []
    if numbered:
        bars = derive(bars, place="monotonically_increasing_id()")
        extra_columns = [
            F.expr(
                f"bigint(row_number() OVER (PARTITION BY {HISTORY_KEY_COLUMN}, part ORDER BY split, place)) line_number"
            )
        ]
    return bars.select(
        lower_case("symbol").alias("symbol_key"), *BAR_COLUMNS, *extra_columns
    )


def _read_part_files(spark: SparkSession, folder: str) -> DataFrame:
    files = _reader(spark).load(escape_glob(folder), "binaryFile")
    # Spark discovers no partition column if the directory contains no histories.
    return (
        files
        if HISTORY_KEY_COLUMN in files.columns
        else files.withColumn(HISTORY_KEY_COLUMN, F.lit(None).cast("string"))
    )


def _reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader that lists many directories and reads many files per task, regardless of session config."""
    scan_session = new_session_with_conf(
        spark, "spark.sql.files.openCostInBytes", _OPEN_COST_BYTES
    )
    scan_session.conf.set("spark.sql.files.maxPartitionBytes", _BYTES_PER_TASK)
    scan_session.conf.set(
        "spark.sql.sources.partitionColumnTypeInference.enabled", "false"
    )
    listing_parallelism = 2 * spark.sparkContext.defaultParallelism
    scan_session.conf.set(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism", listing_parallelism
    )
    return scan_session.read.options(**NO_CHECKSUM_OPTIONS)


def _read_raw_fields(
    spark: SparkSession, folder: str, max_whole_file_bytes: int
) -> DataFrame:
    """Read the fields of every non-blank line as strings.

    Spark's CSV source takes far longer to open a file than to parse a month of bars. Small part files are therefore
    read whole and share one parser per task. Only large or compressed files use the CSV source.
    """
    schema_ddl = ", ".join(f"{name} string" for name in _PARSED_COLUMNS)
    # Spark only distinguishes an empty field from a quoted empty string when ``nullValue`` is non-empty.
    options = {
        **_CSV_OPTIONS,
        "nullValue": uuid.uuid4().hex,
        "columnNameOfCorruptRecord": "misshapen",
    }
    metadata_columns = (
        HISTORY_KEY_COLUMN,
        "_metadata.file_name AS part",
        "_metadata.file_block_start AS split",
    )
    is_small_csv = F.expr(
        f"_metadata.file_size <= {max_whole_file_bytes} AND endswith(_metadata.file_name, '.csv')"
    )

    part_files = _read_part_files(spark, folder)
    text_sql = (
        "string(IF(substr(content, 1, 3) = X'EFBBBF', substr(content, 4), content))"
    )
    lines = part_files.filter(is_small_csv).selectExpr(
        *metadata_columns, f"explode(split({text_sql}, '\\n')) AS line"
    )
    placeholder = F.lit(uuid.uuid4().hex)
    parsed = F.from_csv(
        F.replace("line", F.lit(_LINE_END), placeholder), schema_ddl, options
    )
    fields_df = (
        lines.filter(F.col("line").rlike(r"[^\x00-\x20]"))
        .select("*", F.inline(F.array(parsed)))
        .drop("line")
    )
    fields_df = fields_df.withColumns(
        {
            name: F.replace(name, placeholder, F.lit(_LINE_END))
            for name in ("symbol", "series")
        }
    )
    if not part_files.filter(~is_small_csv).isEmpty():
        fallback_df = (
            _reader(spark)
            .schema(f"{schema_ddl}, {HISTORY_KEY_COLUMN} string")
            .options(**options)
            .csv(escape_glob(folder))
        )
        fields_df = fields_df.unionByName(
            fallback_df.filter(~is_small_csv).selectExpr(
                *metadata_columns, *_PARSED_COLUMNS
            )
        )
    # A union inherits the session of its left side, so downstream operations run in the caller's session.
    return (
        spark.range(0)
        .drop("id")
        .limit(0)
        .unionByName(fields_df, allowMissingColumns=True)
    )


def _part_path(part: Column) -> Column:
    """Build a part file's Hive-style path, escaped so that partition discovery recovers ``symbol_key``."""
    partition_value = F.coalesce(
        HISTORY_KEY_COLUMN, F.lit("__HIVE_DEFAULT_PARTITION__")
    )
    for reserved_char in "%=/:":
        partition_value = F.replace(
            partition_value, F.lit(reserved_char), F.lit(f"%{ord(reserved_char):X}")
        )
    return F.concat(F.lit(f"{HISTORY_KEY_COLUMN}="), partition_value, F.lit("/"), part)


def _format_csv_line() -> Column:
    """Format a bar as a CSV line. Most bars need no quoting and bypass the slower ``to_csv``."""
    can_skip_quoting = F.col("symbol").rlike(_UNQUOTED_FIELD_PATTERN) & F.col(
        "series"
    ).rlike(_UNQUOTED_FIELD_PATTERN)
    unquoted_line = F.array_join(
        F.array(*map(bar_cells(BAR_FILE).get, BAR_FILE.headers)), ",", ""
    )
    return F.concat(
        F.when(can_skip_quoting, unquoted_line).otherwise(
            F.to_csv(F.struct(*_format_csv_fields()), _CSV_OPTIONS)
        ),
        F.lit("\n"),
    )


def _format_csv_fields() -> list[Column]:
    fields = bar_cells(BAR_FILE) | {
        name: escape_line_feeds(F.col(name)) for name in ("symbol", "series")
    }
    return [fields[name].alias(header) for name, header in BAR_FILE.headers.items()]
