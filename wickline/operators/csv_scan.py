"""Parse the three CSV file types: daily exchange files, bar files and labelled bar files.

A scan returns one row per data line plus one metadata row per file. ``verdict`` is ``valid``, the line's
rejection reason, or ``file`` for the metadata row, where ``problem`` is set if the file is unreadable. A single
pass therefore yields the bars, the quarantined lines and the file report, and bad input never fails a run.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions import dates
from wickline.functions.cells import WHITE_SPACE, trim_to_null, lower_case
from wickline.functions.csv_text import split_cells
from wickline.operators.cleaning import parse_bar_cells, rejection_cases, trim_strings
from wickline.operators.joins import look_up
from wickline.operators.rows import aggregate, derive, with_pushdown_barrier
from wickline.operators.timeline import Timeline
from wickline.schemas import BAR_COLUMNS, EXCHANGE_COLUMNS, PRICE_COLUMNS
from wickline.workspace import checkpoint

_BY_SPLIT = Timeline(("file_path",), "split")


@dataclass(frozen=True)
class CsvLayout:
    """The declared schema of a CSV file type. ``headers`` maps each column to read to its header name."""

    headers: Mapping[str, str]
    required: Sequence[str]
    date_form: dates.DateFormat
    needs_symbol: bool = False

    @property
    def header_line(self) -> str:
        """The header line used when writing files in this layout."""
        return ",".join(self.headers.values())


_BAR_HEADERS = dict(
    zip(
        BAR_COLUMNS,
        ("Symbol", "Series", "Date", "Open", "High", "Low", "Close", "Volume"),
    )
)

EXCHANGE_FILE = CsvLayout(
    headers={
        "symbol": "SYMBOL",
        "series": "SERIES",
        "trade_date": "DATE1",
        **{name: name.upper() for name in PRICE_COLUMNS},
        "volume": "TTL_TRD_QNTY",
        "quote_id": "QUOTE_ID",
    },
    required=tuple(name.upper() for name in EXCHANGE_COLUMNS),
    date_form=dates.EXCHANGE,
    needs_symbol=True,
)
BAR_FILE = CsvLayout(
    _BAR_HEADERS, required=tuple(_BAR_HEADERS.values()), date_form=dates.DAY_FIRST
)
LABELLED_FILE = CsvLayout(
    headers={**_BAR_HEADERS, "patterns": "Patterns"},
    required=("Date", "Open", "High", "Low", "Close", "Volume", "Patterns"),
    date_form=dates.ISO,
)
# A labelled file with an optional column for each event's image name.
CATALOG_FILE = replace(
    LABELLED_FILE, headers={**LABELLED_FILE.headers, "pattern_image": "Pattern_Image"}
)


def scan_texts(files: DataFrame, layout: CsvLayout) -> DataFrame:
    """Scan the file contents in ``file_text`` in a single pass, without a shuffle. Other columns pass through."""
    return _parse_lines(_explode_lines(files, layout), layout)


def scan_lines(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    """Scan files of any size from input splits, as described in ``wickline.sources.folders.TextFolder``.

    The first pass computes each split's starting line number and its file's header, so that the second pass can
    parse lines in the partition that reads them. Both passes must see the same splits.
    """
    splits = _match_header(_describe_splits(lines), layout).drop("header")
    line_no_sql = "IF(place BETWEEN first AND last, place + shift, raise_error(file_path || ' changed while it was read'))"
    numbered = derive(
        look_up(lines, checkpoint(splits), _BY_SPLIT.bar_key, spread_by="place"),
        line_no=line_no_sql,
    )
    filtered = derive(numbered, line=_strip_carriage_return("line", "line_no")).filter(
        "line_no = header_no OR (problem IS NULL AND line_no > header_no AND line != '')"
    )
    normalized = derive(
        filtered, line="nullif(line, '')", line_no="nullif(line_no, header_no)"
    )
    return _parse_lines(
        normalized.select(
            "file_path", "cell_count", "positions", "problem", "line", "line_no"
        ),
        layout,
    )


def valid_lines(scan: DataFrame) -> DataFrame:
    """Return the parsed values and ``line_no`` of every valid line."""
    return scan.filter("verdict = 'valid'").drop("verdict", "problem", "line")


def rejected_lines(
    scan: DataFrame, file_key: Sequence[str] = ("file_path",)
) -> DataFrame:
    """Return the raw text and rejection ``reason`` of every malformed or invalid line."""
    rejected = scan.filter("verdict NOT IN ('valid', 'file')")
    return rejected.selectExpr(*file_key, "line_no", "verdict AS reason", "line")


def scanned_files(
    scan: DataFrame, file_key: Sequence[str] = ("file_path",)
) -> DataFrame:
    """Return each file's ``header`` and ``problem``, which is null for readable files."""
    return scan.filter("verdict = 'file'").selectExpr(
        *file_key, "line AS header", "problem"
    )


def summarize_file_headers(
    scan: DataFrame, file_key: Sequence[str] = ("file_path",), **extra_aggs: str
) -> DataFrame:
    """Return each file's ``problem``, line counts and any SQL aggregates given in ``extra_aggs``."""
    return aggregate(
        scan,
        [*file_key, "problem"],
        data_lines="count(line_no)",
        malformed_lines="count_if(verdict = 'malformed')",
        valid_lines="count_if(verdict = 'valid')",
        **extra_aggs,
    )


def header_columns(files: DataFrame) -> DataFrame:
    """List header fields in ``file_text``: raw (``written``), trimmed (``stripped``) and lowercase (``column_name``)."""
    header_cells = F.posexplode(split_cells(F.col("header"))).alias(
        "column_pos", "written"
    )
    raw_headers = _with_header(files).select(
        *files.drop("file_text").columns, header_cells
    )
    return raw_headers.withColumn("stripped", trim_to_null("written")).withColumn(
        "column_name", lower_case("stripped")
    )


def _normalize_column_name(cell: Column) -> Column:
    return lower_case(F.btrim(cell, F.lit(WHITE_SPACE)))


def _with_header(files: DataFrame) -> DataFrame:
    lines = F.split(F.regexp_replace("file_text", r"\A\x{FEFF}", ""), r"\r?\n")
    return derive(
        files.withColumn("lines", lines), header="get(array_remove(lines, ''), 0)"
    )


def _match_header(files: DataFrame, layout: CsvLayout) -> DataFrame:
    """Validate each ``header`` against the layout, adding ``cell_count``, column ``positions`` and any ``problem``."""

    def to_lowercase_sql_array(names) -> str:
        return f"array({', '.join(repr(name.lower()) for name in names)})"

    with_names = files.withColumn(
        "names", F.transform(split_cells(F.col("header")), _normalize_column_name)
    )
    missing_sql = f"array_except({to_lowercase_sql_array(layout.required)}, names)"
    return derive(
        with_names,
        cell_count="array_size(names)",
        positions=f"transform({to_lowercase_sql_array(layout.headers.values())}, name -> int(array_position(names, name)) - 1)",
        problem=f"""
            CASE WHEN header IS NULL THEN 'empty file' WHEN names IS NULL THEN 'malformed header'
                 WHEN size({missing_sql}) > 0 THEN 'missing columns: ' || array_join({missing_sql}, ', ') END
        """,
    ).drop("names")


def _describe_splits(lines: DataFrame) -> DataFrame:
    """Compute each split's ``first`` and ``last`` position, line number offset (``shift``) and file header."""
    splits = aggregate(
        lines,
        [*_BY_SPLIT.bar_key, "size"],
        first="min(place)",
        last="max(place)",
        bytes="sum(octet_length(line) + 1)",
        filled="min(IF(line IN ('', '\\r'), NULL, struct(place, line)))",
    )
    # The byte count assumes a line feed after every line and excludes any 3-byte byte order mark (BOM).
    lacks_trailing_newline = f"sum(bytes) {_BY_SPLIT.over_all} - size IN (1, 1 - 3)"
    split_metadata = derive(
        derive(splits, shift=f"sum(last - first + 1) {_BY_SPLIT.over_past} - last"),
        header=f"first(filled.line, true) {_BY_SPLIT.over_all}",
        header_no=f"coalesce(min(filled.place + shift) {_BY_SPLIT.over_all}, 1)",
        unended_no=f"IF({lacks_trailing_newline}, max(last + shift) {_BY_SPLIT.over_all}, 0)",
    )
    return derive(
        split_metadata, header=_strip_carriage_return("header", "header_no")
    ).drop("size", "bytes", "filled")


def _strip_carriage_return(line: str, number: str) -> str:
    """Build SQL that strips a trailing carriage return only if it was part of a CRLF line ending."""
    has_crlf = f"endswith({line}, '\\r') AND {number} != unended_no"
    return f"IF({has_crlf}, regexp_replace({line}, r'\\r\\z', ''), make_valid_utf8({line}))"


def _explode_lines(files: DataFrame, layout: CsvLayout) -> DataFrame:
    matched = derive(
        _match_header(_with_header(files), layout),
        header_no="array_position(lines, header)",
    )
    exploded = matched.selectExpr(
        "*", "posexplode(IF(problem IS NULL, lines, array(''))) AS (place, line)"
    )
    return _filter_data_lines(
        derive(exploded, line_no="bigint(place) + 1").drop(
            "file_text", "lines", "place"
        )
    )


def _filter_data_lines(lines: DataFrame) -> DataFrame:
    """Keep the data lines. Line 1 is never a data line, so it is reused as the file's metadata row."""
    filtered = lines.filter(
        "line_no = 1 OR (problem IS NULL AND line_no > header_no AND line != '')"
    )
    return derive(
        filtered, line="IF(line_no = 1, header, line)", line_no="nullif(line_no, 1)"
    ).drop("header", "header_no")


def _parse_lines(lines: DataFrame, layout: CsvLayout) -> DataFrame:
    with_cells = lines.withColumn("cells", split_cells(F.col("line")))
    extracted = derive(
        with_cells,
        well_formed="array_size(cells) <=> cell_count",
        **{
            name: f"get(cells, positions[{index}])"
            for index, name in enumerate(layout.headers)
        },
    )
    extra_columns = [name for name in layout.headers if name not in BAR_COLUMNS]
    parsed = parse_bar_cells(trim_strings(extracted, extra_columns), layout.date_form)
    verdict_sql = f"""
        CASE WHEN line_no IS NULL THEN 'file' WHEN NOT well_formed THEN 'malformed'
             {rejection_cases(layout.needs_symbol)} ELSE 'valid' END
    """
    return with_pushdown_barrier(parsed, "verdict", F.expr(verdict_sql)).drop(
        "cells", "cell_count", "positions", "well_formed"
    )
