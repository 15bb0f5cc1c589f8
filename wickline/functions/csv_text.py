"""Column expressions for parsing and serializing CSV lines.

Spark's CSV reader applies one schema to all files by position. Column order varies between market data
files, so lines are split here and matched against the header of their source file.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

_CELL = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_WELL_FORMED_LINE = rf"\A{_CELL}(?:,{_CELL})*+\z"
# Unicode line separator. As a cell prefix, it indicates that line feeds and percent signs are escaped.
# Other readers treat it as whitespace padding.
_ESCAPE_CHAR = "\u2028"


def split_cells(line: Column) -> Column:
    """Split a line into unquoted cells. Return null if a quoted cell does not end at its closing quote."""
    cells = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(f"({_CELL}),"))
    return F.when(
        ~line.contains('"') & ~line.contains(_ESCAPE_CHAR), F.split(line, ",")
    ).when(
        line.rlike(_WELL_FORMED_LINE),
        F.transform(F.transform(cells, _unquote), restore_line_feeds),
    )


def escape_line_feeds(text: Column) -> Column:
    """Escape line feeds so the text fits on one line. Reversible with ``restore_line_feeds``."""
    escaped = F.concat(
        F.lit(_ESCAPE_CHAR), _replace(_replace(text, "%", "%25"), "\n", "%0A")
    )
    return F.when(
        text.contains("\n") | text.startswith(_ESCAPE_CHAR), escaped
    ).otherwise(text)


def restore_line_feeds(text: Column) -> Column:
    """Unescape text produced by ``escape_line_feeds``."""
    unescaped = _replace(_replace(F.substr(text, F.lit(2)), "%0A", "\n"), "%25", "%")
    return F.when(text.startswith(_ESCAPE_CHAR), unescaped).otherwise(text)


def _unquote(cell: Column) -> Column:
    return F.when(
        cell.startswith('"'),
        _replace(F.substring(cell, 2, F.length(cell) - 2), '""', '"'),
    ).otherwise(cell)


def join_cells(*cols: Column | str) -> Column:
    """Join columns into a newline-terminated CSV line, quoting where needed. Nulls become empty cells.

    Cells never span lines: embedded line feeds are escaped here and unescaped by ``split_cells``.
    """
    cells = F.array(*cols)
    quoted_cells = F.when(
        _needs_quotes(F.concat_ws("", *cols)), F.transform(cells, _quote)
    ).otherwise(cells)
    return F.concat(F.array_join(quoted_cells, ",", ""), F.lit("\n"))


def _needs_quotes(text: Column) -> Column:
    return reduce(or_, map(text.contains, f'",\r\n{_ESCAPE_CHAR}'))


def _quote(text: Column) -> Column:
    quoted = F.concat(
        F.lit('"'), _replace(escape_line_feeds(text), '"', '""'), F.lit('"')
    )
    return F.when(_needs_quotes(text), quoted).otherwise(text)


def _replace(text: Column, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))
