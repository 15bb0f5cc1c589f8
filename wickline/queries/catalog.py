"""Catalog of built-in queries and their DuckDB reference SQL.

``sql/<name>.sql`` is an independent implementation of a query, which the tests compare results against. In it,
``{{fragment}}`` expands to the common table expressions in ``sql/shared/<fragment>.sql``.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wickline.queries import (
    calendar,
    charts,
    cleaning,
    files,
    ingest,
    labels,
    models,
    patterns,
    series,
    signals,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    calendar,
    cleaning,
    ingest,
    files,
    patterns,
    signals,
    series,
    labels,
    charts,
    streams,
    models,
)
_SQL_FOLDER = Path(__file__).parent / "sql"
_FRAGMENT_PLACEHOLDER = re.compile(r"\{\{(\w+)\}\}")


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_reference_sql() -> dict[str, str]:
    """Return self-contained reference SQL for each query expressible in SQL. It expects views named after the tables."""
    return {
        path.stem: _render_sql_template(path)
        for path in sorted(_SQL_FOLDER.glob("*.sql"))
    }


def _render_sql_template(path: Path) -> str:
    template = path.read_text(encoding="utf-8").strip()
    return _FRAGMENT_PLACEHOLDER.sub(
        lambda match: _render_sql_template(_SQL_FOLDER / "shared" / f"{match[1]}.sql"),
        template,
    )
