"""Jobs that incrementally load new exchange rows into a stored bar table.

Each job maintains its table in ``output/history``, initializing it from ``stored`` if it does not exist.
A load compares its rows only with bars in the same month partitions, atomically rewrites only the changed
partitions, and appends invalid rows to ``output/rejected``. ``load_id`` is the idempotency key: rerunning with
the same ID changes nothing and returns the same report. It defaults to a content hash of the input rows,
so reruns are safe by default; pass a new ID to apply the same rows again.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wickline.operators.bars import clean_bars
from wickline.operators.cleaning import (
    accepted_quotes,
    filter_series,
    validate_quotes,
    rejected_quotes,
)
from wickline.operators.context import WindowSpan
from wickline.operators.detectors import DEFAULT_REGISTRY, Registry, max_lookback
from wickline.operators.patterns import with_labels
from wickline.operators.revision import (
    affected_bars,
    keep_trading_days,
    rows_near_changes,
)
from wickline.operators.rows import aggregate, content_digest, derive, last_per_key
from wickline.plans.reporting import add_to_quarantine
from wickline.schemas import BAR_COLUMNS, BAR_KEY, BAR_VALUE_COLUMNS
from wickline.sources.partitions import MONTH_PARTITION, Partitioned, upsert_by
from wickline.workspace import cached, checkpoint, run_concurrently

_BAR_VALUES_STRUCT = f"struct({', '.join(BAR_VALUE_COLUMNS)})"


@dataclass(frozen=True)
class _LoadContext:
    """The target table, idempotency token and valid equity rows of a load."""

    table: Partitioned
    token: str
    rows: DataFrame


@contextmanager
def _prepare_load(
    initial: DataFrame, quotes: DataFrame, output: str, load_id: str | None, **options
) -> Iterator[_LoadContext]:
    """Create the table if it does not exist, parse the quotes once and quarantine the invalid ones."""
    table = Partitioned(quotes.sparkSession, f"{output}/history", **options)
    with cached(validate_quotes(quotes), eager=False) as validated:

        def build_token_and_quarantine() -> str:
            token = f"load-{load_id or content_digest(quotes)}"
            add_to_quarantine(rejected_quotes(validated), f"{output}/rejected", token)
            return token

        token, _ = run_concurrently(
            table.spark,
            build_token_and_quarantine,
            lambda: table.exists() or table.create(initial),
        )
        yield _LoadContext(
            table,
            token,
            filter_series(accepted_quotes(validated)).select(*BAR_COLUMNS, "quote_id"),
        )


def append_quotes(
    stored: DataFrame, quotes: DataFrame, output: str, load_id: str | None = None
) -> DataFrame:
    """Append the valid equity rows without deduplicating, and return the updated table."""
    initial = stored.selectExpr(
        "'history' AS origin", "row_id AS source_id", *BAR_COLUMNS
    )
    with _prepare_load(initial, quotes, output, load_id) as load:
        new_rows = load.rows.selectExpr(
            "'feed' AS origin", "quote_id AS source_id", *BAR_COLUMNS
        )
        load.table.update(new_rows, token=load.token)
    return load.table.read().drop(MONTH_PARTITION.column)


def merge_quotes(
    stored: DataFrame, quotes: DataFrame, output: str, load_id: str | None = None
) -> DataFrame:
    """Run an insert-only merge, using the first row for each new bar and leaving existing bars unchanged.

    Returns the table with each bar's ``action`` (kept or inserted) and its ``skipped_rows`` count for this load.
    """
    first_value_exprs = {
        name: f"min_by({name}, quote_id)" for name in BAR_VALUE_COLUMNS
    }
    with _prepare_load(
        clean_bars(stored).select(*BAR_COLUMNS), quotes, output, load_id
    ) as load:
        incoming = checkpoint(
            aggregate(
                load.rows, [*BAR_KEY, "series"], **first_value_exprs, offered="count(*)"
            )
        )
    months = MONTH_PARTITION.of(incoming)
    new_bars = incoming.join(
        load.table.read_periods(months), list(BAR_KEY), "left_anti"
    )
    version = load.table.update(
        new_bars.selectExpr(*BAR_COLUMNS, "offered - 1 AS skipped_rows"),
        token=load.token,
    )

    previous = load.table.read(load.table.current(before=version))
    existing = previous.filter(MONTH_PARTITION.among(months)).join(
        incoming.select(*BAR_KEY, "offered"), list(BAR_KEY), "left"
    )
    existing = existing.unionByName(
        previous.filter(~MONTH_PARTITION.among(months)), allowMissingColumns=True
    )
    unchanged = derive(
        existing, action="'kept'", skipped_rows="coalesce(offered, 0)"
    ).drop("offered", MONTH_PARTITION.column)
    inserted = derive(load.table.changes(version), action="'inserted'")
    return unchanged.unionByName(inserted).select(
        *BAR_KEY, *BAR_VALUE_COLUMNS, "action", "skipped_rows"
    )


def upsert_quotes(
    stored: DataFrame, quotes: DataFrame, output: str, load_id: str | None = None
) -> DataFrame:
    """Upsert new and corrected bars, using the latest valid row for each.

    Returns the table with each bar's ``action`` (inserted, updated or unchanged) and its ``old_close``.
    """
    with _prepare_load(
        clean_bars(stored).select(*BAR_COLUMNS), quotes, output, load_id
    ) as load:
        current = load.table.read_periods(MONTH_PARTITION.of(load.rows)).selectExpr(
            *BAR_KEY, f"{_BAR_VALUES_STRUCT} AS old"
        )
        joined = _latest_bars(load.rows).join(current, list(BAR_KEY), "left")
        changed_bars = joined.filter(f"NOT old <=> {_BAR_VALUES_STRUCT}").selectExpr(
            *BAR_COLUMNS,
            "IF(old IS NULL, 'inserted', 'updated') AS action",
            "old.close_price AS old_close",
        )
        version = load.table.update(changed_bars, upsert_by(BAR_KEY), load.token)

    changes = load.table.changes(version)
    previous = load.table.read(load.table.current(before=version)).drop(
        MONTH_PARTITION.column
    )
    unchanged = previous.join(
        changes.filter("action = 'updated'"), list(BAR_KEY), "left_anti"
    )
    report = changes.unionByName(
        derive(unchanged, action="'unchanged'", old_close="close_price")
    )
    return report.select(*BAR_KEY, *BAR_VALUE_COLUMNS, "action", "old_close")


def relabel_quotes(
    stored: DataFrame,
    quotes: DataFrame,
    output: str,
    load_id: str | None = None,
    registry: Registry = DEFAULT_REGISTRY,
) -> DataFrame:
    """Upsert into a labelled table like ``upsert_quotes``, and recompute the labels affected by the incoming bars.

    Only bars near an incoming bar are read and relabelled, but the result matches a full recompute.
    Returns the bars that were ``added`` or ``relabelled``, with their old and new labels.
    """
    labelled = with_labels(clean_bars(stored), registry=registry).select(
        *BAR_COLUMNS, "patterns"
    )
    with _prepare_load(
        labelled, quotes, output, load_id, also=keep_trading_days
    ) as load:
        incoming = derive(checkpoint(_latest_bars(load.rows)), changed="true")

    span = WindowSpan(before=max_lookback(registry), after=0)
    context_bars = derive(
        rows_near_changes(load.table, incoming, span), changed="false"
    )
    bars = aggregate(
        context_bars.unionByName(incoming, allowMissingColumns=True),
        BAR_KEY,
        **{name: f"max_by({name}, changed)" for name in ("series", *BAR_VALUE_COLUMNS)},
        old=f"any_value(IF(changed, NULL, {_BAR_VALUES_STRUCT}), true)",
        old_patterns="any_value(patterns, true)",
        changed="bool_or(changed)",
    )
    change_expr = "CASE WHEN old IS NULL THEN 'added' WHEN old_patterns != patterns THEN 'relabelled' END"
    relabelled = derive(
        affected_bars(with_labels(bars, registry=registry), span), change=change_expr
    )
    changed_bars = relabelled.filter(
        f"change IS NOT NULL OR old != {_BAR_VALUES_STRUCT}"
    )
    changes = changed_bars.select(*BAR_COLUMNS, "patterns", "change", "old_patterns")
    version = load.table.update(changes, upsert_by(BAR_KEY), load.token)

    report = load.table.changes(version).filter("change IS NOT NULL")
    return report.selectExpr(
        *BAR_KEY, "change", "old_patterns", "patterns AS new_patterns"
    )


def _latest_bars(quotes: DataFrame) -> DataFrame:
    return last_per_key(quotes, [*BAR_KEY, "series"], "quote_id").select(*BAR_COLUMNS)
