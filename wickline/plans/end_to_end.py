"""Ingestion, labelling and event extraction as one restartable job."""

import hashlib

from pyspark.sql import DataFrame

from wickline.functions.chart_text import chart_image_name
from wickline.operators.bars import IS_VALID_BAR, as_history, find_invalid_rows
from wickline.operators.cleaning import (
    accepted_quotes,
    filter_series,
    validate_quotes,
    rejected_quotes,
)
from wickline.operators.context import TRAILING, pattern_events, with_window_extent
from wickline.operators.detectors import DEFAULT_REGISTRY, Registry
from wickline.operators.patterns import with_labels
from wickline.operators.rows import content_digest, first_per_key
from wickline.plans.reporting import quarantine
from wickline.schemas import BAR_COLUMNS, BAR_KEY, require_schema
from wickline.sources.outputs import VersionedOutput, replace_table
from wickline.workspace import cached, run_concurrently


def run_all_stages(
    quotes: DataFrame,
    stored: DataFrame,
    output: str,
    run_id: str | None = None,
    registry: Registry = DEFAULT_REGISTRY,
) -> DataFrame:
    """Build ``bars``, ``labelled`` and ``events`` under ``output`` from raw quotes and the stored history.

    Each stage reads the previous stage's committed table. Rerunning with the same ``run_id`` resumes at the
    first incomplete stage; a new ID recomputes everything. The ID defaults to a hash of the inputs and
    detectors. Returns the events, which serve as the manifest for chart rendering.
    """
    spark = quotes.sparkSession
    validated = validate_quotes(require_schema(quotes, "daily_quotes"))
    history = as_history(stored)
    token = f"run-{run_id or _compute_run_id(quotes, history, registry)}"

    def write_stage(name: str, df: DataFrame) -> DataFrame:
        return replace_table(df, f"{output}/{name}", token)

    with cached(
        validated, eager=not VersionedOutput(spark, f"{output}/bars").find(token)
    ):
        bars, *_ = run_concurrently(
            spark,
            lambda: write_stage(
                "bars",
                _merge_history_and_feed(
                    history, filter_series(accepted_quotes(validated))
                ),
            ),
            lambda: quarantine(
                rejected_quotes(validated), f"{output}/rejected_quotes", token
            ),
            lambda: quarantine(
                find_invalid_rows(history), f"{output}/rejected_history", token
            ),
        )
    return write_stage(
        "events",
        _build_chart_manifest(write_stage("labelled", _label_bars(bars, registry))),
    )


def _compute_run_id(quotes: DataFrame, history: DataFrame, registry: Registry) -> str:
    digests = run_concurrently(
        quotes.sparkSession,
        lambda: content_digest(quotes),
        lambda: content_digest(history),
    )
    return hashlib.sha256(repr([*digests, *registry]).encode()).hexdigest()[:32]


def _merge_history_and_feed(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Union and deduplicate by symbol and date, keeping the first valid history row, or else the first feed row."""
    history_bars = history.filter(IS_VALID_BAR).selectExpr(
        *BAR_COLUMNS, "false AS from_feed", "row_id AS source_id"
    )
    feed_bars = feed.selectExpr(
        *BAR_COLUMNS, "true AS from_feed", "quote_id AS source_id"
    )
    bars = first_per_key(
        history_bars.unionByName(feed_bars), BAR_KEY, "struct(from_feed, source_id)"
    )
    return bars.selectExpr(
        *BAR_COLUMNS, "IF(from_feed, 'feed', 'history') AS origin", "source_id"
    )


def _label_bars(bars: DataFrame, registry: Registry) -> DataFrame:
    """Label bars and compute window extents while the bars are sorted, so the final stage only needs a filter."""
    labelled = with_labels(bars, registry=registry)
    return with_window_extent(labelled, TRAILING).select(
        *labelled.columns, "window_start", "window_bars"
    )


def _build_chart_manifest(labelled: DataFrame) -> DataFrame:
    events = pattern_events(labelled)
    image_name = chart_image_name("patterns").alias("image_name")
    return events.select(
        *BAR_KEY,
        "origin",
        "close_price",
        "patterns",
        "window_start",
        "window_bars",
        image_name,
    )
