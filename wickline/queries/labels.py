"""Queries on stored bar labels, created manually or by legacy tools."""

from pyspark.sql import DataFrame, SparkSession

from wickline.functions.labels import names_to_json
from wickline.operators import context, label_stats
from wickline.operators.bars import decode_patterns
from wickline.queries.inputs import tagged_bars
from wickline.schemas import BAR_COLUMNS, BAR_KEY
from wickline.sources.outputs import replace_table
from wickline.sources.tables import read_table
from wickline.workspace import new_scratch_path


def patterns_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the pattern names from each stored label. Values that are not JSON arrays yield no names."""
    return decode_patterns(read_table(spark, data_dir, "tagged_bars")).select(
        "row_id", "patterns"
    )


def patterns_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise each stored label as valid JSON in the format used by labelled files."""
    return patterns_from_json(spark, data_dir).select(
        "row_id", names_to_json("patterns").alias("patterns_json")
    )


def pattern_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled bars that have at least one pattern."""
    return context.pattern_events(tagged_bars(spark, data_dir)).select(
        *BAR_COLUMNS, "patterns"
    )


def filter_pattern_allowlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events for the seven featured patterns, dropping all other pattern names."""
    return context.pattern_events(
        context.filter_patterns(tagged_bars(spark, data_dir))
    ).select(*BAR_KEY, "patterns")


def explode_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each event into one row per stored pattern name, with its array position."""
    return context.explode_patterns(tagged_bars(spark, data_dir)).select(
        *BAR_KEY, "pattern_pos", "pattern_name"
    )


def stored_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the stored labels and the patterns detected from prices."""
    return label_stats.audit_labels(tagged_bars(spark, data_dir))


def pattern_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each stored pattern by month, by year and overall."""
    return label_stats.pattern_frequency(tagged_bars(spark, data_dir))


def pattern_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored patterns that occur on the same bar or within four bars of each other."""
    return label_stats.pattern_cooccurrence(tagged_bars(spark, data_dir))


def top_events_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most heavily traded events for each day."""
    return label_stats.top_events(tagged_bars(spark, data_dir))


def non_overlapping_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the events for each symbol and pattern so that their trailing chart windows do not overlap."""
    return context.drop_overlapping_events(tagged_bars(spark, data_dir))


def event_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of up to 50 events per pattern for manual review."""
    return label_stats.sample_events(tagged_bars(spark, data_dir))


def approx_symbols_per_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct symbol count per pattern and period by merging stored monthly sketches."""
    sketches = label_stats.monthly_symbol_sketches(
        decode_patterns(read_table(spark, data_dir, "tagged_bars"))
    )
    return label_stats.estimate_symbols(
        replace_table(sketches, new_scratch_path(spark, "sketches"))
    )
