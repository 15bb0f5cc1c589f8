"""Shared ML utilities: feature vectors, time-based train/holdout splits and model persistence."""

from collections.abc import Iterable
from datetime import date
from typing import TypeVar

from pyspark.ml.functions import array_to_vector
from pyspark.ml.util import MLReadable, MLWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wickline.operators.rows import derive
from wickline.operators.timeline import BY_SYMBOL
from wickline.sources.outputs import VersionedOutput

Model = TypeVar("Model", bound=MLReadable)

# Minimum number of preceding bars required to make a forecast.
WARM_UP_BARS = 20


def with_features(df: DataFrame, expressions: Iterable[str]) -> DataFrame:
    """Add a ``features`` vector built from SQL expressions, replacing nulls with 0."""
    feature_exprs = ", ".join(
        f"coalesce(double({expression}), 0)" for expression in expressions
    )
    return df.withColumn("features", array_to_vector(F.expr(f"array({feature_exprs})")))


def clipped_ratio(numerator: str, denominator: str, limit: float = 1) -> str:
    """Return SQL for a ratio clipped to ``[-limit, limit]``, so that one bad price cannot distort a fit."""
    return f"least(greatest(coalesce(try_divide(double({numerator}), double({denominator})), 0), -{limit}), {limit})"


def with_next_bar(bars: DataFrame, **targets: str) -> DataFrame:
    """Add ``next_date`` and the next bar's value of each SQL expression; null on a symbol's last bar."""
    lead_exprs = {"next_date": "trade_date", **targets}
    return derive(
        bars,
        **{
            name: f"lead({expression}) {BY_SYMBOL.over}"
            for name, expression in lead_exprs.items()
        },
    )


def split_by_time(examples_df: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split labelled examples into training (label known before the cutoff) and holdout (dated on or after it)."""
    return (
        examples_df.filter(f"next_date < DATE '{cutoff}'"),
        examples_df.filter(f"trade_date >= DATE '{cutoff}' AND next_date IS NOT NULL"),
    )


def save_model(spark: SparkSession, model: MLWritable, output: str) -> None:
    """Publish a fitted model as the new version of ``output/model``."""
    with VersionedOutput(spark, f"{output}/model").writing() as version:
        model.save(version.folder)


def load_model(spark: SparkSession, model_class: type[Model], output: str) -> Model:
    """Load the latest model saved to ``output``."""
    return model_class.load(VersionedOutput(spark, f"{output}/model").current_folder())
