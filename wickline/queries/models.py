"""Queries that fit a model, save it and return its predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wickline.learning.anomalies import learn_anomalies
from wickline.learning.candle_size import learn_size
from wickline.learning.direction import learn_direction
from wickline.learning.marks import learn_marks
from wickline.learning.paths import learn_paths
from wickline.queries.inputs import read_history_bars, tagged_bars
from wickline.workspace import new_scratch_path

# Inclusive start dates of the holdout periods.
FORECAST_CUTOFF = date(2023, 11, 1)
MARKS_CUTOFF = date(2025, 1, 1)


def predict_next_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted probability of a higher next close and the actual outcome for holdout bars."""
    return learn_direction(
        read_history_bars(spark, data_dir),
        FORECAST_CUTOFF,
        new_scratch_path(spark, "direction"),
    )


def predict_next_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual next candle size for holdout bars, with a simple average as a baseline."""
    return learn_size(
        read_history_bars(spark, data_dir),
        FORECAST_CUTOFF,
        new_scratch_path(spark, "size"),
    )


def predict_stored_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each featured pattern's probability of being manually labelled and the stored label for holdout bars."""
    return learn_marks(
        tagged_bars(spark, data_dir), MARKS_CUTOFF, new_scratch_path(spark, "marks")
    )


def cluster_window_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stored event to one of eight clusters based on its preceding price path."""
    return learn_paths(tagged_bars(spark, data_dir), new_scratch_path(spark, "paths"))


def detect_bar_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each stored bar and flag likely data errors."""
    return learn_anomalies(
        read_history_bars(spark, data_dir), new_scratch_path(spark, "anomalies")
    )
