"""Queries that extract the windows around events, and annotate and render their charts."""

from pyspark.sql import DataFrame, SparkSession

from wickline.operators import annotations, context
from wickline.plans import chart_data, chart_images, chart_library
from wickline.queries.inputs import tagged_bars, unpack_table_to_folder
from wickline.schemas import BAR_KEY, BAR_VALUE_COLUMNS
from wickline.workspace import new_scratch_path

_WINDOW_BAR = ("symbol", "event_date", "pos", "rel_pos", "trade_date AS bar_date")


def event_chart_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing bars, title and image name of every event in the labelled files."""
    return chart_data.write_trailing_charts(
        spark, *_prepare_folders(spark, data_dir)
    ).windows


def event_detail_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surrounding bars, moving averages and volume of every featured event in the labelled ``.csv`` files."""
    return chart_data.write_detailed_charts(
        spark, *_prepare_folders(spark, data_dir)
    ).windows


def signal_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history, with markers, of every labelled file whose prices trigger a signal."""
    return chart_data.write_overview_charts(spark, *_prepare_folders(spark, data_dir))


def render_event_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the trailing and detailed charts of every event as PNG files, and list them."""
    return chart_images.draw_event_charts(spark, *_prepare_folders(spark, data_dir))


def render_signal_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the overview chart of every flagged file as a PNG file, and list the images."""
    return chart_images.draw_overview_charts(spark, *_prepare_folders(spark, data_dir))


def context_trailing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored event's bar and up to 20 preceding bars."""
    return context.event_windows(
        tagged_bars(spark, data_dir), context.TRAILING
    ).selectExpr(*_WINDOW_BAR, *BAR_VALUE_COLUMNS)


def context_surrounding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored event's bar with up to 20 preceding and 4 following bars."""
    windows = context.event_windows(tagged_bars(spark, data_dir), context.SURROUNDING)
    return windows.selectExpr(*_WINDOW_BAR, *BAR_VALUE_COLUMNS)


def context_moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5-bar and 20-bar moving averages of the close within each stored event's surrounding window."""
    return context.event_windows_with_averages(tagged_bars(spark, data_dir)).selectExpr(
        *_WINDOW_BAR, "sma5", "sma20"
    )


def context_last_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price at the end of each stored event's window, up to four bars after the event."""
    return context.last_window_bars(tagged_bars(spark, data_dir))


def pattern_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's stored pattern names with their colours in both chart styles."""
    patterns = context.explode_patterns(tagged_bars(spark, data_dir))
    return annotations.with_colors(
        patterns.select(*BAR_KEY, "pattern_pos", "pattern_name")
    )


def event_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ovals, labels and caption for each stored event's trailing chart."""
    ovals = annotations.stacked_ovals(tagged_bars(spark, data_dir))
    return ovals.select(*BAR_KEY, *annotations.OVAL_COLUMNS)


def event_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the box, marker and label for each featured pattern on its detailed chart."""
    return annotations.highlights(tagged_bars(spark, data_dir)).select(
        *BAR_KEY, *annotations.HIGHLIGHT_COLUMNS
    )


def event_captions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the title, price caption and information panel of each stored event."""
    return annotations.event_captions(tagged_bars(spark, data_dir)).select(
        *BAR_KEY, "title", "caption", "panel"
    )


def event_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file names of each stored event's charts."""
    events = context.pattern_events(tagged_bars(spark, data_dir))
    return annotations.with_image_names(events).select(
        *BAR_KEY, "chart_image", "detail_image"
    )


def event_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the CSV catalog of all labelled bars, with the image path of each event."""
    return chart_data.write_catalog(
        tagged_bars(spark, data_dir), new_scratch_path(spark, "catalog")
    )


def build_chart_library(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render a chart for every stored featured event, and return all bars with their current image references."""
    catalog = chart_library.build_library(
        spark, tagged_bars(spark, data_dir), new_scratch_path(spark, "library")
    )
    return catalog.select(
        *BAR_KEY, "status", "image_name", "bar_count", "stored_image", "pattern_image"
    )


def _prepare_folders(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    return unpack_table_to_folder(spark, data_dir, "labelled_files"), new_scratch_path(
        spark, "charts"
    )
