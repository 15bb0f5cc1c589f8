"""Run a job or a query from the command line. Any job input can be the output of another job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import wraps
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wickline.learning import anomalies, candle_size, direction, marks, paths
from wickline.operators.bars import as_history, clean_labelled_bars, clean_bars
from wickline.operators.cleaning import clean_quotes
from wickline.plans import (
    backtest,
    chart_data,
    chart_images,
    chart_library,
    csv_histories,
    download,
    end_to_end,
    history,
    ingest,
    labelling,
)
from wickline.queries.catalog import all_queries
from wickline.schemas import require_schema
from wickline.session import build_session
from wickline.sources.outputs import VersionedOutput, replace_table
from wickline.sources.partitions import open_output, open_table
from wickline.streaming import events, quotes, trades
from wickline.streaming.landing import LandingZone


def open_folder(spark: SparkSession, path: str) -> str:
    """Resolve a versioned output to its current folder, or return any other path unchanged."""
    output = VersionedOutput(spark, path)
    return output.current_folder() if output.is_versioned() else path


@dataclass(frozen=True)
class _Option:
    """A job's CLI option and the loader that converts its string argument to a value."""

    flag: str
    help: str
    load: Callable[[SparkSession, str], Any] = lambda _, text: text
    required: bool = True


def _table_option(flag: str, name: str, description: str) -> _Option:
    return _Option(
        flag,
        f"table of {description}",
        lambda spark, path: require_schema(open_table(spark, path), name),
    )


def _with_score_output(ml_job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap an ML job to also write its result to ``scores`` under the output path (its last argument)."""

    @wraps(ml_job)
    def wrapper(*args) -> DataFrame:
        return replace_table(ml_job(*args), f"{args[-1]}/scores")

    return wrapper


_DATES = (
    _Option("start", "first day, as DDMMYYYY"),
    _Option("end", "day after the last, as DDMMYYYY"),
)
_OUTPUT = _Option("output", "folder to write to")
_FOLDER = _Option("input", "folder of CSV files", open_folder)
_BARS = _Option(
    "bars",
    "table of stored bars",
    lambda spark, path: as_history(open_table(spark, path)),
)
_CLEAN_BARS = _Option(
    "bars", _BARS.help, lambda spark, path: clean_bars(_BARS.load(spark, path))
)
_LABELLED = _Option(
    "bars",
    "table of labelled bars",
    lambda spark, path: clean_labelled_bars(open_table(spark, path)),
)
_CUTOFF = _Option(
    "cutoff",
    "first day to hold out, as YYYY-MM-DD",
    lambda _, text: date.fromisoformat(text),
)
_QUOTES = _table_option("quotes", "daily_quotes", "raw exchange rows")
_ALL_SERIES = _Option(
    "quotes",
    _QUOTES.help,
    lambda spark, path: clean_quotes(_QUOTES.load(spark, path), series=None),
)
_ACTIONS = _table_option(
    "actions", "corporate_actions", "splits and other corporate actions"
)
_RUN_ID = _Option(
    "run-id", "name of this run; repeat it to resume after a stop", required=False
)

JOBS: dict[str, tuple[Callable, Sequence[_Option]]] = {
    "download": (
        download.download_daily_files,
        (*_DATES, _Option("archive", "address of the archive"), _OUTPUT),
    ),
    "ingest": (ingest.load_daily_files, (*_DATES, _FOLDER, _OUTPUT)),
    "ingest-downloads": (
        ingest.ingest_downloads,
        (_table_option("input", "daily_downloads", "downloads"), *_DATES, _OUTPUT),
    ),
    "ingest-trades": (
        ingest.ingest_trades,
        (_table_option("input", "trade_prints", "single trades"), _OUTPUT),
    ),
    "quarantine": (ingest.separate_quotes, (_QUOTES, _OUTPUT)),
    "export": (csv_histories.export_histories, (_ALL_SERIES, _OUTPUT)),
    "roll-up": (
        csv_histories.roll_up_histories,
        (_Option("histories", "histories of an ingest or export"), _OUTPUT),
    ),
    "append": (history.append_quotes, (_BARS, _QUOTES, _OUTPUT, _RUN_ID)),
    "merge": (history.merge_quotes, (_BARS, _QUOTES, _OUTPUT, _RUN_ID)),
    "upsert": (history.upsert_quotes, (_BARS, _QUOTES, _OUTPUT, _RUN_ID)),
    "relabel": (history.relabel_quotes, (_BARS, _QUOTES, _OUTPUT, _RUN_ID)),
    "label": (labelling.label_table, (_BARS, _OUTPUT)),
    "label-as-known": (labelling.label_as_known, (_QUOTES, _OUTPUT)),
    "label-files": (labelling.label_folder, (_FOLDER, _OUTPUT)),
    "label-histories": (labelling.label_histories, (_FOLDER, _OUTPUT)),
    "import-labelled": (labelling.import_labelled_folder, (_FOLDER, _OUTPUT)),
    "all-stages": (end_to_end.run_all_stages, (_QUOTES, _BARS, _OUTPUT, _RUN_ID)),
    "trailing-charts": (chart_data.write_trailing_charts, (_FOLDER, _OUTPUT)),
    "detailed-charts": (chart_data.write_detailed_charts, (_FOLDER, _OUTPUT)),
    "overview-charts": (chart_data.write_overview_charts, (_FOLDER, _OUTPUT)),
    "catalog": (chart_data.write_catalog, (_LABELLED, _OUTPUT)),
    "draw-events": (chart_images.draw_event_charts, (_FOLDER, _OUTPUT)),
    "draw-overviews": (chart_images.draw_overview_charts, (_FOLDER, _OUTPUT)),
    "chart-library": (chart_library.build_library, (_LABELLED, _OUTPUT)),
    "chart-library-files": (chart_library.build_library, (_FOLDER, _OUTPUT)),
    "backtest": (backtest.write_equity_curves, (_BARS, _ACTIONS, _OUTPUT)),
    "learn-direction": (
        _with_score_output(direction.learn_direction),
        (_CLEAN_BARS, _CUTOFF, _OUTPUT),
    ),
    "learn-size": (
        _with_score_output(candle_size.learn_size),
        (_CLEAN_BARS, _CUTOFF, _OUTPUT),
    ),
    "learn-marks": (
        _with_score_output(marks.learn_marks),
        (_LABELLED, _CUTOFF, _OUTPUT),
    ),
    "learn-paths": (_with_score_output(paths.learn_paths), (_LABELLED, _OUTPUT)),
    "learn-anomalies": (
        _with_score_output(anomalies.learn_anomalies),
        (_CLEAN_BARS, _OUTPUT),
    ),
    "score-anomalies": (
        _with_score_output(anomalies.score_with_saved_bands),
        (_CLEAN_BARS, _OUTPUT),
    ),
}

STREAMS: dict[str, Callable[[SparkSession, LandingZone, str], StreamingQuery]] = {
    "stream-ingest": quotes.start_ingest,
    "stream-ingest-files": quotes.start_file_ingest,
    "stream-snapshot": quotes.start_snapshot,
    "stream-monitor": quotes.start_monitor,
    "stream-labels": events.start_labelling,
    "stream-chart-queue": events.start_chart_queue,
    "stream-candles": trades.start_candles,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wickline").setLevel(logging.INFO)
    options.run(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wickline", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if not run through spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, doc_source: Callable
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=_summary(doc_source), description=_description(doc_source)
        )
        command.set_defaults(run=handler)
        return command

    for name, (job, job_options) in JOBS.items():
        command = add_command(name, _run_job, job)
        for option in job_options:
            command.add_argument(
                f"--{option.flag}",
                dest=option.flag,
                help=option.help,
                required=option.required,
            )
    for name, start_stream in STREAMS.items():
        command = add_command(name, _run_stream, start_stream)
        command.add_argument(
            "--input", required=True, help="folder in which the files land"
        )
        command.add_argument("--output", required=True, help=_OUTPUT.help)
        command.add_argument(
            "--files-per-batch", type=int, help="most files to take at once"
        )
        command.add_argument(
            "--interval", help="keep running at this pace, such as '1 minute'"
        )

    add_command("queries", _list_queries, _list_queries)
    command = add_command("query", _run_query, _run_query)
    command.add_argument("name", choices=all_queries(), metavar="NAME")
    command.add_argument("--data", required=True, help="folder that holds the tables")
    command.add_argument("--output", help="table to write the result to")
    add_command("superseded", _list_superseded, _list_superseded).add_argument(
        "path", help="one output of a job"
    )
    return parser


def _description(function: Callable) -> str:
    return inspect.getdoc(function).replace("``", "")


def _summary(function: Callable) -> str:
    return _description(function).splitlines()[0]


def _run_job(options: argparse.Namespace) -> None:
    spark = build_session(options.master)
    job, job_options = JOBS[options.command]
    session_args = [spark] if "spark" in inspect.signature(job).parameters else []
    job(
        *session_args,
        *(option.load(spark, getattr(options, option.flag)) for option in job_options),
    )


def _run_stream(options: argparse.Namespace) -> None:
    landing = LandingZone(options.input, options.files_per_batch, options.interval)
    STREAMS[options.command](
        build_session(options.master), landing, options.output
    ).awaitTermination()


def _list_queries(_options: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in all_queries().items():
        print(f"{name:28}{_summary(query)}")


def _run_query(options: argparse.Namespace) -> None:
    """Run a built-in query and either show its first rows or write the full result."""
    result_df = all_queries()[options.name](build_session(options.master), options.data)
    if options.output:
        replace_table(result_df, options.output)
    else:
        result_df.show(truncate=False)


def _list_superseded(options: argparse.Namespace) -> None:
    """List an output's superseded folders, which are no longer read and can be deleted."""
    for folder in open_output(
        build_session(options.master), options.path
    ).superseded_folders():
        print(folder)
