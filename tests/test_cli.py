"""End-to-end CLI tests in which each job reads the previous job's output."""

import inspect
from pathlib import Path

import pytest

from tests.builders import (
    DOJI_CANDLE,
    WARM_UP,
    bar_rows,
    day,
    exchange_text,
    with_row_ids,
    quote_row,
    read_folder_texts,
    write_folder,
    write_parquet,
)
from wickline import cli


@pytest.fixture
def run(spark, monkeypatch, caplog):
    caplog.set_level("INFO", "wickline")
    monkeypatch.setattr(cli, "build_session", lambda _master: spark)
    return lambda command: cli.main(command.split())


def test_pipeline_from_daily_files_to_chart_images(spark, run, tmp_path):
    weekdays = [date for date in map(day, range(17)) if date.weekday() < 5]
    files = {
        f"sec_bhavdata_full_{date:%d%m%Y}.csv": exchange_text(
            [quote_row("ALPHA", date, candle)]
        )
        for date, candle in zip(weekdays, [*WARM_UP, DOJI_CANDLE], strict=True)
    }
    landing_dir = write_folder(tmp_path / "landing", files)
    for end_date in ("10012024", "01022024"):
        run(
            f"ingest --start 01012024 --end {end_date} --input {landing_dir} --output {tmp_path}/bars"
        )
    run(f"label-histories --input {tmp_path}/bars/histories --output {tmp_path}/labels")
    run(f"draw-events --input {tmp_path}/labels/labelled --output {tmp_path}/charts")

    lines = read_folder_texts(cli.open_folder(spark, f"{tmp_path}/labels/labelled"))[
        "alpha.csv"
    ].splitlines()
    assert [lines[0], *lines[-2:]] == [
        "Symbol,Series,Date,Open,High,Low,Close,Volume,Patterns",
        "ALPHA,EQ,2024-01-16,100.0,103.0,99.0,102.0,1000,[]",
        'ALPHA,EQ,2024-01-17,101.0,103.0,99.0,101.1,1000,"[""Doji"", ""SpinningTop""]"',
    ]
    images = sorted(path.name for path in (tmp_path / "charts").rglob("*.png"))
    assert images == [
        "ALPHA_2024-01-17_Doji_SpinningTop.png",
        "ALPHA_20240117_Doji.png",
    ]


def test_pipeline_from_tables_to_catalog(spark, run, tmp_path):
    write_parquet(
        tmp_path / "stored",
        "bar_history",
        with_row_ids(bar_rows("ALPHA", WARM_UP), "row_id"),
    )
    write_parquet(
        tmp_path / "feed",
        "daily_quotes",
        with_row_ids([quote_row("ALPHA", day(12), DOJI_CANDLE)], "quote_id"),
    )
    run(
        f"upsert --bars {tmp_path}/stored --quotes {tmp_path}/feed --output {tmp_path}/store --run-id monday"
    )
    run(f"label --bars {tmp_path}/store/history --output {tmp_path}/labels")
    run(f"catalog --bars {tmp_path}/labels/labelled --output {tmp_path}/catalog")

    part_files = Path(cli.open_folder(spark, f"{tmp_path}/catalog")).glob("*.csv")
    lines = {
        line for part_file in part_files for line in part_file.read_text().splitlines()
    }
    assert len(lines) == 14
    assert (
        "Symbol,Series,Date,Open,High,Low,Close,Volume,Patterns,Pattern_Image" in lines
    )
    assert any(
        line.endswith(
            '"[""Doji"", ""SpinningTop""]",pattern_images/ALPHA_20240113_Doji.png'
        )
        for line in lines
    )


@pytest.mark.parametrize("command", cli.JOBS)
def test_command_options_match_job_signature(command):
    job, options = cli.JOBS[command]
    signature = inspect.signature(job)
    bound = signature.bind(
        *["session"] * ("spark" in signature.parameters),
        *(option.flag for option in options),
    )
    assert bound.arguments["output"] == "output"


def test_learn_anomalies_writes_model_and_scores(spark, run, data_dir, output):
    run(f"learn-anomalies --bars {data_dir}/bar_history.parquet --output {output}")
    assert not cli.open_table(spark, f"{output}/bands").isEmpty()
    assert not cli.open_table(spark, f"{output}/scores").filter("is_anomaly").isEmpty()


def test_queries_can_be_listed_and_run(spark, run, data_dir, output, capsys):
    run("queries")
    assert "label_bars" in capsys.readouterr().out
    run(f"query doji_threshold_sweep --data {data_dir} --output {output}")
    assert cli.open_table(spark, output).count() == 9
