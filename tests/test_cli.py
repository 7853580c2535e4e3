"""CLI tests on the smallest sample dataset. The single standalone JSON document is synthetic."""

from datetime import date
from pathlib import Path

import pytest
from airshed.cli import main
from airshed.models.queries import DAILY_TRAINING_END, next_day_pm_forecast
from airshed.plans.daily_table import current_daily_table
from airshed.schemas import SNAPSHOT_TYPES
from tests.compare import assert_same_rows, collect_rows

RUN_ARGS = "--run-time 2025-04-08T06:00"
BACKFILL_ARGS = "--run-time 2024-01-04T06:00"


@pytest.fixture
def run(spark, test_data, folder):
    return lambda command: main(
        [*command.split(), "--data", str(test_data / "sf0.001"), "--out", folder]
    )


def test_exit_code_reflects_run_status(spark, run, capsys):
    assert run(f"etl --replay --table scheduled --tolerate 0.5 {RUN_ARGS}") == 0
    assert spark.table("scheduled").count() > 0
    assert (
        run("etl --replay --table scheduled --tolerate 0.5 --run-time 2030-01-01") == 1
    )
    assert capsys.readouterr().out.splitlines()[-1].startswith("Failed:")


def test_individual_steps_match_full_etl_run(spark, run, folder):
    assert run(f"extract current --replay --tolerate 1 {RUN_ARGS}") == 0
    assert (
        main(["snapshot", "--archive", folder, "--out", folder, *RUN_ARGS.split()]) == 0
    )
    assert (
        main(
            ["append", f"{folder}/clean/merged_2025-04-08_06-00", "--table", "stepwise"]
        )
        == 0
    )
    assert run(f"etl --replay --table at_once --tolerate 1 {RUN_ARGS}") == 0
    stepwise_rows, full_run_rows = (
        collect_rows(spark.table(name), "station_id", *SNAPSHOT_TYPES)
        for name in ("stepwise", "at_once")
    )
    assert stepwise_rows and stepwise_rows == full_run_rows


def test_daily_update_inserts_previous_day(spark, run, folder):
    assert run(f"update-days --replay --tolerate 1 {RUN_ARGS}") == 0
    stored_df = (
        current_daily_table(spark, folder).read().selectExpr("string(date)", "change")
    )
    assert set(collect_rows(stored_df)) == {("2025-04-07", "inserted")}


def test_typed_table_stream_rejects_files_option(spark, folder):
    with pytest.raises(SystemExit, match="--data"):
        main(["stream", "air-ingest", "--files", folder, "--out", folder])


def test_snapshot_fails_when_source_is_missing(spark, tmp_path, folder):
    (tmp_path / "raw").mkdir()
    (tmp_path / "raw" / "air_1.json").write_text(
        '{"current": {"time": "2025-04-08T08:00"}}'
    )
    assert (
        main(
            [
                "snapshot",
                "--files",
                str(tmp_path / "raw"),
                "--station",
                "1",
                "--out",
                folder,
            ]
        )
        == 1
    )


def test_saved_model_forecasts_match_freshly_trained_model(
    spark, run, test_data, folder
):
    data_dir = str(test_data / "sf0.001")
    day = "2025-04-01"
    assert run(f"train --before {DAILY_TRAINING_END}") == 0
    assert (
        main(
            [
                "forecast",
                "--data",
                data_dir,
                "--models",
                folder,
                "--date",
                day,
                "--out",
                f"{folder}/next",
            ]
        )
        == 0
    )
    actual = collect_rows(
        spark.read.parquet(f"{folder}/next").dropna(subset="predicted"),
        "station_id",
        "predicted",
    )
    expected = collect_rows(
        next_day_pm_forecast(spark, data_dir).filter(f"date = '{day}'"),
        "station_id",
        "predicted",
    )
    assert expected
    assert_same_rows(actual, expected)
