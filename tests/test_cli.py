from datetime import date

import pytest

from gridspill import cli
from gridspill.errors import TableNotFoundError
from tests.builders import curtailment, hour, make_report, write_feeds
from tests.comparison import assert_rows_equal


def parse_job_arguments(command: str) -> dict:
    return cli.build_job_kwargs(None, cli.build_parser().parse_args(command.split()))


def test_backfill_window_ends_at_current_date_by_default():
    grid_kwargs, weather_kwargs = (
        parse_job_arguments(f"{job} --data-dir feeds")
        for job in ("grid_backfill", "weather_backfill")
    )
    assert (grid_kwargs["days"], weather_kwargs["days"]) == (30, 365)
    assert abs(grid_kwargs["today"] - date.today()).days <= 1


def test_data_dir_is_required(capsys):
    with pytest.raises(SystemExit):
        parse_job_arguments("history_heatmap")
    assert "--data-dir" in capsys.readouterr().err


def test_job_runs_and_writes_result(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    data_dir = write_feeds(tmp_path, curtailment_reports=[make_report(hour(0), 2)])
    result_path = str(tmp_path / "result")
    cli.main(
        [
            "system_curtailment",
            "--data-dir",
            data_dir,
            "--label",
            "WEST",
            "--result",
            result_path,
        ]
    )
    assert_rows_equal(spark.read.parquet(result_path), [("WEST", hour(0), 2, 2, 0)])


def test_report_runs_from_stored_tables_without_raw_feeds(
    spark, tmp_path, warehouse, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)
    result_path = str(tmp_path / "result")
    command = [
        "system_curtailment",
        "--data-dir",
        "nowhere",
        "--tables-dir",
        warehouse.root,
        "--result",
        result_path,
    ]
    with pytest.raises(TableNotFoundError):
        cli.main(command)

    warehouse.replace("curtailment", curtailment(spark, {hour(0): 3}))
    cli.main(command)
    assert_rows_equal(
        spark.read.parquet(result_path).drop("region"), [(hour(0), 3, 0, 3)]
    )
