"""End-to-end CLI tests, from raw input files to exported feeds."""

import json

import pytest

from docktide.cli import main, named_queries
from tests.support import LEDGER_HEADER, write_text


@pytest.fixture
def run(spark, tmp_path):
    """Write minimal input files and return a function that runs a CLI command with the named path options."""
    stations = [
        {
            "station_id": "1",
            "name": [{"text": "Café Row"}],
            "lat": 1.5,
            "lon": 2.5,
            "capacity": -1,
        }
    ]
    weather_lines = [
        "Date/Time (LST),Temp (°C),Precip. Amount (mm)",
        "2025-01-06 08:00,-3.5,2.5",
    ]
    trip_lines = [
        f"{n},300,1,1/6/2025 {7 + n}:10,2,1/6/2025 {7 + n}:15,5,Abonné"
        for n in range(1, 5)
    ]
    write_text(
        tmp_path / "station-feed" / "stations.json",
        [json.dumps({"data": {"stations": stations}})],
    )
    write_text(tmp_path / "weather" / "2025-01.csv", weather_lines)
    write_text(
        tmp_path / "ledgers" / "2025" / "01.csv",
        [LEDGER_HEADER, *trip_lines, "9,3,1,,3"],
        "latin-1",
    )
    write_text(
        tmp_path / "holidays" / "2025.csv",
        ["holiday_date,holiday_name", "2025-01-01,New Year"],
    )

    def run_command(command, *path_options, options=()):
        return main(
            [
                command,
                *[
                    f"--{name}={tmp_path / name}"
                    for name in ("warehouse", *path_options)
                ],
                *options,
            ]
        )

    return run_command


def read_feed_lines(base_dir, feed):
    csv_files = [
        *base_dir.glob(f"feeds/{feed}.csv"),
        *base_dir.glob(f"feeds/{feed}/*.csv"),
    ]
    return [line for file in csv_files for line in file.read_text().splitlines()[1:]]


def test_refresh_is_idempotent(run, tmp_path):
    for _ in range(2):
        assert (
            run("refresh", "station-feed", "weather", "ledgers", "holidays", "feeds")
            == 0
        )
        assert read_feed_lines(tmp_path, "scorecard") == ["3,4,3,18.00"]
        assert read_feed_lines(tmp_path, "weather") == ["Light Rain,4.50"]
        assert len(read_feed_lines(tmp_path, "forecast_map")) == 2 * 72


def test_pipeline_steps_run_as_separate_commands(spark, run, tmp_path, capsys):
    assert run("check") == 0
    assert run("watch-ledgers", "ledgers", options=["--once"]) == 0
    assert run("load-trips", "ledgers") == 0
    assert run("load-stations", "station-feed") == 0
    assert run("load-weather", "weather") == 0
    assert run("count-flows") == 0
    assert run("train") == 0
    assert (
        run(
            "forecast",
            options=[
                "--start=2030-01-01",
                "--days=1",
                "--scenario=cold",
                "--database=stepwise",
            ],
        )
        == 0
    )
    assert run("export", "feeds") == 0
    assert min(read_feed_lines(tmp_path, "forecast_map")).startswith(
        "2030-01-01 00:00:00,1,Café Row,"
    )
    assert spark.table("stepwise.fact_forecasts").count() == 2 * 24
    assert (
        run("check") == 1 and "FAILED negative_capacity: 1" in capsys.readouterr().out
    )


def test_queries_can_be_listed_and_run(spark, sample_dir, tmp_path, capsys):
    assert main(["queries"]) == 0 and len(capsys.readouterr().out.splitlines()) == len(
        named_queries()
    )
    assert (
        main(
            [
                "query",
                "network_scorecard",
                f"--data={sample_dir}",
                f"--output={tmp_path}/out",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 1
