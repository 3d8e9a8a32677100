"""Test the CLI using the shared Spark session."""

from pathlib import Path

import pytest
from pyspark.sql.streaming import StreamingQuery

from tests import panels
from tests.checks import assert_matches_sql
from wagepanel import cli
from wagepanel.streaming import fieldwork, fieldwork_sql


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name, settings: spark)


def test_every_job_is_listed_and_documented(capsys):
    assert cli.main(["list"]) == 0
    listing = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in cli.JOBS if f"  {name} " not in listing] == []
    assert [name for name in cli.JOBS if f"`{name}`" not in readme] == []
    assert set(cli.STREAMS) == {name for name in cli.JOBS if name.startswith("stream_")}


def test_run_prints_or_saves_result(spark, small_panel, tmp_path, capsys):
    command = ["run", "top_salaries", "--data", small_panel, "--set", "count=2"]
    assert cli.main(command) == 0
    assert capsys.readouterr().out.count("|2026T1") == 2
    assert cli.main([*command, "--save", str(tmp_path / "top")]) == 0
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10


def test_invalid_input_exits_with_error_message(tmp_path, capsys):
    assert cli.main(["run", "records_per_wave", "--data", str(tmp_path)]) == 1
    assert "wave_2025t1.parquet does not exist" in capsys.readouterr().err
    assert (
        cli.main(["run", "panel_depth", "--data", str(tmp_path), "--set", "bins=3"])
        == 1
    )
    assert "panel_depth does not take ['bins']" in capsys.readouterr().err


def test_imports_and_loads_new_quarter(tmp_path, capsys):
    line = panels.csv_line().replace(";", ",")
    (tmp_path / "new.csv").write_text("\n".join([",".join(panels.HEADER), line, line]))
    data_args = ["--data", str(tmp_path / "data")]
    assert cli.main(["import", *data_args, f"2026T1={tmp_path / 'new.csv'}"]) == 0
    load_args = ["--output", str(tmp_path / "out"), "--set", 'loads=[["2026T1"]]']
    assert cli.main(["run", "replace_wave", *data_args, *load_args]) == 0
    assert "6000.0" in capsys.readouterr().out


def test_follow_runs_streaming_query_until_stopped(
    spark, small_panel, tmp_path, monkeypatch
):
    def stop_when_idle(query):
        query.processAllAvailable()
        query.stop()

    monkeypatch.setattr(StreamingQuery, "awaitTermination", stop_when_idle)
    options = [
        "--data",
        small_panel,
        "--output",
        str(tmp_path),
        "--set",
        "period=2026T1",
    ]
    assert (
        cli.main(
            ["follow", "stream_exclusion_waterfall", *options, "--every", "1 second"]
        )
        == 0
    )
    result_df = fieldwork.waterfall_job(spark, small_panel, str(tmp_path)).read()
    assert_matches_sql(result_df, small_panel, fieldwork_sql.WATERFALL_BY_AREA)
