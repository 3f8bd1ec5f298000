"""Tests for the CLI and the README's job list."""

from pathlib import Path

import pytest

from apron import __main__ as command_line
from apron.jobs import discover_jobs


def test_cli_runs_job_with_options(spark, tiny_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    path_args = [
        "--input-dir",
        tiny_dir,
        "--output-dir",
        str(tmp_path),
        "--save",
        f"{tmp_path}/result",
    ]
    command_line.main(["flight_delays", *path_args, "--run-date", "2024-07-01"])
    assert (tmp_path / "snapshots" / "flight_data" / "run_date=2024-07-01").is_dir()
    assert "DELAY_TIME" in spark.read.parquet(f"{tmp_path}/result").columns


def test_cli_rejects_unsupported_job_options(tiny_dir):
    with pytest.raises(SystemExit):
        command_line.main(
            ["route_summary", "--input-dir", tiny_dir, "--run-date", "2024-07-01"]
        )


def test_readme_lists_all_jobs():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in discover_jobs() if f"`{name}`" not in readme] == []
