"""End-to-end tests that run the CLI commands in typical workflow order."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest

from castmart.cli import main
from castmart.plans.stages import STAGES
from castmart.registry import discover_queries
from tests import made_up


def test_pipeline_runs_from_extract_to_report(spark, hostile_dir, tmp_path, capsys):
    root = str(tmp_path / "warehouse")
    output = str(tmp_path / "report")

    def run(*args):
        return main([*args, "--root", root]), capsys.readouterr().out

    assert run("create")[0] == run("land", "--extract", hostile_dir)[0] == 0
    status, stdout = run("backfill", "20240309", "20240311")
    assert (
        status == 1 and json.loads(stdout)["problems"][0]["reason"] == "malformed_start"
    )
    status, stdout = run("daily", "--start", "20240309", "--end", "20240309")
    assert status == 0 and json.loads(stdout)["loaded"]["streams_fct"] == ["20240309"]
    assert run("resume", "--through", "20240310")[0] == 0
    assert "inserted_rows" in run("merge", "--days", "20240309", "20240310")[1]
    assert "rewritten" in run("repair")[1]
    assert (
        run("summarize")[0] == 0
        and run("summarize", "--days", "20240312", "20240312")[0] == 1
    )
    assert "files_after" in run("compact")[1]
    assert json.loads(run("fill-keys")[1])["games_dim"] > 0
    assert json.loads(run("fill-keys")[1]) == {"games_dim": 0, "streamers_dim": 0}
    assert json.loads(run("stream", "incremental_load")[1])["batches"] == 1

    assert main(["query", "audience_timeline", "--data", root, "--output", output]) == 0
    assert spark.read.parquet(output).count() == 4
    status, stdout = run(
        "erase", "--requests", f"{hostile_dir}/erasure_requests.parquet"
    )
    assert status == 0 and '"rewritten": true' in stdout


def test_stages_load_database_readable_by_reports(spark, hostile_dir, tmp_path):
    spark.sql("CREATE DATABASE staged")
    output = str(tmp_path / "report")
    report_args = [
        "query",
        "game_daily_audience",
        "--database",
        "staged",
        "--output",
        output,
    ]
    with pytest.raises(LookupError, match="staged.streams_fct"):
        main(report_args)

    db_args = ["--root", str(tmp_path / "warehouse"), "--database", "staged"]
    assert (
        main(["create", *db_args])
        == main(["land", "--extract", hostile_dir, *db_args])
        == 0
    )
    assert (
        main(["stage", "upsert-games", "--days", "20240309", "20240309", *db_args]) == 1
    )
    for name in STAGES:
        assert main(["stage", name, "--days", "20240309", "20240309", *db_args]) == 0
    assert main(report_args) == 0
    assert {row.snapshot_date for row in spark.read.parquet(output).collect()} == {
        20240309
    }


def test_maintenance_reports_list_every_day(spark, tmp_path, capsys):
    rows = [
        made_up.fact("s", datetime(2024, 1, 1) + timedelta(days=n)) for n in range(120)
    ]
    made_up.write_tables(tmp_path, {"streams_fct": rows})
    main(
        [
            "publish",
            "long",
            "--data",
            str(tmp_path),
            "--location",
            str(tmp_path / "it's new"),
        ]
    )
    main(["repair", "--root", str(tmp_path / "warehouse"), "--database", "long"])
    assert len(capsys.readouterr().out.splitlines()) == 120


def test_stream_replay_requires_empty_raw_layer(spark, hostile_dir, tmp_path):
    command = [
        "stream",
        "snapshot_dedupe",
        "--root",
        str(tmp_path),
        "--replay",
        hostile_dir,
    ]
    assert main([*command, "--batch-hours", "9999"]) == 0
    assert (
        spark.read.parquet(str(tmp_path / "derived" / "snapshot_dedupe")).count() > 100
    )
    with pytest.raises(ValueError, match="empty raw layer"):
        main(command)


def test_query_accepts_parameters(spark, hostile_dir, tmp_path):
    output = str(tmp_path / "all")
    main(
        [
            "query",
            "sample_ingest",
            "--data",
            hostile_dir,
            "--set",
            "one_in=1",
            "--output",
            output,
        ]
    )
    assert spark.read.parquet(output).count() > 50


def test_lists_every_query_with_description(capsys):
    assert main(["queries"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys()


def test_rejects_invalid_date_before_running(tmp_path):
    with pytest.raises(SystemExit):
        main(["backfill", "20240230", "20240301", "--root", str(tmp_path)])
