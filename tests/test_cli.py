"""Tests for the command-line interface."""

import subprocess
import sys
from pathlib import Path

import pytest

from subtrail.cli import COMMANDS, main
from subtrail.jobs.exports import read_listing
from subtrail.plans.catalog import QUERIES
from subtrail.plans.history import HISTORY_AS_OF_LOOKUP_SQL
from subtrail.sources import files
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    read_part_lines,
    collect_rows,
    write_file,
)

OLD = "1\tA\t2024-01-01 08:00:00"
NEW = "2\tA\t2024-01-02 08:00:00"


@pytest.fixture
def logs(spark, tmp_path):
    return write_file(tmp_path / "in/a", [OLD, "3\tB"]), write_file(
        tmp_path / "in/b", [NEW]
    )


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help_and_requires_arguments(command, capsys):
    for args, exit_code in [(["--help"], 0), ([], 2)]:
        with pytest.raises(SystemExit) as exc_info:
            main([command, *args])
        assert exc_info.value.code == exit_code
    assert f"subtrail {command}" in capsys.readouterr().out


def test_report_requires_input_and_output_paths():
    with pytest.raises(SystemExit, match="2"):
        main(["subscriber-report", "only-one"])


def test_report_accepts_multiple_inputs(logs, tmp_path):
    main(["subscriber-report", *logs, f"{tmp_path}/out", "--single-file"])
    assert read_part_lines(tmp_path / "out") == ["A\t2", "B\t1"]


def test_history_lifecycle_from_creation_to_export(
    spark, logs, odd_dataset, tmp_path, capsys
):
    table = f"{tmp_path}/history"
    output_path = f"{tmp_path}/out"
    main(["create-history", table, "--ranges", f"{odd_dataset}/history_ranges.parquet"])
    main(["load-history", ",".join(logs), table, "--tz", "Asia/Shanghai"])
    main(["apply-retention", table, "2024-01-02"])
    main(["export-history", table, output_path, "-n", "5"])
    listing_df = read_listing(spark, output_path).select("version_time", "value")
    assert_rows(listing_df, [("2024/01/02 00:00:00", NEW)])
    main(["list-unused", table])
    assert capsys.readouterr().out.count(f"{table}/_data/") == 1


def test_erase_exits_with_code_3_when_old_files_remain(
    spark, odd_dataset, tmp_path, monkeypatch, capsys
):
    table = f"{tmp_path}/history"
    main(["create-history", table, "--cells", f"{odd_dataset}/history_cells.parquet"])
    monkeypatch.setattr(files, "_own_paths", set())
    with pytest.raises(SystemExit, match="3"):
        main(["erase", table, f"{odd_dataset}/history_requests.parquet"])
    assert f"{table}/_data/" in capsys.readouterr().out


def test_as_of_lookup_matches_sql(spark, odd_dataset, tmp_path):
    tables = [f"{odd_dataset}/history_{name}.parquet" for name in ("cells", "requests")]
    main(["look-up", *tables, f"{tmp_path}/out", "--as-of"])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/out"), odd_dataset, HISTORY_AS_OF_LOOKUP_SQL
    )


@pytest.mark.parametrize(
    ("store", "use", "query"),
    [
        ("learn-segments LOG KEPT", "assign-segments LOG KEPT", "activity_segments"),
        (
            "train-inactivity LOG 2024-03-18 KEPT",
            "score-inactivity LOG 2024-03-18 KEPT",
            "inactivity_model",
        ),
        ("sketch-days LOG KEPT", "estimate-active KEPT", "approx_active_subscribers"),
        (
            "sketch-loads CELLS KEPT",
            "find-loads REQUESTS KEPT",
            "approx_load_key_filter",
        ),
        (
            "restate-daily-report LOG KEPT",
            "export-restatements KEPT",
            "daily_report_restatements",
        ),
        ("load-batches LOG KEPT", "export-rejected KEPT", "rejected_lines"),
    ],
)
def test_downstream_command_reads_upstream_output(
    spark, odd_dataset, tmp_path, store, use, query
):
    paths = {
        "LOG": f"{odd_dataset}/log_lines.parquet",
        "CELLS": f"{odd_dataset}/history_cells.parquet",
        "REQUESTS": f"{odd_dataset}/history_requests.parquet",
        "KEPT": f"{tmp_path}/kept",
    }
    main([paths.get(arg, arg) for arg in store.split()])
    main([paths.get(arg, arg) for arg in use.split()] + [f"{tmp_path}/out"])
    actual_df = spark.read.parquet(f"{tmp_path}/out")
    expected_df = QUERIES[query](spark, odd_dataset)
    exact_cols = [
        name
        for name, dtype in expected_df.dtypes
        if name in actual_df.columns and dtype != "double"
    ]
    assert_rows(
        actual_df.select(exact_cols), collect_rows(expected_df.select(exact_cols))
    )


def test_streams_raw_text_files(spark, logs, tmp_path):
    main(["stream", "subscriber-report", f"{tmp_path}/in", f"{tmp_path}/out", "--text"])
    main(
        ["export-stream", "subscriber-report", f"{tmp_path}/out", f"{tmp_path}/counts"]
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/counts"), [("A", 2), ("B", 1)])
    with pytest.raises(ValueError, match="raw text lacks"):
        main(["stream", "error-rate", f"{tmp_path}/in", f"{tmp_path}/other", "--text"])


def test_query_command_writes_result(spark, odd_dataset, tmp_path):
    main(["query", "history_column_inventory", odd_dataset, f"{tmp_path}/out"])
    assert spark.read.parquet(f"{tmp_path}/out").count() == 3


def test_failed_job_exits_with_error(tmp_path):
    command = [
        "-m",
        "subtrail",
        "daily-report",
        f"{tmp_path}/missing",
        f"{tmp_path}/out",
    ]
    result = subprocess.run(
        [sys.executable, *command],
        cwd=Path(__file__).parents[1],
        capture_output=True,
        timeout=300,
    )
    assert result.returncode == 1 and b"PATH_NOT_FOUND" in result.stderr
