"""Test report job output, sort order and failure handling. Malformed lines are synthetic."""

from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, format_string

from subtrail.analytics.reports import audit_reports
from subtrail.jobs import cumulative, full_run, reports
from subtrail.plans.reports import report_resort
from subtrail.settings import overridden
from subtrail.sources.history import History
from subtrail.sources.reports import read_counts, read_ranked, write_counts
from tests.helpers import (
    SimulatedCrash,
    assert_rows,
    make_df,
    read_part_lines,
    stop,
    write_dataset,
    write_file,
)

LOG = [
    "1\tA\t2024-01-01 10:00:00",
    "2\tA\t2024-01-01 10:00:00",
    "3\tA\t2024-01-01 11:00:00",
    "4\tA\tsoon",
    '5\t"B\t2024-01-02 10:00:00',
    '6\t"B',
    "7\t\t2024-01-02 10:00:00",
    "",
]
SUBSCRIBER_REPORT_LINES = ["A\t4", '"B\t2', "\t1"]
DAILY_REPORT_LINES = ["2024-01-01\t3", "2024-01-02\t2", "Error_Record\t1", "soon\t1"]


@pytest.fixture
def log(tmp_path):
    return write_file(tmp_path / "in" / "log", LOG)


def report_lines(spark, rows):
    numbered_rows = [
        (n, run_id, kind, date(2024, 1, 1), line)
        for n, (run_id, kind, line) in enumerate(rows)
    ]
    return make_df(spark, numbered_rows, "report_lines")


def test_reports_are_unquoted_text_sorted_by_count_descending(spark, log, tmp_path):
    reports.both_reports(spark, [log], f"{tmp_path}/subscribers", f"{tmp_path}/days")
    assert read_part_lines(tmp_path / "subscribers") == SUBSCRIBER_REPORT_LINES
    assert read_part_lines(tmp_path / "days") == DAILY_REPORT_LINES


@pytest.mark.parametrize(("single_file", "parts"), [(False, 3), (True, 1)])
def test_part_files_are_in_rank_order(spark, as_if_large, tmp_path, single_file, parts):
    counts_df = spark.range(600).select(format_string("k%03d", "id").alias("key"), "id")
    write_counts(
        counts_df.withColumn("cnt", col("id") % 7), f"{tmp_path}/out", single_file
    )
    ranked_rows = sorted(
        ((f"k{n:03d}", n % 7) for n in range(600)), key=lambda row: -row[1]
    )
    assert len(list(tmp_path.glob("out/part-*"))) == parts
    assert read_part_lines(tmp_path / "out") == [
        f"{key}\t{count}" for key, count in ranked_rows
    ]
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        expected = [
            (*row, position) for position, row in enumerate(ranked_rows, start=1)
        ]
        assert_rows(read_ranked(spark, f"{tmp_path}/out"), expected)


def test_edge_case_keys_round_trip(spark, tmp_path):
    counts = [
        ("\N{BYTE ORDER MARK}a", 2**40),
        ("\N{BYTE ORDER MARK}b", 4),
        ("", 3),
        ('"q\\', 1),
    ]
    write_counts(make_df(spark, counts, "key string, cnt bigint"), f"{tmp_path}/out")
    assert_rows(read_counts(spark, f"{tmp_path}/out"), counts)


@pytest.mark.parametrize(
    "job", [reports.subscriber_report, reports.daily_report, reports.resort_report]
)
def test_existing_output_raises_and_is_not_overwritten(spark, log, tmp_path, job):
    write_file(tmp_path / "out" / "part-0", ["old\t1"])
    with pytest.raises(FileExistsError):
        job(spark, [log], f"{tmp_path}/out")
    assert read_part_lines(tmp_path / "out") == ["old\t1"]


def test_failed_report_leaves_no_partial_output(spark, log, tmp_path):
    write_file(tmp_path / "in" / "broken.gz", b"not an archive")
    with pytest.raises((Py4JJavaError, PySparkException)):
        reports.daily_report(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert [path.name for path in tmp_path.iterdir()] == ["in"]


def test_resort_ranks_lines_without_aggregating(spark, tmp_path):
    report_path = write_file(
        tmp_path / "report", ["b\t2", "a\t+02\tx", "Error record\t4", "b\t2"]
    )
    reports.resort_report(spark, report_path, f"{tmp_path}/out")
    assert read_part_lines(tmp_path / "out") == [
        "Error record\t4",
        "a\t2",
        "b\t2",
        "b\t2",
    ]


@pytest.mark.parametrize("bad_line", ["k\tx", "k", ""])
def test_resort_fails_on_invalid_count(spark, tmp_path, bad_line):
    report_path = write_file(tmp_path / "report", ["a\t1", bad_line])
    with pytest.raises(PySparkException, match="bad count in report"):
        reports.resort_report(spark, report_path, f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()


def test_resort_archive_isolates_invalid_report(spark, tmp_path):
    write_file(tmp_path / "in/run_id=1/kind=day/report", ["a\t1", "b\t2"])
    write_file(tmp_path / "in/run_id=1/kind=subscriber/report", ["a\t1", "b\ttwo"])
    reports.resort_archive(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert read_part_lines(tmp_path / "out/reports/run_id=1/kind=day") == [
        "b\t2",
        "a\t1",
    ]
    assert not (tmp_path / "out/reports/run_id=1/kind=subscriber").exists()
    assert_rows(spark.read.parquet(f"{tmp_path}/out/failed"), [(1, "subscriber", 1)])


def test_audit_compares_totals_that_overflow_bigint(spark):
    rows = [
        (1, kind, f"{key}\t{2**63 - 1}")
        for kind in ("day", "subscriber")
        for key in "ab"
    ]
    audit_df = audit_reports(report_lines(spark, rows)).select("total", "totals_agree")
    assert_rows(audit_df, [(None, True)] * 2)


def test_merging_same_log_is_idempotent(spark, tmp_path):
    previous_reports_df = report_lines(
        spark, [(1, "subscriber", "\t9"), (2, "subscriber", "A\tmany")]
    )
    lines_df = make_df(spark, [(line,) for line in LOG], "line string")
    for output_dir, log_name in [
        ("first", "week 1"),
        ("again", "week 1"),
        ("next", "week 2"),
    ]:
        cumulative.merge_reports(
            previous_reports_df,
            lines_df,
            log_name,
            f"{tmp_path}/sums",
            f"{tmp_path}/{output_dir}",
        )
    assert read_part_lines(tmp_path / "again/subscriber") == ["\t10", "A\t4", '"B\t2']
    assert read_part_lines(tmp_path / "again/day") == DAILY_REPORT_LINES
    assert read_part_lines(tmp_path / "next/subscriber") == ["\t11", "A\t8", '"B\t4']
    assert_rows(spark.read.parquet(f"{tmp_path}/next/left_out"), [(2, "subscriber", 1)])


def test_restatement_is_idempotent_on_batch_replay(spark, tmp_path):
    rows = [(1, "1\tA\tmon"), (2, "2\tA\ttue"), (3, "3\tA\tmon"), (3, "4\tA\tmon")]
    lines_df = make_df(spark, rows, "batch_id bigint, line string")
    report_path = str(tmp_path)
    for input_df in (lines_df.filter("batch_id < 3"), lines_df, lines_df):
        cumulative.restate_daily_report(input_df, report_path)
    assert_rows(
        cumulative.read_daily_report(spark, report_path), [("mon", 3), ("tue", 1)]
    )
    expected = [
        (1, "mon", 1, 0, 1, False),
        (2, "tue", 1, 0, 1, False),
        (3, "mon", 2, 1, 3, True),
    ]
    assert_rows(cumulative.read_restatements(spark, report_path), expected)


def test_full_run_resumes_after_crash_and_preserves_completed_outputs(
    spark, log, tmp_path, monkeypatch
):
    output_path = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(full_run, "export_history", stop)
        full_run.run_all(spark, [log], str(output_path), n=1)
    completed_files = set(output_path.rglob("part-*"))

    full_run.run_all(spark, [log], str(output_path), n=1)
    assert completed_files < set(output_path.rglob("part-*"))
    assert History(spark, f"{output_path}/history").last_load_id == 1
    expected = [
        ("A", 4, 0, 1, 1, 1, 1),
        ('"B', 2, 1, 0, 0, 0, 1),
        ("", 1, 0, 0, 0, 0, 1),
    ]
    assert_rows(full_run.read_reconciliation(spark, str(output_path)), expected)


def test_full_run_fails_on_report_total_mismatch(spark, log, tmp_path):
    write_file(tmp_path / "out/daily_report/part-0", ["2024-01-01\t6"])
    with pytest.raises(full_run.ReconciliationError, match="7 lines, the daily one 6"):
        full_run.run_all(spark, [log], f"{tmp_path}/out")


def test_full_run_fails_on_subscriber_count_mismatch(spark, log, tmp_path):
    write_file(tmp_path / "out/subscriber_report/part-0", ["A\t7"])
    with pytest.raises(PySparkException, match="the report and the log disagree"):
        full_run.run_all(spark, [log], f"{tmp_path}/out")
    assert not (tmp_path / "out/reconciliation").exists()


def test_byte_order_mark_in_key_is_preserved_in_every_report(spark, tmp_path):
    counts = [("\ufeffA", 5), ("\ufeffA", 5), ("A", 3), ("\ufeffB", 1)]
    expected = [
        (run_id, "day", *count, n + 1)
        for run_id in range(9)
        for n, count in enumerate(counts)
    ]
    rows = [
        (n, run_id, kind, date(2024, 1, 1), f"{key}\t{cnt}")
        for n, (run_id, kind, key, cnt, _) in enumerate(expected)
    ]
    assert_rows(
        report_resort(spark, write_dataset(tmp_path, report_lines=rows)), expected
    )
