"""Tests for the output of the intake jobs. All malformed lines are synthetic."""

from datetime import date

from pyspark.sql.functions import col

from subtrail.jobs import intake
from subtrail.jobs.loads import load_history
from subtrail.sources.history import History
from tests.helpers import assert_rows, get_executed_plan, make_df


def make_log_lines_df(spark, lines):
    return make_df(
        spark, [(n, 1, "f", None, line) for n, line in enumerate(lines)], "log_lines"
    )


def test_date_filter_prunes_records_table_partitions(spark, tmp_path):
    times = [
        "2024-1-1 0:0:0",
        "2024-1-1 24:0:0",
        "never",
        "0000-0-0 0:0:0",
        "9999-13-1 0:0:0",
    ]
    intake.write_records_table(
        make_log_lines_df(spark, [f"1\tA\t{t}" for t in times]), f"{tmp_path}/t"
    )
    records_df = intake.read_records_table(spark, f"{tmp_path}/t")
    dates = ["2024-01-01", "2024-01-02", None, "-0001-11-30", "+10000-01-01"]
    assert_rows(
        records_df.select("line_id", col("event_date").cast("string")), enumerate(dates)
    )

    filtered_df = records_df.filter(col("event_date") == date(2024, 1, 2)).select(
        "line_id", "day_key"
    )
    assert "PartitionFilters: [isnotnull(event_date" in get_executed_plan(filtered_df)
    assert_rows(filtered_df, [(1, "2024-1-1")])


def test_validation_writes_loadable_and_rejected_lines_separately(spark, tmp_path):
    valid_line = "1\tA\t2024-01-01 00:00:00"
    output_path = f"{tmp_path}/out"
    intake.validate_lines(
        make_log_lines_df(spark, [valid_line, "2\tA", "", None]), output_path
    )
    assert_rows(intake.read_loadable(spark, output_path), [(0, "f", valid_line)])
    assert_rows(
        intake.read_quarantine(spark, output_path), [(1, "f", "too_few_fields", "2\tA")]
    )


def test_repaired_lines_load_and_unrecoverable_lines_stay_quarantined(spark, tmp_path):
    lines_df = make_log_lines_df(spark, ["1,A/T,1970/01/01T00:00:01,x/T", "2,B,never"])
    intake.recover_lines(lines_df, f"{tmp_path}/out")
    quarantine_df = spark.read.parquet(f"{tmp_path}/out/quarantine")
    assert_rows(quarantine_df, [(1, "f", "too_few_fields", "2,B,never")])

    load_history(spark, f"{tmp_path}/out/repaired", f"{tmp_path}/history")
    cells_df = (
        History(spark, f"{tmp_path}/history")
        .cells()
        .select("row_key", "ts_ms", "value")
    )
    assert_rows(cells_df, [("A/T", 1000, "1\tA/T\t1970-01-01 00:00:01\tx/T")])
