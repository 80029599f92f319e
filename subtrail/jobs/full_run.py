"""End-to-end pipeline for one log: both reports, load, export and line count reconciliation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, raise_error, when

from subtrail.functions.times import UTC
from subtrail.jobs.exports import export_history, read_listing
from subtrail.jobs.loads import load_history
from subtrail.jobs.reports import both_reports, daily_report, subscriber_report
from subtrail.operators.counts import key_by_subscriber, sum_by
from subtrail.operators.records import (
    BAD_TIME,
    TOO_FEW_FIELDS,
    rejection_counts,
    to_records,
)
from subtrail.operators.versions import MAX_VERSIONS
from subtrail.sources import files
from subtrail.sources.history import History
from subtrail.sources.reports import read_counts

# Subdirectories of a run's output directory.
SUBSCRIBER_REPORT = "subscriber_report"
DAILY_REPORT = "daily_report"
HISTORY = "history"
LISTING = "listing"
RECONCILIATION = "reconciliation"

_RECONCILIATION_SCHEMA = (
    "key string, reported bigint, too_few_fields bigint, bad_time bigint,"
    " collapsed bigint, beyond_cap bigint, listed bigint"
)


class ReconciliationError(RuntimeError):
    """Raised when line counts do not match across a run's outputs."""


def run_all(
    spark: SparkSession,
    inputs: str | Sequence[str],
    out: str,
    n: int = MAX_VERSIONS,
    tz: str = UTC,
) -> None:
    """Run both reports, the load and the export, and reconcile them per subscriber.

    Each output is published only when complete. Rerunning an interrupted job with the same
    arguments skips the completed outputs and writes the rest.
    """
    _write_missing_reports(
        spark, inputs, f"{out}/{SUBSCRIBER_REPORT}", f"{out}/{DAILY_REPORT}"
    )
    _check_totals(spark, out)
    if not History(spark, f"{out}/{HISTORY}").last_load_id:
        load_history(spark, inputs, f"{out}/{HISTORY}", tz)
    if not files.exists(spark, f"{out}/{LISTING}"):
        export_history(spark, f"{out}/{HISTORY}", f"{out}/{LISTING}", n, tz)
    if not files.exists(spark, f"{out}/{RECONCILIATION}"):
        with files.new_output(spark, f"{out}/{RECONCILIATION}") as staging_dir:
            _reconcile_outputs(spark, out).write.parquet(staging_dir)


def read_reconciliation(spark: SparkSession, out: str) -> DataFrame:
    """Read a completed run's reported line counts per subscriber key, broken down by outcome."""
    return spark.read.schema(_RECONCILIATION_SCHEMA).parquet(f"{out}/{RECONCILIATION}")


def _write_missing_reports(
    spark: SparkSession, inputs: str | Sequence[str], by_subscriber: str, by_day: str
) -> None:
    subscriber_done = files.exists(spark, by_subscriber)
    daily_done = files.exists(spark, by_day)
    if not subscriber_done and not daily_done:
        both_reports(spark, inputs, by_subscriber, by_day)
    elif not subscriber_done:
        subscriber_report(spark, inputs, by_subscriber)
    elif not daily_done:
        daily_report(spark, inputs, by_day)


def _check_totals(spark: SparkSession, out: str) -> None:
    by_subscriber, by_day = (
        read_counts(spark, [f"{out}/{report}"]).agg(F.sum("cnt")).first()[0] or 0
        for report in (SUBSCRIBER_REPORT, DAILY_REPORT)
    )
    if by_subscriber != by_day:
        raise ReconciliationError(
            f"the subscriber report in {out} counts {by_subscriber} lines, the daily one {by_day}"
        )


def _reconcile_outputs(spark: SparkSession, out: str) -> DataFrame:
    """Reconcile counts read independently from each output, failing on a mismatch."""
    row_key = col("row_key").alias("key")
    history = History.open(spark, f"{out}/{HISTORY}")
    cells_by_key = history.cells("lines bigint").groupBy(row_key)
    totals = sum_by(
        ["key"],
        read_counts(spark, [f"{out}/{SUBSCRIBER_REPORT}"]).withColumnRenamed(
            "cnt", "reported"
        ),
        key_by_subscriber(to_records(history.rejected()))
        .groupBy("key")
        .agg(*rejection_counts()),
        cells_by_key.agg(F.sum("lines").alias("loadable"), count("*").alias("stored")),
        read_listing(spark, f"{out}/{LISTING}")
        .groupBy(row_key)
        .agg(count("*").alias("listed")),
    )
    counts_match = col("reported") == col(TOO_FEW_FIELDS) + col(BAD_TIME) + col(
        "loadable"
    )
    mismatch_error = raise_error(
        format_string("the report and the log disagree on %s", "key")
    )
    return totals.select(
        "key",
        when(counts_match, col("reported")).otherwise(mismatch_error).alias("reported"),
        TOO_FEW_FIELDS,
        BAD_TIME,
        (col("loadable") - col("stored")).alias("collapsed"),
        (col("stored") - col("listed")).alias("beyond_cap"),
        "listed",
    )
