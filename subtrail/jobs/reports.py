"""Report jobs that rank subscribers and days by log line count."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from subtrail.analytics.reports import get_valid_report_counts, unsound_reports
from subtrail.operators.counts import (
    DAY,
    SUBSCRIBER,
    count_by_day,
    count_by_kind,
    count_by_subscriber,
)
from subtrail.operators.records import drop_empty, to_records
from subtrail.sources import files
from subtrail.sources.reports import (
    REPORT_PARTITION_SCHEMA,
    read_archive,
    read_counts,
    write_archive,
    write_counts,
)
from subtrail.sources.scratch import materialize, scratch_scope
from subtrail.sources.text import read_lines

log = logging.getLogger(__name__)

INVALID_REPORT_SCHEMA = f"{REPORT_PARTITION_SCHEMA}, bad_lines bigint"


def subscriber_report(
    spark: SparkSession,
    inputs: str | Sequence[str],
    out: str,
    single_file: bool = False,
) -> None:
    """Count log lines per subscriber and write the ranked text report."""
    files.require_absent(spark, out)
    write_counts(count_by_subscriber(_read_records(spark, inputs)), out, single_file)


def daily_report(
    spark: SparkSession,
    inputs: str | Sequence[str],
    out: str,
    single_file: bool = False,
) -> None:
    """Count log lines per day and write the ranked text report."""
    files.require_absent(spark, out)
    write_counts(count_by_day(_read_records(spark, inputs)), out, single_file)


@scratch_scope()
def both_reports(
    spark: SparkSession,
    inputs: str | Sequence[str],
    subscriber_out: str,
    daily_out: str,
    single_file: bool = False,
) -> None:
    """Write the subscriber report and the daily report from a single pass over the log."""
    files.require_absent(spark, subscriber_out, daily_out)
    counts = materialize(count_by_kind(_read_records(spark, inputs)), "counts")
    write_reports_by_kind(
        counts, {SUBSCRIBER: subscriber_out, DAY: daily_out}, single_file
    )


def write_reports_by_kind(
    counts: DataFrame, paths: Mapping[str, str], single_file: bool = False
) -> None:
    """Write materialized counts as one report per ``kind``, at the location given in ``paths``."""
    for kind, path in paths.items():
        write_counts(counts.filter(col("kind") == kind), path, single_file)


def resort_report(
    spark: SparkSession,
    inputs: str | Sequence[str],
    out: str,
    single_file: bool = False,
) -> None:
    """Re-sort a stored report without aggregating its counts; a malformed line fails the job."""
    write_counts(read_counts(spark, inputs), out, single_file)


def resort_archive(spark: SparkSession, archive: str, out: str) -> None:
    """Re-sort every report in an archive, skipping reports that contain malformed lines.

    Sorted reports are written to ``out/reports``; the ``out/failed`` table lists the skipped ones.
    """
    lines = read_archive(spark, archive)
    with files.new_output(spark, out) as staging_dir:
        unsound_reports(lines).write.parquet(f"{staging_dir}/failed")
        invalid_reports = spark.read.schema(INVALID_REPORT_SCHEMA).parquet(
            f"{staging_dir}/failed"
        )
        write_archive(
            get_valid_report_counts(lines, invalid_reports), f"{staging_dir}/reports"
        )
        invalid_count = invalid_reports.count()
    if invalid_count:
        log.warning(
            "%d reports have bad lines; %s/failed names them", invalid_count, out
        )


def _read_records(spark: SparkSession, inputs: str | Sequence[str]) -> DataFrame:
    return read_lines(spark, inputs).transform(drop_empty).transform(to_records)
