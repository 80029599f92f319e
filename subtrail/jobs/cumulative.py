"""Incrementally updated reports that avoid retaining or reprocessing old logs."""

import logging
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from subtrail.analytics.reports import get_valid_report_counts, unsound_reports
from subtrail.jobs.reports import INVALID_REPORT_SCHEMA, write_reports_by_kind
from subtrail.operators.batches import iter_batch_groups
from subtrail.operators.counts import KINDS, count_by_kind, key_by_day, sum_by
from subtrail.operators.records import drop_empty, to_records
from subtrail.sources import files
from subtrail.sources.scratch import materialize, scratch_scope
from subtrail.sources.store import Store

log = logging.getLogger(__name__)

_TOTAL_SCHEMA = (
    "kind string, key string, earlier_cnt bigint, new_cnt bigint, cnt bigint"
)
_SNAPSHOT_SCHEMA = (
    "batch_id bigint, day_key string, added bigint, cnt_before bigint, cnt_after bigint"
)


def merge_reports(
    report_lines: DataFrame, lines: DataFrame, log_name: str, totals: str, out: str
) -> None:
    """Idempotently add a log to the previous report totals and write both cumulative reports."""
    files.require_absent(lines.sparkSession, out)
    initialize_totals(report_lines, totals)
    add_log_to_totals(lines, totals, log_name)
    write_cumulative_reports(lines.sparkSession, totals, out)


def initialize_totals(report_lines: DataFrame, totals: str) -> None:
    """Initialize the stored totals from previous reports, unless the totals already exist.

    Reports with any invalid line are excluded entirely; ``read_excluded_reports`` lists them.
    """
    store = Store(report_lines.sparkSession, totals)
    if store.commit_no:
        return
    excluded_part = store.stage(unsound_reports(report_lines))
    invalid_reports = store.read_parts([excluded_part], INVALID_REPORT_SCHEMA)
    counts = get_valid_report_counts(report_lines, invalid_reports).select(
        "kind", "key", "cnt"
    )
    totals_part = store.stage(_add_counts(counts, counts.limit(0)))
    store.commit(replace={"totals": [totals_part], "left_out": [excluded_part]})
    if excluded_count := invalid_reports.count():
        log.warning(
            "%d reports have bad lines and were left out of %s", excluded_count, totals
        )


def add_log_to_totals(lines: DataFrame, totals: str, log_name: str) -> None:
    """Add a log's counts to the stored totals, unless ``log_name`` was already processed."""
    store = Store(lines.sparkSession, totals)
    processed_logs = store.notes.get("logs", [])
    if log_name in processed_logs:
        log.info("%s is already part of %s", log_name, totals)
        return
    new_counts = count_by_kind(to_records(drop_empty(lines)))
    totals_part = store.stage(
        _add_counts(store.read("totals", _TOTAL_SCHEMA), new_counts)
    )
    store.commit(
        replace={"totals": [totals_part]}, notes={"logs": [*processed_logs, log_name]}
    )


def read_totals(spark: SparkSession, totals: str) -> DataFrame:
    """Read the previous count, the latest log's count and their sum per ``kind`` and ``key``."""
    return Store.open(spark, totals).read("totals", _TOTAL_SCHEMA)


def read_excluded_reports(spark: SparkSession, totals: str) -> DataFrame:
    """List the reports excluded from the totals, with their invalid line counts."""
    return Store.open(spark, totals).read("left_out", INVALID_REPORT_SCHEMA)


def write_cumulative_reports(spark: SparkSession, totals: str, out: str) -> None:
    """Write the totals as the ranked reports ``out/subscriber`` and ``out/day``.

    ``out/left_out`` lists the previous reports that were excluded from the totals.
    """
    with files.new_output(spark, out) as staging_dir:
        write_reports_by_kind(
            read_totals(spark, totals),
            {kind: f"{staging_dir}/{kind}" for kind in KINDS},
        )
        read_excluded_reports(spark, totals).write.parquet(f"{staging_dir}/left_out")


@scratch_scope()
def restate_daily_report(lines: DataFrame, report: str) -> None:
    """Merge each batch of lines into a stored daily report exactly once, in ``batch_id`` order.

    The lines are counted in a single pass. Each batch then produces a new report snapshot with
    one row per day key. Previous snapshots are retained as an audit trail of restatements.
    """
    store = Store(lines.sparkSession, report)
    if not store.commit_no:
        store.commit(notes={"batches": []})
    unprocessed = lines.filter(~col("batch_id").isin(store.notes["batches"]))
    keyed = key_by_day(to_records(drop_empty(unprocessed))).withColumnRenamed(
        "key", "day_key"
    )
    counts = keyed.groupBy("batch_id", "day_key").agg(count("*").alias("added"))
    counts = materialize(counts, "batch-days")
    for batch_id in chain.from_iterable(iter_batch_groups(counts)):
        previous_counts = _read_latest_snapshot(store).select(
            "day_key", col("cnt_after").alias("cnt_before")
        )
        batch_counts = counts.filter(col("batch_id") == batch_id).drop("batch_id")
        snapshot = sum_by(["day_key"], previous_counts, batch_counts).withColumns(
            {
                "batch_id": lit(batch_id).cast("long"),
                "cnt_after": col("cnt_before") + col("added"),
            }
        )
        store.commit(
            append={"editions": [store.stage(snapshot)]},
            notes={"batches": [*store.notes["batches"], batch_id]},
        )


def read_daily_report(spark: SparkSession, report: str) -> DataFrame:
    """Read ``key`` and ``cnt`` from the latest snapshot of a stored daily report."""
    snapshot = _read_latest_snapshot(Store.open(spark, report))
    return snapshot.select(col("day_key").alias("key"), col("cnt_after").alias("cnt"))


def read_restatements(spark: SparkSession, report: str) -> DataFrame:
    """List the count each batch added per day, flagging days that were already reported."""
    changes = (
        Store.open(spark, report)
        .read("editions", _SNAPSHOT_SCHEMA)
        .filter(col("added") > 0)
    )
    return changes.withColumn("restated", col("cnt_before") > 0)


def _read_latest_snapshot(store: Store) -> DataFrame:
    return store.read_parts(store.parts("editions")[-1:], _SNAPSHOT_SCHEMA)


def _add_counts(previous_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    totals = sum_by(
        ["kind", "key"],
        previous_counts.select("kind", "key", col("cnt").alias("earlier_cnt")),
        new_counts.select("kind", "key", col("cnt").alias("new_cnt")),
    )
    return totals.withColumn("cnt", col("earlier_cnt") + col("new_cnt"))
