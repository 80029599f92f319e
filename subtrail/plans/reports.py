"""Queries that write, validate and merge count reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from subtrail.analytics.reports import audit_reports, compute_rank_changes
from subtrail.jobs import cumulative, full_run, reports
from subtrail.jobs.exports import restore_log
from subtrail.operators.counts import DAY, KINDS, SUBSCRIBER, with_rank
from subtrail.plans.common_sql import (
    RECORDS_CTE,
    REPORT_COUNTS_CTE,
    VISIBLE_CELLS_CTE,
    build_records_cte,
)
from subtrail.sources import files
from subtrail.sources.dataset import (
    stage_log_text,
    stage_log_files,
    read_table,
    stage_report_archive,
    table_path,
)
from subtrail.sources.reports import read_counts, read_ranked
from subtrail.sources.scratch import scratch_path, scratch_scope
from subtrail.sources.text import escape_glob


def subscriber_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the ranked report of line counts per subscriber from log text and read it back."""
    output_path = scratch_path(spark, "subscriber-report")
    with scratch_scope():
        reports.subscriber_report(spark, [stage_log_text(spark, sf_dir)], output_path)
    return read_ranked(spark, output_path)


SUBSCRIBER_REPORT_SQL = f"""
WITH {RECORDS_CTE}
SELECT subscriber_key AS key, count(*) AS cnt,
    row_number() OVER (ORDER BY count(*) DESC, subscriber_key) AS position
FROM records GROUP BY subscriber_key
"""


def daily_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the ranked report of line counts per day from log text and read it back."""
    output_path = scratch_path(spark, "daily-report")
    with scratch_scope():
        reports.daily_report(spark, [stage_log_text(spark, sf_dir)], output_path)
    return read_ranked(spark, output_path)


DAILY_REPORT_SQL = f"""
WITH {RECORDS_CTE}
SELECT day_key AS key, count(*) AS cnt,
    row_number() OVER (ORDER BY count(*) DESC, day_key) AS position
FROM records GROUP BY day_key
"""


def raw_files_to_reports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write both reports from raw files, using each top-level directory and the glob ``*/*.gz``.

    The input paths overlap intentionally: a file matched by two paths is counted twice.
    """
    output_path = scratch_path(spark, "reports")
    with scratch_scope():
        root = stage_log_files(spark, sf_dir)
        input_paths = [
            f"{root}/{escape_glob(name)}" for name in files.children(spark, root)
        ] or [root]
        if files.has_glob_match(spark, f"{root}/*/*.gz"):
            input_paths.append(f"{root}/*/*.gz")
        reports.both_reports(
            spark, input_paths, f"{output_path}/{SUBSCRIBER}", f"{output_path}/{DAY}"
        )
    subscriber_counts, daily_counts = (
        read_counts(spark, [f"{output_path}/{kind}"]).select(
            lit(kind).alias("kind"), "*"
        )
        for kind in KINDS
    )
    return subscriber_counts.union(daily_counts)


def report_resort(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rewrite archived text reports in rank order, skipping reports with malformed lines."""
    output_path = scratch_path(spark, "ranked-archive")
    with scratch_scope():
        reports.resort_archive(spark, stage_report_archive(spark, sf_dir), output_path)
    return read_ranked(spark, f"{output_path}/reports", archive=True)


REPORT_RESORT_SQL = f"""
WITH {REPORT_COUNTS_CTE}
SELECT run_id, kind, key, cnt,
    row_number() OVER (PARTITION BY run_id, kind ORDER BY cnt DESC, key) AS position
FROM sound
"""


def full_run_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run both reports, the load and the export, then reconcile line counts per subscriber."""
    output_path = scratch_path(spark, "full-run")
    with scratch_scope():
        full_run.run_all(spark, [stage_log_text(spark, sf_dir)], output_path)
    return full_run.read_reconciliation(spark, output_path)


FULL_RUN_RECONCILIATION_SQL = f"""
WITH {RECORDS_CTE}
SELECT subscriber_key AS key, count(*) AS reported,
    count(*) FILTER (reason = 'too_few_fields') AS too_few_fields,
    count(*) FILTER (reason = 'bad_time') AS bad_time,
    count(ts_ms) - count(DISTINCT ts_ms) AS collapsed,
    greatest(count(DISTINCT ts_ms) - 100, 0) AS beyond_cap,
    least(count(DISTINCT ts_ms), 100) AS listed
FROM records GROUP BY subscriber_key
"""


def report_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit stored reports for malformed lines, duplicate keys, sort order and unequal totals."""
    return audit_reports(read_table(spark, sf_dir, "report_lines"))


REPORT_AUDIT_SQL = f"""
WITH {REPORT_COUNTS_CTE},
marked AS (
    SELECT *, count(cnt) OVER (PARTITION BY run_id, kind, key) > 1 AS is_repeated,
        cnt > lag(cnt IGNORE NULLS) OVER (PARTITION BY run_id, kind ORDER BY line_id) AS rises
    FROM counts
), audited AS (
    SELECT run_id, kind, count(*) AS lines, count(*) - count(cnt) AS bad_lines,
        count(DISTINCT key) FILTER (is_repeated) AS repeated_keys, coalesce(sum(cnt), 0) AS total,
        count(*) FILTER (rises) = 0 AS is_ranked
    FROM marked GROUP BY run_id, kind
)
SELECT this.* REPLACE (TRY_CAST(this.total AS BIGINT) AS total),
    this.total = other.total AS totals_agree
FROM audited this LEFT JOIN audited other ON this.run_id = other.run_id AND this.kind <> other.kind
"""


def report_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge the log's counts with all valid earlier reports and rank the cumulative totals."""
    output_path = scratch_path(spark, "cumulative")
    cumulative.merge_reports(
        read_table(spark, sf_dir, "report_lines"),
        read_table(spark, sf_dir, "log_lines"),
        log_name=table_path(sf_dir, "log_lines"),
        totals=f"{output_path}/totals",
        out=f"{output_path}/reports",
    )
    return with_rank(
        cumulative.read_totals(spark, f"{output_path}/totals"), within=["kind"]
    )


REPORT_MERGE_SQL = f"""
WITH {REPORT_COUNTS_CTE}, {RECORDS_CTE},
amounts AS (
    SELECT kind, key, cnt AS earlier, 0 AS new FROM sound
    UNION ALL SELECT 'subscriber', subscriber_key, 0, 1 FROM records
    UNION ALL SELECT 'day', day_key, 0, 1 FROM records
)
SELECT kind, key, sum(earlier)::BIGINT AS earlier_cnt, sum(new)::BIGINT AS new_cnt,
    earlier_cnt + new_cnt AS cnt, rank() OVER (PARTITION BY kind ORDER BY cnt DESC) AS cnt_rank
FROM amounts GROUP BY kind, key
"""


def report_rank_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare subscriber ranks week over week, including new and dropped subscribers."""
    return compute_rank_changes(read_table(spark, sf_dir, "report_lines"))


REPORT_RANK_CHANGES_SQL = f"""
WITH {REPORT_COUNTS_CTE},
weekly AS (
    SELECT week_start, key, sum(sound.cnt)::BIGINT AS cnt,
        rank() OVER (PARTITION BY week_start ORDER BY sum(sound.cnt) DESC) AS cnt_rank
    FROM sound WHERE kind = 'subscriber' GROUP BY week_start, key
), previous AS (
    SELECT week_start + 7 AS week_start, key, cnt AS previous_cnt, cnt_rank AS previous_rank
    FROM weekly
)
SELECT * FROM weekly FULL JOIN previous USING (week_start, key)
WHERE week_start IN (SELECT week_start FROM weekly)
"""


def daily_report_restatements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update a stored daily report incrementally and return count changes per batch and day."""
    report_path = scratch_path(spark, "daily-editions")
    cumulative.restate_daily_report(read_table(spark, sf_dir, "log_lines"), report_path)
    return cumulative.read_restatements(spark, report_path)


DAILY_REPORT_RESTATEMENTS_SQL = f"""
WITH {RECORDS_CTE}
SELECT batch_id, day_key, count(*) AS added,
    (sum(count(*)) OVER (PARTITION BY day_key ORDER BY batch_id))::BIGINT - added AS cnt_before,
    cnt_before + added AS cnt_after, cnt_before > 0 AS restated
FROM records GROUP BY batch_id, day_key
"""


def history_replay_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Restore log text from the history, and rebuild the daily report from it."""
    output_path = scratch_path(spark, "replayed-report")
    with scratch_scope():
        restored_log_path = scratch_path(spark, "restored-log")
        restore_log(spark, table_path(sf_dir, "history_cells"), restored_log_path)
        reports.daily_report(spark, [restored_log_path], output_path)
    return with_rank(read_counts(spark, [output_path]))


HISTORY_REPLAY_REPORT_SQL = f"""
WITH {VISIBLE_CELLS_CTE},
restored AS (SELECT value AS line FROM visible WHERE family = 'f' AND qualifier = 'q'),
{build_records_cte("restored")}
SELECT day_key AS key, count(*) AS cnt, rank() OVER (ORDER BY count(*) DESC) AS cnt_rank
FROM records GROUP BY day_key
"""
