"""Queries that replay the full log through a streaming job and return its output.

The log arrives in several batches, and the job is stopped and resumed between them.
"""

from pyspark.sql import DataFrame, SparkSession

from subtrail.operators.counts import with_rank
from subtrail.operators.versions import VERSION_KEY, merge_loads
from subtrail.plans.common_sql import EVENTS_CTE, RECORDS_CTE
from subtrail.plans.loads import HISTORY_INCREMENTAL_LOAD_SQL
from subtrail.sources.dataset import stage_history, read_table
from subtrail.sources.history import read_history
from subtrail.sources.scratch import scratch_path
from subtrail.streaming import alerts, counts, distinct, versions
from subtrail.streaming.replay import QueryStarter, replay_files, replay_log


def stream_subscriber_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Update the subscriber report incrementally as lines arrive."""
    output_path = _replay(spark, sf_dir, counts.start_subscriber_counts)
    return with_rank(counts.read_current_counts(spark, output_path))


STREAM_SUBSCRIBER_REPORT_SQL = f"""
WITH {RECORDS_CTE}
SELECT subscriber_key AS key, count(*) AS cnt, rank() OVER (ORDER BY count(*) DESC) AS cnt_rank
FROM records GROUP BY subscriber_key
"""


def stream_daily_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream raw log files from a landing directory and update the daily report incrementally."""
    output_path = scratch_path(spark, "stream")
    replay_files(
        read_table(spark, sf_dir, "log_files"), counts.start_day_counts, output_path
    )
    return counts.read_current_counts(spark, output_path)


def stream_history_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge incoming lines into the existing history and quarantine rejected lines."""
    history_path = stage_history(spark, sf_dir).root
    replay_log(
        read_table(spark, sf_dir, "log_lines"),
        versions.start_history_load,
        history_path,
    )
    return merge_loads(read_history(spark, history_path)).select(*VERSION_KEY, "value")


STREAM_HISTORY_LOAD_SQL = (
    f"SELECT * EXCLUDE (batch_id) FROM ({HISTORY_INCREMENTAL_LOAD_SQL})"
)


def stream_newest_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain the latest 100 records per subscriber as lines arrive out of order."""
    output_path = _replay(spark, sf_dir, versions.start_newest_versions)
    return versions.read_newest_versions(spark, output_path)


STREAM_NEWEST_VERSIONS_SQL = f"""
WITH {EVENTS_CTE}
SELECT subscriber AS row_key,
    row_number() OVER (PARTITION BY subscriber ORDER BY ts_ms DESC)::INT AS version_no,
    ts_ms, first(line ORDER BY batch_id DESC, line DESC) AS value
FROM events GROUP BY subscriber, ts_ms QUALIFY version_no <= 100
"""


def stream_hourly_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count records and subscribers per event hour, counting lines over a day late separately."""
    return distinct.read_hourly_volume(
        spark, _replay(spark, sf_dir, distinct.start_hourly_volume)
    )


STREAM_HOURLY_VOLUME_SQL = f"""
WITH {EVENTS_CTE},
marked AS (
    SELECT *, coalesce(arrived_at > event_time + INTERVAL 24 HOUR, false) AS is_late FROM events
)
SELECT epoch_ms(date_trunc('hour', event_time)) AS hour_ms,
    count(*) FILTER (NOT is_late) AS on_time, count(*) FILTER (is_late) AS late,
    count(DISTINCT subscriber) FILTER (NOT is_late) AS subscribers
FROM marked GROUP BY hour_ms
"""


def stream_drop_resent_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate lines resent by collectors so that each record is emitted exactly once."""
    return distinct.read_cleaned_log(
        spark, _replay(spark, sf_dir, distinct.start_cleaned_log)
    )


STREAM_DROP_RESENT_LINES_SQL = (
    f"WITH {EVENTS_CTE} SELECT DISTINCT line, subscriber, ts_ms FROM events"
)


def stream_silence_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raise an alert when a subscriber is inactive for a week; close it when activity resumes."""
    return alerts.read_silence_alerts(
        spark, _replay(spark, sf_dir, alerts.start_silence_alerts)
    )


STREAM_SILENCE_ALERTS_SQL = f"""
WITH {EVENTS_CTE},
pauses AS (
    SELECT *, lead(event_time) OVER (PARTITION BY subscriber ORDER BY ts_ms) AS resumed FROM events
)
SELECT subscriber, ts_ms AS last_ms, epoch_ms(resumed) AS resumed_ms
FROM pauses
WHERE coalesce(resumed, (SELECT max(arrived_at) FROM log_lines)) > event_time + INTERVAL 168 HOUR
"""


def stream_error_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Monitor the rate of malformed lines over a one-hour sliding window of arrival time."""
    return counts.read_error_rate(
        spark, _replay(spark, sf_dir, counts.start_error_rate)
    )


STREAM_ERROR_RATE_SQL = f"""
WITH {RECORDS_CTE},
windowed AS (
    SELECT reason,
        epoch_ms(time_bucket(INTERVAL 15 MINUTE, arrived_at)) - 900000 * unnest(range(4))
            AS window_ms
    FROM records WHERE arrived_at IS NOT NULL
)
SELECT window_ms, count(*) AS lines,
    count(*) FILTER (reason = 'too_few_fields') AS too_few_fields,
    count(*) FILTER (reason = 'bad_time') AS bad_time, count(reason) / count(*) AS rejected_share
FROM windowed GROUP BY window_ms
"""


def _replay(spark: SparkSession, sf_dir: str, start_query: QueryStarter) -> str:
    output_path = scratch_path(spark, "stream")
    replay_log(read_table(spark, sf_dir, "log_lines"), start_query, output_path)
    return output_path
