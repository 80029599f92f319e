"""Queries on subscriber activity over time."""

from pyspark.sql import DataFrame, SparkSession

from subtrail.analytics import activity
from subtrail.plans.common_sql import EVENTS_CTE
from subtrail.sources.dataset import read_events, read_table


def subscriber_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each subscriber's events, splitting on gaps longer than 30 minutes."""
    return activity.sessionize_events(read_events(spark, sf_dir))


SUBSCRIBER_SESSIONS_SQL = f"""
WITH {EVENTS_CTE},
marked AS (
    SELECT subscriber, ts_ms,
        coalesce(ts_ms - lag(ts_ms) OVER (PARTITION BY subscriber ORDER BY ts_ms) > 1800000, true)
            AS opens
    FROM events
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY subscriber ORDER BY ts_ms) AS session_no
    FROM marked
)
SELECT subscriber, session_no, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS events
FROM numbered GROUP BY subscriber, session_no
"""


def subscriber_peak_hour(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find each subscriber's peak 60-minute window to distinguish bursts from sustained use."""
    return activity.find_peak_windows(read_events(spark, sf_dir))


SUBSCRIBER_PEAK_HOUR_SQL = f"""
WITH {EVENTS_CTE},
spans AS (
    SELECT subscriber, ts_ms, count(*) OVER (
        PARTITION BY subscriber ORDER BY ts_ms RANGE BETWEEN CURRENT ROW AND 3599999 FOLLOWING
    ) AS in_span
    FROM events
)
SELECT subscriber, first(ts_ms ORDER BY in_span DESC, ts_ms) AS peak_start_ms,
    max(in_span) AS peak_events, count(*) AS events
FROM spans GROUP BY subscriber
"""


def daily_active_subscribers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count daily active and new subscribers, plus rolling 7-day and 28-day active subscribers."""
    return activity.count_active_subscribers(read_events(spark, sf_dir))


DAILY_ACTIVE_SUBSCRIBERS_SQL = f"""
WITH {EVENTS_CTE},
visits AS (
    SELECT subscriber, event_date AS day, count(*) AS lines,
        event_date = min(event_date) OVER (PARTITION BY subscriber) AS is_first
    FROM events GROUP BY subscriber, event_date
), dates AS (SELECT DISTINCT event_date FROM events)
SELECT event_date, (sum(lines) FILTER (day = event_date))::BIGINT AS events,
    count(*) FILTER (day = event_date) AS active,
    count(*) FILTER (day = event_date AND is_first) AS first_seen,
    count(DISTINCT subscriber) FILTER (day > event_date - 7) AS active_7d,
    count(DISTINCT subscriber) AS active_28d
FROM dates JOIN visits ON day BETWEEN event_date - 27 AND event_date GROUP BY event_date
"""


def weekly_cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute subscriber retention by first-seen week across the history and the log."""
    history_events = activity.extract_events(read_table(spark, sf_dir, "history_cells"))
    return activity.compute_cohort_retention(
        history_events.unionByName(read_events(spark, sf_dir))
    )


WEEKLY_COHORT_RETENTION_SQL = f"""
WITH {EVENTS_CTE},
times AS (
    SELECT subscriber, ts_ms FROM events
    UNION ALL SELECT row_key, ts_ms FROM history_cells WHERE family = 'f' AND qualifier = 'q'
), weeks AS (
    SELECT DISTINCT subscriber, date_trunc('week', epoch_ms(ts_ms))::DATE AS week,
        min(week) OVER (PARTITION BY subscriber) AS cohort_week
    FROM times
), sizes AS (SELECT cohort_week, count(DISTINCT subscriber) AS cohort_size FROM weeks GROUP BY ALL)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, count(*) AS active,
    cohort_size, count(*) / cohort_size AS retention
FROM weeks JOIN sizes USING (cohort_week) GROUP BY cohort_week, week, cohort_size
"""


def subscriber_activity_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise each subscriber's stored history: volume, recency, active days, streaks, gaps."""
    history_events = activity.extract_events(read_table(spark, sf_dir, "history_cells"))
    return activity.build_activity_profiles(history_events).withColumnRenamed(
        "subscriber", "row_key"
    )


SUBSCRIBER_ACTIVITY_PROFILE_SQL = """
WITH times AS (
    SELECT DISTINCT row_key, ts_ms, epoch_ms(ts_ms)::DATE AS day
    FROM history_cells WHERE family = 'f' AND qualifier = 'q'
), marked AS (
    SELECT *, ts_ms - lag(ts_ms) OVER (PARTITION BY row_key ORDER BY ts_ms) AS gap,
        day - dense_rank() OVER (PARTITION BY row_key ORDER BY day)::INT AS streak
    FROM times
), measured AS (
    SELECT *, count(DISTINCT day) OVER (PARTITION BY row_key, streak) AS streak_days FROM marked
)
SELECT row_key, count(*) AS records, min(ts_ms) AS first_ms, max(ts_ms) AS last_ms,
    count(DISTINCT day) AS active_days, max(streak_days) AS longest_streak,
    median(gap) AS median_gap_ms, max(gap) AS longest_gap_ms
FROM measured GROUP BY row_key
"""
