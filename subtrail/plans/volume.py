"""Queries that break down log volume and detect gaps and anomalies."""

from pyspark.sql import DataFrame, SparkSession

from subtrail.analytics import volume
from subtrail.plans.common_sql import EVENTS_CTE, RECORDS_CTE
from subtrail.sources.dataset import read_table


def subscriber_day_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count lines by subscriber and day, with subtotals for each dimension and a grand total."""
    return volume.rollup_counts(read_table(spark, sf_dir, "log_lines"))


SUBSCRIBER_DAY_ROLLUP_SQL = f"""
WITH {RECORDS_CTE}
SELECT ['pair', 'subscriber', 'day', 'total'][grouping(subscriber_key, records.day_key) + 1]
        AS level,
    coalesce(subscriber_key, '*') AS subscriber, coalesce(records.day_key, '*') AS day_key,
    count(*) AS cnt
FROM records GROUP BY CUBE (subscriber_key, records.day_key)
"""


def daily_top_subscribers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each day's top ten subscribers by line count, with their share of the daily total."""
    return volume.top_subscribers_per_day(read_table(spark, sf_dir, "log_lines"))


DAILY_TOP_SUBSCRIBERS_SQL = f"""
WITH {RECORDS_CTE},
pairs AS (SELECT day_key, subscriber_key AS subscriber, count(*) AS cnt FROM records GROUP BY ALL)
SELECT day_key,
    row_number() OVER (PARTITION BY day_key ORDER BY cnt DESC, subscriber)::INT AS place,
    subscriber, cnt, cnt / sum(cnt) OVER (PARTITION BY day_key) AS day_share
FROM pairs QUALIFY place <= 10
"""


def subscriber_count_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a histogram of lines per subscriber, with the top subscribers' cumulative share."""
    return volume.compute_count_distribution(read_table(spark, sf_dir, "log_lines"))


SUBSCRIBER_COUNT_DISTRIBUTION_SQL = f"""
WITH {RECORDS_CTE},
counts AS (SELECT count(*) AS cnt FROM records GROUP BY subscriber_key)
SELECT DISTINCT cnt, count(*) OVER (PARTITION BY cnt) AS subscribers,
    count(*) OVER (ORDER BY cnt DESC) AS subscribers_at_least,
    sum(cnt) OVER (ORDER BY cnt DESC) / sum(cnt) OVER () AS line_share_at_least
FROM counts
"""


def subscriber_report_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank subscribers by deduplicated line count and include the raw count."""
    return volume.count_deduplicated_lines(read_table(spark, sf_dir, "log_lines"))


SUBSCRIBER_REPORT_WITHOUT_REPEATS_SQL = f"""
WITH {RECORDS_CTE},
spread AS (SELECT *, count(DISTINCT file_path) OVER (PARTITION BY line) AS files FROM records)
SELECT subscriber_key AS key, count(*) AS cnt, count(DISTINCT line) AS distinct_cnt,
    count(DISTINCT line) FILTER (files > 1) AS cross_file,
    rank() OVER (ORDER BY distinct_cnt DESC) AS distinct_rank
FROM spread GROUP BY subscriber_key
"""


def log_silences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find gaps of over 30 minutes between events, which indicate outages or missing files."""
    return volume.find_activity_gaps(read_table(spark, sf_dir, "log_lines"))


LOG_SILENCES_SQL = f"""
WITH {EVENTS_CTE}
SELECT lag(ts_ms) OVER (ORDER BY ts_ms) AS from_ms, ts_ms AS until_ms,
    (until_ms - from_ms) // 1000 AS silent_seconds
FROM events QUALIFY silent_seconds > 1800
"""


def daily_volume_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag dates whose volume is far above or below the median of the preceding two weeks."""
    return volume.detect_volume_anomalies(read_table(spark, sf_dir, "log_lines"))


DAILY_VOLUME_ANOMALIES_SQL = f"""
WITH {EVENTS_CTE},
counts AS (SELECT event_date AS day, count(*) AS lines FROM events GROUP BY ALL),
dates AS (SELECT DISTINCT day + unnest(range(15))::INT AS event_date FROM counts),
looks AS (SELECT event_date, unnest(range(15))::INT AS age FROM dates)
SELECT event_date, max(coalesce(lines, 0)) FILTER (age = 0) AS cnt,
    median(coalesce(lines, 0)) FILTER (age > 0) AS baseline,
    CASE WHEN baseline = 0 THEN 'no_baseline' WHEN cnt > 1.5 * baseline THEN 'high'
        WHEN cnt < 0.5 * baseline THEN 'low' ELSE 'normal' END AS flag
FROM looks LEFT JOIN counts ON day = event_date - age
GROUP BY event_date HAVING cnt > 0 OR baseline > 0
"""
