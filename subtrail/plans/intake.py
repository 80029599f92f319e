"""Queries that read, parse, validate and repair the raw log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, instr, substr

from subtrail.analytics import quality
from subtrail.functions.times import format_wall_clock, wall_clock_to_ms
from subtrail.jobs import intake, numbering
from subtrail.operators.records import parse_lines, to_events
from subtrail.plans.common_sql import EVENTS_CTE, RECORDS_CTE, build_records_cte
from subtrail.sources.dataset import stage_log_files, read_table
from subtrail.sources.scratch import scratch_path
from subtrail.sources.text import read_lines

FEED_ZONE = "America/New_York"


def log_file_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recursively read raw log files, some compressed, as decoded lines with relative paths."""
    lines = read_lines(spark, [stage_log_files(spark, sf_dir)], with_path=True)
    relative_path = substr("file_path", instr("file_path", "/") + 1)
    return lines.withColumn("file_path", relative_path)


def log_records_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the ragged log into a typed table partitioned by event date, and read it back."""
    output_path = scratch_path(spark, "records")
    intake.write_records_table(read_table(spark, sf_dir, "log_lines"), output_path)
    return intake.read_records_table(spark, output_path)


LOG_RECORDS_TABLE_SQL = f"""
WITH {RECORDS_CTE}
SELECT line_id, (CASE WHEN fields = [''] THEN 0 ELSE len(fields) END)::INT AS n_fields,
    tel, time_text, fields[4:] AS extra, day_key, ts_ms, event_date
FROM records
"""


def event_times_in_zone(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Normalise each line's timestamp, interpreting it both in UTC and in a time zone with DST."""
    wall_clock = col("wall_clock")
    return parse_lines(read_table(spark, sf_dir, "log_lines")).select(
        "line_id",
        format_wall_clock(wall_clock).alias("wall_clock"),
        col("ts_ms").alias("utc_ms"),
        wall_clock_to_ms(wall_clock, FEED_ZONE).alias("zone_ms"),
    )


EVENT_TIMES_IN_ZONE_SQL = f"""
WITH {RECORDS_CTE}
SELECT line_id, strftime(event_time, '%Y-%m-%d %H:%M:%S') AS wall_clock, ts_ms AS utc_ms,
    epoch_ms(event_time AT TIME ZONE '{FEED_ZONE}') AS zone_ms
FROM records
"""


def rejected_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate the log and return the quarantined lines with their rejection reasons."""
    output_path = scratch_path(spark, "validated")
    intake.validate_lines(read_table(spark, sf_dir, "log_lines"), output_path)
    return intake.read_quarantine(spark, output_path)


REJECTED_LINES_SQL = f"""
WITH {RECORDS_CTE}
SELECT line_id, file_path, reason, line FROM records WHERE reason IS NOT NULL
"""


def rejected_line_recovery(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repair rejected lines with incorrect delimiters and flag those that add a new version."""
    output_path = scratch_path(spark, "recovery")
    intake.recover_lines(read_table(spark, sf_dir, "log_lines"), output_path)
    return intake.read_recovered(spark, output_path)


REJECTED_LINE_RECOVERY_SQL = f"""
WITH {EVENTS_CTE},
pieces AS (
    SELECT line_id, string_split(line, if(contains(line, chr(9)), chr(9), ',')) AS piece
    FROM records WHERE reason IS NOT NULL
), attempts AS (
    SELECT line_id,
        array_to_string(piece[:2] || [translate(piece[3], '/T', '- ')] || piece[4:], chr(9)) AS line
    FROM pieces WHERE len(piece) >= 3
), {build_records_cte("attempts", "repaired")}
SELECT line_id, line AS repaired_line, tel AS subscriber, ts_ms,
    NOT EXISTS (FROM events e WHERE e.tel = repaired.tel AND e.ts_ms = repaired.ts_ms) AS is_new
FROM repaired WHERE reason IS NULL
"""


def version_collisions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find records overwritten on load by another with the same subscriber and timestamp."""
    return quality.find_overwritten_versions(read_table(spark, sf_dir, "log_lines"))


VERSION_COLLISIONS_SQL = f"""
WITH {EVENTS_CTE}
SELECT line AS lost_line, subscriber, ts_ms, count(*) AS copies,
    max(line) OVER (PARTITION BY subscriber, ts_ms) AS kept_line
FROM events GROUP BY line, subscriber, ts_ms QUALIFY line <> kept_line
"""


def input_file_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report blank lines, missing fields, invalid timestamps and date mismatches per input file."""
    return quality.compute_file_quality(read_table(spark, sf_dir, "log_lines"))


INPUT_FILE_QUALITY_SQL = f"""
WITH {RECORDS_CTE}
SELECT log_lines.file_path, count(*) AS lines, count(*) - count(records.line) AS blank,
    count(*) FILTER (reason = 'too_few_fields') AS too_few_fields,
    count(*) FILTER (reason = 'bad_time') AS bad_time, count(ts_ms) AS loadable,
    count(*) FILTER (day_key <> strftime(event_date, '%Y-%m-%d')) AS misdated,
    count(reason) / nullif(count(records.line), 0) AS rejected_share
FROM log_lines LEFT JOIN records USING (line_id) GROUP BY log_lines.file_path
"""


def time_format_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile timestamp formats, counting the values that parse and those that roll over."""
    return quality.profile_time_formats(read_table(spark, sf_dir, "log_lines"))


TIME_FORMAT_PROFILE_SQL = f"""
WITH {RECORDS_CTE}
SELECT regexp_replace(regexp_replace(time_text, '[0-9]', '9', 'g'), '[A-Za-z]', 'a', 'g') AS shape,
    count(*) AS lines, count(ts_ms) AS loadable,
    count(ts_ms) FILTER (
        TRY_CAST([stamp.y, stamp.mo, stamp.d, stamp.h, stamp.mi, stamp.s] AS BIGINT[]) <> [
            year(event_time), month(event_time), day(event_time),
            hour(event_time), minute(event_time), second(event_time)
        ]
    ) AS rolled_over,
    min(time_text) AS example
FROM records WHERE time_text IS NOT NULL GROUP BY shape
"""


def subscriber_key_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find subscriber keys that differ only in case, padding or quotes."""
    return quality.find_key_variants(read_table(spark, sf_dir, "log_lines"))


SUBSCRIBER_KEY_VARIANTS_SQL = f"""
WITH {RECORDS_CTE},
spellings AS (
    SELECT tel AS key,
        translate(trim(tel, ' "'), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            AS normal_key,
        count(*) AS cnt
    FROM records WHERE tel IS NOT NULL GROUP BY tel
)
SELECT *, (sum(cnt) OVER (PARTITION BY normal_key))::BIGINT AS group_cnt,
    row_number() OVER (PARTITION BY normal_key ORDER BY cnt DESC, key) = 1 AS is_main
FROM spellings QUALIFY count(*) OVER (PARTITION BY normal_key) > 1
"""


def overlapping_file_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group input files into connected components linked by duplicate records."""
    return quality.group_overlapping_files(read_table(spark, sf_dir, "log_lines"))


OVERLAPPING_FILE_GROUPS_SQL = f"""
WITH RECURSIVE {EVENTS_CTE},
held AS (SELECT DISTINCT line, file_path FROM events),
links AS (SELECT DISTINCT a.file_path, b.file_path AS peer FROM held a JOIN held b USING (line)),
reach AS (
    SELECT file_path, file_path AS reached FROM log_lines
    UNION SELECT reach.file_path, peer FROM reach JOIN links ON reached = links.file_path
), members AS (
    SELECT file_path, min(reached) AS group_path FROM reach GROUP BY file_path
), sizes AS (
    SELECT group_path, count(DISTINCT file_path) AS group_files,
        count(DISTINCT line) AS group_records
    FROM members LEFT JOIN held USING (file_path) GROUP BY group_path
)
SELECT file_path, group_path, group_files, group_records FROM members JOIN sizes USING (group_path)
"""


def subscriber_numbering(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace each line's subscriber key with a stable surrogate key, assigned in batch order."""
    lines = read_table(spark, sf_dir, "log_lines")
    registry_path = scratch_path(spark, "register")
    numbering.number_subscribers(
        lines, registry_path, scratch_path(spark, "numbered-log")
    )
    numbered_events = numbering.with_subscriber_numbers(
        to_events(lines), numbering.read_registry(spark, registry_path)
    )
    return numbered_events.select("line_id", "subscriber_no", "numbered_line")


SUBSCRIBER_NUMBERING_SQL = rf"""
WITH {EVENTS_CTE},
register AS (
    SELECT subscriber, row_number() OVER (ORDER BY min((batch_id, line_id))) AS subscriber_no
    FROM events GROUP BY subscriber
)
SELECT line_id, subscriber_no,
    array_to_string([fields[1], subscriber_no::VARCHAR] || string_split(line, chr(9))[3:], chr(9))
        AS numbered_line
FROM events JOIN register USING (subscriber)
"""
