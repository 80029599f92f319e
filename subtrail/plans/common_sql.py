"""Common table expressions (CTEs) shared by the queries' SQL equivalents."""


def build_records_cte(lines_table: str, name: str = "records") -> str:
    """Build the CTE ``name``, which parses non-empty lines into fields, keys and event time."""
    return rf"""
{name}_split AS (
    SELECT *, string_split(rtrim(line, chr(9)), chr(9)) AS fields,
        fields[2] AS tel, fields[3] AS time_text,
        regexp_extract(
            time_text,
            '^ *(\d{{4}})- *(\d{{1,4}})- *(\d{{1,4}})'
                || ' +(\d{{1,4}}): *(\d{{1,4}}): *(\d{{1,4}})(?:\D|$)',
            ['y', 'mo', 'd', 'h', 'mi', 's']
        ) AS stamp
    FROM {lines_table} WHERE line <> ''
), {name} AS (
    SELECT *, coalesce(tel, 'Error_Record') AS subscriber_key,
        CASE WHEN time_text IS NULL OR regexp_full_match(time_text, ' +') THEN 'Error_Record'
            ELSE split_part(time_text, ' ', 1) END AS day_key,
        make_timestamp(TRY_CAST(stamp.y AS INT), 1, 1, 0, 0, 0)
            + to_months(TRY_CAST(stamp.mo AS INT) - 1) + to_days(TRY_CAST(stamp.d AS INT) - 1)
            + to_hours(TRY_CAST(stamp.h AS INT)) + to_minutes(TRY_CAST(stamp.mi AS INT))
            + to_seconds(TRY_CAST(stamp.s AS INT)) AS event_time,
        epoch_ms(event_time) AS ts_ms, event_time::DATE AS event_date,
        CASE WHEN time_text IS NULL THEN 'too_few_fields'
            WHEN event_time IS NULL THEN 'bad_time' END AS reason
    FROM {name}_split
)"""


def build_visible_cells_cte(cells_table: str, name: str = "visible") -> str:
    """Build the CTE ``name``, which selects the visible cell of each version in ``cells_table``."""
    return f"""
{name} AS (
    SELECT * FROM {cells_table}
    QUALIFY row_number() OVER (
        PARTITION BY row_key, family, qualifier, ts_ms ORDER BY load_id DESC, value DESC
    ) = 1
)"""


RECORDS_CTE = build_records_cte("log_lines")

EVENTS_CTE = f"""{RECORDS_CTE},
events AS (SELECT *, tel AS subscriber FROM records WHERE reason IS NULL)"""

VISIBLE_CELLS_CTE = build_visible_cells_cte("history_cells")

NUMBERED_VERSIONS_CTE = f"""{VISIBLE_CELLS_CTE},
numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY row_key, family, qualifier ORDER BY ts_ms DESC
    )::INT AS version_no
    FROM visible
)"""

REPORT_COUNTS_CTE = """
counts AS (
    SELECT *, split_part(line, chr(9), 1) AS key, split_part(line, chr(9), 2) AS count_text,
        CASE WHEN regexp_full_match(count_text, '[+-]?[0-9]+')
            THEN TRY_CAST(count_text AS BIGINT) END AS cnt
    FROM report_lines
), sound AS (
    SELECT * FROM counts QUALIFY bool_and(cnt IS NOT NULL) OVER (PARTITION BY run_id, kind)
)"""
