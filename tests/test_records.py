"""Test parsing of fields, keys and event times from log lines. Malformed lines are synthetic."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from subtrail.functions.fields import day_key, subscriber_key
from subtrail.functions.times import format_wall_clock, instant_ms, ms_to_wall_clock
from subtrail.operators.counts import (
    count_by_day,
    count_by_kind,
    count_by_subscriber,
    rank_counts,
)
from subtrail.operators.records import (
    drop_empty,
    parse_lines,
    to_cells,
    to_events,
    to_records,
)
from subtrail.operators.versions import with_version_time
from tests import plain
from tests.helpers import assert_rows, make_df, make_lines_df, collect_rows

ERROR_KEY = "Error_Record"

# (line, field count, subscriber key, day key, rejection reason)
RAGGED_LINE_CASES = [
    ("1\tA\t2016-08-19 22:51:32.0\tx", 4, "A", "2016-08-19", None),
    ("2\tA\t2016-08-20 01:00:00\t\t", 3, "A", "2016-08-20", None),
    ("\tB\t2016-08-19 10:00:00", 3, "B", "2016-08-19", None),
    (" ", 1, ERROR_KEY, ERROR_KEY, "too_few_fields"),
    ("\t\t", 0, ERROR_KEY, ERROR_KEY, "too_few_fields"),
    ("7\t", 1, ERROR_KEY, ERROR_KEY, "too_few_fields"),
    ("8\tB", 2, "B", ERROR_KEY, "too_few_fields"),
    ("9\tB\t\t", 2, "B", ERROR_KEY, "too_few_fields"),
    ("10\t\t2016-08-19 10:00:00", 3, "", "2016-08-19", None),
    ("11\tA\t\tx", 4, "A", "", "bad_time"),
    ("12\tA\t  ", 3, "A", ERROR_KEY, "bad_time"),
    ("13\tA\t 2016-08-19 10:00:00", 3, "A", "", None),
    ("14\ta\taa", 3, "a", "aa", "bad_time"),
    ("15\t A\t2016-08-19", 3, " A", "2016-08-19", "bad_time"),
    ('16\t"Q\t2016-02-30 00:00:00', 3, '"Q', "2016-02-30", None),
    (f"17\t{ERROR_KEY}\t2016-08-19 10:00:00", 3, ERROR_KEY, "2016-08-19", None),
]

TIMESTAMP_CASES = {
    "2016-08-19 22:51:32": "2016-08-19 22:51:32",
    "2016-08-19 22:51:32.987": "2016-08-19 22:51:32",
    "2016-08-19 22:51:32+08:00": "2016-08-19 22:51:32",
    " 2016-08-19  22:51:32": "2016-08-19 22:51:32",
    "2016- 8- 9 2: 5: 3": "2016-08-09 02:05:03",
    "2016-08-19 22:51:003": "2016-08-19 22:51:03",
    "2016-02-30 00:00:00": "2016-03-01 00:00:00",
    "2016-13-01 00:00:00": "2017-01-01 00:00:00",
    "2016-00-00 00:00:00": "2015-11-30 00:00:00",
    "2016-08-19 24:00:00": "2016-08-20 00:00:00",
    "2016-08-19 23:59:60": "2016-08-20 00:00:00",
    "2016-03-13 02:30:00": "2016-03-13 02:30:00",
    "1582-10-10 00:00:00": "1582-10-10 00:00:00",
    "9999-12-32 00:00:00": "10000-01-01 00:00:00",
    "2016-08-19": None,
    "2016-08-19 22:51": None,
    "2016-08-19T22:51:32": None,
    "2016/08/19 22:51:32": None,
    "2016-08-19 22:51:32000": None,
    "２０１６-08-19 22:51:32": None,
}


def parse_with_keys(spark, lines):
    return parse_lines(make_lines_df(spark, lines)).withColumns(
        {"key": subscriber_key(col("tel")), "day": day_key(col("time_text"))}
    )


def parse_timestamps(spark, time_strings, tz="UTC"):
    return parse_lines(
        make_lines_df(spark, [f"1\tA\t{text}" for text in time_strings]), tz
    )


def test_parses_ragged_lines(spark):
    records_df = parse_with_keys(
        spark, [None, "", *(row[0] for row in RAGGED_LINE_CASES)]
    )
    assert_rows(
        records_df.select("line", "n_fields", "key", "day", "reason"), RAGGED_LINE_CASES
    )


def test_both_reports_count_every_non_empty_line_once(spark):
    records_df = to_records(
        drop_empty(make_lines_df(spark, ["", *(row[0] for row in RAGGED_LINE_CASES)]))
    )
    subscriber_counts = collect_rows(rank_counts(count_by_subscriber(records_df)))
    daily_counts = collect_rows(rank_counts(count_by_day(records_df)))
    assert subscriber_counts[:3] == [("A", 5), (ERROR_KEY, 4), ("B", 3)]
    assert daily_counts[:2] == [(ERROR_KEY, 6), ("2016-08-19", 5)]
    assert (
        sum(count for _, count in subscriber_counts)
        == sum(count for _, count in daily_counts)
        == len(RAGGED_LINE_CASES)
    )
    expected = [("subscriber", *row) for row in subscriber_counts] + [
        ("day", *row) for row in daily_counts
    ]
    assert_rows(count_by_kind(records_df), expected)


def test_field_positions_and_error_key_are_configurable(spark):
    lines_df = make_lines_df(spark, ["A\tx\tx\tmonday 1\tx", "B"])
    records_df = to_records(lines_df, subscriber_field=0, time_field=3)
    assert_rows(count_by_subscriber(records_df), [("A", 1), ("B", 1)])
    assert_rows(count_by_day(records_df, error_key="?"), [("monday", 1), ("?", 1)])


def test_cells_preserve_raw_line(spark):
    line = "2\t A\t1970-01-01 00:00:02.9\t\t"
    cells_df = to_cells(to_events(make_lines_df(spark, [line, "3\tA\tnever", None])))
    assert_rows(cells_df, [(" A", "f", "q", 2000, line)])


def test_timestamps_are_parsed_leniently(spark):
    records_df = parse_timestamps(spark, TIMESTAMP_CASES)
    formatted_df = records_df.select("time_text", format_wall_clock(col("wall_clock")))
    assert dict(collect_rows(formatted_df)) == TIMESTAMP_CASES


@pytest.mark.parametrize(
    ("zone", "days"),
    [
        ("America/New_York", ["2024-03-09", "2024-03-10", "2024-11-02", "2024-11-03"]),
        ("Australia/Lord_Howe", ["2024-04-06", "2024-04-07", "2024-10-06"]),
        ("Asia/Shanghai", ["1988-04-17", "1988-09-11", "2016-08-19"]),
    ],
)
def test_dst_gaps_and_overlaps_resolve_to_standard_time(spark, zone, days):
    time_strings = [
        f"{day} 0:{minute}:0" for day in days for minute in range(0, 24 * 60, 15)
    ]
    expected = [
        (text, plain.local_to_epoch_ms(plain.event_ms(f"\t\t{text}"), zone))
        for text in time_strings
    ]
    assert_rows(
        parse_timestamps(spark, time_strings, zone).select("time_text", "ts_ms"),
        expected,
    )


def test_formatted_timestamps_are_floored_to_seconds(spark):
    expected = {
        -1: "1969/12/31 23:59:59",
        1999: "1970/01/01 00:00:01",
        instant_ms("2016-03-13T02:30"): "2016/03/13 02:30:00",
        instant_ms("2016-03-13T02:30+08:00"): "2016/03/12 18:30:00",
        2**63 - 1: None,
    }
    timestamps_df = make_df(spark, [(ms,) for ms in expected], "ms bigint")
    formatted_col = format_wall_clock(ms_to_wall_clock(col("ms")), "/")
    assert dict(collect_rows(timestamps_df.select("ms", formatted_col))) == expected


NUMBER_PATTERN = r" {0,2}([0-2]?[0-9]|[0-9]{1,5})"
TIMESTAMP_STRATEGY = st.from_regex(
    rf" ?[0-9]{{4}}-{NUMBER_PATTERN}-{NUMBER_PATTERN} {NUMBER_PATTERN}:{NUMBER_PATTERN}:{NUMBER_PATTERN}[.Z 0+]{{0,2}}",
    fullmatch=True,
)
FIELD_STRATEGY = st.text(" \ta1-:é\u2028", max_size=4)
LINE_STRATEGY = st.tuples(
    FIELD_STRATEGY,
    st.just("\tk\t") | FIELD_STRATEGY,
    TIMESTAMP_STRATEGY | FIELD_STRATEGY,
    FIELD_STRATEGY,
).map("".join)


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(lines=st.lists(LINE_STRATEGY.filter(bool), min_size=60, max_size=60))
def test_parsing_matches_python_reference(spark, lines):
    parsers = (plain.subscriber_key, plain.day_key, plain.event_ms)
    expected = [
        (line, len(plain.split_fields(line)), *(parser(line) for parser in parsers))
        for line in lines
    ]
    assert_rows(
        parse_with_keys(spark, lines).select("line", "n_fields", "key", "day", "ts_ms"),
        expected,
    )


def test_listing_preserves_negative_year_of_all_zero_date(spark):
    lines_df = make_lines_df(
        spark, ["1\tA\t0000-00-00 00:00:00.0", "2\tA\t0000-01-01 00:00:00"]
    )
    listing_df = with_version_time(to_cells(to_events(lines_df))).select("version_time")
    assert_rows(listing_df, [("-0001/11/30 00:00:00",), ("0000/01/01 00:00:00",)])
