"""Edge-case tests for each query, with expected results calculated by hand rather than by SQL.

All log lines are synthetic, including the malformed ones.
"""

from datetime import date

import pytest

from subtrail.plans.catalog import QUERIES
from tests.helpers import assert_rows, write_dataset
from tests.plain import DAY_MS, HOUR_MS, wall_clock

ERROR_KEY = "Error_Record"
SECOND_MS = 1000


def line(key, ms, number=1):
    return f"{number}\t{key}\t{wall_clock(ms):%Y-%m-%d %H:%M:%S}"


def make_cell(key, ms, value="v", load_id=1):
    return key, "f", "q", ms, value, load_id


def day(number):
    return wall_clock(number * DAY_MS).date()


@pytest.fixture
def run(spark, tmp_path):
    """Return a query runner that takes log lines or ``(file, line)`` pairs, plus other tables."""

    def run_query(name, log=(), **tables):
        file_lines = (
            entry if isinstance(entry, tuple) else ("a", entry) for entry in log
        )
        rows = [
            (line_id, 1, file, None, text)
            for line_id, (file, text) in enumerate(file_lines)
        ]
        return QUERIES[name](spark, write_dataset(tmp_path, log_lines=rows, **tables))

    return run_query


def test_gap_of_exactly_30_minutes_does_not_end_session(run):
    log = [line("A", second * SECOND_MS) for second in (3601, 0, 1800, 1800, -1800)]
    expected = [("A", 1, -1_800_000, 1_800_000, 4), ("A", 2, 3_601_000, 3_601_000, 1)]
    assert_rows(run("subscriber_sessions", log), expected)


def test_peak_hour_window_spans_midnight_and_is_end_exclusive(run):
    start = DAY_MS - HOUR_MS // 2
    times = [0, 0, start, DAY_MS, start + HOUR_MS - SECOND_MS, start + HOUR_MS]
    assert_rows(
        run("subscriber_peak_hour", [line("A", ms) for ms in times]),
        [("A", start, 3, 6)],
    )


def test_rolling_windows_cover_7_and_28_days(run):
    log = [
        line("", 0),
        line("", 0),
        *(line("B", offset * DAY_MS) for offset in (6, 7, 27, 28)),
    ]
    expected = [
        (day(0), 2, 1, 1, 1, 1),
        (day(6), 1, 1, 1, 2, 2),
        (day(7), 1, 1, 0, 1, 2),
        (day(27), 1, 1, 0, 1, 2),
        (day(28), 1, 1, 0, 1, 1),
    ]
    assert_rows(run("daily_active_subscribers", log), expected)


def test_cohort_weeks_start_on_monday(run):
    cells = [
        make_cell("A", 4 * DAY_MS - 1),
        make_cell("B", 0),
        ("C", "m", "q", 0, "v", 1),
    ]
    log = [line("A", 4 * DAY_MS), line("C", 4 * DAY_MS), line("B", 0)]
    expected = [
        (day(-3), 0, 2, 2, 1.0),
        (day(-3), 1, 1, 2, 0.5),
        (day(4), 0, 1, 1, 1.0),
    ]
    assert_rows(run("weekly_cohort_retention", log, history_cells=cells), expected)


def test_median_gap_averages_middle_two_values_for_even_count(run):
    cells = [make_cell("A", ms) for ms in (-1, 0, 0, 3, 9, 2 * DAY_MS)] + [
        make_cell("B", 5)
    ]
    expected = [
        ("A", 5, -1, 2 * DAY_MS, 3, 2, 4.5, 2 * DAY_MS - 9),
        ("B", 1, 5, 5, 1, 1, None, None),
    ]
    assert_rows(run("subscriber_activity_profile", history_cells=cells), expected)


def test_rollup_distinguishes_asterisk_key_from_subtotals(run):
    expected = [
        ("pair", "*", "mon", 2),
        ("pair", ERROR_KEY, ERROR_KEY, 1),
        ("subscriber", "*", "*", 2),
        ("subscriber", ERROR_KEY, "*", 1),
        ("day", "*", "mon", 2),
        ("day", "*", ERROR_KEY, 1),
        ("total", "*", "*", 3),
    ]
    assert_rows(
        run("subscriber_day_rollup", ["1\t*\tmon", "2\t*\tmon x", "3\t\t", ""]),
        expected,
    )


def test_top_ten_breaks_ties_by_ascending_key(run):
    log = [f"1\t{key}\tmon" for key in "zzzzzzJIHGFEDCBA"]
    tied = [
        ("mon", rank, key, 1, 1 / 16) for rank, key in enumerate("ABCDEFGHI", start=2)
    ]
    assert_rows(run("daily_top_subscribers", log), [("mon", 1, "z", 6, 0.375), *tied])


def test_cumulative_share_is_ordered_by_descending_count(run):
    log = [f"1\t{key}" for key in "AAAABBCD"]
    expected = [(4, 1, 1, 0.5), (2, 1, 2, 0.75), (1, 2, 4, 1.0)]
    assert_rows(run("subscriber_count_distribution", log), expected)


def test_deduplication_treats_line_with_trailing_tab_as_distinct(run):
    log = ["1\tA", ("b", "1\tA"), "1\tA\t", "1\tB", "1\tB", "1\tC", "2\tC"]
    expected = [("A", 3, 2, 1, 1), ("C", 2, 2, 0, 1), ("B", 2, 1, 0, 3)]
    assert_rows(run("subscriber_report_without_repeats", log), expected)


def test_reports_only_log_gaps_longer_than_30_minutes(run):
    log = [
        line(key, second * SECOND_MS) for key, second in zip("ABC", (-1800, 0, 1801))
    ]
    assert_rows(run("log_silences", log), [(0, 1_801_000, 1801)])


def test_anomaly_baseline_is_14_day_median(run):
    counts = [4] * 7 + [3, 1, 6]
    log = [
        line("A", offset * DAY_MS)
        for offset, count in enumerate(counts)
        for _ in range(count)
    ]
    expected = [
        *((day(offset), 4, 0.0, "no_baseline") for offset in range(7)),
        (day(7), 3, 2.0, "normal"),
        (day(8), 1, 3.5, "low"),
        (day(9), 6, 3.5, "high"),
        *((day(offset), 0, 4.0, "low") for offset in range(10, 15)),
        (day(15), 0, 3.5, "low"),
        (day(16), 0, 2.0, "low"),
        (day(17), 0, 0.5, "low"),
    ]
    assert_rows(run("daily_volume_anomalies", log), expected)


def test_duplicates_of_retained_line_are_not_collisions(run):
    dropped_line = line("A", 0, number=10)
    retained_line = line("A", 0, number=9)
    log = [dropped_line, dropped_line, retained_line, retained_line, line("B", 0)]
    assert_rows(
        run("version_collisions", log), [(dropped_line, "A", 0, 2, retained_line)]
    )


def test_reports_quality_metrics_per_input_file(run):
    log = [
        None,
        " ",
        "1\tA\tnever",
        line("A", 0),
        "1\tA\t1970-01-01 24:00:00",
        ("b", ""),
    ]
    expected = [("a", 5, 1, 1, 1, 2, 1, 0.5), ("b", 1, 1, 0, 0, 0, 0, None)]
    assert_rows(run("input_file_quality", log), expected)


def test_profiles_timestamp_formats(run):
    log = [
        "1\tA\t2024-2-29 1:1:1",
        "1\tA\t2023-2-29 1:1:1",
        "1\tA\té5x",
        "1\tA\t\tx",
        "1\tA",
    ]
    expected = [
        ("9999-9-99 9:9:9", 2, 2, 1, "2023-2-29 1:1:1"),
        ("é9a", 1, 0, 0, "é5x"),
    ]
    assert_rows(run("time_format_profile", log), [*expected, ("", 1, 0, 0, "")])


def test_key_variants_use_ascii_only_case_folding(run):
    log = [f"1\t{key}" for key in ("ab", "ab", ' "AB"', "AB", "AB", "é", "É")]
    expected = [
        ("ab", "AB", 2, 5, False),
        (' "AB"', "AB", 1, 5, False),
        ("AB", "AB", 2, 5, True),
    ]
    assert_rows(run("subscriber_key_variants", log), expected)


def test_groups_files_transitively_by_shared_records_ignoring_headers(run):
    line_a, line_b = line("A", 0), line("B", 0)
    log = [
        ("c", line_a),
        ("d", line_a),
        ("d", line_b),
        ("b", line_b),
        ("a", "header"),
        ("b", "header"),
    ]
    expected = [("a", "a", 1, 0), *((file, "b", 3, 2) for file in "bcd")]
    assert_rows(run("overlapping_file_groups", log), expected)


def test_current_value_is_selected_by_timestamp_then_load_id(run):
    cells = [
        make_cell("A", 9, "z", 1),
        make_cell("A", 9, "a", 2),
        make_cell("A", 9, "b", 2),
    ]
    result_df = run(
        "history_current_values", history_cells=[*cells, make_cell("A", 1, "y", 3)]
    )
    assert_rows(result_df, [("A", "f", "q", 9, "b", 2, 2)])


def test_versions_are_hidden_only_above_limit_of_100(run):
    cells = [make_cell("A", ms) for ms in range(100)] + [
        make_cell("B", ms) for ms in range(-1, 100)
    ]
    result_df = run(
        "history_column_inventory", history_cells=[*cells, make_cell("A", 0, "é")]
    )
    assert_rows(result_df, [("f", "q", 202, 203, 2, 201, 1, 1, -1, 99)])


def test_superseded_cell_is_reclaimable(run):
    cells = [
        make_cell("A", 1, "éé"),
        make_cell("A", 2),
        make_cell("A", 2),
        make_cell("A", 1, "x", 4),
    ]
    expected = [(1, 3, 1, 6, 5, 1, 2), (4, 1, 1, 1, 0, 1, 1)]
    assert_rows(run("history_load_inventory", history_cells=cells), expected)


def test_change_feed_includes_revert_to_earlier_value(run):
    cells = [
        make_cell("A", 0, value, load_id)
        for value, load_id in zip("aaaba", (1, 2, 4, 4, 7))
    ]
    changes = [
        (1, "insert", None, "a"),
        (4, "replace", "a", "b"),
        (7, "replace", "b", "a"),
    ]
    expected = [(load_id, "A", "f", "q", 0, *change) for load_id, *change in changes]
    assert_rows(run("history_change_feed", history_cells=cells), expected)


def test_audit_reports_first_violation_per_visible_record(run):
    cells = [
        make_cell("A", 0, "replaced"),
        make_cell("A", 0, line("A", 0), 2),
        make_cell("A", 1, ""),
    ]
    cells += [make_cell("A", 2, line("a", 0)), make_cell("A", 3, line("A", SECOND_MS))]
    expected = [
        ("A", 1, "unloadable", None),
        ("A", 2, "wrong_key", 2),
        ("A", 3, "wrong_time", -997),
    ]
    assert_rows(run("history_integrity_audit", history_cells=cells), expected)


def test_only_newer_versions_evict_stored_versions(run):
    cells = [
        make_cell("A", n * SECOND_MS, line("A", n * SECOND_MS)) for n in range(1, 100)
    ]
    log = [line("A", n * SECOND_MS) for n in (0, 1, 100, 101, 102)] + [
        line("A", 2 * SECOND_MS, 0)
    ]
    assert_rows(
        run("history_load_preview", log, history_cells=cells), [("A", 4, 1, 1, 97, 2)]
    )


def test_rollback_reports_only_changes_visible_to_readers(run):
    cells = [make_cell("A", ms, "new", 2) for ms in range(4)]
    cells += [
        make_cell("A", 1, "old"),
        make_cell("A", 2, "new"),
        make_cell("A", 3, "later", 5),
    ]
    expected = [
        ("A", "f", "q", 0, "removed", "new", None),
        ("A", "f", "q", 1, "restored", "new", "old"),
    ]
    assert_rows(run("history_load_rollback", history_cells=cells), expected)


def test_timeline_is_truncated_to_latest_100_versions(run):
    cells = [
        make_cell(key, ms, '"\t\\é')
        for key, start in (("", 1), ("B", 0))
        for ms in range(start, 101)
    ]
    latest_versions = tuple((ms, '"\t\\é') for ms in range(100, 0, -1))
    expected = [("", 100, False, latest_versions), ("B", 101, True, latest_versions)]
    assert_rows(run("history_timelines", history_cells=cells), expected)


def test_key_range_start_is_inclusive(run):
    cells = [
        make_cell("B", 1),
        make_cell("B", 1),
        ("B", "m", "", 1, "é", 1),
        make_cell("Bz", 1),
    ]
    result_df = run(
        "history_recluster", history_cells=cells, history_ranges=[(7, ""), (2, "B")]
    )
    assert_rows(result_df, [(7, 0, 0, 0, None, None, 0), (2, 3, 2, 4, "B", "Bz", 2)])


def test_refile_resolves_collisions_by_latest_load(run):
    existing, newer, older = (line("A", 0, number) for number in (5, 1, 9))
    cells = [
        make_cell("A", 0, existing, 2),
        make_cell("a", 0, newer, 3),
        make_cell("A", HOUR_MS, older, 1),
    ]
    expected = [
        ("A", "f", "q", 0, existing, newer),
        ("a", "f", "q", 0, newer, None),
        ("A", "f", "q", HOUR_MS, older, None),
    ]
    assert_rows(run("history_refile", history_cells=cells), expected)


def test_attribute_periods_are_start_inclusive_and_merge_unchanged_values(run):
    plans = [
        (0, "a", 1),
        (5 * HOUR_MS, "x", 1),
        (5 * HOUR_MS, "a", 2),
        (DAY_MS, "", 1),
        (DAY_MS + 1, "a", 1),
    ]
    cells = [("A", "m", "plan", *plan) for plan in plans] + [
        make_cell("A", ms) for ms in (-1, 0, DAY_MS)
    ]
    result_df = run(
        "history_attribute_periods",
        [line("A", 0), line("A", 6 * HOUR_MS)],
        history_cells=cells,
    )
    periods = [
        (0, DAY_MS, "a", 2),
        (DAY_MS, DAY_MS + 1, "", 1),
        (DAY_MS + 1, None, "a", 0),
    ]
    assert_rows(result_df, [("A", "m", "plan", *period) for period in periods])


def test_ranks_are_compared_with_exactly_one_week_before(run):
    week_1, week_2, week_4 = (
        date(2024, 1, day_of_month) for day_of_month in (1, 8, 22)
    )
    reports = [
        (week_1, ["A\t5", "B\t5", "C\t1"]),
        (week_2, ["C\t2", "D\t3"]),
        (week_2, ["C\t+2"]),
        (week_2, ["A\t9", "B\t1.5"]),
        (week_4, ["C\t1"]),
    ]
    rows = [
        (10 * run_id + index, run_id, "subscriber", week, text)
        for run_id, (week, lines) in enumerate(reports)
        for index, text in enumerate(lines)
    ]
    expected = [
        (week_1, "A", 5, 1, None, None),
        (week_1, "B", 5, 1, None, None),
        (week_1, "C", 1, 3, None, None),
        (week_2, "A", None, None, 5, 1),
        (week_2, "B", None, None, 5, 1),
        (week_2, "C", 4, 1, 1, 3),
        (week_2, "D", 3, 2, None, None),
        (week_4, "C", 1, 1, None, None),
    ]
    assert_rows(run("report_rank_changes", report_lines=rows), expected)
