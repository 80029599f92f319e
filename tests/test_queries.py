"""Test catalog queries against equivalent SQL, or plain Python where SQL cannot decompress the input."""

from collections import Counter, defaultdict

import pytest

from subtrail.plans.catalog import QUERIES, get_equivalent_sql
from subtrail.plans.loads import RAW_FILES_ZONE
from tests import plain
from tests.helpers import assert_matches_sql, assert_rows

WITH_SQL = [name for name in QUERIES if get_equivalent_sql(name)]


@pytest.fixture(params=["small_dataset", "odd_dataset"])
def dataset(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_sql(spark, small_dataset, name):
    assert_matches_sql(
        QUERIES[name](spark, small_dataset), small_dataset, get_equivalent_sql(name)
    )


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_sql_on_edge_cases_with_large_input_settings(
    spark, odd_dataset, as_if_large, name
):
    assert_matches_sql(
        QUERIES[name](spark, odd_dataset), odd_dataset, get_equivalent_sql(name)
    )


def test_log_file_scan(spark, dataset):
    assert_rows(QUERIES["log_file_scan"](spark, dataset), plain.read_raw_lines(dataset))


def test_raw_files_to_reports_counts_files_once_per_matching_input(spark, dataset):
    counts = Counter()
    for path, line in plain.read_raw_lines(dataset):
        match_count = 2 if path.count("/") == 1 and path.endswith(".gz") else 1
        if line:
            counts["subscriber", plain.subscriber_key(line)] += match_count
            counts["day", plain.day_key(line)] += match_count
    expected = [(*key, count) for key, count in counts.items()]
    assert_rows(QUERIES["raw_files_to_reports"](spark, dataset), expected)


def test_raw_files_to_listing(spark, dataset):
    versions_by_key = defaultdict(dict)
    for line in sorted(line for _, line in plain.read_raw_lines(dataset)):
        if (wall_ms := plain.event_ms(line)) is not None:
            formatted_time = f"{plain.wall_clock(wall_ms):%Y/%m/%d %H:%M:%S}"
            ts_ms = plain.local_to_epoch_ms(wall_ms, RAW_FILES_ZONE)
            versions_by_key[plain.subscriber_key(line)][ts_ms] = (formatted_time, line)
    expected = [
        (key, ts_ms, *versions[ts_ms])
        for key, versions in versions_by_key.items()
        for ts_ms in sorted(versions)[-100:]
    ]
    assert_rows(QUERIES["raw_files_to_listing"](spark, dataset), expected)


def test_stream_daily_report(spark, dataset):
    counts = Counter(
        plain.day_key(line) for _, line in plain.read_raw_lines(dataset) if line
    )
    assert_rows(QUERIES["stream_daily_report"](spark, dataset), counts.items())
