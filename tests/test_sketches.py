"""Test that each sketch estimate is within its documented error bound of the exact result."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, floor, format_string, lit, when

from subtrail.plans import sketches
from subtrail.sketches.distinct import estimate_active, write_daily_sketches
from subtrail.sketches.frequent import find_heavy_hitters
from subtrail.sketches.membership import candidate_loads, write_key_filters
from subtrail.sketches.quantiles import estimate_split_keys
from tests import plain
from tests.helpers import collect_rows, read_table_rows


@pytest.fixture(params=["medium_dataset", "odd_dataset"])
def dataset(request):
    return request.getfixturevalue(request.param)


def is_within_rank_error(sorted_values, value, quantile, relative_error):
    target_rank = quantile * len(sorted_values)
    tolerance = relative_error * len(sorted_values) + 1
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    return (
        min_rank <= max_rank
        and min_rank - tolerance <= target_rank <= max_rank + tolerance
    )


def test_active_subscriber_estimates_are_within_error_bound(spark, dataset):
    keys_by_day = defaultdict(list)
    for subscriber, ms in plain.events(dataset):
        keys_by_day[plain.wall_clock(ms).date()].append(subscriber)
    rows = collect_rows(sketches.approx_active_subscribers(spark, dataset))
    assert {row[0]: row[1] for row in rows} == {
        day: len(keys) for day, keys in keys_by_day.items()
    }
    for date, _, *estimates in rows:
        exact_counts = [
            len(
                {
                    key
                    for day in keys_by_day
                    if 0 <= (date - day).days < window_days
                    for key in keys_by_day[day]
                }
            )
            for window_days in (1, 28, 10**6)
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.03)


def test_daily_sketch_size_is_bounded_at_high_cardinality(spark, tmp_path):
    events_df = spark.range(400_000).select(
        (col("id") % 300_000).cast("string").alias("subscriber"),
        (floor(col("id") / 200_000) * plain.DAY_MS).alias("ts_ms"),
    )
    write_daily_sketches(events_df, f"{tmp_path}/s")
    second_day = max(collect_rows(estimate_active(spark, f"{tmp_path}/s")))
    assert second_day[2:] == pytest.approx((200_000, 300_000, 300_000), rel=0.03)
    assert (
        max(len(row.sketch) for row in spark.read.parquet(f"{tmp_path}/s").collect())
        < 17_000
    )


def test_heavy_hitter_estimates_are_within_error_bound(spark, dataset):
    lines = [
        row["line"] for row in read_table_rows(dataset, "log_lines") if row["line"]
    ]
    counts = Counter(map(plain.subscriber_key, lines))
    total = len(lines)
    rows = collect_rows(sketches.approx_heavy_subscribers(spark, dataset))
    assert {row[0] for row in rows} >= {
        key for key in counts if counts[key] >= 0.002 * total
    }
    for key, estimate, reported_total in rows:
        assert reported_total == total and counts[key] >= 0.001 * total
        assert abs(estimate - counts[key]) <= 0.0005 * total


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    key = (
        when(col("id") % 3 == 0, "")
        .when(col("id") % 1500 < 5, "just heavy")
        .when(col("id") % 1500 == 7, "too light")
        .otherwise(col("id").cast("string"))
    )
    lines_df = spark.range(300_000).select(format_string("1\t%s\tx", key).alias("line"))
    estimates = dict(collect_rows(find_heavy_hitters(lines_df).drop("total")))
    assert estimates == pytest.approx({"": 100_000, "just heavy": 600}, abs=150)


def test_arrival_delay_percentiles_are_within_rank_error(spark, dataset):
    delays = defaultdict(list)
    for row in read_table_rows(dataset, "log_lines"):
        if row["arrived_at"] and (ms := plain.event_ms(row["line"])) is not None:
            delay = row["arrived_at"] - plain.wall_clock(ms)
            delays[row["batch_id"]].append(delay // timedelta(milliseconds=1))
    rows = sorted(collect_rows(sketches.approx_arrival_delays(spark, dataset)))
    expected = [
        (b, p, len(delays[b])) for b in sorted(delays) for p in (50, 90, 95, 99)
    ]
    assert [row[:3] for row in rows] == expected
    for batch_id, percentile, _, delay in rows:
        assert is_within_rank_error(
            sorted(delays[batch_id]), delay, percentile / 100, 0.001
        )


def test_split_keys_are_within_rank_error(spark, dataset):
    keys = sorted(cell["row_key"] for cell in read_table_rows(dataset, "history_cells"))
    splits = sorted(collect_rows(sketches.approx_split_keys(spark, dataset)))
    assert [split_no for split_no, _ in splits] == list(range(1, 16))
    assert all(
        is_within_rank_error(keys, key, split_no / 16, 0.001)
        for split_no, key in splits
    )


def test_split_keys_when_cardinality_exceeds_sketch_capacity(spark):
    cells_df = spark.range(100_000).select(format_string("%05d", "id").alias("row_key"))
    splits = [
        int(key)
        for _, key in sorted(collect_rows(estimate_split_keys(cells_df, ranges=4)))
    ]
    assert splits == pytest.approx([25_000, 50_000, 75_000], abs=100)


def test_key_filters_have_no_false_negatives_and_few_false_positives(spark, dataset):
    stored_pairs = {
        (cell["row_key"], cell["load_id"])
        for cell in read_table_rows(dataset, "history_cells")
    }
    requested_keys = {
        row["row_key"] for row in read_table_rows(dataset, "history_requests")
    } - {None}
    all_pairs = {
        (key, load_id)
        for key in requested_keys
        for load_id in {load_id for _, load_id in stored_pairs}
    }
    rows = collect_rows(sketches.approx_load_key_filter(spark, dataset))
    assert (
        len(rows) == len(set(rows))
        and all_pairs & stored_pairs <= set(rows) <= all_pairs
    )
    assert len(set(rows) - stored_pairs) <= 0.01 * len(all_pairs - stored_pairs)


def test_key_filters_at_max_and_min_load_factor(spark, tmp_path):
    def make_keys_df(start, end):
        return spark.range(start, end).select(col("id").cast("string").alias("row_key"))

    load_sizes = {1: 18_432, 2: 18_433, 3: 1}
    load_dfs = [
        make_keys_df(0, size).withColumn("load_id", lit(load_id))
        for load_id, size in load_sizes.items()
    ]
    write_key_filters(
        load_dfs[0].union(load_dfs[1]).union(load_dfs[2]), f"{tmp_path}/f"
    )
    candidate_counts = dict(
        collect_rows(
            candidate_loads(make_keys_df(0, 60_000), f"{tmp_path}/f").groupBy(2).count()
        )
    )
    for load_id, size in load_sizes.items():
        assert size <= candidate_counts[load_id] <= size + 0.01 * (60_000 - size)
        stored_bytes = sum(
            path.stat().st_size for path in tmp_path.glob(f"f/load_id={load_id}/part*")
        )
        assert stored_bytes <= 4 * size + 4096
