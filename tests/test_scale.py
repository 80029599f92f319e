"""Test skew handling in operators and the query plan properties that large inputs depend on."""

import random
from bisect import bisect_right
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, expr, lit, nullif, sha2, spark_partition_id, when

from subtrail import settings
from subtrail.analytics.lookups import as_of_lookup, covered_times, range_lookup
from subtrail.jobs import maintenance
from subtrail.jobs.exports import history_report
from subtrail.operators import joins
from subtrail.operators.components import connected_components
from subtrail.operators.counts import count_by_subscriber
from subtrail.operators.key_ranges import with_range_id
from subtrail.operators.ordering import with_running_total
from subtrail.operators.records import to_records
from subtrail.operators.versions import cluster_history, get_latest_versions
from subtrail.plans.catalog import QUERIES
from subtrail.settings import overridden
from subtrail.sources.dataset import read_events, read_table, table_path
from subtrail.sources.history import History, append_history
from subtrail.sources.store import Store
from tests.helpers import (
    assert_rows,
    get_executed_plan,
    make_df,
    collect_rows,
    work_done,
)
from tests.plain import HOUR_MS


@pytest.fixture
def many_tasks(spark, as_if_large):
    with overridden(spark, {"spark.sql.shuffle.partitions": "12"}):
        yield


def make_skewed_cells_df(spark, count=6000):
    """Build cells at hourly intervals, with a third of them under a single hot key."""
    key = when(col("id") % 3 == 0, "hot").otherwise((col("id") % 500).cast("string"))
    return spark.range(count).select(
        key.alias("row_key"),
        lit("f").alias("family"),
        lit("q").alias("qualifier"),
        (col("id") * HOUR_MS - 1000 * HOUR_MS).alias("ts_ms"),
    )


def compute_max_task_share(df):
    partition_sizes = [
        size for _, size in collect_rows(df.groupBy(spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how):
    cells_df = make_skewed_cells_df(spark, 600).withColumn(
        "row_key", nullif("row_key", lit("1"))
    )
    lookup_df = make_df(
        spark, [("hot", 1), ("hot", 2), ("2", 3), (None, 4)], "row_key string, n int"
    )
    salted_df = joins.salted_join(
        cells_df, lookup_df, ["row_key"], how, spread=col("ts_ms")
    )
    assert_rows(salted_df, collect_rows(cells_df.join(lookup_df, "row_key", how)))


@pytest.mark.parametrize("size", [None, "count"])
def test_salted_join_distributes_hot_key_across_partitions(spark, many_tasks, size):
    cells_df = make_skewed_cells_df(spark)
    lookup_df = cells_df.groupBy("row_key").count()
    salted_df = joins.salted_join(
        cells_df, lookup_df, ["row_key"], spread=col("ts_ms"), size=size
    )
    assert compute_max_task_share(cells_df.join(lookup_df, "row_key")) > 1 / 3
    assert compute_max_task_share(salted_df) < 0.15


def test_lookup_is_broadcast_only_below_size_threshold(spark):
    def get_join_plan(value):
        lookup_df = make_df(spark, [("hot", value)], "row_key string, value string")
        cells_df = make_skewed_cells_df(spark, 60)
        return get_executed_plan(
            joins.lookup_join(cells_df, lookup_df, ["row_key"], spread=col("ts_ms"))
        )

    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "1KB"}):
        assert "_salt" not in get_join_plan("short") and "_salt" in get_join_plan(
            "long" * 300
        )


def test_prefilter_pushes_down_small_key_sets_and_filters_large_ones(
    spark, odd_dataset, monkeypatch
):
    cells_df = read_table(spark, odd_dataset, "history_cells")
    keys_df = make_df(
        spark, [("A",), ("A",), ("",), ("zz",), (None,)], "row_key string"
    )
    lookup = joins.SizedLookup.store(keys_df, "wanted")
    expected = collect_rows(cells_df.join(keys_df, "row_key", "left_semi"))
    filtered_df = joins.prefilter_by_keys(cells_df, lookup, ["row_key"])
    assert "PushedFilters: [In(row_key" in get_executed_plan(filtered_df)
    assert_rows(filtered_df, expected)
    monkeypatch.setattr(joins, "MAX_PUSHED_KEYS", 1)
    assert_rows(joins.prefilter_by_keys(cells_df, lookup, ["row_key"]), expected)


@pytest.mark.parametrize(
    ("words", "most_others"), [(1 << 21, 200), (1000, 1500), (1, 95_000)]
)
def test_key_filter_has_no_false_negatives_at_any_size(
    spark, monkeypatch, words, most_others
):
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", words)
    lookup = joins.SizedLookup.measure(spark.range(0, 100_000, 20))
    candidate_ids = {
        row.id
        for row in joins.prefilter_by_keys(
            spark.range(100_000), lookup, ["id"]
        ).collect()
    }
    assert (
        candidate_ids >= set(range(0, 100_000, 20))
        and len(candidate_ids) <= 5000 + most_others
    )


def test_clustering_distributes_hot_key_across_partitions(spark, many_tasks):
    assert compute_max_task_share(cluster_history(make_skewed_cells_df(spark))) < 0.15


def assert_task_size_bounded(spark, base_dir, monkeypatch, rewrite):
    """Assert that task size stays bounded as the table grows.

    Each task writes the cells it sorted, so the largest file reflects the largest sort.
    """
    monkeypatch.setattr(settings, "_SORTED_FILE_BYTES", 64 << 10)
    monkeypatch.setattr(settings, "_SORTED_SHUFFLE_BYTES", 64 << 10)
    max_row_counts = []
    for count in (4000, 24_000):
        value = sha2(col("ts_ms").cast("string"), 256)
        cells_df = make_skewed_cells_df(spark, count).withColumns(
            {"value": value, "load_id": expr("1L")}
        )
        table = History.create(spark, f"{base_dir}/{count}", cells=cells_df).root
        with overridden(
            spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}
        ):
            rewrite(table)
        rows_per_file_df = (
            History.open(spark, table).cells().groupBy("_metadata.file_path").count()
        )
        row_counts = [row_count for _, row_count in collect_rows(rows_per_file_df)]
        assert sum(row_counts) == count
        max_row_counts.append(max(row_counts))
    assert max_row_counts[1] < 1.5 * max_row_counts[0]


def test_rebalance_task_size_stays_bounded_as_history_grows(
    spark, tmp_path, monkeypatch
):
    assert_task_size_bounded(
        spark,
        tmp_path,
        monkeypatch,
        lambda table: maintenance.rebalance(spark, table, 2),
    )


def test_recluster_task_size_stays_bounded_as_history_grows(
    spark, tmp_path, monkeypatch
):
    ranges_df = make_df(spark, [(1, ""), (2, "hot")], "history_ranges")
    assert_task_size_bounded(
        spark,
        tmp_path,
        monkeypatch,
        lambda table: maintenance.recluster(spark, table, ranges_df),
    )


def test_compaction_task_size_stays_bounded_as_history_grows(
    spark, tmp_path, monkeypatch
):
    assert_task_size_bounded(
        spark, tmp_path, monkeypatch, lambda table: maintenance.compact(spark, table)
    )


def test_history_write_tasks_sort_once(spark, tmp_path, monkeypatch):
    sort_counts, original_stage = [], Store.stage

    def stage_spy(store, rows, partition_by=()):
        if partition_by:
            sort_counts.append(
                get_executed_plan(rows).partition("Exchange")[0].count("Sort [")
            )
        return original_stage(store, rows, partition_by)

    monkeypatch.setattr(Store, "stage", stage_spy)
    append_history(
        make_skewed_cells_df(spark, 60).withColumn("value", lit("a")), str(tmp_path)
    )
    maintenance.recluster(
        spark, str(tmp_path), make_df(spark, [(1, "")], "history_ranges")
    )
    assert sort_counts == [1, 1]


def test_running_totals_are_exact_and_evenly_partitioned(spark, many_tasks):
    df = spark.range(3000).withColumn("group", lit("all"))
    totals_df = with_running_total(
        df,
        "total",
        col("id"),
        within=["group"],
        block=expr("id div 25"),
        order=col("id"),
    )
    assert_rows(totals_df.select("id", "total"), enumerate(accumulate(range(3000))))
    assert compute_max_task_share(totals_df.filter("total >= 0")) < 0.15


@pytest.mark.parametrize("n", [100, 1500])
def test_latest_versions_below_and_above_window_group_limit_threshold(spark, n):
    hot_key_df = get_latest_versions(make_skewed_cells_df(spark), n).filter(
        "row_key = 'hot'"
    )
    expected = [
        (version_no, (5000 - 3 * version_no) * HOUR_MS)
        for version_no in range(1, n + 1)
    ]
    assert_rows(hot_key_df.select("version_no", "ts_ms"), expected)


@pytest.mark.parametrize("count", [1, 64, 65, 400])
def test_assigns_range_ids_for_small_and_large_range_counts(spark, count):
    start_keys = [
        "",
        *sorted(map(str, random.Random(count).sample(range(500), count - 1))),
    ]
    ranges_df = make_df(
        spark, [(-n, start) for n, start in enumerate(start_keys)], "history_ranges"
    )
    cells_df = make_skewed_cells_df(spark, 1500)
    expected = [
        (row[0], 1 - bisect_right(start_keys, row[0])) for row in collect_rows(cells_df)
    ]
    assert_rows(
        with_range_id(cells_df, ranges_df).select("row_key", "range_id"), expected
    )


def test_ranges_must_cover_all_keys(spark):
    with pytest.raises(ValueError, match="empty key"):
        with_range_id(
            make_skewed_cells_df(spark), make_df(spark, [(1, "A")], "history_ranges")
        )


def test_connected_components_on_long_chain_and_large_star_graphs(spark):
    chain = random.Random(2).sample(range(100, 200), 100)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((399, n) for n in range(300, 399)),
        (7, 7),
    ]
    expected_roots = [
        (node, node - node % 100) for node in [*range(101, 200), *range(301, 400)]
    ]
    assert_rows(
        connected_components(make_df(spark, edges * 2, "a bigint, b bigint")),
        expected_roots,
    )


def test_lookups_avoid_join_explosion(spark):
    """Joining requests to versions on the key alone would produce ten billion rows here."""
    count, key_expr = 100_000, "'hot' AS row_key"
    cells_df = spark.range(count).selectExpr(
        key_expr,
        "'f' family",
        "'q' qualifier",
        "id * 60000 ts_ms",
        "'' value",
        "1L load_id",
    )
    requests_df = spark.range(count).selectExpr(
        key_expr, "id request_id", "0L from_ms", "id * 60000 until_ms", "2 max_versions"
    )
    assert (
        as_of_lookup(cells_df, requests_df)
        .filter("versions_before = request_id")
        .count()
        == count
    )
    bounded_counts_df = (
        range_lookup(cells_df, requests_df)
        .groupBy(expr("request_id - ts_ms div 60000"))
        .count()
    )
    assert_rows(bounded_counts_df, [(1, count - 1), (2, count - 2)])
    assert covered_times(cells_df, requests_df).count() == count - 1

    unbounded_request_df = make_df(
        spark, [(1, "read", "hot", None, None, 2**31 - 1)], "history_requests"
    )
    unbounded_counts_df = (
        range_lookup(cells_df, unbounded_request_df)
        .groupBy(expr("version_no + ts_ms div 60000"))
        .count()
    )
    assert_rows(unbounded_counts_df, [(count, count)])


@pytest.mark.parametrize("lookup", [range_lookup, as_of_lookup])
def test_narrow_request_scans_history_once_and_shuffles_only_requested_range(
    spark, tmp_path, lookup
):
    spark.range(20_000, numPartitions=1).selectExpr(
        "'hot' row_key",
        "'f' family",
        "'q' qualifier",
        "id ts_ms",
        "'v' value",
        "1L load_id",
    ).write.parquet(f"{tmp_path}/cells")
    requests_df = make_df(spark, [(1, "read", "hot", 5, 10, None)], "history_requests")
    with work_done(spark) as metrics:
        assert lookup(spark.read.parquet(f"{tmp_path}/cells"), requests_df).collect()
    assert 20_000 <= metrics["read"] < 21_000 and metrics["shuffled"] < 200


@pytest.mark.parametrize(
    "name", ["daily_report", "history_as_of_lookup", "daily_demand_index"]
)
def test_result_survives_loss_of_shuffle_output_and_cached_blocks(
    spark, odd_dataset, as_if_large, name
):
    result_df = QUERIES[name](spark, odd_dataset)
    expected = sorted(result_df.collect())
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert sorted(result_df.collect()) == expected


def test_counts_use_column_pruning_and_partial_aggregation(spark, odd_dataset):
    plan = get_executed_plan(
        count_by_subscriber(to_records(read_table(spark, odd_dataset, "log_lines")))
    )
    assert "ReadSchema: struct<line:string>" in plan and "partial_count" in plan


def test_event_time_filter_does_not_reparse_timestamp(spark, odd_dataset):
    assert (
        get_executed_plan(read_events(spark, odd_dataset).filter("ts_ms > 0")).count(
            "regexp_"
        )
        == 1
    )


def test_export_limits_versions_before_shuffle(spark, odd_dataset):
    plan = get_executed_plan(
        history_report(spark, table_path(odd_dataset, "history_cells"))
    )
    assert "row_number(), 100, Partial" in plan and "partial_max" in plan


@pytest.mark.parametrize(
    "name",
    [
        "daily_active_subscribers",
        "daily_top_subscribers",
        "subscriber_activity_profile",
        "subscriber_day_rollup",
        "subscriber_peak_hour",
        "subscriber_sessions",
    ],
)
def test_analytics_queries_scan_once_without_python_udfs_or_cross_joins(
    spark, odd_dataset, as_if_large, name
):
    plan = get_executed_plan(QUERIES[name](spark, odd_dataset))
    assert plan.count("FileScan") == 1
    assert not any(
        node in plan for node in ("EvalPython", "CartesianProduct", "NestedLoopJoin")
    )
