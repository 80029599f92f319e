"""Tests for streaming jobs with out-of-order input and failures around commits."""

import bz2
import os
import random
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from subtrail.jobs.loads import load_history
from subtrail.operators.counts import with_rank
from subtrail.operators.versions import VERSION_KEY, merge_loads
from subtrail.plans import streams
from subtrail.plans.intake import REJECTED_LINES_SQL
from subtrail.sources import tables
from subtrail.sources.dataset import LOG_LINE_SCHEMA, stage_history
from subtrail.sources.history import CELLS, REJECTED, History
from subtrail.sources.store import Store
from subtrail.sources.text import stream_lines
from subtrail.streaming import alerts, counts, distinct, runner, versions
from subtrail.streaming.replay import stream_log_lines
from tests import plain
from tests.helpers import (
    make_arrow_table,
    assert_matches_sql,
    assert_rows,
    stop,
    read_table_rows,
    work_done,
    write_dataset,
    write_file,
)


class StreamingHarness:
    """Write input batches to a landing directory and run a streaming job on them."""

    def __init__(self, spark, folder, start, out=None):
        self.spark, self.start = spark, start
        self.landing = folder / "landing"
        self.out = out or f"{folder}/out"
        self.landing.mkdir()

    def land(self, rows):
        file_index = len(list(self.landing.iterdir()))
        pq.write_table(
            make_arrow_table(rows, LOG_LINE_SCHEMA),
            self.landing / f"{file_index}.parquet",
        )

    def run(self):
        self.start(
            stream_log_lines(self.spark, str(self.landing)), self.out
        ).awaitTermination()

    def deliver(self, rows):
        self.land(rows)
        self.run()


@pytest.fixture
def rough_feed(spark, odd_dataset, tmp_path, monkeypatch):
    """Stream the edge-case log in random order, failing just before and just after a commit."""

    def run_with_failures(start, out=None):
        rows = [
            tuple(row.values()) for row in read_table_rows(odd_dataset, "log_lines")
        ]
        random.Random(3).shuffle(rows)
        harness = StreamingHarness(spark, tmp_path, start, out)
        original_commit = Store.commit
        harness.deliver(rows[:150])
        harness.land(rows[150:900])
        for failing_commit in (
            stop,
            lambda *args, **kwargs: stop(original_commit(*args, **kwargs)),
        ):
            with monkeypatch.context() as patch:
                patch.setattr(Store, "commit", failing_commit)
                with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                    harness.run()
        harness.deliver(rows[900:])
        return harness.out

    return run_with_failures


def ranked_counts(spark, path):
    return with_rank(counts.read_current_counts(spark, path))


@pytest.mark.parametrize(
    ("start", "read", "sql"),
    [
        (
            counts.start_subscriber_counts,
            ranked_counts,
            streams.STREAM_SUBSCRIBER_REPORT_SQL,
        ),
        (
            counts.start_error_rate,
            counts.read_error_rate,
            streams.STREAM_ERROR_RATE_SQL,
        ),
        (
            alerts.start_silence_alerts,
            alerts.read_silence_alerts,
            streams.STREAM_SILENCE_ALERTS_SQL,
        ),
        (
            distinct.start_cleaned_log,
            distinct.read_cleaned_log,
            streams.STREAM_DROP_RESENT_LINES_SQL,
        ),
        (
            versions.start_newest_versions,
            versions.read_newest_versions,
            streams.STREAM_NEWEST_VERSIONS_SQL,
        ),
    ],
    ids=["subscribers", "error rate", "alerts", "cleaned log", "newest versions"],
)
def test_result_is_independent_of_input_order_and_restarts(
    spark, odd_dataset, rough_feed, start, read, sql
):
    assert_matches_sql(read(spark, rough_feed(start)), odd_dataset, sql)


def test_history_and_rejected_lines_are_written_exactly_once(
    spark, odd_dataset, rough_feed
):
    history_path = rough_feed(
        versions.start_history_load, stage_history(spark, odd_dataset).root
    )
    history = History(spark, history_path)
    cells_df = merge_loads(history.cells()).select(*VERSION_KEY, "value")
    assert_matches_sql(cells_df, odd_dataset, streams.STREAM_HISTORY_LOAD_SQL)
    rejected_df = history.rejected().select("file_path", "reason", "line")
    expected_sql = f"SELECT file_path, reason, line FROM ({REJECTED_LINES_SQL})"
    assert_matches_sql(rejected_df, odd_dataset, expected_sql)


def test_hourly_volume_and_late_lines_are_written_exactly_once(
    spark, odd_dataset, rough_feed
):
    out = rough_feed(distinct.start_hourly_volume)
    hourly_df = distinct.read_hourly_volume(spark, out)
    assert_matches_sql(hourly_df, odd_dataset, streams.STREAM_HOURLY_VOLUME_SQL)
    expected_late_rows = [
        tuple(row.values())
        for row in read_table_rows(odd_dataset, "log_lines")
        if row["arrived_at"] and (event_ms := plain.event_ms(row["line"])) is not None
        if row["arrived_at"] > plain.wall_clock(event_ms + plain.DAY_MS)
    ]
    assert_rows(distinct.read_late_lines(spark, out), expected_late_rows)


def test_silence_alert_opens_closes_and_is_retracted_by_late_event(spark, tmp_path):
    harness = StreamingHarness(spark, tmp_path, alerts.start_silence_alerts)

    def ingest_and_read_alerts(key, event_day, arrival_day):
        arrived_at = plain.EPOCH + timedelta(arrival_day)
        harness.deliver(
            [(0, 1, "f", arrived_at, f"1\t{key}\t1970-01-{1 + event_day} 00:00:00")]
        )
        return alerts.read_silence_alerts(spark, harness.out)

    assert_rows(ingest_and_read_alerts("A", 0, 7), [])
    assert_rows(ingest_and_read_alerts("B", 8, 8), [("A", 0, None)])
    assert_rows(ingest_and_read_alerts("A", 10, 10), [("A", 0, 10 * plain.DAY_MS)])
    assert_rows(ingest_and_read_alerts("A", 3, 11), [])


def test_restarted_stream_supersedes_intervening_batch_load(spark, tmp_path):
    harness = StreamingHarness(spark, tmp_path, versions.start_history_load)
    line_template = "{}\tA\t2024-01-01 00:00:00"
    harness.deliver([(0, 1, "f", None, line_template.format(3))])
    load_history(
        spark, write_file(tmp_path / "log", [line_template.format(2)]), harness.out
    )
    harness.deliver([(1, 1, "f", None, line_template.format(1))])
    cells_df = merge_loads(History(spark, harness.out).cells())
    assert_rows(cells_df.select("load_id", "value"), [(3, line_template.format(1))])


def test_running_stream_ingests_new_files_and_fails_on_corrupt_archive(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    out = f"{tmp_path}/out"

    def write_atomically(name, content):
        write_file(landing_dir / "_arriving" / name, content)
        (landing_dir / "_arriving" / name).rename(landing_dir / name)

    write_atomically("a.log", ["1\tA\tmon"])
    query = counts.start_day_counts(
        stream_lines(spark, str(landing_dir)), out, every="1 second"
    )
    try:
        query.processAllAvailable()
        assert_rows(counts.read_current_counts(spark, out), [("mon", 1)])
        write_atomically("b.bz2", bz2.compress(b"2\tA\tmon\n3\tA\ttue"))
        query.processAllAvailable()
        assert_rows(counts.read_current_counts(spark, out), [("mon", 2), ("tue", 1)])
        # Intentionally corrupt: plain text with a .bz2 extension.
        write_atomically("c.bz2", b"4\tA\tmon")
        with pytest.raises(StreamingQueryException, match="c.bz2 cannot be read whole"):
            query.awaitTermination(120)
    finally:
        query.stop()


def test_file_with_old_modification_time_is_not_skipped(spark, tmp_path):
    harness = StreamingHarness(spark, tmp_path, counts.start_subscriber_counts)
    harness.deliver([(0, 1, "f", None, "1\tA")])
    harness.land([(1, 1, "f", None, "2\tA")])
    os.utime(harness.landing / "1.parquet", (0, 1))
    harness.run()
    assert_rows(counts.read_current_counts(spark, harness.out), [("A", 2)])


def test_many_small_files_are_processed_in_few_tasks(spark, tmp_path):
    log_files = [(f"east/{number}.log", b"1\tA\tmon") for number in range(600)]
    dataset = write_dataset(tmp_path, log_files=log_files)
    original_conf = spark.conf.getAll
    with work_done(spark) as metrics:
        assert_rows(streams.stream_daily_report(spark, dataset), [("mon", 600)])
    assert metrics["tasks"] < 60
    assert spark.conf.getAll == original_conf


def test_long_running_stream_keeps_part_count_bounded(spark, tmp_path):
    num_batches = 2 * runner.RETAINED_MICRO_BATCHES + 1
    for number in range(num_batches):
        write_file(tmp_path / "landing" / f"{number}.log", ["1\tA", f"2\tK{number}"])
    lines_df = stream_lines(spark, f"{tmp_path}/landing", max_files=1)
    out = f"{tmp_path}/out"
    counts.start_subscriber_counts(lines_df, out).awaitTermination()
    expected = [
        ("A", num_batches),
        *((f"K{number}", 1) for number in range(num_batches)),
    ]
    assert_rows(counts.read_current_counts(spark, out), expected)
    assert len(Store(spark, out).parts("counts")) <= tables.MAX_PARTS
    # Parts replaced by the first compaction are deleted; those replaced by the second are
    # retained for active readers.
    assert len(Store(spark, out).unused_paths()) == tables.MAX_PARTS


def test_append_only_table_uses_tiered_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PARTS", 3)
    store = Store(spark, str(tmp_path))
    table = tables.AppendOnlyTable("ids", "id bigint", ("id",))
    part_counts = []
    for number in range(13):
        change = table.stage(store, spark.range(number, number + 1))
        store.commit(replace=change.tables, notes=change.notes)
        part_counts.append(len(store.parts("ids")))
    assert part_counts == [1, 2, 3, 2, 3, 4, 3, 4, 5, 2, 3, 4, 3]
    assert_rows(table.read(store), [(number,) for number in range(13)])


def test_history_stream_compacts_only_its_own_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PARTS", 2)
    harness = StreamingHarness(spark, tmp_path, versions.start_history_load)
    line_template = "1\tA\t1970-01-01 00:00:0{}"
    load_history(
        spark, write_file(tmp_path / "log", [line_template.format(9)]), harness.out
    )
    (batch_load_part,) = History(spark, harness.out).parts(CELLS)
    for number in range(5):
        harness.deliver(
            [
                (0, 1, "f", None, line_template.format(number)),
                (1, 1, "f", None, "short"),
            ]
        )
    history = History(spark, harness.out)
    assert history.parts(CELLS)[0] == batch_load_part
    assert [len(history.parts(name)) for name in (CELLS, REJECTED)] == [3, 2]
    expected = [(1, 9000), *((2, 1000 * number) for number in range(5))]
    assert_rows(history.cells().select("load_id", "ts_ms"), expected)
    assert_rows(history.rejected().select("line"), [("short",)] * 5)


@pytest.mark.parametrize(
    "start",
    [
        alerts.start_silence_alerts,
        distinct.start_cleaned_log,
        distinct.start_hourly_volume,
        versions.start_newest_versions,
    ],
)
def test_micro_batch_shuffle_does_not_scale_with_state_size(
    spark, as_if_large, tmp_path_factory, start
):
    def make_log_rows(subscriber_ids):
        return [
            (n, 1, "f", plain.EPOCH, f"1\tS{n}\t1970-01-01 00:00:00")
            for n in subscriber_ids
        ]

    shuffled_row_counts = []
    for state_size in (1000, 20_000):
        harness = StreamingHarness(spark, tmp_path_factory.mktemp("feed"), start)
        harness.deliver(make_log_rows(range(state_size)))
        with work_done(spark) as metrics:
            harness.deliver(make_log_rows(range(-300, 300)))
        shuffled_row_counts.append(metrics["shuffled"])
    assert 0 < shuffled_row_counts[1] < 1.2 * shuffled_row_counts[0]
