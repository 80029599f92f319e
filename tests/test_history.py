"""Tests for loading, exporting and maintaining a history table, including interrupted jobs."""

from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from subtrail.jobs import erasure, maintenance
from subtrail.jobs.erasure import erase
from subtrail.jobs.exports import export_history, history_report
from subtrail.jobs.full_run import run_all
from subtrail.jobs.loads import load_batches, load_history, publish_load, stage_batches
from subtrail.operators.batches import BATCHES_PER_GROUP
from subtrail.operators.versions import merge_loads
from subtrail.plans.maintenance import history_range_rebalance
from subtrail.sources import files
from subtrail.sources.dataset import stage_history
from subtrail.sources.history import CELLS, History, append_history, read_history
from subtrail.sources.store import Store
from tests.helpers import (
    SimulatedCrash,
    assert_rows,
    make_df,
    collect_rows,
    stop,
    read_table_rows,
    work_done,
    write_file,
)

# Stored cells as (load_id, row_key, ts_ms, value), followed by the cells visible to readers.
STORED_CELLS = [
    (1, "A", 3000, "a"),
    (1, "A", 3000, "b"),
    (1, "A", 2000, "z"),
    (2, "A", 2000, "c"),
    (2, "A", 1000, "d"),
    (1, "B", 1000, "e"),
    (5, "B", 4000, "f"),
]
VISIBLE_CELLS = [
    ("A", 3000, "b"),
    ("A", 2000, "c"),
    ("A", 1000, "d"),
    ("B", 4000, "f"),
    ("B", 1000, "e"),
]


def make_cells_df(spark, rows):
    return make_df(
        spark,
        [(k, "f", "q", ts, v, load_id) for load_id, k, ts, v in rows],
        "history_cells",
    )


def make_erase_requests_df(spark, *spans):
    rows = [(request_id, "erase", *span, None) for request_id, span in enumerate(spans)]
    return make_df(spark, rows, "history_requests")


def stored(spark, table):
    return read_history(spark, table).select("load_id", "row_key", "ts_ms", "value")


def visible(spark, table):
    return merge_loads(read_history(spark, table)).select("row_key", "ts_ms", "value")


def line(key, second, number=1):
    return f"{number}\t{key}\t1970-01-01 00:00:{second}"


def read_sort_keys(path):
    return [
        (cell["row_key"], -cell["ts_ms"])
        for cell in pq.ParquetFile(path).read().to_pylist()
    ]


def read_stored_values(table, column):
    """Return a column's non-null values from all of a table's files, even unreferenced ones."""
    arrow_tables = (
        pq.ParquetFile(path).read() for path in Path(table).rglob("*.parquet")
    )
    return {row.get(column) for part in arrow_tables for row in part.to_pylist()} - {
        None
    }


@pytest.fixture
def table(spark, tmp_path):
    History.create(
        spark, f"{tmp_path}/history", cells=make_cells_df(spark, STORED_CELLS)
    )
    return f"{tmp_path}/history"


def test_later_load_takes_precedence_and_version_limit_uses_event_time(spark, tmp_path):
    table = f"{tmp_path}/history"
    for load_id in (1, 2):
        cells_df = make_cells_df(
            spark, [row for row in STORED_CELLS if row[0] == load_id]
        ).drop("load_id")
        assert append_history(cells_df, table) == load_id
    listing_df = history_report(spark, table, n=2, tz="Asia/Shanghai")
    assert collect_rows(
        listing_df.select("row_key", "version_no", "version_time", "value")
    ) == [
        ("A", 1, "1970/01/01 08:00:03", "b"),
        ("A", 2, "1970/01/01 08:00:02", "c"),
        ("B", 1, "1970/01/01 08:00:01", "e"),
    ]


def test_files_are_sorted_and_partitioned_by_key_range(spark, as_if_large, tmp_path):
    ranges_df = make_df(
        spark, [(8, ""), (3, "C"), (5, "CC"), (1, "é")], "history_ranges"
    )
    range_id_by_key = {"": 8, "B": 8, "C": 3, "CA": 3, "z": 5, "é": 1}
    log = [line(key, second) for second in range(120) for key in range_id_by_key]
    History.create(spark, f"{tmp_path}/history", ranges=ranges_df)
    load_history(spark, write_file(tmp_path / "log", log), f"{tmp_path}/history")

    keys_per_file = []
    for path in tmp_path.glob("history/_data/*/table=cells/load=1/range=*/*.parquet"):
        sort_keys = read_sort_keys(path)
        assert {f"range={range_id_by_key[key]}" for key, _ in sort_keys} == {
            path.parent.name
        }
        keys_per_file.append(sort_keys)
    expected_keys = sorted(
        (key, -1000 * second) for second in range(120) for key in range_id_by_key
    )
    assert [
        key for file_keys in sorted(keys_per_file) for key in file_keys
    ] == expected_keys

    export_history(spark, f"{tmp_path}/history", f"{tmp_path}/listing")
    part_files = sorted(tmp_path.glob("listing/part-*"))
    exported_keys = [key for path in part_files for key in read_sort_keys(path)]
    assert len(part_files) > 1
    assert exported_keys == [key for key in expected_keys if -key[1] >= 20_000]


def test_rejected_lines_are_reported_and_reload_preserves_visible_cells(
    spark, tmp_path, caplog
):
    log_path = write_file(tmp_path / "log", [line("A", 1), "2\tA\tnever"])
    table = f"{tmp_path}/history"
    assert [
        load_history(spark, log_path, table),
        load_history(spark, log_path, table),
    ] == [1, 2]
    assert_rows(visible(spark, table), [("A", 1000, line("A", 1))])
    assert "rejected 1 lines: bad_time" in caplog.text
    rejected = [(load_id, None, "log", "bad_time", "2\tA\tnever") for load_id in (1, 2)]
    assert_rows(History(spark, table).rejected(), rejected)


@pytest.mark.parametrize(("job", "passes"), [(load_history, 1), (run_all, 2)])
def test_jobs_minimize_log_scans(spark, tmp_path, job, passes):
    log_path = write_file(tmp_path / "log", [line("A", 1)] * 10_000 + ["short"] * 3)
    with work_done(spark) as metrics:
        job(spark, log_path, f"{tmp_path}/out")
    assert metrics["read"] // 10_000 == passes and metrics["shuffled"] < 100


def test_restart_skips_published_batches(spark, tmp_path):
    rows = [(4, line("A", 1)), (6, ""), (9, line("A", 1, number=0)), (9, line("A", 2))]
    lines_df = make_df(spark, rows, "batch_id bigint, line string")
    table = f"{tmp_path}/history"
    history = History(spark, table)
    first_load, _, last_load = stage_batches(history, lines_df)
    with pytest.raises(FileNotFoundError):
        read_history(spark, table)
    publish_load(history, first_load)
    assert_rows(visible(spark, table), [("A", 1000, line("A", 1))])

    assert [load_batches(lines_df, table), load_batches(lines_df, table)] == [
        [2, 3],
        [],
    ]
    loaded_df = read_history(spark, table).select("batch_id", "value")
    assert_rows(loaded_df, [row for row in rows if row[1]])
    assert (
        f"{history.root}/{last_load.parts[CELLS][0]}"
        in History(spark, table).unused_paths()
    )


def test_backlog_is_loaded_in_batch_groups(spark, tmp_path):
    batches = range(BATCHES_PER_GROUP + 2)
    lines_df = make_df(
        spark, [(2 * n, line("A", n)) for n in batches], "batch_id bigint, line string"
    )
    assert load_batches(lines_df, str(tmp_path)) == [n + 1 for n in batches]
    loaded_df = read_history(spark, str(tmp_path)).select(
        "load_id", "batch_id", "ts_ms"
    )
    assert_rows(loaded_df, [(n + 1, 2 * n, 1000 * n) for n in batches])


def test_export_fails_on_missing_or_unreadable_table(spark, table, tmp_path):
    output_path = f"{tmp_path}/out"
    with pytest.raises(FileNotFoundError):
        export_history(spark, f"{tmp_path}/nowhere", output_path)
    spark.range(1).write.parquet(f"{tmp_path}/other")
    with pytest.raises(ValueError, match="lacks the columns row_key"):
        export_history(spark, f"{tmp_path}/other", output_path)
    with pytest.raises(FileExistsError, match="other data"):
        append_history(make_cells_df(spark, STORED_CELLS), f"{tmp_path}/other")
    # Intentionally corrupt one Parquet file.
    next(Path(table).rglob("*.parquet")).write_bytes(b"not parquet")
    with pytest.raises((Py4JJavaError, PySparkException)):
        export_history(spark, table, output_path)
    assert not Path(output_path).exists()


WRITE_OPERATIONS = {
    "append": lambda spark, table: append_history(
        make_cells_df(spark, [(0, "C", 1, "")]), table
    ),
    "compact": maintenance.compact,
    "retention": lambda spark, table: maintenance.apply_retention(spark, table, 2000),
    "roll back": lambda spark, table: maintenance.roll_back(spark, table, 2),
    "erase": lambda spark, table: erase(
        spark, table, make_erase_requests_df(spark, ("A", None, None))
    ),
}


@pytest.mark.parametrize("change", WRITE_OPERATIONS)
def test_crash_before_commit_leaves_table_unchanged(spark, table, monkeypatch, change):
    monkeypatch.setattr(Store, "commit", stop)
    with pytest.raises(SimulatedCrash):
        WRITE_OPERATIONS[change](spark, table)
    assert_rows(stored(spark, table), STORED_CELLS)
    assert_rows(History(spark, table).archive(), [])


@pytest.mark.parametrize("ranges", [1, 3, 64, 65, 5000])
def test_rewritten_files_are_sorted_and_do_not_overlap(
    spark, odd_dataset, as_if_large, ranges
):
    start_keys = ["", "HOT", "S05", *(f"S{number}" for number in range(5000))][:ranges]
    table = stage_history(spark, odd_dataset).root
    maintenance.recluster(
        spark, table, make_df(spark, enumerate(start_keys), "history_ranges")
    )
    erase(spark, table, make_erase_requests_df(spark, ("A", None, None)))
    keys_per_file = []
    for path in read_history(spark, table).inputFiles():
        cells = pq.ParquetFile(urlsplit(path).path).read().to_pylist()
        assert len({cell["range_id"] for cell in cells}) == 1
        keys_per_file.append(
            [(c["row_key"], c["family"], c["qualifier"], -c["ts_ms"]) for c in cells]
        )
    sort_keys = [key for file_keys in sorted(keys_per_file) for key in file_keys]
    assert len(keys_per_file) >= 3 and sort_keys == sorted(sort_keys)


def test_second_compaction_drops_no_cells(spark, table):
    snapshot_df = visible(spark, table)
    for expected_dropped in (2, 0):
        maintenance.compact(spark, table)
        cells_df = History(spark, table).cells("dropped bigint")
        assert_rows(cells_df.select("row_key", "ts_ms", "value"), VISIBLE_CELLS)
        assert cells_df.groupBy().sum("dropped").first()[0] == expected_dropped
    assert_rows(snapshot_df, VISIBLE_CELLS)
    assert append_history(make_cells_df(spark, []), table) == 6
    with pytest.raises(ValueError, match="has been merged"):
        maintenance.roll_back(spark, table, 5)


def test_rolled_back_batch_can_be_reloaded(spark, table):
    original_parts = History(spark, table).parts(CELLS)
    lines_df = make_df(
        spark, [(1, line("A", 3)), (1, "short")], "batch_id bigint, line string"
    )
    assert load_batches(lines_df, table) == [6]
    maintenance.roll_back(spark, table, 6)
    assert History(spark, table).parts(CELLS) == original_parts
    assert_rows(History(spark, table).rejected(), [])
    with pytest.raises(ValueError, match="no load 6"):
        maintenance.roll_back(spark, table, 6)
    assert load_batches(lines_df, table) == [7]


def test_retention_is_idempotent(spark, table):
    for _ in range(2):
        maintenance.apply_retention(spark, table, keep_from_ms=2000, n=1)
        history = History(spark, table)
        assert_rows(history.cells().select("value"), [("b",), ("f",)])
        assert_rows(history.archive().select("value"), [("c",), ("d",), ("e",)])


def test_erasure_purges_superseded_cells_and_skips_unaffected_loads(spark, table):
    unaffected_part = History(spark, table).parts(CELLS)[-1]
    assert erase(spark, table, make_erase_requests_df(spark, ("A", 2000, 3000))) == []
    remaining = [row for row in STORED_CELLS if row[3] not in "zc"]
    assert_rows(stored(spark, table), remaining)
    assert read_stored_values(table, "value") == set("abdef")
    assert unaffected_part in History(spark, table).parts(CELLS)


@pytest.mark.parametrize(("max_split_parts", "rewritten"), [(2, 1), (1, 4), (0, 4)])
def test_erasure_rewrites_key_ranges_or_whole_loads_to_limit_part_count(
    spark, as_if_large, tmp_path, monkeypatch, max_split_parts, rewritten
):
    def list_partition_dirs():
        return {
            path.rpartition("/")[0] for path in read_history(spark, table).inputFiles()
        }

    monkeypatch.setattr(erasure, "MAX_SPLIT_PARTS", max_split_parts)
    table = f"{tmp_path}/history"
    rows = [(1, f"K{n:03d}", n, f"v{n}") for n in range(400)]
    ranges_df = make_df(spark, enumerate(["", "K1", "K2", "K3"]), "history_ranges")
    History.create(spark, table, ranges=ranges_df)
    append_history(make_cells_df(spark, rows), table)
    for erased_row in (rows.pop(), rows.pop(0)):
        dirs_before = list_partition_dirs()
        assert (
            erase(
                spark, table, make_erase_requests_df(spark, (erased_row[1], None, None))
            )
            == []
        )
        assert (
            len(dirs_before) == 4
            and len(dirs_before - list_partition_dirs()) == rewritten
        )
    assert_rows(stored(spark, table), rows)
    assert read_stored_values(table, "value") == {row[3] for row in rows}
    maintenance.roll_back(spark, table, 1)
    assert_rows(stored(spark, table), [])


def test_erasure_applies_to_archive_and_rejected_lines(spark, table, tmp_path):
    load_history(spark, write_file(tmp_path / "log", ["1\tA", "2\tB", "3"]), table)
    maintenance.apply_retention(spark, table, keep_from_ms=3000)
    erase(spark, table, make_erase_requests_df(spark, ("A", None, None), ("B", 0, 1)))
    assert read_stored_values(table, "value") == {"e", "f"}
    assert read_stored_values(table, "line") == {"2\tB", "3"}
    assert_rows(History(spark, table).archive().select("value", "load_id"), [("e", 1)])


def test_erasure_reports_files_from_earlier_runs_without_deleting_them(
    spark, table, monkeypatch
):
    monkeypatch.setattr(files, "_own_paths", set())
    history = History(spark, table)
    undeleted_paths = erase(
        spark, table, make_erase_requests_df(spark, ("B", 4000, None))
    )
    assert undeleted_paths == [f"{history.root}/{history.parts(CELLS)[-1]}"]
    assert files.exists(spark, undeleted_paths[0])
    assert_rows(visible(spark, table), [row for row in VISIBLE_CELLS if row[2] != "f"])


def test_refile_requires_time_zone_and_leaves_valid_history_unchanged(spark, tmp_path):
    table = f"{tmp_path}/history"
    load_history(
        spark, write_file(tmp_path / "log", [line("A", 0)]), table, "Asia/Shanghai"
    )
    with pytest.raises(TypeError, match="tz"):
        maintenance.refile(spark, table)
    maintenance.refile(spark, table, "Asia/Shanghai")
    assert_rows(visible(spark, table), [("A", -8 * 3_600_000, line("A", 0))])


def test_rebalanced_ranges_are_evenly_sized_except_for_hot_keys(spark, odd_dataset):
    cells = read_table_rows(odd_dataset, "history_cells")
    keys = [version[0] for version in {tuple(cell.values())[:4] for cell in cells}]
    ranges = sorted(history_range_rebalance(spark, odd_dataset).collect())
    assert ranges[0].start_key == "" and 8 <= len(ranges) <= 16
    end_keys = [row.start_key for row in ranges[1:]] + [chr(0x10FFFF)]
    for row, end_key in zip(ranges, end_keys, strict=True):
        assert row.cells == sum(row.start_key <= key < end_key for key in keys)
        count_after_start_key = sum(
            row.start_key < cell["row_key"] < end_key for cell in cells
        )
        assert count_after_start_key <= len(cells) * (1 / 16 + 0.002)
