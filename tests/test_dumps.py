"""Tests for text dump export and import. All cells and malformed dumps are synthetic."""

import bz2

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from subtrail.jobs.dumps import dump_history, import_dump
from subtrail.settings import overridden
from subtrail.sources.history import History
from tests.helpers import assert_rows, make_df, read_part_lines, write_file

CELL_HEADER = "rowKey: Afamily: f qualifier: q timestamp: 1970/01/01 08:00:00"
TIME_ZONE = "Asia/Shanghai"


def import_and_read_cells(spark, inputs, table):
    import_dump(spark, inputs, table, TIME_ZONE)
    return History(spark, table).cells("printed bigint").drop("load_id", "batch_id")


def test_dump_round_trip_with_many_input_splits(spark, tmp_path):
    preserved = [
        ("A", "f", "q", 1000 * n, [CELL_HEADER, "", " padded "][n % 3])
        for n in range(-30, 1)
    ]
    preserved += [(f"{CELL_HEADER}\x85", "family:", "", 0, "")]
    same_second = [("", "m", "q", -1, "newest"), ("", "m", "q", -1000, "older")]
    omitted = [
        ("B", "f", "q", 0, "a\rb"),
        ("B", "f", " ", 0, "v"),
        ("B", "f", "q", 2**62, "v"),
    ]
    cells_df = make_df(
        spark,
        [(*cell, 1) for cell in preserved + same_second + omitted],
        "history_cells",
    )
    history = History.create(spark, f"{tmp_path}/old", cells=cells_df)
    dump_history(spark, history.root, f"{tmp_path}/dump", TIME_ZONE)
    lines = read_part_lines(tmp_path / "dump")
    assert len(lines) == 2 * len(preserved + same_second) and CELL_HEADER in lines[::2]
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "170"}):
        imported_df = import_and_read_cells(
            spark, f"{tmp_path}/dump", f"{tmp_path}/new"
        )
    assert_rows(
        imported_df,
        [*((*cell, 1) for cell in preserved), ("", "m", "q", -1000, "newest", 2)],
    )


def test_files_with_same_name_are_parsed_separately(spark, tmp_path):
    inputs = [
        write_file(tmp_path / "one/dump", [CELL_HEADER, "first"]),
        write_file(tmp_path / "two/dump", [CELL_HEADER, "second"]),
        write_file(
            tmp_path / "two/dump.bz2", bz2.compress(f"{CELL_HEADER}\nthird".encode())
        ),
    ]
    assert_rows(
        import_and_read_cells(spark, inputs, f"{tmp_path}/new"),
        [("A", "f", "q", 0, "first", 3)],
    )


@pytest.mark.parametrize(
    "ending", [[CELL_HEADER], ["junk", "v"], [CELL_HEADER.replace("/01 ", "/32 "), "v"]]
)
def test_malformed_dump_fails_without_committing(spark, tmp_path, ending):
    dump_path = write_file(tmp_path / "dump", [CELL_HEADER, "v", *ending])
    with pytest.raises(
        (Py4JJavaError, PySparkException), match="cell 2 of dump has a malformed"
    ):
        import_dump(spark, dump_path, f"{tmp_path}/new")
    assert History(spark, f"{tmp_path}/new").commit_no == 0
