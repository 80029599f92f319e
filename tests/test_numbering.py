"""Test that subscriber numbers stay stable, even after a job crash. All lines are synthetic."""

import pytest
from pyspark.sql.functions import desc

from subtrail.jobs import numbering
from subtrail.operators.numbering import with_global_row_number
from subtrail.sources.text import read_lines
from tests.helpers import SimulatedCrash, assert_rows, make_df, read_part_lines, stop

TIMESTAMP_SUFFIX = "2024-01-01 00:00:00\t\t"

# (line ID, batch ID, subscriber, expected subscriber number) for each valid line.
LOG = [
    (7, 1, "b", 2),
    (3, 1, "é", 1),
    (8, 1, "é", 1),
    (1, 4, "", 3),
    (2, 4, "b", 2),
    (0, 9, "B", 4),
]


def test_row_numbers_are_contiguous_across_partitions(spark, as_if_large):
    numbered_df = with_global_row_number(spark.range(1000), "place", [desc("id")])
    assert_rows(numbered_df, [(row_id, 1000 - row_id) for row_id in range(1000)])


def test_subscriber_numbers_are_stable_after_crash_and_batch_replay(
    spark, tmp_path, monkeypatch
):
    rows = [
        (line_id, batch_id, f"x\t{key}\t{TIMESTAMP_SUFFIX}")
        for line_id, batch_id, key, _ in LOG
    ]
    rows += [(-1, 1, "x\trejected\tnever"), (-2, 5, None)]
    lines_df = make_df(spark, rows, "line_id bigint, batch_id bigint, line string")
    registry_path = f"{tmp_path}/register"
    output_path = f"{tmp_path}/out"

    numbering.number_subscribers(
        lines_df.filter("batch_id = 1"), registry_path, output_path
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(numbering, "write_lines", stop)
        numbering.number_subscribers(
            lines_df.filter("batch_id < 9"), registry_path, output_path
        )
    for _ in range(2):
        numbering.number_subscribers(lines_df, registry_path, output_path)

    assert_rows(numbering.read_registry(spark, registry_path), {row[2:] for row in LOG})
    assert_rows(
        read_lines(spark, output_path),
        [(f"x\t{row[3]}\t{TIMESTAMP_SUFFIX}",) for row in LOG],
    )
    assert read_part_lines(f"{output_path}/batch=9") == [f"x\t4\t{TIMESTAMP_SUFFIX}"]
