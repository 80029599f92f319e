"""Check shard assignment against a global cumulative sum of document sizes."""

import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from subtrail.llm.queries import balanced_shards
from subtrail.llm.sharding import assign_shards, write_shards
from subtrail.settings import overridden
from tests.helpers import assert_rows, get_executed_plan, read_table_rows
from tests.llm.corpora import documents


def brute_force(rows, num_shards):
    rows_with_size = [(*row, len((row[1] or "").encode()) + 1) for row in rows]
    total_bytes = sum(row[2] for row in rows_with_size)
    offset = 0
    shard_counts = Counter()
    for doc_id, text, size in sorted(
        rows_with_size, key=lambda row: (row[0], row[1] is not None, row[1])
    ):
        shard = (2 * offset + size) * num_shards // (2 * total_bytes)
        yield doc_id, text, size, offset, shard, shard_counts[shard]
        offset += size
        shard_counts[shard] += 1


@pytest.mark.parametrize(("shards", "partitions"), [(1, 3), (7, 1), (16, 50), (500, 3)])
def test_edge_case_rows_across_partition_counts(spark, shards, partitions):
    rng = random.Random(shards)
    rows = [(rng.randrange(-300, 300), "é" * rng.randrange(200)) for _ in range(400)]
    rows += [
        (1000, None),
        (1001, ""),
        (5, "x" * 50_000),
        (2**63 - 1, "last"),
        rows[0],
        rows[0],
    ]
    with overridden(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        assert_rows(
            assign_shards(documents(spark, rows), shards), brute_force(rows, shards)
        )


def test_assigns_slots_to_rows_with_null_ids(spark):
    rows = [(None, f"text {n:02}") for n in range(40)] + [
        (n, f"text {n:02}") for n in range(40)
    ]
    assignments_df = assign_shards(documents(spark, rows), 4).select("shard", "slot")
    assert_rows(
        assignments_df, [(shard, slot) for shard in range(4) for slot in range(20)]
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_fewer_rows_than_shards(spark, rows):
    assert_rows(assign_shards(documents(spark, rows), 16), brute_force(rows, 16))


def test_writes_one_sorted_file_per_shard(spark, tmp_path):
    write_shards(
        documents(spark, [(n, "abc") for n in range(30)][::-1]), f"{tmp_path}/out", 3
    )
    files = sorted(tmp_path.glob("out/shard=*/*.parquet"))
    actual = [pq.ParquetFile(file).read()["doc_id"].to_pylist() for file in files]
    assert actual == [list(range(start, start + 10)) for start in (0, 10, 20)]


def test_query_shuffles_once_without_single_partition_exchange(spark, medium_dataset):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(medium_dataset, "documents")
    ]
    expected = [
        (doc_id, size, zlib.crc32(text.encode()), "bytes", shard, slot, None, offset)
        for doc_id, text, size, offset, shard, slot in brute_force(rows, 16)
    ]
    result = balanced_shards(spark, medium_dataset)
    assert_rows(result, expected)
    plan = get_executed_plan(result)
    assert plan.count("Exchange") == 1 and "SinglePartition" not in plan
