"""Tests for running corpus queries from the CLI, on empty tables, and after executor loss."""

import pyarrow.parquet as pq
import pytest

from subtrail.llm.__main__ import QUERIES, main
from tests.helpers import assert_rows, collect_rows


def test_cli_writes_query_result(spark, small_dataset, tmp_path):
    main(["balanced_shards", small_dataset, f"{tmp_path}/out"])
    expected = collect_rows(QUERIES["balanced_shards"](spark, small_dataset))
    assert_rows(spark.read.parquet(f"{tmp_path}/out"), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_return_no_rows(spark, small_dataset, tmp_path, name):
    for table_name in ("documents", "benchmark", "embeddings", "conversations"):
        empty_table = pq.read_schema(
            f"{small_dataset}/{table_name}.parquet"
        ).empty_table()
        pq.write_table(empty_table, tmp_path / f"{table_name}.parquet")
    assert QUERIES[name](spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "name", ["suffix_array_dedup", "passage_dedup", "balanced_shards"]
)
def test_result_is_unchanged_after_shuffle_output_loss(spark, small_dataset, name):
    result = QUERIES[name](spark, small_dataset)
    expected = sorted(result.collect())
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(result.collect()) == expected
