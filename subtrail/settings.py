"""Spark session settings that control task and partition sizing."""

import math
import re
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

ROWS_PER_SALT = "spark.subtrail.rowsPerSalt"

_SIZE_UNITS = ("", "k", "m", "g", "t", "p")

_SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"
_OPEN_COST = "spark.sql.files.openCostInBytes"
_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MERGED_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

_SMALL_FILES_PER_TASK = 512

# During a sort, cells occupy about 10x their Parquet size and 5x their shuffle size.
_SORTED_FILE_BYTES = 16 << 20
_SORTED_SHUFFLE_BYTES = 32 << 20


def get_rows_per_salt(spark: SparkSession) -> int:
    """Return the target number of rows per key that one task handles in a salted join."""
    return int(spark.conf.get(ROWS_PER_SALT, "100000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the broadcast join threshold in bytes; negative if broadcasting is disabled."""
    return get_size_as_bytes(spark, "spark.sql.autoBroadcastJoinThreshold")


def get_size_as_bytes(spark: SparkSession, key: str) -> int:
    """Parse a size setting such as ``64MB`` into bytes."""
    size = spark.conf.get(key).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size).groups()
    return int(number) * 1024 ** _SIZE_UNITS.index(unit)


def get_window_group_limit_threshold(spark: SparkSession) -> int:
    """Return the largest N for which Spark applies a per-group top-N limit before the shuffle."""
    return int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold"))


@contextmanager
def overridden(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def file_stream_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that reduces the task count when streaming many small files.

    By default, Spark lists each file of a batch in a separate task and reads 32 small files per
    task, and every task sends a few kilobytes back to the driver.
    """
    listing_tasks = min(
        int(spark.conf.get(_LISTING_TASKS)), spark.sparkContext.defaultParallelism
    )
    bytes_per_file = get_size_as_bytes(spark, _SPLIT_BYTES) // _SMALL_FILES_PER_TASK
    open_cost = min(get_size_as_bytes(spark, _OPEN_COST), max(bytes_per_file, 1))
    return overridden(
        spark, {_LISTING_TASKS: str(listing_tasks), _OPEN_COST: str(open_cost)}
    )


def bounded_sort_settings(
    spark: SparkSession, stored_bytes: int = 0
) -> AbstractContextManager[None]:
    """Return a context manager that caps partition sizes for sorting a table of ``stored_bytes``.

    Scan and shuffle partition counts scale with the table size. Session settings that already
    produce smaller partitions are preserved.
    """
    split_bytes = min(get_size_as_bytes(spark, _SPLIT_BYTES), _SORTED_FILE_BYTES)
    advisory_bytes = min(get_size_as_bytes(spark, _MERGED_BYTES), _SORTED_SHUFFLE_BYTES)
    configured_partitions = int(
        spark.conf.get(_INITIAL_PARTITIONS, None) or get_shuffle_partitions(spark)
    )
    num_partitions = max(
        configured_partitions, math.ceil(stored_bytes / _SORTED_FILE_BYTES)
    )
    overrides = {
        _SPLIT_BYTES: split_bytes,
        _MERGED_BYTES: advisory_bytes,
        _INITIAL_PARTITIONS: num_partitions,
        "spark.sql.shuffle.partitions": num_partitions,
    }
    return overridden(spark, {key: str(value) for key, value in overrides.items()})
