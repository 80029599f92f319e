"""Streaming count aggregations over log lines.

Spark keeps one small state row per key and partially aggregates each micro-batch before the
shuffle. Only updated keys are written. There is no watermark, because late data is always counted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, window
from pyspark.sql.streaming import StreamingQuery

from subtrail.functions.times import wall_clock_to_ms
from subtrail.operators.counts import count_by_day, count_by_subscriber
from subtrail.operators.records import (
    BAD_TIME,
    TOO_FEW_FIELDS,
    drop_empty,
    parse_lines,
    rejection_counts,
    to_records,
)
from subtrail.settings import overridden, get_shuffle_partitions
from subtrail.sources.store import Store
from subtrail.sources.tables import UpsertTable
from subtrail.streaming.runner import start_micro_batch_query

# Every state store partition writes files in every micro-batch, so cap the partition count for
# time-based keys, whose cardinality does not grow with data volume.
_LOW_CARDINALITY_PARTITIONS = 32

_COUNTS = UpsertTable("counts", "key string, cnt bigint", key=("key",))
_WINDOWS = UpsertTable(
    "windows",
    "window_ms bigint, lines bigint, too_few_fields bigint, bad_time bigint, rejected_share double",
    key=("window_ms",),
)


def start_subscriber_counts(
    lines: DataFrame, out: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of line counts per subscriber key."""
    counts = count_by_subscriber(to_records(drop_empty(lines)))
    return start_micro_batch_query(
        counts, Store(lines.sparkSession, out), _COUNTS.stage, every
    )


def start_day_counts(
    lines: DataFrame, out: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of line counts per day key. Late data can update any day."""
    return _start_low_cardinality_query(
        count_by_day(to_records(drop_empty(lines))), _COUNTS, out, every
    )


def read_current_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``key`` and ``cnt`` rows written so far by the subscriber or day count query."""
    return _COUNTS.read(Store(spark, path))


def start_error_rate(
    lines: DataFrame, out: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the rejection rate over 1-hour arrival-time windows sliding every 15 minutes."""
    records = parse_lines(lines.filter(col("arrived_at").isNotNull()))
    windows = records.groupBy(window("arrived_at", "1 hour", "15 minutes")).agg(
        count("*").alias("lines"), *rejection_counts()
    )
    rates = windows.select(
        wall_clock_to_ms(col("window.start")).alias("window_ms"),
        "lines",
        TOO_FEW_FIELDS,
        BAD_TIME,
        ((col(TOO_FEW_FIELDS) + col(BAD_TIME)) / col("lines")).alias("rejected_share"),
    )
    return _start_low_cardinality_query(rates, _WINDOWS, out, every)


def read_error_rate(spark: SparkSession, path: str) -> DataFrame:
    """Read the windows written so far by ``start_error_rate``."""
    return _WINDOWS.read(Store(spark, path))


def _start_low_cardinality_query(
    aggregates: DataFrame, table: UpsertTable, out: str, every: str | None
) -> StreamingQuery:
    spark = aggregates.sparkSession
    num_partitions = min(get_shuffle_partitions(spark), _LOW_CARDINALITY_PARTITIONS)
    with overridden(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
        return start_micro_batch_query(
            aggregates, Store(spark, out), table.stage, every
        )
