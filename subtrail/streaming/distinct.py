"""Streaming deduplication and distinct counts over unbounded history.

A watermark would evict state too early, and one bad timestamp could advance it by decades. Spark's
``dropDuplicates`` would hold a second copy of the log in state and shuffle all duplicates of a
record to one task. Instead, these queries parse and deduplicate each micro-batch once, then
anti-join it against their own output, prefiltered by the micro-batch's keys.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from subtrail.functions.times import DAY_MS, hour_start, ms_to_wall_clock
from subtrail.operators.counts import sum_by
from subtrail.operators.joins import SizedLookup
from subtrail.operators.records import to_events
from subtrail.sources.dataset import LOG_LINE_SCHEMA
from subtrail.sources.store import Store
from subtrail.sources.tables import StagedChange, AppendOnlyTable, AggregateTable
from subtrail.streaming.runner import start_micro_batch_query

_CLEANED = AppendOnlyTable(
    "cleaned",
    "line string, subscriber string, ts_ms bigint, digest binary",
    key=("ts_ms", "digest"),
)
_VISITS = AppendOnlyTable(
    "visits", "hour_ms bigint, subscriber string", key=("hour_ms", "subscriber")
)
_LATE = AppendOnlyTable("late", LOG_LINE_SCHEMA, key=("line_id",))
_HOURS = AggregateTable(
    "hours",
    "hour_ms bigint, on_time bigint, late bigint, subscribers bigint",
    key=("hour_ms",),
)


def start_cleaned_log(
    lines: DataFrame, out: str, every: str | None = None
) -> StreamingQuery:
    """Append valid lines to a cleaned log, deduplicating by exact text.

    Lines are compared by SHA-256 digest, so the text of earlier lines is never reread.
    """

    def stage_batch(store: Store, batch_df: DataFrame) -> StagedChange:
        events = to_events(batch_df.select("line").distinct())
        records = SizedLookup.store(
            events.withColumn("digest", unhex(sha2("line", 256))), "records"
        )
        existing = _CLEANED.look_up(store, records)
        return _CLEANED.stage(
            store, records.table.join(existing, "digest", "left_anti")
        )

    return start_micro_batch_query(
        lines, Store(lines.sparkSession, out), stage_batch, every
    )


def read_cleaned_log(spark: SparkSession, path: str) -> DataFrame:
    """Read the deduplicated log written by ``start_cleaned_log``."""
    return _CLEANED.read(Store(spark, path)).drop("digest")


def start_hourly_volume(
    lines: DataFrame, out: str, every: str | None = None, late_after_ms: int = DAY_MS
) -> StreamingQuery:
    """Maintain exact event and distinct subscriber counts per event-time hour.

    Late lines are routed to a separate table. Lateness is based on each line's own arrival time,
    so a bad timestamp does not affect other lines.
    """
    deadline = ms_to_wall_clock(col("ts_ms") + late_after_ms)
    is_late = coalesce(col("arrived_at") > deadline, lit(False))

    def stage_batch(store: Store, batch_df: DataFrame) -> StagedChange:
        parsed = to_events(batch_df).select(
            hour_start(col("ts_ms")).alias("hour_ms"),
            when(~is_late, col("subscriber")).alias("subscriber"),
            when(is_late, struct(*batch_df.columns)).alias("late"),
        )
        events = SizedLookup.store(parsed, "events")
        visits = events.table.select(*_VISITS.key).dropna()
        existing = _VISITS.look_up(store, events.narrowed(visits))
        change = _VISITS.stage(
            store, visits.distinct().join(existing, list(_VISITS.key), "left_anti")
        )

        new_visits = _VISITS.stored(store, change.tables[_VISITS.name][-1:])
        hourly_counts = sum_by(
            ["hour_ms"],
            events.table.selectExpr(
                "hour_ms", "nvl2(late, 0, 1) on_time", "nvl2(late, 1, 0) late"
            ),
            new_visits.select("hour_ms", lit(1).alias("subscribers")),
        )
        late_lines = events.table.filter(isnotnull("late")).select("late.*")
        return (
            change | _HOURS.stage(store, hourly_counts) | _LATE.stage(store, late_lines)
        )

    return start_micro_batch_query(
        lines, Store(lines.sparkSession, out), stage_batch, every
    )


def read_hourly_volume(spark: SparkSession, path: str) -> DataFrame:
    """Read the hourly counts written so far by ``start_hourly_volume``."""
    return _HOURS.read(Store(spark, path))


def read_late_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines that ``start_hourly_volume`` classified as late."""
    return _LATE.read(Store(spark, path))
