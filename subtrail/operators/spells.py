"""Sessionization: group events into sessions separated by inactivity gaps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from subtrail.functions.times import floor_div


def to_spans(
    events: DataFrame, group_cols: Sequence[str], max_gap_ms: int
) -> DataFrame:
    """Aggregate events to ``start_ms``, ``end_ms`` and ``events`` per group and time bucket.

    Buckets are ``max_gap_ms`` wide, so all events in a bucket belong to the same session. Each
    group has at most one span per bucket regardless of volume: 48 a day for a 30-minute gap.
    """
    time_bucket = floor_div(col("ts_ms"), max_gap_ms).alias("_slot")
    spans = events.groupBy(*group_cols, time_bucket).agg(
        F.min("ts_ms").alias("start_ms"),
        F.max("ts_ms").alias("end_ms"),
        count("*").alias("events"),
    )
    return spans.drop("_slot")


def merge_spans(
    spans: DataFrame, group_cols: Sequence[str], max_gap_ms: int
) -> DataFrame:
    """Merge each group's spans that overlap or are at most ``max_gap_ms`` apart into sessions.

    Sessions are numbered from 1 in ``spell_no`` and can be merged again with additional spans.
    """
    window = Window.partitionBy(*group_cols).orderBy("start_ms", "end_ms")
    prev_max_end_ms = F.max("end_ms").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = coalesce(
        col("start_ms") - prev_max_end_ms > max_gap_ms, lit(True)
    )
    return (
        spans.withColumn("_opens", is_session_start.cast("long"))
        .withColumn("spell_no", F.sum("_opens").over(window))
        .groupBy(*group_cols, "spell_no")
        .agg(
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            F.sum("events").alias("events"),
        )
    )
