"""Subscriber activity metrics over time.

Window functions never run over a subscriber's raw records. Records are pre-aggregated by second,
time bucket, day or week, so window size depends on the time range rather than the data volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    explode,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
    zeroifnull,
)

from subtrail.functions.times import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    day_number,
    day_to_date,
    floor_div,
    week_start_day,
)
from subtrail.operators.spells import merge_spans, to_spans
from subtrail.operators.versions import filter_log_cells

_ROLLING_WINDOW_DAYS = (7, 28)


def extract_events(cells: DataFrame) -> DataFrame:
    """Return the ``subscriber`` and ``ts_ms`` of every stored log record, including duplicates."""
    return filter_log_cells(cells).select(col("row_key").alias("subscriber"), "ts_ms")


def sessionize_events(events: DataFrame, max_gap_ms: int = 30 * MINUTE_MS) -> DataFrame:
    """Split each subscriber's events into numbered sessions at gaps longer than ``max_gap_ms``."""
    spans = to_spans(events, ["subscriber"], max_gap_ms)
    sessions = merge_spans(spans, ["subscriber"], max_gap_ms)
    return sessions.withColumnRenamed("spell_no", "session_no")


def find_peak_windows(events: DataFrame, window_ms: int = HOUR_MS) -> DataFrame:
    """Find each subscriber's busiest window of ``window_ms`` starting at one of their events.

    Events are partitioned by subscriber and time bucket (at least a day). The start of each bucket
    is replicated into the previous one, so windows that cross a boundary are complete. A window's
    event count is the difference between running totals.
    """
    bucket_ms = max(DAY_MS, window_ms)
    ts_ms = col("ts_ms")
    event_bucket = floor_div(ts_ms, bucket_ms)
    buckets = explode(
        sequence(floor_div(ts_ms - window_ms + 1, bucket_ms), event_bucket)
    )
    event_counts = (
        events.groupBy("subscriber", "ts_ms").count().withColumn("block", buckets)
    )

    def running_total(offset_ms: int) -> Column:
        bucket_window = Window.partitionBy("subscriber", "block").orderBy("ts_ms")
        frame = bucket_window.rangeBetween(Window.unboundedPreceding, offset_ms)
        return F.sum("count").over(frame)

    window_count = running_total(window_ms - 1) - running_total(0) + col("count")
    windows = event_counts.withColumn("in_span", window_count).filter(
        col("block") == event_bucket
    )
    return windows.groupBy("subscriber").agg(
        max_by(ts_ms, struct("in_span", -ts_ms)).alias("peak_start_ms"),
        F.max("in_span").alias("peak_events"),
        F.sum("count").alias("events"),
    )


def count_active_subscribers(events: DataFrame) -> DataFrame:
    """Compute exact daily counts of events and of active, new and rolling active subscribers.

    An active day adds a subscriber to a rolling count until that day leaves the window or their
    next active day supersedes it. Running sums of these entries and exits avoid a distinct count
    per window.
    """
    subscriber_window = Window.partitionBy("subscriber").orderBy("day")
    active_days = (
        events.groupBy("subscriber", day_number(col("ts_ms")).alias("day"))
        .count()
        .withColumn("is_first", lag("day").over(subscriber_window).isNull())
        .withColumn("wait", lead("day").over(subscriber_window) - col("day"))
    )
    gap_days = least("wait", lit(max(_ROLLING_WINDOW_DAYS))).alias("wait")
    counts_by_gap = active_days.groupBy("day", gap_days).agg(
        F.sum("count").alias("events"),
        count("*").alias("active"),
        count_if("is_first").alias("first_seen"),
    )
    # Span 0 marks the entry on the active day; other spans mark the exit from that rolling window.
    span = col("span")
    deltas = counts_by_gap.withColumn("span", explode(lit([0, *_ROLLING_WINDOW_DAYS])))
    daily_counts = deltas.groupBy(
        (col("day") + least("wait", "span")).alias("day")
    ).agg(
        *(
            F.sum(when(span == 0, col(n))).alias(n)
            for n in ("events", "active", "first_seen")
        ),
        *(
            F.sum(when(span == n, col("active"))).alias(f"left_{n}")
            for n in _ROLLING_WINDOW_DAYS
        ),
    )
    rolling_counts = (
        F.sum(zeroifnull("active") - zeroifnull(f"left_{days}"))
        .over(Window.orderBy("day"))
        .alias(f"active_{days}d")
        for days in _ROLLING_WINDOW_DAYS
    )
    event_date = day_to_date(col("day")).alias("event_date")
    metrics = daily_counts.select(
        event_date, "events", "active", "first_seen", *rolling_counts
    )
    return metrics.filter(col("events").isNotNull())


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for cohorts defined by each subscriber's first active week."""
    week = week_start_day(day_number(col("ts_ms"))).alias("week")
    active_weeks = events.select("subscriber", week).distinct()
    cohort = F.min("week").over(Window.partitionBy("subscriber"))
    counts = (
        active_weeks.withColumn("cohort", cohort)
        .groupBy(
            day_to_date(col("cohort")).alias("cohort_week"),
            floor_div(col("week") - col("cohort"), 7).cast("int").alias("weeks_since"),
        )
        .agg(count("*").alias("active"))
    )
    size = F.max("active").over(Window.partitionBy("cohort_week"))
    return counts.withColumns({"cohort_size": size, "retention": col("active") / size})


def build_activity_profiles(events: DataFrame) -> DataFrame:
    """Compute volume, recency, streaks and exact gaps from each subscriber's distinct timestamps."""
    subscriber_window = Window.partitionBy("subscriber")
    by_day = subscriber_window.orderBy("day")
    previous_last_ms = F.max("last_ms").over(
        by_day.rangeBetween(Window.unboundedPreceding, -1)
    )
    daily_gaps = _count_daily_gaps(events).withColumns(
        {
            "gap_ms": coalesce("gap_ms", col("first_ms") - previous_last_ms),
            "day_no": dense_rank().over(by_day).cast("long"),
        }
    )
    streak_window = Window.partitionBy("subscriber", col("day") - col("day_no"))
    gap_count = F.sum(when(isnotnull("gap_ms"), col("records")))
    gap_stats = daily_gaps.withColumns(
        {
            "streak_days": col("day") - F.min("day").over(streak_window) + 1,
            "past_middle": 2 * gap_count.over(subscriber_window.orderBy("gap_ms"))
            - gap_count.over(subscriber_window),
        }
    )
    lower_median = F.min(when(col("past_middle") >= 0, col("gap_ms")))
    upper_median = F.min(when(col("past_middle") > 0, col("gap_ms")))
    return gap_stats.groupBy("subscriber").agg(
        F.sum("records").alias("records"),
        F.min("first_ms").alias("first_ms"),
        F.max("last_ms").alias("last_ms"),
        F.max("day_no").alias("active_days"),
        F.max("streak_days").alias("longest_streak"),
        ((lower_median + upper_median) / 2).alias("median_gap_ms"),
        F.max("gap_ms").alias("longest_gap_ms"),
    )


def _count_daily_gaps(events: DataFrame) -> DataFrame:
    """Count distinct timestamps by subscriber, day and gap since the previous timestamp.

    The first timestamp of a day has a null gap. A day's gaps sum to less than a day, so there are
    at most 415 distinct gap lengths at one-second precision.
    """
    timestamps = events.select("subscriber", "ts_ms").distinct()
    day_window = Window.partitionBy("subscriber", "day").orderBy("ts_ms")
    return (
        timestamps.withColumn("day", day_number(col("ts_ms")))
        .withColumn("gap_ms", col("ts_ms") - lag("ts_ms").over(day_window))
        .groupBy("subscriber", "day", "gap_ms")
        .agg(
            count("*").alias("records"),
            F.min("ts_ms").alias("first_ms"),
            F.max("ts_ms").alias("last_ms"),
        )
    )
