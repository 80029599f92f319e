"""Log volume metrics: breakdowns by subscriber and day, activity gaps and anomalies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    grouping,
    lag,
    lit,
    row_number,
    sequence,
    size,
    sort_array,
    when,
    zeroifnull,
)

from subtrail.functions.fields import day_key, subscriber_key
from subtrail.functions.times import (
    MINUTE_MS,
    SECOND_MS,
    day_number,
    day_to_date,
    floor_div,
)
from subtrail.operators.counts import count_by_subscriber, key_by_subscriber, with_rank
from subtrail.operators.records import drop_empty, to_events, to_records
from subtrail.operators.spells import merge_spans, to_spans
from subtrail.sources.scratch import materialize


def count_pairs(lines: DataFrame) -> DataFrame:
    """Count non-empty lines by ``subscriber`` and ``day_key``."""
    keys = (
        subscriber_key(col("tel")).alias("subscriber"),
        day_key(col("time_text")).alias("day_key"),
    )
    return to_records(drop_empty(lines)).groupBy(*keys).agg(count("*").alias("cnt"))


def rollup_counts(lines: DataFrame) -> DataFrame:
    """Count lines by subscriber and day, with subtotals for each dimension and a grand total.

    Subtotals use the pre-aggregated counts, so raw lines are not replicated per grouping set.
    """
    counts = count_pairs(lines)
    level = (
        when(grouping("day_key") == 1, "subscriber")
        .when(grouping("subscriber") == 1, "day")
        .otherwise("pair")
    )
    grouping_sets = [["subscriber", "day_key"], ["subscriber"], ["day_key"]]
    subtotals = counts.groupingSets(grouping_sets, "subscriber", "day_key").agg(
        level.alias("level"), F.sum("cnt").alias("cnt")
    )
    # Compute the grand total separately: a grouping set would return no row for an empty log.
    total = counts.agg(
        lit("total").alias("level"), zeroifnull(F.sum("cnt")).alias("cnt")
    )
    rollup = subtotals.unionByName(total, allowMissingColumns=True).fillna("*")
    return rollup.select("level", "subscriber", "day_key", "cnt")


def top_subscribers_per_day(lines: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` subscribers by line count per day key, with their share of its lines.

    Spark limits each day to ``n`` subscribers per task before shuffling for the ranking window.
    """
    counts = count_pairs(lines)
    rank_window = Window.partitionBy("day_key").orderBy(desc("cnt"), "subscriber")
    top_n = counts.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= n
    )
    day_totals = counts.groupBy("day_key").agg(F.sum("cnt").alias("day_cnt"))
    share = (col("cnt") / col("day_cnt")).alias("day_share")
    return top_n.join(day_totals, "day_key").select(
        "day_key", "place", "subscriber", "cnt", share
    )


def compute_count_distribution(lines: DataFrame) -> DataFrame:
    """Build a histogram of lines per subscriber, with cumulative subscribers and share of lines.

    Cumulative columns cover subscribers with at least that many lines. The unpartitioned window
    holds one row per distinct count: at most sqrt(2N) rows for N lines.
    """
    counts = count_by_subscriber(to_records(drop_empty(lines)))
    histogram = counts.groupBy("cnt").agg(count("*").alias("subscribers"))
    running_window = Window.orderBy(desc("cnt"))
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    line_count = F.sum(col("cnt") * col("subscribers"))
    return histogram.withColumns(
        {
            "subscribers_at_least": F.sum("subscribers").over(running_window),
            "line_share_at_least": line_count.over(running_window)
            / line_count.over(total_window),
        }
    )


def count_deduplicated_lines(lines: DataFrame) -> DataFrame:
    """Count total, distinct and cross-file duplicate lines per subscriber; rank by distinct count."""
    by_line = drop_empty(lines).groupBy("line")
    line_counts = by_line.agg(
        count("*").alias("copies"),
        (F.min("file_path") != F.max("file_path")).alias("in_several_files"),
    )
    counts = (
        key_by_subscriber(to_records(line_counts))
        .groupBy("key")
        .agg(
            F.sum("copies").alias("cnt"),
            count("*").alias("distinct_cnt"),
            count_if("in_several_files").alias("cross_file"),
        )
    )
    return with_rank(
        materialize(counts, "counts"), by="distinct_cnt", name="distinct_rank"
    )


def find_activity_gaps(lines: DataFrame, max_gap_ms: int = 30 * MINUTE_MS) -> DataFrame:
    """Find gaps longer than ``max_gap_ms`` in which no subscriber has a record.

    Activity intervals are merged per day, in parallel. Only the merged intervals, roughly one per
    day plus one per gap, are then sorted globally.
    """
    spans = to_spans(to_events(lines), [], max_gap_ms)
    daily_spans = spans.withColumn("day", day_number(col("start_ms")))
    gaps = merge_spans(daily_spans, ["day"], max_gap_ms).select(
        lag("end_ms").over(Window.orderBy("start_ms")).alias("from_ms"),
        col("start_ms").alias("until_ms"),
    )
    duration_ms = col("until_ms") - col("from_ms")
    long_gaps = gaps.filter(duration_ms > max_gap_ms)
    return long_gaps.withColumn("silent_seconds", floor_div(duration_ms, SECOND_MS))


def detect_volume_anomalies(
    lines: DataFrame,
    baseline_days: int = 14,
    high_ratio: float = 1.5,
    low_ratio: float = 0.5,
) -> DataFrame:
    """Flag dates whose volume is far from the median of the prior ``baseline_days`` calendar days.

    Each date's count is exploded to the dates whose baseline includes it. This also fills in dates
    without records and avoids a date spine, which bad timestamps could extend over decades.
    """
    counts = to_events(lines).groupBy(day_number(col("ts_ms")).alias("day")).count()
    exploded = counts.withColumn("age", explode(sequence(lit(0), lit(baseline_days))))
    daily = exploded.groupBy(
        day_to_date(col("day") + col("age")).alias("event_date")
    ).agg(
        F.sum(when(col("age") == 0, col("count")).otherwise(0)).alias("cnt"),
        collect_list(when(col("age") > 0, col("count"))).alias("earlier"),
    )
    zero_padding = array_repeat(lit(0).cast("long"), baseline_days - size("earlier"))
    sorted_counts = concat(zero_padding, sort_array("earlier"))
    median = (
        sorted_counts[(baseline_days - 1) // 2] + sorted_counts[baseline_days // 2]
    ) / 2
    cnt, baseline = col("cnt"), col("baseline")
    flag = (
        when(baseline == 0, "no_baseline")
        .when(cnt > high_ratio * baseline, "high")
        .when(cnt < low_ratio * baseline, "low")
        .otherwise("normal")
    )
    with_baseline = daily.withColumn("baseline", median).filter(
        (cnt > 0) | (baseline > 0)
    )
    return with_baseline.select("event_date", "cnt", "baseline", flag.alias("flag"))
