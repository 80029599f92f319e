"""Forecast next week's hourly event volume for capacity planning.

Each hourly forecast is the product of three factors fitted on all earlier events: the weekday's
baseline volume, the recent level relative to baseline, and the hour's share of a normal day. The
first two are weighted medians, so they are robust to peak days and outages. Days are weighted by
volume, capped at a typical day's, so sparse days caused by bad timestamps have little influence.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, least, lit, percentile, pmod, zeroifnull

from subtrail.functions.times import HOUR_MS, floor_div
from subtrail.sources.scratch import materialize

_HOURS_PER_WEEK = 168
_LEVEL_DAYS = 7

# A day is normal if the ratio of its volume to its weekday baseline is within this range.
_NORMAL_RATIO_RANGE = (0.5, 1.5)


def forecast_week(events: DataFrame, start_ms: int) -> DataFrame:
    """Return the ``forecast`` and ``actual`` count for each of the 168 hours from ``start_ms``.

    The log is scanned once. Later steps process at most one row per hour that has events.
    """
    hour = floor_div(col("ts_ms") - start_ms, HOUR_MS)
    counts = materialize(events.groupBy(hour.alias("hour")).count(), "hourly-counts")
    weekdays, hours = _fit_seasonality(
        _with_calendar_features(counts.filter(col("hour") < 0))
    )
    week = events.sparkSession.range(_HOURS_PER_WEEK, numPartitions=1).toDF("hour")
    return (
        _with_calendar_features(week)
        .join(counts, "hour", "left")
        .join(weekdays, "weekday", "left")
        .join(hours, "hour_of_day", "left")
        .select(
            (col("hour") * HOUR_MS + start_ms).alias("hour_ms"),
            zeroifnull("count").alias("actual"),
            zeroifnull(col("expected") * col("share")).alias("forecast"),
        )
    )


def _fit_seasonality(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Estimate the ``expected`` volume per weekday and the ``share`` of each hour of the day."""
    volumes = history.groupBy("day", "weekday").agg(F.sum("count").alias("volume"))
    typical_volume = volumes.agg(
        _weighted_median("volume", "volume").cast("long")
    ).scalar()
    baseline = _weighted_median("volume", "weight").over(Window.partitionBy("weekday"))
    days = (
        volumes.withColumn("weight", least("volume", typical_volume))
        .withColumn("usual", baseline)
        .withColumn("level", col("volume") / col("usual"))
    )
    days = materialize(days, "daily-volumes")
    recent_days = days.orderBy(desc("day")).limit(_LEVEL_DAYS)
    level = recent_days.agg(_weighted_median("level", "weight")).scalar()
    weekdays = days.select("weekday", "usual").distinct()
    inliers = history.join(
        days.filter(col("level").between(*_NORMAL_RATIO_RANGE)), "day", "left_semi"
    )
    hours = inliers.groupBy("hour_of_day").agg(F.sum("count").alias("volume"))
    share = col("volume") / inliers.agg(F.sum("count")).scalar()
    return (
        weekdays.select("weekday", (col("usual") * level).alias("expected")),
        hours.select("hour_of_day", share.alias("share")),
    )


def _weighted_median(value_col: str, weight_col: str) -> Column:
    return percentile(value_col, 0.5, col(weight_col))


def _with_calendar_features(hours: DataFrame) -> DataFrame:
    day = floor_div(col("hour"), 24)
    return hours.withColumns(
        {"day": day, "weekday": pmod(day, lit(7)), "hour_of_day": pmod("hour", lit(24))}
    )
