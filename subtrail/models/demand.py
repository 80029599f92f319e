"""Daily demand index, adjusted for the subscribers present on each date.

The model is ``events(subscriber, date) = rate(subscriber) * index(date)``, over each subscriber's
activity span (first to last event date). It is fitted by alternating rate and index updates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping, lit

from subtrail.functions.times import day_number, day_to_date
from subtrail.sources.scratch import materialize

# Sums over activity spans are differences of running totals. Decimals keep those exact, which
# matters for outlying dates whose values are tiny relative to the rest.
_EXACT_DECIMAL_TYPE = "decimal(38,20)"


def demand_index(events: DataFrame, iterations: int = 10) -> DataFrame:
    """Return ``events``, ``present`` subscribers and the demand index for each date with events.

    Subscribers with the same first and last date share a denominator, so they are pre-aggregated
    into one activity span. The log is scanned once; iterations only read span and date aggregates.
    """
    if iterations < 1:
        raise ValueError(f"at least one iteration is needed, not {iterations}")
    summary = materialize(_aggregate_event_counts(events), "stays-and-dates")
    spans = summary.filter("NOT is_date")
    dates = summary.filter("is_date").selectExpr("first_day AS day", "events")
    indexes = _materialize_cumulative_indexes(
        dates.withColumn("demand_index", lit(1.0))
    )
    for _ in range(iterations):
        indexes = _materialize_cumulative_indexes(
            _estimate_indexes(dates, _estimate_rates(spans, indexes))
        )
    event_date = day_to_date(col("day")).alias("event_date")
    return indexes.select(event_date, "events", "present", "demand_index")


def _aggregate_event_counts(events: DataFrame) -> DataFrame:
    """Count events per activity span and per date in a single pass over the log."""
    event_days = events.select("subscriber", day_number(col("ts_ms")).alias("day"))
    grouped = event_days.withColumn("seen", col("day")).groupingSets(
        [["subscriber"], ["day"]], "subscriber", "day"
    )
    spans = grouped.agg(
        (grouping("subscriber") == 1).alias("is_date"),
        F.min("seen").alias("first_day"),
        F.max("seen").alias("last_day"),
        count("*").alias("events"),
    )
    return spans.groupBy("is_date", "first_day", "last_day").agg(
        F.sum("events").alias("events"), count("*").alias("subscribers")
    )


def _materialize_cumulative_indexes(indexes: DataFrame) -> DataFrame:
    """Materialize the indexes, one row per date, with exclusive and inclusive running totals."""
    index = f"CAST(demand_index AS {_EXACT_DECIMAL_TYPE})"
    running_total = f"sum({index}) OVER (ORDER BY day)"
    totals = f"struct({running_total} - {index} AS before, {running_total} AS through) AS totals"
    return materialize(indexes.selectExpr("*", totals), "indexes")


def _estimate_rates(spans: DataFrame, indexes: DataFrame) -> DataFrame:
    """Add each span's total ``rate``: its event count divided by the sum of its daily indexes."""
    totals = indexes.select("day", "totals")
    exposure = "CAST(at_last.through - at_first.before AS double)"
    return (
        spans.join(totals.toDF("first_day", "at_first"), "first_day")
        .join(totals.toDF("last_day", "at_last"), "last_day")
        .selectExpr("*", f"CAST(events / {exposure} AS {_EXACT_DECIMAL_TYPE}) AS rate")
    )


def _estimate_indexes(dates: DataFrame, rates: DataFrame) -> DataFrame:
    """Divide each date's event count by the total rate of the spans covering that date."""
    deltas = rates.selectExpr(
        "stack(2, first_day, rate, subscribers, last_day + 1, -rate, -subscribers)"
        " AS (day, rate, subscribers)"
    )
    daily = dates.unionByName(deltas, allowMissingColumns=True).groupBy("day")
    totals = daily.sum("events", "rate", "subscribers").toDF(
        "day", "events", "rate", "subscribers"
    )
    return totals.selectExpr(
        "day",
        "events",
        "sum(subscribers) OVER (ORDER BY day) AS present",
        "try_divide(events, CAST(sum(rate) OVER (ORDER BY day) AS double)) AS demand_index",
    ).filter("events IS NOT NULL")
