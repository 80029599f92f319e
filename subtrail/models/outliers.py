"""Detect subscribers that look like bots or like keys shared by many people.

Each subscriber is scored on a few features, all of which increase as behaviour gets less human.
Baselines are estimated from the subscriber population, using quantiles robust to outliers.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    greatest,
    lag,
    lit,
    log,
    percentile_approx,
    pmod,
    sqrt,
    struct,
    when,
)

from subtrail.functions.times import day_number, hour_number
from subtrail.operators.counts import with_rank
from subtrail.sources.scratch import materialize

FEATURES = ("volume", "all_hours", "burst", "clockwork")

# Z-score of the 90th percentile of a normal distribution.
_P90_Z_SCORE = 1.2816

# Lower bound on a feature's spread, so that a near-constant feature cannot dominate the score.
_MIN_SPREAD = 0.1


def subscriber_traits(events: DataFrame) -> DataFrame:
    """Compute each subscriber's ``events`` count and these features:

    - ``volume``: the log of the event count.
    - ``all_hours``: the effective fraction of the day's 24 hours in use; lower for humans.
    - ``burst``: the log ratio of events in the busiest clock hour to the median active hour.
    - ``clockwork``: the fraction of gaps between records that match the previous gap.
    """
    day_window = Window.partitionBy("subscriber", day_number(col("ts_ms"))).orderBy(
        "ts_ms"
    )
    lag1_ts, lag2_ts = (lag("ts_ms", offset).over(day_window) for offset in (1, 2))
    gap = col("ts_ms") - lag1_ts
    previous_gap = lag1_ts - lag2_ts
    hourly_stats = (
        events.groupBy("subscriber", "ts_ms")
        .count()
        .withColumn("repeats_gap", F.abs(gap - previous_gap) <= 0.02 * gap)
        .groupBy("subscriber", hour_number(col("ts_ms")).alias("hour"))
        .agg(
            F.sum("count").alias("events"),
            count("repeats_gap").alias("gaps"),
            count_if("repeats_gap").alias("repeated_gaps"),
        )
    )
    hour_window = Window.partitionBy("subscriber", pmod("hour", lit(24)))
    subscriber_window = Window.partitionBy("subscriber")
    hour_share = F.sum("events").over(hour_window) / F.sum("events").over(
        subscriber_window
    )
    entropy = -F.sum(col("events") * log("hour_share")) / F.sum("events")
    return (
        hourly_stats.withColumn("hour_share", hour_share)
        .groupBy("subscriber")
        .agg(
            F.sum("events").alias("events"),
            log(F.sum("events")).alias("volume"),
            (exp(entropy) / 24).alias("all_hours"),
            log(F.max("events") / F.median("events")).alias("burst"),
            # Smooth the ratio with ten extra gaps so that a few chance matches have little effect.
            (F.sum("repeated_gaps") / (F.sum("gaps") + 10)).alias("clockwork"),
        )
    )


def rank_outliers(events: DataFrame) -> DataFrame:
    """Return all subscribers with their features, ``score``, ``score_rank`` and main ``reason``.

    Each feature is converted to a robust z-score around the median, floored at zero. The score is
    the Euclidean norm of those z-scores, so typical subscribers score below about 3.
    """
    features = materialize(subscriber_traits(events), "subscriber-traits")
    baselines = features.agg(
        *(percentile_approx(name, [0.5, 0.9]) for name in FEATURES)
    ).first()
    z_scores = {}
    for name, quantiles in zip(FEATURES, baselines, strict=True):
        median, p90 = quantiles or (0.0, 0.0)
        spread = max((p90 - median) / _P90_Z_SCORE, _MIN_SPREAD)
        z_scores[name] = greatest((col(name) - median) / spread, lit(0.0))
    top_feature = greatest(
        *(
            struct(z.alias("by"), lit(name).alias("trait"))
            for name, z in z_scores.items()
        )
    )
    # Rounding to three decimals also bounds the number of distinct scores the ranking must sort.
    score = F.round(sqrt(sum(z * z for z in z_scores.values())), 3)
    scored = features.withColumns(
        {"score": score, "reason": when(score > 0, top_feature["trait"])}
    )
    return with_rank(scored, by="score", name="score_rank")
