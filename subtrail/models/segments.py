"""Segment subscribers by hourly activity profile using k-means."""

import json
import logging
import math
from itertools import pairwise

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_position,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    from_json,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    transform,
    try_element_at,
    var_pop,
    zeroifnull,
    zip_with,
)

from subtrail.functions.times import hour_of_day
from subtrail.sources import files

log = logging.getLogger(__name__)

HOURS_PER_DAY = 24

_SEEDS = range(5)
_MODEL_SCHEMA = "segment int, centre array<double>"


def build_hourly_profiles(events: DataFrame, min_events: int = 20) -> DataFrame:
    """Build a ``profile`` of event shares by hour of day for each subscriber with enough events."""
    counts = events.groupBy(
        "subscriber", hour_of_day(col("ts_ms")).alias("hour")
    ).count()
    counts_by_hour = map_from_entries(collect_list(struct("hour", "count")))
    subscribers = counts.groupBy("subscriber").agg(
        F.sum("count").alias("events"), counts_by_hour.alias("by_hour")
    )
    profile = transform(
        sequence(lit(0).cast("long"), lit(HOURS_PER_DAY - 1)),
        lambda hour: zeroifnull(try_element_at("by_hour", hour)) / col("events"),
    )
    eligible_subscribers = subscribers.filter(col("events") >= min_events)
    return eligible_subscribers.select("subscriber", "events", profile.alias("profile"))


def learn_segments(profiles: DataFrame, model_path: str, k: int = 4) -> None:
    """Fit up to ``k`` segments on materialized profiles and save their centroids."""
    centroids = [
        row.profile for row in profiles.select("profile").distinct().take(k + 1)
    ]
    if len(centroids) > k:
        centroids = _fit_centroids(profiles, k)
    spark = profiles.sparkSession
    model_cols = posexplode(_centroids_literal(sorted(centroids))).alias(
        "segment", "centre"
    )
    with files.new_output(spark, model_path) as staging_path:
        spark.range(1, numPartitions=1).select(model_cols).write.parquet(staging_path)


def assign_segments(profiles: DataFrame, model_path: str) -> DataFrame:
    """Assign each subscriber, known or new, to the ``segment`` with the nearest saved centroid.

    ``sq_distance`` is the squared distance to that segment's mean profile within ``profiles``.
    """
    model = profiles.sparkSession.read.schema(_MODEL_SCHEMA).parquet(model_path)
    centroids = _centroids_literal([row.centre for row in sorted(model.collect())])
    distances = transform(centroids, _squared_distance_to)
    nearest_segment = (array_position(distances, array_min(distances)) - 1).cast("int")
    assigned = profiles.withColumn("segment", nearest_segment)
    mean_profile = array(
        *(expr(f"avg(profile[{hour}])") for hour in range(HOURS_PER_DAY))
    )
    segment_means = broadcast(
        assigned.groupBy("segment").agg(mean_profile.alias("mean"))
    )
    return assigned.join(segment_means, "segment", "left").select(
        "subscriber",
        "events",
        "segment",
        _squared_distance_to(col("mean")).alias("sq_distance"),
    )


def _fit_centroids(profiles: DataFrame, k: int) -> list[list[float]]:
    """Fit k-means, retrying with a new seed if a cluster is empty or the baseline fits better."""
    features = profiles.select(array_to_vector(col("profile")).alias("features"))
    baseline_cost = _compute_baseline_cost(profiles, k)
    candidates = []
    for seed in _SEEDS:
        model = KMeans(k=k, seed=seed, tol=1e-3).fit(features)
        cost = (
            model.summary.trainingCost if all(model.summary.clusterSizes) else math.inf
        )
        candidates.append(
            (cost, [centroid.tolist() for centroid in model.clusterCenters()])
        )
        if cost <= baseline_cost * 1.01:
            break
    else:
        log.warning(
            "the segments fit worse than grouping by the busiest part of the day"
        )
    return min(candidates)[1]


def _compute_baseline_cost(profiles: DataFrame, num_periods: int) -> float:
    """Return the within-cluster sum of squares when grouping by the busiest period of the day."""
    bounds = [
        HOURS_PER_DAY * period // num_periods for period in range(num_periods + 1)
    ]
    shares = array(
        *(_total(F.slice("profile", a + 1, b - a)) for a, b in pairwise(bounds))
    )
    peak_period = array_position(shares, array_max(shares))
    hours = profiles.withColumn("part", peak_period).select(
        "part", posexplode("profile")
    )
    scatter = hours.groupBy("part", "pos").agg(
        (var_pop("col") * count("*")).alias("scatter")
    )
    return scatter.agg(F.sum("scatter")).first()[0]


def _squared_distance_to(centre: Column) -> Column:
    return _total(zip_with("profile", centre, lambda x, y: (x - y) ** 2))


def _total(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _centroids_literal(centroids: list[list[float]]) -> Column:
    return from_json(lit(json.dumps(centroids)), "array<array<double>>")
