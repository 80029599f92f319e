"""Predict subscriber inactivity with logistic regression.

To predict at a cutoff, the model is trained on examples from one horizon earlier, whose labels
are already known. No data at or after the cutoff leaks into the features or the model.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    count,
    count_if,
    lit,
    log1p,
    when,
)

from subtrail.functions.times import DAY_MS, floor_div
from subtrail.sources import files

LOOKBACK_DAYS = 28
HORIZON_DAYS = 14


def aggregate_daily_activity(events: DataFrame, cutoff_ms: int) -> DataFrame:
    """Count events per subscriber and day over the training and scoring windows.

    ``day`` and ``last_seen`` (the time of the day's last event) are in days relative to the cutoff.
    """
    offset_ms = col("ts_ms") - cutoff_ms
    day = floor_div(offset_ms, DAY_MS)
    return (
        events.filter(day.between(-LOOKBACK_DAYS - HORIZON_DAYS, HORIZON_DAYS - 1))
        .groupBy("subscriber", day.alias("day"))
        .agg(count("*").alias("events"), (F.max(offset_ms) / DAY_MS).alias("last_seen"))
    )


def train_inactivity(activity: DataFrame, model_path: str) -> None:
    """Train on labels from the horizon ending at the cutoff, and save the model."""
    examples = _build_labeled_examples(activity, -HORIZON_DAYS).select(
        "features",
        col("went_silent").cast("double").alias("label"),
        lit(1.0).alias("weight"),
    )
    # A weak prior of one example per class keeps the fit well defined when a class is missing.
    prior = activity.sparkSession.range(2, numPartitions=1).select(
        array_to_vector(array_repeat(lit(0.0), len(_feature_columns()))).alias(
            "features"
        ),
        col("id").cast("double").alias("label"),
        lit(0.001).alias("weight"),
    )
    estimator = LogisticRegression(regParam=0.01, tol=1e-4, weightCol="weight")
    model = estimator.fit(examples.union(prior))
    with files.new_output(activity.sparkSession, model_path) as staging_path:
        model.save(staging_path)


def score_inactivity(activity: DataFrame, model_path: str) -> DataFrame:
    """Return the saved model's ``score`` and the actual outcome per recently active subscriber."""
    scored = LogisticRegressionModel.load(model_path).transform(
        _build_labeled_examples(activity, 0)
    )
    score = vector_to_array(col("probability"))[1].alias("score")
    return scored.select("subscriber", "went_silent", score)


def _build_labeled_examples(activity: DataFrame, as_of_day: int) -> DataFrame:
    """Build features from days before ``as_of_day`` and labels from the horizon starting on it."""
    relative_day = col("day") - as_of_day

    def lookback_values(days: int, col_name: str) -> Column:
        return when(relative_day.between(-days, -1), col(col_name))

    subscribers = activity.groupBy("subscriber").agg(
        (as_of_day - F.max(lookback_values(LOOKBACK_DAYS, "last_seen"))).alias(
            "idle_days"
        ),
        (as_of_day - F.min(lookback_values(LOOKBACK_DAYS, "day"))).alias("known_days"),
        count(lookback_values(LOOKBACK_DAYS, "day")).alias("active_days"),
        count(lookback_values(7, "day")).alias("active_days_last_week"),
        F.sum(lookback_values(LOOKBACK_DAYS, "events")).alias("events"),
        (count_if(relative_day.between(0, HORIZON_DAYS - 1)) == 0).alias("went_silent"),
    )
    features = array_to_vector(array(*_feature_columns())).alias("features")
    return subscribers.filter(col("active_days") > 0).select(
        "subscriber", "went_silent", features
    )


def _feature_columns() -> list[Column]:
    missed_days = col("idle_days") * col("active_days") / col("known_days")
    count_cols = (
        "idle_days",
        "known_days",
        "active_days",
        "active_days_last_week",
        "events",
    )
    return [*(log1p(name) for name in count_cols), log1p(missed_days)]
