"""Queries that train a model on the log and apply it."""

from pyspark.sql import DataFrame, SparkSession

from subtrail.functions.times import instant_ms
from subtrail.models import inactivity, segments
from subtrail.models.demand import demand_index
from subtrail.models.forecast import forecast_week
from subtrail.models.outliers import rank_outliers
from subtrail.sources.dataset import read_events
from subtrail.sources.scratch import materialize, scratch_path

INACTIVITY_CUTOFF_MS = instant_ms("2024-03-18")
FORECAST_START_MS = instant_ms("2024-03-25")


def daily_demand_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute a demand index for each date, controlling for subscriber mix."""
    return demand_index(read_events(spark, sf_dir))


def activity_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save a four-segment model of hourly activity, then assign subscribers to segments."""
    hourly_profiles = materialize(
        segments.build_hourly_profiles(read_events(spark, sf_dir)), "rhythms"
    )
    model_path = scratch_path(spark, "segments")
    segments.learn_segments(hourly_profiles, model_path)
    return segments.assign_segments(hourly_profiles, model_path)


def inactivity_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a model to predict two weeks of inactivity and score subscribers at the cutoff."""
    activity = inactivity.aggregate_daily_activity(
        read_events(spark, sf_dir), INACTIVITY_CUTOFF_MS
    )
    activity = materialize(activity, "daily-activity")
    model_path = scratch_path(spark, "inactivity-model")
    inactivity.train_inactivity(activity, model_path)
    return inactivity.score_inactivity(activity, model_path)


def hourly_volume_forecast(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast a week's hourly volume from all earlier events and return it with the actuals."""
    return forecast_week(read_events(spark, sf_dir), FORECAST_START_MS)


def unusual_subscribers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank subscribers by how closely their activity resembles bots or shared keys."""
    return rank_outliers(read_events(spark, sf_dir))
