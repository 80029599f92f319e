"""Jobs that save models and sketches for later runs, and apply saved models."""

from pyspark.sql import DataFrame, SparkSession

from subtrail.models import inactivity, segments
from subtrail.operators.records import to_events
from subtrail.sketches.distinct import write_daily_sketches
from subtrail.sketches.membership import write_key_filters
from subtrail.sources.history import read_history
from subtrail.sources.scratch import materialize, scratch_scope


@scratch_scope()
def learn_segments(lines: DataFrame, model: str, k: int = 4) -> None:
    """Cluster a log's subscribers by hourly activity profile and save the model."""
    segments.learn_segments(_materialize_daily_patterns(lines), model, k)


def assign_segments(lines: DataFrame, model: str) -> DataFrame:
    """Assign a log's regular subscribers, including unseen ones, to the saved model's segments."""
    return segments.assign_segments(_materialize_daily_patterns(lines), model)


@scratch_scope()
def train_inactivity(lines: DataFrame, cutoff_ms: int, model: str) -> None:
    """Train a subscriber inactivity model on events before the cutoff and save it."""
    activity = materialize(
        inactivity.aggregate_daily_activity(to_events(lines), cutoff_ms), "activity"
    )
    inactivity.train_inactivity(activity, model)


def score_inactivity(lines: DataFrame, cutoff_ms: int, model: str) -> DataFrame:
    """Score how likely each subscriber is to be inactive for the two weeks after the cutoff."""
    activity = inactivity.aggregate_daily_activity(to_events(lines), cutoff_ms)
    return inactivity.score_inactivity(activity, model)


def sketch_days(lines: DataFrame, sketches: str) -> None:
    """Write a compact sketch of distinct subscribers per date to avoid rescanning the log."""
    write_daily_sketches(to_events(lines), sketches)


def sketch_loads(spark: SparkSession, table: str, filters: str) -> None:
    """Write a compact row key membership filter per load, to find loads that may contain a key."""
    write_key_filters(read_history(spark, table), filters)


def _materialize_daily_patterns(lines: DataFrame) -> DataFrame:
    return materialize(segments.build_hourly_profiles(to_events(lines)), "rhythms")
