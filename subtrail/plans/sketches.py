"""Approximate queries backed by sketches with documented error bounds."""

from pyspark.sql import DataFrame, SparkSession

from subtrail.sketches.distinct import estimate_active, write_daily_sketches
from subtrail.sketches.frequent import find_heavy_hitters
from subtrail.sketches.membership import candidate_loads, write_key_filters
from subtrail.sketches.quantiles import estimate_arrival_delays, estimate_split_keys
from subtrail.sources.dataset import read_events, read_table
from subtrail.sources.scratch import scratch_path


def approx_active_subscribers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write daily sketches and merge them to estimate active subscribers over longer windows."""
    sketches_path = scratch_path(spark, "daily-sketches")
    write_daily_sketches(read_events(spark, sf_dir), sketches_path)
    return estimate_active(spark, sketches_path)


def approx_heavy_subscribers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the hot keys that skew a load, using memory independent of subscriber cardinality."""
    return find_heavy_hitters(read_table(spark, sf_dir, "log_lines"))


def approx_arrival_delays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate arrival delay percentiles per batch, to choose the allowed lateness for a day."""
    return estimate_arrival_delays(read_table(spark, sf_dir, "log_lines"))


def approx_split_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the split keys that partition the history into 16 similarly sized ranges."""
    return estimate_split_keys(read_table(spark, sf_dir, "history_cells"))


def approx_load_key_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a Bloom filter per load and return the loads that may contain each requested key."""
    filters_path = scratch_path(spark, "key-filters")
    write_key_filters(read_table(spark, sf_dir, "history_cells"), filters_path)
    return candidate_loads(read_table(spark, sf_dir, "history_requests"), filters_path)
