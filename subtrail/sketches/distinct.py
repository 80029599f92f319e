"""Approximate distinct subscriber counts over date ranges, using daily HyperLogLog sketches."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    unix_date,
    xxhash64,
)

from subtrail.functions.times import day_number, day_to_date
from subtrail.sources import files

# 2**14 registers: about 8 KB per date, and a standard error of 0.8%.
_LOG2_REGISTERS = 14
_SKETCH_SCHEMA = "event_date date, events bigint, sketch binary"


def write_daily_sketches(events: DataFrame, output_path: str) -> None:
    """Write the exact event count and an HLL sketch of subscribers for each date."""
    # Hash keys first: the sketch ignores empty strings, but the empty key is a valid subscriber.
    sketch = hll_sketch_agg(xxhash64("subscriber"), _LOG2_REGISTERS)
    events_by_date = events.groupBy(
        day_to_date(day_number(col("ts_ms"))).alias("event_date")
    )
    with files.new_output(events.sparkSession, output_path) as staging_path:
        events_by_date.agg(
            count("*").alias("events"), sketch.alias("sketch")
        ).write.parquet(staging_path)


def estimate_active(
    spark: SparkSession, sketches: str, trailing_days: int = 28
) -> DataFrame:
    """Estimate daily, trailing-window and cumulative distinct subscribers for each date.

    Only the stored sketches are read, one row per calendar date.
    """
    cumulative_window = Window.orderBy(unix_date("event_date"))
    trailing_window = cumulative_window.rangeBetween(1 - trailing_days, 0)
    merged_sketch = hll_union_agg("sketch")
    return (
        spark.read.schema(_SKETCH_SCHEMA)
        .parquet(sketches)
        .select(
            "event_date",
            "events",
            hll_sketch_estimate("sketch").alias("active"),
            hll_sketch_estimate(merged_sketch.over(trailing_window)).alias(
                f"active_{trailing_days}d"
            ),
            hll_sketch_estimate(merged_sketch.over(cumulative_window)).alias(
                "active_to_date"
            ),
        )
    )
