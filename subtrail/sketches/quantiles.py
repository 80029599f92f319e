"""Approximate quantiles of arrival delays and row keys, with bounded rank error."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    count,
    explode,
    inline,
    lag,
    lit,
    percentile_approx,
    pmod,
    sequence,
    xxhash64,
)

from subtrail.functions.times import utc_timestamp_to_ms
from subtrail.operators.records import to_events
from subtrail.settings import get_shuffle_partitions

# The relative rank error is at most 1 / _ACCURACY.
_ACCURACY = 1000

# Cap the number of row key hash groups so that the summary stays within a million rows.
_MAX_KEY_GROUPS = 1000


def estimate_arrival_delays(
    lines: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate percentiles of the delay between event time and arrival time for each batch."""
    events = to_events(lines.filter(col("arrived_at").isNotNull()))
    delay_ms = utc_timestamp_to_ms(col("arrived_at")) - col("ts_ms")
    quantiles = percentile_approx(
        delay_ms, [p / 100 for p in percentiles], 2 * _ACCURACY
    )
    batch_stats = events.groupBy("batch_id").agg(
        count("*").alias("lines"), quantiles.alias("delays")
    )
    percentile_delays = inline(arrays_zip(lit(list(percentiles)), "delays")).alias(
        "percent", "delay_ms"
    )
    return batch_stats.select("*", percentile_delays).select(
        "batch_id", "percent", "lines", "delay_ms"
    )


def estimate_split_keys(cells: DataFrame, ranges: int = 16) -> DataFrame:
    """Estimate the ``ranges - 1`` row keys that partition the cells into similarly sized ranges.

    Cells are counted per key, and keys are hashed into groups. Each group retains only the keys at
    every 0.1% quantile of its cells, weighted by the cell count since the previous retained key.
    The rank error of the resulting summary is at most 0.1% of the total cell count.
    """
    num_groups = min(get_shuffle_partitions(cells.sparkSession), _MAX_KEY_GROUPS)
    key_counts = cells.groupBy("row_key").agg(count("*").alias("weight"))
    grouped_keys = key_counts.withColumn(
        "group", pmod(xxhash64("row_key"), lit(num_groups))
    )
    group_window = Window.partitionBy("group").orderBy("row_key")
    interval_weight = col("through") - lag("through", 1, 0).over(group_window)
    summary = _select_quantile_keys(grouped_keys, group_window, _ACCURACY).withColumn(
        "weight", interval_weight
    )
    splits = _select_quantile_keys(summary, Window.orderBy("row_key"), ranges).select(
        explode(sequence(col("steps_before") + 1, "steps_through")).alias("split_no"),
        col("row_key").alias("split_key"),
    )
    return splits.filter(col("split_no") < ranges)


def _select_quantile_keys(
    weighted_keys: DataFrame, window: WindowSpec, num_quantiles: int
) -> DataFrame:
    """Return the keys at which the cumulative ``weight`` reaches a new quantile boundary."""
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_totals = weighted_keys.withColumns(
        {
            "through": F.sum("weight").over(window),
            "total": F.sum("weight").over(unbounded_window),
        }
    )

    def to_quantile_index(cumulative_weight: Column) -> Column:
        return call_function("div", cumulative_weight * num_quantiles, "total").cast(
            "int"
        )

    with_quantiles = with_totals.withColumns(
        {
            "steps_before": to_quantile_index(col("through") - col("weight")),
            "steps_through": to_quantile_index(col("through")),
        }
    )
    return with_quantiles.filter(col("steps_through") > col("steps_before"))
