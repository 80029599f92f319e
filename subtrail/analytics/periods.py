"""Validity periods (SCD Type 2) for subscriber attributes, such as their plan.

An attribute is any history column other than the log record column. To avoid skew, each step is
bucketed by hour and periods are never joined to raw records, so a hot key spans many tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct, zeroifnull

from subtrail.functions.times import hour_number
from subtrail.operators.joins import salted_join
from subtrail.operators.ordering import with_lag, with_running_total
from subtrail.operators.versions import (
    COLUMN_KEY,
    VERSION_KEY,
    is_log_record,
    filter_log_cells,
    merge_loads,
)
from subtrail.sources.scratch import materialize


def build_attribute_periods(cells: DataFrame, events: DataFrame) -> DataFrame:
    """Merge an attribute's consecutive visible versions with the same ``value`` into periods.

    A period runs from ``from_ms`` to ``until_ms`` (exclusive), which is the next period's start or
    null for the current period. ``records`` counts the subscriber's distinct timestamps in the
    period, across both stored log records and ``events``.
    """
    hour = hour_number(col("ts_ms"))
    ts_ms = col("ts_ms")
    versions = merge_loads(cells.filter(~is_log_record())).select(*VERSION_KEY, "value")
    lagged = with_lag(
        versions, "old", col("value"), within=COLUMN_KEY, block=hour, order=ts_ms
    )
    starts = lagged.filter(~col("value").eqNullSafe(col("old"))).drop("old")
    starts = materialize(starts, "period-starts")

    records = (
        filter_log_cells(cells)
        .select("row_key", "ts_ms")
        .union(events["subscriber", "ts_ms"])
    )
    counts = _count_records_since(starts, records)
    joined = salted_join(
        starts, counts, ["row_key", "ts_ms"], spread=struct(*COLUMN_KEY)
    )
    periods = with_lag(
        materialize(joined, "counted-starts"),
        "next",
        struct("ts_ms", "records"),
        within=COLUMN_KEY,
        block=-hour,
        order=ts_ms.desc(),
    )
    return periods.select(
        *COLUMN_KEY,
        ts_ms.alias("from_ms"),
        col("next.ts_ms").alias("until_ms"),
        "value",
        (col("records") - zeroifnull("next.records")).alias("records"),
    )


def _count_records_since(starts: DataFrame, records: DataFrame) -> DataFrame:
    """Count each row key's distinct record timestamps at or after each period start."""
    points = (
        records.withColumn("is_record", lit(1))
        .union(starts.select("row_key", "ts_ms", lit(0)))
        .groupBy("row_key", "ts_ms")
        .agg(
            F.max("is_record").alias("is_record"),
            (F.min("is_record") == 0).alias("is_start"),
        )
    )
    running_counts = with_running_total(
        materialize(points, "record-times"),
        "records",
        col("is_record"),
        within=["row_key"],
        block=-hour_number(col("ts_ms")),
        order=desc("ts_ms"),
    )
    return running_counts.filter("is_start").select("row_key", "ts_ms", "records")
