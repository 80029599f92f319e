"""Range sorting, binary search, and running totals over groups of any size."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    from_json,
    get,
    isnull,
    lag,
    lead,
    lit,
    spark_partition_id,
    when,
)


def range_sort(
    df: DataFrame,
    order: Sequence[Column | str],
    num_partitions: int | None = None,
    *,
    split_ties: bool = False,
) -> DataFrame:
    """Sort rows into range partitions of roughly equal size; Spark picks the count if unset.

    When many rows may tie on ``order``, ``split_ties`` adds the source partition ID as a
    tiebreaker, so that tied rows are also distributed across partitions.
    """
    if split_ties:
        tagged = df.withColumn("_source", spark_partition_id())
        return range_sort(tagged, [*order, "_source"], num_partitions).drop("_source")
    partition_args = [] if num_partitions is None else [num_partitions]
    return df.repartitionByRange(*partition_args, *order).sortWithinPartitions(*order)


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build a constant array that is sent to Spark as a single literal, regardless of length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def search_sorted(key: Column, bounds: Sequence, element_type: str) -> Column:
    """Count the ascending ``bounds`` that are <= ``key``, using a per-row binary search."""
    bounds_array = constant_array(bounds, element_type)
    steps = constant_array(
        [1 << bit for bit in reversed(range(len(bounds).bit_length()))], "int"
    )

    def advance(index: Column, step: Column) -> Column:
        return when(get(bounds_array, index + step - 1) <= key, index + step).otherwise(
            index
        )

    return aggregate(steps, lit(0), advance)


def with_running_total(
    df: DataFrame,
    name: str,
    amount: Column,
    *,
    within: Sequence[str],
    block: Column,
    order: Column,
) -> DataFrame:
    """Add column ``name`` with the running total of ``amount`` per group, including tied rows.

    A plain window would sort each group in one task. Here a group is ordered by ``block`` and
    then by ``order``; each block is summed independently, and the per-group window only processes
    one total per block. The ``within`` columns and ``block`` must not be null.

    ``df`` is read twice, so it should be materialized or the result of a shuffle.
    """
    blocked = df.withColumns({"_block": block, "_amount": amount})
    block_key = [*within, "_block"]
    totals = blocked.groupBy(*block_key).agg(F.sum("_amount").alias("_total"))
    group_running_total = F.sum("_total").over(
        Window.partitionBy(*within).orderBy("_block")
    )
    offsets = totals.select(
        *block_key, (group_running_total - col("_total")).alias("_offset")
    )
    block_running_total = F.sum("_amount").over(
        Window.partitionBy(*block_key).orderBy(order)
    )
    return (
        blocked.withColumn("_inside", block_running_total)
        .join(offsets, block_key)
        .select(*df.columns, (col("_offset") + col("_inside")).alias(name))
    )


def with_lag(
    df: DataFrame,
    name: str,
    value: Column,
    *,
    within: Sequence[str],
    block: Column,
    order: Column,
) -> DataFrame:
    """Add column ``name`` with the previous ``value`` in the group, or null for its first row.

    Groups are split into blocks as in ``with_running_total``; the per-group window only processes
    each block's last value. ``value`` must not be null, and ``order`` must have no ties.
    """
    block_key = [*within, "_block"]
    block_window = Window.partitionBy(*block_key).orderBy(order)
    lagged = df.withColumns({"_block": block, "_value": value}).withColumns(
        {
            "_inside": lag("_value").over(block_window),
            "_is_last": isnull(lead("_block").over(block_window)),
        }
    )
    previous_block_value = lag("_value").over(
        Window.partitionBy(*within).orderBy("_block")
    )
    block_lags = lagged.filter("_is_last").select(
        *block_key, previous_block_value.alias("_carried")
    )
    previous_value = coalesce("_inside", "_carried").alias(name)
    return lagged.join(block_lags, block_key).select(*df.columns, previous_value)
