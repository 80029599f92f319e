"""Assign row keys to the key ranges that partition a history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from subtrail.operators.ordering import constant_array, search_sorted

# The start keys are embedded in the query plan. Each range is also a directory in every load.
MAX_RANGES = 200_000


def with_range_id(cells: DataFrame, ranges: DataFrame) -> DataFrame:
    """Add the ``range_id`` of the range with the greatest ``start_key`` <= ``row_key``.

    This is a binary search inside the projection, so partitioning and row order are preserved.
    """
    rows = ranges.select("start_key", "range_id").coalesce(1).take(MAX_RANGES + 1)
    if len(rows) > MAX_RANGES:
        raise ValueError(f"a history cannot have more than {MAX_RANGES} key ranges")
    if {row.start_key for row in rows} & {"", None} != {""}:
        raise ValueError("one key range must start at the empty key, and none at null")
    start_keys, range_ids = zip(*sorted(rows))
    range_index = search_sorted(col("row_key"), start_keys[1:], "string")
    return cells.withColumn("range_id", constant_array(range_ids, "long")[range_index])
