"""Heavy-hitter detection for subscribers, using a frequent-items sketch."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    inline,
    lit,
    pmod,
    spark_partition_id,
)

from subtrail.operators.counts import key_by_subscriber
from subtrail.operators.records import drop_empty, to_records

# Per-partition sketches are merged into this many groups, whose top-k counts are then summed.
_MERGE_GROUPS = 256


def find_heavy_hitters(lines: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return all keys with at least ``min_share`` of the lines, and none below half that share.

    The error in ``cnt_estimate`` is at most ``min_share * total / 4``, where ``total`` is the exact
    line count. Memory and shuffle size depend only on ``min_share``, not on subscriber cardinality.
    """
    # A sketch tracking m items has an error of at most 3.5 / m of its lines, and a key outside its
    # top k accounts for at most 1 / k of them. Each term gets an error budget of min_share / 8.
    k, max_items_tracked = (lit(math.ceil(factor / min_share)) for factor in (8, 28))
    keys = key_by_subscriber(to_records(drop_empty(lines)))
    top_k_per_group = keys.groupBy(pmod(spark_partition_id(), lit(_MERGE_GROUPS))).agg(
        call_function("approx_top_k", "key", k, max_items_tracked).alias("head"),
        count("*").alias("lines"),
    )
    global_window = Window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        top_k_per_group.withColumn("total", F.sum("lines").over(global_window))
        .select(inline("head").alias("key", "estimate"), "total")
        .groupBy("key")
        .agg(F.sum("estimate").alias("cnt_estimate"), F.max("total").alias("total"))
        .filter(col("cnt_estimate") >= 0.75 * min_share * col("total"))
    )
