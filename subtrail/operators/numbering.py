"""Assign consecutive row numbers without moving all rows into a single task or window."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from subtrail.operators.joins import SizedLookup, lookup_join
from subtrail.operators.ordering import range_sort
from subtrail.sources.scratch import materialize


def with_global_row_number(
    df: DataFrame, name: str, order: Sequence[Column | str]
) -> DataFrame:
    """Add column ``name`` with the 1-based global row number, sorted by ``order``."""
    return with_group_row_number(
        range_sort(df, order), name, within=[], piece=spark_partition_id()
    )


def with_group_row_number(
    df: DataFrame, name: str, *, within: Sequence[str], piece: Column
) -> DataFrame:
    """Add column ``name`` with the 1-based row number within each group, in ``piece`` order.

    ``piece`` identifies a chunk, such as a file split, which must be consecutive rows of one task.
    The rows are materialized with their position in that task, which a retry could otherwise
    change. The running total then only covers the chunk sizes.
    """
    indexed = df.withColumns({"_piece": piece, "_row": monotonically_increasing_id()})
    stored = materialize(indexed, "numbered")
    key = [*within, "_piece"]
    chunks = stored.groupBy(*key).agg(
        count("*").alias("_size"), F.max("_row").alias("_last")
    )
    running_total = F.sum("_size").over(Window.partitionBy(*within).orderBy("_piece"))
    offsets = SizedLookup.store(
        chunks.withColumn("_shift", running_total - col("_last")), "pieces"
    )
    joined = lookup_join(stored, offsets, key, spread=col("_row"), size="_size")
    return joined.select(*df.columns, (col("_row") + col("_shift")).alias(name))
