"""Count records per subscriber or day, and rank the counts.

Counts are partially aggregated before the shuffle, so a hot key costs one row per task.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, stack, struct

from subtrail.functions.fields import ERROR_KEY, day_key, subscriber_key
from subtrail.operators.joins import lookup_join
from subtrail.operators.ordering import range_sort

# Dimensions that a report can group by.
SUBSCRIBER = "subscriber"
DAY = "day"
KINDS = (SUBSCRIBER, DAY)


def key_by_subscriber(records: DataFrame, error_key: str = ERROR_KEY) -> DataFrame:
    """Add the grouping ``key`` for the subscriber report."""
    return records.withColumn("key", subscriber_key(col("tel"), error_key))


def key_by_day(records: DataFrame, error_key: str = ERROR_KEY) -> DataFrame:
    """Add the grouping ``key`` for the daily report."""
    return records.withColumn("key", day_key(col("time_text"), error_key))


def count_by_subscriber(records: DataFrame, error_key: str = ERROR_KEY) -> DataFrame:
    """Return ``key`` and ``cnt`` per subscriber key. Duplicate lines are included in the count."""
    return (
        key_by_subscriber(records, error_key)
        .groupBy("key")
        .agg(count("*").alias("cnt"))
    )


def count_by_day(records: DataFrame, error_key: str = ERROR_KEY) -> DataFrame:
    """Return ``key`` and ``cnt`` per day key. Invalid date strings form their own groups."""
    return key_by_day(records, error_key).groupBy("key").agg(count("*").alias("cnt"))


def count_by_kind(records: DataFrame, error_key: str = ERROR_KEY) -> DataFrame:
    """Return ``kind``, ``key`` and ``cnt`` for both reports in a single pass over the records."""
    keys = stack(
        lit(len(KINDS)),
        lit(SUBSCRIBER),
        subscriber_key(col("tel"), error_key),
        lit(DAY),
        day_key(col("time_text"), error_key),
    )
    keyed = records.select(keys.alias("kind", "key"))
    return keyed.groupBy("kind", "key").agg(count("*").alias("cnt"))


def rank_counts(counts: DataFrame) -> DataFrame:
    """Sort all rows by descending count, then by key, with a parallel range sort."""
    return range_sort(counts, [desc("cnt"), "key"], split_ties=True)


def with_rank(
    counts: DataFrame,
    by: str = "cnt",
    name: str = "cnt_rank",
    within: Sequence[str] = (),
) -> DataFrame:
    """Add rank column ``name``: one plus the number of rows in the group with a greater ``by``.

    Only the distinct counts are sorted, never the keys. Counts that sum to N have at most
    sqrt(2N) distinct values, which is 1.4 million for a trillion lines.

    ``counts`` is read more than once, so it should be materialized.
    """
    rank_window = Window.partitionBy(*within).orderBy(desc(by))
    histogram = counts.groupBy(*within, by).agg(count("*").alias("_tied"))
    rank = F.sum("_tied").over(rank_window) - col("_tied") + 1
    ranks = histogram.withColumn(name, rank)
    salt_source = struct(*counts.columns)
    ranked = lookup_join(counts, ranks, [*within, by], spread=salt_source, size="_tied")
    return ranked.select(*counts.columns, name)


def sum_by(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Sum the non-key columns of several DataFrames per key, using 0 where one lacks the key."""
    combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    value_cols = [name for name in combined.columns if name not in keys]
    return (
        combined.fillna(0, value_cols)
        .groupBy(*keys)
        .sum(*value_cols)
        .toDF(*keys, *value_cols)
    )
