"""Iterate over the numbered batches in which a log is ingested."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

BATCHES_PER_GROUP = 64


def iter_batch_groups(df: DataFrame) -> Iterator[list[int]]:
    """Yield the distinct ``batch_id`` values in ascending order, in groups of bounded size."""
    pending = df.select("batch_id").distinct()
    while group := [
        row.batch_id for row in pending.orderBy("batch_id").take(BATCHES_PER_GROUP)
    ]:
        if group[0] is None:
            raise ValueError("every line must have a batch_id")
        yield group
        if len(group) < BATCHES_PER_GROUP:
            return
        pending = pending.filter(col("batch_id") > group[-1])
