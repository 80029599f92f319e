"""Split a corpus into contiguous shards of nearly equal byte size.

Documents are ordered by id and range-partitioned into *parts* at fixed boundaries. Per-part totals
give each part's starting offset, and a window function within the part completes each document's
global prefix sum. The boundaries are literals, so offsets are deterministic across task retries
and the texts are shuffled only once.
"""

import bisect
import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    percentile_approx,
    xxhash64,
)

from subtrail.llm import columns
from subtrail.operators.ordering import constant_array, search_sorted
from subtrail.settings import get_shuffle_partitions
from subtrail.sources import files

# Range boundaries only affect load balancing, so sampling this many keys per part is enough.
_KEYS_PER_PART = 32


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Return ``doc_id``, ``text``, ``size``, ``byte_offset``, ``shard`` and ``slot`` for each row.

    ``size`` is the text's UTF-8 byte length plus one, and ``byte_offset`` is the total size of all
    preceding documents. The corpus is split into ``shards`` equal byte ranges and each document is
    assigned to the range containing its midpoint, so a shard deviates from the target size by at
    most the size of the largest document. ``slot`` is the zero-based position within the shard. The
    result is independent of partitioning and configuration. ``docs`` is scanned several times, so
    it should be a materialized table.

    A null text has size one and stays null. Texts are never split, so one that exceeds the target
    size can leave shards empty. Rows with duplicate ids are ordered by text and each gets a slot.
    Rows with a null id use a hash of their text as the sort key. Empty input returns no rows, and
    other columns are ignored.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    key = coalesce(columns.doc_id(), xxhash64(columns.text_or_empty()))
    size = octet_length(columns.text_or_empty()).cast("long") + 1
    keyed_df = docs.select(
        columns.doc_id(), "text", size.alias("size"), key.alias("key")
    )
    boundaries = _compute_range_boundaries(keyed_df)
    partitioned_df = keyed_df.withColumn(
        "part", search_sorted(col("key"), boundaries, "long")
    )

    part_totals = (
        partitioned_df.groupBy("part").agg(F.sum("size"), count("*")).collect()
    )
    sizes, counts = ([0] * (len(boundaries) + 1) for _ in range(2))
    for part, part_bytes, part_rows in part_totals:
        sizes[part], counts[part] = part_bytes, part_rows
    byte_offsets, row_offsets = (
        [0, *itertools.accumulate(values)] for values in (sizes, counts)
    )
    total_bytes = max(byte_offsets[-1], 1)

    def with_positions(df: DataFrame) -> DataFrame:
        window = Window.partitionBy("part").orderBy("key", "text")
        running_size = F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        positions = {
            "byte_offset": _lookup_by_index(byte_offsets, "part")
            + running_size
            - col("size"),
            "number": _lookup_by_index(row_offsets, "part")
            + F.row_number().over(window)
            - 1,
        }
        twice_midpoint = (2 * col("byte_offset") + col("size")).cast("decimal(20)")
        shard = call_function("div", twice_midpoint * shards, lit(2 * total_bytes))
        return df.withColumns(positions).withColumn("shard", shard.cast("int"))

    # A shard starts in the part containing its target offset, or at the first row of the next part.
    start_parts = [
        bisect.bisect_right(byte_offsets[1:-1], total_bytes * n // shards)
        for n in range(shards)
    ]
    shard_start_rows = [row_offsets[part + 1] for part in start_parts]
    boundary_df = with_positions(
        partitioned_df.filter(col("part").isin(sorted(set(start_parts))))
    )
    for shard, row_number in (
        boundary_df.groupBy("shard").agg(F.min("number")).collect()
    ):
        shard_start_rows[shard] = min(shard_start_rows[shard], row_number)

    slot = col("number") - _lookup_by_index(shard_start_rows, "shard")
    sharded_df = with_positions(partitioned_df)
    return sharded_df.select(
        "doc_id", "text", "size", "byte_offset", "shard", slot.alias("slot")
    )


def write_shards(docs: DataFrame, path: str, shards: int) -> None:
    """Write a new directory with one Parquet file per shard under ``shard=N``, sorted by slot."""
    sharded_df = assign_shards(docs, shards).repartitionById(shards, "shard")
    with files.new_output(docs.sparkSession, path) as staging_path:
        sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(staging_path)


def _compute_range_boundaries(keyed_df: DataFrame) -> list[int]:
    """Return boundary keys for ranges of roughly equal row count, a few per shuffle partition."""
    num_parts = 4 * get_shuffle_partitions(keyed_df.sparkSession)
    probabilities = constant_array(
        [part / num_parts for part in range(1, num_parts)], "double"
    )
    sample_size = _KEYS_PER_PART * num_parts
    sample_df = keyed_df.sample(
        sample_size / max(keyed_df.count(), sample_size), seed=0
    )
    quantiles_df = sample_df.agg(percentile_approx("key", probabilities, sample_size))
    return sorted(set(quantiles_df.first()[0] or []))


def _lookup_by_index(values: list[int], index_col: str) -> Column:
    return constant_array(values, "long")[col(index_col)]
