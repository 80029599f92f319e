"""Joins that keep partitions balanced when the join keys are skewed.

They support the join types that evaluate each left row independently: ``inner``, ``left``,
``left_semi`` and ``left_anti``. Join keys must have the same types on both sides.
"""

from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import BinaryType, StringType

from subtrail.settings import (
    get_broadcast_threshold,
    get_rows_per_salt,
    get_shuffle_partitions,
)
from subtrail.sources.scratch import materialize

# Only the most frequent keys are salted. Any other key holds under a thousandth of the rows.
MAX_SALTED_KEYS = 1000

# This many salts per partition distribute a key evenly; more would only replicate lookup rows.
_SALTS_PER_PARTITION = 16

# Maximum number of keys pushed down to the scan as an IN predicate.
MAX_PUSHED_KEYS = 500

# The Bloom filter has a 64-bit word for every few keys, up to this many words (16 MB).
MAX_FILTER_WORDS = 1 << 21
_KEYS_PER_WORD = 2
_BITS_PER_KEY = 5

_FIELD_BYTES = 8


class SizedLookup(NamedTuple):
    """A lookup table with upper bounds on its row count and the bytes of each text column.

    The bounds also hold for any subset of its rows and columns, so ``narrowed`` reuses them.
    """

    table: DataFrame
    sizes: dict[str, int]

    @classmethod
    def store(cls, df: DataFrame, label: str) -> Self:
        """Write ``df`` to a scratch table, collecting size statistics in the same pass."""
        metrics = Observation()
        return cls(
            materialize(df.observe(metrics, *_size_aggregates(df)), label), metrics.get
        )

    @classmethod
    def measure(cls, df: DataFrame) -> Self:
        """Compute size statistics for ``df`` in a separate pass."""
        return cls(df, df.agg(*_size_aggregates(df)).first().asDict())

    @property
    def count(self) -> int:
        return self.sizes["_rows"]

    def narrowed(self, subset: DataFrame) -> Self:
        return self._replace(table=subset)

    def fits_broadcast(self) -> bool:
        """Return whether the flat columns, uncompressed, fit the session's broadcast threshold."""
        columns = self.table.columns
        fixed_bytes = self.count * _FIELD_BYTES * (len(columns) + 1)
        text_bytes = sum(self.sizes.get(name) or 0 for name in columns)
        return fixed_bytes + text_bytes <= get_broadcast_threshold(
            self.table.sparkSession
        )


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread: Column,
    size: str | None = None,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with few rows per key, salting hot keys across tasks.

    A key gets one salt per ``get_rows_per_salt`` rows. Each row's salt comes from a hash of
    ``spread``, and only the lookup rows of hot keys are replicated, once per salt.
    The list of hot keys is broadcast: at most ``MAX_SALTED_KEYS`` (key hash, salt count) pairs.

    Detecting hot keys takes an extra pass over ``df``, unless ``size`` names a lookup column that
    already holds each key's row count. Keys missing from the lookup must then have few rows.
    """
    hashed_df = df.withColumn("_key_hash", xxhash64(*on))
    hashed_lookup = lookup.withColumn("_key_hash", xxhash64(*on))
    count_source, row_count = (
        (hashed_lookup, F.max(size)) if size else (hashed_df, F.count("*"))
    )
    spark = df.sparkSession
    required_salts = ceil(row_count / get_rows_per_salt(spark))
    max_salts = lit(_SALTS_PER_PARTITION * get_shuffle_partitions(spark))
    hot_keys = broadcast(
        count_source.groupBy("_key_hash")
        .agg(least(required_salts, max_salts).alias("_salts"))
        .filter(col("_salts") > 1)
        .orderBy(desc("_salts"), "_key_hash")
        .limit(MAX_SALTED_KEYS)
    )
    num_salts = coalesce("_salts", lit(1))

    def with_salt(hashed: DataFrame, salt: Column) -> DataFrame:
        joined = hashed.join(hot_keys, "_key_hash", "left")
        return joined.withColumn("_salt", salt).drop("_key_hash", "_salts")

    left = with_salt(hashed_df, pmod(xxhash64(spread), num_salts))
    right = with_salt(hashed_lookup, explode(sequence(lit(0), num_salts - 1)))
    return left.join(right, [*on, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame | SizedLookup,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread: Column,
    size: str | None = None,
) -> DataFrame:
    """Use a broadcast join if ``lookup`` is small enough, otherwise a salted join.

    Sizing a plain DataFrame takes an extra pass, so it should be materialized or cheap to compute.
    """
    if isinstance(lookup, DataFrame):
        lookup = SizedLookup.measure(lookup)
    if lookup.fits_broadcast():
        return df.join(broadcast(lookup.table), list(on), how)
    return salted_join(df, lookup.table, on, how, spread=spread, size=size)


def prefilter_by_keys(
    df: DataFrame, lookup: SizedLookup, on: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to the keys in ``lookup`` without shuffling it, allowing false positives.

    Apply this before a join, so that a large table is shuffled only in proportion to ``lookup``.
    The keys are loaded into a bounded-size Bloom filter, with a false positive rate under 1%
    for up to ten million keys. The first key column's values, or else their min/max range, are
    also pushed down to the scan, so Parquet can skip most of a table sorted by that column.
    """
    keys = lookup.table.select(*on)
    first_key = col(on[0])
    if lookup.count <= MAX_PUSHED_KEYS:
        df = df.filter(
            first_key.isin(
                list({value for (value,) in keys.select(first_key).collect()})
            )
        )
        if len(on) == 1:
            return df
    else:
        df = df.filter(
            first_key.between(*keys.agg(F.min(first_key), F.max(first_key)).first())
        )

    num_words = min(lookup.count // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    bit_positions = (
        f"int(shiftright(_hash, {32 + 6 * i}) & 63)" for i in range(_BITS_PER_KEY)
    )
    bitmask = expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )

    def with_hash_columns(table: DataFrame) -> DataFrame:
        word_index = col("_hash").bitwiseAND(0xFFFFFFFF) % num_words
        return table.withColumn("_hash", xxhash64(*on)).withColumn("_word", word_index)

    bloom_filter = (
        with_hash_columns(keys).groupBy("_word").agg(bit_or(bitmask).alias("_set"))
    )
    probed = with_hash_columns(df).join(broadcast(bloom_filter), "_word")
    return probed.filter(col("_set").bitwiseAND(bitmask) == bitmask).select(df.columns)


def scan_salt_source(*columns: str) -> Column:
    """Build a ``spread`` for rows without an ID. Duplicates in different partitions hash apart.

    Use it directly on a scan, where a retried task reads the same rows again.
    """
    return xxhash64(*columns, spark_partition_id())


def _size_aggregates(df: DataFrame) -> list[Column]:
    text_fields = (
        field
        for field in df.schema
        if isinstance(field.dataType, StringType | BinaryType)
    )
    byte_totals = (
        F.sum(octet_length(field.name)).alias(field.name) for field in text_fields
    )
    return [F.count("*").alias("_rows"), *byte_totals]
