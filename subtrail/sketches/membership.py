"""Per-load Bloom filters on row keys, which let lookups and erasures skip loads.

These are blocked Bloom filters (Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters",
2007): all bits for a key are in one 64-bit word. Building a filter is an aggregation by word and
probing it is an equi-join, so no task holds an entire filter, regardless of key cardinality.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    lit,
    log2,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    try_element_at,
    xxhash64,
    zeroifnull,
)

from subtrail.functions.times import floor_div
from subtrail.operators.joins import lookup_join
from subtrail.sources import files
from subtrail.sources.scratch import materialize, scratch_scope

# With 5 bits per key and at most 4.5 keys per word, the false positive rate is below 1%. Sizes are
# powers of two, so a filter uses between 1.8 and 3.6 bytes per key.
_BITS_PER_KEY = 5
_KEYS_PER_WORD = 4.5

# Number of words per storage block. Every filter has at least one block.
_BLOCK_WORDS = 128

_FILTER_SCHEMA = (
    "filter_words bigint, block bigint, words array<bigint>, load_id bigint"
)


@scratch_scope()
def write_key_filters(cells: DataFrame, out: str) -> None:
    """Write one Bloom filter per load, sized by the load's distinct row key count."""
    key_hashes = materialize(
        cells.select("load_id", _key_hash()).distinct(), "load-keys"
    )
    required_words = greatest(count("*") / _KEYS_PER_WORD, lit(_BLOCK_WORDS))
    filter_size = (
        F.pow(2, ceil(log2(required_words))).cast("long").alias("filter_words")
    )
    hashes_with_size = lookup_join(
        key_hashes,
        key_hashes.groupBy("load_id").agg(filter_size),
        ["load_id"],
        spread=col("hash"),
    )
    words = hashes_with_size.groupBy("load_id", "filter_words", _word_index()).agg(
        bit_or(_key_bitmask()).alias("bits")
    )
    words_by_index = map_from_entries(collect_list(struct("word_no", "bits")))
    block_index = floor_div(col("word_no"), _BLOCK_WORDS).alias("block")
    blocks = words.groupBy("load_id", "filter_words", block_index).agg(
        words_by_index.alias("words")
    )
    block_start = col("block") * _BLOCK_WORDS
    dense_words = transform(
        sequence(block_start, block_start + _BLOCK_WORDS - 1),
        lambda word_index: zeroifnull(try_element_at("words", word_index)),
    )
    with files.new_output(cells.sparkSession, out) as staging_path:
        blocks.withColumn("words", dense_words).write.partitionBy("load_id").parquet(
            staging_path
        )


def candidate_loads(requests: DataFrame, filters: str) -> DataFrame:
    """Probe the stored Bloom filters for the loads that may contain each requested ``row_key``.

    Each key is probed once per distinct filter size, covering all loads of that size. Sizes are
    powers of two, so there are fewer than 64 of them.
    """
    filter_blocks = requests.sparkSession.read.schema(_FILTER_SCHEMA).parquet(filters)
    filter_sizes = filter_blocks.agg(collect_set("filter_words")).first()[0]
    probes = (
        requests.select("row_key")
        .dropna()
        .distinct()
        .select(
            "*",
            _key_hash(),
            explode(lit(filter_sizes).cast("array<long>")).alias("filter_words"),
        )
        .select(
            "row_key", "filter_words", _word_index(), _key_bitmask().alias("key_bits")
        )
    )
    words = filter_blocks.select(
        "*", posexplode("words").alias("offset", "bits")
    ).withColumn("word_no", col("block") * _BLOCK_WORDS + col("offset"))
    all_bits_set = col("bits").bitwiseAND(col("key_bits")) == col("key_bits")
    candidates = probes.join(words, ["filter_words", "word_no"]).filter(all_bits_set)
    return candidates.select("row_key", "load_id")


def _key_hash() -> Column:
    return xxhash64("row_key").alias("hash")


def _word_index() -> Column:
    return pmod("hash", "filter_words").alias("word_no")


def _key_bitmask() -> Column:
    # shiftleft uses only the low six bits of the shift amount, so each hash selects one of 64 bits.
    one = lit(1).cast("long")
    bits = (
        call_function("shiftleft", one, F.hash("hash", lit(hash_index)))
        for hash_index in range(_BITS_PER_KEY)
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
