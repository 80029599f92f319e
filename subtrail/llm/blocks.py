"""Hash-partition a corpus into blocks of a few megabytes and find keys shared across documents.

Operators that generate a key for every few bytes of text cannot afford a Spark row per key. They
process whole blocks instead and identify their results by ``(block, row)``. The texts are shuffled
once: all steps of a query that group them by block reuse that exchange.
"""

import math
from collections.abc import Callable, Sequence
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length, pmod, xxhash64

from subtrail.llm import arrays, columns
from subtrail.llm.arrays import Texts

BLOCK_BYTES = 4 << 20

# Per-row overhead added to the text size, so that a corpus of many tiny texts is also split.
_ROW_BYTES = 64

# Each key bucket is aggregated in one task and holds about this many blocks' worth of keys.
_BLOCKS_PER_BUCKET = 4


class Block(NamedTuple):
    """The documents of one block, in a deterministic order."""

    number: int
    doc_ids: pa.Array
    texts: Texts

    @classmethod
    def of(cls, rows: pa.Table) -> Self:
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        return cls(
            rows["block"][0].as_py(),
            rows["doc_id"].combine_chunks(),
            Texts.of(rows["text"]),
        )

    def identified(self) -> tuple[np.ndarray, Texts]:
        """Return the ids and texts of rows with a non-null id, which sort first in the block."""
        ids = self.doc_ids.drop_null().to_numpy()
        offsets = self.texts.offsets[: len(ids) + 1]
        return ids, Texts(self.texts.data[: offsets[-1]], offsets)

    def cut(self, spans: pa.Table) -> tuple[pa.Array, Texts]:
        """Remove ``(row, start, end)`` byte spans; return each row's merged spans and new text."""
        rows, starts, ends = arrays.merge_spans(
            *(spans[name].to_numpy() for name in ("row", "start", "end"))
        )
        data, offsets = self.texts
        is_removed = arrays.spans_to_mask(
            offsets[rows] + starts, offsets[rows] + ends, len(data)
        )
        lengths = self.texts.lengths
        np.subtract.at(lengths, rows, ends - starts)
        row_spans = arrays.to_lists(
            arrays.to_structs(start=starts, end=ends), rows, len(lengths)
        )
        return row_spans, Texts(data[~is_removed], arrays.lengths_to_offsets(lengths))


class KeyStats(NamedTuple):
    """Per-key statistics: first occurrence, document frequency and occurrence count."""

    key: np.ndarray
    first_doc: np.ndarray
    first_place: np.ndarray
    docs: np.ndarray
    occurrences: np.ndarray

    def take(self, index: np.ndarray) -> Self:
        return type(self)(*(column[index] for column in self))


class KeyOccurrences(NamedTuple):
    """The 64-bit hash, document id and position of every key occurrence in a block.

    ``bare`` keys are only checked for duplicates, which is far cheaper than computing full stats.
    """

    hashes: np.ndarray
    doc_ids: np.ndarray
    places: np.ndarray
    bare: np.ndarray = np.zeros(0, np.uint64)


# Wire format for key stats. The upper half of each key is implied by its bucket, the lower half is
# delta-encoded, and counts saturate. The response for a bare key is a single bit.
_KEY_STATS_DTYPE = np.dtype(
    list(zip(KeyStats._fields, ["<u4", "<i8", "<i4", "<i4", "<i4"]))
)
_BARE_KEY_DTYPE = np.dtype([("key", "<u4")])
_MESSAGE_SCHEMA = "bucket long, block long, bare boolean, entries binary"


class SharedKeys(NamedTuple):
    """Corpus-wide stats for the keys of one block that occur in more than one document.

    Keys are truncated for the shuffle, so about one in 3,000 collides with another. There are no
    false negatives, and equal keys always get the same stats.
    """

    tally: KeyStats
    buckets: int
    in_other_blocks: np.ndarray

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, KeyStats]:
        """Return the indices of the shared keys in ``keys``, and their stats."""
        key_indices, stats_indices = arrays.lookup_sorted(
            self.tally.key, _truncate_keys(keys, self.buckets)
        )
        return key_indices, self.tally.take(stats_indices)

    def recur(self, bare_keys: np.ndarray) -> np.ndarray:
        """Given all bare keys of the block, flag those that occur more than once in the corpus."""
        _, inverse, counts = np.unique(
            _truncate_keys(bare_keys, self.buckets),
            return_inverse=True,
            return_counts=True,
        )
        return (self.in_other_blocks | (counts > 1))[inverse]


class BlockedCorpus:
    """Documents hash-partitioned into blocks. The constructor scans them once to get their size."""

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        self._rows = docs.select(columns.doc_id(), columns.text_bytes().alias("text"))
        total_bytes = self._rows.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[
            0
        ]
        self.blocks = math.ceil((total_bytes or 1) / block_bytes)

    def map(self, func: Callable[[Block], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to every block."""
        return self._grouped().applyInArrow(lambda rows: func(Block.of(rows)), schema)

    def map_with(
        self,
        side_input: DataFrame,
        func: Callable[[Block, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the blocks with ``side_input`` on ``block`` and apply ``func`` to each pair."""
        cogrouped = self._grouped().cogroup(side_input.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda rows, side_rows: func(Block.of(rows), side_rows), schema
        )

    def map_with_shared_keys(
        self,
        extract_keys: Callable[[Block], tuple[np.ndarray, ...]],
        func: Callable[[Block, SharedKeys], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Aggregate keys over the corpus, then apply ``func`` to every block and its shared keys.

        ``extract_keys`` returns the fields of ``KeyOccurrences``. Keys are pre-aggregated per
        block, so even a key that occurs in every document shuffles only one entry per block.
        """
        num_buckets = math.ceil(self.blocks / _BLOCKS_PER_BUCKET)

        def aggregate_block(block: Block) -> pa.Table:
            keys = KeyOccurrences(*extract_keys(block))
            stats = _aggregate_occurrences(
                _truncate_keys(keys.hashes, num_buckets), keys.doc_ids, keys.places
            )
            bare_keys = arrays.distinct(_truncate_keys(keys.bare, num_buckets))
            return pa.concat_tables(
                _to_messages(fields, np.full(len(fields[0]), block.number), dtype)
                for fields, dtype in [
                    (stats, _KEY_STATS_DTYPE),
                    ([bare_keys], _BARE_KEY_DTYPE),
                ]
            )

        def process_responses(block: Block, responses: pa.Table) -> pa.Table:
            stats = KeyStats(
                *_from_messages(responses.filter(~pc.field("bare")), _KEY_STATS_DTYPE)[
                    0
                ]
            )
            in_other_blocks = _unpack_bits(
                responses.filter(pc.field("bare")).sort_by("bucket")["entries"]
            )
            return func(
                block,
                SharedKeys(
                    stats.take(np.argsort(stats.key)), num_buckets, in_other_blocks
                ),
            )

        by_bucket = self.map(aggregate_block, _MESSAGE_SCHEMA).groupBy("bucket", "bare")
        bucket_responses = by_bucket.applyInArrow(_process_bucket, _MESSAGE_SCHEMA)
        return self.map_with(bucket_responses, process_responses, schema)

    def _grouped(self) -> GroupedData:
        block_id = pmod(xxhash64("doc_id", "text"), lit(self.blocks))
        return (
            self._rows.select(block_id, "*")
            .toDF("block", "doc_id", "text")
            .groupBy("block")
        )


def _truncate_keys(keys: np.ndarray, num_buckets: int) -> np.ndarray:
    """Replace the upper 32 bits of each key with its bucket id."""
    return (((keys >> 32) % num_buckets << 32) | (keys & 0xFFFFFFFF)).view(np.int64)


def _aggregate_occurrences(
    keys: np.ndarray, doc_ids: np.ndarray, positions: np.ndarray
) -> KeyStats:
    order = np.lexsort((doc_ids, keys))
    keys, doc_ids = keys[order], doc_ids[order]
    run_offsets = arrays.find_run_offsets(keys, doc_ids)
    starts = run_offsets[:-1]
    first_positions = np.minimum.reduceat(positions[order], starts)
    stats = KeyStats(
        keys[starts],
        doc_ids[starts],
        first_positions,
        np.ones_like(starts),
        np.diff(run_offsets),
    )
    return _merge_key_stats(stats, arrays.find_run_offsets(stats.key))


def _process_bucket(messages: pa.Table) -> pa.Table:
    return (
        _flag_shared_keys(messages)
        if messages["bare"][0].as_py()
        else _aggregate_bucket(messages)
    )


def _flag_shared_keys(messages: pa.Table) -> pa.Table:
    """Flag each bare key that also occurs in another block, preserving the request order."""
    (keys,), offsets = _from_messages(messages, _BARE_KEY_DTYPE)
    order = np.argsort(keys)
    ties = np.flatnonzero(np.diff(keys[order]) == 0)
    is_shared = np.zeros(len(keys), bool)
    is_shared[order[ties]] = is_shared[order[ties + 1]] = True
    return messages.drop_columns("entries").append_column(
        "entries", _pack_bits(is_shared, offsets)
    )


def _aggregate_bucket(messages: pa.Table) -> pa.Table:
    """Merge the per-block stats and send each block the totals for its shared keys."""
    fields, offsets = _from_messages(messages, _KEY_STATS_DTYPE)
    stats = KeyStats(*fields)
    block_ids = np.repeat(messages["block"].to_numpy(), np.diff(offsets))
    order = np.argsort(stats.key)
    group_offsets = arrays.find_run_offsets(stats.key[order])
    doc_counts = np.add.reduceat(stats.docs[order], group_offsets[:-1], dtype=np.int64)
    shared_indices = order[np.repeat(doc_counts > 1, np.diff(group_offsets))]
    stats = stats.take(shared_indices)
    block_ids = block_ids[shared_indices]
    group_offsets = arrays.find_run_offsets(stats.key)
    block_order = np.argsort(block_ids, kind="stable")
    totals = _merge_key_stats(stats, group_offsets).take(
        arrays.offsets_to_slice_ids(group_offsets)[block_order]
    )
    return _to_messages(totals, block_ids[block_order], _KEY_STATS_DTYPE)


def _merge_key_stats(stats: KeyStats, group_offsets: np.ndarray) -> KeyStats:
    starts = group_offsets[:-1]
    int32_max = np.iinfo(np.int32).max
    first_doc = np.minimum.reduceat(stats.first_doc, starts)
    in_first_doc = stats.first_doc == np.repeat(first_doc, np.diff(group_offsets))
    first_position = np.minimum.reduceat(
        np.where(in_first_doc, stats.first_place, int32_max), starts
    )
    doc_counts, occurrences = (
        np.minimum(np.add.reduceat(counts, starts, dtype=np.int64), int32_max)
        for counts in (stats.docs, stats.occurrences)
    )
    return KeyStats(
        stats.key[starts], first_doc, first_position, doc_counts, occurrences
    )


def _to_messages(
    fields: Sequence[np.ndarray], block_ids: np.ndarray, dtype: np.dtype
) -> pa.Table:
    """Serialize each run of entries with the same bucket and block into one row.

    Entries use byte-stream-split encoding: all first bytes, then all second bytes, and so on. Most
    of these streams are zeros, which shuffle compression removes.
    """
    bucket_ids = fields[0] >> 32
    offsets = arrays.find_run_offsets(bucket_ids, block_ids)
    starts = offsets[:-1]
    deltas = np.diff(fields[0], prepend=0)
    deltas[starts] = fields[0][starts]
    entries = np.empty(len(deltas), dtype)
    for name, values in zip(dtype.names, [deltas, *fields[1:]]):
        entries[name] = values
    entry_bytes = entries.view(np.uint8).reshape(-1, dtype.itemsize)
    payloads = [entry_bytes[a:b].T.tobytes() for a, b in pairwise(offsets.tolist())]
    return pa.table(
        {
            "bucket": bucket_ids[starts],
            "block": block_ids[starts],
            "bare": np.full(len(starts), dtype == _BARE_KEY_DTYPE),
            "entries": pa.array(payloads, pa.binary()),
        }
    )


def _from_messages(
    messages: pa.Table, dtype: np.dtype
) -> tuple[list[np.ndarray], np.ndarray]:
    """Deserialize messages into the fields of all entries and the offsets of each message."""
    data, byte_offsets = Texts.of(messages["entries"])
    entry_size = dtype.itemsize
    entry_bytes = np.empty_like(data)
    offsets = byte_offsets // entry_size
    for a, b in pairwise(byte_offsets.tolist()):
        entry_bytes[a:b].reshape(-1, entry_size)[:] = (
            data[a:b].reshape(entry_size, -1).T
        )
    entries = entry_bytes.view(dtype)
    prefix_sums = arrays.lengths_to_offsets(entries["key"])
    counts = np.diff(offsets)
    bases = (messages["bucket"].to_numpy() << 32) - prefix_sums[offsets[:-1]]
    keys = prefix_sums[1:] + np.repeat(bases, counts)
    return [keys, *(entries[name] for name in dtype.names[1:])], offsets


def _pack_bits(flags: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each slice of flags into a bitmap, prefixed by a byte with the padding bit count."""
    slices = (flags[a:b] for a, b in pairwise(offsets.tolist()))
    payloads = [
        bytes([-len(bits) % 8]) + np.packbits(bits).tobytes() for bits in slices
    ]
    return pa.array(payloads, pa.binary())


def _unpack_bits(column: pa.ChunkedArray) -> np.ndarray:
    payloads = (np.frombuffer(payload, np.uint8) for payload in column.to_pylist())
    flags = (
        np.unpackbits(payload[1:], count=-int(payload[0]) or None)
        for payload in payloads
    )
    return np.concatenate([np.zeros(0, np.uint8), *flags]).view(bool)
