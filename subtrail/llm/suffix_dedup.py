"""Exact substring deduplication using suffix arrays.

A *window* is a substring of ``min_bytes`` bytes within one document. A single suffix array over the
whole corpus would run as one task, so the corpus is sharded such that identical windows are always
co-located:

1. Each window selects an *anchor*, a substring determined only by the window's content. Adjacent
   windows usually share one. A window whose anchor occurs in no other document is not a duplicate.
2. The remaining windows are routed by their anchor's statistics, and consecutive windows are
   shuffled as text *fragments*. Among identical fragments, only the first document's keeps its bytes.
3. Each shard sorts the suffixes of its fragments by external induced sorting. Suffixes that share
   a window are then adjacent, and all but those of the first document are marked as duplicates.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, when, xxhash64

from subtrail.llm import arrays
from subtrail.llm.arrays import Texts
from subtrail.llm.blocks import BLOCK_BYTES, Block, BlockedCorpus, SharedKeys
from subtrail.llm.induced_sort import MAX_LCP, sort_suffixes
from subtrail.llm.spill import GrowingArray, Workspace
from subtrail.settings import get_shuffle_partitions

# Anchors with at most this many occurrences are routed by the first document containing them, so a
# passage and its few copies are shuffled unsplit. More frequent ones are also distributed by count.
_FEW_OCCURRENCES = 16

# Shards stay small until the task count reaches its limit. They then grow and are sorted on disk.
_BLOCKS_PER_SHARD = 2
_MAX_SHARDS_PER_PARTITION = 4

_WINDOW_BATCH_SIZE = 1 << 16
_NO_DOC = np.iinfo(np.int64).max

_SPAN_SCHEMA = "block long, row long, start long, end long"
_FRAGMENT_SCHEMA = (
    f"{_SPAN_SCHEMA}, doc_id long, route long, is_hot boolean, fragment binary"
)
_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"

# A fragment's location in its source document, and its byte offset within the shard.
_LOCATION_DTYPE = np.dtype(
    [(name, np.int64) for name in "block row start end doc_id offset".split()]
)


def remove_repeated_strings(
    docs: DataFrame,
    min_bytes: int = 50,
    *,
    hot_occurrences: int = 50_000,
    memory_bytes: int = 16 << 20,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every ``min_bytes``-byte substring that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ranges as
    UTF-8 byte offsets, end exclusive) and ``kept`` (the remaining bytes; a removal may split a
    character). Substrings are matched against the original input and never cross documents. The
    result is exact and unaffected by the keyword-only tuning arguments: anchors with more than
    ``hot_occurrences`` occurrences are split into individual windows, and a shard's queues and
    arrays each spill to disk above ``memory_bytes``.

    Null texts are treated as empty, and long texts are never truncated. Duplicates within a
    document or between rows with the same id are retained. Rows with a null id are excluded from
    matching and keep all their bytes. Empty input returns no rows, and other columns are ignored.
    """
    if not 1 <= min_bytes <= MAX_LCP:
        raise ValueError(f"min_bytes must be between 1 and {MAX_LCP}")
    corpus = BlockedCorpus(docs, block_bytes)
    fragments_df = corpus.map_with_shared_keys(
        partial(_collect_anchor_occurrences, width=min_bytes),
        partial(_extract_fragments, width=min_bytes, hot_occurrences=hot_occurrences),
        _FRAGMENT_SCHEMA,
    )
    max_shards = _MAX_SHARDS_PER_PARTITION * get_shuffle_partitions(docs.sparkSession)
    num_shards = min(math.ceil(corpus.blocks / _BLOCKS_PER_SHARD), max_shards)
    spans_df = (
        _deduplicate_and_reroute(fragments_df, min_bytes)
        .repartition(num_shards, "route")
        .sortWithinPartitions("fragment", "doc_id")
        .mapInArrow(
            partial(_search_shard, width=min_bytes, space=Workspace(memory_bytes)),
            _SPAN_SCHEMA,
        )
    )
    return corpus.map_with(spans_df, _remove_spans, _RESULT_SCHEMA)


class _Anchors(NamedTuple):
    """Windows starting in ``[first, stop)`` share the anchor at bytes ``[start, end)``."""

    first: np.ndarray
    stop: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray


def _find_anchors(texts: Texts, width: int) -> _Anchors:
    """Select anchors by mod-sampling (Groot Koerkamp and Pibiri, WABI 2024).

    The anchor offset is the position of the window's minimum 8-gram hash, modulo ``num_choices``.
    """
    num_choices = max(1, (width - 7) // 2)
    anchor_length = width - num_choices + 1
    ngrams = arrays.sliding_uint64_view(np.pad(texts.data, (0, 2 * num_choices + 7)))
    valid_mask = arrays.valid_window_mask(texts.offsets, width)
    anchor_batches = [np.zeros((3, 0), np.int64)]
    for offset in range(0, len(valid_mask), _WINDOW_BATCH_SIZE):
        mask = valid_mask[offset : offset + _WINDOW_BATCH_SIZE]
        hashes = (
            ngrams[offset : offset + len(mask) + 2 * num_choices - 1]
            * arrays.GOLDEN_RATIO_64
        )
        positions = arrays.sliding_argmin(hashes, 2 * num_choices)
        positions -= num_choices * (
            positions >= np.arange(num_choices, num_choices + len(positions))
        )
        anchor_starts = np.where(mask, positions, -1)
        bounds = arrays.find_run_offsets(anchor_starts)
        valid = np.flatnonzero(mask[bounds[:-1]])
        anchor_batches.append(
            offset
            + np.stack([bounds[valid], bounds[valid + 1], anchor_starts[bounds[valid]]])
        )
    first, stop, start = np.concatenate(anchor_batches, axis=1)
    keys = arrays.hash_spans(texts.data, start, anchor_length)
    return _Anchors(first, stop, start, start + anchor_length, keys)


def _collect_anchor_occurrences(
    block: Block, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    doc_ids, texts = block.identified()
    first, *_, keys = _find_anchors(texts, width)
    return (
        keys,
        doc_ids[arrays.find_slice_ids(texts.offsets, first)],
        np.zeros(len(keys), np.int32),
    )


def _route_windows(
    texts: Texts, shared: SharedKeys, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return fragment starts, ends, routes and anchor counts for windows with shared anchors."""
    anchors = _find_anchors(texts, width)
    matched, stats = shared.look_up(anchors.key)
    anchors = _Anchors(*(column[matched] for column in anchors))
    # Round counts up to powers of two so that small differences do not split a run.
    counts = (
        np.int64(1) << np.frexp(np.maximum(stats.occurrences, _FEW_OCCURRENCES) - 1)[1]
    )
    routes = arrays.mix64(stats.first_doc).view(np.int64) + counts
    rows = arrays.find_slice_ids(texts.offsets, anchors.first)
    run_offsets = arrays.find_run_offsets(
        routes, rows, matched - np.arange(len(matched))
    )
    run_first = run_offsets[:-1]
    run_last = run_offsets[1:] - 1
    start = anchors.first[run_first]
    end = anchors.stop[run_last] + width - 1

    # The core of a frequent passage (the range its anchors cover) is identical in every copy. Split
    # it from the windows extending past either end so that it deduplicates to a single fragment.
    has_core = (counts[run_first] > _FEW_OCCURRENCES) & (end - start >= 3 * width)
    core_start = np.where(has_core, anchors.start[run_first], start)
    core_end = np.where(has_core, anchors.end[run_last], end)
    starts = np.concatenate([start, core_start, core_end - width + 1])
    ends = np.concatenate([core_start + width - 1, core_end, end])
    is_valid = ends - starts >= width
    anchor_indices = np.tile(run_first, 3)[is_valid]
    return (
        starts[is_valid],
        ends[is_valid],
        routes[anchor_indices],
        counts[anchor_indices],
    )


def _extract_fragments(
    block: Block, shared: SharedKeys, width: int, hot_occurrences: int
) -> pa.Table:
    """Extract a block's fragments, with null bytes for duplicates of its earlier documents."""
    doc_ids, texts = block.identified()
    starts, ends, routes, counts = _route_windows(texts, shared, width)
    fragments = texts.excerpts(starts, ends)
    rows = arrays.find_slice_ids(texts.offsets, starts)
    starts = starts - texts.offsets[rows]
    ends = ends - texts.offsets[rows]

    codes = fragments.dictionary_encode().indices.to_numpy()
    first_docs = np.full(len(codes), _NO_DOC)
    np.minimum.at(first_docs, codes, doc_ids[rows])
    is_first = doc_ids[rows] == first_docs[codes]
    dup_rows, dup_starts, dup_ends = arrays.merge_spans(
        rows[~is_first], starts[~is_first], ends[~is_first]
    )

    rows = np.concatenate([rows[is_first], dup_rows])
    null_fragments = pa.nulls(len(dup_rows), pa.binary())
    return pa.table(
        {
            "block": np.full(len(rows), block.number),
            "row": rows,
            "start": np.concatenate([starts[is_first], dup_starts]),
            "end": np.concatenate([ends[is_first], dup_ends]),
            "doc_id": doc_ids[rows],
            "route": np.concatenate([routes[is_first], doc_ids[dup_rows]]),
            "is_hot": np.pad(counts[is_first] > hot_occurrences, (0, len(dup_rows))),
            "fragment": pa.concat_arrays([fragments.filter(is_first), null_fragments]),
        }
    )


def _deduplicate_and_reroute(fragments_df: DataFrame, width: int) -> DataFrame:
    """Null out the bytes of duplicate fragments, and route each hot window by its own hash."""
    is_first = col("doc_id") == F.min("doc_id").over(
        Window.partitionBy("route", "fragment")
    )
    deduped_df = fragments_df.withColumns(
        {
            "fragment": when(is_first, col("fragment")),
            "route": when(is_first, col("route")).otherwise(col("doc_id")),
            "is_hot": is_first & col("is_hot"),
        }
    )
    full_size = (col("end") - col("start")).cast("int")
    size = when(col("is_hot"), width).otherwise(full_size)
    substring = F.substring("fragment", col("skipped") + 1, size)
    exploded_df = deduped_df.withColumn(
        "skipped", explode(sequence(lit(0), full_size - size))
    )
    return exploded_df.withColumns(
        {
            "start": col("start") + col("skipped"),
            "end": col("start") + col("skipped") + size,
            "route": when(col("is_hot"), xxhash64(substring)).otherwise(col("route")),
            "fragment": substring,
        }
    )


class _Shard:
    """A shard's distinct fragments, concatenated into one text, and their source locations."""

    def __init__(self, width: int, space: Workspace):
        self._width, self._space = width, space
        self._text = GrowingArray(space, np.uint8)
        # Per byte: the fragment's smallest document id, or _NO_DOC if no full window starts there.
        self._first_docs = GrowingArray(space, np.int64)
        self._places = GrowingArray(space, _LOCATION_DTYPE)
        self._last_fragment = pa.array([b""])

    def add(self, batch: pa.RecordBatch) -> None:
        """Append fragments, which must arrive sorted by content and then by document id."""
        locations = np.zeros(len(batch), _LOCATION_DTYPE)
        for name in _LOCATION_DTYPE.names[:-1]:
            locations[name] = batch[name].to_numpy()
        fragments = batch["fragment"]
        prev_fragments = pa.concat_arrays([self._last_fragment, fragments[:-1]])
        is_new = pc.not_equal(fragments, prev_fragments).to_numpy(zero_copy_only=False)
        self._last_fragment = fragments[-1:]
        lengths = locations["end"] - locations["start"]
        locations["offset"] = self._text.size + np.cumsum(lengths * is_new) - lengths
        self._places.append(locations)

        new_texts = Texts.of(fragments.filter(is_new))
        doc_ids = np.repeat(locations["doc_id"][is_new], new_texts.lengths)
        self._first_docs.append(
            np.where(
                arrays.valid_window_mask(new_texts.offsets, self._width),
                doc_ids,
                _NO_DOC,
            )
        )
        self._text.append(new_texts.data)

    def repeated_spans(self) -> Iterator[pa.RecordBatch]:
        """Yield the spans of all windows that also occur in an earlier document."""
        self._share_first_docs()
        for chunk in self._space.chunks(self._places.size):
            locations = self._places.values[chunk]
            counts = locations["end"] - locations["start"] - self._width + 1
            for subchunk in arrays.split_by_weight(counts, self._space.chunk):
                yield self._spans_at(locations[subchunk], counts[subchunk])

    def _share_first_docs(self) -> None:
        """Propagate the minimum document id across identical windows (adjacent in suffix order)."""
        first_docs = self._first_docs.values
        pending_group = np.zeros(0, np.int64)
        for positions, lcp in sort_suffixes(
            self._text.values, self._width, self._space
        ):
            group_starts = np.flatnonzero(lcp < self._width) + len(pending_group)
            if len(pending_group):
                group_starts = np.concatenate([[0], group_starts])
            positions = np.concatenate([pending_group, positions])
            min_ids = np.minimum.reduceat(first_docs[positions], group_starts)
            first_docs[positions] = np.repeat(
                min_ids, np.diff(group_starts, append=len(positions))
            )
            pending_group = positions[group_starts[-1] :]

    def _spans_at(self, locations: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        first_docs = self._first_docs.values[arrays.ranges(locations["offset"], counts)]
        offsets = arrays.lengths_to_offsets(counts)
        fragment_ids = arrays.offsets_to_slice_ids(offsets)
        is_duplicate = first_docs < locations["doc_id"][fragment_ids]
        run_offsets = arrays.find_run_offsets(fragment_ids, is_duplicate)
        dup_runs = np.flatnonzero(is_duplicate[run_offsets[:-1]])
        fragment_ids = fragment_ids[run_offsets[dup_runs]]
        shift = locations["start"][fragment_ids] - offsets[fragment_ids]
        return pa.record_batch(
            {
                "block": locations["block"][fragment_ids],
                "row": locations["row"][fragment_ids],
                "start": run_offsets[dup_runs] + shift,
                "end": run_offsets[dup_runs + 1] + shift + self._width - 1,
            }
        )


def _search_shard(
    batches: Iterator[pa.RecordBatch], width: int, space: Workspace
) -> Iterator[pa.RecordBatch]:
    shard = _Shard(width, space)
    for batch in batches:
        yield batch.filter(batch["fragment"].is_null()).select(
            ["block", "row", "start", "end"]
        )
        rows = batch.drop_null()
        lengths = Texts.of(rows["fragment"]).lengths
        for chunk in arrays.split_by_weight(lengths, arrays.CHUNK_BYTES):
            shard.add(rows[chunk])
    yield from shard.repeated_spans()


def _remove_spans(block: Block, spans: pa.Table) -> pa.Table:
    removed_spans, remaining_texts = block.cut(spans)
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_bytes": block.texts.lengths,
            "spans": removed_spans,
            "kept": arrays.to_binary(*remaining_texts),
        }
    )
