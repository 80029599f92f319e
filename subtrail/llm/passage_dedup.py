"""Remove passages that are exact or near duplicates of a passage in an earlier document.

Each text is tokenized into word shingles, and compact windows give the MinHash values of all its
passages. Long texts are split into *tiles* of about a thousand passages, so no step is quadratic in
the text length.

1. Count shingles and LSH bands (pairs of MinHash values) across the corpus. Prune passages with too
   many shingles that occur in no other document. Each remaining passage queries the first tile that
   shares one of its bands.
2. For each query tile and its source, join the compact windows of all hash functions on their
   values. Passages covered by enough of the joined intervals are candidates.
3. Verify each candidate against the source passage that the join aligns it with.
4. The first tile may contain only part of a passage, which hides its true duplicates from each
   other. A passage missing from that tile is a *grid candidate* if its band also occurs elsewhere.
   Excerpts with grid candidates that queried the same tile are self-joined in a grid of bounded
   cells. Each grid candidate is compared with every earlier excerpt that could be its source until
   one matches: a source must contain both of its boundaries and one of its rarest shingles. Exact
   duplicates of the tile are excluded.
"""

from collections.abc import Iterator
from functools import partial
from itertools import permutations
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from subtrail.llm import arrays
from subtrail.llm.arrays import Texts
from subtrail.llm.blocks import (
    BLOCK_BYTES,
    Block,
    BlockedCorpus,
    KeyOccurrences,
    SharedKeys,
)
from subtrail.llm.compact_windows import (
    PairedWindows,
    Windows,
    build_compact_windows,
    intersect_windows,
)
from subtrail.llm.words import Words

_TILE_PASSAGES = 1024
_VERIFIED_AT_ONCE = 1 << 16
_SUSPECTS_AT_ONCE = 1 << 14
_TRIED_AT_ONCE = 1 << 17
_PORTION_BYTES = 1 << 19

# Each side of a grid cell covers the documents of this many salts.
_SALTS_PER_SIDE = 4

_RUNS = "array<struct<first: long, stop: long>>"
_SPAN = "block long, row long, start long, end long, source_id long"
_EXCERPT = (
    "source_id long, source_tile long, salt long, salts long, asks boolean,"
    f" block long, row long, doc_id long, start long, excerpt binary, suspects {_RUNS}"
)
_SPAN_OR_SEAT = f"{_SPAN}, source_tile long, salts long, doc_id long, excerpt binary, suspects {_RUNS}"
_RESULT = "doc_id long, text binary, spans array<struct<start: long, end: long>>, source_ids array<long>"


class PassageRule(NamedTuple):
    """Criteria for treating a passage of ``words`` words as a duplicate of another.

    Their shingle sets must have a Jaccard similarity of at least ``similarity``, and the passage
    must begin and end inside the duplicated text: the source must contain its first and last
    shingles, allowing one edit each. The match must continue past such an edit, by one word for a
    substitution and by two for an insertion or deletion. A pair is verified only if at least
    ``min_collisions`` of the ``hashes`` hash functions collide. With the defaults, an isolated
    passage exactly at the threshold becomes a candidate with probability 0.997. Exact duplicates
    are always found.
    """

    words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 12
    min_collisions: int = 5

    @property
    def width(self) -> int:
        """The number of shingles in a passage."""
        return self.words - self.shingle_words + 1

    def slack(self, source_shingles: int = 0) -> int:
        """Return the maximum number of a duplicate's shingles that its source can be missing.

        The source is assumed to have at least ``source_shingles`` distinct shingles.
        """
        min_shingles = max(source_shingles, self.similarity * self.width)
        return int(
            round(
                (self.width - self.similarity * min_shingles) / (1 + self.similarity), 6
            )
        )


def remove_repeated_passages(
    docs: DataFrame,
    rule: PassageRule = PassageRule(),
    *,
    docs_per_salt: int = 500,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove passages that have an exact or near duplicate in a document with a smaller id.

    Returns one row per input row: ``doc_id``, the remaining ``text``, the removed ``spans`` as
    end-exclusive UTF-8 byte offsets, and ``source_ids``: for each span, the earliest document that
    it was verified against. Matching uses the original input text. To mitigate skew, a source is
    replicated once per ``docs_per_salt`` documents that query it, spreading them across tasks.

    Null text is returned as an empty string, and texts of any length are searched in full.
    Duplicates within a document are kept, as are duplicates between rows with the same id. Rows
    with a null id are neither deduplicated nor used as sources. Empty input produces no rows, and
    other columns are ignored.
    """
    if rule.width < 1 or not 1 <= rule.min_collisions <= rule.hashes or rule.hashes % 2:
        raise ValueError(
            "a passage needs a shingle, and an even number of hashes that can collide"
        )
    corpus = BlockedCorpus(docs, block_bytes)
    excerpts = corpus.map_with_shared_keys(
        partial(_collect_key_occurrences, rule=rule),
        partial(_extract_block_excerpts, rule=rule, docs_per_salt=docs_per_salt),
        _EXCERPT,
    )
    source_first = Window.partitionBy("source_id", "source_tile", "salt").orderBy(
        "asks"
    )
    frame = source_first.rowsBetween(Window.unboundedPreceding, 0)
    source_cols = {
        "source": F.first("excerpt").over(frame),
        "salts": F.first("salts").over(frame),
    }
    pairs = excerpts.withColumns(source_cols).filter("asks")
    compared = pairs.mapInArrow(partial(_compare_pairs, rule=rule), _SPAN_OR_SEAT)
    cells = compared.withColumn("cell", explode(_assign_grid_cells()))
    keyed_cells = cells.withColumn("bundle", _cell_group_key(corpus.blocks))
    # Grid entries are small but CPU-heavy. Repartition so Spark won't coalesce them into few tasks.
    cell_groups = keyed_cells.repartition(corpus.blocks, "bundle").groupBy("bundle")
    spans = cell_groups.applyInArrow(
        lambda group: _compare_cell_group(group, rule), _SPAN
    )
    cleaned = corpus.map_with(spans, _remove_spans, _RESULT)
    return cleaned.withColumn("text", col("text").cast("string"))


class _Tokens(NamedTuple):
    """The complete shingles of a batch of texts, with their byte ranges within the batch.

    ``stubs`` holds the leave-one-out hashes of each shingle, one per omitted word position.
    """

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    stubs: np.ndarray

    @classmethod
    def of(cls, texts: Texts, size: int, with_stubs: bool = True) -> Self:
        words = Words.of(texts)
        first_words = np.flatnonzero(arrays.valid_window_mask(words.offsets, size))
        offsets = np.searchsorted(first_words, words.offsets)
        ends = words.ends[first_words + size - 1]
        partial_hashes = (
            _leave_one_out_hashes(words, size)[first_words]
            if with_stubs
            else np.zeros((len(first_words), 0), np.uint64)
        )
        return cls(
            words.shingles(size)[first_words],
            offsets,
            words.starts[first_words],
            ends,
            partial_hashes,
        )

    def only(self, text_ids: np.ndarray) -> tuple[Self, np.ndarray]:
        """Return the tokens of the selected texts and their original indices."""
        counts = np.diff(self.offsets)[text_ids]
        indices = arrays.ranges(self.offsets[text_ids], counts)
        offsets = arrays.lengths_to_offsets(counts)
        other_columns = (
            column[indices] for column in (self.starts, self.ends, self.stubs)
        )
        return type(self)(self.hashes[indices], offsets, *other_columns), indices

    def marks(self) -> np.ndarray:
        """Return each token's signatures: its hash and its position-tagged leave-one-out hashes."""
        positions = np.arange(self.stubs.shape[1], dtype=np.uint64)
        return np.column_stack([self.hashes, self.stubs + positions])

    def end_marks(self, passages: np.ndarray, width: int) -> np.ndarray:
        """Return each passage's boundary signatures. A source must match one at each end."""
        text_ids = arrays.find_slice_ids(self.offsets, passages)
        last_tokens = passages + width - 1
        low = self.offsets[text_ids]
        high = self.offsets[text_ids + 1] - 1
        size = self.stubs.shape[1]
        head = [self.hashes[passages]]
        tail = [self.hashes[last_tokens]]
        for overhang, query_pos, source_pos in _boundary_edits(size):
            head.append(
                self.stubs[np.maximum(passages - overhang, low), query_pos] + source_pos
            )
            tail.append(
                self.stubs[np.minimum(last_tokens + overhang, high), ~query_pos]
                + (size - 1 - source_pos)
            )
        return np.stack([np.column_stack(head), np.column_stack(tail)])

    def windows(self, rule: PassageRule) -> list[Windows]:
        return [
            build_compact_windows(self.hashes, self.offsets, rule.width, seed)
            for seed in range(rule.hashes)
        ]

    def passages(self, width: int) -> Self:
        """Hash the ``width`` tokens starting at each token, truncating at the end of its text."""
        prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.hashes)])
        text_ends = np.repeat(self.offsets[1:], np.diff(self.offsets))
        ends = np.minimum(np.arange(len(self.hashes)) + width, text_ends)
        return self._replace(hashes=prefix_sums[ends] - prefix_sums[:-1])

    def are_in(self, other: Self) -> np.ndarray:
        """Return whether each token also occurs in the text at the same index in ``other``."""
        text_ids = arrays.offsets_to_slice_ids(self.offsets)
        other_text_ids = arrays.offsets_to_slice_ids(other.offsets)
        return _isin_per_text(self.hashes, text_ids, other.hashes, other_text_ids)


def _leave_one_out_hashes(words: Words, size: int) -> np.ndarray:
    hashes = np.pad(words.shingles(1), (0, size))
    count = len(words.starts)
    partial_hashes = np.zeros((size, count), np.uint64)
    for omitted, position in permutations(range(size), 2):
        partial_hashes[omitted] *= arrays.GOLDEN_RATIO_64
        partial_hashes[omitted] += hashes[position : position + count]
    return partial_hashes.T


def _boundary_edits(size: int) -> list[tuple[int, int, int]]:
    """List the allowed edits as (overhang, omitted query position, omitted source position).

    The overhang is how far the shingle extends past the passage boundary.
    """
    last = size - 1
    substitutions = [(1, 1, 1), *((0, pos, pos) for pos in range(1, size))]
    insertions = [
        (2, 2, last),
        (1, 2, last),
        *((0, pos, last) for pos in range(2, last)),
    ]
    deletions = [(1, last, 2), *((0, last, pos) for pos in range(2, last))]
    return [edit for edit in substitutions + insertions + deletions if max(edit) < size]


def _isin_per_text(
    keys: np.ndarray,
    text_ids: np.ndarray,
    other_keys: np.ndarray,
    other_text_ids: np.ndarray,
) -> np.ndarray:
    """Return whether each key occurs in ``other_keys`` with the same text id."""
    left = keys + arrays.mix64(text_ids)
    right = other_keys + arrays.mix64(other_text_ids)
    left, right = left.ravel(), right.ravel()
    found = pc.is_in(pa.array(left), pa.array(right[_prefilter_keys(right, left)]))
    return found.to_numpy(zero_copy_only=False).reshape(keys.shape)


def _prefilter_keys(keys: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the indices of keys that may be in ``targets``.

    Much faster than an exact lookup, with a few false positives and no false negatives.
    """
    bits = len(targets).bit_length() + 3
    bitmap = np.zeros(1 << bits, bool)
    bitmap[(targets >> 64 - bits).view(np.int64)] = True
    return np.flatnonzero(bitmap[(keys >> 64 - bits).view(np.int64)])


def _previous(hashes: np.ndarray) -> np.ndarray:
    """Return the index of each hash's previous occurrence, or -1 if there is none."""
    bits = len(hashes).bit_length()
    keys = np.sort(hashes << bits | np.arange(len(hashes), dtype=np.uint64))
    order = (keys & (1 << bits) - 1).view(np.int64)
    ties = np.flatnonzero(np.diff(hashes[order]) == 0)
    previous = np.full(len(hashes), -1)
    previous[order[ties + 1]] = order[ties]
    return previous


def _sliding_distinct_count(
    previous: np.ndarray, width: int, mask: np.ndarray | None = None
) -> np.ndarray:
    """Count the distinct tokens in the window of ``width`` tokens starting at each token."""
    size = len(previous)
    tokens = np.arange(size) if mask is None else np.flatnonzero(mask)
    return _coverage_counts(
        np.maximum(previous[tokens], tokens - width) + 1, tokens + 1, size
    )


class _Bands(NamedTuple):
    """The LSH band windows for one chunk of a block's texts. A band is a pair of hash functions."""

    texts: Texts
    first_row: int
    tokens: _Tokens
    windows: PairedWindows
    rows: np.ndarray
    tiles: np.ndarray


def _tokenize(texts: Texts, rule: PassageRule) -> list[tuple[Texts, _Tokens]]:
    chunks = texts.portions(_PORTION_BYTES) if len(texts.lengths) else [texts]
    return [
        (chunk, _Tokens.of(chunk, rule.shingle_words, with_stubs=False))
        for chunk in chunks
    ]


def _find_bands(
    chunks: list[tuple[Texts, _Tokens]], rule: PassageRule
) -> Iterator[_Bands]:
    first_row = 0
    for chunk, tokens in chunks:
        passage_counts = np.maximum(np.diff(tokens.offsets) - rule.width + 1, 0)
        tile_counts = -(-passage_counts // _TILE_PASSAGES)
        tile_starts = (
            np.repeat(tokens.offsets[:-1], tile_counts)
            + arrays.ranges(0, tile_counts) * _TILE_PASSAGES
        )
        per_hash = tokens.windows(rule)
        per_band = [
            intersect_windows(*pair, tile_starts)
            for pair in zip(per_hash[::2], per_hash[1::2])
        ]
        windows = PairedWindows(*map(np.concatenate, zip(*per_band)))
        rows = arrays.find_slice_ids(tokens.offsets, windows.first)
        tiles = (windows.first - tokens.offsets[rows]) // _TILE_PASSAGES
        yield _Bands(chunk, first_row, tokens, windows, rows, tiles)
        first_row += len(chunk.lengths)


def _collect_key_occurrences(block: Block, rule: PassageRule) -> KeyOccurrences:
    doc_ids, texts = block.identified()
    occurrences, shingles = [], []
    for bands in _find_bands(_tokenize(texts, rule), rule):
        occurrences.append(
            (bands.windows.value, doc_ids[bands.first_row + bands.rows], bands.tiles)
        )
        shingles.append(bands.tokens.hashes)
    return KeyOccurrences(
        *map(np.concatenate, zip(*occurrences)), bare=np.concatenate(shingles)
    )


def _extract_block_excerpts(
    block: Block, shared: SharedKeys, rule: PassageRule, docs_per_salt: int
) -> pa.Table:
    """Extract a block's query excerpts and the source tiles that are queried."""
    doc_ids, texts = block.identified()
    chunks = _tokenize(texts, rule)
    shingles = [tokens.hashes for _, tokens in chunks]
    unique_masks = np.split(
        ~shared.recur(np.concatenate(shingles)), np.cumsum([*map(len, shingles)])
    )
    tables = (
        _extract_chunk_excerpts(
            bands, is_unique, doc_ids[bands.first_row :], shared, rule, docs_per_salt
        )
        for bands, is_unique in zip(_find_bands(chunks, rule), unique_masks)
    )
    table = pa.concat_tables(tables)
    return table.append_column("block", [np.full(len(table), block.number)])


def _extract_chunk_excerpts(
    bands: _Bands,
    is_unique: np.ndarray,
    doc_ids: np.ndarray,
    shared: SharedKeys,
    rule: PassageRule,
    docs_per_salt: int,
) -> pa.Table:
    matched, stats = shared.look_up(bands.windows.value)
    candidates = _find_candidate_passages(bands, matched, is_unique, rule)
    low, high = (
        np.searchsorted(candidates, bound[matched]) for bound in bands.windows[:2]
    )
    in_first_doc = stats.first_doc == doc_ids[bands.rows[matched]]
    is_source = in_first_doc & (stats.first_place == bands.tiles[matched])
    counts = np.where(~is_source & (stats.occurrences > 2), high - low, 0)
    is_needed = is_source | (low < high)
    grid_candidates = candidates[arrays.ranges(low, counts)]
    window_ids = np.repeat(np.cumsum(is_needed) - 1, counts)
    matched, stats = matched[is_needed], stats.take(is_needed)
    tile_pairs = np.stack(
        [bands.rows[matched], bands.tiles[matched], stats.first_doc, stats.first_place]
    )
    order = np.lexsort(tile_pairs)
    group_starts = arrays.find_run_offsets(*tile_pairs[:, order])[:-1]
    rows, tiles, source_ids, source_tiles = tile_pairs[:, order[group_starts]]
    first = np.minimum.reduceat(bands.windows.first[matched[order]], group_starts)
    stop = np.maximum.reduceat(bands.windows.stop[matched[order]], group_starts)
    salt_counts = (
        np.maximum.reduceat(stats.docs[order], group_starts) // docs_per_salt + 1
    )

    # Pad both sides so that passages that only overlap those with a shared band are compared too.
    tokens = bands.tokens
    first_tokens = np.maximum(first - rule.width, tokens.offsets[rows])
    starts = tokens.starts[first_tokens]
    ends = tokens.ends[np.minimum(stop + 2 * rule.width, tokens.offsets[rows + 1]) - 1]
    excerpt_ids = arrays.find_slice_ids(group_starts, np.argsort(order))[window_ids]

    # A source sees the counts of all its queries, so it is replicated to every salt they can use.
    is_query = (doc_ids[rows] != source_ids) | (tiles != source_tiles)
    replica_counts = np.where(is_query, 1, salt_counts)
    first_salts = is_query * (arrays.mix64(doc_ids[rows]).view(np.int64) % salt_counts)
    table = pa.table(
        {
            "source_id": source_ids,
            "source_tile": source_tiles,
            "salts": salt_counts.astype(np.int64),
            "asks": is_query,
            "row": bands.first_row + rows,
            "doc_id": doc_ids[rows],
            "start": starts - bands.texts.offsets[rows],
            "excerpt": bands.texts.excerpts(starts, ends),
            "suspects": _to_runs(
                grid_candidates - first_tokens[excerpt_ids], excerpt_ids, len(rows)
            ),
        }
    )
    replicated = table.take(
        arrays.offsets_to_slice_ids(arrays.lengths_to_offsets(replica_counts))
    )
    return replicated.append_column(
        "salt", [arrays.ranges(first_salts, replica_counts)]
    )


def _find_candidate_passages(
    bands: _Bands, matched: np.ndarray, is_unique: np.ndarray, rule: PassageRule
) -> np.ndarray:
    """Find passages in ``matched`` windows sharing enough shingles to be or have a duplicate."""
    first = bands.windows.first[matched]
    stop = bands.windows.stop[matched]
    passages = np.flatnonzero(_inside(first, stop, len(is_unique)))
    return passages[_count_marked_tokens(is_unique, passages, rule) <= rule.slack()]


def _coverage_counts(first: np.ndarray, stop: np.ndarray, size: int) -> np.ndarray:
    """Count the ranges that cover each of ``size`` tokens."""
    deltas = np.bincount(first, minlength=size + 1) - np.bincount(
        stop, minlength=size + 1
    )
    return np.cumsum(deltas[:size])


def _inside(first: np.ndarray, stop: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of ``size`` tokens that is true inside the ranges, which may overlap."""
    return _coverage_counts(first, stop, size) > 0


def _count_marked_tokens(
    is_marked: np.ndarray, passages: np.ndarray, rule: PassageRule
) -> np.ndarray:
    """Count the marked tokens in each passage."""
    prefix_sums = arrays.lengths_to_offsets(is_marked)
    return prefix_sums[passages + rule.width] - prefix_sums[passages]


def _to_runs(passages: np.ndarray, excerpt_ids: np.ndarray, count: int) -> pa.Array:
    """Build a list of runs of consecutive passages for each of ``count`` excerpts."""
    bounds = arrays.find_run_offsets(excerpt_ids, passages - np.arange(len(passages)))
    excerpt_ids, first, stop = arrays.merge_spans(
        excerpt_ids[bounds[:-1]], passages[bounds[:-1]], passages[bounds[1:] - 1] + 1
    )
    return arrays.to_lists(
        arrays.to_structs(first=first, stop=stop), excerpt_ids, count
    )


def _get_excerpt_candidates(excerpts: pa.RecordBatch, tokens: _Tokens) -> np.ndarray:
    runs = excerpts["suspects"].flatten()
    first, stop = (runs.field(name).to_numpy() for name in ("first", "stop"))
    base_offsets = np.repeat(
        tokens.offsets[:-1], excerpts["suspects"].value_lengths().to_numpy()
    )
    return arrays.ranges(base_offsets + first, stop - first)


def _compare_pairs(
    batches: Iterator[pa.RecordBatch], rule: PassageRule
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = Texts.of(batch["excerpt"]).lengths + Texts.of(batch["source"]).lengths
        for chunk in arrays.split_by_weight(sizes, 2 * _PORTION_BYTES):
            yield from _compare_chunk(batch[chunk], rule)


def _compare_chunk(
    pairs: pa.RecordBatch, rule: PassageRule
) -> Iterator[pa.RecordBatch]:
    """Yield verified spans, then *grid entries*: excerpts with grid candidates not in their source.

    One grid entry can be the source of another. Each entry queries only the candidates that would
    remove additional text.
    """
    texts = Texts.of(pairs["excerpt"])
    query = _Tokens.of(texts, rule.shingle_words)
    sources = pairs["source"].dictionary_encode()
    distinct_sources = _Tokens.of(Texts.of(sources.dictionary), rule.shingle_words)
    source, _ = distinct_sources.only(sources.indices.to_numpy())
    pair_ids = arrays.offsets_to_slice_ids(query.offsets)
    source_ids = pairs["source_id"].to_numpy()
    is_later = (pairs["doc_id"].to_numpy() > source_ids)[pair_ids]
    is_eligible = is_later & arrays.valid_window_mask(query.offsets, rule.width)
    is_exact, duplicates = _find_copies(query, source, is_eligible, rule)
    spans = _to_spans(
        pairs, texts, query, duplicates, source_ids[pair_ids[duplicates]], rule
    )

    candidates = _get_excerpt_candidates(pairs, query)
    unmatched = candidates[~is_exact[candidates]]
    is_retained = ~_inside(duplicates, duplicates + rule.width, len(pair_ids))
    unresolved = unmatched[_count_marked_tokens(is_retained, unmatched, rule) > 0]
    runs = _to_runs(
        unresolved - query.offsets[pair_ids[unresolved]],
        pair_ids[unresolved],
        len(pairs),
    )
    entries = pairs.drop_columns(["salt", "asks", "source", "suspects"])
    entries = entries.append_column("suspects", runs).take(
        np.unique(pair_ids[unmatched])
    )
    yield from pa.concat_tables(
        [spans, pa.table(entries)], promote_options="default"
    ).to_batches()


def _to_spans(
    excerpts: pa.RecordBatch,
    texts: Texts,
    tokens: _Tokens,
    passages: np.ndarray,
    source_ids: np.ndarray,
    rule: PassageRule,
) -> pa.Table:
    """Merge sorted passages into byte spans, keeping the smallest source id for each span."""
    passage_starts = tokens.starts[passages]
    passage_ends = tokens.ends[passages + rule.width - 1]
    excerpt_ids = arrays.find_slice_ids(tokens.offsets, passages)
    excerpt_ids, starts, ends = arrays.merge_spans(
        excerpt_ids, passage_starts, passage_ends
    )
    shift = excerpts["start"].to_numpy()[excerpt_ids] - texts.offsets[excerpt_ids]
    return pa.table(
        {
            "block": excerpts["block"].take(excerpt_ids),
            "row": excerpts["row"].take(excerpt_ids),
            "start": starts + shift,
            "end": ends + shift,
            "source_id": np.minimum.reduceat(
                source_ids, np.searchsorted(passage_starts, starts)
            ),
        }
    )


def _assign_grid_cells() -> Column:
    """Assign each grid entry to one cell per bucket it is paired with. Span rows pass through."""
    num_buckets = ceil(col("salts") / _SALTS_PER_SIDE)
    bucket = pmod(xxhash64("doc_id"), num_buckets)

    def cell_key(other: Column) -> Column:
        return xxhash64(
            "source_id", "source_tile", least(bucket, other), greatest(bucket, other)
        )

    entry_cells = transform(sequence(lit(0), num_buckets - 1), cell_key)
    return when(col("excerpt").isNull(), array("block")).otherwise(entry_cells)


def _cell_group_key(num_groups: int) -> Column:
    """Return a key that batches small single-cell grids (most grids) and isolates other cells."""
    is_split = col("salts") > _SALTS_PER_SIDE
    return when(is_split, col("cell")).otherwise(pmod("cell", lit(num_groups)))


def _compare_cell_group(group: pa.Table, rule: PassageRule) -> pa.Table:
    """Return a cell group's existing spans plus those of candidates matching an earlier entry."""
    is_entry = pc.field("excerpt").is_valid()
    spans = [
        group.filter(~is_entry).select(["block", "row", "start", "end", "source_id"])
    ]
    entries = group.filter(is_entry).sort_by(
        [("cell", "ascending"), ("doc_id", "ascending")]
    )
    bounds = arrays.find_run_offsets(entries["cell"].to_numpy())
    sizes = np.diff(
        arrays.lengths_to_offsets(pc.binary_length(entries["excerpt"]).to_numpy())[
            bounds
        ]
    )
    for chunk in arrays.split_by_weight(sizes, _PORTION_BYTES):
        cells = entries[bounds[chunk.start] : bounds[chunk.stop]]
        spans.append(_compare_grid_entries(pa.concat_batches(cells.to_batches()), rule))
    return pa.concat_tables(spans)


def _compare_grid_entries(entries: pa.RecordBatch, rule: PassageRule) -> pa.Table:
    texts = Texts.of(entries["excerpt"])
    doc_ids = entries["doc_id"].to_numpy()
    tokens = _Tokens.of(texts, rule.shingle_words)
    index = _GridEntryIndex(tokens, entries["cell"].to_numpy(), doc_ids, rule)
    candidates = _get_excerpt_candidates(entries, tokens)
    sources = np.full(len(tokens.hashes), len(entries))
    for start in range(0, len(candidates), _SUSPECTS_AT_ONCE):
        postings, passages, low, high = index.holders(
            candidates[start : start + _SUSPECTS_AT_ONCE]
        )

        # Try candidate sources earliest first, in growing batches, until one matches.
        step = 1
        while len(pending := np.flatnonzero(low < high)):
            pending = pending[postings[low[pending]] < sources[passages[pending]]]
            passages = passages[pending]
            low = low[pending]
            high = high[pending]
            counts = np.minimum(high - low, step)
            pairs = np.repeat(passages, counts), postings[arrays.ranges(low, counts)]
            for duplicates, matched_sources in _match_candidate_sources(
                tokens, *index.close_pairs(*pairs), rule
            ):
                np.minimum.at(sources, duplicates, matched_sources)
            low, step = low + counts, min(
                2 * step, _TRIED_AT_ONCE // (len(low) + 1) + 1
            )
    duplicates = np.flatnonzero(sources < len(entries))
    return _to_spans(
        entries, texts, tokens, duplicates, doc_ids[sources[duplicates]], rule
    )


class _GridEntryIndex:
    """Inverted index for finding a passage's candidate sources among grid entries.

    Entries must be sorted by cell and document id.
    """

    def __init__(
        self, tokens: _Tokens, cells: np.ndarray, doc_ids: np.ndarray, rule: PassageRule
    ):
        self._tokens = tokens
        self._rule = rule
        self._count = np.int64(len(cells))
        self._owners = arrays.offsets_to_slice_ids(tokens.offsets)
        self._previous = _previous(tokens.hashes)
        run_offsets = arrays.find_run_offsets(cells), arrays.find_run_offsets(
            cells, doc_ids
        )
        self._earlier = [
            np.repeat(bounds[:-1], np.diff(bounds)) for bounds in run_offsets
        ]

        # Minimum distinct shingle count of any passage, per entry and per cell.
        is_full_window = arrays.valid_window_mask(tokens.offsets, rule.width)
        n_distinct = np.where(
            is_full_window,
            _sliding_distinct_count(self._previous, rule.width),
            rule.width,
        )
        self._fewest = np.minimum.reduceat(n_distinct, tokens.offsets[:-1])
        cell_minimums = np.minimum.reduceat(self._fewest, run_offsets[0][:-1])
        self._fewest_in_cell = np.repeat(cell_minimums, np.diff(run_offsets[0]))

        # Entries with a passage that repeats a shingle are indexed separately, under odd keys.
        self._repeats = self._fewest < rule.width
        shingle_ids = pa.array(tokens.hashes).dictionary_encode().indices.to_numpy()
        self._shingles = shingle_ids * np.int64(2)
        self._by_shingle = self._list(
            self._shingles + self._repeats[self._owners], self._owners
        )

    def holders(self, passages: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return entry postings, and passages with the posting ranges to search for sources."""
        shingle_ranges = self._holders_of_rarest(passages)
        has_postings = _total(shingle_ranges) > 0
        passages = passages[has_postings]
        end_postings, end_ranges = self._holders_of_rarer_end(passages)
        shingle_ranges = shingle_ranges[:, has_postings] + len(end_postings)
        use_end = _total(end_ranges) <= _total(shingle_ranges)
        selected = (passages[use_end], end_ranges[:, use_end]), (
            passages[~use_end],
            shingle_ranges[:, ~use_end],
        )
        passages = np.concatenate(
            [subset.repeat(ranges.shape[2]) for subset, ranges in selected]
        )
        low, high = np.hstack([ranges.reshape(2, -1) for _, ranges in selected])
        return (
            np.concatenate([end_postings, self._by_shingle]) % self._count,
            passages,
            low,
            high,
        )

    def close_pairs(
        self, passages: np.ndarray, entry_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Keep the pairs in which the entry contains enough of the passage's shingles."""
        width, size = self._rule.width, len(self._owners)
        pairs = arrays.distinct(entry_ids * size + passages)
        entry_ids, passages = np.divmod(pairs, size)

        # Overlapping passages share tokens, so each adds only those before the next one starts.
        lengths = np.minimum(np.diff(pairs, append=size * self._count), width)
        tokens = arrays.ranges(passages, lengths)
        token_entries = np.repeat(entry_ids, lengths)
        keys = (
            self._shingles[tokens] + self._repeats[token_entries]
        ) * self._count + token_entries
        is_missing = np.ones(len(tokens), bool)
        is_missing[arrays.lookup_sorted(self._by_shingle, keys)[0]] = False
        previous = np.maximum(
            self._previous[tokens] - tokens + np.arange(len(tokens)), -1
        )
        n_missing, n_distinct = (
            _sliding_distinct_count(previous, width, mask)[
                arrays.lengths_to_offsets(lengths)[:-1]
            ]
            for mask in (is_missing, None)
        )
        is_close = n_missing <= self._most_lacked(n_distinct, self._fewest[entry_ids])
        return passages[is_close], entry_ids[is_close]

    def _most_lacked(
        self, n_distinct: np.ndarray, min_distinct: np.ndarray | int
    ) -> np.ndarray:
        """Return the maximum number of a duplicate's distinct shingles a source can be missing.

        The source is assumed to have at least ``min_distinct`` distinct shingles.
        """
        similarity = self._rule.similarity
        source_distinct = np.maximum(similarity * n_distinct, min_distinct)
        return np.round(
            (n_distinct - similarity * source_distinct) / (1 + similarity), 6
        )

    def _holders_of_rarer_end(
        self, passages: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return signature postings and the ranges for each passage's rarer boundary.

        A source must match a signature at both ends, so searching one end is enough.
        """
        end_signatures = self._tokens.end_marks(passages, self._rule.width)
        signatures = self._tokens.marks()
        targets = pa.array(end_signatures.ravel()).dictionary_encode()
        prefiltered = _prefilter_keys(signatures.ravel(), targets.dictionary.to_numpy())
        positions = (
            pc.index_in(signatures.ravel()[prefiltered], targets.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        found = positions >= 0
        postings = self._list(
            positions[found], self._owners[prefiltered[found] // signatures.shape[1]]
        )
        keys = targets.indices.to_numpy().reshape(end_signatures.shape)
        ranges = self._ranges(postings, keys, passages[:, None])
        return (
            postings,
            ranges[:, np.argmin(_total(ranges), axis=0), np.arange(len(passages))],
        )

    def _holders_of_rarest(self, passages: np.ndarray) -> np.ndarray:
        """Return the posting ranges for each passage's rarest shingles (prefix filtering).

        A source missing at most n distinct shingles must contain one of any n + 1 of them.
        """
        width = self._rule.width
        tokens = np.flatnonzero(_inside(passages, passages + width, len(self._owners)))
        positions = np.searchsorted(tokens, passages)[:, None] + np.arange(width)
        is_repeat = self._previous[tokens][positions] >= passages[:, None]
        n_distinct = width - is_repeat.sum(axis=1, keepdims=True)
        ranks = np.arange(min(self._rule.slack() + 1, width))
        selected = []
        cell_minimums = self._fewest_in_cell[self._owners[passages], None]
        for has_repeats, min_distinct in enumerate([width, cell_minimums]):
            ranges = self._ranges(
                self._by_shingle, self._shingles[tokens] + has_repeats, tokens
            )
            sizes = np.where(is_repeat, self._count, (ranges[1] - ranges[0])[positions])
            rarest = positions[:, :1] + np.argsort(sizes, axis=1)[:, ranks]
            selected.append(
                ranges[:, rarest]
                * (ranks <= self._most_lacked(n_distinct, min_distinct))
            )
        return np.concatenate(selected, axis=2)

    def _list(self, keys: np.ndarray, entry_ids: np.ndarray) -> np.ndarray:
        return arrays.distinct(keys * self._count + entry_ids)

    def _ranges(
        self, postings: np.ndarray, keys: np.ndarray, tokens: np.ndarray
    ) -> np.ndarray:
        """Return each key's range in ``postings``, limited to earlier entries in the same cell."""
        key_bases = keys * self._count
        entry_ids = self._owners[tokens]
        return np.stack(
            [
                np.searchsorted(postings, key_bases + bound[entry_ids])
                for bound in self._earlier
            ]
        )


def _total(ranges: np.ndarray) -> np.ndarray:
    return (ranges[1] - ranges[0]).sum(axis=-1)


def _match_candidate_sources(
    tokens: _Tokens, passages: np.ndarray, source_rows: np.ndarray, rule: PassageRule
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the passages that match their candidate source text, with the index of that text."""
    sizes = np.diff(tokens.offsets)
    query_rows = arrays.find_slice_ids(tokens.offsets, passages)
    order = np.lexsort((source_rows, query_rows))
    positions = (passages - tokens.offsets[query_rows])[order]
    bounds = arrays.find_run_offsets(query_rows[order], source_rows[order])
    query_rows = query_rows[order[bounds[:-1]]]
    source_rows = source_rows[order[bounds[:-1]]]
    for chunk in arrays.split_by_weight(
        8 * (sizes[query_rows] + sizes[source_rows]), 2 * _PORTION_BYTES
    ):
        (query, token_indices), (source, _) = tokens.only(
            query_rows[chunk]
        ), tokens.only(source_rows[chunk])
        chunk_bounds = bounds[chunk.start : chunk.stop + 1]
        is_eligible = np.zeros(len(token_indices), bool)
        is_eligible[
            np.repeat(query.offsets[:-1], np.diff(chunk_bounds))
            + positions[chunk_bounds[0] : chunk_bounds[-1]]
        ] = True
        _, duplicates = _find_copies(query, source, is_eligible, rule)
        yield token_indices[duplicates], source_rows[chunk][
            arrays.find_slice_ids(query.offsets, duplicates)
        ]


def _find_copies(
    asking: _Tokens, source: _Tokens, is_open: np.ndarray, rule: PassageRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return an exact-match mask and the indices of all exact or near-duplicate query passages.

    ``asking`` holds the query tokens, and ``is_open`` marks the passages eligible for matching.
    """
    # The join aligns passages ambiguously in repetitive text, so search the entire source for
    # passages with identical shingles.
    is_exact = is_open & asking.passages(rule.width).are_in(source.passages(rule.width))
    is_duplicate = is_exact.copy()
    is_duplicate[
        _find_near_duplicates(asking, source, np.flatnonzero(is_open & ~is_exact), rule)
    ] = True
    return is_exact, np.flatnonzero(is_duplicate)


def _find_near_duplicates(
    asking: _Tokens, source: _Tokens, inexact: np.ndarray, rule: PassageRule
) -> np.ndarray:
    """Return the ``inexact`` passages that are near duplicates under ``rule``.

    The source must contain most of a passage's shingles and match a signature at both ends, so only
    pairs with such a passage are joined.
    """
    if not len(inexact):
        return inexact
    in_source = asking.are_in(source)
    previous = _previous(asking.hashes)
    n_shared, n_distinct = (
        _sliding_distinct_count(previous, rule.width, mask)
        for mask in (in_source, None)
    )
    similar = inexact[n_shared[inexact] / n_distinct[inexact] >= rule.similarity]
    edited = similar[~(in_source[similar] & in_source[similar + rule.width - 1])]
    end_signatures = asking.end_marks(edited, rule.width)
    text_ids = arrays.find_slice_ids(asking.offsets, edited)
    has_signature = _isin_per_text(
        end_signatures,
        text_ids[:, None],
        source.marks(),
        arrays.offsets_to_slice_ids(source.offsets)[:, None],
    )
    is_eligible = np.zeros(len(asking.hashes), bool)
    is_eligible[similar] = True
    is_eligible[edited] = has_signature.any(axis=2).all(axis=0)
    pair_ids = np.unique(
        arrays.find_slice_ids(asking.offsets, np.flatnonzero(is_eligible))
    )
    if not len(pair_ids):
        return pair_ids
    (query_subset, token_indices), (source_subset, _) = asking.only(
        pair_ids
    ), source.only(pair_ids)
    return token_indices[
        _verify_candidates(
            query_subset,
            source_subset,
            *_join_windows(
                query_subset, source_subset, is_eligible[token_indices], rule
            ),
            rule,
        )
    ]


def _join_windows(
    asking: _Tokens, source: _Tokens, is_open: np.ndarray, rule: PassageRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return eligible passages with enough MinHash collisions and their aligned source passages."""

    def build_join_keys(windows: Windows, tokens: _Tokens) -> np.ndarray:
        return windows.value + arrays.mix64(
            arrays.find_slice_ids(tokens.offsets, windows.first)
        )

    deltas = np.zeros(len(asking.hashes) + 1, np.int32)
    eligible_before = arrays.lengths_to_offsets(is_open)
    alignments = []
    for query_windows, source_windows in zip(
        asking.windows(rule), source.windows(rule)
    ):
        selected = np.flatnonzero(
            eligible_before[query_windows.stop] > eligible_before[query_windows.first]
        )
        query_windows = Windows(*(column[selected] for column in query_windows))
        source_keys, query_keys = build_join_keys(
            source_windows, source
        ), build_join_keys(query_windows, asking)
        order = np.argsort(source_keys)
        low, high = (
            np.searchsorted(source_keys[order], query_keys, side)
            for side in ("left", "right")
        )
        deltas[query_windows.first[low < high]] += 1
        deltas[query_windows.stop[low < high]] -= 1
        query_idx = np.repeat(np.arange(len(low)), high - low)
        source_idx = order[arrays.ranges(low, high - low)]
        alignments.append(
            np.stack(
                [
                    source_windows.centre[source_idx] - query_windows.centre[query_idx],
                    query_windows.first[query_idx],
                    query_windows.stop[query_idx],
                ]
            )
        )
    shifts, first, stop = arrays.merge_spans(*np.concatenate(alignments, axis=1))
    passages = arrays.ranges(first, stop - first)
    is_candidate = is_open[passages] & (
        np.cumsum(deltas)[passages] >= rule.min_collisions
    )
    passages, source_passages = (
        passages[is_candidate],
        (passages + np.repeat(shifts, stop - first))[is_candidate],
    )
    pair_ids = arrays.find_slice_ids(asking.offsets, passages)
    return passages, np.clip(
        source_passages,
        source.offsets[pair_ids],
        source.offsets[pair_ids + 1] - rule.width,
    )


def _verify_candidates(
    asking: _Tokens,
    source: _Tokens,
    passages: np.ndarray,
    source_passages: np.ndarray,
    rule: PassageRule,
) -> np.ndarray:
    """Return the candidates that meet the Jaccard threshold against an aligned source passage.

    Consecutive candidates with the same alignment are scored in a single pass over both texts.
    """
    is_duplicate = np.zeros(len(asking.hashes), bool)
    width = rule.width
    bounds = arrays.find_run_offsets(
        passages - np.arange(len(passages)), source_passages - passages
    )
    for chunk in arrays.split_by_weight(np.diff(bounds) + width, _VERIFIED_AT_ONCE):
        run_starts = bounds[chunk]
        counts = np.diff(bounds[chunk.start : chunk.stop + 1])
        query_hashes = asking.hashes[
            arrays.ranges(passages[run_starts], counts + width - 1)
        ]
        source_hashes = source.hashes[
            arrays.ranges(source_passages[run_starts], counts + width - 1)
        ]
        starts = arrays.ranges(
            arrays.lengths_to_offsets(counts + width - 1)[:-1], counts
        )
        interleaved = np.column_stack([query_hashes, source_hashes]).ravel()
        union_size = _sliding_distinct_count(_previous(interleaved), 2 * width)[
            2 * starts
        ]
        size_sum = sum(
            _sliding_distinct_count(_previous(side), width)[starts]
            for side in (query_hashes, source_hashes)
        )
        is_similar = (size_sum - union_size) / union_size >= rule.similarity
        is_duplicate[passages[bounds[chunk.start] : bounds[chunk.stop]][is_similar]] = (
            True
        )
    return np.flatnonzero(is_duplicate)


def _remove_spans(block: Block, spans: pa.Table) -> pa.Table:
    removed, remaining = block.cut(spans)
    offsets = block.texts.offsets
    rows = removed.value_parent_indices().to_numpy()
    run_starts = offsets[rows] + removed.values.field("start").to_numpy()
    run_ids = arrays.find_slice_ids(
        run_starts, offsets[spans["row"].to_numpy()] + spans["start"].to_numpy()
    )
    source_ids = np.full(len(rows), np.iinfo(np.int64).max)
    np.minimum.at(source_ids, run_ids, spans["source_id"].to_numpy())
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "text": arrays.to_binary(*remaining),
            "spans": removed,
            "source_ids": arrays.to_lists(source_ids, rows, len(removed)),
        }
    )
