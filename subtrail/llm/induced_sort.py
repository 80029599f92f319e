"""Build a shard's suffix and longest common prefix (LCP) arrays by external induced sorting.

Follows Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory"
(ALENEX 2013). A suffix is *L-type* if it is greater than the next one and *S-type* if it is
smaller; an *LMS* (leftmost S) suffix is an S-type suffix that follows an L-type suffix. Given the
order of the LMS suffixes, an ascending pass through a priority queue induces the order of all
L-type suffixes, and a descending pass that of all S-type suffixes. The LMS suffixes are sorted by
recursing on a reduced text at most half as long, with one symbol per LMS substring.

At every level, LCP values are queued together with the suffixes. Those of the LMS suffixes come
from the next recursion level, converted from LMS substrings to symbols. Queues spill to disk and
large arrays are memory-mapped, so a task holds a fixed number of chunks regardless of shard size.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

from subtrail.llm import arrays
from subtrail.llm.spill import BucketQueue, GrowingArray, Workspace

# A suffix tuple is packed into one integer: the position in the high bits, and the LCP with the
# previous suffix in its queue in the low bits.
_LCP_BITS = 15
MAX_LCP = (1 << _LCP_BITS) - 2
_EMPTY_TUPLES = np.zeros(0, np.int64)


def sort_suffixes(
    text: np.ndarray, max_lcp: int, space: Workspace
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the suffixes of a byte string in descending order, in chunks.

    Each chunk holds the suffix positions and each suffix's LCP with the previously yielded one,
    in bytes and capped at ``max_lcp``.
    """
    if not len(text):
        return
    for tuples in _sort_level(_RecursionLevel(text, np.arange(257), max_lcp, space)):
        yield _unpack_positions(tuples), _unpack_lcp(tuples)


class _RecursionLevel(NamedTuple):
    """The text and settings of one recursion level.

    ``bounds`` partitions the alphabet into *bands*, which serve as queue priorities. A band is
    either one symbol, or several whose combined frequency is at most the chunk size. LCP values
    are capped at ``limit`` symbols.
    """

    text: np.ndarray
    bounds: np.ndarray
    limit: int
    space: Workspace

    def by_band(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that stably sort ``symbols`` by band, and the sorted bands."""
        bands = symbols
        if self.text.dtype != np.uint8:
            bands = arrays.find_slice_ids(self.bounds, symbols).astype(
                np.min_scalar_type(len(self.bounds))
            )
        order = np.argsort(bands, kind="stable")
        return order, bands[order]

    def extend(
        self, left: np.ndarray, right: np.ndarray, min_lcp: np.ndarray | int
    ) -> np.ndarray:
        """Compute the LCP of suffix pairs known to share at least ``min_lcp`` symbols."""
        max_lcp = np.minimum(self.limit, len(self.text) - np.maximum(left, right))
        lcp = np.minimum(min_lcp, max_lcp)
        active = np.flatnonzero(lcp < max_lcp)
        while len(active):
            offsets = lcp[active]
            active = active[
                self.text[left[active] + offsets] == self.text[right[active] + offsets]
            ]
            lcp[active] += 1
            active = active[lcp[active] < max_lcp[active]]
        return lcp


class _LcpTracker:
    """Propagates LCP values from the suffixes of one pass to the suffixes they induce.

    The LCP of two suffixes induced with the same first symbol is one plus the minimum LCP scanned
    between their successors. Each tuple stores that value relative to the previous tuple pushed to
    its band.
    """

    def __init__(self, level: _RecursionLevel):
        self._level = level
        self._last_position = len(level.text)
        self._least_since_push = np.full(len(level.bounds), -1, np.int16)

    def turn(self, seeds: np.ndarray) -> np.ndarray:
        """Realign the LCP values of tuples read in reverse to refer to their new predecessors."""
        positions = _unpack_positions(seeds)
        lcp = np.roll(_unpack_lcp(seeds), 1)
        lcp[:1] = self._level.extend(np.array([self._last_position]), positions[:1], 0)
        self._last_position = positions[-1]
        return _pack_tuples(positions, lcp)

    def induce(
        self, tuples: np.ndarray, sources: np.ndarray, bands: np.ndarray
    ) -> np.ndarray:
        """Return the LCPs of the suffixes preceding ``tuples[sources]``, given in band order."""
        self._last_position = _unpack_positions(tuples[-1])
        lcp = np.append(_unpack_lcp(tuples), np.int16(self._level.limit))
        band_offsets = arrays.find_run_offsets(bands)
        firsts = band_offsets[:-1]
        lasts = band_offsets[1:] - 1
        starts = np.concatenate([sources[:1], sources[:-1], sources[lasts]]) + 1
        starts[firsts] = 0
        stops = np.concatenate([sources + 1, np.full(len(lasts), len(lcp))])
        minima = arrays.range_minima(lcp, starts, stops)
        running_min = self._least_since_push
        minima[firsts] = np.minimum(minima[firsts], running_min[bands[firsts]])
        np.minimum(running_min, lcp.min(), out=running_min)
        running_min[bands[lasts]] = minima[len(sources) :]
        return np.minimum(minima[: len(sources)] + 1, self._level.limit)


def _sort_level(level: _RecursionLevel) -> Iterator[np.ndarray]:
    """Yield all suffix tuples of a level in descending order."""

    def generate_seeds() -> Iterator[np.ndarray]:
        previous = len(level.text)
        for lms_positions, min_lcp in _sort_lms_suffixes(level):
            yield _pack_tuples(
                lms_positions,
                level.extend(
                    np.append(previous, lms_positions[:-1]), lms_positions, min_lcp
                ),
            )
            previous = lms_positions[-1]

    return (
        tuples
        for tuples, _ in _induce_from_lms(level, generate_seeds(), with_common=True)
    )


def _sort_lms_suffixes(
    level: _RecursionLevel,
) -> Iterator[tuple[np.ndarray, np.ndarray | int]]:
    """Yield LMS suffixes in descending order, with LCP lower bounds from shared LMS substrings."""
    text, space = level.text, level.space
    lms_positions = _find_lms_positions(level)
    if not len(lms_positions):
        return
    # Inducing from unsorted LMS suffixes sorts them by their LMS substrings.
    partially_sorted = GrowingArray(space, np.int64)
    unsorted_lms = (
        _pack_tuples(lms_positions[chunk], 0)
        for chunk in space.chunks(len(lms_positions))
    )
    for tuples, is_s_type in _induce_from_lms(level, unsorted_lms, with_common=False):
        positions = _unpack_positions(tuples[is_s_type])
        partially_sorted.append(
            positions[(positions > 0) & (text[positions - 1] > text[positions])]
        )
    reduced = _rank_lms_substrings(level, lms_positions, partially_sorted.values[::-1])
    if reduced.bounds[-1] == len(lms_positions):
        yield from (
            (partially_sorted.values[chunk], 0)
            for chunk in space.chunks(len(lms_positions))
        )
        return
    del partially_sorted
    for tuples in _sort_level(reduced):
        indices = _unpack_positions(tuples)
        yield lms_positions[indices], lms_positions[
            indices + _unpack_lcp(tuples)
        ] - lms_positions[indices]


def _find_lms_positions(level: _RecursionLevel) -> np.ndarray:
    """Find the LMS positions, where the symbol decreases and the next change is an increase."""
    text, space = level.text, level.space
    lms_positions = GrowingArray(space, np.int64)
    changes = np.zeros(0, np.int64)
    for chunk in space.chunks(len(text) - 1):
        new_changes = np.flatnonzero(text[1:][chunk] != text[chunk]) + chunk.start + 1
        changes = np.concatenate([changes[-1:], new_changes])
        is_decrease = text[changes] < text[changes - 1]
        lms_positions.append(changes[:-1][is_decrease[:-1] & ~is_decrease[1:]])
    return lms_positions.values


def _rank_lms_substrings(
    level: _RecursionLevel, lms_positions: np.ndarray, rising: np.ndarray
) -> _RecursionLevel:
    """Build the next level by replacing each LMS substring (two or more symbols) with its rank."""
    text, space = level.text, level.space
    index_by_position = space.zeros(len(text) // 2 + 1, np.min_scalar_type(len(text)))
    for chunk in space.chunks(len(lms_positions)):
        index_by_position[lms_positions[chunk] >> 1] = np.arange(
            chunk.start, chunk.stop
        )
    ranks = space.zeros(
        len(lms_positions), np.int32 if len(lms_positions) < 1 << 31 else np.int64
    )
    bounds, last_rank = [0, 1], 0
    for chunk in space.chunks(len(lms_positions) - 1):
        positions = rising[chunk.start : chunk.stop + 1]
        indices = index_by_position[positions >> 1]
        # The last LMS substring gets length zero, which makes it unique.
        lengths = (
            lms_positions[np.minimum(indices + 1, len(lms_positions) - 1)] - positions
        )
        chunk_ranks = last_rank + np.cumsum(
            _differs_from_previous(text, positions, lengths)
        )
        ranks[indices[1:]] = chunk_ranks
        last_rank = int(chunk_ranks[-1])
        bounds += [last_rank, last_rank + 1]
    return _RecursionLevel(ranks, np.unique(bounds), (level.limit + 1) // 2, space)


def _differs_from_previous(
    text: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Flag each substring after the first that differs from the previous one, ends inclusive."""
    differs = lengths[1:] != lengths[:-1]
    active, offset = np.flatnonzero(~differs), 0
    while len(active):
        mismatch = text[starts[active] + offset] != text[starts[active + 1] + offset]
        differs[active[mismatch]] = True
        active = active[~mismatch & (lengths[active] > offset)]
        offset += 1
    return differs


def _induce_from_lms(
    level: _RecursionLevel, descending_lms: Iterable[np.ndarray], *, with_common: bool
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Run both passes and yield all suffix tuples in descending order, with an S-type mask."""
    with BucketQueue(level.space) as lms_suffixes, BucketQueue(
        level.space
    ) as l_suffixes:
        for tuples in descending_lms:
            order, bands = level.by_band(level.text[_unpack_positions(tuples)])
            _push_sorted(lms_suffixes, bands, tuples[order])
        for band, tuples, is_induced in _run_induction_pass(
            level, lms_suffixes, with_common, rising=True
        ):
            l_suffixes.push(band, tuples[is_induced])
        for _, tuples, is_induced in _run_induction_pass(
            level, l_suffixes, with_common, rising=False
        ):
            yield tuples, is_induced


def _run_induction_pass(
    level: _RecursionLevel, seeds: BucketQueue, with_common: bool, *, rising: bool
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Scan the bands in one direction, enqueuing each suffix's predecessor if it is still ahead.

    ``seeds`` were enqueued in the opposite direction. Yields each band's tuples in order, with a
    mask of the induced ones. For a given symbol, induced tuples come before the seeds.
    """
    text, bounds, _, space = level
    lcp_tracker = _LcpTracker(level) if with_common else None
    direction, is_at_or_past = (1, np.greater_equal) if rising else (-1, np.less_equal)

    def enqueue_predecessors(tuples: np.ndarray, from_symbol: int) -> None:
        predecessors = _unpack_positions(tuples) - 1
        symbols = text[predecessors]
        sources = np.flatnonzero(
            is_at_or_past(symbols, from_symbol) & (predecessors >= 0)
        )
        order, bands = level.by_band(symbols[sources])
        sources = sources[order]
        lcp = lcp_tracker.induce(tuples, sources, bands) if lcp_tracker else 0
        _push_sorted(queue, bands, _pack_tuples(predecessors[sources], lcp))

    with BucketQueue(space) as queue:
        if rising:
            # The empty suffix sorts first.
            enqueue_predecessors(_pack_tuples(np.array([len(text)]), 0), 0)
        for band in range(len(bounds) - 1)[::direction]:
            symbols = range(bounds[band], bounds[band + 1])
            last_symbol = symbols[::direction][-1]
            queued_chunks, seed_chunks = queue.drain(band), seeds.drain(
                band, newest_first=True
            )
            seed_chunks = (
                map(lcp_tracker.turn, seed_chunks) if lcp_tracker else seed_chunks
            )
            if len(symbols) > 1:
                inputs = (
                    np.concatenate([_EMPTY_TUPLES, *chunks])
                    for chunks in (queued_chunks, seed_chunks)
                )
                tuples, is_induced = _induce_within_band(
                    level, symbols, direction, *inputs, with_common
                )
                if len(tuples):
                    enqueue_predecessors(tuples, last_symbol + direction)
                    yield band, tuples, is_induced
                continue
            for tuples in queued_chunks:
                enqueue_predecessors(tuples, last_symbol)
                yield band, tuples, np.ones(len(tuples), bool)
            for tuples in seed_chunks:
                enqueue_predecessors(tuples, last_symbol + direction)
                yield band, tuples, np.zeros(len(tuples), bool)


def _induce_within_band(
    level: _RecursionLevel,
    band: range,
    direction: int,
    queued: np.ndarray,
    seeds: np.ndarray,
    with_common: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Process a band of rare symbols as one batch, since per-symbol batches would be too small.

    First collects all suffixes that the inputs induce within the band, then sorts them by first
    symbol and by the rank of their successor.
    """
    text = level.text
    tuples = np.concatenate([queued, seeds])
    frontier = _unpack_positions(tuples)
    num_inputs = total = len(frontier)
    is_seed = np.arange(num_inputs) >= len(queued)
    frontiers = [frontier]
    successors = [np.arange(num_inputs)]
    min_step = is_seed
    while len(frontier):
        prev_symbols = text[frontier - 1]
        in_band = (
            (frontier > 0) & (prev_symbols >= band.start) & (prev_symbols < band.stop)
        )
        sources = np.flatnonzero(
            in_band & (direction * (prev_symbols - text[frontier]) >= min_step)
        )
        successors.append(total - len(frontier) + sources)
        frontier, min_step = frontier[sources] - 1, 0
        frontiers.append(frontier)
        total += len(frontier)
    positions = np.concatenate(frontiers)
    arrival_order = np.full(total, len(queued))
    arrival_order[:num_inputs] = np.arange(num_inputs) + is_seed
    keys = (
        text[positions].astype(np.int64) * (direction * (num_inputs + 1))
        + arrival_order
    )
    order = _sort_by_pointer_doubling(keys, np.concatenate(successors))
    origins = np.sign(arrival_order[order] - len(queued))
    lcp = (
        _compute_band_lcp(level, positions[order], order, origins, tuples)
        if with_common
        else 0
    )
    return _pack_tuples(positions[order], lcp), origins <= 0


def _compute_band_lcp(
    level: _RecursionLevel,
    positions: np.ndarray,
    indices: np.ndarray,
    origins: np.ndarray,
    inputs: np.ndarray,
) -> np.ndarray:
    """Compute the LCP values of a band's sorted suffixes.

    For adjacent suffixes from the same queue, at ``indices`` in ``inputs``, this is the minimum of
    the stored LCPs between them. Suffixes induced within the band (origin 0) are compared directly.
    """
    lcp = np.zeros(len(positions), np.int64)
    symbols = level.text[positions]
    candidates = np.flatnonzero(symbols[1:] == symbols[:-1]) + 1
    is_same_queue = (origins[candidates] == origins[candidates - 1]) & (
        origins[candidates] != 0
    )
    same_queue = candidates[is_same_queue]
    to_compare = candidates[~is_same_queue]
    query_ranges = indices[same_queue - 1] + 1, indices[same_queue] + 1
    lcp[same_queue] = arrays.range_minima(_unpack_lcp(inputs), *query_ranges)
    lcp[to_compare] = level.extend(positions[to_compare - 1], positions[to_compare], 1)
    return lcp


def _sort_by_pointer_doubling(keys: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Sort nodes by key, breaking ties by successor order using pointer doubling."""
    num_nodes = len(keys)
    order = np.empty(num_nodes, np.int64)
    ranks = np.empty(num_nodes, np.int64)
    nodes = slots = np.arange(num_nodes)
    while len(nodes):
        key_order = np.argsort(keys)
        order[slots] = nodes = nodes[key_order]
        group_offsets = arrays.find_run_offsets(keys[key_order])
        sizes = np.diff(group_offsets)
        ranks[nodes] = np.repeat(slots[group_offsets[:-1]], sizes)
        tied = np.flatnonzero(np.repeat(sizes > 1, sizes))
        nodes, slots = nodes[tied], slots[tied]
        keys = ranks[nodes] * num_nodes + ranks[successors[nodes]]
        successors[nodes] = successors[successors[nodes]]
    return order


def _push_sorted(queue: BucketQueue, bands: np.ndarray, tuples: np.ndarray) -> None:
    offsets = arrays.find_run_offsets(bands).tolist()
    for start, end in zip(offsets, offsets[1:]):
        queue.push(int(bands[start]), tuples[start:end])


def _pack_tuples(positions: np.ndarray, lcp: np.ndarray | int) -> np.ndarray:
    return positions << _LCP_BITS | lcp


def _unpack_positions(tuples: np.ndarray) -> np.ndarray:
    return tuples >> _LCP_BITS


def _unpack_lcp(tuples: np.ndarray) -> np.ndarray:
    return tuples.astype(np.int16) & (1 << _LCP_BITS) - 1
