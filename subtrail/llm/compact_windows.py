"""Compact windows: compute the min-hash of every passage of a text without enumerating passages.

Based on Feng and Deng, "Allign" (SIGMOD 2021), and Peng, Wang and Deng, "Near-Duplicate Sequence
Search at Scale" (SIGMOD 2023). In the Cartesian tree of a text's token hashes, every node is the
minimum of its subtree's range. All passages that lie in that range and contain the node share it
as their min-hash, and form one *compact window*. Of n tokens, only about 2n / width have a range
wide enough for a passage.
"""

from typing import NamedTuple

import numpy as np

from subtrail.llm import arrays


class Windows(NamedTuple):
    """Compact windows in text order. Passages starting in ``[first, stop)`` share a min-hash.

    ``value`` is that min-hash, and ``centre`` is the position of its token in the first passage.
    """

    first: np.ndarray
    stop: np.ndarray
    centre: np.ndarray
    value: np.ndarray


class PairedWindows(NamedTuple):
    """Like ``Windows``, but ``value`` combines two min-hashes."""

    first: np.ndarray
    stop: np.ndarray
    one_centre: np.ndarray
    other_centre: np.ndarray
    value: np.ndarray


def build_compact_windows(
    tokens: np.ndarray, offsets: np.ndarray, width: int, seed: int
) -> Windows:
    """Build the windows of all ``width``-token passages, using the hash function for ``seed``.

    ``tokens`` are 64-bit hashes, and ``offsets`` marks the text boundaries.
    """
    hashes = tokens * (arrays.mix64(np.array([seed + 1])) | 1)
    leftmost, rightmost, text_ids = _find_window_minima(hashes, offsets, width)
    left, right = _subtree_ranges(
        hashes[leftmost] >> 32, leftmost, rightmost, text_ids, offsets
    )
    first = np.maximum(left, leftmost - width + 1)
    stop = np.minimum(rightmost, right - width) + 1
    return Windows(first, stop, leftmost, hashes[leftmost])


def intersect_windows(
    left: Windows, right: Windows, split_points: np.ndarray
) -> PairedWindows:
    """Return the windows of passages that share both min-hashes, also split at ``split_points``."""
    first = np.sort(np.concatenate([left.first, right.first, split_points]))
    first = first[arrays.find_run_offsets(first)[:-1]]
    left_ids = arrays.find_slice_ids(left.first, first)
    right_ids = arrays.find_slice_ids(right.first, first)
    stop = left.stop[left_ids]
    stop[:-1] = np.minimum(stop[:-1], first[1:])
    value = arrays.mix64(arrays.mix64(left.value[left_ids]) + right.value[right_ids])
    return PairedWindows(
        first, stop, left.centre[left_ids], right.centre[right_ids], value
    )


def _find_window_minima(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Find the tokens that are the minimum of some passage, i.e. the top of the Cartesian tree.

    Adjacent ties merge into one node. Returns each node's leftmost and rightmost token and text id.
    """
    minima = arrays.sliding_argmin(hashes, width)
    minima = minima[arrays.valid_window_mask(offsets, width)[: len(minima)]]
    positions = minima[arrays.find_run_offsets(minima)[:-1]]
    text_ids = arrays.offsets_to_slice_ids(np.searchsorted(positions, offsets))
    run_offsets = arrays.find_run_offsets(hashes[positions], text_ids)
    return (
        positions[run_offsets[:-1]],
        positions[run_offsets[1:] - 1],
        text_ids[run_offsets[:-1]],
    )


def _subtree_ranges(
    keys: np.ndarray,
    leftmost: np.ndarray,
    rightmost: np.ndarray,
    text_ids: np.ndarray,
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each subtree's range, bounded on either side by the nearest ancestor or text boundary.

    Only an ancestor within one passage width of the node limits its window. No passage fits between
    the two, so no other passage minimum does either: such an ancestor is always an adjacent node.
    """
    left = offsets[text_ids]
    right = offsets[text_ids + 1]
    same_text = text_ids[:-1] == text_ids[1:]
    next_is_descendant = keys[:-1] <= keys[1:]
    left[1:] = np.where(same_text & next_is_descendant, rightmost[:-1] + 1, left[1:])
    right[:-1] = np.where(same_text & ~next_is_descendant, leftmost[1:], right[:-1])
    return left, right
