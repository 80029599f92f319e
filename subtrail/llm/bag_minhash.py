"""BagMinHash signatures for estimating weighted Jaccard similarity between bags of word shingles.

Based on Ertl, "BagMinHash: Minwise Hashing Algorithm for Weighted Sets" (KDD 2018). Weights are
discretised into unit levels. Each level below an element's weight has its own Poisson process,
whose points are assigned to random signature components, and each component keeps its minimum
point. Two signatures then match in a component with probability sum(min) / sum(max).

An element's processes form a binary tree. Each node represents a range of levels, runs at their
combined rate, and is split only if its first point is early enough to affect the signature.
"""

import math
from typing import NamedTuple, Self

import numpy as np

from subtrail.llm import arrays
from subtrail.llm.arrays import Texts
from subtrail.llm.words import Words

_BAG_BATCH_SIZE = 64
_POINT_BATCH_SIZE = 4096


class Bags(NamedTuple):
    """Each text's distinct shingle hashes in ascending order, with their occurrence counts."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts, shingle_words: int) -> Self:
        """Build one bag per text. Texts with too few words get one shingle, or none if wordless."""
        words = Words.of(texts)
        counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
        shingles = words.shingles(shingle_words)[
            arrays.ranges(words.offsets[:-1], counts)
        ]
        offsets = arrays.lengths_to_offsets(counts)
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        run_offsets = arrays.find_run_offsets(
            shingles, arrays.offsets_to_slice_ids(offsets)
        )
        return cls(
            shingles[run_offsets[:-1]],
            np.diff(run_offsets),
            np.searchsorted(run_offsets, offsets),
        )

    @property
    def sizes(self) -> np.ndarray:
        """The total weight of each bag."""
        return arrays.sum_slices(self.weights, self.offsets)

    def unrolled(self) -> tuple[np.ndarray, np.ndarray]:
        """Expand bags into sets with one member per occurrence; return the members and bag IDs.

        The intersection size of two such sets equals the weighted intersection of their bags.
        """
        ordinals = arrays.ranges(0, self.weights).view(np.uint64)
        members = (
            np.repeat(self.elements, self.weights) + ordinals * arrays.GOLDEN_RATIO_64
        )
        return members, arrays.offsets_to_slice_ids(
            arrays.lengths_to_offsets(self.sizes)
        )


def signatures(bags: Bags, num_hashes: int) -> np.ndarray:
    """Compute one signature row of ``num_hashes`` components per bag (all infinity if empty)."""
    minima = np.full((len(bags.sizes), num_hashes), np.inf)
    # Sample points up to a time horizon that fills every component with about 90% probability.
    # Later points cannot change a full signature, so the horizon does not affect the result.
    horizons = num_hashes * (math.log(num_hashes) + 2) / np.maximum(bags.sizes, 1)
    pending = np.flatnonzero(bags.sizes)
    while len(pending):
        for start in range(0, len(pending), _BAG_BATCH_SIZE):
            roots = _init_root_processes(
                bags, pending[start : start + _BAG_BATCH_SIZE], horizons
            )
            _record_points(_split_to_leaves(roots, horizons), horizons, minima)
        pending = pending[np.isinf(minima[pending]).any(axis=1)]
        horizons = horizons * 1.5
    return minima


class _PoissonProcesses(NamedTuple):
    """Poisson processes for levels ``[low, low + levels)``, with first points and PRNG states."""

    bag: np.ndarray
    weight: np.ndarray
    low: np.ndarray
    levels: np.ndarray
    point: np.ndarray
    state: np.ndarray

    def take(self, mask: np.ndarray) -> Self:
        indices = np.flatnonzero(mask)
        return type(self)(*(column[indices] for column in self))

    @classmethod
    def join(cls, parts: list[Self]) -> Self:
        return cls(*map(np.concatenate, zip(*parts)))


def _init_root_processes(
    bags: Bags, bag_ids: np.ndarray, horizons: np.ndarray
) -> _PoissonProcesses:
    """Create root processes for the level ranges [0, 1), [1, 2), [2, 4), ... up to each weight."""
    counts = np.diff(bags.offsets)[bag_ids]
    indices = arrays.ranges(bags.offsets[bag_ids], counts)
    bag = np.repeat(bag_ids, counts)
    roots, low = [], 0
    while len(indices):
        lows = np.full(len(indices), low)
        levels = np.maximum(lows, 1)
        state = arrays.mix64(bags.elements[indices] + np.uint64(low))
        point = _sample_exponential(state) / levels
        processes = _PoissonProcesses(
            bag, bags.weights[indices], lows, levels, point, state
        )
        roots.append(processes.take(point < horizons[bag]))
        low = max(2 * low, 1)
        indices = indices[processes.weight > low]
        bag = bag[processes.weight > low]
    return _PoissonProcesses.join(roots)


def _split_to_leaves(
    nodes: _PoissonProcesses, horizons: np.ndarray
) -> _PoissonProcesses:
    """Bisect ranges down to single levels, pruning nodes beyond the weight or time horizon.

    A random child inherits the parent's point. Its sibling restarts from there (memorylessness).
    """
    leaves = [nodes.take(nodes.levels == 1)]
    while len((nodes := nodes.take(nodes.levels > 1)).bag):
        bag, weight, low, levels, point, state = nodes
        half = levels // 2
        child_state = _next_state(state)
        sibling_state = _next_state(~state)
        is_upper = (child_state >> 63).view(np.int64)
        children = _PoissonProcesses(
            bag, weight, low + is_upper * half, half, point, child_state
        )
        sibling_point = point + _sample_exponential(sibling_state) / half
        siblings = _PoissonProcesses(
            bag, weight, low + (1 - is_upper) * half, half, sibling_point, sibling_state
        )
        nodes = _PoissonProcesses.join([children, siblings])
        nodes = nodes.take(
            (nodes.low < nodes.weight) & (nodes.point < horizons[nodes.bag])
        )
        leaves.append(nodes.take(nodes.levels == 1))
    return _PoissonProcesses.join(leaves)


def _record_points(
    leaves: _PoissonProcesses, horizons: np.ndarray, minima: np.ndarray
) -> None:
    """Update ``minima`` with each leaf's points up to its time horizon.

    As fewer leaves remain active, each samples more points per iteration.
    """
    num_hashes = minima.shape[1]

    def update_minima(
        bag_ids: np.ndarray, points: np.ndarray, random_bits: np.ndarray
    ) -> None:
        components = ((random_bits & 0xFFFFFF) * num_hashes >> 24).view(np.int64)
        np.minimum.at(
            minima.ravel(), (bag_ids * num_hashes + components).ravel(), points.ravel()
        )

    bag = leaves.bag
    point = leaves.point
    state = leaves.state
    update_minima(bag, point, state)
    while len(bag):
        steps = np.arange(1, 2 + _POINT_BATCH_SIZE // len(bag), dtype=np.uint64)
        states = state + steps[:, None] * arrays.GOLDEN_RATIO_64
        random_bits = arrays.mix64(states)
        points = _sample_exponential(random_bits)
        points[0] += point
        points = np.cumsum(points, axis=0) if len(steps) > 1 else points
        points[points >= horizons[bag]] = np.inf
        update_minima(bag, points, random_bits)
        active = np.flatnonzero(points[-1] < np.inf)
        bag = bag[active]
        point = points[-1, active]
        state = states[-1, active]


def _next_state(state: np.ndarray) -> np.ndarray:
    return arrays.mix64(state + arrays.GOLDEN_RATIO_64)


def _sample_exponential(state: np.ndarray) -> np.ndarray:
    """Sample from Exp(1) using the upper 40 bits. The lower 24 select the signature component."""
    return -np.log(((state >> 24).view(np.int64) + 0.5) * 2.0**-40)
