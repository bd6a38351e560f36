"""A compressed word-level FM-index for one shard, with search vectorized across query texts.

The Burrows-Wheeler transform is stored in a frequency-balanced wavelet tree, so its size in bits
per word is close to the word entropy (Ferragina and Manzini, 2000; Grossi, Gupta and Vitter,
2003). Matching statistics follow Ohlebusch, Gog and Kügel (2010).
"""

from __future__ import annotations

import numpy as np

from gapwatch.llm.arrays import lengths_to_offsets

_LOW_BITS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class BitVector:
    """Packed bit vector with constant-time rank queries (number of set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        padded = np.append(bits, np.zeros(64 - len(bits) % 64, dtype=bool))
        self._blocks = np.packbits(padded, bitorder="little").view("<u8")
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._blocks))

    def rank(self, positions: np.ndarray) -> np.ndarray:
        block_indices = positions >> 6
        prefix_bits = self._blocks.take(block_indices) & _LOW_BITS.take(positions & 63)
        return self._ones_before.take(block_indices) + np.bitwise_count(prefix_bits)


class WaveletTree:
    """Wavelet tree for rank queries over a sequence with at least two distinct symbols.

    Each node splits its symbol range into halves of similar total frequency, so frequent symbols
    are near the root. A node's ID is the smallest symbol in its upper half.
    """

    def __init__(self, sequence: np.ndarray) -> None:
        self.smaller = lengths_to_offsets(np.bincount(sequence))
        alphabet_size = len(self.smaller) - 1
        self._depth = np.zeros(alphabet_size, dtype=np.int16)
        self._start = np.zeros(alphabet_size, dtype=np.int64)
        # Slot 0 holds the root ID; slots 2n and 2n + 1 hold the child IDs of node n.
        self._links = np.zeros(2 * alphabet_size, dtype=np.int64)

        levels: list[np.ndarray] = []
        low = np.array([0])
        high = np.array([alphabet_size])
        slots = np.array([0])
        while len(low):
            sizes = self.smaller[high] - self.smaller[low]
            pivots = self.smaller.searchsorted(self.smaller[low] + sizes // 2)
            nodes = self._links[slots] = pivots.clip(low + 1, high - 1)
            self._start[nodes] = sum(map(len, levels)) + lengths_to_offsets(sizes)[:-1]
            is_upper = sequence >= np.repeat(nodes, sizes)
            levels.append(is_upper)

            low = np.append(low, nodes)
            high = np.append(nodes, high)
            is_internal = high - low > 1
            self._depth[low[~is_internal]] = len(levels)
            in_next_level = np.repeat(
                is_internal, self.smaller[high] - self.smaller[low]
            )
            sequence = np.append(
                sequence.compress(~is_upper), sequence.compress(is_upper)
            )[in_next_level]
            low = low[is_internal]
            high = high[is_internal]
            slots = np.append(2 * nodes, 2 * nodes + 1)[is_internal]
        self._bits = BitVector(np.concatenate(levels))
        self._ones_before = self._bits.rank(self._start)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count occurrences of `symbols[i]` before each position in column `i` of `positions`."""
        depths = self._depth[symbols]
        order = np.argsort(depths, kind="stable")
        symbols = symbols[order]
        positions = positions.take(order, axis=1)
        nodes = np.full(len(symbols), self._links[0])
        for first_active in np.cumsum(np.bincount(depths))[:-1].tolist():
            active_nodes = nodes[first_active:]
            active_positions = positions[:, first_active:]
            ones = self._bits.rank(
                self._start.take(active_nodes) + active_positions
            ) - self._ones_before.take(active_nodes)
            is_upper = symbols[first_active:] >= active_nodes
            active_positions[:] = np.where(is_upper, ones, active_positions - ones)
            active_nodes[:] = self._links.take(2 * active_nodes + is_upper)
        ranks = np.empty_like(positions)
        ranks[:, order] = positions
        return ranks


class FMIndex:
    """FM-index over non-empty texts encoded as contiguous, zero-based symbol IDs."""

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray) -> None:
        text = np.insert(symbols + 1, bounds[1:], 0)
        suffix_array, self._shared = _build_suffix_and_lcp_arrays(text)
        self._enclosing = _lcp_intervals(self._shared)
        self._transform = WaveletTree(text[suffix_array - 1])

    def matching_statistics(
        self, symbols: np.ndarray, bounds: np.ndarray, min_occurrences: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position of the non-empty texts.

        A match for text `i` must occur in the index at least `min_occurrences[i]` times. Uses
        backward search: a match that can't be extended to the left is shortened on the right.
        """
        lengths = np.zeros(len(symbols), dtype=np.int64)
        positions, starts = bounds[1:] - 1, bounds[:-1]
        match_lengths = np.zeros(len(positions), dtype=np.int64)
        intervals = self._enclosing.take(match_lengths, axis=1).astype(np.int64)
        while len(positions):
            symbol = symbols[positions] + 1
            extended = self._transform.smaller[symbol] + self._transform.rank(
                symbol, intervals
            )
            can_extend = extended[1] - extended[0] >= min_occurrences
            should_advance = can_extend | (match_lengths == 0)
            boundary = np.where(
                self._shared[intervals[0]] >= self._shared[intervals[1]],
                intervals[0],
                intervals[1],
            )
            intervals = np.where(
                can_extend, extended, self._enclosing.take(boundary, axis=1)
            )
            match_lengths = lengths[positions] = np.where(
                can_extend, match_lengths + 1, self._shared[boundary]
            )
            positions = positions - should_advance
            if not (is_active := positions >= starts).all():
                positions, starts, match_lengths, min_occurrences, intervals = (
                    state.compress(is_active, axis=-1)
                    for state in (
                        positions,
                        starts,
                        match_lengths,
                        min_occurrences,
                        intervals,
                    )
                )
        return lengths


def _build_suffix_and_lcp_arrays(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and longest common prefix (LCP) array by prefix doubling.

    Each 0 terminates a text and is treated as a unique sentinel, so matches cannot span texts.
    """
    size, is_sentinel = len(text), text == 0
    keys = np.where(is_sentinel, np.cumsum(is_sentinel), text + np.int64(size))
    suffix_array = np.arange(size)
    ranks: list[np.ndarray] = []
    while True:
        # After the first pass the keys are nearly sorted, which the stable sort exploits.
        order = np.argsort(keys, kind="stable" if ranks else None)
        suffix_array = suffix_array[order]
        keys = keys[order]
        classes = lengths_to_offsets(keys[1:] != keys[:-1])
        if classes[-1] == size - 1:
            break
        rank = np.empty(size, dtype=np.int32)
        rank[suffix_array] = classes
        keys = classes * size + rank.take(suffix_array + (1 << len(ranks)), mode="clip")
        ranks.append(rank)

    lcp = np.zeros(size + 1, dtype=np.int64)
    inner_lcp = lcp[1:-1]
    for level, rank in reversed(list(enumerate(ranks))):
        inner_lcp += (
            rank[suffix_array[:-1] + inner_lcp] == rank[suffix_array[1:] + inner_lcp]
        ) * (1 << level)
    return suffix_array, lcp.astype(np.min_scalar_type(lcp.max()))


def _lcp_intervals(lcp: np.ndarray) -> np.ndarray:
    """Return the suffix array interval for the common prefix of each pair of adjacent suffixes."""
    size = len(lcp) - 1
    intervals = np.empty((2, size + 1), dtype=np.int32)
    for bounds, step, default_bound in zip(intervals, (-1, 1), (0, size), strict=True):
        bounds[:] = default_bound
        pending = np.flatnonzero(lcp)
        bounds[pending] = pending + step
        while len(pending := pending[lcp[bounds[pending]] >= lcp[pending]]):
            bounds[pending] = bounds[bounds[pending]]
    return intervals
