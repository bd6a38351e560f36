"""Order MinHash sketches and an exact edit distance check for sequences of word shingles.

The sketches follow Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for
the edit distance" (2019). The exact check uses Ukkonen's diagonal algorithm (1985).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from gapwatch.llm import arrays
from gapwatch.llm.words import TokenizedTexts, combine_hashes, mix64, rolling_hashes

_STRIDE = 128


@dataclass(frozen=True)
class Shingles:
    """Shingle hashes for a batch of texts, in text order. Every text has at least one shingle."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> Shingles:
        """Build shingles of `width` words. Shorter or empty texts are padded to a single shingle."""
        words = TokenizedTexts.split(texts)
        padding = np.maximum(width - words.counts, 0)
        padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
        lengths = words.counts + padding
        starts = arrays.concat_ranges(
            arrays.lengths_to_offsets(lengths)[:-1], lengths - width + 1
        )
        return cls(
            rolling_hashes(padded, width)[starts],
            arrays.lengths_to_offsets(lengths - width + 1),
        )

    def span(self, text_index: int) -> slice:
        return slice(self.bounds[text_index], self.bounds[text_index + 1])

    @cached_property
    def labelled(self) -> np.ndarray:
        """Shingle hashes combined with each shingle's occurrence index within its text."""
        text_ids = arrays.segment_ids(self.bounds)
        # A fast sort on packed integer keys leaves only a few candidate duplicates for the exact sort.
        index_bits = len(self.hashes).bit_length()
        packed_keys = (
            combine_hashes(text_ids.view(np.uint64), self.hashes) << index_bits
        )
        packed_keys = np.sort(
            packed_keys | np.arange(len(packed_keys), dtype=np.uint64)
        )
        collisions = np.flatnonzero(
            (packed_keys[1:] ^ packed_keys[:-1]) >> index_bits == 0
        )
        candidates = (
            packed_keys[np.union1d(collisions, collisions + 1)]
            & ((1 << index_bits) - 1)
        ).view(np.int64)
        candidates = candidates[np.lexsort((candidates, self.hashes[candidates]))]
        run_lengths = np.diff(
            arrays.run_offsets(self.hashes[candidates], text_ids[candidates])
        )

        labelled = self.hashes.copy()
        labelled[candidates] += mix64(
            arrays.concat_ranges(np.zeros_like(run_lengths), run_lengths).view(
                np.uint64
            )
        )
        return labelled

    def sketches(self, num_sketches: int, num_samples: int) -> np.ndarray:
        """Compute `num_sketches` sketches per text, each hashing its `num_samples` smallest shingles.

        Shingles are hashed in text order, so two texts match on a sketch if they have the same
        smallest shingles under that sketch's permutation, in the same order.
        """
        seeds = mix64(np.arange(1, num_sketches + 1, dtype=np.uint64)) | 1
        keys = self.labelled << 32
        positions = np.arange(len(self.hashes), dtype=np.uint64)
        starts = self.bounds[:-1]
        min_positions = [
            arrays.pop_smallest(keys * seed + positions, starts, num_samples)
            for seed in seeds
        ]
        sorted_positions = np.sort(np.stack(min_positions, axis=1), axis=2)
        sketches = seeds
        for sample in range(num_samples):
            sketches = combine_hashes(
                sketches, self.hashes[sorted_positions[:, :, sample]]
            )
        return sketches


def is_within_edit_distance(
    left: np.ndarray, right: np.ndarray, max_edits: int
) -> bool:
    """Check whether the Levenshtein distance between two sequences is at most `max_edits`.

    For each edit count, track the furthest row reached on every diagonal in the band that can still
    reach the end. Memory usage is linear in the sequence lengths.
    """
    num_rows, num_columns = len(left), len(right)
    target_diagonal = num_columns - num_rows
    if abs(target_diagonal) > max_edits:
        return False
    # Pad with different sentinels so that a run of matches stops at the end of either sequence.
    left_windows, right_windows = (
        sliding_window_view(
            np.append(sequence, np.full(_STRIDE, sentinel, sequence.dtype)), _STRIDE
        )
        for sentinel, sequence in ((1, left), (2, right))
    )
    middle = max_edits + 1
    diagonals = np.arange(-middle, middle + 1)
    last_row = np.minimum(num_rows, num_columns - diagonals)
    furthest = np.full(len(diagonals), -2)
    furthest[middle] = -1
    for edits in range(max_edits + 1):
        low = middle + max(-edits, target_diagonal - (max_edits - edits), -num_rows)
        high = (
            middle + min(edits, target_diagonal + (max_edits - edits), num_columns) + 1
        )
        frontier = np.maximum(furthest[low:high], furthest[low + 1 : high + 1]) + 1
        frontier = np.minimum(
            np.maximum(frontier, furthest[low - 1 : high - 1]), last_row[low:high]
        )
        furthest[low:high] = frontier
        matches = (
            left_windows[frontier, 0]
            == right_windows[frontier + diagonals[low:high], 0]
        )
        active = low + matches.nonzero()[0]
        while len(active):
            row = furthest[active]
            mismatches = left_windows[row] != right_windows[row + diagonals[active]]
            mismatches[:, -1] = True
            run_lengths = np.minimum(mismatches.argmax(axis=1), last_row[active] - row)
            furthest[active] = row + run_lengths
            active = active[run_lengths == _STRIDE - 1]
        if furthest[middle + target_diagonal] == num_rows:
            return True
    return False
