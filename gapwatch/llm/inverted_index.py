"""A per-shard inverted index with block-max WAND search (Ding and Suel, 2011).

WAND skips a set of posting lists, the *tail*, while the sum of their maximum scores is below the
top-k threshold. A document is a *pivot* if its score in the remaining *leading* lists plus the
tail's upper bound reaches the threshold. The maxima of the blocks containing the pivot then give a
tighter upper bound, and the tail is read only if that bound also reaches the threshold.

This implementation vectorises each step over all documents in the shard, and raises the threshold
between steps and across shards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gapwatch.llm import arrays, frames
from gapwatch.llm.term_counts import TermCounts

# Scores are quantised to multiples of this unit, so sums are order-independent and ties are exact.
SCORE_UNIT = 2.0**-20

_BLOCK_DOCS = 32
# Posting lists covering at least this fraction of the shard get a dense layout for random access.
_LONG_POSTING_LIST_RATIO = 1 / 16
# Cap the tail's upper bound: close to the threshold, nearly every document would become a pivot.
_TAIL_SHARE = 0.6


@dataclass(frozen=True)
class BM25:
    """Okapi BM25 scoring with non-negative IDF and corpus-wide statistics."""

    documents: int
    total_length: int
    k1: float = 1.2
    b: float = 0.75

    def idf(self, doc_freqs: np.ndarray) -> np.ndarray:
        return np.log1p((self.documents - doc_freqs + 0.5) / (doc_freqs + 0.5))

    def impacts(
        self, idf: np.ndarray, term_freqs: np.ndarray, doc_lengths: np.ndarray
    ) -> np.ndarray:
        """Return each posting's score contribution in `SCORE_UNIT` units, rounded up."""
        relative_lengths = doc_lengths * (self.documents / max(self.total_length, 1))
        saturated_tf = (
            term_freqs
            * (self.k1 + 1)
            / (term_freqs + self.k1 * (1 - self.b + self.b * relative_lengths))
        )
        return np.ceil(idf * saturated_tf / SCORE_UNIT)


Shard = list[tuple[np.ndarray, TermCounts]]


def shards(batches: frames.Batches, target_postings: int) -> Iterator[Shard]:
    """Count terms in (`doc_id`, `text`) rows and yield shards of about `target_postings` postings."""
    shard: Shard = []
    shard_size = 0
    for batch in frames.slice_text_batches(
        batches, min(target_postings, frames.SLICE_BYTES)
    ):
        shard.append((batch["doc_id"].to_numpy().copy(), TermCounts.of(batch["text"])))
        shard_size += len(batch) + len(shard[-1][1].terms)
        if shard_size >= target_postings:
            yield shard
            shard, shard_size = [], 0
    if shard:
        yield shard


class BlockMaxIndex:
    """Posting lists for one shard. A term's id is its index in `vocabulary`."""

    def __init__(
        self, shard: Shard, vocabulary: np.ndarray, idf: np.ndarray, model: BM25
    ) -> None:
        self.ids = np.concatenate([ids for ids, _ in shard])
        self.postings_read = 0
        term_hashes = pa.chunked_array([term_counts.terms for _, term_counts in shard])
        term_ids = (
            pc.index_in(term_hashes, pa.array(vocabulary)).fill_null(-1).to_numpy()
        )
        in_vocab = np.flatnonzero(term_ids >= 0)
        term_order = (
            np.sort(term_ids[in_vocab].astype(np.int64) << 32 | in_vocab) & 0xFFFFFFFF
        )
        self._sizes = np.bincount(term_ids[in_vocab], minlength=len(vocabulary))
        self._starts = arrays.lengths_to_offsets(self._sizes)[:-1]

        postings_per_doc = np.concatenate(
            [np.diff(term_counts.bounds) for _, term_counts in shard]
        )
        doc_lengths = np.concatenate([term_counts.lengths for _, term_counts in shard])
        term_freqs = np.concatenate([term_counts.counts for _, term_counts in shard])[
            term_order
        ]
        self._docs = np.repeat(np.arange(len(self.ids)), postings_per_doc)[term_order]
        self._impacts = model.impacts(
            np.repeat(idf, self._sizes), term_freqs, doc_lengths[self._docs]
        )
        self._lay_out_long_lists()

    def _lay_out_long_lists(self) -> None:
        """Build a dense impact matrix and block maxima for the long posting lists, longest first."""
        long_terms = np.flatnonzero(
            self._sizes >= _LONG_POSTING_LIST_RATIO * len(self.ids)
        )
        long_terms = long_terms[np.argsort(-self._sizes[long_terms])]
        self._row = np.full(len(self._sizes), -1)
        self._row[long_terms] = np.arange(len(long_terms))
        num_blocks = len(self.ids) // _BLOCK_DOCS + 1
        self._by_doc = np.zeros(
            (len(long_terms), num_blocks * _BLOCK_DOCS), dtype=np.uint32
        )
        posting_indices = arrays.concat_ranges(
            self._starts[long_terms], self._sizes[long_terms]
        )
        rows = np.repeat(self._row[long_terms], self._sizes[long_terms])
        self._by_doc[rows, self._docs[posting_indices]] = self._impacts[posting_indices]
        self._block_max = (
            self._by_doc.reshape(-1, num_blocks, _BLOCK_DOCS).max(axis=2).astype(float)
        )
        self._list_max = self._block_max.max(axis=1)

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and scores for a superset of the top `k` matches that reach `threshold`."""
        is_short = self._row[terms] < 0
        scores = self._accumulated(terms[is_short], weights[is_short])
        long_indices = np.flatnonzero(~is_short)
        long_indices = long_indices[np.argsort(self._row[terms[long_indices]])]
        terms, weights, rows = (
            terms[long_indices],
            weights[long_indices],
            self._row[terms[long_indices]],
        )

        if len(scores) > k:
            # Seed the threshold from the documents that score highest on the rare terms.
            seed_docs = np.flatnonzero(
                scores > np.sort(scores)[-min(4 * k, len(scores))]
            )
            if len(seed_docs) >= k:
                seed_scores = scores[seed_docs] + self._looked_up(
                    rows, weights, seed_docs
                )
                threshold = max(threshold, np.sort(seed_scores)[-k])
        threshold = max(threshold, 1.0)

        upper_bounds = np.append(0.0, np.cumsum(weights * self._list_max[rows]))
        tail_size = upper_bounds.searchsorted(_TAIL_SHARE * threshold) - 1
        scores = scores + self._accumulated(terms[tail_size:], weights[tail_size:])
        pivots = np.flatnonzero(scores >= threshold - upper_bounds[tail_size])
        block_bounds = weights[:tail_size] @ self._block_max[rows[:tail_size]]
        pivots = pivots[
            scores[pivots] + block_bounds[pivots // _BLOCK_DOCS] >= threshold
        ]
        scores = scores[pivots] + self._looked_up(
            rows[:tail_size], weights[:tail_size], pivots
        )
        meets_threshold = scores >= threshold
        return self.ids[pivots[meets_threshold]], scores[meets_threshold]

    def _accumulated(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Score every document with a full scan of the posting lists for `terms`."""
        sizes = self._sizes[terms]
        posting_indices = arrays.concat_ranges(self._starts[terms], sizes)
        self.postings_read += len(posting_indices)
        impacts = self._impacts.take(posting_indices) * np.repeat(weights, sizes)
        return np.bincount(self._docs.take(posting_indices), impacts, len(self.ids))

    def _looked_up(
        self, rows: np.ndarray, weights: np.ndarray, doc_indices: np.ndarray
    ) -> np.ndarray:
        """Score the given documents by random access into long lists, skipping other postings."""
        self.postings_read += len(rows) * len(doc_indices)
        impacts = self._by_doc.take(rows[:, None] * self._by_doc.shape[1] + doc_indices)
        return (weights[:, None] * impacts).sum(axis=0)
